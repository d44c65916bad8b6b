"""Main text of web pages, from the share of text to tags in each line.

The standard library's parser streams a page's events. Text between block-level tags makes
a line; its ratio is its length over the tags it has. Ratios are smoothed with a Gaussian
over neighbouring lines, so a short paragraph between long ones keeps a high value, and
two clusters of the smoothed values' logarithms tell content from the rest.
Every content line is part of the text, wherever it stands. Short lines come along if they
share an article or main element with content, or, where no such element has any, the
smallest element with nearly all of it; so do headings right before the text. Parts marked
as menus, forms, adverts, notices, comments and the like are left out.

Results for odd input: a null or empty page, or one without text, gives an empty text;
unclosed tags end with the page; repeated rows give repeated results.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Elements that start and end a line.
BLOCKS = frozenset(
    "address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header "
    "hr html li main nav ol p pre section summary table tbody td tfoot th thead title tr ul".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements whose place in the tree matters.
CONTAINERS = frozenset("html head body article main section div nav aside header footer form dialog table ul ol blockquote details figure".split())
#: Elements that never hold content.
OUTSIDE = frozenset("head nav aside footer form dialog".split())
#: Elements whose text is not shown or belongs to a control.
HIDDEN = frozenset("script style template noscript iframe object svg canvas select textarea button title".split())
#: Whole names in a class, id or role that mark parts around the content. Parts of names tell nothing:
#: site builders call content "elementor-widget", and pages "has-sidebar".
MARKS = frozenset(
    "ad ad-banner ad-container ads advert advertisement banner breadcrumb breadcrumbs comment comment-list comment-section comments comments-area consent contentinfo cookie "
    "cookie-banner cookie-consent cookie-notice cookies disqus disqus_thread footer header main-menu main-navigation masthead menu modal nav navbar navigation newsletter notice "
    "page-footer page-header pagination popup promo related related-posts replies share share-buttons sidebar site-footer site-header social social-share sponsor sponsored subscribe widget".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())


class Line(NamedTuple):
    """A line of text, the tags since the last one, and where it stands."""

    text: str
    tags: int
    container: int
    article: int  # the innermost article or main element, 0 for none
    marked: bool  # within an element whose name says that it is not content
    heading: bool


class Place(NamedTuple):
    """An open container: its tag and number, and what holds for the lines in it."""

    tag: str
    number: int
    article: int
    outside: bool
    marked: bool


class LineParser(HTMLParser):
    """Collects the lines that may be content. Each costs the same at any depth of the page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.parts: list[str] = []
        self.tags = 0
        self.heading = False
        self.stack = [Place("", 0, 0, False, False)]
        self.open: Counter[str] = Counter()
        self.hidden: list[str] = []
        self.names, self.parents = [""], [0]

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text and not self.stack[-1].outside:
            self.lines.append(Line(text, self.tags, self.stack[-1].number, self.stack[-1].article, self.stack[-1].marked, self.heading))
        if text or self.parts:
            self.tags = 0
        self.parts = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
            self.heading = tag in HEADINGS
        elif tag == "br":
            self.parts.append("\n")
        if tag in HIDDEN:
            self.hidden.append(tag)
        if tag in CONTAINERS:
            if tag == "body":  # a head without an end tag ends here
                del self.stack[1:]
                self.open.clear()
            within, number = self.stack[-1], len(self.names)
            names = {word for name, value in attrs if name in ("class", "id", "role") for word in (value or "").lower().split()}
            is_article = tag in ("article", "main")
            self.stack.append(Place(
                tag, number, number if is_article else within.article, within.outside or tag in OUTSIDE or (tag == "header" and not within.article),
                within.marked or not (is_article or tag in ("body", "html") or MARKS.isdisjoint(names)),
            ))
            self.names.append(tag)
            self.parents.append(within.number)
            self.open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
            self.heading = False
        if tag in self.hidden:
            del self.hidden[self.hidden.index(tag) :]
        while tag in CONTAINERS and self.open[tag]:
            ended = self.stack.pop().tag
            self.open[ended] -= 1
            if ended == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)


def smooth(values: np.ndarray, sigma: float = 1.5) -> np.ndarray:
    """Weighted means of neighbouring values with Gaussian weights."""
    reach = int(3 * sigma)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    spread = np.convolve(values, weights)[reach : reach + len(values)]
    return spread / np.convolve(np.ones_like(values), weights)[reach : reach + len(values)]


def content_lines(ratios: np.ndarray, rounds: int = 20, reach: int = 4) -> np.ndarray:
    """Which lines belong to the upper of two clusters of smoothed ratios; the centre of the lower one stays at 0.

    A line that owes its place to its neighbours needs high ones on both sides, so that a
    menu next to the text stays out.
    """
    own, values = np.log1p(ratios), np.log1p(smooth(ratios))
    cut = values.max() / 2
    for _ in range(rounds):
        new = values[values >= cut].mean() / 2
        if new == cut:
            break
        cut = new
    near = np.convolve(own >= cut, np.ones(reach + 1))
    return (values >= cut) & (near[: len(own)] > 0) & (near[reach:] > 0)


def main_text(html: str) -> str:
    """The text of the page's content, one block per line."""
    parser = LineParser()
    parser.feed(html)
    parser.close()
    parser.end_line()
    # A page that is marked as a whole has its content there.
    lines = [x for x in parser.lines if not x.marked] or parser.lines
    if not lines:
        return ""
    content = content_lines(np.array([len(x.text) / max(x.tags, 1) for x in lines]))
    regions = {x.article for x, is_content in zip(lines, content) if is_content} - {0}
    inside = [k in regions for k in range(len(parser.names))]
    if not regions:  # the innermost container of most of the content
        weight = [0] * len(parser.names)
        for x, is_content in zip(lines, content):
            weight[x.container] += len(x.text) * bool(is_content)
        for k in range(len(weight) - 1, 0, -1):
            weight[parser.parents[k]] += weight[k]
        inside[max(k for k, n in enumerate(weight) if n >= 0.9 * weight[0] and parser.names[k] not in ("table", "ul", "ol", "blockquote"))] = True
    for k in range(1, len(inside)):
        inside[k] = inside[k] or inside[parser.parents[k]]
    kept = [bool(is_content) or inside[x.container] for x, is_content in zip(lines, content)]
    for i in range(len(lines) - 2, -1, -1):
        kept[i] = kept[i] or (lines[i].heading and kept[i + 1] and (lines[i].article == lines[i + 1].article or not lines[i + 1].heading))
    return "\n".join(x.text for x, is_kept in zip(lines, kept) if is_kept)


def extract_text(pages: DataFrame, keep: list[str], html_column: str = "html") -> DataFrame:
    """The columns ``keep`` of each page and its main ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x.as_py() or "") for x in batch[html_column]], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), texts], [*keep, "text"])

    schema = "".join(f"`{c}` {pages.schema[c].dataType.simpleString()}, " for c in keep)
    return pages.select(*keep, html_column).mapInArrow(run, f"{schema}text string")
