"""Page text, URL rules and archives. All pages are made up."""

import base64
import hashlib
import re
import time

import pytest

from repscope.llm import page_text, url_filter, web_archive
from repscope.llm.files import create, open_stream

ARTICLE = "<h1>A title</h1><p>First <b>long</b> paragraph with&nbsp;some &amp; text<br>in it.</p><p>Short.</p><ul><li>one<li>two</ul>"
EXPECTED = "A title\nFirst long paragraph with some & text in it.\nShort.\none\ntwo"
AROUND = '<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a href="/">Home</a></nav><div class="ad">Buy this very fine thing today</div>%s' \
    '<div id="comments"><p>A reader says that this is a long and thoughtful comment on it</p></div><form>Name <input></form><script>var a="</p>";</script><footer>Imprint</footer>'


@pytest.mark.parametrize("region", ["<article>%s</article>", "<main>%s</main>", '<div class="content">%s</div>'])
def test_only_the_article_is_left(region):
    assert page_text.main_text(AROUND % (region % ARTICLE)) == EXPECTED


LONG = "".join(f"<p>{'A sentence of the long story goes on and on here. ' * n}</p>" for n in (9, 14, 6, 11, 8, 12, 10, 7, 13, 9))
INTRO = "An introduction of ordinary length that says what the story is about."
LINKS = "<div>%s</div>" % "".join(f'<div><a href="/{i}"><span>Link {i}</span></a></div>' for i in range(12))


@pytest.mark.parametrize("page", [
    f"<div><h1>Title</h1><div>{LONG}</div></div>",
    f"<div><h1>Title</h1><div><p>{INTRO}</p></div><div>{LONG}</div></div>",
    f"{LINKS}<div><h1>Title</h1></div><div><p>{INTRO}</p></div><div>{LONG}</div>{LINKS}",
    f"{LINKS}<div><h1>Title</h1><p>{INTRO}</p></div><article>{LONG}</article>{LINKS}",
    f"<article><a href='/'>Teaser</a></article>{LINKS}<div><h1>Title</h1><p>{INTRO}</p></div><div>{LONG}</div>",
])
def test_content_outside_the_largest_block_stays(page):
    found = page_text.main_text(page).split("\n")
    assert found[0] == "Title" and len(found) == 11 + (INTRO in page)
    assert (INTRO in found) == (INTRO in page)


def test_menus_without_marks_are_left_out():
    assert page_text.main_text(f"{LINKS}<div><p>{INTRO * 5}</p></div>{LINKS}") == INTRO * 5
    assert page_text.main_text(f"{LINKS}<div><h1>Site</h1></div><article><h1>Title</h1>{LONG}</article>{LINKS}").startswith("Title\n")


@pytest.mark.parametrize("page", [
    f'<article><header class="entry-header"><h1>Title</h1></header>{LONG}</article>',
    f'<div class="elementor-widget"><h1>Title</h1>{LONG}</div>',
    f'<div class="content has-sidebar"><h1>Title</h1>{LONG}</div><div class="sidebar">{LONG}</div>',
    f'<div class="widget"><h1>Title</h1>{LONG}</div>',
])
def test_pages_of_site_builders_keep_title_and_text(page):
    found = page_text.main_text(page).split("\n")
    assert found[0] == "Title" and len(found) == 11


def test_deeply_nested_pages_take_time_in_proportion():
    began = time.process_time()
    assert page_text.main_text("<div>x y" * 16_000 + "</section>" * 1000).count("\n") == 15_999
    assert time.process_time() - began < 5


def test_odd_pages(spark):
    pages = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "plain words", "x"), (4, "<p>open <i>tags", "x"), (5, "<script>only()</script>", "x"), (6, "<div>" * 3000 + "deep", "x")], "page_id long, html string, text string")
    assert {r.page_id: r.text for r in page_text.extract_text(pages, ["page_id"]).collect()} == {1: "", 2: "", 3: "plain words", 4: "open tags", 5: "", 6: "deep"}
    assert page_text.extract_text(pages.limit(0), ["page_id"]).count() == 0


RULES = [("com", "/", "allow"), ("shop.example.com", "/a/b", "block"), ("example.com", "/a/", "block"), ("net", "/x", "block"), ("a.net", "/", "allow"), (None, "/", "block")]
URLS = [
    None, "", "no scheme", "http://", "http://Shop.Example.COM/a/bc?q=/a/", "https://example.com/a/b", "https://example.com/a", "http://xexample.com/a/b", "ftp://b.net/xyz#f",
    "http://a.net/xyz", "http://a.net", "http://example.com?/a/", "http://x.com/http://b.net/x", "http://shop.example.com/a/", "http://b.net/xyz\nz",
]


def plain_verdict(url):
    if not url or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = host.lower()
    fit = [(len(h + p), len(h), h + p, v) for h, p, v in RULES if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *max(fit)[2:]) if fit else (host, path, None, "allow")


def test_verdicts_equal_a_plain_version(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS + URLS[4:6])], "page_id long, url string, host string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = {r[0]: tuple(r)[1:] for r in url_filter.judge_urls(pages, rules).collect()}
    assert found == {i: plain_verdict(u) for i, u in enumerate(URLS + URLS[4:6])}
    assert {r.verdict for r in url_filter.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_archives_give_payloads_back_in_chunks(spark, tmp_path):
    pages = [(3, "http://a/", "<p>é</p>" * 50), (1, None, "<p>é</p>" * 50), (2, "http://b/\n", None), (5, "c", ""), (4, "d", "x" * 100), (3, "http://a/", "<p>é</p>" * 50)]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string").repartition(3)
    archives = web_archive.write_archives(table, str(tmp_path / "warc"), least_bytes=1)
    rows = web_archive.read_chunks(archives, chunk_bytes=64).orderBy("page_id", "chunk").collect()
    last = {r.page_id: r for r in rows if r.is_last}
    assert {i: (r.record_type, r.refers_to) for i, r in last.items()} == {1: ("response", None), 2: ("response", None), 3: ("revisit", 1), 4: ("response", None), 5: ("response", None)}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert last[page_id].payload_bytes == len(payload)
        assert last[page_id].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert b"".join(r.data for r in rows if r.page_id == 1) == ("<p>é</p>" * 50).encode()
    assert max(len(r.data) for r in rows) == 64
    assert sum(r.is_last for r in rows) == len(pages)
    assert web_archive.read_chunks(web_archive.write_archives(table.limit(0), str(tmp_path / "none"))).count() == 0


def test_cut_off_records_are_an_error(tmp_path):
    import gzip
    import io

    with create(str(tmp_path / "a.gz")) as out:
        web_archive.write_record(out, 1, "u", memoryview(b"x" * 500), None, "2024-01-01T00:00:00Z")
    with open_stream(str(tmp_path / "a.gz")) as source:
        data = gzip.decompress(source.read())
    with pytest.raises(ValueError):
        list(web_archive.record_chunks(io.BytesIO(data[:-100]), 64))
