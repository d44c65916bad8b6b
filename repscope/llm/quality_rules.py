"""Rule-based quality filter: word and line counts, then tokeniser fertility.

A public subword vocabulary splits ordinary text of a language into pieces of a typical
length, rarely needs single bytes, and uses many different pieces. Text that leaves the
band of its script in any of these measures (random strings, hashes, broken encodings,
runs of symbols) is rejected. Languages of one script differ in these measures, so a text
whose language is known must also lie in the narrower band of that language. Every measure
comes from one pass over a text, without a shuffle.

Results for odd input: a null or empty text has no words and is rejected; a text without a
known language, or in another script than its language, has the band of its script alone;
repeated rows give repeated results; columns other than the id, text and language are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from repscope.llm import words as w

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
IS_DIGIT = np.isin(np.arange(256), list(b"0123456789"))


class Band(NamedTuple):
    """What passes: characters per token, share of single-byte tokens, entropy of tokens in bits."""

    least_chars: float
    most_chars: float
    most_bytes: float
    least_entropy: float


#: Bands for a vocabulary of about 32,000 pieces that mostly holds Latin and Cyrillic text.
SCRIPT_BANDS = {
    "latin": Band(1.3, 8.0, 0.05, 4.9),
    "cyrillic": Band(1.2, 8.0, 0.05, 4.9),
    "greek": Band(0.6, 4.0, 0.6, 3.5),
    "hebrew": Band(0.5, 4.0, 0.8, 3.0),
    "arabic": Band(0.5, 4.0, 0.8, 3.0),
    "indic": Band(0.25, 3.0, 0.98, 2.5),
    "east_asian": Band(0.25, 2.5, 0.98, 2.5),
    "other": Band(0.2, 8.0, 1.0, 2.5),
}
SCRIPTS = list(SCRIPT_BANDS)


class LanguageBand(NamedTuple):
    """What passes in one language: characters per token of words without digits, and evenness of tokens.

    Evenness only counts where tokens are short too, up to ``SHORT_TOKENS`` times the least length:
    a text of few ordinary words is uneven as well. A number or key takes many tokens in any text, so words with digits tell nothing about the language.
    """

    script: str
    least_chars: float
    least_evenness: float


#: The limits lie just below the lowest values of ordinary text in each language.
LANGUAGE_BANDS = {
    "de": LanguageBand("latin", 2.08, 0.7),
    "en": LanguageBand("latin", 2.06, 0.7),
    "es": LanguageBand("latin", 1.78, 0.7),
    "fr": LanguageBand("latin", 1.78, 0.7),
}
SHORT_TOKENS = 1.2
#: From this number of tokens on, a text has used most of its language's frequent pieces, and its entropy hardly grows.
ENOUGH_TOKENS = 400


def _script_of_lead_bytes() -> np.ndarray:
    """The script that the first byte of a UTF-8 character points to; -1 for bytes that tell nothing."""
    script = np.full(256, -1, np.int8)
    for low, high, name in (
        (0x41, 0x5A, "latin"), (0x61, 0x7A, "latin"), (0xC3, 0xC9, "latin"), (0xCE, 0xCF, "greek"), (0xD0, 0xD3, "cyrillic"),
        (0xD6, 0xD7, "hebrew"), (0xD8, 0xDB, "arabic"), (0xE0, 0xE0, "indic"), (0xE3, 0xED, "east_asian"), (0xF0, 0xF4, "other"),
    ):
        script[low : high + 1] = SCRIPTS.index(name)
    return script


LEAD_SCRIPT = _script_of_lead_bytes()

VERDICT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "script string, chars_per_token double, byte_share double, token_entropy double, plain_chars_per_token double, token_evenness double, kept boolean"
)


@lru_cache(maxsize=1)
def _vocabulary(model_file: str) -> tuple[w.Memo, np.ndarray]:
    """Token ids of each distinct word, and which ids stand for single bytes."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    memo = w.Memo(lambda pieces: w.flatten(model.encode([x.decode("utf-8", "replace") for x in pieces], num_threads=1)))
    return memo, np.array([model.is_byte(i) for i in range(model.get_piece_size())])


def repeated_words(hashes: np.ndarray, first: np.ndarray, size: int = 3) -> np.ndarray:
    """Which words lie in a window of ``size`` words that occurs twice or more in their text."""
    grams, begins = w.windows(hashes, first, size)
    text = np.repeat(np.arange(len(first) - 1), np.diff(begins))
    _, which, counts = np.unique(w.mix(grams + text.astype(np.uint64)), return_inverse=True, return_counts=True)
    at = np.flatnonzero(counts[which] > 1)
    at = at - begins[text[at]] + first[text[at]]
    marked = np.zeros(len(hashes), bool)
    for k in range(size):
        marked[at + k] = True
    return marked


def duplicate_lines(words: w.Words) -> np.ndarray:
    """Per text, how many lines with a word equal an earlier line."""
    texts = words.texts
    cuts = np.union1d(np.flatnonzero(texts.data == 10) + 1, texts.bounds)
    start, end = cuts[:-1], cuts[1:].copy()
    end[texts.data[end - 1] == 10] -= 1
    worded = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
    start, end = start[worded], end[worded]
    text = np.searchsorted(texts.bounds, start, "right") - 1
    _, earliest = np.unique(w.mix(w.span_hashes(texts, start, end) + text.astype(np.uint64)), return_index=True)
    again = np.ones(len(start), bool)
    again[earliest] = False
    return np.bincount(text[again], minlength=len(texts.bounds) - 1)


def token_entropy(ids: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Entropy in bits of the token ids of each text; 0 without tokens."""
    out = np.zeros(len(first) - 1)
    for i, (a, b) in enumerate(zip(first[:-1], first[1:])):
        if b > a:
            counts = np.bincount(ids[a:b])
            counts = counts[counts > 0]
            out[i] = np.log2(b - a) - (counts * np.log2(counts)).sum() / (b - a)
    return out


def fits_language(languages: list[str | None], script: np.ndarray, chars: np.ndarray, evenness: np.ndarray) -> np.ndarray:
    """Which texts lie in the band of their language, or have none; a tag such as ``en-GB`` counts as ``en``."""
    found = [LANGUAGE_BANDS.get((x or "").strip().lower().replace("_", "-").split("-")[0]) for x in languages]
    limit = np.array([b[1:] if b and SCRIPTS[k] == b.script else (0, 0) for b, k in zip(found, script)], float).reshape(-1, 2)
    return (chars >= limit[:, 0]) & ((evenness >= limit[:, 1]) | (chars >= SHORT_TOKENS * limit[:, 0]))


def judge(texts: w.Texts, model_file: str, bands: dict[str, Band], languages: list[str | None] | None = None) -> dict[str, np.ndarray]:
    """Every measure and verdict of several texts, by column name; ``languages`` has a tag for each text."""
    n = len(texts.bounds) - 1
    words = w.split_words(texts)
    n_words = np.diff(words.first)
    letters = (texts.data & 0xC0) != 0x80
    n_repeat = w.count_by(words.first, repeated_words(w.word_hashes(words), words.first))
    base_failed = (n_words < 50) | (100 * n_repeat > 50 * n_words)

    memo, is_byte = _vocabulary(model_file)
    which, distinct = w.distinct_words(words)
    ids, begins = memo.expand(which, distinct)
    first = begins[words.first]
    n_tokens = np.maximum(np.diff(first), 1)
    word_chars = w.count_by(texts.bounds, letters & ~w.IS_SPACE[texts.data])
    script = np.argmax([w.count_by(texts.bounds, LEAD_SCRIPT[texts.data] == k) for k in range(len(SCRIPTS))], axis=0) if n else np.zeros(0, int)
    chars, single, entropy = word_chars / n_tokens, w.count_by(first, is_byte[ids]) / n_tokens, token_entropy(ids, first)
    evenness = entropy / np.log2(np.clip(n_tokens, 2, ENOUGH_TOKENS))
    digits, sizes = (np.concatenate([[0], np.cumsum(x)]) for x in (IS_DIGIT[texts.data], letters))
    plain = digits[words.end] == digits[words.start]
    plain_chars = w.count_by(words.first, plain * (sizes[words.end] - sizes[words.start])) / np.maximum(w.count_by(words.first, plain * np.diff(begins)), 1)
    limit = np.array([bands[s] for s in SCRIPTS])[script]
    fits = (chars >= limit[:, 0]) & (chars <= limit[:, 1]) & (single <= limit[:, 2]) & (entropy >= limit[:, 3])
    if languages is not None:
        fits &= fits_language(languages, script, plain_chars, evenness)
    return {
        "n_words": n_words, "word_chars": word_chars, "n_symbols": w.count_by(texts.bounds, SYMBOLS[texts.data]),
        "n_dup_lines": duplicate_lines(words), "n_repeat_words": n_repeat, "base_failed": base_failed,
        "script": np.array(SCRIPTS, object)[script], "chars_per_token": chars, "byte_share": single, "token_entropy": entropy,
        "plain_chars_per_token": plain_chars, "token_evenness": evenness,
        "kept": ~base_failed & fits,
    }


def _languages(batch: pa.RecordBatch, lang_column: str) -> list[str | None] | None:
    return batch[lang_column].to_pylist() if lang_column in batch.schema.names else None


def quality_verdicts(
    docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text", bands: dict[str, Band] = SCRIPT_BANDS, lang_column: str = "lang",
) -> DataFrame:
    """One row per document: its id, all measures, and whether it is kept.

    ``model_file`` is a SentencePiece model that every executor can open. ``bands`` has the
    limits of each script. ``lang_column`` has language tags and can be missing.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(batch: pa.RecordBatch, texts: w.Texts) -> pa.RecordBatch:
            measures = judge(texts, model_file, bands, _languages(batch, lang_column))
            return pa.RecordBatch.from_arrays([batch[id_column], *map(pa.array, measures.values())], [id_column, *measures])

        return w.giving_back(w.map_texts(batches, text_column, rows), uses_memo=True)

    kind = docs.schema[id_column].dataType.simpleString()
    needed = [id_column, text_column, *({lang_column} & set(docs.columns))]
    return docs.select(needed).mapInArrow(run, f"`{id_column}` {kind}, {VERDICT_SCHEMA}")


def keep_good(docs: DataFrame, model_file: str, text_column: str = "text", bands: dict[str, Band] = SCRIPT_BANDS, lang_column: str = "lang") -> DataFrame:
    """The rows of ``docs`` that pass all rules, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(batch: pa.RecordBatch, texts: w.Texts) -> pa.RecordBatch:
            return batch.filter(pa.array(judge(texts, model_file, bands, _languages(batch, lang_column))["kept"]))

        return w.giving_back(w.map_texts(batches, text_column, rows), uses_memo=True)

    return docs.mapInArrow(run, docs.schema)
