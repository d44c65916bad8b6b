"""Benchmark decontamination by greedy string tiling.

A document is contaminated by a test item if long enough matches, in any order, cover most
of the item. Matches start from seeds: runs of ``least_match`` words that both texts hold,
found by an equi-join on their rolling hashes. Seeds that follow each other in both texts
make up longer matches. Tiling then takes the longest match whose words are still free,
marks its words in both texts, and repeats until no match is left.

Before the join, a bitmap of fixed size keeps only document positions that may hold a seed.

Results for odd input: null and empty texts, and items with fewer than ``least_match``
words, match nothing; rows that share an id are judged together; rows with a null id are
not reported; other columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repscope.llm import words as w

BITMAP_BITS = 24
BITS_PER_ROW = 32_768

TILE = "struct<text_start:int,item_start:int,n_words:int>"


def seeds(texts: DataFrame, id_column: str, text_column: str, least_match: int, bitmap: dict[int, bytes] | None = None) -> DataFrame:
    """Every run of ``least_match`` words: ``id``, ``place`` (of its first word), ``seed`` (its hash), ``n_words`` of the text.

    With a ``bitmap``, only runs that it may hold.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = None
        if bitmap is not None:
            bits = np.zeros((1 << BITMAP_BITS) // BITS_PER_ROW * 4096, np.uint8).reshape(-1, 4096)
            for row, content in bitmap.items():
                bits[row] = np.frombuffer(content, np.uint8)
            wanted = np.unpackbits(bits.ravel(), bitorder="little").view(bool)

        def rows(batch: pa.RecordBatch, found: w.Texts) -> pa.RecordBatch:
            words = w.split_words(found)
            hashes, begins = w.windows(w.word_hashes(words), words.first, least_match)
            at = np.arange(len(hashes)) if wanted is None else np.flatnonzero(wanted[hashes & np.uint64((1 << BITMAP_BITS) - 1)])
            text = np.searchsorted(begins, at, "right") - 1
            columns = [batch["id"].take(pa.array(text)), pa.array((at - begins[text]).astype(np.int32)), pa.array(hashes[at].view(np.int64)), pa.array(np.diff(words.first)[text].astype(np.int32))]
            return pa.RecordBatch.from_arrays(columns, ["id", "place", "seed", "n_words"])

        lowered = (b.set_column(1, "text", pc.utf8_lower(b["text"])) for b in batches)
        return w.giving_back(w.map_texts(lowered, "text", rows))

    kind = texts.schema[id_column].dataType.simpleString()
    plain = texts.where(F.col(id_column).isNotNull()).select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return plain.mapInArrow(run, f"id {kind}, place int, seed long, n_words int")


def seed_bitmap(found: DataFrame) -> dict[int, bytes]:
    """A bitmap of the low bits of all seeds, by row; 2 MB at most, however many seeds there are."""
    low = F.col("seed").bitwiseAND((1 << BITMAP_BITS) - 1)
    rows = found.select((low / BITS_PER_ROW).cast("int").alias("row"), (low % BITS_PER_ROW).alias("bit")).groupBy("row").agg(F.bitmap_construct_agg("bit").alias("bits"))
    return {r.row: bytes(r.bits) for r in rows.collect()}


def tiles(text_places: np.ndarray, item_places: np.ndarray, least_match: int) -> list[tuple[int, int, int]]:
    """Greedy tiling from shared seeds: (start in text, start in item, words), longest first."""
    lines = text_places.astype(np.int64) - item_places
    order = np.lexsort((text_places, lines))
    text_places, item_places, lines = text_places[order], item_places[order], lines[order]
    breaks = np.flatnonzero((np.diff(lines) != 0) | (np.diff(text_places) > 1)) + 1
    starts, ends = np.concatenate([[0], breaks]), np.concatenate([breaks, [len(lines)]])
    heap = [(-(int(b - a) + least_match - 1), int(text_places[a]), int(item_places[a])) for a, b in zip(starts, ends)]
    heapify(heap)
    text_used, item_used, chosen = set(), set(), []
    while heap:
        length, i, j = heappop(heap)
        free = [i + k not in text_used and j + k not in item_used for k in range(-length)]
        if all(free):
            chosen.append((i, j, -length))
            text_used.update(range(i, i - length))
            item_used.update(range(j, j - length))
            continue
        begin = None
        for k, is_free in enumerate([*free, False]):  # what is left of it competes again
            if is_free and begin is None:
                begin = k
            elif not is_free and begin is not None:
                if k - begin >= least_match:
                    heappush(heap, (begin - k, i + begin, j + begin))
                begin = None
    return chosen


def find_contamination(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.6, least_match: int = 5, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id") -> DataFrame:
    """Each document and test item where tiles cover at least ``coverage`` of the item's words.

    Columns: the document's id, the item's id, ``coverage`` and the ``tiles``.
    """
    items = seeds(benchmark, item_column, text_column, least_match)
    hits = seeds(docs, id_column, text_column, least_match, seed_bitmap(items)).select(F.col("id").alias(id_column), "place", "seed")
    items = items.select(F.col("id").alias(item_column), F.col("place").alias("item_place"), "seed", "n_words")
    pairs = (
        hits.join(items, "seed").groupBy(id_column, item_column)
        .agg(F.max("n_words").alias("n_words"), F.collect_set(F.struct("place", "item_place")).alias("seeds"))
        # a seed covers least_match words at most
        .where(F.size(F.array_distinct("seeds.item_place")) * least_match >= F.col("n_words") * coverage)
    )

    def tile(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [tiles(np.array([s["place"] for s in x]), np.array([s["item_place"] for s in x]), least_match) for x in frame["seeds"]]
            frame["coverage"] = [sum(t[2] for t in x) / n for x, n in zip(found, frame["n_words"])]
            frame["tiles"] = [[{"text_start": i, "item_start": j, "n_words": n} for i, j, n in x] for x in found]
            yield frame.loc[frame["coverage"] >= coverage, [id_column, item_column, "coverage", "tiles"]]

    kinds = [f"`{c}` {pairs.schema[c].dataType.simpleString()}" for c in (id_column, item_column)]
    return pairs.mapInPandas(tile, f"{', '.join(kinds)}, coverage double, tiles array<{TILE}>")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.6, least_match: int = 5, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that no test item contaminates, with all their columns."""
    found = find_contamination(docs, benchmark, coverage, least_match, id_column, text_column)
    return docs.join(found.select(id_column).distinct(), id_column, "left_anti").select(docs.columns)
