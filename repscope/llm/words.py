"""Words of a whole column of texts at once: split, hashed and looked up as numpy arrays.

Executors receive texts in Arrow batches. These helpers work on the bytes of a batch,
so that a text costs a few array passes and no Python loop over its words. A word is
a run of characters other than space and the control characters 9 to 13.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

#: Multiplier of the polynomial hash and its inverse modulo 2**64.
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))


@dataclass
class Texts:
    """The UTF-8 bytes of several texts end to end; text i is data[bounds[i]:bounds[i + 1]]."""

    data: np.ndarray
    bounds: np.ndarray


@dataclass
class Words:
    """Word k is texts.data[start[k]:end[k]]; text i has words first[i] to first[i + 1] - 1."""

    texts: Texts
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def text_bytes(column: pa.Array) -> Texts:
    """Bytes of a string column; a null counts as an empty text."""
    if not pa.types.is_large_binary(column.type):
        column = pc.fill_null(pc.cast(column, pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = column.buffers()[2] if len(column) else None
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return Texts(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def find_runs(texts: Texts, inside: np.ndarray) -> Words:
    """Find all runs of bytes that ``inside`` marks; no run spans two texts."""
    n = len(texts.data)
    cut = np.zeros(n + 1, bool)
    cut[texts.bounds] = True
    before = np.zeros(n, bool)
    before[1:] = inside[:-1]
    after = np.zeros(n, bool)
    after[:-1] = inside[1:]
    start = np.flatnonzero(inside & (cut[:n] | ~before))
    end = np.flatnonzero(inside & (cut[1:] | ~after)) + 1
    return Words(texts, start, end, np.searchsorted(start, texts.bounds))


def split_words(texts: Texts) -> Words:
    """Find all words; no word spans two texts."""
    return find_runs(texts, ~IS_SPACE[texts.data])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash's multiplier and of its inverse."""
    powers, inverse = np.full(n, BASE), np.full(n, INVERSE)
    powers[0] = inverse[0] = 1
    return np.multiply.accumulate(powers), np.multiply.accumulate(inverse)


def span_hashes(texts: Texts, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, the same in every batch and process."""
    n = len(texts.data)
    if not n or not len(start):
        return np.zeros(len(start), np.uint64)
    powers, inverse = _powers(1 << n.bit_length())
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((texts.data.astype(np.uint64) + np.uint64(1)) * powers[:n], out=sums[1:])
    return mix((sums[end] - sums[start]) * inverse[start])


def word_hashes(words: Words) -> np.ndarray:
    """The hash of each word's bytes."""
    return span_hashes(words.texts, words.start, words.end)


def windows(values: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every window of ``size`` consecutive words of one text.

    Returns the hashes and, as ``first`` does for words, where each text's windows begin.
    Texts with fewer words have no window.
    """
    counts = np.maximum(np.diff(first) - size + 1, 0)
    begins = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(begins[-1]) + np.repeat(first[:-1] - begins[:-1], counts)
    h = np.zeros(len(at), np.uint64)
    for k in range(size):
        h = h * BASE + values[at + k]
    return mix(h), begins


def distinct(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    """Number equal pieces of ``data`` alike: the number of each piece, and the pieces by number."""
    if len(bounds) < 2:
        return np.zeros(0, np.int32), []
    pieces = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(np.ascontiguousarray(bounds, np.int64)), pa.py_buffer(np.ascontiguousarray(data))])
    coded = pieces.dictionary_encode()
    found = text_bytes(coded.dictionary)
    joined, ends = found.data.tobytes(), found.bounds.tolist()
    return coded.indices.to_numpy(), [joined[a:b] for a, b in zip(ends, ends[1:])]  # several times faster than to_pylist


def distinct_words(words: Words) -> tuple[np.ndarray, list[bytes]]:
    """The number of each word's text, and the texts by number."""
    lengths = words.end - words.start
    return distinct(words.texts.data[~IS_SPACE[words.texts.data]], np.concatenate([[0], np.cumsum(lengths)]))


def gather(flat: np.ndarray, bounds: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the lists ``flat[bounds[i]:bounds[i + 1]]`` for each i of ``order``."""
    counts = np.diff(bounds)[order]
    begins = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(begins[-1]) + np.repeat(bounds[:-1][order] - begins[:-1], counts)
    return flat[at], begins


def flatten(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Lists of numbers end to end, and the length of each."""
    lengths = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.int32, int(lengths.sum())), lengths


class Memo:
    """Remembers a list of numbers for each distinct piece of text, within a bounded memory.

    ``compute`` gets the pieces not seen yet and returns their lists, or all numbers end to end and the length of each list. When more than
    ``limit`` pieces are held, all are forgotten and computed again as they turn up. A worker
    process that goes on to another job's memo forgets the one before.
    """

    latest: Memo | None = None

    def __init__(self, compute: Callable[[list[bytes]], list[list[int]] | tuple[np.ndarray, np.ndarray]], limit: int = 1_000_000, dtype=np.int32):
        self.compute, self.limit, self.dtype = compute, limit, dtype
        self.clear()

    def clear(self) -> None:
        self.place: dict[bytes, int] = {}
        self.flat = np.zeros(1 << 16, self.dtype)
        self.bounds = np.zeros(1 << 14, np.int64)

    def _add(self, pieces: list[bytes]) -> None:
        found = self.compute(pieces)
        found, lengths = found if isinstance(found, tuple) else flatten(found)
        have, used, total = len(self.place), self.bounds[len(self.place)], len(found)
        while len(self.flat) < used + total:
            self.flat = np.concatenate([self.flat, np.zeros_like(self.flat)])
        while len(self.bounds) < have + len(lengths) + 1:
            self.bounds = np.concatenate([self.bounds, np.zeros_like(self.bounds)])
        self.flat[used : used + total] = found
        self.bounds[have + 1 : have + len(lengths) + 1] = used + np.cumsum(lengths)
        self.place.update(zip(pieces, range(have, have + len(pieces))))

    def lookup(self, pieces: list[bytes]) -> np.ndarray:
        """Numbers i such that piece k's list is ``flat[bounds[i]:bounds[i + 1]]``; valid until the next call."""
        if Memo.latest is not self:
            if Memo.latest is not None:
                Memo.latest.clear()
            Memo.latest = self
        if len(self.place) + len(pieces) > self.limit:
            self.clear()
        self._add([x for x in pieces if x not in self.place])
        return np.fromiter(map(self.place.__getitem__, pieces), np.int64, len(pieces))

    def expand(self, which: np.ndarray, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The lists of ``pieces[i]`` for each i of ``which``, end to end, and where each begins."""
        places = self.lookup(pieces)
        return gather(self.flat, self.bounds[: len(self.place) + 1], places[which])


def count_by(first: np.ndarray, flags: np.ndarray) -> np.ndarray:
    """Sum ``flags`` over each range first[i] to first[i + 1] - 1."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[first])


def map_texts(batches: Iterator[pa.RecordBatch], name: str, rows: Callable[[pa.RecordBatch, Texts], pa.RecordBatch], most_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Apply ``rows`` to slices of the batches that hold about ``most_bytes`` of text each.

    A longer text forms a slice of its own.
    """
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[name]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            upto = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + most_bytes, "right")))
            part = batch.slice(at, upto - at)
            yield rows(part, text_bytes(part[name]))
            at = upto


def giving_back(results: Iterator, uses_memo: bool = False) -> Iterator:
    """Pass ``results`` on, then give back the memory that was needed for them.

    A worker process stays after its task and would keep it while later steps of a job need the room.
    A memo is kept for the next task if this one ``uses_memo``.
    """
    yield from results
    _powers.cache_clear()
    if not uses_memo and Memo.latest is not None:
        Memo.latest.clear()
    pa.default_memory_pool().release_unused()
