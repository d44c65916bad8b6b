"""Token files: documents as token ids in compressed binary files with random access.

Each document is one zstandard frame of little-endian ids, so a reader decompresses
only the documents it wants. After these comes a frame with the document ids (an Arrow
stream), then the seek table of the public seekable format: a skippable frame with each
frame's compressed size, decompressed size and checksum (low half of XXH64). Any
zstandard tool can decompress the files.

Files hold contiguous ranges of document ids in ascending order. A manifest lists them.

Results for odd input: a null or empty text has only the end id; rows with a null id
come first; repeated ids keep all their rows, in any order among themselves; other
columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repscope.llm import files
from repscope.llm import words as w

SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80

MANIFEST_SCHEMA = "part int, file string, n_docs long, n_tokens long"


class FrameWriter:
    """Writes independent frames to ``out`` and their seek table at the end."""

    def __init__(self, out, level: int = 1):
        self.out, self.compressor, self.table = out, zstandard.ZstdCompressor(level=level), []

    def add(self, data: bytes) -> None:
        frame = self.compressor.compress(data)
        self.out.write(frame)
        self.table.append(struct.pack("<III", len(frame), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))

    def finish(self) -> None:
        entries = b"".join(self.table)
        self.out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(entries) + 9) + entries)
        self.out.write(struct.pack("<IBI", len(self.table), HAS_CHECKSUMS, SEEKABLE_MAGIC))


class FrameReader:
    """Reads single frames of a file by number and checks them."""

    def __init__(self, source):
        self.source, self.decompressor = source, zstandard.ZstdDecompressor()
        size = source.size()
        count, flags, magic = struct.unpack("<IBI", source.read_at(9, size - 9))
        if magic != SEEKABLE_MAGIC or flags != HAS_CHECKSUMS:
            raise ValueError("not a file of seekable frames with checksums")
        table = np.frombuffer(source.read_at(12 * count, size - 9 - 12 * count), "<u4").reshape(-1, 3).astype(np.int64)
        self.begins = np.concatenate([[0], np.cumsum(table[:, 0])])
        self.sizes, self.sums = table[:, 1], table[:, 2]

    def __len__(self) -> int:
        return len(self.sizes)

    def frames(self, start: int, stop: int, read_bytes: int = 8 << 20) -> Iterator[bytes]:
        """The contents of frames ``start`` to ``stop - 1``, read in blocks of about ``read_bytes``."""
        while start < stop:
            upto = min(stop, max(start + 1, int(np.searchsorted(self.begins, self.begins[start] + read_bytes, "right")) - 1))
            block = self.source.read_at(int(self.begins[upto] - self.begins[start]), int(self.begins[start]))
            for k in range(start, upto):
                at = int(self.begins[k] - self.begins[start])
                data = self.decompressor.decompress(block[at : at + int(self.begins[k + 1] - self.begins[k])], max_output_size=int(self.sizes[k]))
                if len(data) != self.sizes[k] or xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != self.sums[k]:
                    raise ValueError(f"frame {k} is damaged")
                yield data
            start = upto


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> w.Memo:
    """Token ids of each distinct piece of text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)

    def encode_pieces(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Pieces from white space to another character keep their ids in a row, so one call encodes many."""
        texts = [p.decode("utf-8", "replace") for p in pieces]
        in_a_row = np.fromiter((x[:1] in " \n\t\r\f\v" and not x[-1:].isspace() for x in texts), bool, len(texts))
        ids, owners = [], []
        for at in range(0, len(texts), 200):
            own = np.flatnonzero(in_a_row[at : at + 200]) + at
            row = [texts[i] for i in own]
            encoded = tokenizer.encode("".join(row), add_special_tokens=False)
            starts = np.fromiter((a for a, _ in encoded.offsets), np.int64, len(encoded.ids))
            ids.append(np.array(encoded.ids, np.int32))
            owners.append(own[np.searchsorted(np.cumsum(list(map(len, row))), starts, "right")] if row else np.zeros(0, np.int64))
        alone = np.flatnonzero(~in_a_row)
        found, lengths = w.flatten([x.ids for x in tokenizer.encode_batch_fast([texts[i] for i in alone], add_special_tokens=False)])
        owner = np.concatenate([*owners, np.repeat(alone, lengths)])
        return np.concatenate([*ids, found])[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(texts))

    return w.Memo(encode_pieces)


def pieces(texts: w.Texts) -> np.ndarray:
    """Cut texts where white space follows other characters; returns all bounds.

    Byte-level pair encodings split a text there before they merge anything, so the ids
    of a text are those of its pieces in order.
    """
    data = texts.data
    if not len(data):
        return texts.bounds[:1]
    space = w.IS_SPACE[data]
    previous = np.concatenate([[32], data[:-1]]).astype(np.uint8)
    # White space outside ASCII ends in a byte from 0x80 to 0xAF after 0xC2 or two bytes after 0xE1 to 0xE3.
    second, third = np.roll(data, 2), np.roll(data, 3)
    wide = (previous >= 0x80) & (previous <= 0xAF) & ((second == 0xC2) | ((third >= 0xE1) & (third <= 0xE3)))
    cut = space & ~w.IS_SPACE[previous] & ~wide
    cut[texts.bounds[:-1][np.diff(texts.bounds) > 0]] = True
    return np.append(np.flatnonzero(cut), len(data))


def encode(texts: w.Texts, tokenizer_file: str) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts end to end, and where each text's begin."""
    bounds = pieces(texts)
    which, distinct = w.distinct(texts.data, bounds)
    ids, begins = _encoder(tokenizer_file).expand(which, distinct)
    return ids, begins[np.searchsorted(bounds[:-1], texts.bounds)]


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode all texts into files in ``folder``; returns the manifest, written beside them.

    ``tokenizer_file`` is a byte-level BPE file of the tokenizers library. ``end_id`` is
    appended to each document.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out, found, n_tokens = files.new_file(folder, "tokens.zst"), None, [], 0

        def rows(batch: pa.RecordBatch, texts: w.Texts) -> int:
            ids, first = encode(texts, tokenizer_file)
            for a, b in zip(first[:-1], first[1:]):
                writer.add(np.append(ids[a:b], end_id).astype("<u4").tobytes())
            found.append(batch[id_column])
            return len(ids) + batch.num_rows

        for batch in batches:
            if out is None:
                out = files.create(path)
                writer = FrameWriter(out)
            n_tokens += sum(w.map_texts(iter([batch]), text_column, rows))
        if out is None:
            return
        index = pa.table({id_column: pa.chunked_array(found)}).combine_chunks()
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, index.schema) as stream:
            stream.write_table(index)
        writer.add(sink.getvalue().to_pybytes())
        writer.finish()
        out.close()
        yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()], pa.int32()), "file": [path], "n_docs": [len(index)], "n_tokens": [n_tokens]})

    ordered = docs.select(id_column, text_column).repartitionByRange(id_column).sortWithinPartitions(id_column)
    ordered.mapInArrow(run, MANIFEST_SCHEMA).write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, manifest: DataFrame, id_type: str = "long", id_column: str = "doc_id", with_ids: bool = True) -> DataFrame:
    """One row per document of the files: id, ``start`` (ids of all documents before it),
    ``n_tokens``, ``ids_crc32`` (of the ids as little-endian unsigned 32-bit numbers) and,
    if ``with_ids``, the ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
                with files.open_anywhere(path) as source:
                    reader = FrameReader(source)
                    n = len(reader) - 1
                    index = pa.ipc.open_stream(next(reader.frames(n, n + 1))).read_all()[0].combine_chunks()
                    for at in range(0, n, 2000):
                        data = list(reader.frames(at, min(n, at + 2000)))
                        sizes = np.array([len(x) // 4 for x in data], np.int64)
                        columns = {id_column: index.slice(at, len(data)), "start": start + np.cumsum(sizes) - sizes, "n_tokens": sizes, "ids_crc32": [zlib.crc32(x) for x in data]}
                        if with_ids:
                            columns["ids"] = [np.frombuffer(x, "<u4").astype(np.int32) for x in data]
                        start += int(sizes.sum())
                        yield pa.RecordBatch.from_pydict(columns)

    before = Window.orderBy("part", "file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    placed = manifest.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    schema = f"`{id_column}` {id_type}, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    return placed.repartition(max(1, manifest.count()), "file").mapInArrow(run, schema)
