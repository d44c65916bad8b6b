"""Token files and piece lattices: exact round trips and brute-force comparisons."""

import io
import itertools
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from repscope.llm import piece_lattice, token_files
from repscope.llm import words as w

TEXTS = ["", " ", "  two  spaces ", "Hello world\n\nnext line", "naïve café 漢字  x　 y", "it's 12 o'clock!! ok", "tab\t\tand\r\nline"]


def test_token_files_hold_what_the_library_encodes(spark, vocabularies, tmp_path):
    from tokenizers import Tokenizer

    file = f"{vocabularies}/byte_bpe_50k.json"
    library = Tokenizer.from_file(file)
    choose = random.Random(4)
    texts = TEXTS + [None] + ["".join(choose.choices(["a", "é", " ", "  ", "\n", " ", "9", ".", "漢"], k=30)) for _ in range(300)]
    docs = spark.createDataFrame([(i * 7 % 1000, t, i) for i, t in enumerate(texts)], "doc_id long, text string, start int").repartition(5)
    manifest = token_files.write_token_files(docs, str(tmp_path / "out"), file, end_id=2)
    read = sorted(token_files.read_token_files(spark, manifest).collect())
    start = 0
    for row, (doc_id, text) in zip(read, sorted((i * 7 % 1000, t or "") for i, t in enumerate(texts))):
        ids = [*library.encode(text, add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, row.n_tokens, row.ids) == (doc_id, start, len(ids), ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert len(read) == len(texts)


def test_empty_and_odd_tables(spark, vocabularies, tmp_path, odd_docs):
    file = f"{vocabularies}/byte_bpe_50k.json"
    assert token_files.read_token_files(spark, token_files.write_token_files(odd_docs.limit(0), str(tmp_path / "a"), file, 2)).count() == 0
    assert token_files.read_token_files(spark, token_files.write_token_files(odd_docs, str(tmp_path / "b"), file, 2)).count() == odd_docs.count()
    pieces = piece_lattice.encode_pieces(odd_docs, f"{vocabularies}/piece_bpe_32k.model").collect()
    assert len(pieces) == odd_docs.count() and all(r.exact for r in pieces)


class Source(io.BytesIO):
    def size(self):
        return len(self.getvalue())

    def read_at(self, n, offset):
        return self.getvalue()[offset : offset + n]


def test_damage_is_found_and_frames_are_read_alone():
    out = io.BytesIO()
    writer = token_files.FrameWriter(out)
    contents = [bytes([i]) * (50 * i) for i in range(9)]
    for x in contents:
        writer.add(x)
    writer.finish()
    reader = token_files.FrameReader(Source(out.getvalue()))
    assert list(reader.frames(3, 5)) == contents[3:5] and list(reader.frames(0, 9, read_bytes=1)) == contents
    reader.sums[4] += 1
    with pytest.raises(ValueError):
        list(reader.frames(4, 5))


def test_segmentations_equal_brute_force(vocabularies):
    model = piece_lattice.load(f"{vocabularies}/piece_bpe_32k.model")

    def every(text):
        if not text:
            yield 0.0, ()
        for n in range(1, len(text) + 1):
            if text[:n] in model.pieces:
                i, score = model.pieces[text[:n]]
                for rest, ids in every(text[n:]):
                    yield score + rest, (i, *ids)

    for text in (" hello", " other", "  at", " x"):
        best = sorted((s for s, _ in every(text)), reverse=True)[:5]
        found = model.segmentations(text, 5)
        assert [s for s, _ in found] == pytest.approx(best)
        assert len({tuple(ids) for _, ids in found}) == len(found)


def test_whole_texts_combine_the_best_of_their_parts(vocabularies):
    model = piece_lattice.load(f"{vocabularies}/piece_bpe_32k.model")
    text = "the cat sat"
    ids, scores, edits = next(model.encode(w.text_bytes(pa.array([text])), 6))
    parts = [model.segmentations(x, 6) for x in (" the", " cat", " sat")]
    assert scores == pytest.approx(sorted((sum(s for s, _ in x) for x in itertools.product(*parts)), reverse=True)[:6])
    for rank in range(2, 7):
        own = ids.tolist()
        for e in sorted((e for e in edits if e["rank"] == rank), key=lambda e: -e["start"]):
            own[e["start"] : e["start"] + e["length"]] = e["ids"]
        assert model.decode(np.array(own)).decode() == text


def test_decoding_gives_texts_back(spark, vocabularies):
    model = f"{vocabularies}/piece_bpe_32k.model"
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    encoded = piece_lattice.encode_pieces(docs, model)
    assert {r.doc_id: r.text for r in piece_lattice.decode_pieces(encoded, model).collect()} == dict(enumerate(TEXTS))
