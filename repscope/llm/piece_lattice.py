"""SentencePiece encoding with the n best segmentations, and decoding.

A text's lattice has an edge for every vocabulary piece that occurs in it. A forward
Viterbi pass finds the best score of each prefix. These scores are exact heuristics for
an A* search backwards from the end, which therefore leaves the lattice with complete
segmentations in order of their scores.

No piece of a vocabulary crosses the start of a word, so texts are cut there, each
distinct part is searched once, and the parts' alternatives are combined into the best
segmentations of the whole text. Characters that no piece covers become single bytes.
Decoding gives back exactly the encoded text.

Results for odd input: a null text counts as empty and has no ids; repeated rows give
repeated results; other columns are ignored.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from repscope.llm import words as w

SPACE = "▁"
NO_ALTERNATIVE = float("inf")


class PieceModel:
    """The pieces, scores and byte ids of a SentencePiece model, and segmentations under them."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        texts = {i: model.id_to_piece(i).replace(SPACE, " ") for i in plain}
        self.pieces = {text: (i, model.get_score(i)) for i, text in texts.items()}
        self.longest = max(map(len, self.pieces))
        self.byte_ids = {int(model.id_to_piece(i)[3:5], 16): i for i in range(size) if model.is_byte(i)}
        self.unknown_score = min(score for _, score in self.pieces.values()) - 10
        if len(self.byte_ids) < 256:
            raise ValueError("the vocabulary has no piece for every byte")
        if any(" " in text.lstrip(" ") for text in texts.values()):
            raise ValueError("a piece holds a space after another character")
        self.own_line = not any("\n" in text and text != "\n" for text in texts.values())
        spelled = [texts[i].encode() if i in texts else b"" for i in range(size)]
        for byte, i in self.byte_ids.items():
            spelled[i] = bytes([byte])
        self.spelling = np.frombuffer(b"".join(spelled), np.uint8)
        self.spelling_bounds = np.concatenate([[0], np.cumsum(list(map(len, spelled)))])
        keys = np.array([self._key(text) for text in self.pieces], np.uint64)
        order = np.argsort(keys)
        self.keys, self.key_ids = keys[order], np.array([i for i, _ in self.pieces.values()], np.int32)[order]
        self.key_scores = np.array([score for _, score in self.pieces.values()])[order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.keys >> np.uint64(44)] = True
        self.scores = array("d")  # of each remembered part: best score, and by how much the second best falls behind
        self.memo = w.Memo(self._best)

    @staticmethod
    def _key(text: str) -> int:
        """The hash under which a piece is looked up in many texts at once."""
        key = 0
        for letter in text:
            key = (key * int(w.BASE) + ord(letter) + 1) % 2**64
        return int(w.mix(np.array([key], np.uint64))[0])

    def lattice(self, text: str) -> tuple[list[float], list[list[tuple[int, object, float]]]]:
        """Best score of each prefix, and the edges that end at each place: (start, ids, score)."""
        n, pieces, longest = len(text), self.pieces, self.longest
        best, edges = [0.0] * (n + 1), [[] for _ in range(n + 1)]
        for end in range(1, n + 1):
            into = edges[end]
            top = -NO_ALTERNATIVE
            for start in range(max(0, end - longest), end):
                found = pieces.get(text[start:end])
                if found:
                    into.append((start, found[0], found[1]))
                    score = best[start] + found[1]
                    if score > top:
                        top = score
            if not into or into[-1][0] != end - 1:
                ids = tuple(self.byte_ids[b] for b in text[end - 1].encode("utf-8", "replace"))
                into.append((end - 1, ids, self.unknown_score))
                top = max(top, best[end - 1] + self.unknown_score)
            best[end] = top
        return best, edges

    def segmentations(self, text: str, n: int) -> list[tuple[float, list[int]]]:
        """The ``n`` best segmentations of ``text`` with their scores, best first."""
        best, edges = self.lattice(text)
        heap, order, found = [(-best[-1], 0, len(text), 0.0, None)], 0, []
        while heap and len(found) < n:
            _, _, at, behind, path = heappop(heap)
            if not at:
                ids = []
                while path:
                    ids.extend((path[0],) if isinstance(path[0], int) else path[0])
                    path = path[1]
                found.append((behind, ids))
                continue
            for start, ids, score in edges[at]:
                order += 1
                heappush(heap, (-(best[start] + score + behind), order, start, score + behind, (ids, path)))
        return found

    def best_of_equal_length(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Forward pass over many texts of one length at once.

        Returns the best score of each text, by how much the second best falls behind, and for each
        place the start and id of the last piece of the best segmentation up to there (-1: bytes).
        """
        many, n = len(texts), len(texts[0])
        letters = np.frombuffer("".join(texts).encode("utf-32-le", "replace"), np.uint32).reshape(many, n).T.astype(np.uint64)
        best, second = np.zeros((n + 1, many)), np.full((n + 1, many), -NO_ALTERNATIVE)
        start, piece = np.zeros((n + 1, many), np.int32), np.full((n + 1, many), -1, np.int32)
        best[1:] = -NO_ALTERNATIVE
        for begin in range(n):
            keys = np.zeros(many, np.uint64)
            for end in range(begin + 1, min(n, begin + self.longest) + 1):
                keys = keys * w.BASE + letters[end - 1] + np.uint64(1)
                mixed = w.mix(keys)
                hit = np.flatnonzero(self.maybe[mixed >> np.uint64(44)])
                at = np.minimum(np.searchsorted(self.keys, mixed[hit]), len(self.keys) - 1)
                known = self.keys[at] == mixed[hit]
                hit, at = hit[known], at[known]
                found, scores = self.key_ids[at], self.key_scores[at]
                if end == begin + 1 and len(hit) < many:
                    rest = np.setdiff1d(np.arange(many), hit, assume_unique=True)
                    hit, found, scores = np.append(hit, rest), np.append(found, np.full(len(rest), -1, np.int32)), np.append(scores, np.full(len(rest), self.unknown_score))
                score, top = best[begin, hit] + scores, best[end, hit]
                second[end, hit] = np.maximum(np.maximum(second[end, hit], np.minimum(score, top)), second[begin, hit] + scores)
                better = score > top
                hit = hit[better]
                best[end, hit], start[end, hit], piece[end, hit] = score[better], begin, found[better]
        return best[n], best[n] - second[n], start, piece

    def _best(self, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Best ids of each part; remembers its scores in the same order."""
        if not self.memo.place:
            self.scores = array("d")
        texts = [part.decode("utf-8", "replace") for part in parts]
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        scores, ids, owners, places = np.zeros((len(texts), 2)), [], [], []
        slow = np.flatnonzero(sizes > 40).tolist()
        for size in np.unique(sizes[sizes <= 40]).tolist():
            own = np.flatnonzero(sizes == size)
            top, gap, start, piece = self.best_of_equal_length([texts[i] for i in own])
            scores[own] = np.stack([top, gap], 1)
            at, bare = np.full(len(own), size), gap == 0  # of equal segmentations, take the one that the search finds first
            while (left := np.flatnonzero((at > 0) & ~bare)).size:
                found = piece[at[left], left]
                bare[left[found < 0]] = True
                left, found = left[found >= 0], found[found >= 0]
                ids.append(found)
                owners.append(own[left])
                places.append(at[left])
                at[left] = start[at[left], left]
            slow.extend(own[bare].tolist())
        owner, place, ids = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (owners, places, ids))
        again = np.zeros(len(texts), bool)
        again[slow] = True
        kept = ~again[owner]
        owner, place, ids = owner[kept], place[kept], ids[kept]
        lists = []
        for i in slow:
            found = self.segmentations(texts[i], 2)
            scores[i] = found[0][0], found[0][0] - found[1][0] if len(found) > 1 else NO_ALTERNATIVE
            lists.append(found[0][1])
        more, lengths = w.flatten(lists)
        owner, place, ids = np.append(owner, np.repeat(slow, lengths).astype(np.int64)), np.append(place, np.arange(len(more))), np.append(ids, more)
        self.scores.frombytes(scores.tobytes())
        return ids[np.lexsort((place, owner))], np.bincount(owner, minlength=len(texts))

    def parts(self, texts: w.Texts) -> tuple[w.Texts, np.ndarray]:
        """The texts with a space before each, and the bounds of their parts."""
        filled = np.diff(texts.bounds) > 0
        data = np.insert(texts.data, texts.bounds[:-1][filled], 32)
        texts = w.Texts(data, texts.bounds + np.concatenate([[0], np.cumsum(filled)]))
        if not len(data):
            return texts, texts.bounds[:1]
        previous = np.concatenate([[0], data[:-1]])
        cut = (data == 32) & (previous != 32)
        if self.own_line:
            cut |= (data == 10) | (previous == 10)
        cut[texts.bounds[:-1][filled]] = True
        return texts, np.append(np.flatnonzero(cut), len(data))

    def encode(self, texts: w.Texts, n: int) -> Iterator[tuple[np.ndarray, list[float], list[dict]]]:
        """For each text: its best ids, the scores of the ``n`` best segmentations, and where the others differ."""
        texts, bounds = self.parts(texts)
        which, distinct = w.distinct(texts.data, bounds)
        places = self.memo.lookup(distinct)
        ids, begins = w.gather(self.memo.flat, self.memo.bounds[: len(self.memo.place) + 1], places[which])
        scores = np.array(self.scores).reshape(-1, 2)[places]
        part_of = np.searchsorted(bounds[:-1], texts.bounds)
        for a, b in zip(part_of[:-1], part_of[1:]):
            best = float(scores[which[a:b], 0].sum())
            gaps = scores[which[a:b], 1]
            near = np.argpartition(gaps, n - 2)[: n - 1] if 1 < n <= len(gaps) else np.arange(len(gaps) if n > 1 else 0)
            ranked = [(0.0, ())]
            for k in sorted(near.tolist()):
                if gaps[k] == NO_ALTERNATIVE:
                    continue
                own = self.segmentations(distinct[which[a + k]].decode("utf-8", "replace"), n)
                ranked = sorted(((lost + own[0][0] - score, (*changes, (k, other)) if rank else changes) for lost, changes in ranked for rank, (score, other) in enumerate(own)), key=lambda x: x[0])[:n]
            edits = [{"rank": rank + 1, "start": int(begins[a + k] - begins[a]), "length": int(begins[a + k + 1] - begins[a + k]), "ids": other} for rank, (_, changes) in enumerate(ranked) for k, other in changes]
            yield ids[begins[a] : begins[b]], [best - lost for lost, _ in ranked] if b > a else [0.0], edits

    def decode(self, ids: np.ndarray) -> bytes:
        """The text that ``ids`` were made from, in UTF-8."""
        return w.gather(self.spelling, self.spelling_bounds, ids)[0].tobytes()[1:]


@lru_cache(maxsize=1)
def load(model_file: str) -> PieceModel:
    return PieceModel(model_file)


def encode_pieces(docs: DataFrame, model_file: str, n_best: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every text: its id, ``ids`` of the best segmentation, and the ``n_best`` best ``scores``.

    ``edits`` tells how the other segmentations differ: for rank r, replace ``length`` ids
    from ``start`` of the best one by the given ``ids``, for each edit of that rank.
    ``exact`` says that decoding gave the text back.
    """
    edit = pa.struct([("rank", pa.int32()), ("start", pa.int32()), ("length", pa.int32()), ("ids", pa.list_(pa.int32()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load(model_file)

        def rows(batch: pa.RecordBatch, texts: w.Texts) -> pa.RecordBatch:
            ids, scores, edits = zip(*model.encode(texts, n_best)) if batch.num_rows else ((), (), ())
            exact = [model.decode(x) == texts.data[a:b].tobytes() for x, a, b in zip(ids, texts.bounds[:-1], texts.bounds[1:])]
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(list(map(len, ids)))]), pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *ids]), pa.int32()))
            return pa.RecordBatch.from_arrays([batch[id_column], lists, pa.array(scores, pa.list_(pa.float64())), pa.array(edits, pa.list_(edit)), pa.array(exact, pa.bool_())], [id_column, "ids", "scores", "edits", "exact"])

        return w.map_texts(batches, text_column, rows)

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(run, f"`{id_column}` {kind}, ids array<int>, scores array<double>, edits array<struct<rank:int,start:int,length:int,ids:array<int>>>, exact boolean")


def decode_pieces(encoded: DataFrame, model_file: str, id_column: str = "doc_id", ids_column: str = "ids") -> DataFrame:
    """The texts of encoded rows: id and ``text``; a null list gives an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load(model_file)
        for batch in batches:
            texts = [model.decode(np.array(x.as_py() or [], np.int64)).decode("utf-8", "replace") for x in batch[ids_column]]
            yield pa.RecordBatch.from_arrays([batch[id_column], pa.array(texts, pa.string())], [id_column, "text"])

    kind = encoded.schema[id_column].dataType.simpleString()
    return encoded.select(id_column, ids_column).mapInArrow(run, f"`{id_column}` {kind}, text string")
