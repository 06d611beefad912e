"""Encoding texts as the pieces of a SentencePiece model, and back.

A word's lattice holds an edge for every substring that is a piece. In a unigram model the best path
through it has the highest sum of scores (Viterbi). A merge-ordered model (BPE) gives scores that rank
merges and do not add up, so there its edges are taken best first, each where it joins two neighbours. Words
repeat, so each task keeps the pieces of the words it has met.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package

SPACE = "▁"
WORD = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
#: Words whose pieces a task keeps; when there are more, it starts anew.
REMEMBERED = 500_000
#: Texts whose pieces are held at once.
ROWS = 256


class PieceTable(dict):
    """Pieces with scores, and the ids of every word met so far. A word starts with its blanks.

    No piece may hold a blank behind another character.
    """

    def __init__(self, names: list[str], scores: list[float], merges: bool):
        super().__init__()
        self.names, self.scores, self.merges = names, scores, merges
        self.bytes = {int(name[3:5], 16): i for i, name in enumerate(names) if re.fullmatch("<0x[0-9A-F]{2}>", name)}
        # 0 to 2 are control pieces, which text never stands for.
        self.ids = {name: i for i, name in enumerate(names) if i > 2 and i not in self.bytes.values()}
        self.by_name = {name: scores[i] for name, i in self.ids.items()}
        self.longest = max(map(len, self.ids), default=1)
        self.parts = [chr(int(n[3:5], 16)) if i in self.bytes.values() else n.replace(SPACE, " ")
                      for i, n in enumerate(names)]
        self.wide = {i: b for b, i in self.bytes.items() if b > 127}

    def __reduce__(self):
        return PieceTable, (self.names, self.scores, self.merges)

    def __missing__(self, word: str) -> tuple[int, ...]:
        path = self._merged(word) if self.merges else self._viterbi(word)
        found = tuple(i for piece in path for i in self._spelled(piece))
        if len(self) >= REMEMBERED:
            self.clear()
        if len(word) < 64:
            self[word] = found
        return found

    def encode(self, text: str | None) -> list[int]:
        if not text:
            return []
        words = (SPACE + text.replace(" ", " " + SPACE)).split(" ")
        if SPACE in words or SPACE in text:  # several blanks in a row may be one piece
            words = WORD.findall(SPACE + text.replace(" ", SPACE))
        return list(chain.from_iterable(map(self.__getitem__, words)))

    def _spelled(self, piece: str) -> list[int]:
        if piece in self.ids:
            return [self.ids[piece]]
        return [self.bytes.get(b, 0) for b in piece.encode("utf-8", "surrogatepass")]

    def _viterbi(self, word: str) -> list[str]:
        """The path with the highest sum of scores; a character that is no piece costs more than any that is."""
        worst = min(self.scores, default=0.0) - 10
        best = [(0.0, 0)] + [(float("-inf"), 0)] * len(word)
        for end in range(1, len(word) + 1):
            for start in range(max(0, end - self.longest), end):
                i = self.ids.get(word[start:end])
                if i is not None or end - start == 1:
                    total = best[start][0] + (worst if i is None else self.scores[i])
                    if total > best[end][0]:
                        best[end] = (total, start)
        path, end = [], len(word)
        while end:
            path.append(word[best[end][1]:end])
            end = best[end][1]
        return path[::-1]

    def _merged(self, word: str) -> list[str]:
        """The segments left when no two neighbours form a piece, joined by highest score, then from the left."""
        if len(word) > 64:
            return self._merged_long(word)
        score, none = self.by_name.get, float("-inf")
        path = list(word)
        edges = [score(a + b, none) for a, b in zip(path, path[1:])]
        while edges and (best := max(edges)) > none:
            i = edges.index(best)
            path[i:i + 2] = [path[i] + path[i + 1]]
            del edges[i]
            if i:
                edges[i - 1] = score(path[i - 1] + path[i], none)
            if i < len(edges):
                edges[i] = score(path[i] + path[i + 1], none)
        return path

    def _merged_long(self, word: str) -> list[str]:
        """The same with a heap of edges, so that a text without blanks takes no quadratic time."""
        size, ids, scores = len(word), self.ids, self.scores
        end, before = list(range(1, size + 1)), list(range(-1, size - 1))
        edges = []

        def offer(start: int, middle: int, stop: int) -> None:
            i = ids.get(word[start:stop])
            if i is not None:
                heapq.heappush(edges, (-scores[i], start, middle, stop))

        for start in range(size - 1):
            offer(start, start + 1, start + 2)
        while edges:
            _, start, middle, stop = heapq.heappop(edges)
            if end[start] != middle or middle >= size or end[middle] != stop:
                continue
            end[start], end[middle] = stop, -1
            if stop < size:
                before[stop] = start
                offer(start, stop, end[stop])
            if before[start] >= 0:
                offer(before[start], start, stop)
        path, start = [], 0
        while start < size:
            path.append(word[start:end[start]])
            start = end[start]
        return path

    def decode(self, pieces: list[int]) -> str:
        """The text of a list of ids."""
        if self.wide.keys().isdisjoint(pieces):
            return "".join(map(self.parts.__getitem__, pieces))[1:]
        raw = b"".join(bytes([self.wide[i]]) if i in self.wide else self.parts[i].encode("utf-8", "surrogatepass")
                       for i in pieces)
        return raw.decode("utf-8", "replace")[1:]


def read_model(path: str | None = None) -> PieceTable:
    """The piece table of a SentencePiece model file (default: piece_bpe_32k.model in $TOKENIZER_DIR)."""
    from sentencepiece import SentencePieceProcessor
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    every = range(model.get_piece_size())
    scores = [model.get_score(i) for i in every]
    # Merge ranks are whole numbers; log probabilities are not.
    return PieceTable([model.id_to_piece(i) for i in every], scores, merges=all(s == int(s) for s in scores))


def encode_documents(docs: DataFrame, table: PieceTable) -> DataFrame:
    """``doc_id, pieces, n_pieces, restored`` for every row of ``docs`` (doc_id, text; the rest is ignored).

    ``restored`` tells whether the pieces decode to the very text again. A null or empty text has no pieces.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value  # one object per worker, so words stay known from task to task
        for batch in batches:
            for part in (batch.slice(i, ROWS) for i in range(0, len(batch), ROWS)):
                texts = part.column("text").to_pylist()
                found = [table.encode(t) for t in texts]
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                flat = np.fromiter(chain.from_iterable(found), np.int32, int(ends[-1]))
                restored = [table.decode(f) == (t or "") for f, t in zip(found, texts)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                     pa.array(np.diff(ends)), pa.array(restored, pa.bool_())],
                    names=["doc_id", "pieces", "n_pieces", "restored"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encoded, "doc_id long, pieces array<int>, n_pieces int, restored boolean")
