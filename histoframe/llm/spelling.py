"""Spelling variants: words one edit apart, each led to its most frequent near form.

Two words that differ by one edit share either their first or their last half. Words are therefore laid into
sorted lists that share a half. Each word is then compared with its whole list at once: words with a common
beginning stand side by side, so a row of the edit matrix is computed once for all of them, with only the three
cells that one edit can reach. As soon as a beginning is more than one edit away, its whole range is skipped.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .common import stored

#: Different words that a task counts before it hands them on.
WAITING = 1 << 19
#: Listed words that are searched together, and words that are looked up in them at a time.
LISTED, ASKED = 1 << 16, 1 << 15
_FAR = 9


def _counted(shortest: int):
    # In Latin-1 a character is one byte; characters outside it become question marks, which are no letters.
    word = re.compile(rb"[a-z\xc0-\xff]{%d,}" % shortest)

    def rows(found: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in found], pa.string()),
                                           pa.array(found.values(), pa.int64())], names=["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch.column("text"):
                found.update(word.findall((text.as_py() or "").encode("latin-1", "replace").lower()))
                if len(found) > WAITING:
                    yield rows(found)
                    found.clear()
        yield rows(found)
    return count


def vocabulary(docs: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """``word, n``: runs of letters A to Z and U+00C0 to U+00FF in all texts, with A to Z in lower case."""
    ship_package(docs.sparkSession)
    return (docs.select("text").mapInArrow(_counted(shortest), "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def one_edit_apart(words: list[bytes], lists: np.ndarray, asks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (asking word, listed word) that are exactly one edit apart.

    ``words`` are sorted within each list; ``lists`` tells where every list begins and, last, where all end;
    ``asks`` numbers the words to look up, each in its own list.
    """
    letters = np.frombuffer(b"\0".join(words) + b"\0", np.uint8)
    size = np.array([len(w) for w in words])
    begin = np.cumsum(size + 1) - size - 1
    found = [np.empty((2, 0), np.int64)]
    for part in range(0, len(asks), ASKED):
        ask = asks[part:part + ASKED]
        own = np.searchsorted(lists, ask, "right")
        low, high = lists[own - 1], lists[own]
        row = np.tile(np.array([[_FAR], [0], [1]], np.int8), len(ask))  # edits from "" to the word's first -1, 0, 1 letters
        opens = np.zeros(len(words), bool)
        opens[lists[:-1]] = True
        depth = 0
        while len(ask):
            # Split every range by its next letter; 0 stands for the end of a word.
            letter = letters[begin + np.minimum(depth, size)]
            opens[1:] |= letter[1:] != letter[:-1]
            starts = np.append(np.flatnonzero(opens), len(words))
            first = np.searchsorted(starts, low)
            many = np.searchsorted(starts, high) - first
            of = np.repeat(np.arange(len(ask)), many)
            child = first[of] + np.arange(len(of)) - (np.cumsum(many) - many)[of]
            ask, low, high, row = ask[of], starts[child], starts[child + 1], row[:, of]
            letter = letter[low]

            whole = size[ask] - depth + 1
            edits = row[np.clip(whole, 0, 2), np.arange(len(ask))]
            hit = (letter == 0) & (whole >= 0) & (whole <= 2) & (edits == 1)
            found.append(np.stack((ask[hit], low[hit])))

            go = (letter != 0) & ((high - low > 1) | (low != ask))
            ask, low, high, row, letter = ask[go], low[go], high[go], row[:, go], letter[go]
            differs = [letters[begin[ask] + np.clip(depth + i, 0, size[ask])] != letter for i in (-1, 0, 1)]
            left = np.minimum(row[0] + differs[0], row[1] + 1)
            middle = np.minimum(np.minimum(row[1] + differs[1], row[2] + 1), left + 1)
            right = np.minimum(row[2] + differs[2], middle + 1)
            row = np.stack((left, middle, right)).astype(np.int8)
            depth += 1
            row[np.arange(depth - 1, depth + 2)[:, None] > size[ask]] = _FAR
            near = row.min(axis=0) <= 1
            ask, low, high, row = ask[near], low[near], high[near], row[:, near]
    return tuple(np.concatenate(found, axis=1))


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near pairs of sorted rows (length, backwards, half, rest, word, n), list by list."""
    held: list[tuple] = []
    for batch in batches:
        held += zip(*(batch.column(c).to_pylist() for c in ("length", "backwards", "half", "rest", "word", "n")))
        if len(held) > LISTED:
            last = len(held) - 1  # the last list may go on
            while last and held[last - 1][:3] == held[-1][:3]:
                last -= 1
            if last:
                yield from _near_pairs(held[:last])
                held = held[last:]
    if held:
        yield from _near_pairs(held)


def _near_pairs(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
    lists = [i for i, row in enumerate(rows) if not i or row[:3] != rows[i - 1][:3]] + [len(rows)]
    # Very long words are searched apart, since all words of a search take as many steps as its longest.
    bands = [0] + [i for i in range(1, len(lists) - 1)
                   if rows[lists[i]][0].bit_length() != rows[lists[i - 1]][0].bit_length()] + [len(lists) - 1]
    for a, b in zip(bands[:-1], bands[1:]):
        some = rows[lists[a]:lists[b]]
        asks = np.array([i for i, row in enumerate(some) if len(row[4]) == row[0]], np.int64)
        found = one_edit_apart([row[3].encode("latin-1") for row in some], np.array(lists[a:b + 1]) - lists[a], asks)
        out = []
        for i, j in zip(*(x.tolist() for x in found)):
            (length, backwards, *_, word, n), (*_, other, other_n) = some[i], some[j]
            if backwards and word[:length // 2] == other[:length // 2]:
                continue  # found by the first half
            out.append((word, other, other_n))
            if len(other) > length:
                out.append((other, word, n))
        columns = list(zip(*out)) or [()] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.string(), pa.int64()))],
                                         names=["word", "near", "near_n"])


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n``: all pairs of ``words`` (word, n; each word once) that are one edit apart, both ways.

    A list holds the words of two lengths that share a half, so its size is bounded by the other half's letters.
    """
    lists = F.explode(F.expr("""flatten(transform(array(length(word) - 1, length(word)), m -> array(
        struct(m as length, false as backwards, left(word, int(m / 2)) as half, substring(word, int(m / 2) + 1) as rest),
        struct(m as length, true as backwards, left(reverse(word), m - int(m / 2)) as half,
               substring(reverse(word), m - int(m / 2) + 1) as rest))))"""))
    laid = words.select(lists.alias("l"), "word", "n").select("l.*", "word", "n")
    key = ["length", "backwards", "half"]
    return (laid.repartition(*key).sortWithinPartitions(*key, "rest")
            .mapInArrow(_near, "word string, near string, near_n long"))


def spelling_variants(docs: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """The words of ``docs`` (text) and the forms that they probably are misspellings of.

    Words have at least ``shortest`` letters and occur ``least`` times. A word's ``form`` is its most frequent
    near word (on ties the first in character order), if that occurs at least twice as often; ``root`` is where
    the forms lead in the end. Returns ``word, form, root, n, n_near, form_n``; a word without a form is its own
    root. A missing text has no words; repeated rows count each time.
    """
    ship_package(docs.sparkSession)
    words = stored(vocabulary(docs, shortest, least), "vocabulary")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    grown = -F.col("best.less") >= 2 * F.col("n")
    formed = stored(words.join(best, "word", "left").select(
        "word", F.when(grown, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(grown, -F.col("best.less")).alias("form_n")), "word-forms")

    # Counts at least double from form to form, so paths are short, and every round halves what is left of them.
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    moved = True
    while moved:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                 F.isnotnull("next").alias("moved")), "word-roots")
        moved = not roots.where("moved").isEmpty()
        roots = roots.drop("moved")
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
