"""Phrases whose words stand together more often than chance would have it, from a weighted de Bruijn graph.

Every word begins one edge: the run of up to five words that starts there and ends with its piece of text
at the latest. An edge leads from the node of its first four words to that of its last four. Only edges are
counted over the corpus. A shorter phrase occurs as often as the edges that begin with it flow through its
node, plus the pieces that end in it. Where all that flows through a phrase goes on into one longer phrase,
the path does not branch, and only the longer phrase is kept.

Before edges are counted, a first pass counts runs of one to three words by the bucket of their hash. An edge
also ends where the next run's bucket holds fewer than the required occurrences, since no phrase that counts can
lie across that place. This saves traffic and changes no result. It saves little once a corpus holds more words
per bucket than the required occurrences, which should therefore grow with the corpus.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_package
from .common import stored
from .words import find_words, hash_runs, hash_words, text_blocks

LONGEST = 5
#: A bucket is told by so many bits of a hash; the table of full buckets has one bit for each (32 MB).
BUCKET_BITS = 28
#: Buckets are counted in ranges of 2 ** 16.
RANGE_BITS = 16
RANGES = 1 << (BUCKET_BITS - RANGE_BITS)
#: Bytes of text whose edges are counted together in a task.
TOGETHER = 1 << 22
#: Different edges that a task counts before it hands them on.
WAITING = 1 << 18

_BREAK = np.array([chr(b) in ".,;:!?\n\x0b\x0c\r" for b in range(256)])
_GAP = _BREAK | np.array([chr(b) in " \t" for b in range(256)])


def _runs(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Blocks of text as words: bytes, begins, ends, each word's document, joins and hashes of 1 to 5 words.

    ``joins[i]`` says that word i + 1 follows word i in the same piece. Hashes differ between languages.
    """
    langs = batch.column("lang").to_pylist()
    salt = {x: int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little") for x in set(langs)}
    salts = np.array([salt[x] for x in langs], np.uint64)
    for first, data, starts in text_blocks(batch.column("text"), TOGETHER):
        begins, ends = find_words(data, _GAP)
        if not len(begins):
            continue
        doc = first + np.searchsorted(starts, begins, "right") - 1
        opens = np.zeros(len(begins) + 1, bool)
        opens[np.searchsorted(begins, np.flatnonzero(_BREAK[data]))] = True
        opens[-1] = True
        words = hash_words(data, begins, ends)
        of_length = lambda n, words=words, doc=doc: hash_runs(words, n) ^ salts[doc[:max(0, len(words) - max(n, 1) + 1)]]
        yield data, begins, ends, doc, ~opens[1:], of_length


def _bucket_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of 1 to 3 words by bucket, a row per range of buckets: their places in it and how often each occurs."""
    edges = np.arange(RANGES + 1, dtype=np.int64) << RANGE_BITS
    for batch in batches:
        for _, _, _, _, joins, of_length in _runs(batch):
            pairs = joins[:-1]
            hashes = np.concatenate((of_length(1), of_length(2)[pairs], of_length(3)[pairs[:-1] & pairs[1:]]))
            bucket, n = np.unique((hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.uint32), return_counts=True)
            cuts = np.searchsorted(bucket, edges).astype(np.int32)
            filled = pa.array(cuts[1:] > cuts[:-1])
            columns = [pa.array(np.arange(RANGES, dtype=np.int32))]
            for values in (bucket.astype(np.uint16), n.astype(np.uint32)):  # the low 16 bits are the place
                columns.append(pa.Array.from_buffers(pa.binary(), RANGES, [
                    None, pa.py_buffer(cuts * values.itemsize), pa.py_buffer(values)]))
            yield pa.RecordBatch.from_arrays(columns, names=["range", "place", "n"]).filter(filled)


def _full_buckets(least: int):
    """One bit for each bucket of a range that holds ``least`` occurrences; rows come sorted by range."""
    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, counts = None, np.zeros(1 << RANGE_BITS, np.int64)

        def bits() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([held], pa.int32()), pa.array(
                [np.packbits(counts >= least, bitorder="little").tobytes()])], names=["range", "bits"])

        for batch in batches:
            for number, place, n in zip(*(batch.column(c) for c in ("range", "place", "n"))):
                if number.as_py() != held:
                    if held is not None:
                        yield bits()
                    held = number.as_py()
                    counts[:] = 0
                counts[np.frombuffer(place.as_py(), np.uint16)] += np.frombuffer(n.as_py(), np.uint32)
        if held is not None:
            yield bits()
    return full


def _edges(full):
    def is_full(hashes: np.ndarray) -> np.ndarray:
        bucket = (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
        return (full.value[bucket >> 3] >> (bucket & 7).astype(np.uint8)) & 1 != 0

    def rows(counts: dict[int, list]) -> pa.RecordBatch:
        columns = list(zip(*counts.values())) or [()] * 3
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.string(), pa.int64()))],
                                          names=["lang", "phrase", "n"])

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, list] = {}
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for data, begins, ends, doc, joins, of_length in _runs(batch):
                hashes = of_length(1)
                length = is_full(hashes).astype(np.int64)  # 0: a word too rare for any phrase, which only counts
                on = length > 0
                hashes[~on] = of_length(0)[~on]
                pairs = joins[:-1] & is_full(of_length(2))
                triples = pairs[:-1] & pairs[1:] & is_full(of_length(3))
                for n in range(2, LONGEST + 1):
                    more = pairs if n == 2 else triples[n - 3:]
                    on = on[:len(more)] & more
                    at = np.flatnonzero(on)
                    length[at] = n
                    hashes[at] = of_length(n)[at]
                edge, at, many = np.unique(hashes, return_index=True, return_counts=True)
                text = data.tobytes()
                spans = zip(edge.tolist(), doc[at].tolist(), begins[at].tolist(),
                            ends[at + np.maximum(length[at], 1) - 1].tolist(), length[at].tolist(), many.tolist())
                for key, i, begin, end, words, n in spans:
                    if key in counts:
                        counts[key][2] += n
                    else:
                        phrase = b" ".join(text[begin:end].split()).decode("utf-8", "replace") if words else None
                        counts[key] = [langs[i], phrase, n]
                if len(counts) > WAITING:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)
    return edges


def phrase_counts(docs: DataFrame, least: int = 100) -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, words, n`` of all phrases of 1 to 5 words that occur ``least`` times, and ``lang, n`` of all words."""
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    full = (texts.mapInArrow(_bucket_counts, "range int, place binary, n binary")
            .repartition("range").sortWithinPartitions("range")
            .mapInArrow(_full_buckets(least), "range int, bits binary"))
    table = np.zeros((RANGES, (1 << RANGE_BITS) // 8), np.uint8)
    for row in full.collect():  # one of RANGES rows, 8 KB each
        table[row["range"]] = np.frombuffer(row["bits"], np.uint8)
    table = table.reshape(-1)
    edges = stored(texts.mapInArrow(_edges(spark.sparkContext.broadcast(table)), "lang string, phrase string, n long")
                   .groupBy("lang", "phrase").agg(F.sum("n").alias("n")), "phrase-edges")
    totals = edges.groupBy("lang").agg(F.sum("n").alias("n"))
    begun = F.posexplode(F.expr("transform(sequence(1, size(split(phrase, ' '))), i -> substring_index(phrase, ' ', i))"))
    counts = (edges.where("phrase is not null").select("lang", "n", begun.alias("words", "phrase"))
              .groupBy("lang", "phrase").agg((F.first("words") + 1).alias("words"), F.sum("n").alias("n"))
              .where(F.col("n") >= least))
    return stored(counts, "phrase-counts"), totals


def collocations(docs: DataFrame, least: int = 100, most: int = 2000) -> DataFrame:
    """The ``most`` strongest phrases of 2 to 5 words of each language of ``docs`` (lang, text).

    Texts are split into pieces at ``.,;:!?`` and line ends, and pieces into words at blanks and tabs, with A
    to Z in lower case. A phrase is cut after its first words so that its parts predict it best: the score is
    floor(1000 * a * n / (l * r)), least over all cuts, for ``a`` occurrences of the phrase, ``l`` and ``r`` of
    its parts and ``n`` words in the language. Returns ``lang, rank, phrase, a, l, r, n, score``. A missing
    language is ``und``; missing texts have no words; repeated rows count each time.
    """
    counts, totals = phrase_counts(docs, least)
    phrases = counts.where("words > 1").withColumnRenamed("n", "a")
    within = phrases.select("lang", "a", F.explode(F.array(
        F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)"))).alias("phrase"))
    branching = phrases.join(within, ["lang", "phrase", "a"], "left_anti")
    cut = F.explode(F.expr("sequence(1, words - 1)")).alias("cut")
    part = lambda name, n: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    parts = (branching.select("*", cut)
             .withColumn("left", F.expr("substring_index(phrase, ' ', cut)"))
             .withColumn("right", F.expr("substring_index(phrase, ' ', cut - words)"))
             .join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
             .join(totals, "lang"))
    wide = lambda name: f"cast({name} as decimal(38, 0))"
    score = F.expr(f"(1000 * {wide('a')} * {wide('n')}) div ({wide('l')} * {wide('r')})")
    scored = (parts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("at"))
              .select("lang", "phrase", "a", "at.l", "at.r", "n", "at.score"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
