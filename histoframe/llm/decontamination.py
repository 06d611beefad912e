"""Passages of benchmark items in training documents, found by their word windows and cut out.

The hashes of all benchmark windows are sent to every task, which looks up each window of its documents.
What it finds is compared word by word afterwards, by a join on the window's words. Runs of hits that
touch or overlap are one span, which can be cut out of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_package
from .common import stored
from .words import find_words, hash_runs, hash_words, text_blocks

#: Consecutive words of an item that count as a hit; an item of fewer words is one window.
WORDS = 10
#: Window hashes (8 bytes each) that one pass over the documents looks up; more take further passes.
MOST_WINDOWS = 1 << 22

_GAP = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_WINDOW = "item_id string, gram string, hash long, length int"
_HIT = {"gram": "string", "first": "long", "last": "long", "begin": "long", "end": "long"}


def _gram(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> str:
    return b" ".join(data[b:e].tobytes() for b, e in zip(begins, ends)).decode("utf-8", "replace")


def _item_windows(size: int):
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("item_id")
            for first, data, starts in text_blocks(batch.column("text")):
                begins, ends = find_words(data, _GAP)
                hashes = hash_words(data, begins, ends)
                cuts = np.searchsorted(begins, np.append(starts, len(data)))
                rows = []
                for i, (low, high) in enumerate(zip(cuts[:-1], cuts[1:])):
                    length = int(min(size, high - low))
                    for at, value in enumerate(hash_runs(hashes[low:high], length).view(np.int64) if length else ()):
                        words = slice(low + at, low + at + length)
                        rows.append((ids[first + i].as_py(), _gram(data, begins[words], ends[words]), int(value), length))
                columns = list(zip(*rows)) or [()] * 4
                kinds = (pa.string(), pa.string(), pa.int64(), pa.int32())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                                 names=["item_id", "gram", "hash", "length"])
    return windows


def _scan(known):
    """Each document's words, and its windows whose hashes are among the ``known`` ones."""
    hit = pa.struct([("gram", pa.string())] + [(n, pa.int64()) for n in ("first", "last", "begin", "end")])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, hits = [], [[] for _ in range(len(batch))]
            for first, data, starts in text_blocks(batch.column("text")):
                begins, ends = find_words(data, _GAP)
                hashes = hash_words(data, begins, ends)
                cuts = np.searchsorted(begins, np.append(starts, len(data)))
                counts.append(np.diff(cuts))
                characters = None
                for length, table in known.value.items():
                    runs = hash_runs(hashes, length)
                    near = np.minimum(np.searchsorted(table, runs), len(table) - 1)
                    at = np.flatnonzero(table[near] == runs)
                    doc = np.searchsorted(cuts, at, "right") - 1
                    within = at + length <= cuts[doc + 1]
                    if characters is None and within.any():
                        characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
                    for i, d in zip(at[within].tolist(), doc[within].tolist()):
                        words = slice(i, i + length)
                        hits[first + d].append({
                            "gram": _gram(data, begins[words], ends[words]),
                            "first": i - int(cuts[d]), "last": i - int(cuts[d]) + length - 1,
                            "begin": int(characters[begins[i]] - characters[starts[d]]),
                            "end": int(characters[ends[i + length - 1]] - characters[starts[d]])})
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"),
                 pa.array(np.concatenate(counts or [np.empty(0, np.int64)]), pa.int64()), pa.array(hits, pa.list_(hit))],
                names=["doc_id", "text_hash", "n_words", "hits"])
    return scan


def contamination(docs: DataFrame, benchmark: DataFrame, words: int = WORDS, most_windows: int = MOST_WINDOWS) -> DataFrame:
    """How much of each row of ``docs`` (doc_id, text) repeats items of ``benchmark`` (item_id, text).

    Returns ``doc_id, text_hash, n_words, n_hit, items, spans`` per row: ``n_hit`` words lie in a window of
    ``items`` (their ids as strings, sorted), at the character positions ``spans`` (begin, end; not merged
    with a span that only touches it). Words are runs of digits, letters and characters outside ASCII, in
    lower case as far as A to Z go. A missing text has no words; an item without an id counts as a hit but
    is not listed; repeated rows each get the same result. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    windows = stored(items.mapInArrow(_item_windows(words), _WINDOW), "item-windows")
    hashes = windows.select("length", "hash").distinct()
    passes = max(1, -(-hashes.count() // most_windows))
    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_hash long, n_words long, "
              f"hits array<struct<{', '.join(f'{n}: {t}' for n, t in _HIT.items())}>>")
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    scans = []
    for i in range(passes):
        some = hashes.where(F.pmod("hash", F.lit(passes)) == i).toPandas()
        known = {int(n): np.sort(rows["hash"].to_numpy(np.int64).view(np.uint64)) for n, rows in some.groupby("length")}
        scans.append(stored(texts.mapInArrow(_scan(spark.sparkContext.broadcast(known)),
                                             schema), "benchmark-hits"))
    hits = scans[0].select("doc_id", "text_hash", "hits")
    for more in scans[1:]:
        hits = hits.union(more.select(*hits.columns))

    by_gram = windows.groupBy("gram").agg(F.collect_set("item_id").alias("items"))
    row = ["doc_id", "text_hash"]
    in_order = Window.partitionBy(*row).orderBy("first", "last")
    verified = (hits.select(*row, F.inline("hits")).join(by_gram, "gram").drop("gram")
                .withColumn("reached", F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1)))
                .withColumn("span", F.count_if(F.col("reached").isNull() | (F.col("first") > F.col("reached"))).over(in_order)))
    spans = verified.groupBy(*row, "span").agg(
        (F.max("last") - F.min("first") + 1).alias("n"), F.min("begin").alias("begin"), F.max("end").alias("end"),
        F.flatten(F.collect_set("items")).alias("items"))
    found = spans.groupBy(*row).agg(
        F.sum("n").alias("n_hit"), F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("spans"))
    found = found.withColumnsRenamed({"doc_id": "id", "text_hash": "hashed"})
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash").eqNullSafe(F.col("hashed")))
    return scans[0].drop("hits").join(found, same, "left").select(
        "doc_id", "text_hash", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("spans", F.array().cast("array<struct<begin:bigint,end:bigint>>")).alias("spans"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, words: int = WORDS, most_hit: float = 0.5) -> DataFrame:
    """``docs`` without passages of ``benchmark``: their spans are cut out of the texts, each leaving one blank.

    A document is dropped if more than ``most_hit`` of its words are hit: 0 drops every contaminated one, 1
    keeps all. Rows and columns are otherwise as they were.
    """
    found = contamination(docs, benchmark, words).where("n_hit > 0").dropDuplicates(["doc_id", "text_hash"])
    found = found.select(F.col("doc_id").alias("id"), "text_hash", (F.col("n_hit") / F.col("n_words")).alias("share"), "spans")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    both = rows.join(found, F.col("row.doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("row.text") == F.col("text_hash")), "left")
    kept = both.where(F.col("share").isNull() | (F.col("share") <= most_hit))
    cut = F.expr("""array_join(transform(sequence(0, size(spans)), i -> substring(row.text,
        int(if(i = 0, 0, spans[greatest(i - 1, 0)].end) + 1),
        int(if(i = size(spans), length(row.text), spans[least(i, size(spans) - 1)].begin)
            - if(i = 0, 0, spans[greatest(i - 1, 0)].end)))), ' ')""")
    text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(cut)
    return kept.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
