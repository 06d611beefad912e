"""Groups of documents that share most of their word shingles, by adaptive multi-match prefixes.

Shingles have one order for all documents: rare ones first. If two sets overlap enough, the heads
(prefixes) of both in that order must share a shingle; heads that are longer by m - 1 must share m. A
document whose head holds common shingles, and would bring up many candidates, therefore gets a longer
head and asks for more matches before a pair is verified.

Equal sets count once. Pairs are not listed within groups of copies: each set is first compared with the
most central ones that it meets, and what that links is one component. Only pairs between components are then searched in
full, so no link between components is missed. A set that would meet too many others around a large component,
shingle by shingle, is compared with the bitmaps of its members, and of other such sets, in blocks. Only likely pairs
become rows.

Before two texts are brought together, bitmaps of their shingles are. Where these differ in more places than the
sets may differ in shingles, the pair is dropped.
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
from .components import connected
from .shingles import shingles

#: Sets are linked when 100 * intersection >= SIMILAR * union.
SIMILAR = 75
#: The most frequent shingles that are told apart by frequency; rarer ones are ordered by hash.
FREQUENT = 1 << 18
#: Shingles counted together in memory.
WINDOW = 1 << 21
#: The most matches that a head may ask for, and what verifying a pair costs next to looking up a shingle.
MOST_MATCHES = 32
VERIFY_COST = 10.0
#: Rows that a set may make by the shingles of one main component; beyond, it is compared in blocks.
BY_SHINGLE = 4096
#: Sets on either side of a block.
BLOCK = 2048
#: Bits of a set's bitmap for each of its shingles.
BITS = 4
#: Up to so many keys of documents (24 bytes each) are sent to every task to pick texts out.
BROADCAST_ROWS = 1_000_000


def _class_of(found: np.ndarray) -> int:
    """One 64-bit id for equal shingle sets."""
    return int.from_bytes(hashlib.blake2b(found.tobytes(), digest_size=8).digest(), "little", signed=True)


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per document, and rows of shingles seen more than once with their counts."""
    seen: set[int] = set()
    held: list[np.ndarray] = []
    waiting = 0

    def counts() -> pa.RecordBatch:
        token, count = np.unique(np.concatenate(held or [np.empty(0, np.uint64)]), return_counts=True)
        held.clear()
        many = count > 1
        return _batch(len(many[many]), token=token[many].view(np.int64), count=count[many])

    for batch in batches:
        classes, sizes = [], []
        for text in batch.column("text"):
            found = shingles(text.as_py())
            classes.append(_class_of(found))
            sizes.append(len(found))
            if classes[-1] not in seen:
                seen.add(classes[-1])
                held.append(found)
                waiting += len(found)
                if waiting > WINDOW:
                    yield counts()
                    waiting = 0
        yield _batch(len(batch), doc_id=batch.column("doc_id"), text_hash=batch.column("text_hash"),
                     set=np.array(classes, np.int64), size=np.array(sizes, np.int64))
    yield counts()


def _batch(rows: int, **columns) -> pa.RecordBatch:
    names = ("doc_id", "text_hash", "set", "size", "token", "count")
    return pa.RecordBatch.from_arrays([pa.array(columns[n], pa.int64()) if n in columns else pa.nulls(rows, pa.int64())
                                       for n in names], names=list(names))


def _head(found: np.ndarray, tokens: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, int]:
    """The head of a set and the matches it asks for, at the least estimated cost."""
    often = np.zeros(len(found))
    if len(tokens):
        at = np.minimum(np.searchsorted(tokens, found), len(tokens) - 1)
        often = np.where(tokens[at] == found, counts[at], 0)
    order = np.lexsort((found, often))
    spare = len(found) - -(-SIMILAR * len(found) // 100)
    matches = np.arange(1, min(MOST_MATCHES, len(found) - spare) + 1)
    met = np.cumsum(often[order])[spare + matches - 1]
    best = matches[np.argmin(matches + met + VERIFY_COST * met / matches)]
    return found[order[:spare + best]], int(best)


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each set's size and bitmap, once a task: a bit says whether an odd number of its shingles fall on it."""
    seen: set[int] = set()
    for batch in batches:
        rows = []
        for name, text in zip(batch.column("set").to_pylist(), batch.column("text")):
            if name in seen:
                continue
            seen.add(name)
            found = shingles(text.as_py())
            bits = max(64, 1 << (BITS * len(found) - 1).bit_length())
            odd = np.bincount((found & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
            rows.append((name, len(found), np.packbits(odd.astype(bool), bitorder="little").tobytes()))
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.binary()))],
            names=["set", "size", "bits"])


def _near_bitmaps(size: int, bits: np.ndarray, sizes: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Which sets can be similar to one set: every bit in which the bitmaps differ is a shingle of one set alone.

    ``many`` holds the sets' bitmaps, all of one length, as rows. A longer bitmap folds to a shorter one's length.
    """
    short = min(len(bits), many.shape[1])
    bits = np.bitwise_xor.reduce(bits.reshape(-1, short), axis=0)
    many = np.bitwise_xor.reduce(many.reshape(len(many), -1, short), axis=1)
    apart = np.bitwise_count(many ^ bits).sum(axis=1, dtype=np.int64)
    both = size + sizes
    return apart <= both - 2 * -(-SIMILAR * both // (100 + SIMILAR))


def _maybe_similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose bitmaps allow them to be similar."""
    for batch in batches:
        keep = []
        for n, m, x, y in zip(*(batch.column(c) for c in ("size_a", "size_b", "bits_a", "bits_b"))):
            x, y = (np.frombuffer(v.as_py(), np.uint8) for v in (x, y))
            keep.append(bool(_near_bitmaps(n.as_py(), x, np.array([m.as_py()]), y[None])[0]))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _maybe_similar_block(outside: pa.Table, inside: pa.Table) -> pa.Table:
    """The likely pairs between two blocks of sets, without those that are in one component already."""
    a, b = [], []
    members, roots = inside["set"].to_numpy(), inside["root"].to_numpy()
    sizes, bits = inside["size"].to_numpy(), inside["bits"].to_pylist()
    lengths = np.array([len(v) for v in bits])
    for length in np.unique(lengths):
        own = np.flatnonzero(lengths == length)
        many = np.frombuffer(b"".join(bits[i] for i in own), np.uint8).reshape(len(own), length)
        for name, root, size, x in zip(*(outside[c].to_pylist() for c in ("set", "root", "size", "bits"))):
            fits = (roots[own] != root) & (100 * size >= SIMILAR * sizes[own]) & (100 * sizes[own] >= SIMILAR * size)
            if fits.any():
                fits[fits] = _near_bitmaps(size, np.frombuffer(x, np.uint8), sizes[own][fits], many[fits])
                b.append(members[own[fits]])
                a.append(np.full(len(b[-1]), name))
    a, b = (np.concatenate(v or [np.empty(0, np.int64)]) for v in (a, b))
    return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose sets are similar enough."""
    for batch in batches:
        keep = []
        for left, right in zip(batch.column("text_a"), batch.column("text_b")):
            x, y = shingles(left.as_py()), shingles(right.as_py())
            both = len(x) + len(y) - len(np.union1d(x, y))
            keep.append(100 * both >= SIMILAR * (len(x) + len(y) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def similar_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (doc_id, text; the rest is ignored).

    ``component_id`` is the smallest doc_id that can be reached by links between similar sets. A text
    without words has no shingles and is linked with nothing. A row without doc_id links others like any row,
    but only names a component (as null) if none of its rows has one. Rows that share a doc_id are told apart by
    their texts. Shingles and sets are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
    longs = "doc_id long, text_hash long, set long, size long, token long, count long"
    described = stored(texts.mapInArrow(_described, longs), "shingle-sets")
    members = described.where("set is not null").select("doc_id", "text_hash", "set", "size")

    frequent = (described.where("token is not null").groupBy("token").agg(F.sum("count").alias("count"))
                .orderBy(F.desc("count"), "token").limit(FREQUENT).toPandas())
    tokens = frequent["token"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(tokens)
    table = spark.sparkContext.broadcast((tokens[order], frequent["count"].to_numpy(np.int64)[order]))

    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                found = shingles(text.as_py())
                name = _class_of(found)
                if len(found) and name not in seen:
                    seen.add(name)
                    head, matches = _head(found, *table.value)
                    rows.append((head, name, len(found), matches))
            lengths = [len(r[0]) for r in rows]
            column = lambda i, kind: pa.array(np.repeat(np.array([r[i] for r in rows], kind), lengths))
            token = np.concatenate([r[0] for r in rows]).view(np.int64) if rows else np.empty(0, np.int64)
            at = np.concatenate([np.arange(n, dtype=np.int32) for n in lengths] or [np.empty(0, np.int32)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(token), column(1, np.int64), column(2, np.int32), column(3, np.int32), pa.array(at)],
                names=["token", "set", "size", "matches", "at"])

    in_order = Window.partitionBy("token").orderBy("set")
    postings = (texts.mapInArrow(heads, "token long, set long, size int, matches int, at int")
                .withColumn("before", F.lag("set").over(in_order))
                .where("before is null or before != set")
                .withColumn("met", (F.count("*").over(Window.partitionBy("token")) - 1).cast("int"))
                .where("met > 0").drop("before"))
    postings = stored(postings, "shingle-heads")

    tried = stored(_with_hubs(postings), "pairs")
    links = stored(_verified(tried, members, texts), "links")
    grouped = connected(links)
    rest, likely = _between(postings, grouped, members, texts)
    rest = stored(rest.join(tried, ["a", "b"], "left_anti"), "pairs")
    likely = stored(likely.join(tried, ["a", "b"], "left_anti"), "pairs")
    links = stored(_verified(rest, members, texts), "links").union(stored(_compared(likely, members, texts), "links"))
    roots = connected(grouped.toDF("a", "b").union(links)).withColumnRenamed("node", "set")

    placed = members.join(roots, "set", "left").withColumn("root", F.coalesce("root", "set"))
    lowest = placed.where("size > 0").groupBy("root").agg(F.min("doc_id").alias("lowest"))
    return (placed.join(lowest, "root", "left")
            .select("doc_id", F.col("size").alias("n_shingles"),
                    F.when(F.col("size") > 0, F.col("lowest")).otherwise(F.col("doc_id")).alias("component_id")))


def _verified(pairs: DataFrame, members: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough, compared by bitmaps and then over their whole texts."""
    bitmaps = _bitmaps_of(_ends(pairs), members, texts)
    likely = stored(_with_both(pairs, bitmaps).mapInArrow(_maybe_similar, "a long, b long"), "pairs")
    return _compared(likely, members, texts)


def _compared(pairs: DataFrame, members: DataFrame, texts: DataFrame) -> DataFrame:
    return _with_both(pairs, _texts_of(_ends(pairs), members, texts)).mapInArrow(_links, "a long, b long")


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("a").alias("set")).union(pairs.select("b")).distinct()


def _bitmaps_of(named: DataFrame, members: DataFrame, texts: DataFrame) -> DataFrame:
    """``set, size, bits`` of the ``named`` sets; bitmaps are made where the texts lie, as they are far smaller."""
    made = _first_texts(named, members, texts).mapInArrow(_bitmaps, "set long, size long, bits binary")
    return stored(made.groupBy("set").agg(F.first("size").alias("size"), F.first("bits").alias("bits")), "bitmaps")


def _texts_of(named: DataFrame, members: DataFrame, texts: DataFrame) -> DataFrame:
    return _first_texts(named, members, texts).groupBy("set").agg(F.first("text").alias("text"))


def _first_texts(named: DataFrame, members: DataFrame, texts: DataFrame) -> DataFrame:
    """``set, text`` of the ``named`` sets, by the first document of each; as often as its row is repeated."""
    firsts = stored(members.join(named, "set").groupBy("set").agg(F.min(F.struct("text_hash", "doc_id")).alias("row"))
                    .select("set", F.col("row.text_hash").alias("hash"), F.col("row.doc_id").alias("id")), "named")
    if firsts.count() <= BROADCAST_ROWS:  # else the texts are shuffled
        firsts = F.broadcast(firsts)
    same = (F.col("text_hash") == F.col("hash")) & F.col("doc_id").eqNullSafe(F.col("id"))
    return texts.join(firsts, same).select("set", "text")


def _with_both(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with the other columns of ``sets`` for both."""
    side = lambda end: sets.select(F.col("set").alias(end), *[F.col(c).alias(f"{c}_{end}") for c in sets.columns if c != "set"])
    return pairs.join(side("a"), "a").join(side("b"), "b")


def _meets(size_a: str, size_b: str, at_a: str, at_b: str, matches_a: str, matches_b: str) -> str:
    """Whether a common shingle can be among the first ones that two similar sets of these sizes share.

    Sets of sizes n and m need an overlap t. Their first k common shingles stand among the first n - t + k
    of the one and m - t + k of the other.
    """
    spare = f"least({matches_a}, {matches_b}) - ceil({SIMILAR} * ({size_a} + {size_b}) / {100 + SIMILAR})"
    return (f"100 * {size_a} >= {SIMILAR} * {size_b} and 100 * {size_b} >= {SIMILAR} * {size_a} "
            f"and {at_a} < {size_a} + {spare} and {at_b} < {size_b} + {spare}")


def _with_hubs(postings: DataFrame) -> DataFrame:
    """For each set, the two hubs that it shares most with.

    A shingle's hub is the set that meets most others over all its shingles. In a group of edited copies
    that is the one closest to the original, to which the others are linked if they are linked at all.
    """
    central = postings.groupBy("set").agg(F.sum("met").alias("central"))
    row = F.struct("central", "set", "size", "matches", "at")
    pairs = (postings.join(central, "set").withColumn("hub", F.max(row).over(Window.partitionBy("token")))
             .where("hub.set != set").where(_meets("size", "hub.size", "at", "hub.at", "matches", "hub.matches"))
             .groupBy("set", F.col("hub.set").alias("hub"))
            .agg(F.count("*").alias("shared"), F.min(F.least("matches", "hub.matches")).alias("least")).where("shared >= least"))
    likeliest = Window.partitionBy("set").orderBy(F.desc("shared"), "hub")
    return (pairs.withColumn("nth", F.row_number().over(likeliest)).where("nth <= 2")
            .select(F.least("set", "hub").alias("a"), F.greatest("set", "hub").alias("b")).distinct())


def _between(postings: DataFrame, grouped: DataFrame, members: DataFrame, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All pairs of sets in different components that share as many early shingles as they must.

    A shingle's main component holds most of its sets, and its members are never paired with each other. The
    second result are pairs that were found in blocks, by their bitmaps.
    """
    held = postings.join(grouped.withColumnRenamed("node", "set"), "set", "left").withColumn("root", F.coalesce("root", "set"))
    main = (held.groupBy("token", "root").agg(F.count("*").alias("n")).groupBy("token")
            .agg(F.count("*").alias("roots"), F.sum("n").alias("sets"), F.max_by("root", "n").alias("main"))
            .where("roots > 1").drop("roots"))
    held = stored(held.join(main, "token"), "shingle-groups")

    # Outside sets that would make too many rows around a main component. They are compared with one another in blocks,
    # and so are those with its members that share enough early shingles with it, as far as its smallest member and the
    # fewest matches in it allow; the others can't be similar to a member.
    sizes = held.select("root", "set", "size", "matches").distinct()
    bounds = sizes.groupBy(F.col("root").alias("main")).agg(
        F.count("*").alias("members"), F.min("size").alias("least_size"), F.min("matches").alias("least"))
    smallest = f"greatest(least_size, ceil({SIMILAR} * size / 100))"
    often = stored(held.where("root != main").groupBy("set", "root", "main").agg(F.sum("sets").alias("rows"))
                   .where(F.col("rows") > BY_SHINGLE).select("set", "root", "main"), "often-met")
    present = held.select("token", F.col("root").alias("main")).join(often.select("main").distinct(), "main", "left_semi").distinct()
    whole = stored(often.join(held.drop("root", "main", "sets"), "set").join(present, ["token", "main"]).join(bounds, "main")
                   .withColumn("least", F.least("least", "matches"))
                   .where(f"at < size + least - ceil({SIMILAR} * (size + {smallest}) / {100 + SIMILAR})")
                   .groupBy("set", "root", "main", "least").agg(F.count("*").alias("shared"))
                   .where("shared >= least").select("set", "root", "main"), "whole-groups")
    group = lambda rows, outside: rows.select(F.struct("main", F.lit(outside).alias("outside")).alias("group"), "set", "root")
    component = sizes.select(F.col("root").alias("main"), "set", "root")
    likely = _in_blocks(group(whole, False).union(group(often, True)),
                        group(component, False).union(group(often, True)), members, texts)

    marked = held.join(often.select("set", "main", F.lit(True).alias("often")), ["set", "main"], "left").withColumn(
        "few", F.expr("root != main and often is null"))
    side = lambda rows, end: rows.select(*[F.col(c).alias(c if c == "token" else c + end)
                                           for c in ("token", "set", "size", "matches", "at", "root", "few")])
    shared = (side(marked.where("few"), "_a").join(side(marked, "_b"), "token")
              .where("root_a != root_b and (set_a < set_b or not few_b)")
              .where(_meets("size_a", "size_b", "at_a", "at_b", "matches_a", "matches_b")))
    # Either set of a pair may be the outside one, depending on the shingle.
    of_shingles = (shared.groupBy(F.least("set_a", "set_b").alias("a"), F.greatest("set_a", "set_b").alias("b"))
                   .agg(F.count("*").alias("shared"), F.min(F.least("matches_a", "matches_b")).alias("matches"))
                   .where("shared >= matches").select("a", "b"))
    return of_shingles, likely


def _in_blocks(outside: DataFrame, inside: DataFrame, members: DataFrame, texts: DataFrame) -> DataFrame:
    """Likely pairs of each set in ``outside`` with the sets of its group in ``inside`` (both: group, set, root).

    Both sides are cut into blocks, and each task takes one block of either.
    """
    blocks = lambda rows, name: rows.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).alias(name))
    cuts = blocks(outside, "rows").join(blocks(inside, "columns"), "group")
    outside, inside = outside.join(cuts, "group"), inside.join(cuts, "group")
    bitmaps = _bitmaps_of(outside.select("set").union(inside.select("set")).distinct(), members, texts)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    part = lambda n: F.pmod(F.xxhash64("set"), F.col(n))
    again = bitmaps.select(*[F.col(c).alias(c) for c in bitmaps.columns])  # else both sides share column identities
    outside = outside.select("set", "root", "group", part("rows").alias("row"), every("columns").alias("column")).join(bitmaps, "set")
    inside = inside.select("set", "root", "group", part("columns").alias("column"), every("rows").alias("row")).join(again, "set")
    block = ["group", "row", "column"]
    return (outside.groupBy(*block).cogroup(inside.groupBy(*block))
            .applyInArrow(_maybe_similar_block, "a long, b long").distinct())
