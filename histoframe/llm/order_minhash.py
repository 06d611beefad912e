"""Document fingerprints by order MinHash.

A text's units are its words; a word of more than 12 characters, or a text without blanks, gives the 12
characters at each of its positions, so that an edit changes only the units around it. Every run of ``k`` units is
numbered by its occurrence, so repeats count. Hashing deals these numbered runs into bins. Each bin
keeps its smallest few, puts them back into text order and hashes them as a tuple. Two texts agree in a
bin when they share the same minimal runs in the same order, which follows their edit distance rather
than the mere set of their words. One hash per run serves all bins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .common import let

BINS = 64
PICKED = 2
UNIT = r"(?=(\S{12}|(?<!\S)\S{1,11}(?!\S)))\S"


def fingerprint(text: Column, k: int = 2, bins: int = BINS, picked: int = PICKED) -> Column:
    """Hex string of eight digits per bin; a bin without any run reads ``--------``.

    A null text counts as empty. A text of fewer than ``k`` units is one run.
    """
    units = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(UNIT), F.lit(1))
    return let(units, lambda u: let(_runs(u, k), lambda r: let(_numbered(r), lambda n: _signature(n, bins, picked))))


def _runs(units: Column, k: int) -> Column:
    """Sorted structs (hash, position) of all runs of ``k`` units."""
    last = F.size(units) - k
    run = lambda at: F.xxhash64(*[F.get(units, at + i) for i in range(k)])
    return F.sort_array(F.when(F.size(units) == 0, F.array().cast("array<struct<hash:bigint,at:int>>")).otherwise(
        F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
                    lambda at: F.struct(run(at).alias("hash"), at.alias("at")))))


def _numbered(runs: Column) -> Column:
    """Sorted structs (hash of run and occurrence number, position)."""
    begins = F.filter(F.transform(runs, lambda r, i: F.when(
        (i == 0) | (F.get(runs, i - 1)["hash"] != r["hash"]), i)), F.isnotnull)
    number = lambda b: F.flatten(F.transform(b, lambda at, i: F.transform(
        F.slice(runs, at + 1, F.coalesce(F.get(b, i + 1), F.size(runs)) - at),
        lambda r, nth: F.struct(F.xxhash64(r["hash"], nth).alias("hash"), r["at"].alias("at")))))
    return F.sort_array(let(begins, number))


def _signature(numbered: Column, bins: int, picked: int) -> Column:
    """The minimal runs of each bin, in text order, as one hash per bin.

    A bin is a range of hashes, so its minimal runs stand together in the sorted array.
    """
    shift = 64 - (bins - 1).bit_length()
    bin_of = lambda r: F.shiftright(r["hash"], shift) + bins // 2
    begins = F.filter(F.transform(numbered, lambda r, i: F.when(
        (i == 0) | (bin_of(F.get(numbered, i - 1)) != bin_of(r)), i)), F.isnotnull)

    def written(at: Column) -> Column:
        head = F.filter(F.slice(numbered, at + 1, picked), lambda r: bin_of(r) == bin_of(F.get(numbered, at)))
        ordered = F.transform(F.sort_array(F.transform(head, lambda r: F.struct(r["at"], r["hash"]))),
                              lambda r: r["hash"])
        return F.struct(bin_of(F.get(numbered, at)).alias("bin"), F.lower(F.lpad(
            F.hex(F.hash(ordered).cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0")).alias("code"))

    filled = lambda codes: F.array_join(F.transform(F.sequence(F.lit(0).cast("long"), F.lit(bins - 1).cast("long")),
                                                    lambda b: F.coalesce(F.try_element_at(codes, b), F.lit("-" * 8))), "")
    return let(F.map_from_entries(F.transform(begins, written)), filled)


def likeness(a: Column, b: Column, bins: int = BINS, picked: int = PICKED) -> Column:
    """How alike two fingerprinted texts are, from 0 to 1; two empty texts are equal.

    A bin agrees when all its ``picked`` runs do, so the share of agreeing bins (of those filled in
    either) is raised to 1 / ``picked`` to read as the share of runs in common.
    """
    code = lambda x, i: F.substring(x, i * 8 + 1, F.lit(8))
    pairs = F.transform(F.sequence(F.lit(0), F.lit(bins - 1)), lambda i: F.struct(
        code(a, i).alias("a"), code(b, i).alias("b")))
    return let(F.filter(pairs, lambda p: (p["a"] != "-" * 8) | (p["b"] != "-" * 8)), lambda used: F.when(
        F.size(used) == 0, 1.0).otherwise(
            F.pow(F.size(F.filter(used, lambda p: p["a"] == p["b"])) / F.size(used), F.lit(1 / picked))))
