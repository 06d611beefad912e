"""License detection by ordered signature rules.

A rule is a regular expression over a text's words with a label, a priority and a confidence. Some rules
come from a table of license names and a few sentence forms in which licenses are named, others are
sentences of the license texts themselves. A text is matched only where it holds wording that some rule
asks for, and a rule only where its own keyword occurs. Of overlapping detections, one that lies inside
another of higher priority is dropped.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import let
from .license_texts import RESERVED, SIGNATURES

#: label, keyword that gates its rules, names as they read once a text is cut into lower-case words.
LICENSES = [
    ("0bsd", "0bsd", "0bsd|bsd zero clause"), ("afl-3.0", "academic", "academic free"),
    ("agpl-3.0", "affero", "gnu affero general public|affero general public"), ("agpl-3.0", "agpl", "agpl(?: v?3)?(?: 0)?"),
    ("apache-1.1", "apache", "apache(?: software)?(?: version| v)? 1 1"),
    ("apache-2.0", "apache", "apache(?: software)?(?: version| v)? 2(?: 0)?"), ("apache", "apache", "apache(?: software)?"),
    ("apsl-2.0", "apple", "apple public source"), ("artistic-1.0", "artistic", "artistic 1 0"),
    ("artistic-2.0", "artistic", "artistic(?: 2 0)?"), ("beerware", "beer", "beer ?ware"),
    ("bsd-2-clause", "bsd", "(?:2|two) clause bsd|bsd (?:2|two) clause|simplified bsd|freebsd"),
    ("bsd-3-clause", "bsd", "(?:3|three) clause bsd|bsd (?:3|three) clause|new bsd|modified bsd"),
    ("bsd-4-clause", "bsd", "(?:4|four) clause bsd|bsd (?:4|four) clause|original bsd"), ("bsd", "bsd", "bsd"),
    ("bsl-1.0", "boost", "boost software"), ("busl-1.1", "business", "business source"),
    ("cc-by", "cc", "cc by(?: [1-4] 0)?"), ("cc-by-nc", "cc", "cc by nc(?: [1-4] 0)?"),
    ("cc-by-nc-nd", "cc", "cc by nc nd(?: [1-4] 0)?"), ("cc-by-nc-sa", "cc", "cc by nc sa(?: [1-4] 0)?"),
    ("cc-by-nd", "cc", "cc by nd(?: [1-4] 0)?"), ("cc-by-sa", "cc", "cc by sa(?: [1-4] 0)?"),
    ("cc-by", "creative", "creative commons attribution(?: [1-4] 0)?"),
    ("cc-by-nc", "creative", "creative commons attribution non ?commercial(?: [1-4] 0)?"),
    ("cc-by-sa", "creative", "creative commons attribution share ?alike(?: [1-4] 0)?"),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?(?: universal)?"), ("cddl-1.0", "cddl", "cddl(?: 1 0)?"),
    ("cddl-1.0", "development", "common development and distribution"), ("cecill-2.1", "cecill", "cecill(?: v?2(?: 1)?)?"),
    ("cpl-1.0", "common", "common public"), ("ecl-2.0", "educational", "educational community"),
    ("epl-1.0", "eclipse", "eclipse public 1 0"), ("epl-2.0", "eclipse", "eclipse public(?: 2 0)?|eclipse distribution"),
    ("eupl-1.2", "european", "european union public"), ("eupl-1.2", "eupl", "eupl(?: v?1 2)?"),
    ("gfdl-1.3", "documentation", "gnu free documentation|free documentation"),
    ("gpl-2.0", "gpl", "gpl ?v?2(?: 0)?"), ("gpl-3.0", "gpl", "gpl ?v?3(?: 0)?"), ("gpl", "gpl", "gnu gpl|gpl"),
    ("gpl", "general", "(?:gnu )?general public"), ("isc", "isc", "isc"), ("json", "json", "json"),
    ("lgpl-2.1", "lgpl", "lgpl ?v?2(?: 1)?"), ("lgpl-3.0", "lgpl", "lgpl ?v?3(?: 0)?"),
    ("lgpl", "lesser", "(?:gnu )?lesser general public"), ("lgpl", "library", "(?:gnu )?library general public"),
    ("lppl-1.3", "latex", "latex project public"), ("llama", "llama", "llama [234](?: [0-9])?(?: community)?"),
    ("mit", "mit", "mit|mit x11"), ("mit", "expat", "expat"), ("mit-0", "mit", "mit no attribution|mit 0"),
    ("mpl-1.1", "mozilla", "mozilla public(?: version)? 1 1"), ("mpl-2.0", "mozilla", "mozilla public(?: version)?(?: 2 0)?"),
    ("mpl-2.0", "mpl", "mpl(?: v?2)?(?: 0)?"), ("ms-pl", "microsoft", "microsoft public"),
    ("ms-rl", "microsoft", "microsoft reciprocal"), ("odbl-1.0", "database", "open database|odc open database"),
    ("odc-by-1.0", "odc", "odc attribution|odc by"), ("ofl-1.1", "font", "sil open font|open font"),
    ("openrail", "rail", "(?:open|creativeml open) ?rail(?: m)?"), ("openssl", "openssl", "openssl"),
    ("osl-3.0", "open", "open software"), ("php-3.01", "php", "php"), ("postgresql", "postgresql", "postgresql"),
    ("psf-2.0", "python", "python software foundation"), ("qpl-1.0", "public", "q public"), ("ruby", "ruby", "ruby"),
    ("sspl-1.0", "side", "server side public"), ("unlicense", "unlicense", "the unlicense|unlicense"),
    ("upl-1.0", "universal", "universal permissive"), ("vim", "vim", "vim"), ("w3c", "w3c", "w3c software"),
    ("wtfpl", "wtfpl", "wtfpl"), ("zlib", "zlib", "zlib|zlib libpng"), ("zpl-2.1", "zope", "zope public"),
]

#: Sentence forms around a license's name, with priority and confidence.
FORMS = [
    ("spdx licen[sc]e identifier (?:{0})(?: only| or later)?", 4, 1.0),
    ("(?:licen[sc]ed|released|distributed|available|published|covered) (?:under|by) (?:the )?(?:terms of the )?(?:{0})"
     "(?: licen[sc]e)?(?: version [0-9]+(?: [0-9]+)?)?", 3, 0.95),
    ("(?:{0}) licen[sc]e(?: version [0-9]+(?: [0-9]+)?)?", 2, 0.8),
    ("licen[sc]e (?:is )?(?:the )?(?:{0})", 1, 0.6),
]

#: Notices that name no license.
NOTICES = [
    ("public-domain", "domain", "(?:released|dedicated|placed|is) (?:in|into|to) the public domain", 2, 0.7),
    ("proprietary", "reserved", "all rights reserved", 1, 0.5),
    ("proprietary", "confidential", "confidential and proprietary", 1, 0.6),
]

#: Phrases that always count, wherever their words stand consecutively.
PHRASES = [("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license")]

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
START, END = "\x01", "\x02"
#: Detections that are compared with each other.
CHUNK = 64


def signature_rules() -> list[dict]:
    """Every rule: label, keyword, pattern, priority, confidence.

    A grant (priority 3 and more) includes a reservation of all rights just before it, which alone would
    read as proprietary.
    """
    named = [(label, keyword, form.format(name), priority, sure)
             for form, priority, sure in FORMS for label, keyword, name in LICENSES]
    texts = [(label, keyword, pattern, priority, 0.95) for keyword, label, pattern, priority in SIGNATURES]
    return [{"label": label, "keyword": keyword, "pattern": f"{RESERVED}(?:{pattern})" if priority >= 3 else pattern,
             "priority": priority, "sure": sure} for label, keyword, pattern, priority, sure in (*named, *texts, *NOTICES)]


def _gate() -> str:
    """A pattern that matches wherever a rule or a phrase does: what a sentence form
    says beside the name, the keyword of a license text, or the whole notice."""
    beside = [before or after.strip() for before, after in (form.split("(?:{0})") for form, _, _ in FORMS)]
    texts = sorted({keyword for keyword, *_ in SIGNATURES})
    return f" (?:{'|'.join([*beside, *texts, *(n[2] for n in NOTICES), *(words for _, words in PHRASES)])})"


GATE = _gate()


def _literal(rows: list[dict], kind: str) -> Column:
    return F.from_json(F.lit(json.dumps(rows)), f"array<struct<{kind}>>")


def _places(text: Column, pattern: Column) -> Column:
    """Where ``pattern`` matches whole words of ``text`` (words with a blank on either side of each).

    An array of structs of the first and last word's number, from 0.
    """
    marked = F.split(F.regexp_replace(text, F.concat(F.lit("(?<= )(?:"), pattern, F.lit(")(?= )")),
                                      F.lit(f"{START}$0{END}")), " ")
    numbers = lambda holds: F.filter(F.transform(marked, lambda w, i: F.when(holds(w), i - 1)), F.isnotnull)
    return F.arrays_zip(numbers(lambda w: w.startswith(START)).alias("first"),
                        numbers(lambda w: w.endswith(END)).alias("last"))


def _detections(text: Column) -> Column:
    rules = _literal(signature_rules(), "label:string,keyword:string,pattern:string,priority:int,sure:double")
    hit = F.filter(rules, lambda r: F.contains(text, r["keyword"]))
    found = F.flatten(F.transform(hit, lambda r: F.transform(_places(text, r["pattern"]), lambda p: F.struct(
        p["first"].alias("first"), p["last"].alias("last"), r["label"].alias("label"),
        r["priority"].alias("priority"), r["sure"].alias("sure")))))
    return let(F.array_sort(F.transform(found, lambda d: F.struct(
        d["first"].alias("first"), (-d["last"]).alias("back"), (-d["priority"]).alias("rank"), d["label"].alias("label"),
        d["sure"].alias("sure")))), _not_outranked)


def _not_outranked(ordered: Column) -> Column:
    """Detections that lie inside none of higher priority, nor inside a longer one of the same priority.

    ``ordered`` by first word, longest first, highest priority first, so that only earlier ones can outrank a
    detection. It is compared with those of its own chunk and, of all chunks before, with the one of each priority
    that reaches furthest.
    """
    outranks = lambda e, d: (e["first"] <= d["first"]) & (e["back"] <= d["back"]) & (
        (e["rank"] < d["rank"]) | ((e["rank"] == d["rank"]) & ((e["first"] < d["first"]) | (e["back"] < d["back"]))))
    ranks = F.array(*[F.lit(-p) for p in sorted({rule["priority"] for rule in signature_rules()})])
    furthest = lambda some: F.filter(F.transform(ranks, lambda rank: F.array_max(F.transform(
        F.filter(some, lambda d: d["rank"] == rank),
        lambda d: F.struct((-d["back"]).alias("last"), (-d["first"]).alias("before"), d.alias("d"))))["d"]), F.isnotnull)
    chunks = F.transform(F.sequence(F.lit(0), (F.size(ordered) / CHUNK).cast("int")),
                         lambda i: F.slice(ordered, i * CHUNK + 1, F.lit(CHUNK)))

    def kept(own: Column, before: Column) -> Column:
        return let(F.concat(before, own), lambda rivals: F.filter(own, lambda d: ~F.exists(rivals, lambda e: outranks(e, d))))

    left = let(chunks, lambda parts: let(F.transform(parts, furthest), lambda reach: F.flatten(F.transform(
        parts, lambda own, i: kept(own, furthest(F.flatten(F.slice(reach, F.lit(1), i))))))))
    return F.transform(left, lambda d: F.struct(
        d["first"].alias("first"), (-d["back"]).alias("last"), d["label"].alias("label"), (-d["rank"]).alias("priority"),
        d["sure"].alias("sure")))


def _phrase_places(text: Column) -> Column:
    phrases = _literal([{"label": a, "pattern": b} for a, b in PHRASES], "label:string,pattern:string")
    return F.flatten(F.transform(phrases, lambda r: F.transform(_places(text, r["pattern"]), lambda p: F.struct(
        p["first"].alias("first"), r["label"].alias("label")))))


def scan_licenses(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Licenses named in each whole text; one row per row of ``docs``.

    Columns: ``keep``, n_words, n_base (places of the plain phrases "mit license", "apache license" and
    "general public license"), first_word and last_word (their smallest and largest start, words counted
    from 0, else null), base_labels, labels (with what the rules detect; both sorted and comma-joined),
    score (confidence of the surest detection, 0 without any) and detections (the kept intervals in words).
    Words are runs of ASCII letters, digits and non-ASCII characters. A null or empty text has no words.
    """
    plain = F.coalesce(F.col(text), F.lit(""))
    words = F.regexp_extract_all(plain, F.lit(WORD), F.lit(0))

    def scan(w: Column) -> Column:
        line = F.concat(F.lit(" "), F.translate(F.array_join(w, " "), UPPER, LOWER), F.lit(" "))
        found = let(line, lambda x: F.when(x.rlike(GATE), F.struct(_detections(x).alias("rules"), _phrase_places(x).alias("base"))))
        return F.struct(F.size(w).cast("long").alias("n_words"), found.alias("found"))

    scanned = docs.select(*keep, let(words, scan).alias("s"))
    none = F.lit("")
    labels = lambda x: F.array_sort(F.array_distinct(F.transform(x, lambda d: d["label"])))
    base, rules = F.col("s.found.base"), F.col("s.found.rules")
    starts = F.transform(base, lambda d: d["first"].cast("long"))
    return scanned.select(
        *keep, F.col("s.n_words").alias("n_words"),
        F.when(base.isNull(), 0).otherwise(F.size(base)).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.coalesce(F.array_join(labels(base), ","), none).alias("base_labels"),
        F.coalesce(F.array_join(F.array_sort(F.array_union(labels(base), labels(rules))), ","), none).alias("labels"),
        F.coalesce(F.array_max(F.transform(rules, lambda d: d["sure"])), F.when(F.size(base) > 0, 0.5), F.lit(0.0))
        .alias("score"),
        F.coalesce(rules, F.array().cast("array<struct<first:int,last:int,label:string,priority:int,sure:double>>"))
        .alias("detections"))
