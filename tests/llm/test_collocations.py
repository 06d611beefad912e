"""Phrase scores against counts of every phrase in memory. All texts are made up here."""

from __future__ import annotations

import random
import re
from collections import Counter

from histoframe.llm import collocations


def counted(rows, least, most):
    f, n = {}, Counter()
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for i in range(len(words)):
                for k in range(1, min(5, len(words) - i) + 1):
                    f.setdefault(lang or "und", Counter())[tuple(words[i:i + k])] += 1
    out = []
    for lang, counts in f.items():
        known = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inside = {(p[i:j], a) for p, a in known.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p)}
        ranked = []
        for p, a in known.items():
            if (p, a) not in inside:
                score, k = min((1000 * a * n[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:most])]
    return sorted(out)


def rows():
    rng = random.Random(9)
    words = ["of", "The", "ñandú", "a", "(x)", "to go", "end", "字", "b-c", "\x1cq", "or"]
    out = []
    for i in range(120):
        text = ""
        for _ in range(rng.randint(0, 40)):
            text += rng.choice(["new york city hall", "New  York", "a\tb c d e f g", *words, *words])
            text += rng.choice([" ", " ", " ", " ", "  ", ", ", ".\n", "\x0b"])
        out.append((rng.choice(["en", "en", "de", None]), text))
    return out + [("en", None), ("en", ""), ("xx", " .,"), ("en", "of the " * 50_000), ("yy", "z" * 2_000_000), ("yy", "once"), out[0], out[0]]


def test_scores_equal_counts_in_memory(spark):
    data = rows()
    df = spark.createDataFrame([(x, t, 0) for x, t in data], "lang string, text string, n int").repartition(5)
    for least, most in ((3, 10_000), (20, 7)):
        out = collocations.collocations(df, least, most)
        assert sorted(tuple(r) for r in out.collect()) == counted(data, least, most)
    assert collocations.collocations(df.limit(0)).count() == 0
