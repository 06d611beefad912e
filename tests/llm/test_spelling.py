"""Near words and their forms against a comparison of all pairs. All words are made up here."""

from __future__ import annotations

import random
import re
from collections import Counter

from histoframe.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + 1:] == b[i + 1:] if len(a) == len(b) else a[i:] == b[i + 1:]


def variants(texts, least):
    counts = Counter()
    for text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            counts[re.sub("[A-Z]", lambda m: m.group().lower(), run)] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= least}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * words[w] else None
    out = {}
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, words[w], len(near[w]), words.get(form[w]))
    return out


def test_variants_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(12)
    stems = ["".join(rng.choice("abcé") for _ in range(rng.randint(3, 9))) for _ in range(60)]
    texts = []
    for _ in range(300):
        words = []
        for _ in range(rng.randint(0, 30)):
            w = stems[min(int(rng.expovariate(0.1)), 59)]
            for _ in range(rng.choice([0, 0, 0, 1, 1, 2])):
                i = rng.randrange(len(w))
                w = w[:i] + rng.choice(["", "b", "X", w[i] + "c", w[i]]) + w[i + 1:] or "a"
            words.append(w)
        texts.append(rng.choice([" ", "-", "1", "字", "\n"]).join(words))
    long = "q" * 3000
    texts += [None, "", "?!", " ".join([long, long + "a", long[1:] + "b"] * 3), "aaaaaaaa aaaaaaa " * 3, "ÀÿÀÿÀÿ Àÿ×÷ÿ " * 4, texts[3], texts[3]]
    df = spark.createDataFrame([(t, 5, "x") for t in texts], "text string, n int, word string").repartition(3)
    for least in (1, 3):
        out = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(df, least=least).collect()}
        assert out == variants(texts, least)
    assert spelling.spelling_variants(df.limit(0)).count() == 0
