"""Benchmark passages in documents against a word-by-word search. All texts are made up here."""

from __future__ import annotations

import random
import re

from histoframe.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
STEMS = ["ba", "lo", "mí", "tre", "sun", "ko", "字", "7"]


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def search(text, items, size=10):
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        item = words_of(item)
        n = min(size, len(item))
        windows = {tuple(item[i:i + n]) for i in range(len(item) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i:i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(item_id)
    return len(words), len(hit), sorted(str(i) for i in found if i is not None)


def tables(spark):
    rng = random.Random(4)
    prose = lambda n: "".join(rng.choice(STEMS).title() + rng.choice(STEMS) + rng.choice([" ", ", ", ".\n", " - "]) for _ in range(n))
    items = [(i, prose(rng.randint(10, 40))) for i in range(30)]
    items += [(30, "One two three"), (31, "Solo"), (32, ""), (33, None), (34, items[0][1]), (None, items[1][1]), (5, prose(12))]
    texts = [prose(rng.randint(0, 60)) for _ in range(40)]
    for _ in range(60):
        item = rng.choice(items[:30])[1]
        part = item[rng.randint(0, len(item) // 2):] if rng.random() < 0.5 else item
        texts.append(prose(rng.randint(0, 30)) + part + prose(rng.randint(0, 30)))
    texts += [items[3][1] * 3, items[4][1].upper(), "…one, TWO\nthree", "solo", "", None, items[0][1] + "x" * 2_000_000,
              prose(9), " ".join(words_of(items[2][1])[:9]), items[1][1], "word " * 300_000 + items[6][1]]
    docs = [(i, t, 1) for i, t in enumerate(texts)] + [(None, items[2][1], 2), (7, texts[7], 3), (7, items[8][1], 4)]
    return docs, items, (spark.createDataFrame(docs, "doc_id long, text string, n_words int").repartition(3),
                         spark.createDataFrame(items, "item_id long, text string"))


def test_hits_equal_a_word_by_word_search(spark):
    docs, items, (df, benchmark) = tables(spark)
    want = sorted(((i, *search(t, items)) for i, t, _ in docs), key=str)
    for most in (1 << 22, 100):  # one pass over the documents, and several
        out = decontamination.contamination(df, benchmark, most_windows=most).collect()
        assert sorted(((r.doc_id, r.n_words, r.n_hit, list(r["items"])) for r in out), key=str) == want
    assert decontamination.contamination(df.limit(0), benchmark).count() == 0
    clean = decontamination.contamination(df, benchmark.limit(0)).collect()
    assert len(clean) == len(docs) and not any(r.n_hit for r in clean)


def test_passages_are_cut_out(spark):
    docs, items, (df, benchmark) = tables(spark)
    out = decontamination.without_benchmark(df, benchmark, most_hit=1.0)
    assert out.columns == df.columns
    left = {r.n_words * 1000 + (r.doc_id or 0) if r.n_words > 1 else r.doc_id: r.text for r in out.collect()}
    assert len(left) == len(docs)
    for i, text, mark in docs:
        cut = left[mark * 1000 + (i or 0) if mark > 1 else i]
        n, hit, _ = search(text, items)
        assert len(words_of(cut)) == n - hit
        if not hit:
            assert cut == text
    dropped = {r.doc_id for r in decontamination.without_benchmark(df, benchmark, most_hit=0.0).where("n_words = 1").collect()}
    assert dropped == {i for i, t, mark in docs if mark == 1 and not search(t, items)[1]}
