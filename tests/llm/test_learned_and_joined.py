"""Classifiers on held-out rows, joins and searches against brute force, encoders on round trips. All rows are made up here."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from histoframe.llm import hash_forest, jaccard_join, pieces, quality, toxicity
from histoframe.llm.components import connected

WORDS = [a + b for a in ("ba", "lo", "mi", "tre", "sun", "ko", "pla") for b in ("ren", "do", "st", "la", "vig", "ma")]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def groups(texts):
    """Component of each text by comparing all pairs of shingle sets."""
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, x in enumerate(sets):
        for j in range(i):
            if x and sets[j] and 100 * len(x & sets[j]) >= 75 * len(x | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(s), find(i)) for i, s in enumerate(sets)}


def test_similar_groups_against_all_pairs(spark):
    rng = random.Random(5)
    texts = [prose(rng, rng.randint(1, 80)) for _ in range(60)]
    passage = prose(rng, 40)
    for _ in range(60):  # copies of copies, edited a little or a lot
        words = rng.choice(texts).split()
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = rng.choice(WORDS)
        texts.append(" ".join(words[:rng.randint(len(words) * 3 // 4, len(words))] or words))
    texts += [passage + " " + prose(rng, n) for n in (1, 2, 4, 8, 12, 30, 60)] + [passage] * 5
    texts += ["", None, " \n", "one", "ONE", "a b", "b a", "same word " * 2000]
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, set string, size int")
    out = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_groups(df).collect()}
    assert out == groups(texts)
    assert jaccard_join.similar_groups(df.limit(0)).count() == 0


@pytest.mark.parametrize("by_shingle", [4096, 10])
def test_similar_groups_in_a_large_group_of_edited_copies(spark, monkeypatch, by_shingle):
    """Most copies are too far from the most central ones, and some link only to others of their kind."""
    monkeypatch.setattr(jaccard_join, "BY_SHINGLE", by_shingle)
    monkeypatch.setattr(jaccard_join, "BLOCK", 50)
    rng = random.Random(7)
    base = prose(rng, 120).split()
    texts = []
    for i in range(400):
        words = list(base)
        for _ in range(i % 6):
            words[rng.randrange(len(words))] = f"edit{i}x{rng.random()}"
        texts.append(" ".join(words))
    # Rows without an id link others, and one id may stand for several texts.
    texts = [(i, t) for i, t in enumerate(texts)] + [(None, texts[3]), (5, prose(rng, 50)), (900, prose(rng, 50))]
    texts += [(None, texts[-1][1] + " end"), (None, prose(rng, 50))]
    df = spark.createDataFrame(texts, "doc_id long, text string").repartition(4)
    out = jaccard_join.similar_groups(df).collect()
    want = groups([t for _, t in texts])
    lowest = {}
    for i, (_, root) in want.items():
        lowest[root] = min((x for x in (lowest.get(root), texts[i][0]) if x is not None), default=None)
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in out), key=str) == sorted(
        ((texts[i][0], n, lowest[root]) for i, (n, root) in want.items()), key=str)


def test_sets_around_a_large_component_meet_in_blocks(spark, monkeypatch):
    """Edited copies that are outside the largest component make no rows with each other by shared shingles."""
    monkeypatch.setattr(jaccard_join, "BY_SHINGLE", 10)
    between, found = jaccard_join._between, []

    def counted(*tables):
        by_shingle, in_blocks = between(*tables)
        found.append((by_shingle.count(), in_blocks.count()))
        return by_shingle, in_blocks

    monkeypatch.setattr(jaccard_join, "_between", counted)
    rng = random.Random(7)
    base = prose(rng, 120).split()
    texts = []
    for i in range(200):
        words = list(base)
        for _ in range(i % 6):
            words[rng.randrange(len(words))] = f"edit{i}x{rng.random()}"
        texts.append(" ".join(words))
    out = jaccard_join.similar_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in out} == groups(texts)
    [(by_shingle, in_blocks)] = found
    assert by_shingle == 0 and in_blocks > 0


def test_one_row_of_each_group_stays(spark):
    rng = random.Random(6)
    a, b, c, d, e = (prose(rng, 60) for _ in range(5))
    rows = [(7, a), (7, a), (7, a), (3, a + " end"), (None, a), (None, b), (None, b + " end"), (None, b), (5, c), (5, d), (None, e), (9, e),
            (11, ""), (12, None), (None, "")]
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, source string")
    out = corpus_pipeline.distinct_documents(spark, df, "")
    assert out.columns == df.columns
    kept = [(r.doc_id, r.text) for r in out.collect()]
    bs = [row for row in kept if row in ((None, b), (None, b + " end"))]
    assert len(bs) == 1
    kept.remove(bs[0])
    assert sorted(kept, key=str) == sorted([(3, a + " end"), (5, c), (5, d), (9, e), (11, ""), (12, None), (None, "")], key=str)


def test_components_of_long_chains(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, 101), (200, 200), (101, 99)]
    out = {r.node: r.root for r in connected(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert out == {**{i: 0 for i in range(1, 51)}, 100: 99, 101: 99}


def test_nearest_vectors_against_brute_force(spark):
    rng = np.random.default_rng(3)
    x = rng.standard_normal((3000, 16)).astype(np.float32)
    x[500:900] = x[0]  # one vector, many times
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    rows += [(9001, None, 0), (9002, [0.0] * 16, 0), (9003, [float("nan")] * 16, 0), (9004, [None] + [1.0] * 15, 0), (9020, [1.0], 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int")
    out = {}
    for r in hash_forest.nearest(df, df.where("vec_id % 20 = 0"), k=5, trees=24, candidates=12_000).collect():
        out.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    hits, x = 0, x.astype(float)
    for q in range(0, 3000, 20):
        s = (x * x[q]).sum(axis=1)
        s[q] = -np.inf
        best = np.lexsort((np.arange(3000), -s))[:5]
        hits += len(set(best) & {v for v, _ in out[q].values()})
        assert all(abs(s[v] - score) < 1e-9 for v, score in out[q].values())
    assert hits >= 0.9 * 5 * 150 and len(out) == 150
    assert [out[0][i][0] for i in range(1, 6)] == [500, 501, 502, 503, 504]
    assert hash_forest.nearest(df.limit(0), df.limit(0)).count() == 0


def test_nearest_vectors_of_uneven_length_and_repeated_rows(spark):
    rng = np.random.default_rng(4)
    x = rng.standard_normal((4000, 32)) * np.exp(rng.standard_normal((4000, 1)))
    once = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    rows = once.union(once)
    out = {}
    for r in hash_forest.nearest(rows, rows.where("vec_id % 20 = 0"), k=10).collect():
        out.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q, found in out.items():
        score = x @ x[q]
        score[q] = -np.inf
        assert len(found) == len(set(found)) == 10
        hits += len(set(np.argsort(-score)[:10]) & set(found))
    assert len(out) == 200 and hits >= 0.95 * 2000


def labelled(spark, texts, y, name):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, label string")
    return docs, spark.createDataFrame([(i, int(v)) for i, v in enumerate(y) if i % 3], f"doc_id long, {name} int")


@pytest.mark.parametrize("kind", ["quality", "toxic"])
def test_classifiers_on_held_out_rows(spark, kind):
    rng = random.Random(8)
    texts, y = [], []
    for i in range(300):
        text, odd = prose(rng, rng.randint(20, 60)), i % 5 == 0
        if odd:  # made-up junk, or a made-up insult that no lexicon knows
            text = text.replace(" ", "### ") if kind == "quality" else text + " you grobulent" + rng.choice(["er", "ing", ""]) + " fool"
        texts.append(text)
        y.append(odd if kind == "toxic" else not odd)
    texts += ["", None, "word " * 20_000]
    docs, labels = labelled(spark, texts, y + [kind == "quality"] * 3, kind)
    if kind == "quality":
        score = quality.quality_score(docs, quality.fit_quality(docs, labels))
        empty = quality.quality_score(docs, quality.fit_quality(docs, labels.limit(0)))
    else:
        score = toxicity.toxicity_score(docs, toxicity.fit_toxicity(docs, labels))
        empty = toxicity.toxicity_score(docs, toxicity.fit_toxicity(docs, labels.limit(0)))
    out = {r.doc_id: r.s for r in docs.select("doc_id", score("text").alias("s")).collect()}
    assert len(out) == 303 and all(0 <= s <= 1 for s in out.values())
    held_out = [i for i in range(300) if i % 3 == 0]
    assert sum((out[i] >= 0.5) == y[i] for i in held_out) >= 0.97 * len(held_out)
    assert {r.s for r in docs.select(empty("text").alias("s")).collect()} == {0.5}


def test_pieces_equal_the_models_own_encoder(spark):
    from sentencepiece import SentencePieceProcessor
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ["Hello, world!  two  blanks \n\n and\ttabs ", " ", "", "é漢字😀 ▁ x", "a" * 500, "<s>not control</s>", "x ▁▁ y",
             "The quick brown fox " * 50, "naïve café — “quoted”", "1234567890", "字" * 300]
    df = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None])], "doc_id long, text string")
    out = {r.doc_id: r for r in pieces.encode_documents(df, pieces.read_model()).collect()}
    model = SentencePieceProcessor(model_file=path)
    for i, text in enumerate(texts):
        assert list(out[i].pieces) == model.encode(text), text
        assert out[i].restored or "▁" in text  # the model writes blanks as this sign
    assert out[len(texts)].n_pieces == 0


def test_viterbi_finds_the_best_path():
    names = ["<unk>", "<s>", "</s>", "▁", "a", "b", "ab", "▁a", "aba", "ba"]
    scores = [0, 0, 0, -3.0, -2.5, -2.0, -2.2, -2.6, -9.5, -3.5]
    table = pieces.PieceTable(names, scores, merges=False)

    def best(word):
        options = [(sum(scores[i] for i in path), path) for path in splits(word)]
        return max(options, default=(0, []))[0]

    def splits(word):
        if not word:
            yield []
        for i in range(1, len(word) + 1):
            if word[:i] in table.ids:
                yield from ([table.ids[word[:i]], *rest] for rest in splits(word[i:]))

    for text in ("a", "ab", "abab", "aabba", "bababab"):
        found = table.encode(text)
        assert table.decode(found) == text
        assert abs(sum(scores[i] for i in found) - best("▁" + text)) < 1e-9
