"""Toxicity by gradient-boosted trees over dense features, with isotonic calibration.

Features: how densely a text uses words of a lexicon, alone and close to second-person words, and its
rates of capitals, punctuation and disguised words. The lexicon starts from a few English insults and
is learned for the rest: stems that labelled toxic texts hold far more often than others. A text that
the trees are fitted to is measured with a lexicon learned without it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.boosting import Booster, fit_booster
from ..session import ship_package
from .common import stored
from .labelled import class_sizes, labelled_sample

#: English insults that are in every lexicon.
INSULTS = ("idiot", "moron", "stupid", "scum", "loser", "worthless", "pathetic", "disgusting", "trash", "bastard",
           "bitch", "asshole", "retard", "imbecile", "fuck", "shit")
#: Words that address someone, in English, German, French and Spanish.
ADDRESS = frozenset("you your yours youre u ur du dich dir dein deine ihr euch sie tu toi te vous ton ta tes votre vos "
                    "tú ti tus usted ustedes vosotros".split())
STEMS = (4, 5, 6, 8)
NEAR = 5
LEXICON = 20_000
WORD = re.compile(r"\w+(?:[*@$!#'’]\w+)*")
CAPITAL = re.compile("[A-ZÀ-Þ]")
PLAIN = str.maketrans("013457@$!", "oieastasi")
FOLDS = 3
#: Words whose marks a task keeps; when there are more, it starts anew.
REMEMBERED = 300_000


def _words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def _keys(word: str) -> set[str]:
    """A word and its stems; a stem ends in a star."""
    return {word, *(word[:n] + "*" for n in STEMS if len(word) >= n)}


def counting_keys(word: str) -> set[str]:
    """The words and stems of a lexicon that a lower-case word counts for; a disguised word counts for the plain one."""
    if word.isalpha() or word.isdigit():
        return _keys(word)
    return _keys(word) | {word.translate(PLAIN).replace("*", "")}


def _lexicons(sample: DataFrame, sizes: dict[tuple[int, int], int]) -> list[dict[str, float]]:
    """Learned words and stems of toxic texts: without each fold of the sample in turn, and last of all folds.

    Weights are careful estimates of the log odds, above 0. ``sizes`` has the texts per label and fold.
    """
    keys = F.pandas_udf(lambda texts: texts.map(
        lambda t: sorted(set().union(*map(_keys, set(_words((t or "").lower())))))), "array<string>")
    count = lambda c, k: F.count_if((F.col("label") == c) & (F.col("fold") == k)).alias(f"n_{c}_{k}")
    counts = stored(sample.select("label", "fold", F.explode(keys("text")).alias("key")).groupBy("key")
                    .agg(*[count(c, k) for c in (0, 1) for k in range(FOLDS)])
                    .where(sum(F.col(f"n_1_{k}") for k in range(FOLDS)) > 1), "toxic-words")
    found = []
    for left_out in (*range(FOLDS), None):
        folds = [k for k in range(FOLDS) if k != left_out]
        clean, toxic = (sum(F.col(f"n_{c}_{k}") for k in folds) for c in (0, 1))
        of_clean, of_toxic = (max(1, sum(sizes.get((c, k), 0) for k in folds)) for c in (0, 1))
        odds = F.ln((toxic + 0.5) / of_toxic) - F.ln((clean + 0.5) / of_clean)
        sure = odds - 1.5 * F.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5))
        strongest = (counts.where(toxic > 1).select("key", sure.alias("sure")).where("sure > 0")
                     .orderBy(F.desc("sure"), "key").limit(LEXICON))
        found.append({row.key: row.sure for row in strongest.collect()})
    return found


class Marks(dict):
    """What is known of each lower-case word: (weight in the lexicon, addresses someone, disguised), or () if plain."""

    def __init__(self, learned: dict[str, float], struck: frozenset[str] = frozenset()):
        super().__init__()
        self.learned, self.struck = learned, struck
        self.lexicon = learned | {w: max(5.0, learned.get(w, 0)) for w in INSULTS}

    def __reduce__(self):
        return Marks, (self.learned, self.struck)

    def __missing__(self, word: str) -> tuple:
        keys = counting_keys(word)
        weight = max(self.lexicon.get(k, 0.0) for k in keys)
        found = (weight, word in ADDRESS, not word.isalnum())
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = found = found if any(found) and keys.isdisjoint(self.struck) else ()
        return found


def features(text: str | None, marks: Marks) -> list[float]:
    """The dense features of a text; all 0 for one without words."""
    words = _words((text or "").lower())
    if not words:
        return [0.0] * 12
    n = len(words)
    marked = [(i, m) for i, m in enumerate(map(marks.__getitem__, words)) if m]
    hits = [(i, m[0]) for i, m in marked if m[0] > 0]
    addressed = [i for i, m in marked if m[1]]
    strong = sum(w > 2 for _, w in hits)
    top = sorted((w for _, w in hits), reverse=True)[:3] + [0.0] * 3
    close = 0
    if addressed and hits:
        at = np.array(addressed)
        close = sum(bool((np.abs(at - i) <= NEAR).any()) for i, _ in hits)
    signs = len(text) - sum(map(len, words)) - text.count(" ")
    return [sum(w for _, w in hits) / n, strong / n, float(np.log1p(strong)), top[0], top[1], top[2],
            close / n, len(addressed) / n, len(CAPITAL.findall(text)) / len(text), signs / len(text),
            sum(m[2] for _, m in marked) / n, float(np.log1p(n))]


def isotonic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Knots of the non-decreasing step curve closest to ``y`` over ``x``."""
    order = np.argsort(x, kind="stable")
    blocks: list[list[float]] = []
    for at, value, w in zip(x[order], y[order], weight[order]):
        blocks.append([value, w, at, at])
        while len(blocks) > 1 and (blocks[-2][0] >= blocks[-1][0] or blocks[-2][3] == blocks[-1][2]):
            value, w, first, last = blocks.pop()
            before = blocks[-1]
            blocks[-1] = [(before[0] * before[1] + value * w) / (before[1] + w), before[1] + w, before[2], last]
    return (np.array([b[i] for b in blocks for i in (2, 3)]), np.array([b[0] for b in blocks for _ in (2, 3)]))


@dataclass
class ToxicityModel:
    marks: Marks
    trees: Booster | None
    knots: np.ndarray
    levels: np.ndarray

    def score(self, texts: list[str | None]) -> np.ndarray:
        if self.trees is None or not len(texts):
            return np.full(len(texts), self.levels[0])
        raw = self.trees.probabilities(np.array([features(t, self.marks) for t in texts]))[:, 1]
        # A little of the raw score keeps texts of one calibrated level in order.
        return 0.98 * np.interp(raw, self.knots, self.levels) + 0.02 * raw


def _sample(docs: DataFrame, labels: DataFrame, per_class: int) -> tuple[DataFrame, dict[tuple[int, int], int]]:
    """Labelled texts dealt to folds, and how many there are per label and fold."""
    in_class = Window.partitionBy("label").orderBy("doc_id")
    sample = stored(labelled_sample(docs, labels, "toxic", per_class)
                    .withColumn("fold", (F.row_number().over(in_class) - 1) % FOLDS), "toxic-sample")
    return sample, {(r.label, r.fold): r["count"] for r in sample.groupBy("label", "fold").count().collect()}


def _enough(sizes: dict[tuple[int, int], int]) -> bool:
    """Whether every fold has texts of both classes."""
    return len(sizes) == 2 * FOLDS


def learned_stems(docs: DataFrame, labels: DataFrame, per_class: int = 2000) -> dict[str, float]:
    """The words and stems (these end in a star) that the classifier learns, with their weights."""
    ship_package(docs.sparkSession)
    sample, sizes = _sample(docs, labels, per_class)
    return _lexicons(sample, sizes)[-1] if _enough(sizes) else {}


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 2000, struck: Iterable[str] = ()) -> ToxicityModel:
    """Fit on at most ``per_class`` labelled documents of either class (doc_id, toxic 0 or 1).

    Words that count for a ``struck`` stem are ignored. With fewer than three documents of a class, every text gets
    the share of toxic labels as its score. Texts are measured in tasks; only their features reach the driver.
    """
    spark = docs.sparkSession
    ship_package(spark)
    all_sizes = class_sizes(labels, "toxic")
    share = (all_sizes[1] + 0.5) / (sum(all_sizes) + 1)
    sample, sizes = _sample(docs, labels, per_class)
    if not _enough(sizes):
        return ToxicityModel(Marks({}), None, np.zeros(1), np.array([share]))
    marks = [Marks(learned, frozenset(s.lower() for s in struck)) for learned in _lexicons(sample, sizes)]
    shared = spark.sparkContext.broadcast(marks)
    measured = F.pandas_udf(lambda texts, folds: pd.Series(
        [features(t, shared.value[k]) for t, k in zip(texts, folds)], dtype=object), "array<double>")
    rows = sample.select("doc_id", "label", "fold", measured("text", "fold").alias("x")).toPandas().sort_values("doc_id")
    x, y, fold = np.array(list(rows["x"])), rows["label"].to_numpy(int), rows["fold"].to_numpy(int)
    weight = np.where(y == 1, share / (y == 1).mean(), (1 - share) / (y == 0).mean())
    fit = lambda some: fit_booster(x[some], y[some], rounds=80, depth=3, weights=weight[some], row_share=0.8)
    raw = np.zeros(len(y))
    for k in range(FOLDS):
        raw[fold == k] = fit(fold != k).probabilities(x[fold == k])[:, 1]
    return ToxicityModel(marks[-1], fit(np.full(len(y), True)), *isotonic(raw, y.astype(float), weight))


def toxicity_score(docs: DataFrame, model: ToxicityModel) -> Callable[[str], Column]:
    """A column function: the score of a text column. Null and empty texts get a score too."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(list(texts)), dtype=float)

    return F.pandas_udf(score, "double")
