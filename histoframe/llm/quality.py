"""Quality classifier: naive Bayes support vectors over n-gram indicators.

Whether an n-gram occurs in a text is scaled by how much more often it does in good texts than in bad ones
(the log-count ratio of naive Bayes). A linear model with hinge loss is fitted to these features by dual
coordinate descent, and its margin is turned into a probability on folds that it was not fitted to.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .labelled import class_sizes, labelled_sample

BITS = 16
BUCKETS = 1 << BITS
#: Words in a row for which it is noted which repeat the word before.
ECHO = 6


def indicators(text: str | None) -> np.ndarray:
    """Which n-grams occur in a text, as sorted bucket numbers.

    Runs of one to three bytes, and runs of six words as the pattern of which repeat the word before.
    """
    text = text or ""
    b = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    present = np.zeros(BUCKETS, bool)
    present[b + 1] = True
    if len(b) > 1:
        two = b[:-1] << np.uint32(8) | b[1:]
        present[(two * np.uint32(0x9E3779B1) >> np.uint32(32 - BITS))] = True
        present[((two[:-1] << np.uint32(8) | b[2:]) + np.uint32(1 << 25)) * np.uint32(0x85EBCA6B) >> np.uint32(32 - BITS)] = True
    words = text.split()
    same = np.array([x == y for x, y in zip(words, words[1:])], np.uint32)
    if len(same) >= ECHO:
        runs = sum(same[i:len(same) - ECHO + 1 + i] << np.uint32(i) for i in range(ECHO))
        present[BUCKETS - 64 + runs] = True
    return np.flatnonzero(present).astype(np.int32)


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def score(self, found: np.ndarray) -> float:
        """Probability that a text with these n-grams is good."""
        return float(_logistic(self.slope * _margin(found, self.weights, self.bias) + self.offset))


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def _margin(found: np.ndarray, weights: np.ndarray, bias: float) -> float:
    return float(weights[found].sum() / np.sqrt(max(1, len(found)))) + bias


def _fit(rows: list[np.ndarray], y: np.ndarray, cost: float = 1.0, epochs: int = 12) -> tuple[np.ndarray, float]:
    """Weights per n-gram and bias; ``y`` is 0 or 1."""
    counts = [np.bincount(np.concatenate([r for r, c in zip(rows, y) if c == k]), minlength=BUCKETS) + 1.0 for k in (0, 1)]
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    values = [ratio[r] / np.sqrt(max(1, len(r))) for r in rows]
    sign = np.where(y == 1, 1.0, -1.0)
    limit = cost * len(y) / (2 * np.where(y == 1, (y == 1).sum(), (y == 0).sum()))
    square = np.array([v @ v for v in values]) + 1
    w, bias, alpha = np.zeros(BUCKETS), 0.0, np.zeros(len(y))
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for i in rng.permutation(len(y)):
            slope = sign[i] * (w[rows[i]] @ values[i] + bias) - 1
            new = min(max(alpha[i] - slope / square[i], 0.0), limit[i])
            if new != alpha[i]:
                step = (new - alpha[i]) * sign[i]
                w[rows[i]] += step * values[i]
                bias += step
                alpha[i] = new
    return w * ratio, bias


def fit_rows(rows: list[np.ndarray], y: np.ndarray, sizes: tuple[int, int], folds: int = 3) -> QualityModel:
    """Fit to the n-grams and labels of a sample; ``sizes`` are the classes' sizes among all labelled rows."""
    share = (sizes[1] + 0.5) / (sum(sizes) + 1)
    if min((y == 0).sum(), (y == 1).sum()) < folds:
        return QualityModel(np.zeros(BUCKETS), 0.0, 0.0, float(np.log(share / (1 - share))))
    fold = np.zeros(len(y), int)
    for c in (0, 1):
        fold[y == c] = np.arange((y == c).sum()) % folds
    margins = np.zeros(len(y))
    for k in range(folds):
        w, b = _fit([r for r, f in zip(rows, fold) if f != k], y[fold != k])
        margins[fold == k] = [_margin(r, w, b) for r, f in zip(rows, fold) if f == k]
    weight = np.where(y == 1, share / (y == 1).mean(), (1 - share) / (y == 0).mean())
    slope, offset = 1.0, 0.0
    target = np.where(y == 1, ((y == 1).sum() + 1) / ((y == 1).sum() + 2), 1 / ((y == 0).sum() + 2))
    x = np.stack([margins, np.ones(len(y))], axis=1)
    for _ in range(50):  # Newton steps on the logistic loss
        p = _logistic(slope * margins + offset)
        hessian = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, x.T @ (weight * (p - target)) + 1e-3 * np.array([slope, 0.0]))
        slope, offset = slope - np.clip(step[0], -2, 2), offset - np.clip(step[1], -2, 2)
    return QualityModel(*_fit(rows, y), slope, offset)


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = 3000) -> QualityModel:
    """Fit on at most ``per_class`` labelled documents of either class (doc_id, quality 0 or 1).

    Without documents of both classes, every text gets the share of good labels as its score.
    """
    ship_package(docs.sparkSession)
    found = F.pandas_udf(lambda texts: texts.map(lambda t: indicators(t).tobytes()), "binary")
    sample = (labelled_sample(docs, labels, "quality", per_class).select("doc_id", "label", found("text").alias("found"))
              .toPandas().sort_values("doc_id"))
    rows = [np.frombuffer(r, np.int32) for r in sample["found"]]
    return fit_rows(rows, sample["label"].to_numpy(int), class_sizes(labels, "quality"))


def quality_score(docs: DataFrame, model: QualityModel) -> Callable[[str], Column]:
    """A column function: the score of a text column. Null and empty texts get a score too."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: shared.value.score(indicators(t))).astype(float)

    return F.pandas_udf(score, "double")
