"""Gradient-boosted trees on binned features, fitted in memory on a bounded set of rows.

A fit is one piece of work for one task; many fits (grid points, classes, folds) run as parallel tasks.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

BINS = 16
#: From this many rows on, adding up two columns at once saves more than the larger histogram costs, and a node's sums
#: may come from its parent's less its sibling's. Rounding then decides otherwise between splits of equal gain.
PAIRED_ROWS = 2000


@dataclass
class Booster:
    """Trees as arrays: ``features[t, node]``, ``cuts[t, node]`` (go left when bin <= cut), ``leaves[t, leaf]``."""

    edges: np.ndarray
    start: np.ndarray
    depth: int
    features: list[np.ndarray] = field(default_factory=list)
    cuts: list[np.ndarray] = field(default_factory=list)
    leaves: list[np.ndarray] = field(default_factory=list)

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """One column per class."""
        binned = _binned(x, self.edges)
        scores = np.tile(self.start, (len(x), 1))
        rows, outputs = np.arange(len(x)), len(self.start)
        for t, (feature, cut, leaf) in enumerate(zip(self.features, self.cuts, self.leaves)):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (binned[rows, feature[node]] > cut[node])
            scores[:, t % outputs] += leaf[node - (2 ** self.depth - 1)]
        return _softmax(scores)


def _softmax(scores: np.ndarray) -> np.ndarray:
    if scores.shape[1] == 1:
        p = 1 / (1 + np.exp(-np.clip(scores, -500, 500)))
        return np.hstack([1 - p, p])
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _binned(x: np.ndarray, edges: np.ndarray) -> np.ndarray:
    out = np.empty(x.shape, np.uint8)
    for j in range(x.shape[1]):
        out[:, j] = np.searchsorted(edges[j], x[:, j], "left")
    return out


def fit_booster(x: np.ndarray, y: np.ndarray, classes: int = 2, rounds: int = 100, rate: float = 0.1,
                depth: int = 3, row_share: float = 1.0, column_share: float = 1.0,
                weights: np.ndarray | None = None, l2: float = 1.0, seed: int = 0) -> Booster:
    """Boost ``rounds`` trees (one per class and round; one for two classes) on the logistic or softmax loss."""
    n, width = x.shape
    rng = np.random.default_rng(seed)
    weights = np.ones(n) if weights is None else weights
    edges = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T.copy()
    binned = _binned(x, edges)
    truth = (y == 1)[:, None].astype(float) if classes == 2 else np.eye(classes)[y]
    prior = np.clip(np.average(truth, axis=0, weights=weights), 1e-6, 1 - 1e-6)
    start = np.log(prior / (1 - prior)) if classes == 2 else np.log(prior)
    model = Booster(edges, start, depth)
    scores = np.tile(start, (n, 1))
    for _ in range(rounds):
        p = _softmax(scores)[:, -truth.shape[1]:]
        sampled = rng.random(n) < row_share
        columns = np.sort(rng.permutation(width)[:max(1, round(width * column_share))])
        view = binned[:, columns]
        cells = _cells(view[sampled])
        for c in range(truth.shape[1]):
            gradient, curve = (p[:, c] - truth[:, c]) * weights, np.maximum(p[:, c] * (1 - p[:, c]), 1e-6) * weights
            feature, cut, leaf, node = _tree(view, cells, gradient, curve, sampled, depth, l2)
            model.features.append(columns[feature])
            model.cuts.append(cut)
            model.leaves.append(rate * leaf)
            scores[:, c] += rate * leaf[node]
    return model


def _cells(binned: np.ndarray) -> np.ndarray:
    """The histogram cell of every row in every column, or from ``PAIRED_ROWS`` rows on in every two columns' joint histogram."""
    width = binned.shape[1]
    if len(binned) < PAIRED_ROWS or width == 1:
        return binned + np.arange(width) * BINS
    if width % 2:
        binned = np.hstack([binned, np.zeros((len(binned), 1), binned.dtype)])
    return binned[:, ::2].astype(np.int64) * BINS + binned[:, 1::2] + np.arange((width + 1) // 2) * BINS ** 2


def _histograms(cells: np.ndarray, values: np.ndarray, node: np.ndarray, nodes: np.ndarray, width: int) -> np.ndarray:
    """Sum of each of the ``values`` (kind, row) per bin: (kind, node, column, bin), for the listed ``nodes`` only."""
    rows = np.flatnonzero(np.isin(node, nodes))
    rows = rows[np.argsort(node[rows], kind="stable")]  # one node after the other, so that its cells stay in the cache
    columns = cells.shape[1]
    joint = columns != width
    size = columns * (BINS ** 2 if joint else BINS)
    place = (cells[rows] + (np.searchsorted(nodes, node[rows]) * size)[:, None]).ravel()
    sums = np.stack([np.bincount(place, np.repeat(v[rows], columns), len(nodes) * size) for v in values])
    if joint:
        sums = sums.reshape(len(values), len(nodes), columns, BINS, BINS)
        sums = np.stack([sums.sum(axis=4), sums.sum(axis=3)], axis=3)
    return sums.reshape(len(values), len(nodes), -1, BINS)[:, :, :width]


def _tree(binned: np.ndarray, cells: np.ndarray, gradient: np.ndarray, curve: np.ndarray, sampled: np.ndarray,
          depth: int, l2: float):
    """One tree grown level by level; returns its splits, its leaf values and each row's leaf.

    From ``PAIRED_ROWS`` rows on, only the smaller one of two sibling nodes is added up; the other's sums are the
    parent's less those.
    """
    n, width = binned.shape
    feature, cut = np.zeros(2 ** depth - 1, np.int64), np.full(2 ** depth - 1, BINS, np.int64)
    node, rows = np.zeros(n, np.int64), np.arange(n)
    values = np.stack([gradient[sampled], curve[sampled]])
    parents = above = None
    for level in range(depth):
        nodes, first = 2 ** level, 2 ** level - 1
        own = node[sampled]
        held = np.bincount(own, minlength=nodes)
        busy = np.flatnonzero(held > 1)  # a node of one row has nothing to split
        if not len(busy):
            node = 2 * node
            continue
        if level == 0 or len(cells) < PAIRED_ROWS:
            sums = _histograms(cells, values, own, busy, width)
        else:
            split = np.unique(busy // 2)
            fewer = 2 * split + (held[2 * split + 1] < held[2 * split])
            small = _histograms(cells, values, own, fewer, width)
            at = np.searchsorted(split, busy // 2)
            sums = small[:, at]
            larger = busy != fewer[at]
            sums[:, larger] = above[:, np.searchsorted(parents, busy[larger] // 2)] - sums[:, larger]
        parents, above = busy, sums
        left_g, left_h = sums.astype(np.float32).cumsum(axis=3)
        all_g, all_h = left_g[:, :1, -1:].copy(), left_h[:, :1, -1:].copy() + l2
        gain = left_g * left_g
        left_h += l2
        gain /= left_h
        np.subtract(all_g, left_g, out=left_g)
        left_g *= left_g
        np.subtract(all_h + l2, left_h, out=left_h)
        left_g /= left_h
        gain += left_g
        gain = gain.reshape(len(busy), -1)
        best = gain.argmax(axis=1)
        better = gain[np.arange(len(busy)), best] > (all_g ** 2 / all_h)[:, 0, 0] * (1 + 1e-5) + 1e-9
        feature[first + busy] = best // BINS
        cut[first + busy] = np.where(better, best % BINS, BINS)
        node = 2 * node + (binned[rows, feature[first + node]] > cut[first + node])
    size = 2 ** depth
    leaf = (-np.bincount(node[sampled], gradient[sampled], size)
            / (np.bincount(node[sampled], curve[sampled], size) + l2))
    return feature, cut, leaf, node
