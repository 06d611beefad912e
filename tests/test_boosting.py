"""Histograms of the booster: adding up fewer rows and two columns at once changes no sum."""

from __future__ import annotations

import numpy as np
import pytest

from histoframe.functions import boosting as B


@pytest.mark.parametrize("paired_rows", [1, 10_000])
@pytest.mark.parametrize("width", [1, 4, 5])
def test_histograms_are_the_sums_per_node_column_and_bin(monkeypatch, paired_rows, width):
    monkeypatch.setattr(B, "PAIRED_ROWS", paired_rows)
    rng = np.random.default_rng(3)
    binned = rng.integers(0, B.BINS, (300, width)).astype(np.uint8)
    node, values = rng.integers(0, 4, 300), rng.normal(size=(2, 300))
    got = B._histograms(B._cells(binned), values, node, np.array([1, 3]), width)
    want = [[[[v[(node == at) & (binned[:, c] == b)].sum() for b in range(B.BINS)] for c in range(width)]
             for at in (1, 3)] for v in values]
    assert np.allclose(got, want)


def test_a_level_adds_up_at_most_half_of_the_rows(monkeypatch):
    monkeypatch.setattr(B, "PAIRED_ROWS", 1)
    rng = np.random.default_rng(4)
    x = rng.random((400, 6))
    seen, histograms = [], B._histograms

    def counted(cells, values, node, nodes, width):
        seen.append(np.isin(node, nodes).sum())
        return histograms(cells, values, node, nodes, width)

    monkeypatch.setattr(B, "_histograms", counted)
    B.fit_booster(x, (x[:, 0] + x[:, 1] > 1).astype(int), rounds=1, depth=4)
    assert seen[0] == 400 and len(seen) == 4 and max(seen[1:]) <= 200
