"""Growing the trees: what a fit counts, and that halves found by subtraction are right."""

from __future__ import annotations

import numpy as np

from shelfcast.operators import boosting

SETTINGS = {"maxIter": 12, "stepSize": 0.3, "maxDepth": 4, "featureShare": 1.0, "minInstancesPerNode": 5, "maxBins": 16, "seed": 1}
ROWS = 4000


def _columns() -> list[np.ndarray]:
    """Made-up demand: three numeric features, a category, the target and a weight."""
    random = np.random.default_rng(3)
    a, b, c = random.normal(size=(3, ROWS))
    category = random.integers(0, 5, ROWS)
    target = 0.5 * (a > 0) + 0.3 * (b > 0.5) * (category % 2) + 0.05 * c
    return [x.astype(np.float32) for x in (a, b, c, category, target, 1 + category)]


def test_a_fit_counts_a_part_of_the_rows_at_each_level(monkeypatch):
    counted, plain = [], np.bincount
    monkeypatch.setattr(boosting.np, "bincount", lambda x, *a, **k: counted.append(len(x)) or plain(x, *a, **k))
    boosting._fit(_columns(), 5, SETTINGS)
    pairs_of_features, levels = 2, SETTINGS["maxDepth"]
    assert sum(counted) < 0.7 * ROWS * pairs_of_features * levels * SETTINGS["maxIter"]


def test_every_split_and_leaf_follows_from_the_rows_it_holds(monkeypatch):
    monkeypatch.setattr(boosting, "BLOCK_ROWS", 1500)
    columns = _columns()
    *x, target, weight = (c.copy() for c in columns)
    trees = boosting._fit(columns, 5, SETTINGS)
    codes = boosting._codes(x, trees.edges, 16)
    fitted = np.zeros(ROWS)
    for feature, right, value in zip(trees.feature, trees.right, trees.value):
        node, above = np.zeros(ROWS, np.int64), target > fitted
        for nodes in (1, 2, 4, 8):
            counts = np.zeros((nodes, 2, 4, 16), np.int64)
            for f in range(4):
                np.add.at(counts, (node, above.astype(int), f, codes[:, f]), 1)
            best, bins, _ = boosting._best_splits(counts, np.ones(4, bool), SETTINGS["minInstancesPerNode"])
            assert np.array_equal(best, feature[nodes - 1:2 * nodes - 1]) and np.array_equal(bins, right[nodes - 1:2 * nodes - 1])
            node = boosting._descend(node, codes, best, bins)
        for leaf in np.unique(node):
            rest, w = (target - fitted)[node == leaf], weight[node == leaf]
            middle = value[leaf] / SETTINGS["stepSize"]
            cell = 2 * boosting.REACH / boosting.CELLS
            assert w[rest < middle - cell].sum() <= w.sum() / 2 and w[rest > middle + cell].sum() <= w.sum() / 2
        fitted += value[node]
