"""Gradient-boosted trees with absolute error, fitted side by side on shares of the rows.

Each partition is one share: its task codes the rows into a few bins per
feature and grows all the trees from counts of rows per tree node, bin and
sign of the residual. Counts are whole numbers, so a fit does not depend on
the order of the rows. The forecast is the mean over the shares.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

#: Rows that are counted at once, few enough for the processor's cache.
BLOCK_ROWS = 1 << 17
#: A leaf's median residual is read from a grid of so many cells over -REACH to REACH; later trees make up for one beyond.
CELLS, REACH = 1024, 2.0


@dataclass
class Trees:
    """Trees of equal depth. The split of a node is the set of its feature's bins that go right."""

    edges: list[np.ndarray]
    feature: np.ndarray  # tree, node (level by level)
    right: np.ndarray  # tree, node, bin
    value: np.ndarray  # tree, leaf
    gain: np.ndarray  # feature

    def predict(self, columns: list[np.ndarray]) -> np.ndarray:
        codes = _codes(columns, self.edges, self.right.shape[2])
        total = np.zeros(len(codes))
        for feature, right, value in zip(self.feature, self.right, self.value):
            node = np.zeros(len(codes), np.int64)
            for nodes in (1 << d for d in range(value.size.bit_length() - 1)):
                node = _descend(node, codes, feature[nodes - 1:2 * nodes - 1], right[nodes - 1:2 * nodes - 1])
            total += value[node]
        return total


def _codes(columns: list[np.ndarray], edges: list[np.ndarray], bins: int) -> np.ndarray:
    """Bin of every value, one row per row. The last column is a category and its own bin."""
    coded = [np.searchsorted(e, c) for e, c in zip(edges, columns)] + [columns[-1]]
    return np.column_stack([c.astype(np.uint8 if bins <= 256 else np.int32) for c in coded])


def _descend(node: np.ndarray, codes: np.ndarray, feature: np.ndarray, right: np.ndarray) -> np.ndarray:
    code = codes.ravel()[np.arange(0, codes.size, codes.shape[1]) + feature[node]]
    return node * 2 + right.ravel()[node * right.shape[1] + code]


class _Block:
    """Some of a task's rows, each with its node of the tree at hand.

    Two features and the sign of the residual share a cell, so one count serves all three.
    """

    def __init__(self, codes: np.ndarray, sizes: list[int], target: np.ndarray, weight: np.ndarray):
        self.codes, self.target, self.weight = np.ascontiguousarray(codes.T), target, weight
        self.cells = np.empty((len(codes), len(sizes) // 2), np.int32)
        start = 0
        for i in range(0, len(sizes), 2):
            self.cells[:, i // 2] = start + (codes[:, i].astype(np.int32) * sizes[i + 1] + codes[:, i + 1]) * 2
            start += sizes[i] * sizes[i + 1] * 2
        self.fitted = np.zeros(len(target))
        self.above = np.zeros(len(target), bool)

    def start_tree(self, counts: np.ndarray) -> None:
        """Bring the counts of all rows up to date: few residuals change their sign from tree to tree."""
        above = self.target > self.fitted
        moved = np.flatnonzero(above != self.above)
        cells = self.cells.take(moved, 0)
        counts -= np.bincount(cells.ravel(), minlength=len(counts))
        cells ^= 1
        counts += np.bincount(cells.ravel(), minlength=len(counts))
        self.cells[moved] = cells
        self.above = above
        self.node = np.zeros(len(above), np.uint16)

    def split(self, feature: np.ndarray, right: np.ndarray) -> None:
        """Send each row to the left or right half of its node, in plain passes over all rows."""
        goes = np.zeros(len(self.node), bool)
        for node, (f, bins) in enumerate(zip(feature, right)):
            first = int(bins.argmax())
            if bins[first]:
                goes |= (self.node == node) & (self.codes[f] >= first if bins[first:].all() else bins[self.codes[f]])
        self.node = self.node * 2 + goes

    def count(self, nodes: np.ndarray, counts: np.ndarray) -> None:
        for node, found in zip(nodes.tolist(), counts):
            found += np.bincount(self.cells.take(np.flatnonzero(self.node == node), 0).ravel(), minlength=len(found))

    def residuals(self, leaves: int) -> np.ndarray:
        cell = np.clip((self.target - self.fitted + REACH) * (CELLS / (2 * REACH)), 0, CELLS - 1).astype(np.int64)
        cell += self.node.astype(np.int64) * CELLS
        return np.bincount(cell, weights=self.weight, minlength=leaves * CELLS)


def _by_feature(cells: np.ndarray, sizes: list[int]) -> np.ndarray:
    """Counts by node, sign, feature and bin from those by cell."""
    counts = np.zeros((len(cells), 2, len(sizes), max(sizes)), np.int64)
    start = 0
    for i in range(0, len(sizes), 2):
        end = start + sizes[i] * sizes[i + 1] * 2
        found = cells[:, start:end].reshape(-1, sizes[i], sizes[i + 1], 2)
        counts[:, :, i, :sizes[i]] = found.sum(2).swapaxes(1, 2)
        counts[:, :, i + 1, :sizes[i + 1]] = found.sum(1).swapaxes(1, 2)
        start = end
    return counts


def _best_splits(counts: np.ndarray, usable: np.ndarray, least_rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature, bins going right and gain per node, from counts by node, sign, feature and bin.

    The gain is the fall of the signs' squared error. Categories are tried in
    the order of their mean sign. A node without a useful split sends all left.
    """
    nodes, _, features, bins = counts.shape
    rows, signs = counts.sum(1), counts[:, 1] - counts[:, 0]
    order = np.tile(np.arange(bins), (nodes, features, 1))
    order[:, -1] = np.argsort(np.where(rows[:, -1] > 0, signs[:, -1] / np.maximum(rows[:, -1], 1), 2), axis=1, kind="stable")
    n, s = (np.take_along_axis(x, order, 2).cumsum(2).astype(float) for x in (rows, signs))
    all_n, all_s = n[:, :, -1:], s[:, :, -1:]
    gain = s ** 2 / np.maximum(n, 1) + (all_s - s) ** 2 / np.maximum(all_n - n, 1) - all_s ** 2 / np.maximum(all_n, 1)
    gain = np.where((n >= least_rows) & (all_n - n >= least_rows) & usable[:, None], gain, 0).reshape(nodes, -1)
    best = gain.argmax(1)
    feature, cut = np.divmod(best, bins)
    most = gain[np.arange(nodes), best]
    right = np.zeros((nodes, bins), bool)
    np.put_along_axis(right, order[np.arange(nodes), feature], (np.arange(bins) > cut[:, None]) & (most > 1e-9)[:, None], 1)
    return feature, right, most


def _medians(weights: np.ndarray) -> np.ndarray:
    """Weighted median per leaf, from the weights in each cell of the residual grid."""
    upto = weights.cumsum(1)
    half = upto[:, -1] / 2
    cell = (upto < half[:, None]).sum(1)
    leaf = np.arange(len(weights))
    inside = (half - upto[leaf, cell] + weights[leaf, cell]) / np.maximum(weights[leaf, cell], 1)
    return np.where(half > 0, (cell + inside) * (2 * REACH / CELLS) - REACH, 0.0)


def _fit(columns: list[np.ndarray], categories: int, settings: dict) -> Trees:
    """Fit on columns of numeric features, category, target and weight."""
    limits = np.arange(1, settings["maxBins"]) / settings["maxBins"]
    edges = [np.unique(np.quantile(c, limits, method="nearest")) for c in columns[:-3]]
    features, depth = len(edges) + 1, settings["maxDepth"]
    sizes = [settings["maxBins"]] * len(edges) + [categories]
    bins = max(sizes)
    blocks = []
    for at in range(0, len(columns[0]), BLOCK_ROWS):
        *x, target, weight = (c[at:at + BLOCK_ROWS] for c in columns)
        blocks.append(_Block(_codes(x, edges, bins), sizes, target, weight))
    columns.clear()

    random = np.random.default_rng(settings["seed"])
    trees = settings["maxIter"]
    out = Trees(edges, np.zeros((trees, 2 ** depth - 1), np.int64), np.zeros((trees, 2 ** depth - 1, bins), bool), np.zeros((trees, 2 ** depth)), np.zeros(features))

    cells = sum(sizes[i] * sizes[i + 1] * 2 for i in range(0, features, 2))
    everything = sum(np.bincount(b.cells.ravel(), minlength=cells) for b in blocks)
    for tree in range(trees):
        usable = np.zeros(features, bool)
        usable[random.permutation(features)[:int(np.ceil(settings["featureShare"] * features))]] = True
        for b in blocks:
            b.start_tree(everything)
        counts = _by_feature(everything[None], sizes)
        for nodes in (1 << d for d in range(depth)):
            feature, right, gain = _best_splits(counts, usable, settings["minInstancesPerNode"])
            out.feature[tree, nodes - 1:2 * nodes - 1], out.right[tree, nodes - 1:2 * nodes - 1] = feature, right
            np.add.at(out.gain, feature, gain)
            for b in blocks:
                b.split(feature, right)
            if nodes < 2 ** (depth - 1):
                # Only the smaller half of each node is counted; the other one is the rest of the node.
                rows = counts.sum(1)[np.arange(nodes), feature]
                smaller = 2 * np.arange(nodes) + ((rows * right).sum(1) * 2 < rows.sum(1))
                found = np.zeros((nodes, cells), np.int64)
                for b in blocks:
                    b.count(smaller, found)
                half = _by_feature(found, sizes)
                whole, counts = counts, np.empty((2 * nodes, *counts.shape[1:]), np.int64)
                counts[smaller], counts[smaller ^ 1] = half, whole - half
        out.value[tree] = settings["stepSize"] * _medians(sum(b.residuals(2 ** depth) for b in blocks).reshape(-1, CELLS))
        for b in blocks:
            b.fitted += out.value[tree][b.node]
    return out


def fit_trees(rows: DataFrame, categories: int, settings: dict) -> list[Trees]:
    """Fit trees on each partition of ``rows``.

    Columns: an odd number of numeric features, a category from 0 to
    ``categories`` - 1, the target and a whole weight.
    """
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [[c.to_numpy(zero_copy_only=False).astype(np.float32) for c in b.columns] for b in batches if b.num_rows]
        if held:
            trees = _fit([np.concatenate(c) for c in zip(*held)], categories, settings)
            yield pa.record_batch({"trees": pa.array([cloudpickle.dumps(trees)], pa.binary())})

    return [cloudpickle.loads(bytes(r["trees"])) for r in rows.mapInArrow(fit, "trees binary").collect()]
