"""Decision trees and random forests for sparse features.

Like the boosted trees, these keep only the values that aren't 0, where MLlib's
own learners unfold every row to one number per slot. All trees of a forest grow
together, one level in each pass over the rows. Impurity, row weights, drawn rows
and slots, and pruning are those of MLlib, and so are the fitted models.
"""

from __future__ import annotations

from contextlib import nullcontext
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators.boosting import LEAST_GAIN, Bins, SharedBins, Tree, _nodes, _opened

#: Depth up to which nodes are numbered.
DEEPEST = 12
#: Ranges of values, over all nodes, whose figures a task holds at once.
MOST_RANGES = 1 << 22
#: Nodes of a tree that are split together.
TOGETHER = 16


class Plan(NamedTuple):
    """How trees grow."""

    trees: int
    depth: int
    least: int  # rows of a node
    tried: int  # slots at each node
    seed: int
    drawn: bool  # each tree learns from rows drawn with replacement


def _tried(plan: Plan, tree: int, node: int, width: int) -> np.ndarray:
    """The slots that may split a node."""
    if plan.tried >= width:
        return np.arange(width)
    return np.sort(np.random.default_rng((plan.seed, tree, node)).choice(width, plan.tried, replace=False))


def _places(slots: np.ndarray, bins: Bins) -> tuple[np.ndarray, np.ndarray]:
    """Where the ranges of each slot start if those of all ``slots`` are laid end to end, with the end of the last, and their number."""
    sizes = np.diff(bins.first)[slots]
    return np.append(0, np.cumsum(sizes)), sizes


class Values(NamedTuple):
    """The values of a block that aren't 0, by code."""

    starts: np.ndarray  # of each code
    rows: np.ndarray
    slots: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, starts: np.ndarray, rows: np.ndarray, bins: Bins) -> Values:
        sizes = np.diff(starts)
        return cls(starts, rows.astype(np.intp), np.repeat(bins.slot, sizes), np.repeat(np.arange(len(sizes), dtype=np.int32), sizes))


class _Level:
    """Figures of the open ``nodes`` of one tree: rows, weights and weighted signs of the label, by node, slot and range."""

    def __init__(self, plan: Plan, number: int, tree: Tree, nodes: list[int], bins: Bins):
        self.plan, self.number, self.tree, self.bins = plan, number, tree, bins
        tried = [_tried(plan, number, node, len(bins.zero)) for node in nodes]
        slots = np.concatenate(tried)
        self.rank = np.full(len(tree.split), len(nodes), np.int16)
        self.rank[nodes] = np.arange(len(nodes))
        starts, _ = _places(slots, bins)
        self.ends = starts[np.append(0, np.cumsum([len(each) for each in tried]))]
        self.slots, self.column = np.unique(slots, return_inverse=True)
        if 2 * len(self.slots) > len(bins.zero):  # picking out the values of so many slots takes longer than to pass over the others
            self.slots, self.column = np.arange(len(bins.zero)), slots
        self.node = np.repeat(np.arange(len(nodes)), [len(each) for each in tried])
        self.shift = starts[:-1] - bins.first[slots]
        self.sums, self.totals = np.zeros((3, starts[-1])), np.zeros((3, len(nodes)))

    def add(self, number: int, block: Values, weight: np.ndarray, sign: np.ndarray) -> None:
        size, width = self.totals.shape[1], len(self.slots)
        starts, rows, slots, codes = block
        rank = self.rank[_nodes(self.tree, self.bins, starts, rows, len(weight))].astype(np.intp)
        times = np.ones(len(weight))
        if self.plan.drawn:
            times = np.random.default_rng((self.plan.seed, self.number, number)).poisson(1.0, len(weight)).astype(float)
            rank[times == 0] = size
        figures = times, times * weight, times * weight * sign
        if width < len(self.bins.zero):
            first, end = starts[self.bins.first[self.slots]], starts[self.bins.first[self.slots + 1]]
            parts = [slice(*ends) for ends in zip(first.tolist(), end.tolist(), strict=True)]
            rows, codes = (np.concatenate([each[part] for part in parts]) for each in (rows, codes))
            slots = np.repeat(np.arange(width), end - first)
        tried, shift = np.zeros((size + 1, width), bool), np.empty((size + 1, width), np.int32)
        tried[self.node, self.column], shift[self.node, self.column] = True, self.shift
        found = (rank * width).take(rows)
        found += slots
        held = np.flatnonzero(tried.take(found))  # few, as a node tries few slots
        place, rows = shift.take(found[held]) + codes[held], rows[held]
        for sums, totals, each in zip(self.sums, self.totals, figures, strict=True):
            sums += np.bincount(place, each[rows], minlength=len(sums))
            totals += np.bincount(rank, each, minlength=size + 1)[:size]


def _best_split(sums: np.ndarray, total: np.ndarray, slots: np.ndarray, bins: Bins, least: int) -> tuple[int, float, np.ndarray]:
    """First code that goes right, gain in Gini impurity, and the figures of the left child; the code is 0 if nothing is gained."""
    starts, sizes = _places(slots, bins)
    starts = starts[:-1]
    total = total[:, None]
    sums[:, starts + bins.zero[slots] - bins.first[slots]] += total - np.add.reduceat(sums, starts, axis=1)  # rows that don't name a slot
    below = np.cumsum(sums, axis=1) - sums
    left = below - np.repeat(below[:, starts], sizes, axis=1)
    right = total - left
    splits = (np.rint(left[0]) >= least) & (np.rint(right[0]) >= least) & (left[1] > 0) & (right[1] > 0)
    gain = np.full(len(splits), -np.inf)
    share = lambda part: part[2] ** 2 / part[1]
    gain[splits] = (share(left[:, splits]) + share(right[:, splits]) - share(total)) / total[1] / 2
    best = int(np.argmax(gain))
    slot = np.searchsorted(starts, best, side="right") - 1
    split = int(best - starts[slot] + bins.first[slots[slot]]) if gain[best] > LEAST_GAIN else 0
    return split, float(gain[best]), left[:, best]


def _split_nodes(blocks: DataFrame, plan: Plan, trees: list[Tree], nodes: dict[int, list[int]], bins) -> list:
    """The best split of each of the ``nodes``, which are given by tree, with the figures of the node and its left child."""

    def count(batches):
        levels = [_Level(plan, tree, trees[tree], some, bins.value) for tree, some in nodes.items()]
        least = None
        for batch in batches:
            for number, arrays in zip(batch["number"].to_pylist(), _opened([batch.select(range(4))]), strict=True):
                starts, rows, weight, sign = arrays
                block = Values.of(starts, rows, bins.value)
                for level in levels:
                    level.add(number, block, weight, sign)
                least = number if least is None else min(least, number)
        for level in levels if least is not None else ():
            for first in range(0, level.totals.shape[1], TOGETHER):
                ends = level.ends[first : first + TOGETHER + 1]
                sums = level.sums[:, ends[0] : ends[-1]]
                held = np.flatnonzero(sums[0])
                row = {"tree": level.number, "first": first, "part": least, "places": held.tobytes(), "sums": sums[:, held].tobytes()}
                yield pa.RecordBatch.from_pylist([row | {"totals": level.totals[:, first : first + TOGETHER].tobytes()}], parts)

    def choose(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")  # sums of the same numbers in the same order give the same trees
        tree, first = table["tree"][0].as_py(), table["first"][0].as_py()
        some = nodes[tree][first : first + TOGETHER]
        tried = [_tried(plan, tree, node, len(bins.value.zero)) for node in some]
        ends = np.append(0, np.cumsum([_places(slots, bins.value)[0][-1] for slots in tried]))
        sums, totals = np.zeros((3, ends[-1])), np.zeros((3, len(some)))
        for places, part, total in zip(table["places"], table["sums"], table["totals"], strict=True):
            sums[:, np.frombuffer(places.as_buffer(), np.int64)] += np.frombuffer(part.as_buffer()).reshape(3, -1)
            totals += np.frombuffer(total.as_buffer()).reshape(3, -1)
        found = []
        for i, (node, slots) in enumerate(zip(some, tried, strict=True)):
            split, gain, left = _best_split(sums[:, ends[i] : ends[i + 1]], totals[:, i], slots, bins.value, plan.least)
            found.append({"tree": tree, "node": node, "split": split, "gain": gain, "total": totals[:, i].tolist(), "left": left.tolist()})
        return pa.Table.from_pylist(found, schema)

    parts = pa.schema({"tree": pa.int32(), "first": pa.int32(), "part": pa.int64(), **dict.fromkeys(("places", "sums", "totals"), pa.binary())})
    numbers = pa.list_(pa.float64())
    schema = pa.schema({"tree": pa.int32(), "node": pa.int32(), "split": pa.int32(), "gain": pa.float64(), "total": numbers, "left": numbers})
    counted = blocks.mapInArrow(count, "tree int, first int, part long, places binary, sums binary, totals binary")
    chosen = counted.groupBy("tree", "first").applyInArrow(choose, "tree int, node int, split int, gain double, total array<double>, left array<double>")
    return chosen.collect()  # bounded by the nodes


def _passes(nodes: dict[int, list[int]], ranges: float):
    """The nodes in portions whose figures fit a task."""
    most = max(1, int(MOST_RANGES / ranges))
    pairs = [(tree, node) for tree, some in nodes.items() for node in some]
    for first in range(0, len(pairs), most):
        portion: dict[int, list[int]] = {}
        for tree, node in pairs[first : first + most]:
            portion.setdefault(tree, []).append(node)
        yield portion


def grow_trees(blocks: DataFrame, bins, plan: Plan) -> list[Tree]:
    """Classification trees for the signs of the labels; a node's value is its mean sign."""
    size = 2 ** (plan.depth + 1) - 1
    trees = [Tree(np.zeros(size, np.int64), *np.zeros((4, size))) for _ in range(plan.trees)]
    nodes = {tree: [0] for tree in range(plan.trees)}
    ranges = len(bins.value.slot) * min(1, plan.tried / len(bins.value.zero))
    for _ in range(max(1, plan.depth)):
        found = [row for portion in _passes(nodes, ranges) for row in _split_nodes(blocks, plan, trees, portion, bins)]
        nodes = {}
        for number, node, split, gain, total, left in sorted(found):
            tree, parts = trees[number], {node: total}
            if split and plan.depth:
                tree.split[node], tree.gain[node] = split, gain
                parts |= {2 * node + 1: left, 2 * node + 2: np.subtract(total, left)}
            for part, (count, weight, signs) in parts.items():
                tree.count[part], tree.weight[part], tree.value[part] = count, weight, np.clip(signs / weight, -1, 1) if weight else 0.0
                if part > node and 2 * part + 2 < size and count >= 2 * plan.least and abs(tree.value[part]) < 1 - LEAST_GAIN:
                    nodes.setdefault(number, []).append(part)
        if not nodes:
            break
    return trees


def _pruned(tree: Tree) -> Tree:
    """The tree without splits whose leaves all predict the same class."""
    split = tree.split.copy()
    for node in np.flatnonzero(split)[::-1]:
        left, right = 2 * node + 1, 2 * node + 2
        if not split[left] and not split[right] and (tree.value[left] > 0) == (tree.value[right] > 0):
            split[node] = 0
    return tree._replace(split=split)


def _mllib_trees(spark: SparkSession, uid: str, trees: list[Tree], bins: Bins) -> list:
    """The trees as MLlib's models."""
    jvm = spark._jvm
    ml, copy = jvm.org.apache.spark.ml, jvm.java.util.Arrays.copyOfRange
    leaf, inner, below = ml.tree.LeafNode, ml.tree.InternalNode, ml.tree.ContinuousSplit
    model, gini = ml.classification.DecisionTreeClassificationModel, jvm.org.apache.spark.mllib.tree.impurity.GiniCalculator
    from_json = jvm.org.apache.spark.mllib.linalg.Vectors.fromJson

    def build(tree: Tree, classes, node: int = 0):
        value, split = float(tree.value[node]), int(tree.split[node])
        stats = gini(copy(classes, 2 * node, 2 * node + 2), int(tree.count[node]))
        predicted, impurity = float(value > 0), (1 - value**2) / 2
        if not split:
            return leaf(predicted, impurity, stats)
        most = float(min(bins.middle[split], np.nextafter(bins.start[split], -np.inf)))  # MLlib sends values up to this one left
        children = build(tree, classes, 2 * node + 1), build(tree, classes, 2 * node + 2)
        return inner(predicted, impurity, float(tree.gain[node]), *children, below(int(bins.slot[split]), most), stats)

    found = []
    for i, tree in enumerate(map(_pruned, trees)):
        classes = np.stack((tree.weight * (1 - tree.value) / 2, tree.weight * (1 + tree.value) / 2), axis=1).ravel()
        packed = from_json(f'{{"type":1,"values":{classes.tolist()}}}').toArray()
        found.append(model(f"{uid}_tree_{i}", build(tree, packed), len(bins.zero), 2))
    return found


class _Sparse:
    """Fits take time and memory by the values that aren't 0.

    They are left to MLlib if the labels aren't 0 and 1, if the trees are to be deeper
    than ``DEEPEST`` or if one of the parameters in ``OTHERS`` is set.
    """

    OTHERS = ("impurity", "minInfoGain", "minWeightFractionPerNode", "subsamplingRate", "featureSubsetStrategy", "bootstrap")
    shared: SharedBins | None = None

    def _fit(self, dataset: DataFrame):
        features, label = self.getFeaturesCol(), F.col(self.getLabelCol()).cast("double")
        labels = {row[0] for row in dataset.select(label).distinct().limit(3).collect()}
        if labels != {0.0, 1.0} or self.getMaxDepth() > DEEPEST or any(self.hasParam(name) and self.isSet(name) for name in self.OTHERS):
            return super()._fit(dataset)
        spark = dataset.sparkSession
        width = dataset.select(features).first()[0].size
        weight = F.col(self.getWeightCol()) if self.isSet("weightCol") else F.lit(1.0)
        rows = dataset.select(features, label.alias("label"), weight.cast("double").alias("weight"))
        with nullcontext(self.shared) if self.shared else SharedBins() as shared:
            bins, blocks = shared.of(rows, features, width, self.getMaxBins())
            trees = grow_trees(blocks, bins, self._plan(width))
            model = self._create_model(self._joined(spark, _mllib_trees(spark, self.uid, trees, bins.value), width))
        return self._copyValues(model)


class SparseDecisionTreeClassifier(_Sparse, DecisionTreeClassifier):
    """``DecisionTreeClassifier`` for sparse features."""

    def _plan(self, width: int) -> Plan:
        return Plan(1, self.getMaxDepth(), self.getMinInstancesPerNode(), width, 0, False)

    def _joined(self, spark: SparkSession, trees: list, width: int):
        return trees[0]


class SparseRandomForestClassifier(_Sparse, RandomForestClassifier):
    """``RandomForestClassifier`` for sparse features; its draws are others than those of MLlib."""

    def _plan(self, width: int) -> Plan:
        trees = self.getNumTrees()
        tried = width if trees == 1 else int(np.ceil(np.sqrt(width)))
        return Plan(trees, self.getMaxDepth(), self.getMinInstancesPerNode(), tried, self.getSeed() % 2**63, trees > 1)

    def _joined(self, spark: SparkSession, trees: list, width: int):
        ml = spark._jvm.org.apache.spark.ml.classification
        array = spark.sparkContext._gateway.new_array(ml.DecisionTreeClassificationModel, len(trees))
        for i, tree in enumerate(trees):
            array[i] = tree
        return ml.RandomForestClassificationModel(self.uid, array, width, 2)
