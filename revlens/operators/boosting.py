"""Gradient-boosted trees for sparse features.

MLlib's own learner unfolds every row to one number per slot, some 20 KB for a
review of thirty words. This one keeps only the values that aren't 0, so that memory
and time follow the number of words. Loss, steps and parameters are those of
``GBTClassifier``, and the fitted model is one of MLlib.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import nullcontext
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.session import share_package

#: Rows, and values, that are held together as arrays at most. Rows are numbered in two bytes.
BLOCK, BLOCK_VALUES = 1 << 16, 1 << 23
BLOCK_SCHEMA, KINDS = "starts binary, rows binary, weight binary, sign binary", (np.int32, np.uint16, float, float)
#: Depth up to which the figures of a level's nodes fit a task.
DEEPEST = 8
LEAST_GAIN = 1e-12
#: Rounds of boosting after which scores are worked out afresh.
AFRESH = 10


class Bins(NamedTuple):
    """Ranges of values, numbered through all slots by codes."""

    slot: np.ndarray  # of each code
    start: np.ndarray  # smallest value of each code
    zero: np.ndarray  # code of the value 0 in each slot
    first: np.ndarray  # first code of each slot, and the end of the last
    middle: np.ndarray  # halfway from the next smaller value that occurs to the start of each code


class Tree(NamedTuple):
    """Nodes by number, the children of ``n`` being ``2 n + 1`` and ``2 n + 2``; a leaf has the split 0."""

    split: np.ndarray  # the first code of a slot that goes right
    value: np.ndarray
    gain: np.ndarray
    count: np.ndarray
    weight: np.ndarray


def _values(rows: DataFrame, features: str, *others: str) -> DataFrame:
    """The ``slots`` of a vector column with their ``values``."""
    vector = F.unwrap_udt(features)
    every = F.sequence(F.lit(0), F.size(vector["values"]) - 1)
    return rows.select(F.when(vector["type"] == 0, vector["indices"]).otherwise(every).alias("slots"), vector["values"].alias("values"), *others)


def find_bins(rows: DataFrame, features: str, width: int, most: int) -> Bins:
    """About ``most`` ranges for each slot at most: each value by itself, or quantiles where there are more values."""
    each = _values(rows, features).select(F.inline(F.arrays_zip("slots", "values")).alias("slot", "value"))
    counted = each.filter("value != 0").groupBy("slot", "value").agg(F.count(F.lit(1)).alias("n"))
    by_slot = Window.partitionBy("slot")
    upto = F.sum("n").over(by_slot.orderBy("value"))
    before = F.lag("value").over(by_slot.orderBy("value"))
    negative = F.max(F.when(F.col("value") < 0, F.col("value"))).over(by_slot)
    figures = {"distinct": F.count(F.lit(1)).over(by_slot), "total": F.sum("n").over(by_slot), "upto": upto}
    ranked = counted.withColumns(figures | {"before": before, "negative": negative})
    quantile = lambda rank: F.floor(rank * (most - 2) / F.col("total"))
    starts = (F.col("distinct") < most) | (F.col("upto") == F.col("n")) | (quantile(F.col("upto")) > quantile(F.col("upto") - F.col("n")))
    found = ranked.filter(starts).select("slot", "value", "before", "negative").toArrow()  # bounded by the slots, not by the rows
    slot, value, before, negative = (found[name].to_numpy() for name in ("slot", "value", "before", "negative"))
    before = np.fmax(before, np.where(value > 0, 0, -np.inf))
    below, at = np.unique(slot[value < 0], return_index=True)  # slots where 0 needs a range of its own
    before = np.concatenate((np.full(width, -np.inf), negative[value < 0][at], before))
    slot = np.concatenate((np.arange(width), below, slot))
    value = np.concatenate((np.full(width, -np.inf), np.zeros(len(below)), value))
    order = np.lexsort((value, slot))
    slot, value, before = slot[order], value[order], before[order]
    first = np.searchsorted(slot, np.arange(width + 1))
    return Bins(slot, value, first[:-1] + np.bincount(slot[value <= 0], minlength=width) - 1, first, (before + value) / 2)


def _in_order(slot: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Numbers that are ordered by slot, then value."""
    pairs = np.empty(len(slot), np.complex128)
    pairs.real, pairs.imag = slot, value
    return pairs


def _together(batches) -> Iterator[pa.Table]:
    """The rows of ``batches`` in tables that fill a block."""
    held, rows, values = [], 0, 0
    for batch in batches:
        for part in (batch.slice(at, 1024) for at in range(0, batch.num_rows, 1024)):
            size = len(part["slots"].flatten())
            if held and (rows + part.num_rows > BLOCK or values + size > BLOCK_VALUES):
                yield pa.Table.from_batches(held).combine_chunks()
                held, rows, values = [], 0, 0
            held.append(part)
            rows, values = rows + part.num_rows, values + size
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _blocks(rows: DataFrame, features: str, bins) -> DataFrame:
    """Rows as arrays: those that hold each code, one code after the other from its start on, and every row's weight and sign of the label.

    A split then reads only the rows that hold its slot. The value 0 is left out.
    """
    share_package(rows.sparkSession)

    def run(batches):
        starts = _in_order(bins.value.slot, bins.value.start)
        for part in (table.to_batches()[0] for table in _together(batches)):
            slots, values = (part[name].flatten().to_numpy() for name in ("slots", "values"))
            row = np.repeat(np.arange(part.num_rows, dtype=np.uint16), part["slots"].value_lengths().to_numpy())[values != 0]
            codes = np.searchsorted(starts, _in_order(slots, values)[values != 0], side="right") - 1
            ends = np.cumsum(np.bincount(codes, minlength=len(starts)))
            arrays = np.append(0, ends).astype(np.int32), row[np.argsort(codes, kind="stable")], part["weight"].to_numpy(), 2 * part["label"].to_numpy() - 1
            yield pa.RecordBatch.from_arrays([pa.array([array.tobytes()], pa.binary()) for array in arrays], ["starts", "rows", "weight", "sign"])

    return _values(rows, features, "label", "weight").mapInArrow(run, BLOCK_SCHEMA)


class Binned(NamedTuple):
    """Training rows as blocks, kept for several passes, and the ranges that their codes stand for."""

    bins: Broadcast
    blocks: DataFrame

    def release(self) -> None:
        self.blocks.unpersist()
        self.bins.unpersist()


def bin_rows(rows: DataFrame, features: str, width: int, most: int) -> Binned:
    """``rows`` of features, ``label`` and ``weight`` as numbered blocks."""
    context = rows.sparkSession.sparkContext
    bins = context.broadcast(find_bins(rows, features, width, most))
    # numbered before they are put together, so that each block keeps its number and with it the rows that a forest draws
    blocks = _blocks(rows, features, bins).withColumn("number", F.monotonically_increasing_id())
    # as many parts as can be worked on at once, so that their sums stay few
    return Binned(bins, blocks.coalesce(context.defaultParallelism).persist())


class SharedBins:
    """Lets learners that are fitted to the same rows, one after the other, sort the values into ranges once."""

    def __init__(self):
        self.held: dict[tuple, Binned] = {}

    def __enter__(self) -> SharedBins:
        return self

    def __exit__(self, *_) -> None:
        for binned in self.held.values():
            binned.release()
        self.held.clear()

    def of(self, rows: DataFrame, features: str, width: int, most: int) -> Binned:
        if (features, most) not in self.held:
            self.held[features, most] = bin_rows(rows, features, width, most)
        return self.held[features, most]


def _opened(batches):
    """Each block's arrays."""
    for batch in batches:
        for block in zip(*batch.columns, strict=True):
            yield [np.frombuffer(array.as_buffer(), kind) for array, kind in zip(block, KINDS, strict=True)]


def _nodes(tree: Tree, bins: Bins, starts: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """The node that each of a block's ``size`` rows ends in."""
    node = np.zeros(size, np.int32)
    numbers = np.arange(len(tree.split), dtype=np.int32)
    zero_right = bins.zero[bins.slot[tree.split]] >= tree.split
    onward = np.where(tree.split > 0, 2 * numbers + 1 + zero_right, numbers).astype(np.int32)  # for rows that hold 0 in the slot
    parents = [0]
    while parents := [parent for parent in parents if tree.split[parent]]:
        after = onward[node]
        for parent in parents:
            split, slot = tree.split[parent], bins.slot[tree.split[parent]]
            first, end = (bins.first[slot], split) if zero_right[parent] else (split, bins.first[slot + 1])
            others = rows[starts[first] : starts[end]]
            after[others[node[others] == parent]] = 2 * parent + 2 - zero_right[parent]
        node = after
        parents = [child for parent in parents for child in (2 * parent + 1, 2 * parent + 2)]
    return node


class Block(NamedTuple):
    """Rows of a block as ``_blocks`` gives them, with their scores so far and what the next tree is to fit."""

    starts: np.ndarray
    rows: np.ndarray
    weight: np.ndarray
    sign: np.ndarray
    score: np.ndarray
    target: np.ndarray


def _unscored(arrays: Iterable) -> Block:
    """A block before the first tree, which fits the signs."""
    starts, rows, weight, sign = (np.frombuffer(array, kind) for array, kind in zip(arrays, KINDS, strict=True))
    return Block(starts, rows, weight, sign, np.zeros(len(sign)), sign)


def _sloped(blocks: RDD, trees: list[Tree], steps: list[float], bins) -> RDD:
    """The blocks after more ``trees``, with the slope of the loss as target."""

    def run(block: Block) -> Block:
        score = block.score.copy()
        for tree, step in zip(trees, steps, strict=True):
            score += step * tree.value[_nodes(tree, bins.value, block.starts, block.rows, len(score))]
        return block._replace(score=score, target=4 * block.sign / (1 + np.exp(2 * block.sign * score)))

    return blocks.map(run)


def _best_splits(blocks: RDD, tree: Tree, level: int, bins, least_gain: float = LEAST_GAIN) -> list[tuple]:
    """The split of largest gain for each node of a level: ``node, split, gain`` and the sums of the node and of its left child.

    Sums are of rows, weights and weighted targets. A node without a gain has the split 0.
    """
    start, width = 2**level - 1, 2**level

    def count(part: int, some: Iterator[Block]):
        size = len(bins.value.slot)
        sums = np.zeros((3, size + 1, width + 1))  # the last code stands for all rows, the last node for leaves above
        for starts, rows, weight, _, _, target in some:
            node = _nodes(tree, bins.value, starts, rows, len(weight)).astype(np.intp) - start
            node[node < 0] = width
            rows = rows.astype(np.intp)  # once, or each use below would do it
            place = np.repeat(np.arange(size) * (width + 1), np.diff(starts))
            place += node.take(rows)
            for total, each in zip(sums, (None, weight, weight * target), strict=True):
                total[:-1] += np.bincount(place, None if each is None else each.take(rows), minlength=size * (width + 1)).reshape(size, -1)
                total[-1] += np.bincount(node, each, minlength=width + 1)
        for number in range(width):
            held = np.flatnonzero(sums[0, :, number])
            if len(held):
                yield start + number, (part, held, sums[:, held, number])

    def choose(found: tuple[int, Iterable]) -> tuple:
        node, parts = found
        slot, _, zero, firsts, _ = bins.value
        firsts = firsts[:-1]
        sums = np.zeros((3, len(slot) + 1))
        for _, codes, part in sorted(parts, key=itemgetter(0)):  # the same order gives the same tree
            sums[:, codes] += part
        sums, total = sums[:, :-1], sums[:, -1:]
        sums[:, zero] += total - np.add.reduceat(sums, firsts, axis=1)  # rows that don't name a slot hold 0 there
        upto = np.cumsum(sums, axis=1)
        left = upto - (upto - sums)[:, firsts][:, slot]
        left = np.roll(left, 1, axis=1)  # what lies below each code
        right = total - left
        splits = np.diff(slot, prepend=-1) == 0
        splits &= (np.rint(left[0]) > 0) & (np.rint(right[0]) > 0) & (left[1] > 0) & (right[1] > 0)
        gain = np.full(len(slot), -np.inf)
        share = lambda part: part[2] ** 2 / part[1]
        gain[splits] = (share(left[:, splits]) + share(right[:, splits]) - share(total)) / total[1]
        best = int(np.argmax(gain))
        return node, best if gain[best] > least_gain else 0, float(gain[best]), total[:, 0], left[:, best]

    tasks = min(width, blocks.getNumPartitions())
    return blocks.mapPartitionsWithIndex(count).groupByKey(tasks).map(choose).collect()


def grow_tree(blocks: RDD, bins, depth: int) -> Tree:
    """A regression tree for the targets."""
    size = 2 ** (depth + 1) - 1
    tree = Tree(np.zeros(size, np.int64), *np.zeros((4, size)))
    for level in range(depth):
        found = _best_splits(blocks, tree, level, bins)
        for node, split, gain, total, left in found:
            parts = {node: total}
            if split:
                tree.split[node], tree.gain[node] = split, gain
                parts |= {2 * node + 1: left, 2 * node + 2: total - left}
            for part, (count, weight, target) in parts.items():
                tree.count[part], tree.weight[part], tree.value[part] = count, weight, target / weight if weight else 0.0
        if not any(split for _, split, *_ in found):
            break
    return tree


def boost(blocks: RDD, bins, rounds: int, depth: int, step: float) -> tuple[list[Tree], list[float]]:
    """Trees that each fit what those before leave over, and their weights.

    Scores are carried from round to round. Now and then they are worked out from
    the first blocks again, so that a lost part is rebuilt in a few steps.
    """
    trees, steps, last, since = [], [], blocks, 0
    for number in range(rounds):
        if number:
            source, since = (blocks, 0) if number % AFRESH == 0 else (last, since)
            scored = _sloped(source, trees[since:], steps[since:], bins).persist(StorageLevel.MEMORY_AND_DISK)
            since = number
        else:
            scored = blocks
        trees.append(grow_tree(scored, bins, depth))
        steps.append(step if number else 1.0)
        if last is not blocks:
            last.unpersist()
        last = scored
    if last is not blocks:
        last.unpersist()
    return trees, steps


def _mllib_model(spark: SparkSession, uid: str, trees: list[Tree], steps: list[float], bins: Bins):
    """The trees as MLlib's model. A node's impurity, which neither scores nor importances use, is left at 0."""
    jvm, new_array = spark._jvm, spark.sparkContext._gateway.new_array
    ml, number = jvm.org.apache.spark.ml, jvm.double
    leaf, inner, below = ml.tree.LeafNode, ml.tree.InternalNode, ml.tree.ContinuousSplit
    regressor, variance = ml.regression.DecisionTreeRegressionModel, jvm.org.apache.spark.mllib.tree.impurity.VarianceCalculator

    def doubles(values):
        array = new_array(number, len(values))
        for i, value in enumerate(values):
            array[i] = float(value)
        return array

    def build(tree: Tree, node: int = 0):
        value, split = float(tree.value[node]), tree.split[node]
        stats = variance(doubles([tree.weight[node], tree.weight[node] * value, 0]), int(tree.count[node]))
        if not split:
            return leaf(value, 0.0, stats)
        most = float(np.nextafter(bins.start[split], -np.inf))  # MLlib sends values up to this one left
        children = build(tree, 2 * node + 1), build(tree, 2 * node + 2)
        return inner(value, 0.0, float(tree.gain[node]), *children, below(int(bins.slot[split]), most), stats)

    array = new_array(regressor, len(trees))
    for i, tree in enumerate(trees):
        array[i] = regressor(f"{uid}_tree_{i}", build(tree), len(bins.zero))
    return ml.classification.GBTClassificationModel(uid, array, doubles(steps), len(bins.zero), 2)


class SparseGBTClassifier(GBTClassifier):
    """``GBTClassifier`` whose fit takes time and memory by the values that aren't 0.

    It leaves the fit to MLlib if the trees are to be deeper than ``DEEPEST`` or
    one of the parameters in ``OTHERS`` is set.
    """

    OTHERS = ("subsamplingRate", "featureSubsetStrategy", "minInstancesPerNode", "minInfoGain", "minWeightFractionPerNode", "validationIndicatorCol")
    shared: SharedBins | None = None

    def _fit(self, dataset: DataFrame):
        features = self.getFeaturesCol()
        some = dataset.select(features).first()
        if some is None or self.getMaxDepth() > DEEPEST or any(self.isSet(name) for name in self.OTHERS):
            return super()._fit(dataset)
        spark = dataset.sparkSession
        weight = F.col(self.getWeightCol()) if self.isSet("weightCol") else F.lit(1.0)
        rows = dataset.select(features, F.col(self.getLabelCol()).cast("double").alias("label"), weight.cast("double").alias("weight"))
        with nullcontext(self.shared) if self.shared else SharedBins() as shared:
            bins, blocks = shared.of(rows, features, some[0].size, self.getMaxBins())
            # some hundred short passes follow, which cost least without a plan
            blocks = blocks.drop("number").rdd.map(_unscored).persist(StorageLevel.MEMORY_AND_DISK)
            trees, steps = boost(blocks, bins, self.getMaxIter(), self.getMaxDepth(), self.getStepSize())
            blocks.unpersist()
            model = self._create_model(_mllib_model(spark, self.uid, trees, steps, bins.value))
        return self._copyValues(model)
