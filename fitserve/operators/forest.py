"""Forests whose size the driver's memory does not limit.

MLlib holds every node of a growing forest on the driver, with its statistics, and adds up
statistics of every node over the whole table. Below the first levels, a forest has far more nodes
than that is worth. So only the first levels of a large forest grow that way. Then the rows that reach
one leaf of one tree are brought together, and one task grows all that lies below that leaf. Of a
tree only what predictions need is kept, as arrays.

MLlib grows the first levels of regression forests. Those of classification forests grow here, from
counts of classes that tasks make: MLlib takes back splits whose sides have the same most frequent
class, after which any number of rows could reach one leaf. Here that is done once a tree is whole.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasPredictionCol, HasProbabilityCol, \
    HasRawPredictionCol
from pyspark.ml.regression import RandomForestRegressor
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, \
    MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitserve import workspace

# Nodes that grow at once, some hundred bytes each on the driver. A node of a regression forest has
# three statistics, one of a classification forest as many as there are classes.
NODES_AT_ONCE = 200_000
NODE_STATISTICS = 3
# Rows times trees that grow at once; MLlib keeps 8 bytes for each.
DRAWS_AT_ONCE = 400_000_000
# Least levels of a large forest whose statistics are added up over the whole table, and the rows
# that a leaf may have on average before there are more of them. Trees of few levels have no others.
SHARED_LEVELS = 4
LEAF_ROWS = 500_000
FEW_LEVELS = 8
# Values of a feature that a task sends to find thresholds for a chunk of rows.
POINTS = 2000
# Rows that a task deals out to the leaves at once.
ROWS_AT_ONCE = 200_000
# What a tree keeps of its nodes; only leaves of classification trees have votes.
_NODES = {"feature": pa.int32(), "value": pa.float64(), "left": pa.int32(), "right": pa.int32(),
          "votes": pa.float64()}
# Parts of a forest draw their rows and features by seeds this far apart.
_SEED_STEP = 1_000_003


class ForestGrower(Estimator):
    """Fits the forest that ``forest`` describes, some trees at a time if it is large."""

    def __init__(self, forest: RandomForestRegressor | RandomForestClassifier,
                 nodes_at_once: int = NODES_AT_ONCE):
        super().__init__()
        self.forest, self.nodes_at_once = forest, nodes_at_once

    def copy(self, extra: dict | None = None) -> ForestGrower:
        """A grower of the same forest with the parameters in ``extra``, as searches ask for it."""
        return ForestGrower(self.forest.copy(extra), self.nodes_at_once)

    def _fit(self, rows: DataFrame) -> ForestModel:
        forest = self.forest
        classes = _classes(rows, forest.getLabelCol()) if isinstance(forest, RandomForestClassifier) else 0
        trees, depth, count = forest.getNumTrees(), forest.getMaxDepth(), rows.count()
        most = self.nodes_at_once * NODE_STATISTICS // max(NODE_STATISTICS, classes)
        if depth > FEW_LEVELS and trees * min(2 ** (depth + 1), count) > most:
            depth = min(depth, max(SHARED_LEVELS, (count // LEAF_ROWS).bit_length()))
        nodes = max(1, min(2 ** (depth + 1), count))
        at_once = max(1, min(most // nodes, DRAWS_AT_ONCE // max(1, count)))
        settings = {forest.maxDepth: depth}
        if trees > 1 and forest.getFeatureSubsetStrategy() == "auto":
            # what it means for several trees
            settings[forest.featureSubsetStrategy] = "sqrt" if classes else "onethird"
        parts = []
        for number, start in enumerate(range(0, trees, at_once)):
            part = forest.copy({**settings, forest.numTrees: min(at_once, trees - start),
                                forest.seed: forest.getSeed() + number * _SEED_STEP})
            if depth < forest.getMaxDepth():
                parts.append(_grow_large(rows, part, start, forest.getMaxDepth(), classes))
            else:
                parts.append(_grow_by_mllib(rows, part, start))
            pa.default_memory_pool().release_unused()
        model = (ClassForestModel if classes else ForestModel)(pa.concat_tables(parts))
        if classes:
            model._set(rawPredictionCol=forest.getRawPredictionCol(),
                       probabilityCol=forest.getProbabilityCol())
        return model._set(featuresCol=forest.getFeaturesCol(), predictionCol=forest.getPredictionCol(),
                          maxDepth=forest.getMaxDepth())


def _classes(rows: DataFrame, label: str) -> int:
    """The number of classes: as many as an indexer knows, else up to the largest label."""
    known = rows.schema[label].metadata.get("ml_attr", {}).get("vals")
    return len(known) if known else int(rows.agg(F.max(label)).first()[0]) + 1


def _grow_by_mllib(rows: DataFrame, forest: RandomForestRegressor | RandomForestClassifier,
                   first: int) -> pa.Table:
    """The trees of ``forest``, numbered from ``first``."""
    path = workspace.run_path(rows.sparkSession, "staged", "trees")
    forest.fit(rows).save(path)
    return _trees(rows.sparkSession.read.parquet(f"{path}/data"), first,
                  isinstance(forest, RandomForestClassifier))


def _features_per_node(strategy: str, features: int, trees: int) -> int:
    """How many features a node chooses its split from, by MLlib's names."""
    named = {"auto": features if trees == 1 else features / 3, "all": features, "onethird": features / 3,
             "sqrt": math.sqrt(features), "log2": math.log2(features)}
    if strategy not in named:
        named[strategy] = int(strategy) if strategy.isdigit() else float(strategy) * features
    return min(features, max(1, math.ceil(named[strategy])))


def _grow_large(rows: DataFrame, forest: RandomForestRegressor | RandomForestClassifier, first: int,
                depth: int, classes: int) -> pa.Table:
    """Trees numbered from ``first`` whose first levels, as many as ``forest`` has, share the whole
    table and which grow on below their leaves, down to ``depth``.

    As in MLlib, all nodes choose among the same few thresholds, which cut the rows into parts of about
    equal size. To them come those that the first levels of a regression forest have.
    """
    values, label = vector_to_array(forest.getFeaturesCol()), F.col(forest.getLabelCol()).cast("double")
    table = rows.select(values.alias("features"), label.alias("y"))
    thresholds = _thresholds(table, len(table.first()["features"]), forest.getMaxBins())
    if classes:
        arrays = _first_levels(table, forest, first, thresholds, classes)
    else:
        arrays = _arrays(_grow_by_mllib(rows, forest, first))
        splits = [np.arange(len(left)) != left for _, _, left, _ in arrays]
        used = np.concatenate([feature[split] for (feature, *_), split in zip(arrays, splits)])
        at = np.concatenate([value[split] for (_, value, *_), split in zip(arrays, splits)])
        thresholds = [np.unique(np.concatenate([at[used == i], own])) for i, own in enumerate(thresholds)]
    return _grow_below(arrays, table, forest, first, depth, thresholds, classes)


def _thresholds(table: DataFrame, width: int, bins: int) -> list[np.ndarray]:
    """For each feature, what lies between its values if these are ``bins`` at most, else thresholds
    between which about equally many rows lie.

    Tasks send ``POINTS`` values of each feature, evenly spaced in its order, for every chunk of rows.
    """
    def spaced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values, _ in _chunks(batches, width):
            places = np.linspace(0, len(values) - 1, min(POINTS, len(values))).round().astype(int)
            for feature, own in enumerate(np.sort(values, axis=0)[places].T):
                found, count = np.unique(own, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), feature, np.int32)), pa.array(found),
                     pa.array(count * (len(values) // len(places)))], ["feature", "value", "rows"])

    points = (table.mapInArrow(spaced, "feature int, value double, rows bigint").groupBy("feature", "value")
              .agg(F.sum("rows").alias("rows")).toArrow().sort_by([("feature", "ascending"), ("value", "ascending")]))
    features, values, rows = (points[name].to_numpy() for name in ("feature", "value", "rows"))
    found = []
    for feature in range(width):
        own, upto = values[features == feature], rows[features == feature].cumsum()
        ends = np.arange(len(own) - 1)
        if len(own) > bins:
            # Of the places between two values, that nearest to each share of the rows.
            shares = upto[-1] * np.arange(1, bins) / bins
            after = np.searchsorted(upto, shares).clip(1, len(own) - 2)
            ends = np.unique(np.where(shares - upto[after - 1] < upto[after] - shares, after - 1, after))
        found.append((own[ends] + own[ends + 1]) / 2)
    return found


def _drawn_type(thresholds: list[np.ndarray], classes: int) -> np.dtype:
    """A drawn row: its label, how often it was drawn and the place of each feature among the
    thresholds."""
    places = np.min_scalar_type(max(map(len, thresholds)))
    return np.dtype([("y", np.min_scalar_type(classes) if classes else "f8"), ("weight", "u1"),
                     ("bins", places, (len(thresholds),))])


def _drawing(forest: RandomForestRegressor | RandomForestClassifier, thresholds: list[np.ndarray],
             classes: int) -> Callable:
    """What tasks draw rows with: a function of record batches and numbered trees. It yields the
    number of a chunk of rows, that of a tree, the rows that the tree draws and the leaves they reach.
    A tree draws the same rows each time."""
    width, drawn, seed = len(thresholds), _drawn_type(thresholds, classes), forest.getSeed() % 2 ** 32
    rate, repeat = forest.getSubsamplingRate(), forest.getBootstrap()

    def draw(batches: Iterator[pa.RecordBatch], trees: Iterable[tuple[int, list[np.ndarray]]]) -> Iterator:
        partition = TaskContext.get().partitionId()
        for chunk, (values, y) in enumerate(_chunks(batches, width)):
            row = np.zeros(len(y), drawn)
            row["y"] = y
            for feature in range(width):
                row["bins"][:, feature] = np.searchsorted(thresholds[feature], values[:, feature])
            for number, tree in trees:
                random = np.random.default_rng([seed, number, partition, chunk])
                weight = random.poisson(rate, len(y)) if repeat else random.random(len(y)) < rate
                own = np.flatnonzero(weight)
                sent = row[own]
                sent["weight"] = weight[own]
                yield chunk, number, sent, _leaves(tree, values[own])

    return draw


def _first_levels(table: DataFrame, forest: RandomForestClassifier, first: int,
                  thresholds: list[np.ndarray], classes: int) -> list[list[np.ndarray]]:
    """The first levels of classification trees. For each level, tasks count the classes on both
    sides of every threshold; the counts of a tree are added up in one task."""
    width, trees, seed = len(thresholds), forest.getNumTrees(), forest.getSeed() % 2 ** 32
    cuts, least = max(map(len, thresholds)) + 1, max(1, forest.getMinInstancesPerNode())
    choice = _features_per_node(forest.getFeatureSubsetStrategy(), width, trees)
    least_gain, draw = max(forest.getMinInfoGain(), 1e-12), _drawing(forest, thresholds, classes)
    root = [np.zeros(1, np.int32), np.zeros(1), np.zeros(1, np.int32), np.zeros(1, np.int32)]
    grown, start = {first + i: root for i in range(trees)}, dict.fromkeys(range(first, first + trees), 0)
    for level in range(forest.getMaxDepth()):
        numbered = list(grown.items())
        chosen = {number: np.random.default_rng([seed, number, level]).random(
            (len(tree[0]) - start[number], width)).argsort(axis=1)[:, :choice] for number, tree in numbered}

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, number, rows, leaf in draw(batches, numbered):
                # Nodes of the last level come last; the others split no more.
                rows, node = rows[leaf >= start[number]], leaf[leaf >= start[number]] - start[number]
                nodes = len(chosen[number])
                place = (rows["y"].astype(int) * nodes + node) * cuts
                counts = [np.bincount(place + rows["bins"][np.arange(len(node)), own[node]], rows["weight"],
                                      classes * nodes * cuts) for own in chosen[number].T]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number], pa.int32()), pa.array([np.array(counts, np.int32).tobytes()])],
                    ["tree", "counts"])

        def split(group: pa.Table) -> pa.Table:
            number = group["tree"][0].as_py()
            shape = (choice, classes, len(chosen[number]), cuts)
            counts = sum(np.frombuffer(part.as_py(), np.int32).astype(float) for part in group["counts"])
            low = counts.reshape(shape).cumsum(axis=3)
            cut, gain = zip(*[_best_cuts(own.sum(axis=0), own, own[:, :, -1].sum(axis=0), own[:, :, -1], least)
                              for own in low])
            best, each = np.argmax(gain, axis=0), np.arange(shape[2])
            return pa.table({
                "tree": pa.array([number], pa.int32()),
                "feature": [np.where(np.max(gain, axis=0) > least_gain, chosen[number][each, best], -1)],
                "cut": [np.array(cut)[best, each]]})

        found = (table.mapInArrow(count, "tree int, counts binary").groupBy("tree")
                 .applyInArrow(split, "tree int, feature array<bigint>, cut array<bigint>").toArrow())
        start = {number: len(tree[0]) for number, tree in numbered}
        for number, features, places in zip(*[found[name].to_pylist() for name in ("tree", "feature", "cut")]):
            feature, value, left, right = (own.copy() for own in grown[number])
            size = len(feature)
            for node, (own, cut) in enumerate(zip(features, places), size - len(features)):
                if own >= 0:
                    feature[node], value[node], left[node], right[node] = own, thresholds[own][cut], size, size + 1
                    size += 2
            below = np.arange(len(feature), size, dtype=np.int32)
            grown[number] = [np.concatenate([feature, 0 * below]), np.concatenate([value, 0.0 * below]),
                             np.concatenate([left, below]), np.concatenate([right, below])]
    return [[*tree, np.zeros((len(tree[0]), classes))] for tree in grown.values()]


def _grow_below(arrays: list[list[np.ndarray]], table: DataFrame,
                forest: RandomForestRegressor | RandomForestClassifier, first: int, depth: int,
                thresholds: list[np.ndarray], classes: int) -> pa.Table:
    """The trees, numbered from ``first``, grown on below their leaves, down to ``depth``."""
    numbers, seed = range(first, first + len(arrays)), forest.getSeed() % 2 ** 32
    depths = [_depths(left, right) for _, _, left, right, *_ in arrays]
    drawn, draw = _drawn_type(thresholds, classes), _drawing(forest, thresholds, classes)
    choice = _features_per_node(forest.getFeatureSubsetStrategy(), len(thresholds), forest.getNumTrees())
    least, gain = forest.getMinInstancesPerNode(), forest.getMinInfoGain()

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition = TaskContext.get().partitionId()
        for chunk, number, rows, leaf in draw(batches, list(zip(numbers, arrays))):
            leaf = leaf.astype(np.uint16)
            order = np.argsort(leaf, kind="stable")
            found, starts = np.unique(leaf[order], return_index=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(found), number, np.int32)), pa.array(found.astype(np.int32)),
                 pa.array(np.full(len(found), partition, np.int32)),
                 pa.array(np.full(len(found), chunk, np.int32)),
                 pa.array([part.tobytes() for part in np.split(rows[order], starts[1:])], pa.binary())],
                ["tree", "leaf", "partition", "chunk", "drawn"])

    def grow(group: pa.Table) -> pa.Table:
        number, leaf = group["tree"][0].as_py(), group["leaf"][0].as_py()
        parts = group.sort_by([("partition", "ascending"), ("chunk", "ascending")])["drawn"]
        below = grow_tree(np.frombuffer(b"".join(parts.to_pylist()), drawn), thresholds,
                          depth - int(depths[number - first][leaf]), choice, least, gain,
                          np.random.default_rng([seed, number, leaf]), classes)
        return pa.table({"tree": pa.array([number], pa.int32()), "leaf": pa.array([leaf], pa.int32()),
                         **_node_lists([below])})

    votes = ", votes array<double>" if classes else ""
    below = (table.mapInArrow(deal, "tree int, leaf int, partition int, chunk int, drawn binary")
             .groupBy("tree", "leaf").applyInArrow(
                 grow, "tree int, leaf int, feature array<int>, value array<double>, left array<int>, "
                       f"right array<int>{votes}").toArrow().sort_by([("tree", "ascending"), ("leaf", "ascending")]))
    grown = [[tree] for tree in arrays]
    for number, leaf, tree in zip(below["tree"].to_pylist(), below["leaf"].to_pylist(), _arrays(below)):
        grown[number - first].append((leaf, tree))
    whole = [_joined(*tree) for tree in grown]
    return pa.table({"tree": pa.array(numbers, pa.int32()),
                     **_node_lists([_pruned(*tree) for tree in whole] if classes else whole)})


def _pruned(feature: np.ndarray, value: np.ndarray, left: np.ndarray, right: np.ndarray,
            votes: np.ndarray) -> list[np.ndarray]:
    """A classification tree without splits whose sides have the same most frequent class. The weights
    of classes in its leaves become shares."""
    depths, nodes = _depths(left, right), np.arange(len(left))
    for level in range(depths.max(), -1, -1):
        above = nodes[(depths == level) & (left != nodes)]
        low, high = left[above], right[above]
        votes[above] = votes[low] + votes[high]
        end = above[(left[low] == low) & (left[high] == high)
                    & (votes[low].argmax(axis=1) == votes[high].argmax(axis=1))]
        left[end] = right[end] = end
    kept = nodes == 0
    for level in range(depths.max()):
        above = nodes[kept & (depths == level)]
        kept[left[above]] = kept[right[above]] = True
    places = np.cumsum(kept) - 1
    votes = np.where((left == nodes)[:, None], votes / np.maximum(votes.sum(axis=1, keepdims=True), 1), 0.0)
    return [feature[kept], value[kept], places[left[kept]], places[right[kept]], votes[kept]]


def _node_lists(trees: list[list[np.ndarray]]) -> dict[str, pa.ListArray]:
    """The columns of nodes of a table with these trees. ``votes`` has the classes of all nodes in a row."""
    ends, columns = np.cumsum([0, *[len(tree[0]) for tree in trees]]), {}
    for (name, kind), own in zip(_NODES.items(), zip(*trees)):
        width = own[0].shape[1] if own[0].ndim > 1 else 1
        columns[name] = pa.ListArray.from_arrays(pa.array(ends * width, pa.int32()),
                                                 pa.array(np.concatenate(own).ravel(), kind))
    return columns


def _chunks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Features and labels of about ``ROWS_AT_ONCE`` rows at a time."""
    held, count = [], 0
    for batch in batches:
        held.append((batch["features"].flatten().to_numpy(zero_copy_only=False).reshape(-1, width),
                     batch["y"].to_numpy(zero_copy_only=False)))
        count += len(batch)
        if count >= ROWS_AT_ONCE:
            yield tuple(map(np.concatenate, zip(*held)))
            held, count = [], 0
    if count:
        yield tuple(map(np.concatenate, zip(*held)))


def _depths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How far each node lies below the root; parents come before their children."""
    depths = np.zeros(len(left), int)
    for node in range(len(left)):
        if left[node] != node:
            depths[[left[node], right[node]]] = depths[node] + 1
    return depths


def _joined(tree: list[np.ndarray], *below: tuple[int, list[np.ndarray]]) -> list[np.ndarray]:
    """``tree`` with each (leaf, tree) of ``below`` in the place of that leaf."""
    size = len(tree[0])
    whole = [np.concatenate([own, *[part[i][1:] for _, part in below]]) for i, own in enumerate(tree)]
    for leaf, part in below:
        places = np.concatenate([[leaf], np.arange(size, size + len(part[0]) - 1)])
        size += len(places) - 1
        for i, own in enumerate(part):
            whole[i][places] = places[own] if i in (2, 3) else own  # children are given by their places
    return whole


def _best_cuts(low: np.ndarray, low_sum: np.ndarray, total: np.ndarray, sums: np.ndarray,
               least: int) -> tuple[np.ndarray, np.ndarray]:
    """The best threshold of each node and by how much it lowers the variance or, for classes, the
    Gini impurity.

    ``low`` is the weight up to each threshold by node, ``low_sum`` the sum of labels or, for each
    class, its weight; ``total`` and ``sums`` are those of whole nodes. A side has a weight of
    ``least`` at least.
    """
    high, high_sum = total[:, None] - low, sums[:, :, None] - low_sum
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.where((low >= least) & (high >= least),
                        (low_sum ** 2).sum(axis=0) / low + (high_sum ** 2).sum(axis=0) / high, -np.inf)
        at = gain.argmax(axis=1)
        return at, (gain[np.arange(len(at)), at] - (sums ** 2).sum(axis=0) / total) / total


def grow_tree(rows: np.ndarray, thresholds: list[np.ndarray], depth: int, choice: int, least: int,
              least_gain: float, random: np.random.Generator, classes: int = 0) -> list[np.ndarray]:
    """A tree of ``rows`` (``y``, ``weight`` and the ``bins`` that ``thresholds`` cut each feature
    into) as arrays feature, value, left and right, for labels of ``classes`` also
    the weight of each class in the leaves.

    Each node takes the split of ``choice`` random features that lowers the variance or, for classes,
    the Gini impurity most. A side has a weight of ``least`` at least.
    """
    weight = rows["weight"].astype(float)
    if classes:
        kind, mean, off, gain_needed = rows["y"].astype(int), 0.0, weight, max(least_gain, 1e-12)
    else:
        kind, mean = np.zeros(len(rows), int), np.average(rows["y"], weights=weight)
        off = (rows["y"] - mean) * weight
        gain_needed = max(least_gain, 1e-12 * np.sum(off * off / weight) / weight.sum())
    kinds = max(1, classes)
    bins, width = np.ascontiguousarray(rows["bins"]), len(thresholds)
    cuts = max(map(len, thresholds)) + 1
    edges = np.array([np.pad(own, (0, cuts - len(own))) for own in thresholds])
    node, count, start, levels = np.zeros(len(rows), int), 1, 0, []
    for level in range(depth + 1):
        each = np.arange(count)
        total = np.bincount(node, weight, count)
        sums = np.bincount(kind * count + node, off, kinds * count).reshape(kinds, count)
        best, feature, cut = np.full(count, -np.inf), np.zeros(count, int), np.zeros(count, int)
        flat, first = bins.ravel(), np.arange(len(node)) * width
        chosen = random.random((count, width)).argsort(axis=1)[:, :choice if level < depth else 0]
        for own in chosen.T:
            cell = node * cuts + flat[first + own[node]]
            low = np.bincount(cell, weight, count * cuts).reshape(count, cuts).cumsum(axis=1)
            low_sum = np.bincount(kind * (count * cuts) + cell, off, kinds * count * cuts).reshape(
                kinds, count, cuts).cumsum(axis=2)
            at, gain = _best_cuts(low, low_sum, total, sums, max(least, 1))
            better = gain > best
            best, feature, cut = (np.where(better, new, old) for new, old in
                                  ((gain, best), (own, feature), (at, cut)))
        split = best > gain_needed
        left = start + count + 2 * (np.cumsum(split) - 1)
        levels.append([np.where(split, feature, 0),
                       np.where(split, edges[feature, cut], 0.0 if classes else mean + sums[0] / total),
                       np.where(split, left, start + each), np.where(split, left + 1, start + each)])
        if classes:
            levels[-1].append(np.where(split, 0.0, sums).T)
        if not split.any():
            break
        above = flat[first + feature[node]] > cut[node]
        stay = split[node]
        node = (left[node] - start - count + above)[stay]
        bins, weight, off, kind = bins[stay], weight[stay], off[stay], kind[stay]
        start, count = start + count, 2 * int(split.sum())
    return [np.concatenate(own) for own in zip(*levels)]


def _trees(saved: DataFrame, first: int, classes: bool) -> pa.Table:
    """One row per tree, numbered from ``first``, with its nodes as arrays in the order of their
    ids. ``value`` is the threshold of a split and the prediction of a leaf, which is its own child;
    the leaf of a classification tree has the shares of the classes as its ``votes``."""
    node = F.col("nodeData")
    is_leaf = node["leftChild"] < 0
    split = node["split"]
    threshold = F.when(split["numCategories"] == -1, split["leftCategoriesOrThreshold"][0]).otherwise(
        F.raise_error(F.lit("a forest takes numbers only, no categories")).cast("double"))
    names = [name for name in _NODES if classes or name != "votes"]
    counts = node["impurityStats"]
    total = F.aggregate(counts, F.lit(0.0), lambda found, own: found + own)
    votes = F.transform(counts, lambda own: F.when(is_leaf & (total > 0), own / total).otherwise(0.0))
    nodes = F.struct(
        node["id"].alias("id"),
        F.when(is_leaf, 0).otherwise(split["featureIndex"]).alias("feature"),
        F.when(is_leaf, node["prediction"]).otherwise(threshold).alias("value"),
        F.when(is_leaf, node["id"]).otherwise(node["leftChild"]).alias("left"),
        F.when(is_leaf, node["id"]).otherwise(node["rightChild"]).alias("right"),
        *([votes.alias("votes")] if classes else []))
    return (saved.groupBy((F.col("treeID") + first).cast("int").alias("tree"))
            .agg(F.sort_array(F.collect_list(nodes)).alias("nodes"))
            .select("tree", *[(F.flatten(F.col("nodes")[name]) if name == "votes" else F.col("nodes")[name])
                              .alias(name) for name in names])
            .orderBy("tree").toArrow())


def _arrays(trees: pa.Table) -> list[tuple[np.ndarray, ...]]:
    """The arrays feature, value, left, right and, for classes, votes of each tree."""
    found = list(zip(*[[tree.values.to_numpy(zero_copy_only=False) for tree in trees[name]]
                       for name in _NODES if name in trees.column_names]))
    return [(*tree[:4], *[votes.reshape(len(tree[0]), -1) for votes in tree[4:]]) for tree in found]


class ForestModel(Model, HasFeaturesCol, HasPredictionCol, MLWritable, MLReadable):
    """A fitted forest; it predicts the mean of its trees."""

    maxDepth = Param(Params._dummy(), "maxDepth", "levels that a tree may have below its root",
                     TypeConverters.toInt)

    def __init__(self, trees: pa.Table):
        super().__init__()
        self.trees = trees
        self._sent = None

    def getMaxDepth(self) -> int:
        return self.getOrDefault(self.maxDepth)

    def _broadcast(self, rows: DataFrame) -> Broadcast:
        if self._sent is None:
            self._sent = rows.sparkSession.sparkContext.broadcast(_arrays(self.trees))
        return self._sent

    def _transform(self, rows: DataFrame) -> DataFrame:
        sent = self._broadcast(rows)

        @F.arrow_udf("double")
        def predicted(features: pa.Array) -> pa.Array:
            table = features.flatten().to_numpy(zero_copy_only=False)
            return pa.array(predict(sent.value, table.reshape(len(features), -1)))

        return rows.withColumn(self.getPredictionCol(), predicted(vector_to_array(self.getFeaturesCol())))

    def write(self) -> MLWriter:
        return _ForestWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ForestReader(cls)


class ClassForestModel(ForestModel, HasRawPredictionCol, HasProbabilityCol):
    """A fitted classification forest. Each tree votes with the shares of the classes in a leaf; the
    class with most votes, the first of equals, is predicted."""

    def _transform(self, rows: DataFrame) -> DataFrame:
        sent = self._broadcast(rows)

        @F.arrow_udf("array<double>")
        def voted(features: pa.Array) -> pa.Array:
            table = features.flatten().to_numpy(zero_copy_only=False)
            votes = predict_votes(sent.value, table.reshape(len(features), -1))
            ends = np.arange(len(votes) + 1) * votes.shape[1]
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(votes.ravel()))

        votes = F.col(self.getRawPredictionCol())
        total = F.aggregate(votes, F.lit(0.0), lambda found, own: found + own)
        shares = F.transform(votes, lambda own: own / total)
        most = (F.array_position(votes, F.array_max(votes)) - 1).cast("double")
        return (rows.withColumn(self.getRawPredictionCol(), voted(vector_to_array(self.getFeaturesCol())))
                .withColumns({self.getProbabilityCol(): array_to_vector(shares),
                              self.getPredictionCol(): most})
                .withColumn(self.getRawPredictionCol(), array_to_vector(votes)))


def predict_votes(trees: list[tuple[np.ndarray, ...]], rows: np.ndarray) -> np.ndarray:
    """The votes of all trees for each row and class."""
    total = np.zeros((len(rows), trees[0][4].shape[1]))
    for tree in trees if len(rows) else ():
        total += tree[4][_leaves(tree, rows)]
    return total


def predict(trees: list[tuple[np.ndarray, ...]], rows: np.ndarray) -> np.ndarray:
    """The mean prediction of the trees for each row."""
    total = np.zeros(len(rows))
    if not len(rows):
        return total
    for tree in trees:
        total += tree[1][_leaves(tree, rows)]
    return total / len(trees)


def _leaves(tree: tuple[np.ndarray, ...], rows: np.ndarray) -> np.ndarray:
    """The leaf that each row reaches. All rows descend the tree level by level."""
    feature, value, left, right = tree[:4]
    values, starts = rows.ravel(), np.arange(len(rows)) * rows.shape[1]
    node = np.zeros(len(rows), np.int32)
    while True:
        below = np.where(values[starts + feature[node]] <= value[node], left[node], right[node])
        if np.array_equal(below, node):
            return node
        node = below


class _ForestWriter(MLWriter):
    def __init__(self, model: ForestModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        (self.sparkSession.createDataFrame(self.model.trees).coalesce(1)
         .write.parquet(os.path.join(path, "data")))


class _ForestReader(MLReader):
    def __init__(self, kind: type[ForestModel]):
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> ForestModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        trees = self.sparkSession.read.parquet(os.path.join(path, "data")).orderBy("tree").toArrow()
        model = self.kind(trees)
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model
