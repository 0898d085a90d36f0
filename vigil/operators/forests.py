"""Random forests whose training cost doesn't grow with the number of rows.

A forest compares each input with at most 31 thresholds, so rows between the same
thresholds are the same to it.  One aggregation counts the rows of every such cell and
label.  A tree's bootstrap sample then holds a Poisson number of each cell's rows, just as
if every row had been drawn on its own, and each tree is grown in a task of its own from
these counts.  For four inputs there are at most 32^4 cells, however many rows there are.

The trees are stored in Spark ML's layout: the result is an ordinary
``RandomForestClassificationModel``.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml import Estimator
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.session import scratch_path

# Up to this many rows, Spark's own training is as fast.
FEW_ROWS = 50_000
# Most cells that are sent to every task: some ten bytes each.
MAX_CELLS = 2_000_000
NODES = ("treeID int, id int, prediction double, impurity double, zeros double, ones double, "
         "gain double, leftChild int, feature int, bin int")
GROWN = NODES + ", depth int"
# Parameters that an ensemble has and its trees don't.
OF_ENSEMBLES = ("numTrees", "featureSubsetStrategy", "subsamplingRate", "bootstrap", "lossType", "maxIter", "stepSize",
                "validationTol", "validationIndicatorCol", "probabilityCol", "rawPredictionCol", "thresholds")


def thresholds(rows: DataFrame, n_inputs: int, bins: int) -> list[list[float]]:
    """Per entry of ``x`` at most ``bins`` - 1 thresholds: between all values if they are
    few, else at even shares of the rows."""
    shares = [i / bins for i in range(1, bins)]
    row = rows.agg(*[f(F.col("x")[i]) for i in range(n_inputs) for f in (
        lambda c: F.percentile_approx(c, shares, 10000), F.approx_count_distinct)]).first()
    few = [i for i in range(n_inputs) if row[2 * i + 1] <= 2 * bins]
    values = {i: set() for i in few}
    if few:
        pairs = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.col("x")[i].alias("v")) for i in few])).alias("p")
        for i, value in rows.select(pairs).select("p.i", "p.v").distinct().collect():
            values[i].add(value)
    return [[(a + b) / 2 for a, b in zip(sorted(values[i]), sorted(values[i])[1:])]
            if i in values and len(values[i]) <= bins else sorted(set(row[2 * i])) for i in range(n_inputs)]


def bin_of(value: Column, cuts: list[float]) -> Column:
    """How many of the thresholds ``cuts`` lie below ``value``."""
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < value)) if cuts else F.lit(0)


def gini(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    share = ones / np.maximum(zeros + ones, 1)
    return 2 * share * (1 - share)


def grow(cells: np.ndarray, zeros: np.ndarray, ones: np.ndarray, depth: int, tried: int, bins: int,
         rng: np.random.Generator) -> pd.DataFrame:
    """One tree of at most ``depth`` levels below its root, see :func:`grow_levels`."""
    return pruned(grow_levels(cells, zeros, ones, depth, tried, bins, rng))


def grow_levels(cells: np.ndarray, zeros: np.ndarray, ones: np.ndarray, depth: int, tried: int, bins: int,
                rng: np.random.Generator) -> pd.DataFrame:
    """One tree, level by level and not pruned yet.  ``cells`` holds each cell's bin per input,
    ``zeros`` and ``ones`` its rows by label; every node tries ``tried`` random inputs."""
    zeros, ones = rng.poisson(zeros).astype(float), rng.poisson(ones).astype(float)
    at, levels, first = np.zeros(len(cells), dtype=np.int64), [], 0
    n = 1
    for level in range(depth + 1):
        n0, n1 = np.bincount(at, zeros, n), np.bincount(at, ones, n)
        best = {"gain": np.zeros(n), "feature": np.full(n, -1), "bin": np.full(n, -1)}
        drawn = rng.random((n, cells.shape[1])).argsort(axis=1) < tried
        for f in range(cells.shape[1] if level < depth else 0):
            nodes = np.flatnonzero(drawn[:, f] & (n0 > 0) & (n1 > 0))
            place = np.full(n, -1)
            place[nodes] = np.arange(len(nodes))
            mine = np.flatnonzero(place[at] >= 0)
            if not len(mine):
                continue
            key = place[at[mine]] * bins + cells[mine, f]
            l0, l1 = (np.bincount(key, w[mine], len(nodes) * bins).reshape(-1, bins).cumsum(axis=1)[:, :-1]
                      for w in (zeros, ones))
            r0, r1 = n0[nodes, None] - l0, n1[nodes, None] - l1
            total = (n0 + n1)[nodes]
            gain = gini(n0, n1)[nodes, None] - ((l0 + l1) * gini(l0, l1) + (r0 + r1) * gini(r0, r1)) / total[:, None]
            cut = gain.argmax(axis=1)
            gain = gain[np.arange(len(nodes)), cut]
            better = gain > np.maximum(best["gain"][nodes], 1e-15)
            for name, values in (("gain", gain), ("feature", f), ("bin", cut)):
                best[name][nodes[better]] = values[better] if np.ndim(values) else values
        split = best["feature"] >= 0
        left = np.where(split, first + n + 2 * (np.cumsum(split) - 1), -1)
        levels.append(pd.DataFrame({**best, "zeros": n0, "ones": n1, "leftChild": left, "level": level}))
        inside = split[at]
        cells, zeros, ones, at = cells[inside], zeros[inside], ones[inside], at[inside]
        right = cells[np.arange(len(at)), best["feature"][at]] > best["bin"][at]
        at, first, n = left[at] - first - n + right, first + n, 2 * int(split.sum())
        if not n:
            break
    return pd.concat(levels, ignore_index=True)


def shortened(tree: pd.DataFrame, depth: int) -> pd.DataFrame:
    """The tree that growing to ``depth`` only would have given."""
    tree = tree[tree["level"] <= depth]
    return pruned(tree.assign(leftChild=tree["leftChild"].where(tree["level"] < depth, -1)))


def pruned(tree: pd.DataFrame) -> pd.DataFrame:
    """The tree without splits whose two leaves predict the same, numbered from 0."""
    left = tree["leftChild"].to_numpy(copy=True)
    label = (tree["ones"] > tree["zeros"]).to_numpy()
    for i in range(len(left) - 1, -1, -1):
        at = left[i]
        if at >= 0 and left[at] < 0 and left[at + 1] < 0 and label[at] == label[at + 1]:
            left[i] = -1
    kept = np.zeros(len(left), dtype=bool)
    kept[0] = True
    for i in np.flatnonzero(left >= 0):
        kept[left[i]:left[i] + 2] = kept[i]
    number = np.cumsum(kept) - 1
    leaf = left < 0
    tree = tree.assign(id=number, prediction=label.astype(float), impurity=gini(tree["zeros"], tree["ones"]),
                       leftChild=np.where(leaf, -1, number[left]), gain=np.where(leaf, -1.0, tree["gain"]),
                       feature=np.where(leaf, -1, tree["feature"]))
    return tree[kept]


def write_nodes(nodes: DataFrame, cuts: list[list[float]], stats: Column, path: str) -> None:
    """Store trees as Spark ML does.  ``stats`` starts with the node's rows by label, or with all its rows."""
    values = F.array(*[F.array(*map(F.lit, c)) if c else F.array().cast("array<double>") for c in cuts])
    leaf = F.col("feature") < 0
    split = F.struct(F.col("feature").alias("featureIndex"), F.when(leaf, F.array().cast("array<double>")).otherwise(
        F.array(F.get(F.get(values, F.col("feature")), F.col("bin")))).alias("leftCategoriesOrThreshold"),
        F.lit(-1).alias("numCategories"))
    rows = F.col("n") if "n" in nodes.columns else F.col("zeros") + F.col("ones")
    nodes.select("treeID", F.struct(
        "id", "prediction", "impurity", stats.alias("impurityStats"), rows.cast("long").alias("rawCount"), "gain", "leftChild",
        F.when(leaf, -1).otherwise(F.col("leftChild") + 1).alias("rightChild"), split.alias("split"),
    ).alias("nodeData")).write.parquet(path)


def write_description(estimator: Estimator, path: str, n_inputs: int, kind: str, tree_kind: str, weights: list[float],
                      **more: int) -> None:
    """The parameters that Spark ML keeps beside the nodes, for the ensemble and for each tree."""
    spark = SparkSession.active()

    def described(kind: str, uid: str, without: tuple = (), **more: int) -> str:
        params = {name: {p.name: v for p, v in found.items() if p.name not in without} for name, found in (
            ("paramMap", estimator._paramMap), ("defaultParamMap", estimator._defaultParamMap))}
        return json.dumps({"class": f"org.apache.spark.ml.{kind}Model", "timestamp": 0,
                           "sparkVersion": spark.version, "uid": uid, **params, **more})

    trees = [(i, described(tree_kind, f"{estimator.uid}_{i}", OF_ENSEMBLES, numFeatures=n_inputs, **more), weight)
             for i, weight in enumerate(weights)]
    spark.createDataFrame([(described(kind + "Classification", estimator.uid, numFeatures=n_inputs, numTrees=len(trees), **more),)],
                          "value string").coalesce(1).write.text(f"{path}/metadata")
    spark.createDataFrame(trees, "_1 int, _2 string, _3 double").coalesce(1).write.parquet(f"{path}/treesMetadata")


class Forest(RandomForestClassifier):
    """Spark's random forest classifier, trained from counts where there are many rows.
    Labels other than 0 and 1, or too many cells, are left to Spark's own training."""

    def _fit(self, dataset: DataFrame) -> RandomForestClassificationModel:
        found = self._grown(dataset, [self])
        return found(self) if found else super()._fit(dataset)

    def fitMultiple(self, dataset: DataFrame, paramMaps: Sequence[dict]) -> Iterator[tuple[int, RandomForestClassificationModel]]:
        """A model per setting.  Settings that differ only in the number and depth of their
        trees share one growth: the smaller forests are parts of the largest."""
        settings = [self.copy(p) for p in paramMaps]
        size = {self.numTrees, self.maxDepth}
        alike = all(set(p) <= size for p in paramMaps) and len({s.getNumTrees() == 1 for s in settings}) == 1
        found = self._grown(dataset, settings) if alike else None
        return ((i, found(s) if found else s.fit(dataset)) for i, s in enumerate(settings))

    def _grown(self, dataset: DataFrame, settings: list[Forest]) -> Callable[[Forest], RandomForestClassificationModel] | None:
        """Grow the trees of all ``settings``; the result makes one setting's model of them.
        None if the rows are few or can't be counted."""
        spark, bins = dataset.sparkSession, self.getMaxBins()
        rows = dataset.select(vector_to_array(self.getFeaturesCol()).alias("x"), F.col(self.getLabelCol()).alias("y"))
        n, plain, width = rows.agg(F.count("*"), F.count_if(F.col("y").isin(0, 1)), F.max(F.size("x"))).first()
        if n <= FEW_ROWS or plain < n:
            return None
        cuts = thresholds(rows, width, bins)
        counts = rows.groupBy(*[bin_of(F.col("x")[i], c).alias(f"b{i}") for i, c in enumerate(cuts)]).agg(
            F.count_if(F.col("y") == 0).alias("zeros"), F.count_if(F.col("y") == 1).alias("ones"))
        path = scratch_path(spark, "forest")
        counts.write.parquet(f"{path}/cells")
        counts = spark.read.parquet(f"{path}/cells")
        if counts.count() > MAX_CELLS:
            return None
        table = counts.orderBy(*counts.columns).toPandas()
        shared = spark.sparkContext.broadcast((table.iloc[:, :width].to_numpy(), table["zeros"].to_numpy(), table["ones"].to_numpy()))
        seed, trees = self.getSeed(), max(s.getNumTrees() for s in settings)
        depths = sorted({s.getMaxDepth() for s in settings})
        tried = width if trees == 1 else math.ceil(math.sqrt(width))

        def grown(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for tree in (int(i) for batch in batches for i in batch["id"]):
                whole = grow_levels(*shared.value, depths[-1], tried, bins, np.random.default_rng([abs(seed), tree]))
                for depth in depths:
                    yield shortened(whole, depth).assign(treeID=tree, depth=depth)[[f.split()[0] for f in GROWN.split(", ")]]

        spark.range(0, trees, 1, min(trees, 2 * spark.sparkContext.defaultParallelism)).mapInPandas(
            grown, GROWN).write.partitionBy("depth").parquet(f"{path}/grown")

        def model(setting: Forest) -> RandomForestClassificationModel:
            own, n_trees = f"{path}/{setting.getNumTrees()}-{setting.getMaxDepth()}", setting.getNumTrees()
            nodes = spark.read.schema(NODES).parquet(f"{path}/grown/depth={setting.getMaxDepth()}").where(F.col("treeID") < n_trees)
            write_nodes(nodes, cuts, F.array("zeros", "ones"), f"{own}/data")
            write_description(setting, own, width, "classification.RandomForest", "classification.DecisionTreeClassification",
                              [1.0] * n_trees, numClasses=2)
            return RandomForestClassificationModel.load(own)
        return model
