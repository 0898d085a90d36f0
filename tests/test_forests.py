"""Forests trained from counts."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from vigil.operators import forests as fo
from vigil.operators import models as md


def test_trees_of_many_rows_are_grown_from_counts(spark, tmp_path, monkeypatch):
    n = fo.FEW_ROWS + 1000
    rows = spark.range(n).selectExpr("double(id % 97) AS a", "double(hash(id) % 1000) AS b", "double(id % 2) AS c").withColumn(
        "y", ((F.col("a") > 40) & (F.col("c") == 1)).cast("int"))
    rows = VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(rows)
    monkeypatch.setattr(RandomForestClassifier, "_fit", None)  # Spark's own training reads the rows once a level
    model = md.random_forest("y", trees=8, depth=12).fit(rows)
    assert model.getNumTrees == 8 and model.numFeatures == 3 and max(t.depth for t in model.trees) <= 12
    scored = model.transform(rows)
    assert scored.where("prediction = y").count() > 0.97 * n
    model.save(str(tmp_path / "model"))
    again = RandomForestClassificationModel.load(str(tmp_path / "model")).transform(rows)
    assert again.agg(F.sum("prediction")).first() == scored.agg(F.sum("prediction")).first()


def test_a_tree_splits_where_the_labels_part():
    cells = np.array([[a, b] for a in range(8) for b in range(8)])
    ones = np.where((cells[:, 0] > 2) & (cells[:, 1] > 4), 100, 0)
    tree = fo.grow(cells, 100 - ones, ones, 5, 2, 8, np.random.default_rng(1))
    inner = tree[tree["leftChild"] >= 0]
    assert sorted(zip(inner["feature"], inner["bin"])) == [(0, 2), (1, 4)]
    assert list(tree["id"]) == list(range(5)) and (tree[tree["leftChild"] < 0]["impurity"] == 0).all()


def test_settings_of_different_size_share_one_growth(spark, monkeypatch):
    monkeypatch.setattr(fo, "FEW_ROWS", 100)
    rows = spark.range(3000).selectExpr("double(id % 97) AS a", "double(hash(id) % 50) AS b", "int(hash(id, 1) % 3 = 0) AS y")
    rows = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(rows).cache()
    forest, growths, cuts = md.random_forest("y", 3, 5), [], fo.thresholds
    monkeypatch.setattr(fo, "thresholds", lambda *a: growths.append(1) or cuts(*a))
    sizes = [(3, 2), (3, 6), (5, 2), (5, 6)]
    found = dict(forest.fitMultiple(rows, [{forest.numTrees: n, forest.maxDepth: d} for n, d in sizes]))
    assert len(growths) == 1
    for i, (n, d) in enumerate(sizes):
        assert found[i].toDebugString.split("\n")[1:] == md.random_forest("y", n, d).fit(rows).toDebugString.split("\n")[1:]
