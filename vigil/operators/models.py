"""Model fitting, batch scoring and persistence on Spark ML.

A fitted model is always one ``PipelineModel`` holding its feature stages and
its estimator, so scoring needs nothing but the saved path.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.operators.boosting import BinnedGBTClassifier
from vigil.operators.forests import Forest

# Deepest tree Spark ML grows; "no depth limit" settings map to it.
MAX_TREE_DEPTH = 30

# Fraud forest presets: (number of trees, maximal depth).
FOREST_SMALL = (3, 2)
FOREST_VALIDATION = (50, 15)
FOREST_FULL = (100, MAX_TREE_DEPTH)


def random_forest(label: str, trees: int, depth: int, seed: int = 42,
                  features: str = "features", leaf_col: str = "") -> RandomForestClassifier:
    rf = Forest(featuresCol=features, labelCol=label, numTrees=trees,
                maxDepth=min(depth, MAX_TREE_DEPTH), seed=seed)
    if leaf_col:
        rf = rf.setLeafCol(leaf_col)
    return rf


def boosted_trees(label: str, rounds: int = 100, depth: int = 10, step: float = 0.3,
                  seed: int = 42, features: str = "features") -> GBTClassifier:
    """Gradient-boosted trees; the step size matches the common XGBoost default."""
    return BinnedGBTClassifier(featuresCol=features, labelCol=label, maxIter=rounds,
                               maxDepth=min(depth, MAX_TREE_DEPTH), stepSize=step, seed=seed)


def linear_regression(label: str, features: str = "features", reg: float = 0.0,
                      elastic_net: float = 0.0, intercept: bool = True) -> LinearRegression:
    return LinearRegression(featuresCol=features, labelCol=label, regParam=reg,
                            elasticNetParam=elastic_net, fitIntercept=intercept)


def fit(train: DataFrame, stages: list) -> PipelineModel:
    return Pipeline(stages=list(stages)).fit(train)


def score_batch(df: DataFrame, model: PipelineModel, keep: list[str] | None = None,
                with_probability: bool = False) -> DataFrame:
    """Add ``prediction`` (and the positive-class ``probability``) to each row."""
    out = model.transform(df)
    cols = (keep or df.columns) + ["prediction"]
    if with_probability:
        out = out.withColumn("probability", vector_to_array("probability")[1])
        cols.append("probability")
    return out.select(*cols)


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def majority_share(df: DataFrame, label: str) -> DataFrame:
    """Share of the most frequent label among the rows."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg((F.max("n") / F.sum("n")).alias("majority_accuracy"))
