"""The churn champion: newer models replace it only if they predict better."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators import features as ft
from vigil.operators import models as md
from vigil.operators import sampling as sm
from vigil.operators.tuning import ROWS_PER_PARTITION
from vigil.plans import churn
from vigil.schemas import CHURN_CATEGORICAL, CHURN_LABEL, CHURN_NUMERIC, CUSTOMER_COLUMNS
from vigil.session import scratch_path
from vigil.sources.registry import ModelRegistry
from vigil.sources.tables import write_parquet

REPORT = "version int, n_train long, n_test long, accuracy double, is_champion boolean"


def fit_churn(train: DataFrame, rounds: int, depth: int) -> PipelineModel:
    """Preprocessing and boosted trees as one model.  The feature vectors are written
    once, since every round reads them."""
    prepare = Pipeline(stages=ft.churn_preprocessing(CHURN_NUMERIC, CHURN_CATEGORICAL)).fit(train)
    path = scratch_path(train.sparkSession, "churn_vectors")
    write_parquet(prepare.transform(train).select("features", CHURN_LABEL), path)
    rows = train.sparkSession.read.parquet(path)
    trees = md.boosted_trees(CHURN_LABEL, rounds, depth).fit(rows.coalesce(-(-rows.count() // ROWS_PER_PARTITION) or 1))
    return PipelineModel(stages=[*prepare.stages, trees])


def accuracy(model: PipelineModel, test: DataFrame) -> float | None:
    right = (F.col("prediction") == F.col(CHURN_LABEL)).cast("double")
    return model.transform(test).agg(F.avg(right)).first()[0]


def challenge(registry: ModelRegistry, model: PipelineModel, test: DataFrame) -> tuple[int, float | None]:
    """Store ``model`` and promote it if it is more accurate on ``test`` than the champion,
    or if there is none.  Returns its version and accuracy."""
    version, own = registry.add(model), accuracy(model, test)
    if registry.champion() is None or (own or 0) > (accuracy(registry.load(), test) or 0):
        registry.promote(version)
    return version, own


def promote_champion(clean: DataFrame, root: str, rounds: int = 100, depth: int = 10) -> DataFrame:
    """Fit an older model on half of the training rows of ``clean`` and a newer one on all,
    let both challenge the champion of the registry at ``root``, and report them.

    Both are measured on the same test rows, which neither saw."""
    spark, path = clean.sparkSession, scratch_path(clean.sparkSession, "churn_split")
    split = sm.train_test_split(clean, churn.TEST_SIZE, churn.SEED, CUSTOMER_COLUMNS)
    write_parquet(split, path)
    split = spark.read.parquet(path)
    train, test = (split.where(F.col("split") == part).drop("split") for part in ("train", "test"))
    # A half less one row if the number is odd: the split rounds its test part up.
    older = sm.train_test_split(train, 0.5, churn.SEED + 1, CUSTOMER_COLUMNS).where("split = 'train'").drop("split")
    registry, rows = ModelRegistry(spark, root), []
    for part in (older, train):
        rows.append((*challenge(registry, fit_churn(part, rounds, depth), test), part.count()))
    champion, n_test = registry.champion(), test.count()
    return spark.createDataFrame([(v, n, n_test, own, v == champion) for v, own, n in rows], REPORT)


def promote_churn_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the churn model on the cleansed customers, and promote it if it beats the
    stored champion.  Other jobs score with ``ModelRegistry(spark, root).load()``."""
    return promote_champion(churn.cleansed(spark, data_dir), scratch_path(spark, "churn_registry"))
