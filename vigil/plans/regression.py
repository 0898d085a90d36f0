"""Regression of blood pressure on patient measurements, plain and tuned.

``sex`` takes two values and is encoded as a category: indexed by falling
frequency (ties: the smaller value) with the last slot dropped, so the one
remaining indicator marks the more frequent value.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vigil.operators import metrics as mt
from vigil.operators import models as md
from vigil.operators import tuning as tu
from vigil.schemas import REGRESSION_CATEGORICAL, REGRESSION_LABEL, REGRESSION_NUMERIC
from vigil.session import scratch_path
from vigil.sources.tables import read_table, write_parquet

TABLE = "diabetes_features"
# Search space: intercept x regularisation x elastic-net mix; validation share.
GRID_INTERCEPT = [True, False]
GRID_REG = [0.001, 0.01, 0.1, 1.0, 10.0]
GRID_MIX = [0.0, 0.25, 0.5, 0.75, 1.0]
VALIDATION_SHARE = 0.2
SEED = 42


def encoding_stages() -> list:
    c = REGRESSION_CATEGORICAL
    return [StringIndexer(inputCol=c, outputCol=f"{c}_idx", stringOrderType="frequencyDesc"),
            OneHotEncoder(inputCol=f"{c}_idx", outputCol=f"{c}_vec"),
            VectorAssembler(inputCols=REGRESSION_NUMERIC + [f"{c}_vec"], outputCol="features")]


def fit_bp_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalised least squares with intercept; encoder and regression saved
    as one model.  Reports coefficients and training RMSE."""
    df = read_table(spark, data_dir, TABLE)
    lr = md.linear_regression(REGRESSION_LABEL, reg=0.0, elastic_net=0.0, intercept=True) \
        .setSolver("normal")
    model = md.fit(df, encoding_stages() + [lr])
    md.save_model(model, scratch_path(spark, "bp_linear"))
    fitted = model.stages[-1]
    coef = fitted.coefficients.toArray().tolist()
    coef_sex = coef[2] if len(coef) > 2 else 0.0
    stats = mt.rmse(model.transform(df), REGRESSION_LABEL).first()
    n = df.count()
    schema = T.StructType([T.StructField(c, t) for c, t in [
        ("n", T.LongType()), ("intercept", T.DoubleType()), ("coef_age", T.DoubleType()),
        ("coef_bmi", T.DoubleType()), ("coef_sex", T.DoubleType()), ("rmse", T.DoubleType())]])
    return spark.createDataFrame([(n, float(fitted.intercept), float(coef[0]), float(coef[1]),
                                   float(coef_sex), float(stats[0]))], schema)


def train_bp_regression(spark: SparkSession, data_dir: str, parallelism: int = 4) -> DataFrame:
    """Score 50 settings on a random 20% validation share, mark the lowest
    validation RMSE, refit it on all rows and save it with its train RMSE."""
    df = read_table(spark, data_dir, TABLE)
    lr = md.linear_regression(REGRESSION_LABEL)
    pipeline = Pipeline(stages=encoding_stages() + [lr])
    params = tu.grid([(lr.fitIntercept, GRID_INTERCEPT), (lr.regParam, GRID_REG),
                      (lr.elasticNetParam, GRID_MIX)])
    model, metrics = tu.tune_holdout(df, pipeline, params, tu.rmse(REGRESSION_LABEL),
                                     1 - VALIDATION_SHARE, SEED, parallelism)
    best_i = min(range(len(metrics)), key=lambda i: metrics[i])
    root = scratch_path(spark, "bp_regression")
    md.save_model(model.bestModel, f"{root}/model")
    train_rmse = mt.rmse(model.bestModel.transform(df), REGRESSION_LABEL).first()[0]
    write_parquet(spark.createDataFrame([(float(train_rmse),)], "train_rmse double"),
                  f"{root}/report")
    rows = [(bool(p[lr.fitIntercept]), float(p[lr.regParam]), float(p[lr.elasticNetParam]),
             float(m), i == best_i) for i, (p, m) in enumerate(zip(params, metrics))]
    schema = T.StructType([T.StructField("fit_intercept", T.BooleanType()),
                           T.StructField("reg_param", T.DoubleType()),
                           T.StructField("elastic_net", T.DoubleType()),
                           T.StructField("val_rmse", T.DoubleType()),
                           T.StructField("is_best", T.BooleanType())])
    return spark.createDataFrame(rows, schema)
