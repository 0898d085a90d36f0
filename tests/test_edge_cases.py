"""Inputs that small clean tables don't have.  All rows are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions.jsonio import decode_json
from vigil.operators import sampling as sm
from vigil.plans.messages import prediction_counters


def test_only_a_single_json_object_is_decoded(spark):
    texts = ['{"a": 8}', ' {"a": 9} ', '{"a": 8} {"a": 1}', '{"a": 9}}', '{"a": 1} x', '{"a": 1},{"a": 2}',
             '{"a": 1}] [{"a": 2}', '{"a": 1}} {"v": {"a": 2}', "[1]", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, value string")
    rows = decode_json(df, T.StructType([T.StructField("a", T.LongType())]), keep=["i"]).collect()
    assert {r["i"]: r["a"] for r in rows if r["a"] is not None} == {0: 8, 1: 9}


def test_samples_and_folds_depend_on_content_alone(spark, tmp_path):
    rows = spark.range(900).select((F.col("id") % 300).alias("a"), F.when(F.col("id") % 3 > 0, F.col("id") % 2).alias("y"))
    draws = []
    for files in (1, 4):
        rows.repartition(files).write.parquet(str(tmp_path / str(files)))
        table = sm.with_copy_number(spark.read.parquet(str(tmp_path / str(files))))
        key = ["a", "y", sm.ROW_KEY]
        draws.append(sorted(map(tuple, sm.sample_exact(table, 0.1, 1, key).select("a").collect())))
        folds = sm.stratified_folds(table, "y", 5, 1, key)
        draws[-1] += sorted(map(tuple, folds.select("a", F.coalesce("y", F.lit(-1)), "fold").collect()))
        assert len(draws[-1]) == 90 + 900
        sizes = {tuple(r[:2]): r[2] for r in folds.groupBy("y", "fold").count().collect()}
        assert all(abs(a - b) <= 1 for k, a in sizes.items() for m, b in sizes.items() if k[0] == m[0])
    assert draws[0] == draws[1]


def test_prediction_counters_read_a_table_of_many_files(spark, tmp_path):
    rows = spark.range(40).select(F.lit("m").alias("model"), (F.col("id") % 2).cast("double").alias("prediction"))
    rows.repartition(4).write.parquet(str(tmp_path / "eval_predictions.parquet"))
    assert [tuple(r) for r in prediction_counters(spark, str(tmp_path)).collect()] == [("m", 40, 20)]
