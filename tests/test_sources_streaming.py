"""Sources, snapshots, incremental ingest and request scoring on small inputs
built in the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vigil.operators import features as ft
from vigil.operators import models as md

HEADER = ("tranaction_id,tx_datetime,customer_id,terminal_id,tx_amount,tx_time_seconds,"
          "tx_time_days,tx_fraud,tx_fraud_scenario\n")


def land(folder, name, ids):
    # Daily files made up for the test, one line per id.
    lines = "".join(f"{i},2023-01-01 00:00:{i % 60:02d},1,2,3.5,{i},0,0,0\n" for i in ids)
    (folder / name).write_text(HEADER + lines)


def test_stream_scoring_scores_each_message_once(spark, tmp_path):
    import json

    from vigil.streaming.scoring import score_messages, start_scoring
    model = md.fit(spark.createDataFrame(
        [(float(t), float(a), float(s), float(d), int(a > 100)) for t, a, s, d in
         [(1, 10, 5, 0), (2, 200, 6, 0), (3, 15, 7, 1), (4, 300, 8, 1)] * 5],
        "terminal_id double, tx_amount double, tx_time_seconds double, tx_time_days double, "
        "tx_fraud int").selectExpr("cast(terminal_id as int) terminal_id", "tx_amount",
                                   "cast(tx_time_seconds as int) tx_time_seconds",
                                   "cast(tx_time_days as int) tx_time_days", "tx_fraud"),
        ft.fraud_features(["terminal_id", "tx_amount", "tx_time_seconds", "tx_time_days"])
        + [md.random_forest("tx_fraud", 3, 3)])
    # Messages made up for the test; one lacks a feature and one is not JSON.
    values = [json.dumps({"tranaction_id": i, "tx_datetime": "2023-01-01T00:00:00", "customer_id": 1,
                          "terminal_id": i % 5, "tx_amount": 50.0 * i, "tx_time_seconds": i,
                          "tx_time_days": 0}) for i in range(1, 9)]
    values += ['{"tranaction_id": 99, "tx_amount": 1.0}', "not json"]
    rows = [(i % 2, i, v.encode()) for i, v in enumerate(values)]
    schema = "msg_partition int, msg_offset long, value binary"
    out, chk = str(tmp_path / "out"), str(tmp_path / "chk")
    for part, chunk in enumerate([rows[:5], rows[5:]]):
        spark.createDataFrame(chunk, schema).write.parquet(str(tmp_path / "in" / f"p{part}"))
        stream = spark.readStream.schema(schema).parquet(str(tmp_path / "in" / "*"))
        start_scoring(stream, model, "text", {"path": out}, chk).awaitTermination()
    streamed = sorted(json.loads(r["value"])["tranaction_id"] for r in spark.read.text(out).collect())
    batch = score_messages(spark.createDataFrame(rows, schema), model)
    assert streamed == sorted(r["tranaction_id"] for r in batch.collect()) == list(range(1, 9))


class Constant:
    """Predicts 1 for every row."""

    def transform(self, rows):
        return rows.withColumn("prediction", F.lit(1.0))


def messages_in_one_file(spark, folder):
    """A stream of a single file; its messages are made up for the test."""
    value = ('{"tranaction_id": %d, "tx_datetime": "2023-01-01T00:00:00", "customer_id": 1, "terminal_id": 1, '
             '"tx_amount": 5.0, "tx_time_seconds": 1, "tx_time_days": 0}')
    rows = spark.range(400).select(F.format_string(value, "id").cast("binary").alias("value"))
    rows.coalesce(1).write.parquet(folder)
    return spark.readStream.schema(rows.schema).parquet(folder)


def test_messages_of_one_file_are_scored_by_all_cores(spark, tmp_path):
    from vigil.streaming.scoring import start_scoring
    stream, out = messages_in_one_file(spark, str(tmp_path / "in")), str(tmp_path / "out")
    start_scoring(stream, Constant(), "text", {"path": out}, str(tmp_path / "chk")).awaitTermination()
    written = spark.read.text(out).groupBy("_metadata.file_name").count().collect()
    assert len(written) == spark.sparkContext.defaultParallelism and sum(r["count"] for r in written) == 400


def test_throughput_is_measured_on_all_cores(spark, tmp_path):
    from vigil.streaming.throughput import measure_scoring
    stream, out = messages_in_one_file(spark, str(tmp_path / "in")), str(tmp_path / "out")
    assert measure_scoring(stream, Constant(), out, str(tmp_path / "chk")).first()["n_scored"] == 400
    assert spark.read.text(out).select("_metadata.file_name").distinct().count() == spark.sparkContext.defaultParallelism
