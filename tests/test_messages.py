"""Message decoding and the monitoring counter against oracle SQL."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows
from vigil.plans import messages as ms

CASES = [
    ("decode_transaction_messages", ms.DECODE_TRANSACTION_MESSAGES_SQL),
    ("terminal_reset_counter", ms.TERMINAL_RESET_COUNTER_SQL),
    ("counter_threshold_alerts", ms.COUNTER_THRESHOLD_ALERTS_SQL),
    ("backfill_transactions_from_stream", ms.BACKFILL_TRANSACTIONS_FROM_STREAM_SQL),
    ("terminal_counter_by_partition", ms.TERMINAL_COUNTER_BY_PARTITION_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_oracle_sql(spark, sf_dir, duck, name, sql):
    assert_same_rows(getattr(ms, name)(spark, sf_dir), duck.sql(sql))


def test_prediction_counters(spark, sf_dir, duck):
    got = {r["model"]: (r["all_count"], r["zero_count"])
           for r in ms.prediction_counters(spark, sf_dir).collect()}
    want = {m: (a, z) for m, a, z in duck.sql(
        "SELECT model, count(*), count(*) FILTER (WHERE prediction = 0.0) "
        "FROM eval_predictions GROUP BY model").fetchall()}
    assert got == want


def test_message_quality_report(spark, sf_dir, duck):
    assert_same_rows(ms.message_quality_report(spark, sf_dir), duck.sql(ms.MESSAGE_QUALITY_REPORT_SQL))


def counters(df):
    return {(r["msg_partition"], r["msg_offset"]): r["counter"] for r in df.collect()}


def test_counters_go_on_after_a_restart(spark, sf_dir, tmp_path):
    """Counters over messages landed in two parts, each taken by a run of its own,
    equal the batch results."""
    from pyspark.sql import functions as F

    from vigil.streaming.counters import count_messages, start_counter_stream
    raw = spark.read.parquet(f"{sf_dir}/tx_messages.parquet")
    cut = raw.agg(F.percentile_approx("msg_ts", 0.5, 10000)).first()[0]
    one, each = str(tmp_path / "one"), str(tmp_path / "each")
    for i, half in enumerate([raw.where(F.col("msg_ts") <= cut), raw.where(F.col("msg_ts") > cut)]):
        half.write.parquet(str(tmp_path / "landing" / f"h{i}"))
        stream = spark.readStream.schema(raw.schema).parquet(str(tmp_path / "landing" / "*"))
        count_messages(stream, one, str(tmp_path / "one_checkpoint"))
        start_counter_stream(stream, "parquet", {"path": each}, str(tmp_path / "each_checkpoint"),
                             ["msg_partition"]).awaitTermination()
    assert counters(spark.read.parquet(one)) == counters(ms.counted_messages(spark, sf_dir))
    assert counters(spark.read.parquet(each)) == counters(ms.terminal_counter_by_partition(spark, sf_dir))


def test_backfill_keeps_unusable_messages_apart(spark, small_dir, tmp_path):
    rows = ms.backfill_transactions_from_stream(spark, small_dir, str(tmp_path / "rows"), str(tmp_path / "rejects"))
    assert rows.count() > 0 and rows.where("tx_datetime not rlike '^.{10} .{8}$'").count() == 0
    rejects = spark.read.parquet(str(tmp_path / "rejects"))
    decoded = ms.decode_messages(rejects, keep=ms.MESSAGE_KEYS)
    assert decoded.where(~ms.any_missing(decoded, ms.MESSAGE_COLUMNS) & ms.F.col("tx_datetime").rlike(ms.EVENT_TIME)).count() == 0


def test_prediction_counters_read_small_files_together(spark, tmp_path, monkeypatch):
    # Predictions made up for the test, in six files.
    rows = spark.range(0, 60, 1, 6).selectExpr("id AS tranaction_id", "if(id % 3 = 0, 'a', 'b') AS model", "double(id % 2) AS prediction")
    rows.write.parquet(str(tmp_path / "eval_predictions.parquet"))
    monkeypatch.setattr(ms, "scratch_path", lambda _, name: str(tmp_path / name))
    found = {tuple(r) for r in ms.prediction_counters(spark, str(tmp_path)).collect()}
    assert found == {("a", 20, 10), ("b", 40, 20)}
    batches = [p for p in (tmp_path / "prediction_counters/checkpoint/offsets").iterdir() if p.name.isdigit()]
    assert len(batches) == 1
