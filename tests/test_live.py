"""Live predictions against later labels, and the speed of stream scoring.

All rows are made up for the tests."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal
from vigil.operators.live import monthly_live_kpis
from vigil.plans.messages import backfill_transactions_from_stream


def scored(spark, rows):
    return spark.createDataFrame([(i, time, 1, 1, amount, 1, 1, p) for i, time, amount, p in rows],
                                 "tranaction_id long, tx_datetime string, customer_id long, terminal_id int, tx_amount double, "
                                 "tx_time_seconds int, tx_time_days int, prediction double")


def test_monthly_kpis_count_latest_labels_and_redeliveries_once(spark):
    jan, feb = "2023-01-05T10:00:00", "2023-02-05T10:00:00"
    rows = scored(spark, [(1, jan, 10.005, 0.0), (1, jan, 10.005, 0.0), (2, jan, 5.0, 1.0), (3, jan, 5.0, 1.0),
                          (4, jan, 5.0, 0.0), (5, feb, 7.0, 0.0), (6, None, 600000.0, 0.0)])
    day = lambda d: datetime(2023, 3, d)
    labels = spark.createDataFrame([(1, day(1), 0), (1, day(2), 1), (1, day(2), 1), (2, day(1), 0), (3, day(1), 1), (4, day(1), 1),
                                    (4, day(5), None), (6, day(1), 1), (77, day(1), 1)], "tranaction_id long, labelled_at timestamp, tx_fraud int")
    got = {r.month: tuple(r)[1:] for r in monthly_live_kpis(rows, labels).collect()}
    assert got == {"2023-01": (4, 3, 2, 1, 1, 1 - 2 / 3, Decimal("10.01"), False),
                   "2023-02": (1, 0, 0, 0, 0, None, Decimal("0.00"), None),
                   None: (1, 1, 1, 1, 0, 0.0, Decimal("600000.00"), False)}


def test_messages_that_differ_in_fractions_of_a_second_are_one_row(spark, tmp_path):
    value = '{"tranaction_id":1,"tx_datetime":"2023-01-05T10:00:00%s","customer_id":1,"terminal_id":2,"tx_amount":3.5,"tx_time_seconds":4,"tx_time_days":5}'
    rows = [(0, i, datetime(2023, 1, 5), b"1", (value % f).encode()) for i, f in enumerate(["", ".25", ".250001"])]
    spark.createDataFrame(rows, "msg_partition int, msg_offset long, msg_ts timestamp, key binary, value binary").write.parquet(f"{tmp_path}/tx_messages.parquet")
    spark.createDataFrame([(1, datetime(2023, 2, 1), 1)], "tranaction_id long, labelled_at timestamp, tx_fraud int").write.parquet(f"{tmp_path}/tx_fraud_labels.parquet")
    assert [tuple(r) for r in backfill_transactions_from_stream(spark, str(tmp_path)).collect()] == [
        (1, "2023-01-05 10:00:00", 1, 2, 3.5, 4, 5, 1)]
