"""Operator tests on small rows built here, including odd ones, checked against
brute-force Python versions."""

from __future__ import annotations

import hashlib
import json
import math
import random
import subprocess
import sys

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions.distributions import t_quantile, t_two_sided_p
from vigil.functions.hashing import poisson_thresholds
from vigil.functions.jsonio import decode_json, encode_json
from vigil.operators import cleanse as cl
from vigil.operators import monitor as mo
from vigil.operators import quantiles as qt
from vigil.operators import sampling as sm
from vigil.schemas import MESSAGE_SCHEMA


def lower_quantile(values, p):
    v = sorted(values)
    return v[max(1, math.ceil(p * len(v))) - 1]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_quantiles_match_sorting(spark, seed):
    rng = random.Random(seed)
    values = [rng.choice([rng.gauss(0, 1e6), float(rng.randint(-5, 5)), 0.0, 1e-300])
              for _ in range(3000)] + [float("nan"), None]
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(7)
    clean = [v for v in values if v is not None and not math.isnan(v)]
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.999, 1.0]
    got = qt.exact_quantiles(df, "x", probs, buckets=16)
    assert got == [lower_quantile(clean, p) for p in probs]


def test_exact_quantiles_on_longs_and_empty(spark):
    big = [(-(2 ** 63)) + 5, 2 ** 63 - 7, 0, 12345678901234567, -1]
    df = spark.createDataFrame([(v,) for v in big * 3], "x long")
    assert qt.kth_smallest(df, "x", [1, 7, 15], buckets=4) == [sorted(big * 3)[i] for i in (0, 6, 14)]
    empty = spark.createDataFrame([], "x double")
    assert qt.exact_quantiles(empty, "x", [0.25]) == [None]


def test_datetime_shape_rules(spark):
    # Made-up event times covering each accepted and rejected shape.
    texts = ["2023-01-01 10:00:00", "2023-13-01 24:00:00", "2023-01-01T10:00:00",
             "2023-01-01 10:00:00 ", "2023-01-01 10:00:00.123", "", None, "2023-01-01 10:00:00\n",
             "２023-01-01 10:00:00", "2023-02-30 10:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "tx_datetime string")
    loose = {r[0] for r in cl.filter_datetime_format(df).collect()}
    strict = {r[0] for r in cl.filter_datetime_format(df, strict=True).collect()}
    assert loose == {"2023-01-01 10:00:00", "2023-13-01 24:00:00", "2023-02-30 10:00:00"}
    assert strict == {"2023-01-01 10:00:00"}


def test_iqr_fence_keeps_negative_and_drops_nan(spark):
    rows = [(float(x),) for x in range(1, 101)] + [(-1000.0,), (float("nan"),), (None,), (1e9,)]
    df = spark.createDataFrame(rows, "a double")
    kept, stats = cl.filter_iqr_upper(df, "a", rel_error=0.0)
    values = [r[0] for r in kept.collect()]
    assert -1000.0 in values and 1e9 not in values and len(values) == 101
    assert stats["fence"] == stats["q3"] + 1.5 * (stats["q3"] - stats["q1"])


def test_zscore_constant_column_keeps_rows(spark):
    rows = [(1.0, float(i)) for i in range(50)] + [(1.0, 1000.0)]
    df = spark.createDataFrame(rows, "a double, b double")
    kept = cl.zscore_keep(df, ["a", "b"], 3.0)
    assert kept.count() == 50


def test_sample_exact_independent_of_partitioning(spark):
    df = spark.range(0, 1003).withColumnRenamed("id", "k")
    a = sorted(r[0] for r in sm.sample_exact(df.repartition(1), 0.1, 7, ["k"]).collect())
    b = sorted(r[0] for r in sm.sample_exact(df.repartition(13), 0.1, 7, ["k"]).collect())
    assert a == b and len(a) == 100


def test_split_with_repeated_keys_is_exact(spark):
    # Every key repeated: ties at the cut are broken within the tied rows.
    df = spark.createDataFrame([(i % 10,) for i in range(101)], "k long")
    split = sm.train_test_split(df, 0.33, 42, ["k"])
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts == {"test": 34, "train": 67}


def test_bootstrap_weights_match_md5_draws(spark):
    df = spark.createDataFrame([(i,) for i in [5, 17, 123456789012]], "tranaction_id long")
    got = {(r[0], r[1]): r[2] for r in sm.bootstrap_weights(df, "tranaction_id", 20, 42).collect()}
    cdf = poisson_thresholds()
    for b in range(20):
        for i in (5, 17, 123456789012):
            u = int(hashlib.md5(f"42:{b}:{i}".encode()).hexdigest()[:8], 16) / 2 ** 32
            w = sum(1 for c in cdf if u >= c)
            assert got.get((b, i), 0) == w


FIRST_TABLE = """
import sys
from pyspark.sql import SparkSession
from vigil.operators.ordered import running_sums
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
found = running_sums(spark.read.parquet(sys.argv[1]).selectExpr("*", "1 AS v", "0 AS g"), ["g"], ["at", "id"], ["v"], 6)
assert all(r["before_v"] == r["id"] for r in found.collect())
"""


def test_running_sums_over_the_first_table_of_a_session(spark, tmp_path):
    """Spark numbers columns from 0, and low numbers are where it may mix them up."""
    spark.range(200).selectExpr("id", "timestamp_seconds(id * 60) AS at").coalesce(1).write.parquet(str(tmp_path / "rows"))
    subprocess.run([sys.executable, "-c", FIRST_TABLE, str(tmp_path / "rows")], check=True)


def test_decode_json_strict_types(spark):
    # Made-up message values, one per decoding rule.
    values = [
        '{"tranaction_id": 1, "tx_datetime": "2023-01-01T00:00:00", "customer_id": 2, '
        '"terminal_id": 3, "tx_amount": 4.5, "tx_time_seconds": 6, "tx_time_days": 0}',
        '{"tranaction_id": "1", "tx_amount": "12,50", "terminal_id": 1.0, "tx_datetime": 5}',
        '{"tranaction_id": 7, "tx_amount": 3, "terminal_id": 3000000000, "channel": "карта"}',
        '{"tranaction_id": 8} trailing', '[1, 2]', '', 'not json', '{"tx_amount": "NaN"}',
        '{"tx_datetime": "caf\\u00e9", "tx_amount": null}',
    ]
    df = spark.createDataFrame([(i, v.encode()) for i, v in enumerate(values)], "i int, value binary")
    got = {r["i"]: r for r in decode_json(df, MESSAGE_SCHEMA, keep=["i"]).collect()}
    assert got[0]["tx_amount"] == 4.5 and got[0]["terminal_id"] == 3
    assert got[1]["tranaction_id"] is None and got[1]["tx_amount"] is None
    assert got[1]["terminal_id"] is None and got[1]["tx_datetime"] is None
    assert got[2]["tranaction_id"] == 7 and got[2]["tx_amount"] == 3.0 and got[2]["terminal_id"] is None
    for i in (3, 4, 5, 6):
        assert all(got[i][c] is None for c in MESSAGE_SCHEMA.fieldNames())
    assert got[7]["tx_amount"] is None
    assert got[8]["tx_datetime"] == "café" and got[8]["tx_amount"] is None


def test_encode_json_writes_bare_nan_and_omits_nulls(spark):
    df = spark.createDataFrame([(1, float("nan"), None), (2, 2.5, "x")], "id long, a double, s string")
    out = {r["key"]: r["value"] for r in encode_json(df, ["id", "a", "s"], key="id").collect()}
    assert out["1"] == '{"id":1,"a":NaN}'
    assert json.loads(out["2"]) == {"id": 2, "a": 2.5, "s": "x"}


def brute_counter(terminals, limit=5):
    counter, alert, counters, events = 0, False, [], []
    for t in terminals:
        if t == 13:
            counter = 0
            if alert:
                events.append("cleared")
                alert = False
            else:
                events.append(None)
        else:
            counter += 1
            if counter > limit and not alert:
                events.append("fired")
                alert = True
            else:
                events.append(None)
        counters.append(counter)
    return counters, events


def test_reset_counter_and_alerts_match_sequential(spark):
    rng = random.Random(11)
    terminals = [13 if rng.random() < 0.12 else rng.randint(1, 50) for _ in range(800)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(terminals)], "pos long, terminal_id int")
    counted = mo.reset_counter(df, F.col("terminal_id") == 13, ["pos"])
    got = {r["pos"]: r["counter"] for r in counted.collect()}
    want, events = brute_counter(terminals)
    assert [got[i] for i in range(len(terminals))] == want
    alerts = {r["pos"]: r["event"] for r in mo.threshold_alerts(counted, ["pos"]).collect()}
    assert alerts == {i: e for i, e in enumerate(events) if e}


def test_streaming_counter_equals_batch(spark, tmp_path):
    from vigil.streaming.counters import counter_stream
    rng = random.Random(3)
    terminals = [13 if rng.random() < 0.1 else rng.randint(1, 9) for _ in range(300)]
    rows = [(0, i, t, t == 13) for i, t in enumerate(terminals)]
    schema = "k int, pos long, terminal_id int, is_reset boolean"
    landing = tmp_path / "landing"
    for part, chunk in enumerate([rows[:120], rows[120:200], rows[200:]]):
        spark.createDataFrame(chunk, schema).write.parquet(str(landing / f"b{part}"))
        stream = spark.readStream.schema(schema).parquet(str(landing / "*"))
        q = (counter_stream(stream, ["k"], ["pos"], "is_reset", ["pos", "terminal_id"])
             .writeStream.format("parquet").option("path", str(tmp_path / "out"))
             .option("checkpointLocation", str(tmp_path / "chk")).trigger(availableNow=True).start())
        q.awaitTermination()
    out = spark.read.parquet(str(tmp_path / "out")).collect()
    want, events = brute_counter(terminals)
    assert sorted((r["pos"], r["counter"], r["event"]) for r in out) == \
        [(i, want[i], events[i]) for i in range(len(terminals))]


def test_student_t_values():
    assert abs(t_quantile(0.975, 99) - 1.98421695) < 1e-7
    assert abs(t_two_sided_p(1.98421695, 99) - 0.05) < 1e-7
    assert abs(t_quantile(0.995, 10) - 3.169272667) < 1e-7


def test_exact_quantiles_fallback_refinement(spark, monkeypatch):
    # A coarse sketch and a tiny gather limit force the bucketed refinement.
    monkeypatch.setattr(qt, "LOCAL_FINISH_LIMIT", 5)
    monkeypatch.setattr(qt, "BRACKET_ACCURACY", 4)
    rng = random.Random(9)
    values = [float(rng.randint(-1000, 1000)) / 7 for _ in range(2000)]
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(5)
    probs = [0.1, 0.25, 0.75, 0.9]
    assert qt.exact_quantiles(df, "x", probs, buckets=8) == [lower_quantile(values, p) for p in probs]


def test_exact_quantiles_beside_infinite_values(spark, monkeypatch):
    monkeypatch.setattr(qt, "LOCAL_FINISH_LIMIT", 5)
    values = [float(i % 100) for i in range(900)] + [1e9, -1e300, math.inf, -math.inf] * 20
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(40)
    probs = [0.01, 0.25, 0.75, 0.95, 0.99]
    assert qt.exact_quantiles(df, "x", probs, buckets=8) == [lower_quantile(values, p) for p in probs]


def test_exact_quantiles_shuffle_from_few_partitions(spark):
    rows = spark.range(0, 1000, 1, 200)
    values, _ = qt._value_column(rows, "id")
    assert values.rdd.getNumPartitions() == 2 * spark.sparkContext.defaultParallelism


def test_removal_audit_charges_first_failing_rule(spark):
    df = spark.createDataFrame([(1, "a"), (None, "b"), (3, None), (None, None), (5, "e")],
                               "x int, s string")
    audit = {r["step"]: (r["rows_in"], r["removed"], r["rows_out"]) for r in cl.removal_audit(
        df, [("x_present", F.col("x").isNotNull()), ("s_present", F.col("s").isNotNull())]).collect()}
    assert audit == {"input": (5, 0, 5), "x_present": (5, 2, 3), "s_present": (3, 1, 2)}


def test_profile_sketch_distinct_counts_are_close(spark):
    from vigil.operators.profile import column_profile
    df = spark.range(0, 20000).selectExpr("id", "id % 97 AS m", "cast(id % 5 AS string) AS s")
    exact = {r["column_name"]: r["distinct_values"] for r in column_profile(df).collect()}
    approx = {r["column_name"]: r["distinct_values"] for r in column_profile(df, exact=False).collect()}
    assert exact == {"id": 20000, "m": 97, "s": 5}
    for c, n in exact.items():
        assert abs(approx[c] - n) <= 0.05 * n


def test_exact_profile_does_not_copy_rows_per_column(spark):
    from vigil.operators.profile import column_profile
    rows = [(1, 0.0, "a"), (1, -0.0, "a"), (2, float("nan"), ""), (None, float("nan"), None), (None, None, None)]
    found = column_profile(spark.createDataFrame(rows, "i int, x double, s string"))
    assert "Expand" not in found._jdf.queryExecution().toString()
    assert [(r.rows, r.duplicate_rows, r.missing, r.distinct_values) for r in found.orderBy("column_no").collect()] == [
        (5, 1, 2, 2), (5, 1, 3, 2), (5, 1, 3, 2)]


@pytest.mark.parametrize("limit", [50_000, 3])
def test_kth_smallest_counts_values_below(spark, monkeypatch, limit):
    monkeypatch.setattr(qt, "LOCAL_FINISH_LIMIT", limit)
    rng = random.Random(21)
    values = [rng.randint(-20, 20) for _ in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "x long").repartition(3)
    ranks = [1, 2, 137, 250, 499, 500]
    got = qt.kth_smallest_with_counts(df, "x", ranks, buckets=4)
    ordered = sorted(values)
    for r, (v, less) in zip(ranks, got):
        assert v == ordered[r - 1] and less == sum(1 for x in values if x < v)


def test_exact_quantiles_many_mixed_types(spark):
    rng = random.Random(17)
    rows = [(rng.randint(-50, 50), rng.gauss(0, 3), rng.randint(-(2 ** 62), 2 ** 62))
            for _ in range(1500)] + [(None, float("nan"), None)]
    df = spark.createDataFrame(rows, "i int, d double, l long").repartition(4)
    probs = [0.25, 0.5, 0.75]
    got = qt.exact_quantiles_many(df, {"i": probs, "d": probs, "l": probs})
    for c, idx in (("i", 0), ("d", 1), ("l", 2)):
        clean = [r[idx] for r in rows if r[idx] is not None and r[idx] == r[idx]]
        assert got[c] == [lower_quantile(clean, p) for p in probs]
    assert all(isinstance(v, int) for v in got["i"] + got["l"])


def test_bernoulli_sample_with_and_without_key(spark):
    df = spark.range(0, 20000).withColumnRenamed("id", "k")
    keyed = sm.sample_bernoulli(df, 0.1, 3, ["k"]).count()
    unkeyed = sm.sample_bernoulli(df, 0.1, 3, None).count()
    for k in (keyed, unkeyed):
        assert abs(k - 2000) <= 4 * (0.09 * 20000) ** 0.5


def test_past_totals_are_running_totals(spark):
    from vigil.operators.history import past_totals
    # Seconds made up for the test, with gaps, repeats and times before 0.
    times = [-7, -3, -3, 0, 1, 2, 2, 4, 9, 10, 11, 19, 20, 21, 22, 40]
    rows = spark.createDataFrame([(k, t, float(i)) for k in (1, 2) for i, t in enumerate(times) if (i + k) % 5],
                                 "k int, t int, v double")
    held = [tuple(r) for r in rows.collect()]
    for oldest, newest in ((9, 0), (19, 10), (5, 5), (0, 0)):
        found = past_totals(rows, "k", "t", "v", oldest, newest)
        # A window with two fixed ends would read all its rows again for each row.
        assert "specifiedwindowframe(RangeFrame, -" not in found._jdf.queryExecution().toString()
        expected = {(k, t): [v for k2, t2, v in held if k2 == k and t - oldest <= t2 <= t - newest] for k, t, _ in held}
        assert {(r.k, r.t): (r["count"], r.total) for r in found.collect()} == {
            at: (len(v), sum(v) if v else None) for at, v in expected.items()}


def test_past_totals_keep_every_row_and_shuffle_once(spark):
    from vigil.operators.history import past_totals
    # Made up for the test: repeated rows, missing values and keys, and one amount that dwarfs the others.
    held = [(k, t, v, f"row {t}") for k in (1, None) for t, v in
            [(-8, 3), (-8, 3), (0, None), (1, 2), (1, 5), (6, 10 ** 17), (9, None), (12, 1), (17, 7), (40, 4), (41, None)]]
    for kind, number in (("long", int), ("double", float)):
        held = [(k, t, None if v is None else number(v), x) for k, t, v, x in held]
        rows = spark.createDataFrame(held, f"k int, t int, v {kind}, x string")
        for oldest, newest in ((9, 0), (19, 10), (5, 5), (0, 0)):
            found = past_totals(rows, "k", "t", "v", oldest, newest)
            plan = found._jdf.queryExecution().executedPlan().toString()
            assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan
            expected = []
            for k, t, v, x in held:
                span = [v2 for k2, t2, v2, _ in held if k2 == k and t - oldest <= t2 <= t - newest]
                values = [v2 for v2 in span if v2 is not None]
                expected.append((k, t, v, x, len(span), sum(values) if values else None))
            assert sorted(map(str, expected)) == sorted(str(tuple(r)) for r in found.collect())
