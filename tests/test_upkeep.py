"""Stored sketches, the row register and drift.  All rows are made up for the tests
except where they come from the test tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.conftest import assert_same_rows
from vigil.operators import sketches
from vigil.plans import transactions, upkeep
from vigil.sources.register import RowRegister


def rank_error(values: list, found: float, p: float) -> float:
    """How far, as a share of the values, ``found`` lies from rank ceil(p * n)."""
    at = [i + 1 for i, v in enumerate(sorted(values)) if v == found]
    assert at, found
    return min(abs(i - math.ceil(p * len(values))) for i in at) / len(values)


def test_fences_follow_the_files_over_fresh_starts(spark, small_dir, tmp_path):
    store, raw = str(tmp_path / "store"), transactions.raw_transactions(spark, small_dir)
    columns = upkeep.TRANSACTION_OUTLIER_COLUMNS
    early = sketches.summarise_new_files(raw.where("source_file < '2023-06'"), store, columns)
    assert early == sorted(early) and early
    # What an addition left that failed half-way.
    spark.range(3).write.parquet(f"{store}/added=2")
    (tmp_path / "store" / "added=2" / "_SUCCESS").unlink()
    got = upkeep.running_outlier_fences(spark.newSession(), small_dir, store).collect()
    assert sketches.summarise_new_files(raw, store, columns) == []
    rows = raw.select("source_file", *columns).collect()
    assert len(got) == len(columns) * len({r.source_file for r in rows})
    for r in got[::7]:
        values = [float(x[r.column_name]) for x in rows if x.source_file <= r.source_file
                  and x[r.column_name] is not None and not math.isnan(x[r.column_name])]
        assert r.n_values == len(values)
        if values:
            assert rank_error(values, r.q1, 0.25) <= 0.05 and rank_error(values, r.q3, 0.75) <= 0.05
            assert r.q1 <= r.q3 and r.upper_fence == r.q3 + 1.5 * (r.q3 - r.q1)


def test_files_without_values_have_no_fence(spark, tmp_path):
    rows = spark.createDataFrame([("a", None), ("a", math.nan), ("b", 3.0), ("b", 1.0), ("c", None)], "source_file string, x double")
    sketches.summarise_new_files(rows, str(tmp_path / "s"), ["x"])
    got = sketches.running_fences(sketches.file_summaries(spark, str(tmp_path / "s"))).orderBy("source_file").collect()
    assert [tuple(r) for r in got] == [("a", "x", 0, None, None, None), ("b", "x", 2, 1.0, 3.0, 6.0), ("c", "x", 2, 1.0, 3.0, 6.0)]


SCHEMA = T.StructType().add("id", "long").add("name", "string").add("x", "double")


def test_register_takes_each_row_once(spark, tmp_path):
    path = str(tmp_path / "register")
    first = [(1, "a", 0.0), (1, "a", -0.0), (1, "b", 0.0), (2, None, math.nan), (2, None, math.nan), (None, None, None)]
    RowRegister(spark, path, SCHEMA, 4).add(spark.createDataFrame(first, SCHEMA), 1)
    second = [(1, "b", 0.0), (2, None, math.nan), (2, "", math.nan), (3, "c", 1.5), (None, None, None)]
    again = RowRegister(spark.newSession(), path, SCHEMA, 4)
    for _ in range(2):  # a repeated run adds nothing
        again.add(spark.createDataFrame(second, SCHEMA), 2)
    got = [(r.id, r.name, str(r.x).lstrip("-"), r.run) for r in again.rows().collect()]
    want = [(1, "a", "0.0", 1), (1, "b", "0.0", 1), (2, None, "nan", 1), (None, None, "None", 1), (2, "", "nan", 2), (3, "c", "1.5", 2)]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_stored_rows_are_not_shuffled_again(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    register = RowRegister(session, str(tmp_path / "r"), SCHEMA, 4)
    rows = session.range(1000).select("id", F.lit("a").alias("name"), F.rand(1).alias("x"))
    register.add(rows, 1)
    plan = register.unseen(rows)._jdf.queryExecution().executedPlan().toString()
    join = plan[plan.index("SortMergeJoin"):]
    stored = join[join.index("FileScan"):]
    assert "Bucketed: true" in stored
    above_scan = join[:join.index("FileScan")].rsplit("Sort [", 1)[1]
    assert "Exchange" not in above_scan


def test_drift_matches_sql(spark, sf_dir, duck):
    assert_same_rows(upkeep.monthly_feature_drift(spark, sf_dir), duck.sql(upkeep.MONTHLY_FEATURE_DRIFT_SQL), 8)
