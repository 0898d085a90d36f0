"""Transaction jobs against oracle SQL evaluated by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, normalise
from vigil.plans import transactions as tx

CASES = [
    ("drop_missing_transactions", tx.DROP_MISSING_TRANSACTIONS_SQL),
    ("filter_datetime_format", tx.FILTER_DATETIME_FORMAT_SQL),
    ("drop_duplicate_transactions", tx.DROP_DUPLICATE_TRANSACTIONS_SQL),
    ("duplicate_row_count", tx.DUPLICATE_ROW_COUNT_SQL),
    ("row_counts_per_source_file", tx.ROW_COUNTS_PER_SOURCE_FILE_SQL),
    ("fraud_scenario_counts", tx.FRAUD_SCENARIO_COUNTS_SQL),
    ("distinct_terminals", tx.DISTINCT_TERMINALS_SQL),
    ("missing_value_profile", tx.MISSING_VALUE_PROFILE_SQL),
    ("exact_transaction_quartiles", tx.EXACT_TRANSACTION_QUARTILES_SQL),
    ("iqr_upper_fence_amount", tx.IQR_UPPER_FENCE_AMOUNT_SQL),
    ("preview_transactions", tx.PREVIEW_TRANSACTIONS_SQL),
    ("assemble_fraud_features", tx.ASSEMBLE_FRAUD_FEATURES_SQL),
    ("raw_file_quality_report", tx.RAW_FILE_QUALITY_REPORT_SQL),
    ("transaction_cleansing_audit", tx.TRANSACTION_CLEANSING_AUDIT_SQL),
    ("cleanse_transactions", tx.CLEANSE_TRANSACTIONS_SQL),
    ("profile_raw_transactions", tx.PROFILE_RAW_TRANSACTIONS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_oracle_sql(spark, sf_dir, duck, name, sql):
    assert_same_rows(getattr(tx, name)(spark, sf_dir), duck.sql(sql))


def test_sketch_quartiles_within_rank_error(spark, sf_dir, duck):
    got = {r["column_name"]: r for r in tx.approx_transaction_quartiles(spark, sf_dir).collect()}
    for c in tx.QUARTILE_COLUMNS:
        values = sorted(v for (v,) in duck.sql(
            f"SELECT {c}::DOUBLE FROM transactions_raw WHERE {c} IS NOT NULL "
            f"AND NOT isnan({c}::DOUBLE)").fetchall())
        n = len(values)
        for p, q in ((0.25, got[c]["q1"]), (0.75, got[c]["q3"])):
            assert q in values
            import bisect
            import math
            lo, hi = bisect.bisect_left(values, q) + 1, bisect.bisect_right(values, q)
            exact = math.ceil(p * n)
            assert min(abs(r - exact) for r in (lo, hi)) <= 0.05 * n or lo <= exact <= hi


def test_samples_are_repeatable_and_sized(spark, sf_dir):
    n = tx.raw_transactions(spark, sf_dir).count()
    exact = tx.sample_exact_fraction(spark, sf_dir)
    assert exact.count() == int(0.1 * n + 0.5)
    again = tx.sample_exact_fraction(spark, sf_dir)
    assert normalise(map(tuple, exact.collect())) == normalise(map(tuple, again.collect()))
    k = tx.sample_transactions_bernoulli(spark, sf_dir).count()
    assert abs(k - 0.1 * n) <= 4 * (0.09 * n) ** 0.5


def test_publish_round_trip(spark, sf_dir):
    import json
    import math
    published = tx.publish_transactions(spark, sf_dir).collect()
    raw = tx.raw_transactions(spark, sf_dir).collect()
    assert len(published) == len(raw)
    keys = sorted((r["key"] is None, r["key"] or "") for r in published)
    want = sorted((r["tranaction_id"] is None, "" if r["tranaction_id"] is None
                   else str(r["tranaction_id"])) for r in raw)
    assert keys == want
    for r in published[:500]:
        obj = json.loads(r["value"])
        amount = obj.get("tx_amount")
        assert amount is None or isinstance(amount, (int, float))
        if isinstance(amount, float) and math.isnan(amount):
            assert "NaN" in r["value"] and '"NaN"' not in r["value"]


def test_late_arrival_profile(spark, sf_dir, duck):
    assert_same_rows(tx.late_arrival_profile(spark, sf_dir), duck.sql(tx.LATE_ARRIVAL_PROFILE_SQL))


def test_transaction_history_features(spark, sf_dir, duck):
    assert_same_rows(tx.transaction_history_features(spark, sf_dir), duck.sql(tx.TRANSACTION_HISTORY_FEATURES_SQL), 6)


def test_snapshot_runs_cleanse_each_input_once(spark, small_dir, monkeypatch):
    cleansed, written = [], []
    cleanse, write = tx.cl.cleanse_transactions, tx.write_snapshot

    def counted(rows, **options):
        cleansed.append(cleanse(rows, **options))
        return cleansed[-1]

    def recorded(rows, root, run_id):
        write(rows, root, run_id)
        written.append((root, run_id, rows.count()))
    monkeypatch.setattr(tx.cl, "cleanse_transactions", counted)
    monkeypatch.setattr(tx, "write_snapshot", recorded)
    got = tx.cleansed_snapshot_by_run(spark, small_dir)
    assert [run_id for _, run_id, _ in written] == ["r1", "r2", "r1"] and len(cleansed) == 2
    assert not any(result.cached.is_cached for result in cleansed)
    # Rewriting r1 replaced it entirely and left r2 as it was.
    (root, _, whole), (_, _, part), _ = written
    assert tx.read_snapshot(spark, root, "r1").count() == whole > part == got.count()
    early = cleanse(tx.raw_transactions(spark, small_dir).where("source_file <= '2023-06-30.csv'"), rel_error=0.0)
    assert got.drop("run_id").exceptAll(early.clean).isEmpty() and {r.run_id for r in got.select("run_id").distinct().collect()} == {"r2"}
    early.release()
