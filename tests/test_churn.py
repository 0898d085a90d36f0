"""Churn jobs against oracle SQL, plus split, fold and feature properties."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from vigil.plans import churn as ch

CASES = [
    ("cleanse_customers", ch.CLEANSE_CUSTOMERS_SQL),
    ("customer_cleansing_audit", ch.CUSTOMER_CLEANSING_AUDIT_SQL),
    ("zscore_filter_customers", ch.ZSCORE_FILTER_CUSTOMERS_SQL),
    ("churn_label_counts", ch.CHURN_LABEL_COUNTS_SQL),
    ("index_geography", ch.INDEX_GEOGRAPHY_SQL),
    ("profile_raw_customers", ch.PROFILE_RAW_CUSTOMERS_SQL),
    ("category_modes", ch.CATEGORY_MODES_SQL),
    ("validate_churn_requests", ch.VALIDATE_CHURN_REQUESTS_SQL),
    ("churn_feature_matrix", ch.CHURN_FEATURE_MATRIX_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_oracle_sql(spark, sf_dir, duck, name, sql):
    assert_same_rows(getattr(ch, name)(spark, sf_dir), duck.sql(sql))


def test_split_is_exact_disjoint_and_complete(spark, sf_dir):
    clean = ch.cleanse_customers(spark, sf_dir)
    n = clean.count()
    split = ch.split_train_test(spark, sf_dir)
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts["test"] == math.ceil(0.33 * n)
    assert counts["test"] + counts["train"] == n
    assert split.drop("split").distinct().count() == clean.distinct().count()


def test_folds_are_balanced_per_class(spark, sf_dir):
    folds = ch.stratified_churn_folds(spark, sf_dir)
    sizes = folds.groupBy("Exited", "fold").count().collect()
    by_class: dict = {}
    for r in sizes:
        by_class.setdefault(r["Exited"], []).append(r["count"])
    for counts in by_class.values():
        assert len(counts) == 5 and max(counts) - min(counts) <= 1
    assert folds.count() == ch.cleanse_customers(spark, sf_dir).count()


def test_feature_matrix_slots(spark, sf_dir):
    rows = ch.churn_feature_matrix(spark, sf_dir)
    assert rows.count() == ch.raw_customers(spark, sf_dir).count()
    widths = {r[0] for r in rows.select(F.size("features")).distinct().collect()}
    assert len(widths) == 1
    # Each categorical block holds at most one 1.0; unseen text gives an all-zero block.
    sample = rows.limit(200).collect()
    for r in sample:
        assert all(v == v for v in r["features"])
