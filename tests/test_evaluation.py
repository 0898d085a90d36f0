"""Evaluation jobs against oracle SQL evaluated by DuckDB."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows
from vigil.operators.thresholds import choose_threshold
from vigil.plans import evaluation as ev

CASES = [
    ("confusion_matrix_by_model", ev.CONFUSION_MATRIX_BY_MODEL_SQL, 9),
    ("accuracy_by_model", ev.ACCURACY_BY_MODEL_SQL, 9),
    ("precision_recall_f1_by_model", ev.PRECISION_RECALL_F1_BY_MODEL_SQL, 9),
    ("roc_auc_by_model", ev.ROC_AUC_BY_MODEL_SQL, 9),
    ("false_negative_transactions", ev.FALSE_NEGATIVE_TRANSACTIONS_SQL, 9),
    ("monthly_error_rate_kpis", ev.MONTHLY_ERROR_RATE_KPIS_SQL, 9),
    ("monthly_missed_fraud_loss", ev.MONTHLY_MISSED_FRAUD_LOSS_SQL, 9),
    ("monthly_fraud_model_report", ev.MONTHLY_FRAUD_MODEL_REPORT_SQL, 9),
    ("bootstrap_replicate_weights", ev.BOOTSTRAP_REPLICATE_WEIGHTS_SQL, 9),
    ("bootstrap_metrics", ev.BOOTSTRAP_METRICS_SQL, 9),
    ("bootstrap_metric_moments", ev.BOOTSTRAP_METRIC_MOMENTS_SQL, 7),
    ("bootstrap_f1_histogram", ev.BOOTSTRAP_F1_HISTOGRAM_SQL, 9),
    ("f1_normal_fit", ev.F1_NORMAL_FIT_SQL, 6),
    ("f1_confidence_interval", ev.F1_CONFIDENCE_INTERVAL_SQL, 6),
    ("choose_fraud_threshold", ev.CHOOSE_FRAUD_THRESHOLD_SQL, 9),
    ("required_sample_size", ev.REQUIRED_SAMPLE_SIZE_SQL, 9),
]


@pytest.mark.parametrize("name,sql,digits", CASES, ids=[c[0] for c in CASES])
def test_matches_oracle_sql(spark, sf_dir, duck, name, sql, digits):
    assert_same_rows(getattr(ev, name)(spark, sf_dir), duck.sql(sql), digits)


def test_compare_models_t_test(spark, sf_dir):
    rows = {r["metric"]: r for r in ev.compare_fraud_models(spark, sf_dir).collect()}
    boot = ev.bootstrap_metrics(spark, sf_dir).collect()
    import statistics
    for metric in ("f1", "precision"):
        a = [r[metric] for r in boot if r["model"] == "baseline"]
        b = [r[metric] for r in boot if r["model"] == "candidate"]
        sp = ((len(a) - 1) * statistics.variance(a) + (len(b) - 1) * statistics.variance(b)) / (
            len(a) + len(b) - 2)
        t = (statistics.mean(a) - statistics.mean(b)) / (sp * (1 / len(a) + 1 / len(b))) ** 0.5
        r = rows[metric]
        assert r["df"] == len(a) + len(b) - 2
        assert abs(r["t_stat"] - t) < 1e-9
        assert abs(r["difference"] - (statistics.mean(b) - statistics.mean(a))) < 1e-12
        assert 0.0 <= r["p_value"] <= 1.0
        assert r["reject"] == (r["p_value"] < 0.01)


def test_threshold_keeps_every_limit(spark):
    """Made-up scores: a month's refund brings its missed amount back below the cap."""
    rows = [("m", "2023-01-01", 600000.0, 1, 0.1), ("m", "2023-01-02", -200000.0, 1, 0.2),
            ("m", "2023-02-01", 10.0, 0, 0.2), ("m", "2023-02-01", 10.0, 1, 0.3),
            ("m", "2023-02-01", 10.0, 1, None), ("m", "2023-02-01", 10.0, None, 0.3),
            ("none", "2023-02-01", 10.0, 0, 0.5)]
    scored = spark.createDataFrame(
        rows, "model string, tx_datetime string, tx_amount double, tx_fraud int, probability double")
    best = lambda **limits: {r.model: tuple(r)[1:] for r in choose_threshold(scored, **limits).collect()}
    assert best(missed_limit=1, decline_limit=1)["m"] == (4, 0.1, 0, 1, 0.25)
    assert best(missed_limit=1, decline_limit=0)["m"] == (4, 0.3, 2, 0, 0.5)
    assert best(missed_limit=1, decline_limit=0, amount_limit=300000)["m"] == (4, None, None, None, None)
    assert best()["none"] == (1, None, None, None, None)
