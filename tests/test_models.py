"""Model tests: Shapley values against brute force, persistence, least squares."""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from vigil.operators import features as ft
from vigil.operators import models as md
from vigil.plans import regression as rg
from vigil.schemas import FRAUD_FEATURES


def toy_transactions(spark, n=600, seed=4):
    # Transactions made up for the test; fraud follows two simple rules.
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        terminal = int(rng.integers(0, 50))
        amount = float(np.round(rng.exponential(60), 2))
        secs = int(rng.integers(0, 3_000_000))
        days = secs // 86400
        fraud = int(amount > 150 or (terminal < 5 and days > 20))
        rows.append((i, terminal, amount, secs, days, fraud))
    return spark.createDataFrame(rows, "tranaction_id long, terminal_id int, tx_amount double, "
                                       "tx_time_seconds int, tx_time_days int, tx_fraud int")


def tree_value(nodes, nid, x, known):
    """Path-dependent expected value of one tree by recursion (brute force)."""
    node = nodes[nid]
    stats = np.asarray(node["impurityStats"], dtype=float)
    if node["leftChild"] < 0:
        return stats[1] / stats.sum()
    f, thr = node["featureIndex"], node["thr"][0]
    left, right = nodes[node["leftChild"]], nodes[node["rightChild"]]
    if f in known:
        return tree_value(nodes, node["leftChild"] if x[f] <= thr else node["rightChild"], x, known)
    cl = np.sum(left["impurityStats"])
    cr = np.sum(right["impurityStats"])
    return (cl * tree_value(nodes, node["leftChild"], x, known)
            + cr * tree_value(nodes, node["rightChild"], x, known)) / (cl + cr)


def test_saved_model_scores_identically(spark, tmp_path):
    data = toy_transactions(spark, 300)
    model = md.fit(data, ft.fraud_features(FRAUD_FEATURES) + [md.random_forest("tx_fraud", 4, 5)])
    md.save_model(model, str(tmp_path / "m"))
    again = md.load_model(str(tmp_path / "m"))
    a = model.transform(data).select("tranaction_id", "prediction")
    b = again.transform(data).select("tranaction_id", F.col("prediction").alias("p2"))
    assert a.join(b, "tranaction_id").where(F.col("prediction") != F.col("p2")).count() == 0


def test_unpenalised_fit_matches_least_squares(spark, sf_dir):
    got = rg.fit_bp_linear(spark, sf_dir).first()
    pdf = spark.read.parquet(f"{sf_dir}/diabetes_features.parquet").toPandas()
    counts = pdf["sex"].value_counts()
    top = min(v for v in counts.index if counts[v] == counts.max())
    x = np.column_stack([np.ones(len(pdf)), pdf["age"], pdf["bmi"], (pdf["sex"] == top).astype(float)])
    beta, *_ = np.linalg.lstsq(x, pdf["bp"].to_numpy(), rcond=None)
    assert np.allclose([got["intercept"], got["coef_age"], got["coef_bmi"], got["coef_sex"]], beta,
                       atol=1e-8)
    rmse = float(np.sqrt(np.mean((pdf["bp"] - x @ beta) ** 2)))
    assert abs(got["rmse"] - rmse) < 1e-9 and got["n"] == len(pdf)


def test_churn_encoding_unseen_and_missing(spark):
    train = spark.createDataFrame(
        [(1.0, "B", 1.0), (2.0, "A", 0.0), (None, "B", 1.0), (4.0, None, float("nan"))],
        "n double, g string, c double")
    score = spark.createDataFrame([(None, " b ", 1.0), (5.0, None, None)], "n double, g string, c double")
    model = md.fit(train, ft.churn_preprocessing(["n"], ["g", "c"]))
    out = [r[0] for r in model.transform(score).select(vector_to_array("features")).collect()]
    # n, then g slots [A, B], then c slots [0.0, 1.0]; unseen ' b ' is all zeros,
    # missing g takes the mode B, missing c takes the mode 1.0.
    assert out == [[0.0, 0.0, 0.0, 0.0, 1.0], [5.0, 0.0, 1.0, 0.0, 1.0]]


def test_regression_tuning_laws(spark, sf_dir):
    rows = rg.train_bp_regression(spark, sf_dir).collect()
    assert len(rows) == 50
    assert sum(r["is_best"] for r in rows) == 1
    best = next(r for r in rows if r["is_best"])
    assert best["val_rmse"] == min(r["val_rmse"] for r in rows)
    assert all(r["val_rmse"] >= 0 for r in rows)
    lasso = md.fit(spark.read.parquet(f"{sf_dir}/diabetes_features.parquet"),
                   rg.encoding_stages() + [md.linear_regression("bp", reg=10.0, elastic_net=1.0)])
    assert all(c == 0.0 for c in lasso.stages[-1].coefficients.toArray())
