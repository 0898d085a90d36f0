"""Jobs over held-out fraud predictions: metrics, monthly KPIs, bootstrap and tests.

``eval_predictions`` holds, for each model, its predicted class and fraud
probability on the same held-out transactions.  Every job reports per model
in one pass over the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.operators import metrics as mt
from vigil.operators import sampling as sm
from vigil.operators import stats as st
from vigil.operators.profile import column_moments
from vigil.operators.thresholds import choose_threshold
from vigil.session import materialize, scratch_path
from vigil.sources.tables import read_table, write_parquet

EVAL = "eval_predictions"
MODEL = ["model"]
BY_MONTH = ["model", "month"]
ID = "tranaction_id"
# Bootstrap settings: replicates and seed of the resampling weights.
REPLICATES = 100
SEED = 42
BASELINE, CANDIDATE = "baseline", "candidate"


def eval_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EVAL)


def _monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return eval_predictions(spark, data_dir).withColumn("month", mt.month_of("tx_datetime"))


def confusion_matrix_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.confusion_matrix(eval_predictions(spark, data_dir), MODEL, with_skipped=True)


def choose_fraud_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's threshold with the fewest errors within the business limits."""
    return choose_threshold(eval_predictions(spark, data_dir))


def accuracy_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.accuracy(eval_predictions(spark, data_dir), MODEL)


def precision_recall_f1_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.precision_recall_f1(eval_predictions(spark, data_dir), MODEL)


def roc_auc_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.roc_auc(eval_predictions(spark, data_dir), MODEL)


def false_negative_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.false_negatives(eval_predictions(spark, data_dir))


def monthly_error_rate_kpis(spark: SparkSession, data_dir: str,
                            missed_limit: float = mt.MISSED_RATE_LIMIT,
                            decline_limit: float = mt.DECLINE_RATE_LIMIT) -> DataFrame:
    return mt.error_rate_kpis(_monthly(spark, data_dir), BY_MONTH,
                              missed_limit=missed_limit, decline_limit=decline_limit)


def monthly_missed_fraud_loss(spark: SparkSession, data_dir: str,
                              limit: float = mt.MISSED_AMOUNT_LIMIT) -> DataFrame:
    return mt.missed_fraud_loss(_monthly(spark, data_dir), BY_MONTH, limit=limit)


def monthly_fraud_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, rates, missed amount and all limit checks per model
    and month, from one aggregation."""
    df = mt.counted(_monthly(spark, data_dir))
    missed = (F.col("tx_fraud") == 1) & (F.col("prediction") == 0.0)
    counts = df.groupBy(*BY_MONTH).agg(
        *mt.confusion_counts(F.col("tx_fraud"), F.col("prediction")),
        F.coalesce(F.sum(F.when(missed, F.col("tx_amount").cast(mt.MONEY))),
                   F.lit(0).cast(mt.MONEY)).cast(mt.MONEY).alias("missed_amount"))
    r = mt.with_rates(counts)
    n = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    ok = ((F.col("fn") / n <= F.lit(mt.MISSED_RATE_LIMIT)) &
          (F.col("fp") / n <= F.lit(mt.DECLINE_RATE_LIMIT)) &
          (F.col("missed_amount") <= F.lit(mt.MISSED_AMOUNT_LIMIT)))
    return r.select(*BY_MONTH, "tp", "fp", "fn", "tn", "precision", "recall", "f1",
                    "missed_amount", ok.alias("kpis_ok"))


def bootstrap_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.bootstrap_metrics(eval_predictions(spark, data_dir), MODEL, ID, REPLICATES, SEED)


def bootstrap_replicate_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return sm.bootstrap_weights(eval_predictions(spark, data_dir), ID, REPLICATES, SEED)


def bootstrap_metric_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_moments(bootstrap_metrics(spark, data_dir), ["f1", "precision", "recall", "auc"],
                          by=MODEL)


def bootstrap_f1_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    # The histogram reads the replicates three times, so they are computed first.
    return st.histogram(materialize(bootstrap_metrics(spark, data_dir)), "f1", bins, by=MODEL)


def f1_normal_fit(spark: SparkSession, data_dir: str, points: int = 100) -> DataFrame:
    return st.normal_fit(bootstrap_metrics(spark, data_dir), "f1", points, by=MODEL)


def f1_confidence_interval(spark: SparkSession, data_dir: str, level: float = 0.95) -> DataFrame:
    return st.mean_confidence_interval(bootstrap_metrics(spark, data_dir), "f1", level, by=MODEL)


def required_sample_size(spark: SparkSession, data_dir: str, delta: float = 0.01,
                         alpha: float = 0.05, power: float = 0.8) -> DataFrame:
    return st.required_sample_size(bootstrap_metrics(spark, data_dir), "f1", delta, alpha, power,
                                   by=MODEL)


def compare_fraud_models(spark: SparkSession, data_dir: str, alpha: float = 0.01) -> DataFrame:
    """Bootstrap both models, store the replicate, histogram and normal-fit
    tables, and t-test the candidate against the baseline on F1 and precision."""
    root = scratch_path(spark, "model_comparison")
    write_parquet(bootstrap_metrics(spark, data_dir), f"{root}/bootstrap")
    boot = spark.read.parquet(f"{root}/bootstrap")
    write_parquet(st.histogram(boot, "f1", 10, by=MODEL), f"{root}/f1_histogram")
    write_parquet(st.normal_fit(boot, "f1", 100, by=MODEL), f"{root}/f1_normal_fit")
    return st.two_sample_ttest(boot, "model", BASELINE, CANDIDATE, ["f1", "precision"], alpha)


# Oracle SQL (DuckDB dialect) for the jobs above, over the view
# ``eval_predictions``.  Fraud (1) is positive; prediction 1.0 is positive.

_COUNTED = "tx_fraud IS NOT NULL AND prediction IS NOT NULL"
_CONFUSION = """
count(*) FILTER (WHERE tx_fraud = 1 AND prediction = 1.0) AS tp,
count(*) FILTER (WHERE tx_fraud <> 1 AND prediction = 1.0) AS fp,
count(*) FILTER (WHERE tx_fraud = 1 AND prediction <> 1.0) AS fn,
count(*) FILTER (WHERE tx_fraud <> 1 AND prediction <> 1.0) AS tn"""


def _rates(tp="tp", fp="fp", fn="fn") -> str:
    return (f"CASE WHEN {tp} + {fp} = 0 THEN 0.0 ELSE {tp} / ({tp} + {fp}) END AS precision, "
            f"CASE WHEN {tp} + {fn} = 0 THEN 0.0 ELSE {tp} / ({tp} + {fn}) END AS recall, "
            f"CASE WHEN 2 * {tp} + {fp} + {fn} = 0 THEN 0.0 "
            f"ELSE 2 * {tp} / (2 * {tp} + {fp} + {fn}) END AS f1")


CONFUSION_MATRIX_BY_MODEL_SQL = f"""
SELECT model, {_CONFUSION.replace("WHERE ", f"WHERE {_COUNTED} AND ")},
       count(*) FILTER (WHERE NOT ({_COUNTED})) AS skipped
FROM eval_predictions GROUP BY model
"""

ACCURACY_BY_MODEL_SQL = f"""
SELECT model, count(*) AS n,
       count(*) FILTER (WHERE (tx_fraud = 1) = (prediction = 1.0)) / count(*) AS accuracy
FROM eval_predictions WHERE {_COUNTED} GROUP BY model
"""

PRECISION_RECALL_F1_BY_MODEL_SQL = f"""
SELECT model, {_rates()} FROM (SELECT model, {_CONFUSION} FROM eval_predictions
WHERE {_COUNTED} GROUP BY model)
"""

ROC_AUC_BY_MODEL_SQL = f"""
WITH s AS (
  SELECT model, tx_fraud, rank() OVER w
         + (count(*) OVER (PARTITION BY model, probability) - 1) / 2.0 AS r
  FROM eval_predictions WHERE tx_fraud IS NOT NULL AND probability IS NOT NULL
  WINDOW w AS (PARTITION BY model ORDER BY probability)),
a AS (SELECT model, count(*) FILTER (WHERE tx_fraud = 1) AS p,
             count(*) FILTER (WHERE tx_fraud <> 1) AS q,
             sum(r) FILTER (WHERE tx_fraud = 1) AS rs FROM s GROUP BY model),
h AS (SELECT model, {_CONFUSION} FROM eval_predictions WHERE {_COUNTED} GROUP BY model)
SELECT m.model,
       CASE WHEN a.p = 0 OR a.q = 0 OR a.p IS NULL THEN NULL
            ELSE (a.rs - a.p * (a.p + 1) / 2.0) / (a.p * a.q) END AS auc_score,
       CASE WHEN h.tp + h.fn = 0 OR h.tn + h.fp = 0 THEN NULL
            ELSE (h.tp / (h.tp + h.fn) + h.tn / (h.tn + h.fp)) / 2 END AS auc_hard
FROM (SELECT DISTINCT model FROM eval_predictions WHERE tx_fraud IS NOT NULL) m
LEFT JOIN a ON a.model = m.model LEFT JOIN h ON h.model = m.model
"""

FALSE_NEGATIVE_TRANSACTIONS_SQL = """
SELECT * FROM eval_predictions WHERE tx_fraud = 1 AND prediction = 0.0
"""

MONTHLY_ERROR_RATE_KPIS_SQL = f"""
SELECT model, month, n, fn, fp, fn / n AS missed_rate, fp / n AS decline_rate,
       (fp + fn) / n AS error_rate, fn / n <= 0.02 AS missed_ok, fp / n <= 0.05 AS decline_ok
FROM (SELECT model, substr(tx_datetime, 1, 7) AS month, count(*) AS n,
             count(*) FILTER (WHERE tx_fraud = 1 AND prediction <> 1.0) AS fn,
             count(*) FILTER (WHERE tx_fraud <> 1 AND prediction = 1.0) AS fp
      FROM eval_predictions WHERE {_COUNTED} GROUP BY ALL)
"""

MONTHLY_MISSED_FRAUD_LOSS_SQL = f"""
SELECT model, substr(tx_datetime, 1, 7) AS month,
       coalesce(sum(tx_amount::DECIMAL(18, 2)) FILTER (WHERE tx_fraud = 1 AND prediction = 0.0),
                0)::DECIMAL(18, 2) AS missed_amount,
       count(*) FILTER (WHERE tx_fraud = 1 AND prediction = 0.0) AS missed_count,
       coalesce(sum(tx_amount::DECIMAL(18, 2)) FILTER (WHERE tx_fraud = 1 AND prediction = 0.0),
                0) <= 500000 AS within_limit
FROM eval_predictions WHERE {_COUNTED} GROUP BY ALL
"""

MONTHLY_FRAUD_MODEL_REPORT_SQL = f"""
SELECT model, month, tp, fp, fn, tn, {_rates()}, missed_amount,
       fn / (tp + fp + fn + tn) <= 0.02 AND fp / (tp + fp + fn + tn) <= 0.05
       AND missed_amount <= 500000 AS kpis_ok
FROM (SELECT model, substr(tx_datetime, 1, 7) AS month, {_CONFUSION},
             coalesce(sum(tx_amount::DECIMAL(18, 2)) FILTER (WHERE tx_fraud = 1 AND prediction <> 1.0),
                      0)::DECIMAL(18, 2) AS missed_amount
      FROM eval_predictions WHERE {_COUNTED} GROUP BY ALL)
"""


def _poisson_weight_sql(u: str) -> str:
    from vigil.functions.hashing import poisson_thresholds
    return " + ".join(f"({u} >= {c!r})::INT" for c in poisson_thresholds())


_UNIFORM = ("('0x' || substr(md5('42:' || replicate::VARCHAR || ':' || tranaction_id::VARCHAR),"
            " 1, 8))::BIGINT / 4294967296.0")

BOOTSTRAP_REPLICATE_WEIGHTS_SQL = f"""
SELECT replicate, tranaction_id, weight FROM (
  SELECT replicate::INT AS replicate, tranaction_id, {_poisson_weight_sql(_UNIFORM)} AS weight
  FROM (SELECT DISTINCT tranaction_id FROM eval_predictions WHERE tranaction_id IS NOT NULL),
       (SELECT range AS replicate FROM range(100)))
WHERE weight > 0
"""

BOOTSTRAP_METRICS_SQL = f"""
WITH w AS (
  SELECT model, replicate::INT AS replicate, tx_fraud, prediction,
         {_poisson_weight_sql(_UNIFORM)} AS weight
  FROM eval_predictions, (SELECT range AS replicate FROM range(100))
  WHERE tx_fraud IS NOT NULL),
c AS (SELECT model, replicate,
             coalesce(sum(weight) FILTER (WHERE tx_fraud = 1 AND prediction = 1.0), 0) AS tp,
             coalesce(sum(weight) FILTER (WHERE tx_fraud <> 1 AND prediction = 1.0), 0) AS fp,
             coalesce(sum(weight) FILTER (WHERE tx_fraud = 1 AND prediction <> 1.0), 0) AS fn,
             coalesce(sum(weight) FILTER (WHERE tx_fraud <> 1 AND prediction <> 1.0), 0) AS tn
      FROM w GROUP BY model, replicate)
SELECT model, replicate, f1, precision, recall, auc FROM (
  SELECT model, replicate, {_rates()},
         CASE WHEN tp + fn = 0 OR tn + fp = 0 THEN NULL
              ELSE (tp / (tp + fn) + tn / (tn + fp)) / 2 END AS auc
  FROM c)
"""

BOOTSTRAP_METRIC_MOMENTS_SQL = f"""
WITH b AS ({BOOTSTRAP_METRICS_SQL}),
l AS (SELECT model, 'f1' AS metric, f1 AS x FROM b UNION ALL
      SELECT model, 'precision', precision FROM b UNION ALL
      SELECT model, 'recall', recall FROM b UNION ALL SELECT model, 'auc', auc FROM b)
SELECT model, metric, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS sd,
       stddev_samp(x) / sqrt(count(x)) AS se, avg(x) - stddev_samp(x) AS low1,
       avg(x) + stddev_samp(x) AS high1, avg(x) - 3 * stddev_samp(x) AS low3,
       avg(x) + 3 * stddev_samp(x) AS high3
FROM l GROUP BY model, metric
"""

BOOTSTRAP_F1_HISTOGRAM_SQL = f"""
WITH b AS ({BOOTSTRAP_METRICS_SQL}),
e AS (SELECT min(f1) AS lo, max(f1) AS hi, (max(f1) - min(f1)) / 10 AS w FROM b),
k AS (SELECT model, CASE WHEN hi = lo THEN 0 ELSE least(floor((f1 - lo) / w), 9) END AS bin
      FROM b, e),
g AS (SELECT model, range AS bin FROM (SELECT DISTINCT model FROM b), range(10))
SELECT g.model, g.bin::INT AS bin, lo + g.bin * w AS lower, lo + g.bin * w + w AS upper,
       (SELECT count(*) FROM k WHERE k.model = g.model AND k.bin = g.bin) AS count
FROM g, e
"""

F1_NORMAL_FIT_SQL = f"""
WITH b AS ({BOOTSTRAP_METRICS_SQL}),
m AS (SELECT model, avg(f1) AS mu, stddev_samp(f1) AS s FROM b GROUP BY model HAVING s > 0)
SELECT model, range::INT AS point, mu - 3 * s + range * 6 * s / 99 AS x,
       exp(-pow((mu - 3 * s + range * 6 * s / 99 - mu) / s, 2) / 2) / (s * sqrt(2 * pi())) AS density
FROM m, range(100)
"""

F1_CONFIDENCE_INTERVAL_SQL = f"""
WITH b AS ({BOOTSTRAP_METRICS_SQL})
SELECT model, count(f1) AS n, avg(f1) AS mean, stddev_samp(f1) / sqrt(count(f1)) AS se,
       1.98421695::DOUBLE AS t_crit, avg(f1) - 1.98421695 * stddev_samp(f1) / sqrt(count(f1)) AS low,
       avg(f1) + 1.98421695 * stddev_samp(f1) / sqrt(count(f1)) AS high
FROM b GROUP BY model
"""

REQUIRED_SAMPLE_SIZE_SQL = f"""
WITH b AS ({BOOTSTRAP_METRICS_SQL})
SELECT model, stddev_samp(f1) AS sigma,
       ceil(2 * pow(1.959964 + 0.841621, 2) * pow(stddev_samp(f1), 2) / pow(0.01, 2))::BIGINT
         AS n_required
FROM b GROUP BY model
"""

# Every probability of a model against every month, with the amounts missed below it.
CHOOSE_FRAUD_THRESHOLD_SQL = """
WITH r AS (SELECT *, substr(tx_datetime, 1, 7) AS month FROM eval_predictions
           WHERE tx_fraud IS NOT NULL AND probability IS NOT NULL AND NOT isnan(probability)),
p AS (SELECT model, probability AS t, count(*) FILTER (WHERE tx_fraud = 1) AS fraud,
             count(*) FILTER (WHERE tx_fraud = 0) AS clean, count(*) AS n FROM r GROUP BY ALL),
e AS (SELECT model, t, sum(n) OVER (PARTITION BY model) AS n,
             sum(fraud) OVER (PARTITION BY model ORDER BY t) - fraud AS fn,
             sum(clean) OVER (PARTITION BY model ORDER BY t DESC) AS fp FROM p),
a AS (SELECT model, month, probability AS t, sum(tx_amount::DECIMAL(18,2)) AS amount
      FROM r WHERE tx_fraud = 1 GROUP BY ALL),
g AS (SELECT p.model, p.t, m.month, coalesce(a.amount, 0) AS amount
      FROM p JOIN (SELECT DISTINCT model, month FROM r) m USING (model)
      LEFT JOIN a ON a.model = p.model AND a.month = m.month AND a.t = p.t),
l AS (SELECT model, t, sum(amount) OVER (PARTITION BY model, month ORDER BY t) - amount AS missed FROM g),
w AS (SELECT model, t, max(missed) AS missed FROM l GROUP BY ALL),
b AS (SELECT e.*, row_number() OVER (PARTITION BY model ORDER BY fn + fp, t) AS place
      FROM e JOIN w USING (model, t)
      WHERE fn / n <= 0.02 AND fp / n <= 0.05 AND missed <= 500000)
SELECT k.model, k.n::BIGINT AS n, b.t AS threshold, b.fn::BIGINT AS fn, b.fp::BIGINT AS fp,
       (b.fn + b.fp) / b.n AS error_rate
FROM (SELECT model, sum(n) AS n FROM p GROUP BY model) k
LEFT JOIN b ON b.model = k.model AND b.place = 1
"""
