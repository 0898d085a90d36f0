"""Jobs that keep a fraud model's inputs in order as new files and messages arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vigil.functions.predicates import any_missing, datetime_shape_ok
from vigil.operators.cleanse import TRANSACTION_OUTLIER_COLUMNS
from vigil.operators.drift import BINS, DRIFT_LIMIT, SMALLEST_SHARE, stability_index
from vigil.operators.metrics import month_of
from vigil.operators.sketches import file_summaries, running_fences, summarise_new_files
from vigil.plans import messages, transactions
from vigil.schemas import MESSAGE_COLUMNS, TRANSACTION_COLUMNS
from vigil.session import materialize, scratch_path

# The time features always move on, so they say nothing about drift.
DRIFT_FEATURES = ["tx_amount", "terminal_id"]


def running_outlier_fences(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The outlier fences of four transaction columns as they stood after each daily file.

    Files that ``store`` has summaries of are not read again, so a schedule that names one
    folder pays for new files only.  By default the store is new."""
    store = store or scratch_path(spark, "file_summaries")
    summarise_new_files(transactions.raw_transactions(spark, data_dir), store, TRANSACTION_OUTLIER_COLUMNS)
    return running_fences(file_summaries(spark, store))


def monthly_feature_drift(spark: SparkSession, data_dir: str, limit: float = DRIFT_LIMIT) -> DataFrame:
    """Each month's streamed transactions against the raw ones that models are trained on,
    feature by feature.  Repeated rows and redelivered messages count once; incomplete ones
    don't count."""
    raw = transactions.raw_transactions(spark, data_dir).select(*TRANSACTION_COLUMNS)
    training = materialize(raw.where(datetime_shape_ok("tx_datetime") & ~any_missing(raw)).distinct().select(*DRIFT_FEATURES))
    decoded = messages.decode_transaction_messages(spark, data_dir).select(*MESSAGE_COLUMNS)
    live = decoded.where(~any_missing(decoded)).distinct().withColumn("month", month_of("tx_datetime"))
    return stability_index(training, live, "month", DRIFT_FEATURES, limit)


# Oracle SQL (DuckDB dialect) over the views ``transactions_raw`` and ``tx_messages``.

def _drift_sql(feature: str) -> str:
    bins = f"len(list_filter(edges, lambda e: e < {feature}))"
    return f"""
SELECT month, '{feature}' AS feature, any_value(n_live) AS n_live, sum((q - p) * ln(q / p)) AS psi,
       sum((q - p) * ln(q / p)) > {DRIFT_LIMIT} AS drifted
FROM (SELECT month, n_live, b, greatest(coalesce(l.n, 0) / n_live, {SMALLEST_SHARE}) AS q,
             greatest(coalesce(t.n, 0) / (SELECT count(*) FROM training), {SMALLEST_SHARE}) AS p
      FROM (SELECT month, count(*) AS n_live FROM live GROUP BY month) CROSS JOIN range({BINS}) r(b)
      LEFT JOIN (SELECT {bins} AS b, count(*) AS n FROM training, edges_{feature} GROUP BY 1) t USING (b)
      LEFT JOIN (SELECT month, {bins} AS b, count(*) AS n FROM live, edges_{feature} GROUP BY 1, 2) l USING (month, b))
GROUP BY month
"""


def _edges_sql(feature: str) -> str:
    return f"""edges_{feature} AS (SELECT list({feature}) AS edges FROM
  (SELECT {feature}, row_number() OVER (ORDER BY {feature}) AS place, count(*) OVER () AS n FROM training), range(1, {BINS}) r(k)
  WHERE place = (k * n + {BINS - 1}) // {BINS})"""


MONTHLY_FEATURE_DRIFT_SQL = f"""
WITH training AS (SELECT DISTINCT {", ".join(TRANSACTION_COLUMNS)} FROM transactions_raw
                  WHERE {transactions._SHAPE} AND {transactions._COMPLETE}),
live AS (SELECT DISTINCT {", ".join(MESSAGE_COLUMNS)}, left(tx_datetime, 7) AS month
         FROM ({messages.DECODE_TRANSACTION_MESSAGES_SQL}) WHERE {" AND ".join(f"{c} IS NOT NULL" for c in MESSAGE_COLUMNS)}),
{", ".join(map(_edges_sql, DRIFT_FEATURES))}
{" UNION ALL ".join(map(_drift_sql, DRIFT_FEATURES))}
"""
