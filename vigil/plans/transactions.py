"""Jobs over raw card transactions: cleansing, audits, profiles and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vigil.functions.jsonio import encode_json
from vigil.functions.predicates import datetime_shape_ok
from vigil.operators import cleanse as cl
from vigil.operators import profile as pr
from vigil.operators import sampling as sm
from vigil.operators.features import assemble_array
from vigil.operators.history import past_totals
from vigil.operators.quantiles import approx_quantiles, exact_quantiles_many, quantile_table
from vigil.schemas import FRAUD_FEATURES, MESSAGE_COLUMNS, SOURCE_FILE, TRANSACTION_COLUMNS
from vigil.session import materialize, scratch_path
from vigil.sources.snapshots import new_run_id, read_snapshot, write_snapshot
from vigil.sources.tables import read_table

RAW = "transactions_raw"
QUARTILE_COLUMNS = cl.TRANSACTION_OUTLIER_COLUMNS
# Rank error of the sketch quartiles, as the cleansing fences use it.
SKETCH_REL_ERROR = 0.05


def raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RAW)


def run_cleanse(spark: SparkSession, data_dir: str, rel_error: float = 0.0) -> cl.CleanseResult:
    """Cleanse the raw table; exact fences by default so runs are reproducible."""
    return cl.cleanse_transactions(raw_transactions(spark, data_dir), rel_error=rel_error)


def cleanse_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse raw transactions and store the survivors as a new snapshot run,
    with the run's audit of removed rows stored as a run of its own table.

    Returns the stored run read back, so later stages start from the written
    table instead of the cleansing lineage.
    """
    result = run_cleanse(spark, data_dir)
    root = scratch_path(spark, "cleansed_transactions")
    run_id = new_run_id()
    write_snapshot(result.clean, root, run_id)
    write_snapshot(result.audit, f"{root}_audit", run_id)
    result.release()
    return read_snapshot(spark, root, run_id).drop("run_id")


def transaction_cleansing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed by each cleansing step, with each fence's exact quartiles."""
    result = run_cleanse(spark, data_dir)
    result.release()
    return result.audit


def cleansed_snapshot_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cleansing runs r1 (all files), r2 (files up to mid-year), then r1
    again, and read back run r2."""
    raw = raw_transactions(spark, data_dir)
    root = scratch_path(spark, "cleansed_runs")
    early = raw.where(F.col(SOURCE_FILE) <= F.lit("2023-06-30.csv"))
    # Run r1 is written twice from one cleansing, whose distinct rows stay persisted until then.
    whole = cl.cleanse_transactions(raw, rel_error=0.0)
    write_snapshot(whole.clean, root, "r1")
    part = cl.cleanse_transactions(early, rel_error=0.0)
    write_snapshot(part.clean, root, "r2")
    part.release()
    write_snapshot(whole.clean, root, "r1")
    whole.release()
    return read_snapshot(spark, root, "r2").select(*TRANSACTION_COLUMNS, "run_id")


def drop_missing_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.drop_missing(raw_transactions(spark, data_dir))


def filter_datetime_format(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    return cl.filter_datetime_format(raw_transactions(spark, data_dir), "tx_datetime", strict)


def iqr_upper_fence_amount(spark: SparkSession, data_dir: str, column: str = "tx_amount",
                           k: float = cl.IQR_K) -> DataFrame:
    """Rows at or below the exact upper fence of ``column``."""
    kept, _ = cl.filter_iqr_upper(raw_transactions(spark, data_dir), column, k, rel_error=0.0)
    return kept


def transaction_history_features(spark: SparkSession, data_dir: str, week: int = 604_800) -> DataFrame:
    """Each valid transaction with its customer's spending of the last ``week`` (in
    seconds, the row itself included) and its terminal's fraud share of the week
    before that, since labels are known only a week later."""
    raw = cl.drop_duplicates(raw_transactions(spark, data_dir).select(TRANSACTION_COLUMNS))
    time, read = "tx_time_seconds", ["tranaction_id", "customer_id", "terminal_id", "tx_amount", "tx_time_seconds"]
    rows = materialize(cl.drop_missing(cl.filter_datetime_format(raw)).select(
        *read, (F.col("tx_fraud") == 1).cast("int").alias("fraud")))
    terminals = past_totals(rows, "terminal_id", time, "fraud", 2 * week - 1, week).select(
        *read, F.col("count").alias("terminal_count"),
        F.when(F.col("count") > 0, F.col("total") / F.col("count")).otherwise(0.0).alias("terminal_fraud_share"))
    return past_totals(terminals, "customer_id", time, "tx_amount", week - 1, 0).select(
        *read, F.col("count").alias("customer_count"), (F.col("total") / F.col("count")).alias("customer_mean_amount"),
        "terminal_count", "terminal_fraud_share")


def drop_duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.drop_duplicates(raw_transactions(spark, data_dir))


def duplicate_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.duplicate_count(raw_transactions(spark, data_dir))


def row_counts_per_source_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.class_counts(raw_transactions(spark, data_dir), [SOURCE_FILE])


def fraud_scenario_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.class_counts(raw_transactions(spark, data_dir), ["tx_fraud", "tx_fraud_scenario"])


def distinct_terminals(spark: SparkSession, data_dir: str, limit: int | None = None) -> DataFrame:
    return pr.distinct_values(raw_transactions(spark, data_dir), "terminal_id", limit)


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.missing_profile(raw_transactions(spark, data_dir))


def profile_raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.column_profile(raw_transactions(spark, data_dir), with_types=True)


def raw_file_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.file_quality_report(raw_transactions(spark, data_dir), SOURCE_FILE,
                                  "tx_datetime", TRANSACTION_COLUMNS)


def approx_transaction_quartiles(spark: SparkSession, data_dir: str,
                                 rel_error: float = SKETCH_REL_ERROR) -> DataFrame:
    """Sketch Q1 and Q3 of the four fenced columns in one aggregation."""
    q = approx_quantiles(raw_transactions(spark, data_dir), QUARTILE_COLUMNS, [0.25, 0.75], rel_error)
    return quantile_table(spark, [(c, *q[c]) for c in QUARTILE_COLUMNS], ["q1", "q3"])


def exact_transaction_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact Q1, Q3 and upper fence of the four fenced columns."""
    raw = raw_transactions(spark, data_dir)
    found = exact_quantiles_many(raw, {c: [0.25, 0.75] for c in QUARTILE_COLUMNS})
    rows = []
    for c in QUARTILE_COLUMNS:
        q1, q3 = found[c]
        fence = None if q1 is None else float(q3) + cl.IQR_K * (float(q3) - float(q1))
        rows.append((c, q1, q3, fence))
    return quantile_table(spark, rows, ["q1", "q3", "fence"])


def preview_transactions(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return pr.top_rows(raw_transactions(spark, data_dir), n)


def sample_transactions_bernoulli(spark: SparkSession, data_dir: str, fraction: float = 0.1,
                                  seed: int = 3) -> DataFrame:
    """Each row kept with probability ``fraction``, keyed by its content."""
    raw = raw_transactions(spark, data_dir)
    return sm.sample_bernoulli(sm.with_copy_number(raw), fraction, seed, [*raw.columns, sm.ROW_KEY]) \
        .drop(sm.ROW_KEY)


def sample_exact_fraction(spark: SparkSession, data_dir: str, fraction: float = 0.1,
                          seed: int = 1) -> DataFrame:
    """Exactly round(fraction * n) rows, uniformly without replacement."""
    raw = raw_transactions(spark, data_dir)
    return sm.sample_exact(sm.with_copy_number(raw), fraction, seed, [*raw.columns, sm.ROW_KEY]) \
        .drop(sm.ROW_KEY)


def assemble_fraud_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four-number feature array of every row with complete features."""
    raw = raw_transactions(spark, data_dir)
    complete = cl.drop_missing(raw, FRAUD_FEATURES)
    return complete.select("tranaction_id", assemble_array(FRAUD_FEATURES).alias("features"),
                           "tx_fraud")


def publish_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every raw transaction as a JSON message keyed by its id.

    Offline the topic is a folder of JSON-lines files under the checkpoint
    root; the published messages are read back from it.
    """
    from vigil.sources.messages import publish_table, read_published
    raw = raw_transactions(spark, data_dir)
    messages = encode_json(raw, MESSAGE_COLUMNS, key="tranaction_id")
    path = scratch_path(spark, "published_transactions")
    publish_table(messages, fmt="json", options={"path": path})
    return read_published(spark, path)


# Oracle SQL (DuckDB dialect) stating what several of the jobs above return,
# over the raw table registered as a view named ``transactions_raw``.  The
# exact quartile of rank ceil(p*n) is DuckDB's ``quantile_disc``.

_SHAPE = "regexp_full_match(tx_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')"
_COMPLETE = ("tranaction_id IS NOT NULL AND tx_datetime IS NOT NULL AND customer_id IS NOT NULL "
             "AND terminal_id IS NOT NULL AND tx_amount IS NOT NULL AND NOT isnan(tx_amount) "
             "AND tx_time_seconds IS NOT NULL AND tx_time_days IS NOT NULL AND tx_fraud IS NOT NULL "
             "AND tx_fraud_scenario IS NOT NULL")
_DATA = ", ".join(TRANSACTION_COLUMNS)
_ALL = _DATA + ", source_file"

DROP_MISSING_TRANSACTIONS_SQL = f"""
SELECT {_ALL} FROM transactions_raw WHERE {_COMPLETE} AND source_file IS NOT NULL
"""

FILTER_DATETIME_FORMAT_SQL = f"SELECT {_ALL} FROM transactions_raw WHERE {_SHAPE}"

DROP_DUPLICATE_TRANSACTIONS_SQL = f"SELECT DISTINCT {_ALL} FROM transactions_raw"

DUPLICATE_ROW_COUNT_SQL = f"""
SELECT count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT {_ALL} FROM transactions_raw)) AS distinct_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT {_ALL} FROM transactions_raw)) AS duplicates
FROM transactions_raw
"""

ROW_COUNTS_PER_SOURCE_FILE_SQL = """
SELECT source_file, count(*) AS rows FROM transactions_raw GROUP BY source_file
"""

FRAUD_SCENARIO_COUNTS_SQL = """
SELECT tx_fraud, tx_fraud_scenario, count(*) AS rows FROM transactions_raw
GROUP BY tx_fraud, tx_fraud_scenario
"""

DISTINCT_TERMINALS_SQL = """
SELECT row_number() OVER (ORDER BY terminal_id) AS ord, terminal_id
FROM (SELECT DISTINCT terminal_id FROM transactions_raw WHERE terminal_id IS NOT NULL)
"""

MISSING_VALUE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"count(*) FILTER (WHERE {c} IS NULL{m}) AS missing FROM transactions_raw"
    for c, m in [(c, " OR isnan(tx_amount)" if c == "tx_amount" else
                  (" OR tx_datetime = ''" if c == "tx_datetime" else
                   (" OR source_file = ''" if c == "source_file" else "")))
                 for c in TRANSACTION_COLUMNS + ["source_file"]])

EXACT_TRANSACTION_QUARTILES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, q1, q3, q3 + 1.5 * (q3 - q1) AS fence FROM "
    f"(SELECT quantile_disc({c}, 0.25)::DOUBLE AS q1, quantile_disc({c}, 0.75)::DOUBLE AS q3 "
    f"FROM transactions_raw WHERE {c} IS NOT NULL AND NOT isnan({c}::DOUBLE))"
    for c in QUARTILE_COLUMNS)

IQR_UPPER_FENCE_AMOUNT_SQL = f"""
WITH q AS (SELECT quantile_disc(tx_amount, 0.25) AS q1, quantile_disc(tx_amount, 0.75) AS q3
           FROM transactions_raw WHERE tx_amount IS NOT NULL AND NOT isnan(tx_amount))
SELECT {_ALL} FROM transactions_raw, q
WHERE tx_amount IS NOT NULL AND NOT isnan(tx_amount) AND tx_amount <= q3 + 1.5 * (q3 - q1)
"""

PREVIEW_TRANSACTIONS_SQL = f"""
SELECT {_ALL} FROM transactions_raw
ORDER BY {", ".join(c + " ASC NULLS LAST" for c in TRANSACTION_COLUMNS + ["source_file"])} LIMIT 20
"""

ASSEMBLE_FRAUD_FEATURES_SQL = """
SELECT tranaction_id,
       [terminal_id::DOUBLE, tx_amount, tx_time_seconds::DOUBLE, tx_time_days::DOUBLE] AS features,
       tx_fraud
FROM transactions_raw
WHERE terminal_id IS NOT NULL AND tx_amount IS NOT NULL AND NOT isnan(tx_amount)
  AND tx_time_seconds IS NOT NULL AND tx_time_days IS NOT NULL
"""

RAW_FILE_QUALITY_REPORT_SQL = f"""
WITH d AS (SELECT source_file, count(*) AS distinct_rows
           FROM (SELECT DISTINCT {_ALL} FROM transactions_raw) GROUP BY source_file)
SELECT t.source_file, count(*) AS rows, count(*) - any_value(d.distinct_rows) AS duplicate_rows,
       count(*) FILTER (WHERE NOT coalesce({_SHAPE}, false)) AS bad_datetime,
       count(*) FILTER (WHERE NOT ({_COMPLETE})) AS incomplete,
       count(*) FILTER (WHERE coalesce({_SHAPE}, false)
           AND try_strptime(substr(tx_datetime, 1, 10), '%Y-%m-%d')
               < try_strptime(substr(t.source_file, 1, 10), '%Y-%m-%d')) AS late
FROM transactions_raw t JOIN d ON t.source_file = d.source_file
GROUP BY t.source_file
"""

_FENCE_CHAIN = f"""
WITH s1 AS (SELECT DISTINCT {_DATA} FROM transactions_raw),
s2 AS (SELECT * FROM s1 WHERE coalesce({_SHAPE}, false)),
s3 AS (SELECT * FROM s2 WHERE {_COMPLETE}),
f4 AS (SELECT quantile_disc(tx_amount, 0.25)::DOUBLE AS q1, quantile_disc(tx_amount, 0.75)::DOUBLE AS q3 FROM s3),
s4 AS (SELECT s3.* FROM s3, f4 WHERE tx_amount <= q3 + 1.5 * (q3 - q1)),
f5 AS (SELECT quantile_disc(terminal_id, 0.25)::DOUBLE AS q1, quantile_disc(terminal_id, 0.75)::DOUBLE AS q3 FROM s4),
s5 AS (SELECT s4.* FROM s4, f5 WHERE terminal_id <= q3 + 1.5 * (q3 - q1)),
f6 AS (SELECT quantile_disc(tx_time_seconds, 0.25)::DOUBLE AS q1, quantile_disc(tx_time_seconds, 0.75)::DOUBLE AS q3 FROM s5),
s6 AS (SELECT s5.* FROM s5, f6 WHERE tx_time_seconds <= q3 + 1.5 * (q3 - q1)),
f7 AS (SELECT quantile_disc(tx_time_days, 0.25)::DOUBLE AS q1, quantile_disc(tx_time_days, 0.75)::DOUBLE AS q3 FROM s6),
s7 AS (SELECT s6.* FROM s6, f7 WHERE tx_time_days <= q3 + 1.5 * (q3 - q1))
"""

CLEANSE_TRANSACTIONS_SQL = _FENCE_CHAIN + "SELECT * FROM s7"

TRANSACTION_CLEANSING_AUDIT_SQL = _FENCE_CHAIN + """,
c AS (SELECT (SELECT count(*) FROM transactions_raw) AS n0, (SELECT count(*) FROM s1) AS n1,
             (SELECT count(*) FROM s2) AS n2, (SELECT count(*) FROM s3) AS n3,
             (SELECT count(*) FROM s4) AS n4, (SELECT count(*) FROM s5) AS n5,
             (SELECT count(*) FROM s6) AS n6, (SELECT count(*) FROM s7) AS n7)
SELECT 0 AS step_no, 'input' AS step, n0 AS rows_in, 0 AS removed, n0 AS rows_out,
       NULL::DOUBLE AS q1, NULL::DOUBLE AS q3, NULL::DOUBLE AS fence FROM c
UNION ALL SELECT 1, 'duplicates', n0, n0 - n1, n1, NULL, NULL, NULL FROM c
UNION ALL SELECT 2, 'date_format', n1, n1 - n2, n2, NULL, NULL, NULL FROM c
UNION ALL SELECT 3, 'missing', n2, n2 - n3, n3, NULL, NULL, NULL FROM c
UNION ALL SELECT 4, 'tx_amount', n3, n3 - n4, n4, q1, q3, q3 + 1.5 * (q3 - q1) FROM c, f4
UNION ALL SELECT 5, 'terminal_id', n4, n4 - n5, n5, q1, q3, q3 + 1.5 * (q3 - q1) FROM c, f5
UNION ALL SELECT 6, 'tx_time_seconds', n5, n5 - n6, n6, q1, q3, q3 + 1.5 * (q3 - q1) FROM c, f6
UNION ALL SELECT 7, 'tx_time_days', n6, n6 - n7, n7, q1, q3, q3 + 1.5 * (q3 - q1) FROM c, f7
"""

PROFILE_RAW_TRANSACTIONS_SQL = " UNION ALL ".join(
    f"SELECT {i + 1} AS column_no, '{c}' AS column_name, '{t}' AS spark_type, "
    f"(SELECT count(*) FROM transactions_raw) AS rows, "
    f"(SELECT count(*) FROM transactions_raw) - "
    f"(SELECT count(*) FROM (SELECT DISTINCT {_ALL} FROM transactions_raw)) AS duplicate_rows, "
    f"count(*) FILTER (WHERE {c} IS NULL{m}) AS missing, count(DISTINCT {c}) AS distinct_values "
    f"FROM transactions_raw"
    for i, (c, t, m) in enumerate([
        ("tranaction_id", "bigint", ""), ("tx_datetime", "string", " OR tx_datetime = ''"),
        ("customer_id", "bigint", ""), ("terminal_id", "int", ""),
        ("tx_amount", "double", " OR isnan(tx_amount)"), ("tx_time_seconds", "int", ""),
        ("tx_time_days", "int", ""), ("tx_fraud", "int", ""), ("tx_fraud_scenario", "int", ""),
        ("source_file", "string", " OR source_file = ''")]))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many days after the event transactions land in a daily file.

    Over rows with a well-formed time and a dated file name: days_late (file
    date minus event date), the rows and fraud rows with that delay, and the
    share of all such rows.  It tells how far back an incremental cleansing
    must look to catch late files.
    """
    raw = raw_transactions(spark, data_dir)
    event_day = F.try_to_date(F.substring("tx_datetime", 1, 10), "yyyy-MM-dd")
    file_day = F.try_to_date(F.substring(SOURCE_FILE, 1, 10), "yyyy-MM-dd")
    dated = raw.where(datetime_shape_ok("tx_datetime")).select(
        F.datediff(file_day, event_day).alias("days_late"), "tx_fraud") \
        .where(F.col("days_late").isNotNull())
    counts = dated.groupBy("days_late").agg(F.count(F.lit(1)).alias("rows"),
                                            F.count_if(F.col("tx_fraud") == 1).alias("fraud_rows"))
    # One row per distinct delay: the total spans only those few rows.
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select(F.col("days_late").cast("int"), "rows", "fraud_rows",
                         (F.col("rows") / total).alias("share"))


LATE_ARRIVAL_PROFILE_SQL = f"""
SELECT days_late, rows, fraud_rows, rows / sum(rows) OVER () AS share FROM (
  SELECT date_diff('day', try_strptime(substr(tx_datetime, 1, 10), '%Y-%m-%d'),
                   try_strptime(substr(source_file, 1, 10), '%Y-%m-%d'))::INT AS days_late,
         count(*) AS rows, count(*) FILTER (WHERE tx_fraud = 1) AS fraud_rows
  FROM transactions_raw WHERE coalesce({_SHAPE}, false) GROUP BY 1)
WHERE days_late IS NOT NULL
"""

TRANSACTION_HISTORY_FEATURES_SQL = _FENCE_CHAIN + """
SELECT tranaction_id, customer_id, terminal_id, tx_amount, tx_time_seconds,
       count(*) OVER c AS customer_count, avg(tx_amount) OVER c AS customer_mean_amount,
       count(*) OVER t AS terminal_count,
       coalesce(avg((tx_fraud = 1)::INT) OVER t, 0) AS terminal_fraud_share
FROM s3
WINDOW c AS (PARTITION BY customer_id ORDER BY tx_time_seconds RANGE BETWEEN 604799 PRECEDING AND CURRENT ROW),
       t AS (PARTITION BY terminal_id ORDER BY tx_time_seconds RANGE BETWEEN 1209599 PRECEDING AND 604800 PRECEDING)
"""
