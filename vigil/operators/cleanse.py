"""Cleansing rules and the audit of what each rule removed.

Each rule is a plain DataFrame-to-DataFrame function usable on its own.  The
two cleansing jobs chain them and report an audit.  Rather than counting the
table after every step (one full job per count), they deduplicate once into a
persisted table of distinct rows with their multiplicity, derive the outlier
fences on the survivors (one quantile aggregation per fenced column, which must
be sequential because each fence depends on the previous step), and then count
every step's removals in a single aggregation over that table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions.predicates import any_missing, datetime_shape_ok, real_datetime_ok
from vigil.operators.quantiles import quartile_fence
from vigil.schemas import CHURN_NUMERIC, CUSTOMER_COLUMNS, TRANSACTION_COLUMNS

# Columns fenced against upper outliers, in the order the fences are applied.
TRANSACTION_OUTLIER_COLUMNS = ["tx_amount", "terminal_id", "tx_time_seconds", "tx_time_days"]
# Multiplier of the interquartile range in the upper fence Q3 + k * (Q3 - Q1).
IQR_K = 1.5
# Rank error of the quartile sketch used for the fences.
IQR_REL_ERROR = 0.05
# Largest absolute z-score a customer may have in every numeric column.
ZSCORE_LIMIT = 3.0

COPIES = "_copies"


def drop_missing(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop rows with a null (or NaN in a floating column) in ``columns``.

    Empty strings are values, not missing.
    """
    return df.where(~any_missing(df, columns))


def drop_duplicates(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Keep one copy of each distinct row (nulls equal nulls, NaN equals NaN).

    Rows that share only an id but differ elsewhere all stay.  Spark plans this
    as a partial aggregation before the shuffle, so copies collapse map-side.
    """
    return df.dropDuplicates(columns) if columns else df.dropDuplicates()


def filter_datetime_format(df: DataFrame, column: str = "tx_datetime",
                           strict: bool = False) -> DataFrame:
    """Keep rows whose time text is shaped ``dddd-dd-dd dd:dd:dd``.

    The shape test alone lets hour 24 or month 13 through; ``strict`` also
    requires a real calendar date and time.  Nothing is trimmed.
    """
    return df.where(real_datetime_ok(column) if strict else datetime_shape_ok(column))


def filter_iqr_upper(df: DataFrame, column: str, k: float = IQR_K,
                     rel_error: float = IQR_REL_ERROR) -> tuple[DataFrame, dict]:
    """Keep rows with ``column <= Q3 + k*(Q3 - Q1)``; there is no lower fence.

    Rows whose value is null or NaN fail the comparison and are dropped.  The
    quartiles are exact when ``rel_error`` is 0.  Returns the filtered frame and
    the statistics used.  An input without values gives an empty result.
    """
    q1, q3, fence = quartile_fence(df, column, k, rel_error)
    stats = {"column": column, "q1": q1, "q3": q3, "fence": fence}
    if fence is None:
        return df.where(F.lit(False)), stats
    return df.where(F.col(column) <= F.lit(fence)), stats


def filter_iqr_sequential(df: DataFrame, columns: list[str] = TRANSACTION_OUTLIER_COLUMNS,
                          k: float = IQR_K, rel_error: float = IQR_REL_ERROR
                          ) -> tuple[DataFrame, list[dict]]:
    """Apply :func:`filter_iqr_upper` to each column in turn.

    Each fence is computed on the survivors of the previous one, so the passes
    cannot be merged; callers should persist the input first.
    """
    stats = []
    for c in columns:
        df, s = filter_iqr_upper(df, c, k, rel_error)
        stats.append(s)
    return df, stats


def zscore_keep(df: DataFrame, columns: list[str], limit: float = ZSCORE_LIMIT) -> DataFrame:
    """Rows with ``|x - mean| / sd < limit`` in all columns, where the mean and
    population deviation come from ``df`` itself.

    The statistics are one aggregate whose few numbers become literals of the
    filter.  A constant column gives z = 0 rather than NaN, which would
    otherwise drop every row.
    """
    stats = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(columns)],
                   *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(columns)]).first()
    cond = F.lit(True)
    for i, c in enumerate(columns):
        m, s = stats[f"m{i}"], stats[f"s{i}"]
        if m is None:
            return df.where(F.lit(False))
        if s == 0:
            continue
        cond = cond & (F.abs(F.col(c) - F.lit(m)) / F.lit(s) < F.lit(limit))
    return df.where(cond)


def filter_zscore(df: DataFrame, columns: list[str] = CHURN_NUMERIC,
                  limit: float = ZSCORE_LIMIT) -> DataFrame:
    """Drop rows missing any of ``columns``, then keep rows within ``limit``
    standard deviations of the mean in all of them (strict bound)."""
    return zscore_keep(drop_missing(df, columns), columns, limit)


def removal_audit(df: DataFrame, steps: list[tuple[str, "Column"]]) -> DataFrame:
    """Rows removed by each of an ordered list of row rules, in one pass.

    ``steps`` pairs a name with the condition a row must meet to survive that
    rule.  Each row is charged to the first rule it fails; one aggregation
    counts all rules, instead of one count per step.
    """
    spark = df.sparkSession
    passed, aggs = F.lit(True), [F.count(F.lit(1)).alias("_n")]
    for i, (_, keep) in enumerate(steps):
        aggs.append(F.count_if(passed & ~F.coalesce(keep, F.lit(False))).alias(f"_s{i}"))
        passed = passed & F.coalesce(keep, F.lit(False))
    row = df.agg(*aggs).first()
    names = ["input"] + [name for name, _ in steps]
    counts = [0] + [row[f"_s{i}"] for i in range(len(steps))]
    return _audit_frame(spark, names, counts, row["_n"], {}, with_fences=False)


@dataclass
class CleanseResult:
    """Output of a cleansing job: the clean rows and the per-step audit.

    ``clean`` reads a persisted table of distinct rows; call :meth:`release`
    once it has been written or is no longer needed.
    """
    clean: DataFrame
    audit: DataFrame
    fences: list[dict]
    cached: DataFrame | None = None

    def release(self) -> None:
        if self.cached is not None:
            self.cached.unpersist()


_AUDIT_SCHEMA = T.StructType([
    T.StructField("step_no", T.IntegerType()),
    T.StructField("step", T.StringType()),
    T.StructField("rows_in", T.LongType()),
    T.StructField("removed", T.LongType()),
    T.StructField("rows_out", T.LongType()),
    T.StructField("q1", T.DoubleType()),
    T.StructField("q3", T.DoubleType()),
    T.StructField("fence", T.DoubleType()),
])


def _audit_frame(spark, steps: list[str], counts: list[int], raw_rows: int,
                 stats: dict[str, dict], with_fences: bool) -> DataFrame:
    rows, rows_in = [], raw_rows
    for no, (name, removed) in enumerate(zip(steps, counts)):
        s = stats.get(name, {})
        rows.append((no, name, rows_in, removed, rows_in - removed,
                     s.get("q1"), s.get("q3"), s.get("fence")))
        rows_in -= removed
    df = spark.createDataFrame(rows, _AUDIT_SCHEMA)
    return df if with_fences else df.drop("q1", "q3", "fence")


def cleanse_transactions(raw: DataFrame, outlier_columns: list[str] = TRANSACTION_OUTLIER_COLUMNS,
                         k: float = IQR_K, rel_error: float = IQR_REL_ERROR,
                         storage: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> CleanseResult:
    """Duplicates, then time format, then missing values, then upper fences.

    ``raw`` must have the nine transaction data columns; others are ignored.
    The distinct rows (with their multiplicity) are persisted once; call
    ``release()`` on the result after writing or reading ``clean``.
    """
    spark = raw.sparkSession
    data = raw.select(*TRANSACTION_COLUMNS)
    # Whether a row is well-formed is stored with it, so later passes read no more than that
    # and the column that they fence.
    distinct = (data.groupBy(*TRANSACTION_COLUMNS)
                .agg(F.count(F.lit(1)).alias(COPIES))
                .select("*", datetime_shape_ok("tx_datetime").alias("_fmt_ok"), (~any_missing(data)).alias("_complete"))
                .persist(storage))
    fmt_ok, complete = F.col("_fmt_ok"), F.col("_complete")
    survivors = distinct.where(fmt_ok & complete)
    stats, conds = {}, []
    for c in outlier_columns:
        q1, q3, fence = quartile_fence(survivors, c, k, rel_error)
        stats[c] = {"q1": q1, "q3": q3, "fence": fence}
        keep = F.col(c) <= F.lit(fence) if fence is not None else F.lit(False)
        conds.append(keep)
        survivors = survivors.where(keep)
    # One pass over the distinct rows counts every step's removals.
    aggs = [F.sum(COPIES).alias("raw"), F.count(F.lit(1)).alias("distinct"),
            F.count_if(~fmt_ok).alias("date_format"),
            F.count_if(fmt_ok & ~complete).alias("missing")]
    passed = fmt_ok & complete
    for c, keep in zip(outlier_columns, conds):
        aggs.append(F.count_if(passed & ~keep).alias(c))
        passed = passed & keep
    a = distinct.agg(*aggs).first()
    raw_rows = a["raw"] or 0
    steps = ["input", "duplicates", "date_format", "missing"] + list(outlier_columns)
    counts = [0, raw_rows - (a["distinct"] or 0), a["date_format"] or 0, a["missing"] or 0] + \
             [a[c] or 0 for c in outlier_columns]
    audit = _audit_frame(spark, steps, counts, raw_rows, stats, with_fences=True)
    return CleanseResult(survivors.select(*TRANSACTION_COLUMNS), audit,
                         [{"column": c, **stats[c]} for c in outlier_columns], distinct)


def cleanse_customers(raw: DataFrame, numeric: list[str] = CHURN_NUMERIC,
                      limit: float = ZSCORE_LIMIT,
                      storage: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> CleanseResult:
    """Missing values, then duplicates, then the z-score rule.

    ``raw`` must have the thirteen customer data columns.  Text is compared
    exactly (no trimming or case folding).  The z statistics come from the rows
    that survive deduplication.
    """
    spark = raw.sparkSession
    data = raw.select(*CUSTOMER_COLUMNS)
    complete = ~any_missing(data)
    # All rows are grouped once; completeness is a property of the distinct row.
    grouped = (data.groupBy(*CUSTOMER_COLUMNS)
               .agg(F.count(F.lit(1)).alias(COPIES))
               .withColumn("_complete", complete)
               .persist(storage))
    distinct = grouped.where("_complete").drop("_complete")
    kept = zscore_keep(distinct, numeric, limit)
    a = grouped.agg(F.sum(COPIES).alias("raw"),
                    F.sum(F.when(F.col("_complete"), F.col(COPIES))).alias("complete"),
                    F.count_if("_complete").alias("distinct")).first()
    raw_rows, n_complete, n_distinct = a["raw"] or 0, a["complete"] or 0, a["distinct"] or 0
    n_kept = kept.count()
    steps = ["input", "missing", "duplicates", "zscore"]
    counts = [0, raw_rows - n_complete, n_complete - n_distinct, n_distinct - n_kept]
    audit = _audit_frame(spark, steps, counts, raw_rows, {}, with_fences=False)
    return CleanseResult(kept.drop(COPIES), audit, [], grouped)
