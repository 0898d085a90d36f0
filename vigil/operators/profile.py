"""Table profiles: counts, classes, missing values, duplicates, distinct values.

Profiles are computed as aggregations that Spark splits into partial and final
stages, so every task combines its own rows before anything is shuffled.
Whole-row duplicate counts group the table once by all columns; the other
statistics are then read from those distinct rows weighted by their copies,
which keeps the number of scans of the raw data at one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigil.functions.predicates import any_missing, datetime_shape_ok, value_missing
from vigil.operators.ordered import global_rank

COPIES = "_copies"


def row_count(df: DataFrame) -> DataFrame:
    """One row, ``rows``: the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def class_counts(df: DataFrame, columns: list[str], name: str = "rows") -> DataFrame:
    """Rows per distinct combination of ``columns``; null forms its own group."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(name))


def distinct_values(df: DataFrame, column: str, limit: int | None = None) -> DataFrame:
    """Distinct non-null values of ``column`` in ascending order with ``ord``.

    The order is computed without a global sort window: values are grouped,
    and their ranks are running counts over value ranges plus each range's
    offset (see :func:`vigil.operators.ordered.global_rank`).
    """
    values = df.where(F.col(column).isNotNull()).select(column).distinct()
    ranked = global_rank(values, column, "ord")
    if limit is not None:
        ranked = ranked.where(F.col("ord") <= F.lit(limit))
    return ranked.select("ord", column)


def duplicate_count(df: DataFrame) -> DataFrame:
    """One row: rows, distinct_rows (over all columns) and their difference."""
    grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(COPIES))
    return grouped.agg(F.sum(COPIES).cast("long").alias("rows"),
                       F.count(F.lit(1)).cast("long").alias("distinct_rows")
                       ).select("rows", "distinct_rows",
                                (F.col("rows") - F.col("distinct_rows")).alias("duplicates"))


def missing_profile(df: DataFrame, empty_strings: bool = True) -> DataFrame:
    """Per column: ``nulls`` and ``missing`` (null, NaN if floating, '' if text).

    One aggregation computes every column's counts; the wide row is then
    unpivoted into one row per column.
    """
    aggs = []
    for i, f in enumerate(df.schema.fields):
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"n{i}"))
        aggs.append(F.count_if(value_missing(f, empty_strings)).alias(f"m{i}"))
    wide = df.agg(*aggs)
    pairs = [F.struct(F.lit(f.name).alias("column_name"), F.col(f"n{i}").alias("nulls"),
                      F.col(f"m{i}").alias("missing")) for i, f in enumerate(df.schema.fields)]
    return wide.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")


def column_profile(df: DataFrame, with_types: bool = False, exact: bool = True,
                   rsd: float = 0.01) -> DataFrame:
    """Per column (``column_no`` from 1): rows and duplicate rows of the table,
    missing values and distinct non-null values (NaN counts as one value).

    The raw rows are grouped once by all columns; missing counts are weighted
    by copies.  Exact distinct counts read each column on its own, so that a task
    holds one column's values and not a copy of every row per column;
    ``exact=False`` uses HyperLogLog sketches with relative error ``rsd`` instead,
    in the same pass as the rest.
    """
    fields = df.schema.fields
    grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(COPIES))
    aggs = [F.sum(COPIES).alias("_rows"), F.count(F.lit(1)).alias("_distinct")]
    for i, f in enumerate(fields):
        aggs.append(F.sum(F.when(value_missing(f, True), F.col(COPIES)).otherwise(0)).alias(f"m{i}"))
        if not exact:
            aggs.append(F.approx_count_distinct(F.col(f.name), rsd).alias(f"d{i}"))
    wide = grouped.agg(*aggs)
    if exact:
        for i, f in enumerate(fields):
            wide = wide.crossJoin(df.select(f.name).distinct().agg(F.count(f.name).alias(f"d{i}")))
    items = []
    for i, f in enumerate(fields):
        cols = [F.lit(i + 1).alias("column_no"), F.lit(f.name).alias("column_name")]
        if with_types:
            cols.append(F.lit(f.dataType.simpleString()).alias("spark_type"))
        cols += [F.col("_rows").cast("long").alias("rows"),
                 (F.col("_rows") - F.col("_distinct")).cast("long").alias("duplicate_rows"),
                 F.col(f"m{i}").cast("long").alias("missing"),
                 F.col(f"d{i}").cast("long").alias("distinct_values")]
        items.append(F.struct(*cols))
    return wide.select(F.explode(F.array(*items)).alias("p")).select("p.*")


def column_moments(df: DataFrame, columns: list[str], by: list[str] = ()) -> DataFrame:
    """Per group and column: n, mean, sample deviation, standard error and the
    one- and three-sigma bands around the mean."""
    by = list(by)
    items = [F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("x")) for c in columns]
    long = df.select(*by, F.explode(F.array(*items)).alias("p")).select(*by, "p.metric", "p.x")
    m = long.groupBy(*by, "metric").agg(F.count("x").alias("n"), F.avg("x").alias("mean"),
                                       F.stddev_samp("x").alias("sd"))
    return m.select(*by, "metric", "n", "mean", "sd",
                    (F.col("sd") / F.sqrt("n")).alias("se"),
                    (F.col("mean") - F.col("sd")).alias("low1"),
                    (F.col("mean") + F.col("sd")).alias("high1"),
                    (F.col("mean") - 3 * F.col("sd")).alias("low3"),
                    (F.col("mean") + 3 * F.col("sd")).alias("high3"))


def file_quality_report(df: DataFrame, file_col: str, datetime_col: str,
                        data_columns: list[str]) -> DataFrame:
    """Per source file: rows, duplicate rows, badly shaped times, incomplete
    rows and late rows (event date before the date in the file's name).

    Files map to groups of a single aggregation after one grouping by all
    columns; a file is at most a day of data, and partial aggregation keeps the
    shuffle to one row per distinct row and task.
    """
    grouped = (df.select(*data_columns, file_col)
               .groupBy(*data_columns, file_col).agg(F.count(F.lit(1)).alias(COPIES)))
    shaped = datetime_shape_ok(datetime_col)
    event_day = F.try_to_date(F.substring(F.col(datetime_col), 1, 10), "yyyy-MM-dd")
    file_day = F.try_to_date(F.substring(F.col(file_col), 1, 10), "yyyy-MM-dd")
    late = shaped & F.coalesce(event_day < file_day, F.lit(False))
    copies = F.col(COPIES)

    def weighted(cond):
        return F.sum(F.when(cond, copies).otherwise(0)).cast("long")

    return grouped.groupBy(file_col).agg(
        F.sum(copies).cast("long").alias("rows"),
        (F.sum(copies) - F.count(F.lit(1))).cast("long").alias("duplicate_rows"),
        weighted(~shaped).alias("bad_datetime"),
        weighted(any_missing(df.select(*data_columns))).alias("incomplete"),
        weighted(late).alias("late"))


def top_rows(df: DataFrame, n: int = 20, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a repeatable order (all columns ascending, nulls
    last, NaN above every number).  Spark plans this as a per-partition top-n
    followed by a merge of ``n`` rows per task."""
    cols = order_by or df.columns
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in cols]).limit(n)


def as_double_array(columns: list[str]):
    return F.array(*[F.col(c).cast(T.DoubleType()) for c in columns])
