"""Stored quantile sketches, one per file and column.

A KLL sketch holds a few kilobytes whatever the file's size, and sketches merge, so
the quantiles of all files so far never need an older file again.  A column of at most
``ACCURACY`` values keeps them all and gives exact quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vigil.operators.cleanse import IQR_K
from vigil.schemas import SOURCE_FILE
from vigil.sources.files import list_files
from vigil.sources.tables import write_parquet

# Size of a sketch; ranks are off by about one in a hundred at 200, less above.
ACCURACY = 400
SUMMARY = f"{SOURCE_FILE} string, column_name string, n_values long, sketch binary"


def file_summaries(spark: SparkSession, store: str) -> DataFrame:
    """The summaries of all files in ``store``: ``source_file``, ``column_name``,
    ``n_values`` and ``sketch``.  An addition that failed half-way doesn't count."""
    complete = [path.rsplit("/", 1)[0] for path in list_files(spark, f"{store}/added=*/_SUCCESS")]
    if not complete:
        return spark.createDataFrame([], SUMMARY)
    return spark.read.schema(SUMMARY).parquet(*complete)


def summarise_new_files(rows: DataFrame, store: str, columns: list[str]) -> list[str]:
    """Sketch ``columns`` of every file (``source_file``) that ``store`` doesn't know yet, in
    one pass, and return the files' names.  Null and NaN values don't count.

    Only names reach the Spark driver; the filter on them reaches the scan."""
    spark = rows.sparkSession
    known = [r[0] for r in file_summaries(spark, store).select(SOURCE_FILE).distinct().collect()]
    new = rows.where(F.col(SOURCE_FILE).isNotNull() & ~F.col(SOURCE_FILE).isin(known))
    values = [F.nanvl(F.col(c).cast("double"), F.lit(None)) for c in columns]
    found = new.groupBy(SOURCE_FILE).agg(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.count(v).alias("n_values"),
                 F.kll_sketch_agg_double(v, ACCURACY).alias("sketch")) for c, v in zip(columns, values)]).alias("s"))
    number = len(list_files(spark, f"{store}/added=*/_SUCCESS")) + 1
    write_parquet(found.select(SOURCE_FILE, F.inline("s")), f"{store}/added={number}", "overwrite")
    return [r[0] for r in spark.read.schema(SUMMARY).parquet(f"{store}/added={number}")
            .select(SOURCE_FILE).distinct().orderBy(SOURCE_FILE).collect()]


def running_fences(summaries: DataFrame, k: float = IQR_K) -> DataFrame:
    """Per file and column the quartiles and the upper outlier fence over this file and
    all with a smaller name; null as long as there are no values.

    The running merge reads one small row per file and column."""
    so_far = Window.partitionBy("column_name").orderBy(SOURCE_FILE).rowsBetween(Window.unboundedPreceding, 0)
    merged = summaries.select(SOURCE_FILE, "column_name", F.sum("n_values").over(so_far).alias("n_values"),
                              F.kll_merge_agg_double("sketch", ACCURACY).over(so_far).alias("sketch"))
    quartiles = merged.select(SOURCE_FILE, "column_name", "n_values", *[
        F.when(F.col("n_values") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(p))).alias(name)
        for name, p in (("q1", 0.25), ("q3", 0.75))])
    return quartiles.withColumn("upper_fence", F.col("q3") + k * (F.col("q3") - F.col("q1")))
