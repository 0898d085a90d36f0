"""Monitoring over scored or decoded records: counters and threshold alerts.

The resettable counter adds one per record and drops to zero on a reset
record.  Over a table it is a parallel segmented scan rather than a sequential
loop.  Rows are split into value ranges of the leading ordering column (see
:func:`vigil.operators.ordered.range_index`).  Within a range one window pass
gives each row its count since the range's last reset.  A summary with one
row per (group, range) -- whether the range holds a reset, its non-reset rows
and the count left after its last reset -- yields the counter each range
starts from.  A row before its range's first reset adds that carry.  Alerts
follow without joins: a row fires when the counter first exceeds the limit
(exactly limit + 1, as it rises by one), and a reset clears when the
counter just before it was above the limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vigil.operators.joins import join_small
from vigil.operators.ordered import default_parts, range_index

# Terminal whose events reset the counter, and the counter value an alert exceeds.
RESET_TERMINAL = 13
ALERT_LIMIT = 5


def reset_counter(df: DataFrame, reset_when: Column, order_by: list[str], by: list[str] = (),
                  out: str = "counter", partitions: int | None = None, start: int = 0) -> DataFrame:
    """Add ``counter`` (its value after each row) and ``previous`` (its value
    just before the row) per group.  ``order_by`` must order rows uniquely;
    ``start`` is the counter before a group's first row."""
    by = list(by)
    groups = by or ["_g"]
    parts = partitions or default_parts(df)
    keyed = df.withColumn("_r", reset_when.cast("int"))
    if not by:
        keyed = keyed.withColumn("_g", F.lit(0))
    keyed = keyed.withColumn("_part", range_index(df, order_by[0], parts))
    in_part = Window.partitionBy(*groups, "_part").orderBy(*order_by)
    upto = in_part.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = keyed.withColumn("_lseg", F.sum("_r").over(upto))
    seg_w = (Window.partitionBy(*groups, "_part", "_lseg").orderBy(*order_by)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = local.withColumn("_lcount", F.sum(1 - F.col("_r")).over(seg_w))
    # One row per (group, range): how a range changes the counter it receives.
    summary = local.groupBy(*groups, "_part").agg(
        F.max("_r").alias("_has_reset"), F.sum(1 - F.col("_r")).alias("_nr"),
        F.max_by("_lcount", F.struct(*order_by)).alias("_trail"))
    before = Window.partitionBy(*groups).orderBy("_part") \
        .rowsBetween(Window.unboundedPreceding, -1)
    # Non-reset rows before each range, and the latest earlier range with a reset.
    summary = summary.withColumn("_s", F.coalesce(F.sum("_nr").over(before), F.lit(0)))
    last = F.last(F.when(F.col("_has_reset") == 1, F.struct(
        F.col("_trail").alias("t"), (F.col("_s") + F.col("_nr")).alias("e"))), ignorenulls=True)
    summary = summary.withColumn("_lr", last.over(before))
    carry = F.when(F.col("_lr").isNull(), F.col("_s") + F.lit(start)).otherwise(
        F.col("_lr.t") + F.col("_s") - F.col("_lr.e"))
    carries = summary.select(*groups, "_part", carry.alias("_carry"))
    joined = join_small(local, carries, on=[*groups, "_part"])
    counter = F.when(F.col("_lseg") > 0, F.col("_lcount")).otherwise(F.col("_carry") + F.col("_lcount"))
    counted = joined.withColumn(out, counter.cast("long"))
    previous = F.coalesce(F.lag(out).over(in_part), F.col("_carry"))
    return counted.withColumn("previous", previous.cast("long")) \
        .drop("_r", "_g", "_part", "_lseg", "_lcount", "_carry")


def threshold_alerts(counted: DataFrame, keys: list[str], by: list[str] = (),
                     limit: int = ALERT_LIMIT, counter: str = "counter") -> DataFrame:
    """'fired' where the counter first exceeds ``limit`` after a reset, and
    'cleared' at the next reset; input from :func:`reset_counter`."""
    fired = (F.col(counter) == limit + 1) & (F.col("previous") == limit)
    cleared = (F.col(counter) == 0) & (F.col("previous") > limit)
    event = F.when(fired, F.lit("fired")).when(cleared, F.lit("cleared"))
    return counted.where(fired | cleared).select(*by, *keys, event.alias("event"), F.col(counter))


def prediction_totals(scored: DataFrame, by: list[str], prediction: str = "prediction") -> DataFrame:
    """Totals of all predictions and of zero predictions per group."""
    return scored.groupBy(*by).agg(F.count(F.lit(1)).alias("all_count"),
                                   F.count_if(F.col(prediction) == 0.0).alias("zero_count"))
