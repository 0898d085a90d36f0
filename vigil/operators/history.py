"""Counts and sums over each row's recent past, per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def past_totals(rows: DataFrame, key: str, time: str, value: str, oldest: int, newest: int) -> DataFrame:
    """Add to each of ``rows`` the ``count`` of its key's rows and the ``total`` of their
    ``value`` from ``oldest`` to ``newest`` seconds ago, both included.

    ``time`` is a whole number of seconds; ``oldest`` >= ``newest`` >= 0.  Each key's time is
    cut into stretches and each stretch also gets the rows that its spans reach back to, so
    a busy key is spread over many tasks.  All sums are running totals: the work per row
    doesn't depend on how many rows a span holds."""
    if isinstance(rows.schema[value].dataType, T.IntegralType):
        return _whole_totals(rows, key, time, value, oldest, newest)
    return _added_totals(rows, key, time, value, oldest, newest)


def _whole_totals(rows: DataFrame, key: str, time: str, value: str, oldest: int, newest: int) -> DataFrame:
    """:func:`past_totals` of whole numbers: all up to a span's end less all before its start."""
    now = F.col(time).cast("long")
    stretch = F.floor(now / (oldest + 1))
    points = rows.select(key, value, now.alias("_at"), F.struct(*rows.columns).alias("_row"),
                         F.posexplode(F.array(stretch, stretch + 1)).alias("_place", "_stretch")).select(
        key, value, "_at", "_stretch", F.when(F.col("_place") == 0, F.col("_row")).alias("_row"))
    past = Window.partitionBy(key, "_stretch").orderBy("_at")
    ended = past.rangeBetween(Window.unboundedPreceding, -newest)
    before = past.rangeBetween(Window.unboundedPreceding, -oldest - 1)
    count, values = (F.count(c).over(ended) - F.count(c).over(before) for c in ("*", value))
    total = F.sum(value).over(ended) - F.coalesce(F.sum(value).over(before), F.lit(0))
    return (points.select("_row", count.alias("count"), F.when(values > 0, total).alias("total"))
            .where("_row is not null").select("_row.*", "count", "total"))


def _added_totals(rows: DataFrame, key: str, time: str, value: str, oldest: int, newest: int) -> DataFrame:
    """:func:`past_totals` by additions alone, since differences of fractions aren't exact.

    A row enters the spans of its key ``newest`` seconds later and leaves them a span's
    length after that, which is in the next stretch.  A span holds what entered in its
    stretch so far and what will still leave in it."""
    width = oldest - newest + 1
    now = F.col(time).cast("long")
    # Place 0 is the row itself, which also enters there if its own second counts.
    places = [now] + ([now + newest] if newest else []) + [now + newest + width]
    own, leaves = F.col("_place") == 0, F.col("_place") == len(places) - 1
    counts = F.col("_place") > 0 if newest else F.lit(True)
    points = rows.select(key, F.col(value).alias("_value"), F.struct(*rows.columns).alias("_row"),
                         F.posexplode(F.array(*places)).alias("_place", "_at")).select(
        key, F.floor(F.col("_at") / width).alias("_stretch"),
        # All that leaves in a stretch is ordered after all else in it.
        F.when(leaves, F.col("_at") + width).otherwise(F.col("_at")).alias("_at"),
        F.when(own, F.col("_row")).alias("_row"), F.when(counts, F.col("_value")).alias("_value"),
        F.when(counts, 1).alias("_one"))
    stretch = Window.partitionBy(key, "_stretch")
    entered = stretch.orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    staying = stretch.orderBy(F.desc("_at")).rangeBetween(Window.unboundedPreceding, -width - 1)
    a, b = F.sum("_value").over(entered), F.sum("_value").over(staying)
    return points.select("_row", (F.count("_one").over(entered) + F.count("_one").over(staying)).alias("count"),
                         F.coalesce(a + b, a, b).alias("total")).where("_row is not null").select("_row.*", "count", "total")
