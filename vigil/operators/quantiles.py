"""Quantiles of large columns: a mergeable sketch, and exact selection.

``approx_quantiles`` is one aggregation with Spark's quantile sketch, whose rank
error is bounded by ``rel_error``; it is what the cleansing fences use at scale.

``exact_quantiles`` returns the smallest value v with at least p*n values <= v
(an actual value, never interpolated).  It never sorts or collects the column:
a first pass counts the values by magnitude, which brackets each wanted rank whatever
outliers there are.  Further passes cut a bracket into a fixed number of equal-width
buckets and keep the one that holds the rank, until its values are few enough to be
gathered.  Every pass is a scan with one partial aggregation of a few thousand groups, so
neither its shuffle nor what reaches the Spark driver grows with the rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Candidate values gathered to the Spark driver in the final step are bounded by this.
LOCAL_FINISH_LIMIT = 50_000


def _value_column(df: DataFrame, column: str) -> tuple[DataFrame, bool]:
    """Non-null, non-NaN values of ``column`` as ``v``; and whether integral.

    They come in a few partitions per core: the passes end in small aggregations, whose
    shuffles would else write a file for every pair of partitions."""
    data_type = df.schema[column].dataType
    integral = isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))
    v = F.col(column)
    cond = v.isNotNull()
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        cond = cond & ~F.isnan(v)
    partitions = 2 * df.sparkSession.sparkContext.defaultParallelism
    return df.where(cond).select(v.alias("v")).coalesce(partitions), integral


def target_rank(p: float, n: int) -> int:
    """1-based rank of the lower p-quantile: the smallest r with r >= p*n."""
    return min(n, max(1, math.ceil(Fraction(str(p)) * n)))


@dataclass
class _Search:
    rank: int        # wanted rank among all values
    below: int       # values known to lie below ``lo``
    lo: object
    hi: object
    count: int       # values within [lo, hi]
    result: object = None
    done: bool = False
    less: int = -1   # values strictly below the result, once found


def _bucket_expr(v: Column, lo, hi, buckets: int, integral: bool) -> Column:
    if integral:
        width = (int(hi) - int(lo)) // buckets + 1
        b = F.floor((v.cast("long") - F.lit(int(lo)).cast("long")) / F.lit(float(width)))
    else:
        b = F.floor((v - F.lit(float(lo))) / F.lit(float(hi) - float(lo)) * F.lit(buckets))
    return F.least(b.cast("int"), F.lit(buckets - 1))


# Brackets per doubling of a value in the first pass.
BRACKET_ACCURACY = 64


def exact_quantiles(df: DataFrame, column: str, probs: list[float],
                    buckets: int = 4096) -> list:
    """Exact lower quantiles of ``column`` (None for each p if it has no values)."""
    return exact_quantiles_many(df, {column: probs}, buckets)[column]


def exact_quantiles_many(df: DataFrame, requests: dict[str, list[float]],
                         buckets: int = 4096) -> dict[str, list]:
    """Exact lower quantiles of several columns.  Every pass reads a single column."""
    out = {}
    for c, probs in requests.items():
        values, integral = _value_column(df, c)
        searches = _bracket(values, lambda n: [target_rank(p, n) for p in probs])
        found = _run(values, integral, searches, buckets) or [None] * len(probs)
        out[c] = [int(v) if integral and v is not None else v for v in found]
    return out


def kth_smallest(df: DataFrame, column: str, ranks: list[int], buckets: int = 4096,
                 n: int | None = None) -> list:
    """The values at 1-based ``ranks`` in ascending order of ``column``."""
    return [v for v, _ in kth_smallest_with_counts(df, column, ranks, buckets, n)]


def kth_smallest_with_counts(df: DataFrame, column: str, ranks: list[int], buckets: int = 4096,
                             n: int | None = None) -> list[tuple]:
    """(value, number of values strictly below it) at each 1-based rank.
    ``n``, the count of non-null values, may be passed when already known."""
    values, integral = _value_column(df, column)
    searches = _bracket(values, lambda found: [min(max(1, r), n or found) for r in ranks])
    _run(values, integral, searches, buckets)
    return [(s.result, s.less) for s in searches] or [(None, 0)] * len(ranks)


def _bracket(values: DataFrame, ranks: Callable[[int], list[int]]) -> list[_Search]:
    """Count the values by sign and magnitude, and start a search within the group that
    holds each of the ``ranks``, which follow from the number of values."""
    v = F.col("v").cast("double")
    magnitude = F.floor(F.signum(v) * F.log2(F.abs(v) + 1) * F.lit(float(BRACKET_ACCURACY)))
    groups = sorted(values.groupBy(magnitude.alias("b")).agg(
        F.count(F.lit(1)).alias("c"), F.min("v").alias("mn"), F.max("v").alias("mx")).collect(), key=lambda r: r["b"])
    n = sum(r["c"] for r in groups)
    searches = [_Search(rank, 0, None, None, n) for rank in ranks(n)] if n else []
    for s in searches:
        _narrow(s, groups)
    return searches


def _narrow(s: _Search, groups: list) -> None:
    """Go on within the one of the ascending ``groups`` that holds the wanted rank."""
    for r in groups:
        if s.below + r["c"] >= s.rank:
            s.lo, s.hi, s.count = r["mn"], r["mx"], r["c"]
            if s.lo == s.hi:
                s.result, s.done, s.less = s.lo, True, s.below
            return
        s.below += r["c"]


def _run(values: DataFrame, integral: bool, searches: list[_Search], buckets: int) -> list:
    # Every pass puts a bracket's ends into different buckets and so narrows it.
    while open_ := [i for i, s in enumerate(searches) if not s.done]:
        small = [i for i in open_ if searches[i].count <= LOCAL_FINISH_LIMIT]
        wide = [i for i in open_ if i not in small]
        if small:
            _finish_locally(values, searches, small)
        if wide:
            _refine(values, searches, wide, buckets, integral)
    return [s.result for s in searches]


def _refine(values: DataFrame, searches: list[_Search], idx: list[int],
            buckets: int, integral: bool) -> None:
    v = F.col("v")
    # Two brackets are either the same or have no value in common.
    brackets = sorted({(searches[i].lo, searches[i].hi) for i in idx})
    bucket = F.lit(None).cast("int")
    for k, (lo, hi) in reversed(list(enumerate(brackets))):
        bucket = F.when((v >= F.lit(lo)) & (v <= F.lit(hi)),
                        _bucket_expr(v, lo, hi, buckets, integral) + F.lit(k * buckets)).otherwise(bucket)
    rows = (values.groupBy(bucket.alias("b"))
            .agg(F.count(F.lit(1)).alias("c"), F.min("v").alias("mn"), F.max("v").alias("mx"))
            .where("b is not null").collect())
    groups: dict[int, list] = {}
    for r in sorted(rows, key=lambda r: r["b"]):
        groups.setdefault(r["b"] // buckets, []).append(r)
    for i in idx:
        _narrow(searches[i], groups[brackets.index((searches[i].lo, searches[i].hi))])


def _finish_locally(values: DataFrame, searches: list[_Search], idx: list[int]) -> None:
    v = F.col("v")
    cond = None
    for i in idx:
        c = (v >= F.lit(searches[i].lo)) & (v <= F.lit(searches[i].hi))
        cond = c if cond is None else cond | c
    pairs = sorted((r["v"], r["c"]) for r in
                   values.where(cond).groupBy("v").agg(F.count(F.lit(1)).alias("c")).collect())
    for i in idx:
        s = searches[i]
        seen = s.below
        for value, c in pairs:
            if value < s.lo or value > s.hi:
                continue
            if seen + c >= s.rank:
                s.result, s.done, s.less = value, True, seen
                break
            seen += c


def approx_quantiles(df: DataFrame, columns: list[str], probs: list[float],
                     rel_error: float = 0.05) -> dict[str, list]:
    """Sketch quantiles of several columns in one aggregation.

    ``rel_error`` bounds the rank error as a share of the row count; Spark's
    ``accuracy`` is its inverse.  NaN is excluded like null.
    """
    accuracy = max(1, int(math.ceil(1.0 / rel_error)))
    aggs = []
    for c in columns:
        dt = df.schema[c].dataType
        x = F.col(c)
        if isinstance(dt, (T.DoubleType, T.FloatType)):
            x = F.when(~F.isnan(x), x)
        aggs.append(F.percentile_approx(x, F.array(*[F.lit(p) for p in probs]),
                                        F.lit(accuracy)).alias(c))
    row = df.agg(*aggs).first()
    return {c: (list(row[c]) if row[c] is not None else [None] * len(probs)) for c in columns}


def quantiles(df: DataFrame, column: str, probs: list[float], rel_error: float = 0.05) -> list:
    """Exact quantiles when ``rel_error`` is 0, else the sketch."""
    if rel_error <= 0:
        return exact_quantiles(df, column, probs)
    return approx_quantiles(df, [column], probs, rel_error)[column]


def quartile_fence(df: DataFrame, column: str, k: float = 1.5,
                   rel_error: float = 0.05) -> tuple:
    """(Q1, Q3, Q3 + k*(Q3 - Q1)); all None when the column has no values."""
    q1, q3 = quantiles(df, column, [0.25, 0.75], rel_error)
    if q1 is None or q3 is None:
        return None, None, None
    return float(q1), float(q3), float(q3) + k * (float(q3) - float(q1))


def quantile_table(spark, rows: list[tuple], names: list[str]) -> DataFrame:
    """Small result table of per-column quantiles, built from driver values."""
    schema = T.StructType([T.StructField("column_name", T.StringType())] +
                          [T.StructField(n, T.DoubleType()) for n in names])
    return spark.createDataFrame([tuple([r[0]] + [None if x is None else float(x) for x in r[1:]])
                                  for r in rows], schema)
