"""Statistics over metric tables: histograms, normal fits, t intervals and tests.

Inputs are long tables such as the bootstrap replicates (one row per group and
replicate).  Aggregates run in Spark; the Student-t distribution, which Spark
lacks, is evaluated by a vectorised pandas UDF on the aggregated rows only.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.functions.distributions import normal_quantile, t_quantile_udf, t_two_sided_p_udf


def histogram(df: DataFrame, column: str, bins: int = 10, by: list[str] = ()) -> DataFrame:
    """Bin counts of ``column`` per group on edges shared by all groups.

    lo and hi are the extremes over all rows; a value goes to bin
    floor((x - lo) / width), the maximum to the last bin, and everything to
    bin 0 when hi = lo.  Empty bins are included.  The two extremes are one
    aggregate read back as literals.
    """
    by = list(by)
    vals = df.where(F.col(column).isNotNull() & ~F.isnan(column))
    lo, hi = vals.agg(F.min(column), F.max(column)).first()
    if lo is None:
        return vals.select(*by, F.lit(0).alias("bin"), F.lit(0.0).alias("lower"),
                           F.lit(0.0).alias("upper"), F.lit(0).cast("long").alias("count")
                           ).where(F.lit(False))
    width = (hi - lo) / bins
    if hi == lo:
        bin_ = F.lit(0)
    else:
        bin_ = F.least(F.floor((F.col(column) - F.lit(lo)) / F.lit(width)).cast("int"),
                       F.lit(bins - 1))
    counts = vals.groupBy(*by, bin_.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = vals.select(*by).distinct().select(
        *by, F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    full = grid.join(counts, [*by, "bin"], "left")
    lower = F.lit(lo) + F.col("bin") * F.lit(width)
    return full.select(*by, F.col("bin").cast("int"), lower.alias("lower"),
                       (lower + F.lit(width)).alias("upper"),
                       F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))


def normal_fit(df: DataFrame, column: str, points: int = 100, by: list[str] = ()) -> DataFrame:
    """Density of the fitted normal (mean, sample deviation) at ``points``
    evenly spaced x across mean +- 3 sigma; groups with sigma 0 give no rows."""
    by = list(by)
    m = df.groupBy(*by).agg(F.avg(column).alias("_m"), F.stddev_samp(column).alias("_s")) \
        .where(F.col("_s") > 0)
    grid = m.select(*by, "_m", "_s", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    x = F.col("_m") - 3 * F.col("_s") + F.col("point") * 6 * F.col("_s") / F.lit(points - 1)
    g = grid.withColumn("x", x)
    dens = F.exp(-F.pow((F.col("x") - F.col("_m")) / F.col("_s"), 2) / 2) / (
        F.col("_s") * F.lit(math.sqrt(2 * math.pi)))
    return g.select(*by, F.col("point").cast("int"), "x", dens.alias("density"))


def mean_confidence_interval(df: DataFrame, column: str, level: float = 0.95,
                             by: list[str] = ()) -> DataFrame:
    """mean +- t(n-1) * s / sqrt(n) per group."""
    by = list(by)
    m = df.groupBy(*by).agg(F.count(column).alias("n"), F.avg(column).alias("mean"),
                            F.stddev_samp(column).alias("_s"))
    m = m.select(*by, "n", "mean", (F.col("_s") / F.sqrt("n")).alias("se"),
                 t_quantile_udf(F.lit(1 - (1 - level) / 2), (F.col("n") - 1).cast("double"))
                 .alias("t_crit"))
    return m.select(*by, "n", "mean", "se", "t_crit",
                    (F.col("mean") - F.col("t_crit") * F.col("se")).alias("low"),
                    (F.col("mean") + F.col("t_crit") * F.col("se")).alias("high"))


def two_sample_ttest(df: DataFrame, group: str, baseline: str, candidate: str,
                     metrics: list[str], alpha: float = 0.01) -> DataFrame:
    """Pooled-variance two-sided t-test of ``baseline`` against ``candidate``
    for each metric column; ``reject`` when the p-value is below ``alpha``.

    Replicates are treated as independent observations, so the test grows
    more sensitive with more replicates; ``difference`` (candidate minus
    baseline) is reported so the size of the effect is visible too.
    """
    items = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("x"))
                                for m in metrics]))
    long = df.where(F.col(group).isin(baseline, candidate)).select(group, items.alias("p")) \
        .select(group, "p.metric", "p.x").where(F.col("x").isNotNull())
    b, c = F.col(group) == baseline, F.col(group) == candidate
    a = long.groupBy("metric").agg(
        F.count_if(b).alias("n1"), F.avg(F.when(b, F.col("x"))).alias("m1"),
        F.var_samp(F.when(b, F.col("x"))).alias("v1"),
        F.count_if(c).alias("n2"), F.avg(F.when(c, F.col("x"))).alias("m2"),
        F.var_samp(F.when(c, F.col("x"))).alias("v2"))
    df_ = F.col("n1") + F.col("n2") - 2
    sp = ((F.col("n1") - 1) * F.col("v1") + (F.col("n2") - 1) * F.col("v2")) / df_
    t = F.when(sp > 0, (F.col("m1") - F.col("m2")) /
               F.sqrt(sp * (F.lit(1.0) / F.col("n1") + F.lit(1.0) / F.col("n2"))))
    out = a.select("metric", F.col("m1").alias("baseline_mean"), F.col("m2").alias("candidate_mean"),
                   (F.col("m2") - F.col("m1")).alias("difference"), t.alias("t_stat"),
                   df_.cast("int").alias("df"))
    out = out.withColumn("p_value", F.when(F.col("t_stat").isNotNull(),
                                           t_two_sided_p_udf(F.col("t_stat"), F.col("df").cast("double"))))
    return out.withColumn("reject", F.coalesce(F.col("p_value") < F.lit(alpha), F.lit(False)))


def required_sample_size(df: DataFrame, column: str, delta: float = 0.01, alpha: float = 0.05,
                         power: float = 0.8, by: list[str] = ()) -> DataFrame:
    """n = ceil(2 (z(1 - alpha/2) + z(power))^2 sigma^2 / delta^2) per group,
    with sigma the sample deviation of ``column``."""
    z = normal_quantile(1 - alpha / 2) + normal_quantile(power)
    s = df.groupBy(*by).agg(F.stddev_samp(column).alias("sigma"))
    return s.select(*by, "sigma", F.ceil(F.lit(2 * z * z) * F.pow("sigma", 2) /
                                         F.lit(delta * delta)).cast("long").alias("n_required"))
