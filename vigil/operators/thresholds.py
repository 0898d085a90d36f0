"""Probability thresholds that keep business limits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.operators.joins import join_small
from vigil.operators.metrics import (DECLINE_RATE_LIMIT, MISSED_AMOUNT_LIMIT, MISSED_RATE_LIMIT, MONEY,
                                     month_of)
from vigil.operators.ordered import running_sums
from vigil.session import materialize


def choose_threshold(scored: DataFrame, missed_limit: float = MISSED_RATE_LIMIT,
                     decline_limit: float = DECLINE_RATE_LIMIT,
                     amount_limit: int = MISSED_AMOUNT_LIMIT) -> DataFrame:
    """Per ``model``, the probability at or above which to decline a transaction.

    Every distinct probability is tried.  One is allowed if the missed frauds and the
    false declines keep their shares of all rows and no month's missed amount exceeds
    ``amount_limit``; of these, the one with the fewest errors wins, then the smallest.
    Rows without a label or probability are left out.  A model for which nothing is
    allowed keeps its row, with nulls.

    Errors at a threshold are running sums over the probabilities below it.  So is the
    number of months over the limit: each month adds one where its running amount
    passes the limit and takes it back where it returns."""
    rows = scored.where("tx_fraud is not null and probability is not null and not isnan(probability)")
    cells = materialize(
        rows.groupBy("model", F.coalesce(month_of("tx_datetime"), F.lit("")).alias("month"), "probability")
        .agg(F.count("*").alias("n"), F.count_if(F.col("tx_fraud") == 1).alias("fraud"),
             F.count_if(F.col("tx_fraud") == 0).alias("clean"),
             F.coalesce(F.sum(F.when(F.col("tx_fraud") == 1, F.col("tx_amount").cast(MONEY))),
                        F.lit(0).cast(MONEY)).alias("amount")))
    before = F.col("before_amount")
    over = lambda missed: (missed > F.lit(amount_limit)).cast("int")
    monthly = running_sums(cells, ["model", "month"], ["probability"], ["amount"]).withColumn(
        "months", over(before + F.col("amount")) - over(before))
    points = materialize(monthly.groupBy("model", "probability").agg(
        *[F.sum(c).alias(c) for c in ("fraud", "clean", "months")]))
    totals = cells.groupBy("model").agg(F.sum("n").alias("n"), F.sum("clean").alias("all_clean"))
    tried = join_small(running_sums(points, ["model"], ["probability"], ["fraud", "clean", "months"]), totals, "model")
    fn, fp = F.col("before_fraud"), F.col("all_clean") - F.col("before_clean")
    allowed = ((fn / F.col("n") <= missed_limit) & (fp / F.col("n") <= decline_limit)
               & (F.col("before_months") == 0))
    best = tried.groupBy("model", "n").agg(F.min(F.when(allowed, F.struct(
        (fn + fp).alias("errors"), F.col("probability").alias("threshold"),
        fn.alias("fn"), fp.alias("fp")))).alias("best"))
    return best.select("model", "n", "best.threshold", "best.fn", "best.fp",
                       (F.col("best.errors") / F.col("n")).alias("error_rate"))
