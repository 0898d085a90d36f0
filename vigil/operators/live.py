"""Quality of live predictions, measured once their labels are known."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.operators.metrics import (DECLINE_RATE_LIMIT, MISSED_AMOUNT_LIMIT, MISSED_RATE_LIMIT, MONEY,
                                     month_of)
from vigil.schemas import MESSAGE_COLUMNS


def latest_labels(labels: DataFrame, key: str = "tranaction_id") -> DataFrame:
    """Each transaction's last decision; it may be null."""
    return labels.groupBy(key).agg(F.max_by("tx_fraud", "labelled_at").alias("tx_fraud"))


def monthly_live_kpis(scored: DataFrame, labels: DataFrame, missed_limit: float = MISSED_RATE_LIMIT,
                      decline_limit: float = DECLINE_RATE_LIMIT, amount_limit: int = MISSED_AMOUNT_LIMIT) -> DataFrame:
    """Errors of live predictions by month of the transaction, against the business limits.

    Redelivered messages, equal in all fields, count once.  Transactions without a decision
    yet count as scored only; a month without any decision has no accuracy."""
    rows = scored.dropDuplicates(MESSAGE_COLUMNS).join(latest_labels(labels), "tranaction_id", "left")
    missed = (F.col("tx_fraud") == 1) & (F.col("prediction") == 0.0)
    amount = F.sum(F.when(missed, F.col("tx_amount").cast(MONEY)))
    months = rows.groupBy(month_of("tx_datetime").alias("month")).agg(
        F.count("*").alias("n_scored"), F.count("tx_fraud").alias("n_labelled"),
        F.count_if(F.col("tx_fraud") == 1).alias("n_fraud"), F.count_if(missed).alias("fn"),
        F.count_if((F.col("tx_fraud") == 0) & (F.col("prediction") == 1.0)).alias("fp"),
        F.coalesce(amount, F.lit(0)).cast(MONEY).alias("missed_amount"))
    n = F.nullif(F.col("n_labelled"), F.lit(0))
    within = ((F.col("fn") / n <= missed_limit) & (F.col("fp") / n <= decline_limit)
              & (F.col("missed_amount") <= amount_limit))
    return months.select("month", "n_scored", "n_labelled", "n_fraud", "fn", "fp",
                         (1 - (F.col("fn") + F.col("fp")) / n).alias("accuracy"), "missed_amount",
                         F.when(n.isNotNull(), within).alias("limits_ok"))
