"""Classification and regression metrics as grouped aggregations.

Every metric derives from one confusion aggregate (four conditional sums), so
any number of models, months or bootstrap replicates is one Spark job: the
grouping columns are arguments.  Fraud (label 1) is the positive class and a
prediction of 1.0 is a positive prediction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.hashing import md5_uniform, poisson_weight
from vigil.operators.ordered import running_sums
from vigil.operators.partitioning import spread

# Business limits on monthly errors, as shares of all transactions, and on the
# monthly amount of missed fraud.
MISSED_RATE_LIMIT = 0.02
DECLINE_RATE_LIMIT = 0.05
MISSED_AMOUNT_LIMIT = 500000
MONEY = "decimal(18,2)"


def _div0(num: Column, den: Column) -> Column:
    """num / den, or 0 when den is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def _div_null(num: Column, den: Column) -> Column:
    """num / den, or null when den is 0."""
    return F.when(den == 0, F.lit(None)).otherwise(num.cast("double") / den)


def confusion_counts(label: Column, prediction: Column, weight: Column | None = None) -> list[Column]:
    """tp, fp, fn, tn as (weighted) conditional sums."""
    w = weight if weight is not None else F.lit(1)
    pos, pred = label == 1, prediction == 1.0

    def s(cond):
        return F.coalesce(F.sum(F.when(cond, w).otherwise(0)), F.lit(0)).cast("long")

    return [s(pos & pred).alias("tp"), s(~pos & pred).alias("fp"),
            s(pos & ~pred).alias("fn"), s(~pos & ~pred).alias("tn")]


def false_negatives(scored: DataFrame, label: str = "tx_fraud",
                    prediction: str = "prediction") -> DataFrame:
    """Rows of fraud (label 1) that the model predicted as genuine (0.0)."""
    return scored.where((F.col(label) == 1) & (F.col(prediction) == 0.0))


def counted(scored: DataFrame, label: str = "tx_fraud", prediction: str = "prediction") -> DataFrame:
    """Rows that can be counted: both label and prediction present."""
    return scored.where(F.col(label).isNotNull() & F.col(prediction).isNotNull())


def confusion_matrix(scored: DataFrame, by: list[str] = (), label: str = "tx_fraud",
                     prediction: str = "prediction", with_skipped: bool = False) -> DataFrame:
    """tp, fp, fn, tn per group; ``skipped`` counts rows lacking label or prediction."""
    if not with_skipped:
        return scored.groupBy(*by).agg(*confusion_counts(F.col(label), F.col(prediction)))
    ok = F.col(label).isNotNull() & F.col(prediction).isNotNull()
    aggs = confusion_counts(F.when(ok, F.col(label)), F.when(ok, F.col(prediction)),
                            F.when(ok, F.lit(1)).otherwise(0))
    aggs.append(F.count_if(~ok).cast("long").alias("skipped"))
    return scored.groupBy(*by).agg(*aggs)


def with_rates(counts: DataFrame) -> DataFrame:
    """Add precision, recall, f1 (0 on a zero denominator), accuracy and the
    hard-prediction AUC (TPR + TNR) / 2 (null when a class is absent)."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    return counts.select(
        "*",
        _div0(tp, tp + fp).alias("precision"),
        _div0(tp, tp + fn).alias("recall"),
        _div0(2 * tp, 2 * tp + fp + fn).alias("f1"),
        _div_null(tp + tn, n).alias("accuracy"),
        F.when((tp + fn == 0) | (tn + fp == 0), F.lit(None))
         .otherwise((tp.cast("double") / (tp + fn) + tn.cast("double") / (tn + fp)) / 2).alias("auc"))


def accuracy(scored: DataFrame, by: list[str] = (), label: str = "tx_fraud",
             prediction: str = "prediction") -> DataFrame:
    c = with_rates(confusion_matrix(counted(scored, label, prediction), by, label, prediction))
    return c.select(*by, (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("n"),
                    "accuracy")


def precision_recall_f1(scored: DataFrame, by: list[str] = (), label: str = "tx_fraud",
                        prediction: str = "prediction") -> DataFrame:
    c = with_rates(confusion_matrix(counted(scored, label, prediction), by, label, prediction))
    return c.select(*by, "precision", "recall", "f1")


def roc_auc_scores(scored: DataFrame, by: list[str], label: str, score: str) -> DataFrame:
    """Area under the ROC curve from scores: the share of (positive, negative)
    pairs where the positive scores higher, ties counting one half.

    Rows collapse to one per (group, score) with positive and negative counts;
    running negative counts come from :func:`running_sums`, so no task holds a
    whole group.  Null when a group lacks a class.
    """
    rows = scored.where(F.col(label).isNotNull() & F.col(score).isNotNull() & ~F.isnan(score))
    per_score = rows.groupBy(*by, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))
    cum = running_sums(per_score, list(by), [score], ["neg"])
    pairs = cum.groupBy(*by).agg(
        F.sum(F.col("pos") * (F.col("before_neg") + 0.5 * F.col("neg"))).alias("wins"),
        F.sum("pos").alias("p"), F.sum("neg").alias("q"))
    return pairs.select(*by, F.when((F.col("p") == 0) | (F.col("q") == 0), F.lit(None))
                        .otherwise(F.col("wins") / (F.col("p").cast("double") * F.col("q")))
                        .alias("auc_score"))


def roc_auc(scored: DataFrame, by: list[str], label: str = "tx_fraud",
            prediction: str = "prediction", score: str = "probability") -> DataFrame:
    """Both AUC forms per group: from scores and from hard predictions."""
    hard = with_rates(confusion_matrix(counted(scored, label, prediction), by, label, prediction)) \
        .select(*by, F.col("auc").alias("auc_hard"))
    soft = roc_auc_scores(scored, by, label, score)
    groups = scored.where(F.col(label).isNotNull()).select(*by).distinct()
    return groups.join(soft, list(by), "left").join(hard, list(by), "left") \
        .select(*by, "auc_score", "auc_hard")


def rmse(scored: DataFrame, label: str, prediction: str = "prediction", by: list[str] = ()) -> DataFrame:
    return scored.groupBy(*by).agg(
        F.sqrt(F.avg(F.pow(F.col(label) - F.col(prediction), 2))).alias("rmse"))


def month_of(datetime_col: str) -> Column:
    """Calendar month of an event-time text: its first seven characters."""
    return F.substring(F.col(datetime_col), 1, 7)


def error_rate_kpis(scored: DataFrame, by: list[str], label: str = "tx_fraud",
                    prediction: str = "prediction", missed_limit: float = MISSED_RATE_LIMIT,
                    decline_limit: float = DECLINE_RATE_LIMIT) -> DataFrame:
    """Missed-fraud, false-decline and error rates over all counted rows."""
    c = confusion_matrix(counted(scored, label, prediction), by, label, prediction)
    n = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    out = c.select(*by, n.alias("n"), "fn", "fp")
    return out.select(*by, "n", "fn", "fp",
                      (F.col("fn") / F.col("n")).alias("missed_rate"),
                      (F.col("fp") / F.col("n")).alias("decline_rate"),
                      ((F.col("fp") + F.col("fn")) / F.col("n")).alias("error_rate")) \
        .withColumn("missed_ok", F.col("missed_rate") <= F.lit(missed_limit)) \
        .withColumn("decline_ok", F.col("decline_rate") <= F.lit(decline_limit))


def missed_fraud_loss(scored: DataFrame, by: list[str], amount: str = "tx_amount",
                      label: str = "tx_fraud", prediction: str = "prediction",
                      limit: float = MISSED_AMOUNT_LIMIT) -> DataFrame:
    """Exact decimal sum of missed-fraud amounts per group against a cap."""
    missed = (F.col(label) == 1) & (F.col(prediction) == 0.0)
    c = counted(scored, label, prediction).groupBy(*by).agg(
        F.coalesce(F.sum(F.when(missed, F.col(amount).cast(MONEY))), F.lit(0).cast(MONEY))
         .cast(MONEY).alias("missed_amount"),
        F.count_if(missed).cast("long").alias("missed_count"))
    return c.withColumn("within_limit", F.col("missed_amount") <= F.lit(limit))


def bootstrap_metrics(scored: DataFrame, by: list[str], id_col: str, replicates: int = 100,
                      seed: int = 42, label: str = "tx_fraud",
                      prediction: str = "prediction") -> DataFrame:
    """F1, precision, recall and hard AUC per group and bootstrap replicate.

    A row's weight in replicate b is a Poisson(1) draw from
    MD5('<seed>:<b>:<id>'), so all of an id's rows share it and the replicates
    are the same whatever the partitioning.  Rows are expanded into replicates
    inside the scan and combined by a partial aggregation, so each task ships at
    most groups x replicates x 4 counts to the shuffle.
    """
    rows = spread(scored.where(F.col(label).isNotNull()).select(*by, id_col, label, prediction))
    expanded = rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(replicates - 1)))
                           .alias("replicate"))
    drawn = expanded.withColumn("_u", md5_uniform(F.lit(str(seed)), F.col("replicate"), F.col(id_col)))
    weighted = drawn.withColumn("_w", poisson_weight(F.col("_u")))
    counts = weighted.groupBy(*by, "replicate").agg(
        *confusion_counts(F.col(label), F.col(prediction), F.col("_w")))
    return with_rates(counts).select(*by, F.col("replicate").cast("int"), "f1", "precision",
                                     "recall", "auc")
