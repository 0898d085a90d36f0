"""How far live values have moved from those that a model was trained on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.operators.quantiles import kth_smallest

BINS = 10
# A share below this counts as this, so that empty bins give finite results.
SMALLEST_SHARE = 0.0001
# Population stability index above which a feature counts as drifted.
DRIFT_LIMIT = 0.2


def bin_edges(training: DataFrame, column: str, n: int, bins: int = BINS) -> list:
    """The values at ranks ceil(k * n / bins), k = 1 to bins - 1, of ``n`` rows; none for no rows."""
    return kth_smallest(training, column, [-(-k * n // bins) for k in range(1, bins)], n=n) if n else []


def bin_of(column: str, edges: list) -> Column:
    """How many edges lie below the value; equal edges count each."""
    return sum((F.col(column) > F.lit(e)).cast("int") for e in edges) if edges else F.lit(0)


def stability_index(training: DataFrame, live: DataFrame, by: str, features: list[str],
                    limit: float = DRIFT_LIMIT) -> DataFrame:
    """Per value of ``by`` and feature the population stability index of the live rows against
    the training rows: the sum over ten bins of (q - p) * ln(q / p).

    Values must be present.  ``n_live`` counts the live rows and ``drifted`` marks an index
    above ``limit``.  Without training rows every share of theirs is the smallest one."""
    n = training.count()
    edges = {c: bin_edges(training, c, n) for c in features}

    def counts(c: str) -> Column:
        return F.array(*[F.count_if(bin_of(c, edges[c]) == b) for b in range(BINS)])
    trained = training.agg(*[counts(c).alias(c) for c in features]).first()
    per_group = live.groupBy(by).agg(F.count(F.lit(1)).alias("n_live"), *[counts(c).alias(c) for c in features])

    def index(c: str) -> Column:
        terms = []
        for b in range(BINS):
            p = F.lit(max(trained[c][b] / n if n else 0.0, SMALLEST_SHARE))
            q = F.greatest(F.col(c)[b] / F.col("n_live"), F.lit(SMALLEST_SHARE))
            terms.append((q - p) * F.ln(q / p))
        return sum(terms[1:], terms[0])
    found = per_group.select(by, "n_live", F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), index(c).alias("psi")) for c in features])))
    return found.select(by, "feature", "n_live", "psi", (F.col("psi") > limit).alias("drifted"))
