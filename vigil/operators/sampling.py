"""Repeatable sampling, splitting, folding and bootstrap weights.

Every draw is a hash of the seed, an operator salt and a row key, so results
do not depend on partitioning or on the order rows arrive in.  The key should
identify rows (a file position, or all columns of a deduplicated table): rows
sharing a key share their draw, and only such rows can tie at a cut.  Exact-size
samples pick the k rows with the smallest hashes; the k-th hash is found by
distributed selection (see :mod:`vigil.operators.quantiles`), so no step sorts
the table or gathers it in one task.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vigil.functions.hashing import md5_uniform, poisson_weight, row_hash
from vigil.operators.joins import join_small
from vigil.operators.quantiles import kth_smallest_with_counts

ROW_KEY = "_row_key"
_HASH = "_h"
TWO_POW_53 = float(2 ** 53)


def with_copy_number(df: DataFrame) -> DataFrame:
    """Add ``_row_key``: 1 to n for the n copies of each distinct row.

    Together with the other columns it identifies every row by its content, so what
    is drawn by it doesn't depend on how the table is stored.  Copies are counted
    before they are spread out again, so no row's copies meet in one task."""
    columns = [F.col(c) for c in df.columns]
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias(ROW_KEY))
            .withColumn(ROW_KEY, F.explode(F.sequence(F.lit(1), F.col(ROW_KEY)))))


def uniform(seed: int, salt: str, key: list[str]) -> Column:
    """A uniform draw in [0, 1) from the top 53 bits of the row hash."""
    return F.shiftrightunsigned(row_hash(seed, salt, *key), 11).cast("double") / F.lit(TWO_POW_53)


def sample_bernoulli(df: DataFrame, fraction: float, seed: int,
                     key: list[str] | None) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    Without a ``key`` this is Spark's own seeded sample, which is repeatable
    only for the same partitioning of the input.
    """
    if not key:
        return df.sample(withReplacement=False, fraction=float(fraction), seed=seed)
    return df.where(uniform(seed, "bernoulli", key) < F.lit(float(fraction)))


def round_half_up(x: Fraction) -> int:
    return math.floor(x + Fraction(1, 2))


def _take_smallest(df: DataFrame, k: int, n: int, seed: int, salt: str, key: list[str]
                   ) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` (``n`` rows) into (the k rows with smallest hash, the rest).

    Ties at the k-th hash (only possible between rows with equal keys) are
    broken by the key itself within that tiny set.
    """
    hashed = df.withColumn(_HASH, row_hash(seed, salt, *key))
    if k <= 0:
        return hashed.where(F.lit(False)).drop(_HASH), hashed.drop(_HASH)
    if k >= n:
        return hashed.drop(_HASH), hashed.where(F.lit(False)).drop(_HASH)
    ((t, less),) = kth_smallest_with_counts(hashed, _HASH, [k], n=n)
    below = hashed.where(F.col(_HASH) < F.lit(t))
    need = k - less
    ties = hashed.where(F.col(_HASH) == F.lit(t)).withColumn(
        "_tie", F.row_number().over(Window.orderBy(*[F.col(c).asc_nulls_first() for c in key])))
    chosen = below.drop(_HASH).unionByName(ties.where(F.col("_tie") <= need).drop(_HASH, "_tie"))
    rest = hashed.where(F.col(_HASH) > F.lit(t)).drop(_HASH).unionByName(
        ties.where(F.col("_tie") > need).drop(_HASH, "_tie"))
    return chosen, rest


def sample_exact(df: DataFrame, fraction: float, seed: int, key: list[str]) -> DataFrame:
    """Exactly round(fraction * n) rows (halves up), uniformly without replacement."""
    n = df.count()
    k = round_half_up(Fraction(str(fraction)) * n)
    chosen, _ = _take_smallest(df, k, n, seed, "exact", key)
    return chosen


def train_test_split(df: DataFrame, test_size: float, seed: int, key: list[str],
                     column: str = "split") -> DataFrame:
    """Every row once, with ``split`` = 'test' for exactly ceil(test_size * n)
    rows chosen uniformly at random, else 'train'."""
    n = df.count()
    k = math.ceil(Fraction(str(test_size)) * n)
    test, train = _take_smallest(df, k, n, seed, "split", key)
    return (test.withColumn(column, F.lit("test"))
            .unionByName(train.withColumn(column, F.lit("train"))))


# Hash buckets per label when folds are assigned; a fixed number, so that the folds of
# a row don't depend on the table's size.
FOLD_BUCKETS = 4096


def stratified_folds(df: DataFrame, label: str, k: int, seed: int, key: list[str],
                     column: str = "fold", buckets: int = FOLD_BUCKETS) -> DataFrame:
    """Assign folds 0..k-1 so that, within each label, fold sizes differ by at
    most one and the assignment is a random permutation.  A null label counts as
    a label of its own.

    Rows are spread over ``buckets`` hash buckets per label; a row's rank within its
    label is its rank inside its bucket plus the sizes of the label's earlier buckets
    (a table of at most labels x buckets rows).  No window ever spans a whole label.
    """
    h = row_hash(seed, "folds", *key)
    hashed = df.withColumn(_HASH, h).withColumn("_b", F.pmod(F.col(_HASH), F.lit(buckets))) \
        .withColumn("_l", F.to_json(F.struct(label)))
    sizes = hashed.groupBy("_l", "_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_l", "_b", (F.sum("_n").over(
        Window.partitionBy("_l").orderBy("_b")) - F.col("_n")).alias("_off"))
    ranked = hashed.withColumn("_r", F.row_number().over(
        Window.partitionBy("_l", "_b").orderBy(_HASH, *key)))
    joined = join_small(ranked, offsets, on=["_l", "_b"])
    return joined.withColumn(column, F.pmod(F.col("_off") + F.col("_r") - 1, F.lit(k)).cast("int")) \
        .drop(_HASH, "_l", "_b", "_r", "_off")


def bootstrap_weights(df: DataFrame, id_col: str, replicates: int = 100, seed: int = 42) -> DataFrame:
    """(replicate, id, weight) for every distinct id and replicate with a
    positive Poisson(1) weight drawn from MD5('<seed>:<replicate>:<id>')."""
    ids = df.select(id_col).where(F.col(id_col).isNotNull()).distinct()
    expanded = ids.select(F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))).alias("replicate"),
                          id_col)
    drawn = expanded.withColumn("_u", md5_uniform(F.lit(str(seed)), F.col("replicate"), F.col(id_col)))
    weighted = drawn.withColumn("weight", poisson_weight(F.col("_u")))
    return weighted.where(F.col("weight") > 0).select(
        F.col("replicate").cast("int"), id_col, "weight")
