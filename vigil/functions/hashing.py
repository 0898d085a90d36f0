"""Repeatable randomness: per-row uniforms and Poisson weights from hashes.

Spark's ``sample`` and ``rand`` depend on how rows are partitioned.  Hashing a
seed together with a row key gives the same draw wherever the row lands, which
makes samples, splits and bootstrap replicates reproducible on any cluster.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = float(2 ** 32)


def md5_uniform(*parts: Column | str) -> Column:
    """u in [0, 1): the first 8 hex digits of MD5('<p1>:<p2>:...') over 2^32."""
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    digest = F.md5(F.concat_ws(":", *[c.cast("string") for c in cols]))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(TWO_POW_32)


def poisson_thresholds(mean: float = 1.0, resolution: float = 1.0 / TWO_POW_32) -> list[float]:
    """CDF values P(X <= k), k = 0, 1, ..., of Poisson(mean), until a 32-bit
    uniform can no longer reach the next one."""
    out, term, cdf, k = [], math.exp(-mean), 0.0, 0
    while True:
        cdf += term
        out.append(cdf)
        if 1.0 - cdf < resolution:
            return out
        k += 1
        term *= mean / k


def poisson_weight(u: Column, mean: float = 1.0) -> Column:
    """Inverse-CDF Poisson draw: the number of k >= 1 with u >= P(X <= k-1),
    i.e. the first k with u < P(X <= k).  Pass ``u`` as a column reference so
    it is computed once; most rows stop at the first or second test."""
    thresholds = poisson_thresholds(mean)
    out = F.when(u < F.lit(thresholds[0]), F.lit(0))
    for k, c in enumerate(thresholds[1:], start=1):
        out = out.when(u < F.lit(c), F.lit(k))
    return out.otherwise(F.lit(len(thresholds))).cast("int")


def row_hash(seed: int, salt: str, *cols: Column | str) -> Column:
    """A 64-bit hash of seed, an operator salt and the key columns.

    The salt keeps draws of different operators independent when they share
    a seed, such as a sample followed by a split.
    """
    keys = [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.xxhash64(F.lit(int(seed)), F.lit(salt), *keys)
