"""What tasks hold in memory: bounded memos, and objects shared by the Spark driver."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class Memo(dict):
    """Remembers ``make(key)`` for the first ``limit`` short keys it sees.

    Frequent words arrive early, so they are nearly always remembered; rare and
    very long keys are computed again each time.  ``map(memo.__getitem__, words)``
    runs without a Python frame per remembered word.
    """

    def __init__(self, make: Callable, limit: int = 300_000, longest_key: int = 48):
        super().__init__()
        self.make, self.limit, self.longest_key = make, limit, longest_key

    def __missing__(self, key):
        value = self.make(key)
        if len(self) < self.limit and len(key) <= self.longest_key:
            self[key] = value
        return value


def share(spark: SparkSession, value) -> Broadcast:
    """Broadcast an object together with its class, so that workers need no copy of this
    package.  Tasks get it from :func:`received`."""
    return spark.sparkContext.broadcast([cloudpickle.dumps(value)])


def received(shared: Broadcast):
    """The object that :func:`share` broadcast, built once in each worker process."""
    held = shared.value
    if isinstance(held[0], bytes):
        held[0] = cloudpickle.loads(held[0])
    return held[0]
