"""A table that takes every distinct row once, however often it is delivered.

Each stored row has a key, the SHA-256 of its columns, and the table is bucketed by it.
A run shuffles only its own rows into as many buckets; the keys stored before are read in
place, without the other columns.  A run that failed half-way is simply done again: what
it had stored by then is known, and the rest follows."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY, RUN = "row_key", "run"


def row_key(schema: T.StructType) -> Column:
    """Equal for rows equal in all columns; null equals null, NaN equals NaN and 0.0 equals -0.0."""
    values = [F.when(F.col(f.name) == 0, F.lit(0).cast(f.dataType)).otherwise(F.col(f.name)).alias(f.name)
              if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(f.name) for f in schema]
    return F.sha2(F.to_json(F.struct(*values), {"ignoreNullFields": "false"}), 256)


class RowRegister:
    """The register at ``path``, a folder on shared storage, for rows of ``schema``.

    ``buckets`` belongs to the stored table and must stay the same over its life; choose it so
    that one bucket's keys fit a task (64 bytes a row)."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, buckets: int = 64):
        self.spark, self.schema, self.buckets = spark, schema, buckets
        self.table = f"row_register_{hashlib.sha256(path.encode()).hexdigest()[:16]}"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table} ({columns}, {RUN} INT, {KEY} STRING) USING parquet "
                  f"CLUSTERED BY ({KEY}) INTO {buckets} BUCKETS LOCATION '{path}'")

    def rows(self) -> DataFrame:
        """All stored rows with the run that stored them."""
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table).drop(KEY)

    def unseen(self, rows: DataFrame) -> DataFrame:
        """One copy of each of ``rows`` that isn't stored yet, with its key."""
        self.spark.catalog.refreshTable(self.table)
        keyed = rows.select(*self.schema.names).withColumn(KEY, row_key(self.schema))
        # Copies collapse before the shuffle, so a row repeated many times makes no large bucket.
        keyed = keyed.groupBy(KEY).agg(*[F.first(c).alias(c) for c in self.schema.names]).repartition(self.buckets, KEY)
        # Spark would move an anti join before the grouping, and then shuffle the stored keys.
        stored = self.spark.table(self.table).select(KEY, F.lit(True).alias("_stored"))
        return keyed.join(stored, KEY, "left").where("_stored is null").drop("_stored")

    def add(self, rows: DataFrame, run: int) -> None:
        """Store what is new among ``rows`` under ``run``; rows stored before stay as they are."""
        new = self.unseen(rows).select(*self.schema.names, F.lit(run).cast("int").alias(RUN), KEY)
        new.write.insertInto(self.table)
