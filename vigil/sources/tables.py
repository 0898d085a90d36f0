"""Named Parquet tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet`` with its stored schema."""
    return spark.read.parquet(table_path(data_dir, name))


def read_parquet(spark: SparkSession, path: str | list[str],
                 schema: T.StructType | None = None) -> DataFrame:
    """Scan Parquet at any Hadoop path, imposing ``schema`` when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    paths = [path] if isinstance(path, str) else list(path)
    return reader.parquet(*paths)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write Parquet; fails if ``path`` exists unless ``mode='overwrite'``."""
    df.write.mode(mode).parquet(path)


def from_records(spark: SparkSession, rows, schema: T.StructType | str | None = None) -> DataFrame:
    """A table from literal rows (tuples or dicts) or a pandas frame, with an
    explicit schema so types do not depend on the values given."""
    return spark.createDataFrame(rows, schema)
