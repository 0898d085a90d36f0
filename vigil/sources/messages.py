"""Message topics: read and write ``key, value`` records, batch or streaming.

The format and its options are arguments, so the same code reads a Kafka topic
(``fmt='kafka'`` with ``kafka.bootstrap.servers``, ``subscribe``, security
options, ...) or, offline, a folder of files with the same columns.  Nothing
about a particular broker or credential is built in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MESSAGE_FILE_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])


def read_messages(spark: SparkSession, fmt: str, options: dict[str, str],
                  schema: T.StructType | None = None, streaming: bool = True) -> DataFrame:
    """Subscribe to (or scan) a topic.  Kafka yields binary ``key``/``value``
    plus partition and offset; a file source yields whatever ``schema`` says."""
    reader = spark.readStream if streaming else spark.read
    reader = reader.format(fmt).options(**options)
    if schema is not None and fmt != "kafka":
        reader = reader.schema(schema)
    return reader.load()


def write_messages(df: DataFrame, fmt: str, options: dict[str, str], checkpoint: str,
                   trigger: dict | None = None, query_name: str | None = None):
    """Start a streaming query appending ``key``/``value`` records to a topic or
    folder.  The checkpoint records source offsets and sink commits, so a
    restarted query resumes where it stopped."""
    writer = (df.writeStream.format(fmt).options(**options)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if trigger:
        writer = writer.trigger(**trigger)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def publish_table(messages: DataFrame, fmt: str, options: dict[str, str]) -> None:
    """Write a batch of ``key``/``value`` messages to a topic or folder."""
    writer = messages.write.format(fmt).options(**options)
    if fmt != "kafka":
        writer = writer.mode("errorifexists")
    writer.save()


def read_published(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """Read back messages written to a folder by :func:`publish_table`."""
    return spark.read.format(fmt).schema(MESSAGE_FILE_SCHEMA).load(path)
