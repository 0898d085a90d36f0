"""Jobs over the transaction message topic and over streams of predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.predicates import any_missing
from vigil.operators import monitor as mo
from vigil.operators.partitioning import spread
from vigil.schemas import MESSAGE_COLUMNS
from vigil.session import materialize, scratch_path
from vigil.sources.messages import read_messages
from vigil.sources.tables import read_parquet, read_table, table_path, write_parquet
from vigil.streaming.counters import ARRIVAL_ORDER, count_messages
from vigil.streaming.ingest import running_totals
from vigil.streaming.scoring import decode_messages

MESSAGES = "tx_messages"
MESSAGE_KEYS = ["msg_partition", "msg_offset"]
EVENT_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?\z"


def messages_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic's messages, spread over all cores before decoding."""
    return spread(read_table(spark, data_dir, MESSAGES))


def decode_transaction_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_messages(messages_table(spark, data_dir), keep=MESSAGE_KEYS)


def backfill_transactions_from_stream(spark: SparkSession, data_dir: str, out: str | None = None,
                                      rejects: str | None = None) -> DataFrame:
    """Streamed transactions with their latest confirmed label, in the layout of raw
    transactions, written to ``out``.

    Messages with a missing field or a badly formed time go to ``rejects`` as they
    came.  Redelivered messages count once; transactions wait until they have a label.
    Both paths must be new; by default they lie in the shared scratch folder."""
    out, rejects = out or scratch_path(spark, "backfill"), rejects or scratch_path(spark, "rejects")
    kept = [*MESSAGE_KEYS, "value"]
    decoded = materialize(decode_messages(messages_table(spark, data_dir), keep=kept))
    usable = F.coalesce(~any_missing(decoded, MESSAGE_COLUMNS) & F.col("tx_datetime").rlike(EVENT_TIME), F.lit(False))
    write_parquet(decoded.where(~usable).select(kept), rejects)
    time = F.translate(F.substring("tx_datetime", 1, 19), "T", " ")
    # Messages that differ only in fractions of a second are one transaction, too.
    transactions = decoded.where(usable).select(MESSAGE_COLUMNS).withColumn("tx_datetime", time).distinct()
    labels = (read_table(spark, data_dir, "tx_fraud_labels").groupBy("tranaction_id")
              .agg(F.max_by("tx_fraud", "labelled_at").alias("tx_fraud")).where("tx_fraud is not null"))
    rows = transactions.join(labels, "tranaction_id").select(*MESSAGE_COLUMNS, "tx_fraud")
    write_parquet(rows, out)
    return read_parquet(spark, out, rows.schema)


def counted_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid messages (all seven fields present) with the counter after each."""
    decoded = decode_messages(messages_table(spark, data_dir), keep=ARRIVAL_ORDER)
    decoded = materialize(decoded)
    valid = decoded.where(~any_missing(decoded, MESSAGE_COLUMNS))
    return mo.reset_counter(valid, F.col("terminal_id") == mo.RESET_TERMINAL, ARRIVAL_ORDER)


def terminal_counter_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monitoring counter kept separately for each topic partition, in
    append-time and offset order within it: the form whose state spreads over
    as many tasks as the topic has partitions."""
    decoded = materialize(decode_messages(messages_table(spark, data_dir), keep=ARRIVAL_ORDER))
    valid = decoded.where(~any_missing(decoded, MESSAGE_COLUMNS))
    counted = mo.reset_counter(valid, F.col("terminal_id") == mo.RESET_TERMINAL,
                               ["msg_ts", "msg_offset"], by=["msg_partition"])
    return counted.select(*MESSAGE_KEYS, "terminal_id", "counter")


def table_stream(spark: SparkSession, data_dir: str, name: str, **options: str) -> DataFrame:
    """A table read as a stream of the files that it gains."""
    source = table_path(data_dir, name)
    # As a pattern the path stands for a single file as well as for a folder of them.
    return read_messages(spark, "parquet", {"path": source.removesuffix("t") + "[t]", **options},
                         spark.read.parquet(source).schema)


def terminal_reset_counter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitoring counter over the topic's messages as a stream and return
    its value after each valid message."""
    root = scratch_path(spark, "terminal_counter")
    count_messages(table_stream(spark, data_dir, MESSAGES), f"{root}/counted", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/counted").select(*MESSAGE_KEYS, "terminal_id", "counter")


def counter_threshold_alerts(spark: SparkSession, data_dir: str,
                             limit: int = mo.ALERT_LIMIT) -> DataFrame:
    return mo.threshold_alerts(counted_messages(spark, data_dir), MESSAGE_KEYS, limit=limit)


# Most bytes of files that one micro-batch of the counters reads.
BATCH_BYTES = 1 << 30


def prediction_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluated predictions as a stream and keep per-model totals of
    all and zero predictions in checkpointed state; return the final totals.

    Every micro-batch updates all state partitions, so batches follow the data's size
    and not its number of files."""
    stream = table_stream(spark, data_dir, "eval_predictions", maxBytesPerTrigger=str(BATCH_BYTES))
    root = scratch_path(spark, "prediction_counters")
    running_totals(stream, ["model"],
                   [F.count(F.lit(1)).alias("all_count"),
                    F.count_if(F.col("prediction") == 0.0).alias("zero_count")],
                   f"{root}/totals", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/totals")


# Messages later than this after their event time count as late.
LATE_AFTER_SECONDS = 600


def message_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: messages, redeliveries (repeats of an earlier
    key and value), unreadable values (not one JSON object), incomplete
    messages (readable, some field missing) and late messages (appended more
    than ten minutes after their event time).  Grouping by message content
    and by partition are both partial aggregations."""
    messages = messages_table(spark, data_dir)
    repeats = messages.groupBy("msg_partition", "key", "value").agg(F.count(F.lit(1)).alias("_n")) \
        .groupBy("msg_partition").agg(F.sum(F.col("_n") - 1).alias("redelivered"))
    decoded = decode_messages(messages, keep=["msg_partition", "msg_ts", "value"])
    all_null = ~F.greatest(*[F.col(c).isNotNull() for c in MESSAGE_COLUMNS])
    some_null = F.greatest(*[F.col(c).isNull() for c in MESSAGE_COLUMNS])
    # Event times are UTC text without a zone; the suffix keeps the parse
    # independent of the session's time zone.
    event = F.try_to_timestamp(F.concat(F.col("tx_datetime"), F.lit("Z")))
    lag = F.unix_micros(F.col("msg_ts")) - F.unix_micros(event)
    stats = decoded.groupBy("msg_partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(all_null).alias("unreadable"),
        F.count_if(some_null & ~all_null).alias("incomplete"),
        F.count_if(lag > LATE_AFTER_SECONDS * 1_000_000).alias("late"))
    return stats.join(repeats, "msg_partition").select(
        "msg_partition", "messages", F.col("redelivered").cast("long"), "unreadable", "incomplete",
        "late")


# Oracle SQL (DuckDB dialect) over the view ``tx_messages``.  A field is
# kept only when its JSON token has the declared kind and the value is one
# JSON object.

_INT_FIELDS = {"tranaction_id": "BIGINT", "customer_id": "BIGINT", "terminal_id": "INTEGER",
               "tx_time_seconds": "INTEGER", "tx_time_days": "INTEGER"}


def _json_field(name: str) -> str:
    path = f"'$.\"{name}\"'"
    if name in _INT_FIELDS:
        return (f"CASE WHEN json_type(v, {path}) IN ('BIGINT', 'UBIGINT') "
                f"THEN TRY_CAST(json_extract_string(v, {path}) AS {_INT_FIELDS[name]}) END")
    if name == "tx_amount":
        return (f"CASE WHEN json_type(v, {path}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
                f"THEN TRY_CAST(json_extract_string(v, {path}) AS DOUBLE) END")
    return f"CASE WHEN json_type(v, {path}) = 'VARCHAR' THEN json_extract_string(v, {path}) END"


def _decode_sql(keep: list[str]) -> str:
    cols = ", ".join(keep)
    return f"""
SELECT {cols}, {", ".join(f"{_json_field(c)} AS {c}" for c in MESSAGE_COLUMNS)}
FROM (SELECT {cols},
             CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                  THEN decode(value)::JSON END AS v
      FROM tx_messages)
"""


DECODE_TRANSACTION_MESSAGES_SQL = _decode_sql(MESSAGE_KEYS)

BACKFILL_TRANSACTIONS_FROM_STREAM_SQL = f"""
WITH d AS (SELECT DISTINCT * REPLACE (replace(left(tx_datetime, 19), 'T', ' ') AS tx_datetime)
           FROM (SELECT {", ".join(MESSAGE_COLUMNS)} FROM ({_decode_sql(MESSAGE_KEYS)})
           WHERE {" AND ".join(f"{c} IS NOT NULL" for c in MESSAGE_COLUMNS)}
             AND regexp_full_match(tx_datetime, '\\d{{4}}-\\d\\d-\\d\\dT\\d\\d:\\d\\d:\\d\\d([.]\\d+)?'))),
l AS (SELECT tranaction_id, tx_fraud FROM tx_fraud_labels
      QUALIFY row_number() OVER (PARTITION BY tranaction_id ORDER BY labelled_at DESC) = 1)
SELECT d.*, l.tx_fraud
FROM d JOIN l USING (tranaction_id) WHERE l.tx_fraud IS NOT NULL
"""

_COUNTED_SQL = f"""
WITH d AS ({_decode_sql(ARRIVAL_ORDER)}),
v AS (SELECT *, (terminal_id = 13)::INT AS r FROM d
      WHERE {" AND ".join(f"{c} IS NOT NULL" for c in MESSAGE_COLUMNS)}),
s AS (SELECT *, sum(r) OVER (ORDER BY msg_ts, msg_partition, msg_offset
                             ROWS UNBOUNDED PRECEDING) AS seg FROM v),
c AS (SELECT *, CASE WHEN r = 1 THEN 0
                     WHEN seg = 0 THEN row_number() OVER w
                     ELSE row_number() OVER w - 1 END AS counter
      FROM s WINDOW w AS (PARTITION BY seg ORDER BY msg_ts, msg_partition, msg_offset))
"""

TERMINAL_RESET_COUNTER_SQL = _COUNTED_SQL + """
SELECT msg_partition, msg_offset, terminal_id, counter FROM c
"""

COUNTER_THRESHOLD_ALERTS_SQL = _COUNTED_SQL + """
SELECT msg_partition, msg_offset, 'fired' AS event, counter FROM c WHERE counter = 6
UNION ALL
SELECT msg_partition, msg_offset, 'cleared', counter FROM (
  SELECT *, lag(counter) OVER (ORDER BY msg_ts, msg_partition, msg_offset) AS prev FROM c)
WHERE r = 1 AND prev > 5
"""

MESSAGE_QUALITY_REPORT_SQL = f"""
WITH d AS ({_decode_sql(["msg_partition", "msg_ts"])}),
r AS (SELECT msg_partition, sum(n - 1) AS redelivered
      FROM (SELECT msg_partition, key, value, count(*) AS n FROM tx_messages GROUP BY ALL)
      GROUP BY msg_partition)
SELECT d.msg_partition, count(*) AS messages, any_value(r.redelivered)::BIGINT AS redelivered,
       count(*) FILTER (WHERE {" AND ".join(f"{c} IS NULL" for c in MESSAGE_COLUMNS)}) AS unreadable,
       count(*) FILTER (WHERE ({" OR ".join(f"{c} IS NULL" for c in MESSAGE_COLUMNS)})
                        AND NOT ({" AND ".join(f"{c} IS NULL" for c in MESSAGE_COLUMNS)})) AS incomplete,
       count(*) FILTER (WHERE epoch(msg_ts) - epoch(TRY_CAST(tx_datetime AS TIMESTAMP))
                        > {LATE_AFTER_SECONDS}) AS late
FROM d JOIN r ON d.msg_partition = r.msg_partition GROUP BY d.msg_partition
"""

TERMINAL_COUNTER_BY_PARTITION_SQL = f"""
WITH d AS ({_decode_sql(ARRIVAL_ORDER)}),
v AS (SELECT *, (terminal_id = 13)::INT AS r FROM d
      WHERE {" AND ".join(f"{c} IS NOT NULL" for c in MESSAGE_COLUMNS)}),
s AS (SELECT *, sum(r) OVER (PARTITION BY msg_partition ORDER BY msg_ts, msg_offset
                             ROWS UNBOUNDED PRECEDING) AS seg FROM v)
SELECT msg_partition, msg_offset, terminal_id,
       CASE WHEN r = 1 THEN 0 WHEN seg = 0 THEN row_number() OVER w
            ELSE row_number() OVER w - 1 END AS counter
FROM s WINDOW w AS (PARTITION BY msg_partition, seg ORDER BY msg_ts, msg_offset)
"""
