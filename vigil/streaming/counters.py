"""The resettable monitoring counter and its alerts as streams.

One counter for a whole topic runs through :func:`count_messages`: each
micro-batch is counted in parallel by :mod:`vigil.operators.monitor`, and only the
counter's last value passes from one batch to the next.

Counters per key run through :func:`start_counter_stream`.  State per key is two
numbers: the counter and whether an alert is raised.  Each micro-batch of a key is
sorted by the ordering columns and processed with vectorised NumPy; the result per
row equals the batch computation when records arrive in order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from vigil.functions.predicates import any_missing
from vigil.operators.monitor import ALERT_LIMIT, RESET_TERMINAL, reset_counter
from vigil.schemas import MESSAGE_COLUMNS
from vigil.session import materialize
from vigil.streaming.scoring import decode_messages

STATE_SCHEMA = "counter LONG, alert BOOLEAN"
# Arrival order of messages on the topic.
ARRIVAL_ORDER = ["msg_ts", "msg_partition", "msg_offset"]


def count_messages(messages: DataFrame, target: str, checkpoint: str,
                   reset_terminal: int = RESET_TERMINAL) -> None:
    """Run one counter over all valid messages that have arrived since the last
    run with this ``checkpoint``, and write each message's counter below ``target``.

    A micro-batch reads the counter that the one before it left beside the
    checkpoint, so the count goes on after a restart.  A batch that is repeated
    after a failure replaces what its first attempt wrote."""
    def count(batch: DataFrame, number: int) -> None:
        state, start = f"{checkpoint}/counter/batch=", 0
        if number:
            start = batch.sparkSession.read.parquet(f"{state}{number - 1}").first()["counter"]
        decoded = materialize(decode_messages(batch, keep=ARRIVAL_ORDER))
        valid = decoded.where(~any_missing(decoded, MESSAGE_COLUMNS))
        counted = reset_counter(valid, F.col("terminal_id") == reset_terminal, ARRIVAL_ORDER, start=start)
        path = f"{target}/batch={number}"
        counted.select(*ARRIVAL_ORDER, "terminal_id", "counter").write.mode("overwrite").parquet(path)
        last = batch.sparkSession.read.parquet(path).agg(
            F.coalesce(F.max_by("counter", F.struct(*ARRIVAL_ORDER)), F.lit(start)).alias("counter"))
        last.write.mode("overwrite").parquet(f"{state}{number}")

    query = (messages.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def advance(counter0: int, alert0: bool, reset: np.ndarray, limit: int):
    """Counter after each row, event per row ('fired', 'cleared' or None), and
    the final (counter, alert), from the state before the batch."""
    reset = reset.astype(bool)
    n = len(reset)
    if n == 0:
        return np.zeros(0, dtype=np.int64), np.array([], dtype=object), counter0, alert0
    seg = np.cumsum(reset)
    seg_start = np.maximum.accumulate(np.where(reset, np.arange(n), -1))
    nonreset_cum = np.cumsum(~reset)
    at_start = np.where(seg_start >= 0, nonreset_cum[np.maximum(seg_start, 0)], 0)
    counter = np.where(reset, 0, np.where(seg == 0, counter0 + nonreset_cum, nonreset_cum - at_start))
    events = np.full(n, None, dtype=object)
    events[(~reset) & (counter == limit + 1)] = "fired"
    # Whether each segment ends with the alert raised.
    n_seg = seg[-1] + 1
    seg_max = np.full(n_seg, -1, dtype=np.int64)
    np.maximum.at(seg_max, seg, counter)
    raised = seg_max > limit
    raised[0] = raised[0] or alert0
    reset_idx = np.nonzero(reset)[0]
    cleared = raised[seg[reset_idx] - 1]
    events[reset_idx[cleared]] = "cleared"
    return counter, events, int(counter[-1]), bool(raised[-1])


def counter_stream(stream: DataFrame, key_cols: list[str], order_cols: list[str],
                   reset_col: str, carry: list[str], limit: int = ALERT_LIMIT) -> DataFrame:
    """Per key, the counter after each record and any alert event.

    ``reset_col`` is a boolean column marking reset records; ``carry`` columns
    are passed through.  A key's records of one micro-batch are held by one task.
    """
    fields = [stream.schema[c] for c in key_cols + carry]
    out_schema = T.StructType(fields + [T.StructField("counter", T.LongType()),
                                        T.StructField("event", T.StringType())])
    names = [f.name for f in out_schema.fields]

    def update(key, batches, state):
        counter0, alert0 = state.get if state.exists else (0, False)
        pdf = pd.concat(list(batches), ignore_index=True).sort_values(order_cols, kind="stable")
        counter, events, last, alert = advance(int(counter0), bool(alert0),
                                               pdf[reset_col].to_numpy(dtype=bool), limit)
        state.update((last, alert))
        out = pdf[key_cols + carry].copy()
        out["counter"] = counter
        out["event"] = events
        yield out[names]

    return stream.groupBy(*key_cols).applyInPandasWithState(
        update, out_schema, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def start_counter_stream(messages: DataFrame, fmt: str, options: dict[str, str], checkpoint: str,
                         by: list[str], reset_terminal: int = RESET_TERMINAL,
                         limit: int = ALERT_LIMIT, available_now: bool = True):
    """Run a monitoring counter per key over a message stream and write each valid
    message's counter and alert event to a sink.

    ``by`` names the key, such as ``['msg_partition']``.  Records are ordered by
    append time, partition and offset within each micro-batch.
    """
    decoded = decode_messages(messages, keep=ARRIVAL_ORDER)
    valid = decoded.where(~any_missing(decoded, MESSAGE_COLUMNS))
    valid = valid.withColumn("_is_reset", F.col("terminal_id") == F.lit(reset_terminal))
    carry = [c for c in ["msg_partition", "msg_offset", "terminal_id"] if c not in by]
    counted = counter_stream(valid, by, ARRIVAL_ORDER, "_is_reset", carry, limit)
    writer = (counted.writeStream.format(fmt).options(**options)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
