"""Scoring a stream of transaction messages with a saved model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from vigil.functions.jsonio import decode_json, encode_json
from vigil.functions.predicates import any_missing
from vigil.operators.partitioning import spread
from vigil.schemas import FRAUD_FEATURES, MESSAGE_COLUMNS, MESSAGE_SCHEMA


def decode_messages(messages: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Message ``value`` as the seven typed transaction fields."""
    return decode_json(messages, MESSAGE_SCHEMA, "value", keep=list(keep))


def score_messages(messages: DataFrame, model: PipelineModel) -> DataFrame:
    """Decode, drop messages with a missing feature, predict, and keep the
    seven fields plus ``prediction``.  Works on batch and streaming frames:
    decoding and the model's stages are row-wise, with no shuffle."""
    decoded = decode_messages(messages)
    complete = decoded.where(~any_missing(decoded, FRAUD_FEATURES))
    return model.transform(complete).select(*MESSAGE_COLUMNS, "prediction")


def start_scoring(messages: DataFrame, model: PipelineModel, fmt: str, options: dict[str, str],
                  checkpoint: str, available_now: bool = True, query_name: str | None = None):
    """Start the scoring query; output records are JSON ``value`` strings (a
    ``text`` folder sink writes them one per line, Kafka as message values).
    However few files or topic partitions hold the messages, every core scores its share."""
    scored = encode_json(score_messages(spread(messages), model), MESSAGE_COLUMNS + ["prediction"])
    out = scored.select("value") if fmt == "text" else scored
    writer = (out.writeStream.format(fmt).options(**options)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()
