"""How many messages a second stream scoring handles."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from vigil.functions.jsonio import encode_json
from vigil.operators.partitioning import spread
from vigil.schemas import MESSAGE_COLUMNS
from vigil.sources.messages import write_messages
from vigil.streaming.scoring import score_messages

REQUIRED = 400.0  # messages a second at peak load
KEPT = "spark.sql.streaming.numRecentProgressUpdates"
RESULT = "n_messages long, n_scored long, seconds double, messages_per_second double, meets_requirement boolean"


def measure_scoring(messages: DataFrame, model: PipelineModel, output: str, checkpoint: str,
                    interval: str = "1 second", required: float = REQUIRED) -> DataFrame:
    """Score the stream ``messages`` at a fixed trigger ``interval`` until none is left, write
    the results as JSON lines to ``output``, and report the speed in one row.

    ``seconds`` is what the stream's progress reports say that triggers with messages took;
    waiting for the next trigger doesn't count."""
    spark = messages.sparkSession
    scored = encode_json(score_messages(spread(messages), model), [*MESSAGE_COLUMNS, "prediction"]).select("value")
    kept = spark.conf.get(KEPT)
    spark.conf.set(KEPT, str(10_000_000))  # the stream keeps all its reports, not the last hundred
    try:
        query = write_messages(scored, "text", {"path": output}, checkpoint, {"processingTime": interval})
    finally:
        spark.conf.set(KEPT, kept)
    try:
        query.processAllAvailable()
        reports = {p["batchId"]: p for p in query.recentProgress if p["numInputRows"]}
    finally:
        query.stop()
    n = sum(p["numInputRows"] for p in reports.values())
    seconds = sum(p["durationMs"]["triggerExecution"] for p in reports.values()) / 1000
    speed = n / seconds if seconds else None
    n_scored = spark.read.schema("value string").text(output).count()
    return spark.createDataFrame([(n, n_scored, seconds, speed, speed is not None and speed >= required)], RESULT)
