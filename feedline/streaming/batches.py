"""Running a stream whose micro-batches a function writes.

A micro-batch that was cut short runs again with the same number after a restart.
``batch_key`` names it for the tables it writes to, so that they can tell.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

AVAILABLE_NOW = "available_now"


def batch_key(spark: SparkSession, checkpoint: str, name: str, batch_id: int) -> str:
    """A name for a micro-batch that no batch of another stream has.

    It holds the id that the checkpoint gives the stream, or none when there is no
    checkpoint, as when a batch is written without a stream.
    """
    try:
        stream = json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"] + "-"
    except AnalysisException:
        stream = ""
    return f"{name}-{stream}{batch_id}"


def start_batches(
    stream: DataFrame,
    write: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: str = AVAILABLE_NOW,
    mode: str = "append",
) -> StreamingQuery:
    """Start a stream; ``trigger`` is ``available_now`` or an interval such as ``10 seconds``."""
    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).outputMode(mode)
    if trigger == AVAILABLE_NOW:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=trigger).start()


def finish(query: StreamingQuery, wait_seconds: float | None = None) -> StreamingQuery:
    """Wait until a stream ends, or stop it after ``wait_seconds``; its failure is raised here."""
    if wait_seconds is None:
        query.awaitTermination()
    else:
        query.awaitTermination(wait_seconds)
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query
