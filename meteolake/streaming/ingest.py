"""Streaming ingest: topic -> decoded observations -> history folder and console.

Each sink is its own streaming query with its own checkpoint, so a failing
sink never stops the other, and a restart resumes each from its committed
offsets: the file sink's commit log makes the history exactly-once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from meteolake.functions.decode import with_decoded
from meteolake.schema import CSV_OPTIONS, FIELDS
from meteolake.sources import fs
from meteolake.sources.topic import Transport, read_stream

SINK_LOG = "_spark_metadata"


def guard_output(spark: SparkSession, output: str, checkpoint: str) -> None:
    """Refuse a new checkpoint on an output folder that another checkpoint fed.

    A fresh checkpoint would start again from the earliest offsets while
    the sink's own log still holds the earlier batches, so rows would be
    lost or doubled.
    """
    if fs.exists(spark, os.path.join(output, SINK_LOG)) and not fs.exists(
        spark, os.path.join(checkpoint, "offsets")
    ):
        raise RuntimeError(
            f"output {output} already holds a streaming sink log; "
            f"resume with its checkpoint instead of the new {checkpoint}"
        )


def trigger_args(available_now: bool, interval: str) -> dict:
    """Trigger settings: run until caught up, or a micro-batch every ``interval``."""
    return {"availableNow": True} if available_now else {"processingTime": interval}


def observations_stream(records: DataFrame) -> DataFrame:
    """Decoded observations in schema order, one per record, nothing dropped."""
    return with_decoded(records, "value").select(*FIELDS)


def start_ingest(spark: SparkSession, transport: Transport, history: str, checkpoint: str,
                 available_now: bool = False, interval: str = "60 seconds",
                 console: bool = True, console_rows: int = 20) -> list[StreamingQuery]:
    """Start the history sink (and a console sink) over the topic.

    The history sink appends headerless text with minute times to the
    ``history`` folder; its checkpoint lives in ``checkpoint/history``. The
    console sink prints the first rows of each micro-batch and keeps ``checkpoint/console``.
    """
    history_ckpt = os.path.join(checkpoint, "history")
    guard_output(spark, history, history_ckpt)
    observations = observations_stream(read_stream(spark, transport))
    trigger = trigger_args(available_now, interval)
    queries = [
        observations.writeStream.format("csv")
        .options(**CSV_OPTIONS)
        .option("checkpointLocation", history_ckpt)
        .option("path", history)
        .outputMode("append")
        .trigger(**trigger)
        .start()
    ]
    if console:
        # Spark's own console sink fetches whole micro-batches before it prints the first rows.
        queries.append(
            observations.writeStream
            .foreachBatch(lambda batch, _: batch.limit(console_rows).show(console_rows, truncate=False))
            .option("checkpointLocation", os.path.join(checkpoint, "console"))
            .outputMode("append")
            .trigger(**trigger)
            .start()
        )
    return queries


def await_all(queries: list[StreamingQuery]) -> list[Exception]:
    """Wait for every query; a failure of one is collected, not raised, so the others go on."""
    errors = []
    for q in queries:
        try:
            q.awaitTermination()
        except Exception as exc:
            errors.append(exc)
    return errors
