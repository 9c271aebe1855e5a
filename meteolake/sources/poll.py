"""Polling the weather provider for every registered place.

Each poll tick fetches one response per active place. The places are spread
over tasks (the partition count bounds concurrent requests), each task
calls the injected ``fetch`` for its places and lands the raw answer with
its request and receive times. A fetch that fails lands a row with NULL
status and body. The provider key stays inside ``fetch``; it never appears
in rows or logs.

Polling cannot be replayed: a retried task would ask again and may get
another answer. The streaming poller therefore writes each tick under its
batch id once, and readers take one complete copy per tick.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from meteolake.operators.registry import registry_current
from meteolake.streaming import snapshots

LANDED = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("location", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

Fetch = Callable[[str], tuple[int | None, str | None]]


def active_places(locations: DataFrame) -> DataFrame:
    """Request terms to poll: current registry rows that are active."""
    return registry_current(locations).where("active").select("location_id", "location")


def _poller(fetch: Fetch):
    def run(batches):
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                requested = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                try:
                    status, body = fetch(row.location)
                except Exception:
                    status, body = None, None
                received = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                out.append((row.location_id, row.location, requested, received, status, body))
            yield pd.DataFrame(out, columns=LANDED.fieldNames())

    return run


#: Room for places in a poll id; minutes take the bits above.
PLACES = 1 << 37


def poll_places(places: DataFrame, fetch: Fetch, tick: dt.datetime, partitions: int | None = None) -> DataFrame:
    """One poll of every place in ``places`` (location_id, location) for poll tick ``tick``.

    ``response_id`` combines the tick minute and the place, so a tick lands
    each place once. The lower 37 bits hold the place; a larger id is an error.
    """
    n = partitions or places.sparkSession.sparkContext.defaultParallelism
    landed = places.repartition(n).mapInPandas(_poller(fetch), LANDED)
    minute = int(tick.replace(tzinfo=dt.timezone.utc).timestamp() // 60)
    return landed.select(
        F.when(F.col("location_id").between(0, PLACES - 1), F.lit(minute * PLACES) + F.col("location_id"))
        .otherwise(F.raise_error(F.lit("location_id is out of range")).cast("long")).alias("response_id"),
        "location", "requested_at", "received_at", "status", "body",
    )


def start_polling(spark: SparkSession, locations: DataFrame, fetch: Fetch, landed_root: str,
                  checkpoint: str, every: str = "60 seconds", trigger: dict | None = None) -> StreamingQuery:
    """Poll every active place once per tick, landing each tick under its batch id.

    ``trigger`` overrides the processing-time trigger (for a single catch-up run).
    """
    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()

    def land(batch: DataFrame, batch_id: int) -> None:
        tick = dt.datetime.now(dt.timezone.utc).replace(second=0, microsecond=0, tzinfo=None)
        snapshots.write_snapshot(poll_places(active_places(locations), fetch, tick), landed_root, batch_id)

    return (
        ticks.writeStream.foreachBatch(land)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": every}))
        .start()
    )


def read_landed(spark: SparkSession, landed_root: str) -> DataFrame:
    """All landed polls, one copy per tick."""
    return snapshots.read_batches(spark, landed_root, T.StructType(
        [T.StructField("response_id", T.LongType()), *[f for f in LANDED.fields if f.name != "location_id"]]
    ))

