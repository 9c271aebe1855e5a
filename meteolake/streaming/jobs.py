"""Streaming jobs over the topic: snapshots, current conditions, quarantine,
re-send removal, watermarked hourly statistics and replays."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from meteolake.functions.decode import with_decoded
from meteolake.functions.names import name_key
from meteolake.functions.order import newest
from meteolake.operators import observations as obs
from meteolake.operators import views
from meteolake.operators.joins import lookup_join
from meteolake.operators.registry import registry_by_name, resolve
from meteolake.schema import CSV_OPTIONS, FIELDS, MEASURES, OBSERVATION
from meteolake.streaming import snapshots
from meteolake.streaming.ingest import guard_output

# Order that decides which observation of a place is current: newest time,
# then the measures in schema order (the city name is the registry's).
CURRENT_ORDER = ["Temperature", "Humidity", "RainIntensity", "WindSpeed", "WindDirection"]

LATEST_SCHEMA = T.StructType([T.StructField("index", T.IntegerType()), *OBSERVATION.fields])
CURRENT_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("city_name", T.StringType()),
        *[f for f in OBSERVATION.fields if f.name != "CityName"],
    ]
)


def merge_latest(k: int = 3):
    """Merge rule of the newest-k view: top k of (previous snapshot, new rows)."""

    def merge(previous: DataFrame, batch: DataFrame) -> DataFrame:
        history = obs.to_history(batch)
        return views.latest(previous.select(*FIELDS).unionByName(history), k)

    return merge


def maintain_latest(stream_records: DataFrame, root: str, checkpoint: str, k: int = 3,
                    trigger: dict | None = None) -> StreamingQuery:
    """Keep the newest-k history rows current as the topic streams in."""
    decoded = with_decoded(stream_records, "value")
    return snapshots.maintain(decoded, root, checkpoint, LATEST_SCHEMA, merge_latest(k), trigger)


def upsert_current(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge resolved observations into a current-conditions table keyed by place.

    A place's row is replaced only by an observation earlier in the order
    (newest time, then measures ascending), so applying batches in any
    order or grouping gives the same table.
    """
    rows = current.unionByName(batch.select(*current.columns))
    order = newest(others=CURRENT_ORDER)
    return views.latest_per_key(rows, "location_id", order)


def merge_current(locations: DataFrame):
    """Merge rule of the current-conditions table for raw decoded batches."""

    def merge(previous: DataFrame, batch: DataFrame) -> DataFrame:
        resolved = resolve(batch, locations, how="inner")
        rows = resolved.select("location_id", "city_name", *MEASURES, "CreationTime")
        return upsert_current(previous, rows)

    return merge


def maintain_current(stream_records: DataFrame, locations: DataFrame, root: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Keep the per-place current-conditions table current from the topic."""
    decoded = with_decoded(stream_records, "value")
    return snapshots.maintain(decoded, root, checkpoint, CURRENT_SCHEMA, merge_current(locations), trigger)


def start_quarantine(classified: DataFrame, clean: str, quarantine: str, checkpoint: str,
                     trigger: dict | None = None, history: str | None = None) -> list[StreamingQuery]:
    """File sinks over one classified stream: clean observations and quarantine.

    Each sink has its own checkpoint and commit log, so each record lands in
    exactly one of them exactly once, across restarts. With a ``history`` folder,
    clean observations are also appended to that, as headerless text.
    """
    trigger = trigger or {"availableNow": True}
    stored = [] if history is None else [start_file_sink(
        classified.sparkSession, classified.where("status = 'ok'").select(*FIELDS), history,
        os.path.join(checkpoint, "history"), "csv", trigger=trigger)]
    clean_q = (
        classified.where("status = 'ok'")
        .select("partition", "offset", *FIELDS)
        .writeStream.format("parquet")
        .option("path", clean)
        .option("checkpointLocation", os.path.join(checkpoint, "clean"))
        .trigger(**trigger)
        .start()
    )
    held_q = (
        classified.where("status = 'quarantined'")
        .select("partition", "offset", "value", "reason")
        .writeStream.format("parquet")
        .option("path", quarantine)
        .option("checkpointLocation", os.path.join(checkpoint, "quarantine"))
        .trigger(**trigger)
        .start()
    )
    return [clean_q, held_q, *stored]


KEPT_SCHEMA = T.StructType(
    [T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType())]
)
# What is remembered: the newest time of each value's digest, and of each partition.
SEEN_SCHEMA = T.StructType([T.StructField("digest", T.StringType()), T.StructField("partition", T.IntegerType()),
                            T.StructField("last_seen", T.TimestampType())])


def first_copies_batch(batch: DataFrame, seen: DataFrame, horizon_seconds: int,
                       partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """(kept records, new seen-state) for one micro-batch of topic records.

    Within the batch the first copy of each value, by (timestamp, partition,
    offset), is a candidate; it is kept unless the state has the value. NULL
    values are never copies. A value is remembered for as long as the slowest
    partition can still bring a copy from within the horizon. With the number of
    ``partitions`` given, nothing is forgotten before all of them have been read.
    """
    records = batch.select("partition", "offset", "timestamp", F.sha2("value", 256).alias("digest"))
    firsts = records.where("digest IS NOT NULL").groupBy("digest").agg(
        F.min_by(F.struct("partition", "offset"), F.struct("timestamp", "partition", "offset")).alias("f"),
        F.max("timestamp").alias("last_seen"),
    )
    kept = (firsts.join(seen.where("digest IS NOT NULL"), "digest", "left_anti").select("f.partition", "f.offset")
            .unionByName(records.where("digest IS NULL").select("partition", "offset")))
    read = records.select("partition", F.col("timestamp").alias("last_seen"))
    merged = (seen.unionByName(firsts.select("digest", "last_seen"), allowMissingColumns=True)
              .unionByName(read, allowMissingColumns=True)
              .groupBy("digest", "partition").agg(F.max("last_seen").alias("last_seen")))
    # One row from a partial aggregate: how far the slowest partition has come.
    slowest, n = merged.where("digest IS NULL").agg(F.min("last_seen"), F.count("*")).first()
    if slowest is None or n < (partitions or 0):
        return kept, merged
    needed = F.lit(slowest) - F.expr(f"INTERVAL {int(horizon_seconds)} SECONDS")
    return kept, merged.where(F.col("digest").isNull() | (F.col("last_seen") >= needed))


def drop_resends(stream_records: DataFrame, out_root: str, state_root: str, checkpoint: str,
                 horizon_seconds: int = 600, trigger: dict | None = None, partitions: int | None = None) -> StreamingQuery:
    """Stream that drops re-sent copies arriving within the horizon of an earlier copy."""
    return snapshots.fold(stream_records, out_root, state_root, checkpoint, SEEN_SCHEMA,
                          lambda batch, seen: first_copies_batch(batch, seen, horizon_seconds, partitions), trigger)


# How far a producer's clock may run ahead of the broker's.
AHEAD = "1 HOUR"


def hourly_stats_stream(stream_records: DataFrame, locations: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Hourly per-place statistics that close once the watermark passes the hour.

    Readings whose observation time is older than the watermark (the newest
    time seen minus ``lateness``) are dropped; Spark judges a reading
    against the watermark of the micro-batch before its own, so an hour that
    was already written never receives another reading. A reading that claims a
    time more than ``AHEAD`` after its message's broker time is left out: it
    would carry the watermark with it, past all others. Names are matched to the
    registry with the same JVM-side key as batch jobs; the static registry
    side is counted once and broadcast when small.
    """
    decoded = with_decoded(stream_records, "value", ["timestamp"]).where(
        F.col("CreationTime") <= F.col("timestamp") + F.expr(f"INTERVAL {AHEAD}"))
    keyed = decoded.withColumn("_name_key", name_key(F.col("CityName")))
    registry = registry_by_name(locations).select("_name_key", "location_id")
    readings = lookup_join(keyed, registry, "_name_key", "inner")

    def clean(c):
        return F.when(~F.isnan(F.col(c)), F.col(c))

    return (
        readings.withWatermark("CreationTime", lateness)
        .groupBy("location_id", F.window("CreationTime", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg(clean("Temperature")).alias("temp_avg"),
            F.min(clean("Temperature")).alias("temp_min"),
            F.max(clean("Temperature")).alias("temp_max"),
            F.avg(clean("Humidity")).alias("humidity_avg"),
            F.max(clean("WindSpeed")).alias("wind_speed_max"),
            F.sum(clean("RainIntensity")).alias("rain_total"),
        )
        .select(
            "location_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
            "readings", "temp_avg", "temp_min", "temp_max", "humidity_avg", "wind_speed_max", "rain_total",
        )
    )


def start_file_sink(spark: SparkSession, df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                    mode: str = "append", trigger: dict | None = None) -> StreamingQuery:
    """Start an exactly-once file sink, refusing a new checkpoint on a used folder."""
    guard_output(spark, path, checkpoint)
    writer = df.writeStream.format(fmt).option("path", path).option("checkpointLocation", checkpoint)
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS)
    return writer.outputMode(mode).trigger(**(trigger or {"availableNow": True})).start()
