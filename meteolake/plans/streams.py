"""Jobs that run the streaming pipelines over the landed topic until caught up.

Each job reads the topic table's folder as a file-transport stream
(``messages.parquet``), runs with ``availableNow`` into fresh output and
checkpoint folders under the session's checkpoint root, and returns what
the sinks committed, read back as a batch DataFrame. In production the same
functions in ``meteolake.streaming`` run on a Kafka transport with a
processing-time trigger.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.config import scratch_path
from meteolake.functions.decode import with_decoded
from meteolake.functions.encode import message_value, unkeyed
from meteolake.operators import views
from meteolake.operators.joins import write_table
from meteolake.operators.registry import resolve
from meteolake.operators.responses import judged_polls
from meteolake.plans.common import decoded_topic, job, usable
from meteolake.plans.serving import latest_rows, topic_history
from meteolake.plans.topic import classify
from meteolake.schema import FIELDS, MEASURES, MESSAGE_RECORD
from meteolake.sources import fs, history, tables
from meteolake.sources.topic import files, read_stream
from meteolake.streaming import compaction, jobs, lost_polls, monitor, snapshots
from meteolake.streaming.ingest import await_all, start_ingest


def topic_transport(spark: SparkSession, data_dir: str, max_files: int | None = None):
    """The landed topic table of a data folder as a file transport.

    The table is one file or a folder of files. Micro-batches of a table in
    fewer splits than there are cores are spread over all of them before decoding.
    """
    path = os.path.join(data_dir, "messages.parquet")
    if fs.is_dir(spark, path):
        return files(path, max_files=max_files, spread=tables.has_few_splits(spark.read.schema(MESSAGE_RECORD).parquet(path)))
    return files(data_dir, glob="messages.parquet", max_files=max_files, spread=True)


def _run(queries) -> None:
    errors = await_all(queries if isinstance(queries, list) else [queries])
    if errors:
        raise errors[0]


@job
def ingest_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a fresh history folder (plus console) and read it back."""
    out = scratch_path(spark, "history")
    _run(start_ingest(spark, topic_transport(spark, data_dir), out, scratch_path(spark, "ingest-ckpt"),
                      available_now=True, console=True))
    return history.read_folder(spark, out)


def table_over(spark: SparkSession, folder: str) -> str:
    """The name of the typed catalog table over a history folder, declared if there is none yet."""
    name = "history_" + hashlib.sha256(folder.encode()).hexdigest()[:16]
    history.register_table(spark, name, folder)
    return name


@job
def latest_records_api(spark: SparkSession, data_dir: str, k: int = 3, root: str | None = None) -> DataFrame:
    """The three newest rows of the stored history, numbered 1 to 3: the serving query.

    The history table first takes what is new on the topic. With the ``root`` of
    an earlier call that is only what came since; ``serving.latest_from_table``
    gives the rows as JSON records.
    """
    root = root or scratch_path(spark, "served-history")
    folder = os.path.join(root, "history")
    _run(start_ingest(spark, topic_transport(spark, data_dir), folder, os.path.join(root, "checkpoint"),
                      available_now=True, console=False))
    return latest_rows(spark, table_over(spark, folder), k)


@job
def run_weather_monitor(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Take all landed polls to the stored history and number its three newest rows.

    With the ``root`` of an earlier run, only polls landed since are added.
    The newest rows are also written as JSON records, which the monitor serves.
    """
    root = root or scratch_path(spark, "monitor")
    table = table_over(spark, monitor.run_once(
        tables.stream_table(spark, data_dir, "responses"), tables.locations(spark, data_dir), root))
    views.export_json(latest_rows(spark, table), scratch_path(spark, "served"))
    return views.with_newest_index(history.scan_table(spark, table))


@job
def stream_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the newest-three view current from the stream; return the newest snapshot."""
    root = scratch_path(spark, "latest")
    records = read_stream(spark, topic_transport(spark, data_dir))
    _run(jobs.maintain_latest(records, root, scratch_path(spark, "latest-ckpt")))
    return snapshots.read_snapshot(spark, root, jobs.LATEST_SCHEMA)


@job
def stream_current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the per-place current-conditions table current from the stream."""
    root = scratch_path(spark, "current")
    records = read_stream(spark, topic_transport(spark, data_dir))
    locs = tables.locations(spark, data_dir)
    _run(jobs.maintain_current(records, locs, root, scratch_path(spark, "current-ckpt")))
    return snapshots.read_snapshot(spark, root, jobs.CURRENT_SCHEMA)


@job
def upsert_current_conditions(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Merge every resolved observation of the topic into the current-conditions table under ``root``."""
    resolved = resolve(decoded_topic(spark, data_dir), tables.locations(spark, data_dir), how="inner")
    rows = resolved.select("location_id", "city_name", *MEASURES, "CreationTime")
    root = root or scratch_path(spark, "current")
    current = snapshots.read_snapshot(spark, root, jobs.CURRENT_SCHEMA)
    snapshots.write_snapshot(jobs.upsert_current(current, rows), root, len(fs.child_dirs(spark, root)))
    return snapshots.read_snapshot(spark, root, jobs.CURRENT_SCHEMA)


@job
def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ingest routing unusable records to quarantine; report each record's verdict."""
    clean, held = scratch_path(spark, "clean"), scratch_path(spark, "quarantine")
    classified = classify(read_stream(spark, topic_transport(spark, data_dir)))
    folder = scratch_path(spark, "history")
    _run(jobs.start_quarantine(classified, clean, held, scratch_path(spark, "quarantine-ckpt"), history=folder))
    table_over(spark, folder)
    ok = spark.read.schema(classified.schema).parquet(clean).select(
        "partition", "offset", F.lit("ok").alias("status"), F.lit(None).cast("string").alias("reason")
    )
    bad = spark.read.schema(classified.schema).parquet(held).select(
        "partition", "offset", F.lit("quarantined").alias("status"), "reason")
    return ok.unionByName(bad)


@job
def stream_dedup_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop producer re-sends arriving within ten minutes of the first copy."""
    out, state = scratch_path(spark, "deduped"), scratch_path(spark, "dedup-state")
    records = read_stream(spark, topic_transport(spark, data_dir))
    partitions = tables.messages(spark, data_dir, "partition").distinct().count()
    _run(jobs.drop_resends(records, out, state, scratch_path(spark, "dedup-ckpt"), partitions=partitions))
    return snapshots.read_batches(spark, out, jobs.KEPT_SCHEMA)


@job
def stream_lost_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for polls whose observation did not reach the topic within ten minutes."""
    out, state = scratch_path(spark, "lost-polls"), scratch_path(spark, "lost-polls-state")
    judged = judged_polls(tables.stream_table(spark, data_dir, "responses"), tables.locations(spark, data_dir))
    both = lost_polls.events(judged, tables.stream_table(spark, data_dir, "tracked_messages"))
    _run(snapshots.fold(both, out, state, scratch_path(spark, "lost-polls-ckpt"), lost_polls.STATE, lost_polls.lost_polls_batch,
                        reuse=True))
    return snapshots.read_batches(spark, out, lost_polls.ALERT)


@job
def stream_hourly_stats_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly per-place statistics, each hour written once the watermark closes it."""
    out = scratch_path(spark, "hourly")
    stats = jobs.hourly_stats_stream(read_stream(spark, topic_transport(spark, data_dir)), tables.locations(spark, data_dir))
    _run(jobs.start_file_sink(spark, stats, out, scratch_path(spark, "hourly-ckpt")))
    return spark.read.schema(stats.schema).parquet(out)


@job
def replay_from_offsets(spark: SparkSession, data_dir: str, starts: dict[int, int] | None = None) -> DataFrame:
    """Re-read the topic from chosen offsets per partition with a new checkpoint."""
    out = scratch_path(spark, "replay")
    records = read_stream(spark, topic_transport(spark, data_dir), starts or {})
    decoded = with_decoded(records, "value", ["partition", "offset"])
    _run(jobs.start_file_sink(spark, decoded, out, scratch_path(spark, "replay-ckpt")))
    return spark.read.schema(decoded.schema).parquet(out)


@job
def compact_history_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic into a history folder, compact the sink's files, read the table back.

    Readers see the compacted generation plus any sink file it has not
    absorbed, so the rows equal the ingested history exactly once.
    """
    sink = scratch_path(spark, "history")
    root = scratch_path(spark, "compacted")
    _run(start_ingest(spark, topic_transport(spark, data_dir), sink, scratch_path(spark, "ingest-ckpt"),
                      available_now=True, console=False))
    compaction.compact(spark, sink, root)
    return compaction.read_history(spark, sink, root)


@job
def register_history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every archived history line parsed by position into the seven typed fields.

    The lines are also laid out as the history folder they came from, over which
    a typed catalog table is declared.
    """
    lines = tables.history_lines(spark, data_dir, "file_name", "line_no", "line")
    parsed = history.parse_lines(lines, "line", ["file_name", "line_no"]).drop("_unbalanced")
    folder = scratch_path(spark, "archive")
    lines.where("line IS NOT NULL").select("line").write.text(folder)
    table_over(spark, folder)
    return parsed


def merge_counts(archive: DataFrame, topic: DataFrame) -> DataFrame:
    """One row per distinct seven-field tuple with its count in each input.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN; partial
    aggregation keeps a tuple repeated many times to one row per task.
    """
    both = archive.select(*FIELDS, F.lit(1).alias("_a"), F.lit(0).alias("_t")).unionByName(
        topic.select(*FIELDS, F.lit(0).alias("_a"), F.lit(1).alias("_t"))
    )
    return both.groupBy(*FIELDS).agg(
        F.sum("_a").cast("long").alias("n_archive"), F.sum("_t").cast("long").alias("n_topic")
    )


def insert_new(merged_path: str, merged: DataFrame) -> None:
    """Append to the merged table only tuples it does not hold yet (idempotent)."""
    spark = merged.sparkSession
    if fs.exists(spark, os.path.join(merged_path, "_SUCCESS")):
        existing = spark.read.parquet(merged_path).select(*FIELDS)
        cond = [merged[c].eqNullSafe(existing[c]) for c in FIELDS]
        merged = merged.join(existing, cond, "left_anti")
    merged.write.mode("append").parquet(merged_path)


def merged_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records of the archived history and the topic's history, with their counts in both."""
    lines = tables.history_lines(spark, data_dir, "line")
    archive = history.parse_lines(lines).where(~F.col("_unbalanced"))
    return merge_counts(archive, topic_history(spark, data_dir))


@job
def history_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the archived history with the topic's history, each distinct record once."""
    merged = merged_history(spark, data_dir)
    path = scratch_path(spark, "merged-history")
    insert_new(path, merged)
    return spark.read.parquet(path)


def one_per_minute(merged: DataFrame, locations: DataFrame) -> DataFrame:
    """One record per registered place and minute of a merged history (see ``merge_counts``).

    The record with the most measurements stands, then the first by their
    values. It is chosen in the same partial aggregation that counts the
    records and tells their sources, so a busy place sends little.
    """
    placed = resolve(merged.where("CreationTime IS NOT NULL"), locations, how="inner")
    present = sum(F.when(usable(name), 1).otherwise(0) for name in MEASURES)
    order = F.struct(-present, *(part for name in MEASURES for part in (F.col(name).isNull(), F.col(name))))
    return placed.groupBy("location_id", "CreationTime").agg(
        F.min_by(F.struct(*MEASURES), order).alias("best"), F.count(F.lit(1)).alias("records"),
        F.bool_or(F.col("n_archive") > 0).alias("in_archive"), F.bool_or(F.col("n_topic") > 0).alias("in_topic"),
    ).select("location_id", "CreationTime", "best.*", "records", "in_archive", "in_topic")


@job
def build_clean_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one history to analyse: both sources merged, names resolved, one record per place and minute."""
    return write_table(one_per_minute(merged_history(spark, data_dir), tables.locations(spark, data_dir)), "clean-history")


@job
def sink_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish decoded observations as unkeyed JSON messages to a topic folder; read them back."""
    decoded = decoded_topic(spark, data_dir)
    out = decoded.select(
        F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"),
        unkeyed().alias("key"), message_value().alias("value"),
    )
    path = scratch_path(spark, "published")
    out.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
