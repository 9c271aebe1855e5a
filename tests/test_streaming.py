"""Streaming jobs over a folder of topic record files, fed in several batches."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from meteolake.functions.decode import with_decoded
from meteolake.plans import streams
from meteolake.plans.topic import first_copies
from meteolake.sources import tables
from meteolake.sources.topic import files, read_stream
from meteolake.streaming import jobs, snapshots
from meteolake.streaming.ingest import await_all, start_ingest


def _key(row):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in row)


def multiset(df):
    return sorted((_key(r) for r in df.collect()), key=str)


@pytest.fixture()
def topic(spark, sf0001):
    return tables.messages(spark, sf0001)


def land(topic, folder, partitions):
    """Append the records of some topic partitions to the record folder as one file."""
    topic.where(F.col("partition").isin(partitions)).coalesce(1).write.mode("append").parquet(folder)


def run(queries):
    errors = await_all(queries if isinstance(queries, list) else [queries])
    assert not errors


def test_new_checkpoint_on_used_output_is_refused(spark, topic, scratch):
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    land(topic, src, [0])
    run(start_ingest(spark, files(src), out, os.path.join(scratch, "c1"), available_now=True, console=False))
    with pytest.raises(RuntimeError):
        start_ingest(spark, files(src), out, os.path.join(scratch, "c2"), available_now=True, console=False)


def test_current_conditions_stream_equals_upsert(spark, topic, sf0001, scratch):
    src, root = os.path.join(scratch, "src"), os.path.join(scratch, "cur")
    for parts in ([5, 6, 7], [0, 1], [2, 3, 4]):
        land(topic, src, parts)
    locs = tables.locations(spark, sf0001)
    run(jobs.maintain_current(read_stream(spark, files(src, max_files=1)), locs, root, os.path.join(scratch, "ck")))
    got = snapshots.read_snapshot(spark, root, jobs.CURRENT_SCHEMA)
    want = jobs.merge_current(locs)(spark.createDataFrame([], jobs.CURRENT_SCHEMA), with_decoded(topic, "value"))
    assert multiset(got) == multiset(want)


def test_resends_dropped_within_horizon(spark, topic, scratch):
    src, out, state = (os.path.join(scratch, n) for n in ("src", "out", "state"))
    # Batches follow broker time, as a live topic does; state only spans the horizon.
    for lo, hi in (("2000-01-01", "2026-03-20"), ("2026-03-20", "2026-04-10"), ("2026-04-10", "2100-01-01")):
        piece = topic.where((F.col("timestamp") >= F.lit(lo).cast("timestamp")) & (F.col("timestamp") < F.lit(hi).cast("timestamp")))
        piece.coalesce(1).write.mode("append").parquet(src)
    run(jobs.drop_resends(read_stream(spark, files(src, max_files=1)), out, state, os.path.join(scratch, "ck")))
    kept = {(r.partition, r.offset) for r in snapshots.read_batches(spark, out, jobs.KEPT_SCHEMA).collect()}
    rows = sorted(
        ((r.timestamp, r.partition, r.offset, None if r.value is None else bytes(r.value)) for r in topic.collect()),
        key=lambda x: x[:3],
    )
    earlier = {}
    for ts, p, o, v in rows:
        prior = earlier.get(v) if v is not None else None
        if prior is None:
            assert (p, o) in kept
        elif (ts - prior[-1]).total_seconds() <= 600:
            assert (p, o) not in kept
        if v is not None:
            earlier.setdefault(v, []).append(ts)
    first = {(r.partition, r.offset) for r in first_copies(topic).collect()}
    assert first <= kept | {(p, o) for _, p, o, v in rows if v is None}


def test_streams_remove_only_their_own_old_snapshots(spark, topic, scratch):
    src, root = os.path.join(scratch, "src"), os.path.join(scratch, "counts")
    schema = "n long"
    empty = spark.createDataFrame([], schema)

    def count(previous, batch):
        return previous.unionByName(batch.select(F.lit(1).cast("long").alias("n"))).agg(F.sum("n").alias("n"))

    for parts in ([0, 1, 2, 3], [4, 5, 6]):
        for part in parts:
            land(topic, src, [part])
        run(snapshots.maintain(read_stream(spark, files(src, max_files=1)), root, os.path.join(scratch, "ck"),
                               empty.schema, count, keep=2))
    assert sorted(int(n[len("batch="):].split("-")[0]) for n in os.listdir(root)) == [2, 3, 5, 6]
    assert snapshots.read_snapshot(spark, root, empty.schema).first().n == topic.where("partition < 7").count()
    with pytest.raises(ValueError):
        snapshots.maintain(topic, root, "", empty.schema, count, keep=1)


def test_replay_starts_at_given_offsets(spark, topic, scratch):
    src = os.path.join(scratch, "src")
    land(topic, src, list(range(8)))
    starts = {0: 100, 3: 10**9}
    out = os.path.join(scratch, "out")
    decoded = with_decoded(read_stream(spark, files(src), starts), "value", ["partition", "offset"])
    run(jobs.start_file_sink(spark, decoded, out, os.path.join(scratch, "c1")))
    got = {(r.partition, r.offset) for r in spark.read.parquet(out).collect()}
    want = {(r.partition, r.offset) for r in topic.collect() if r.offset >= starts.get(r.partition, -1)}
    assert got == want and not any(p == 3 for p, _ in got)
    with pytest.raises(RuntimeError):
        jobs.start_file_sink(spark, decoded, out, os.path.join(scratch, "c2"))


def land_table(topic, scratch, partitions):
    """A data folder whose topic table is a folder of several files."""
    for parts in partitions:
        land(topic, os.path.join(scratch, "messages.parquet"), parts)
    return scratch


def test_hourly_stats_of_a_topic_table_of_several_files(spark, topic, sf0001, scratch):
    tables.locations(spark, sf0001).write.parquet(os.path.join(scratch, "locations.parquet"))
    os.makedirs(os.path.join(scratch, "messages.parquet"))
    assert streams.stream_hourly_stats_watermark(spark, scratch).collect() == []
    folder = land_table(topic, scratch, ([0, 1, 2], [3, 4], [5, 6, 7]))
    several, single = (streams.stream_hourly_stats_watermark(spark, path).select("location_id", "window_start", "readings", "temp_max")
                       for path in (folder, sf0001))
    assert multiset(several) == multiset(single) != []


def test_quarantine_of_a_topic_table_of_several_files(spark, topic, scratch):
    from meteolake.plans.topic import classify

    os.makedirs(os.path.join(scratch, "messages.parquet"))
    assert streams.stream_quarantine(spark, scratch).collect() == []
    folder = land_table(topic, scratch, ([0, 1, 2], [3, 4], [5, 6, 7]))
    want = classify(topic).select("partition", "offset", "status", "reason")
    assert multiset(streams.stream_quarantine(spark, folder)) == multiset(want)


def test_resends_on_a_slow_partition(spark):
    import datetime as dt

    t0 = dt.datetime(2026, 3, 1, 10)
    # Made-up batches of (partition, minute, value); partition 1 lags, and a copy on it arrives after later ones elsewhere.
    batches = [[(0, 0, "a"), (0, 5, "b"), (1, 0, "c")], [(0, 90, "d"), (0, 91, None), (0, 91, None)],
               [(1, 4, "a"), (1, 5, "b"), (1, 9, "c"), (1, 95, "e")], [(0, 100, "a"), (1, 100, "d"), (2, 1, "e"), (0, 130, "f"), (1, 130, "g")]]
    seen, kept, sizes, offset = spark.createDataFrame([], jobs.SEEN_SCHEMA), [], [], 0
    for rows in batches:
        records = [(p, offset + i, t0 + dt.timedelta(minutes=m), None if v is None else v.encode()) for i, (p, m, v) in enumerate(rows)]
        batch = spark.createDataFrame(records, "partition int, offset long, timestamp timestamp, value binary")
        new, state = jobs.first_copies_batch(batch, seen, 600)
        kept += [rows[r.offset - offset] for r in new.collect()]
        seen = spark.createDataFrame(state.collect(), jobs.SEEN_SCHEMA)
        sizes.append({r.digest for r in seen.collect()})
        offset += len(rows)
    assert sorted(kept, key=repr) == sorted([(0, 0, "a"), (0, 5, "b"), (1, 0, "c"), (0, 90, "d"), (0, 91, None), (0, 91, None), (1, 95, "e"),
                                             (0, 100, "a"), (0, 130, "f"), (1, 130, "g")], key=repr)
    assert len(sizes[1]) == 5 and len(sizes[2]) == 3  # what no partition can repeat any more is forgotten


def test_hourly_stream_drops_late_readings(spark, scratch):
    import datetime as dt

    from meteolake.functions.encode import message_value

    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    t0 = dt.datetime(2026, 3, 1)
    registry = spark.createDataFrame(
        [(1, "a", "Aville", "AA", True, t0)],
        "location_id BIGINT, location STRING, city_name STRING, country_code STRING, active BOOLEAN, added_at TIMESTAMP",
    )
    # Late rows are judged against the watermark of the batch before, so a
    # reading from 07:00 arriving in the third batch is behind 08:50 and dropped.
    batches = [
        [t0.replace(hour=10, minute=m) for m in (0, 20, 50)],
        [t0.replace(hour=13, minute=30)],
        [t0.replace(hour=7), t0.replace(hour=16)],
        [t0.replace(hour=17)],
    ]
    offset = 0
    for times in batches:
        # Made-up readings encoded as topic records.
        rows = []
        for ct in times:
            rows.append(("Aville", 10.0, 50.0, 0.0, 1.0, 90.0, ct, offset, ct))
            offset += 1
        # A reading from a clock far ahead, which must not end the hours after it.
        rows.append(("Aville", 10.0, 50.0, 0.0, 1.0, 90.0, t0.replace(year=2200), offset, times[-1]))
        df = spark.createDataFrame(rows, "CityName STRING, Temperature DOUBLE, Humidity DOUBLE, RainIntensity DOUBLE, "
                                         "WindSpeed DOUBLE, WindDirection DOUBLE, CreationTime TIMESTAMP, "
                                         "offset BIGINT, timestamp TIMESTAMP")
        df.select(F.lit(None).cast("binary").alias("key"), message_value().alias("value"), F.lit("obs-feed").alias("topic"),
                  F.lit(0).alias("partition"), "offset", "timestamp", F.lit(0).alias("timestampType")) \
            .coalesce(1).write.mode("append").parquet(src)
    stats = jobs.hourly_stats_stream(read_stream(spark, files(src, max_files=1)), registry, lateness="2 hours")
    run(jobs.start_file_sink(spark, stats, out, os.path.join(scratch, "ck")))
    got = {(r.window_start.hour, r.readings) for r in spark.read.parquet(out).collect()}
    assert {(10, 3), (13, 1)} <= got
    assert all(h != 7 for h, _ in got)


def test_console_sink_sees_every_record(spark, topic, scratch):
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    land(topic, src, [0, 1, 2, 3])
    land(topic, src, [4, 5, 6, 7])
    queries = start_ingest(spark, files(src, max_files=1), out, os.path.join(scratch, "ck"),
                           available_now=True, console=True, console_rows=2)
    run(queries)
    console = queries[1]
    assert sum(p["numInputRows"] for p in console.recentProgress) == topic.count()
    assert len([p for p in console.recentProgress if p["numInputRows"]]) == 2
