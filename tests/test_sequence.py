"""Chunked per-place scans equal a brute-force sequential scan, also across chunks."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest

from meteolake.operators import sequence
from meteolake.operators.sequence import with_chunks
from meteolake.plans import sequences

T0 = dt.datetime(2026, 3, 1)
SCHEMA = (
    "partition INT, offset BIGINT, location_id BIGINT, Temperature DOUBLE, Humidity DOUBLE, "
    "RainIntensity DOUBLE, CreationTime TIMESTAMP"
)


def readings(spark, seed=7, n=400):
    """Made-up readings: one place holds most rows, repeats share a minute, odd values included."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        loc = 1 if rnd.random() < 0.6 else rnd.choice([2, 3, 4])
        minute = rnd.choice([rnd.randint(0, 600), rnd.randint(0, 600), 1000 + rnd.randint(0, 5)])
        temp = rnd.choice([rnd.uniform(-5, 35), None, float("nan"), 30.0])
        rain = rnd.choice([0.0, 0.0, rnd.uniform(0, 3), None, float("nan")])
        rows.append((i % 3, i, loc, temp, 50.0, rain, T0 + dt.timedelta(minutes=minute, seconds=rnd.choice([0, 30]))))
    return spark.createDataFrame(rows, SCHEMA)


def ordered(df):
    pdf = df.toPandas()
    return pdf.sort_values(["location_id", "CreationTime", "partition", "offset"]).reset_index(drop=True)


@pytest.mark.parametrize("target", [3, 1_000_000])
def test_consecutive_change(spark, target):
    src = readings(spark)
    got = sequences.consecutive_change(src, target).toPandas().set_index(["partition", "offset"]).sort_index()
    pdf = ordered(src)
    g = pdf.groupby("location_id")
    pdf["prev_offset"] = g["offset"].shift(1)
    pdf["temp_delta"] = pdf["Temperature"] - g["Temperature"].shift(1)
    pdf["minutes"] = (pdf["CreationTime"] - g["CreationTime"].shift(1)).dt.total_seconds() / 60
    want = pdf.set_index(["partition", "offset"]).sort_index()
    assert got["prev_offset"].astype("float").fillna(-1).tolist() == want["prev_offset"].fillna(-1).tolist()
    pd.testing.assert_series_equal(got["minutes_since_prev"], want["minutes"], check_names=False)
    pd.testing.assert_series_equal(got["temp_delta"], want["temp_delta"], check_names=False)


@pytest.mark.parametrize("target", [3, 1_000_000])
def test_rolling_mean(spark, target):
    src = readings(spark, seed=3)
    got = sequences.rolling_mean(src, 5, target).toPandas().set_index(["partition", "offset"]).sort_index()
    pdf = ordered(src)
    pdf["t"] = pdf["Temperature"].astype(float)
    means, used = [], []
    for _, grp in pdf.groupby("location_id", sort=False):
        vals = grp["t"].tolist()
        for i in range(len(vals)):
            frame = [v for v in vals[max(0, i - 4): i + 1] if v == v]
            used.append(len(frame))
            means.append(sum(frame) / len(frame) if frame else None)
    pdf["used"], pdf["mean"] = used, means
    want = pdf.set_index(["partition", "offset"]).sort_index()
    assert got["used"].tolist() == want["used"].tolist()
    assert got["temp_mean5"].fillna(-999).round(9).tolist() == want["mean"].astype(float).fillna(-999).round(9).tolist()


def _runs(pdf, flag):
    out = []
    for loc, grp in pdf.groupby("location_id", sort=False):
        run = []
        for row, f in zip(grp.itertuples(), flag(grp)):
            if f:
                run.append(row)
            elif run:
                out.append((loc, run))
                run = []
        if run:
            out.append((loc, run))
    return out


@pytest.mark.parametrize("target", [3, 1_000_000])
def test_rain_episodes(spark, target):
    src = readings(spark, seed=11)
    got = sequences.episodes(src, target).toPandas()
    pdf = ordered(src)
    runs = _runs(pdf, lambda g: [(r == r) and r is not None and r > 0 for r in g["RainIntensity"]])
    want = sorted((loc, run[0].offset, len(run), round(sum(r.RainIntensity for r in run), 9)) for loc, run in runs)
    have = sorted((r.location_id, r.first_offset, r.readings, round(r.rain_total, 9)) for r in got.itertuples())
    assert have == want


@pytest.mark.parametrize("target", [3, 1_000_000])
def test_sessions(spark, target):
    src = readings(spark, seed=5)
    got = sequences.sessions(src, 15.0, target).toPandas()
    pdf = ordered(src)
    want = []
    for loc, grp in pdf.groupby("location_id"):
        times = grp["CreationTime"].tolist()
        start, count = times[0], 1
        for prev, cur in zip(times, times[1:]):
            if (cur - prev).total_seconds() > 900:
                want.append((loc, start, prev, count))
                start, count = cur, 0
            count += 1
        want.append((loc, start, times[-1], count))
    have = sorted((r.location_id, r.session_start, r.session_end, r.readings) for r in got.itertuples())
    assert have == sorted(want)


def test_a_stray_time_leaves_the_chunks_small(spark):
    rows = [(1, T0 + dt.timedelta(minutes=i)) for i in range(2000)] + [(1, dt.datetime(1970, 1, 1))]
    chunks = with_chunks(spark.createDataFrame(rows, "place INT, at TIMESTAMP"), "place", "at", 100)
    assert chunks.groupBy("_chunk").count().agg({"count": "max"}).first()[0] <= 200


@pytest.mark.parametrize("target", [3, 1_000_000])
def test_gaps(spark, target):
    src = readings(spark, seed=5, n=60)
    want = set()
    for place, rows in src.toPandas().groupby("location_id"):
        minutes = sorted(set(rows["CreationTime"].dt.floor("min")))
        want |= {(place, a, b, (b - a).total_seconds() / 60) for a, b in zip(minutes, minutes[1:]) if (b - a).total_seconds() > 900}
    assert want and {tuple(r) for r in sequences.gaps(src, target=target).toPandas().itertuples(index=False)} == want


def test_only_days_of_busy_places_are_looked_up(spark, monkeypatch):
    looked_up, join = [], sequence.lookup_join
    monkeypatch.setattr(sequence, "lookup_join", lambda big, small, *rest, **more: looked_up.append(small.count()) or join(big, small, *rest, **more))
    rows = [(1, T0 + dt.timedelta(hours=2 * i)) for i in range(36)] + [(i, T0 + dt.timedelta(days=d)) for i in range(2, 9) for d in range(5)]
    chunks = with_chunks(spark.createDataFrame([*rows, (None, T0), (2, None)], "location_id long, time timestamp"), "location_id", "time", 10)
    found = {(r.location_id, r._chunk): r["count"] for r in chunks.groupBy("location_id", "_chunk").count().collect()}
    assert looked_up == [3]
    assert {k: n for k, n in found.items() if k[0] > 1} == {(i, 0): 5 for i in range(2, 9)}
    assert sum(n for (place, _), n in found.items() if place == 1) == 36 and len(found) == 7 + 4
