"""Statistics and sequence jobs over made-up messages, each against a few lines of plain Python."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
from collections import defaultdict
from itertools import pairwise
from statistics import fmean, pstdev

import pytest

from meteolake.plans import sequences, stats, topic
from meteolake.schema import MESSAGE_KEYS, MESSAGE_RECORD

T0 = dt.datetime(2026, 3, 30)
NAMES = {1: "Aville", 2: "Béton", 3: "Cdorf"}
COUNTRY = {1: "AA", 2: "AA", 3: None}
HOUR, MINUTE = dt.timedelta(hours=1), dt.timedelta(minutes=1)


@pytest.fixture(scope="module")
def world(spark, tmp_path_factory):
    """A data folder, and the readings in it that have a registered place and a time."""
    draw = random.Random(8)
    folder = str(tmp_path_factory.mktemp("world"))
    places = [(i, f"place-{i}", name, COUNTRY[i], True, T0) for i, name in NAMES.items()]
    places += [(4, "place-4", "Silent", "BB", True, T0), (5, "place-5", "Closed", "BB", False, T0)]
    spark.createDataFrame(places, "location_id long, location string, city_name string, country_code string, active boolean, "
                                  "added_at timestamp").write.parquet(f"{folder}/locations.parquet")
    rows = []
    for offset in range(700):
        place = draw.choice([1, 1, 2, 3])
        time = T0 + draw.randrange(2, 6000) * MINUTE + draw.choice([0, 0, 30]) * dt.timedelta(seconds=1)
        warm = 34 if place == 1 and time.day != 31 else 12
        values = [draw.choice([None, math.nan, round(draw.gauss(warm, 3), 1), round(draw.gauss(warm, 3), 1), 30.0]), draw.choice([None, 40, 60, 80]),
                  draw.choice([math.nan, -1, 0.5, 2, 7, 10]), draw.choice([None, 0, 11.25, 348.75, 180, 720]), draw.choice([None, 0, 0.5, 2])]
        rows.append([offset % 2, offset, time + draw.choice([-5, 1, 9, 11, 300]) * MINUTE, place, *values, time])
    rows += [[2, i, *row[2:]] for i, row in enumerate(rows[:40])]  # sent again
    rows += [[3, i, T0, 1, 90.0 if i == 0 else 12.0 + i % 2, 50, 1, 1, 1, T0 + 7 * HOUR + i * MINUTE] for i in range(30)]  # one outlier
    rows += [[4, 0, T0, None, 99.0, 1, 1, 1, 1, T0], [4, 1, T0, 1, 98.0, 1, 1, 1, 1, None]]  # no such place, no time
    rows = [[*row[:4], *(None if value is None else float(value) for value in row[4:9]), row[9]] for row in rows]
    records = []
    for partition, offset, sent, place, *values, time in rows:
        fields = [NAMES.get(place, "Nowhere"), *values, time and f"{time:%Y-%m-%d %H:%M:%S}"]
        records.append((None, json.dumps(dict(zip(MESSAGE_KEYS, fields, strict=True))).encode(), "t", partition, offset, sent, 0))
    spark.createDataFrame(records, MESSAGE_RECORD).write.parquet(f"{folder}/messages.parquet")
    keys = ["partition", "offset", "sent", "place", "t", "h", "w", "d", "r", "time"]
    return folder, [dict(zip(keys, row, strict=True)) for row in rows if row[3] and row[-1]]


def usable(values):
    return [v for v in values if v is not None and not math.isnan(v)]


def over(function, rows, field):
    values = usable(row[field] for row in rows)
    return function(values) if values else None


def grouped(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups.items()


def hour(time):
    return time.replace(minute=0, second=0)


def with_t(rows):
    return [row for row in rows if usable([row["t"]])]


def line(rows):
    xs, ys = [(row["time"] - dt.datetime(2026, 3, 1)) / dt.timedelta(days=1) for row in rows], [row["t"] for row in rows]
    mean_x, mean_y = fmean(xs), fmean(ys)
    slope = sum((x - mean_x) * (y - mean_y) for x, y in zip(xs, ys, strict=True)) / sum((x - mean_x) ** 2 for x in xs)
    return len(rows), slope, mean_y - slope * mean_x


def correlation(rows):
    xs, ys = [row["t"] for row in rows], [row["h"] for row in rows]
    a, b = fmean(xs), fmean(ys)
    return len(rows), sum((x - a) * (y - b) for x, y in zip(xs, ys, strict=True)) / len(xs) / pstdev(xs) / pstdev(ys)


def percentile(values, p):
    values, at = sorted(values), p * (len(values) - 1)
    low = math.floor(at)
    return values[low] + (at - low) * (values[min(low + 1, len(values) - 1)] - values[low])


def outliers(rows):
    for (place, h), own in grouped(with_t(rows), lambda r: (r["place"], r["time"].hour)):
        mean, spread = fmean(r["t"] for r in own), pstdev([r["t"] for r in own])
        yield from ((r["partition"], r["offset"], place, h, r["t"], (r["t"] - mean) / spread) for r in own
                    if len(own) >= 10 and spread and abs(r["t"] - mean) / spread > 4)


def closing(rows):
    def order(row):
        return -row["time"].timestamp(), *((v is None, v is not None and math.isnan(v), 0 if v is None or math.isnan(v) else v)
                                           for v in (row[k] for k in "thrwd"))
    for (place, day), own in grouped(rows, lambda r: (r["place"], r["time"].date())):
        best = min(own, key=order)
        yield place, day, best["time"], *(best[k] for k in "thrwd")


def gaps(rows):
    for place, own in grouped(rows, lambda r: r["place"]):
        minutes = sorted({r["time"].replace(second=0) for r in own})
        yield from ((place, a, b, (b - a) // MINUTE) for a, b in pairwise(minutes) if b - a > 15 * MINUTE)


def heat_waves(rows):
    for place, own in grouped(rows, lambda r: r["place"]):
        peaks = {day: over(max, of_day, "t") for day, of_day in grouped(own, lambda r: r["time"].date())}
        hot = sorted(day for day, peak in peaks.items() if peak is not None and peak >= 30)
        for _, run in grouped(hot, lambda day: day.toordinal() - hot.index(day)):
            if len(run) >= 3:
                yield place, run[0], run[-1], len(run), max(peaks[day] for day in run)


def jumps(rows):
    for place, own in grouped(with_t(rows), lambda r: r["place"]):
        own.sort(key=lambda r: (r["time"], r["partition"], r["offset"]))
        yield from ((b["partition"], b["offset"], place, b["time"], b["t"], a["t"], b["t"] - a["t"]) for a, b in pairwise(own)
                    if b["time"] - a["time"] <= HOUR and abs(b["t"] - a["t"]) >= 5)


def rollup(rows):
    def month(row):
        return row["time"].date().replace(day=1)
    for level, key in ((3, lambda r: (month(r), COUNTRY[r["place"]], r["place"])), (2, lambda r: (month(r), COUNTRY[r["place"]], None)),
                       (1, lambda r: (month(r), None, None)), (0, lambda r: (None, None, None))):
        yield from ((level, *group, len(own), over(fmean, own, "t")) for group, own in grouped(rows, key))


def stale(rows):
    newest = max(r["time"] for r in rows)
    for place in (1, 2, 3, 4):
        last = max((r["time"] for r in rows if r["place"] == place), default=None)
        behind = None if last is None else (newest - last) / MINUTE
        yield f"place-{place}", place, last, behind, behind is None or behind > 60


def lateness(rows):
    late = [(r["sent"] - r["time"]).total_seconds() for r in rows]
    return len(late), sum(x > 600 for x in late), sum(x < 0 for x in late), max(late), min(late)


def by_place(rows, function):
    return [(place, *function(own)) for place, own in grouped(rows, lambda r: r["place"])]


def windows(rows):
    spread = [row | {"start": hour(row["time"]) - back * HOUR} for row in rows for back in range(3)]
    return [(place, start, start + 3 * HOUR, len(own), over(fmean, own, "t"), over(fmean, own, "h"), over(sum, own, "r"))
            for (place, start), own in grouped(spread, lambda r: (r["place"], r["start"]))]


def rose(rows):
    for (place, sector, speed), own in grouped([r for r in rows if len(usable([r["w"], r["d"]])) == 2], lambda r: (
            r["place"], math.floor((r["d"] % 360 + 11.25) / 22.5) % 16, sum(r["w"] >= limit for limit in (2, 5, 10)))):
        yield place, sector, speed, len(own)


EXPECTED = {
    stats.hourly_city_stats: lambda rows: [
        (place, start, len(own), *(over(f, own, "t") for f in (fmean, min, max)), over(fmean, own, "h"), over(max, own, "w"), over(sum, own, "r"))
        for (place, start), own in grouped(rows, lambda r: (r["place"], hour(r["time"])))],
    stats.daily_city_summary: lambda rows: [
        (place, day, len(own), min(r["time"] for r in own), max(r["time"] for r in own), *(over(f, own, "t") for f in (min, max, fmean)),
         over(fmean, own, "h"), over(max, own, "w"), over(sum, own, "r")) for (place, day), own in grouped(rows, lambda r: (r["place"], r["time"].date()))],
    stats.sliding_window_stats: windows,
    stats.city_coverage_daily: lambda rows: [
        (place, day, n := len({r["time"].replace(second=0) for r in own}), len(own), n / 1440)
        for (place, day), own in grouped(rows, lambda r: (r["place"], r["time"].date()))],
    stats.wind_rose: rose,
    stats.country_daily_stats: lambda rows: [
        (country, day, len({r["place"] for r in own}), len(own), over(fmean, own, "t"), over(sum, own, "r"))
        for (country, day), own in grouped(rows, lambda r: (COUNTRY[r["place"]], r["time"].date()))],
    stats.rollup_month_country_city: rollup,
    stats.temp_humidity_correlation: lambda rows: by_place([r for r in with_t(rows) if r["h"] is not None], correlation),
    stats.temperature_histogram: lambda rows: [
        (place, low, len(own)) for (place, low), own in grouped(with_t(rows), lambda r: (r["place"], math.floor(r["t"])))],
    stats.diurnal_profile: lambda rows: [
        (place, h, len(own), over(fmean, own, "t"), over(fmean, own, "h")) for (place, h), own in grouped(rows, lambda r: (r["place"], r["time"].hour))],
    stats.temperature_trend_per_city: lambda rows: by_place(with_t(rows), line),
    stats.anomaly_readings_zscore: outliers,
    stats.cycle_completeness: lambda rows: [
        (minute, len({r["place"] for r in own}), len(own)) for minute, own in grouped(rows, lambda r: r["time"].replace(second=0))],
    stats.daily_close_per_city: closing,
    stats.late_arrivals: lambda rows: by_place(rows, lateness),
    stats.stale_places: stale,
    stats.city_percentiles_exact: lambda rows: by_place(
        with_t(rows), lambda own: (len(own), *(percentile([r["t"] for r in own], p) for p in (0.1, 0.5, 0.9)))),
    sequences.feed_gaps: gaps,
    sequences.heat_wave_days: heat_waves,
    sequences.rapid_change_alerts: jumps,
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_equals_plain_python(spark, world, job):
    folder, readings = world
    found = sorted((tuple(row) for row in job(spark, folder).collect()), key=repr)
    expected = sorted((tuple(row) for row in EXPECTED[job](readings)), key=repr)
    assert expected and len(found) == len(expected)

    def key(row):  # everything but measured numbers, which may differ in their last digits
        return repr([None if isinstance(value, float) else value for value in row]), [value or 0 for value in row if isinstance(value, float)]

    for a, b in zip(sorted(found, key=key), sorted(expected, key=key), strict=True):
        assert [v for v in a if not isinstance(v, float)] == [v for v in b if not isinstance(v, float)]
        assert [v for v in a if isinstance(v, float)] == pytest.approx([float(v) for v in b if isinstance(v, float)], nan_ok=True)


def test_hottest_readings(spark, world):
    rows = topic.hottest_readings_topk(spark, world[0]).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, 11))
    assert [(r.Temperature, r.CityName) for r in rows[:3]] == [(99.0, "Nowhere"), (98.0, "Aville"), (90.0, "Aville")]
    assert all((a.Temperature, a.CreationTime or T0) >= (b.Temperature, b.CreationTime or T0) for a, b in pairwise(rows))


def test_approximate_counts_stay_within_their_bounds(spark, world):
    folder, readings = world
    places, days = defaultdict(int), defaultdict(list)
    for row in readings:
        places[row["place"]] += 1
        days[row["time"].date()].append(row["place"])
    found = {r.location_id: r.readings_approx for r in stats.heavy_hitter_places(spark, folder).collect()}
    assert {p for p, n in places.items() if n >= 0.01 * len(readings)} <= set(found)
    assert all(places[p] >= 0.009 * len(readings) and abs(places[p] - n) <= 0.001 * len(readings) for p, n in found.items())
    assert {(r.day, r.places_approx, r.readings) for r in stats.approx_distinct_places_daily(spark, folder).collect()} == {
        (day, len(set(own)), len(own)) for day, own in days.items()}


def test_schema_drift_counts_keys(spark, tmp_path):
    # Made-up messages: an added key, a key in another letter case, a missing and a null one, and values that are no object.
    whole = dict.fromkeys(MESSAGE_KEYS)
    first, *others = MESSAGE_KEYS
    values = [json.dumps(v).encode() for v in (whole, whole, whole | {"extra": 1}, {first.upper(): 1} | dict.fromkeys(others),
                                               {}, [1], "text")] + [b"{\xff}", b"{} {}", b"", None]
    rows = [(None, value, "t", 0, i, T0, 0) for i, value in enumerate(values)]
    spark.createDataFrame(rows, MESSAGE_RECORD).write.parquet(f"{tmp_path}/messages.parquet")
    found = {tuple(r) for r in topic.schema_drift_report(spark, str(tmp_path)).select(
        "kind", "key", "messages", "case_variant").collect()}
    assert found == {("extra", "extra", 1, False), ("extra", first.upper(), 1, True), ("absent", first, 2, False),
                     *(("absent", key, 1, False) for key in others)}
