"""Temperature maps, calibration and the hourly dataset against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random
from statistics import fmean

import pytest

from meteolake.plans import networks
from meteolake.plans.networks import calibrated, hourly_dataset, temperature_map

T0 = dt.datetime(2026, 3, 1)
NAN = math.nan


def kilometres(a, b):
    (lat1, lon1), (lat2, lon2) = ((math.radians(x) for x in p) for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_map_weighs_the_nearest_places_of_the_day(spark):
    draw = random.Random(5)
    places = {i: (draw.uniform(-90, 90), draw.uniform(-180, 180)) for i in range(30)} | {30: (10.0, 10.0), 31: (10.0, 10.0), 32: (NAN, 0.0)}
    days = {T0.date(): range(33), T0.date() + dt.timedelta(days=1): (3, 4)}
    daily = [(i, day, float(i)) for day, ids in days.items() for i in ids]
    found = temperature_map(spark.createDataFrame([*daily, (5, dt.date(2026, 4, 1), None)], "location_id long, day date, temp_avg double"),
                            spark.createDataFrame([(i, *p) for i, p in places.items()], "location_id long, latitude double, longitude double"))
    rows = {(r.day, r.latitude, r.longitude): (r.temperature, r.nearest_km) for r in found.collect()}
    assert len(rows) == 2 * 35 * 72
    for (day, *point), row in rows.items():
        near = sorted((round(1000 * kilometres(point, places[i])), i) for i in days[day] if i != 32)[:5]
        weights = [(1 / max(1, kilometres(point, places[i])) ** 2, i) for _, i in near]
        assert row == pytest.approx((sum(w * i for w, i in weights) / sum(w for w, _ in weights), near[0][0] / 1000), abs=1e-3)


def test_map_searches_places_of_every_day_once(spark, monkeypatch):
    asked, search = [], networks.nearest
    monkeypatch.setattr(networks, "nearest", lambda asking, *rest: asked.append(asking.count()) or search(asking, *rest))
    # Id 3 is registered at two positions, so both of them count and each has both means.
    places = [(i, 8.0 * i, 15.0 * i) for i in range(8)] + [(3, -20.0, 50.0)]
    daily = [(i, T0.date() + dt.timedelta(days=day), float(i * i)) for i in range(8) for day in range(3)]
    found = temperature_map(spark.createDataFrame(daily, "location_id long, day date, temp_avg double"),
                            spark.createDataFrame(places, "location_id long, latitude double, longitude double")).collect()
    assert asked == [35 * 72, 0]
    assert len(found) == 3 * 35 * 72
    for row in found:
        near = sorted((round(1000 * (d := kilometres((row.latitude, row.longitude), p))), i, d) for i, *p in places)[:5]
        weights = [((2 if i == 3 else 1) / max(1, d) ** 2, i * i) for _, i, d in near]
        assert row.temperature == pytest.approx(sum(w * t for w, t in weights) / sum(w for w, _ in weights), abs=1e-3)


def test_offsets_come_from_the_nearest_feed_readings(spark):
    minute = dt.timedelta(minutes=1)
    draw = random.Random(6)
    feed = [(place, T0 + draw.randrange(3000) * minute, draw.choice([None, NAN, 1.0, 2.0, 5.0])) for place in (1, 2) for _ in range(80)]
    stations = [(i, 1 if i < 60 else 2 if i < 64 else 3, T0 + draw.randrange(3000) * minute, draw.choice([None, NAN, 3.0, 4.0])) for i in range(70)]
    schema = "location_id long, CreationTime timestamp, Temperature double"
    rows = {r.reading_id: r for r in calibrated(spark.createDataFrame(stations, f"reading_id long, {schema}"), spark.createDataFrame(feed, schema)).collect()}

    def usable(x):
        return x is not None and not math.isnan(x)

    reference, pairs = {}, {}
    for i, place, now, own in stations:
        apart = [(abs(then - now), t) for p, then, t in feed if p == place and usable(t) and abs(then - now) <= 30 * minute]
        reference[i] = fmean(t for d, t in apart if d == min(apart)[0]) if apart else None
        if apart and usable(own):
            pairs.setdefault(place, []).append(own - reference[i])
    overall = fmean(x for own in pairs.values() for x in own)
    assert len(pairs[1]) >= 10 > len(pairs.get(2, []))
    for i, place, _, own in stations:
        offset = fmean(pairs[1]) if place == 1 else overall
        corrected = None if own is None else own - offset
        assert (rows[i].reference, rows[i].temp_offset, rows[i].corrected) == pytest.approx((reference[i], offset, corrected), nan_ok=True)


def test_hours_between_known_ones_lie_on_a_line(spark):
    def at(place, hour, temperature):
        return place, T0 + dt.timedelta(hours=hour), temperature

    schema = "location_id long, hour timestamp, temperature double"
    feed = spark.createDataFrame([at(1, 1, 1.0), at(1, 4, 4.0), at(1, 2, None), at(2, -1, 5.0), at(2, 6, 5.0), at(3, 0, 7.0)], schema)
    stations = spark.createDataFrame([at(1, 2, 0.0), at(1, 4, 9.0), at(3, 5, 2.0), at(4, 3, None)], schema)
    found = hourly_dataset(feed, stations, "2026-03-01 00:00", "2026-03-01 06:00")
    rows = {place: [(r.temperature, (r.source or "-")[0]) for r in sorted(found.where(f"location_id = {place}").collect(), key=lambda r: r.hour)]
            for place in (1, 2, 3, 4)}
    assert rows == {1: [(None, "-"), (1.0, "f"), (0.0, "s"), (2.0, "i"), (4.0, "f"), (None, "-")], 2: [], 4: [],
                    3: [(7.0, "f"), (6.0, "i"), (5.0, "i"), (4.0, "i"), (3.0, "i"), (2.0, "s")]}
