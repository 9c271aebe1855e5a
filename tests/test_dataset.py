"""Clean history, versions of daily means, delivery audit and hourly fill, on small built rows."""

from __future__ import annotations

import datetime as dt
import math

from meteolake.plans.collection import delivery
from meteolake.plans.sequences import hourly_filled
from meteolake.plans.stats import daily_summary, summary_versions
from meteolake.plans.streams import merge_counts, one_per_minute
from meteolake.schema import OBSERVATION

T0 = dt.datetime(2026, 3, 1, 10, 0)
NAN = math.nan


def test_one_record_per_place_and_minute(spark):
    places = spark.createDataFrame([(1, "tunis", "Tunis", T0, "TN")],
                                   "location_id long, location string, city_name string, added_at timestamp, country_code string")
    # Made-up records that compete for three minutes.
    archive = [("Tunis", 2.0, 1.0, None, 1.0, 1.0, T0), ("TUNIS", 3.0, 1.0, 0.0, 1.0, 1.0, T0), ("Tunis", 1.0, None, 0.0, NAN, 1.0, T0)]
    topic = [("tunis ", 3.0, 1.0, 0.0, 1.0, 0.5, T0), ("Tunis", 2.0, 1.0, None, 1.0, 1.0, T0), ("Oslo", 9.0, 1.0, 0.0, 1.0, 1.0, T0),
             ("Tunis", NAN, 1.0, 1.0, 1.0, 1.0, T0 + dt.timedelta(minutes=1)), ("Tunis", None, 1.0, 1.0, 1.0, 1.0, T0 + dt.timedelta(minutes=1)),
             ("Tunis", 1.0, 1.0, 0.0, 1.0, 1.0, None)]
    results = []
    for old, new in ((archive, topic), (archive[::-1] * 2, topic[::-1] * 3)):  # repeats and order change nothing
        merged = merge_counts(spark.createDataFrame(old, OBSERVATION), spark.createDataFrame(new, OBSERVATION).repartition(3))
        results.append(sorted(repr(tuple(r)) for r in one_per_minute(merged, places).collect()))
    assert results[0] == results[1] == [
        repr((1, T0, 3.0, 1.0, 0.0, 1.0, 0.5, 4, True, True)),
        repr((1, T0 + dt.timedelta(minutes=1), NAN, 1.0, 1.0, 1.0, 1.0, 2, False, True))]


def test_versions_grow_day_by_day(spark):
    hour = dt.timedelta(hours=1)
    # (place, observed, arrived, temperature); one clock runs ahead.
    rows = [(1, T0, T0, 10.0), (1, T0 + hour, T0 + hour, None), (1, T0 + 2 * hour, T0 + 30 * hour, 20.0), (1, T0, T0 + 60 * hour, 60.0),
            (1, T0, T0 - 24 * hour, NAN), (2, T0, T0, None)]
    schema = ("location_id long, CreationTime timestamp, timestamp timestamp, Temperature double, Humidity double, WindSpeed double, "
              "RainIntensity double")
    readings = spark.createDataFrame([(*row, 1.0, 1.0, 1.0) for row in rows], schema)

    def versions(df):
        return {(r.location_id, r.known_on.isoformat()): (r.added, r.readings, r.temp_avg) for r in summary_versions(df).collect()}

    found = versions(readings)
    assert found == {(1, "2026-02-28"): (1, 1, None), (1, "2026-03-01"): (2, 3, 10.0), (1, "2026-03-02"): (1, 4, 15.0),
                     (1, "2026-03-03"): (1, 5, 30.0), (2, "2026-03-01"): (1, 1, None)}
    last = {r.location_id: (r.readings, r.temp_avg) for r in daily_summary(readings).collect()}
    assert last == {1: found[1, "2026-03-03"][1:], 2: found[2, "2026-03-01"][1:]}
    early = versions(readings.where("timestamp < '2026-03-02'"))
    assert early == {key: value for key, value in found.items() if key[1] < "2026-03-02"}


def test_delivery_statuses(spark):
    fields = "response_id long, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in OBSERVATION.fields)

    def row(i, temperature=1.0, seconds=0, city="Tunis"):
        return (i, city, temperature, NAN, None, 1.0, 1.0, T0 + dt.timedelta(seconds=seconds))

    expected = spark.createDataFrame([row(i) for i in range(1, 7)], fields)
    found = spark.createDataFrame([row(1, seconds=30), row(2), row(2), row(3, 2.0), row(3), row(4, city="tunis"), row(5, None),
                                   row(9), row(None), row(None, 2.0)], fields)
    rows = {r.response_id: tuple(r)[1:] for r in delivery(expected, found).collect()}
    assert rows == {1: (True, 1, 0, "delivered"), 2: (True, 2, 0, "repeated"), 3: (True, 2, 1, "altered"), 4: (True, 1, 1, "altered"),
                    5: (True, 1, 1, "altered"), 6: (True, 0, 0, "missing"), 9: (False, 1, 0, "unexpected"), None: (False, 2, 0, "unexpected")}


def test_hours_without_readings_are_filled(spark):
    schema = "location_id long, CreationTime timestamp, Temperature double, Humidity double, partition int, offset long"
    minute = dt.timedelta(minutes=1)
    rows = [(1, T0, 1.0, None, 0, 0), (1, T0 + 59 * minute, 2.0, NAN, 0, 1), (1, T0 + 185 * minute, 3.0, 3.0, 0, 2), (2, T0, 4.0, 4.0, 0, 3)]
    readings = spark.createDataFrame(rows, schema)
    found = sorted((r.location_id, r.hour.hour, r.source_time.minute, r.Temperature, r.filled) for r in hourly_filled(readings).collect())
    assert found == [(1, 10, 59, 2.0, False), (1, 11, 59, 2.0, True), (1, 12, 59, 2.0, True), (1, 13, 5, 3.0, False), (2, 10, 0, 4.0, False)]
    # A producer that wrote milliseconds for seconds is some 56,000 years ahead.
    far = readings.selectExpr("location_id", "timestamp_seconds(unix_seconds(CreationTime) * 1000) AS CreationTime", "Temperature",
                              "Humidity", "partition", "offset + 9 AS offset").where("location_id = 2")
    assert len(hourly_filled(readings.unionByName(far)).selectExpr("filled").take(50)) == 50
