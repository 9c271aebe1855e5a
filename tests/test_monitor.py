"""The whole monitor: reruns, polls landed later, and stops between and inside the stages."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import pytest

from meteolake.operators.responses import collect_observations
from meteolake.plans.streams import run_weather_monitor
from meteolake.schema import FIELDS
from meteolake.sources import tables
from meteolake.streaming import monitor

T0 = dt.datetime(2026, 3, 1, 10, 0, 41)


def body(temperature):
    """A made-up provider answer."""
    values = {"temperature": temperature, "humidity": None, "windSpeed": 3.5, "windDirection": 10, "rainIntensity": "wet"}
    return json.dumps({"data": {"values": values}})


def land(spark, folder, polls):
    """Land made-up polls (id, term, body) as one more file."""
    rows = [(i, term, T0, T0 + dt.timedelta(minutes=i), 200, text) for i, term, text in polls]
    spark.createDataFrame(rows, "response_id long, location string, requested_at timestamp, received_at timestamp, "
                          "status int, body string").coalesce(1).write.mode("append").parquet(f"{folder}/responses.parquet")


@pytest.fixture()
def landed(spark, scratch):
    spark.createDataFrame([(1, "tunis", " Tunis ", T0, "TN", True)], "location_id long, location string, city_name string, "
                          "added_at timestamp, country_code string, active boolean").write.parquet(f"{scratch}/locations.parquet")
    land(spark, scratch, [(1, "tunis", body(1.5)), (1, "tunis", body(1.5)), (2, " TUNIS", body(2)), (3, "nowhere", body(3)),
                          (4, "tunis", "<html>"), (5, None, None)])
    return scratch


def stored(df):
    return Counter((row["index"], row.CityName, row.Temperature, row.CreationTime.minute) for row in df.collect())


def test_reruns_and_later_polls(spark, landed):
    root = f"{landed}/monitor"
    first = {(2, "Tunis", 1.5, 1): 1, (1, "Tunis", 2.0, 2): 1}
    assert stored(run_weather_monitor(spark, landed, root)) == first
    assert stored(run_weather_monitor(spark, landed, root)) == first
    rejects = spark.read.parquet(f"{root}/rejects").orderBy("response_id").collect()
    assert [(r.response_id, r.reason) for r in rejects] == [
        (3, "unknown request term"), *((i, "missing temperature, humidity, windSpeed, windDirection, rainIntensity") for i in (4, 5))]
    land(spark, landed, [(2, " TUNIS", body(2)), (6, "tunis", body(6)), (7, "tunis", body(7)), (3, "nowhere", body(3))])
    assert stored(run_weather_monitor(spark, landed, root)) == {
        (None, "Tunis", 1.5, 1): 1, (3, "Tunis", 2.0, 2): 1, (2, "Tunis", 6.0, 6): 1, (1, "Tunis", 7.0, 7): 1}


def test_stops_lose_and_double_nothing(spark, landed, monkeypatch):
    root = f"{landed}/monitor"
    locations = tables.locations(spark, landed)
    # Stopped after publishing, then after storing but before that is in the checkpoint.
    monitor.finish(monitor.start_publishing(tables.stream_table(spark, landed, "responses"), locations, root))
    monitor.store_topic(spark, root)
    commits = f"{root}/checkpoints/ingest/history/commits"
    for name in os.listdir(commits):
        if name.lstrip(".").startswith("0"):
            os.remove(f"{commits}/{name}")
    land(spark, landed, [(6, "tunis", body(6))])
    rows = run_weather_monitor(spark, landed, root).select(*FIELDS)
    expected = collect_observations(tables.responses(spark, landed), locations).select(*FIELDS)
    assert Counter(map(tuple, rows.collect())) == Counter(map(tuple, expected.collect()))


def test_no_polls_yet(spark, landed):
    empty = f"{landed}/empty"
    land(spark, empty, [])
    tables.locations(spark, landed).write.parquet(f"{empty}/locations.parquet")
    assert run_weather_monitor(spark, empty).count() == 0
