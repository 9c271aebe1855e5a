"""Provider responses: validation, extraction, labelling, collection, encoding."""

from __future__ import annotations

import datetime as dt
import json
import math

from meteolake.functions.encode import message_value
from meteolake.operators import responses as resp

T0 = dt.datetime(2026, 3, 1, 10, 0, 41)
GOOD = '{"data": {"values": {"temperature": 18.5, "humidity": 62, "windSpeed": 3.4, "windDirection": 270.0, "rainIntensity": 0}}}'
SCHEMA = "response_id BIGINT, location STRING, requested_at TIMESTAMP, received_at TIMESTAMP, status INT, body STRING"


def polls(spark, bodies):
    rows = [(i, "tunis", T0, T0, 200, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, SCHEMA)


def test_missing_keys(spark):
    # Made-up provider bodies, good and broken.
    bodies = [
        GOOD,
        GOOD.replace('"humidity": 62', '"humidity": null'),
        GOOD.replace('"humidity": 62, ', ""),
        '{"code": 429}',
        "<html>",
        None,
        GOOD + " trailing",
        '{"data": {"values": [1, 2]}}',
        GOOD.replace('"temperature"', '"Temperature"'),
    ]
    got = [(r.valid, r.missing) for r in resp.with_missing(polls(spark, bodies)).orderBy("response_id").collect()]
    everything = ["temperature", "humidity", "windSpeed", "windDirection", "rainIntensity"]
    assert got == [
        (True, []),
        (True, []),
        (False, ["humidity"]),
        (False, everything),
        (False, everything),
        (False, everything),
        (False, everything),
        (False, everything),
        (False, ["temperature"]),
    ]


def test_measurements_numbers_only(spark):
    bodies = [GOOD, GOOD.replace("18.5", '"18.5"').replace("62", "null"), "junk"]
    rows = resp.with_measurements(polls(spark, bodies)).orderBy("response_id").collect()
    assert (rows[0].Temperature, rows[0].Humidity, rows[0].RainIntensity) == (18.5, 62.0, 0.0)
    assert rows[1].Temperature is None and rows[1].Humidity is None and rows[1].WindSpeed == 3.4
    assert rows[2].Temperature is None and rows[2].WindDirection is None


def test_collect_labels_from_registry_and_stamps_minute(spark):
    registry = spark.createDataFrame(
        [(7, " Tunis ", "Tunis Display ", "TN", True, T0)],
        "location_id BIGINT, location STRING, city_name STRING, country_code STRING, active BOOLEAN, added_at TIMESTAMP",
    )
    landed = polls(spark, [GOOD, '{"code": 429}']).union(polls(spark, [GOOD]))
    landed = landed.union(spark.createDataFrame([(9, "unknown", T0, T0, 200, GOOD)], SCHEMA))
    rows = resp.collect_observations(landed, registry).collect()
    assert len(rows) == 1
    assert rows[0].CityName == "Tunis Display" and rows[0].CreationTime == dt.datetime(2026, 3, 1, 10, 0)


def test_non_finite_measures_are_bare_tokens(spark):
    df = spark.createDataFrame(
        [("NaN", float("nan"), float("inf"), float("-inf"), 1.0, None, dt.datetime(2026, 3, 1))],
        "CityName STRING, Temperature DOUBLE, Humidity DOUBLE, RainIntensity DOUBLE, "
        "WindSpeed DOUBLE, WindDirection DOUBLE, CreationTime TIMESTAMP",
    )
    text = bytes(df.select(message_value().alias("v")).first().v).decode()
    obj = json.loads(text)
    assert obj["CityName"] == "NaN" and obj["WindDirection"] is None
    assert math.isnan(obj["Temperature"]) and obj["Humidity"] == float("inf") and obj["RainIntensity"] == float("-inf")


def test_bodies_with_trailing_text_or_quoted_words(spark):
    # Made-up bodies: one closes the parser's wrapper early, one quotes a non-number.
    good = '{"data": {"values": {"temperature": %s, "humidity": 1, "windSpeed": 1, "windDirection": 1, "rainIntensity": 0}}}'
    rows = polls(spark, [good % "2.5" + "] x", good % '"NaN"'])
    assert [r.valid for r in resp.with_missing(rows).orderBy("response_id").collect()] == [False, True]
    assert [(r.Temperature, r.Humidity) for r in resp.with_measurements(rows).orderBy("response_id").collect()] == [
        (None, None), (None, 1.0)]
