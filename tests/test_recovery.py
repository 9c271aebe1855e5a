"""Lenient reading of quarantined messages, and appending what was repaired once."""

from __future__ import annotations

import datetime as dt
import math

from meteolake.operators.recovery import append_new, repaired

SENT = dt.datetime(2026, 3, 1, 10, 5, 41)
GOOD = ('{"CityName": " Tunis", "Temperature": 1.5, "Humidity": 2, "RainIntensity": 0, "WindSpeed": 3, "WindDirection": 4, '
        '"CreationTime": "2026-03-01 09:00"}')
NINE = dt.datetime(2026, 3, 1, 9)
# Made-up messages and the temperature, time and origin of time that are read from them.
CASES = [
    (GOOD, (1.5, NINE, False)),
    (f" [ {GOOD} ] ", (1.5, NINE, False)),
    (f"[{GOOD}, {GOOD}]", None),
    (f"[[{GOOD}]]", None),
    ("[]", None),
    (GOOD + " x", None),
    (GOOD[:-3], None),
    (GOOD.replace("Temperature", "TEMPERATURE"), (1.5, NINE, False)),
    (GOOD.replace('"Temperature": 1.5', '"temperature": 7, "TEMPERATURE": 8, "Temperature": 9'), (9.0, NINE, False)),
    (GOOD.replace('"Temperature": 1.5', '"temperature": 7, "TEMPERATURE": 8'), (8.0, NINE, False)),
    (GOOD.replace("1.5", '" -1.5e1 "'), (-15.0, NINE, False)),
    (GOOD.replace("1.5", '"1.5 C"'), None),
    (GOOD.replace("1.5", '"1 5"'), None),
    (GOOD.replace("1.5", '"NaN"'), None),
    (GOOD.replace("1.5", "NaN"), (math.nan, NINE, False)),
    (GOOD.replace("1.5", "null"), None),
    (GOOD.replace("1.5", "true"), None),
    (GOOD.replace('"2026-03-01 09:00"', "null"), (1.5, dt.datetime(2026, 3, 1, 10, 5), True)),
    (GOOD.replace("2026-03-01 09:00", "yesterday"), (1.5, dt.datetime(2026, 3, 1, 10, 5), True)),
    (GOOD.replace("2026-03-01 09:00", "2026-03-01 09:00:30"), (1.5, dt.datetime(2026, 3, 1, 9, 0, 30), False)),
    (GOOD.replace('"2026-03-01 09:00"', "1772355600"), (1.5, NINE, False)),
    (GOOD.replace('"2026-03-01 09:00"', "9223372036854775807"), (1.5, dt.datetime(2026, 3, 1, 10, 5), True)),
    (GOOD.replace(" Tunis", " \\t"), None),
    (None, None),
]


def test_each_leniency(spark):
    rows = [(0, i, SENT, None if text is None else text.encode()) for i, (text, _) in enumerate(CASES)]
    rows.append((0, len(CASES), SENT, GOOD.encode().replace(b"Tunis", b"\xff")))
    held = spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp, value binary")
    found = {r.offset: r for r in repaired(held).collect()}
    for i, (_, expected) in enumerate(CASES):
        row = found.get(i)
        assert repr(row and (row.Temperature, row.CreationTime, row.time_from_broker)) == repr(expected), CASES[i]
    assert len(CASES) not in found and found[0].CityName == " Tunis"


def test_each_message_is_parsed_once_as_either_map(spark):
    held = spark.createDataFrame([], "partition int, offset long, timestamp timestamp, value binary")
    plan = repaired(held)._jdf.queryExecution().analyzed()
    optimized = spark._jsparkSession.sessionState().optimizer().execute(plan).toString()
    assert optimized.count("from_json") == 2


def test_append_adds_nothing_twice(spark, scratch):
    rows = spark.createDataFrame([(0, i, "x") for i in range(5)], "partition int, offset long, CityName string")
    for part in (rows.where("offset < 3"), rows, rows):
        append_new(part, f"{scratch}/clean")
    assert sorted(r.offset for r in spark.read.parquet(f"{scratch}/clean").collect()) == [0, 1, 2, 3, 4]
