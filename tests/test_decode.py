"""Decoding topic records: permissive, per-field, exactly one JSON object."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from meteolake.functions.decode import strict_json_text
from meteolake.plans.topic import classify
from meteolake.schema import MESSAGE_RECORD

GOOD = (
    '{"CityName": "Tunis", "Temperature": 18.5, "Humidity": 62, "WindSpeed": 3.4, '
    '"WindDirection": 270.0, "RainIntensity": 0, "CreationTime": "2024-03-25 14:07"}'
)


def records(spark, values):
    """Topic records at partition 0, offsets 0.. holding the given values."""
    rows = []
    for i, v in enumerate(values):
        raw = v.encode("utf-8") if isinstance(v, str) else v
        rows.append((None, bytearray(raw) if raw is not None else None, "obs-feed", 0, i,
                     dt.datetime(2024, 3, 25, 14, 7), 0))
    return spark.createDataFrame(rows, MESSAGE_RECORD)


def test_quarantine_reasons_in_order(spark):
    # Made-up records covering each quarantine reason.
    values = [None, b'{"CityName": "\xff"}', "junk", '{"CityName": " "}', GOOD,
              GOOD.replace("18.5", "NaN")]
    out = classify(records(spark, values)).orderBy("offset").select("status", "reason").collect()
    assert [tuple(r) for r in out] == [
        ("quarantined", "null_value"),
        ("quarantined", "invalid_utf8"),
        ("quarantined", "not_json_object"),
        ("quarantined", "missing_fields"),
        ("ok", None),
        ("ok", None),
    ]


def test_keys_are_listed_whatever_the_spacing_before_nan(spark):
    text = '{"Temperature":' + " " * 50 + "NaN}"
    keys = spark.createDataFrame([(text,)], "t string").select(F.json_object_keys(strict_json_text(F.col("t"))))
    assert keys.first()[0] == ["Temperature"]
