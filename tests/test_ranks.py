"""Ranks of daily means that are equal but for rounding."""

from __future__ import annotations

from pyspark.sql import functions as F

from meteolake.plans import stats


def test_equal_means_share_a_rank(spark, monkeypatch):
    # 0.1 + 0.2 + 0.3 differs from 0.3 + 0.2 + 0.1 in the last digit.
    rows = [(1, 0.6000000000000001 / 3), (2, 0.6 / 3), (3, 0.1)]
    monkeypatch.setattr(stats, "city_readings", lambda *_: None)
    monkeypatch.setattr(stats, "daily_summary", lambda _: spark.createDataFrame(
        rows, "location_id long, temp_avg double").withColumn("day", F.to_date(F.lit("2024-03-25"))))
    found = {r.location_id: r["rank"] for r in stats.daily_temperature_rank(spark, "").collect()}
    assert found == {1: 1, 2: 1, 3: 2}
