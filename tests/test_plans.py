"""Plan shapes the jobs rely on to scale."""

from __future__ import annotations

import datetime as dt

from meteolake.operators.sequence import with_chunks
from meteolake.plans import stats, topic


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_city_statistics_parse_once_and_broadcast_the_registry(spark, sf0001):
    text = plan(stats.hourly_city_stats(spark, sf0001))
    assert text.count("from_json") == 1
    assert "BroadcastHashJoin" in text
    assert "CartesianProduct" not in text and "SortMergeJoin" not in text


def test_aggregations_are_partial_before_the_shuffle(spark, sf0001):
    text = plan(stats.daily_city_summary(spark, sf0001))
    assert "partial_" in text


def test_duplicate_groups_shuffle_digests_not_messages(spark, sf0001):
    text = plan(topic.dedup_messages(spark, sf0001))
    assert "sha2" in text and "partial_min_by" in text


def test_busy_place_is_cut_into_many_chunks(spark):
    t0 = dt.datetime(2026, 3, 1)
    # Made-up readings: place 1 reports every minute, place 2 once a day.
    rows = [(1, t0 + dt.timedelta(minutes=i)) for i in range(2000)] + [(2, t0 + dt.timedelta(days=i)) for i in range(5)]
    df = spark.createDataFrame(rows, "location_id BIGINT, CreationTime TIMESTAMP")
    chunks = with_chunks(df, "location_id", "CreationTime", target=100)
    sizes = chunks.groupBy("location_id", "_chunk").count()
    busy = sizes.where("location_id = 1").collect()
    assert len(busy) >= 15 and max(r["count"] for r in busy) <= 150
    assert sizes.where("location_id = 2").count() == 1
