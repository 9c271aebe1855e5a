"""Replays from chosen offsets."""

from __future__ import annotations

import json

from meteolake.sources.topic import from_starts, kafka, starting_offsets


def test_kafka_gets_an_offset_for_every_partition_or_none():
    assert json.loads(starting_offsets(kafka("b:1", "t", partitions=3), {1: 40})) == {"t": {"0": -2, "1": 40, "2": -2}}
    assert starting_offsets(kafka("b:1", "t"), {1: 40}) == "earliest"
    assert starting_offsets(kafka("b:1", "t", partitions=3), None) == "earliest"


def test_partitions_without_a_start_keep_all_records(spark):
    records = spark.createDataFrame([(0, 1), (1, 39), (1, 40)], "partition INT, offset BIGINT")
    assert sorted(map(tuple, from_starts(records, {1: 40}).collect())) == [(0, 1), (1, 40)]
