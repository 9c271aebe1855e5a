"""The observation topic: stream readers and writers for two transports.

``kafka`` reads and writes a Kafka topic through Spark's Kafka connector.
``files`` uses a folder of Parquet files holding the same record columns a
Kafka reader yields (key, value, topic, partition, offset, timestamp,
timestampType), which is how landed topic archives are kept and how the
jobs are exercised without a broker.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.schema import MESSAGE_RECORD


@dataclass
class Transport:
    """Where topic records live.

    kind: ``files`` or ``kafka``.
    path: folder of record files (``files``).
    glob: optional file-name filter inside ``path`` (``files``).
    servers, topic: broker list and topic name (``kafka``).
    partitions: how many partitions the topic has (``kafka``). Kafka takes
        starting offsets for all partitions or none; without the number, a replay
        reads from the earliest record and drops what lies before its start.
    max_per_trigger: records (kafka) or files (files) per micro-batch.
    spread: split each micro-batch over all cores. Kafka does it by splitting
        offset ranges (no shuffle); a folder of few large files needs a
        round-robin exchange, so it is only worth it when files are few.
    """

    kind: str = "files"
    path: str | None = None
    glob: str | None = None
    servers: str | None = None
    topic: str = "obs-feed"
    partitions: int | None = None
    max_per_trigger: int | None = None
    spread: bool = False
    options: dict = field(default_factory=dict)


def files(path: str, glob: str | None = None, max_files: int | None = None, spread: bool = False) -> Transport:
    """A folder of Parquet record files."""
    return Transport(kind="files", path=path, glob=glob, max_per_trigger=max_files, spread=spread)


def kafka(servers: str, topic: str, max_offsets: int | None = None, partitions: int | None = None) -> Transport:
    """A Kafka topic."""
    return Transport(kind="kafka", servers=servers, topic=topic, max_per_trigger=max_offsets, partitions=partitions)


def starting_offsets(transport: Transport, starts: dict[int, int] | None) -> str:
    """Kafka's ``startingOffsets``: the given offsets and earliest (-2) for the other partitions."""
    if not starts or not transport.partitions:
        return "earliest"
    parts = sorted({*range(transport.partitions), *starts})
    return json.dumps({transport.topic: {str(p): int(starts.get(p, -2)) for p in parts}})


def from_starts(records: DataFrame, starts: dict[int, int] | None) -> DataFrame:
    """Records at or above the start of their partition; partitions not named keep all."""
    if not starts:
        return records
    first = F.create_map(*[x for p, o in starts.items() for x in (F.lit(p), F.lit(o))])
    return records.where(F.col("offset") >= F.coalesce(first[F.col("partition")], F.lit(-1)))


def read_stream(spark: SparkSession, transport: Transport, starts: dict[int, int] | None = None) -> DataFrame:
    """Topic records as a streaming DataFrame, from the earliest offset.

    ``starts`` maps partitions to the first offset to read; partitions not
    named start at their earliest record.
    """
    if transport.kind == "kafka":
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", transport.servers)
            .option("subscribe", transport.topic)
            .option("startingOffsets", starting_offsets(transport, starts))
            .option("failOnDataLoss", "true")
        )
        if transport.max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", transport.max_per_trigger)
        if transport.spread:
            reader = reader.option("minPartitions", spark.sparkContext.defaultParallelism)
        for k, v in transport.options.items():
            reader = reader.option(k, v)
        return from_starts(reader.load(), starts)
    reader = spark.readStream.schema(MESSAGE_RECORD)
    if transport.glob:
        reader = reader.option("pathGlobFilter", transport.glob)
    if transport.max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", transport.max_per_trigger)
    records = reader.parquet(transport.path)
    if transport.spread:
        records = records.repartition(spark.sparkContext.defaultParallelism)
    return from_starts(records, starts)


def read_batch(spark: SparkSession, transport: Transport) -> DataFrame:
    """Topic records as a batch DataFrame (the whole retained topic)."""
    if transport.kind == "kafka":
        return (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", transport.servers)
            .option("subscribe", transport.topic)
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
            .load()
        )
    reader = spark.read.schema(MESSAGE_RECORD)
    if transport.glob:
        reader = reader.option("pathGlobFilter", transport.glob)
    return reader.parquet(transport.path)


def write_batch(messages: DataFrame, transport: Transport) -> None:
    """Publish (key, value) rows: to Kafka, or appended to a record folder.

    For the folder transport the written records carry only key and value;
    positions are assigned by a broker, not by the producer.
    """
    if transport.kind == "kafka":
        (
            messages.select("key", "value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", transport.servers)
            .option("topic", transport.topic)
            .save()
        )
        return
    messages.write.mode("append").parquet(transport.path)
