"""Readers for the landed tables: topic records, responses, registry, history lines."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from meteolake.sources import fs


def has_few_splits(df: DataFrame) -> bool:
    """Whether a table is read in fewer input splits than the session has cores."""
    return df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism


def spread(df: DataFrame) -> DataFrame:
    """Spread a table held in fewer input splits than the session has cores.

    Row-wise work on the topic (JSON decoding) is CPU-bound; a small table
    stored as a single row group would otherwise be decoded by one task.
    Tables with at least as many splits as cores, as every large input has,
    are returned unchanged, so this never adds a shuffle at scale.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism) if has_few_splits(df) else df


def read_table(spark: SparkSession, data_dir: str, name: str, *columns: str, parse: bool = False) -> DataFrame:
    """Read one Parquet table of a data folder, selecting only the needed columns.

    Selecting up front keeps the scan's ReadSchema minimal; Catalyst pushes
    later filters down into the same scan. Tables whose rows are parsed
    (``parse``) are spread over the cores when they have few splits.
    """
    df = spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
    df = df.select(*columns) if columns else df
    return spread(df) if parse else df


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table as a stream of its files, spread over the cores; files landed later follow."""
    path = os.path.join(data_dir, f"{name}.parquet")
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if not fs.is_dir(spark, path):
        reader, path = reader.option("pathGlobFilter", f"{name}.parquet"), data_dir
    return reader.parquet(path).repartition(spark.sparkContext.defaultParallelism)


def messages(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Topic records (key, value, topic, partition, offset, timestamp, timestampType)."""
    return read_table(spark, data_dir, "messages", *columns, parse=True)


def responses(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Landed provider responses, one row per poll plus landed copies."""
    return read_table(spark, data_dir, "responses", *columns, parse=True)


def locations(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The location registry."""
    return read_table(spark, data_dir, "locations", *columns)


def history_lines(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """An archived history folder, one row per text line."""
    return read_table(spark, data_dir, "history_lines", *columns, parse=True)


def view_requests(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Dashboard refresh requests, one row per refresh plus logged copies."""
    return read_table(spark, data_dir, "view_requests", *columns)
