"""Shared building blocks of the jobs: session settings and city readings."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.config import use_recommended_settings
from meteolake.functions.decode import with_decoded
from meteolake.operators.registry import resolve
from meteolake.schema import MEASURES
from meteolake.sources import tables


def job(fn):
    """Mark a function of (spark, data folder) as a job: UTC, adaptive execution.

    Settings are applied before the plan is built, so every time expression
    is resolved in UTC.
    """

    @functools.wraps(fn)
    def run(spark: SparkSession, data_dir: str, *args, **kwargs) -> DataFrame:
        use_recommended_settings(spark)
        return fn(spark, data_dir, *args, **kwargs)

    return run


def decoded_topic(spark: SparkSession, data_dir: str, with_time: bool = False) -> DataFrame:
    """Decoded topic rows with their position (and broker time if asked)."""
    keep = ["partition", "offset"] + (["timestamp"] if with_time else [])
    return with_decoded(tables.messages(spark, data_dir, *keep, "value"), "value", keep)


def city_readings(spark: SparkSession, data_dir: str, with_time: bool = False) -> DataFrame:
    """Decoded readings resolved to a registered place, with a known time.

    Columns: partition, offset, [timestamp], location_id, city_name,
    country_code, term, CityName (as decoded), the five measures and
    CreationTime (seconds kept). Repeated messages stay separate readings.
    """
    decoded = decoded_topic(spark, data_dir, with_time).where(F.col("CreationTime").isNotNull())
    locs = tables.locations(spark, data_dir, "location_id", "location", "city_name",
                            "country_code", "added_at")
    resolved = resolve(decoded, locs, how="inner")
    keep = ["partition", "offset"] + (["timestamp"] if with_time else [])
    return resolved.select(*keep, "location_id", "city_name", "country_code", "term",
                           "CityName", *MEASURES, "CreationTime")


def clean(col: str) -> F.Column:
    """The column with NaN turned into NULL, so aggregates leave both out."""
    return F.when(~F.isnan(F.col(col)), F.col(col))


def usable(col: str) -> F.Column:
    """Neither NULL nor NaN."""
    return F.col(col).isNotNull() & ~F.isnan(F.col(col))
