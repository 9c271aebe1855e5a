"""Jobs over landed provider responses and the location registry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.config import scratch_path
from meteolake.functions.decode import with_decoded
from meteolake.functions.names import term_key
from meteolake.operators import registry, responses as resp
from meteolake.operators.joins import write_checked
from meteolake.plans.common import decoded_topic, job
from meteolake.schema import FIELDS, RESPONSE_PATHS
from meteolake.sources import tables
from meteolake.sources.topic import files


@job
def location_registry_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current location list: one row per normalized request term."""
    return registry.registry_current(tables.locations(spark, data_dir)).select(
        "location", "location_id", "city_name", "country_code", "active", "added_at", "versions"
    )


@job
def label_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct response labelled with its registered place; the body is not read."""
    polls = resp.distinct_responses(tables.responses(spark, data_dir, "response_id", "location"))
    labelled = registry.label_by_term(polls, tables.locations(spark, data_dir))
    return labelled.select("response_id", "location_id", "CityName")


@job
def extract_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nested readings of each distinct response as named DOUBLE columns."""
    measured = resp.with_measurements(tables.responses(spark, data_dir, "response_id", "location", "body"))
    return resp.distinct_responses(measured.select("response_id", "location", *[name for _, name in RESPONSE_PATHS]))


@job
def validate_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each distinct response carries all five readings, and which are missing.

    Valid responses go on with their readings, rejects with what they lack, to an output each.
    """
    landed = tables.responses(spark, data_dir, "response_id", "location", "received_at", "body")
    checked = resp.distinct_responses(resp.with_measurements(resp.with_missing(landed)).drop("body"))
    return write_checked(checked, "responses").select("response_id", "valid", "missing")


@job
def collect_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid polls turned into labelled, minute-stamped observations, each published to a topic once.

    Rejected polls are written with their reason beside the accepted ones.
    """
    landed = tables.responses(spark, data_dir, "response_id", "location", "received_at", "body")
    judged = resp.distinct_responses(resp.judged_polls(landed, tables.locations(spark, data_dir)))
    kept = write_checked(judged.withColumn("valid", F.col("reason").isNull()), "observations").where("valid")
    resp.publish_observations(kept, files(scratch_path(spark, "published")))
    return kept.select("response_id", "CityName", *[name for _, name in RESPONSE_PATHS], "CreationTime")


def delivery(expected: DataFrame, found: DataFrame) -> DataFrame:
    """How each expected observation arrived among the ``found`` ones; both have response_id and the seven fields.

    Per id: whether it was expected, how many messages carry it, how many of
    these differ from the expected row (NULL equals NULL, NaN equals NaN, times
    by minute), and a status. Messages without an id share one row.
    """
    def minute(name: str) -> Column:
        return F.date_trunc("minute", name) if name == "CreationTime" else F.col(name)

    sent = expected.select("response_id", F.struct(*(minute(name).alias(name) for name in FIELDS)).alias("sent"))
    got = found.select("response_id", F.struct(*(minute(name).alias(name) for name in FIELDS)).alias("got"))
    traced = got.where("response_id IS NOT NULL").join(sent, "response_id", "full_outer").unionByName(
        got.where("response_id IS NULL"), allowMissingColumns=True)
    differs = F.col("sent").isNotNull() & F.col("got").isNotNull() & ~F.col("sent").eqNullSafe(F.col("got"))
    status = (F.when(~F.col("expected"), "unexpected").when(F.col("messages") == 0, "missing")
              .when(F.col("altered") > 0, "altered").when(F.col("messages") > 1, "repeated").otherwise("delivered"))
    return traced.groupBy("response_id").agg(
        F.bool_or(F.col("sent").isNotNull()).alias("expected"), F.count("got").alias("messages"),
        F.count_if(differs).alias("altered")).withColumn("status", status)


@job
def audit_poll_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every poll by its id from collection to the topic: lost, changed, repeated or delivered."""
    expected = resp.collect_observations(tables.responses(spark, data_dir), tables.locations(spark, data_dir))
    tracked = tables.read_table(spark, data_dir, "tracked_messages", "response_id", "value", parse=True)
    return delivery(expected, with_decoded(tracked, "value", ["response_id"]))


@job
def response_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily count of answers per HTTP status, with how many were usable."""
    landed = tables.responses(spark, data_dir, "response_id", "requested_at", "status", "body")
    checked = resp.distinct_responses(resp.with_missing(landed).drop("body", "missing"))
    return (
        checked.groupBy(F.to_date("requested_at").alias("day"), "status")
        .agg(F.count(F.lit(1)).alias("responses"), F.count_if("valid").alias("valid"))
    )


@job
def poll_latency_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily answer times per request term: mean, largest, and how many were late."""
    polls = resp.distinct_responses(
        tables.responses(spark, data_dir, "response_id", "location", "requested_at", "received_at")
    )
    latency = (F.unix_micros("received_at") - F.unix_micros("requested_at")) / F.lit(1e6)
    return (
        polls.select(
            term_key(F.col("location")).alias("term"),
            F.to_date("requested_at").alias("day"),
            latency.alias("latency"),
        )
        .groupBy("term", "day")
        .agg(
            F.count(F.lit(1)).alias("polls"),
            F.avg("latency").alias("latency_avg"),
            F.max("latency").alias("latency_max"),
            F.count_if(F.col("latency") > 600).alias("late"),
        )
    )


@job
def resolve_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic record's decoded city name mapped to its registered place."""
    decoded = decoded_topic(spark, data_dir).select("partition", "offset", "CityName")
    locs = tables.locations(spark, data_dir, "location_id", "location", "city_name",
                            "country_code", "added_at")
    resolved = registry.resolve(decoded, locs, how="left")
    return resolved.select(
        "partition", "offset", F.col("CityName").alias("raw_city"), "location_id", "city_name"
    )


@job
def unresolved_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded city names that match no registered place, with how many messages carry them.

    Tells the registry's keepers which names to add or map; NULL names are
    not listed.
    """
    decoded = decoded_topic(spark, data_dir, with_time=True).select("CityName", "timestamp")
    locs = tables.locations(spark, data_dir, "location_id", "location", "city_name", "country_code", "added_at")
    unmatched = registry.resolve(decoded.where(F.col("CityName").isNotNull()), locs, how="left").where(
        F.col("location_id").isNull()
    )
    return unmatched.groupBy("CityName").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


@job
def city_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw spelling of each registered place seen on the topic, with its message count."""
    decoded = decoded_topic(spark, data_dir).select("CityName").where(F.col("CityName").isNotNull())
    locs = tables.locations(spark, data_dir, "location_id", "location", "city_name", "country_code", "added_at")
    resolved = registry.resolve(decoded, locs, how="inner")
    return resolved.groupBy("location_id", "city_name", F.col("CityName").alias("spelling")).agg(
        F.count(F.lit(1)).alias("messages")
    )
