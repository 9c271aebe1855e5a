"""The location registry: current rows per request term, and city-name resolution.

The registry is small next to the topic: its per-name and per-term tables
are counted and broadcast, so resolving readings is a map-side lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.functions.names import name_key, strip, term_key
from meteolake.operators.joins import lookup_join


def _newest_registration():
    """Winner among registry rows that compete for one term or name."""
    return F.struct("added_at", "location_id")


def registry_current(locations: DataFrame) -> DataFrame:
    """One row per normalized request term: the newest registration wins.

    Newest means latest ``added_at``, then highest ``location_id``.
    ``versions`` counts the registry rows sharing the term.
    """
    winner = F.max_by(
        F.struct(
            "location_id",
            strip(F.col("city_name")).alias("city_name"),
            "country_code",
            "active",
            "added_at",
        ),
        _newest_registration(),
    )
    return (
        locations.withColumn("location", term_key(F.col("location")))
        .groupBy("location")
        .agg(winner.alias("w"), F.count(F.lit(1)).alias("versions"))
        .select("location", "w.*", "versions")
    )


def registry_by_name(locations: DataFrame) -> DataFrame:
    """One row per city-name key: the newest registration carrying that name."""
    keyed = locations.select(
        name_key(F.col("city_name")).alias("_name_key"),
        "location_id",
        strip(F.col("city_name")).alias("city_name"),
        "country_code",
        term_key(F.col("location")).alias("term"),
        "added_at",
    )
    winner = F.max_by(
        F.struct("location_id", "city_name", "country_code", "term"), _newest_registration()
    )
    return keyed.groupBy("_name_key").agg(winner.alias("w")).select("_name_key", "w.*")


def resolve(decoded: DataFrame, locations: DataFrame, how: str = "left") -> DataFrame:
    """Attach ``location_id``, ``city_name``, ``country_code`` and ``term`` by city name.

    The name key is a JVM expression computed on each reading; the registry
    side (one row per key) is counted and broadcast when small, so readings
    are never shuffled for the lookup and a busy city costs nothing extra.
    ``how='inner'`` keeps only readings whose name matched a registered place.
    """
    keyed = decoded.withColumn("_name_key", name_key(F.col("CityName")))
    return lookup_join(keyed, registry_by_name(locations), "_name_key", how).drop("_name_key")


def label_by_term(responses: DataFrame, locations: DataFrame) -> DataFrame:
    """Attach the registered ``location_id`` and ``CityName`` of each response's term."""
    registry = registry_current(locations).select(
        F.col("location").alias("_term"), "location_id", F.col("city_name").alias("CityName")
    )
    keyed = responses.withColumn("_term", term_key(F.col("location")))
    return lookup_join(keyed, registry, "_term", "left").drop("_term")
