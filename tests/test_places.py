"""Registry winners, request terms and city-name resolution."""

from __future__ import annotations

import datetime as dt
import unicodedata

from pyspark.sql import functions as F

from meteolake.functions.names import name_key
from meteolake.operators.registry import label_by_term, registry_current, resolve

T0 = dt.datetime(2026, 3, 1)

LOC_SCHEMA = (
    "location_id BIGINT, location STRING, city_name STRING, country_code STRING, active BOOLEAN, "
    "added_at TIMESTAMP"
)


def registry(spark):
    # Made-up registry: a term listed again later (renamed, padded, upper case).
    rows = [
        (1, "tunis", "Tunis", "TN", True, T0),
        (2, " TUNIS ", "Tunis Centre", "TN", False, T0 + dt.timedelta(days=1)),
        (3, "sfax", " Sfax ", None, True, T0),
        (4, "rube", "Rubébopel", "XX", True, T0),
        (5, "rube-2", "RUBÉBOPEL", "YY", True, T0),
    ]
    return spark.createDataFrame(rows, LOC_SCHEMA)


def test_name_key_matches_python_casefold(spark):
    names = ["Rubébopel", "Rubébopel", "  STRASSEß ", "İstanbul", "ǅemal", "ﬁne", "\xa0x ", "Sfax", None]
    got = spark.createDataFrame([(n,) for n in names], "n string").select(name_key(F.col("n")).alias("k")).collect()
    want = [None if n is None else unicodedata.normalize("NFC", n).strip().casefold() for n in names]
    assert [r.k for r in got] == want


def test_registry_current_newest_wins(spark):
    rows = {r.location: r for r in registry_current(registry(spark)).collect()}
    assert rows["tunis"].location_id == 2 and rows["tunis"].versions == 2
    assert rows["tunis"].city_name == "Tunis Centre" and rows["tunis"].active is False
    assert rows["sfax"].city_name == "Sfax"


def test_label_by_term_ignores_case_and_spaces(spark):
    polls = spark.createDataFrame([(10, "  Tunis"), (11, "SFAX"), (12, "nowhere")], "response_id BIGINT, location STRING")
    got = {r.response_id: (r.location_id, r.CityName) for r in label_by_term(polls, registry(spark)).collect()}
    assert got == {10: (2, "Tunis Centre"), 11: (3, "Sfax"), 12: (None, None)}


def test_resolve_spelling_variants(spark):
    decoded = spark.createDataFrame(
        [("Rubébopel",), (" rubébopel ",), ("RUBÉBOPEL",), ("sfax",), ("Nowhere",), (None,)], "CityName STRING"
    )
    got = [(r.CityName, r.location_id) for r in resolve(decoded, registry(spark)).collect()]
    # Both registry rows named Rubébopel share one key; the higher id wins the tie on added_at.
    assert got == [("Rubébopel", 5), (" rubébopel ", 5), ("RUBÉBOPEL", 5), ("sfax", 3), ("Nowhere", None), (None, None)]


def test_unresolved_and_variants_partition_the_named_messages(spark, sf0001):
    from meteolake.plans import collection

    unresolved = collection.unresolved_city_names(spark, sf0001)
    variants = collection.city_name_variants(spark, sf0001)
    resolved = collection.resolve_city_names(spark, sf0001)
    named = resolved.where("raw_city IS NOT NULL")
    missing = unresolved.agg(F.sum("messages")).first()[0] or 0
    assert missing + variants.agg(F.sum("messages")).first()[0] == named.count()
    assert missing == named.where("location_id IS NULL").count()
    per_place = {r.location_id: r["sum(messages)"] for r in variants.groupBy("location_id").agg(F.sum("messages")).collect()}
    counts = {r.location_id: r["count"] for r in named.where("location_id IS NOT NULL").groupBy("location_id").count().collect()}
    assert per_place == counts
