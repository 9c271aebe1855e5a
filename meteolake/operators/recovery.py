"""Lenient reading of quarantined messages, whose content is still clear to a person.

A message is read as a map of its keys, each value with its JSON type, so the
rules can tell a quoted number from a plain one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.functions.decode import DECODE_OPTIONS, END_KEY, is_blank, wrapped
from meteolake.schema import DECODE_TIME_FORMAT, FIELDS, MEASURES
from meteolake.sources import fs

JSON_NUMBER = r"\A\s*-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?\s*\z"
ONLY_ELEMENT = r"(?s)\A\s*\[(.*)\]\s*\z"
#: Largest number of seconds that a time can hold.
LAST_SECOND = (2**63 - 1) // 1_000_000


def field(entries: str, name: str) -> Column:
    """The value of a key, ignoring letter case: the exact name first, then the first spelling by code point."""
    keys = F.filter(F.transform(entries, lambda e: e.key), lambda k: F.lower(k) == name.lower())
    chosen = F.when(F.array_contains(keys, name), F.lit(name)).otherwise(F.array_min(keys))
    return F.get(F.reverse(F.filter(F.col(entries), lambda e: e.key == chosen)), F.lit(0)).value


def number(value: str) -> Column:
    """A JSON number, or a string that holds nothing else."""
    kind, text = F.schema_of_variant(value), F.try_variant_get(value, "$", "string")
    plain = F.when(kind.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"), F.try_variant_get(value, "$", "double"))
    return plain.when((kind == "STRING") & text.rlike(JSON_NUMBER), F.trim(F.regexp_replace(text, r"\s", "")).cast("double"))


def moment(value: str) -> Column:
    """A time text in one of the known forms, or whole seconds since 1970."""
    kind, text = F.schema_of_variant(value), F.try_variant_get(value, "$", "string")
    seconds = F.try_variant_get(value, "$", "long")
    return F.when(kind == "STRING", F.try_to_timestamp(text, F.lit(DECODE_TIME_FORMAT))).when(
        (kind == "BIGINT") & seconds.between(-LAST_SECOND, LAST_SECOND), F.timestamp_seconds(seconds))


def computed_once(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Select columns behind a one-row generator.

    Later filters and projections then use the computed values; they would
    otherwise each take a copy of the expression, such as a JSON parse.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))


def repaired(held: DataFrame) -> DataFrame:
    """Observations that can be read from quarantined records (partition, offset, timestamp, value).

    An array holding exactly one object counts as that object, keys match
    without letter case, and quoted numbers count as numbers. A missing or
    unreadable time gives way to the broker's minute (``time_from_broker``).
    Records that still lack a field, or have a blank city, give no row.
    """
    text = F.regexp_replace(F.col("value").cast("string"), ONLY_ELEMENT, "$1")
    place = ["partition", "offset", "timestamp"]
    typed, plain = (F.from_json(wrapped(F.col("_text")), f"array<map<string,{kind}>>", DECODE_OPTIONS) for kind in ("variant", "string"))
    whole = (F.size("_typed") == 2) & F.map_contains_key(F.col("_typed")[1], END_KEY) & F.col("_text").rlike(r"\A\s*\{")
    texts = computed_once(held.where(F.is_valid_utf8(F.col("value").cast("string"))), *place, text.alias("_text"))
    parsed = computed_once(texts, *place, "_text", typed.alias("_typed"), plain.alias("_plain")).where(whole)
    opened = computed_once(parsed, *place, F.map_entries(F.col("_typed")[0]).alias("_typed"),
                           F.map_entries(F.col("_plain")[0]).alias("_plain"))
    values = computed_once(opened, *place, field("_plain", "CityName").alias("CityName"),
                           *(field("_typed", name).alias(name) for name in FIELDS[1:]))
    read = computed_once(values, *place, "CityName", *(number(name).alias(name) for name in MEASURES),
                         moment("CreationTime").alias("_time"))
    complete = ~is_blank(F.col("CityName"))
    for name in MEASURES:
        complete = complete & F.col(name).isNotNull()
    return read.where(complete).select(
        "partition", "offset", "CityName", *MEASURES,
        F.coalesce("_time", F.date_trunc("minute", "timestamp")).alias("CreationTime"),
        F.col("_time").isNull().alias("time_from_broker")).where("CreationTime IS NOT NULL")


def append_new(rows: DataFrame, path: str) -> None:
    """Append records to a clean table, but for those whose topic position it has already."""
    spark = rows.sparkSession
    if fs.exists(spark, path):
        there = spark.read.parquet(path).select("partition", "offset")
        rows = rows.join(there, ["partition", "offset"], "left_anti")
    rows.write.mode("append").parquet(path)
