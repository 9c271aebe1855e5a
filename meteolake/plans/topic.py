"""Reports and quality gates over the raw topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteolake.config import scratch_path
from meteolake.functions.decode import (
    DECODE_OPTIONS,
    END_FIELD,
    is_blank,
    message_text,
    object_ok,
    strict_json_text,
    with_decoded,
    wrapped,
)
from meteolake.operators import recovery
from meteolake.operators.joins import write_checked, write_table
from meteolake.plans.common import job, usable
from meteolake.schema import FIELDS
from meteolake.sources import tables

# Forms in which a producer can write the observation time.
TIME_FORMS = ["minute", "seconds", "epoch", "other", "missing", "no_object"]


@job
def message_size_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, NULL values, bytes and largest message per UTC day of broker time."""
    records = tables.messages(spark, data_dir, "timestamp", "value")
    size = F.octet_length("value")
    return records.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.sum(size).cast("long").alias("bytes"),
        F.max(size).cast("long").alias("max_bytes"),
    )


@job
def topic_partition_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset range, record count and broker-time range of every topic partition."""
    records = tables.messages(spark, data_dir, "topic", "partition", "offset", "timestamp")
    return records.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("records"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )


def first_copies(records: DataFrame) -> DataFrame:
    """One row per distinct value (NULL values are one group): its first copy.

    Values are grouped by their SHA-256 digest, so the shuffle carries 32
    bytes per record instead of the message; partial aggregation keeps a
    value sent many times to one row per task.
    """
    first = F.min_by(F.struct("partition", "offset"), F.struct("timestamp", "partition", "offset"))
    return (
        records.groupBy(F.sha2(F.col("value"), 256).alias("_digest"))
        .agg(first.alias("f"), F.count(F.lit(1)).alias("copies"))
        .select("f.partition", "f.offset", "copies")
    )


@job
def dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first copy of every byte-identical message, with its number of copies."""
    return first_copies(tables.messages(spark, data_dir, "partition", "offset", "timestamp", "value"))


def classify(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decoded records with ``status`` ('ok' or 'quarantined') and one ``reason``, and the columns to ``keep``.

    Reasons, first applying wins: null_value, invalid_utf8, not_json_object,
    missing_fields (a NULL field, or a blank city; NaN counts as present).
    """
    raw_ok = F.is_valid_utf8(F.col("value").cast("string"))
    staged = records.withColumn("_utf8", raw_ok)
    decoded = with_decoded(staged, "value", ["partition", "offset", "value", *keep, "_utf8"], flags=True)
    missing_any = is_blank(F.col("CityName"))
    for name in FIELDS[1:]:
        missing_any = missing_any | F.col(name).isNull()
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(~F.col("_utf8"), F.lit("invalid_utf8"))
        .when(~F.col("_is_object"), F.lit("not_json_object"))
        .when(missing_any, F.lit("missing_fields"))
    )
    return decoded.select(
        "partition", "offset", "value", *keep, *FIELDS,
        F.when(reason.isNull(), F.lit("ok")).otherwise(F.lit("quarantined")).alias("status"),
        reason.alias("reason"),
    )


def write_quarantine(classified: DataFrame, path: str) -> tuple[str, str]:
    """Write clean and quarantined records in one pass; return both table paths.

    The output is partitioned by ``status``: ``status=ok`` holds decoded
    observations, ``status=quarantined`` the raw value, topic position and
    reason. One pass over the topic fills both tables.
    """
    out = classified.select(
        "partition", "offset",
        *[F.when(F.col("status") == "ok", F.col(n)).alias(n) for n in FIELDS],
        F.when(F.col("status") != "ok", F.col("value")).alias("value"),
        "reason", "status",
    )
    out.write.mode("append").partitionBy("status").parquet(path)
    return f"{path}/status=ok", f"{path}/status=quarantined"


@job
def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the topic into a clean table and a quarantine table; report each record's verdict."""
    classified = classify(tables.messages(spark, data_dir, "partition", "offset", "value"))
    root = scratch_path(spark, "quarantine")
    write_quarantine(classified, root)
    return spark.read.parquet(root).select("partition", "offset", "status", "reason")


@job
def recover_quarantined_messages(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Return quarantined messages that can still be read to the clean table; report what was repaired.

    The clean table lies under ``root``. Running again with the same one
    appends only what it lacks.
    """
    root = root or scratch_path(spark, "recovered")
    records = tables.messages(spark, data_dir, "partition", "offset", "timestamp", "value")
    checked = write_table(classify(records, keep=("timestamp",)), "classified")
    clean, held = f"{root}/clean", checked.where("status = 'quarantined'")
    fixed = write_table(recovery.repaired(held), "repaired")
    recovery.append_new(checked.where("status = 'ok'").select("partition", "offset", *FIELDS)
                        .unionByName(fixed.drop("time_from_broker")), clean)
    held.select("partition", "offset", "timestamp", "value", "reason").join(
        fixed, ["partition", "offset"], "left_anti").write.mode("overwrite").parquet(scratch_path(spark, "quarantine"))
    return fixed


def with_missing_fields(decoded: DataFrame) -> DataFrame:
    """Add ``missing`` (NULL fields in schema order; blank city counts) and ``valid``."""
    flags = [
        F.when(is_blank(F.col(n)) if n == "CityName" else F.col(n).isNull(), F.lit(n))
        for n in FIELDS
    ]
    return decoded.withColumn("missing", F.array_compact(F.array(*flags))).withColumn(
        "valid", F.size("missing") == 0
    )


@job
def validate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every decoded record has all seven fields, naming the missing ones.

    Valid observations and rejects are written to an output each.
    """
    records = tables.messages(spark, data_dir, "partition", "offset", "value")
    decoded = with_decoded(records, "value", ["partition", "offset"])
    checked = write_checked(with_missing_fields(decoded), "observations")
    return checked.select("partition", "offset", "valid", "missing")


def split_observations(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid observations, rejects with their ``missing`` list)."""
    checked = with_missing_fields(decoded)
    return checked.where("valid").drop("valid", "missing"), checked.where("NOT valid").drop("valid")


@job
def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys outside the fixed schema, and schema keys that messages lack."""
    records = tables.messages(spark, data_dir, "value").where(
        F.is_valid_utf8(F.col("value").cast("string"))
    )
    decoded = with_decoded(records, "value", flags=True).where("_is_object")
    keys = F.array_distinct(F.json_object_keys(strict_json_text(F.col("_text"))))
    # Key lists are written once: both report parts read them.
    objects = write_table(decoded.select(F.coalesce(keys, F.array().cast("array<string>")).alias("keys")), "key-lists")
    schema_keys = F.array(*[F.lit(n) for n in FIELDS])
    lowered = [n.lower() for n in FIELDS]
    extra = (
        objects.select(F.explode(F.filter("keys", lambda k: ~F.array_contains(schema_keys, k))).alias("key"))
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("messages"))
        .select(
            F.lit("extra").alias("kind"), "key", "messages",
            F.lower("key").isin(lowered).alias("case_variant"),
        )
    )
    present = objects.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.array_contains("keys", n)).alias(n) for n in FIELDS],
    )
    absent = present.unpivot("_n", FIELDS, "key", "_present").select(
        F.lit("absent").alias("kind"), "key", (F.col("_n") - F.col("_present")).alias("messages"),
        F.lit(False).alias("case_variant"),
    )
    return extra.unionByName(absent)


@job
def time_format_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many records wrote the observation time in each form."""
    records = tables.messages(spark, data_dir, "value")
    text = message_text("value")
    as_text, as_long = (T.ArrayType(T.StructType([T.StructField("CreationTime", kind), END_FIELD]))
                        for kind in (T.StringType(), T.LongType()))
    staged = records.select(text.alias("_text")).select(
        "_text",
        F.from_json(wrapped(F.col("_text")), as_text, DECODE_OPTIONS).alias("_s"),
        F.from_json(wrapped(F.col("_text")), as_long, DECODE_OPTIONS).alias("_l"),
    )
    is_object = object_ok(F.col("_s"), F.col("_text"))
    raw = F.col("_s")[0]["CreationTime"]
    form = (
        F.when(~is_object, "no_object")
        .when(raw.isNull(), "missing")
        .when(F.col("_l")[0]["CreationTime"].isNotNull(), "epoch")
        .when(raw.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}\z"), "minute")
        .when(raw.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"), "seconds")
        .otherwise("other")
    )
    counts = staged.groupBy(form.alias("form")).agg(F.count(F.lit(1)).alias("messages"))
    forms = spark.createDataFrame([(f,) for f in TIME_FORMS], "form string")
    return forms.join(F.broadcast(counts), "form", "left").select(
        "form", F.coalesce("messages", F.lit(0)).cast("long").alias("messages")
    )


@job
def hottest_readings_topk(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten hottest single readings of the whole topic, ranked."""
    records = tables.messages(spark, data_dir, "partition", "offset", "value")
    decoded = with_decoded(records, "value", ["partition", "offset"]).where(usable("Temperature"))
    order = [
        F.col("Temperature").desc(),
        F.col("CreationTime").desc_nulls_last(),
        F.col("partition").asc(),
        F.col("offset").asc(),
    ]
    top = decoded.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "partition", "offset", "CityName", "Temperature", "CreationTime",
    )
