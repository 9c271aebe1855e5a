"""Provider responses: extraction, validation, labelling and collection.

A landed response keeps the whole provider body as text. Bodies are parsed
where they are read; landed copies are removed and terms are looked up on
the few columns that parsing leaves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteolake.functions.decode import DECODE_OPTIONS, END_FIELD, object_ok, without_quoted_numbers, wrapped
from meteolake.functions.encode import message_value, unkeyed
from meteolake.operators.registry import label_by_term
from meteolake.schema import RESPONSE_PATHS
from meteolake.sources.topic import Transport, write_batch

# The five keys required under data.values, in the provider's order.
REQUIRED_KEYS = [path for path, _ in RESPONSE_PATHS]


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per ``response_id``; landed copies are identical rows."""
    return responses.dropDuplicates(["response_id"])


def _values_schema(value_type: T.DataType) -> T.ArrayType:
    values = (
        T.MapType(T.StringType(), T.StringType())
        if value_type is None
        else T.StructType([T.StructField(path, value_type) for path in REQUIRED_KEYS])
    )
    return T.ArrayType(
        T.StructType([T.StructField("data", T.StructType([T.StructField("values", values)])), END_FIELD])
    )


def with_measurements(responses: DataFrame, body: str = "body") -> DataFrame:
    """Add the five readings under ``data.values`` as DOUBLE columns.

    A JSON number gives its value; null, an absent key, a string or any
    other type gives NULL; a body that is not exactly one JSON object gives
    five NULLs.
    """
    parsed = F.from_json(wrapped(without_quoted_numbers(F.col(body), REQUIRED_KEYS)),
                         _values_schema(T.DoubleType()), DECODE_OPTIONS)
    staged = responses.withColumn("_m", parsed)
    ok = object_ok(F.col("_m"), F.col(body))
    cols = [
        F.when(ok, F.col("_m")[0]["data"]["values"][path]).alias(name)
        for path, name in RESPONSE_PATHS
    ]
    return staged.select(*[c for c in responses.columns], *cols)


def with_missing(responses: DataFrame, body: str = "body") -> DataFrame:
    """Add ``missing`` (required keys absent from ``data.values``) and ``valid``.

    A key holding null, or a value of any type, counts as present. When the
    body is NULL, not one JSON object, or has no object at ``data.values``,
    all five keys are missing.
    """
    parsed = F.from_json(wrapped(F.col(body)), _values_schema(None), DECODE_OPTIONS)
    staged = responses.withColumn("_v", parsed)
    keys = F.when(object_ok(F.col("_v"), F.col(body)), F.map_keys(F.col("_v")[0]["data"]["values"]))
    present = F.coalesce(keys, F.array().cast("array<string>"))
    required = F.array(*[F.lit(k) for k in REQUIRED_KEYS])
    missing = F.filter(required, lambda k: ~F.array_contains(present, k))
    return staged.select(*responses.columns, missing.alias("missing")).withColumn(
        "valid", F.size("missing") == 0
    )


def judged_polls(responses: DataFrame, locations: DataFrame) -> DataFrame:
    """Each landed response as a labelled, minute-stamped observation, or with the ``reason`` for rejecting it.

    A response is rejected for missing readings, which the reason names, or
    for a request term that is not registered. The city name comes from the
    registry, never the body. Works row by row, so ``responses`` may be a stream.
    """
    polls = responses.select("response_id", "location", "received_at", "body")
    checked = with_measurements(with_missing(polls)).drop("body")
    reason = (F.when(~F.col("valid"), F.concat(F.lit("missing "), F.concat_ws(", ", "missing")))
              .when(F.col("location_id").isNull(), F.lit("unknown request term")))
    return label_by_term(checked, locations).select(
        "response_id",
        "location",
        "location_id",
        "CityName",
        *[name for _, name in RESPONSE_PATHS],
        F.date_trunc("minute", "received_at").alias("CreationTime"),
        "received_at",
        reason.alias("reason"),
    )


def collect_observations(responses: DataFrame, locations: DataFrame) -> DataFrame:
    """Valid, labelled, minute-stamped observations: one per distinct valid poll."""
    accepted = judged_polls(responses, locations).where("reason IS NULL").drop("location", "received_at", "reason")
    return distinct_responses(accepted)


def publish_observations(observations: DataFrame, transport: Transport) -> None:
    """Publish collected observations to the topic as unkeyed UTF-8 JSON messages.

    Every key is written, nulls included, with the time as minute text;
    one message per observation row (a poll landed twice was collected once).
    """
    write_batch(observations.select(unkeyed().alias("key"), message_value().alias("value")), transport)
