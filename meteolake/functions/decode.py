"""Column expressions that turn topic bytes into typed observations.

All of them are built-in Spark expressions, so decoding stays inside the JVM
and runs as a narrow projection: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteolake.schema import DECODE_TIME_FORMAT, FIELDS, MEASURES, observation_schema

# Options for parsing a message: strict time texts with optional seconds,
# read in UTC whatever the session's zone. Epoch integers are accepted by
# the JSON reader itself. Bare NaN stays a number.
DECODE_OPTIONS = {"timestampFormat": DECODE_TIME_FORMAT, "timeZone": "UTC", "allowSingleQuotes": "false"}

# Key of an object put behind a text before it is parsed. If the parser does
# not find it there, the text itself closed the wrapper.
END_KEY = "end of text"
END_FIELD = T.StructField(END_KEY, T.IntegerType())

# The JSON reader takes these words for numbers even in quotes.
QUOTED_NUMBER = r'"\s*:\s*"[+-]?(?:NaN|INF|Infinity)"'


def message_text(value: Column | str = "value") -> Column:
    """Message bytes as UTF-8 text; invalid byte sequences become U+FFFD."""
    col = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(col.cast("string"))


def strict_json_text(text: Column) -> Column:
    """The text with bare NaN/Infinity tokens replaced by 0.

    Spark's stricter JSON helpers (``json_object_keys``) reject the
    non-numeric numbers that the message parser accepts; this copy is only
    used to list keys.
    """
    needs = text.contains("NaN") | text.contains("Infinity")
    return F.when(needs, F.regexp_replace(text, r"([:,\[]\s*)(?:NaN|-?Infinity)", "$1 0")).otherwise(text)


def wrapped(text: Column) -> Column:
    """The text as the first of two elements of a JSON array; the second is the end mark."""
    return F.concat(F.lit("["), text, F.lit(f',{{"{END_KEY}":1}}]'))


def without_quoted_numbers(text: Column, keys: list[str]) -> Column:
    """The text with quoted NaN and Infinity under ``keys`` replaced by null."""
    quoted = f'"({"|".join(keys)}){QUOTED_NUMBER}'
    needs = text.contains('NaN"') | text.contains('INF"') | text.contains('Infinity"')
    return F.when(needs, F.regexp_replace(text, quoted, '"$1":null')).otherwise(text)


def parse_wrapped(text: Column, int_rain: bool = False) -> Column:
    """Parse the text, with an end mark behind it, into an array of observation structs.

    One parse answers two questions: the array holds one object and the end
    mark precisely when the text is one JSON object with nothing after it,
    and that object holds the fields, each converted on its own (a bad
    field gives NULL for that field only). A number given as city name keeps
    its text as written.
    """
    fields = observation_schema(int_rain)
    city = r'("CityName"\s*:\s*)(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)(?=\s*[,}])'
    exact = F.when(text.rlike(city), F.regexp_replace(text, city, '$1"$2"')).otherwise(text)
    return F.from_json(wrapped(without_quoted_numbers(exact, MEASURES)),
                       T.ArrayType(T.StructType([*fields.fields, END_FIELD])), DECODE_OPTIONS)


def object_ok(parsed: Column, text: Column) -> Column:
    """True when the parsed wrapper holds exactly one JSON object and the end mark."""
    return F.coalesce(
        (F.size(parsed) == F.lit(2)) & parsed[0].isNotNull() & (parsed[1][END_KEY] == 1) & text.rlike(r"^\s*\{"),
        F.lit(False),
    )


def with_decoded(df: DataFrame, value: str = "value", keep: list[str] | None = None,
                 int_rain: bool = False, flags: bool = False) -> DataFrame:
    """Select ``keep`` columns plus the seven decoded fields of ``value``.

    The parse sits in its own projection, and the fields are produced by a
    one-row ``inline`` generator on top of it. Predicates on decoded fields
    cannot be pushed below a generator, so Catalyst never rewrites a filter
    such as ``CreationTime IS NOT NULL`` into a second JSON parse near the
    scan: each message is parsed exactly once. With ``flags`` the result
    also carries ``_text`` (the UTF-8 text) and ``_is_object``.
    """
    keep = keep or []
    staged = (
        df.select(*keep, message_text(value).alias("_text"))
        .select(*keep, "_text", parse_wrapped(F.col("_text"), int_rain).alias("_parsed"))
        .select(*keep, "_text", "_parsed", object_ok(F.col("_parsed"), F.col("_text")).alias("_is_object"))
    )
    fields = [F.when(F.col("_is_object"), F.col("_parsed")[0][name]).alias(name) for name in FIELDS]
    extra = [F.col("_text"), F.col("_is_object")] if flags else []
    return staged.select(*keep, F.inline(F.array(F.struct(*fields, *extra))))


def stored_city(name: Column) -> Column:
    """City name as the headerless text history stores it.

    The text writer drops surrounding white space (control characters and
    spaces) and an empty field reads back as NULL.
    """
    trimmed = F.regexp_replace(name, r"^[\x00-\x20]+|[\x00-\x20]+$", "")
    return F.when(trimmed != F.lit(""), trimmed)


def stored_minute(ts: Column) -> Column:
    """Time as stored in the history: cut down to the minute."""
    return F.date_trunc("minute", ts)


def is_blank(text: Column) -> Column:
    """NULL, empty or only white space (Unicode white space included)."""
    return text.isNull() | (F.regexp_replace(text, r"(?U)^\s+|\s+$", "") == F.lit(""))
