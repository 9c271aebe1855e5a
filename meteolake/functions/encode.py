"""Encoding observations as JSON text: topic messages and exported records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meteolake.schema import MEASURES, MESSAGE_KEYS, MINUTE_FORMAT

# JSON writer options: every key written, nulls as null, minute times in UTC.
ENCODE_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": MINUTE_FORMAT, "timeZone": "UTC"}

# Spark's JSON writer quotes non-finite doubles ("NaN"); a reader would take
# them for strings. The measures are written as bare NaN / Infinity tokens.
_QUOTED_NON_FINITE = r'"(' + "|".join(MEASURES) + r')":"(NaN|Infinity|-Infinity)"'


def json_object(keys: list[str]) -> Column:
    """The text of one JSON object holding ``keys`` in order, nulls included."""
    text = F.to_json(F.struct(*[F.col(k) for k in keys]), ENCODE_OPTIONS)
    return F.regexp_replace(text, _QUOTED_NON_FINITE, '"$1":$2')


def message_value(keys: list[str] | None = None) -> Column:
    """UTF-8 JSON bytes of one object holding the observation keys, in message order."""
    return json_object(keys or MESSAGE_KEYS).cast("binary")


def unkeyed() -> Column:
    """A NULL message key: observations are published without keys."""
    return F.lit(None).cast("binary")
