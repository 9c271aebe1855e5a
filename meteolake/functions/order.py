"""Total orders used by the serving views."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meteolake.schema import FIELDS


def newest(time_col: str = "CreationTime", others: list[str] | None = None) -> list[Column]:
    """The NEWEST order: time descending with NULL last, then the other
    fields in schema order ascending with NULL last.

    Spark compares strings by UTF-8 bytes, which is code-point order, and
    sorts NaN above every number, so the order is total up to rows that are
    equal in every column.
    """
    rest = [c for c in FIELDS if c != time_col] if others is None else others
    return [F.col(time_col).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in rest]


def reading_order(time_col: str = "CreationTime") -> list[Column]:
    """Order of readings within a place: time, then topic position."""
    return [F.col(time_col).asc(), F.col("partition").asc(), F.col("offset").asc()]
