"""Normalization of request terms and city names (JVM-side expressions)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space in the Unicode sense, as Python's str.strip removes it.
_SPACE = r"(?U)^\s+|\s+$"


def strip(text: Column) -> Column:
    """Remove surrounding white space (Unicode-aware)."""
    return F.regexp_replace(text, _SPACE, "")


def term_key(location: Column) -> Column:
    """A request term compared without surrounding white space or letter case."""
    return F.lower(strip(location))


def name_key(name: Column) -> Column:
    """City-name match key: Unicode NFC form, no surrounding space, case-folded.

    Plain ASCII names only need trimming and lower-casing. Other names go
    through ICU (bundled with Spark): canonical composition (NFC), then full
    Unicode case folding, so composed and decomposed accents, letter case
    and spacing variants of one name share a key. Everything runs in the JVM.
    """
    stripped = strip(name)
    icu = F.call_function(
        "java_method",
        F.lit("com.ibm.icu.lang.UCharacter"),
        F.lit("foldCase"),
        F.call_function(
            "java_method",
            F.lit("com.ibm.icu.text.Normalizer"),
            F.lit("compose"),
            stripped,
            F.lit(False),
        ),
        F.lit(True),
    )
    return (
        F.when(name.isNull(), F.lit(None).cast("string"))
        .when(name.rlike(r"^[\x00-\x7F]*$"), F.lower(stripped))
        .otherwise(icu)
    )
