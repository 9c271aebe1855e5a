r"""Chat transcripts as training windows of bounded length, with a loss mask.

A turn is written as ``<|role|>text<|end|>`` and a line break. Inside roles and
texts, ``\`` becomes ``\\`` and ``|`` becomes ``\|``, so no text can close its turn or
open another, and reading back restores every text exactly.

Prefix sums of turn sizes cut a conversation into spans of whole turns.
Each window holds the conversation's system turn, a limited stretch of the
turns before the span, and the span. Only assistant texts of the span itself
are under the loss mask, so a target repeated as history is masked out.

Everything is a DataFrame operation, and a long conversation is spread over
tasks until its windows are assembled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.llm.common import WORD, with_prefix_sum, written

#: Sizes are in words; a turn's markers count as three.
BUDGET = 2048
HISTORY = 256
SYSTEM = 256
MARKERS = 3
TARGET = "assistant"
#: Turns of a conversation are summed in runs of this many.
RUN = 256


def escaped(text: Column) -> Column:
    """A text without control strings; NULL counts as empty."""
    return F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\")), F.lit("|"), F.lit("\\|"))


def restored(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def rendered(role: Column, text: Column) -> Column:
    """One turn in the template, in three parts, of which the second may be a target."""
    return F.struct(F.concat(F.lit("<|"), escaped(role), F.lit("|>")).alias("before"), escaped(text).alias("text"))


END = "<|end|>\n"
#: What opens a turn. The possessive repeat reads roles of any length without recursion.
HEAD = r"(?s)^<\|((?:[^|\\]|\\.)*+)\|>"


def windows(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY, system: int = SYSTEM) -> DataFrame:
    """Format the rows of ``turns`` (conv_id, turn, role, text) as windows of about ``budget`` words.

    Returns conv_id, start (words before the span), context (number of
    repeated turns at the window's beginning), formatted, and loss: the
    places (start from 1, length) of the target texts in it. Turns are taken in
    order of turn, role and text, NULL last, and repeated rows are turns of
    their own. A NULL role or text counts as empty; NULL conversations are one
    conversation. A window exceeds the budget only for a single longer turn,
    or for a system turn of more than ``system`` words. Other columns are ignored.
    """
    span = (budget - history - system) // 2
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)) + MARKERS
    order = [F.col(c).asc_nulls_last() for c in ("turn", "role", "text")]
    rows = written(with_prefix_sum(
        turns.select(F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("key"), "conv_id", "turn", "role", "text",
                     size.cast("long").alias("size"),
                     F.coalesce(F.floor(F.col("turn") / RUN), F.lit(2**62)).alias("run")),
        ["key"], "run", order, "size", "start").withColumn("end", F.col("start") + F.col("size"))
        # Turns that end in the same stretch are a span; one too long for that stands alone before them.
        .withColumn("stretch", F.floor((F.col("end") - 1) / span) * 2 + (F.col("size") <= span).cast("int")), "turns")
    bounds = rows.groupBy("key", "stretch").agg(F.min("start").alias("first"), F.max("end").alias("next"))
    placed = rows.join(bounds, ["key", "stretch"])
    opening = (F.col("role") == "system") & (F.col("start") == 0)
    turn = rendered(F.col("role"), F.col("text"))
    own = placed.select("key", "conv_id", F.col("first").alias("window"), "start", F.lit(True).alias("new"),
                        (F.coalesce(F.col("role") == TARGET, F.lit(False))).alias("target"), turn.alias("turn"))
    before = (placed.where((F.col("next") - F.col("start") <= history) & ~F.coalesce(opening, F.lit(False)))
              .select("key", "conv_id", F.col("next").alias("window"), "start", F.lit(False).alias("new"),
                      F.lit(False).alias("target"), turn.alias("turn")))
    systems = rows.where(opening).select("key", turn.alias("turn"))
    retained = (bounds.where("first > 0").join(systems, "key")
                .select("key", F.lit(None).cast(turns.schema["conv_id"].dataType).alias("conv_id"),
                        F.col("first").alias("window"), F.lit(0).cast("long").alias("start"), F.lit(False).alias("new"),
                        F.lit(False).alias("target"), "turn"))
    parts = F.sort_array(F.collect_list(F.struct("start", "new", "target", "turn")))
    found = (own.unionByName(before).unionByName(retained).groupBy("key", "window")
             .agg(F.max("conv_id").alias("conv_id"), parts.alias("turns"), F.count_if("new").alias("fresh"))
             .where("fresh > 0"))  # no window follows the last span
    lengths = F.transform("turns", lambda t: F.length(t.turn.before) + F.length(t.turn.text) + len(END))
    texts = F.transform("turns", lambda t: F.concat(t.turn.before, t.turn.text, F.lit(END)))
    # Running totals of lengths give the place of every text.
    places = F.transform(F.col("turns"), lambda t, i: F.struct(
        (F.aggregate(F.slice("lengths", F.lit(1), i), F.lit(0), lambda a, b: a + b) + F.length(t.turn.before) + 1).alias("start"),
        F.length(t.turn.text).alias("length"), t.target.alias("target")))
    return found.withColumn("lengths", lengths).select(
        "conv_id", F.col("window").alias("start"), (F.size("turns") - F.col("fresh")).cast("int").alias("context"),
        F.concat_ws("", texts).alias("formatted"),
        F.transform(F.filter(places, lambda p: p.target), lambda p: F.struct(p.start.alias("start"), p.length.alias("length"))).alias("loss"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Restore each conversation from its windows, as counts and digests.

    Returns conv_id, n_turns, turns_sha256 (role, line break, text, line
    break per turn), loss_chars and loss_sha256 (all text under the loss mask)
    and formatted_chars. Context turns are skipped, as an earlier window has them.
    """
    turns = F.split("formatted", r"<\|end\|>\n")  # the last part is empty
    fresh = F.slice(turns, F.col("context") + 1, F.size(turns) - 1 - F.col("context"))
    plain = F.transform(fresh, lambda t: F.concat(
        restored(F.regexp_extract(t, HEAD, 1)), F.lit("\n"), restored(F.regexp_replace(t, HEAD, "")), F.lit("\n")))
    loss = F.transform("loss", lambda p: restored(F.substring(F.col("formatted"), p.start, p.length)))
    parts = formatted.select("conv_id", "start", F.size(fresh).alias("n"), F.concat_ws("", plain).alias("plain"),
                             F.concat_ws("", loss).alias("loss"), F.length("formatted").alias("chars"))
    whole = parts.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.sum(F.length("loss")).alias("loss_chars"), F.sum("chars").alias("formatted_chars"),
        F.sort_array(F.collect_list(F.struct("start", "plain", "loss"))).alias("parts"))
    return whole.select("conv_id", "n_turns", F.sha2(F.concat_ws("", "parts.plain").cast("binary"), 256).alias("turns_sha256"),
                        "loss_chars", F.sha2(F.concat_ws("", "parts.loss").cast("binary"), 256).alias("loss_sha256"),
                        "formatted_chars")
