"""Ordered per-key scans that stay balanced when one key holds most rows.

A plain ``Window.partitionBy(key)`` puts every row of a key in one task.
Here each key's rows are first cut into time chunks sized so that a chunk
holds about ``target`` rows (counts per key and day are pre-aggregated and
joined back as a lookup). Windows then run per (key, chunk), and what a chunk
needs from earlier rows of its key (the last few rows, the last marker) is
carried in from a per-chunk summary table that has one short row per chunk.

Rows are ordered by ``order`` columns (time first); chunks follow time, so
chunk order agrees with row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteolake.operators.joins import lookup_join

# Rows per chunk a single task handles comfortably in a window.
DEFAULT_TARGET = 1_000_000
# Microseconds of a day.
DAY = 86_400_000_000


def with_chunks(df: DataFrame, key: str, time_col: str, target: int = DEFAULT_TARGET) -> DataFrame:
    """Add ``_chunk``: a per-key time bucket holding about ``target`` rows.

    The scans below reuse an existing ``_chunk`` column, so a job running
    several scans over one input chunks it once.

    Rows are counted per key and day. A row's place in its key is estimated
    from the rows of earlier days and the share of its own day's span that has
    passed, and every ``target`` places make a chunk. Stray times far from the others thus fall into
    chunks of their own and leave the rest as they are. A key of up to ``target``
    rows is one chunk, so only the days of busier keys are looked up. Rows without
    a key or a time are left out.
    """
    micros = F.unix_micros(time_col)
    day = F.floor(micros / F.lit(DAY)).cast("long")
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = df.groupBy(key, day.alias("_day")).agg(
        F.count(F.lit(1)).alias("_n"), F.min(micros).alias("_t0"), F.max(micros).alias("_t1")).withColumn(
        "_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    busy = days.withColumn("_all", F.sum("_n").over(Window.partitionBy(key))).where(F.col("_all") > target).drop("_all")
    known = df.where(F.col(key).isNotNull() & micros.isNotNull())
    joined = lookup_join(known.withColumn("_day", day), busy, [key, "_day"], "left", derived=True)
    passed = (micros - F.col("_t0")) / (F.col("_t1") - F.col("_t0") + 1)
    chunk = F.floor((F.col("_before") + F.col("_n") * passed) / F.lit(target)).cast("long")
    return joined.withColumn("_chunk", F.coalesce(chunk, F.lit(0))).drop("_day", "_n", "_t0", "_t1", "_before")


def previous_rows(df: DataFrame, key: str, order: list[str], values: list[str], n: int = 1,
                  target: int = DEFAULT_TARGET) -> DataFrame:
    """Add ``_prev1 .. _prev<n>``: structs of ``values`` of the 1st..n-th previous row.

    NULL where the key has fewer earlier rows. Inside a chunk this is
    ``lag``; the first rows of a chunk take the last ``n`` rows of the
    chunks before it from the carry table.
    """
    given = "_chunk" in df.columns
    chunked = df if given else with_chunks(df, key, order[0], target)
    w = Window.partitionBy(key, "_chunk").orderBy(*order)
    row = F.struct(*[F.col(c) for c in values])
    staged = chunked.withColumn("_row", row).withColumn("_rn", F.row_number().over(w))
    for k in range(1, n + 1):
        staged = staged.withColumn(f"_lag{k}", F.lag("_row", k).over(w))

    if n == 1 and len(order) == 1:
        # A chunk's last row by one column is found by partial aggregation, without sorting its rows.
        last = F.struct(*[F.max_by(c, order[0]).alias(c) for c in values])
        tails = chunked.groupBy(key, "_chunk").agg(last.alias("_row"))
        carry = tails.select(key, "_chunk", F.array(F.lag("_row").over(Window.partitionBy(key).orderBy("_chunk"))).alias("_carry"))
    else:
        whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        staged = staged.withColumn("_cnt", F.count(F.lit(1)).over(whole))
        sort_key = F.struct(*[F.col(c) for c in order])
        tails = (
            staged.where(F.col("_rn") > F.col("_cnt") - n)
            .groupBy(key, "_chunk")
            .agg(F.sort_array(F.collect_list(F.struct(sort_key.alias("k"), F.col("_row").alias("r")))).alias("_tail"))
        )
        before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(-n, -1)
        carry = tails.select(
            key, "_chunk",
            F.reverse(F.flatten(F.collect_list(F.col("_tail.r")).over(before))).alias("_carry"),
        )
    joined = staged.join(carry, [key, "_chunk"], "left")
    out = joined
    for k in range(1, n + 1):
        from_carry = F.try_element_at(F.col("_carry"), (F.lit(k) - F.col("_rn") + 1).cast("int"))
        out = out.withColumn(f"_prev{k}", F.when(F.col("_rn") > k, F.col(f"_lag{k}")).otherwise(from_carry))
    drop = ["_row", "_rn", "_cnt", "_carry"] + [f"_lag{k}" for k in range(1, n + 1)]
    drop += [] if given else ["_chunk"]
    return out.drop(*drop)


def carry_forward(df: DataFrame, key: str, order: list[str], marker: Column,
                  target: int = DEFAULT_TARGET) -> DataFrame:
    """Add ``_last``: the latest non-NULL ``marker`` at or before each row of its key.

    Inside a chunk this is ``last(ignorenulls)`` over a growing frame; a
    chunk without a marker before a row takes the last marker of the chunks
    before it.
    """
    given = "_chunk" in df.columns
    staged = df.withColumn("_marker", marker)
    chunked = staged if given else with_chunks(staged, key, order[0], target)
    w = Window.partitionBy(key, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    staged = chunked.withColumn("_within", F.last("_marker", ignorenulls=True).over(w))
    sort_key = F.struct(*[F.col(c) for c in order])
    summary = staged.groupBy(key, "_chunk").agg(
        F.max_by("_marker", F.when(F.col("_marker").isNotNull(), sort_key)).alias("_chunk_last")
    )
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(key, "_chunk", F.last("_chunk_last", ignorenulls=True).over(before).alias("_carry"))
    joined = staged.join(carry, [key, "_chunk"], "left")
    return joined.withColumn("_last", F.coalesce("_within", "_carry")).drop(
        "_marker", "_within", "_carry", *([] if given else ["_chunk"])
    )
