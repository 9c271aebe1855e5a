"""Mixing sources to target weights along a low-discrepancy schedule.

The mix is a row of slots, each holding one block of words of one source.
Slot t belongs to the source under the point frac(t * golden ratio) on the
line of cumulative target weights, so every stretch of the schedule holds
the sources close to their weights. The slots of a source are ranked, and
slot r takes the r-th block of the source's documents in shuffled order,
which starts over when all have been taken.

Everything is a DataFrame operation. No join or window gathers a whole
source: documents are ordered in many hash buckets, and blocks are joined by
(source, rank).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteolake.llm.common import WORD, table, with_prefix_sum, written

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST = 2.0
BLOCK = 4096
#: Multiplier of the integer golden-ratio sequence on 2**31 points.
GOLDEN = 1_327_217_885
POINTS = 1 << 31
#: The weight line is cut into cells, so that slots find their source by an equi-join.
CELLS = 4096
#: Documents of a source are ordered in this many parts, slots in runs of this many.
BUCKETS = 4096
RUN = 1 << 16


def sized(docs: DataFrame) -> DataFrame:
    """doc_id, source, size in words, and a shuffled order in buckets, written once."""
    order = F.xxhash64(F.col("doc_id"), F.xxhash64("text"))
    return written(docs.select(
        "doc_id", "source",
        # Joins need a key that is never NULL.
        F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("="), "source")).alias("key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        order.alias("order"), F.pmod(order, F.lit(BUCKETS)).alias("bucket"),
        F.monotonically_increasing_id().alias("row")), "sizes")


def targets(sources: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add each source's weight and target words to (key, source, source_size).

    Sources in order of code point, NULL last, have the weights in turn. They
    share ``share`` times all words by weight. No target is above ``most``
    times its source's size; what is left over is shared again by weight.
    """
    whole = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighted = (sources
                .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place - 1) % len(weights) + 1))
                .withColumn("cap", most * F.col("source_size"))
                .withColumn("total", share * F.sum("source_size").over(whole)))
    # The sources that reach their cap soonest are those with the smallest cap per weight.
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "key")
    level = ((F.col("total") - F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, Window.currentRow))
              + F.col("cap"))
             / F.sum("weight").over(by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    levelled = weighted.withColumn("level", level)
    free = F.when(F.col("cap") / F.col("weight") > F.col("level"), F.col("level"))
    common = F.first(free, ignorenulls=True).over(by_cap.rowsBetween(Window.unboundedPreceding,
                                                                     Window.unboundedFollowing))
    return (levelled.withColumn("common", common)
            .select("key", "source", "source_size", "weight",
                    F.least("cap", F.coalesce(F.col("common") * F.col("weight"), "cap")).alias("target")))


def schedule(sources: DataFrame, block: int) -> DataFrame:
    """The slots of the mix: key, rank among the source's slots, position, and words from and to."""
    spark = sources.sparkSession
    line = Window.orderBy("key")
    needs = (sources.withColumn("words", F.round("target").cast("long")).where("words > 0")
             .withColumn("slots", F.ceil(F.col("words") / block))
             .withColumn("high", F.sum("slots").over(line))
             .withColumn("total", F.sum("slots").over(Window.partitionBy())))
    total = needs.agg(F.max("total")).first()[0] or 0
    needs = needs.withColumn("low", F.col("high") - F.col("slots"))
    first, last = (F.floor(F.col(at) * CELLS / F.col("total")) for at in ("low", "high"))
    cells = needs.select("key", "low", "high", F.explode(F.sequence(first, last)).alias("cell"))
    point = F.col("id") % POINTS * GOLDEN % POINTS * (float(total) / POINTS)
    points = spark.range(total).withColumn("at", point).withColumn("cell", F.floor(F.col("at") * CELLS / total))
    hits = (points.join(cells, "cell").where("at >= low AND at < high")
            .select("key", "id", F.floor(F.col("id") / RUN).alias("run"), F.lit(1).cast("long").alias("one")))
    ranked = with_prefix_sum(hits, ["key"], "run", ["id"], "one", "rank").select("key", "rank", "id")
    # A source's share of the points is off by a few: drop what is over, close with what is missing.
    have = ranked.groupBy("key").agg(F.count("*").alias("have"))
    closing = (needs.join(have, "key", "left").withColumn("have", F.coalesce("have", F.lit(0)))
               .where("have < slots")
               .select("key", F.explode(F.sequence("have", F.col("slots") - 1)).alias("rank"))
               .withColumn("id", total + F.col("rank")))
    return (ranked.unionByName(closing).join(needs.select("key", "words", "slots"), "key").where("rank < slots")
            .select("key", "rank", F.col("id").alias("position"), (F.col("rank") * block).alias("from"),
                    F.least((F.col("rank") + 1) * block, "words").alias("to")))


def mixed(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST,
          block: int = BLOCK) -> DataFrame:
    """Mix the rows of ``docs`` (doc_id, source, text) to target weights.

    Returns a row per input row: doc_id, size, source_size, target, taken
    (words the mix takes, repeats counted) and first_position (the first
    slot that holds the document; NULL if none does). A NULL source is a
    source of its own, NULL and blank texts have size 0 and are never taken,
    repeated rows count each for itself, and other columns are ignored.
    """
    rows = sized(docs)
    parts = rows.groupBy("key", "source").agg(F.sum("size").alias("source_size"))
    sources = written(targets(parts, weights, share, most), "sources")
    placed = with_prefix_sum(rows, ["key"], "bucket", ["order", "row"], "size", "start")
    placed = placed.join(sources.drop("source"), "key")
    # The source's documents are read from the start again once all have been taken.
    turns = F.sequence(F.lit(0), F.greatest(F.ceil(F.col("target") / F.greatest("source_size", F.lit(1))) - 1,
                                            F.lit(0)).cast("int"))
    begun = placed.select("row", "doc_id", "size", "source_size", "target", "key",
                          F.explode(F.transform(turns, lambda n: n * F.col("source_size") + F.col("start"))).alias("start"))
    blocks = F.sequence(F.floor(F.col("start") / block), F.floor((F.col("start") + F.col("size") - 1) / block))
    spread = begun.withColumn("rank", F.explode(F.when(F.col("size") > 0, blocks).otherwise(F.array(F.lit(-1).cast("long")))))
    overlap = F.when(F.col("to").isNotNull(),  # blocks beyond the target have no slot
                     F.greatest(F.least(F.col("start") + F.col("size"), "to") - F.greatest("start", "from"), F.lit(0)))
    return (spread.join(schedule(sources, block), ["key", "rank"], "left")
            .groupBy("row", "doc_id", "size", "source_size", "target")
            .agg(F.coalesce(F.sum(overlap), F.lit(0)).alias("taken"),
                 F.min(F.when(overlap > 0, F.col("position"))).alias("first_position"))
            .drop("row"))


def mixed_corpus(docs: DataFrame) -> DataFrame:
    """``docs`` in the proportions of the mix: each row as often as its words were taken, rounded.

    Rows that share a doc_id count as one document.
    """
    times = (mixed(docs).groupBy("doc_id").agg((F.sum("taken") / F.greatest(F.sum("size"), F.lit(1))).alias("times"))
             .withColumn("times", F.round("times").cast("int")).where("times > 0"))
    same = docs["doc_id"].eqNullSafe(times["doc_id"])
    return (docs.join(times.hint("shuffle_hash"), same).select(*(docs[c] for c in docs.columns),
                                                              F.explode(F.sequence(F.lit(1), times["times"])).alias("_turn"))
            .select(*docs.columns))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every landed document the mix takes."""
    return mixed(table(spark, data_dir, "documents", "doc_id", "source", "text"))
