"""Selection of documents whose words resemble a target collection, by importance resampling.

Words and word pairs are hashed into buckets. How much more frequent a bucket
is in the target texts than in the corpus is its gain, and a document weighs
the mean gain of its features. Adding Gumbel noise to the weights and taking
the highest scores draws documents without replacement, each in proportion
to its importance.

Features are found by a regular expression that matches overlapping spans
between single spaces, so each span is hashed as it stands in the text. They
are hashed once: their buckets are written beside the document ids, and
counts and weights are read from there.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from operator import methodcaller
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteolake.llm.common import slices, table, written

#: Number of hash buckets; at most 65,536.
BUCKETS = 10_000
LONGEST = 2
#: Documents with fewer words are not drawn.
LEAST_WORDS = 20
#: Percentage of the other documents that is drawn.
PERCENT = 25
SEED = 7

# ASCII letters in lower case and digits stay, like all bytes of other characters; the rest separates words.
SPACED = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in bytes(range(256)).lower())
#: Runs of one word, of two and so on. None starts inside a word, and possessive repeats let none end there.
SPANS = [regex.compile(rb"(?:^|(?<= ))[^ ]++" + rb" [^ ]++" * more) for more in range(LONGEST)]


def buckets_of(text: str | None) -> tuple[int, np.ndarray]:
    """Number of words and the bucket of every feature of a text."""
    words = b" ".join((text or "").encode().translate(SPACED).split())
    found = [np.fromiter(map(crc32, map(methodcaller("group"), spans.finditer(words, overlapped=True))), np.uint32)
             for spans in SPANS]
    return len(found[0]), (np.concatenate(found) % BUCKETS).astype("<u2")


def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word count and feature buckets (two bytes each) of each text, beside the other columns."""
    for batch in slices(batches, "text"):
        counts, found = zip(*map(buckets_of, batch.column("text").to_pylist()), strict=True)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array([f.tobytes() for f in found], pa.binary())],
            ["doc_id", "n_words", "buckets"])


def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each bucket occurs in a task's rows."""
    totals = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for found in batch.column("buckets"):
            totals += np.bincount(np.frombuffer(found.as_buffer(), "<u2"), minlength=BUCKETS)
    seen = np.flatnonzero(totals)
    yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(totals[seen])], ["bucket", "n"])


def bucket_counts(features: DataFrame) -> np.ndarray:
    """Occurrences of every bucket in all rows; never more than BUCKETS numbers reach the driver."""
    totals = np.zeros(BUCKETS, np.int64)
    for row in features.select("buckets").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(
            F.sum("n").alias("n")).collect():
        totals[row["bucket"]] = row["n"]
    return totals


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's smoothed shares in target and corpus, rounded down."""
    in_corpus, in_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * in_corpus / ((s + 1) * in_target)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def weighed(gain: np.ndarray):
    """Number of features and floored mean gain of each document."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(b.as_buffer(), "<u2") for b in batch.column("buckets")]
            sizes = [len(f) for f in found]
            weights = [int(gain[f].sum()) // len(f) if len(f) else 0 for f in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_words"), pa.array(sizes, pa.int64()), pa.array(weights, pa.int64())],
                ["doc_id", "n_words", "n_features", "weight"])
    return run


def noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of a Gumbel-distributed number that depends on the id and the seed only."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(uniform)))


def ranked(scored: DataFrame, percent: int) -> DataFrame:
    """Add rank to the best ``percent`` of the rows that may be drawn, by score, then id.

    Scores are whole thousandths of logarithms, so there are some ten thousand
    different ones at any corpus size, and noise spreads the documents over them.
    Counts per score tell where each score's ranks begin.
    """
    counts = scored.where("may_draw").groupBy("score").count().orderBy(F.desc("score")).collect()
    wanted = sum(row["count"] for row in counts) * percent // 100
    begins, before = [], 0
    for row in counts:
        if before >= wanted:
            break
        begins.append((row["score"], before))
        before += row["count"]
    begins = scored.sparkSession.createDataFrame(begins, "score long, before long")
    drawable = scored.join(F.broadcast(begins.withColumn("may_draw", F.lit(True))), ["score", "may_draw"], "left")
    place = F.row_number().over(Window.partitionBy("score").orderBy(F.col("doc_id").asc_nulls_last())) + F.col("before")
    return (drawable.where("before IS NOT NULL").withColumn("rank", place)
            .withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
            .unionByName(drawable.where("before IS NULL").withColumn("rank", F.lit(None).cast("long"))))


def resampled(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """Draw about ``percent`` of ``docs`` (doc_id, text) so that they resemble the texts of ``target`` (text).

    Returns a row per input row: doc_id, n_features, weight, score and rank
    (from 1 in the order of the draw; NULL if not drawn). Texts that are NULL
    or have no word have no features and weigh 0; with fewer than LEAST_WORDS
    words a document is never drawn. Repeated rows are drawn each for itself;
    rows without an id share one noise value and come last among equal
    scores. Without target texts all documents weigh about the same. Other
    columns are ignored.
    """
    features = written(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        hashed, "doc_id long, n_words long, buckets binary"), "features")
    wanted = target.select(F.lit(0).cast("long").alias("doc_id"), "text").mapInArrow(
        hashed, "doc_id long, n_words long, buckets binary")
    gain = gains(bucket_counts(features), bucket_counts(wanted))
    scored = written(
        features.mapInArrow(weighed(gain), "doc_id long, n_words long, n_features long, weight long")
        .withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))
        .withColumn("may_draw", F.col("n_words") >= LEAST_WORDS), "scores")
    return ranked(scored, percent).select("doc_id", "n_features", "weight", "score", "rank")


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed documents drawn by how much they resemble the benchmark texts."""
    return resampled(table(spark, data_dir, "documents", "doc_id", "text"), table(spark, data_dir, "benchmark", "text"))
