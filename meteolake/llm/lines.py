"""Removal of lines that an earlier document already has, from an index that grows and shrinks with the corpus.

The index holds three tables. References say exactly which document has which
line. Cuckoo filters, one per shard of the line keys, tell in two bytes a line
whether a line has been met before. Candidates are the lines that a filter had
met. Only their references are counted, so lines that stand alone, which are
most of them, cost one look into a filter.

Adding or removing documents gives a new index and leaves the old one as it
was. After a removal, the remaining documents get back exactly the lines that
they had lost to the removed ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm.common import slices, table, written
from meteolake.llm.cuckoo import CuckooFilter

WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Shorter lines, in code points, always stay.
LEAST_LENGTH = 10
#: Lines per shard that a new index aims at; a filter of so many takes some 20 MB.
SHARD_LINES = 4_000_000
KEY = ["high", "low"]
FILTERS = "shard long, tables array<binary>"
PROBED = f"{FILTERS}, high long, low long"


@dataclass(frozen=True)
class LineIndex:
    """One state of the index. All tables are stored, so a state outlives the executors that built it."""

    #: doc_id, high, low: each line key of each document once.
    references: DataFrame
    #: shard, tables: the cuckoo filter of each shard.
    filters: DataFrame
    #: high, low: keys that may stand in several documents, some of them repeated.
    candidates: DataFrame
    shards: int


def line_keys(text: str) -> list[bytes | None]:
    """The 128-bit key of each line, without white space at its ends and ASCII case; None for short lines."""
    stripped = (line.strip(WHITE_SPACE) for line in text.split("\n"))
    return [xxhash.xxh3_128_digest(line.encode().lower()) if len(line) >= LEAST_LENGTH else None for line in stripped]


def referenced(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's line keys, once per row."""
    for batch in slices(batches, "text"):
        keys = [{key for key in line_keys(text) if key} if text else () for text in batch.column("text").to_pylist()]
        numbers = np.frombuffer(b"".join(key for own in keys for key in own), "<i8").reshape(-1, 2)
        owner = np.repeat(np.arange(len(keys)), [len(own) for own in keys])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(owner)), *(pa.array(c) for c in numbers.T.copy())], ["doc_id", *KEY])


def seen_together(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each key of a batch once, and whether several rows have it, so that a frequent line sends few rows."""
    for batch in batches:
        high, low = (batch.column(c).to_numpy() for c in KEY)
        _, first, count = np.unique(low, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(high[first]), pa.array(low[first]), pa.array(count > 1)],
                                         [*KEY, "again"])


def probed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass keys by the filter of their shard: those it has met go on, the others are added to it.

    Rows come by shard, a shard's filter first. Updated filters go out as rows too.
    """
    def out(shard: int | None, tables: list[bytes] | None, high: np.ndarray, low: np.ndarray) -> pa.RecordBatch:
        n = 1 if tables is not None else len(high)
        return pa.RecordBatch.from_arrays(
            [pa.array([shard] * n, pa.int64()), pa.array([tables] * n, pa.list_(pa.binary())),
             *(pa.array(c if tables is None else [None], pa.int64()) for c in (high, low))], ["shard", "tables", *KEY])

    none = np.zeros(0, np.int64)
    current, met = None, CuckooFilter()
    for batch in batches:
        shards = batch.column("shard").to_numpy()
        starts = [0, *(np.flatnonzero(np.diff(shards)) + 1).tolist()] if len(shards) else []
        for start, end in zip(starts, [*starts[1:], len(shards)], strict=True):
            rows = batch.slice(start, end - start)
            if shards[start] != current:
                if current is not None:
                    yield out(current, met.to_bytes(), none, none)
                current, met = int(shards[start]), CuckooFilter()
            tables = rows.column("tables")[0].as_py()
            if tables is not None:
                met, rows = CuckooFilter(tables), rows.slice(1)
            if not rows.num_rows:
                continue
            high, low = (rows.column(c).to_numpy() for c in KEY)
            keys, which, count = np.unique(low.view(np.uint64), return_inverse=True, return_counts=True)
            known = met.has(keys) | (count > 1)
            known[which[rows.column("again").to_numpy(zero_copy_only=False)]] = True
            met.add(keys[~known])
            yield out(None, None, high[known[which]], low[known[which]])
    if current is not None:
        yield out(current, met.to_bytes(), none, none)


def withdrawn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take keys out of the filter of their shard; rows come by shard, a shard's filter first."""
    current, met = None, CuckooFilter()

    def out() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([met.to_bytes()], pa.list_(pa.binary()))],
                                          ["shard", "tables"])

    for batch in batches:
        for shard, rows in batch.to_pandas().groupby("shard"):
            tables = rows["tables"].iloc[0]
            if tables is not None:
                if current is not None:
                    yield out()
                current, met, rows = int(shard), CuckooFilter(tables), rows.iloc[1:]
            met.remove(rows["low"].to_numpy(np.int64).view(np.uint64))
    if current is not None:
        yield out()


def beside_filters(keys: DataFrame, filters: DataFrame, shards: int) -> DataFrame:
    """Keys and filters dealt out by shard, each filter before its keys."""
    own = keys.withColumn("shard", F.pmod("high", F.lit(shards)))
    return (filters.unionByName(own, allowMissingColumns=True).repartition("shard")
            .sortWithinPartitions("shard", F.col("tables").isNull()))


def added(docs: DataFrame, index: LineIndex | None = None) -> LineIndex:
    """The index with the documents of ``docs`` (doc_id, text) in it; without one, a new index.

    Rows without an id are not indexed. A document whose text changed has to be removed first.
    """
    spark = docs.sparkSession
    new = written(docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
                  .mapInArrow(referenced, "doc_id long, high long, low long"), "references")
    if index is None:
        shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), new.count() // SHARD_LINES + 1)
        index = LineIndex(new.limit(0), spark.createDataFrame([], FILTERS), new.select(*KEY).limit(0), shards)
    keys = new.select(*KEY).mapInArrow(seen_together, "high long, low long, again boolean")
    result = written(beside_filters(keys, index.filters, index.shards).select("shard", "tables", *KEY, "again")
                     .mapInArrow(probed, PROBED), "probed")
    return LineIndex(index.references.unionByName(new), result.where("tables IS NOT NULL").select("shard", "tables"),
                     index.candidates.unionByName(result.where("tables IS NULL").select(*KEY)), index.shards)


def removed(index: LineIndex, doc_ids: DataFrame) -> LineIndex:
    """The index without the documents of ``doc_ids`` (doc_id); ids that it does not have are ignored.

    A line that only one document ever had leaves its filter. Other lines stay
    candidates, and their exact references tell what is left of them.
    """
    gone = doc_ids.select(F.col("doc_id").cast("long")).where("doc_id IS NOT NULL").distinct()
    alone = index.references.join(gone, "doc_id", "left_semi").select(*KEY).join(index.candidates, KEY, "left_anti")
    filters = written(beside_filters(alone, index.filters, index.shards).select("shard", "tables", "low")
                      .mapInArrow(withdrawn, FILTERS), "filters")
    return LineIndex(written(index.references.join(gone, "doc_id", "left_anti"), "references"), filters,
                     index.candidates, index.shards)


def reference_counts(index: LineIndex) -> DataFrame:
    """high, low, references, keeper and last (smallest and largest id), for lines of several documents only."""
    # Grouping by a struct keeps the aggregation apart from the join, so that a very frequent line is
    # summed up before it moves, and its join can be split over tasks.
    return (index.references.join(index.candidates.distinct(), KEY, "left_semi").groupBy(F.struct(*KEY).alias("key"))
            .agg(F.count("*").alias("references"), F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last"))
            .where("keeper < last").select("key.*", "references", "keeper", "last"))


def cleaned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines left of each text."""
    for batch in slices(batches, "text"):
        rows = []
        for text, high, low in zip(*(batch.column(c).to_pylist() for c in ("text", *KEY)), strict=True):
            text = text or ""
            n = 1 + text.count("\n")
            if not low:
                rows.append((n, 0, text))
                continue
            gone = {key.tobytes() for key in np.array([high, low], "<i8").T}
            kept = [line for line, key in zip(text.split("\n"), line_keys(text), strict=True) if key not in gone]
            rows.append((n, n - len(kept), "\n".join(kept)))
        n, dropped, kept = zip(*rows, strict=True)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(dropped, pa.int64()), pa.array(kept, pa.string())],
            ["doc_id", "n_lines", "n_dropped", "kept"])


def without_repeated_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """``docs`` (doc_id, text) without the lines that the index also has in a document of smaller id.

    Lines are equal but for ASCII case and white space at their ends; those of
    fewer than LEAST_LENGTH characters always stay, as do all lines of rows
    without an id. Returns a row per input row: doc_id, n_lines, n_dropped and
    kept (the other lines, joined by line breaks). A NULL text is one empty line.
    An id names one document, so lines that repeat within its rows stay. Other
    columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    found = (index.references.join(reference_counts(index), KEY).where("doc_id > keeper")
             .groupBy("doc_id").agg(F.collect_list(F.struct(*KEY)).alias("gone")))
    return docs.join(found.hint("shuffle_hash"), "doc_id", "left").select("doc_id", "text", "gone.high", "gone.low").mapInArrow(
        cleaned, "doc_id long, n_lines long, n_dropped long, kept string")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every landed document, as counts and a digest."""
    docs = table(spark, data_dir, "documents", "doc_id", "text")
    return without_repeated_lines(docs, added(docs)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
