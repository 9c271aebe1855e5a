"""Near duplicates by SimHash fingerprints and pivot distance tables.

Every document gets a 64-bit fingerprint of its word shingles. Documents
with equal fingerprints are one node. Two fingerprints that differ in at
most four bits agree in two of six blocks at least, so they meet under one of
fifteen keys made of two blocks each.

Under a key, the Hamming distances of all fingerprints to some reference
fingerprints (pivots) are tabulated. By the triangle inequality, a pair whose
distances to any pivot differ by more than the limit is too far apart, and
is discarded; the rest are verified. Each fingerprint is compared only with
those not reached yet and gets one link at most, so a large group of near
copies yields as many links as members, not as many as pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm.common import keep_rows, numbered, slices, table, written
from meteolake.llm.components import components

SHINGLE = 4
MOST_BITS = 4
SEED = 42
#: Blocks of a fingerprint as (first bit, bits).
BLOCKS = ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))
PIVOTS = np.random.default_rng(7).integers(0, 1 << 63, 8, np.uint64) * np.uint64(2) + np.uint64(1)


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """Majority of the bits of all shingle hashes; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends.tolist()]
    stops = (ends - 1)[shingle - 1:].tolist() or [len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], SEED) for i, j in zip(starts, stops)], "<u8")  # stops are fewer
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    over = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(over, bitorder="little").view("<i8")[0])


def fingerprints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id and fingerprint of each text, and the columns after it."""
    for batch in slices(batches, "text"):
        found = [fingerprint(text) for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.int64()), *batch.columns[2:]],
                                         ["doc_id", "fingerprint", *batch.schema.names[2:]])


def linked(values: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Links that connect all of ``values`` within ``most`` bits of each other, one per value at most."""
    distances = np.bitwise_count(values[:, None] ^ PIVOTS).astype(np.int8)
    links, reached, waiting = [], [0], np.arange(1, len(values))
    while len(waiting):
        if not reached:
            reached, waiting = [int(waiting[0])], waiting[1:]
            continue
        at = reached.pop()
        likely = np.flatnonzero((np.abs(distances[waiting] - distances[at]) <= most).all(axis=1))
        hit = likely[np.bitwise_count(values[waiting[likely]] ^ values[at]) <= most]
        if len(hit):
            found = waiting[hit].tolist()
            links += [(at, other) for other in found]
            reached += found
            waiting = np.delete(waiting, hit)
    return links


def links(most: int):
    """Link fingerprints that share a key; rows come sorted by key."""
    def edges(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        bounds = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1, append=keys[-1] + 1))
        sizes = np.diff(bounds)
        pairs = bounds[:-1][sizes == 2]
        pairs = pairs[np.bitwise_count(values[pairs] ^ values[pairs + 1]) <= most]
        left, right = [values[pairs]], [values[pairs + 1]]
        for start, size in zip(bounds[:-1][sizes > 2].tolist(), sizes[sizes > 2].tolist(), strict=True):
            own = values[start:start + size]
            if found := linked(own, most):
                a, b = np.array(found).T
                left.append(own[a])
                right.append(own[b])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in (left, right)], ["a", "b"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[np.ndarray, np.ndarray]] = []  # rows whose last key may go on
        for batch in batches:
            keys = batch.column("key").to_numpy()
            values = batch.column("fingerprint").to_numpy().view(np.uint64)
            if not len(keys):
                continue
            last = int(np.searchsorted(keys, keys[-1]))
            if last or waiting and waiting[-1][0][-1] != keys[0]:
                done = [*waiting, (keys[:last], values[:last])]
                yield edges(*(np.concatenate(x) for x in zip(*done, strict=True)))
                waiting = []
            waiting.append((keys[last:], values[last:]))
        if waiting:
            yield edges(*(np.concatenate(x) for x in zip(*waiting, strict=True)))
    return run


def block_keys(value: Column) -> Column:
    """The keys of a fingerprint: each choice of two blocks, numbered, with their bits."""
    def bits(block: tuple[int, int]) -> Column:
        return F.shiftrightunsigned(value, block[0]).bitwiseAND(F.lit((1 << block[1]) - 1))

    return F.array(*(F.shiftleft(bits(one), 11).bitwiseOR(bits(two)).bitwiseOR(F.lit(i << 32))
                     for i, (one, two) in enumerate(combinations(BLOCKS, 2))))


def grouped(rows: DataFrame, most: int) -> DataFrame:
    """fingerprint, root (one fingerprint of its group) and component_id for the fingerprints of ``rows``."""
    nodes = written(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "nodes")
    keyed = nodes.select(F.explode(block_keys(F.col("fingerprint"))).alias("key"), "fingerprint")
    found = components(keyed.repartition("key").sortWithinPartitions("key").mapInArrow(links(most), "a long, b long"))
    rooted = (nodes.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("root", F.coalesce("root", "fingerprint")))
    return rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "root")


def near_duplicates(docs: DataFrame, most: int = MOST_BITS) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) by fingerprints ``most`` (up to 4) bits apart, chains included.

    Returns a row per input row: doc_id, fingerprint (16 hex digits) and
    component_id, the smallest doc_id of its group. Texts without words
    have fingerprint zero and are linked like any other. Repeated rows fall
    into one group; rows without an id get the group's id, which is NULL only
    if nobody in the group has one. Other columns are ignored.
    """
    if not 0 <= most <= MOST_BITS:
        raise ValueError(f"the keys find fingerprints up to {MOST_BITS} bits apart, not {most}")
    rows = written(docs.select(F.col("doc_id").cast("long"), "text")
                   .mapInArrow(fingerprints, "doc_id long, fingerprint long"), "fingerprints")
    return rows.join(grouped(rows, most).select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with exactly one row of each group, all columns kept.

    The row with the smallest doc_id stays; a missing id comes last, and of
    rows with the same id, one stays.
    """
    docs = numbered(docs)
    rows = written(docs.select(F.col("doc_id").cast("long"), "text", "_row")
                   .mapInArrow(fingerprints, "doc_id long, fingerprint long, _row long"), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("best")
    # One row per fingerprint first, so that a large group does not meet in one task.
    best = rows.groupBy("fingerprint").agg(first).select("fingerprint", "best.doc_id", "best._row")
    best = best.join(grouped(rows, MOST_BITS).select("fingerprint", "root"), "fingerprint").groupBy("root").agg(first)
    return keep_rows(docs, best.select("best._row"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of every landed document."""
    return near_duplicates(table(spark, data_dir, "documents", "doc_id", "text"))
