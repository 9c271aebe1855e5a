"""Removal of passages that an earlier document already has, by seed and extend.

Every window of thirteen words picks a seed (the five-word group in it with
the smallest hash), so documents that share a window share its seed. Seeds
of all documents meet by hash, each with the 64-bit hashes of the windows around
it that picked it. A match is extended to both sides over all windows
that agree, and the spans found at neighbouring seeds join to the maximal
repeat of at least thirteen words.

Windows repeated within the same batch of documents are settled there, and
only the earliest copy of each goes on. A passage that stands in every
document thus sends one row per batch, not one per document.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm.common import slices, table

WINDOW = 13
SEED = 5
PICKS = WINDOW - SEED + 1
FACTOR = np.uint64(0x9E3779B97F4A7C15)
SEEDS = "part int, docs binary, starts binary, counts binary, windows binary"


def rolled(hashes: np.ndarray, size: int) -> np.ndarray:
    """A well-mixed hash of every run of ``size`` words."""
    n = len(hashes) - size + 1
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * FACTOR + hashes[i:n + i]
    total ^= total >> np.uint64(32)
    total *= np.uint64(0xD6E8FEB86659FD93)
    return total ^ total >> np.uint64(32)


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of rows in which every column stays or, for the last, rises by one."""
    if not len(columns[-1]):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    new = np.diff(columns[-1]) != 1
    for column in columns[:-1]:
        new |= column[1:] != column[:-1]
    starts = np.concatenate([[0], np.flatnonzero(new) + 1])
    return starts, np.diff(starts, append=len(columns[-1]))


def repeated(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether each row's key also occurs with a smaller doc; rows of equal keys must come by doc."""
    order = np.argsort(keys, kind="stable")
    new = np.diff(keys[order], prepend=0) != 0
    new[:1] = True
    first = np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))
    out = np.zeros(len(keys), bool)
    out[order] = docs[order] > docs[order[first]]
    return out


def packed(part: int, *columns: tuple[np.ndarray, str]) -> tuple:
    """One row of arrays as bytes, those of equal significance together, which compresses well."""
    return (part, *(np.ascontiguousarray(c.astype(kind)).view(np.uint8).reshape(len(c), np.dtype(kind).itemsize).T.tobytes()
                    for c, kind in columns))


def unpacked(data: bytes, kind: str) -> np.ndarray:
    """The array that ``packed`` wrote."""
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).reshape(-1)


def seeds(parts: int):
    """Seeds and windows of a batch's documents, in ``parts`` rows, and the spans already settled."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh64_intdigest
        for batch in slices(batches, "text", 6 << 20):
            docs = sorted((doc, text) for doc, text in zip(batch.column("doc_id").to_pylist(),
                                                           batch.column("text").to_pylist(), strict=True)
                          if doc is not None and text)
            split = [text.encode().split() for _, text in docs]
            sizes = np.array([len(words) for words in split], np.int64)
            if sizes.sum() < WINDOW:
                continue
            hashes = np.array([digest(word) for words in split for word in words], np.uint64)
            owner = np.repeat(np.arange(len(docs)), sizes)
            ids = np.array([doc for doc, _ in docs], np.int64)
            begin = np.cumsum(sizes) - sizes
            at = np.flatnonzero(owner[:len(owner) - WINDOW + 1] == owner[WINDOW - 1:])  # within one document
            if not len(at):
                continue
            windows, groups = rolled(hashes, WINDOW)[at], rolled(hashes, SEED)
            pick = at + np.lib.stride_tricks.sliding_window_view(groups, PICKS)[at].argmin(axis=1)
            doc = ids[owner[at]]
            settled = repeated(windows, doc)
            rows = []
            start, count = runs(owner[at[settled]], at[settled])
            if len(start):
                first = at[settled][start]
                rows.append(packed(int(windows[0] % np.uint64(parts)), (ids[owner[first]], "<i8"),
                                   (first - begin[owner[first]], "<i4"), (count, "<i4"), (np.zeros(0), "<u8")))
            at, pick, windows = at[~settled], pick[~settled], windows[~settled]
            start, count = runs(pick, at)
            seed = groups[pick[start]]
            part = (seed >> np.uint64(20)) % np.uint64(parts)
            order = np.argsort(part, kind="stable")
            ends = np.searchsorted(part[order], np.arange(parts + 1))
            for i in range(parts):
                own = order[ends[i]:ends[i + 1]]
                if len(own):
                    n, first = count[own], at[start[own]]
                    inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(start[own], n)
                    rows.append(packed(i, (ids[owner[first]], "<i8"), (first - begin[owner[first]], "<i4"), (n, "<i4"),
                                       (windows[inside], "<u8")))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), [pa.int32(), *[pa.binary()] * 4], strict=True)],
                ["part", "docs", "starts", "counts", "windows"])
    return run


def spans(doc: np.ndarray, start: np.ndarray, count: np.ndarray) -> pa.RecordBatch:
    """Rows of doc_id and span (first window and number of windows in one number)."""
    return pa.RecordBatch.from_arrays([pa.array(doc.astype(np.int64)),
                                       pa.array(start.astype(np.int64) << 32 | count.astype(np.int64))], ["doc_id", "span"])


def extended(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of windows around each seed that an earlier document has too; rows come sorted by part."""
    def settle(rows: list[tuple]) -> pa.RecordBatch:
        doc, start, count, window = (
            np.concatenate([unpacked(row[i], kind) for row in rows]) for i, kind in enumerate(("<i8", "<i4", "<i4", "<u8")))
        each = np.repeat(np.arange(len(doc)), count)
        place = np.repeat(start, count) + np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count)
        doc = doc[each]
        order = np.argsort(doc, kind="stable")
        found = np.zeros(len(order), bool)
        found[order] = repeated(window[order], doc[order])
        doc, place = doc[found], place[found]
        order = np.lexsort((place, doc))
        doc, place = doc[order], place[order]
        first, length = runs(doc, place)
        return spans(doc[first], place[first], length)

    part, rows = None, []
    for batch in batches:
        for number, *row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if not row[-1]:  # settled before
                yield spans(*(unpacked(row[i], kind) for i, kind in enumerate(("<i8", "<i4", "<i4"))))
                continue
            if rows and number != part:
                yield settle(rows)
                rows = []
            part = number
            rows.append(row)
    if rows:
        yield settle(rows)


def removed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words left of each text once its spans are gone."""
    for batch in slices(batches, "text"):
        rows = []
        for text, found in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
            words = (text or "").encode().split()
            n = len(words)
            if found:
                gone = np.zeros(n + 1, np.int64)
                first = np.array(found) >> 32
                np.add.at(gone, np.minimum(first, n), 1)
                np.add.at(gone, np.minimum(first + (np.array(found) & 0xFFFFFFFF) + WINDOW - 1, n), -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(gone)[:n] == 0).tolist()]
            rows.append((n, n - len(words), b" ".join(words).decode()))
        n, out, kept = zip(*rows, strict=True)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(out, pa.int64()), pa.array(kept, pa.string())],
            ["doc_id", "n_words", "n_removed", "kept"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """Remove the words of ``docs`` (doc_id, text) in windows that start in a document of smaller id too.

    Returns a row per input row: doc_id, n_words, n_removed and kept (the
    words left, joined by one space). A NULL text has no words. An id names
    one text, so a row repeated with its id is treated like the first and
    neither removes words of the other. Rows without an id keep all words and
    count for nobody. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = (docs.mapInArrow(seeds(parts), SEEDS).repartition("part").sortWithinPartitions("part")
             .mapInArrow(extended, "doc_id long, span long")
             .groupBy("doc_id").agg(F.collect_list("span").alias("spans")))
    return docs.join(found.hint("shuffle_hash"), "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        removed, "doc_id long, n_words long, n_removed long, kept string")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every landed document, as counts and a digest."""
    return without_repeats(table(spark, data_dir, "documents", "doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
