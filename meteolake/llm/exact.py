"""Exact duplicates by composable polynomial fingerprints.

A text is normalised by deleting ASCII white space. The polynomial hash of
its bytes is built from hashes of fixed-length chunks: the hash of a joined
text is the first part's hash, shifted by the length of the second, plus
the second part's hash. A chunk's hash does not depend on where it stands,
so all chunks of a long text are hashed in one vectorised step.

Length and fingerprint decide which texts are compared at all. Within such a
group each text is compared chunk by chunk with the least and the greatest
seen so far, as the rows stream through a partial aggregate. If the two agree
in the end, the group is one text; if not, its fingerprints collided and only
these rows are told apart by their chunks. A chunk is represented by its
SHA-256 digest, so texts never leave the task that read them, whatever the
number of copies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm.common import keep_rows, numbered, slices, table, written

CHUNK = 1 << 16
BASE = 263
PRIMES = (2_147_483_647, 2_147_483_629)
WHITE_SPACE = b" \t\n\x0b\x0c\r"
PROFILE = ("doc_id long, n_chars long, n_bytes long, fingerprint long, chunks array<binary>, text_sha256 string")
KEY = ["n_bytes", "fingerprint"]
#: Groups with at least this share of all rows are looked up by broadcast, so there are at most as many.
HOT = 1_000


def powers(prime: int) -> np.ndarray:
    """BASE ** (CHUNK - 1 - i) modulo the prime, for i in a chunk."""
    out = np.ones(1, np.int64)
    while len(out) < CHUNK:  # doubling: the second half is the first, shifted
        out = np.concatenate([out * pow(BASE, len(out), prime) % prime, out])
    return out


POWERS = [powers(p) for p in PRIMES]


def joined(left: int, right: int, right_length: int, prime: int) -> int:
    """The hash of two texts in a row, from their hashes and the second's length."""
    return (left * pow(BASE, right_length, prime) + right) % prime


def fingerprint(data: bytes) -> int:
    """A 62-bit polynomial hash, composed from the hashes of the chunks."""
    whole = len(data) // CHUNK * CHUNK
    values = np.frombuffer(data, np.uint8)
    hashes = []
    for prime, power in zip(PRIMES, POWERS, strict=True):
        total = 0
        for part in (values[:whole].reshape(-1, CHUNK) @ power % prime).tolist():
            total = joined(total, part, CHUNK, prime)
        rest = values[whole:]
        if len(rest):
            total = joined(total, int(rest @ power[-len(rest):]) % prime, len(rest), prime)
        hashes.append(total)
    return hashes[0] << 31 | hashes[1]


def profile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Length, fingerprint and digests of each text; NULL counts as empty. Columns after the text stay."""
    for batch in slices(batches, "text"):
        columns: list[list] = [[] for _ in range(5)]
        for text in batch.column("text").to_pylist():
            text = text or ""
            data = text.encode().translate(None, WHITE_SPACE)
            digest = hashlib.sha256(data)
            chunks = [digest.digest()] if len(data) <= CHUNK else [
                hashlib.sha256(data[i:i + CHUNK]).digest() for i in range(0, len(data), CHUNK)]
            for column, value in zip(columns, (len(text), len(data), fingerprint(data), chunks, digest.hexdigest()),
                                     strict=True):
                column.append(value)
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.binary()), pa.string())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").cast(pa.int64()), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True)),
             *batch.columns[2:]],
            ["doc_id", "n_chars", "n_bytes", "fingerprint", "chunks", "text_sha256", *batch.schema.names[2:]])


def compared(rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Size and best row of each group of equal texts, from written profiles with a ``row`` number.

    The first table has the groups that length and fingerprint identify; the
    second, if there are any, those whose fingerprints collided, with their chunks.
    """
    measures = [F.count("*").alias("group_size"),
                F.min(F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), "doc_id", "row")).alias("best")]
    groups = written(rows.groupBy(*KEY).agg(*measures, (F.min("chunks") == F.max("chunks")).alias("equal")), "groups")
    collided = groups.where("NOT equal").select(*KEY)
    return groups.where("equal").drop("equal"), None if collided.isEmpty() else (
        rows.join(collided, KEY, "left_semi").groupBy(*KEY, "chunks").agg(*measures))


def with_groups(rows: DataFrame) -> DataFrame:
    """``rows`` (written profiles) with the size and the best row of their groups.

    Copies of a very frequent text stay in the tasks that read them; only the
    other rows are shuffled to their groups.
    """
    groups, collided = compared(rows)
    rows = rows.select("doc_id", "row", "text_sha256", *KEY, *(["chunks"] if collided else []))
    frequent = F.col("group_size") * HOT >= rows.count()
    hot = F.broadcast(groups.where(frequent))
    found = rows.join(hot, KEY).unionByName(
        rows.join(hot.select(*KEY), KEY, "left_anti").join(groups.where(~frequent), KEY))
    return found.unionByName(rows.join(collided, [*KEY, "chunks"])) if collided else found


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) whose texts are equal but for white space.

    Returns a row per input row: doc_id, keep_id, group_size, kept and
    text_sha256 (of the normalised text). The row with the longest original
    text stays, then the smallest doc_id; a missing id comes last, and of
    rows alike in both, one stays. NULL and blank texts form one group. An
    empty table gives an empty result. Other columns are ignored.
    """
    rows = written(docs.select("doc_id", "text").mapInArrow(profile, PROFILE)
                   .withColumn("row", F.monotonically_increasing_id()), "fingerprints")
    return with_groups(rows).select("doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
                                    (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256")


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with exactly one row of each group of equal texts, all columns kept; ids may repeat or be missing."""
    docs = numbered(docs)
    rows = written(docs.select("doc_id", "text", F.col("_row").alias("row")).mapInArrow(profile, f"{PROFILE}, row long"),
                   "fingerprints")
    groups, collided = compared(rows)
    best = F.col("best.row").alias("_row")
    return keep_rows(docs, groups.select(best).unionByName(collided.select(best)) if collided else groups.select(best))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group and the decision of every landed document."""
    return exact_duplicates(table(spark, data_dir, "documents", "doc_id", "text"))
