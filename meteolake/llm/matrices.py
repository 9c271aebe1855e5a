"""Token-id matrices for training, packed by best-fit decreasing.

Each task tokenizes its documents and packs them as it goes: whenever it
holds enough tokens for some thousand sequences, pieces are placed longest
first, each into the fullest sequence that still has room. A segment tree
over the remaining capacities finds that sequence in a few steps. Nothing is
shuffled, and memory is bounded by the tokens held.

Documents longer than a sequence are cut into consecutive pieces, so joining
a document's pieces gives back all its ids. A row holds a matrix of ids, the
cumulative lengths of the segments in each sequence, and the places where
positions start again from zero.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm.common import slices, table
from meteolake.llm.tokens import coder, tokenizer_file

WIDTH = 2048
#: Sequences in a matrix, and tokens that a task packs at a time.
ROWS = 64
HELD = 3_000_000
MATRIX = ("matrix_id long, n_rows int, width int, id_bytes int, ids binary, cumulative array<array<int>>, resets array<array<int>>, "
          "segments array<struct<row: int, offset: int, length: int, doc_id: long, start: long>>")
SEGMENT = {"row": pa.int32(), "offset": pa.int32(), "length": pa.int32(), "doc_id": pa.int64(), "start": pa.int64()}


class Capacities:
    """Open sequences by remaining capacity, with a segment tree that counts them."""

    def __init__(self, most: int) -> None:
        self.leaves = 1 << most.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(most + 1)]

    def add(self, sequence: int, room: int) -> None:
        """Open a sequence with some room left."""
        self.open[room].append(sequence)
        self.change(room, 1)

    def change(self, room: int, by: int) -> None:
        """Count up the tree."""
        at = room + self.leaves
        while at:
            self.count[at] += by
            at >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove the sequence with the least room of at least ``length``; None if there is none."""
        at = length + self.leaves
        while not self.count[at]:  # up, to the first subtree on the right that has any
            while at & 1:
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.leaves:  # and down, to its leftmost
            at = 2 * at if self.count[2 * at] else 2 * at + 1
        room = at - self.leaves
        self.change(room, -1)
        return self.open[room].pop(), room


def best_fit(lengths: list[int], width: int) -> list[list[int]]:
    """Place pieces, longest first, each where it leaves the least room. Returns the pieces of each sequence."""
    sequences: list[list[int]] = []
    capacities = Capacities(width)
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = capacities.take(lengths[piece])
        if not found:
            sequences.append([])
            found = len(sequences) - 1, width
        sequence, room = found
        sequences[sequence].append(piece)
        if room > lengths[piece]:
            capacities.add(sequence, room - lengths[piece])
    return sequences


def matrices(held: list[tuple[int | None, int, bytes]], width: int, rows: int, first: int, id_bytes: int) -> pa.RecordBatch:
    """Pack pieces (doc_id, start, ids) into matrices numbered from ``first``; free places hold id 0."""
    packed = best_fit([len(ids) // 4 for _, _, ids in held], width)
    out: list[tuple] = []
    parts: list[list] = [[] for _ in SEGMENT]
    bounds = [0]
    for at in range(0, len(packed), rows):
        ids, cumulative = [], []
        for row, pieces in enumerate(packed[at:at + rows]):
            docs, starts, own = zip(*(held[piece] for piece in pieces), strict=True)
            lengths = [len(x) // 4 for x in own]
            ends = list(accumulate(lengths, initial=0))
            for part, values in zip(parts, ([row] * len(own), ends[:-1], lengths, docs, starts), strict=True):
                part += values
            ids += own
            ids.append(bytes(4 * (width - ends[-1])))
            cumulative.append(ends)
        bounds.append(len(parts[0]))
        data = np.frombuffer(b"".join(ids), "<u4").astype(f"<u{id_bytes}").tobytes()
        out.append((first + len(out), len(cumulative), width, id_bytes, data, cumulative,
                    [[end for end in ends if end < width] for ends in cumulative]))
    segments = pa.StructArray.from_arrays([pa.array(p, k) for p, k in zip(parts, SEGMENT.values(), strict=True)], list(SEGMENT))
    kinds = (pa.int64(), *[pa.int32()] * 3, pa.binary(), *[pa.list_(pa.list_(pa.int32()))] * 2)
    return pa.RecordBatch.from_arrays(
        [*(pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)),
         pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), segments)],
        ["matrix_id", "n_rows", "width", "id_bytes", "ids", "cumulative", "resets", "segments"])


def token_matrices(docs: DataFrame, tokenizer: str | None = None, width: int = WIDTH, rows: int = ROWS,
                   end_id: int = 0) -> DataFrame:
    """Tokenize and pack every row of ``docs`` (doc_id, text).

    Returns a row per matrix: matrix_id, n_rows, width, ids (row by row,
    little-endian unsigned, id_bytes each: two if the vocabulary allows), and for each sequence its cumulative
    segment lengths from 0, the places where positions reset (the free rest
    included), and its segments with the place in their document. A document
    is its ids and ``end_id``, so a NULL or empty text is one id. Repeated
    rows and missing ids are packed like any other; other columns are ignored.
    """
    path = tokenizer or tokenizer_file()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end, held, tokens = coder(path), np.array([end_id], "<u4").tobytes(), [], 0
        id_bytes = 2 if len(encoder.ends) <= 1 << 16 and end_id < 1 << 16 else 4
        number = TaskContext.get().partitionId() << 32
        for batch in slices(batches, "text", 4 << 20):
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(),
                                   encoder.encode(batch.column("text")), strict=True):
                ids += end
                held += [(doc_id, at // 4, ids[at:at + 4 * width]) for at in range(0, len(ids), 4 * width)]
                tokens += len(ids) // 4
            if tokens >= HELD:
                done = matrices(held, width, rows, number, id_bytes)
                yield done
                number, held, tokens = number + len(done), [], 0
        if held:
            yield matrices(held, width, rows, number, id_bytes)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, MATRIX)


def matrices_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed matrices of all landed documents."""
    return token_matrices(table(spark, data_dir, "documents", "doc_id", "text"))
