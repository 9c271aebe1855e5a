"""Packing of tokenized documents into as few fixed-length sequences as possible.

Linear grouping, as in approximation schemes for bin packing:

1. Pieces longer than a small fraction of a sequence are ordered by length
   and cut into groups of equal cardinality. Each length is rounded up to
   the largest of its group, which leaves few distinct sizes.
2. Sequence configurations are chosen over those sizes. Each holds the
   largest size left and the combination of others that fills the rest best,
   and is used as often as the groups allow.
3. The actual pieces take the places of their group. Their true lengths are
   at most the rounded ones, so every configuration still fits.
4. Small pieces go, longest first, into the tightest gap that holds them.

The plan needs only the number of pieces of each length, so its size is
bounded by the sequence length, whatever the size of the corpus. It says
which ranks among the pieces of a length go to which run of sequences, and
tasks look their own pieces up in it.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm.common import slices, table, with_prefix_sum, written
from meteolake.llm.tokens import coder, tokenizer_file

SEQUENCE = 2048
GROUPS = 2048
SMALL_FRACTION = 16
#: Ranks within a length are counted in this many parts.
BUCKETS = 4096
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class Plan:
    """Placements of runs of equally long pieces in runs of sequences."""

    def __init__(self, capacity: int) -> None:
        self.capacity = capacity
        self.sequences = 0
        #: (length, first rank, first sequence, pieces per sequence, offset of the first)
        self.rows: list[tuple[int, int, int, int, int]] = []
        self.gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.open = 0  # bit g is set if some sequences have a gap of g

    def leave(self, gap: int, first: int, count: int) -> None:
        """Note that ``count`` sequences from ``first`` on have this gap."""
        if count and gap:
            self.gaps[gap].append((first, count))
            self.open |= 1 << gap

    def tightest(self, length: int) -> tuple[int, int, int]:
        """Take the run of sequences with the smallest gap of at least ``length``."""
        above = self.open >> length
        if not above:
            return self.capacity, self.sequences, 0
        gap = length + (above & -above).bit_length() - 1
        first, count = self.gaps[gap].pop()
        if not self.gaps[gap]:
            self.open ^= 1 << gap
        return gap, first, count

    def best_fit(self, length: int, rank: int, count: int) -> None:
        """Put ``count`` pieces of one length into the tightest gaps, then into new sequences."""
        while count:
            gap, first, there = self.tightest(length)
            each = gap // length
            if not there:
                there = -(-count // each)
                self.sequences += there
            full = min(there, count // each)
            offset = self.capacity - gap
            self.rows.append((length, rank, first, each, offset))
            self.leave(gap - each * length, first, full)
            used, rest = full, count - full * each
            if used < there and rest:
                self.leave(gap - rest * length, first + used, 1)
                used, rest = used + 1, 0
            self.leave(gap, first + used, there - used)
            rank, count = rank + count - rest, rest


def configuration(sizes: list[int], left: list[int], capacity: int) -> dict[int, int]:
    """Group -> number of places: the largest size left, and the best filling of the rest."""
    largest = next(g for g, n in enumerate(left) if n)
    room = capacity - sizes[largest]
    reach, steps = 1, []  # bit s of reach is set if some places add up to s
    mask = (2 << room) - 1
    for g in range(largest, len(sizes)):
        for _ in range(min(left[g] - (g == largest), room // sizes[g])):
            more = reach | reach << sizes[g] & mask
            if more == reach:
                break
            steps.append((g, reach))
            reach = more
        if reach >> room:
            break
    places, total = defaultdict(int, {largest: 1}), reach.bit_length() - 1
    for g, before in reversed(steps):
        if not before >> total & 1:
            places[g] += 1
            total -= sizes[g]
    return dict(places)


def substitute(plan: Plan, places: dict[int, int], queues: list[list[list[int]]], times: int) -> None:
    """Fill ``times`` sequences of one configuration with the groups' actual pieces."""
    while times:
        run = times
        for g, each in places.items():
            run = min(run, max(1, queues[g][-1][2] // each))
        offset = 0
        for g, each in places.items():
            want = run * each
            while want:  # more than one length only if run is 1
                length, rank, count = queues[g][-1]
                took = min(want, count)
                plan.rows.append((length, rank, plan.sequences, took // run if took >= run else 1, offset))
                offset += took // run * length
                want -= took
                queues[g][-1] = [length, rank + took, count - took]
                if took == count:
                    queues[g].pop()
        plan.leave(plan.capacity - offset, plan.sequences, run)
        plan.sequences += run
        times -= run


def pack(counts: dict[int, int], capacity: int = SEQUENCE, groups: int = GROUPS) -> Plan:
    """Plan the packing of ``counts`` (length -> number of pieces, lengths 1 to capacity)."""
    plan = Plan(capacity)
    small = capacity // SMALL_FRACTION
    lengths = sorted((n for n in counts if n > small), reverse=True)
    each = max(1, -(-sum(counts[n] for n in lengths) // groups))
    sizes: list[int] = []
    queues: list[list[list[int]]] = []
    room = 0
    for length in lengths:
        rank, count = 0, counts[length]
        while count:
            if not room and not (sizes and sizes[-1] == length):
                sizes.append(length)
                queues.append([])
            room = room or each
            took = min(room, count)
            queues[-1].append([length, rank, took])
            rank, count, room = rank + took, count - took, room - took
    left = [sum(run[2] for run in queue) for queue in queues]
    for queue in queues:
        queue.reverse()
    while any(left):
        places = configuration(sizes, left, capacity)
        times = min(left[g] // n for g, n in places.items())
        substitute(plan, places, queues, times)
        for g, n in places.items():
            left[g] -= n * times
    for length in sorted((n for n in counts if n <= small), reverse=True):
        plan.best_fit(length, 0, counts[length])
    return plan


def pieces(path: str, capacity: int, end_id: int):
    """Tokenize texts and cut those longer than a sequence."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = coder(path), np.array([end_id], "<u4").tobytes()
        for batch in slices(batches, "text", 4 << 20):
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(),
                                   encoder.encode(batch.column("text")), strict=True):
                ids += end
                rows += [(doc_id, i, i * capacity, len(part) // 4, zlib.crc32(part))
                         for i, part in enumerate(ids[k:k + 4 * capacity] for k in range(0, len(ids), 4 * capacity))]
            columns = zip(*rows, strict=True)
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def places(plan: np.ndarray):
    """Look up each piece's sequence and offset by its length and rank."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, rank, sequence, each, offset = plan
        keys = length << 44 | rank
        for batch in batches:
            own_length, own_rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            at = np.searchsorted(keys, own_length << 44 | own_rank, "right") - 1
            behind = own_rank - rank[at]
            columns = [*(batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")),
                       pa.array(sequence[at] + behind // each[at]),
                       pa.array(offset[at] + behind % each[at] * own_length)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32",
                                                       "sequence_id", "offset"])
    return run


def packed(docs: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE, end_id: int = 0) -> DataFrame:
    """Pack every row of ``docs`` (doc_id, text) into sequences of ``capacity`` tokens.

    A document is its token ids and ``end_id``; only those longer than a
    sequence are cut. Returns a row per piece: doc_id, piece, start, length,
    ids_crc32, sequence_id and offset. A NULL or empty text is its end id
    alone, repeated rows are packed each for itself, an id may be missing,
    and other columns are ignored. An empty table gives no rows.
    """
    found = written(docs.select("doc_id", "text").mapInArrow(pieces(tokenizer or tokenizer_file(), capacity, end_id),
                                                             PIECES), "pieces")
    counts = {r["length"]: r["count"] for r in found.groupBy("length").count().collect()}  # at most capacity rows
    plan = np.array(sorted(pack(counts, capacity).rows) or np.zeros((1, 5)), np.int64).T.copy()
    ranked = with_prefix_sum(
        found.withColumn("one", F.lit(1).cast("long"))
        .withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(BUCKETS))),
        ["length"], "bucket", ["doc_id", "piece", "ids_crc32"], "one", "rank")
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "rank").mapInArrow(
        places(plan), f"{PIECES}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every landed document."""
    return packed(table(spark, data_dir, "documents", "doc_id", "text"))
