"""Runs of words that repeat with a period, found with a grammar of each batch of texts.

Recompression builds the grammar level by level: first every block of equal
symbols becomes one symbol, then symbols are dealt to a left and a right half
and every left one followed by a right one joins it. Equal stretches of text
get equal symbols but for their ends, so how far two places agree is answered
by climbing the levels while the symbols agree and descending again where
they part.

A run of period q and at least four times its length covers a place and the
one q words later on a grid of step 3 q. Those pairs of places, about n log n
of them over all periods, are the candidates; extending one to both sides
gives its run exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.llm.common import slices
from meteolake.llm.tokens import split_words

#: A run is at least so many times as long as its period, and has at least so many words.
REPEATS = 4
LEAST_LENGTH = 6
#: Candidates looked at in one go.
TOGETHER = 1 << 21


class Level(NamedTuple):
    """One level of the grammar."""

    symbols: np.ndarray
    #: The symbol of the next level that holds each symbol of this one.
    parent: np.ndarray
    #: The first symbol of this level in each one of the next, and the number of symbols here.
    first: np.ndarray
    #: Whether the next level joins blocks, not pairs.
    blocks: bool


def raised(symbols: np.ndarray, starts: np.ndarray, names: np.ndarray, blocks: bool) -> tuple[Level, np.ndarray]:
    """A level whose symbols are joined where ``starts`` is false, and the symbols of the next one."""
    first = np.flatnonzero(starts).astype(np.int32)
    parent = (np.cumsum(starts, dtype=np.int32) - 1)
    return (Level(symbols, parent, np.append(first, np.int32(len(symbols))), blocks),
            pd.factorize(names[first])[0].astype(np.int32))


def grammar(symbols: np.ndarray) -> list[Level]:
    """The levels over ``symbols``, up to the one above which a single symbol is left."""
    levels, seed = [], 0
    while len(symbols) > 1:
        equal = symbols[1:] == symbols[:-1]
        if equal.any():
            starts = np.concatenate([[True], ~equal])
            lengths = np.diff(np.flatnonzero(starts), append=len(symbols))
            names = np.zeros(len(symbols), np.int64)
            names[starts] = symbols[starts].astype(np.int64) << 32 | lengths
            level, symbols = raised(symbols, starts, names, blocks=True)
            levels.append(level)
            continue
        seed += 1
        mixed = (symbols.astype(np.uint64) + np.uint64(seed)) * np.uint64(0x9E3779B97F4A7C15)
        right = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(63) == 1
        if np.count_nonzero(right[:-1] & ~right[1:]) > np.count_nonzero(~right[:-1] & right[1:]):
            right = ~right
        second = np.concatenate([[False], ~right[:-1] & right[1:]])
        if not second.any():
            continue
        names = symbols.astype(np.int64) << 32
        names[:-1][second[1:]] |= symbols[1:][second[1:]] + 1
        level, symbols = raised(symbols, ~second, names, blocks=False)
        levels.append(level)
    return levels


def agreement(levels: list[Level], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For how many symbols the text agrees from each place in ``left`` and a later one in ``right`` on.

    The text ends in a symbol that stands nowhere else.
    """
    start = left
    here, there = left.astype(np.int64), right.astype(np.int64)
    parted = np.full(len(left), len(levels))
    for number, level in enumerate(levels):
        climbing = np.flatnonzero(parted == len(levels))
        if not len(climbing):
            break
        a, b = here[climbing], there[climbing]
        same = level.symbols[a] == level.symbols[b]
        # Inside a joined symbol, finish it first; symbols that agree so far end together or part within a block.
        inside = same & ((level.first[level.parent[a]] != a) | (level.first[level.parent[b]] != b))
        rest_a, rest_b = level.first[level.parent[a] + 1] - a, level.first[level.parent[b] + 1] - b
        step = np.minimum(rest_a, rest_b) if level.blocks else 1
        a, b = a + inside * step, b + inside * step
        same &= ~(inside & (rest_a != rest_b)) if level.blocks else True
        parted[climbing[~same]] = number
        here[climbing], there[climbing] = np.where(same, level.parent[a], a), np.where(same, level.parent[b], b)
    for number in range(len(levels) - 1, 0, -1):
        falling = np.flatnonzero(parted >= number)
        if not len(falling):
            continue
        level = levels[number - 1]
        up_a, up_b = here[falling], there[falling]
        a, b = level.first[up_a].astype(np.int64), level.first[up_b].astype(np.int64)
        same = level.symbols[a] == level.symbols[b]
        step = np.minimum(level.first[up_a + 1] - a, level.first[up_b + 1] - b) if level.blocks else 1
        here[falling], there[falling] = a + same * step, b + same * step
    return here - start


def grid(starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods to look at in texts that begin at ``starts``, in blocks of about TOGETHER pairs."""
    longest = int(sizes.max(initial=0)) // REPEATS
    places, periods, total = [], [], 0
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    for period in range(1, longest + 1):
        fit = int(np.searchsorted(-sizes, -max(LEAST_LENGTH, REPEATS * period), "right"))
        step = (REPEATS - 1) * period
        count = (sizes[:fit] - period - 1) // step + 1
        nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        places.append(np.repeat(starts[:fit], count) + nth * step)
        periods.append(np.full(len(nth), period))
        total += len(nth)
        if total >= TOGETHER or period == longest:
            yield np.concatenate(places), np.concatenate(periods)
            places, periods, total = [], [], 0


def runs(texts: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """Text number, start, length and smallest period of all runs in ``texts`` (arrays of word numbers), in order."""
    sizes = np.array([len(text) for text in texts], np.int64)
    starts = np.cumsum(sizes + 1) - sizes - 1
    words = int(max((text.max(initial=0) for text in texts), default=0)) + 1
    # Every text ends in a symbol of its own, so nothing agrees beyond it.
    joined = np.concatenate([part for i, text in enumerate(texts) for part in (text, [words + i])] or [[]]).astype(np.int32)
    found = [(place[same], period[same]) for place, period in grid(starts, sizes)
             for same in [joined[place] == joined[place + period]]]
    place, period = (np.concatenate(c) for c in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 2
    if not len(place):
        return (place,) * 4
    ahead = agreement(grammar(joined), place, place + period)
    # Backwards, the symbol before a text ends it; the last one is its own text's, the first text needs another.
    turned = np.append(joined[::-1], np.int32(words + len(texts)))
    behind = agreement(grammar(turned), len(joined) - place - period, len(joined) - place)
    start, length = place - behind, behind + period + ahead
    long = length >= np.maximum(LEAST_LENGTH, REPEATS * period)
    start, length, period = start[long], length[long], period[long]
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    # A run also shows with multiples of its period; the smallest comes first.
    new = (np.diff(start, prepend=-1) != 0) | (np.diff(length, prepend=-1) != 0)
    start, length, period = start[new], length[new], period[new]
    text = np.searchsorted(starts, start, "right") - 1
    order = np.lexsort((period, start, text))
    return text[order], (start - starts[text])[order], length[order], period[order]


def collapsed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of each text, and its words without their repeats."""
    for batch in slices(batches, "text", 2 << 20):
        words = [split_words(text or "") for text in batch.column("text").to_pylist()]
        sizes = np.array([len(own) for own in words])
        numbers = pd.factorize(np.array([word for own in words for word in own], object))[0]
        text, start, length, period = runs(np.split(numbers, np.cumsum(sizes)[:-1]))
        bounds = np.searchsorted(text, np.arange(len(words) + 1))
        kept = []
        for own, i, j in zip(words, bounds, bounds[1:], strict=False):
            if i < j:
                gone = np.zeros(len(own) + 1, np.int64)
                np.add.at(gone, start[i:j] + period[i:j], 1)
                np.add.at(gone, start[i:j] + length[i:j], -1)
                own = [own[k] for k in np.flatnonzero(np.cumsum(gone)[:-1] == 0).tolist()]
            kept.append(" ".join(own))
        found = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in (start, length, period)],
                                           ["start", "length", "period"])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), found), pa.array(kept, pa.string())],
            ["doc_id", "runs", "kept"])


def without_periodic_runs(docs: DataFrame) -> DataFrame:
    """Find the periodic runs in ``docs`` (doc_id, text) and keep one period of each.

    A run is a stretch of at least six words and four periods in which words
    one period apart are equal, and which no neighbouring word continues.
    Returns a row per input row: doc_id, runs (start, length and period in
    words, by start, then period) and kept: the words outside of runs and in
    their first periods, joined by one space. A NULL text has no words.
    Repeated rows are treated alike; other columns are ignored.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        collapsed, "doc_id long, runs array<struct<start:long,length:long,period:long>>, kept string")


def run_report(docs: DataFrame) -> DataFrame:
    """Number of runs of each row of ``docs``, its longest run (NULL without one), and digests of all runs and kept words."""
    best = F.reduce("runs", F.expr("CAST(NULL AS STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>)"),
                    lambda a, b: F.when(a.isNull() | (b.length > a.length), b).otherwise(a))
    listed = F.concat_ws("", F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))))
    return without_periodic_runs(docs).withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("kept").cast("binary"), 256).alias("collapsed_sha256"))
