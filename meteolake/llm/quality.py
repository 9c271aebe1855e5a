"""Quality rules over document statistics, as gradient-boosted trees.

Statistics of each text are counted in Arrow batches. Boosted trees learn
good from bad on a bounded sample of labelled documents. For chosen
statistics the score may only fall as they rise (symbols, repeated lines and
words), so no quirk of the sample rewards junk. The trees are stored as flat
arrays of nodes, which score a batch in a few vectorised steps.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm.common import slices, table

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MORE = ("n_lines", "n_upper", "n_digits", "n_marks", "n_distinct_words")
SYMBOLS = "#*$%&|<>"
MARKS = ".,!?:;"
LONG_WINDOW = 5
#: Labelled documents read for training, about.
SAMPLE = 20_000
TREES, DEPTH, BINS, RATE = 80, 4, 64, 0.15
#: Features and the direction (-1: only down) in which each may move the score.
FEATURES = (("log_words", 0), ("word_length", 0), ("symbols", -1), ("dup_lines", -1), ("repeat_words", -1),
            ("line_words", 0), ("upper", 0), ("digits", 0), ("marks", 0), ("distinct", 0))
DIRECTIONS = np.array([way for _, way in FEATURES])


def repeated_words(words: list[bytes]) -> int:
    """Words inside five-word windows that occur twice or more in the text, the first included."""
    n = len(words) - LONG_WINDOW + 1
    if n < 2:
        return 0
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64)
    windows = np.zeros(n, np.uint64)
    for i in range(LONG_WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[i:n + i]
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    edge = np.zeros(len(words) + 1, np.int64)
    again = np.flatnonzero(times[which] > 1)
    edge[again] += 1
    edge[again + LONG_WINDOW] -= 1
    return int((np.cumsum(edge) > 0).sum())


def statistics(text: str | None) -> tuple[int, ...]:
    """The counts of one text in the order of COUNTS and MORE; NULL counts as empty."""
    text = text or ""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    letters = text.translate(UPPER_AND_DIGITS) if text.isascii() else "".join(c for c in text if c.isupper() or c.isdigit())
    digits = sum(map(letters.count, "0123456789"))
    return (len(words), len(text) - sum(map(text.count, " \t\n\x0b\x0c\r")), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words),
            len(lines), len(letters) - digits, digits, sum(map(text.count, MARKS)), len(set(words)))


UPPER_AND_DIGITS = {i: None for i in range(128) if not (chr(i).isupper() or chr(i).isdigit())}


def features(counts: np.ndarray) -> np.ndarray:
    """Rows of statistics -> rows of features, all finite."""
    words, chars, symbols, dup, repeat, lines, upper, digits, marks, distinct = counts.T.astype(np.float64)
    per_word, per_char, per_line = np.maximum(words, 1), np.maximum(chars, 1), np.maximum(lines, 1)
    return np.stack([np.log1p(words), chars / per_word, symbols / per_char, dup / per_line, repeat / per_word,
                     words / per_line, upper / per_char, digits / per_char, marks / per_word, distinct / per_word], axis=1)


class Trees:
    """Boosted trees as flat node arrays: feature (-1: leaf), threshold, left child, value."""

    def __init__(self, base: float = 0.0) -> None:
        self.base = base
        self.roots: list[int] = []
        self.nodes: list[list[float]] = []
        self.flat: tuple[np.ndarray, ...] = ()

    def flatten(self) -> None:
        """Turn the nodes into arrays."""
        feature, threshold, left, value = np.array(self.nodes or np.zeros((0, 4))).T
        self.flat = feature.astype(np.int64), threshold, left.astype(np.int64), value

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of features."""
        total = np.full(len(x), self.base)
        if self.roots:
            feature, threshold, left, value = self.flat
            rows = np.arange(len(x))[:, None]
            at = np.tile(np.array(self.roots), (len(x), 1))
            for _ in range(DEPTH):
                inner = feature[at] >= 0
                at = np.where(inner, left[at] + (x[rows, feature[at]] > threshold[at]), at)
            total += value[at].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def grow(trees: Trees, x: np.ndarray, cuts: list[np.ndarray], binned: np.ndarray, slope: np.ndarray,
         curve: np.ndarray) -> None:
    """Add one tree that follows the loss's slope, within the allowed directions."""
    def leaf(g: float, h: float, low: float, high: float) -> float:
        return float(np.clip(-g / (h + 1.0), low, high))

    def split(node: int, rows: np.ndarray, depth: int, low: float, high: float) -> None:
        g, h = slope[rows].sum(), curve[rows].sum()
        trees.nodes[node] = [-1, 0.0, 0, RATE * leaf(g, h, low, high)]
        if depth == DEPTH or len(rows) < 20:
            return
        best = (1e-3, -1, 0)
        for f, edges in enumerate(cuts):
            if not len(edges):
                continue
            left_g = np.bincount(binned[rows, f], slope[rows], len(edges) + 1).cumsum()[:-1]
            left_h = np.bincount(binned[rows, f], curve[rows], len(edges) + 1).cumsum()[:-1]
            gain = left_g ** 2 / (left_h + 1) + (g - left_g) ** 2 / (h - left_h + 1) - g * g / (h + 1)
            rise = -(g - left_g) / (h - left_h + 1) + left_g / (left_h + 1)
            gain[(rise * DIRECTIONS[f] < 0) | (left_h < 1) | (h - left_h < 1)] = 0
            if gain.max() > best[0]:
                best = (gain.max(), f, int(gain.argmax()))
        _, f, cut = best
        if f < 0:
            return
        below = binned[rows, f] <= cut
        first = len(trees.nodes)
        trees.nodes += [[], []]
        trees.nodes[node] = [f, cuts[f][cut], first, 0.0]
        parts = rows[below], rows[~below]
        ranges = [(low, high), (low, high)]
        if DIRECTIONS[f]:  # what lies below keeps to one side of the middle, what lies above to the other
            middle = float(np.mean([leaf(slope[p].sum(), curve[p].sum(), low, high) for p in parts]))
            ranges = [(middle, high), (low, middle)] if DIRECTIONS[f] < 0 else [(low, middle), (middle, high)]
        for i in (0, 1):
            split(first + i, parts[i], depth + 1, *ranges[i])

    trees.roots.append(len(trees.nodes))
    trees.nodes.append([])
    split(trees.roots[-1], np.arange(len(x)), 0, -4.0, 4.0)


def fit(x: np.ndarray, good: np.ndarray) -> Trees:
    """Boost trees on rows of features and their labels; without both labels, the score is their mean."""
    share = good.mean() if len(good) else 0.5
    trees = Trees(float(np.log(np.clip(share, 0.01, 0.99) / np.clip(1 - share, 0.01, 0.99))))
    if len(good) and 0 < share < 1:
        cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1], method="lower")) for column in x.T]
        binned = np.stack([np.searchsorted(edges, column, "left") for edges, column in zip(cuts, x.T, strict=True)], axis=1)
        for _ in range(TREES):
            trees.flatten()
            p = trees.score(x)
            grow(trees, x, cuts, binned, p - good, p * (1 - p))
    trees.flatten()
    return trees


def counted(docs: DataFrame) -> DataFrame:
    """doc_id and the statistics of each text."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            counts = np.array([statistics(text) for text in batch.column("text").to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, counts.T)],
                                             ["doc_id", *COUNTS, *MORE])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, " + ", ".join(f"{c} long" for c in (*COUNTS, *MORE)))


def trained(docs: DataFrame, labels: DataFrame, most: int = SAMPLE) -> Trees:
    """Trees for ``labels`` (doc_id, quality 0 or 1), from about ``most`` labelled documents."""
    labels = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, most / max(1, labels.count())))
    rows = (counted(docs.where(draw)).join(labels.where(draw).select("doc_id", "quality"), "doc_id")
            .orderBy("doc_id").limit(2 * most).select(*COUNTS, *MORE, "quality").toPandas().to_numpy(np.int64))
    return fit(features(rows[:, :-1]), rows[:, -1].astype(np.float64))


def judged(docs: DataFrame, trees: Trees, least: float = 0.5) -> DataFrame:
    """Statistics, base rules and verdict for each row of ``docs`` (doc_id, text).

    Returns doc_id, the columns of COUNTS, base_failed (under ten words, or
    over a fifth of them repeated), score and kept (not failed, and a score of
    ``least`` or more). A NULL text has no words and fails. Repeated rows and
    missing ids are judged like any other; other columns are ignored.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.stack([batch.column(c).to_numpy() for c in (*COUNTS, *MORE)], axis=1)
            failed = (counts[:, 0] < 10) | (100 * counts[:, 4] > 20 * counts[:, 0])
            score = trees.score(features(counts))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", *COUNTS)), *map(pa.array, (failed, score, ~failed & (score >= least)))],
                ["doc_id", *COUNTS, "base_failed", "score", "kept"])

    return counted(docs).mapInArrow(run, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS)
                                    + ", base_failed boolean, score double, kept boolean")


def quality_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every landed document, by trees trained on the landed labels."""
    docs = table(spark, data_dir, "documents", "doc_id", "text")
    return judged(docs, trained(docs, table(spark, data_dir, "labels", "doc_id", "quality")))
