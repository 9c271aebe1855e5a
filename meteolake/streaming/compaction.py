"""Compaction of the history folder the streaming sink keeps appending to.

The sink's folder stays as it is (its commit log must keep matching its
files). Each compaction writes a *generation*: the rows of the sink files
no earlier generation absorbed, rewritten into a few large files, plus the
list of those sink files. Once several small generations have gathered, the
next compaction takes them in as well. A generation's name tells the range
of compactions it covers, so one that lies inside another's range is replaced.

A generation counts once both parts are committed, so a compaction that dies
half way is ignored and its files are absorbed by the next one. Readers open
only the generations in force and the sink files none of them absorbed, so
every row is read exactly once before, during and after a compaction while
the sink keeps appending. ``replaced`` names the generations that can go; nothing is
deleted here. Compactions of one history run one at a time.
"""

from __future__ import annotations

import math
import os
import uuid
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.schema import FIELDS, observation_schema
from meteolake.sources import fs, history

PREFIX = "gen="
DATA = "data"
FILES = "files"

# Size a compacted file aims for; a smaller generation counts as small.
TARGET_FILE_BYTES = 256 * 1024 * 1024
# Small generations that may stand side by side before they are merged.
MOST_SMALL = 8


def _span(path: str) -> tuple[int, int]:
    """First and last compaction that a generation covers."""
    first, last, _ = os.path.basename(path)[len(PREFIX):].split("-")
    return int(first), int(last)


def _split(spark: SparkSession, root: str) -> tuple[list[str], list[str]]:
    """Paths of the complete generations in force, oldest first, and of those replaced."""
    complete = [path for path in (os.path.join(root, name) for name in fs.child_dirs(spark, root) if name.startswith(PREFIX))
                if all(fs.exists(spark, os.path.join(path, part, "_SUCCESS")) for part in (DATA, FILES))]
    live, old, covered = [], [], -1
    for path in sorted(complete, key=lambda p: (_span(p)[0], -_span(p)[1])):  # the widest range comes first
        if _span(path)[1] > covered:
            live.append(path)
            covered = _span(path)[1]
        else:
            old.append(path)
    return live, old


def generations(spark: SparkSession, root: str) -> list[str]:
    """Paths of the generations in force, oldest first."""
    return _split(spark, root)[0]


def replaced(spark: SparkSession, root: str) -> list[str]:
    """Paths of generations that a later one contains: they can go once running reads have ended."""
    return _split(spark, root)[1]


def _absorbed(spark: SparkSession, gens: list[str]) -> DataFrame:
    return spark.read.schema("file string").parquet(*[os.path.join(g, FILES) for g in gens])


def fresh_files(spark: SparkSession, sink: str, gens: list[str]) -> list[str]:
    """Committed sink files that no generation absorbed; the others are never opened."""
    names = history.read_folder(spark, sink).inputFiles()
    if names and gens:
        listed = spark.createDataFrame([(name,) for name in names], "file string")
        names = [r.file for r in listed.join(_absorbed(spark, gens), "file", "left_anti").collect()]
    return names


def _rows(spark: SparkSession, gens: list[str], names: list[str]) -> DataFrame:
    """The rows of generations and sink files."""
    parts = [history.read_folder(spark, os.path.join(g, DATA)) for g in gens]
    if names or not parts:
        parts.append(history.read_folder(spark, [unquote(name) for name in names]) if names
                     else spark.createDataFrame([], observation_schema()))
    return reduce(DataFrame.unionByName, parts)


def read_history(spark: SparkSession, sink: str, root: str) -> DataFrame:
    """All history rows: every generation in force plus sink files none absorbed."""
    gens = generations(spark, root)
    return _rows(spark, gens, fresh_files(spark, sink, gens))


def compact(spark: SparkSession, sink: str, root: str, target_bytes: int = TARGET_FILE_BYTES,
            most_small: int = MOST_SMALL) -> str | None:
    """Write a generation with the sink rows that arrived since the last one.

    If more than ``most_small`` generations below ``target_bytes`` would stand
    at the end, it takes their rows in and replaces them. Returns its path, or
    None if no new sink file has arrived.
    """
    gens = generations(spark, root)
    # The set of sink files is pinned here: the sink may commit more meanwhile.
    names = fresh_files(spark, sink, gens)
    if not names:
        return None
    small = []
    for path in reversed(gens):
        size = fs.total_bytes(spark, os.path.join(path, DATA))
        if size >= target_bytes:
            break
        small.insert(0, (path, size))
    if len(small) < most_small:
        small = []
    merged = [path for path, _ in small]
    arrived = spark.read.format("binaryFile").load([unquote(name) for name in names]).agg(F.sum("length")).first()[0]
    n_files = max(1, math.ceil((arrived + sum(size for _, size in small)) / target_bytes))
    number = _span(gens[-1])[1] + 1 if gens else 0
    first = _span(merged[0])[0] if merged else number
    path = os.path.join(root, f"{PREFIX}{first:08d}-{number:08d}-{uuid.uuid4().hex[:8]}")
    history.write_folder(_rows(spark, merged, names).select(*FIELDS).repartition(n_files), os.path.join(path, DATA),
                         mode="errorifexists")
    absorbed = spark.createDataFrame([(name,) for name in names], "file string")
    if merged:
        absorbed = absorbed.unionByName(_absorbed(spark, merged))
    absorbed.coalesce(1).write.mode("errorifexists").parquet(os.path.join(path, FILES))
    return path
