"""Line removal against a plain-Python version, also after additions and deletions."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np

from meteolake.llm.cuckoo import CuckooFilter
from meteolake.llm.lines import added, reference_counts, removed, without_repeated_lines

ENDS = re.compile(r"\A[\x20\x09-\x0D]+|[\x20\x09-\x0D]+\Z")
# Made-up lines: two spellings of one line, a short one, blank ones, no-break spaces, and lines of single documents.
SHARED = ["A line that many have", "\t a LINE that many have \r", "short one", "", "   ", " no-break ends ", "ÄRGER in capitals",
          "ärger in capitals", "x" * 50_000]


def texts(n):
    rows = [(i, "\n".join([SHARED[i % len(SHARED)], f"own line of document {i}", SHARED[i * 7 % len(SHARED)],
                           f"line of pair {i // 2}", SHARED[i % len(SHARED)]])) for i in range(n)]
    return [*rows, (n, None), (n + 1, ""), (n + 2, "\n\n"), (-5, "\n".join(SHARED))]


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), ENDS.sub("", line))


def expected(rows):
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 10 or doc == min(holders[key(line)])]
        out.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out)


def frame(spark, rows):
    """Rows with extra columns whose names the operator also uses inside."""
    return spark.createDataFrame([(*row, 1, 2) for row in rows], "doc_id long, text string, low int, shard int").repartition(4)


def found(docs, index):
    return sorted(tuple(row) for row in without_repeated_lines(docs, index).collect())


def test_equals_plain_python_through_additions_and_deletions(spark):
    rows = texts(60)
    docs, first, second = (frame(spark, part) for part in (rows, rows[:20], rows[20:]))
    index = added(docs)
    assert found(docs, index) == expected(rows)
    assert found(docs, added(first, added(second))) == expected(rows)

    gone = [-5, 0, 1, 2, 9, 13, 58, 999]
    ids = spark.createDataFrame([(i,) for i in [*gone, None]], "doc_id long")
    left = [row for row in rows if row[0] not in gone]
    smaller = removed(index, ids)
    assert found(frame(spark, left), smaller) == expected(left)
    assert found(docs, index) == expected(rows)  # the old state stays
    again = added(frame(spark, [row for row in rows if row[0] in gone]), smaller)
    assert found(docs, again) == expected(rows)
    assert reference_counts(again).count() == reference_counts(index).count()


def test_odd_rows(spark):
    empty = frame(spark, [])
    assert found(empty, added(empty)) == []
    text = "the same long line\nthe same long line"
    rows = frame(spark, [(None, text), (None, text), (3, text), (3, text), (4, text)])
    assert sorted(r.n_dropped for r in without_repeated_lines(rows, added(rows)).collect()) == [0, 0, 0, 0, 2]


def test_filter_keeps_added_keys():
    keys = np.random.default_rng(1).integers(0, 2**64, 100_000, np.uint64)
    met = CuckooFilter()
    for part in np.split(keys, 50):
        met.add(part)
    assert met.has(keys).all()
    assert met.has(~keys).mean() < 0.002
    met = CuckooFilter(met.to_bytes())
    met.remove(keys[::2])
    assert met.has(keys[1::2]).all()
    assert met.has(keys[::2]).mean() < 0.01
