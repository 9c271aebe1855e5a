"""Importance resampling against a plain-Python version."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

from meteolake.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
# Made-up texts: copies, too short ones, no words, NULL, other scripts and a very long text.
TEXTS = [*(f"Weather number {i} is fine, and the wind-speed of place {i % 7} stays low " * 3 for i in range(60)),
         *["the same copy of one text " * 5] * 9, "short text", "", None, " -- ", "Ünïcode wörter\x1cund 漢字 " * 12, "long words " * 40_000]


def features(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [crc32(f.encode()) % 10_000 for f in [*words, *map(" ".join, zip(words, words[1:]))]]


def expected(rows, target, percent=25):
    """doc_id, n_features, weight, score and rank of each row, one after another."""
    found = [features(text) for _, text in rows]
    s, t = Counter(b for _, own in found for b in own), Counter(b for text in target for b in features(text)[1])
    big_s, big_t = s.total(), t.total()
    out = []
    for (doc, _), (n_words, own) in zip(rows, found, strict=True):
        gain = sum(math.floor(1000 * math.log((t[b] + 1) * (big_s + 10_000) / ((s[b] + 1) * (big_t + 10_000)))) for b in own)
        weight = gain // len(own) if own else 0
        h = int(hashlib.sha256(f"7:{doc}".encode()).hexdigest()[:8], 16)
        out.append([doc, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, n_words])
    may = sorted((r for r in out if r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(may[:len(may) * percent // 100], 1):
        row[4] = rank
    return sorted(tuple(r[:5]) for r in out)


def test_equals_plain_python(spark):
    rows = list(enumerate(TEXTS))
    target = ["Fine weather, low wind-speed", None, "the wind"]
    docs = spark.createDataFrame([(*row, 1, 2, 3) for row in rows], "doc_id long, text string, score int, rank int, bucket int")
    found = resampling.resampled(docs.repartition(5), spark.createDataFrame([(t, 1) for t in target], "text string, doc_id int"))
    assert sorted(tuple(r) for r in found.collect()) == expected(rows, target)


def test_odd_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resampled(empty, empty).count() == 0
    text = "twenty words and more " * 6
    rows = spark.createDataFrame([(i, text) for i in (1, 1, 1, None, None, 2, 3, 4)], "doc_id long, text string")
    ranks = [r["rank"] for r in resampling.resampled(rows, empty, percent=100).collect()]
    assert sorted(ranks) == list(range(1, 9))
