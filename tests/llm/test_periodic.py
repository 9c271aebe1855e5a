"""Periodic runs against a plain search, in many small made-up texts."""

from __future__ import annotations

import numpy as np

from meteolake.llm.periodic import agreement, grammar, runs, without_periodic_runs


def plain_runs(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - q + 1):
            if i + q < len(words) and words[i] == words[i + q]:
                start = i if start is None else start
            elif start is not None:
                if i + q - start >= max(6, 4 * q):
                    found.setdefault((start, i + q - start), q)
                start = None
    return sorted(((start, length, q) for (start, length), q in found.items()), key=lambda r: (r[0], r[2]))


def test_agreement_of_all_places():
    symbols = np.append(np.random.default_rng(2).integers(0, 2, 150), 9).astype(np.int32)
    symbols[40:90] = symbols[90:140]
    left, right = np.triu_indices(len(symbols), 1)
    plain = [next(k for k in range(len(symbols)) if symbols[i + k] != symbols[j + k]) for i, j in zip(left, right, strict=True)]
    assert agreement(grammar(symbols), left, right).tolist() == plain


def test_runs_equal_plain_search():
    draw = np.random.default_rng(3)
    for _ in range(150):
        texts = []
        for size in draw.integers(0, 70, draw.integers(0, 6)):
            text = draw.integers(0, draw.integers(1, 5), size)
            period = draw.integers(1, 9)
            text[size // 3:] = np.resize(text[size // 3:][:period], size - size // 3)
            texts.append(text)
        found = list(zip(*(column.tolist() for column in runs(texts)), strict=True))
        assert found == [(i, *run) for i, text in enumerate(texts) for run in plain_runs(text.tolist())]


def test_texts(spark):
    texts = {1: "so so so so so so it goes", 2: None, 3: "", 4: " a b a b a b a\tb\na b ", 5: "no repeats here", 6: "w " * 50_000}
    docs = spark.createDataFrame([(i, text, 1, 2) for i, text in texts.items()], "doc_id long, text string, runs int, start int")
    rows = {r.doc_id: ([tuple(run) for run in r.runs], r.kept) for r in without_periodic_runs(docs).collect()}
    assert rows == {1: ([(0, 6, 1)], "so it goes"), 2: ([], ""), 3: ([], ""), 4: ([(0, 10, 2)], "a b"), 5: ([], "no repeats here"),
                    6: ([(0, 50_000, 1)], "w")}
    assert without_periodic_runs(docs.limit(0)).count() == 0
