"""Iterative sigma clipping against a plain loop."""

from __future__ import annotations

import random

import numpy as np

from meteolake.plans.stats import sigma_clip


def test_sigma_clip_matches_loop(spark):
    rnd = random.Random(3)
    # Made-up values: a normal place with outliers at several scales, a constant one, a single value.
    rows = [(1, rnd.gauss(20, 2)) for _ in range(300)] + [(1, 60.0), (1, 45.0), (1, 33.0)]
    rows += [(2, 5.0)] * 20 + [(3, 7.5)]
    got = {r.location_id: r for r in sigma_clip(spark.createDataFrame(rows, "location_id BIGINT, value DOUBLE")).collect()}
    for loc in (1, 2, 3):
        kept = np.array([v for l, v in rows if l == loc])
        total, rounds = len(kept), 0
        while True:
            m, s = kept.mean(), kept.std()
            nxt = kept[np.abs(kept - m) <= 3 * s]
            if len(nxt) == len(kept):
                break
            kept, rounds = nxt, rounds + 1
        r = got[loc]
        assert (r.kept, r.removed, r.rounds) == (len(kept), total - len(kept), rounds)
        assert np.isclose(r.mean, kept.mean()) and np.isclose(r.std, kept.std())
    assert got[1].rounds >= 2
