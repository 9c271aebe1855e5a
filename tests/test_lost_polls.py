"""Alerts for lost polls: however the two streams are cut and whichever runs ahead."""

from __future__ import annotations

import datetime as dt

import pytest

from meteolake.plans import streams
from meteolake.streaming import lost_polls
from meteolake.streaming.lost_polls import EVENT, STATE, lost_polls_batch

T0 = dt.datetime(2026, 3, 1, 10, 0, 0, 500)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


# Made-up polls (id, minute) and messages (id, minute): in time, on the deadline, late, too early, never sent, still open.
POLLS = [(1, 0), (2, 1), (2, 1), (3, 2), (4, 3), (5, 4), (5, 4), (6, 30), (7, 31)]
MESSAGES = [(5, 1), (1, 5), (2, 11), (3, 13), (None, 20), (99, 21), (7, 41)]
POLL_EVENTS = [(True, i, f"city {i}", at(m)) for i, m in POLLS]
MESSAGE_EVENTS = [(False, i, None, at(m)) for i, m in MESSAGES]


@pytest.mark.parametrize("batches", [
    [POLL_EVENTS + MESSAGE_EVENTS],
    [POLL_EVENTS, MESSAGE_EVENTS],
    [MESSAGE_EVENTS, POLL_EVENTS],
    [POLL_EVENTS[:2], MESSAGE_EVENTS[:5], POLL_EVENTS[2:6], [], POLL_EVENTS[6:], MESSAGE_EVENTS[5:]],
])
def test_alerts(spark, batches):
    state, alerts = spark.createDataFrame([], STATE), []
    for rows in batches:
        new, state = lost_polls_batch(spark.createDataFrame(rows, EVENT), state)
        alerts += [(r.response_id, r.CityName, r.received_at, r.deadline) for r in new.collect()]
        state = spark.createDataFrame(state.collect(), STATE)
    assert sorted(alerts) == [(i, f"city {i}", at(m), at(m + 10)) for i, m in ((3, 2), (4, 3), (5, 4), (6, 30))]
    # Only the newest poll, the message sent after it and the two marks are left.
    assert state.count() == 4


def test_batch_is_held_until_alerts_and_state_are_written(spark, sf0001, monkeypatch):
    batches = []

    def step(batch, state):
        batches.append((batch, batch.storageLevel.useDisk))
        return lost_polls_batch(batch, state)

    monkeypatch.setattr(lost_polls, "lost_polls_batch", step)
    streams.stream_lost_polls(spark, sf0001)
    assert batches and all(held and not batch.storageLevel.useDisk for batch, held in batches)


def test_odd_events(spark):
    # Made-up events: no id, no time, a poll without a city, copies of a message, and copies of a poll under two times.
    rows = [(True, None, "x", at(0)), (True, 1, "x", None), (True, 2, None, at(0)), (True, 3, "x", at(5)), (True, 3, "x", at(0)),
            (False, None, None, at(1)), (False, 1, None, at(1)), (False, 3, None, at(11)), (False, 3, None, at(11)), (False, 2, None, None), (False, 9, None, at(60))]
    alerts, _ = lost_polls_batch(spark.createDataFrame(rows, EVENT), spark.createDataFrame([], STATE))
    assert sorted((r.response_id, r.CityName) for r in alerts.collect()) == [(2, None), (3, "x")]
