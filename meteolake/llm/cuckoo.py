"""A cuckoo filter over 64-bit keys: membership in two bytes a key, with deletion."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

SLOTS = 4
#: Share of a table's slots that is filled before a larger table is opened.
FULL = 0.85
FIRST_BUCKETS = 1 << 10
#: Rounds of moving marks before the remaining ones go to a fresh table.
ROUNDS = 200


class CuckooFilter:
    """Each key leaves a mark of 16 bits in one of two buckets. Works on arrays of keys at a time.

    A key that was added is always found; another one is found by mistake
    about once in ten thousand times. Only added keys may be removed.
    """

    def __init__(self, tables: Iterable[bytes] = ()) -> None:
        self.tables = [np.frombuffer(t, "<u2").reshape(-1, SLOTS).copy() for t in tables]
        self.used = int(np.count_nonzero(self.tables[-1])) if self.tables else 0

    def to_bytes(self) -> list[bytes]:
        """The tables, as the constructor takes them."""
        return [t.tobytes() for t in self.tables]

    @staticmethod
    def marks(keys: np.ndarray) -> np.ndarray:
        """What a key leaves in a bucket; never 0, which means free."""
        return np.maximum(keys >> np.uint64(48), np.uint64(1)).astype(np.uint16)

    @staticmethod
    def other(buckets: np.ndarray, marks: np.ndarray, table: np.ndarray) -> np.ndarray:
        """The second bucket of a mark, seen from either one."""
        return buckets ^ (marks.astype(np.int64) * 0x5BD1E995 >> 7 & len(table) - 1)

    def found(self, keys: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether a table has each key's mark, and in which flat slot."""
        marks, first = self.marks(keys), (keys & np.uint64(len(table) - 1)).astype(np.int64)
        second = self.other(first, marks, table)
        same = np.hstack([table[first] == marks[:, None], table[second] == marks[:, None]])
        slot = same.argmax(axis=1)
        return same.any(axis=1), np.where(slot < SLOTS, first, second) * SLOTS + slot % SLOTS

    def has(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key was added, or is taken for one that was."""
        out = np.zeros(len(keys), bool)
        for table in self.tables:
            out |= self.found(keys, table)[0]
        return out

    def add(self, keys: np.ndarray) -> None:
        """Add keys, each of which leaves a mark of its own."""
        if not self.tables or self.used + len(keys) > FULL * self.tables[-1].size:
            buckets = max(FIRST_BUCKETS, 2 * len(self.tables[-1]) if self.tables else 0)
            while len(keys) > FULL * SLOTS * buckets:
                buckets *= 2
            self.open(buckets)
        marks = self.marks(keys)
        buckets = (keys & np.uint64(len(self.tables[-1]) - 1)).astype(np.int64)
        rounds = 0
        while len(marks):
            if rounds == ROUNDS:
                self.open(len(self.tables[-1]))  # places stay valid in a table of the same size
                rounds = 0
            marks, buckets = self.place(marks, buckets, rounds)
            rounds += 1

    def open(self, buckets: int) -> None:
        """Start an empty table, into which new keys go."""
        self.tables.append(np.zeros((buckets, SLOTS), np.uint16))
        self.used = 0

    def place(self, marks: np.ndarray, buckets: np.ndarray, turn: int) -> tuple[np.ndarray, np.ndarray]:
        """Fill free slots. In full buckets one mark takes another's slot; those left over go on to their second bucket."""
        table = self.tables[-1]
        order = np.argsort(buckets, kind="stable")
        marks, buckets = marks[order], buckets[order]
        starts = np.flatnonzero(np.diff(buckets, prepend=-1))
        nth = np.arange(len(buckets)) - np.repeat(starts, np.diff(starts, append=len(buckets)))
        free = table[buckets] == 0
        count = free.sum(axis=1)
        fits = nth < count
        slot = (free & (free.cumsum(axis=1) == nth[:, None] + 1)).argmax(axis=1)
        table[buckets[fits], slot[fits]] = marks[fits]
        self.used += int(fits.sum())
        swaps = nth == np.maximum(count, 0)
        at = (marks[swaps].astype(np.int64) + turn) % SLOTS
        marks[swaps], table[buckets[swaps], at] = table[buckets[swaps], at], marks[swaps]
        marks, buckets = marks[~fits], buckets[~fits]
        return marks, self.other(buckets, marks, table)

    def remove(self, keys: np.ndarray) -> None:
        """Take away the marks of keys that were added, one for each.

        A key whose mark stands in several tables keeps it, since only one of
        them is its own. It is then still found, by mistake.
        """
        there = np.array([self.found(keys, table)[0] for table in self.tables]).reshape(len(self.tables), len(keys))
        for table, own in zip(self.tables, there & (there.sum(axis=0) == 1), strict=True):
            rest = keys[own]
            while len(rest):
                slots = self.found(rest, table)[1]
                _, once = np.unique(slots, return_index=True)  # keys with equal marks take a slot each
                table.reshape(-1)[slots[once]] = 0
                rest = np.delete(rest, once)
        self.used = int(np.count_nonzero(self.tables[-1])) if self.tables else 0
