"""A cuckoo filter over 64-bit hashes whose insertions and deletions work on whole arrays.

A hash leaves a 16-bit fingerprint in one of two buckets of four slots; the second bucket is
the first XOR a hash of the fingerprint, so either can be found from the other.  A full filter
is doubled: the fingerprints of a doubled filter cannot be rehashed, so the filter keeps a list
of layers, each twice as large as the last, and a lookup asks all of them."""

from __future__ import annotations

import numpy as np

SLOTS = 4
FIRST_BUCKETS = 1 << 10
MOST_KICKS = 200


class CuckooFilter:
    def __init__(self, layers: list[np.ndarray] | None = None):
        self.layers = layers if layers is not None else [np.zeros((FIRST_BUCKETS, SLOTS), "u2")]

    @staticmethod
    def _places(hashes: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        marks = (hashes >> np.uint64(48)).astype("u2")
        marks[marks == 0] = 1  # zero stands for a free slot
        return marks, (hashes & np.uint64(len(table) - 1)).astype("i8")

    @staticmethod
    def _other(buckets: np.ndarray, marks: np.ndarray, table: np.ndarray) -> np.ndarray:
        return buckets ^ (marks.astype("i8") * 0x5BD1E995 & (len(table) - 1))

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """False only for hashes that are certainly absent."""
        found = np.zeros(len(hashes), bool)
        for table in self.layers:
            marks, buckets = self._places(hashes, table)
            for at in (buckets, self._other(buckets, marks, table)):
                found |= (table[at] == marks[:, None]).any(axis=1)
        return found

    def add(self, hashes: np.ndarray) -> None:
        table = self.layers[-1]
        if np.count_nonzero(table) + len(hashes) > 0.85 * table.size:
            wanted = max(2 * len(table), len(hashes) * 2 // SLOTS)
            self.layers.append(np.zeros((1 << int(wanted - 1).bit_length(), SLOTS), "u2"))
        left = self._place_all(*self._places(hashes, self.layers[-1]), self.layers[-1], hashes)
        if len(left):
            self.layers.append(np.zeros((2 * len(self.layers[-1]), SLOTS), "u2"))
            self.add(left)

    def _place_all(
        self, marks: np.ndarray, buckets: np.ndarray, table: np.ndarray, hashes: np.ndarray
    ) -> np.ndarray:
        """Place fingerprints round by round; where both buckets are full, a random slot's
        holder moves to its other bucket.  On failure nothing is kept and all hashes return."""
        before, chance = table.copy(), np.random.default_rng(len(marks))
        for _ in range(MOST_KICKS):
            for _ in range(2):
                marks, buckets = self._fill_free(marks, buckets, table)
                if not len(marks):
                    return hashes[:0]
                buckets = self._other(buckets, marks, table)
            _, one = np.unique(buckets, return_index=True)
            slots = chance.integers(0, SLOTS, len(one))
            moved = table[buckets[one], slots]
            table[buckets[one], slots] = marks[one]
            marks[one] = moved
            buckets[one] = self._other(buckets[one], moved, table)
            taken = marks != 0
            marks, buckets = marks[taken], buckets[taken]
        table[:] = before
        return hashes

    @staticmethod
    def _fill_free(marks: np.ndarray, buckets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Fill free slots in bucket order; what finds none is returned."""
        order = np.argsort(buckets, kind="stable")
        marks, buckets = marks[order], buckets[order]
        starts = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]]) if len(buckets) else buckets
        place = np.arange(len(buckets)) - np.repeat(starts, np.diff(np.r_[starts, len(buckets)]))
        for slot in range(SLOTS):
            free = table[buckets, slot] == 0
            fits = free & (place == 0)
            table[buckets[fits], slot] = marks[fits]
            place = place - free  # the next in line takes the next free slot
            marks, buckets, place = marks[~fits], buckets[~fits], place[~fits]
        return marks, buckets

    def remove(self, hashes: np.ndarray) -> None:
        """Forget hashes that were added before, one copy each."""
        for value in hashes:
            one = np.array([value], "u8")
            for table in reversed(self.layers):
                marks, buckets = self._places(one, table)
                places = (buckets[0], self._other(buckets, marks, table)[0])
                hit = next(((b, s) for b in places for s in range(SLOTS) if table[b, s] == marks[0]), None)
                if hit:
                    table[hit] = 0
                    break

    def to_bytes(self) -> bytes:
        sizes = np.array([len(self.layers), *map(len, self.layers)], "<i8")
        return sizes.tobytes() + b"".join(table.astype("<u2").tobytes() for table in self.layers)

    @staticmethod
    def from_bytes(data: bytes) -> CuckooFilter:
        count = int(np.frombuffer(data, "<i8", 1)[0])
        sizes, at, layers = np.frombuffer(data, "<i8", count, 8), 8 * (count + 1), []
        for size in sizes:
            layers.append(np.frombuffer(data, "<u2", size * SLOTS, at).reshape(-1, SLOTS).copy())
            at += 2 * SLOTS * size
        return CuckooFilter(layers)
