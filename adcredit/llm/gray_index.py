"""A hierarchical index over 64-bit fingerprints for exact searches within a few bits.

Fingerprints are sorted by Gray rank, so neighbours in the order differ in few bits.  Groups of
eight neighbours form the lowest nodes, groups of eight nodes the next ones, and so on.  A node
holds the bits on which all its members agree, less those that a node above it already holds.
A search goes down from the top and adds up, node by node, the bits on which the query differs;
as soon as the sum passes the limit, the whole group is left out."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

FANOUT = 8
#: Pairs of query and node that are followed at once; more are split in halves.
MOST_PAIRS = 1 << 21


def gray_rank(values: np.ndarray) -> np.ndarray:
    """The place of each bit pattern in the Gray sequence."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Index ``values`` (unsigned 64-bit) within the groups named by ``groups``; a search
    compares members of one group only."""

    def __init__(self, values: np.ndarray, groups: np.ndarray):
        self.order = np.lexsort((gray_rank(values), groups))
        self.values, groups = values[self.order], groups[self.order]
        starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
        sizes = np.diff(np.r_[starts, len(groups)])
        place = np.arange(len(groups)) - np.repeat(starts, sizes)
        self.top = np.repeat(np.arange(len(starts)), sizes)
        # Per level, from single values up: where each node's children start, the bits that
        # all its members have set, and the bits on which they agree.
        all_set = any_set = self.values
        below = np.arange(len(groups))
        self.levels = [(below, self.values, np.full(len(groups), ~np.uint64(0)))]
        width = 1
        while len(below) > len(starts):
            width *= FANOUT
            nodes = np.flatnonzero(place % width == 0)
            children = np.searchsorted(below, nodes)
            all_set, any_set = np.bitwise_and.reduceat(all_set, children), np.bitwise_or.reduceat(any_set, children)
            depth = np.diff(np.r_[children, len(below)])
            agreed = ~(all_set ^ any_set)
            first, pattern, mask = self.levels[-1]
            self.levels[-1] = (first, pattern, mask & ~np.repeat(agreed, depth))
            self.levels.append((np.r_[children, len(below)], all_set, agreed))
            below = nodes

    def pairs_within(self, limit: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions (in the input) of all pairs in a group that differ in ``limit`` bits or fewer."""
        top = len(self.levels) - 1
        for start in range(0, len(self.values), 4096):
            query = np.arange(start, min(start + 4096, len(self.values)))
            stack = [(top, query, self.top[query], np.zeros(len(query), "u1"))]
            while stack:
                depth, query, node, differ = stack.pop()
                children, pattern, mask = self.levels[depth]
                differ = differ + np.bitwise_count((self.values[query] ^ pattern[node]) & mask[node])
                near = differ <= limit
                query, node, differ = query[near], node[near], differ[near]
                if depth == 0:
                    once = node < query
                    if once.any():
                        yield self.order[query[once]], self.order[node[once]]
                    continue
                parts = max(1, -(-len(query) * FANOUT // MOST_PAIRS))
                for part in np.array_split(np.arange(len(query)), parts):
                    counts = children[node[part] + 1] - children[node[part]]
                    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                    stack.append((
                        depth - 1,
                        np.repeat(query[part], counts),
                        np.repeat(children[node[part]], counts) + within,
                        np.repeat(differ[part], counts),
                    ))

