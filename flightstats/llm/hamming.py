"""Multi-index hashing: binary codes found by blocks of their bits.

A code within R bits of another differs by at most R // m bits in one of m
blocks, so looking up all block values that near finds every such code.
"""

from __future__ import annotations

import itertools

import numpy as np


def flips(width: int, radius: int) -> np.ndarray:
    """All values of ``width`` bits with exactly ``radius`` bits set."""
    masks = [sum(1 << b for b in bits) for bits in itertools.combinations(range(width), radius)]
    return np.array(masks, np.int64)


def block_values(codes: np.ndarray, at: np.uint64, width: int) -> np.ndarray:
    """The ``width`` bits from bit ``at`` on of each code."""
    return ((codes >> at) & np.uint64((1 << width) - 1)).astype(np.int64)


class MultiIndex:
    """64-bit codes, indexed by the value of each of several blocks of bits."""

    def __init__(self, codes: np.ndarray, blocks: int):
        self.codes = codes.astype(np.uint64)
        edges = [64 * b // blocks for b in range(blocks + 1)]
        self.blocks = [(np.uint64(a), b - a) for a, b in zip(edges, edges[1:])]
        self.tables = []
        for at, width in self.blocks:
            values = block_values(self.codes, at, width)
            starts = np.zeros((1 << width) + 1, np.int64)
            starts[1:] = np.cumsum(np.bincount(values, minlength=1 << width))
            self.tables.append((starts, np.argsort(values, kind="stable")))
        self.masks: dict[tuple[int, int], np.ndarray] = {}

    def at_radius(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, code) of positions that differ by exactly ``radius`` bits in some block."""
        found = []
        for (at, width), (starts, order) in zip(self.blocks, self.tables):
            if radius > width:
                continue
            if (width, radius) not in self.masks:
                self.masks[width, radius] = flips(width, radius)
            values = block_values(queries, at, width)[:, None] ^ self.masks[width, radius]
            low, count = starts[values].ravel(), (starts[values + 1] - starts[values]).ravel()
            hit = np.flatnonzero(count)
            low, count = low[hit], count[hit]
            ends = np.cumsum(count)
            steps = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - count, count)
            found.append((np.repeat(hit // values.shape[1], count), order[np.repeat(low, count) + steps]))
        if not found:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        pairs = np.unique(np.concatenate([q for q, _ in found]) * len(self.codes) + np.concatenate([c for _, c in found]))
        return pairs // len(self.codes), pairs % len(self.codes)

    def nearest(self, queries: np.ndarray, k: int, reach: np.ndarray | None = None) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per query the codes that can be among the k nearest, and their distances.

        The block radius grows by one until the k-th distance found so far is
        covered: after radius r every code within blocks * (r + 1) - 1 bits is known.
        All codes as near as the k-th are returned.  With ``reach``, a distance
        within which each query is known to have k codes elsewhere, farther codes
        are left out, and the radius need not grow beyond it.
        """
        reach = np.full(len(queries), 64) if reach is None else reach
        k = min(k, len(self.codes))
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries)
        open_, radius = np.arange(len(queries)), 0
        while len(open_) and k:
            query, code = self.at_radius(queries[open_], radius)
            distance = np.bitwise_count(queries[open_][query] ^ self.codes[code]).astype(np.int64)
            cuts = np.searchsorted(query, np.arange(len(open_) + 1))
            covered, left = len(self.blocks) * (radius + 1) - 1, []
            for n, q in enumerate(open_):
                new = slice(cuts[n], cuts[n + 1])
                codes, where = np.unique(np.append(best[q][0], code[new]), return_index=True)
                far = np.append(best[q][1], distance[new])[where]
                kth = np.partition(far, k - 1)[k - 1] if len(far) >= k else 64
                kth = min(kth, reach[q])
                codes, far = codes[far <= kth], far[far <= kth]
                if kth > covered:
                    left.append(q)
                best[q] = codes, far
            open_, radius = np.array(left, np.int64), radius + 1
        return best


class RadiusIndex:
    """64-bit codes, stored under every block value near theirs, so that a query looks up its own values only."""

    def __init__(self, codes: np.ndarray, blocks: int, bits: int):
        self.codes, self.bits = codes.astype(np.uint64), bits
        edges = [64 * b // blocks for b in range(blocks + 1)]
        self.tables = []
        for at, end in zip(edges, edges[1:]):
            width = end - at
            masks = np.concatenate([flips(width, r) for r in range(min(width, bits // blocks) + 1)])
            values = (block_values(self.codes, np.uint64(at), width)[:, None] ^ masks).ravel()
            order = np.argsort(values, kind="stable")
            starts = np.searchsorted(values[order], np.arange((1 << width) + 1)).astype(np.int32)
            self.tables.append((np.uint64(at), width, starts, (order // len(masks)).astype(np.int32)))

    def within(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (query, code) of positions that differ in at most ``bits`` bits."""
        pairs = []
        for at, width, starts, owners in self.tables:
            values = block_values(queries, at, width)
            low, count = starts[values], starts[values + 1] - starts[values]
            ends = np.cumsum(count)
            steps = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - count, count)
            pairs.append(np.repeat(np.arange(len(queries)), count) * len(self.codes) + owners[np.repeat(low, count) + steps])
        query, code = np.divmod(np.unique(np.concatenate(pairs)), max(1, len(self.codes)))
        near = np.bitwise_count(queries[query] ^ self.codes[code]) <= self.bits
        return query[near], code[near]
