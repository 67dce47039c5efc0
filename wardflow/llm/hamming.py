"""Sliding-window SimHash and exact search for fingerprints within a Hamming radius."""

import numpy as np

from wardflow.llm.arrays import lengths_to_offsets, ranges

_BLOCKS = 4
_BLOCK_VALUES = 1 << 16


class WindowSimHash:
    """Weighted SimHash for any window of a sequence with weight up to ``max_window_weight``."""

    def __init__(self, hashes: np.ndarray, weights: np.ndarray, max_window_weight: int):
        self._counter = np.min_scalar_type(max_window_weight)
        votes = np.zeros((len(hashes) + 1, 64), self._counter)
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        np.multiply(bits, weights[:, None], out=votes[1:])
        # Counters are packed into 64-bit words. Carries cancel when two prefix sums are subtracted.
        self._votes = np.cumsum(votes.view(np.uint64), axis=0)
        self._weights = lengths_to_offsets(weights)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return each window's fingerprint, setting each bit by strict weighted majority vote."""
        votes = self._votes.take(ends, axis=0)
        votes -= self._votes.take(starts, axis=0)
        threshold = ((self._weights[ends] - self._weights[starts]) >> 1).astype(
            self._counter
        )
        return np.packbits(votes.view(self._counter) > threshold[:, None]).view(
            np.uint64
        )


class HammingIndex:
    """Multi-index hashing of 64-bit fingerprints (Norouzi, Punjani and Fleet, 2012).

    Fingerprints are split into four blocks. If two are within the radius, at least one block
    differs by at most a quarter of the radius. Each block is indexed under every value within that
    distance, so one lookup per block finds all neighbours.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // _BLOCKS]
        self._tables = []
        for block in _split_blocks(fingerprints):
            keys = (block[:, None] ^ flip_masks).ravel()
            counts = np.bincount(keys, minlength=_BLOCK_VALUES)
            entries = (np.argsort(keys, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            self._tables.append(
                (counts > 0, lengths_to_offsets(counts).astype(np.int32), entries)
            )

    def within_radius(self, queries: np.ndarray) -> np.ndarray:
        """Return three rows: query index, fingerprint index and distance. Pairs may repeat."""
        matches = []
        for block, (occupied, offsets, entries) in zip(
            _split_blocks(queries), self._tables
        ):
            hit_queries = np.flatnonzero(occupied.take(block))
            keys = block[hit_queries].astype(np.intp)
            counts = offsets[keys + 1] - offsets[keys]
            query_idx = np.repeat(hit_queries, counts)
            entry_idx = entries.take(ranges(offsets[keys], counts))
            distance = np.bitwise_count(
                queries.take(query_idx) ^ self._fingerprints.take(entry_idx)
            )
            match_idx = np.flatnonzero(distance <= self._radius)
            matches.append(
                [query_idx[match_idx], entry_idx[match_idx], distance[match_idx]]
            )
        return np.concatenate(matches, axis=1)


def _split_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T
