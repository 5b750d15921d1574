"""Blockwise suffix sorting with a difference cover, for one task's block of text.

Based on Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting" (2007). Splitters partition the suffixes
into buckets that are sorted one at a time, so the full suffix array is never materialized. Only a sample of positions
is ranked up front. For any two suffixes, some shift shorter than one period maps both to sampled positions, so a
single rank comparison breaks a tie of any length.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from opsgauge.llm.batches import (
    key_change_mask,
    dense_ranks,
    run_starts,
    sliding_window_strings,
)

# Difference covers by period: every residue modulo the period is the difference of two cover elements.
COVERS = {
    1: (0,),
    7: (0, 1, 3),
    21: (0, 1, 4, 14, 16),
    64: (0, 1, 2, 5, 14, 16, 34, 42, 59),
}


class SuffixSorter:
    """Sorts suffixes of ``data`` by their first ``depth`` bytes, which must lie within the data."""

    def __init__(self, data: np.ndarray, depth: int):
        self._period = period = max(
            period for period in COVERS if 2 * period - 1 <= depth
        )
        cover = np.array(COVERS[period])
        # Map each difference d to a cover element c such that (c + d) % period is also in the cover.
        self._meeting_points = np.empty(period, np.int64)
        self._meeting_points[(cover - cover[:, None]) % period] = cover[:, None]
        self._slots = np.searchsorted(cover, np.arange(period))

        ranked_bytes = depth - period + 1
        sample = np.minimum(
            np.arange(0, len(data), period)[:, None] + cover, len(data) - 1
        )
        self._ranks = dense_ranks(
            sliding_window_strings(data, ranked_bytes)[sample.ravel()]
        ).reshape(sample.shape)
        self._heads = sliding_window_strings(data, period)
        self._tails = self._heads[depth - period :]

    def buckets(
        self, starts: np.ndarray, bucket_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the suffix array of ``starts`` by bucket, with a mask of suffixes that differ from the previous one."""
        sampled_prefixes = np.sort(self._heads[starts[:: max(bucket_size // 16, 1)]])
        splitters = np.unique(sampled_prefixes[16::16])
        chunks = (
            starts[offset : offset + bucket_size]
            for offset in range(0, len(starts), bucket_size)
        )
        bucket_ids = np.concatenate(
            [np.searchsorted(splitters, self._heads[chunk]) for chunk in chunks]
        )
        bucket_order = np.argsort(bucket_ids, kind="stable")
        for start, end in pairwise(
            [*run_starts(bucket_ids[bucket_order]), len(starts)]
        ):
            yield self._sorted(starts[bucket_order[start:end]])

    def _sorted(self, bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort by the first ``period`` bytes, then break ties with a quicksort vectorized across all tied groups."""
        prefixes = self._heads[bucket]
        prefix_order = np.argsort(prefixes)
        order = bucket[prefix_order]
        is_group_start = key_change_mask(prefixes[prefix_order])
        tied = np.arange(len(order))
        while len(
            tied := tied[
                ~(is_group_start[tied] & np.append(is_group_start[tied][1:], True))[
                    : len(tied)
                ]
            ]
        ):
            group_starts = np.flatnonzero(is_group_start[tied])
            group_ids = np.cumsum(is_group_start[tied]) - 1
            pivots = order[
                tied[(group_starts + np.append(group_starts[1:], len(tied))) // 2]
            ]
            signs = self._compare(order[tied], pivots[group_ids])
            permutation = np.argsort(3 * group_ids + signs, kind="stable")
            order[tied], is_group_start[tied] = order[
                tied[permutation]
            ], key_change_mask(group_ids, signs[permutation])
            tied = tied[signs[permutation] != 0]
        return order, is_group_start

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffixes whose first ``period`` bytes are equal, returning -1, 0 or 1 for each pair.

        Pairs with equal sample ranks are compared on the last ``period`` bytes within the sort depth.
        """
        shifts = (
            self._meeting_points[(right - left) % self._period] - left
        ) % self._period
        signs = np.sign(self._rank(left + shifts) - self._rank(right + shifts))
        tied = np.flatnonzero(signs == 0)
        left_tails = self._tails[left[tied]]
        right_tails = self._tails[right[tied]]
        signs[tied] = (left_tails > right_tails).astype(np.int64) - (
            left_tails < right_tails
        )
        return signs

    def _rank(self, positions: np.ndarray) -> np.ndarray:
        return self._ranks[
            positions // self._period, self._slots[positions % self._period]
        ]
