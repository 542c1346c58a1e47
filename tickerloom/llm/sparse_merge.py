"""Vectorized intersection of pairs of sorted arrays using galloping search (Bentley and Yao, 1976)."""

from __future__ import annotations

import numpy as np

from tickerloom.llm.words import concat_ranges

# Number of consecutive probes per cursor. Each search resumes where the previous one ended.
_ENTRIES_PER_CURSOR = 64


def intersect(
    probes: np.ndarray,
    probe_offsets: np.ndarray,
    targets: np.ndarray,
    target_offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into ``probes`` and ``targets`` of the values common to both arrays of each pair.

    Both inputs are concatenations of strictly increasing arrays, where pair ``k`` occupies the slice
    ``offsets[k]:offsets[k + 1]``. A pair takes about ``m log(n / m)`` steps for ``m`` probes and
    ``n`` targets, so pass the shorter arrays as ``probes``.
    """
    n_cursors = -(-np.diff(probe_offsets) // _ENTRIES_PER_CURSOR)
    pair_idx = np.repeat(np.arange(len(n_cursors)), n_cursors)
    probe_idx = probe_offsets[pair_idx] + _ENTRIES_PER_CURSOR * concat_ranges(
        0 * n_cursors, n_cursors
    )
    cursors = target_offsets[pair_idx]
    target_idx = np.full(len(probes), -1)
    for _ in range(_ENTRIES_PER_CURSOR):
        is_active = (probe_idx < probe_offsets[pair_idx + 1]) & (
            cursors < target_offsets[pair_idx + 1]
        )
        if not is_active.any():
            break
        pair_idx = pair_idx[is_active]
        probe_idx = probe_idx[is_active]
        ends = target_offsets[pair_idx + 1]
        search_keys = probes[probe_idx]
        cursors = _galloping_search(targets, cursors[is_active], ends, search_keys)
        is_match = (cursors < ends) & (
            targets.take(cursors, mode="clip") == search_keys
        )
        target_idx[probe_idx[is_match]] = cursors[is_match]
        probe_idx = probe_idx + 1
        cursors = cursors + is_match
    matched_probe_idx = np.flatnonzero(target_idx >= 0)
    return matched_probe_idx, target_idx[matched_probe_idx]


def _galloping_search(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, search_keys: np.ndarray
) -> np.ndarray:
    """Return the first index in each range whose value is at least the search key, or the range's end if none is.

    Doubles the stride until the key is bracketed, then binary searches within the last stride.
    """
    low = starts.copy()
    high = starts.copy()
    stride = 1
    active = np.flatnonzero(values[starts] < search_keys)
    while len(active):
        prev_high, end = high[active], ends[active]
        next_high = np.minimum(prev_high + stride, end)
        low[active], high[active], stride = prev_high + 1, next_high, 2 * stride
        active = active[
            (next_high < end)
            & (values.take(next_high, mode="clip") < search_keys[active])
        ]
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) >> 1
        is_below = values[middle] < search_keys[active]
        low[active[is_below]], high[active[~is_below]] = (
            middle[is_below] + 1,
            middle[~is_below],
        )
        active = active[low[active] < high[active]]
    return low
