"""Find all runs (maximal repetitions) in a sequence using branching tandem repeats and an enhanced suffix array.

Based on Stoye and Gusfield (2002) and Abouelhoda, Kurtz and Ohlebusch (2004). A *square*, or tandem repeat, is a
substring followed by a copy of itself. It is *branching* if the next symbol does not continue its period. A branching
square of period d starts at i if and only if the suffixes at i and i + d have a longest common prefix (LCP) of exactly
d, meaning they lie in different children of an LCP interval of depth d. Every run ends in such a square. No suffix tree
is built; every step is vectorised.

A sequence of n symbols takes O(n log^2 n) time and O(n) memory, however repetitive it is.
"""

from collections.abc import Iterator

import numpy as np

from musterbook.llm.tasks import sizes_to_offsets, chunk_ranges_by_size

_CHECKS_AT_ONCE = 1 << 17


def find_all_runs(sequence: np.ndarray) -> np.ndarray:
    """Return a (start, length, period) row per run in a sequence of non-negative integers, sorted by start and period.

    A run is at least twice as long as its smallest period and cannot be extended in either direction.
    """
    # Add a unique sentinel at each end so that every comparison terminates.
    symbols = np.concatenate(([-2], sequence, [-1]), dtype=np.int32)
    squares = np.concatenate(
        [np.empty((0, 2), np.int32), *_iter_branching_squares(symbols)]
    )
    runs = np.concatenate(
        [np.empty((0, 3), np.int64), *_merge_into_runs(symbols, squares)]
    )
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))] - (1, 0, 0)


def _build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and its inverse by prefix doubling. Each pass sorts only the suffixes still tied."""
    suffix_array = np.arange(len(symbols), dtype=np.int32)
    rank = np.empty(len(symbols), np.int32)
    positions = suffix_array.copy()
    keys = symbols
    prefix_length = 1
    while len(positions):
        sort_order = np.argsort(keys)
        suffixes = suffix_array[positions[sort_order]]
        keys = keys[sort_order]
        is_first = np.append(True, keys[1:] != keys[:-1])
        suffix_array[positions], rank[suffixes] = suffixes, np.maximum.accumulate(
            positions * is_first
        )
        is_tied = ~(is_first & np.append(is_first[1:], True))
        positions = positions[is_tied]
        suffixes = suffixes[is_tied]
        keys = rank[suffixes].astype(np.int64) << 32 | rank[suffixes + prefix_length]
        prefix_length = 2 * prefix_length
    return suffix_array, rank


def _build_lcp_array(
    symbols: np.ndarray, suffix_array: np.ndarray, rank: np.ndarray
) -> np.ndarray:
    """Compute the LCP length of each suffix and its predecessor in the suffix array.

    If both are preceded by the same symbol, their match ends where that of the suffix one position earlier does. Only
    the remaining (irreducible) pairs are compared, which takes O(n log n) symbol comparisons in total
    (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    predecessors = suffix_array[rank - 1]
    irreducible = np.flatnonzero(np.roll(symbols, 1) != symbols[predecessors - 1])
    match_ends = np.zeros_like(suffix_array)
    match_ends[irreducible] = irreducible + _match_lengths(
        symbols, irreducible, predecessors[irreducible], direction=1
    )
    return np.maximum.accumulate(match_ends)[suffix_array] - suffix_array


def _match_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray, direction: int
) -> np.ndarray:
    """Return the match length in ``direction`` for each pair of distinct positions, using doubling windows."""
    lengths, pending, n_compared = (
        np.zeros(len(left), np.int32),
        np.arange(len(left)),
        0,
    )
    while len(pending):
        window_size = min(n_compared + 1, max(1, _CHECKS_AT_ONCE // len(pending)))
        offsets = direction * np.arange(n_compared, n_compared + window_size)
        left_symbols, right_symbols = (
            symbols.take(side[pending, None] + offsets, mode="clip")
            for side in (left, right)
        )
        matched = np.logical_and.accumulate(left_symbols == right_symbols, axis=1)
        lengths[pending] = n_compared + matched.sum(axis=1)
        pending, n_compared = pending[matched[:, -1]], n_compared + window_size
    return lengths


def _build_min_tree(values: np.ndarray) -> list[np.ndarray]:
    """Build a min segment tree as a list of levels, leaves first, each with the pairwise minima of the previous one."""
    levels = [values]
    while len(levels[-1]) > 1:
        padded = np.pad(levels[-1], (0, len(levels[-1]) % 2))
        levels.append(np.minimum(padded[::2], padded[1::2]))
    return levels


def _find_first_below(
    levels: list[np.ndarray], starts: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Find the first index at or after each start whose value is below its limit. Such an index must exist."""
    values, indices = levels[0], starts.copy()
    pending = np.flatnonzero(values[starts] >= limits)
    if len(pending):
        left_child = 2 * _find_first_below(
            levels[1:], (starts[pending] + 1) // 2, limits[pending]
        )
        indices[pending] = left_child + (values[left_child] >= limits[pending])
    return indices


def _iter_child_boundaries(lcp: np.ndarray) -> Iterator[np.ndarray]:
    """Yield every boundary between adjacent children of an LCP interval, batched into four-row arrays.

    The rows hold the interval's depth, the start of the left child, the boundary and the interval's exclusive end.
    """
    forward_tree = _build_min_tree(np.pad(lcp, (0, 1)))
    reverse_tree = _build_min_tree(lcp[::-1])
    last_index = len(lcp) - 1
    for chunk_start in range(0, len(lcp), _CHECKS_AT_ONCE):
        boundary = chunk_start + np.flatnonzero(
            lcp[chunk_start : chunk_start + _CHECKS_AT_ONCE]
        )
        depth = lcp[boundary]
        start = last_index - _find_first_below(
            reverse_tree, last_index - boundary + 1, depth + 1
        )
        stop = _find_first_below(forward_tree, boundary + 1, depth)
        boundaries = np.stack([depth, start, boundary, stop])
        for low, high in chunk_ranges_by_size(
            np.minimum(boundary - start, stop - boundary), _CHECKS_AT_ONCE
        ):
            yield boundaries[:, low:high]


def _iter_branching_squares(symbols: np.ndarray) -> Iterator[np.ndarray]:
    """Yield batches of (end, period) rows, one row per branching square.

    Each pair of suffixes from different children maps to one boundary, with one suffix in the child just before it and
    the other in a later child. Only the smaller side is scanned, so each suffix is scanned at most log n times.
    """
    suffix_array, rank = _build_suffix_array(symbols)
    for boundaries in _iter_child_boundaries(
        _build_lcp_array(symbols, suffix_array, rank)
    ):
        sizes = np.diff(boundaries[1:], axis=0).min(axis=0)
        depth, start, boundary, stop = boundaries.repeat(sizes, axis=1)
        is_left_smaller = boundary - start <= stop - boundary
        offset = np.arange(len(depth)) - sizes_to_offsets(sizes)[:-1].repeat(sizes)
        suffix = suffix_array[np.where(is_left_smaller, start, boundary) + offset]
        for candidate in (suffix - depth, suffix + depth):
            candidate_rank = rank.take(candidate, mode="clip")
            crosses_boundary = (
                (start <= candidate_rank)
                & (candidate_rank < stop)
                & ((candidate_rank >= boundary) == is_left_smaller)
            )
            end = np.maximum(suffix, candidate) + depth
            yield np.column_stack(
                [end[crosses_boundary], depth[crosses_boundary]]
            ).astype(np.int32)


def _merge_into_runs(symbols: np.ndarray, squares: np.ndarray) -> Iterator[np.ndarray]:
    """Build runs by extending the shortest square at each end position to the left while its period holds.

    Longer squares within that run are skipped, since their periods are multiples of the run's period.
    """
    ends, periods = squares[np.lexsort((squares[:, 1], squares[:, 0]))].T
    while len(ends):
        is_shortest = np.append(True, ends[1:] != ends[:-1])
        end = ends[is_shortest]
        period = periods[is_shortest]
        preceding_index = end - 2 * period - 1
        length = 2 * period + _match_lengths(
            symbols, preceding_index, preceding_index + period, direction=-1
        )
        yield np.column_stack([end - length, length, period])
        is_unmerged = 2 * periods > length[np.cumsum(is_shortest) - 1]
        ends = ends[is_unmerged]
        periods = periods[is_unmerged]
