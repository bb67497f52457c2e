"""Bounded Levenshtein distance checks for pairs of strings."""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_MIN_VECTORIZED_PAIRS = 6
_CELLS_PER_BATCH = 1 << 16
_MAX_STRIDE = 512


def within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two strings is at most ``max_edits``.

    Uses Myers' bit-parallel algorithm on a diagonal band (Hyyrö, 2003). Bit vectors hold the
    vertical deltas of ``2 * max_edits + 1`` cells in one column, and the band shifts down one row
    per column. The distance along the last cell's diagonal never decreases, so the search exits
    as soon as it exceeds ``max_edits``.
    """
    if abs(len(left) - len(right)) > max_edits:
        return False
    left, right = _strip_common_prefix(left, right)
    text, pattern = sorted(_strip_common_prefix(left[::-1], right[::-1]), key=len)
    distance = len(pattern) - len(text)

    band_mask = (1 << 2 * max_edits + 1) - 1
    final_diagonal = 1 << max_edits + distance
    vert_pos = band_mask & ~((1 << max_edits) - 1)
    vert_neg = 0
    # Maps each character to the column where it last entered the band and its bitmask there.
    char_masks: dict[str, tuple[int, int]] = {}

    def get_match_mask(character: str, column: int) -> int:
        last_column, mask = char_masks.get(character, (column, 0))
        return mask >> column - last_column

    for column in range(-max_edits, len(text)):
        if next_char := pattern[column + max_edits : column + max_edits + 1]:
            char_masks[next_char] = (
                column,
                get_match_mask(next_char, column) | 1 << 2 * max_edits,
            )
        if column < 0:
            continue
        matches = get_match_mask(text[column], column)
        diag_zero = (
            (((matches & vert_pos) + vert_pos) ^ vert_pos) | matches | vert_neg
        ) & band_mask
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        vert_neg = horiz_pos & diag_zero >> 1
        vert_pos = (horiz_neg | ~(horiz_pos | diag_zero >> 1)) & band_mask
        distance += not diag_zero & final_diagonal
        if distance > max_edits:
            return False
    return True


def _strip_common_prefix(left: str, right: str) -> tuple[str, str]:
    ends = range(1, min(len(left), len(right)) + 1)
    prefix_length = bisect_left(ends, True, key=lambda end: left[:end] != right[:end])
    return left[prefix_length:], right[prefix_length:]


def pairs_within_edit_distance(
    texts: list[str], pairs: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Apply ``within_edit_distance`` to each row of ``pairs`` (two indices into ``texts``)."""
    if len(pairs) < _MIN_VECTORIZED_PAIRS:
        rows = zip(pairs.tolist(), limits.tolist())
        return np.array(
            [within_edit_distance(texts[a], texts[b], limit) for (a, b), limit in rows],
            bool,
        )
    lengths = np.array(list(map(len, texts)))
    padded = "".join(texts) + " " * _MAX_STRIDE
    windows = sliding_window_view(
        np.frombuffer(padded.encode("utf-32-le"), "<u4"), _MAX_STRIDE
    )
    pairs = np.take_along_axis(pairs, lengths[pairs].argsort(axis=1), axis=1)
    table = np.column_stack(
        ((np.cumsum(lengths) - lengths)[pairs], lengths[pairs], limits)
    )
    batch_size = 1 + _CELLS_PER_BATCH // (limits.max() + 1)
    batches = (
        table[start : start + batch_size] for start in range(0, len(table), batch_size)
    )
    return np.concatenate(
        [_ukkonen_within_distance(windows, batch) for batch in batches]
    )


def _ukkonen_within_distance(windows: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Check each pair against its edit limit with Ukkonen's diagonal algorithm (1985), vectorized.

    Each row of ``table`` holds two start offsets, two lengths and a limit, shorter text first.
    ``frontier`` holds the furthest offset reached in the shorter text with the current number of
    edits, for each diagonal starting at ``min_diag``.
    """
    is_match = np.zeros(len(table), bool)
    rows = np.flatnonzero(table[:, 3] - table[:, 2] <= table[:, 4])
    frontier, min_diag, edits = np.full((len(rows), 1), -1), 0, 0
    while len(rows):
        left, right, short_len, long_len, limits = table[rows].T[:, :, None]
        final_diag = long_len - short_len
        budget = limits - edits
        low = max(-edits, (final_diag - budget).min())
        high = min(edits, (final_diag + budget).max())
        diagonals = np.arange(low, high + 1)
        previous = np.full((len(rows), frontier.shape[1] + 4), -2)
        previous[:, 2:-2] = frontier
        previous = previous[:, low - min_diag + 1 : high - min_diag + 4]
        ends = np.minimum(short_len, long_len - diagonals)
        frontier = np.maximum(
            np.maximum(previous[:, 1:-1], previous[:, 2:]) + 1, previous[:, :-2]
        )
        frontier = np.minimum(frontier, ends)

        cells = np.flatnonzero(
            (frontier < ends) & (np.abs(diagonals - final_diag) <= budget)
        )
        spans = (
            x.take(cells)
            for x in (left + frontier, right + frontier + diagonals, ends - frontier)
        )
        frontier.put(
            cells, frontier.take(cells) + _common_prefix_lengths(windows, *spans)
        )
        is_match[rows] = ((diagonals == final_diag) & (frontier == short_len)).any(
            axis=1
        )
        pending = ~is_match[rows] & (budget[:, 0] > 0)
        rows, frontier, min_diag, edits = (
            rows[pending],
            frontier[pending],
            low,
            edits + 1,
        )
    return is_match


def _common_prefix_lengths(
    windows: np.ndarray, left: np.ndarray, right: np.ndarray, max_lengths: np.ndarray
) -> np.ndarray:
    """Return the common prefix length at each pair of offsets, capped at ``max_lengths``."""
    lengths, stride = (windows[:, 0][left] == windows[:, 0][right]).astype(np.int64), 8
    rows = np.flatnonzero(lengths)
    while len(rows):
        left_chars, right_chars = (
            windows[x[rows] + lengths[rows], :stride] for x in (left, right)
        )
        mismatches = left_chars != right_chars
        has_mismatch = mismatches.any(axis=1)
        lengths[rows] += np.where(has_mismatch, mismatches.argmax(axis=1), stride)
        rows = rows[~has_mismatch & (lengths[rows] < max_lengths[rows])]
        stride = min(
            8 * stride, _MAX_STRIDE, 8 + 8 * _CELLS_PER_BATCH // max(1, len(rows))
        )
    return np.minimum(lengths, max_lengths)
