"""Edit distance threshold checks using banded alignment."""

import numpy as np

# With more matching diagonals than this, a vectorized step is cheaper than scanning each one.
_SMALL_BAND_WIDTH = 8


def within_edit_distance(a: np.ndarray, b: np.ndarray, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between ``a`` and ``b`` is at most ``max_edits``.

    Such an alignment stays in a band of ``max_edits + 1`` diagonals. Each iteration tracks the
    furthest reachable row per diagonal (Ukkonen, 1985), so cost scales with the actual distance.
    """
    if len(a) > len(b):
        a, b = b, a
    length_diff = len(b) - len(a)
    if length_diff > max_edits:
        return False
    if length_diff + np.count_nonzero(a != b[: len(a)]) <= max_edits:
        return True
    if np.count_nonzero(~np.isin(b, a)) > max_edits:
        return False

    margin = (max_edits - length_diff) // 2
    diagonals = np.arange(-margin, length_diff + margin + 1)
    last_row = np.minimum(len(a), len(b) - diagonals)
    padded = np.full(len(diagonals) + 2, -2 * (max_edits + 2))
    rows = padded[1:-1]
    rows[margin] = 0
    for _ in range(max_edits + 1):
        _extend_diagonals(a, b, rows, diagonals, last_row)
        if rows[margin + length_diff] == len(a):
            return True
        rows[:] = np.minimum(
            np.maximum(np.maximum(rows, padded[2:]) + 1, padded[:-2]), last_row
        )
    return False


def _extend_diagonals(
    a: np.ndarray,
    b: np.ndarray,
    rows: np.ndarray,
    diagonals: np.ndarray,
    last_row: np.ndarray,
) -> None:
    """Advance ``rows`` in place along each reached diagonal while the sequences match."""
    active = np.flatnonzero(rows >= 0)
    while True:
        active = active[rows[active] < last_row[active]]
        active = active[a[rows[active]] == b[rows[active] + diagonals[active]]]
        if len(active) <= _SMALL_BAND_WIDTH:
            break
        rows[active] += 1
    for i in active:
        start = rows[i]
        end = last_row[i]
        shift = diagonals[i]
        mismatches = a[start:end] != b[start + shift : end + shift]
        first_mismatch = mismatches.argmax()
        rows[i] = start + first_mismatch if mismatches[first_mismatch] else end
