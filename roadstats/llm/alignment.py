"""Edit distances between word sequences, a whole column of the alignment table per step.

A column is held as two integers whose bits say where the distance rises or
falls by one from row to row, so a step costs a few operations on integers as
long as the band or pattern.
"""

from __future__ import annotations

from collections.abc import Sequence


def _rows_of_words(words: Sequence[int]) -> dict[int, int]:
    rows: dict[int, int] = {}
    for i, w in enumerate(words):
        rows[w] = rows.get(w, 0) | 1 << i
    return rows


def edit_distance(a: Sequence[int], b: Sequence[int], most: int) -> int | None:
    """Edit distance of two sequences, or None if it is over ``most``.

    Only cells within ``most`` of the diagonal are looked at.
    """
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > most:
        return None
    band = min(most, len(a))
    if not b or not band:
        found = len(a) if not b else int(a != b)
        return found if found <= most else None
    rows, width = _rows_of_words(a), 2 * band + 1
    full = (1 << width) - 1
    rise, fall, distance = full & ~((1 << band) - 1), 0, band
    turn = len(a) - band
    for j, w in enumerate(b):
        same, shift = rows.get(w, 0), j - band
        same = (same >> shift if shift >= 0 else same << -shift) & full
        straight = (((same & rise) + rise) ^ rise | same | fall) & full
        up = (fall | ~(straight | rise)) & full
        down = straight & rise
        if j < turn:
            distance += not straight >> width - 1
        else:
            at = width - 2 - (j - turn)
            distance += (up >> at & 1) - (down >> at & 1)
        rise = (down | ~(straight >> 1 | up)) & full
        fall = straight >> 1 & up
    return distance if distance <= most else None


def find(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Least edit distance between ``pattern`` and any stretch of ``text``, and where the first such stretch ends."""
    rows, full, last = _rows_of_words(pattern), (1 << len(pattern)) - 1, len(pattern) - 1
    rise, fall, distance = full, 0, len(pattern)
    best = (distance, 0)
    for j, w in enumerate(text):
        same = rows.get(w, 0)
        straight = (((same & rise) + rise) ^ rise | same | fall) & full
        up, down = (fall | ~(straight | rise)) & full, straight & rise
        distance += (up >> last & 1) - (down >> last & 1)
        up, down = up << 1 & full, down << 1 & full
        rise, fall = (down | ~(straight | up)) & full, straight & up
        best = min(best, (distance, j + 1))
    return best
