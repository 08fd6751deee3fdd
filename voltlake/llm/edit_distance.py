"""Levenshtein distance using the bit-parallel algorithm of Myers (1999), with bit vectors as wide as the pattern."""

from __future__ import annotations

from collections.abc import Hashable, Iterator, Sequence
from itertools import count, islice, repeat
from os.path import commonprefix

_ANCHOR_LENGTH = 12
_BOUND_CHECK_INTERVAL = 16


def _columns(
    pattern: Sequence[Hashable], text: Sequence[Hashable], anchored: bool
) -> Iterator[tuple[int, int]]:
    """Yield the positive and negative vertical delta bit vectors (VP, VN) of each DP column, starting at column 0."""
    match_masks = dict.fromkeys(pattern, 0)
    for pos, symbol in enumerate(pattern):
        match_masks[symbol] |= 1 << pos
    row_mask = (1 << len(pattern)) - 1
    vp, vn = row_mask, 0
    yield vp, vn
    for match_mask in map(match_masks.get, text, repeat(0)):
        diag_zero = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
        hp = (vn | ((diag_zero | vp) ^ row_mask)) << 1 | anchored
        vp = ((diag_zero & vp) << 1 | ((diag_zero | hp) ^ row_mask)) & row_mask
        vn = hp & diag_zero & row_mask
        yield vp, vn


def edit_distances(
    pattern: Sequence[Hashable], text: Sequence[Hashable], anchored: bool
) -> list[int]:
    """Return the minimum edit distance from a non-empty pattern to a substring ending at each offset, starting at 0.

    If ``anchored``, the substring must be a prefix of the text.
    """
    columns = enumerate(_columns(pattern, text, anchored))
    return [
        end * anchored + vp.bit_count() - vn.bit_count() for end, (vp, vn) in columns
    ]


def best_match(
    pattern: Sequence[Hashable], text: Sequence[Hashable], max_edits: int
) -> tuple[int, int, int] | None:
    """Return ``(distance, start, end)`` of the closest substring, or ``None`` if it exceeds ``max_edits``.

    Ties are broken by earliest end, then by shortest length.
    """
    distances = edit_distances(pattern, text, anchored=False)
    distance = min(distances)
    if distance > max_edits:
        return None
    end = distances.index(distance)
    return (
        distance,
        end
        - edit_distances(pattern[::-1], text[:end][::-1], anchored=True).index(
            distance
        ),
        end,
    )


def _strip_common_affixes(left: str, right: str) -> tuple[str, str]:
    prefix_len = len(commonprefix([left, right]))
    left = left[prefix_len:]
    right = right[prefix_len:]
    suffix_len = len(commonprefix([left[::-1], right[::-1]]))
    return left[: len(left) - suffix_len], right[: len(right) - suffix_len]


def _upper_bound(left: str, right: str) -> int:
    """Return an upper bound on the edit distance by aligning common substrings and replacing the text between them."""
    cost, unaligned = 0, [(left, right)]
    while unaligned:
        left, right = _strip_common_affixes(*unaligned.pop())
        search_radius = abs(len(left) - len(right)) + 8 * _ANCHOR_LENGTH
        for left_pos in (len(left) // 2, len(left) // 4, 3 * len(left) // 4):
            anchor = left[left_pos : left_pos + _ANCHOR_LENGTH]
            right_pos = right.find(
                anchor,
                max(left_pos - search_radius, 0),
                left_pos + search_radius + _ANCHOR_LENGTH,
            )
            if len(anchor) == _ANCHOR_LENGTH and right_pos >= 0:
                unaligned += [
                    (left[:left_pos], right[:right_pos]),
                    (left[left_pos:], right[right_pos:]),
                ]
                break
        else:
            cost += max(len(left), len(right))
    return cost


def _lower_bounds(shorter: str, longer: str) -> Iterator[int]:
    """Yield non-decreasing lower bounds by trimming equal-length suffixes. The last value is the exact distance."""
    first_column = len(shorter) % _BOUND_CHECK_INTERVAL
    columns = islice(
        _columns(longer, shorter, anchored=True),
        first_column,
        None,
        _BOUND_CHECK_INTERVAL,
    )
    for end, (vp, vn) in zip(count(first_column, _BOUND_CHECK_INTERVAL), columns):
        row_mask = (1 << end + len(longer) - len(shorter)) - 1
        yield end + (vp & row_mask).bit_count() - (vn & row_mask).bit_count()


def within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Return whether the edit distance is at most ``max_edits``. Cheap bounds short-circuit most cases."""
    if abs(len(left) - len(right)) > max_edits:
        return False
    left, right = _strip_common_affixes(left, right)
    if (
        max(len(left), len(right)) <= max_edits
        or _upper_bound(left, right) <= max_edits
    ):
        return True
    return all(
        distance <= max_edits
        for distance in _lower_bounds(*sorted((left, right), key=len))
    )
