"""Longest common subsequence (LCS), bit-parallel (Crochemore et al., 2001) and in linear space (Hirschberg, 1975)."""

from collections.abc import Hashable, Sequence
from itertools import accumulate, batched

_SYMBOLS_PER_STRIP = 4096


def _lcs_bit_vector(one: Sequence[Hashable], two: Sequence[Hashable]) -> str:
    """Return a bit string with 0 at index i if appending `one[i]` to `one[:i]` lengthens its LCS with `two`."""
    bit_strings, carries = [], [0] * len(two)
    for strip in batched(one, _SYMBOLS_PER_STRIP):
        match_masks = {}
        for i, symbol in enumerate(strip):
            match_masks[symbol] = match_masks.get(symbol, 0) | 1 << i
        row = strip_mask = (1 << len(strip)) - 1
        for j, symbol in enumerate(two):
            matches = row & match_masks.get(symbol, 0)
            total = row + matches + carries[j]
            row, carries[j] = (total | row - matches) & strip_mask, total >> len(strip)
        bit_strings.append(f"{row:0{len(strip)}b}"[::-1])
    return "".join(bit_strings)


def lcs_length(one: Sequence[Hashable], two: Sequence[Hashable]) -> int:
    return _lcs_bit_vector(one, two).count("0")


def _lcs_prefix_lengths(one: Sequence[Hashable], two: Sequence[Hashable]) -> list[int]:
    return list(
        accumulate((bit == "0" for bit in _lcs_bit_vector(one, two)), initial=0)
    )


def _align(positions: list[int], one: list, two: list) -> list[int]:
    if one == two or not one:
        return positions
    if len(two) <= 1:
        return [positions[one.index(symbol)] for symbol in two if symbol in one]
    prefix = two[: len(two) // 2]
    suffix = two[len(two) // 2 :]
    scores = list(
        map(
            sum,
            zip(
                _lcs_prefix_lengths(one, prefix),
                reversed(_lcs_prefix_lengths(one[::-1], suffix[::-1])),
            ),
        )
    )
    split = scores.index(max(scores))
    return _align(positions[:split], one[:split], prefix) + _align(
        positions[split:], one[split:], suffix
    )


def lcs_positions(one: Sequence[Hashable], two: Sequence[Hashable]) -> list[int]:
    """Return the positions in `one` of a longest common subsequence with `two`."""
    common_symbols = set(one) & set(two)
    positions = [i for i, symbol in enumerate(one) if symbol in common_symbols]
    return _align(
        positions,
        [one[i] for i in positions],
        [symbol for symbol in two if symbol in common_symbols],
    )
