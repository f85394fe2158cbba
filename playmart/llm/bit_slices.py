"""Bit-sliced Hamming distance search over 64-bit fingerprints.

Each block stores 64 fingerprints as 64 bit planes: word b holds bit b of every fingerprint, one per lane. A single
XOR compares one bit of a probe against 64 fingerprints, and bit-sliced counters accumulate the 64 distances.
"""

from collections.abc import Iterator

import numpy as np

from playmart.llm.tasks import lengths_to_offsets

LANES = 64
ALL_LANES = np.uint64(2**64 - 1)
PLANES_PER_PRUNE_CHECK = 8
PROBES_PER_STEP = 2**15


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose unsigned fingerprints into bit planes indexed by [bit, block], zero-padding unused lanes."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    bits = np.unpackbits(
        padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(
        np.uint64
    )


def _exceeds_radius(counters: list[np.ndarray], radius: int) -> np.ndarray:
    """Return a mask of lanes whose count exceeds `radius`. Counters are ordered least significant bit first."""
    exceeded = np.zeros_like(counters[0])
    for bit_pos, counter in enumerate(counters):
        exceeded = exceeded & counter if radius >> bit_pos & 1 else exceeded | counter
    return exceeded


def lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    masks: np.ndarray,
    radius: int,
):
    """Return, for each probe, a mask of the lanes in its block within Hamming distance `radius`.

    Only lanes set in `masks` are considered. A carry-save adder processes two planes at a time, and counter overflow
    permanently excludes a lane. A block is pruned once all of its lanes exceed the radius.
    """
    matches = np.zeros_like(masks)
    active, pruned = np.arange(len(probes)), ~masks
    counters = [np.zeros_like(masks) for _ in range(max(radius.bit_length(), 1))]
    for bit in range(0, 64, 2):
        diff_a, diff_b = (
            planes[plane][blocks] ^ -(probes >> plane & 1) for plane in (bit, bit + 1)
        )
        partial_sum = diff_a ^ diff_b
        carry = diff_a & diff_b | partial_sum & counters[0]
        counters[0] ^= partial_sum
        for bit_pos in range(1, len(counters)):
            counters[bit_pos], carry = (
                counters[bit_pos] ^ carry,
                counters[bit_pos] & carry,
            )
        pruned |= carry
        if (bit + 2) % PLANES_PER_PRUNE_CHECK == 0:
            pruned |= _exceeds_radius(counters, radius)
            keep = np.flatnonzero(pruned != ALL_LANES)
            active, probes, blocks, pruned, *counters = (
                x[keep] for x in (active, probes, blocks, pruned, *counters)
            )
            if not len(active):
                break
    matches[active] = ~pruned
    return matches


def find_pairs_within_radius(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs i < j < ends[i] whose fingerprints differ by at most `radius` bits."""
    planes = to_bit_planes(fingerprints)
    probe_indices = np.flatnonzero(np.arange(len(fingerprints)) + 1 < ends)
    first_blocks = (probe_indices + 1) // LANES
    offsets = lengths_to_offsets((ends[probe_indices] - 1) // LANES - first_blocks + 1)
    for start in range(0, offsets[-1], PROBES_PER_STEP):
        flat_indices = np.arange(start, min(start + PROBES_PER_STEP, offsets[-1]))
        probe_pos = np.searchsorted(offsets, flat_indices, "right") - 1
        probes = probe_indices[probe_pos]
        blocks = first_blocks[probe_pos] + flat_indices - offsets[probe_pos]
        lanes_before = np.maximum(probes + 1 - blocks * LANES, 0).astype(np.uint64)
        lanes_after = np.maximum((blocks + 1) * LANES - ends[probes], 0).astype(
            np.uint64
        )
        masks = (ALL_LANES << lanes_before) & (ALL_LANES >> lanes_after)
        matches = lanes_within_radius(
            planes, fingerprints[probes], blocks, masks, radius
        )
        hits = np.flatnonzero(matches)
        hit, lane = np.divmod(
            np.flatnonzero(
                np.unpackbits(matches[hits].view(np.uint8), bitorder="little")
            ),
            LANES,
        )
        yield probes[hits[hit]], blocks[hits[hit]] * LANES + lane
