"""Minimal perfect hashing using "hash and displace" (Belazzougui, Botelho and Dietzfelbinger, ESA 2009).

Keys are hashed into small buckets, and each bucket stores one integer, its pilot, that maps its keys to unique slots.
A negative pilot directly encodes the slot of a single-key bucket. With n keys, exactly the slots 0 to n - 1 are used.
"""

from itertools import count

import numpy as np

KEYS_PER_BUCKET = 2
PILOT_DTYPE = np.dtype("<i4")


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function. It is a bijection, so distinct 64-bit keys never collide."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def bucket_count(num_keys: int) -> int:
    return num_keys // KEYS_PER_BUCKET + 1


def bucket_indices(fingerprints: np.ndarray, num_keys: int) -> np.ndarray:
    return ((fingerprints >> 32) % bucket_count(num_keys)).astype(np.int64)


def slot_indices(
    fingerprints: np.ndarray, pilots: np.ndarray, num_keys: int
) -> np.ndarray:
    """Return each key's slot, given its bucket's pilot. An unknown key maps to some other key's slot."""
    return np.where(
        pilots < 0,
        ~pilots,
        (splitmix64(fingerprints ^ splitmix64(pilots)) % num_keys).astype(np.int64),
    )


def find_pilots(fingerprints: np.ndarray) -> np.ndarray:
    """Find each bucket's pilot for distinct fingerprints. Large buckets are placed first, while most slots are free."""
    num_keys = len(fingerprints)
    if len(np.unique(fingerprints)) < num_keys:
        raise ValueError("A perfect hash needs distinct keys")
    buckets = bucket_indices(fingerprints, num_keys)
    keys_by_bucket = fingerprints[np.argsort(buckets)]
    bucket_sizes = np.bincount(buckets, minlength=bucket_count(num_keys))
    offsets = np.cumsum(bucket_sizes) - bucket_sizes
    pilots = np.zeros(len(bucket_sizes), PILOT_DTYPE)
    occupied = np.zeros(num_keys, bool)
    for size in range(bucket_sizes.max(), 1, -1):
        pending = np.flatnonzero(bucket_sizes == size)
        for pilot in count():
            if not len(pending):
                break
            slots = slot_indices(
                keys_by_bucket[offsets[pending, None] + np.arange(size)],
                np.array([pilot]),
                num_keys,
            )
            is_first_occurrence = np.zeros(slots.size, bool)
            is_first_occurrence[np.unique(slots, return_index=True)[1]] = True
            placed = (is_first_occurrence.reshape(slots.shape) & ~occupied[slots]).all(
                axis=1
            )
            pilots[pending[placed]], occupied[slots[placed]] = pilot, True
            pending = pending[~placed]
    pilots[bucket_sizes == 1] = ~np.flatnonzero(~occupied)
    return pilots
