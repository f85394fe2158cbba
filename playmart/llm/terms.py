"""Vectorized term hashing for batches of texts, without allocating a Python object per term."""

import unicodedata
from dataclasses import dataclass
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa

from playmart.llm.tasks import lengths_to_offsets

# Major Unicode categories.
LETTERS = "LM"
WORD_CHARACTERS = "LMN"
SIGNS = "PS"
# Upper bound on the code points of letters, digits, punctuation and symbols.
_LAST_CODE_POINT = 0x3FFFF
# Kana and ideographs, which are written without spaces.
_UNSPACED_SCRIPT_RANGE = range(0x3040, 0xA000)
_HASH_BASE = 0x9E3779B97F4A7C15


@cache
def _case_folding_table(categories: str) -> np.ndarray:
    """Build a lookup table that maps code points in `categories` to lowercase and all others to 0."""
    characters = map(chr, range(_LAST_CODE_POINT + 1))
    return np.array(
        [
            ord(c.lower()[0]) * (unicodedata.category(c)[0] in categories)
            for c in characters
        ],
        np.uint32,
    )


@lru_cache(2)
def _hash_base_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(
        np.cumprod(np.full(size, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    )


def hash_to_bucket(hashes: np.ndarray, num_bits: int) -> np.ndarray:
    """Distribute 64-bit hashes uniformly over 2 ** `num_bits` buckets."""
    return (
        (hashes ^ hashes >> 29) * np.uint64(0xBF58476D1CE4E5B9) >> 64 - num_bits
    ).view(np.int64)


@dataclass(frozen=True)
class Terms:
    """Concatenated term hashes for a batch of texts. The hashes for text n start at `offsets[n]`."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each term belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def of(self, text_index: int) -> np.ndarray:
        return self.hashes[self.offsets[text_index] : self.offsets[text_index + 1]]

    def cut(self, max_terms: int) -> "Terms":
        """Split each text evenly into the fewest chunks of at most `max_terms` terms."""
        bounds = zip(self.offsets, self.offsets[1:], -(-self.counts // max_terms))
        starts = [
            start + np.arange(num_chunks) * (end - start) // num_chunks
            for start, end, num_chunks in bounds
            if num_chunks
        ]
        return Terms(self.hashes, np.concatenate([*starts, self.offsets[-1:]]))


class CodePoints:
    """Non-null texts as one code point array, each padded with a space on both sides. Text n starts at `offsets[n]`."""

    def __init__(self, texts: pa.Array | list[str]):
        texts = texts.to_pylist() if isinstance(texts, pa.Array) else texts
        self.values = np.frombuffer(
            "".join(f" {text} " for text in texts).encode("utf-32-le"), np.uint32
        )
        self.offsets = lengths_to_offsets([len(text) + 2 for text in texts])

    def folded(self, categories: str) -> np.ndarray:
        """Return lowercase code points for characters in `categories`, and 0 for all others."""
        return _case_folding_table(categories).take(self.values, mode="clip")

    def runs(self, categories: str = WORD_CHARACTERS, stem: int | None = None) -> Terms:
        """Hash each maximal run of characters in `categories`, ignoring case. Each ideograph is a separate term.

        If `stem` is set, only the first `stem` characters of each run are hashed. Uses a polynomial rolling hash,
        computed from the difference of two prefix sums.
        """
        folded = self.folded(categories)
        in_term = folded > 0
        same_term = in_term[1:] & in_term[:-1]
        if folded.max(initial=0) >= _UNSPACED_SCRIPT_RANGE.start:
            is_spaced_script = (folded < _UNSPACED_SCRIPT_RANGE.start) | (
                folded >= _UNSPACED_SCRIPT_RANGE.stop
            )
            same_term &= is_spaced_script[1:] & is_spaced_script[:-1]
        before_start = np.flatnonzero(in_term[1:] & ~same_term)
        last = np.flatnonzero(in_term[:-1] & ~same_term)
        if stem:
            last = np.minimum(last, before_start + stem)
        powers, inverses = _hash_base_powers(2 ** max(len(folded).bit_length(), 19))
        sums = np.cumsum(folded * powers[: len(folded)])
        return Terms(
            (sums[last] - sums[before_start]) * inverses[before_start],
            np.searchsorted(before_start, self.offsets),
        )
