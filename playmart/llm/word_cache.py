"""Tokenise texts with a word-level cache to avoid re-encoding repeated words."""

import os
from abc import ABC, abstractmethod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of `texts` and their start offsets, including the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def byte_pairs(data: np.ndarray) -> np.ndarray:
    """Pack each byte and its predecessor into a uint16, as `256 * previous + current`."""
    pairs = data.astype(np.uint16)
    pairs[1:] |= pairs[:-1] << 8
    return pairs


class WordEncoder(ABC):
    """Encodes texts by concatenating the token ids of their words, with a bounded word cache shared across batches."""

    # Together, these limits keep tokenisation memory within about 100 MB per task.
    BATCH_BYTES, MAX_CACHED_WORDS = 2**20, 2**19

    def __init__(self):
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    @abstractmethod
    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the bytes that start a word, i.e. boundaries that no token can span."""

    @abstractmethod
    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids for each of the given distinct words."""

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = to_utf8_buffers(texts)
        is_start = np.append(self._word_starts(data), True)
        is_start[text_offsets] = True
        starts = np.flatnonzero(is_start)
        words = pa.LargeStringArray.from_buffers(
            len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        token_ids = self._look_up(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(np.searchsorted(starts, text_offsets)),
            token_ids.values,
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.ListArray:
        batch_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = distinct_words.take(cache_misses)
        token_ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
        if len(self._words) < self.MAX_CACHED_WORDS:
            self._words, self._ids = (
                pa.concat_arrays([self._words, new_words]),
                token_ids,
            )
        return token_ids.take(cache_indices)
