"""Encode texts as token ids using a `tokenizers` vocabulary file."""

import json
import string
from functools import cached_property
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from playmart.llm.tasks import lengths_to_offsets
from playmart.llm.word_cache import WordEncoder, byte_pairs, to_utf8_buffers

_WORDS_PER_CALL = 256


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_LETTERS = _byte_mask(string.ascii_letters.encode())
_PUNCTUATION = _byte_mask(string.punctuation.encode())
_VISIBLE = _byte_mask(bytes(range(0x21, 0x7F)))
# UTF-8 lead bytes that never start a whitespace character.
_VISIBLE_LEAD_BYTES = _VISIBLE | _byte_mask(
    bytes([*range(0xC3, 0xE1), *range(0xE4, 0xF5)])
)
# Byte pairs that the byte-level pre-tokenizer always splits, regardless of context.
_SAFE_SPLIT_PAIRS = (
    np.outer(_VISIBLE, _byte_mask(b" \t\n\r")) | np.outer(_LETTERS, _PUNCTUATION)
).ravel()


class TextEncoder(WordEncoder):
    """Encoder that matches `tokenizers` output on full texts, without adding special tokens, truncating or padding.

    Plain byte-level BPE never merges across pre-tokenizer boundaries, so only distinct words need to be tokenized.
    Other tokenizers, and texts that contain a special token, fall back to full-text encoding.
    """

    # Cache misses are expensive enough to justify twice the memory.
    BATCH_BYTES, MAX_CACHED_WORDS = 2**22, 2**20

    def __init__(self, tokenizer_file: str):
        super().__init__()
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        self._special_tokens = [token["content"] for token in config["added_tokens"]]
        self._works_by_word = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and "merges" in model
            and not any(
                map(
                    model.get,
                    ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
                )
            )
            and sum(len(token) == 1 for token in model["vocab"]) == 256
        )
        self.largest_id = max(Tokenizer.from_str(self._definition).get_vocab().values())

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The byte length of each token, indexed by id. Byte-level tokens use one character per byte."""
        return np.array(
            [
                len(self._tokenizer.id_to_token(token_id) or "")
                for token_id in range(self.largest_id + 1)
            ]
        )

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        starts = _SAFE_SPLIT_PAIRS[byte_pairs(data)]
        spaces = np.flatnonzero((data[:-1] == ord(" ")) & ~starts[:-1])
        starts[spaces] = _VISIBLE_LEAD_BYTES[data[spaces + 1]]
        return starts

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        encodings = (
            self._tokenizer.encode(
                word_batch, is_pretokenized=True, add_special_tokens=False
            )
            for word_batch in batched(
                words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL
            )
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids]), to_utf8_buffers(words)[1]
            ),
            ids,
        )

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        encodings = (
            self._tokenizer.encode(text.as_py(), add_special_tokens=False)
            for text in texts
        )
        return pa.array(
            [np.array(encoding.ids, np.int32) for encoding in encodings],
            pa.list_(pa.int32()),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self._works_by_word:
            return self._encode_whole(texts)
        has_special_token = np.zeros(len(texts), bool)
        for token in self._special_tokens:
            has_special_token |= pc.match_substring_regex(
                texts, rf"\Q{token}\E"
            ).to_numpy(zero_copy_only=False)
        if not has_special_token.any():
            return self._encode_by_word(texts)
        ids = self._encode_by_word(
            texts.filter(~has_special_token)
        ), self._encode_whole(texts.filter(has_special_token))
        return pa.concat_arrays(ids).take(
            np.argsort(np.argsort(has_special_token, kind="stable"))
        )
