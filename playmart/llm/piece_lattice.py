"""Batched Viterbi segmentation that reuses the forward pass across words with a common prefix."""

from array import array
from collections.abc import Iterable, Mapping, Sequence
from functools import lru_cache, partial
from math import inf
from sys import intern

# A unigram model scores an out-of-vocabulary character this far below its rarest piece.
UNKNOWN_PENALTY = 10.0
MAX_CACHED_PAIRS = 2**16


def _is_valid_bpe_pair(scores: Mapping[str, float], left: str, right: str) -> bool:
    """Return whether BPE-encoding `left + right`, highest-scoring merge first, reproduces those two pieces."""
    symbols = list(left + right)
    while len(symbols) > 1:
        merge_scores = [
            scores.get(first + second, -inf)
            for first, second in zip(symbols, symbols[1:])
        ]
        if (best_score := max(merge_scores)) == -inf:
            break
        index = merge_scores.index(best_score)
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
    return symbols == ([left, right] if left else [right])


class Lattice:
    """Segmentation lattice that finds the best path through a word, for a {piece: (id, score)} vocabulary.

    In a unigram model, a path's score is the sum of its pieces' log-probabilities. In a BPE model, scores only rank
    the merges, and summing them would select different pieces from those the model was trained on. A BPE transition
    is therefore valid only if re-encoding the two adjacent pieces' text reproduces them. This leaves exactly one path
    to each prefix, which is that prefix's BPE encoding (Berglund and van der Merwe, NCMA 2023).
    """

    def __init__(
        self,
        pieces: Mapping[str, tuple[int, float]],
        is_bpe: bool,
        unknown_id: int,
        byte_ids: Sequence[int],
    ):
        pieces = {intern(piece): entry for piece, entry in pieces.items()}
        self._ids = {piece: (piece_id,) for piece, (piece_id, _) in pieces.items()}
        self._scores = {piece: score for piece, (_, score) in pieces.items()}
        self._unknown_score = min(self._scores.values(), default=0.0) - UNKNOWN_PENALTY
        self._unknown_id = unknown_id
        self._byte_ids = byte_ids
        # Map each piece prefix to its suffixes that are pieces, longest first. A single character is always allowed.
        prefixes = {
            intern(piece[:end]) for piece in pieces for end in range(1, len(piece) + 1)
        }
        self._endings = {
            prefix: (
                *(
                    intern(prefix[start:])
                    for start in range(len(prefix) - 1)
                    if prefix[start:] in pieces
                ),
                prefix[-1],
            )
            for prefix in prefixes
        }
        self._may_follow = lru_cache(MAX_CACHED_PAIRS)(
            partial(_is_valid_bpe_pair, self._scores)
        )
        self._is_bpe = is_bpe

    def _open_step(
        self, path: list[tuple], candidates: Sequence[str]
    ) -> tuple[str, float]:
        for piece in candidates:
            if len(piece) == 1 or self._may_follow(path[-len(piece)][0], piece):
                break
        return piece, 0.0

    def _likeliest_step(
        self, path: list[tuple], candidates: Sequence[str]
    ) -> tuple[str, float]:
        best_piece, best_score = "", -inf
        for piece in candidates:
            score = path[-len(piece)][1] + self._scores.get(piece, self._unknown_score)
            if score > best_score:
                best_piece, best_score = piece, score
        return best_piece, best_score

    def _fallback(self, character: str) -> tuple[int, ...]:
        return (
            tuple(self._byte_ids[byte] for byte in character.encode())
            if self._byte_ids
            else (self._unknown_id,)
        )

    def segment(self, words: Iterable[str]) -> tuple[array, array]:
        """Return the concatenated piece ids of all words, and each word's start offset plus the final end offset.

        Sorted words are the leaves of their trie in depth-first order, so only the path from the root is stored. Each
        node on it holds its best last piece, its forward score, and its longest suffix that is a prefix of a piece.
        Each word backtracks to its common prefix with the previous word, and only the remaining nodes are computed.
        """
        candidates_by_prefix = self._endings
        piece_ids = self._ids
        best_step = self._open_step if self._is_bpe else self._likeliest_step
        ids, offsets = array("i"), array("i", [0])
        path, previous_word = [("", 0.0, "")], ""
        for word in words:
            prefix_length = min(len(word), len(previous_word))
            while not word.startswith(previous_word[:prefix_length]):
                prefix_length -= 1
            del path[prefix_length + 1 :]
            suffix = path[-1][2]
            for character in word[prefix_length:]:
                suffix += character
                while suffix and suffix not in candidates_by_prefix:
                    suffix = suffix[1:]
                piece, score = best_step(
                    path, candidates_by_prefix[suffix] if suffix else character
                )
                path.append((piece, score, suffix))
            depth, word_piece_ids = len(word), []
            while depth:
                piece = path[depth][0]
                word_piece_ids += piece_ids.get(piece) or self._fallback(piece)[::-1]
                depth -= len(piece)
            word_piece_ids.reverse()
            ids.fromlist(word_piece_ids)
            offsets.append(len(ids))
            previous_word = word
        return ids, offsets
