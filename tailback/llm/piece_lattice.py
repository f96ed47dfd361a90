"""Vectorized Viterbi segmentation for batches of equal-length words.

For a unigram model, the best path has the highest total score. BPE scores are merge ranks, so their
sum is meaningless. However, a segmentation matches the BPE output if and only if BPE would leave
every pair of adjacent pieces unchanged (Berglund and van der Merwe, 2023). BPE models therefore use
the same search with all other transitions masked out.
"""

from itertools import pairwise

import numpy as np

from tailback.llm.batches import GOLDEN_GAMMA
from tailback.llm.piece_vocabulary import NO_PIECE, Vocabulary, extend_hash_keys

_VERDICT_BITS = 21


class Segmenter:
    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._merges = MergeOrder(vocabulary) if vocabulary.is_bpe else None
        self._scores = self._merges.scores if self._merges else vocabulary.scores

    def segment(self, words: np.ndarray) -> np.ndarray:
        """Return the ID of the piece ending at each character, or ``NO_PIECE``.

        ``words`` is a matrix of in-vocabulary characters with one word per row.
        """
        lattice = self._lattice(words.T)
        word_length, max_piece_length, n_words = lattice.shape
        all_word_indices = np.arange(n_words)
        best_scores = np.zeros((word_length + 1, n_words))
        backpointers = np.zeros((word_length + 1, n_words), dtype=np.int64)
        last_piece = np.full((word_length + 1, n_words), NO_PIECE, dtype=np.int32)
        for end in range(1, word_length + 1):
            starts = np.arange(end - 1, max(end - max_piece_length, 0) - 1, -1)
            pieces = lattice[end - 1, : len(starts)]
            path_scores = best_scores[starts] + self._scores[pieces]
            if self._merges:
                rows, word_indices = np.nonzero(np.isfinite(path_scores[: end - 1]))
                is_invalid = self._merges.would_join(
                    last_piece[starts[rows], word_indices], pieces[rows, word_indices]
                )
                path_scores[rows[is_invalid], word_indices[is_invalid]] = -np.inf
            best_rows = path_scores.argmax(axis=0)
            best_scores[end], backpointers[end] = (
                path_scores[best_rows, all_word_indices],
                starts[best_rows],
            )
            last_piece[end] = pieces[best_rows, all_word_indices]

        segmentation = np.full((n_words, word_length), NO_PIECE, dtype=np.int32)
        word_indices = all_word_indices
        end = np.full(n_words, word_length)
        while len(word_indices):
            segmentation[word_indices, end - 1] = last_piece[end, word_indices]
            end = backpointers[end, word_indices]
            word_indices = word_indices[end > 0]
            end = end[end > 0]
        return segmentation

    def _lattice(self, columns: np.ndarray) -> np.ndarray:
        """Build a lattice of piece IDs indexed by (end position, piece length - 1, word)."""
        word_length, n_words = columns.shape
        max_piece_length = min(word_length, self._vocabulary.longest)
        characters = columns.ravel()
        lattice = np.full(
            (max_piece_length, word_length * n_words), NO_PIECE, dtype=np.int32
        )
        positions = np.arange(len(characters))
        keys = np.zeros(len(characters), dtype=np.uint64)
        for lattice_row in lattice:
            keys = extend_hash_keys(keys, characters[positions])
            lattice_row[positions], is_prefix = self._vocabulary.find(keys)
            extendable = np.flatnonzero(
                is_prefix & (positions + n_words < len(characters))
            )
            positions = positions[extendable] + n_words
            keys = keys[extendable]
        return lattice.reshape(max_piece_length, word_length, n_words).swapaxes(0, 1)


class MergeOrder:
    """Each piece's BPE merge sequence: the next merge score and outermost parts at every stage."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self.scores = np.full(len(vocabulary.scores), -np.inf)
        self._first_stage = np.zeros(len(vocabulary.scores), dtype=np.int64)
        ids = vocabulary.ids
        scores = vocabulary.scores.tolist()
        stages = []
        for text, piece_id in ids.items():
            self._first_stage[piece_id], parts = len(stages), list(text)
            while True:
                merge_scores = [
                    scores[ids.get(a + b, NO_PIECE)] for a, b in pairwise(parts)
                ]
                best_score = max(merge_scores, default=-np.inf)
                stages.append((best_score, ids[parts[0]], ids[parts[-1]]))
                if best_score == -np.inf:
                    break
                pos = merge_scores.index(best_score)
                parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
            if len(parts) == 1:
                self.scores[piece_id] = 0
        self._next_score, self._left_end, self._right_end = map(np.array, zip(*stages))
        # Cache of recent would_join results, indexed by pair hash and stored as 2 * pair key + result.
        self._verdicts = np.full(2**_VERDICT_BITS, -1, dtype=np.int64)

    def would_join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE would merge across the boundary of each concatenated pair of pieces."""
        pair_keys = left.astype(np.int64) * len(self.scores) + right
        slots = (
            (pair_keys.view(np.uint64) * GOLDEN_GAMMA) >> np.uint64(64 - _VERDICT_BITS)
        ).view(np.int64)
        entries = self._verdicts[slots]
        cache_misses = np.flatnonzero(entries >> 1 != pair_keys)
        entries[cache_misses] = 2 * pair_keys[cache_misses] + self._replay(
            left[cache_misses], right[cache_misses]
        )
        self._verdicts[slots[cache_misses]] = entries[cache_misses]
        return entries & 1 == 1

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay the merges of both pieces in score order, breaking ties by leftmost position."""
        crosses_boundary = np.zeros(len(left), dtype=bool)
        pair_indices = np.arange(len(left))
        left_stage = self._first_stage[left]
        right_stage = self._first_stage[right]
        while len(pair_indices):
            left_score = self._next_score[left_stage]
            right_score = self._next_score[right_stage]
            boundary_piece = self._vocabulary.joined(
                self._right_end[left_stage], self._left_end[right_stage]
            )
            boundary_score = self._vocabulary.scores[boundary_piece]
            crosses_boundary[pair_indices] = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            active = np.flatnonzero(
                ~crosses_boundary[pair_indices]
                & np.isfinite(np.maximum(left_score, right_score))
            )
            left_first = left_score[active] >= right_score[active]
            pair_indices = pair_indices[active]
            left_stage = left_stage[active] + left_first
            right_stage = right_stage[active] + ~left_first
        return crosses_boundary
