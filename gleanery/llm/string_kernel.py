"""The gap-weighted subsequence kernel between words (Lodhi et al., JMLR 2002).

A word's features are its three-character subsequences, including a boundary marker at each end.
Each is weighted by a factor of ``DECAY`` per skipped character, with at most ``MAX_GAPS`` skips. A
word with an inserted, deleted or repeated letter thus shares most of its weight with the original.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gleanery.llm.batches import sizes_to_offsets, as_byte_buffer

ORDER = 3
MAX_GAPS = 4
DECAY = 0.9
_CHARACTER_BITS = 20
_GAP_BITS = 3
_WORDS_PER_BATCH = 1024
_WORDS_IN_CACHE = 16


class SubsequenceKernel:
    """Normalised kernel between input words and fixed landmark words; self-similarity is 1."""

    def __init__(self, landmarks: Sequence[str]):
        features = [
            _subsequence_features(_code_points(word)[None]) for word in landmarks
        ]
        known_codes = np.unique(
            np.concatenate([np.empty(0, np.int64), *(x[0] for x, _ in features)])
        )
        self._known = pa.array(known_codes)
        # Subsequences that occur in no landmark map to the last row, which is all zeros.
        self._weights = np.zeros((len(known_codes) + 1, len(landmarks)), np.float32)
        for column, (codes, weights) in enumerate(features):
            np.add.at(
                self._weights[:, column], known_codes.searchsorted(codes[0]), weights[0]
            )

    def in_steps(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices and kernel rows of non-empty words, batched by word length."""
        lengths = pc.utf8_length(words).to_numpy()
        code_points = _code_points(as_byte_buffer(words)[0].tobytes().decode())
        starts = sizes_to_offsets(lengths)
        for length in np.unique(lengths[lengths > 0]):
            word_indices = np.flatnonzero(lengths == length)
            for rows in np.array_split(
                word_indices, -(-len(word_indices) // _WORDS_PER_BATCH)
            ):
                codes, weights = _subsequence_features(
                    code_points[starts[rows, None] + np.arange(length)]
                )
                feature_indices = (
                    pc.index_in(codes.ravel(), self._known).fill_null(-1).to_numpy()
                )
                yield rows, self._products(
                    feature_indices.reshape(codes.shape), weights
                )

    def matrix(self, words: pa.Array) -> np.ndarray:
        values = np.zeros((len(words), self._weights.shape[1]), np.float32)
        for rows, block in self.in_steps(words):
            values[rows] = block
        return values

    def _products(self, feature_indices: np.ndarray, weights: np.ndarray) -> np.ndarray:
        values = np.empty((len(feature_indices), 1, self._weights.shape[1]), np.float32)
        for start in range(0, len(feature_indices), _WORDS_IN_CACHE):
            chunk = slice(start, start + _WORDS_IN_CACHE)
            np.matmul(
                weights[chunk, None],
                self._weights.take(feature_indices[chunk], axis=0),
                out=values[chunk],
            )
        return values[:, 0]


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.int32) % (1 << _CHARACTER_BITS)


def _subsequence_features(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return integer-encoded subsequences and L2-normalised weights for equal-length words."""
    padded = np.pad(code_points.astype(np.int64), ((0, 0), (1, 1)))
    parts = []
    for offsets in combinations(range(1, ORDER + MAX_GAPS), ORDER - 1):
        width = max(0, padded.shape[1] - offsets[-1])
        codes = padded[:, :width]
        for offset in offsets:
            codes = codes << _CHARACTER_BITS | padded[:, offset : offset + width]
        parts.append(codes << _GAP_BITS | offsets[-1] + 1 - ORDER)
    packed = np.sort(np.hstack(parts), axis=1)
    codes = packed >> _GAP_BITS
    decays = DECAY ** np.arange(1 << _GAP_BITS, dtype=np.float32)

    # Sum the weights of a word's duplicate subsequences into the first occurrence.
    is_first = np.ones(codes.shape, bool)
    is_first[:, 1:] = codes[:, 1:] != codes[:, :-1]
    weights = np.zeros(codes.shape, np.float32)
    occurrence_weights = decays[packed & (1 << _GAP_BITS) - 1].ravel()
    weights[is_first] = np.add.reduceat(occurrence_weights, np.flatnonzero(is_first))
    return codes, weights / np.linalg.norm(weights, axis=1, keepdims=True)
