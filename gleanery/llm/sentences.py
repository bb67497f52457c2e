"""Sentence splitting and word normalisation that reverses simple obfuscation."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gleanery.llm.batches import (
    EncodedWords,
    to_binary_array,
    to_numpy_mask,
    as_byte_buffer,
    split_words,
)

# Words and sentences over these limits are split rather than truncated, so no text is lost.
MAX_WORD_CHARACTERS = 32
MAX_SENTENCE_WORDS = 32


class Sentences(NamedTuple):
    """Encoded ``words`` per sentence; text ``i`` spans sentences ``offsets[i]:offsets[i + 1]``."""

    words: EncodedWords
    offsets: np.ndarray

    def texts(self, indices: np.ndarray) -> pa.Array:
        """Return the sentences at ``indices`` as space-separated words."""
        codes = pa.ListArray.from_arrays(self.words.offsets, self.words.codes).take(
            indices
        )
        decoded = self.words.vocabulary.take(codes.flatten())
        return pc.binary_join(pa.ListArray.from_arrays(codes.offsets, decoded), " ")


def split_sentences(texts: pa.Array) -> Sentences:
    """Split at newlines and after ``.``, ``!`` or ``?``; every text has at least one sentence.

    Words are lowercased and stripped of non-alphanumeric characters, and consecutive single
    letters are joined, so ``W.o.r.d`` and ``w o r d`` both become ``word``.
    """
    terminated = pc.binary_join_element_wise(
        pc.replace_substring(texts, "\n", ". "), ".", ""
    )
    chunked = pc.replace_substring_regex(
        terminated, rf"\S{{{MAX_WORD_CHARACTERS}}}", r"\0 "
    )
    tokens = _join_single_letters(*split_words(chunked))
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(tokens.vocabulary), r"[^\pL\pN]+", ""
    )
    encoded = normalised.dictionary_encode()

    ends_sentence = to_numpy_mask(
        pc.match_substring_regex(tokens.vocabulary, r"[.!?]$")
    )[tokens.codes]
    starts = _split_long_runs(
        np.concatenate(([True], ends_sentence)), MAX_SENTENCE_WORDS
    )
    words = EncodedWords(
        encoded.dictionary, encoded.indices.to_numpy()[tokens.codes], starts
    )
    return Sentences(words, starts.searchsorted(tokens.offsets))


def _join_single_letters(tokens: pa.Array, text_offsets: np.ndarray) -> EncodedWords:
    data, offsets = as_byte_buffer(tokens)
    sizes = np.diff(offsets)
    first_bytes = data[offsets[:-1]] | 0x20
    starts_with_letter = (first_bytes >= ord("a")) & (first_bytes <= ord("z"))
    is_single_letter = starts_with_letter & (sizes == 1)
    is_final_letter = (
        starts_with_letter & (sizes == 2) & (data[offsets[1:] - 1] < ord("A"))
    )
    is_start = np.ones(len(offsets), bool)
    is_start[1:-1] = ~(is_single_letter[:-1] & (is_single_letter | is_final_letter)[1:])
    starts = _split_long_runs(is_start, MAX_WORD_CHARACTERS)
    joined = to_binary_array(data, offsets[starts]).view(pa.string())
    return EncodedWords.of(joined, starts.searchsorted(text_offsets))


def _split_long_runs(is_start: np.ndarray, max_length: int) -> np.ndarray:
    """Split runs longer than ``max_length`` in place and return the start index of every run."""
    starts = np.flatnonzero(is_start)
    for run in np.flatnonzero(np.diff(starts) > max_length):
        is_start[starts[run] : starts[run + 1] : max_length] = True
    return np.flatnonzero(is_start)
