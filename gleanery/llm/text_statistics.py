"""Language-agnostic character, word and line statistics for measuring text quality."""

from __future__ import annotations

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from gleanery.llm.batches import (
    EncodedWords,
    to_numpy_mask,
    map_texts,
    sizes_to_offsets,
    as_byte_buffer,
    split_words,
)

# Computing the statistics uses about 20x the input text size in memory.
_SLICE_BYTES = 1 << 20
_BYTE_CLASSES = {
    "letter_share": string.ascii_letters.encode() + bytes(range(128, 256)),
    "capital_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "punctuation_share": b".,;:!?",
    "symbol_share": b"#$%&*+/<=>@[\\]^_`{|}~",
}
_WORD_PATTERNS = {
    "short_word_share": r"^\pL{1,3}[.,;:!?]?$",
    "letterless_word_share": r"^\PL+$",
}

STATISTICS = (
    *_BYTE_CLASSES,
    *_WORD_PATTERNS,
    "n_words",
    "mean_word_length",
    "distinct_word_share",
    "stutter_share",
    "repeated_pair_share",
    "words_per_line",
    "finished_line_share",
    "repeated_line_share",
    "repeated_line_byte_share",
)


def text_statistics() -> Column:
    """Return a struct of ``STATISTICS`` for the full ``text``; all are 0 for an empty text."""
    fields = ", ".join(f"{name} double" for name in STATISTICS)
    return map_texts(statistics_of, fields, _SLICE_BYTES)


def statistics_of(texts: pa.Array) -> pa.Array:
    stats = _byte_statistics(texts) | _word_statistics(texts) | _line_statistics(texts)
    return pa.StructArray.from_arrays([stats[name] for name in STATISTICS], STATISTICS)


def _byte_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = as_byte_buffer(texts)
    membership = np.array(
        [np.isin(range(256), list(x)) for x in _BYTE_CLASSES.values()], float
    )
    counts = [
        membership @ np.bincount(data[a:b], minlength=256) for a, b in pairwise(offsets)
    ]
    shares = _safe_divide(
        np.reshape(counts, (-1, len(_BYTE_CLASSES))).T, np.diff(offsets)
    )
    return dict(zip(_BYTE_CLASSES, shares))


def _word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = EncodedWords.of(*split_words(texts))
    text_indices = words.owners()
    n_words = np.diff(words.offsets)
    codes = words.codes.astype(np.int64)

    def mean_per_text(vocab_values: np.ndarray) -> np.ndarray:
        return _safe_divide(_segment_sums(vocab_values[codes], words.offsets), n_words)

    def word_share(matched_text_indices: np.ndarray) -> np.ndarray:
        return _safe_divide(
            np.bincount(matched_text_indices, minlength=len(texts)), n_words
        )

    same_text = text_indices[1:] == text_indices[:-1]
    vocab_size = max(1, len(words.vocabulary))
    bigrams = (codes[:-1] * vocab_size + codes[1:])[same_text]
    return {
        **{
            name: mean_per_text(
                to_numpy_mask(pc.match_substring_regex(words.vocabulary, pattern))
            )
            for name, pattern in _WORD_PATTERNS.items()
        },
        "n_words": n_words.astype(float),
        "mean_word_length": mean_per_text(pc.utf8_length(words.vocabulary).to_numpy()),
        "distinct_word_share": (n_words > 0)
        - word_share(_find_repeats(text_indices, codes, vocab_size)[0]),
        "stutter_share": word_share(
            text_indices[1:][same_text & (codes[1:] == codes[:-1])]
        ),
        "repeated_pair_share": word_share(
            _find_repeats(
                text_indices[1:][same_text], bigrams, vocab_size * vocab_size
            )[0]
        ),
        "words_per_line": n_words / (1.0 + pc.count_substring(texts, "\n").to_numpy()),
    }


def _line_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    trimmed = pc.ascii_trim_whitespace(line_lists.flatten())
    non_empty = to_numpy_mask(pc.not_equal(trimmed, ""))
    lines = EncodedWords.of(
        trimmed.filter(non_empty),
        sizes_to_offsets(non_empty)[line_lists.offsets.to_numpy()],
    )
    n_lines = np.diff(lines.offsets)
    sizes = pc.binary_length(lines.vocabulary).to_numpy()
    data, offsets = as_byte_buffer(lines.vocabulary)
    has_end_punctuation = np.isin(data[offsets[1:] - 1], list(b".!?\"'"))
    text_indices, codes = _find_repeats(lines.owners(), lines.codes, max(1, len(sizes)))
    n_bytes = _segment_sums(sizes[lines.codes], lines.offsets)
    return {
        "finished_line_share": _safe_divide(
            _segment_sums(has_end_punctuation[lines.codes], lines.offsets), n_lines
        ),
        "repeated_line_share": _safe_divide(
            np.bincount(text_indices, minlength=len(texts)), n_lines
        ),
        "repeated_line_byte_share": _safe_divide(
            np.bincount(text_indices, sizes[codes], len(texts)), n_bytes
        ),
    }


def _find_repeats(
    text_indices: np.ndarray, codes: np.ndarray, n_codes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and code of duplicates within a text, excluding first occurrences."""
    keys = np.sort(text_indices * n_codes + codes)
    return np.divmod(keys[1:][keys[1:] == keys[:-1]], n_codes)


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(sizes_to_offsets(values)[offsets])


def _safe_divide(part: np.ndarray, total: np.ndarray) -> np.ndarray:
    return part / np.maximum(total, 1)
