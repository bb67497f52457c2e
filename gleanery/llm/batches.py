"""Utilities for processing whole texts in size-bounded Arrow batches."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

SLICE_BYTES = 4 << 20
# A task holds several off-heap copies of its batch: as vectors, serialized, and in the worker.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": SLICE_BYTES}


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> EncodedWords:
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def distinct(self, vocab_mask: np.ndarray | None = None) -> EncodedWords:
        """Deduplicate words within each text, optionally filtering by ``vocab_mask``."""
        vocab_size = max(1, len(self.vocabulary))
        keys = self.owners() * vocab_size + self.codes
        keys = sorted_distinct(
            keys if vocab_mask is None else keys[vocab_mask[self.codes]]
        )
        offsets = keys.searchsorted(np.arange(len(self.offsets)) * vocab_size)
        return EncodedWords(self.vocabulary, keys % vocab_size, offsets)

    def joined(self, replacements: pa.Array) -> pa.Array:
        """Map each word to its vocabulary entry's replacement bytes and concatenate per text."""
        parts = pa.ListArray.from_arrays(self.offsets, replacements.take(self.codes))
        return pc.binary_join(parts, b"")


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, in slices of about ``slice_bytes``."""

    def map_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in slices(texts, slice_bytes)])

    return F.arrow_udf(map_slices, result_type)(sanitize_text())


def slices(
    values: pa.Array, limit: int = SLICE_BYTES, sizes: np.ndarray | None = None
) -> Iterator[pa.Array]:
    """Split an array into slices of about ``limit`` bytes (or units of ``sizes``, if given).

    This keeps working memory independent of Spark's batch size. Memory is released after the
    last slice, since Spark keeps idle workers alive.
    """
    sizes = pc.binary_length(values).to_numpy() if sizes is None else sizes
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1
    for start, stop in pairwise([0, *boundaries, len(values)]):
        yield values[start:stop]
    release_memory()


def release_memory() -> None:
    """Release memory freed by Arrow and NumPy to the OS, since neither can reuse the other's."""
    pa.default_memory_pool().release_unused()
    # Releasing Arrow's system pool does not trim the C heap, and malloc_trim is glibc-only.
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words with per-text offsets."""
    trimmed = pc.ascii_trim_whitespace(texts)
    nonempty_or_null = pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    lists = pc.ascii_split_whitespace(nonempty_or_null)
    return lists.flatten(), sizes_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def as_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """View non-null string or binary values as a contiguous byte buffer with per-value offsets."""
    values = values.cast(pa.binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``data`` at the given element offsets."""
    byte_offsets = pa.array(offsets.astype(np.int64) * data.itemsize).cast(pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    hashes = map(
        xxh3_64_intdigest, values.cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    return np.fromiter(hashes, np.uint64, len(values))


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def to_numpy_mask(booleans: pa.Array) -> np.ndarray:
    return booleans.to_numpy(zero_copy_only=False)
