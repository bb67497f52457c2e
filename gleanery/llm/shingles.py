"""Word n-gram shingling, with a global ordering of n-grams by ascending document frequency."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.llm.batches import (
    EncodedWords,
    to_binary_array,
    hash_strings,
    as_byte_buffer,
    slices,
    sorted_distinct,
    split_words,
    sanitize_text,
)

# Shingling uses about 20x the input text size in memory.
SLICE_BYTES = 1 << 20
LEVEL_BITS = 7
# The level (high bits) and hash (low bits) pack into a positive long that sorts in global order.
HASH_BITS = 63 - LEVEL_BITS
N_COUNTERS = 1 << 22
_COUNTER_RANGES = 128
_RANGES_PER_BATCH = 8
_COUNTERS_PER_RUN = 16
_MERGE_FAN_IN = 512
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(
    texts: pa.Array, n: int, levels: np.ndarray | None = None
) -> list[np.ndarray]:
    """Return each text's distinct ``n``-word shingles as sorted hashes.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``n`` words
    yields a single shingle of all its words, and a text with no words yields none. If ``levels``
    is given, each n-gram's frequency level is stored in the high bits of its hash.
    """
    words = EncodedWords.of(*split_words(pc.ascii_lower(texts)))
    # Zero-pad each text so that one shorter than n words still fills a shingle.
    starts = words.offsets + (n - 1) * np.arange(len(words.offsets))
    padded = np.zeros(starts[-1] + n, np.uint64)
    positions = np.arange(len(words.codes)) + (n - 1) * words.owners()
    padded[positions] = hash_strings(words.vocabulary)[words.codes]

    hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(n):
        hashes += padded[shift : shift + len(hashes)]
        hashes ^= hashes >> 29
        hashes *= _MULTIPLIER
    ngrams = (hashes >> (64 - HASH_BITS)).view(np.int64)
    if levels is not None:
        ngrams |= levels[ngrams & (N_COUNTERS - 1)].astype(np.int64) << HASH_BITS

    counts = [
        min(1, b - a) + max(0, b - a - n) for a, b in pairwise(words.offsets.tolist())
    ]
    return [
        sorted_distinct(ngrams[start : start + count])
        for start, count in zip(starts.tolist(), counts)
    ]


def compute_frequency_levels(documents: DataFrame, n: int) -> np.ndarray:
    """Count n-gram document frequencies in hashed counters and bin the counters into levels.

    The table size is independent of the corpus size. Each level covers roughly the same share of
    all occurrences. Hash collisions make the ordering approximate, which adds candidates but never
    changes the results: any ordering is correct as long as all documents use the same one.
    """
    schema = "part int, counts binary"
    bounds = np.arange(_COUNTER_RANGES + 1) * (N_COUNTERS // _COUNTER_RANGES)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(N_COUNTERS, np.float32)
        for batch in batches:
            for texts in slices(batch["text"], SLICE_BYTES):
                ngrams = np.concatenate(shingle_sets(texts, n))
                np.add.at(counts, ngrams & (N_COUNTERS - 1), np.float32(1))
        if counts.any():
            range_ids = np.arange(_COUNTER_RANGES, dtype=np.int32)
            ranges = pa.table(
                {"part": range_ids, "counts": to_binary_array(counts, bounds)}
            )
            yield from ranges.to_batches(_RANGES_PER_BATCH)

    def merge_counts(group: pa.Table) -> pa.Table:
        total = _counts_to_numpy(group).reshape(len(group), -1).sum(axis=0)
        return pa.table({"part": group["part"][:1], "counts": [total.tobytes()]})

    texts = documents.select(sanitize_text().alias("text"))
    n_tables = texts.rdd.getNumPartitions()
    partial_counts = texts.mapInArrow(count_partition, schema)
    while n_tables > 1:
        n_tables = math.ceil(n_tables / _MERGE_FAN_IN)
        grouped = partial_counts.withColumn("group", F.spark_partition_id() % n_tables)
        partial_counts = grouped.groupBy("part", "group").applyInArrow(
            merge_counts, schema
        )
    counts = _counts_to_numpy(partial_counts.toArrow().sort_by("part"))
    return (
        _equal_frequency_bins(counts) if len(counts) else np.zeros(N_COUNTERS, np.uint8)
    )


def _equal_frequency_bins(counts: np.ndarray) -> np.ndarray:
    sorted_runs = np.sort(counts).reshape(-1, _COUNTERS_PER_RUN)
    cumulative_counts = np.cumsum(sorted_runs.sum(axis=1, dtype=np.float64))
    quantiles = np.arange(1, 1 << LEVEL_BITS) / (1 << LEVEL_BITS)
    bin_edges = sorted_runs[
        cumulative_counts.searchsorted(quantiles * cumulative_counts[-1]), -1
    ]
    chunks = counts.reshape(_COUNTER_RANGES, -1)
    return np.concatenate(
        [bin_edges.searchsorted(chunk).astype(np.uint8) for chunk in chunks]
    )


def _counts_to_numpy(table: pa.Table) -> np.ndarray:
    return as_byte_buffer(table["counts"].combine_chunks())[0].view(np.float32)
