"""Pack tokenized documents into fixed-capacity training sequences.

Only documents longer than a sequence are chunked (Ding et al., "Fewer Truncations Improve Language
Modeling", 2024). Full-length chunks are already complete sequences and are never shuffled. Shorter
chunks are packed using a single corpus-wide plan built from the histogram of their lengths.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.llm.batches import (
    SMALL_BATCH_CONF,
    to_binary_array,
    sizes_to_offsets,
    as_byte_buffer,
    release_memory,
    slices,
    sanitize_text,
)
from gleanery.llm.byte_bpe import ID_TYPE, BatchEncoder
from gleanery.llm.packing_plan import PackingPattern, count_sequences, plan_sequences
from gleanery.operators.ordering import with_row_number
from gleanery.scratch import stage
from gleanery.session import overridden

PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids")
_SLOT_COLUMNS = (
    "length",
    "first_place",
    "n_places",
    "per_sequence",
    "first_sequence",
    "offset",
)


def pack_documents(
    documents: DataFrame, tokenizer_path: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize, chunk and pack all documents, returning one row per chunk.

    Each document is encoded as its token ids followed by ``eos_id``. Documents longer than
    ``capacity`` are split into full-length chunks, except that the first may be shorter. The output
    columns are ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the
    document), ``length``, ``ids`` (little-endian 32-bit integers), ``sequence_id`` (unique per
    sequence, but not consecutive) and ``offset`` (token offset in the sequence, contiguous from 0).

    Null or empty text is encoded as just the EOS id. Every row is packed, including those with a
    null or duplicate ``doc_id``. Chunks of equal length are assigned in ``doc_id`` order. Other
    columns are ignored, and empty input produces no rows.
    """
    chunks = chunk_documents(documents, tokenizer_path, capacity, eos_id)
    return assign_to_sequences(chunks, capacity)


def chunk_documents(
    documents: DataFrame, tokenizer_path: str, capacity: int, eos_id: int
) -> DataFrame:
    """Return token chunks with ``PIECE_COLUMNS``. Only the driver needs the tokenizer file."""
    sc = documents.sparkSession.sparkContext
    broadcast_tokenizer = sc.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))
    eos_bytes = np.array([eos_id], ID_TYPE).tobytes()

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or BatchEncoder(broadcast_tokenizer.value)
            row_offset = 0
            for texts in slices(batch["text"]):
                ids = pc.binary_join_element_wise(encoder.encode(texts), eos_bytes, b"")
                yield _chunk_token_ids(
                    batch["doc_id"].slice(row_offset, len(texts)), ids, capacity
                )
                row_offset += len(texts)
        del encoder
        release_memory()

    texts = documents.select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )
    return texts.mapInArrow(
        tokenize_and_chunk,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def assign_to_sequences(chunks: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to chunks of 1 to ``capacity`` tokens.

    Short chunks are numbered with a range-partitioned sort, which spreads frequent lengths across
    tasks to avoid skew. Each row number is then mapped to its slot in the packing plan.
    """
    with overridden(chunks.sparkSession, SMALL_BATCH_CONF):
        chunks = stage(
            chunks.withColumn("piece_key", F.monotonically_increasing_id()), "pieces"
        )
    short_chunks = chunks.filter(F.col("length") < capacity)
    # Safe on the driver: the histogram has under `capacity` rows, and the plan a few per length.
    patterns = plan_sequences(
        dict(short_chunks.groupBy("length").count().collect()), capacity
    )
    slots = F.broadcast(
        chunks.sparkSession.createDataFrame(_build_slot_table(patterns))
    )

    sort_keys = ["length", "doc_id", "piece_key"]
    run_position = F.col("place") - F.col("first_place")
    per_sequence = F.col("per_sequence")
    assignments = (
        with_row_number(short_chunks.select(*sort_keys), sort_keys, "place", start=0)
        .join(slots, "length")
        .filter(run_position.between(0, F.col("n_places") - 1))
        .select(
            "piece_key",
            (F.col("first_sequence") + F.floor(run_position / per_sequence)).alias(
                "sequence_id"
            ),
            (F.col("offset") + run_position % per_sequence * F.col("length")).alias(
                "offset"
            ),
        )
    )
    packed = short_chunks.join(assignments, "piece_key").select(
        *PIECE_COLUMNS, "sequence_id", "offset"
    )
    full_sequence_id = F.col("piece_key") + count_sequences(patterns)
    full_chunks = chunks.filter(F.col("length") == capacity)
    return packed.union(
        full_chunks.select(*PIECE_COLUMNS, full_sequence_id, F.lit(0).cast("bigint"))
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Aggregate packed chunks into ``sequence_id, ids, doc_ids, offsets`` for a data loader."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
                "ids"
            ),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _chunk_token_ids(doc_ids: pa.Array, ids: pa.Array, capacity: int) -> pa.RecordBatch:
    data, byte_offsets = as_byte_buffer(ids)
    n_tokens = np.diff(byte_offsets).astype(np.int64) // ID_TYPE.itemsize
    n_chunks = -(-n_tokens // capacity)
    doc_indices = np.repeat(np.arange(len(ids)), n_chunks)
    chunk_indices = (
        np.arange(len(doc_indices)) - sizes_to_offsets(n_chunks)[doc_indices]
    )
    ends = (
        n_tokens[doc_indices] - (n_chunks[doc_indices] - 1 - chunk_indices) * capacity
    )
    lengths = np.minimum(ends, capacity)
    chunks = to_binary_array(data, sizes_to_offsets(lengths) * ID_TYPE.itemsize)
    columns = [
        doc_ids.take(doc_indices),
        chunk_indices.astype(np.int32),
        ends - lengths,
        lengths,
        chunks,
    ]
    return pa.record_batch(columns, names=PIECE_COLUMNS)


def _build_slot_table(patterns: list[PackingPattern]) -> pa.Table:
    """Map each run of chunks, sorted by length, to its target sequences and offset."""
    runs_by_length = defaultdict(list)
    first_sequence = 0
    for lengths, repeats in patterns:
        offset = 0
        for length, per_sequence in Counter(lengths).items():
            runs_by_length[length].append(
                (per_sequence * repeats, per_sequence, first_sequence, offset)
            )
            offset += per_sequence * length
        first_sequence += repeats
    rows, first_row_number = [], 0
    for length in sorted(runs_by_length):
        for run in runs_by_length[length]:
            rows.append((length, first_row_number, *run))
            first_row_number += run[0]
    columns = np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(dict(zip(_SLOT_COLUMNS, columns)))
