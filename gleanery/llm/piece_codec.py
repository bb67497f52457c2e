"""SentencePiece encoding and decoding of whole corpora.

The lattice is built once per distinct word in the corpus. Token ids for the most frequent words
are then broadcast, up to a fixed byte limit, so frequent words are never used as shuffle keys. The
remaining words are joined back to their documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.binding import prevent_inlining
from gleanery.llm.batches import (
    EncodedWords,
    to_numpy_mask,
    hash_strings,
    map_texts,
    sizes_to_offsets,
    slices,
    sanitize_text,
)
from gleanery.llm.piece_lattice import segment_words
from gleanery.llm.piece_model import PieceModel
from gleanery.operators.joins import MAX_BROADCAST_BYTES
from gleanery.scratch import stage, stage_with_count

# The Viterbi aggregation copies its table at every step, so longer words are encoded directly.
MAX_LATTICE_BYTES = 128
WORDS_PER_TASK = 25_000
_TOKENS_PER_BATCH = 1 << 20


class _Lexicon(NamedTuple):
    """A lookup table from sorted 64-bit word hashes to token ids."""

    hashes: np.ndarray
    ids: pa.Array

    @classmethod
    def of(cls, hashes: pa.Array, ids: pa.Array) -> _Lexicon:
        unique_hashes, first_indices = np.unique(hashes.to_numpy(), return_index=True)
        return cls(unique_hashes, ids.take(first_indices))

    def places(self, hashes: np.ndarray) -> pa.Array:
        """Return the index of each word hash, or null if it is missing."""
        # Search in sorted order for cache locality.
        order = np.argsort(hashes)
        indices = np.empty(len(hashes), np.int64)
        indices[order] = self.hashes.searchsorted(hashes[order])
        found = indices < len(self.hashes)
        found[found] = self.hashes[indices[found]] == hashes[found]
        return pa.array(indices, mask=~found)

    def look_up(self, hashes: np.ndarray) -> pa.Array:
        return self.ids.take(self.places(hashes)).cast(pa.list_(pa.int32()))


class _PortableBroadcast:
    """Broadcasts an object's fields, since executors may be unable to import its class."""

    def __init__(self, sc: SparkContext, kind: type, fields: dict):
        self._kind = kind
        self._fields = sc.broadcast(fields)

    @property
    def value(self):
        return self._kind(**self._fields.value)


def encode_pieces(
    documents: DataFrame, model: PieceModel, broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add or replace ``ids`` with each full text's token ids, matching the SentencePiece library.

    Null or empty text produces an empty array. Every row is encoded and keeps its other columns,
    regardless of its ``doc_id`` or any duplicates. Empty input produces no rows.
    """
    sc = documents.sparkSession.sparkContext
    broadcast_model = _PortableBroadcast(sc, PieceModel, vars(model))
    words, n_words = stage_with_count(_count_words(documents, broadcast_model), "words")
    partitioned_words = words.repartition(1 + n_words // WORDS_PER_TASK, "word")
    lexicon = stage(segment_words(partitioned_words, model).drop("word"), "lexicon")
    frequent_lexicon, rare_df = _split_lexicon(
        lexicon, len(model.spellings), broadcast_bytes
    )
    broadcast_lexicon = _PortableBroadcast(sc, _Lexicon, frequent_lexicon._asdict())

    def encode_batch(texts: pa.Array, rare_words: pa.Array) -> pa.Array:
        batch_lexicon = _Lexicon.of(*rare_words.flatten().flatten())
        lexicons = [broadcast_lexicon.value, batch_lexicon]
        return pa.concat_arrays(
            [_encode_texts(x, broadcast_model.value, lexicons) for x in slices(texts)]
        )

    encode_udf = F.arrow_udf(encode_batch, "array<int>")
    if rare_df is None:
        empty_rare_words = F.array().cast(
            "array<struct<word_hash: bigint, ids: array<int>>>"
        )
        return documents.withColumn(
            "ids", encode_udf(sanitize_text(), empty_rare_words)
        )

    row_key = F.xxhash64("doc_id", "text").alias("row_key")
    missing_hashes = _missing_word_hashes(broadcast_model, broadcast_lexicon)
    rare_words_by_row = (
        prevent_inlining(documents.select(row_key, missing_hashes.alias("missing")))
        .select("row_key", F.explode("missing").alias("word_hash"))
        .join(rare_df, "word_hash")
        .groupBy("row_key")
        .agg(F.collect_set(F.struct("word_hash", "ids")).alias("rare_words"))
    )
    joined = documents.select(F.struct("*").alias("row"), row_key).join(
        rare_words_by_row, "row_key", "left"
    )
    encoded = joined.select(
        "row", encode_udf(sanitize_text("row.text"), "rare_words").alias("ids")
    )
    return encoded.select(
        F.col("row").withField("ids", F.col("ids")).alias("row")
    ).select("row.*")


def decode_pieces(ids: Column | str, model: PieceModel) -> Column:
    """Decode an array of token ids to text; the inverse of ``encode_pieces``.

    As in SentencePiece, U+2581 decodes to a space. A null array decodes to an empty string.
    Control, unknown, null and out-of-range ids are skipped, and invalid UTF-8 bytes become
    replacement characters.
    """
    token_bytes = pa.concat_arrays([model.spellings, pa.array([b""])])

    def decode_slice(id_lists: pa.Array) -> pa.Array:
        codes = id_lists.flatten().fill_null(-1).to_numpy()
        codes = np.where(
            (codes >= 0) & (codes < len(token_bytes)), codes, len(token_bytes) - 1
        )
        return EncodedWords(
            token_bytes, codes, sizes_to_offsets(_list_lengths(id_lists))
        ).joined(token_bytes)

    def decode(id_lists: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                decode_slice(x)
                for x in slices(id_lists, _TOKENS_PER_BATCH, _list_lengths(id_lists))
            ]
        )

    text = F.make_valid_utf8(F.arrow_udf(decode, "binary")(ids).cast("string"))
    return F.when(text.startswith(" "), F.substr(text, F.lit(2))).otherwise(text)


def _count_words(documents: DataFrame, model: _PortableBroadcast) -> DataFrame:
    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            partial_counts = []
            for words in map(model.value.split, slices(batch["text"])):
                counts = np.bincount(words.codes, minlength=len(words.vocabulary))
                partial_counts.append(
                    pa.table({"word": words.vocabulary, "count": counts})
                )
            grouped = pa.concat_tables(partial_counts).group_by(
                "word", use_threads=False
            )
            totals = grouped.aggregate([("count", "sum")]).rename_columns(
                ["word", "count"]
            )
            yield from totals.to_batches()

    def hash_words(words: pa.Array) -> pa.Array:
        return pa.array(_hash_words(words))

    return (
        documents.select(sanitize_text().alias("text"))
        .mapInArrow(count_per_batch, "word string, count bigint")
        .filter(F.octet_length("word") <= MAX_LATTICE_BYTES)
        .groupBy("word")
        .agg(F.floor(F.log2(F.sum("count"))).cast("int").alias("frequency_class"))
        .select(F.arrow_udf(hash_words, "bigint")("word").alias("word_hash"), "*")
    )


def _split_lexicon(
    lexicon: DataFrame, vocab_size: int, broadcast_bytes: int
) -> tuple[_Lexicon, DataFrame | None]:
    """Collect the top frequency classes that fit the byte limit; also return the rest, if any."""
    id_type, id_bytes = ("smallint", 2) if vocab_size <= 1 << 15 else ("int", 4)
    size_bytes = F.sum(12 + id_bytes * F.size("ids"))
    classes = sorted(
        lexicon.groupBy("frequency_class").agg(size_bytes).collect(), reverse=True
    )
    n_broadcast = np.searchsorted(
        np.cumsum([size for _, size in classes]), broadcast_bytes, "right"
    )
    max_rare_class = (
        classes[n_broadcast].frequency_class if n_broadcast < len(classes) else -1
    )
    is_frequent = F.col("frequency_class") > max_rare_class
    collected = (
        lexicon.filter(is_frequent)
        .select("word_hash", F.col("ids").cast(f"array<{id_type}>"))
        .toArrow()
    )
    frequent_lexicon = _Lexicon.of(
        collected["word_hash"], collected["ids"].combine_chunks()
    )
    return frequent_lexicon, (
        lexicon.filter(~is_frequent) if max_rare_class >= 0 else None
    )


def _missing_word_hashes(
    model: _PortableBroadcast, lexicon: _PortableBroadcast
) -> Column:
    """Return the hashes of the distinct words in ``text`` that were not broadcast."""

    def find_missing_hashes(texts: pa.Array) -> pa.Array:
        words = model.value.split(texts)
        hashes = _hash_words(words.vocabulary)
        missing_words = words.distinct(
            to_numpy_mask(lexicon.value.places(hashes).is_null())
        )
        return pa.ListArray.from_arrays(
            missing_words.offsets, hashes[missing_words.codes]
        )

    return map_texts(find_missing_hashes, "array<bigint>")


def _encode_texts(
    texts: pa.Array, model: PieceModel, lexicons: list[_Lexicon]
) -> pa.Array:
    words = model.split(texts)
    hashes = _hash_words(words.vocabulary)
    is_long = pc.binary_length(words.vocabulary).to_numpy() > MAX_LATTICE_BYTES
    long_word_ids = model.encode_directly(words.vocabulary.filter(is_long).to_pylist())
    long_words = _Lexicon.of(
        pa.array(hashes[is_long]), pa.array(long_word_ids, pa.list_(pa.int32()))
    )
    entries = pc.coalesce(
        *(lexicon.look_up(hashes) for lexicon in [*lexicons, long_words])
    )
    if entries.null_count:
        raise RuntimeError(
            "the documents changed between two reads; stage them before encoding"
        )
    ids_by_word = entries.take(words.codes)
    return pa.ListArray.from_arrays(
        ids_by_word.offsets.take(words.offsets), ids_by_word.values
    )


def _hash_words(words: pa.Array) -> np.ndarray:
    return hash_strings(words).view(np.int64)


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()
