"""Queries that run each operator on a full table, as functions of ``(spark, data_dir)``.

The data directory contains ``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality, toxic)
and ``embeddings`` (vec_id, embedding). Tokenizer files are loaded from ``tokenizer_dir``, which
defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.llm.batches import sanitize_text
from gleanery.llm.exact_search import exact_top_k
from gleanery.llm.jaccard_join import jaccard_components
from gleanery.llm.line_dedup import dedup_lines
from gleanery.llm.nearest_neighbours import nearest_neighbours
from gleanery.llm.packing import pack_documents
from gleanery.llm.piece_codec import decode_pieces, encode_pieces
from gleanery.llm.piece_model import PieceModel
from gleanery.llm.pii import find_pii
from gleanery.llm.pii_candidates import HIGH_CONFIDENCE_RECOGNIZERS
from gleanery.llm.quality import fit_quality, score_quality
from gleanery.llm.rule_ensemble import RuleEnsemble
from gleanery.llm.secret_scan import BASE_PATTERNS, mark_secrets
from gleanery.llm.spans import count_spans_of_kind, format_spans
from gleanery.llm.toxicity import fit_toxicity, score_toxicity
from gleanery.llm.vectors import is_finite
from gleanery.sources.tables import table_path

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of a Parquet table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 20 neighbours by inner product for every 20th vector."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20)


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 inner products for every 50th vector, after quantizing to steps of 1/256."""
    quantized = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    finite_df = read_corpus_table(spark, data_dir, "embeddings").filter(is_finite())
    vectors = finite_df.select("vec_id", quantized.alias("embedding"))
    return exact_top_k(vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose 3-word shingles have a Jaccard similarity of at least 0.9."""
    return jaccard_components(
        read_corpus_table(spark, data_dir, "documents"), n=3, threshold=0.9
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return pack_training_documents(documents, tokenizer_dir).drop("ids")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with a count for each high-confidence kind."""
    spans_df = find_pii(read_corpus_table(spark, data_dir, "documents"))
    return _span_report(spans_df, HIGH_CONFIDENCE_RECOGNIZERS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one of five folds from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _fold_id(5) == 0
    model = fit_toxicity(
        documents, _read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    return _score_report(score_toxicity(documents, model), held_out)


def sentencepiece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to its text."""
    model = PieceModel.load(_resolve_tokenizer_path(tokenizer_dir, SENTENCEPIECE_FILE))
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_pieces(documents, model).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        (decode_pieces("ids", model) == sanitize_text()).alias("round_trip"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from each document."""
    return dedup_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with a count for each base pattern."""
    spans_df = mark_secrets(read_corpus_table(spark, data_dir, "documents"))
    return _span_report(spans_df, BASE_PATTERNS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one of three folds from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return _score_report(
        score_quality(documents, fit_quality_rules(spark, data_dir)), _fold_id(3) == 1
    )


def fit_quality_rules(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    """Fit the rule ensemble used by ``quality_scores``."""
    labels = _read_labels(spark, data_dir, "quality").filter(_fold_id(3) != 1)
    return fit_quality(read_corpus_table(spark, data_dir, "documents"), labels)


def pack_training_documents(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents as ``packed_pieces`` does, and keep the token ``ids`` as the last column."""
    tokenizer_path = _resolve_tokenizer_path(tokenizer_dir, BYTE_BPE_FILE)
    packed_df = pack_documents(
        documents, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def _resolve_tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.select("doc_id", F.col(label_col).alias("label"))


def _fold_id(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def _score_report(scored_df: DataFrame, held_out: Column) -> DataFrame:
    is_held_out = F.coalesce(held_out, F.lit(False)).alias("held_out")
    return scored_df.select("doc_id", is_held_out, "score", "predicted")


def _span_report(spans_df: DataFrame, base_kinds: Iterable[str]) -> DataFrame:
    return spans_df.select(
        "doc_id",
        *(
            count_spans_of_kind("base_spans", kind).alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans("base_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )
