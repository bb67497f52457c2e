"""CLI commands that run the operators as Parquet-to-Parquet jobs: ``python -m gleanery.llm --help``.

An input may be a plain table or the output of another command. Each run publishes a new version
of its output directory, so an interrupted job can safely be rerun.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery import files
from gleanery.cli import build_parser, run_command
from gleanery.llm import jaccard_join, line_dedup, pii, quality, secret_scan, toxicity
from gleanery.llm.exact_search import exact_top_k
from gleanery.llm.nearest_neighbours import nearest_neighbours
from gleanery.llm.packing import assemble_sequences, pack_documents
from gleanery.llm.piece_codec import decode_pieces, encode_pieces
from gleanery.llm.piece_model import PieceModel
from gleanery.llm.rule_ensemble import RuleEnsemble
from gleanery.sources.outputs import (
    VersionedOutput,
    resolve_data_path,
    publish_table,
    read_parquet_path,
)

MODEL_FILE = "model.json"


def fit_quality(
    spark: SparkSession,
    documents: str,
    labels: str,
    model: str,
    label_column: str = "quality",
    max_rows: int = quality.MAX_TRAINING_ROWS,
) -> None:
    """Fit, save and print the rules that classify documents by quality."""
    labels_df = _read_labels(spark, labels, label_column)
    rules = quality.fit_quality(
        read_parquet_path(spark, documents), labels_df, max_rows
    )
    _save_model(spark, rules.to_json(), model)
    print(rules)


def filter_quality(
    spark: SparkSession, documents: str, model: str, output: str
) -> None:
    """Keep the documents that pass the saved quality rules."""
    rules = RuleEnsemble.from_json(_load_model(spark, model))
    publish_table(
        quality.filter_by_quality(read_parquet_path(spark, documents), rules), output
    )


def fit_toxicity(
    spark: SparkSession,
    documents: str,
    labels: str,
    model: str,
    label_column: str = "toxic",
    max_rows: int = toxicity.MAX_TRAINING_ROWS,
) -> None:
    """Fit and save a toxicity model using labelled documents or sentences."""
    labels_df = _read_labels(spark, labels, label_column)
    fitted_model = toxicity.fit_toxicity(
        read_parquet_path(spark, documents), labels_df, max_rows
    )
    _save_model(spark, fitted_model.to_json(), model)


def score_toxicity(
    spark: SparkSession, documents: str, model: str, output: str
) -> None:
    """Add each document's toxicity score and most toxic sentence using a saved model."""
    fitted_model = toxicity.ToxicityModel.from_json(_load_model(spark, model))
    publish_table(
        toxicity.score_toxicity(read_parquet_path(spark, documents), fitted_model),
        output,
    )


def dedup_lines(
    spark: SparkSession, documents: str, output: str, max_edits: int | None = None
) -> None:
    """Remove lines that are exact or near duplicates of an earlier line."""
    publish_table(
        line_dedup.dedup_lines(read_parquet_path(spark, documents), max_edits), output
    )


def dedup_documents(
    spark: SparkSession,
    documents: str,
    output: str,
    words: int = 5,
    threshold: float = 0.8,
) -> None:
    """Deduplicate documents by the Jaccard similarity of their word shingles."""
    deduped_df = jaccard_join.drop_near_duplicates(
        read_parquet_path(spark, documents), words, threshold
    )
    publish_table(deduped_df, output)


def redact_secrets(spark: SparkSession, documents: str, output: str) -> None:
    """Replace credentials with placeholders."""
    publish_table(
        secret_scan.redact_secrets(read_parquet_path(spark, documents)), output
    )


def redact_personal_data(spark: SparkSession, documents: str, output: str) -> None:
    """Replace PII with placeholders, using a model fitted on the same documents."""
    documents_df = read_parquet_path(spark, documents)
    publish_table(pii.redact_pii(documents_df, pii.fit_pii_model(documents_df)), output)


def encode(
    spark: SparkSession, documents: str, sentencepiece_file: str, output: str
) -> None:
    """Replace each text with its SentencePiece token ids."""
    encoded = encode_pieces(
        read_parquet_path(spark, documents), PieceModel.load(sentencepiece_file)
    )
    publish_table(encoded.drop("text"), output)


def decode(
    spark: SparkSession, encoded: str, sentencepiece_file: str, output: str
) -> None:
    """Replace SentencePiece token ids with the decoded text."""
    text = decode_pieces("ids", PieceModel.load(sentencepiece_file))
    publish_table(
        read_parquet_path(spark, encoded).withColumn("text", text).drop("ids"), output
    )


def pack(
    spark: SparkSession,
    documents: str,
    tokenizer_file: str,
    end_id: int,
    output: str,
    capacity: int = 1024,
) -> None:
    """Tokenize documents, append an end token to each, and pack them into training sequences."""
    chunks_df = pack_documents(
        read_parquet_path(spark, documents), tokenizer_file, capacity, end_id
    )
    publish_table(assemble_sequences(chunks_df), output)


def search(
    spark: SparkSession,
    vectors: str,
    queries: str,
    output: str,
    k: int = 10,
    exact: bool = False,
) -> None:
    """Find the top-k vectors by inner product for each query."""
    search_fn = exact_top_k if exact else nearest_neighbours
    publish_table(
        search_fn(
            read_parquet_path(spark, vectors), read_parquet_path(spark, queries), k
        ),
        output,
    )


COMMANDS = (
    fit_quality,
    filter_quality,
    fit_toxicity,
    score_toxicity,
    dedup_lines,
    dedup_documents,
    redact_secrets,
    redact_personal_data,
    encode,
    decode,
    pack,
    search,
)


def main(argv: Sequence[str] | None = None) -> None:
    run_command(build_parser(COMMANDS, "gleanery.llm"), argv)


def _read_labels(spark: SparkSession, path: str, column: str) -> DataFrame:
    return read_parquet_path(spark, path).select("doc_id", F.col(column).alias("label"))


def _save_model(spark: SparkSession, model: str, path: str) -> None:
    VersionedOutput(spark, path).overwrite(
        lambda version_dir: files.create_text(
            spark, f"{version_dir}/{MODEL_FILE}", model
        )
    )


def _load_model(spark: SparkSession, path: str) -> str:
    return files.read_text(spark, f"{resolve_data_path(spark, path)}/{MODEL_FILE}")
