"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. All but
the last preserve the columns of ``docs``, whatever their names, and keep ``n_chars`` (if present)
in sync with the text. Null and duplicate ids are passed through, null text is treated as empty, and
empty input produces empty output.

Quality filtering and secret masking are evaluated lazily, when their result is written. Calling
them directly therefore leaves the session set to small Arrow batches; ``run`` restores the setting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.llm.batches import SMALL_BATCH_CONF
from gleanery.llm.jaccard_join import drop_near_duplicates
from gleanery.llm.line_dedup import dedup_lines
from gleanery.llm.quality import filter_by_quality
from gleanery.llm.queries import (
    fit_quality_rules,
    read_corpus_table,
    pack_training_documents,
)
from gleanery.llm.secret_scan import redact_secrets
from gleanery.scratch import scratch_scope
from gleanery.session import FREE_SHUFFLE_FILES, overridden


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents using quality rules fitted on the labelled documents in ``sf_dir``."""
    _use_small_batches(docs)
    return filter_by_quality(docs, fit_quality_rules(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that become blank."""
    original_row = F.struct("*").withField("text", F.lit("")).alias("row")
    deduped_df = dedup_lines(docs.select("doc_id", "text", original_row))
    is_unchanged = F.col("n_exact_lines") + F.col("n_near_lines") == 0
    filtered_df = deduped_df.filter(is_unchanged | F.col("text").rlike(r"\S"))
    updated_row = F.col("row").withField("text", F.col("text"))
    return _recompute_n_chars(
        filtered_df.select(updated_row.alias("row")).select("row.*")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate group (0.8 Jaccard threshold on 5-word shingles)."""
    with overridden(spark, FREE_SHUFFLE_FILES):
        return drop_near_duplicates(docs, n=5, threshold=0.8)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a placeholder, without dropping any documents."""
    _use_small_batches(docs)
    return _recompute_n_chars(redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of each document chunk and its position in a training sequence."""
    return pack_training_documents(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared scratch folder."""
    with overridden(spark, SMALL_BATCH_CONF):
        return _run_first_stages(len(STAGES), spark, sf_dir)


def _run_first_stages(n_stages: int, spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the first ``n_stages`` stages, cleaning up each intermediate result once consumed."""
    if n_stages == 0:
        return read_corpus_table(spark, sf_dir, "documents")
    name, stage_fn = STAGES[n_stages - 1]
    with scratch_scope(spark) as save:
        return save(
            stage_fn(spark, _run_first_stages(n_stages - 1, spark, sf_dir), sf_dir),
            name,
        )


def _use_small_batches(docs: DataFrame) -> None:
    for key, value in SMALL_BATCH_CONF.items():
        docs.sparkSession.conf.set(key, value)


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", F.coalesce(length, "n_chars"))
