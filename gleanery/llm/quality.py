"""Document quality classification using a sparse rule ensemble over text statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from gleanery.llm.text_statistics import STATISTICS, text_statistics
from gleanery.llm.training import sample_labelled_documents, with_prediction

MAX_TRAINING_ROWS = 20_000


def fit_quality(
    documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> RuleEnsemble:
    """Fit a model on at most ``max_rows`` labelled documents; ``label`` 1 means high quality.

    Only the sample's statistics and labels are collected to the driver. If the labels contain a
    single class, that class is always predicted. If there are no labels, every score is 0.5.
    """
    sample_df = sample_labelled_documents(documents, labels, max_rows)
    statistics_df = sample_df.select("label", text_statistics().alias("statistics"))
    table = statistics_df.select("statistics.*", "label").toArrow()
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    statistics = {name: table[name].to_numpy() for name in STATISTICS}
    return fit_rule_ensemble(statistics, table["label"].to_numpy().astype(float))


def score_quality(documents: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add ``score``, the probability that the full text is high quality, and ``predicted``.

    The score depends only on the text, and null text is treated as an empty string. Rows are
    scored independently without a shuffle, so null ids, duplicate rows and empty tables need no
    special handling. Existing ``score`` and ``predicted`` columns are overwritten.
    """
    statistics_df = documents.withColumn("score", text_statistics())
    return with_prediction(
        statistics_df.withColumn("score", model.score(F.col("score")))
    )


def filter_by_quality(documents: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Return the rows that ``score_quality`` classifies as high quality, with columns unchanged."""
    nested_df = documents.select(F.struct("*").alias("row"), "text")
    return score_quality(nested_df, model).filter("predicted = 1").select("row.*")
