"""The tables of a search index, and the statistics and checks derived from them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.operators.ordering import with_group_row_number, top_per_group
from gleanery.scratch import stage


@dataclass(frozen=True)
class SearchIndex:
    """``registry(doc_id, url)``, ``vocabulary(word_id, word)``, ``postings(doc_id, word_id, tf)``
    and ``doc_links(link_id, from_doc_id, to_url)``. Ids may point at rows that no longer exist.
    """

    registry: DataFrame
    vocabulary: DataFrame
    postings: DataFrame
    doc_links: DataFrame


def weight_desc(name: str) -> Column:
    """Sort descending on nine decimals, so that the order of a sum does not decide a tie."""
    return F.rint(F.col(name) * 1e9).desc()


def document_frequencies(postings: DataFrame, key: str = "word_id") -> DataFrame:
    return postings.groupBy(key).agg(F.count("*").alias("df"))


def with_idf(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Add the unsmoothed ``idf = ln(N / df)``.

    N counts all registered documents, indexed or not; without any there are no rows.
    """
    n_documents = registry.agg(F.count("*")).scalar()
    return rows.filter(n_documents > 0).withColumn(
        "idf", F.log(n_documents / F.col("df"))
    )


def word_weights(index: SearchIndex) -> DataFrame:
    """Return ``word_id, word, df, idf`` for each known word that has a posting."""
    frequencies = index.vocabulary.join(document_frequencies(index.postings), "word_id")
    return with_idf(frequencies, index.registry)


def join_vocabulary(rows: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add the ``word`` of each ``word_id``, leaving out rows whose word is unknown."""
    return rows.join(vocabulary, "word_id")


def posting_lists(index: SearchIndex) -> DataFrame:
    """Return every word's list by ascending document, one row per entry, however long it is."""
    entries = join_vocabulary(index.postings, index.vocabulary)
    lengths = join_vocabulary(
        document_frequencies(index.postings), index.vocabulary
    ).drop("word")
    lists = with_group_row_number(entries, lengths, ["doc_id"], "list_place")
    return lists.selectExpr("word", "doc_id", "tf", "list_place", "df as list_length")


def top_terms(index: SearchIndex, count: int = 10) -> DataFrame:
    """Return the words of highest TF-IDF ``weight`` in each registered document."""
    # Staged, the weights are broadcast if small, and otherwise a common word's join can be split.
    weights = stage(word_weights(index), "idf")
    weighted = index.postings.join(weights, "word_id").select(
        "doc_id", "word_id", "word", "tf", (F.col("tf") * F.col("idf")).alias("weight")
    )
    best = top_per_group(
        weighted, ["doc_id"], [weight_desc("weight"), "word_id"], count
    )
    registered = best.join(index.registry.select("doc_id"), "doc_id")
    return registered.select("doc_id", "word", "place", "tf", "weight")


def document_totals(index: SearchIndex) -> DataFrame:
    """Count the postings, tokens and links of each document id; ``url`` is null if unregistered."""
    uses = index.postings.select("doc_id", "tf", F.lit(False).alias("is_link")).union(
        index.doc_links.select("from_doc_id", F.lit(None), F.lit(True))
    )
    totals = uses.groupBy("doc_id").agg(
        F.count("tf").alias("n_postings"),
        F.sum("tf").alias("n_tokens"),
        F.count_if("is_link").alias("n_links"),
    )
    return index.registry.join(totals, "doc_id", "full").fillna(0)


def word_totals(index: SearchIndex) -> DataFrame:
    """Count the postings and occurrences of each word id; ``word`` is null if it is unknown."""
    totals = index.postings.groupBy("word_id").agg(
        F.count("*").alias("n_postings"), F.sum("tf").alias("total_tf")
    )
    return index.vocabulary.join(totals, "word_id", "full").fillna(0)


def audit_integrity(index: SearchIndex) -> DataFrame:
    """List ids that are used but missing, with the rows that use them, and ids nothing uses."""

    def findings(
        totals: DataFrame, subject: str, problems: Mapping[str, Column]
    ) -> DataFrame:
        counts = (
            n_rows.cast("bigint").alias(name) for name, n_rows in problems.items()
        )
        return totals.select(F.col(subject).alias("subject_id"), *counts).unpivot(
            "subject_id", None, "problem", "n_rows"
        )

    n_postings = F.col("n_postings")
    has_url = F.col("url").isNotNull()
    has_word = F.col("word").isNotNull()
    about_documents = {
        "posting_without_document": F.when(~has_url, n_postings),
        "link_without_document": F.when(~has_url, F.col("n_links")),
        "unindexed_document": has_url & (n_postings == 0),
    }
    about_words = {
        "posting_without_word": F.when(~has_word, n_postings),
        "unused_word": has_word & (n_postings == 0),
    }
    found = findings(document_totals(index), "doc_id", about_documents).unionByName(
        findings(word_totals(index), "word_id", about_words)
    )
    return found.filter(F.col("n_rows") > 0).select("problem", "subject_id", "n_rows")
