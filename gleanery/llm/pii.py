"""Detect PII with weak supervision (Ratner et al., "Data Programming", NIPS 2016).

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on each. Without
ground-truth labels, expectation-maximisation estimates each labeler's accuracy from vote agreement
across the corpus. The resulting soft labels train the final span classifier.

Candidates with the same kind, length class and votes are interchangeable, so Spark aggregates them
and both models are fitted on the resulting counts, whose size is independent of the corpus size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.llm.pii_candidates import (
    HIGH_CONFIDENCE_RECOGNIZERS,
    RECOGNIZERS,
    extract_candidates,
)
from gleanery.llm.pii_labelers import LABELERS, votes
from gleanery.llm.spans import sort_spans, redact_documents, to_span
from gleanery.llm.training import fit_logistic, sigmoid
from gleanery.scratch import stage

PII_KINDS = tuple(RECOGNIZERS)
N_LENGTH_CLASSES = 4
# Prior probability that a candidate is PII when all labelers abstain.
CLASS_BALANCE = 0.3
# Prior on each labeler's accuracy, and its strength as a pseudo-count of votes.
PRIOR_ACCURACY = 0.85
PRIOR_VOTES = 50
ACCURACY_RANGE = (0.55, 0.99)
EM_ITERATIONS = 200


@dataclass(frozen=True)
class PiiModel:
    """The labelers' estimated accuracies, and the span classifier's log odds."""

    accuracies: dict[str, float]
    vote_weights: np.ndarray
    shape_log_odds: np.ndarray

    def accepts(self, candidate: Column) -> Column:
        weighted_votes = F.zip_with(
            candidate["votes"],
            F.lit(self.vote_weights),
            lambda vote, weight: vote * weight,
        )
        bias = F.lit(self.shape_log_odds)[candidate["shape"]]
        return F.aggregate(weighted_votes, bias, lambda acc, x: acc + x) >= 0


def find_pii(documents: DataFrame) -> DataFrame:
    """Fit a PII model on all documents and apply it, scanning each full text once.

    Returns ``doc_id``, ``base_spans`` and ``spans`` for every row. The base spans are the e-mail
    addresses, IPv4 addresses, card numbers and international phone numbers that pass validation.
    ``spans`` adds what the classifier accepts: names, streets, birth dates, bank accounts, national
    ids, local phone numbers and obfuscated e-mail addresses. Both are sorted by start, then kind.

    Null or empty text has no spans. Rows with null or duplicate ids are treated like any other,
    other columns are ignored, and empty input produces no rows.
    """
    votes_df = stage(
        documents.select("doc_id", _candidates_with_votes().alias("spans")), "votes"
    )
    return _classify_candidates(votes_df, _fit_from_votes(votes_df)).select(
        "doc_id", "base_spans", "spans"
    )


def fit_pii_model(documents: DataFrame) -> PiiModel:
    """Fit a PII model on all documents, for use with ``mark_pii``."""
    return _fit_from_votes(documents.select(_candidates_with_votes().alias("spans")))


def mark_pii(documents: DataFrame, model: PiiModel) -> DataFrame:
    """Add or replace ``base_spans`` and ``spans``, keeping all other columns."""
    return _classify_candidates(
        documents.withColumn("spans", _candidates_with_votes()), model
    )


def redact_pii(documents: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each span detected by ``mark_pii`` with its kind in brackets.

    Everything else is preserved, including null texts, duplicate rows and columns of any name.
    """
    return redact_documents(documents, lambda df: mark_pii(df, model))


def estimate_accuracies(label_matrix: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximisation.

    Row ``i`` of ``label_matrix`` holds the votes (1, -1 or 0) shared by ``counts[i]`` candidates.
    """
    accuracies = np.full(label_matrix.shape[1], PRIOR_ACCURACY)
    for _ in range(EM_ITERATIONS):
        pii_probs = _posterior(label_matrix, accuracies)
        n_correct = (counts * pii_probs) @ (label_matrix > 0) + (
            counts * (1 - pii_probs)
        ) @ (label_matrix < 0)
        n_votes = counts @ (label_matrix != 0)
        estimate = (n_correct + PRIOR_ACCURACY * PRIOR_VOTES) / (n_votes + PRIOR_VOTES)
        accuracies = estimate.clip(*ACCURACY_RANGE)
    return accuracies


def _candidates_with_votes() -> Column:
    def with_votes(candidate: Column) -> Column:
        kind_index = F.array_position(F.lit(list(PII_KINDS)), candidate["kind"]) - 1
        length_class = F.least(
            F.floor(F.length(candidate["value"]) / 8), F.lit(N_LENGTH_CLASSES - 1)
        )
        return (
            to_span(candidate)
            .withField(
                "certain",
                candidate["kind"].isin(*HIGH_CONFIDENCE_RECOGNIZERS)
                & candidate["valid"],
            )
            .withField(
                "shape", (kind_index * N_LENGTH_CLASSES + length_class).cast("int")
            )
            .withField("votes", votes(candidate))
        )

    return F.transform(extract_candidates(), with_votes)


def _fit_from_votes(votes_df: DataFrame) -> PiiModel:
    # Safe to collect: at most one row per shape and subset of labelers.
    vote_counts = (
        votes_df.select(F.inline_outer("spans"))
        .groupBy("shape", "votes")
        .count()
        .collect()
    )
    vote_counts = sorted(row for row in vote_counts if row.votes)
    label_matrix = np.array([row.votes for row in vote_counts]).reshape(
        -1, len(LABELERS)
    )
    shapes = np.eye(len(PII_KINDS) * N_LENGTH_CLASSES)[
        [row.shape for row in vote_counts]
    ]
    counts = np.array([row["count"] for row in vote_counts], float)
    accuracies = estimate_accuracies(label_matrix, counts)

    # Add pseudo-observations with zero votes or one, so the weight of a labeler that rarely fires
    # in the corpus stays consistent with its estimated accuracy.
    pseudo_votes = np.vstack(
        (np.zeros(len(LABELERS)), np.diag([labeler.vote for labeler in LABELERS]))
    )
    label_matrix = np.vstack((label_matrix, pseudo_votes))
    shapes = np.pad(shapes, ((0, len(pseudo_votes)), (0, 0)))
    intercept, weights = fit_logistic(
        np.hstack((label_matrix, shapes)),
        _posterior(label_matrix, accuracies),
        np.append(np.sqrt(counts), np.full(len(pseudo_votes), PRIOR_VOTES)),
        ridge=0.1,
    )
    return PiiModel(
        {
            labeler.name: float(accuracy)
            for labeler, accuracy in zip(LABELERS, accuracies)
        },
        weights[: len(LABELERS)],
        intercept + weights[len(LABELERS) :],
    )


def _posterior(label_matrix: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    def log_odds(probability):
        return np.log(probability / (1 - probability))

    return sigmoid(log_odds(CLASS_BALANCE) + label_matrix @ log_odds(accuracies))


def _classify_candidates(votes_df: DataFrame, model: PiiModel) -> DataFrame:
    def select_spans(predicate) -> Column:
        return sort_spans(
            F.transform(
                F.filter("spans", predicate), lambda candidate: to_span(candidate)
            ),
            PII_KINDS,
        )

    return votes_df.withColumns(
        {
            "base_spans": select_spans(lambda candidate: candidate["certain"]),
            "spans": select_spans(
                lambda candidate: candidate["certain"] | model.accepts(candidate)
            ),
        }
    )
