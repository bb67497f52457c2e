"""TF-IDF search for a table of requests (``query_id, query_text, max_hits``).

A document matches if it contains any query term, and scores the sum of ``tf * ln(N / df)`` over
the terms. There are two variants. In ``taat`` a repeated term counts each time, and ties are broken
by the earliest matching query term. In ``daat`` each distinct term counts once. Remaining ties are
broken by ``doc_id``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import Literal, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.text import tokenize
from gleanery.operators.index import (
    SearchIndex,
    weight_desc,
    document_frequencies,
    with_idf,
    word_weights,
)
from gleanery.operators.joins import (
    MAX_BROADCAST_BYTES,
    skew_join,
    estimate_hash_table_bytes,
    prefilter_by_keys,
)
from gleanery.operators.ordering import top_per_group
from gleanery.scratch import stage, stage_with_metrics
from gleanery.session import partitions_for

Variant = Literal["taat", "daat"]
VARIANTS: tuple[Variant, ...] = get_args(Variant)

# Default number of hits per request, and the placeholder URL for unregistered documents.
DEFAULT_HITS = 10
UNKNOWN_URL = "???"

MAX_PUSHED_TERMS = 5_000
_CANDIDATE = ("query_id", "max_hits", "doc_id")


def create_request(
    spark: SparkSession, text: str, max_hits: int = DEFAULT_HITS
) -> DataFrame:
    """Return a single-row request DataFrame for the query ``text``."""
    return spark.range(1, 2, numPartitions=1).select(
        F.col("id").alias("query_id"),
        F.lit(text).alias("query_text"),
        F.lit(max_hits).alias("max_hits"),
    )


def query_terms(requests: DataFrame) -> DataFrame:
    """Return each request's distinct terms with their count (``repeats``) and first position."""
    return (
        requests.select(
            "query_id",
            F.coalesce("max_hits", F.lit(DEFAULT_HITS)).alias("max_hits"),
            F.posexplode(tokenize("query_text")).alias("term_no", "word"),
        )
        .groupBy("query_id", "max_hits", "word")
        .agg(F.count("*").alias("repeats"), F.min("term_no").alias("term_no"))
    )


def search(
    index: SearchIndex, requests: DataFrame, variant: Variant = "daat"
) -> DataFrame:
    """Return the top-ranked documents per request as ``query_id, doc_id, place, score``."""
    matches = _match_in_index(index, _terms_to_rank(requests))
    return _top_hits(matches.weighted_by(index.registry), variant)


def prepare_search(index: SearchIndex) -> Callable[[DataFrame], DataFrame]:
    """Precompute term weights for a static index that will serve many batches.

    The returned function maps a batch of requests to its ``daat`` hits with their ``url``. It
    scans the postings of the batch's terms once and does not recompute document frequencies.
    """
    weights = stage(word_weights(index).sortWithinPartitions("word"), "weights")

    def search_batch(requests: DataFrame) -> DataFrame:
        terms = stage(_terms_to_rank(requests), "asked")
        known_terms = stage(
            terms.join(prefilter_by_keys(weights, terms, "word"), "word"), "known"
        )
        matches = _join_postings(
            *_prefilter_terms_and_postings(known_terms, index.postings), "word_id"
        )
        hits = stage(_top_hits(matches, "daat"), "hits")
        return with_urls(hits, prefilter_by_keys(index.registry, hits, "doc_id"))

    return search_batch


def search_word_counts(
    counts: DataFrame,
    registry: DataFrame,
    requests: DataFrame,
    variant: Variant = "daat",
) -> DataFrame:
    """Search unindexed word counts (``doc_id, word, tf``), evaluating ``counts`` only once."""
    terms = _terms_to_rank(requests)
    filtered_counts = stage(prefilter_by_keys(counts, terms, "word"), "counts")
    return _top_hits(
        _match_terms(terms, filtered_counts, "word").weighted_by(registry), variant
    )


def compare_variants(index: SearchIndex, requests: DataFrame) -> DataFrame:
    """Return each hit's rank in both variants, null where it is not in that variant's top hits."""
    matches = _match_in_index(index, _terms_to_rank(requests)).weighted_by(
        index.registry
    )
    scores = _score_matches(matches).select(*_CANDIDATE, F.inline(F.array(*VARIANTS)))
    rank_columns = (
        F.min(F.when(F.col("variant") == variant, F.col("place"))).alias(
            f"{variant}_place"
        )
        for variant in VARIANTS
    )
    hits = _limit_to_max_hits(scores, ["query_id", "variant"], matches.most_hits)
    return hits.groupBy("query_id", "doc_id").agg(*rank_columns)


def match_counts(index: SearchIndex, requests: DataFrame) -> DataFrame:
    """Count terms, out-of-vocabulary terms and documents matching any or all terms per request."""
    n_terms = F.array_size(F.array_distinct(tokenize("query_text")))
    term_counts = requests.select("query_id", n_terms.alias("n_terms"))
    matches = _match_in_index(index, query_terms(requests))
    known_counts = matches.terms.groupBy("query_id").agg(
        F.count("*").cast("int").alias("n_known")
    )
    doc_counts = (
        matches.pairs.groupBy("query_id", "doc_id")
        .agg(F.count("*").alias("n_matched"))
        .groupBy("query_id", "n_matched")
        .count()
        .groupBy("query_id")
        .agg(
            F.sum("count").alias("n_any"),
            F.max("n_matched").alias("most_matched"),
            F.max_by("count", "n_matched").alias("n_best"),
        )
    )
    stats = (
        term_counts.join(known_counts, "query_id", "left")
        .join(doc_counts, "query_id", "left")
        .fillna(0)
    )
    has_all_terms = F.col("most_matched") == F.col("n_terms")
    return stats.select(
        "query_id",
        "n_terms",
        (F.col("n_terms") - F.col("n_known")).alias("n_unknown"),
        "n_any",
        F.when(has_all_terms, F.col("n_best")).otherwise(0).alias("n_all"),
    )


def explain_hits(index: SearchIndex, requests: DataFrame) -> DataFrame:
    """Return each term's ``contribution`` to the ``taat`` score of each hit."""
    matches = _match_in_index(index, _terms_to_rank(requests))
    hits = _top_hits(matches.weighted_by(index.registry), "taat").drop("score")
    hit_terms = hits.join(with_idf(matches.terms, index.registry), "query_id")
    contribution = F.col("repeats") * F.col("tf") * F.col("idf")
    return hit_terms.join(matches.postings, ["doc_id", "word_id"]).select(
        *hits.columns,
        "word",
        "repeats",
        "tf",
        "idf",
        contribution.alias("contribution"),
    )


def with_urls(hits: DataFrame, registry: DataFrame) -> DataFrame:
    """Add the ``url`` of each ``doc_id``, with a placeholder for an unregistered document."""
    url = F.coalesce("url", F.lit(UNKNOWN_URL)).alias("url")
    return hits.join(registry, "doc_id", "left").select(*hits.columns, url)


def with_page_ranks(hits: DataFrame, ranks: DataFrame) -> DataFrame:
    """Add the ``page_rank`` of each ``doc_id``, null for an unregistered document."""
    ranked = hits.join(ranks.select("doc_id", "page_rank"), "doc_id", "left")
    return ranked.select(*hits.columns, "page_rank")


@dataclass(frozen=True)
class _TermMatches:
    """Known query terms with their document frequency, their postings, and the join of the two."""

    terms: DataFrame
    postings: DataFrame
    pairs: DataFrame
    most_hits: int

    def weighted_by(self, registry: DataFrame) -> _TermMatches:
        return replace(self, pairs=with_idf(self.pairs, registry))


def _terms_to_rank(requests: DataFrame) -> DataFrame:
    return query_terms(requests).filter(F.col("max_hits") > 0)


def _match_in_index(index: SearchIndex, terms: DataFrame) -> _TermMatches:
    return _match_terms(
        *_prefilter_terms_and_postings(
            terms.join(index.vocabulary, "word"), index.postings
        ),
        "word_id",
    )


def _prefilter_terms_and_postings(
    known_terms: DataFrame, postings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Filter the term and posting scans to the word ids of the query terms."""
    word_ids = known_terms.select("word_id").distinct()
    id_rows = word_ids.take(MAX_PUSHED_TERMS + 1)
    if len(id_rows) > MAX_PUSHED_TERMS:
        return known_terms, postings.join(
            stage(word_ids, "words"), "word_id", "left_semi"
        )
    # Literal ids enable predicate pushdown, so the scans skip the Parquet pages of other words.
    predicate = (
        f"word_id in ({', '.join(f'{row.word_id}L' for row in id_rows) or 'null'})"
    )
    return known_terms.filter(predicate), postings.filter(predicate)


def _match_terms(terms: DataFrame, postings: DataFrame, key: str) -> _TermMatches:
    return _join_postings(
        terms.join(document_frequencies(postings, key), key), postings, key
    )


def _join_postings(terms: DataFrame, postings: DataFrame, key: str) -> _TermMatches:
    terms, metrics = stage_with_metrics(
        terms,
        "terms",
        n_bytes=estimate_hash_table_bytes("word"),
        n_pairs=F.coalesce(F.sum("df"), F.lit(0)),
        most_hits=F.greatest(F.max("max_hits"), F.lit(1)),
    )
    if metrics["n_bytes"] > MAX_BROADCAST_BYTES:
        pairs = skew_join(postings, terms, key)
    else:
        # Repartition before the join so each posting is shuffled once rather than once per
        # matching request, and all pairs for a document are co-located for the aggregation.
        n_partitions = partitions_for(postings.sparkSession, metrics["n_pairs"])
        pairs = postings.repartition(n_partitions, "doc_id").join(
            F.broadcast(terms), key
        )
    return _TermMatches(terms, postings, pairs, metrics["most_hits"])


def _score_matches(matches: _TermMatches) -> DataFrame:
    """Score each request-document pair, with one struct per variant; Spark prunes unused ones."""
    sums = matches.pairs.groupBy(*_CANDIDATE).agg(
        F.expr("sum(repeats * tf * idf) as repeated"),
        F.expr("sum(tf * idf) as once"),
        F.expr("min(term_no) as term_no"),
    )
    return sums.selectExpr(
        *_CANDIDATE,
        "struct('taat' as variant, repeated as score, term_no as tie) as taat",
        "struct('daat' as variant, once as score, 0 as tie) as daat",
    )


def _top_hits(matches: _TermMatches, variant: Variant) -> DataFrame:
    if variant not in VARIANTS:
        raise ValueError(f"unknown search variant: {variant}")
    scores = _score_matches(matches).select(*_CANDIDATE, f"{variant}.*")
    hits = _limit_to_max_hits(scores, ["query_id"], matches.most_hits)
    return hits.select("query_id", "doc_id", "place", "score")


def _limit_to_max_hits(scores: DataFrame, keys: list[str], most_hits: int) -> DataFrame:
    ranked = top_per_group(
        scores, keys, [weight_desc("score"), "tie", "doc_id"], most_hits
    )
    return ranked.filter(F.col("place") <= F.col("max_hits"))
