"""CLI commands that take only paths and scalar values. Tables are read and written as Parquet."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gleanery import files
from gleanery.jobs import indexing, ingest, marts, review_exports, search_engine
from gleanery.operators import pagerank, regression, synthetic
from gleanery.operators import search as searching
from gleanery.operators.crawl import dead_links
from gleanery.operators.graph import resolve_edges
from gleanery.operators.matrices import Shape
from gleanery.operators.matrix_product import multiply_dense, multiply_sparse
from gleanery.operators.regression import N_FEATURES
from gleanery.operators.review_reports import top_games
from gleanery.operators.review_stats import raw_stats
from gleanery.operators.synthetic import FEATURE_SEED, TARGET_SEED, RandomMatrix
from gleanery.plans.catalog import all_queries
from gleanery.sources.index_store import IndexStore, read_index
from gleanery.sources.outputs import (
    VersionedOutput,
    resolve_data_path,
    publish_table,
    read_parquet_path,
)
from gleanery.sources.review_csv import drop_headers, read_review_files
from gleanery.sources.table_store import TableStore
from gleanery.sources.tables import SCHEMAS
from gleanery.streaming import registry as registry_stream
from gleanery.streaming import regression as regression_stream
from gleanery.streaming import reviews as review_streams
from gleanery.streaming import search as search_streams
from gleanery.streaming.first_wins import start_first_wins

COMMANDS: list[Callable[..., None]] = []


def command(function: Callable[..., None]) -> Callable[..., None]:
    COMMANDS.append(function)
    return function


@command
def list_queries(spark: SparkSession) -> None:
    """Print the built-in queries and their descriptions."""
    for name, function in all_queries().items():
        print(f"{name:26}{function.__doc__}")


@command
def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a built-in query on a folder of tables; write the result or print its first rows."""
    result_df = _get_option(all_queries(), name)(spark, data_dir)
    if output:
        publish_table(result_df, output)
    else:
        result_df.show()


@command
def list_superseded(spark: SparkSession, path: str) -> None:
    """Print the superseded folders of an output or store that are eligible for cleanup."""
    is_store = files.exists(spark, f"{path}/_commits")
    storage = TableStore(spark, path, {}) if is_store else VersionedOutput(spark, path)
    for folder in storage.superseded():
        print(folder)


@command
def ingest_text(
    spark: SparkSession, csv_path: str, output: str, by_header: bool = False
) -> None:
    """Convert review CSV files into a table with all fields as strings."""
    ingest.ingest_text(spark, csv_path, output, by_header)


@command
def ingest_typed(
    spark: SparkSession,
    csv_path: str,
    output: str,
    strict: bool = False,
    by_header: bool = False,
) -> None:
    """Load the review columns into a typed table and quarantine records with invalid votes."""
    ingest.ingest_typed(spark, csv_path, output, strict, by_header)


@command
def merge_exports(spark: SparkSession, csv_path: str, output: str) -> None:
    """Merge CSV files that differ in column order and line endings into one table."""
    ingest.merge_exports(spark, csv_path, output)


@command
def list_rejects(
    spark: SparkSession, csv_path: str, output: str, by_header: bool = False
) -> None:
    """Write the source location and rejection reason of each rejected review record."""
    ingest.quarantine_rejects(
        read_review_files(spark, csv_path, by_header=by_header), output
    )


@command
def show_top_games(
    spark: SparkSession, csv_path: str, count: int = 20, by_header: bool = False
) -> None:
    """Print the games with the most helpful reviews."""
    stats_df = raw_stats(
        drop_headers(read_review_files(spark, csv_path, by_header=by_header))
    )
    top_games(stats_df, count).show(count, truncate=False)


@command
def report_first_wins(
    spark: SparkSession,
    csv_path: str,
    output: str,
    strict: bool = False,
    by_header: bool = False,
) -> None:
    """Write the text report, counting only the first occurrence of each review."""
    review_exports.report_first_wins(spark, csv_path, output, strict, by_header)


@command
def report_any_wins(
    spark: SparkSession, csv_path: str, output: str, by_header: bool = False
) -> None:
    """Write the leaderboard, counting a review as helpful if any of its occurrences is."""
    review_exports.report_any_wins(spark, csv_path, output, by_header)


@command
def export_stats(
    spark: SparkSession, csv_path: str, output: str, by_header: bool = False
) -> None:
    """Write the raw per-game statistics as CSV."""
    review_exports.export_raw_stats(spark, csv_path, output, by_header)


@command
def stats_by_header(
    spark: SparkSession, csv_path: str, output: str, strict: bool = False
) -> None:
    """Write raw statistics for files with a valid header, and list the rejected files."""
    review_exports.publish_stats_by_header(spark, csv_path, output, strict)


@command
def export_flags(
    spark: SparkSession, csv_path: str, output: str, by_header: bool = False
) -> None:
    """Write the helpfulness flag of each valid review record as TSV."""
    review_exports.export_flags(spark, csv_path, output, by_header)


@command
def export_flag_stats(spark: SparkSession, flags: str, output: str) -> None:
    """Aggregate TSV helpfulness flags into per-game statistics, written as TSV."""
    review_exports.export_flag_stats(spark, resolve_data_path(spark, flags), output)


@command
def build_marts(
    spark: SparkSession,
    csv_path: str,
    root: str,
    run_date: dt.date | None = None,
    only: str | None = None,
    by_header: bool = False,
) -> None:
    """Publish both marts, or only "raw" or "dedup", for the run date (default: today)."""
    targets = (
        [_get_option({mart.name: mart for mart in marts.MARTS}, only)]
        if only
        else marts.MARTS
    )
    marts.build_marts(spark, csv_path, root, run_date, targets, by_header)


@command
def backfill_mart(spark: SparkSession, reviews: str, root: str) -> None:
    """Backfill the deduplicated mart for all missing load dates."""
    marts.backfill_dedup_mart(read_parquet_path(spark, reviews), root)


@command
def import_index(spark: SparkSession, data_dir: str, store: str) -> None:
    """Validate the four index tables and save them to a store."""
    IndexStore(spark, store).save(read_index(spark, data_dir))


@command
def show_index(
    spark: SparkSession, store: str, table: str = "registry", count: int = 20
) -> None:
    """Print the first rows of the registry, vocabulary, postings or doc_links."""
    df = _get_option(vars(IndexStore(spark, store).open()), table)
    df.orderBy(*df.columns).show(count, truncate=False)


@command
def register(spark: SparkSession, store: str, requests: str) -> None:
    """Register URLs from a table of index requests."""
    indexing.register_documents(
        IndexStore(spark, store), read_parquet_path(spark, requests)
    )


@command
def unregister(spark: SparkSession, store: str, requests: str) -> None:
    """Delete the documents and words marked for removal in a table of index requests."""
    indexing.unregister_documents(
        IndexStore(spark, store), read_parquet_path(spark, requests)
    )
    indexing.unregister_words(
        IndexStore(spark, store), read_parquet_path(spark, requests)
    )


@command
def index_crawl(
    spark: SparkSession, store: str, fetches: str, drop_stale: bool = False
) -> None:
    """Parse and index the fetched pages of all registered documents."""
    indexing.index_crawl(
        IndexStore(spark, store), read_parquet_path(spark, fetches), drop_stale
    )


@command
def repair_index(spark: SparkSession, store: str) -> None:
    """Quarantine orphaned postings and links, and drop unused words."""
    indexing.repair(IndexStore(spark, store))


@command
def list_dead_links(spark: SparkSession, store: str, fetches: str, output: str) -> None:
    """Write the indexed links that point to pages whose latest fetch failed."""
    index = IndexStore(spark, store).open()
    publish_table(
        dead_links(index.registry, index.doc_links, read_parquet_path(spark, fetches)),
        output,
    )


@command
def search(
    spark: SparkSession,
    store: str,
    text: str,
    size: int = searching.DEFAULT_HITS,
    variant: str = "daat",
) -> None:
    """Print the top-ranked documents for a query; the "taat" variant counts repeated terms."""
    index = IndexStore(spark, store).open()
    hits_df = searching.search(
        index, searching.create_request(spark, text, size), variant
    )
    hits_with_urls_df = searching.with_urls(hits_df.drop("query_id"), index.registry)
    hits_with_urls_df.orderBy("place").show(max(size, 0), truncate=False)


@command
def rank(
    spark: SparkSession,
    store: str,
    output: str,
    updates: int = pagerank.UPDATES,
    damping: float = pagerank.DAMPING,
    by_messages: bool = False,
    tolerance: float | None = None,
) -> None:
    """Rank all documents by PageRank, for a fixed number of iterations or until convergence."""
    index = IndexStore(spark, store).open()
    graph = index.registry, resolve_edges(index.registry, index.doc_links)
    if tolerance is not None:
        ranks_df = pagerank.pagerank_until_converged(*graph, tolerance, damping)
    elif by_messages:
        ranks_df = pagerank.pagerank_by_messages(*graph, updates, damping)
    else:
        ranks_df = pagerank.pagerank(*graph, updates, damping)
    publish_table(pagerank.rank_documents(ranks_df, index.registry), output)


@command
def refresh(
    spark: SparkSession,
    store: str,
    requests: str,
    fetches: str,
    searches: str,
    output: str,
) -> None:
    """Register URLs, index the crawl, rank all documents and run a table of search requests."""
    tables = (read_parquet_path(spark, path) for path in (requests, fetches, searches))
    search_engine.refresh(IndexStore(spark, store), *tables, output)


@command
def multiply(
    spark: SparkSession, left: str, right: str, output: str, sparse: bool = False
) -> None:
    """Multiply two matrices stored in coordinate format (i, j, v)."""
    matmul = multiply_sparse if sparse else multiply_dense
    publish_table(
        matmul(read_parquet_path(spark, left), read_parquet_path(spark, right)), output
    )


@command
def generate_matrix(
    spark: SparkSession,
    rows: int,
    cols: int,
    output: str,
    low: float = 0.0,
    high: float = 1.0,
    seed: int = FEATURE_SEED,
) -> None:
    """Write a reproducible uniform random matrix."""
    publish_table(RandomMatrix(Shape(rows, cols), low, high, seed).cells(spark), output)


@command
def random_product(
    spark: SparkSession,
    rows: int,
    inner: int,
    cols: int,
    output: str,
    left_low: float = 0.0,
    left_high: float = 1.0,
    left_seed: int = 1,
    right_low: float = 0.0,
    right_high: float = 1.0,
    right_seed: int = 2,
) -> None:
    """Write two reproducible random matrices and their product."""
    left = RandomMatrix(Shape(rows, inner), left_low, left_high, left_seed)
    right = RandomMatrix(Shape(inner, cols), right_low, right_high, right_seed)
    publish_table(synthetic.random_product(spark, left, right), output)


@command
def fit(
    spark: SparkSession,
    observations: str,
    output: str,
    width: int = N_FEATURES,
    no_intercept: bool = False,
) -> None:
    """Fit a least-squares model on (x, y) rows and write its weights."""
    model = regression.fit(
        read_parquet_path(spark, observations), width, intercept=not no_intercept
    )
    publish_table(model.to_frame(spark), output)


@command
def predict(spark: SparkSession, model: str, observations: str, output: str) -> None:
    """Score (row_id, x, y) rows with a model saved by "fit"."""
    fitted_model = regression.LinearModel.from_frame(read_parquet_path(spark, model))
    publish_table(
        regression.score(fitted_model, read_parquet_path(spark, observations)), output
    )


@command
def recover_planted(
    spark: SparkSession,
    rows: int,
    width: int = N_FEATURES,
    feature_seed: int = FEATURE_SEED,
    target_seed: int = TARGET_SEED,
) -> None:
    """Fit a model on synthetic observations and print the fitted and true weights."""
    row_ids_df = spark.range(rows).toDF("row_id")
    synthetic.recover_true_weights(row_ids_df, width, feature_seed, target_seed).show(
        width + 1
    )


@command
def watch_csv(
    spark: SparkSession,
    folder: str,
    store: str,
    interval: str | None = None,
    by_header: bool = False,
) -> None:
    """Incrementally update the stored raw statistics from new review CSV files."""
    options = {"interval": interval, "by_header": by_header}
    review_streams.start_csv_watch(spark, folder, store, **options).awaitTermination()


@command
def watch_reviews(
    spark: SparkSession,
    folder: str,
    store: str,
    keep: str = "first-wins",
    interval: str | None = None,
) -> None:
    """Maintain "first-wins", "any-wins" or "daily" statistics over a stream of reviews."""
    jobs = {
        "first-wins": start_first_wins,
        "any-wins": review_streams.start_any_wins,
        "daily": review_streams.start_daily_stats,
    }
    _get_option(jobs, keep)(
        _read_stream(spark, folder, "reviews"), store, interval
    ).awaitTermination()


@command
def watch_requests(
    spark: SparkSession,
    folder: str,
    registry: str,
    store: str,
    interval: str | None = None,
) -> None:
    """Apply a stream of index requests to a stored registry seeded from the given table."""
    registry_stream.seed_registry(read_parquet_path(spark, registry), store)
    requests = _read_stream(spark, folder, "index_requests")
    registry_stream.start_registry(requests, store, interval).awaitTermination()


@command
def watch_fetches(
    spark: SparkSession,
    folder: str,
    index: str,
    store: str,
    interval: str | None = None,
) -> None:
    """Update the word counts of indexed documents from a stream of page fetches."""
    fetches = _read_stream(spark, folder, "page_fetches")
    registry = IndexStore(spark, index).open().registry
    search_streams.start_postings(fetches, registry, store, interval).awaitTermination()


@command
def watch_searches(
    spark: SparkSession,
    folder: str,
    index: str,
    store: str,
    interval: str | None = None,
) -> None:
    """Run a stream of search requests against an index and store the hits."""
    requests = _read_stream(spark, folder, "search_requests")
    search_index = IndexStore(spark, index).open()
    search_streams.start_search(
        requests, search_index, store, interval
    ).awaitTermination()


@command
def watch_observations(
    spark: SparkSession,
    folder: str,
    store: str,
    width: int = N_FEATURES,
    interval: str | None = None,
) -> None:
    """Incrementally fit a least-squares model on a stream of observations."""
    observations = _read_stream(spark, folder, "regression_rows")
    regression_stream.start_model_training(
        observations, store, width, interval
    ).awaitTermination()


def _get_option(options: dict, name: str):
    if name not in options:
        raise ValueError(f"expected one of {', '.join(options)}, not {name!r}")
    return options[name]


def _read_stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.readStream.schema(SCHEMAS[table]).parquet(folder)
