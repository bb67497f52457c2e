"""Indexing and search tests. The site defined here is synthetic test data."""

import datetime as dt
import math
import shutil
from dataclasses import replace

import pytest
from gleanery.operators import search
from gleanery.plans import index as index_plans
from gleanery.plans import index_sql, pages, pages_sql, search_sql
from gleanery.plans import search as search_plans
from gleanery.sources.table_store import Snapshot
from tests.support import assert_matches_sql, create_df, run_sql

NOON = dt.datetime(2024, 3, 1, 12, tzinfo=dt.UTC)
BASE_URL = "https://s.example/"
PAGES = {
    "a": '<p>Spark spark data</p><script>hidden()</script><a href="b"></a><a href="/b"></a>'
    '<a href="c"></a><a href="b#top"></a>',
    "b": '<style>p{}</style><p>spark&nbsp;graph</p><a href=""></a><a href="./c"></a>',
    "c": '<p>gra<b>ph</b> graph, GRAPH data</p><noscript>off</noscript><a href="a"></a>',
    "d": None,
}
FETCHES = [
    (n, BASE_URL + name, NOON, 200, html)
    for n, (name, html) in enumerate(PAGES.items())
]
REFETCH = (
    9,
    BASE_URL + "a",
    NOON + dt.timedelta(1),
    200,
    'data data fresh <a href="d">',
)


def create_requests_df(spark, request_type, *payloads):
    return create_df(
        spark,
        "index_requests",
        [(n, request_type, payload) for n, payload in enumerate(payloads)],
    )


@pytest.mark.parametrize("name", ["upsert_postings", "reindex_pages"])
def test_index_update_report_reflects_persisted_data(
    spark, data_dir, monkeypatch, name
):
    for write_method in ("upsert", "delete"):
        monkeypatch.setattr(Snapshot, write_method, lambda *args: None)
    result = getattr(index_plans, name)(spark, data_dir)
    with pytest.raises(AssertionError):
        assert_matches_sql(result, getattr(index_sql, name.upper()), data_dir)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(search_plans.search_taat, search_sql.SEARCH_TAAT, id="hits"),
        pytest.param(
            search_plans.search_match_counts,
            search_sql.SEARCH_MATCH_COUNTS,
            id="counts",
        ),
    ],
)
def test_search_matches_sql_when_batch_exceeds_broadcast_limit(
    spark, data_dir, monkeypatch, query, sql
):
    monkeypatch.setattr(search, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(search, "MAX_PUSHED_TERMS", 0)
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


def test_approximate_doc_frequency_meets_error_bounds_for_frequent_words(
    spark, data_dir
):
    sql = f"SELECT word, count(*) FROM ({pages_sql.TERM_FREQUENCY}) GROUP BY word"
    exact_counts = dict(run_sql(sql, data_dir)[1])
    [(n_docs,)] = run_sql("SELECT count(*) FROM documents", data_dir)[1]
    approximate_rows = pages.doc_frequency_approx(spark, data_dir).collect()
    assert {row.word for row in approximate_rows} >= {
        word for word, doc_freq in exact_counts.items() if doc_freq >= 0.02 * n_docs
    }
    for word, estimate, idf in approximate_rows:
        assert (
            0.019 * n_docs
            <= estimate
            <= exact_counts[word]
            <= estimate + 0.001 * n_docs
        )
        assert idf == pytest.approx(math.log(n_docs / estimate))
