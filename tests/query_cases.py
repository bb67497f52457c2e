"""Test cases pairing each catalog query that is expressible in SQL with its reference SQL."""

import pytest

from gleanery.plans import (
    index_sql,
    links_sql,
    matrices_sql,
    pages_sql,
    regression_sql,
    review_files_sql,
    reviews_sql,
    search_sql,
    streams_sql,
)
from gleanery.plans.catalog import all_queries

_BATCH_SQL_MODULES = (
    review_files_sql,
    reviews_sql,
    pages_sql,
    index_sql,
    search_sql,
    links_sql,
    matrices_sql,
    regression_sql,
)

_SQL_BY_QUERY_NAME = {
    name.lower(): sql
    for module in _BATCH_SQL_MODULES
    for name, sql in vars(module).items()
} | {
    "review_stats_incremental": reviews_sql.REVIEW_STATS_FIRST,
    "review_stats_any_stream": reviews_sql.REVIEW_STATS_ANY,
    "review_csv_stream": review_files_sql.REVIEW_STATS_CSV_EXPORT,
    "review_daily_stream": streams_sql.DAILY_REVIEW_STATS,
    "postings_stream": streams_sql.LATEST_PAGE_POSTINGS,
    "registry_stream": streams_sql.REGISTRY_AFTER_REQUESTS,
    "search_stream": search_sql.SEARCH_DAAT,
}

QUERIES_WITH_SQL = [
    pytest.param(query, _SQL_BY_QUERY_NAME[name], id=name)
    for name, query in all_queries().items()
    if name in _SQL_BY_QUERY_NAME
]
