"""Compare built-in queries with their DuckDB reference SQL on sample, edge-case and empty tables."""

import pytest

from gleanery.plans import links, links_sql
from tests.awkward_tables import generate_edge_case_tables
from tests.query_cases import QUERIES_WITH_SQL
from tests.support import assert_matches_sql, write_tables


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def tables(request, spark, data_dir, tmp_path_factory):
    if request.param == "sample":
        return data_dir
    rows_by_table = generate_edge_case_tables() if request.param == "awkward" else {}
    return write_tables(tmp_path_factory.mktemp(request.param), **rows_by_table)


@pytest.mark.parametrize(("query", "sql"), QUERIES_WITH_SQL)
def test_query_matches_sql(spark, tables, query, sql):
    assert_matches_sql(query(spark, tables), sql, tables)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (links.pagerank, links_sql.RANKS_AFTER_20_UPDATES),
        (links.pagerank_vertex_program, links_sql.RANKS_AFTER_19_UPDATES),
    ],
    ids=["updates", "messages"],
)
def test_pagerank_matches_sql_and_positions_follow_computed_scores(
    spark, tables, query, sql
):
    ranking_df = query(spark, tables)
    assert_matches_sql(ranking_df.drop("place"), sql, tables)
    sorted_rows = sorted(
        ranking_df.collect(), key=lambda row: (-row.page_rank, row.doc_id)
    )
    assert [row.place for row in sorted_rows] == list(range(1, len(sorted_rows) + 1))
