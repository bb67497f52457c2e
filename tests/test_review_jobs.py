"""Tests for review jobs, using synthetic reviews for which the three counting strategies differ."""

import datetime as dt
import json
from dataclasses import replace
from pathlib import Path

import pytest

from gleanery.jobs import ingest, marts, review_exports
from gleanery.operators import review_stats
from gleanery.plans import reviews, reviews_sql
from gleanery.sources.review_csv import ALL_FIELDS
from tests.support import create_df, collect_sorted_rows, run_sql, read_part_files

DAY = dt.date(2024, 3, 1)
REVIEWS = [
    ("10", "Alpha", "r1", "0"),
    ("10", "Alpha", "r1", "5"),
    ("10", "Alpha", "r2", "3"),
    ("10", "Alpha", "r3", "2"),
    ("20", "Beta", "r2", "9"),
    ("20", "Beta", "r4", "1"),
    ("20", "Beta II", "r5", "4"),
    ("20", "Beta", "", "7"),
    ("", "Ghost", "r6", "3"),
    ("30", "", "r7", "3.5"),
]
EXPECTED_COUNTERS = {"processed": 11, "headers": 1, "emitted": 8, "rejected": 2}


@pytest.fixture
def export(tmp_path):
    lines = [
        ",".join(ALL_FIELDS),
        *("0,{},{},{},,,,,,{}".format(*row) for row in REVIEWS),
    ]
    (tmp_path / "reviews.csv").write_text("\n".join(lines) + "\n")
    return str(tmp_path / "reviews.csv")


def list_versions(root):
    return sorted(str(path.relative_to(root)) for path in Path(root).glob("*/*/*/v*"))


def test_first_wins_report(spark, export, tmp_path):
    review_exports.report_first_wins(spark, export, f"{tmp_path}/out")
    assert read_part_files(tmp_path / "out/report/v000001").splitlines() == [
        "Alpha (ID: 10) - 1 (33.33%)",
        "Beta II (ID: 20) - 1 (100.0%)",
        "Ghost (ID: <NA>) - 1 (100.0%)",
        "Beta (ID: 20) - 0 (0.0%)",
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine/v000001")
    assert collect_sorted_rows(quarantine_df) == [
        ("reviews.csv", 11, "30", None, "r7", "3.5")
    ]


@pytest.mark.parametrize("job", [ingest.ingest_typed, review_exports.report_first_wins])
def test_strict_mode_raises_on_invalid_votes_without_publishing(
    spark, export, tmp_path, job
):
    with pytest.raises(ingest.InvalidVotesError, match="record 11 of reviews.csv"):
        job(spark, export, f"{tmp_path}/out", strict=True)
    assert not (tmp_path / "out").exists()


def test_any_wins_report_counts_skipped_records(spark, export, tmp_path):
    review_exports.report_any_wins(spark, export, f"{tmp_path}/out")
    assert read_part_files(tmp_path / "out/report/v000001").splitlines() == [
        "Alpha (ID10) - 2 (66.67%)",
        "Beta II (ID20) - 2 (66.67%)",
        " (ID30) - 1 (100%)",
    ]
    assert (
        json.loads(read_part_files(tmp_path / "out/counters/v000001"))
        == EXPECTED_COUNTERS
    )


def test_exported_flags_aggregate_to_any_wins_stats(spark, export, tmp_path):
    review_exports.export_flags(spark, export, f"{tmp_path}/flags")
    assert (
        json.loads(read_part_files(tmp_path / "flags/counters/v000001"))
        == EXPECTED_COUNTERS
    )
    review_exports.export_flag_stats(
        spark, f"{tmp_path}/flags/v000001", f"{tmp_path}/stats"
    )
    assert sorted(read_part_files(tmp_path / "stats/v000001").splitlines()) == [
        "10\tAlpha\t2\t66.67",
        "20\tBeta II\t2\t66.67",
        "30\t\t1\t100.0",
    ]


def test_mart_build_is_idempotent_per_date_and_recovers_from_partial_write(
    spark, export, tmp_path
):
    root = f"{tmp_path}/root"
    incomplete_dir = Path(root, "marts/dedup/2024-03-01/v000001")
    incomplete_dir.mkdir(parents=True)
    (incomplete_dir / "part-0.csv").write_text("left by a stopped run")

    first_run_rows = collect_sorted_rows(marts.build_marts(spark, export, root, DAY))
    assert read_part_files(f"{root}/marts/dedup/2024-03-01/v000002").splitlines() == [
        "app_id,app_name,helpful_reviews_count,helpful_percentage,source,calc_date",
        "10,Alpha,2,66.67,Hadoop,2024-03-01",
        "20,Beta II,2,66.67,Hadoop,2024-03-01",
        '30,"",1,100.0,Hadoop,2024-03-01',
    ]
    assert ("20", "Beta", 3, 2, 66.67, "Spark", DAY) in first_run_rows

    first_run_versions = list_versions(root)
    assert (
        collect_sorted_rows(marts.build_marts(spark, f"{tmp_path}/no-input", root, DAY))
        == first_run_rows
    )
    assert list_versions(root) == first_run_versions

    marts.build_marts(spark, export, root, marts=[marts.RAW])
    assert (
        marts.read_mart(spark, marts.RAW, root).select("calc_date").distinct().count()
        == 2
    )


def test_mart_failure_fails_run_without_blocking_other_mart(spark, export, tmp_path):
    failing_mart = replace(marts.DEDUP, compute=lambda reviews_df: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        marts.build_marts(spark, export, str(tmp_path), DAY, [marts.RAW, failing_mart])
    assert marts.RAW.output(spark, str(tmp_path), DAY).is_complete()
    with pytest.raises(FileNotFoundError):
        marts.publish_mart(spark, marts.DEDUP, str(tmp_path), DAY)


def test_backfill_builds_only_missing_dates(spark, tmp_path):
    days = [DAY + dt.timedelta(offset) for offset in range(4)]
    rows = [
        (1, " ", "Rejected", "r0", None, None, "9", days[0]),
        (5, "10", "New name", "r1", None, None, "0", days[1]),
        (2, "10", "Old name", "r1", None, None, "4", days[2]),
        (9, "20", None, "r2", None, None, None, days[3]),
    ]
    marts.backfill_dedup_mart(create_df(spark, "reviews", rows[:2]), str(tmp_path))
    (tmp_path / f"marts/dedup/{days[2]}/v000001").mkdir(parents=True)
    published_df = marts.backfill_dedup_mart(
        create_df(spark, "reviews", rows), str(tmp_path)
    )

    assert collect_sorted_rows(
        published_df, "calc_date", "app_id", "app_name", "helpful_reviews_count"
    ) == [
        (days[1], "10", "New name", 0),
        (days[2], "10", "New name", 1),
        (days[3], "10", "New name", 1),
        (days[3], "20", "", 0),
    ]
    assert [name[-1] for name in list_versions(tmp_path)] == ["1", "1", "1", "2", "1"]


def test_approx_counts_are_close_to_exact_counts(spark, data_dir):
    exact_counts = {
        row[0]: row[2:4] for row in run_sql(reviews_sql.REVIEW_STATS_ANY, data_dir)[1]
    }
    estimates = reviews.review_stats_approx(spark, data_dir).collect()
    assert {row.app_id for row in estimates} == set(exact_counts)
    for row in estimates:
        assert row[2:] == pytest.approx(exact_counts[row.app_id], rel=0.05)


def test_approx_counts_are_accurate_at_high_cardinality(spark):
    flags_df = spark.range(600_000).selectExpr(
        "'g' as app_id", "string(id % 300000) as review_id", "id < 100000 as is_helpful"
    )
    [row] = review_stats.estimate_stats(flags_df).collect()
    assert row.n_rows == 600_000
    assert row[2:] == pytest.approx((300_000, 100_000), rel=0.05)


def test_vote_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    votes_expr = reviews_sql.parse_integer_sql("votes_helpful", "INTEGER")
    sql = f"SELECT app_id, list({votes_expr}) FROM reviews WHERE {votes_expr} NOTNULL GROUP BY app_id"
    votes_by_app = dict(run_sql(sql, data_dir)[1])
    actual = reviews.vote_quantiles_approx(spark, data_dir).collect()
    assert {row.app_id: row.n_votes for row in actual} == {
        k: len(v) for k, v in votes_by_app.items()
    }
    for row in actual:
        for quantile, value in zip((0.5, 0.9, 0.99), row[2:]):
            assert value in votes_by_app[row.app_id]
            assert (
                sum(vote < value for vote in votes_by_app[row.app_id])
                <= (quantile + 0.005) * row.n_votes
            )
            assert (
                sum(vote <= value for vote in votes_by_app[row.app_id])
                >= (quantile - 0.005) * row.n_votes
            )
