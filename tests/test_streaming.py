"""Tests for streaming jobs. Each synthetic input batch is processed by a new run of the job."""

import datetime as dt
import math
import random
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from gleanery import files
from gleanery.operators.index import SearchIndex
from gleanery.operators.search import prepare_search
from gleanery.session import overridden
from gleanery.sources.index_store import INDEX_TABLES, read_index
from gleanery.sources.tables import SCHEMAS
from gleanery.streaming import first_wins, registry, regression, reviews, search
from tests.support import (
    create_arrow_table,
    assert_rows,
    create_df,
    collect_sorted_rows,
    write_tables,
)

NOON = dt.datetime(2024, 3, 1, 12, tzinfo=dt.UTC)


@pytest.fixture
def store(tmp_path):
    return f"{tmp_path}/store"


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Return a function that writes an input file and runs a streaming job.

    Pass stop="before" or stop="after" to inject a failure before or after the commit
    and then restart the job.
    """
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    original_create_text = files.create_text

    def run_batch(job, table_name, rows, stop=None):
        def inject_failure(*args):
            if stop == "after":
                original_create_text(*args)
            raise OSError("stopped")

        pq.write_table(
            create_arrow_table(table_name, rows), input_dir / f"{uuid.uuid4()}.parquet"
        )
        stream = spark.readStream.schema(SCHEMAS[table_name]).parquet(str(input_dir))
        if stop:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(files, "create_text", inject_failure)
                job(stream).awaitTermination()
        job(stream).awaitTermination()

    return run_batch


def make_review_row(seq, app_id, app_name, review_id, votes, posted_at=None):
    return (seq, app_id, app_name, review_id, None, posted_at, votes, NOON.date())


def test_late_duplicate_with_lower_seq_replaces_counted_review(spark, deliver, store):
    def start_job(stream):
        return first_wins.start_first_wins(stream, store)

    deliver(
        start_job,
        "reviews",
        [
            make_review_row(5, "1", "A", "r", "9"),
            make_review_row(6, None, None, "s", None),
        ],
    )
    late_rows = [
        make_review_row(1, "3", "C", "r", "junk"),
        make_review_row(2, "2", "B", "r", "0"),
    ]
    deliver(start_job, "reviews", late_rows, stop="before")
    next_rows = [
        make_review_row(3, "1", "A", "r", "9"),
        make_review_row(7, None, None, "t", "3"),
    ]
    deliver(start_job, "reviews", next_rows, stop="after")
    deliver(start_job, "reviews", [make_review_row(8, "9", "Z", "t", "3")])

    expected = [(None, None, 2, 1, 50.0), ("2", "B", 1, 0, 0.0)]
    assert collect_sorted_rows(first_wins.read_first_wins(spark, store)) == expected
    assert collect_sorted_rows(first_wins.read_quarantine(spark, store)) == [
        (1, "3", "C", "r", "junk")
    ]


def get_input_records_by_stage(spark):
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages = (
        context.statusStore().stageList(None, False, False, no_quantiles, []).take(60)
    )
    return {
        (stage := stages.apply(n)).stageId(): stage.inputRecords()
        for n in range(stages.size())
    }


def test_late_duplicate_avoids_full_history_scan(spark, deliver, store):
    def start_job(stream):
        with overridden(spark, {"spark.sql.shuffle.partitions": 1}):
            return first_wins.start_first_wins(stream, store)

    ids = [str(n * 7919 % 200_000) for n in range(200_000)]
    deliver(
        start_job,
        "reviews",
        [
            make_review_row(seq, "1", "A", review_id, "0")
            for seq, review_id in enumerate(ids, 1)
        ],
    )
    last_stage_id = max(get_input_records_by_stage(spark))
    deliver(start_job, "reviews", [make_review_row(0, "2", "B", "123456", "9")])
    assert (
        sum(
            n
            for stage_id, n in get_input_records_by_stage(spark).items()
            if stage_id > last_stage_id
        )
        < 50_000
    )
    totals = collect_sorted_rows(
        first_wins.read_first_wins(spark, store), "app_id", "total_reviews"
    )
    assert totals == [("1", 199_999), ("2", 1)]


def test_later_duplicates_update_helpful_flag_and_app_name(spark, deliver, store):
    def start_job(stream):
        return reviews.start_any_wins(stream, store)

    deliver(
        start_job,
        "reviews",
        [
            make_review_row(2, "1", "Old", "r", "0"),
            make_review_row(3, "2", "B", "r", "inf"),
        ],
    )
    deliver(
        start_job,
        "reviews",
        [make_review_row(9, " 1", "New", "r ", "3.5")],
        stop="after",
    )
    deliver(
        start_job,
        "reviews",
        [
            make_review_row(1, "1", "Older", "r", "7"),
            make_review_row(4, "1", "Old", "s", "1"),
        ],
    )
    assert collect_sorted_rows(reviews.LEADERBOARD.open(spark, store)) == [
        ("1", "New", 2, 1, 50.0)
    ]


def test_late_review_is_aggregated_by_utc_event_date(spark, deliver, store):
    def start_job(stream):
        return reviews.start_daily_stats(stream, store)

    later_ts = NOON + dt.timedelta(days=400)
    with overridden(spark, {"spark.sql.session.timeZone": "Pacific/Kiritimati"}):
        on_time_rows = [
            make_review_row(1, "1", "", "r", "3", NOON),
            make_review_row(2, "1", "", "r", "3", later_ts),
        ]
        deliver(start_job, "reviews", on_time_rows)
        late_rows = [
            make_review_row(3, "1", "", None, "3.0", NOON),
            make_review_row(4, None, "", "r", "4"),
        ]
        deliver(start_job, "reviews", late_rows, stop="before")
    assert collect_sorted_rows(reviews.DAILY_STATS.open(spark, store)) == [
        (None, None, 1, 1, 100.0),
        ("1", NOON.date(), 2, 1, 50.0),
        ("1", later_ts.date(), 1, 1, 100.0),
    ]


def test_each_csv_file_is_processed_exactly_once(spark, tmp_path, store):
    (tmp_path / "in").mkdir()
    for name, text in (
        ("a [1].csv", "n,APP_ID\n0,1,A,r,,,,,,5\n"),
        ("b.csv", '0,1,A,"r\n"\n'),
    ):
        (tmp_path / "in" / name).write_text(text)
        reviews.start_csv_watch(spark, f"{tmp_path}/in", store).awaitTermination()
    assert collect_sorted_rows(reviews.read_raw_stats(spark, store)) == [
        ("1", "A", 2, 1, 50.0)
    ]


def test_postings_use_latest_successful_fetch_regardless_of_arrival_order(
    spark, deliver, store
):
    def start_job(stream):
        return search.start_postings(
            stream, create_df(spark, "registry", [(1, "a"), (2, "b")]), store
        )

    later_ts = NOON + dt.timedelta(hours=1)
    deliver(
        start_job,
        "page_fetches",
        [(1, "a", later_ts, 200, "new new"), (2, "b", NOON, 200, "gone")],
    )
    late_rows = [
        (3, "a", NOON, 200, "old"),
        (4, "a", later_ts, 503, "busy"),
        (5, "b", later_ts, 200, ""),
    ]
    deliver(
        start_job,
        "page_fetches",
        [*late_rows, (1, "a", later_ts, 200, "new new"), (6, "c", NOON, 200, "x")],
    )
    assert collect_sorted_rows(search.read_postings(spark, store)) == [(1, "new", 2, 1)]


def test_prepared_search_computes_term_weights_once(spark, tmp_path):
    tables = {
        "registry": [(1, "a"), (2, "b")],
        "vocabulary": [(1, "w")],
        "postings": [(2, 1, 3)],
    }
    run_search = prepare_search(read_index(spark, write_tables(tmp_path, **tables)))
    (tmp_path / "vocabulary.parquet").write_text("deliberately unreadable from here on")
    hits_df = run_search(create_df(spark, "search_requests", [(1, "w x", None)]))
    assert_rows(hits_df, [(1, 2, 1, 3 * math.log(2), "b")])


def test_each_search_request_is_processed_exactly_once(spark, deliver, store):
    def start_job(stream):
        tables = zip(INDEX_TABLES, ([(1, "a")], [(1, "w")], [(2, 1, 1)], []))
        index = SearchIndex(*(create_df(spark, name, rows) for name, rows in tables))
        return search.start_search(stream, index, store)

    deliver(start_job, "search_requests", [(1, "W", None)], stop="after")
    deliver(start_job, "search_requests", [(2, "W", None)])
    assert collect_sorted_rows(search.read_hits(spark, store)) == [
        (1, 2, 1, 0.0, "???"),
        (2, 2, 1, 0.0, "???"),
    ]


def test_model_weights_are_null_while_system_is_singular(spark, deliver, store):
    def start_job(stream):
        return regression.start_model_training(stream, store, width=1)

    deliver(start_job, "regression_rows", [(0, 1, None, 1.0)])
    assert collect_sorted_rows(regression.read_model(spark, store)) == [
        (0, None, 0),
        (1, None, 0),
    ]
    deliver(
        start_job,
        "regression_rows",
        [(n, 1, [1.0], 3.0) for n in range(5)],
        stop="after",
    )
    assert collect_sorted_rows(regression.read_model(spark, store)) == [
        (0, None, 5),
        (1, None, 5),
    ]
    deliver(start_job, "regression_rows", [(9, 1, [2.0], 5.0)])
    assert_rows(regression.read_model(spark, store), [(0, 1.0, 6), (1, 2.0, 6)])
