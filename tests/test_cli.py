import datetime as dt

import pytest

from gleanery.cli import main
from gleanery.streaming.reviews import read_raw_stats
from tests.support import assert_rows, read_part_files, write_tables


def test_review_commands_run_end_to_end(spark, tmp_path):
    (tmp_path / "in.csv").write_text("0,1,A,r,,,,,,5\n0,1,A,s,,,,,,0\n")
    main(["export-flags", f"{tmp_path}/in.csv", f"{tmp_path}/flags"])
    main(["export-flag-stats", f"{tmp_path}/flags", f"{tmp_path}/stats"])
    assert read_part_files(tmp_path / "stats/v000001") == "1\tA\t1\t50.0\n"

    options = ["--run-date=2024-03-01", "--only=raw"]
    main(["build-marts", f"{tmp_path}/in.csv", str(tmp_path), *options])
    assert "1,A,2,1,50.0,Spark,2024-03-01" in read_part_files(
        tmp_path / "marts/raw/2024-03-01/v000001"
    )


def test_commands_handle_reordered_columns_and_crlf_line_endings(
    spark, tmp_path, capsys
):
    (tmp_path / "in").mkdir()
    lines = ["review_id,app_name,app_id,votes_helpful", "r,A,1,5", "s,A,1,0", ""]
    (tmp_path / "in/a.csv").write_bytes("\r\n".join(lines).encode())
    jobs = [
        "ingest-typed",
        "report-first-wins",
        "report-any-wins",
        "build-marts",
        "watch-csv",
    ]
    for job in [*jobs, "ingest-typed"]:
        main([job, f"{tmp_path}/in", f"{tmp_path}/{job}", "--by-header"])

    typed_df = spark.read.parquet(f"{tmp_path}/ingest-typed/reviews/v000002")
    assert_rows(typed_df.select("review_id", "votes_helpful"), [("r", 5), ("s", 0)])
    assert (
        read_part_files(tmp_path / "report-first-wins/report/v000001")
        == "A (ID: 1) - 1 (50.0%)\n"
    )
    assert (
        read_part_files(tmp_path / "report-any-wins/report/v000001")
        == "A (ID1) - 1 (50%)\n"
    )
    assert "1,A,1,50.0," in read_part_files(
        *tmp_path.glob("build-marts/marts/dedup/*/v000001")
    )
    assert_rows(
        read_raw_stats(spark, f"{tmp_path}/watch-csv"), [("1", "A", 2, 1, 50.0)]
    )
    main(["list-superseded", f"{tmp_path}/ingest-typed/reviews"])
    assert capsys.readouterr().out == f"{tmp_path}/ingest-typed/reviews/v000001\n"


def test_register_index_and_search(spark, tmp_path, capsys):
    input_dir = write_tables(
        tmp_path / "data",
        index_requests=[(1, "register_document", "https://s.example/")],
        page_fetches=[
            (1, "https://s.example/", dt.datetime.now(dt.UTC), 200, "<p>Hello</p>")
        ],
    )
    main(["register", f"{tmp_path}/index", f"{input_dir}/index_requests.parquet"])
    main(["index-crawl", f"{tmp_path}/index", f"{input_dir}/page_fetches.parquet"])
    main(["search", f"{tmp_path}/index", "HELLO", "--size=3", "--variant=taat"])
    assert "https://s.example/" in capsys.readouterr().out


def test_predict_uses_saved_model(spark, tmp_path):
    rows = [(1, 1, [1.0], 2.0), (2, 1, [4.0], None)]
    table_path = f"{write_tables(tmp_path / 'data', regression_rows=rows)}/regression_rows.parquet"
    main(["fit", table_path, f"{tmp_path}/model", "--width=1", "--no-intercept"])
    main(["predict", f"{tmp_path}/model", table_path, f"{tmp_path}/scores"])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/scores/v000001"),
        [(1, 2.0, 2.0), (2, 8.0, None)],
    )


def test_catalog_queries_are_listed_and_run_by_name(spark, tmp_path, capsys):
    main(["list-queries"])
    assert "Every matrix, transposed." in capsys.readouterr().out
    input_dir = write_tables(tmp_path / "data", matrix_cells=[("A", 0, 1, 2.0)])
    main(["query", "matrix_transpose", input_dir, f"--output={tmp_path}/out"])
    assert_rows(spark.read.parquet(f"{tmp_path}/out/v000001"), [("A", 1, 0, 2.0)])


def test_command_is_required():
    with pytest.raises(SystemExit):
        main([])
