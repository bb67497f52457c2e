"""Tests for review CSV parsing. All records, including the corrupted ones, are synthetic."""

import csv
import io
import random

import pytest

from gleanery.jobs.review_exports import publish_stats_by_header
from gleanery.session import overridden
from gleanery.sources.review_csv import (
    ALL_FIELDS,
    HeaderError,
    parse_archive,
    read_review_files,
    restore_files,
)
from tests.support import assert_rows, create_df, collect_sorted_rows

HEADER = ",".join(ALL_FIELDS).encode()
CSV_FRAGMENTS = [
    b"a",
    b" ",
    b",",
    b'"',
    b"\n",
    b"\r\n",
    b"\r",
    b"\\",
    b"\t",
    b"#",
    b"\xff",
    "я🎲".encode(),
]


def generate_csv_record(rng):
    def generate_field():
        value = b"".join(rng.choices(CSV_FRAGMENTS, k=rng.choice([0, 1, 1, 2, 6])))
        needs_quotes = any(byte in value for byte in b',"\r\n') or rng.random() < 0.2
        return b'"' + value.replace(b'"', b'""') + b'"' if needs_quotes else value

    return (
        b",".join(
            generate_field() for _ in range(rng.choice([1, 2, 9, 10, 12, 12, 13]))
        )
        or b'""'
    )


@pytest.fixture(scope="module")
def exports():
    rng = random.Random(3)
    records = [generate_csv_record(rng) for _ in range(12_000)]
    return {
        "a.csv": [HEADER, *records[:300], HEADER],
        "b [2]%20.csv": records[300:600],
        "c.csv": [HEADER.upper(), *records[600:]],
        "d.csv": [HEADER],
    }


def expected_rows(exports):
    rows = []
    for name, records in exports.items():
        for record_no, record in enumerate(records, 1):
            [fields] = csv.reader(
                io.StringIO(record.decode(errors="replace"), newline="")
            )
            padded = [field or None for field in (fields + [""] * 12)[:12]]
            is_header = record_no == 1 and "app_id" in (padded[1] or "").lower()
            rows.append((name, record_no, is_header, len(fields), *padded))
    return rows


def write_exports(directory, exports, line_ending=b"\n"):
    for name, records in exports.items():
        (directory / name).write_bytes(
            b"".join(record + line_ending for record in records)
        )
    return str(directory)


def create_archive_df(spark, exports):
    rows = [
        (name, *entry)
        for name, records in exports.items()
        for entry in enumerate(records, 1)
    ]
    return create_df(spark, "review_csv", rows[::-1])


def test_parsing_matches_stdlib_csv_reader(spark, tmp_path, exports):
    records_df = read_review_files(spark, write_exports(tmp_path, exports), ALL_FIELDS)
    assert collect_sorted_rows(records_df) == expected_rows(exports)


def test_splitting_oversized_file_preserves_records(spark, tmp_path, exports):
    input_dir = write_exports(tmp_path, exports)
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": 9_000}):
        records_df = read_review_files(
            spark, input_dir, ALL_FIELDS, max_unsplit_bytes=1_000
        )
        assert collect_sorted_rows(records_df) == expected_rows(exports)


def test_archive_parsing_matches_file_parsing(spark, exports):
    assert collect_sorted_rows(
        parse_archive(create_archive_df(spark, exports), ALL_FIELDS)
    ) == expected_rows(exports)


def test_restored_part_files_are_read_as_single_file(spark, tmp_path, exports):
    restore_files(create_archive_df(spark, exports), f"{tmp_path}/out")
    assert len(list((tmp_path / "out/file_name=c.csv").iterdir())) > 1
    records_df = read_review_files(spark, f"{tmp_path}/out", ALL_FIELDS)
    assert collect_sorted_rows(records_df) == expected_rows(exports)


@pytest.mark.parametrize("max_unsplit_bytes", [1, 1 << 30])
def test_reads_ten_megabyte_field_intact(spark, tmp_path, max_unsplit_bytes):
    text = ("1,2,looks like a record" + "x" * 1000 + "\n") * 10_300
    input_dir = write_exports(
        tmp_path, {"a.csv": [f'0,7,n,r,en,"{text}",,,,5'.encode(), b"1,8"]}
    )
    fields = ["app_id", "review_text"]
    records_df = read_review_files(
        spark, input_dir, fields, max_unsplit_bytes=max_unsplit_bytes
    )
    expected = [(1, 10, "7", text), (2, 2, "8", None)]
    assert collect_sorted_rows(records_df, "record_no", "n_fields", *fields) == expected


@pytest.mark.parametrize("max_unsplit_bytes", [1, 1 << 30])
def test_handles_crlf_line_endings(spark, tmp_path, max_unsplit_bytes):
    input_dir = write_exports(
        tmp_path, {"a.csv": [b'0,7,"x\r\ny\r"', b"", b"1,8,z"]}, b"\r\n"
    )
    records_df = read_review_files(
        spark, f"{input_dir}/a.csv", max_unsplit_bytes=max_unsplit_bytes
    )
    assert collect_sorted_rows(records_df, "file_name", "app_name") == [
        ("a.csv", "x\r\ny\r"),
        ("a.csv", "z"),
    ]


@pytest.mark.parametrize("max_unsplit_bytes", [1, 1 << 30])
def test_handles_malformed_quotes_and_blank_lines_regardless_of_splitting(
    spark, tmp_path, max_unsplit_bytes
):
    rng, expected = random.Random(6), []
    file_contents = {
        f"{n} +%.csv": "".join(
            rng.choices(['"', '"', ",", "\n", "\r\n", "a", "я"], k=1500)
        )
        for n in range(6)
    }
    file_contents |= {
        "wide.csv": "x," * 29_999 + 'x\n0,7,5" disk\n\n1,8',
        "open.csv": '0,"a\n\nb',
    }
    for name, text in file_contents.items():
        (tmp_path / name).write_bytes(f"\N{BYTE ORDER MARK}{text}a".encode())
        for record_no, fields in enumerate(
            filter(None, csv.reader(io.StringIO(f"{text}a", ""))), 1
        ):
            padded = [field or None for field in (fields + [""] * 12)[:12]]
            expected.append((name, record_no, False, len(fields), *padded))
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        records_df = read_review_files(
            spark, str(tmp_path), ALL_FIELDS, max_unsplit_bytes=max_unsplit_bytes
        )
        assert_rows(records_df, expected)


@pytest.mark.parametrize("max_unsplit_bytes", [1, 1 << 30])
def test_resolves_columns_from_each_file_header(spark, tmp_path, max_unsplit_bytes):
    exports = {
        "a.csv": [
            b",Votes_Helpful,author.id,review_id,app_name,app_id",
            b"0,5,x,r,Alpha,7",
        ],
        "b.csv": [
            b'app_id,"app_name",review_id,votes_helpful\r',
            b"8,Beta,s,4\r",
            b"9\r",
        ],
    }
    input_dir = write_exports(tmp_path, exports)
    records_df = read_review_files(
        spark, input_dir, by_header=True, max_unsplit_bytes=max_unsplit_bytes
    )
    assert collect_sorted_rows(
        records_df.filter("not is_header").drop("is_header")
    ) == [
        ("a.csv", 2, 6, "7", "Alpha", "r", "5", 6),
        ("b.csv", 2, 4, "8", "Beta", "s", "4", 4),
        ("b.csv", 3, 1, "9", None, None, None, 4),
    ]


def test_invalid_header_is_reported_or_raises(spark, tmp_path):
    (tmp_path / "in").mkdir()
    exports = {
        "bad.csv": [b"app_id,APP_ID,app_name, review_id,votes_helpful", b"1,1,A,r,5"],
        "good.csv": [b"app_id,app_name,review_id,votes_helpful", b"2,B,r,5"],
    }
    input_dir = write_exports(tmp_path / "in", exports)
    stats_df = publish_stats_by_header(spark, input_dir, f"{tmp_path}/out")
    assert collect_sorted_rows(stats_df) == [("2", "B", 1, 1, 100.0)]
    rejected_df = spark.read.parquet(f"{tmp_path}/out/refused/v000001")
    assert collect_sorted_rows(rejected_df) == [("bad.csv", ["review_id"], ["app_id"])]
    with pytest.raises(HeaderError, match="bad.csv lacks"):
        read_review_files(spark, input_dir, by_header=True)
