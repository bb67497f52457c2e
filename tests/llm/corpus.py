"""Small synthetic corpora and edge-case rows that every operator must handle."""

import hashlib
import os
import random
from contextlib import suppress
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we zi".split()
# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row",
    "row_key",
    "line",
    "lines",
    "size",
    "count",
    "root",
    "length",
    "label",
    "a.b c",
)


def generate_text(seed, n_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_edge_case_rows(first_id=9000):
    """Return rows covering null, empty, blank and long texts, duplicate rows and IDs, and a null ID."""
    texts = [
        None,
        "",
        " \t\n\r\n",
        "solo",
        generate_text("long", 40_000),
        "x" * 200_000,
        "日本語 😀 é b",
    ]
    rows = list(enumerate(texts, first_id))
    duplicate_row = (first_id + 50, generate_text("twice", 30))
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (first_id + 50, generate_text("other", 30)),
        (None, generate_text("no id", 30)),
    ]


def create_documents_df(spark, rows):
    """Create a documents DataFrame with CONFLICTING_COLUMNS added, one of them entirely null."""
    extra_columns = [
        F.lit(name if name != "size" else None).cast("string").alias(name)
        for name in CONFLICTING_COLUMNS
    ]
    return create_df(spark, DOCUMENTS_SCHEMA, rows).select("*", *extra_columns)


def has_extra_columns(row):
    return all(
        row[name] == (name if name != "size" else None) for name in CONFLICTING_COLUMNS
    )


def get_tokenizer_path(file_name):
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


def read_table_rows(data_dir, table_name, *columns):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet").select(columns)
    return list(zip(*table.to_pydict().values()))


def get_shuffle_file_sizes(spark):
    """Return the size in bytes of each of the session's shuffle data files, keyed by path."""
    sizes = {}
    for local_dir in (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    ):
        for path in Path(local_dir).rglob("shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
    return sizes


def get_shuffle_bytes_since(spark, baseline_files):
    return sum(
        size
        for path, size in get_shuffle_file_sizes(spark).items()
        if path not in baseline_files
    )


def expected_span_report_row(doc_id, spans, kinds):
    """Return the expected report row for a document in which only base spans are detected."""
    serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
    return (
        doc_id,
        *map(serialized_spans.count, kinds),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )
