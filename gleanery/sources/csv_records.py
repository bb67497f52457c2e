"""CSV record and field parsing that uses the same grammar regardless of file size.

A quote opens a quoted field only at the start of a field; anywhere else it is literal. A record
ends at LF or CRLF outside quotes, and blank lines outside quotes are skipped. An unterminated
quoted field extends to the end of the file. These rules match Python's ``csv`` module.

A small file is parsed by a single task. A task that starts in the middle of a large file cannot
know whether it is inside quotes, so it evaluates both initial states. The actual state is then
resolved by propagating it across the blocks in order.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from gleanery import files
from gleanery.functions.binding import prevent_inlining
from gleanery.scratch import stage
from gleanery.sources.delimited import read_lines

MAX_UNSPLIT_BYTES = 32 << 20

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_OPENING_QUOTE_PATTERN = r'(?<![^,\n])"'
_RECORD_PATTERN = (
    rf'(?:[^"\n]++|{_OPENING_QUOTE_PATTERN}{_QUOTED_CONTENT_PATTERN}"?+|")++'
)
_ENDS_QUOTED_PATTERN = (
    rf'\A(?:[^"]++|{_OPENING_QUOTE_PATTERN}{_QUOTED_CONTENT_PATTERN}"|(?<=[^,])")*+"'
)
_FIELD_PATTERN = rf',((?:"{_QUOTED_CONTENT_PATTERN}"?+)?+(?:[^,\r]++|\r(?!\z))*+)'
_BLANK_LINES = ("", "\r")
_PART_PATH_PATTERN = r"/file_name=([^/]+)/first_record=(\d+)/[^/]+$"


def read_records(
    spark: SparkSession,
    path: str,
    file_paths: Sequence[str] | None = None,
    max_unsplit_bytes: int = MAX_UNSPLIT_BYTES,
) -> DataFrame:
    """Return ``file_name, record_no, record`` for the files at or under ``path``.

    If ``file_paths`` is given, only those files are read. ``file_name`` is relative to ``path``,
    and ``record_no`` is 1-based. Files in directories named ``file_name=<name>/first_record=<n>``
    are read as parts of one logical file.
    """
    root = files.qualify_path(spark, path)
    patterns = (
        [path] if file_paths is None else [_escape_glob(file) for file in file_paths]
    )
    text = F.col("value")
    start = 1 + text.startswith("\N{BYTE ORDER MARK}").cast("int")
    content = text.substr(
        start, F.length(text) - text.endswith("\n").cast("int") - start + 1
    )
    record_array = F.array_remove(
        F.regexp_extract_all(content, F.lit(_RECORD_PATTERN), 0), "\r"
    )
    records_per_file = (
        spark.read.text(patterns, wholetext=True, recursiveFileLookup=True)
        .filter(F.col("_metadata.file_size") <= max_unsplit_bytes)
        .select(
            *_source_file_columns(root, F.col("_metadata.file_path")),
            record_array.alias("records"),
        )
    )
    records = (
        prevent_inlining(records_per_file)
        .select(
            "file_name",
            "earlier",
            F.posexplode_outer("records").alias("place", "record"),
        )
        .filter(F.col("record").isNotNull())
        .selectExpr("file_name", "earlier + place + 1 as record_no", "record")
    )
    oversize_paths = _find_oversize_files(spark, patterns, max_unsplit_bytes)
    return (
        records.union(_split_records(spark, root, oversize_paths))
        if oversize_paths
        else records
    )


def split_raw_fields(record: Column | str) -> Column:
    """Split a record into a variable-length array of fields, preserving quotes."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD_PATTERN), 1)


def unquote_field(raw: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes; an empty field becomes null."""
    content, suffix = (
        F.regexp_extract(raw, rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"?+(.*)', n)
        for n in (1, 2)
    )
    unquoted = F.concat(F.replace(content, F.lit('""'), F.lit('"')), suffix)
    return (
        F.when(raw.isin("", '"', '""'), None)
        .when(raw.startswith('"'), unquoted)
        .otherwise(raw)
    )


def _split_records(spark: SparkSession, root: str, paths: list[str]) -> DataFrame:
    """Split large files into records.

    No task needs more than one block of a file, and only multi-line records are regrouped.
    """
    lines = stage(_track_quote_states(read_lines(spark, paths)), "csv-lines")
    blocks = stage(
        _resolve_block_states(lines).select(
            "*", *_source_file_columns(root, F.col("path"))
        ),
        "csv-blocks",
    )
    numbered_lines = lines.join(blocks, ["path", "block"]).withColumn(
        "record_no",
        F.col("earlier") + F.col("records_before") + _select_by_quote_state("starts"),
    )
    is_single_line = ~_select_by_quote_state("begins_quoted") & ~_select_by_quote_state(
        "ends_quoted"
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "position", "line")))
    multi_line_records = (
        numbered_lines.filter(~is_single_line)
        .groupBy("file_name", "record_no")
        .agg(F.array_join(sorted_lines["line"], "\n"))
    )
    single_line_records = numbered_lines.filter(
        is_single_line & ~F.col("line").isin(*_BLANK_LINES)
    )
    return single_line_records.select("file_name", "record_no", "line").union(
        multi_line_records
    )


def _track_quote_states(lines: DataFrame) -> DataFrame:
    """Compute each line's quote state and running record count for both initial block states.

    Suffix ``_0`` assumes the block starts outside quotes, and ``_1`` assumes it starts inside.
    """
    block_window = Window.partitionBy("path", "block").orderBy("position")
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    line = F.col("line")
    lines = lines.select(
        "seq.*",
        "line",
        (line.contains('"') & line.rlike(_ENDS_QUOTED_PATTERN)).alias("exit_0"),
        (
            ~line.contains('"') | F.concat(F.lit('"'), line).rlike(_ENDS_QUOTED_PATTERN)
        ).alias("exit_1"),
    )
    state_columns = {}
    for state in (0, 1):
        begins_quoted = F.col(f"begins_quoted_{state}")
        ends_quoted = F.when(begins_quoted, F.col("exit_1")).otherwise(F.col("exit_0"))
        record_count = F.count_if(~begins_quoted & ~line.isin(*_BLANK_LINES)).over(
            running_window
        )
        state_columns |= {
            f"ends_quoted_{state}": ends_quoted,
            f"starts_{state}": record_count,
        }
    return _with_entry_states(lines, block_window).withColumns(state_columns)


def _resolve_block_states(lines: DataFrame) -> DataFrame:
    """Determine each block's initial quote state and how many records start before it."""
    file_window = Window.partitionBy("path").orderBy("block")
    blocks = lines.groupBy("path", "block").agg(
        *(
            F.max_by(f"ends_quoted_{state}", "position").alias(f"exit_{state}")
            for state in (0, 1)
        ),
        *(F.max(f"starts_{state}").alias(f"starts_{state}") for state in (0, 1)),
    )
    records_before = F.sum(_select_by_quote_state("starts")).over(
        file_window
    ) - _select_by_quote_state("starts")
    return (
        _with_entry_states(blocks, file_window)
        .withColumnRenamed("begins_quoted_0", "opens_quoted")
        .select("path", "block", "opens_quoted", records_before.alias("records_before"))
    )


def _with_entry_states(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Add each row's entry quote states by composing the preceding state transitions.

    ``exit_0`` and ``exit_1`` indicate whether a row ends inside quotes when it starts outside or
    inside them, respectively. A transition preserves, toggles or resets the state. The entry state
    is therefore the last reset value (or the initial state) with all later toggles applied.
    """
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    toggle_parity = (
        F.count_if(F.col("exit_0") & ~F.col("exit_1")).over(preceding_window) % 2 == 1
    )
    reset_state = F.when(
        F.col("exit_0") == F.col("exit_1"), F.col("exit_0") != F.col("flipped")
    )
    last_reset = F.last(reset_state, ignorenulls=True).over(preceding_window)
    entry_states = {
        f"begins_quoted_{state}": F.coalesce(last_reset, F.lit(bool(state)))
        != F.col("flipped")
        for state in (0, 1)
    }
    return (
        transitions.withColumn("flipped", toggle_parity)
        .withColumns(entry_states)
        .drop("flipped")
    )


def _select_by_quote_state(prefix: str) -> Column:
    return F.when(F.col("opens_quoted"), F.col(f"{prefix}_1")).otherwise(
        F.col(f"{prefix}_0")
    )


def _source_file_columns(root: str, uri: Column) -> list[Column]:
    """Derive the logical ``file_name`` and the record offset (``earlier``) from a file URI."""

    def percent_decode(text: Column) -> Column:
        return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))

    path = percent_decode(uri)
    logical_name, first_record = (
        F.regexp_extract(path, _PART_PATH_PATTERN, group) for group in (1, 2)
    )
    file_name = (
        F.when(logical_name != "", percent_decode(logical_name))
        .when(path == root, F.substring_index(path, "/", -1))
        .otherwise(F.regexp_replace(path, rf"\A{re.escape(root)}/", ""))
    )
    record_offset = F.coalesce(first_record.try_cast("bigint") - 1, F.lit(0))
    return [file_name.alias("file_name"), record_offset.alias("earlier")]


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _find_oversize_files(
    spark: SparkSession, patterns: list[str], max_bytes: int
) -> list[str]:
    if sum(files.total_bytes(spark, pattern) for pattern in patterns) <= max_bytes:
        return []
    listing = spark.read.load(patterns, "binaryFile", recursiveFileLookup=True)
    oversize_files = (
        listing.filter(F.col("length") > max_bytes).select("path").collect()
    )
    return [_escape_glob(row.path) for row in oversize_files]
