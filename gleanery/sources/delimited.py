"""Readers and writers for round-tripping CSV, TSV and plain text files."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gleanery.operators.ordering import partition_row_index

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_CSV_DIALECT = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n"}


def write_csv(frame: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write CSV with a header, encoding null as an empty field and the empty string as ``""``."""
    frame.write.partitionBy(*partition_by).options(
        **_CSV_DIALECT, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    ).csv(path)


def read_csv(spark: SparkSession, path: str | list[str], schema: str) -> DataFrame:
    """Read files written by ``write_csv``."""
    # With the default nullValue, empty strings would be read as null.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.schema(schema).options(**_CSV_DIALECT)
    return reader.csv(path, multiLine=True, nullValue=null_sentinel, mode="FAILFAST")


def write_lines(frame: DataFrame, line: Column | str, path: str) -> None:
    """Write one line per row; reading the files in name order preserves the input's sort order."""
    # Readers strip a file's leading byte order mark, so add another if the data starts with one.
    value = F.col("value")
    starts_with_bom = (partition_row_index() == 0) & value.startswith(_BYTE_ORDER_MARK)
    escaped = F.when(
        starts_with_bom, F.concat(F.lit(_BYTE_ORDER_MARK), value)
    ).otherwise(value)
    frame.select(line).toDF("value").select(escaped).write.text(path, lineSep="\n")


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read text files as ``line`` plus a file-order sort key ``seq``, without a shuffle."""
    seq = F.struct(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("position"),
    )
    lines = spark.read.text(path, lineSep="\n")
    return lines.select(F.col("value").alias("line"), seq.alias("seq"))


def write_tsv(frame: DataFrame, path: str) -> None:
    """Write tab-separated lines without a header or quoting; null becomes an empty field.

    The write fails if a value contains a tab or line feed, which the format cannot represent.
    """
    fields = [
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in frame.columns
    ]
    content = F.concat(*fields)
    line = F.when(
        content.contains("\t") | content.contains("\n"),
        F.raise_error("a tab-separated field holds a tab or line feed"),
    ).otherwise(F.concat_ws("\t", *fields))
    write_lines(frame, line, path)


def read_tsv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read files written by ``write_tsv``; empty fields become null except in string columns."""

    def parse_field(position: int, field) -> Column:
        value = F.col("fields")[position]
        if field.dataType.typeName() != "string":
            value = F.nullif(value, F.lit("")).cast(field.dataType)
        return value.alias(field.name)

    lines = spark.read.text(path, lineSep="\n").select(
        F.split("value", "\t").alias("fields")
    )
    return lines.select(
        *(parse_field(*entry) for entry in enumerate(StructType.fromDDL(schema)))
    )
