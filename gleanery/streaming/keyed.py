"""Merge-on-read tables with one current row per key.

Each batch appends its rows without reading the table, and rows with the same key are merged at
read time. The store compacts parts as they accumulate, which bounds the number of rows per key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gleanery.operators.joins import prefilter_by_keys
from gleanery.sources.table_store import Snapshot, TableStore


@dataclass(frozen=True)
class UpsertTable:
    """A table that keeps the latest row per key, by ``newest_by`` (write order by default)."""

    name: str
    schema: str
    key: tuple[str, ...]
    newest_by: tuple[str, ...] = ("version",)

    @property
    def schemas(self) -> dict[str, str]:
        return {self.name: f"{self.schema}, version bigint"}

    def open(self, spark: SparkSession, store_path: str) -> DataFrame:
        """Return the current rows as of the latest commit."""
        return self.read(TableStore(spark, store_path, self.schemas).snapshot())

    def read(
        self, snapshot: Snapshot, needed_for: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows, optionally prefiltered by the string keys in ``needed_for``.

        The prefilter keeps all matching rows but may also keep others.
        """
        df = snapshot.read(self.name)
        if needed_for is not None:
            df = prefilter_by_keys(df, needed_for, self.key[0])
        if len(snapshot.parts[self.name]) > 1:
            df = self.merge(df)
        return df.drop("version")

    def upsert(self, pending: Snapshot, df: DataFrame) -> None:
        """Upsert the rows of ``df``, which must have unique keys."""
        versioned = df.withColumn("version", F.lit(pending.version).cast("bigint"))
        pending.append(self.name, versioned, self.merge)

    def merge(self, df: DataFrame) -> DataFrame:
        latest_first = Window.partitionBy(*self.key).orderBy(
            *map(F.desc, self.newest_by)
        )
        ranked = df.withColumn("_age", F.row_number().over(latest_first))
        return ranked.filter(F.col("_age") == 1).drop("_age")


class AdditiveTable(UpsertTable):
    """A table that sums rows with the same key, so each batch writes only its count deltas."""

    def merge(self, df: DataFrame) -> DataFrame:
        count_cols = [name for name in df.columns if name not in (*self.key, "version")]
        sums = [F.sum(name).alias(name) for name in count_cols]
        return df.groupBy(*self.key).agg(*sums, F.max("version").alias("version"))
