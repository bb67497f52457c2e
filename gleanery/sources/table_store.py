"""A store of Parquet tables with atomic multi-table commits.

A transaction writes new data directories, then a small JSON commit file listing the directories of
every table. Readers use the latest commit, so they never see partial output from an interrupted
run, and unaffected rows are not rewritten. A store supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery import files
from gleanery.operators.joins import anti_join
from gleanery.scratch import observe
from gleanery.sources.tables import empty_table

MAX_PARTS = 16
# Deletes are merge-on-read while the keys are few enough to broadcast (MAX_DEFERRED_KEYS) or do not
# exceed MAX_DEFERRED_SHARE of the table's rows.
MAX_DEFERRED_KEYS = 500_000
MAX_DEFERRED_SHARE = 0.25

MergeFunction = Callable[[DataFrame], DataFrame]


class Part(NamedTuple):
    """A directory of data rows or, if ``deletes_by`` is set, keys to delete from earlier parts."""

    folder: str
    n_rows: int | None = None
    deletes_by: list[str] | None = None


class TableStore:
    """A directory of tables with the given schemas, all empty until the first commit.

    ``sorted_by`` optionally maps tables to the columns their files are sorted by. When such a table
    is rewritten, it is also range-partitioned on those columns, so that lookups can skip files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schemas: Mapping[str, str],
        sorted_by: Mapping[str, Sequence[str]] | None = None,
    ):
        self.spark = spark
        self.path = files.qualify_path(spark, path)
        self.schemas = dict(schemas)
        self.sorted_by = dict(sorted_by or {})

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot."""
        version = self._newest_version()
        snapshot = Snapshot(self, version)
        if version:
            commit = json.loads(files.read_text(self.spark, self._commit_file(version)))
            snapshot.notes = commit["notes"]
            for table, parts in commit["parts"].items():
                snapshot.parts[table] = [Part(*part) for part in parts]
        return snapshot

    @contextmanager
    def transaction(self) -> Iterator[Snapshot]:
        """Yield the next snapshot and commit it if the block modifies it without raising."""
        pending = self.snapshot()
        pending.version += 1
        initial_state = pending.to_json()
        yield pending
        if pending.to_json() != initial_state:
            files.create_text(
                self.spark, self._commit_file(pending.version), pending.to_json()
            )

    def superseded(self) -> list[str]:
        """List directories the latest version no longer references, for a retention policy."""
        latest = self.snapshot()
        in_use = {part.folder for parts in latest.parts.values() for part in parts}
        return [
            f"{self.path}/{table}/{name}"
            for table in latest.parts
            for name in files.list_names(self.spark, f"{self.path}/{table}")
            if int(name.partition("-")[0]) <= latest.version
            and f"{table}/{name}" not in in_use
        ]

    def _newest_version(self) -> int:
        """Binary-search the consecutive versions, since streams create too many commits to list."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._commit_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _commit_file(self, version: int) -> str:
        return f"{self.path}/_commits/{version:08d}.json"


class Snapshot:
    """A store's tables at one version, with job metadata in ``notes``.

    Within a transaction, writes are visible in the snapshot immediately and in the store on commit.
    """

    def __init__(self, store: TableStore, version: int):
        self.store = store
        self.version = version
        self.parts: dict[str, list[Part]] = {table: [] for table in store.schemas}
        self.notes: dict = {}

    def to_json(self) -> str:
        return json.dumps({"parts": self.parts, "notes": self.notes})

    def read(self, table: str) -> DataFrame:
        return self._combine(table, self.parts[table])

    def append(
        self, table: str, df: DataFrame, merge_fn: MergeFunction | None = None
    ) -> DataFrame:
        """Append rows and return them as written. ``merge_fn`` merges rows during compaction."""
        new_parts = self._write(table, df)
        self.parts[table] += new_parts
        self._compact(table, merge_fn)
        return self._scan(table, new_parts)

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self.parts[table] = self._write(table, df, ranged=True)
        return self.read(table)

    def delete(self, table: str, keys: DataFrame) -> None:
        """Delete the rows that match a row of ``keys``, whose columns must be numeric."""
        if self.parts[table]:
            self._remove(table, self._write(table, keys), keys.columns)
            self._compact(table)

    def upsert(self, table: str, df: DataFrame, key: Sequence[str]) -> None:
        """Insert rows, replacing existing rows that have the same numeric key."""
        new_parts = self._write(table, df)
        self._remove(table, new_parts, list(key))
        self.parts[table] += new_parts
        self._compact(table)

    def _remove(self, table: str, key_parts: list[Part], key: list[str]) -> None:
        if self.parts[table]:
            self.parts[table] += [part._replace(deletes_by=key) for part in key_parts]

    def _compact(self, table: str, merge_fn: MergeFunction | None = None) -> None:
        """Compact the newest parts into their live rows and the delete keys for older parts."""
        retained, to_compact = self._due_for_compaction(table)
        if not to_compact:
            return
        for key in _delete_key_columns(to_compact) if retained else []:
            deletes = self._scan(
                table, [part for part in to_compact if part.deletes_by == key]
            )
            key_parts = self._write(table, deletes.select(key).distinct())
            retained += [part._replace(deletes_by=key) for part in key_parts]
        df = self._combine(table, to_compact)
        self.parts[table] = retained + self._write(
            table, merge_fn(df) if merge_fn else df, ranged=True
        )

    def _due_for_compaction(self, table: str) -> tuple[list[Part], list[Part]]:
        """Split a table's parts into those to retain and those to compact.

        Compact all parts if too many deletes are deferred, the newest if there are too many parts,
        and none otherwise. Once under the part limit, include an older part only if it is at most
        twice the combined size of those already selected. This limits write amplification as the
        table grows.
        """
        retained, to_compact = list(self.parts[table]), []
        n_deferred_keys = sum(part.n_rows for part in retained if part.deletes_by)
        if n_deferred_keys > MAX_DEFERRED_KEYS:
            n_rows = retained[0].n_rows or self._scan(table, retained[:1]).count()
            if n_deferred_keys > MAX_DEFERRED_SHARE * n_rows:
                return [], retained
        if len(retained) <= MAX_PARTS:
            return retained, []
        while retained and (
            len(retained) + len(_delete_key_columns(to_compact)) >= MAX_PARTS
            or 0
            < (retained[-1].n_rows or 0)
            <= 2 * sum(part.n_rows or 0 for part in to_compact)
        ):
            to_compact.insert(0, retained.pop())
        return retained, to_compact

    def _combine(self, table: str, parts: list[Part]) -> DataFrame:
        result, broadcast_budget = None, MAX_DEFERRED_KEYS
        for key, group in groupby(parts, lambda part: part.deletes_by):
            group_df = self._scan(table, group_parts := list(group))
            if not key:
                result = group_df if result is None else result.union(group_df)
            elif result is not None:
                # Keys compress well, so Spark's file size estimate would broadcast too many.
                n_keys = sum(part.n_rows for part in group_parts)
                strategy, broadcast_budget = (
                    ("broadcast", broadcast_budget - n_keys)
                    if n_keys <= broadcast_budget
                    else ("merge", broadcast_budget)
                )
                result = anti_join(result, group_df.select(key).hint(strategy))
        return self._scan(table, []) if result is None else result

    def _scan(self, table: str, parts: list[Part]) -> DataFrame:
        spark = self.store.spark
        schema = self.store.schemas[table]
        if not parts:
            return empty_table(spark, schema)
        # Managed paths are relative so the store can be moved; external paths have a URI scheme.
        paths = [
            name if ":" in name else f"{self.store.path}/{name}" for name, *_ in parts
        ]
        return spark.read.schema(schema).parquet(*paths)

    def _write(self, table: str, df: DataFrame, ranged: bool = False) -> list[Part]:
        """Write ``df`` to a new directory and return its part, or no parts if ``df`` is empty."""
        part_dir = f"{table}/{self.version:08d}-{uuid.uuid4().hex[:12]}"
        if sort_cols := [
            name for name in self.store.sorted_by.get(table, ()) if name in df.columns
        ]:
            df = df.orderBy(sort_cols) if ranged else df.sortWithinPartitions(sort_cols)
        observed, metrics = observe(df, n=F.count("*"))
        observed.write.parquet(f"{self.store.path}/{part_dir}")
        n_rows = metrics.get["n"]
        return [Part(part_dir, n_rows)] if n_rows else []


def _delete_key_columns(parts: list[Part]) -> list[list[str]]:
    return [
        key
        for key, _ in groupby(
            sorted(part.deletes_by for part in parts if part.deletes_by)
        )
    ]
