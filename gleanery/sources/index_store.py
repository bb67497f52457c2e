"""Persistent storage for the search index."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery import files
from gleanery.operators.index import SearchIndex
from gleanery.scratch import scratch_path
from gleanery.session import run_concurrently
from gleanery.sources.table_store import Part, Snapshot, TableStore
from gleanery.sources.tables import SCHEMAS, read_table, table_path

INDEX_TABLES = ("registry", "vocabulary", "postings", "doc_links")

# Tables that track which fetches have been applied to postings and links.
APPLIED_FETCH_TABLES = {"postings": "counted_fetches", "doc_links": "linked_fetches"}

# Tables that hold the postings and links quarantined during a repair.
QUARANTINE_TABLES = {
    "postings": "quarantined_postings",
    "doc_links": "quarantined_links",
}

# For each table that generates ids: its primary key, then the foreign keys that reference it.
ID_COLUMNS = {
    "registry": [
        ("registry", "doc_id"),
        ("postings", "doc_id"),
        ("doc_links", "from_doc_id"),
    ],
    "vocabulary": [("vocabulary", "word_id"), ("postings", "word_id")],
    "doc_links": [("doc_links", "link_id")],
}
_UNIQUE_KEYS = (
    ("registry", ["doc_id"]),
    ("registry", ["url"]),
    ("vocabulary", ["word_id"]),
    ("vocabulary", ["word"]),
    ("postings", ["doc_id", "word_id"]),
    ("doc_links", ["link_id"]),
)


class DuplicateKeyError(ValueError):
    """Raised when an index table violates a unique key constraint."""


class IndexStore(TableStore):
    """Store for the four search index tables under a single path."""

    def __init__(self, spark: SparkSession, path: str):
        fetch_schema = (
            "doc_id bigint, fetch_id bigint, fetched_at timestamp_ltz, replaced boolean"
        )
        schemas = {table: SCHEMAS[table] for table in INDEX_TABLES}
        schemas |= dict.fromkeys(APPLIED_FETCH_TABLES.values(), fetch_schema)
        schemas |= {
            quarantine: f"{SCHEMAS[table]}, reason string"
            for table, quarantine in QUARANTINE_TABLES.items()
        }
        # Sort postings by word so searches can skip the files and Parquet pages of other words.
        super().__init__(
            spark, path, schemas, sorted_by={"postings": ("word_id", "doc_id")}
        )

    def open(self) -> SearchIndex:
        """Return the index as of the latest commit."""
        return index_from_snapshot(self.snapshot())

    def save(self, index: SearchIndex) -> None:
        """Overwrite the stored index, aborting if any table has duplicate keys."""
        with self.transaction() as txn:
            _clear_applied_fetches(txn)
            checks = [
                partial(_check_unique_key, index, table, key)
                for table, key in _UNIQUE_KEYS
            ]
            writes = [partial(txn.replace, *table) for table in vars(index).items()]
            run_concurrently(self.spark, *checks, *writes)

    def adopt(self, paths: Mapping[str, str]) -> None:
        """Register existing Parquet tables without validating, copying or modifying them."""
        with self.transaction() as txn:
            _clear_applied_fetches(txn)
            for table, path in paths.items():
                txn.parts[table] = [Part(files.qualify_path(self.spark, path))]


def read_index(spark: SparkSession, data_dir: str) -> SearchIndex:
    """Read an index stored as four plain Parquet tables in ``data_dir``."""
    return SearchIndex(*(read_table(spark, data_dir, table) for table in INDEX_TABLES))


def create_scratch_store(
    spark: SparkSession, data_dir: str, *tables: str
) -> IndexStore:
    """Create a scratch store from the given tables; changes leave ``data_dir`` untouched."""
    store = IndexStore(spark, scratch_path(spark, "index"))
    store.adopt({table: table_path(data_dir, table) for table in tables})
    return store


def index_from_snapshot(snapshot: Snapshot) -> SearchIndex:
    return SearchIndex(*map(snapshot.read, INDEX_TABLES))


def get_high_water_mark(txn: Snapshot, table: str) -> int:
    """Return the highest id ever assigned in a table.

    External tables have no recorded high-water mark, so the first call also scans foreign keys
    that may still reference a deleted id. This stops a new entry from inheriting orphaned rows.
    """
    metadata_key = f"highest_{table}_id"
    id_columns = (
        ID_COLUMNS[table][:1] if metadata_key in txn.notes else ID_COLUMNS[table]
    )
    ids = reduce(
        DataFrame.union, (txn.read(name).select(column) for name, column in id_columns)
    )
    max_id = ids.agg(F.max(ids.columns[0])).first()[0]
    high_water_mark = max(
        (n for n in (max_id, txn.notes.get(metadata_key)) if n is not None), default=0
    )
    txn.notes.setdefault(metadata_key, high_water_mark)
    return high_water_mark


def record_high_water_mark(txn: Snapshot, table: str) -> int:
    """Record and return a table's highest id before rows are deleted, so ids are never reused."""
    high_water_mark = txn.notes[f"highest_{table}_id"] = get_high_water_mark(txn, table)
    return high_water_mark


def _clear_applied_fetches(txn: Snapshot) -> None:
    txn.notes.clear()
    for table in APPLIED_FETCH_TABLES.values():
        txn.parts[table] = []


def _check_unique_key(index: SearchIndex, table: str, key: list[str]) -> None:
    duplicates = getattr(index, table).groupBy(*key).count().filter("count > 1")
    if first_duplicate := duplicates.select(*key).orderBy(*key).first():
        raise DuplicateKeyError(f"{table} repeats {first_duplicate.asDict()}")
