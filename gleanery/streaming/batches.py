"""An idempotent sink that applies each micro-batch to a table store exactly once."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gleanery.scratch import scratch_scope
from gleanery.session import overridden
from gleanery.sources.table_store import Snapshot, TableStore

# Use RocksDB to keep unbounded state off the heap. Explicit session settings take precedence.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_idempotent_sink(
    stream: DataFrame,
    store_path: str,
    schemas: Mapping[str, str],
    process_batch: Callable[[DataFrame, Snapshot], None],
    interval: str | None = None,
    sorted_by: Mapping[str, Sequence[str]] | None = None,
) -> StreamingQuery:
    """Start a query that runs ``process_batch`` in one store transaction per micro-batch.

    The batch id is committed atomically with its changes, so a batch replayed after a restart is
    not applied twice. ``interval`` sets a processing-time trigger, such as "5 minutes"; without it,
    the query processes the available input and stops. The checkpoint is kept inside the store.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        store = TableStore(batch.sparkSession, store_path, schemas, sorted_by)
        with store.transaction() as pending:
            last_batch_id = pending.notes.get("last_batch", -1)
            if batch_id < last_batch_id:
                raise RuntimeError(
                    f"the checkpoint in {store_path} is older than its tables"
                )
            if batch_id == last_batch_id:
                # Stateful operators commit their state only if the batch is fully consumed.
                batch.write.format("noop").mode("append").save()
            else:
                with scratch_scope(batch.sparkSession):
                    process_batch(batch, pending)
                pending.notes["last_batch"] = batch_id

    spark = stream.sparkSession
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .trigger(**trigger)
    )
    defaults = {
        key: value
        for key, value in STATE_DEFAULTS.items()
        if not spark.conf.get(key, None)
    }
    with overridden(spark, defaults):
        return writer.option("checkpointLocation", f"{store_path}/_checkpoint").start()
