import itertools
import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gleanery import files
from gleanery.scratch import scratch_path, scratch_scope, resolve_scratch_root, stage
from gleanery.session import overridden, run_concurrently
from gleanery.sources import delimited, table_store
from gleanery.sources.index_store import IndexStore
from gleanery.sources.outputs import VersionedOutput, publish_table
from gleanery.sources.table_store import TableStore
from gleanery.streaming.keyed import UpsertTable
from tests.support import create_df, collect_sorted_rows, read_part_files

TABLE_SCHEMAS = {"a": "id bigint", "b": "id bigint"}


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    special_chars = ["", " ", ",", '"', "\\", "\n", "\r", "\t", "#", "я", "\xa0"]
    texts = [
        None,
        *{"".join(chars) for chars in itertools.product(special_chars, repeat=3)},
    ]
    schema = "first string, n bigint, last string"
    df = create_df(
        spark, schema, [(text, n, text) for n, text in enumerate(texts)]
    ).repartition(3)
    delimited.write_csv(df, f"{tmp_path}/out")
    assert collect_sorted_rows(
        delimited.read_csv(spark, f"{tmp_path}/out", schema)
    ) == collect_sorted_rows(df)


def test_tsv_round_trips_without_quoting(spark, tmp_path):
    schema = "id string, name string, share double"
    df = create_df(spark, schema, [('"1', "", 50.0), ("2", 'a,"b"\\', None)]).coalesce(
        1
    )
    delimited.write_tsv(df, f"{tmp_path}/out")
    assert read_part_files(tmp_path / "out") == '"1\t\t50.0\n2\ta,"b"\\\t\n'
    assert collect_sorted_rows(
        delimited.read_tsv(spark, f"{tmp_path}/out", schema)
    ) == collect_sorted_rows(df)


def test_tsv_rejects_value_containing_tab(spark, tmp_path):
    with pytest.raises(PySparkException, match="holds a tab"):
        delimited.write_tsv(
            create_df(spark, "name string", [("a\tb",)]), f"{tmp_path}/out"
        )


def test_output_overwrite_is_atomic(spark, tmp_path):
    def fail_mid_write(directory):
        Path(directory).mkdir()
        Path(directory, "part-0").write_text("half")
        raise OSError("stopped")

    output = VersionedOutput(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        output.current()
    publish_table(spark.range(1), output.path)
    with pytest.raises(OSError, match="stopped"):
        output.overwrite(fail_mid_write)
    assert output.write_once(fail_mid_write) == f"{tmp_path}/v000001"

    assert collect_sorted_rows(publish_table(spark.range(5, 6), output.path)) == [(5,)]
    assert output.current() == f"{tmp_path}/v000003"
    assert output.superseded() == [f"{tmp_path}/v000001", f"{tmp_path}/v000002"]


def test_failed_transaction_leaves_tables_unchanged(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), TABLE_SCHEMAS)
    with store.transaction() as txn:
        txn.append("a", spark.range(2))
    with pytest.raises(OSError), store.transaction() as txn:
        txn.replace("a", spark.range(9))
        txn.append("b", spark.range(9))
        raise OSError("stopped")

    snapshot = TableStore(spark, str(tmp_path), TABLE_SCHEMAS).snapshot()
    assert (
        snapshot.version,
        snapshot.read("a").count(),
        snapshot.read("b").count(),
    ) == (1, 2, 0)


def test_conflicting_concurrent_commit_fails(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), TABLE_SCHEMAS)
    with pytest.raises(FileExistsError), store.transaction() as slow_txn:
        slow_txn.append("a", spark.range(1))
        with store.transaction() as fast_txn:
            fast_txn.append("a", spark.range(2))
    assert store.snapshot().read("a").count() == 2
    assert len(store.superseded()) == 1


@pytest.mark.parametrize(
    ("max_parts", "max_deferred_keys"), [(99, 99), (99, 7), (3, 99)]
)
def test_upserts_and_deletes_match_reference_dict(
    spark, tmp_path, monkeypatch, max_parts, max_deferred_keys
):
    monkeypatch.setattr(table_store, "MAX_PARTS", max_parts)
    monkeypatch.setattr(table_store, "MAX_DEFERRED_KEYS", max_deferred_keys)
    rng, schemas, expected = random.Random(10), {"t": "id bigint, step int"}, {}
    for step in range(8):
        rows = dict.fromkeys(rng.sample(range(8), 3), step)
        changes_df = create_df(spark, schemas["t"], rows.items())
        with TableStore(spark, f"{tmp_path}/store", schemas).transaction() as txn:
            if step % 3:
                txn.upsert("t", changes_df, ["id"])
                expected |= rows
            else:
                txn.delete("t", changes_df.select("id"))
                expected = {
                    key: value for key, value in expected.items() if key not in rows
                }

    moved_store = TableStore(
        spark, str((tmp_path / "store").rename(tmp_path / "moved")), schemas
    )
    assert collect_sorted_rows(moved_store.snapshot().read("t")) == sorted(
        expected.items()
    )
    parts = moved_store.snapshot().parts["t"]
    assert len(parts) <= max_parts
    assert sum(part.n_rows for part in parts if part.deletes_by) <= max_deferred_keys


def test_small_changes_do_not_rewrite_range_partitioned_base(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_store, "MAX_DEFERRED_KEYS", 12)
    store = IndexStore(spark, str(tmp_path))
    postings_df = spark.range(30_000).selectExpr(
        "id doc_id", "if(id % 2 = 0, 1, id) word_id", "1L tf"
    )
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": False}
    with overridden(spark, no_coalesce_conf), store.transaction() as txn:
        base_df = txn.replace("postings", postings_df)
    key_ranges = base_df.groupBy(F.input_file_name()).agg(
        F.min("word_id"), F.max("word_id")
    )
    key_ranges = collect_sorted_rows(key_ranges, *key_ranges.columns[1:])
    assert key_ranges.count((1, 1)) > 1 and all(
        a[1] <= b[0] for a, b in itertools.pairwise(key_ranges)
    )

    with store.transaction() as txn:
        txn.delete("postings", create_df(spark, "doc_id bigint", [(1,)]))
        for step in range(20):
            changes_df = create_df(spark, "postings", [(step % 15 * 2, 1, step + 2)])
            txn.upsert("postings", changes_df, ["doc_id", "word_id"])
    updated_df = store.open().postings
    assert (
        set(base_df.inputFiles()) <= set(updated_df.inputFiles())
        and updated_df.count() == 29_999
    )
    assert collect_sorted_rows(updated_df.filter("tf > 1"), "tf") == [
        (tf,) for tf in range(7, 22)
    ]
    assert len(store.snapshot().parts["postings"]) <= table_store.MAX_PARTS


def test_compaction_limits_part_count_and_keeps_latest_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_store, "MAX_PARTS", 2)
    table = UpsertTable("t", "key string, value int", ("key",))
    store = TableStore(spark, str(tmp_path), table.schemas)
    for value in range(5):
        with store.transaction() as txn:
            rows = [(None, value), (f"{value % 3}", value)]
            table.upsert(txn, create_df(spark, table.schema, rows))
    assert len(store.snapshot().parts["t"]) <= 2
    assert collect_sorted_rows(table.open(spark, str(tmp_path))) == [
        (None, 4),
        ("0", 3),
        ("1", 4),
        ("2", 2),
    ]


def test_scratch_data_uses_shared_checkpoint_dir(spark):
    assert scratch_path(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir"))
    assert resolve_scratch_root("hdfs:///shared", "yarn") == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        resolve_scratch_root(None, "yarn")
    with pytest.warns(UserWarning, match="shared mount"):
        resolve_scratch_root("file:///scratch", "yarn")


def test_scratch_scope_cleans_up_only_its_own_data(spark):
    unscoped_df = stage(spark.range(3), "lasting")
    with scratch_scope(spark):
        [scoped_file] = run_concurrently(
            spark, lambda: stage(spark.range(1), "passing").inputFiles()[0]
        )
        assert files.exists(spark, scoped_file)
    assert not files.exists(spark, scoped_file) and unscoped_df.count() == 3


def test_overridden_settings_are_restored(spark):
    keys = ["spark.sql.shuffle.partitions", "spark.sql.autoBroadcastJoinThreshold"]
    original_values = [spark.conf.get(key) for key in keys]
    with pytest.raises(OSError), overridden(spark, dict.fromkeys(keys, 3)):
        raise OSError("stopped")
    assert [spark.conf.get(key) for key in keys] == original_values


def test_failed_action_does_not_cancel_concurrent_actions(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
