"""Tests for text operator memory usage in Python workers, which run outside the executor heap."""

import mmap
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gleanery.llm import (
    jaccard_join,
    packing,
    queries,
    secret_scan,
    shingles,
    text_statistics,
)
from gleanery.llm.batches import SLICE_BYTES, map_texts, slices
from gleanery.session import overridden
from tests.llm.corpus import create_documents_df

N_TEXTS = 160
TEXT_BYTES = 100_000
BATCH_BYTES = SLICE_BYTES + 2 * TEXT_BYTES


@pytest.fixture(autouse=True)
def large_batches_by_default(spark):
    with overridden(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": 64 << 20}):
        yield


@pytest.fixture
def long_texts(spark):
    """Return a single partition of texts that fit in one Arrow batch but span several slices."""
    text = F.repeat(F.lit(" " + "a" * 99), TEXT_BYTES // 100)
    return spark.range(0, N_TEXTS, 1, 1).select(
        F.col("id").alias("doc_id"), text.alias("text")
    )


def with_batch_size_limit(function):
    max_bytes = BATCH_BYTES

    def wrapper(texts, *args):
        if texts.get_total_buffer_size() > max_bytes:
            raise MemoryError(f"a batch of {texts.get_total_buffer_size()} bytes")
        return function(texts, *args)

    return wrapper


def get_rss_bytes():
    return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE


def test_redaction_uses_one_python_worker_per_task(spark, capsys):
    secret_scan.redact_secrets(create_documents_df(spark, [(1, "some text")])).explain()
    assert capsys.readouterr().out.count("EvalPython") == 1


def test_packing_limits_batch_size(spark, long_texts, monkeypatch):
    monkeypatch.setattr(packing, "slices", with_batch_size_limit(slices))
    original_conf = spark.conf.getAll
    assert (
        queries.pack_training_documents(long_texts).filter("piece = 0").count()
        == N_TEXTS
    )
    assert spark.conf.getAll == original_conf


def test_jaccard_join_limits_batch_size(spark, long_texts, monkeypatch):
    guarded_shingle_sets = with_batch_size_limit(shingles.shingle_sets)
    for module in (shingles, jaccard_join):
        monkeypatch.setattr(module, "shingle_sets", guarded_shingle_sets)
    original_conf = spark.conf.getAll
    assert (
        jaccard_join.jaccard_components(long_texts).filter("component_id = 0").count()
        == N_TEXTS
    )
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    ("apply", "module", "name"),
    [
        (corpus_pipeline.filter_quality, text_statistics, "statistics_of"),
        (corpus_pipeline.mask_secrets, secret_scan, "_findings_of"),
    ],
)
def test_stage_limits_batch_size_when_caller_writes_output(
    spark, data_dir, long_texts, monkeypatch, apply, module, name
):
    monkeypatch.setattr(module, name, with_batch_size_limit(getattr(module, name)))
    apply(spark, long_texts, data_dir).write.format("noop").mode("append").save()


def test_pipeline_run_limits_batch_size_for_every_stage(
    spark, long_texts, tmp_path, monkeypatch
):
    def get_batch_sizes(texts):
        return pa.array([texts.get_total_buffer_size()] * len(texts))

    def measure_batches(spark, docs_df, _):
        return docs_df.select(map_texts(get_batch_sizes, "bigint").alias("n_bytes"))

    long_texts.write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("measure", measure_batches)])
    sizes = [row.n_bytes for row in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    assert len(sizes) == N_TEXTS and max(sizes) <= BATCH_BYTES


def test_freed_numpy_memory_is_released_to_os_after_last_slice():
    for _ in slices(pa.array(["some text"])):
        arrays = [np.ones(1 << 16, np.uint8) for _ in range(1024)]
        # Keep some arrays alive to fragment the heap so it cannot shrink automatically.
        arrays = arrays[63::64]
        rss_before = get_rss_bytes()
    assert rss_before - get_rss_bytes() > 40 << 20
