"""Tests for the corpus pipeline. The credential is synthetic."""

import textwrap
import time

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from gleanery import files
from gleanery.llm import queries
from gleanery.scratch import stage
from tests.llm.corpus import (
    create_documents_df,
    has_extra_columns,
    make_edge_case_rows,
    generate_text,
    get_shuffle_bytes_since,
    get_shuffle_file_sizes,
    read_table_rows,
    get_tokenizer_path,
)


def run_stages(spark, docs_df, data_dir, stages):
    """Return each stage's output rows, asserting that all but packing preserve the schema."""
    results = []
    for name, transform in stages:
        output_df = stage(transform(spark, docs_df, data_dir), name)
        assert output_df.dtypes == docs_df.dtypes or name == "best_fit_packing"
        results.append((docs_df := output_df).collect())
    return results


def test_each_stage_produces_expected_output(spark, data_dir):
    high_quality_ids = {
        doc_id
        for doc_id, quality in read_table_rows(data_dir, "labels", "doc_id", "quality")
        if quality
    }
    texts = [
        text
        for doc_id, text in read_table_rows(data_dir, "documents", "doc_id", "text")
        if doc_id in high_quality_ids
    ]
    a, b, c, d = [text.replace("\n", " ") for text in texts if 1500 < len(text) < 3000][
        :4
    ]
    footer = "This same line stands at the end of two pages."
    rows = [
        (1, f"{a}\n{footer}"),
        (2, f"{b}\n{footer}"),
        (3, "buy$$$ now### " * 60),
        (4, a),
    ]
    rows += [
        (5, f"{b} And a few more words."),
        (6, f"{c} pwd = 'x9!Kq27z' it is."),
        (7, d),
    ]
    rows.append((8, textwrap.fill(d, 400, break_on_hyphens=False)))
    docs_df = create_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )

    *stage_outputs, pieces = run_stages(
        spark, docs_df, data_dir, corpus_pipeline.STAGES
    )
    ids_by_stage = [sorted(row.doc_id for row in output) for output in stage_outputs]
    assert ids_by_stage == [
        [1, 2, 4, 5, 6, 7, 8],
        [1, 2, 6, 7, 8],
        [1, 2, 6, 7],
        [1, 2, 6, 7],
    ]
    final_texts = {row.doc_id: row.text for row in stage_outputs[-1]}
    assert (
        footer in final_texts[1]
        and footer not in final_texts[2]
        and "pwd = '[LITERAL]'" in final_texts[6]
    )
    assert all(
        has_extra_columns(row) and row.n_chars == len(row.text)
        for row in stage_outputs[-1]
    )
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.BYTE_BPE_FILE))
    for doc_id, text in final_texts.items():
        token_bytes = b"".join(
            piece.ids for piece in sorted(pieces) if piece.doc_id == doc_id
        )
        assert tokenizer.decode(np.frombuffer(token_bytes, "<u4")[:-1].tolist()) == text


def test_every_stage_handles_edge_case_rows(spark, data_dir):
    docs_df = create_documents_df(spark, make_edge_case_rows())
    run_stages(spark, docs_df, data_dir, corpus_pipeline.STAGES[:1])
    *stage_outputs, pieces = run_stages(
        spark, docs_df, data_dir, corpus_pipeline.STAGES[1:]
    )
    assert list(map(len, stage_outputs)) == [
        len(make_edge_case_rows()),
        len(set(make_edge_case_rows())),
        len(set(make_edge_case_rows())),
    ]
    assert sum(piece.piece == 0 for piece in pieces) == len(set(make_edge_case_rows()))


def test_intermediate_output_is_deleted_after_next_stage_reads_it(
    spark, data_dir, monkeypatch
):
    input_paths, exists_by_stage = [], []

    def record_stage_input(spark, docs_df, _):
        input_paths.append(docs_df.inputFiles()[0])
        exists_by_stage.append([files.exists(spark, path) for path in input_paths])
        return docs_df.select("doc_id")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("copy", record_stage_input)] * 4)
    result_df = corpus_pipeline.run(spark, data_dir)
    assert result_df.count() == len(read_table_rows(data_dir, "documents", "doc_id"))
    assert exists_by_stage[-1] == [True, False, False, True]


def test_near_duplicate_removal_cleans_up_shuffle_files(spark, data_dir):
    docs_df = create_documents_df(
        spark, [(i, generate_text(i % 9, 80)) for i in range(20)]
    )
    baseline_files = get_shuffle_file_sizes(spark)
    deduplicated_df = corpus_pipeline.remove_near_duplicates(spark, docs_df, data_dir)
    deadline = time.monotonic() + 3
    while (
        get_shuffle_bytes_since(spark, baseline_files) and time.monotonic() < deadline
    ):
        time.sleep(0.1)
    assert get_shuffle_bytes_since(spark, baseline_files) == 0
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == list(range(9))


def test_empty_tables(spark, data_dir, tmp_path):
    for name in ("documents", "labels"):
        empty_df = queries.read_corpus_table(spark, data_dir, name).limit(0)
        empty_df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
