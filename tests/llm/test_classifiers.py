"""Tests for the quality and toxicity classifiers. Insults are synthetic and target no one."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gleanery.llm import queries, string_kernel
from gleanery.llm.quality import fit_quality, score_quality
from gleanery.llm.rule_ensemble import evaluate_rule, fit_rule_ensemble
from gleanery.llm.text_statistics import statistics_of
from gleanery.llm.toxicity import fit_toxicity, score_toxicity
from gleanery.llm.training import sigmoid
from tests.llm.corpus import (
    create_documents_df,
    has_extra_columns,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)
from tests.support import assert_rows, create_df

LABELS_SCHEMA = "doc_id bigint, label int"
CLASSIFIERS = [(fit_quality, score_quality), (fit_toxicity, score_toxicity)]


@pytest.mark.parametrize(
    "query, column, accuracy",
    [
        (queries.quality_scores, "quality", 0.98),
        (queries.toxicity_scores, "toxic", 0.93),
    ],
)
def test_held_out_accuracy_without_label_leakage(
    spark, data_dir, tmp_path, query, column, accuracy
):
    labels = dict(read_table_rows(data_dir, "labels", "doc_id", column))
    scores = query(spark, data_dir).collect()
    held_out = {
        row.doc_id: row.predicted
        for row in scores
        if row.held_out and row.doc_id in labels
    }
    assert (
        np.mean([labels[doc_id] == predicted for doc_id, predicted in held_out.items()])
        >= accuracy
    )

    flipped_labels = [
        (doc_id, 1 - label if doc_id in held_out else label)
        for doc_id, label in labels.items()
    ]
    flipped_labels = create_df(spark, f"doc_id bigint, {column} int", flipped_labels)
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = queries.read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text"
    )
    docs_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    rerun_scores = {
        row.doc_id: row.score for row in query(spark, str(tmp_path)).collect()
    }
    assert rerun_scores == pytest.approx(
        {row.doc_id: row.score for row in scores}, abs=1e-9
    )


@pytest.mark.parametrize("fit, score", CLASSIFIERS)
def test_handles_edge_case_rows_and_labels(spark, fit, score):
    docs_df = create_documents_df(spark, make_edge_case_rows()).withColumn(
        "score", F.lit("replaced")
    )
    labels = [(9000 + i, i % 2) for i in range(7)] + [
        (9050, 0),
        (9050, 1),
        (None, 1),
        (9001, None),
    ]
    model = fit(docs_df, create_df(spark, LABELS_SCHEMA, labels))
    scored_rows = score(docs_df, model).collect()
    assert len(scored_rows) == len(make_edge_case_rows()) and all(
        map(has_extra_columns, scored_rows)
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    assert len({row.score for row in scored_rows if not row.text}) == 1
    assert score(create_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize("fit, score", CLASSIFIERS)
def test_fits_with_single_class_or_empty_labels(spark, fit, score):
    docs_df = create_documents_df(spark, [(1, "one text"), (2, "another text")])
    for label in (0, 1):
        model = fit(docs_df, create_df(spark, LABELS_SCHEMA, [(1, label), (2, label)]))
        assert_rows(score(docs_df, model).select("predicted"), [(label,)] * 2)
    assert (
        len(score(docs_df, fit(docs_df, create_df(spark, LABELS_SCHEMA, []))).collect())
        == 2
    )


def test_rule_ensemble_learns_conjunction_and_spark_scores_match_numpy(spark):
    features = dict(zip("abc", np.random.default_rng(11).random((3, 2000))))
    labels = (features["a"] > 0.3) & (features["b"] <= 0.6)
    model = fit_rule_ensemble(
        {name: values[:1500] for name, values in features.items()}, labels[:1500] * 1.0
    )
    log_odds = model.intercept + sum(
        weight * evaluate_rule(rule, features) for rule, weight in model.weights.items()
    )
    assert (
        np.mean((log_odds > 0)[1500:] == labels[1500:]) > 0.99
        and len(model.weights) < 60
    )
    scores_df = spark.createDataFrame(pa.table(features)).select(
        model.score(F.struct(*"abc"))
    )
    assert [row[0] for row in scores_df.collect()] == pytest.approx(sigmoid(log_odds))


def test_statistics_for_short_and_empty_texts():
    stats, empty_stats = statistics_of(
        pa.array(["Go go go.\n\n| 12\n| 12", ""])
    ).to_pylist()
    expected = {
        "n_words": 7,
        "distinct_word_share": 5 / 7,
        "letterless_word_share": 4 / 7,
    }
    expected |= {
        "repeated_line_share": 1 / 3,
        "finished_line_share": 1 / 3,
        "digit_share": 0.2,
    }
    assert {name: stats[name] for name in expected} == pytest.approx(expected)
    assert not any(empty_stats.values())


def test_subsequence_kernel_matches_brute_force():
    def extract_features(word):
        counts, padded = Counter(), f" {word} "
        for indices in combinations(range(len(padded)), string_kernel.ORDER):
            gaps = indices[-1] - indices[0] + 1 - string_kernel.ORDER
            if gaps <= string_kernel.MAX_GAPS:
                counts["".join(padded[i] for i in indices)] += string_kernel.DECAY**gaps
        return {
            gram: weight / np.linalg.norm(list(counts.values()))
            for gram, weight in counts.items()
        }

    def compute_kernel(left, right):
        return sum(
            weight * extract_features(right).get(gram, 0)
            for gram, weight in extract_features(left).items()
        )

    words = ["a", "aaaa", "banana", "bananna", "nabé", "zzz", "日本"]
    expected = [
        [compute_kernel(word, landmark) for landmark in words[:5]] for word in words
    ]
    actual = string_kernel.SubsequenceKernel(words[:5]).matrix(pa.array(words))
    assert np.allclose(actual, expected, atol=1e-6)


def test_detects_obfuscated_insults_at_any_position(spark):
    rng = random.Random(12)
    insults = ["idiot", "stupid", "worthless"]
    insertions = [rng.choice(insults) * (i % 3 == 0) for i in range(300)]
    sentences = [
        f"{generate_text(i, 5)} {insertion} {generate_text(-i, 4)}."
        for i, insertion in enumerate(insertions)
    ]
    labels_df = create_df(
        spark, LABELS_SCHEMA, [(i, int(i % 3 == 0)) for i in range(300)]
    )
    model = fit_toxicity(
        create_documents_df(spark, list(enumerate(sentences))), labels_df
    )

    obfuscated_insults = [
        "IDIOT",
        "i.d.i.o.t",
        "i d i o t!",
        "idxiot",
        "stuupid",
        "stu-pid",
        "worthlss",
    ]
    toxic_texts = [
        f"{generate_text(insult, 6)} {insult} {generate_text(0, 3)}"
        for insult in obfuscated_insults
    ] + [f"{generate_text(1, 20_000)} idiot"]
    clean_texts = [
        generate_text(1, 20_000),
        "a studio with an idiom",
        "",
        "worth a lesson",
    ]
    scored_rows = score_toxicity(
        create_documents_df(spark, list(enumerate(toxic_texts + clean_texts))), model
    ).collect()
    assert [row.predicted for row in scored_rows] == [1] * len(toxic_texts) + [0] * len(
        clean_texts
    )
