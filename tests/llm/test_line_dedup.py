import math
import random
from concurrent.futures import ThreadPoolExecutor, wait

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gleanery.llm import line_dedup
from gleanery.llm.edit_distance import pairs_within_edit_distance, within_edit_distance
from gleanery.llm.line_dedup import dedup_lines
from gleanery.llm.segment_index import EditThreshold, SegmentIndex
from gleanery.operators import joins
from gleanery.session import overridden
from tests.llm.corpus import (
    create_documents_df,
    has_extra_columns,
    make_edge_case_rows,
    generate_text,
    get_shuffle_bytes_since,
    get_shuffle_file_sizes,
)
from tests.support import assert_rows

RESULT_COLUMNS = ("doc_id", "text", "n_exact_lines", "n_near_lines")


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        diagonal, row[0] = row[0], i
        for j, b in enumerate(right, 1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (a != b)
            )
    return row[-1]


def apply_random_char_edits(line, rng, n_edits, alphabet="abé😀 "):
    for _ in range(n_edits):
        position, (n_deleted, n_inserted) = rng.randint(0, len(line)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        line = (
            line[:position]
            + rng.choice(alphabet) * n_inserted
            + line[position + n_deleted :]
        )
    return line


def brute_force_line_dedup(rows, max_edits, chars_per_edit):
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        retained_lines, n_exact, n_near = [], 0, 0
        for line in text.split("\n"):
            edit_limits = {
                other: min(max_edits, min(len(other), len(line)) // chars_per_edit)
                for other in seen
            }
            if not line.strip():
                retained_lines.append(line)
                continue
            if line in seen:
                n_exact += 1
            elif any(
                within_edit_distance(line, other, limit)
                for other, limit in edit_limits.items()
            ):
                n_near += 1
            else:
                retained_lines.append(line)
            seen.add(line)
        result.append((doc_id, "\n".join(retained_lines), n_exact, n_near))
    return result


@given(st.text("abc", max_size=40), st.randoms(), st.integers(0, 7), st.integers(0, 5))
@settings(max_examples=1000, deadline=None, database=None)
def test_banded_edit_distance_matches_full_levenshtein(line, rng, n_edits, limit):
    edited_line = apply_random_char_edits(line, rng, n_edits, "abc")
    assert within_edit_distance(line, edited_line, limit) == (
        levenshtein(line, edited_line) <= limit
    )


def test_batched_edit_distance_matches_full_levenshtein():
    rng, texts = random.Random(3), []
    for _ in range(3000):
        line = "".join(rng.choices("a😀 "[: rng.randint(1, 3)], k=rng.randint(0, 30)))
        texts += [line, apply_random_char_edits(line, rng, rng.randint(0, 12))]
    pairs = np.arange(6000).reshape(-1, 2)
    limits = np.array(rng.choices(range(9), k=3000))
    expected = [levenshtein(texts[a], texts[b]) for a, b in pairs] <= limits
    for batch in [slice(None), *np.array_split(np.arange(3000), 550)]:
        assert (
            pairs_within_edit_distance(texts, pairs[batch], limits[batch])
            == expected[batch]
        ).all()


@pytest.mark.parametrize(
    "max_edits, chars_per_edit, broadcast_bytes",
    [(3, 20, 1 << 24), (4, 6, 1 << 24), (3, 20, 0)],
)
def test_dedup_lines_matches_brute_force(
    spark, monkeypatch, max_edits, chars_per_edit, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(line_dedup, "BLOCK_LINES", 25)
    rng = random.Random(5)
    base_lines = [generate_text(seed, 40)[: rng.randint(3, 110)] for seed in range(250)]
    base_lines += [generate_text("crowd", 14)] * 125 + ["", " "] * 10
    lines = [
        apply_random_char_edits(rng.choice(base_lines), rng, rng.randint(0, 3))
        for _ in range(900)
    ]
    rows = [(i, "\n".join(lines[i::150])) for i in range(150)]
    expected = brute_force_line_dedup(rows, max_edits, chars_per_edit)
    assert sum(row[3] for row in expected) > 100
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        result_df = dedup_lines(
            create_documents_df(spark, rows[::-1]), max_edits, chars_per_edit
        )
        assert_rows(result_df.select(*RESULT_COLUMNS), expected)


@pytest.mark.parametrize("block_characters", [1 << 25, 4000])
def test_edit_threshold_scales_with_paragraph_length(
    spark, monkeypatch, block_characters
):
    monkeypatch.setattr(line_dedup, "BLOCK_CHARACTERS", block_characters)
    rng, rows = random.Random(7), []
    # Generate synthetic paragraphs with random word substitutions.
    for doc_id in range(200):
        words = generate_text(doc_id % 40, 30 + doc_id % 40 * 5).split()
        for position in rng.sample(range(len(words)), rng.randint(1, len(words) // 15)):
            words[position] = generate_text(rng.random(), 1)
        rows.append((doc_id, " ".join(words)))
    expected = brute_force_line_dedup(rows, math.inf, 20)
    assert 60 < sum(row[3] for row in expected) < 160
    assert_rows(
        dedup_lines(create_documents_df(spark, rows[::-1])).select(*RESULT_COLUMNS),
        expected,
    )


@pytest.mark.parametrize("chars_per_edit", [2, 6, 20])
def test_segment_index_finds_all_near_duplicates_within_threshold(chars_per_edit):
    rng = random.Random(chars_per_edit)
    # Generate synthetic lines, some periodic, with edit counts close to their threshold.
    for seed in range(600):
        length = rng.randint(chars_per_edit, 15 * chars_per_edit)
        line = (generate_text(seed, rng.choice([1, 3, 100])) * length)[:length]
        edited_line = apply_random_char_edits(
            line, rng, length // chars_per_edit + rng.randint(-1, 1)
        )
        index = SegmentIndex(pa.array([line]), EditThreshold(chars_per_edit))
        expected = within_edit_distance(
            line, edited_line, min(length, len(edited_line)) // chars_per_edit
        )
        assert index.near(pa.array([edited_line] * 2), np.array([0, 1])).tolist() == [
            False,
            expected,
        ]


def test_shuffle_disk_usage_is_bounded_when_lines_probe_many_blocks(spark, monkeypatch):
    n_lines = 1000
    length = 600
    rng = random.Random(11)
    monkeypatch.setattr(line_dedup, "BLOCK_CHARACTERS", n_lines * length // 10)
    # Use synthetic lines of equal length so each probes every block, plus some near duplicates.
    rows = [(doc_id, generate_text(doc_id, 200)[:length]) for doc_id in range(n_lines)]
    near_duplicates = [
        (n_lines + doc_id, "#" + apply_random_char_edits(line, rng, 20))
        for doc_id, line in rows[:50]
    ]
    docs_df = create_documents_df(spark, near_duplicates + rows).coalesce(1)
    baseline_files = get_shuffle_file_sizes(spark)
    peak_bytes = 0
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(dedup_lines, docs_df)
        while wait([future], 0.02).not_done:
            peak_bytes = max(peak_bytes, get_shuffle_bytes_since(spark, baseline_files))
    assert 0 < peak_bytes < 2 * n_lines * length
    expected = [(*row, 0, 0) for row in rows] + [
        (doc_id, "", 0, 1) for doc_id, _ in near_duplicates
    ]
    assert_rows(future.result().select(*RESULT_COLUMNS), expected)


def test_near_duplicate_ordering_with_null_duplicate_and_negative_ids(spark):
    a, b, c = (generate_text(seed, 30) for seed in "abc")
    rows = [
        (None, a),
        (-5, f"{a}!\n{b}"),
        (3, f"{b}!"),
        (3, f"{b}!"),
        (7, c),
        (7, f"{c}!"),
    ]
    docs_df = create_documents_df(spark, rows)
    lowest_hash_text = (
        docs_df.filter("doc_id = 7")
        .selectExpr("min_by(text, xxhash64(doc_id, text))")
        .first()[0]
    )
    expected = [
        (None, a, 0, 0),
        (-5, b, 0, 1),
        (7, lowest_hash_text, 0, 0),
        (7, "", 0, 1),
    ]
    assert_rows(
        dedup_lines(docs_df).select(*RESULT_COLUMNS), expected + [(3, "", 0, 1)] * 2
    )


def test_preserves_edge_case_rows_and_compares_long_lines_in_full(spark):
    long_line = generate_text("long", 40_000)
    candidate_rows = [
        (9100, f"?{long_line[1:-1]}!\nkept"),
        (9101, f"{long_line} and more"),
        (9102, "solo"),
    ]
    n_edits_above_threshold = len(long_line) // 20 + 1
    candidate_rows.append(
        (9103, long_line[:-n_edits_above_threshold] + "#" * n_edits_above_threshold)
    )
    result_df = dedup_lines(
        create_documents_df(spark, make_edge_case_rows() + candidate_rows).selectExpr(
            "*", "'x' n_near_lines"
        )
    )
    expected_candidates = [
        (9100, "kept", 0, 1),
        (9101, "", 0, 1),
        (9102, "", 1, 0),
        (*candidate_rows[3], 0, 0),
    ]
    assert_rows(
        result_df.select(*RESULT_COLUMNS),
        [(*row, 0, 0) for row in make_edge_case_rows()] + expected_candidates,
    )
    assert has_extra_columns(result_df.first())


def test_deduplicates_document_with_many_lines_in_linear_time(spark):
    result_df = dedup_lines(
        create_documents_df(spark, [(1, "the very same line\n" * 400_000)])
    )
    assert_rows(
        result_df.select(*RESULT_COLUMNS), [(1, "the very same line\n", 399_999, 0)]
    )


def test_empty_table(spark):
    assert dedup_lines(create_documents_df(spark, [])).count() == 0
