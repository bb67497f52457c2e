import random
from itertools import combinations

import pytest

from gleanery.llm import jaccard_join, queries, shingles
from gleanery.llm.components import connected_components
from gleanery.llm.jaccard_join import drop_near_duplicates, jaccard_components
from gleanery.operators import joins
from gleanery.session import overridden
from tests.llm.corpus import (
    create_documents_df,
    has_extra_columns,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)
from tests.support import assert_rows, create_df


def brute_force_jaccard_clusters(rows, n, threshold_percent):
    word_lists = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))}
        for words in word_lists
    ]
    clusters = [{index} for index in range(len(rows))]
    degrees = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            for member in (merged := clusters[a] | clusters[b]):
                clusters[member] = merged
    cluster_doc_ids = [
        [rows[i][0] for i in cluster if rows[i][0] is not None] for cluster in clusters
    ]
    return [
        (doc_id, len(shingle_set), min(member_ids, default=None), degree)
        for (doc_id, _), shingle_set, member_ids, degree in zip(
            rows, shingle_sets, cluster_doc_ids, degrees
        )
    ]


def apply_random_word_edits(text, rng, n_edits):
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            generate_text(rng.random(), 1)
        ][: rng.randint(0, 1)]
    return " ".join(words)


def make_near_duplicate_corpus():
    """Return rows with large and small clusters, chained edits, a shared passage and short texts."""
    rng = random.Random(4)
    texts = [
        apply_random_word_edits(generate_text("crowd", 120), rng, rng.randint(0, 5))
        for _ in range(150)
    ]
    texts += [
        apply_random_word_edits(
            generate_text(i // 3, 20 + i // 3 * 4), rng, rng.randint(0, 3)
        )
        for i in range(120)
    ]
    texts.append(generate_text("chain", 100))
    for _ in range(30):
        texts.append(apply_random_word_edits(texts[-1], rng, 1))
    texts += [
        f"{generate_text('passage', 80)} {generate_text(rng.random(), n_words)}"
        for n_words in range(40)
    ]
    texts += [" ".join(rng.choices("aAb", k=rng.randint(1, 7))) for _ in range(60)]
    texts += ["É b", "é b", "é\x0bB"]
    rng.shuffle(texts)
    return list(enumerate(texts)) + make_edge_case_rows()


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80), (1, 50)])
def test_components_and_degrees_match_brute_force(spark, monkeypatch, n, percent):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 16)
    monkeypatch.setattr(shingles, "_MERGE_FAN_IN", 3)
    result_df = jaccard_components(
        create_documents_df(spark, make_near_duplicate_corpus()), n, percent / 100
    )
    assert_rows(
        result_df,
        brute_force_jaccard_clusters(make_near_duplicate_corpus(), n, percent),
    )


def test_components_match_brute_force_without_broadcast_joins(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert_rows(
            jaccard_components(
                create_documents_df(spark, make_near_duplicate_corpus())
            ),
            brute_force_jaccard_clusters(make_near_duplicate_corpus(), 5, 80),
        )


def test_similar_documents_query_matches_brute_force(spark, data_dir):
    expected = brute_force_jaccard_clusters(
        read_table_rows(data_dir, "documents", "doc_id", "text"), 3, 90
    )
    assert_rows(queries.similar_documents(spark, data_dir), expected)


def test_keeps_one_row_per_cluster_with_inclusive_threshold(spark):
    rows = [
        (3, "a b c d e"),
        (2, "a b c d"),
        (2, "a b c d"),
        (None, "A b c d"),
        (4, "a b c"),
    ]
    rows += [(5, None), (6, None), (7, ""), (7, ""), (None, "x"), (None, "X")]
    deduplicated_rows = drop_near_duplicates(
        create_documents_df(spark, rows), n=1, threshold=0.8
    ).collect()
    assert sorted(row.doc_id or 0 for row in deduplicated_rows) == [0, 2, 4, 5, 6, 7, 7]
    assert all(map(has_extra_columns, deduplicated_rows))


def test_empty_table(spark):
    assert jaccard_components(create_documents_df(spark, [])).count() == 0


def test_connected_components_contracts_graph_too_large_for_one_task(spark):
    edges = [(node, node + 3) for node in range(150)]
    roots = dict(
        connected_components(
            create_df(spark, "src bigint, dst bigint", edges), 30
        ).collect()
    )
    assert len(roots) == 153 and len(set(roots.values())) == 3
    assert all(roots[src] == roots[dst] for src, dst in edges)
