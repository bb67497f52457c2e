"""Tests for the CLI commands. The credential, email address and insult are synthetic."""

import textwrap

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from gleanery.llm import queries
from gleanery.llm.commands import main
from tests.llm.corpus import generate_text, get_tokenizer_path


@pytest.fixture
def write(spark, tmp_path):
    def write_table(name, **columns):
        pq.write_table(pa.table(columns), tmp_path / name)
        return str(tmp_path / name)

    return write_table


def read_published_rows(output_dir, *columns):
    return sorted(
        zip(
            *pq.read_table(f"{output_dir}/v000001").select(columns).to_pydict().values()
        )
    )


def test_saved_models_score_new_documents(write, tmp_path):
    toxic_labels = [i % 2 for i in range(120)]
    texts = [
        (
            f"{generate_text(i, 5)} idiot $$$"
            if toxic_labels[i]
            else f"{generate_text(i, 30)}."
        )
        for i in range(120)
    ]
    train_path = write("known", doc_id=range(120), text=texts)
    labels_path = write(
        "labels",
        doc_id=range(120),
        toxic=toxic_labels,
        good=[1 - label for label in toxic_labels],
    )
    new_docs_path = write(
        "new",
        doc_id=[1, 2],
        text=[f"{generate_text('a', 30)}.", f"{generate_text('b', 5)} idiot $$$"],
    )

    main(
        [
            "fit-quality",
            train_path,
            labels_path,
            f"{tmp_path}/rules",
            "--label-column=good",
        ]
    )
    main(["filter-quality", new_docs_path, f"{tmp_path}/rules", f"{tmp_path}/good"])
    assert read_published_rows(tmp_path / "good", "doc_id") == [(1,)]
    main(["fit-toxicity", train_path, labels_path, f"{tmp_path}/model"])
    main(["score-toxicity", new_docs_path, f"{tmp_path}/model", f"{tmp_path}/scored"])
    assert read_published_rows(tmp_path / "scored", "doc_id", "predicted") == [
        (1, 0),
        (2, 1),
    ]


def test_text_commands_can_be_chained(write, tmp_path):
    body = generate_text(1, 80)
    sentencepiece_path = get_tokenizer_path(queries.SENTENCEPIECE_FILE)
    texts = [
        f"{body}\nHome",
        f"{body} and more",
        "Home\nann@mail.example has pwd='x9!Kq27'",
    ]
    texts.append(textwrap.fill(body, 200))
    source_path = write("raw", doc_id=[1, 2, 3, 4], text=texts, spans=list("abcd"))
    steps = [
        ["dedup-lines"],
        ["dedup-documents"],
        ["redact-secrets"],
        ["redact-personal-data"],
    ]
    for command, *args in [
        *steps,
        ["encode", sentencepiece_path],
        ["decode", sentencepiece_path],
    ]:
        main([command, source_path, *args, source_path := f"{tmp_path}/{command}"])
    expected = [
        (1, f"{body}\nHome", "a"),
        (2, "", "b"),
        (3, "[EMAIL] has pwd='[LITERAL]'", "c"),
    ]
    assert read_published_rows(source_path, "doc_id", "text", "spans") == expected

    bpe_path = get_tokenizer_path(queries.BYTE_BPE_FILE)
    main(["pack", source_path, bpe_path, "50256", f"{tmp_path}/packed"])
    [(token_ids, doc_ids)] = read_published_rows(tmp_path / "packed", "ids", "doc_ids")
    decoded_text = Tokenizer.from_file(bpe_path).decode(
        np.frombuffer(token_ids, "<u4").tolist()
    )
    assert decoded_text == "".join(
        row[1] for doc_id in doc_ids for row in expected if row[0] == doc_id
    )
    assert sorted(doc_ids) == [1, 2, 3]


@pytest.mark.parametrize("options", [[], ["--exact"]])
def test_search_returns_top_k_by_inner_product(write, tmp_path, options):
    vectors_path = write(
        "vectors", vec_id=[1, 2, 3], embedding=[[1.0, 0.0], [0.0, 1.0], [2.0, 1.0]]
    )
    queries_path = write("asked", vec_id=[9], embedding=[[1.0, 0.5]])
    main(["search", vectors_path, queries_path, f"{tmp_path}/hits", "--k=2", *options])
    assert read_published_rows(tmp_path / "hits", "rank", "vec_id", "score") == [
        (1, 3, 2.5),
        (2, 1, 1.0),
    ]
