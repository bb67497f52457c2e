import random
import struct

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from gleanery.llm import queries
from gleanery.llm.piece_codec import decode_pieces, encode_pieces
from gleanery.llm.piece_lattice import segment_words
from gleanery.llm.piece_model import PieceModel
from tests.llm.corpus import (
    create_documents_df,
    has_extra_columns,
    make_edge_case_rows,
    read_table_rows,
    get_tokenizer_path,
)
from tests.support import create_df


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(get_tokenizer_path(queries.SENTENCEPIECE_FILE))


def generate_random_piece_texts(model, n_texts):
    rng = random.Random(6)
    pieces = model.pieces["piece"].to_pylist()
    pools = [
        pieces,
        pieces[:2000],
        [" ", "  ", "\n", "\r", "a", "=", "-", "\0", "▁", "𝔘", "<s>"],
    ]
    texts = [
        "".join(rng.choices(pools[i % 3], k=rng.randint(1, 30))) for i in range(n_texts)
    ]
    return list(
        enumerate(
            texts + [symbol * length for symbol in " -a" for length in range(1, 70)]
        )
    )


def assert_matches_sentencepiece(encoded_df, input_rows, model):
    processor = SentencePieceProcessor(model_proto=model.source)
    decoded_rows = encoded_df.withColumn("back", decode_pieces("ids", model)).collect()
    assert sorted(str(row[:2]) for row in decoded_rows) == sorted(map(str, input_rows))
    for row in decoded_rows:
        assert row.ids == processor.encode(row.text or ""), row.text[:200]
        assert row.back == (row.text or "").replace("▁", " ") and has_extra_columns(row)


def write_unigram_model(path, scores):
    """Write a unigram model protobuf with byte fallback and no normalization."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def serialize_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    pieces = [
        serialize_piece("<unk>", 0, 2),
        *(serialize_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)),
    ]
    pieces += [serialize_piece(text, score, 1) for text, score in scores.items()]
    specs = encode_field(2, b"\x18\x01\x98\x02\x01") + encode_field(
        3, encode_field(1, b"identity") + b"\x20\x00"
    )
    path.write_bytes(b"".join(pieces) + specs)
    return str(path)


@pytest.mark.parametrize("broadcast_bytes", [1 << 24, 5000])
def test_token_ids_match_sentencepiece_and_round_trip(spark, model, broadcast_bytes):
    rows = generate_random_piece_texts(model, 900) + make_edge_case_rows()
    docs_df = create_documents_df(spark, rows).withColumn("ids", F.lit("replaced"))
    assert_matches_sentencepiece(
        encode_pieces(docs_df, model, broadcast_bytes), rows, model
    )


def test_unigram_model_selects_highest_scoring_segmentation(spark, tmp_path):
    rng = random.Random(7)
    pieces = ["".join(rng.choices("abc▁", k=rng.randint(1, 4))) for _ in range(120)]
    scores = {piece: -rng.randint(4, 40) / 4 for piece in [*"abc▁", *pieces]}
    unigram_model = PieceModel.load(
        write_unigram_model(tmp_path / "unigram.model", scores)
    )
    rows = [(i, "".join(rng.choices("aabbcc é", k=i))) for i in range(100)]
    assert not unigram_model.by_merges
    assert_matches_sentencepiece(
        encode_pieces(create_documents_df(spark, rows), unigram_model),
        rows,
        unigram_model,
    )


def test_lattice_plan_has_no_python_udf_or_edge_shuffle(spark, model):
    words_df = create_df(spark, "word string", [(" lattice",)]).repartition(2, "word")
    plan = (
        segment_words(words_df, model)._jdf.queryExecution().executedPlan().toString()
    )
    assert plan.count("Exchange hashpartitioning") == 1 and "Python" not in plan


def test_decoding_skips_null_special_and_out_of_range_ids(spark, model):
    rows = [
        (None,),
        ([],),
        ([1, 264, None, -5, 0, 99_999, 2],),
        ([model.first_byte_id + 255],),
    ]
    decoded_rows = (
        create_df(spark, "ids array<int>", rows)
        .select(decode_pieces("ids", model))
        .collect()
    )
    assert [row[0] for row in decoded_rows] == ["", "", "a", "�"]


def test_sentencepiece_ids_query_matches_reference(spark, data_dir, model):
    texts = dict(read_table_rows(data_dir, "documents", "doc_id", "text"))
    processor = SentencePieceProcessor(model_proto=model.source)
    encoded_rows = queries.sentencepiece_ids(spark, data_dir).collect()
    assert {row.doc_id: row.ids for row in encoded_rows} == {
        doc_id: processor.encode(text) for doc_id, text in texts.items()
    }
    assert all(row.round_trip for row in encoded_rows)


def test_empty_table(spark, model):
    assert encode_pieces(create_documents_df(spark, []), model).collect() == []
