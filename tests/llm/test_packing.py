import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gleanery.llm import queries
from gleanery.llm.byte_bpe import BatchEncoder
from gleanery.llm.packing import assemble_sequences, pack_documents
from gleanery.llm.packing_plan import count_sequences, plan_sequences
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    get_tokenizer_path,
)

TEXT_FRAGMENTS = [
    *"ab1 .\n\t\r\x0b\x1c\x85\xa0 　é日😀",
    "  ",
    "'s",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path(queries.BYTE_BPE_FILE))


def expected_pieces(tokenizer, rows, capacity):
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        end_offsets = range(len(token_ids), 0, -capacity)[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *end_offsets], end_offsets)):
            yield doc_id, piece_index, start, end - start, token_ids[
                start:end
            ].tobytes()


def best_fit_decreasing(lengths, capacity):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        if candidates := [
            remaining for remaining in remaining_capacities if remaining >= length
        ]:
            remaining_capacities.remove(min(candidates))
        remaining_capacities.append(min(candidates, default=capacity) - length)
    return len(remaining_capacities)


def assert_tightly_packed(pieces, capacity):
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for placements in sequences.values():
        offsets, lengths = zip(*sorted(placements))
        assert list(offsets) == list(accumulate(lengths[:-1], initial=0))
        assert sum(lengths) <= capacity
    assert len(sequences) <= best_fit_decreasing(
        [piece.length for piece in pieces], capacity
    )


@pytest.mark.parametrize("name", [queries.BYTE_BPE_FILE, "word_bpe_49k.json"])
def test_batch_encoder_matches_reference_tokenizer(name):
    tokenizer_json = Path(get_tokenizer_path(name)).read_text()
    encoder = BatchEncoder(tokenizer_json)
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)

    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join)
        )
    )
    @settings(max_examples=300, deadline=None, database=None)
    def assert_encodings_match(texts):
        encoded = encoder.encode(pa.array(["", *texts])).to_pylist()[1:]
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert [
            np.frombuffer(token_ids, "<u4").tolist() for token_ids in encoded
        ] == expected

    assert_encodings_match()


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 9)))
@settings(deadline=None, database=None)
def test_plan_packs_every_piece_and_is_no_worse_than_best_fit(histogram):
    patterns = plan_sequences(histogram, 40)
    packed_lengths = [
        length for lengths, repeats in patterns for length in lengths * repeats
    ]
    assert Counter(packed_lengths) == histogram and all(
        sum(pattern.lengths) <= 40 for pattern in patterns
    )
    assert count_sequences(patterns) <= best_fit_decreasing(packed_lengths, 40)


@pytest.mark.parametrize("lengths", [[40, 30, 30], [31, 23, 23, 23]])
def test_packing_pairs_and_triples_outperforms_best_fit(lengths):
    histogram = {length: count * 10**12 for length, count in Counter(lengths).items()}
    assert count_sequences(plan_sequences(histogram, 100)) == 10**12
    assert best_fit_decreasing(lengths * 12, 100) > 12


def test_packs_edge_case_rows_and_skewed_lengths(spark, tokenizer):
    rows = make_edge_case_rows() + [(i, generate_text(i, i)) for i in range(120)]
    rows += [(i, "a b") for i in range(200, 290)]
    rows += [(300, " a" * 63), (301, " a" * 64), (302, " a" * 127)]
    packed_df = pack_documents(
        create_documents_df(spark, rows),
        get_tokenizer_path(queries.BYTE_BPE_FILE),
        64,
        2,
    )
    pieces = packed_df.collect()
    assert Counter(piece[:5] for piece in pieces) == Counter(
        expected_pieces(tokenizer, rows, 64)
    )
    assert_tightly_packed(pieces, 64)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[piece.sequence_id][4 * piece.offset :].startswith(piece.ids)
        for piece in pieces
    )


def test_packed_pieces_query_matches_reference(spark, data_dir, tokenizer):
    pieces = queries.packed_pieces(spark, data_dir).collect()
    expected = expected_pieces(
        tokenizer, read_table_rows(data_dir, "documents", "doc_id", "text"), 1024
    )
    assert sorted(piece[:5] for piece in pieces) == sorted(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    )
    assert_tightly_packed(pieces, 1024)


def test_empty_table(spark):
    assert queries.pack_training_documents(create_documents_df(spark, [])).count() == 0
