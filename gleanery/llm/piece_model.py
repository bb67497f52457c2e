"""Load a SentencePiece model as a piece table and pre-tokenize texts into independent words."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from gleanery.llm.batches import EncodedWords, to_binary_array, as_byte_buffer

SPACE_MARK = "▁"
# Not part of any piece, so it separates a word from the space SentencePiece prepends to each text.
_ESCAPE_CHARACTER = "\0"
_COLUMN_TYPES = {
    "piece": pa.string(),
    "id": pa.int32(),
    "score": pa.float32(),
    "split": pa.int32(),
    "absorbed": pa.list_(pa.float32()),
}


@dataclass(frozen=True)
class PieceModel:
    """Model data for encoding and decoding. Its size depends only on the vocabulary.

    ``pieces`` has the columns ``piece`` (with plain spaces), ``id`` and ``score``. In a BPE model
    (``by_merges``), scores are merge priorities and two more columns record the piece's merge
    history: ``split`` is the length of the left part of its final merge, and ``absorbed[k]`` is
    the priority at which its last ``k + 1`` characters, as a piece, merge with the preceding part.
    """

    source: bytes
    by_merges: bool
    pieces: pa.Table
    spellings: pa.Array
    first_byte_id: int
    joinable: np.ndarray

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a unigram or BPE model. It must use byte fallback and no text normalisation."""
        model_proto = Path(path).read_bytes()
        processor = SentencePieceProcessor(model_proto=model_proto)
        first_byte_id = processor.piece_to_id("<0x00>")
        preserves_text = processor.normalize("Ａ  b\n ") == " Ａ  b\n ".replace(
            " ", SPACE_MARK
        )
        if not (processor.is_byte(first_byte_id) and preserves_text):
            raise ValueError(
                "the model must fall back to bytes and leave texts unchanged"
            )

        token_bytes, scores = [], {}
        for piece_id in range(processor.vocab_size()):
            piece = processor.id_to_piece(piece_id).replace(SPACE_MARK, " ")
            if processor.is_byte(piece_id):
                token_bytes.append(bytes([piece_id - first_byte_id]))
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                token_bytes.append(b"")
            else:
                token_bytes.append(piece.encode())
                scores[piece] = processor.get_score(piece_id), piece_id

        is_bpe = all(score.is_integer() for score, _ in scores.values())
        rows = [
            {"piece": piece, "id": piece_id, "score": score, **merge_history}
            for piece, (score, piece_id) in scores.items()
            if (merge_history := _trace_bpe_merges(piece, scores) if is_bpe else {})
            is not None
        ]
        schema = pa.schema({name: _COLUMN_TYPES[name] for name in rows[0]})
        table = pa.Table.from_pylist(rows, schema)
        joinable = _joinable_byte_pairs(scores)
        return cls(
            model_proto, is_bpe, table, pa.array(token_bytes), first_byte_id, joinable
        )

    def split(self, texts: pa.Array) -> EncodedWords:
        """Prepend a space to each non-empty text and split at boundaries no piece can span."""
        prefixed = pc.binary_join_element_wise(
            "", pc.replace_substring(texts, SPACE_MARK, " "), " "
        )
        data, offsets = as_byte_buffer(pc.if_else(pc.equal(texts, ""), "", prefixed))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joinable[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary)
        return EncodedWords.of(
            to_binary_array(data, starts).view(pa.string()),
            starts.searchsorted(offsets),
        )

    def encode_directly(self, words: list[str]) -> list[list[int]]:
        """Encode words with the SentencePiece library. Used for words too long for the lattice."""
        if not words:
            return []
        processor = SentencePieceProcessor(model_proto=self.source)
        prefix_length = len(processor.encode(_ESCAPE_CHARACTER))
        return [
            processor.encode(_ESCAPE_CHARACTER + word)[prefix_length:] for word in words
        ]


def _trace_bpe_merges(piece: str, scores: dict[str, tuple[float, int]]) -> dict | None:
    """Run BPE on a piece's characters; return its merge history, or None if it is unreachable."""
    parts = list(piece)
    split = 0
    suffix_priorities = [math.inf] * (len(piece) - 1) + [-math.inf]
    while len(parts) > 1:
        merged_pairs = (left + right for left, right in pairwise(parts))
        candidates = [
            (-scores[x][0], index)
            for index, x in enumerate(merged_pairs)
            if x in scores
        ]
        if not candidates:
            return None
        rank, index = min(candidates)
        if index == len(parts) - 2:
            suffix_priorities[len(parts[-1]) - 1] = -rank
        split = len(parts[index])
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return {"split": split, "absorbed": suffix_priorities}


def _joinable_byte_pairs(pieces) -> np.ndarray:
    """Return a mask of byte pairs that are within a UTF-8 character or adjacent in any piece."""
    joinable = np.zeros((256, 256), bool)
    joinable[:, 0x80:0xC0] = True
    for left, right in {pair for piece in pieces for pair in pairwise(piece.encode())}:
        joinable[left, right] = True
    return joinable.ravel()
