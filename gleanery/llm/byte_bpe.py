"""Batch tokenization using a tokenizer file in the ``tokenizers`` format.

Plain byte-level BPE never merges across the start of a word, so each distinct word in a batch is
encoded once, using tiktoken with the file's vocabulary. This is about ten times cheaper than
encoding each text separately. Unsupported words, and all texts for other tokenizer types, fall
back to ``tokenizers``, which is the reference implementation.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from gleanery.llm.batches import EncodedWords, to_binary_array, to_numpy_mask

ID_TYPE = np.dtype("<u4")

# Pre-tokenization pattern that a byte-level tokenizer applies before BPE merges.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Outside Latin, basic Cyrillic and punctuation, regex engines may disagree across Unicode versions.
_FALLBACK_CHARACTER_PATTERN = r"[^\x{00}-\x{24F}\x{400}-\x{4FF}\x{2010}-\x{2027}]"
_MAX_FAST_PATH_BYTES = 256
# This byte never occurs in valid UTF-8.
_SPLIT_MARKER = b"\xff"
# Matches any UTF-8 whitespace character followed by the split marker.
_SPLIT_AFTER_SPACE_PATTERN = (
    rb"([\x09-\x0d\x1c-\x20]|\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]"
    rb"|\xe2\x81\x9f|\xe3\x80\x80)\xff"
)
# This character triggers the fallback, so it never occurs in a fast-path word.
_SEPARATOR = ""


class BatchEncoder:
    """Batch version of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        self._tokenizer = None
        config = json.loads(tokenizer_json)
        added_patterns = [
            re.escape(token["content"]) for token in config["added_tokens"]
        ]
        self._unusual = "|".join([_FALLBACK_CHARACTER_PATTERN, *added_patterns])
        self._by_word = (
            _build_tiktoken_encoding(config) if _is_plain_byte_level(config) else None
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids as little-endian 32-bit integers."""
        if self._by_word is None:
            return self._encode_each(texts)
        words = _pretokenize(texts)
        vocabulary = words.vocabulary.cast(pa.string())
        needs_fallback = to_numpy_mask(
            pc.match_substring_regex(vocabulary, self._unusual)
        )
        needs_fallback |= pc.binary_length(vocabulary).to_numpy() > _MAX_FAST_PATH_BYTES
        fast_path_ids = self._encode_together(
            pc.if_else(needs_fallback, "", vocabulary)
        )
        fallback_ids = self._encode_each(vocabulary.filter(needs_fallback))
        return words.joined(
            pc.replace_with_mask(fast_path_ids, needs_fallback, fallback_ids)
        )

    def _encode_together(self, words: pa.Array) -> pa.Array:
        text = pc.binary_join(
            pa.ListArray.from_arrays([0, len(words)], words), _SEPARATOR
        )[0]
        ids = self._by_word.encode_to_numpy(
            text.as_py() + _SEPARATOR, allowed_special="all"
        )
        is_separator = ids == self._by_word.max_token_value
        ends = np.flatnonzero(is_separator) - np.arange(len(words))
        return to_binary_array(
            ids[~is_separator].astype(ID_TYPE), np.concatenate(([0], ends))
        )

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        if len(texts) and self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        encodings = (
            self._tokenizer.encode(x, add_special_tokens=False)
            for x in texts.to_pylist()
        )
        return pa.array(
            [np.array(enc.ids, ID_TYPE).tobytes() for enc in encodings], pa.binary()
        )


def _pretokenize(texts: pa.Array) -> EncodedWords:
    """Split texts before each space that is not preceded by whitespace."""
    marked = pc.replace_substring(texts.cast(pa.binary()), b" ", _SPLIT_MARKER + b" ")
    lists = pc.split_pattern(
        pc.replace_substring_regex(marked, _SPLIT_AFTER_SPACE_PATTERN, rb"\1"),
        _SPLIT_MARKER,
    )
    return EncodedWords.of(lists.flatten(), lists.offsets.to_numpy())


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        config["normalizer"]
        or (pre_tokenizer.get("type"), model.get("type")) != ("ByteLevel", "BPE")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported))
        or any(
            x["lstrip"] or x["rstrip"] or " " in x["content"]
            for x in config["added_tokens"]
        )
    ):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return merged_ids == sorted(merged_ids)


def _build_tiktoken_encoding(config: dict) -> tiktoken.Encoding:
    # Byte-level vocabularies map unprintable bytes to code points starting at U+0100.
    unprintable = [*range(33), *range(127, 161), 173]
    codepoint_to_byte = {256 + index: byte for index, byte in enumerate(unprintable)}
    vocab = config["model"]["vocab"]
    added_ids = {token["id"] for token in config["added_tokens"]}
    ranks = {
        token.translate(codepoint_to_byte).encode("latin-1"): rank
        for token, rank in vocab.items()
        if rank not in added_ids
    }
    special_tokens = {_SEPARATOR: max(vocab.values()) + 1}
    return tiktoken.Encoding(
        "words",
        pat_str=_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
