"""Segment words into subword pieces using only DataFrame operations.

All substrings up to the maximum piece length are joined to the piece table to produce the edges of
each word's lattice. The edges are grouped by word and reduced with ``aggregate`` into the Viterbi
table, which holds the best final piece of each prefix. A second ``aggregate`` backtracks over it.

For a unigram model, the best final piece has the highest cumulative score. BPE scores are merge
priorities and cannot be summed, so the same aggregation instead checks whether the piece's final
merge would be applied. Both produce the same ids as the SentencePiece library.
"""

from __future__ import annotations

import math

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.llm.piece_model import PieceModel


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``ids`` to rows with a unique, non-empty ``word``; no shuffle if partitioned by it."""
    lattices = (
        _build_lattice_edges(words, model)
        .groupBy(*words.columns)
        .agg(F.sort_array(F.collect_list("edge")).alias("edges"))
    )
    table = _viterbi(
        F.col("edges"), _score_bpe_edge if model.by_merges else _score_unigram_edge
    )
    return lattices.select(
        *words.columns, _backtrack_best_path(table, model.first_byte_id).alias("ids")
    )


def _build_lattice_edges(words: DataFrame, model: PieceModel) -> DataFrame:
    """Return an ``edge`` for each piece and each out-of-vocabulary character in a word."""
    max_length = pc.max(pc.utf8_length(model.pieces["piece"])).as_py()
    end, length = F.col("end"), F.col("length")
    oov_defaults = {
        "score": F.lit(pc.min(model.pieces["score"]).as_py() - 10).cast("float")
    }
    if model.by_merges:
        oov_defaults |= {
            "split": F.lit(0),
            "absorbed": F.array(F.lit(-math.inf).cast("float")),
        }
    # The vocabulary is small and fixed in size, so it is safe to broadcast.
    pieces = F.broadcast(words.sparkSession.createDataFrame(model.pieces))
    fields = (
        F.coalesce(name, default).alias(name) for name, default in oov_defaults.items()
    )
    edge = F.struct(end, length, "id", *fields)
    return (
        words.withColumn("end", F.explode(F.sequence(F.lit(1), F.length("word"))))
        .withColumn(
            "length", F.explode(F.sequence(F.lit(1), F.least(end, F.lit(max_length))))
        )
        .withColumn("piece", F.col("word").substr(end - length + 1, length))
        .join(pieces, "piece", "left")
        .filter(F.col("id").isNotNull() | (length == 1))
        .select(*words.columns, edge.alias("edge"))
    )


def _viterbi(edges: Column, score_edge) -> Column:
    """Reduce edges, sorted by end and length, to the best edge for each end position.

    ``score_edge(table, edge)`` returns whether the edge replaces the current best, and its entry.
    """

    def update_table(table: Column, edge: Column) -> Column:
        should_replace, entry = score_edge(table, edge)
        extended = F.when(edge["length"] == 1, F.concat(table, F.array(entry)))
        replaced = F.concat(F.slice(table, 1, edge["end"] - 1), F.array(entry))
        return extended.when(should_replace, replaced).otherwise(table)

    return F.aggregate(edges, F.slice(edges, 1, 0), update_table)


def _score_unigram_edge(table: Column, edge: Column) -> tuple[Column, Column]:
    """Accept the edge if its path score is at least the current best; the entry has that score."""
    prefix_score = F.get(table, edge["end"] - edge["length"] - 1)["score"]
    path_score = F.coalesce(prefix_score, F.lit(0).cast("float")) + edge["score"]
    return path_score >= F.element_at(table, edge["end"])["score"], edge.withField(
        "score", path_score
    )


def _score_bpe_edge(table: Column, edge: Column) -> tuple[Column, Column]:
    """Accept the edge if its right part is the current best and its left is not merged earlier."""
    right_length = edge["length"] - edge["split"]
    right_matches = F.element_at(table, edge["end"])["length"] == right_length
    left_priorities = F.element_at(table, edge["end"] - right_length)["absorbed"]
    return (
        right_matches
        & (F.try_element_at(left_priorities, edge["split"]) < edge["score"]),
        edge,
    )


def _backtrack_best_path(table: Column, first_byte_id: int) -> Column:
    """Backtrack from the last character, falling back to UTF-8 bytes for unknown characters."""

    def get_token_ids(entry: Column) -> Column:
        hex_digits = F.hex(F.col("word").substr(entry["end"], F.lit(1)))
        byte_ids = F.transform(
            F.regexp_extract_all(hex_digits, F.lit(".."), 0),
            lambda byte: F.conv(byte, 16, 10).cast("int") + first_byte_id,
        )
        return F.when(entry["id"].isNull(), byte_ids).otherwise(F.array(entry["id"]))

    def make_state(skip: Column, ids: Column) -> Column:
        return F.struct(skip.alias("skip"), ids.alias("ids"))

    def update_path(path: Column, entry: Column) -> Column:
        extended = make_state(
            entry["length"] - 1, F.concat(get_token_ids(entry), path["ids"])
        )
        return F.when(path["skip"] == 0, extended).otherwise(
            make_state(path["skip"] - 1, path["ids"])
        )

    initial_state = make_state(F.lit(0), F.array().cast("array<int>"))
    return F.aggregate(
        F.reverse(table), initial_state, update_path, lambda path: path["ids"]
    )
