"""Corpus-wide line deduplication by exact match and edit distance.

Exact duplicates are detected by hash. The distinct lines are then partitioned by length into blocks
that fit in memory. Each task builds a segment index for one block and probes it with every line
whose length is close enough to match. It emits only the duplicate lines, never the matching pairs.

The number of blocks each line must probe grows with the corpus, so the lines are compressed and
staged once, and the blocks are searched in sequential waves. Each wave shuffles about one copy of
the lines, and its shuffle files are freed before the next begins.
"""

from __future__ import annotations

import math
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.binding import bind_once, prevent_inlining
from gleanery.llm.batches import SMALL_BATCH_CONF, sizes_to_offsets, sanitize_text
from gleanery.llm.line_packs import (
    PACKS_SCHEMA,
    POSITIONS_SCHEMA,
    ROUTE_COLUMNS,
    pack_lines,
    search_tiles,
)
from gleanery.llm.segment_index import EditThreshold
from gleanery.operators.joins import broadcast_if_small, stage_lookup
from gleanery.scratch import observe, scratch_scope, stage
from gleanery.session import FREE_SHUFFLE_FILES, overridden
from gleanery.sources.tables import empty_table

BLOCK_LINES = 1 << 18
# Measured in bytes, so a multi-byte character counts more than once.
BLOCK_CHARACTERS = 64 << 20
_MIN_BLOCK_CHARACTERS = 1 << 20
_BLOCKS_PER_CORE = 4
_BLOCKS_PER_TILE = 8
_SAME_LINE = ["line_hash", "checksum"]
# In a broadcast, a line number takes about one twentieth of the memory of a row.
_NUMBERS_PER_ROW = 20
_SETTINGS = FREE_SHUFFLE_FILES | SMALL_BATCH_CONF


def dedup_lines(
    documents: DataFrame, max_edits: int | None = None, chars_per_edit: int = 20
) -> DataFrame:
    """Remove every line that is an exact or near duplicate of an earlier line in any document.

    Lines are split on line feeds and ordered by ``doc_id``, then by position. Two lines of any
    length are near duplicates if their edit distance is at most one per ``chars_per_edit``
    characters of the shorter line, so short lines must match exactly. ``max_edits``, if given, also
    caps the distance. An earlier line counts as a match even if it is itself removed. Lines
    containing only ASCII whitespace are always kept.

    Returns all input rows and columns, with the remaining lines as ``text`` and the removal counts
    as ``n_exact_lines`` and ``n_near_lines``, overwriting any columns of those names. Rows with no
    removals keep their original text, including nulls. Null ids sort first. Texts that share an id
    are ordered by hash, and rows with identical id and text are treated as one document and get
    the same result. Empty input returns no rows.
    """
    if max_edits is None and chars_per_edit < 2:
        raise ValueError("chars_per_edit must be at least 2")
    if max_edits is not None and not 0 <= max_edits < chars_per_edit:
        raise ValueError("max_edits must be at least 0 and less than chars_per_edit")
    spark = documents.sparkSession
    with scratch_scope(spark) as stage_result, overridden(spark, _SETTINGS):
        lines = _explode_lines(documents)
        occurrences = stage(lines.drop("line"), "occurrences")
        repeated_lines = _find_repeated_lines(occurrences)
        lines, occurrences = _flag_exact_duplicates(
            lines, repeated_lines
        ), _flag_exact_duplicates(occurrences, repeated_lines)
        near_duplicates = _find_near_duplicates(
            lines, occurrences, EditThreshold(chars_per_edit, max_edits)
        )
        weighted_row_count = F.sum(1 + F.size("removed") / _NUMBERS_PER_ROW)
        removals, observation = observe(
            _collect_removed_lines(occurrences, near_duplicates),
            load=weighted_row_count,
        )
        removals = broadcast_if_small(
            stage_result(removals, "removals"), observation.get["load"] or 0
        )

    def concat_remaining_lines(lines: Column) -> Column:
        line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed"
        )
        return F.array_join(F.transform(line_numbers, lambda i: lines[i]), "\n")

    text = F.when(
        F.col("removed").isNotNull(),
        bind_once(_split_lines("row.text"), concat_remaining_lines),
    )
    updated_row = (
        F.col("row")
        .withField("text", text.otherwise(F.col("row.text")))
        .withField("n_exact_lines", F.coalesce("n_exact", F.lit(0)))
        .withField("n_near_lines", F.coalesce("n_near", F.lit(0)))
    )
    rows = documents.select(F.struct("*").alias("row"), _row_key())
    return (
        rows.join(removals, "row_key", "left")
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def _row_key() -> Column:
    return F.xxhash64(F.col("doc_id").cast("bigint"), "text").alias("row_key")


def _split_lines(text: str) -> Column:
    return F.split(sanitize_text(text), "\n")


def _explode_lines(documents: DataFrame) -> DataFrame:
    """Return one row per non-blank ``line``, with its position (``place``), hashes and lengths."""
    keyed_docs = documents.select(
        "doc_id", _row_key(), _split_lines("text").alias("all")
    )
    exploded_line = F.posexplode_outer("all").alias("number", "line")
    lines = prevent_inlining(keyed_docs).select("doc_id", "row_key", exploded_line)
    return lines.filter(F.btrim("line", F.lit(" \t\r\x0b\x0c")) != "").select(
        F.struct("doc_id", "row_key", "number").alias("place"),
        F.xxhash64("line").alias("line_hash"),
        F.crc32("line").alias("checksum"),
        F.length("line").alias("length"),
        F.octet_length("line").alias("n_bytes"),
        "line",
    )


def _find_repeated_lines(occurrences: DataFrame) -> DataFrame:
    """Return the ``first`` position of each line that occurs more than once."""
    agg_exprs = F.min("place").alias("first"), F.count("*").alias("copies")
    repeated_lines = (
        occurrences.groupBy(*_SAME_LINE).agg(*agg_exprs).filter("copies > 1")
    )
    return stage_lookup(repeated_lines.drop("copies"), "repeated")


def _flag_exact_duplicates(lines: DataFrame, repeated_lines: DataFrame) -> DataFrame:
    """Add an ``is_copy`` flag marking exact duplicates of an earlier line."""
    is_duplicate = F.coalesce(F.col("place") > F.col("first"), F.lit(False))
    return (
        lines.join(repeated_lines, _SAME_LINE, "left")
        .withColumn("is_copy", is_duplicate)
        .drop("first")
    )


def _collect_removed_lines(
    occurrences: DataFrame, near_duplicates: DataFrame
) -> DataFrame:
    """Aggregate the ``removed`` line numbers and duplicate counts for each affected row."""
    exact_duplicates = occurrences.filter("is_copy").select(
        "place.row_key", "place.number", "is_copy"
    )
    return (
        exact_duplicates.union(near_duplicates.withColumn("is_copy", F.lit(False)))
        .groupBy("row_key")
        .agg(
            F.collect_set("number").alias("removed"),
            F.size(F.collect_set(F.when(F.col("is_copy"), F.col("number")))).alias(
                "n_exact"
            ),
        )
        .withColumn("n_near", F.size("removed") - F.col("n_exact"))
    )


def _find_near_duplicates(
    lines: DataFrame, occurrences: DataFrame, rule: EditThreshold
) -> DataFrame:
    """Return the ``row_key`` and ``number`` of each distinct near duplicate of an earlier line."""
    spark = lines.sparkSession
    routes, probe_bytes = _build_routing_table(
        occurrences.filter(~F.col("is_copy")), rule
    )
    if not len(routes):
        return empty_table(spark, POSITIONS_SCHEMA)
    routed_lines = (
        lines.filter(~F.col("is_copy"))
        .join(
            F.broadcast(spark.createDataFrame(routes.drop_columns("n_bytes"))), "length"
        )
        .withColumn("home", F.col("home") + F.pmod("line_hash", "n_homes"))
        .select(*ROUTE_COLUMNS, "place.*", "line_hash", "line")
    )
    packs = stage(routed_lines.mapInArrow(pack_lines, PACKS_SCHEMA), "packs")
    waves = _plan_waves(
        probe_bytes, max(BLOCK_CHARACTERS, routes["n_bytes"].to_numpy().sum())
    )
    return reduce(
        DataFrame.union,
        [stage(_search_wave(packs, wave, rule), "near") for wave in waves],
    )


def _build_routing_table(
    distinct_lines: DataFrame, rule: EditThreshold
) -> tuple[pa.Table, np.ndarray]:
    """Map line lengths that allow at least one edit to blocks, and sum each block's probe bytes.

    A line of a given ``length`` is indexed in one of the ``n_homes`` blocks starting at ``home``,
    and probes every block from ``lowest`` to ``highest``. The table is small because a corpus of
    n characters has fewer than sqrt(2n) distinct line lengths.
    """
    spark = distinct_lines.sparkSession
    length_stats = distinct_lines.groupBy("length").agg(F.count("*"), F.sum("n_bytes"))
    histogram = np.array(sorted(length_stats.collect()), np.int64).reshape(-1, 3)
    lengths, counts, n_bytes = histogram[rule.edits(histogram[:, 0]) > 0].T
    target_block_bytes = n_bytes.sum() / (
        _BLOCKS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    capacity = min(BLOCK_CHARACTERS, max(_MIN_BLOCK_CHARACTERS, target_block_bytes))
    loads = np.maximum(n_bytes / capacity, counts / BLOCK_LINES)

    # Use one segment width per block, so short lines do not force narrow segments on longer ones.
    n_new_blocks = np.zeros(len(lengths), np.int64)
    free_fraction = 0.0
    for row, (load, width_delta) in enumerate(
        zip(loads, np.diff(rule.width(lengths), prepend=0))
    ):
        if width_delta or load > free_fraction:
            n_new_blocks[row], free_fraction = math.ceil(load), 1.0
        free_fraction -= load
    block_ends = sizes_to_offsets(n_new_blocks)[1:]
    n_blocks = np.maximum(n_new_blocks, 1)
    block_starts = block_ends - n_blocks
    edits = rule.edits(lengths)
    routes = {
        "length": lengths.astype(np.int32),
        "n_bytes": n_bytes,
        "home": block_starts,
        "n_homes": n_blocks,
        "lowest": block_starts[(lengths + edits).searchsorted(lengths)],
        "highest": block_ends[lengths.searchsorted(lengths + edits, "right") - 1] - 1,
    }
    byte_deltas = np.zeros(n_new_blocks.sum() + 1, np.int64)
    np.add.at(byte_deltas, routes["lowest"], n_bytes)
    np.subtract.at(byte_deltas, routes["highest"] + 1, n_bytes)
    return pa.table(routes), np.cumsum(byte_deltas)[:-1]


def _plan_waves(probe_bytes: np.ndarray, wave_bytes: int) -> list[pa.Table]:
    """Split the search into tiles and group them into balanced waves.

    A tile is one task's input: a ``block`` and one ``part`` out of ``n_parts`` of its probe lines.
    A wave exceeds ``wave_bytes`` by at most one tile.
    """
    n_parts = 1 + probe_bytes // (_BLOCKS_PER_TILE * BLOCK_CHARACTERS)
    blocks = np.repeat(np.arange(len(probe_bytes)), n_parts)
    parts = np.arange(len(blocks)) - sizes_to_offsets(n_parts)[blocks]
    tiles = pa.table({"block": blocks, "part": parts, "n_parts": n_parts[blocks]})
    byte_offsets = sizes_to_offsets(
        ((probe_bytes + (n_parts - 1) * BLOCK_CHARACTERS) // n_parts)[blocks]
    )
    wave_ids = byte_offsets[:-1] // (
        byte_offsets[-1] / math.ceil(byte_offsets[-1] / wave_bytes)
    )
    boundaries = np.flatnonzero(np.diff(wave_ids)) + 1
    return [tiles[start:stop] for start, stop in pairwise([0, *boundaries, len(tiles)])]


def _search_wave(packs: DataFrame, wave: pa.Table, rule: EditThreshold) -> DataFrame:
    """Shuffle packs to the tiles of one wave and return the positions of near duplicates."""
    tiles = packs.sparkSession.createDataFrame(
        wave.append_column("tile", pa.array(range(len(wave)), pa.int32()))
    )
    first_block = wave["block"][0].as_py()
    last_block = wave["block"][-1].as_py()
    probed_blocks = F.sequence(
        F.greatest("lowest", F.lit(first_block)), F.least("highest", F.lit(last_block))
    )
    return (
        packs.filter(
            (F.col("lowest") <= last_block) & (F.col("highest") >= first_block)
        )
        .withColumn("block", F.explode(probed_blocks))
        .join(F.broadcast(tiles), "block")
        .withColumn("indexed", F.col("block") == F.col("home"))
        .filter(F.col("indexed") | (F.pmod("line_hash", "n_parts") == F.col("part")))
        .select("tile", "part", "indexed", "pack")
        .repartitionById(len(wave), "tile")
        .sortWithinPartitions("tile", F.desc("indexed"))
        .mapInArrow(partial(search_tiles, rule=rule), POSITIONS_SCHEMA)
    )
