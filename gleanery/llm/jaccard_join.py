"""Exact Jaccard self-join of n-gram sets by vertical partitioning.

Implements FS-Join (Rong et al., ICDE 2017). The global n-gram ordering is range-partitioned into
roughly balanced fragments, which splits every set into disjoint segments. The overlap of two sets
is computed per fragment and then summed per pair.

Three optimizations reduce the number of pairs without introducing false negatives:

* Identical sets are deduplicated before the join.
* Prefix and size filtering: two sets are compared only if they share some of their rarest n-grams
  and have similar sizes.
* Sets that share a hot prefix n-gram are grouped into blocks. Each pair of blocks (a tile) sums its
  partial overlaps locally and emits a spanning forest and link counts instead of all its pairs.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from gleanery.llm.batches import (
    SMALL_BATCH_CONF,
    map_texts,
    sizes_to_offsets,
    sanitize_text,
)
from gleanery.llm.components import connected_components, local_connected_components
from gleanery.llm.shingles import SLICE_BYTES, compute_frequency_levels, shingle_sets
from gleanery.operators.joins import stage_lookup
from gleanery.scratch import scratch_scope, stage
from gleanery.session import overridden

N_FRAGMENTS = 4
# Prefixes are extended so that matching sets share this many prefix n-grams, not just one.
PREFIX_MATCHES = 3
# An n-gram that appears in more prefixes than this is treated as a hot key.
CROWD_SIZE = 8
BLOCK_SETS = 512
BLOCK_GRAMS = 500_000
SIZE_CLASS_RATIO = 1.25
_COLUMNS_PER_PRODUCT = 4096


def jaccard_components(
    documents: DataFrame, n: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster documents whose ``n``-word shingle sets have Jaccard similarity >= ``threshold``.

    Returns, for each input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    its connected component) and ``n_links`` (the number of other rows it matches directly).

    Text is tokenized on ASCII whitespace, with A-Z lowercased; a text of fewer than ``n`` words
    yields one shingle. Shingles are compared by 56-bit hashes. Null or blank text has no shingles
    and no links. Rows with a duplicate or null ``doc_id`` are treated as ordinary documents, and a
    component containing only null ids has a null id. Other columns are ignored, and empty input
    returns no rows.
    """
    return _compute_components(documents, n, threshold).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    documents: DataFrame, n: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate to one row per ``jaccard_components`` component, preserving all columns.

    The row with the smallest ``doc_id`` is kept. Rows without shingles are never dropped.
    """
    duplicates = _compute_components(documents, n, threshold).filter("n_links > 0")
    min_id_rows = duplicates.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    canonical_keys = stage_lookup(
        min_id_rows.groupBy("root").agg(F.min("row_key").alias("row_key")), "winners"
    )
    duplicate_keys = stage_lookup(duplicates.select("row_key").distinct(), "contested")

    rows = documents.select(F.struct("*").alias("row"), _row_key())
    canonical_rows = (
        rows.join(canonical_keys, "row_key")
        .groupBy("root")
        .agg(F.first("row").alias("row"))
    )
    unique_rows = rows.join(duplicate_keys, "row_key", "left_anti")
    return unique_rows.select("row.*").union(canonical_rows.select("row.*"))


def _compute_components(documents: DataFrame, n: int, threshold: float) -> DataFrame:
    if n < 1 or not 0 < threshold <= 1:
        raise ValueError("shingles need a word, and the threshold must lie in (0, 1]")
    spark = documents.sparkSession
    min_jaccard = Fraction(threshold).limit_denominator(10_000)
    with scratch_scope(spark) as stage_result, overridden(spark, SMALL_BATCH_CONF):
        levels = spark.sparkContext.broadcast(compute_frequency_levels(documents, n))
        doc_summaries = stage(
            _summarize_shingle_sets(documents, n, min_jaccard, levels), "members"
        )
        sets = stage(_deduplicate_sets(doc_summaries), "sets")
        blocked_sets = sets.join(_assign_blocks(sets), "set_id", "left").withColumn(
            "block", F.coalesce("block", "set_id")
        )
        candidates = stage(
            _candidate_block_pairs(blocked_sets, min_jaccard), "candidates"
        )
        segments = stage(
            _build_segments(documents, blocked_sets, candidates, n, levels), "segments"
        )
        # Hot-key blocks have negative ids; every other set forms a singleton block.
        pair_edges = _compute_pair_edges(
            candidates.filter("low >= 0"), segments, min_jaccard
        )
        tile_edges = _compute_tile_edges(
            candidates.filter("low < 0"), segments, min_jaccard
        )
        edges = stage(pair_edges.unionByName(tile_edges), "links")
        return stage_result(
            _assign_component_ids(doc_summaries, sets, edges), "components"
        )


def _row_key() -> Column:
    return F.xxhash64(F.col("doc_id").cast("bigint"), sanitize_text()).alias("row_key")


def _stage_group_aggregate(df: DataFrame, key: str, agg_expr: Column) -> DataFrame:
    """Stage a per-key aggregate to join back; Spark cannot split a skewed join on an aggregate."""
    return stage_lookup(df.groupBy(key).agg(agg_expr), f"per-{key}")


def _summarize_shingle_sets(
    documents: DataFrame, n: int, min_jaccard: Fraction, levels: Broadcast
) -> DataFrame:
    """Compute the ``digest``, ``size`` and ``prefix`` (rarest n-grams) of each shingle set."""

    def summarize(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, n, levels.value)
        sizes = np.array([len(grams) for grams in sets], np.int64)
        max_misses = (
            sizes
            * (min_jaccard.denominator - min_jaccard.numerator)
            // min_jaccard.denominator
        )
        prefixes = [
            grams[:end] for grams, end in zip(sets, max_misses + PREFIX_MATCHES)
        ]
        fields = [
            pa.array(map(xxh3_128_digest, sets), pa.binary()),
            sizes,
            _to_list_array(prefixes),
        ]
        return pa.StructArray.from_arrays(fields, ["digest", "size", "prefix"])

    summary = map_texts(
        summarize, "digest binary, size bigint, prefix array<bigint>", SLICE_BYTES
    )
    keyed_docs = documents.select(
        F.col("doc_id").cast("bigint"), _row_key(), summary.alias("summary")
    )
    return keyed_docs.select("doc_id", "row_key", "summary.*")


def _deduplicate_sets(doc_summaries: DataFrame) -> DataFrame:
    distinct_sets = (
        doc_summaries.filter("size > 0")
        .groupBy("digest", "size")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.count("*").alias("copies"),
            F.min("row_key").alias("row_key"),
            F.first("prefix").alias("prefix"),
        )
    )
    return distinct_sets.withColumn("set_id", F.monotonically_increasing_id())


def _assign_blocks(sets: DataFrame) -> DataFrame:
    """Assign sets with a hot prefix n-gram to blocks, keyed by hottest n-gram and size class."""
    postings = sets.select("set_id", "size", F.explode("prefix").alias("gram"))
    hot_grams = postings.groupBy("gram").count().filter(F.col("count") > CROWD_SIZE)
    size_class = F.floor(F.log(SIZE_CLASS_RATIO, "size"))
    # Rank by count; the fractional term breaks ties consistently across sets.
    frequency_score = F.col("count") + F.pmod("gram", F.lit(1 << 16)) / (1 << 16)
    set_buckets = stage(
        postings.join(stage_lookup(hot_grams, "crowded"), "gram")
        .groupBy("set_id", "size")
        .agg(F.xxhash64(F.max_by("gram", frequency_score), size_class).alias("crowd")),
        "homes",
    )
    blocks_needed = F.greatest(F.count("*") / BLOCK_SETS, F.sum("size") / BLOCK_GRAMS)
    block_counts = _stage_group_aggregate(
        set_buckets, "crowd", F.ceil(blocks_needed).alias("n_blocks")
    )
    block_id = F.xxhash64("crowd", F.pmod(F.xxhash64("set_id"), "n_blocks")).bitwiseOR(
        -(1 << 63)
    )
    assignments = set_buckets.join(block_counts, "crowd").select(
        "set_id", block_id.alias("block")
    )
    return stage_lookup(assignments, "blocks")


def _candidate_block_pairs(blocked_sets: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Return the ``low, high`` block pairs that pass the prefix and size filters."""
    postings = blocked_sets.select("block", "size", F.explode("prefix").alias("gram"))
    singleton_postings = postings.filter("block >= 0").selectExpr(
        "gram", "block", "size least", "size most"
    )
    hot_postings = (
        postings.filter("block < 0")
        .groupBy("gram", "block")
        .agg(F.min("size"), F.max("size"))
    )
    block_postings = singleton_postings.union(hot_postings)
    low = block_postings.alias("low")
    high = block_postings.alias("high")

    def passes_size_filter(smaller: str, larger: str) -> Column:
        max_size = F.col(f"{smaller}.most")
        min_size = F.col(f"{larger}.least")
        return min_jaccard.denominator * max_size >= min_jaccard.numerator * min_size

    low_block = F.col("low.block")
    high_block = F.col("high.block")
    is_ordered = F.when(low_block < 0, low_block <= high_block).otherwise(
        low_block < high_block
    )
    n_matches = F.col("matches")
    min_set_size = F.col("smallest")
    return (
        low.join(high, "gram")
        .filter(
            is_ordered
            & passes_size_filter("low", "high")
            & passes_size_filter("high", "low")
        )
        .groupBy(low_block.alias("low"), high_block.alias("high"))
        .agg(F.count("*").alias("matches"), F.min("low.least").alias("smallest"))
        .filter(
            (n_matches >= PREFIX_MATCHES)
            | (
                min_jaccard.denominator * n_matches
                >= min_jaccard.numerator * min_set_size
            )
        )
        .select("low", "high")
    )


def _build_segments(
    documents: DataFrame,
    blocked_sets: DataFrame,
    candidates: DataFrame,
    n: int,
    levels: Broadcast,
) -> DataFrame:
    """Split the sets in candidate blocks at fragment boundaries, one row per set and fragment."""
    pivots = np.arange(1, N_FRAGMENTS) * ((1 << 63) // N_FRAGMENTS)

    def split_into_segments(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, n, levels.value)
        segments = [
            segment
            for grams in sets
            for segment in np.split(grams, grams.searchsorted(pivots))
        ]
        segments_per_set = pa.ListArray.from_arrays(
            np.arange(len(sets) + 1) * N_FRAGMENTS, _to_list_array(segments)
        )
        digests = pa.array(map(xxh3_128_digest, sets), pa.binary())
        return pa.StructArray.from_arrays(
            [digests, segments_per_set], ["digest", "segments"]
        )

    segmented_set = map_texts(
        split_into_segments, "digest binary, segments array<array<bigint>>", SLICE_BYTES
    )
    blocks = candidates.select(
        F.explode(F.array("low", "high")).alias("block")
    ).distinct()
    columns = ("set_id", "block", "size", "copies")
    candidate_sets = blocked_sets.join(blocks, "block", "left_semi").select(
        "row_key", "digest", *columns
    )
    return (
        documents.select(_row_key(), "text")
        .join(stage_lookup(candidate_sets, "wanted"), "row_key")
        .withColumn("cut", segmented_set)
        .select(
            *columns,
            F.posexplode(
                F.when(F.col("cut.digest") == F.col("digest"), F.col("cut.segments"))
            ).alias("fragment", "grams"),
        )
        .filter(F.size("grams") > 0)
        .dropDuplicates(["set_id", "fragment"])
    )


def _compute_pair_edges(
    pairs: DataFrame, segments: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Sum each pair's per-fragment overlaps and emit edges in both directions for matches."""

    def select_join_side(side: str) -> DataFrame:
        prefixed_columns = (
            F.col(column).alias(f"{side}_{column}")
            for column in ("size", "copies", "grams")
        )
        return segments.filter("block >= 0").select(
            F.col("set_id").alias(side), "fragment", *prefixed_columns
        )

    def build_edge(src: str, dst: str) -> Column:
        endpoints = F.col(src).alias("src"), F.col(dst).alias("dst")
        return F.struct(*endpoints, F.col(f"{dst}_copies").alias("n_links"))

    return (
        pairs.join(select_join_side("low"), "low")
        .join(select_join_side("high"), ["high", "fragment"])
        .groupBy("low", "low_size", "low_copies", "high", "high_size", "high_copies")
        .agg(
            F.sum(F.size(F.array_intersect("low_grams", "high_grams"))).alias("overlap")
        )
        .filter(
            _meets_jaccard_threshold(
                F.col("overlap"), F.col("low_size"), F.col("high_size"), min_jaccard
            )
        )
        .select(F.inline(F.array(build_edge("low", "high"), build_edge("high", "low"))))
    )


def _compute_tile_edges(
    tiles: DataFrame, segments: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Return one row per matched set and tile, with its tile-local root and link count."""
    tile_blocks = tiles.withColumn(
        "block", F.explode(F.array_distinct(F.array("low", "high")))
    )
    grouped = tile_blocks.join(segments, "block").groupBy("low", "high")
    return grouped.applyInArrow(
        lambda tile: _join_tile(tile, min_jaccard),
        "src bigint, dst bigint, n_links bigint",
    )


def _meets_jaccard_threshold(overlap, size, other_size, min_jaccard: Fraction):
    return min_jaccard.denominator * overlap >= min_jaccard.numerator * (
        size + other_size - overlap
    )


class _Block:
    """The shingle sets on one side of a tile join."""

    def __init__(self, segments: pa.Table):
        set_ids = segments["set_id"].to_numpy()
        self.ids, first_indices, self._rows = np.unique(
            set_ids, return_index=True, return_inverse=True
        )
        self.sizes, self.copies = (
            segments[name].to_numpy()[first_indices] for name in ("size", "copies")
        )
        self._fragments = segments["fragment"].to_numpy()
        self._grams = segments["grams"]

    def postings(self, fragment: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a fragment's sorted n-grams and the row index of the set containing each."""
        in_fragment = self._fragments == fragment
        gram_lists = self._grams.filter(in_fragment).combine_chunks()
        grams = gram_lists.flatten().to_numpy()
        order = np.argsort(grams)
        return (
            grams[order],
            np.repeat(self._rows[in_fragment], gram_lists.value_lengths())[order],
        )


def _join_tile(tile: pa.Table, min_jaccard: Fraction) -> pa.Table:
    low, high = (
        _Block(tile.filter(pc.equal(tile["block"], tile[side])))
        for side in ("low", "high")
    )
    overlaps = np.zeros((len(low.ids), len(high.ids)), np.int64)
    for fragment in range(N_FRAGMENTS):
        overlaps += _partial_overlaps(low, high, fragment)
    is_match = _meets_jaccard_threshold(
        overlaps, low.sizes[:, None], high.sizes, min_jaccard
    )
    if tile["low"][0] == tile["high"][0]:
        is_match = np.triu(is_match, 1)
    rows, columns = np.nonzero(is_match)
    set_ids, roots = local_connected_components(low.ids[rows], high.ids[columns])
    n_links = np.zeros(len(set_ids), np.int64)
    np.add.at(n_links, set_ids.searchsorted(low.ids)[rows], high.copies[columns])
    np.add.at(n_links, set_ids.searchsorted(high.ids)[columns], low.copies[rows])
    return pa.table({"src": set_ids, "dst": roots, "n_links": n_links})


def _partial_overlaps(low: _Block, high: _Block, fragment: int) -> np.ndarray:
    """Count each pair's shared n-grams in one fragment by multiplying incidence matrices."""

    def build_incidence_matrix(
        grams: np.ndarray, rows: np.ndarray, columns: np.ndarray, n_rows: int
    ):
        span = slice(
            grams.searchsorted(columns[0]), grams.searchsorted(columns[-1], "right")
        )
        column_indices = columns.searchsorted(grams[span])
        is_present = columns[column_indices] == grams[span]
        matrix = np.zeros((n_rows, len(columns)), np.float32)
        matrix[rows[span][is_present], column_indices[is_present]] = 1
        return matrix

    left = low.postings(fragment)
    right = high.postings(fragment)
    shared_grams = np.intersect1d(left[0], right[0])
    counts = np.zeros((len(low.ids), len(high.ids)), np.int64)
    for start in range(0, len(shared_grams), _COLUMNS_PER_PRODUCT):
        columns = shared_grams[start : start + _COLUMNS_PER_PRODUCT]
        left_matrix = build_incidence_matrix(*left, columns, len(low.ids))
        counts += (
            left_matrix @ build_incidence_matrix(*right, columns, len(high.ids)).T
        ).astype(np.int64)
    return counts


def _assign_component_ids(
    doc_summaries: DataFrame, sets: DataFrame, edges: DataFrame
) -> DataFrame:
    """Label each row with its component's ``root`` and smallest id, and its own link count."""
    roots = connected_components(edges.select("src", "dst")).withColumnRenamed(
        "vertex", "set_id"
    )
    degrees = edges.groupBy(F.col("src").alias("set_id")).agg(
        F.sum("n_links").alias("n_links")
    )
    linked_sets = stage(
        sets.join(roots.join(degrees, "set_id"), "set_id", "left")
        .select(
            "digest",
            "first_id",
            F.coalesce("root", "set_id").alias("root"),
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
        .filter("n_links > 0"),
        "linked",
    )
    component_ids = _stage_group_aggregate(
        linked_sets, "root", F.min("first_id").alias("component_id")
    )
    return doc_summaries.join(
        linked_sets.join(component_ids, "root"), "digest", "left"
    ).select(
        "doc_id",
        "row_key",
        "root",
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def _to_list_array(arrays: list[np.ndarray]) -> pa.Array:
    values = np.concatenate([np.empty(0, np.int64), *arrays])
    return pa.ListArray.from_arrays(
        sizes_to_offsets([len(array) for array in arrays]), values
    )
