"""Connected components and shortest-path distances over the link graph.

Both algorithms need far fewer iterations than the longest path has edges. Every table is staged, so
joins are planned from actual sizes: a side is broadcast once it is small, and until then the skewed
partitions of high-degree vertices can be split. Intermediate tables are freed on completion.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.scratch import observe, scratch_scope, stage, stage_with_count
from gleanery.session import MAX_ROWS_PER_TASK

# Most documents in a web graph are within this many hops; shortcuts are built only beyond it.
SINGLE_STEP_LEVELS = 3
MIN_PATH_BUDGET = 100_000


def connected_components(registry: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each document with the minimum id and the size of its weakly connected component.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): every vertex merges into the
    member of its neighbourhood with the lowest hash. On any graph, each iteration is expected to
    remove a constant fraction of the vertices, so the number of iterations is logarithmic.
    """
    root_maps = [registry.selectExpr("doc_id as vertex", "doc_id as root")]
    with scratch_scope(registry.sparkSession) as stage_result:
        pairs, n_pairs = stage_with_count(to_undirected_edges(edges), "pairs")
        while n_pairs:
            root_map, pairs, n_pairs = contract_graph(pairs, seed=len(root_maps))
            root_maps.append(root_map)
        roots = stage_result(
            resolve_roots(root_maps).withColumnRenamed("vertex", "doc_id"), "roots"
        )

    components = roots.groupBy("root").agg(
        F.min("doc_id").alias("component_id"), F.count("*").alias("component_size")
    )
    return roots.join(stage(components, "components"), "root").drop("root")


def find_most_linked_document(registry: DataFrame, edges: DataFrame) -> int | None:
    """Return the id of the document with the highest in-degree, breaking ties by lowest id."""
    in_degrees = edges.groupBy(F.col("dst").alias("doc_id")).count()
    top_row = in_degrees.orderBy(F.desc("count"), "doc_id").first()
    return (top_row or registry.agg(F.min("doc_id")).first())[0]


def distances_to(target: int, edges: DataFrame) -> DataFrame:
    """Return ``doc_id, hops`` for every document that can reach ``target``.

    The search runs backwards from the target, recording improved distances in each iteration. After
    the large initial levels, each iteration also applies path doubling, adding shortcuts through
    vertices where that is cheap. Long chains therefore take few iterations regardless of the rest
    of the graph. Every shortcut represents a real path, so distances remain correct.
    """
    frontier = edges.sparkSession.range(1, numPartitions=1).select(
        F.lit(target).cast("bigint").alias("src"), F.lit(0).alias("hops")
    )
    links = edges.filter((F.col("src") != target) & (F.col("src") != F.col("dst")))
    with scratch_scope(edges.sparkSession) as stage_result:
        distinct_links = (
            links.select("src", "dst").distinct().withColumn("length", F.lit(1))
        )
        paths, n_links = stage_with_count(distinct_links, "paths")
        visited, longest_paths = frontier, None
        for iteration in count(1):
            improved, observation = observe(
                _relax_distances(paths, frontier, visited), n=F.count("*")
            )
            frontier = stage_result(improved, "reached")
            if not observation.get["n"]:
                break
            visited = visited.union(frontier)
            if iteration == SINGLE_STEP_LEVELS:
                paths = longest_paths = stage(
                    paths.join(visited, "src", "left_anti"), "paths"
                )
            if longest_paths and (
                longest_paths := _build_shortcuts(
                    longest_paths, paths, max(n_links, MIN_PATH_BUDGET)
                )
            ):
                paths, frontier = paths.union(longest_paths), visited
    return visited.groupBy(F.col("src").alias("doc_id")).agg(
        F.min("hops").alias("hops")
    )


def to_undirected_edges(edges: DataFrame) -> DataFrame:
    """Return deduplicated undirected edges, excluding self-loops."""
    pairs = edges.filter("src != dst").selectExpr(
        "least(src, dst) src", "greatest(src, dst) dst"
    )
    return pairs.distinct()


def contract_graph(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame, int]:
    """Merge each vertex into the member of its neighbourhood with the lowest hash.

    Returns the ``vertex, root`` mapping, the remaining edges between roots, and their count.
    """

    def hash_vertex(vertex_col: str) -> Column:
        return F.xxhash64(vertex_col, F.lit(seed))

    edge_root = F.when(hash_vertex("src") < hash_vertex("dst"), F.col("src")).otherwise(
        F.col("dst")
    )
    candidates = edges.select(
        F.explode(F.array("src", "dst")).alias("vertex"), edge_root.alias("root")
    )
    roots = candidates.groupBy("vertex").agg(
        F.min_by("root", hash_vertex("root")).alias("root")
    )
    root_map = stage(roots, "merges")
    for endpoint in ("src", "dst"):
        edges = edges.join(root_map.withColumnRenamed("vertex", endpoint), endpoint)
        edges = edges.drop(endpoint).withColumnRenamed("root", endpoint)
    return root_map, *stage_with_count(to_undirected_edges(edges), "pairs")


def resolve_roots(root_maps: list[DataFrame]) -> DataFrame:
    """Resolve each vertex in the first mapping to its final root through all later mappings."""

    def compose(later: DataFrame, earlier: DataFrame) -> DataFrame:
        next_roots = later.selectExpr("vertex as root", "root as next_root")
        joined = earlier.join(next_roots, "root", "left")
        return joined.select("vertex", F.coalesce("next_root", "root").alias("root"))

    return reduce(compose, reversed(root_maps))


def _relax_distances(
    paths: DataFrame, frontier: DataFrame, visited: DataFrame
) -> DataFrame:
    incoming = paths.join(frontier.withColumnRenamed("src", "dst"), "dst")
    candidates = incoming.groupBy("src").agg(
        F.min(F.col("hops") + F.col("length")).alias("hops")
    )
    not_improved = (F.col("src") == F.col("known")) & (
        F.col("hops") >= F.col("known_hops")
    )
    return candidates.join(
        visited.toDF("known", "known_hops"), not_improved, "left_anti"
    )


def _build_shortcuts(
    longest_paths: DataFrame, paths: DataFrame, budget: int
) -> DataFrame | None:
    """Self-join the longest paths at the lowest-cost vertices, up to ``budget`` pairs in total."""
    endpoints = longest_paths.selectExpr(
        "stack(2, dst, 1D, 0D, src, 0D, 1D) as (via, arriving, leaving)"
    )
    costs = endpoints.groupBy("via").agg(
        (F.sum("arriving") * F.sum("leaving")).alias("pairs")
    )
    costs = stage(costs.filter(F.col("pairs").between(1, MAX_ROWS_PER_TASK)), "costs")
    cost_histogram = costs.groupBy(F.ceil(F.log2("pairs"))).sum("pairs").collect()
    max_cost = 0
    for exponent, n_pairs in sorted(cost_histogram):
        if (budget := budget - n_pairs) >= 0:
            max_cost = 2**exponent
    if not max_cost:
        return None
    eligible_vertices = costs.filter(F.col("pairs") <= max_cost)
    prefixes = longest_paths.withColumnRenamed("dst", "via").join(
        eligible_vertices, "via", "left_semi"
    )
    joined = prefixes.join(longest_paths.selectExpr("src as via", "dst"), "via").filter(
        "src != dst"
    )
    doubled = joined.selectExpr("src", "dst", "2 * length as length").distinct()
    shortcuts, n_shortcuts = stage_with_count(
        doubled.join(paths, ["src", "dst"], "left_anti"), "shortcuts"
    )
    return shortcuts if n_shortcuts else None
