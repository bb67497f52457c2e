"""PageRank.

Ranks start at 1/N. With damping factor d, an update sets each rank to

    (1 - d)/N + d * (D/N + the sum over in-edges of source rank / source out-degree)

where D is the dangling mass: the rank of vertices without out-edges, or equivalently the rank not
propagated along any edge. It is measured while the sums are checkpointed, so each update is one
Spark job that shuffles only contributions pre-aggregated by destination.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleanery.operators.graph import PartitionedGraph, resident_graph
from gleanery.operators.ordering import with_row_number
from gleanery.operators.vertex_program import VertexProgram, run_program
from gleanery.scratch import checkpoint_measured

# Conventional defaults for the damping factor and number of updates.
DAMPING = 0.85
UPDATES = 20

# Rank cycling in a closed component with period 1, 2, 3 or 6 repeats after this many updates.
EXTRAPOLATION_SPAN = 6

_SHARE = "page_rank * n_links / out_degree"


def pagerank(
    registry: DataFrame,
    edges: DataFrame,
    updates: int = UPDATES,
    damping: float = DAMPING,
) -> DataFrame:
    """Return ``doc_id, page_rank`` after exactly ``updates`` iterations."""
    _validate_parameters(damping, updates)
    with resident_graph(registry, edges) as graph:
        ranks = _uniform_ranks(graph)
        for _ in range(updates):
            ranks, _ = update(graph, ranks, damping)
        return graph.hand_back(ranks.select("doc_id", "page_rank"))


def update(
    graph: PartitionedGraph, ranks: DataFrame, damping: float
) -> tuple[DataFrame, float]:
    """Run one update; return the new ranks and the uniform base rank included in each."""
    if not graph.n_vertices:
        return ranks, 0.0
    contributions = graph.along_edges(ranks).selectExpr(
        "dst as doc_id", f"{_SHARE} as share"
    )
    inflows = contributions.groupBy("doc_id").agg(F.expr("sum(share) as inflow"))
    vertices = graph.vertices.join(inflows.hint("shuffle_hash"), "doc_id", "left")
    vertices, metrics = checkpoint_measured(
        vertices, passed_on=F.expr("coalesce(sum(inflow), 0)")
    )
    base_rank = (1 - damping * metrics["passed_on"]) / graph.n_vertices
    # Keep the changing literal out of the join and aggregation so their generated code is reused.
    rank_expr = (
        f"{base_rank!r}D + {float(damping)!r}D * coalesce(inflow, 0) as page_rank"
    )
    return vertices.selectExpr("doc_id", "out_degree", rank_expr), base_rank


def pagerank_until_converged(
    registry: DataFrame,
    edges: DataFrame,
    tolerance: float = 1e-3,
    damping: float = DAMPING,
    max_updates: int = 500,
) -> DataFrame:
    """Iterate until every rank's relative error is guaranteed to be within ``tolerance``.

    The exact ranks are proportional to the solution x of x = 1 + d*P*x, where P is the transition
    matrix. Ranks divided by an update's base rank solve that equation up to e = max change / base
    rank. The inverse of 1 - d*P is non-negative, so each lies within a factor 1 +- e of x, and
    normalising to a sum of 1 can at most double that error.

    The error in closed components decays most slowly, by exactly a factor of d per update, and is
    removed early by power extrapolation (Haveliwala et al., 2003).
    """
    if not (0 < damping < 1 and tolerance > 0):
        raise ValueError(
            "ranks converge only with a positive tolerance and 0 < damping < 1"
        )
    max_residual = tolerance / (2 + tolerance)
    with resident_graph(registry, edges) as graph:
        ranks, next_check = _uniform_ranks(graph), 1
        for n_updates in range(1, max_updates + 1):
            previous = ranks
            ranks, base_rank = update(graph, previous, damping)
            if n_updates in (next_check, max_updates):
                change = _max_rank_change(previous, ranks)
                if change <= max_residual * base_rank:
                    return graph.hand_back(ranks.select("doc_id", "page_rank"))
                next_check += _updates_until_check(
                    change, max_residual * base_rank, damping
                )
            if n_updates == EXTRAPOLATION_SPAN:
                decay = damping**EXTRAPOLATION_SPAN
                extrapolated = (F.col("page_rank") - decay / graph.n_vertices) / (
                    1 - decay
                )
                ranks = ranks.withColumn("page_rank", extrapolated)
    raise RuntimeError(
        f"PageRank is not within {tolerance} after {max_updates} updates"
    )


def pagerank_trace(
    registry: DataFrame,
    edges: DataFrame,
    updates: int = UPDATES,
    damping: float = DAMPING,
) -> DataFrame:
    """Return one row of convergence metrics per update."""
    _validate_parameters(damping, updates)
    with resident_graph(registry, edges) as graph:
        history = [_uniform_ranks(graph)]
        for _ in range(updates):
            history.append(update(graph, history[-1], damping)[0])

    numbered = (
        ranks.selectExpr("*", f"{n} as update_no") for n, ranks in enumerate(history)
    )
    previous = F.lag("page_rank").over(
        Window.partitionBy("doc_id").orderBy("update_no")
    )
    change = F.abs(F.col("page_rank") - F.col("previous"))
    return (
        graph.hand_back(reduce(DataFrame.union, numbered))
        .withColumn("previous", previous)
        .filter(F.col("update_no") > 0)
        .groupBy("update_no")
        .agg(
            _dangling_mass("previous").alias("dangling_mass"),
            F.sum(change).alias("total_change"),
            F.max(change).alias("max_change"),
            F.max("page_rank").alias("top_rank"),
        )
    )


def pagerank_by_messages(
    registry: DataFrame,
    edges: DataFrame,
    supersteps: int = UPDATES,
    damping: float = DAMPING,
) -> DataFrame:
    """Run PageRank as a vertex program whose first superstep only sends messages.

    Equivalent to ``supersteps - 1`` updates. Dangling mass is distributed through one global
    aggregate instead of messages to every vertex.
    """
    _validate_parameters(damping, supersteps)
    with resident_graph(registry, edges) as graph:
        n = max(graph.n_vertices, 1)
        incoming_rank = F.coalesce("message", F.lit(0.0)) + F.col("dangling_mass") / n
        program = VertexProgram(
            start={"page_rank": F.lit(1 / n)},
            message=F.expr(_SHARE),
            combine=F.sum,
            update={"page_rank": (1 - damping) / n + damping * incoming_rank},
            shared={"dangling_mass": _dangling_mass("page_rank")},
        )
        return run_program(graph, program, supersteps - 1)


def rank_documents(ranks: DataFrame, registry: DataFrame) -> DataFrame:
    """Add each document's ``url`` and its ``place`` by descending rank."""
    documents = registry.join(ranks, "doc_id")
    return with_row_number(documents, [F.desc("page_rank"), "doc_id"], "place")


def _uniform_ranks(graph: PartitionedGraph) -> DataFrame:
    return graph.vertices.withColumn("page_rank", F.lit(1 / max(graph.n_vertices, 1)))


def _dangling_mass(rank_col: str) -> Column:
    return F.sum(F.when(F.col("out_degree") == 0, F.col(rank_col)).otherwise(0.0))


def _max_rank_change(before: DataFrame, after: DataFrame) -> float:
    joined = before.selectExpr("doc_id", "page_rank as previous").join(after, "doc_id")
    return joined.agg(F.expr("max(abs(page_rank - previous))")).first()[0] or 0.0


def _updates_until_check(change: float, threshold: float, damping: float) -> int:
    """Return a fraction of the worst-case remaining updates, since each check costs a Spark job."""
    if threshold <= 0:
        return 1
    max_remaining = math.log(threshold / change, damping)
    return max(1, math.ceil(min(max_remaining, max_remaining / 4 + 3)))


def _validate_parameters(damping: float, updates: int) -> None:
    if not 0 <= damping <= 1:
        raise ValueError(f"damping must lie between 0 and 1, not {damping}")
    if updates < 0:
        raise ValueError("the number of updates must not be negative")
