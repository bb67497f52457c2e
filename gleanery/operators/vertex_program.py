"""Pregel-style message passing over the link graph, written as column expressions.

Each superstep is one join of the senders to their edges and one aggregation by receiver. Only the
combined messages are shuffled; vertex state stays in its partitions.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.operators.graph import PartitionedGraph
from gleanery.scratch import checkpoint_measured, observe

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class VertexProgram:
    """Per-vertex logic. All expressions may use ``doc_id``, ``out_degree`` and the state columns.

    start: the state columns and their initial values.
    message: the value an active vertex sends to a neighbour; ``n_links`` is the number of links
        to that neighbour.
    combine: an aggregate that merges messages and ignores nulls, such as ``sum`` or ``min``.
    update: new values of state columns, computed from the previous state and the combined
        ``message``, which is null if none was received.
    halt: whether the vertex halts after this update; evaluated on the same inputs as ``update``.
    shared: global aggregates over all vertices, exposed to the next update as named columns.
    """

    start: Mapping[str, Column]
    message: Column
    combine: Callable[[str], Column]
    update: Mapping[str, Column]
    halt: Column | bool = False
    shared: Mapping[str, Column] = field(default_factory=dict)


def run_program(
    graph: PartitionedGraph, program: VertexProgram, max_supersteps: int
) -> DataFrame:
    """Run until all vertices halt or ``max_supersteps`` is reached, and return the vertex state.

    Superstep 0 only sends messages, and messages expire after one superstep. A halted vertex is
    never reactivated: it sends nothing and ignores incoming messages.
    """
    is_active = F.col("_active")
    state_columns = ["out_degree", "_active", *program.start]
    message_columns = [F.col("dst").alias("doc_id"), program.message.alias("message")]
    message_agg = program.combine("message").alias("message")
    changes = {**program.update, "_active": ~F.lit(program.halt).eqNullSafe(True)}
    updates = {
        name: F.when(is_active, new).otherwise(F.col(name))
        for name, new in changes.items()
    }
    metric_exprs = {"_n_active": F.count_if(is_active), **program.shared}

    initial_state = graph.vertices.withColumns(
        {**program.start, "_active": F.lit(True)}
    )
    state, metrics = checkpoint_measured(initial_state, **metric_exprs)
    for superstep in range(1, max_supersteps + 1):
        if not metrics["_n_active"]:
            break
        messages = graph.along_edges(state.filter(is_active)).select(*message_columns)
        received = messages.groupBy("doc_id").agg(message_agg).hint("shuffle_hash")
        # Observing here also keeps the changing shared values out of the aggregation's generated
        # code, so it is compiled only once.
        joined, observation = observe(
            state.join(received, "doc_id", "left"), n=F.count("message")
        )
        shared = [F.lit(metrics[name]).alias(name) for name in program.shared]
        next_state = (
            joined.select("*", *shared)
            .withColumns(updates)
            .select("doc_id", *state_columns)
        )
        state, metrics = checkpoint_measured(next_state, **metric_exprs)
        log.info("superstep %d reached %d vertices", superstep, observation.get["n"])
    return graph.hand_back(state.select("doc_id", *program.start))


def min_label_propagation() -> VertexProgram:
    """Propagate the minimum id along edges; a vertex halts once it receives no smaller label."""
    has_smaller_label = F.coalesce(F.col("message") < F.col("label"), F.lit(False))
    return VertexProgram(
        start={"label": F.col("doc_id"), "n_changes": F.lit(0)},
        message=F.col("label"),
        combine=F.min,
        update={
            "label": F.least("label", "message"),
            "n_changes": F.col("n_changes") + has_smaller_label.cast("int"),
        },
        halt=~has_smaller_label,
    )
