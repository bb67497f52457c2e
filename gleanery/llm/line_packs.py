"""Build and search packs: lines routed to the same blocks, compressed once into one shuffle row."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gleanery.llm.batches import to_numpy_mask, release_memory, slices
from gleanery.llm.segment_index import EditThreshold, SegmentIndex

ROUTE_COLUMNS = ["home", "lowest", "highest"]
PACKS_SCHEMA = (
    "home bigint, lowest bigint, highest bigint, line_hash bigint, pack binary"
)
POSITIONS_SCHEMA = "row_key bigint, number int"
_COALESCE_BYTES = 16 << 20
_PACK_BYTES = 1 << 18
_SEARCH_BATCH_BYTES = 8 << 20


def pack_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group lines by route and yield compressed packs as ``PACKS_SCHEMA`` batches.

    Each row holds a route, the hash of the pack's first line, and the lines with their positions.
    """
    for lines in _coalesce_batches(batches, _COALESCE_BYTES):
        _, row_indices = np.unique(lines["line_hash"].to_numpy(), return_index=True)
        routes = np.array([lines[name].to_numpy() for name in ROUTE_COLUMNS])
        row_indices = row_indices[np.lexsort(routes[::-1, row_indices])]
        boundaries = np.flatnonzero(np.diff(routes[:, row_indices]).any(axis=0)) + 1
        sizes, pack_indices = (
            pc.binary_length(lines["line"]).to_numpy()[row_indices],
            [],
        )
        for start, stop in pairwise([0, *boundaries, len(row_indices)]):
            pack_indices += slices(
                row_indices[start:stop], _PACK_BYTES, sizes[start:stop]
            )
        payload = lines.select(["doc_id", "row_key", "number", "line"])
        packs = pa.array(
            [_serialize_pack(payload.take(indices)) for indices in pack_indices],
            pa.binary(),
        )
        metadata = lines.select([*ROUTE_COLUMNS, "line_hash"]).take(
            [indices[0] for indices in pack_indices]
        )
        yield metadata.append_column("pack", packs)
    release_memory()


def search_tiles(
    batches: Iterable[pa.RecordBatch], rule: EditThreshold
) -> Iterator[pa.RecordBatch]:
    """Yield the positions of near-duplicate lines as ``POSITIONS_SCHEMA`` batches.

    Within each ``tile``, the ``indexed`` packs must come first. All tiles of a block index the
    same lines; only the tile with ``part`` 0 also probes the index with those lines.
    """
    rows = (row for batch in batches for row in batch.to_pylist())
    for (_, part), tile_rows in groupby(rows, itemgetter("tile", "part")):
        yield from _search_tile(tile_rows, part == 0, rule)
        release_memory()


def _search_tile(
    rows: Iterable[dict], probe_indexed_lines: bool, rule: EditThreshold
) -> Iterator[pa.RecordBatch]:
    index = None
    for is_indexed, packs in groupby(rows, itemgetter("indexed")):
        batches = (_deserialize_pack(row["pack"]) for row in packs)
        if is_indexed:
            indexed_lines = pa.concat_batches(list(batches))
            release_memory()
            doc_ids = np.unique(_non_null_doc_ids(indexed_lines))
            # Rows with identical id and text share line positions, so deduplicate by position.
            sort_keys, order = np.unique(
                _position_sort_keys(indexed_lines, doc_ids), return_index=True
            )
            indexed_lines = indexed_lines.take(order)
            release_memory()
            index = SegmentIndex(indexed_lines["line"], rule)
            probe_batches = [indexed_lines] if probe_indexed_lines else []
        else:
            probe_batches = (
                _coalesce_batches(batches, _SEARCH_BATCH_BYTES) if index else []
            )
        for lines in probe_batches:
            release_memory()
            is_near_duplicate = index.near(
                lines["line"],
                sort_keys.searchsorted(_position_sort_keys(lines, doc_ids)),
            )
            yield lines.select(["row_key", "number"]).filter(is_near_duplicate)


def _non_null_doc_ids(lines: pa.RecordBatch) -> np.ndarray:
    return lines["doc_id"].drop_null().to_numpy(zero_copy_only=False)


def _position_sort_keys(
    lines: pa.RecordBatch, sorted_doc_ids: np.ndarray
) -> np.ndarray:
    """Return binary sort keys that order any line relative to the lines of ``sorted_doc_ids``."""
    sort_keys = np.zeros(len(lines), ">u4, >u8, >u4")
    non_null_ids = _non_null_doc_ids(lines)
    ranks = (
        1
        + sorted_doc_ids.searchsorted(non_null_ids)
        + sorted_doc_ids.searchsorted(non_null_ids, "right")
    )
    sort_keys["f0"][to_numpy_mask(lines["doc_id"].is_valid())] = ranks
    sort_keys["f1"] = lines["row_key"].to_numpy().view(np.uint64) ^ np.uint64(1 << 63)
    sort_keys["f2"] = lines["number"].to_numpy()
    return sort_keys.view("S16")


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches into batches of about ``target_bytes``."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            coalesced = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield coalesced
    if buffer:
        yield pa.concat_batches(buffer)


def _serialize_pack(lines: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, lines.schema, options=options) as writer:
        writer.write_batch(lines)
    return sink.getvalue().to_pybytes()


def _deserialize_pack(pack: bytes) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(pack, options=options).read_next_batch()
