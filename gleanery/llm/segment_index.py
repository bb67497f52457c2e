"""An in-memory index for finding near duplicates of earlier lines in a block by edit distance.

This is a partition-based similarity join (Pass-Join: Li, Deng, Wang and Feng, VLDB 2011). A line
with edit threshold t is split into t + 1 segments. In any near duplicate, some segment i is
unchanged with i edits before it and at most t - i after it, which bounds its shift from either end.
Each substring of a query line is looked up in the index once, regardless of t. Candidate pairs are
pruned by two lower bounds on their distance, then verified with a banded edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gleanery.llm.batches import (
    sizes_to_offsets,
    as_byte_buffer,
    release_memory,
    sorted_distinct,
)
from gleanery.llm.edit_distance import pairs_within_edit_distance

_CHARACTER_CLASSES = 32
_HASH_BATCH_SIZE = 1 << 16
_VERIFY_BATCH_SIZE = 1 << 20
_MATCH_BATCH_SIZE = 1 << 17
_QGRAM_WIDTH = 8
_LOW_BITS_MASK = (1 << 31) - 1
_HASH_MULTIPLIER = 0x9E3779B1
# Terminates a sorted array so that binary searches always return an in-bounds index.
_END_SENTINEL = np.iinfo(np.int64).max


class EditThreshold(NamedTuple):
    """A threshold of one edit per ``chars_per_edit`` characters, capped at ``max_edits`` if set."""

    chars_per_edit: int
    max_edits: int | None = None

    def edits(self, lengths: np.ndarray) -> np.ndarray:
        return np.clip(lengths // self.chars_per_edit, 0, self.max_edits)

    def width(self, lengths: np.ndarray) -> np.ndarray:
        """Return segment widths that are valid for lines of these lengths or longer."""
        edits = self.edits(lengths)
        return edits * self.chars_per_edit // (edits + 1)


class _BloomFilter:
    """A Bloom filter where each hash sets two bits of one word. False positives are possible."""

    def __init__(self, n_words: int) -> None:
        self.shift = 32 - max(1, int(n_words).bit_length())
        self.words = np.zeros(1 << 32 - self.shift, np.uint32)

    def add(self, hashes: np.ndarray) -> None:
        np.bitwise_or.at(self.words, hashes >> self.shift, self._bits(hashes))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may have been added."""
        bits = self._bits(hashes)
        return np.flatnonzero(
            self.words.take(hashes >> self.shift, mode="wrap") & bits == bits
        )

    @staticmethod
    def _bits(hashes: np.ndarray) -> np.ndarray:
        return np.uint32(1) << (hashes & 31) | np.uint32(1) << (hashes >> 5 & 31)


class SegmentIndex:
    """An inverted index of the segments of ordered lines, each long enough to allow an edit."""

    def __init__(self, lines: pa.Array, rule: EditThreshold) -> None:
        self.lines = lines
        self.rule = rule
        self.lengths = _char_lengths(lines)
        self.width = int(rule.width(self.lengths.min()))
        n_segments = rule.edits(self.lengths) + 1
        self.strides = self.lengths // n_segments
        self.counts = _character_counts(lines, self.lengths)
        offsets = sizes_to_offsets(n_segments).astype(np.int32)

        # Two Bloom filters reject most substrings without a binary search: one that fits in the CPU
        # cache checks for a segment at any position, and a larger one checks its position bucket.
        self.anywhere = _BloomFilter(offsets[-1] // 4)
        self.in_zone = _BloomFilter(offsets[-1] // 2)
        self.zone_bits = int(2 * n_segments.max() - 2).bit_length()
        keys = np.arange(offsets[-1] + 1, dtype=np.int64)
        for batch in _batch_slices(self.lengths, _HASH_BATCH_SIZE):
            line_ids, segment_ids = _enumerate_groups(n_segments[batch])
            starts = segment_ids * self.strides[batch][line_ids]
            positions = sizes_to_offsets(self.lengths[batch])[line_ids] + starts
            hashes = _substring_hashes(_code_points(lines[batch]), self.width)[
                positions
            ]
            self.anywhere.add(hashes)
            # Segment i shifts by at most i, and a position bucket is wider than that whole range.
            self.in_zone.add(self._zoned(hashes, starts - segment_ids))
            self.in_zone.add(self._zoned(hashes, starts + segment_ids))
            keys[offsets[batch.start] : offsets[batch.stop]] |= (
                hashes.astype(np.int64) << 31
            )
        keys[-1] = _END_SENTINEL
        keys.sort()

        # Deduplicate entries by (hash, line id), storing the first and last segment id of each.
        segment_ids = keys[:-1].astype(np.int32) & _LOW_BITS_MASK
        line_ids = np.repeat(np.arange(len(lines), dtype=np.int32), n_segments)[
            segment_ids
        ]
        keys[:-1] += line_ids - segment_ids
        segment_ids -= offsets[line_ids]
        del line_ids
        release_memory()
        is_new_key = np.append(True, keys[1:] != keys[:-1])
        keys = keys[is_new_key]
        self.keys = keys
        self.first = segment_ids[is_new_key[:-1]]
        self.last = segment_ids[is_new_key[1:]]

    def near(self, lines: pa.Array, n_earlier: np.ndarray) -> np.ndarray:
        """Flag each line that is a near duplicate of any of the first ``n_earlier`` indexed lines."""
        matched = np.zeros(len(lines), bool)
        lengths = _char_lengths(lines)
        for batch, substrings in self._likely_segments(lines, lengths):
            matched[batch] = self._near(
                lines[batch], lengths[batch], substrings, n_earlier[batch]
            )
        return matched

    def _zoned(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return (hashes ^ (starts >> self.zone_bits).astype(np.uint32)) * np.uint32(
            _HASH_MULTIPLIER
        )

    def _likely_segments(
        self, lines: pa.Array, lengths: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield slices of lines, each with its substrings that pass both Bloom filters.

        Each substring is a row of (hash, line id within the slice, first start, last start).
        """
        first_row, candidates = 0, []
        for batch in _batch_slices(lengths, _HASH_BATCH_SIZE):
            hashes = _substring_hashes(_code_points(lines[batch]), self.width)
            positions = self.anywhere.find(hashes)
            offsets = sizes_to_offsets(lengths[batch])
            starts = positions - np.repeat(
                offsets[:-1], np.diff(positions.searchsorted(offsets))
            )
            positions = positions[
                self.in_zone.find(self._zoned(hashes[positions], starts))
            ]
            candidates.append(
                _merge_duplicate_substrings(hashes[positions], positions, offsets)
                + [0, batch.start - first_row, 0, 0]
            )
            if (
                batch.stop == len(lines)
                or sum(map(len, candidates)) >= _MATCH_BATCH_SIZE
            ):
                yield slice(first_row, batch.stop), np.concatenate(candidates)
                first_row, candidates = batch.stop, []

    def _near(
        self,
        lines: pa.Array,
        lengths: np.ndarray,
        substrings: np.ndarray,
        n_earlier: np.ndarray,
    ) -> np.ndarray:
        counts = np.zeros((len(lines), _CHARACTER_CLASSES + 1), np.int16)
        has_counts = np.zeros(len(lines), bool)
        line_ids, starts, low, high = self._look_up(substrings, n_earlier)
        matched, checked_pairs, step = (
            np.zeros(len(lines), bool),
            np.array([_END_SENTINEL]),
            1,
        )
        # Scan entries in growing batches and stop at each line's first match, to avoid enumerating
        # all pairs in a large cluster of near duplicates.
        while len(line_ids):
            hits, entry_offsets = _enumerate_groups(np.minimum(high - low, step))
            query_ids, entries = line_ids[hits], low[hits] + entry_offsets
            indexed_ids = self.keys[entries] & _LOW_BITS_MASK
            in_range = self._in_place(
                entries, indexed_ids, starts.take(hits, axis=0), lengths[query_ids]
            )
            pairs = sorted_distinct((query_ids << 31 | indexed_ids)[in_range])
            pairs = pairs[checked_pairs[checked_pairs.searchsorted(pairs)] != pairs]
            query_ids, indexed_ids = np.divmod(pairs, 1 << 31)
            max_edits = self.rule.edits(
                np.minimum(lengths[query_ids], self.lengths[indexed_ids])
            )
            new_ids = sorted_distinct(query_ids[~has_counts[query_ids]])
            counts[new_ids], has_counts[new_ids] = (
                _character_counts(lines.take(new_ids), lengths[new_ids]),
                True,
            )
            # An edit changes at most two of the counts, by one each.
            is_candidate = (
                np.abs(counts[query_ids] - self.counts[indexed_ids]).sum(axis=1)
                <= 2 * max_edits
            )
            if is_candidate.any():
                pairs, query_ids, indexed_ids, max_edits = (
                    x[is_candidate] for x in (pairs, query_ids, indexed_ids, max_edits)
                )
                matched[
                    query_ids[self._verify(lines, query_ids, indexed_ids, max_edits)]
                ] = True
                checked_pairs = np.insert(
                    checked_pairs, checked_pairs.searchsorted(pairs), pairs
                )
            pending = (low + step < high) & ~matched[line_ids]
            line_ids, starts, low, high = (
                x[pending] for x in (line_ids, starts, low + step, high)
            )
            step = min(2 * step, 1 + _MATCH_BATCH_SIZE // max(1, len(line_ids)))
        return matched

    def _verify(
        self,
        lines: pa.Array,
        query_ids: np.ndarray,
        indexed_ids: np.ndarray,
        max_edits: np.ndarray,
    ) -> np.ndarray:
        matched = np.zeros(len(query_ids), bool)
        lengths = self.lengths[indexed_ids]
        for rows in _batch_slices(lengths, _HASH_BATCH_SIZE):
            n_missing = _count_missing_qgrams(
                self.lines.take(indexed_ids[rows]), lines.take(query_ids[rows])
            )
            matched[rows] = n_missing <= max_edits[rows]
        candidates = np.flatnonzero(matched)
        for batch in _batch_slices(lengths[candidates], _VERIFY_BATCH_SIZE):
            rows = candidates[batch]
            texts = (
                lines.take(query_ids[rows]).to_pylist()
                + self.lines.take(indexed_ids[rows]).to_pylist()
            )
            pairs = np.arange(len(texts)).reshape(2, -1).T
            matched[rows] = pairs_within_edit_distance(texts, pairs, max_edits[rows])
        return matched

    def _look_up(
        self, substrings: np.ndarray, n_earlier: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the line id, starts and entry range of each substring matching an earlier line."""
        # Search in ascending key order for CPU cache locality.
        substrings = substrings.take(np.argsort(substrings[:, 0]), axis=0)
        keys = substrings[:, 0] << 31
        line_ids = substrings[:, 1]
        low = self.keys.searchsorted(keys)
        end_keys = keys + n_earlier[line_ids]
        hits = np.flatnonzero(self.keys[low] < end_keys)
        return (
            line_ids[hits],
            substrings[hits, 2:],
            low[hits],
            self.keys.searchsorted(end_keys[hits]),
        )

    def _in_place(
        self,
        entries: np.ndarray,
        indexed_ids: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Flag the substrings that pass the length and position filters for their index entries."""
        first = self.first[entries]
        last = self.last[entries]
        strides = self.strides[indexed_ids]
        length_diff = lengths - self.lengths[indexed_ids]
        max_edits = self.rule.edits(np.minimum(lengths, self.lengths[indexed_ids]))
        min_start = first * strides + np.maximum(
            -first, length_diff - (max_edits - first)
        )
        max_start = last * strides + np.minimum(last, length_diff + (max_edits - last))
        return (
            (np.abs(length_diff) <= max_edits)
            & (min_start <= starts[:, 1])
            & (starts[:, 0] <= max_start)
        )


def _char_lengths(lines: pa.Array) -> np.ndarray:
    return pc.utf8_length(lines).to_numpy().astype(np.int64)


def _code_points(lines: pa.Array) -> np.ndarray:
    return np.frombuffer(
        str(as_byte_buffer(lines)[0], "utf-8").encode("utf-32-le"), np.uint32
    )


def _batch_slices(lengths: np.ndarray, batch_size: int) -> list[slice]:
    """Return slices that group lines into batches of about ``batch_size`` characters."""
    starts = np.flatnonzero(np.diff(np.cumsum(lengths) // batch_size, prepend=-1))
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(lengths)])]


def _enumerate_groups(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group id and index within its group, given the group sizes."""
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    return group_ids, np.arange(len(group_ids)) - sizes_to_offsets(sizes)[group_ids]


def _merge_duplicate_substrings(
    hashes: np.ndarray, positions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Merge duplicate substrings within each line, so that repetitive lines produce few rows."""
    keys = np.sort(hashes.astype(np.int64) << 31 | positions)
    hashes = keys >> 31
    positions = keys & _LOW_BITS_MASK
    line_ids = offsets.searchsorted(positions, "right") - 1
    boundaries = np.flatnonzero(np.diff(hashes << 31 | line_ids, prepend=-1, append=-1))
    first = boundaries[:-1]
    last = boundaries[1:] - 1
    starts = positions - offsets[line_ids]
    return np.column_stack(
        (hashes[first], line_ids[first], starts[first], starts[last])
    )


def _substring_hashes(code_points: np.ndarray, width: int) -> np.ndarray:
    """Hash every substring of ``width`` characters by repeatedly doubling the window size."""
    hashes, window_size = code_points, 1
    while window_size < width:
        step = min(window_size, width - window_size)
        combined = hashes[:-step] * np.uint32(
            pow(_HASH_MULTIPLIER, window_size, 1 << 32)
        )
        combined += hashes[step:]
        hashes, window_size = combined, window_size + step
    return hashes * np.uint32(_HASH_MULTIPLIER)


def _character_counts(lines: pa.Array, lengths: np.ndarray) -> np.ndarray:
    """Return a character class histogram for each line, with the line length in the last column.

    Counts wrap on overflow, which can only underestimate the difference between two counts.
    """
    n_columns = _CHARACTER_CLASSES + 1
    counts = np.empty((len(lines), n_columns), np.int16)
    for batch in _batch_slices(lengths, _HASH_BATCH_SIZE):
        n_bins = counts[batch].size
        bins = np.repeat(np.arange(0, n_bins, n_columns), lengths[batch])
        bins += _code_points(lines[batch]) & _CHARACTER_CLASSES - 1
        counts[batch] = np.bincount(bins, minlength=n_bins).reshape(-1, n_columns)
    counts[:, -1] = lengths
    return counts


def _count_missing_qgrams(lines: pa.Array, query_lines: pa.Array) -> np.ndarray:
    """Count each line's disjoint q-grams absent from its query line, a lower bound on edits."""
    lengths = _char_lengths(lines)
    salts = np.arange(len(lines), dtype=np.uint32) * _HASH_MULTIPLIER
    hashes = _substring_hashes(_code_points(query_lines), _QGRAM_WIDTH)
    hashes += np.repeat(salts, _char_lengths(query_lines))[: len(hashes)]
    shift = max(0, 29 - len(hashes).bit_length())
    present = np.zeros(1 << 32 - shift, bool)
    present.put(hashes >> shift, True)
    line_ids, qgram_ids = _enumerate_groups(lengths // _QGRAM_WIDTH)
    starts = sizes_to_offsets(lengths)[line_ids] + qgram_ids * _QGRAM_WIDTH
    qgram_hashes = (
        _substring_hashes(_code_points(lines), _QGRAM_WIDTH)[starts] + salts[line_ids]
    )
    return np.bincount(
        line_ids[~present.take(qgram_hashes >> shift)], minlength=len(lines)
    )
