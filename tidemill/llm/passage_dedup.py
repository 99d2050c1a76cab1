"""Exact substring deduplication across a corpus, using sharded suffix arrays.

A *window* is a substring of ``width`` bytes within one text. Merging every pair of shard suffix arrays would be
quadratic in the corpus size, so the data is sharded by content. A window's *anchor* is its minimizer: the smallest hash
of its byte n-grams. Identical windows have the same anchor, and adjacent windows usually share one.

1. Split texts into runs of windows with the same anchor. If an anchor is unique, its whole run is a first occurrence.
2. Deduplicate the remaining runs, keeping the earliest, then sort their bytes by anchor and split them into shards.
3. Use each shard's suffix array and LCP array to find the first occurrence of every window within that shard.
4. An anchor can cross a shard boundary or span thousands of shards. Merge those shards' sorted windows by binary search.
5. Treat every window that is not a first occurrence as a duplicate.

Hashes only determine where bytes are compared, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.llm.batches import (
    ColumnBatch,
    append_columns,
    to_binary_array,
    flatten_with_offsets,
    to_list_array,
    map_batches,
    map_groups,
    lengths_to_offsets,
    find_run_starts,
    iter_slices,
    expand_ranges,
)
from tidemill.llm.hashing import SpanHasher, ngram_hashes
from tidemill.llm.rows import KeyedRows, hint_shuffle_hash, releasing_shuffles
from tidemill.llm.suffix_array import SuffixArray
from tidemill.scratch import IntermediateResults, materialize, unique_name
from tidemill.session import get_shuffle_partitions

SHARD_BYTES = 1 << 19

_WINDOWS_PER_CHUNK = 1 << 15
_DOCUMENTS_PER_MERGE = 2_000


def remove_repeated_passages(
    docs: DataFrame,
    width: int = 100,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every byte covered by a ``width``-byte substring that also occurs earlier, ordered by id and position.

    Adds ``removed``, the maximal removed spans as (start, stop) UTF-8 byte offsets, and ``kept_bytes``, the remaining
    content. The latter is binary because a span boundary can fall inside a character. Substrings are matched against
    the original input and may overlap, but never cross documents. Null text is treated as empty, and text shorter than
    ``width`` is kept even if duplicated. Long texts are not truncated. Null ids sort last, and a duplicate row counts
    as a later occurrence. Empty input returns no rows, and the added columns overwrite existing columns of the same
    name.
    """
    if width < 1:
        raise ValueError("a passage has at least one byte")
    keyed = KeyedRows(docs, id_column)
    texts_df = keyed.select(text=F.col(text_column))
    spans_column = unique_name("new")
    with IntermediateResults(docs.sparkSession) as intermediates, releasing_shuffles(
        docs.sparkSession
    ):
        unique_spans_df = intermediates.store(
            _find_unique_anchor_spans(texts_df, width)
        )
        runs_df = intermediates.store(
            _deduplicate_runs(
                texts_df.join(
                    hint_shuffle_hash(_collect_spans(unique_spans_df, "new")),
                    "key",
                    "left",
                ),
                width,
            )
        )
        first_spans_df = _find_first_occurrences(
            runs_df, width, shard_bytes, keyed.count // _DOCUMENTS_PER_MERGE + 1
        )
        annotated_df = keyed.attach(
            materialize(
                _collect_spans(unique_spans_df.union(first_spans_df), spans_column)
            )
        )
    input_struct = F.struct(
        F.col(text_column).alias("text"), F.col(spans_column).alias("new")
    )
    schema = "removed array<struct<start: long, stop: long>>, kept_bytes binary"
    return append_columns(
        annotated_df, input_struct, partial(_remove_duplicate_spans, width), schema
    ).drop(spans_column)


def _collect_spans(spans_df: DataFrame, output_column: str) -> DataFrame:
    """Collect each text's spans into one array, whose size is bounded by the text length."""
    return spans_df.groupBy("key").agg(F.collect_list("span").alias(output_column))


def _find_unique_anchor_spans(texts_df: DataFrame, width: int) -> DataFrame:
    """Return the spans of windows that must be first occurrences because their anchor is unique in the corpus."""
    runs_df = map_batches(
        texts_df,
        partial(_extract_all_runs, width),
        "anchor long, key long, span long, places int",
    )
    anchor_counts_df = runs_df.groupBy("anchor").agg(
        F.sum("places"), F.min("key"), F.min("span")
    )
    unique_df = (
        anchor_counts_df.toDF("anchor", "places", "key", "span")
        .filter("places = 1")
        .select("key", "span")
    )
    return map_batches(
        unique_df.repartition("key").sortWithinPartitions("key", "span"),
        _merge_adjacent_spans,
        "key long, span long",
    )


def _deduplicate_runs(annotated_df: DataFrame, width: int) -> DataFrame:
    """Deduplicate the runs with non-unique anchors by their bytes, keeping the earliest position of each."""
    # Run boundaries depend on the preceding texts, so sort to keep task retries deterministic.
    annotated_df = annotated_df.sortWithinPartitions("key")
    shared_runs_df = map_batches(
        annotated_df,
        partial(_extract_shared_runs, width),
        "anchor long, key long, start long, bytes binary",
    )
    earliest = F.min(F.struct("key", "start")).alias("earliest")
    return (
        shared_runs_df.groupBy("anchor", "bytes")
        .agg(earliest)
        .select("anchor", "earliest.*", "bytes")
    )


def _find_first_occurrences(
    runs_df: DataFrame, width: int, shard_bytes: int, merges: int
) -> DataFrame:
    """Use suffix arrays to find the spans of windows in ``runs_df`` that are first occurrences."""
    sort_columns = "anchor", "key", "start"
    sorted_df = runs_df.repartitionByRange(
        get_shuffle_partitions(runs_df), *sort_columns
    ).sortWithinPartitions(*sort_columns)
    search_fn = partial(_search_shards, width, shard_bytes, merges)
    candidates_df = map_batches(
        sorted_df,
        search_fn,
        "merge long, windows binary, keys array<long>, spans array<long>",
    )
    return map_groups(
        candidates_df, ["merge"], partial(_merge_shards, width), "key long, span long"
    )


def _pack_spans(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Pack each (start, stop) range of window positions within a text into one 64-bit integer."""
    return starts << 32 | stops


def _unpack_spans(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return spans >> 32, spans & 0xFFFFFFFF


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    )


class _AnchoredRuns(NamedTuple):
    """Window position ranges, each with its string index (``owners``), anchor and anchor count (``places``)."""

    starts: np.ndarray
    stops: np.ndarray
    owners: np.ndarray
    anchors: np.ndarray
    places: np.ndarray


def _iter_anchored_runs(
    data: np.ndarray, offsets: np.ndarray, width: int
) -> Iterator[_AnchoredRuns]:
    """Split the windows of concatenated strings into runs that share an anchor."""
    ngram_size = 1 << max(width // 3, 1).bit_length() - 1
    boundaries = np.sort(
        np.concatenate([offsets, np.maximum(offsets[1:] - width + 1, offsets[:-1])])
    )
    for chunk_start in range(0, len(data) - width + 1, _WINDOWS_PER_CHUNK):
        hashes = ngram_hashes(
            data[chunk_start : chunk_start + _WINDOWS_PER_CHUNK + width - 1], ngram_size
        )
        anchor_positions = _sliding_argmin(hashes, width - ngram_size + 1)
        chunk_boundaries = boundaries[
            slice(
                *np.searchsorted(
                    boundaries, [chunk_start, chunk_start + len(anchor_positions)]
                )
            )
        ]
        starts = np.union1d(
            find_run_starts(anchor_positions) + chunk_start, chunk_boundaries
        )
        stops = np.append(starts[1:], chunk_start + len(anchor_positions))
        string_idx = np.searchsorted(offsets, starts, "right") - 1
        in_bounds = starts + width <= offsets[string_idx + 1]
        starts = starts[in_bounds]
        stops = stops[in_bounds]
        string_idx = string_idx[in_bounds]
        anchors = hashes[anchor_positions[starts - chunk_start]].view(np.int64)
        group_starts = find_run_starts(string_idx, anchors)
        counts = np.diff(group_starts, append=len(starts))
        yield _AnchoredRuns(
            starts[group_starts],
            stops[group_starts + counts - 1],
            string_idx[group_starts],
            anchors[group_starts],
            counts,
        )


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window of hashes, comparing only their high bits."""
    index_mask = (1 << (_WINDOWS_PER_CHUNK + window_size).bit_length()) - 1
    minima = hashes & ~np.uint64(index_mask) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while step := min(covered, window_size - covered):
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & index_mask).view(np.int64)


def _extract_all_runs(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    for docs in _slice_batches(batches):
        (data, offsets), keys = (
            flatten_with_offsets(docs["text"]),
            docs["key"].to_numpy(),
        )
        for runs in _iter_anchored_runs(data, offsets, width):
            spans = _pack_spans(
                runs.starts - offsets[runs.owners], runs.stops - offsets[runs.owners]
            )
            yield {
                "anchor": runs.anchors,
                "key": keys[runs.owners],
                "span": spans,
                "places": runs.places,
            }


def _merge_adjacent_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    """Merge adjacent spans of the same text. The input must be sorted by key and span."""
    for batch in batches:
        keys, (starts, stops) = batch["key"].to_numpy(), _unpack_spans(
            batch["span"].to_numpy()
        )
        group_starts = np.flatnonzero(
            np.append(True, (keys[1:] != keys[:-1]) | (starts[1:] != stops[:-1]))
        )
        yield {
            "key": keys[group_starts],
            "span": _pack_spans(
                starts[group_starts], np.maximum.reduceat(stops, group_starts)
            ),
        }


def _find_unresolved_byte_ranges(
    docs: pa.RecordBatch, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start byte, stop byte and row index of each maximal run of windows not covered by ``new``."""
    spans, span_offsets = flatten_with_offsets(docs["new"])
    starts, stops = (
        bound + np.repeat(offsets[:-1], np.diff(span_offsets))
        for bound in _unpack_spans(spans)
    )
    window_limits = np.maximum(offsets[1:] - width + 1, offsets[:-1])
    gap_stops = np.sort(np.concatenate([starts, window_limits]))
    gap_starts = np.sort(np.concatenate([stops, offsets[:-1]]))
    non_empty = gap_starts < gap_stops
    return (
        gap_starts[non_empty],
        gap_stops[non_empty] + width - 1,
        np.searchsorted(offsets, gap_starts[non_empty], "right") - 1,
    )


def _extract_shared_runs(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    for docs in _slice_batches(batches):
        data, offsets = flatten_with_offsets(docs["text"])
        starts, stops, row_idx = _find_unresolved_byte_ranges(docs, offsets, width)
        regions = np.concatenate(
            [data[:0], *(data[start:stop] for start, stop in zip(starts, stops))]
        )
        region_offsets = lengths_to_offsets(stops - starts)
        keys = docs["key"].to_numpy()[row_idx]
        shifts = starts - offsets[row_idx] - region_offsets[:-1]
        for runs in _iter_anchored_runs(regions, region_offsets, width):
            byte_stops = runs.stops + width - 1
            yield {
                "anchor": runs.anchors,
                "key": keys[runs.owners],
                "start": runs.starts + shifts[runs.owners],
                "bytes": to_binary_array(
                    regions[expand_ranges(runs.starts, byte_stops)],
                    lengths_to_offsets(byte_stops - runs.starts),
                ),
            }


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Split a partition's sorted runs into shards, preferably between anchors.

    Yields each shard along with its anchors that may also occur in other shards.
    """
    buffer, boundary_anchors = None, []
    for batch in batches:
        if buffer is None:
            buffer = batch
            boundary_anchors = [batch["anchor"][0].as_py()]
        else:
            buffer = pa.concat_batches([buffer, batch])
        while (offsets := flatten_with_offsets(buffer["bytes"])[1])[
            -1
        ] > shard_bytes and len(buffer) > 1:
            anchors = buffer["anchor"].to_numpy()
            max_rows = max(np.searchsorted(offsets, shard_bytes, "right") - 1, 1)
            split_idx = np.searchsorted(anchors, anchors[max_rows]) or max_rows
            split_anchors = (
                [anchors[split_idx]]
                if anchors[split_idx] == anchors[split_idx - 1]
                else []
            )
            yield buffer[:split_idx], boundary_anchors + split_anchors
            buffer = buffer[split_idx:]
            boundary_anchors = split_anchors
    if buffer is not None:
        yield buffer, [*boundary_anchors, buffer["anchor"][-1].as_py()]


def _search_shards(
    width: int, shard_bytes: int, merges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    """Yield each shard's first occurrences: one row of final spans, plus sorted windows to merge across shards."""
    for shard, boundary_anchors in _split_into_shards(batches, shard_bytes):
        suffixes = SuffixArray(*flatten_with_offsets(shard["bytes"]))
        # An anchor's runs are in corpus order, so the smallest position among identical windows is the earliest.
        first_positions = np.minimum.reduceat(
            suffixes.order, np.flatnonzero(suffixes.common_prefixes(width) < width)
        )
        first_positions = first_positions[suffixes.room[first_positions] >= width]
        row_idx = np.repeat(np.arange(len(shard)), np.diff(suffixes.starts))
        anchors = shard["anchor"].to_numpy()
        keys = shard["key"].to_numpy()
        shifts = shard["start"].to_numpy() - suffixes.starts[:-1]
        needs_merge = np.isin(anchors, boundary_anchors)[row_idx[first_positions]]

        is_final = np.zeros(len(row_idx), bool)
        is_final[first_positions[~needs_merge]] = True
        starts, stops = (
            np.flatnonzero(np.diff(is_final, prepend=False)).reshape(-1, 2).T
        )
        if len(starts):
            spans = _pack_spans(
                starts + shifts[row_idx[starts]], stops + shifts[row_idx[starts]]
            )
            passthrough_key = anchors[row_idx[starts[0]]] | np.iinfo(np.int64).min
            yield {
                "merge": [passthrough_key],
                "windows": [None],
                "keys": [keys[row_idx[starts]]],
                "spans": [spans],
            }

        if len(pending := first_positions[needs_merge]):
            buckets = SpanHasher(suffixes.bytes)(pending, pending + width) % merges
            bucket_order = np.argsort(buckets, kind="stable")
            pending = pending[bucket_order]
            buckets = buckets[bucket_order]
            bucket_offsets = np.append(find_run_starts(buckets), len(pending))
            starts = pending + shifts[row_idx[pending]]
            yield {
                "merge": buckets[bucket_offsets[:-1]],
                "windows": to_binary_array(
                    sliding_window_view(suffixes.bytes, width)[pending].ravel(),
                    bucket_offsets * width,
                ),
                "keys": to_list_array(keys[row_idx[pending]], bucket_offsets),
                "spans": to_list_array(_pack_spans(starts, starts + 1), bucket_offsets),
            }


class _SortedWindows(NamedTuple):
    """Distinct windows in byte order, each with its earliest known occurrence."""

    windows: np.ndarray
    keys: np.ndarray
    spans: np.ndarray


def _merge_sorted_windows(
    left: _SortedWindows, right: _SortedWindows | None = None
) -> _SortedWindows:
    """Merge ``right`` into ``left`` by binary search, inserting new windows and keeping the earliest occurrence."""
    if right is None:
        return left
    insert_idx = np.searchsorted(left.windows, right.windows)
    left_idx = np.minimum(insert_idx, len(left.windows) - 1)
    is_match = left.windows[left_idx] == right.windows
    is_earlier = is_match & np.where(
        right.keys == left.keys[left_idx],
        right.spans < left.spans[left_idx],
        right.keys < left.keys[left_idx],
    )
    keys, spans = left.keys.copy(), left.spans.copy()
    keys[left_idx[is_earlier]], spans[left_idx[is_earlier]] = (
        right.keys[is_earlier],
        right.spans[is_earlier],
    )
    column_pairs = zip((left.windows, keys, spans), right)
    return _SortedWindows(
        *(
            np.insert(left_col, insert_idx[~is_match], right_col[~is_match])
            for left_col, right_col in column_pairs
        )
    )


def _merge_shards(width: int, found: pa.RecordBatch) -> ColumnBatch:
    (keys, offsets), (spans, _) = flatten_with_offsets(
        found["keys"]
    ), flatten_with_offsets(found["spans"])
    if found["windows"].null_count:
        return {"key": keys, "span": spans}
    windows = flatten_with_offsets(found["windows"])[0].view(f"S{width}")
    sorted_lists = [
        _SortedWindows(windows[part], keys[part], spans[part])
        for part in starmap(slice, pairwise(offsets))
    ]
    while len(sorted_lists) > 1:
        sorted_lists = [
            _merge_sorted_windows(*sorted_lists[i : i + 2])
            for i in range(0, len(sorted_lists), 2)
        ]
    return {"key": sorted_lists[0].keys, "span": sorted_lists[0].spans}


def _remove_duplicate_spans(width: int, judged: pa.StructArray) -> ColumnBatch:
    docs = pa.RecordBatch.from_struct_array(judged)
    data, offsets = flatten_with_offsets(docs["text"])
    starts, stops, row_idx = _find_unresolved_byte_ranges(docs, offsets, width)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > stops[:-1]) | (row_idx[1:] != row_idx[:-1])
    starts, stops, row_idx = (
        starts[is_boundary[:-1]],
        stops[is_boundary[1:]],
        row_idx[is_boundary[:-1]],
    )
    span_offsets = np.searchsorted(row_idx, np.arange(len(docs) + 1))
    removed_spans = pa.StructArray.from_arrays(
        [starts - offsets[row_idx], stops - offsets[row_idx]], ["start", "stop"]
    )
    kept_bytes = np.concatenate(
        [data[start:stop] for start, stop in zip([0, *stops], [*starts, len(data)])]
    )
    return {
        "removed": to_list_array(removed_spans, span_offsets),
        "kept_bytes": to_binary_array(
            kept_bytes, offsets - lengths_to_offsets(stops - starts)[span_offsets]
        ),
    }
