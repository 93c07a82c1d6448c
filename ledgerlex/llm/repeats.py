"""Exact substring deduplication (Lee et al. 2022).

A window is a fixed-length byte substring of one document. It is a first occurrence if no identical
window starts earlier. Merging a single corpus-wide suffix array would take a hundred shuffles, so
windows are first partitioned into groups that can be deduplicated independently:

1. A window's anchor (minimizer) is the minimum hash over its substrings of a third of its length.
   Identical windows share an anchor, as do most adjacent ones, so windows are processed in runs.
2. A run with a unique anchor holds only first occurrences, and yields no fragment to shuffle. Other
   runs are extracted as fragments, which are deduplicated before the shuffle, keeping the earliest.
3. Fragments are grouped by anchor and split into shards. Each shard is Burrows-Wheeler transformed,
   and the transforms are merged. Suffixes that share a window-length prefix are contiguous in the
   merged order, and the earliest in each such interval is the first occurrence.
4. Skewed anchors, which have too many fragments for one task, go through these steps again with
   the hash of the whole window as the anchor.

Hashes are used only for partitioning. Equality is always checked on the actual bytes.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlex.llm import bwt, columnar
from ledgerlex.llm.documents import annotate, document_key, text_or_empty
from ledgerlex.llm.words import mix_hashes
from ledgerlex.operators.lookup import Lookup
from ledgerlex.sources.parallelism import repartition_if_small
from ledgerlex.sources.scratch import stage_and_release_shuffles

WINDOW_BYTES = 100
MAX_FRAGMENTS_PER_ANCHOR = 4096

# A chunk is the ``data`` at ``offset`` in the document keyed by ``id`` and ``variant``. A span is
# a range of window start positions in a document, packed into a bigint as ``start << 32 | end``.
_CHUNK_KEY = ["id", "variant", "offset"]
_CHUNK_KEY_SCHEMA = "id bigint, variant int, offset bigint"
_LOW_32_BITS_MASK = 2**32 - 1

_HASH_BATCH_BYTES = 1 << 17
_MERGE_BATCH_BYTES = 1 << 18
_SHARD_SYMBOLS = 32_000


def remove_repeats(
    docs: DataFrame,
    window_bytes: int = WINDOW_BYTES,
    max_fragments_per_anchor: int = MAX_FRAGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Remove every byte covered by a substring of length ``window_bytes`` that also starts earlier.

    Earlier means in a document with a smaller id, or at a lower offset in the same one. Substrings
    may overlap, never cross documents, and are matched against the original input. Adds ``removed``,
    the maximal ``[start, end)`` ranges of removed UTF-8 bytes, and ``kept``, the remaining bytes.
    ``kept`` is binary because a removal can split a multi-byte character.

    Texts with the same id are ordered by their hash. ``max_fragments_per_anchor`` limits the work
    per task and does not affect the result. See ``documents`` for other edge cases.
    """
    if window_bytes < 1:
        raise ValueError("A window needs at least one byte")
    chunks_df = (
        repartition_if_small(docs.select("doc_id", "text"), "doc_id")
        .select(document_key(), text_or_empty().cast("binary").alias("data"))
        .select("document.*", F.lit(0).cast("bigint").alias("offset"), "data")
    )
    spans_df = _find_first_occurrence_spans(
        chunks_df, window_bytes, max(window_bytes // 3, 1), max_fragments_per_anchor
    )
    doc_spans_df = spans_df.groupBy(F.struct("id", "variant").alias("document")).agg(
        F.flatten(F.collect_list("spans")).alias("spans")
    )

    @F.arrow_udf(
        "struct<removed: array<struct<start: bigint, end: bigint>>, kept: binary>"
    )
    def remove_duplicates_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, span_lists in batches:
            for rows in columnar.slice_by_size(columnar.get_row_sizes(texts)):
                yield _remove_duplicate_spans(
                    texts[rows], span_lists[rows], window_bytes
                )

    def build_columns(annotation: Column) -> dict[str, Column]:
        result = remove_duplicates_udf(F.col("text"), annotation["spans"])
        return {"removed": result["removed"], "kept": result["kept"]}

    return annotate(docs, doc_spans_df, build_columns)


def _find_first_occurrence_spans(
    chunks_df: DataFrame, window: int, anchor_bytes: int, max_fragments: int
) -> DataFrame:
    """Return ``id``, ``variant`` and ``spans`` rows covering all first-occurrence windows."""
    size_kwargs = {"window": window, "anchor_bytes": anchor_bytes}
    base_schema = f"anchor bigint, {_CHUNK_KEY_SCHEMA}"
    runs_df = chunks_df.mapInArrow(
        partial(_emit_anchor_runs, **size_kwargs), f"{base_schema}, span bigint"
    )
    unique_spans_df = stage_and_release_shuffles(
        runs_df.groupBy("anchor")
        .agg(
            F.count("*").alias("runs"),
            *(F.min(name).alias(name) for name in [*_CHUNK_KEY, "span"]),
        )
        .filter(F.col("runs") == 1)
        .repartition(*_CHUNK_KEY)
        .groupBy(*_CHUNK_KEY)
        .agg(F.collect_list("span").alias("spans"))
    )
    fragments_df = stage_and_release_shuffles(
        chunks_df.join(unique_spans_df.hint("merge"), _CHUNK_KEY, "left")
        .mapInArrow(
            partial(_extract_fragments, **size_kwargs), f"{base_schema}, data binary"
        )
        .groupBy("anchor", "data")
        .agg(F.min(F.struct(*_CHUNK_KEY)).alias("earliest"))
        .select("anchor", "earliest.*", "data")
    )

    first_spans_df = unique_spans_df.drop("offset")
    if anchor_bytes < window:
        counts_df = fragments_df.groupBy("anchor").count()
        skewed_anchors = stage_and_release_shuffles(
            counts_df.filter(F.col("count") > max_fragments).select("anchor")
        )
        if not skewed_anchors.isEmpty():
            skewed_anchors = Lookup(skewed_anchors, ["anchor"])
            skewed_df = skewed_anchors.join(fragments_df, "left_semi").drop("anchor")
            first_spans_df = first_spans_df.union(
                _find_first_occurrence_spans(skewed_df, window, window, max_fragments)
            )
            fragments_df = skewed_anchors.join(fragments_df, "left_anti")

    groups_df = fragments_df.groupBy("anchor").agg(
        F.collect_list(F.struct(*_CHUNK_KEY, "data")).alias("fragments"),
        F.sum(F.octet_length("data")).alias("size"),
    )
    deduplicate = partial(_deduplicate_fragments, window=window)
    deduped_df = groups_df.mapInArrow(
        deduplicate, "id bigint, variant int, spans array<bigint>"
    )
    return first_spans_df.union(stage_and_release_shuffles(deduped_df))


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share one anchor occurrence and are therefore distinct."""

    anchors: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def _find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_bytes: int
) -> _AnchorRuns:
    """Return the anchor runs of all chunks, with positions relative to the start of ``data``."""
    hashes, width = data.astype(np.uint64), 1
    for multiplier in mix_hashes(
        np.arange(1, (anchor_bytes - 1).bit_length() + 1, dtype=np.uint64)
    ):
        step = min(width, anchor_bytes - width)
        hashes = hashes[:-step] * (multiplier | 1) + hashes[step:]
        width = width + step
    hashes = mix_hashes(hashes).view(np.int64)
    min_hashes = hashes
    while width < window:
        step = min(width - anchor_bytes + 1, window - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step

    # A run ends when a smaller hash enters the window or the current anchor leaves it.
    is_boundary = np.ones(len(min_hashes) + 1, bool)
    is_boundary[1:-1] = (min_hashes[1:] != min_hashes[:-1]) | (
        hashes[: len(min_hashes)] == min_hashes
    )[:-1]
    limits = offsets[1:] - window + 1
    has_windows = limits > offsets[:-1]
    is_boundary[offsets[:-1][has_windows]] = is_boundary[limits[has_windows]] = True
    bounds = np.flatnonzero(is_boundary)
    rows = np.searchsorted(offsets, bounds[:-1], "right") - 1
    valid = np.flatnonzero(bounds[:-1] < limits[rows])
    return _AnchorRuns(
        min_hashes[bounds[valid]], rows[valid], bounds[valid], bounds[valid + 1]
    )


def _emit_anchor_runs(
    batches: Iterator[pa.RecordBatch], window: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in columnar.slice_batches(batches, "data", _HASH_BATCH_BYTES):
        data, offsets = columnar.flatten_bytes(batch["data"])
        runs = _find_anchor_runs(data, offsets, window, anchor_bytes)
        shifts = (batch["offset"].to_numpy() - offsets[:-1])[runs.rows]
        chunk_keys = {name: batch[name].take(runs.rows) for name in _CHUNK_KEY}
        spans = (runs.starts + shifts) << 32 | (runs.ends + shifts)
        yield pa.record_batch({"anchor": runs.anchors, **chunk_keys, "span": spans})


def _extract_fragments(
    batches: Iterator[pa.RecordBatch], window: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield each run's bytes as a new chunk, skipping the unique-anchor runs listed in ``spans``."""
    for batch in columnar.slice_batches(batches, "data", _HASH_BATCH_BYTES):
        data, offsets = columnar.flatten_bytes(batch["data"])
        shifts = batch["offset"].to_numpy() - offsets[:-1]
        unique_spans, span_offsets = columnar.flatten_lists(batch["spans"])
        is_shared = np.ones(len(data), bool)
        is_shared[
            (unique_spans.to_numpy() >> 32)
            - shifts[columnar.offsets_to_parent_indices(span_offsets)]
        ] = False

        runs = _find_anchor_runs(data, offsets, window, anchor_bytes)
        anchors, rows, starts, ends = (field[is_shared[runs.starts]] for field in runs)
        lengths = ends - starts + window - 1
        content = data[columnar.expand_ranges(starts, lengths)]
        yield pa.record_batch(
            {
                "anchor": anchors,
                "id": batch["id"].take(rows),
                "variant": batch["variant"].take(rows),
                "offset": starts + shifts[rows],
                "data": columnar.binary_array(
                    content, columnar.lengths_to_offsets(lengths)
                ),
            }
        )


def _deduplicate_fragments(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the fragments' first-occurrence spans, in bounded batches of whole anchor groups."""
    for batch in batches:
        for group_slice in columnar.slice_by_size(
            batch["size"].to_numpy(), _MERGE_BATCH_BYTES
        ):
            fragments = pa.RecordBatch.from_struct_array(
                batch["fragments"][group_slice].flatten()
            )
            fragments = fragments.sort_by([(name, "ascending") for name in _CHUNK_KEY])
            data, offsets = columnar.flatten_bytes(fragments["data"])
            rows, starts, ends = _find_first_occurrences(data, offsets, window)
            shifts = fragments["offset"].to_numpy()[rows]
            spans = (starts + shifts) << 32 | (ends + shifts)
            yield pa.record_batch(
                {
                    "id": fragments["id"].take(rows),
                    "variant": fragments["variant"].take(rows),
                    "spans": columnar.list_array(spans, np.arange(len(spans) + 1)),
                }
            )


def _find_first_occurrences(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the string index, start and end of each range of first-occurrence windows."""
    transforms, positions = [], []
    for row_slice in columnar.slice_by_size(np.diff(offsets) + 1, _SHARD_SYMBOLS):
        bounds = offsets[row_slice.start : row_slice.stop + 1]
        symbols = bwt.to_symbols(data[bounds[0] : bounds[-1]], bounds - bounds[0])
        shard, starts = bwt.transform(symbols)
        transforms.append(shard)
        positions.append(starts + bounds[0] + row_slice.start)
    positions = np.concatenate(positions)

    # Positions include string terminators. Suffixes shorter than a window need not be merged.
    string_starts = offsets + np.arange(len(offsets))
    is_window_start = np.zeros(len(positions), bool)
    is_window_start[
        columnar.expand_ranges(string_starts[:-1], np.diff(offsets) - window + 1)
    ] = True
    order, lcp = bwt.merge(
        transforms, np.flatnonzero(is_window_start[positions]), window
    )

    is_first = np.zeros(len(positions), bool)
    is_first[np.minimum.reduceat(positions[order], np.flatnonzero(lcp < window))] = True
    starts, ends = np.flatnonzero(np.diff(is_first, prepend=False)).reshape(-1, 2).T
    rows = np.searchsorted(string_starts, starts, "right") - 1
    return rows, starts - string_starts[rows], ends - string_starts[rows]


def _remove_duplicate_spans(
    texts: pa.Array, first_spans: pa.Array, window: int
) -> pa.Array:
    """Return each text's ``removed`` ranges and ``kept`` bytes, given its first-occurrence spans."""
    data, offsets = columnar.flatten_bytes(texts)
    spans, span_offsets = columnar.flatten_lists(first_spans)
    spans = spans.to_numpy()
    shifts = offsets[columnar.offsets_to_parent_indices(span_offsets)]

    # A text's duplicate windows are the complement of its first-occurrence spans.
    limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    starts = np.sort(
        np.concatenate([offsets[:-1], (spans & _LOW_32_BITS_MASK) + shifts])
    )
    ends = np.sort(np.concatenate([limits, (spans >> 32) + shifts]))
    starts, ends = starts[starts < ends], ends[starts < ends] + window - 1
    rows = np.searchsorted(offsets, starts, "right") - 1

    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (rows[1:] != rows[:-1])
    rows = rows[is_boundary[:-1]]
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    range_offsets = np.searchsorted(rows, np.arange(len(offsets)))
    relative_bounds = [starts - offsets[rows], ends - offsets[rows]]
    removed_ranges = pa.StructArray.from_arrays(relative_bounds, ["start", "end"])
    kept_bytes = np.delete(data, columnar.expand_ranges(starts, ends - starts))
    kept_offsets = offsets - columnar.lengths_to_offsets(ends - starts)[range_offsets]
    return pa.StructArray.from_arrays(
        [
            columnar.list_array(removed_ranges, range_offsets),
            columnar.binary_array(kept_bytes, kept_offsets),
        ],
        ["removed", "kept"],
    )
