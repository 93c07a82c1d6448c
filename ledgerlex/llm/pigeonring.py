"""Connect 64-bit fingerprints within a Hamming distance using pigeonring (Qin and Xiao 2018).

The bits are split into ``max_distance + 1`` segments arranged in a ring. If two fingerprints are
within the distance, some segment starts a chain whose every prefix stays within a proportional
threshold: no differing bits in one segment, at most one in two, at most two in three, and so on.

The bucket key comes from the first two segments of a chain: the start segment and three quarters of
the next. Within a bucket, progressively longer chains prune candidate pairs before all bits are
compared. There are no false negatives, and the full list of pairs is never materialized.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import accumulate
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlex.llm.columnar import (
    flatten_lists,
    offsets_to_parent_indices,
    slice_batches,
)
from ledgerlex.llm.components import union_sets
from ledgerlex.operators.lookup import lookup_join
from ledgerlex.sources.literals import create_small_df
from ledgerlex.sources.scratch import stage_and_release_shuffles

MAX_BUCKET_SIZE = 4096

_ALL_BITS = -1
_BUCKET_KEY = ["start", "mask", "bits"]
_MEMBERS_PER_BATCH = 1 << 16


def find_spanning_edges(
    fingerprints_df: DataFrame,
    max_distance: int,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return ``(high, low)`` edges with the same connectivity as all pairs within ``max_distance``.

    ``fingerprints_df`` must have a bigint column ``fingerprint`` with no duplicates.
    """
    if not 0 <= max_distance < 64 or max_bucket_size < 2**max_distance:
        raise ValueError(
            "max_distance must be from 0 to 63, and max_bucket >= 2 ** max_distance"
        )
    segments = _split_mask(_ALL_BITS, max_distance + 1)
    buckets_df = (
        _assign_bounded_buckets(fingerprints_df, segments, max_bucket_size)
        .groupBy(*_BUCKET_KEY)
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter(F.size("members") > 1)
    )
    find_edges = partial(_find_bucket_edges, segments=segments)
    return buckets_df.select("start", "members").mapInArrow(
        find_edges, "high bigint, low bigint"
    )


def _assign_bounded_buckets(
    fingerprints_df: DataFrame, segments: list[int], max_bucket_size: int
) -> DataFrame:
    """Assign each fingerprint to its buckets, with at most ``max_bucket_size`` members per bucket.

    Members of a bucket match on the bits in its mask. Oversized buckets are split repeatedly: the
    remaining bits are divided into ``max_distance + 1`` parts, and any pair within the distance
    must match on at least one of them.
    """
    bucket_keys = [
        F.struct(F.lit(start).alias("start"), F.lit(mask).cast("bigint").alias("mask"))
        for start, (segment, next_segment) in enumerate(
            zip(segments, segments[1:] + segments[:1])
        )
        for mask in sorted(
            {
                segment | next_segment & ~quarter
                for quarter in _split_mask(next_segment, 4)
            }
        )
    ]
    assignments_df = fingerprints_df.select(
        "fingerprint", F.inline(F.array(*bucket_keys))
    )
    finalized_dfs = []
    while True:
        assignments_df = assignments_df.withColumn(
            "bits", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        bucket_sizes_df = assignments_df.groupBy(*_BUCKET_KEY).count()
        oversized_df = stage_and_release_shuffles(
            bucket_sizes_df.filter(F.col("count") > max_bucket_size).drop("count")
        )
        # Safe to collect: masks come from a fixed tree, so their count does not grow with the data.
        refined_masks = [
            (mask, [mask | part for part in _split_mask(~mask, len(segments))])
            for mask in oversized_df.agg(F.collect_set("mask")).first()[0]
        ]
        if not refined_masks:
            return reduce(DataFrame.unionByName, finalized_dfs, assignments_df)
        refined_masks = create_small_df(
            assignments_df.sparkSession,
            refined_masks,
            "mask bigint, finer array<bigint>",
        )
        joined_df = lookup_join(
            assignments_df,
            oversized_df.join(F.broadcast(refined_masks), "mask"),
            _BUCKET_KEY,
        )
        finalized_dfs.append(joined_df.filter(F.col("finer").isNull()).drop("finer"))
        assignments_df = joined_df.select(
            "fingerprint", "start", F.explode("finer").alias("mask")
        )
        # Deduplicate, since different masks can be refined to the same mask.
        assignments_df = stage_and_release_shuffles(assignments_df.distinct())


def _find_bucket_edges(
    batches: Iterator[pa.RecordBatch], segments: list[int]
) -> Iterator[pa.RecordBatch]:
    rotations = [segments[start:] + segments[:start] for start in range(len(segments))]
    # Row b holds, for each start segment, the mask of the chain that allows b differing bits. The
    # last chain covers the whole ring, so it is the full Hamming distance check.
    chain_masks = np.array(
        [list(accumulate(rotation, or_)) for rotation in rotations], np.int64
    ).T
    for batch in slice_batches(batches, "members", _MEMBERS_PER_BATCH):
        members, offsets = flatten_lists(batch["members"])
        members = members.to_numpy()
        bucket_indices = offsets_to_parent_indices(offsets)
        start_segments = batch["start"].to_numpy()[bucket_indices]
        bucket_ends = offsets[bucket_indices + 1]
        fingerprints, nodes = np.unique(members, return_inverse=True)
        roots = np.arange(len(fingerprints))

        active_indices = np.arange(len(members))
        for gap in range(1, np.diff(offsets).max()):
            candidates = active_indices = active_indices[
                active_indices + gap < bucket_ends[active_indices]
            ]
            for threshold in range(1, len(chain_masks)):
                chain_mask = chain_masks[threshold][start_segments[candidates]]
                differing_bits = (
                    members[candidates] ^ members[candidates + gap]
                ) & chain_mask
                candidates = candidates[
                    np.bitwise_count(differing_bits.view(np.uint64)) <= threshold
                ]
            union_sets(roots, nodes[candidates], nodes[candidates + gap])

        is_non_root = roots != np.arange(len(roots))
        yield pa.record_batch(
            {"high": fingerprints[is_non_root], "low": fingerprints[roots[is_non_root]]}
        )


def _split_mask(mask: int, n_parts: int) -> list[int]:
    """Split the set bits of a signed 64-bit mask into ``n_parts`` masks of nearly equal size."""
    bits = np.left_shift(1, np.arange(64, dtype=np.int64))
    set_bits = bits[(bits & mask) != 0]
    return [
        int(np.bitwise_or.reduce(part)) for part in np.array_split(set_bits, n_parts)
    ]
