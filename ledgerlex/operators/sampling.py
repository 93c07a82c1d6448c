"""Deterministic sampling and splits based on row ID hashes, reproducible on any cluster."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def seeded_digest(key: str, seed: int = DEFAULT_SEED) -> Column:
    """Return the hexadecimal MD5 digest of ``<seed>:<key>``."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def seeded_fold(key: str, n_folds: int, seed: int = DEFAULT_SEED) -> Column:
    """Assign each row a fold in ``[0, n_folds)`` using the first eight hex digits of its digest."""
    return (
        F.conv(F.substring(seeded_digest(key, seed), 1, 8), 16, 10).cast("bigint")
        % n_folds
    )


def seeded_sample(
    df: DataFrame, key: str, by: str, sizes: Mapping[str, int], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Take a stratified sample of the first ``sizes[group]`` rows per group, in digest order.

    Rows are numbered from 0 in ``draw_no``, and a smaller sample is a prefix of a larger one. A
    first pass over the IDs counts digests by number of leading zeros to find the minimum a sampled
    row must have. Only rows that meet it, at most about 16 times the sample size, are shuffled and
    sorted.
    """
    sample_size = F.map_from_arrays(F.lit(list(sizes)), F.lit(list(sizes.values())))[
        F.col(by)
    ]
    digest = seeded_digest(key, seed)
    candidates_df = df.filter(F.col(by).isin(*sizes)).withColumn(
        "_zeros", F.length(F.regexp_extract(digest, r"\A0*", 0))
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(by).orderBy(F.desc("_zeros"))
    )
    # Safe to broadcast: at most 33 rows per sampled group, since a digest has 32 digits.
    required_buckets_df = (
        candidates_df.groupBy(by, "_zeros")
        .count()
        .withColumn("ahead", cumulative_count - F.col("count"))
        .filter(F.col("ahead") < sample_size)
    )
    sample_index = F.row_number().over(Window.partitionBy(by).orderBy(digest, key)) - 1
    return (
        candidates_df.join(
            F.broadcast(required_buckets_df), [by, "_zeros"], "left_semi"
        )
        .select(*df.columns, sample_index.alias("draw_no"))
        .filter(F.col("draw_no") < sample_size)
    )
