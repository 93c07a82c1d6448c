"""Uniform shuffle into exactly sized shards using a communication matrix (Gustedt 2008).

Rows are hashed into source blocks. The number of rows each block sends to each shard is sampled
from the multivariate hypergeometric distribution, matching a uniform random permutation. Each block
permutes its rows and splits them by those counts, then each shard permutes the rows it receives.

Only built-in Spark functions are used, including for sampling the matrix. All randomness comes from
seeded hashes, so task retries are deterministic and the result does not depend on the cluster.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlex.sources.scratch import stage_and_release_shuffles

DEFAULT_SEED = 42

# Beyond this many standard deviations from the mean, probabilities vanish in double precision.
_SEARCH_RADIUS = 10
_LEVELS_PER_SHUFFLE = 4
_SECTION_KEY = ["shard", "section"]


def assign_shards(
    df: DataFrame, num_shards: int, key_col: str = "doc_id", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``shard`` and ``slot`` (position within the shard), both zero-based and contiguous.

    Shard sizes differ by at most one row, with the larger shards first. Every row is preserved,
    regardless of content. Rows with a null or duplicate ``key_col`` each get their own slot, but
    are adjacent in their block and so tend to share a shard. Existing ``shard`` and ``slot``
    columns are overwritten, and empty input gives empty output.

    For n rows, a task sorts groups of about sqrt(n) rows, so no shard has to fit in one task.
    ``df`` is evaluated more than once, so it must be deterministic.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    num_rows = df.count()
    levels = math.isqrt(num_rows).bit_length()
    num_sections = math.ceil(2**levels / num_shards)
    shard_sizes = [
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    ]

    blocks_df = df.select(
        F.struct("*").alias("row"),
        F.pmod(_seeded_hash(seed, "block", F.col(key_col)), F.lit(2**levels)).alias(
            "block"
        ),
        _seeded_hash(seed, "source order", F.col(key_col)).alias("order"),
    )
    matrix_df = build_communication_matrix(
        blocks_df.groupBy("block").count(), levels, shard_sizes, seed
    )
    bounds_df = stage_and_release_shuffles(
        matrix_df.select("block", _running_sums("counts").alias("cuts"))
    )

    def assign_sections(ranked_df: DataFrame) -> DataFrame:
        sort_key = _seeded_hash(
            seed, "shard order", F.col("block"), F.col("rank").cast("bigint")
        )
        shard = F.size(F.filter("cuts", lambda bound: bound < F.col("rank")))
        section = F.pmod(sort_key, F.lit(num_sections))
        return ranked_df.withColumns(
            {"shard": shard, "order": sort_key, "section": section}
        )

    # Assignment depends only on block and rank, so section sizes can be computed without row data.
    block_size = F.element_at("cuts", -1)
    ranks_df = bounds_df.filter(block_size > 0).withColumn(
        "rank", F.explode(F.sequence(F.lit(1), block_size))
    )
    running_total = F.sum("count").over(Window.partitionBy("shard").orderBy("section"))
    offsets_df = assign_sections(ranks_df).groupBy(*_SECTION_KEY).count()
    offsets_df = offsets_df.select(
        *_SECTION_KEY, (running_total - F.col("count")).alias("opening")
    )

    block_window = Window.partitionBy("block").orderBy(
        "order", F.xxhash64(F.col("row").cast("string"))
    )
    assigned_df = assign_sections(
        blocks_df.withColumn("rank", F.row_number().over(block_window)).join(
            bounds_df.hint("merge"), "block"
        )
    )
    section_window = Window.partitionBy(*_SECTION_KEY).orderBy("order", "block", "rank")
    indexed_df = assigned_df.withColumn(
        "place", F.row_number().over(section_window) - 1
    )
    slot = F.col("opening") + F.col("place")
    result = F.col("row").withField("shard", F.col("shard")).withField("slot", slot)
    return (
        indexed_df.join(offsets_df.hint("merge"), _SECTION_KEY)
        .select(result.alias("row"))
        .select("row.*")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by shard.

    Reading a shard's files in filename order returns its rows in slot order.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def build_communication_matrix(
    block_sizes_df: DataFrame, levels: int, shard_sizes: list[int], seed: int
) -> DataFrame:
    """Return the per-shard row ``counts`` sent by each ``block`` below ``2 ** levels``.

    ``block_sizes_df`` has the row ``count`` of each non-empty ``block``, and ``shard_sizes`` the
    target size of each shard. The block range is bisected ``levels`` times. At each split, sampling
    without replacement determines how many of each shard's slots go to the left half.
    """
    all_blocks_df = block_sizes_df.sparkSession.range(2**levels).toDF("block")
    block_list = F.collect_list(F.struct("block", F.zeroifnull("count").alias("size")))
    nodes_df = all_blocks_df.join(block_sizes_df, "block", "left").agg(
        F.lit(0).cast("bigint").alias("block"),
        F.sort_array(block_list)["size"].alias("sizes"),
        F.lit(shard_sizes).cast("array<bigint>").alias("counts"),
    )
    half = F.shiftright(F.size("sizes"), 1)
    block = F.col("block")
    left_sizes = F.slice("sizes", 1, half)
    right_sizes = F.slice("sizes", half + 1, half)
    left_counts = _sample_multivariate_hypergeometric(
        "counts", _sum(left_sizes), _seeded_hash(seed, "matrix", half, block)
    )
    right_counts = F.zip_with(
        "counts", "drawn", lambda count, left_count: count - left_count
    )
    children = F.stack(
        F.lit(2),
        2 * block,
        left_sizes,
        F.col("drawn"),
        2 * block + 1,
        right_sizes,
        right_counts,
    )
    for level in range(levels):
        nodes_df = nodes_df.withColumn("drawn", left_counts).select(
            children.alias("block", "sizes", "counts")
        )
        if (level + 1) % _LEVELS_PER_SHUFFLE == 0:
            nodes_df = nodes_df.repartition(
                block_sizes_df.sparkSession.sparkContext.defaultParallelism, "block"
            )
    return nodes_df.select("block", "counts")


def sample_hypergeometric(
    n_good: Column, n_bad: Column, sample_size: Column, seed: Column
) -> Column:
    """Sample the number of good items drawn without replacement, deterministically from ``seed``.

    Uses the Gumbel-max trick: add Gumbel noise to each count's log-probability and take the argmax.
    This avoids computing factorials or a normalizing constant.
    """
    mean = sample_size * (n_good / F.greatest(n_good + n_bad, F.lit(1)))
    radius = _SEARCH_RADIUS * (F.sqrt(mean) + 1)
    min_count = F.greatest(F.lit(0), sample_size - n_bad, F.floor(mean - radius))
    max_count = F.least(n_good, sample_size, F.ceil(mean + radius))

    def make_state(log_weight: Column, score: Column, count: Column) -> Column:
        return F.struct(log_weight.alias("weight"), _scored(score, count).alias("best"))

    def update_state(acc: Column, count: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(seed, count), 12) + 0.5) / 2**52
        best = F.greatest(
            acc["best"], _scored(acc["weight"] - F.log(-F.log(uniform)), count)
        )
        pmf_ratio = (
            (n_good - count)
            / (count + 1)
            * (sample_size - count)
            / (n_bad - sample_size + count + 1)
        )
        return F.struct(
            (acc["weight"] + F.log(pmf_ratio)).alias("weight"), best.alias("best")
        )

    initial_state = make_state(F.lit(0.0), F.lit(-math.inf), min_count)
    return F.aggregate(F.sequence(min_count, max_count), initial_state, update_state)[
        "best"
    ]["count"]


def _scored(score: Column, count: Column) -> Column:
    return F.struct(score.alias("score"), count.alias("count"))


def _sample_multivariate_hypergeometric(
    counts_col: str, sample_size: Column, seed: Column
) -> Column:
    """Sample per-category counts without replacement from the populations in ``counts_col``."""

    def make_state(
        sampled_counts: Column, draws_left: Column, items_left: Column
    ) -> Column:
        return F.struct(
            sampled_counts.alias("taken"),
            draws_left.alias("wanted"),
            items_left.alias("left"),
        )

    def sample_category(acc: Column, n_good: Column) -> Column:
        category_seed = F.xxhash64(seed, F.size(acc["taken"]))
        count = sample_hypergeometric(
            n_good, acc["left"] - n_good, acc["wanted"], category_seed
        )
        # Bind the count via a single-element transform so that it is evaluated only once.
        return F.transform(
            F.array(count),
            lambda n: make_state(
                F.array_append(acc["taken"], n), acc["wanted"] - n, acc["left"] - n_good
            ),
        )[0]

    return F.aggregate(
        counts_col,
        make_state(_empty_counts(), sample_size, _sum(counts_col)),
        sample_category,
    )["taken"]


def _running_sums(counts_col: str) -> Column:
    def append_sum(acc: Column, count: Column) -> Column:
        return F.array_append(
            acc, F.coalesce(F.try_element_at(acc, F.lit(-1)), F.lit(0)) + count
        )

    return F.aggregate(counts_col, _empty_counts(), append_sum)


def _sum(counts: Column | str) -> Column:
    return F.aggregate(
        counts, F.lit(0).cast("bigint"), lambda total, count: total + count
    )


def _empty_counts() -> Column:
    return F.array().cast("array<bigint>")


def _seeded_hash(seed: int, salt: str, *values: Column) -> Column:
    return F.xxhash64(F.lit(f"{seed}:{salt}"), *values)
