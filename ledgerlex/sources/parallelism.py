"""Repartitioning helpers that keep all cores busy, even on small inputs.

Spark sizes partitions by bytes. Tokenizing, stemming and creating files are expensive relative to
input size, so a small input would otherwise run that work in only one or two tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SMALL_INPUT_BYTES_PER_CORE = 16 * 1024 * 1024


def has_small_input(df: DataFrame) -> bool:
    """Return whether the sources of ``df`` are too small to guarantee one task per core."""
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        leaf_nodes.apply(i).stats().sizeInBytes() for i in range(leaf_nodes.size())
    )
    return input_bytes < _default_parallelism(df) * SMALL_INPUT_BYTES_PER_CORE


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input across all cores by ``keys``; return a large input unchanged."""
    return (
        df.repartition(_default_parallelism(df), *keys) if has_small_input(df) else df
    )


def partition_by_id(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition by an id column so later groupings that include it avoid another shuffle.

    Shuffling the raw text moves one sixth to one half of the bytes that shuffling its tokens
    would. Spark skips the shuffle if the data already has the same partitioning.
    """
    return (
        df.repartition(_default_parallelism(df), key)
        if has_small_input(df)
        else df.repartition(key)
    )


def rebalance_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Co-locate rows with equal ``keys``, splitting skewed keys across several partitions."""
    if has_small_input(df):
        hashable_cols = [
            name for name, data_type in df.dtypes if "map<" not in data_type
        ]
        return df.repartitionByRange(
            2 * _default_parallelism(df), *keys, F.hash(*hashable_cols)
        )
    return df.hint("rebalance", *keys)


def _default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism
