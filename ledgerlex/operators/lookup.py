"""Join large, skewed tables to dimension and lookup tables."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlex.session import shuffle_partitions
from ledgerlex.sources.scratch import materialize

BROADCAST_LIMIT_SETTING = "spark.ledgerlex.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

_BYTES_PER_FIELD = 16
# A key is hot if its row count exceeds a quarter of an average shuffle partition.
_SALTS_PER_PARTITION = 4


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's measured size is within the session's broadcast limit.

    The size is computed from the data because the optimizer's estimate can be off by orders of
    magnitude for compressed, exploded or aggregated data.
    """
    limit = df.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
    )
    row_text = F.concat_ws("", *(F.col(name).cast("string") for name in df.columns))
    row_bytes = F.octet_length(row_text) + _BYTES_PER_FIELD * len(df.columns)
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= int(limit)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if ``df`` fits, otherwise a sort-merge join. Does not handle skew."""
    return F.broadcast(df) if fits_broadcast(df) else df.hint("merge")


def find_hot_keys(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the skewed join keys, with the number of salt buckets for each in ``_shares``.

    There are fewer than four hot keys per shuffle partition, regardless of the size of ``df``.
    """
    counts_df = df.groupBy(*on).agg(F.count("*").alias("_rows"))
    total_salts = _SALTS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    n_salts = F.ceil(
        F.col("_rows") * total_salts / counts_df.agg(F.sum("_rows")).scalar()
    )
    return materialize(
        counts_df.select(*on, n_salts.alias("_shares")).filter(F.col("_shares") > 1)
    )


class Lookup:
    """A lookup table whose size is measured once, for reuse in joins with large inputs.

    The table is broadcast if it fits, so select only the required columns. Otherwise, the input's
    join keys are counted to detect skew. Hot keys are salted by input partition, and only their
    lookup rows are replicated, once per salt bucket; all other keys are joined as is. Streaming
    inputs cannot be counted and are joined without salting.

    The table is scanned once to measure it and once per join, so materialize it if it is expensive
    to compute. Pass ``is_small`` to reuse a ``fits_broadcast`` result for a table of the same size.
    """

    def __init__(
        self, lookup_df: DataFrame, on: Sequence[str], is_small: bool | None = None
    ):
        self._table = lookup_df
        self._on = list(on)
        self.is_small = fits_broadcast(lookup_df) if is_small is None else is_small

    def join(
        self, df: DataFrame, how: str = "left", hot: DataFrame | None = None
    ) -> DataFrame:
        """Join ``df`` to the lookup table; ``how`` is left, inner, left_semi or left_anti.

        When joining the same input repeatedly, pass its ``find_hot_keys`` result as ``hot``.
        """
        if self.is_small:
            return df.join(F.broadcast(self._table), self._on, how)
        if df.isStreaming:
            return df.join(self._table.hint("merge"), self._on, how)

        hot = F.broadcast(find_hot_keys(df, self._on) if hot is None else hot)
        n_salts = F.coalesce("_shares", F.lit(1))
        lookup_df = self._table.join(hot, self._on, "left")
        lookup_df = lookup_df.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        # Null keys never match, so their rows can be spread across any partitions.
        has_null = reduce(or_, (F.col(name).isNull() for name in self._on))
        salt = F.when(has_null, F.spark_partition_id()).otherwise(
            F.spark_partition_id() % n_salts
        )
        salted_df = (
            df.join(hot, self._on, "left").withColumn("_salt", salt).drop("_shares")
        )
        joined_df = salted_df.join(
            lookup_df.drop("_shares").hint("merge"), [*self._on, "_salt"], how
        )
        return joined_df.drop("_salt")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table that is used only once; see ``Lookup``."""
    return Lookup(lookup_df, on).join(df, how)


def flag_matches(df: DataFrame, keys_df: DataFrame, output_col: str) -> DataFrame:
    """Add a boolean ``output_col`` marking matches in ``keys_df``, whose rows must be distinct."""
    flags_df = keys_df.withColumn(output_col, F.lit(True))
    return lookup_join(df, flags_df, keys_df.columns).fillna({output_col: False})
