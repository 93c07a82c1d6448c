"""Skew-resistant ranking, deduplication and running totals within groups.

A standard window sends all rows of a group to one task, which fails when a single country or order
ID accounts for a third of the table. Each operator has its own strategy for bounding task input.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlex.operators.lookup import lookup_join
from ledgerlex.sources.scratch import materialize

_PERIOD_SECONDS = 6 * 3600
_SALTS_PER_TIMESTAMP = 256
# A period that exceeds either threshold is too large for one task without pre-aggregation.
_MAX_PERIOD_ROWS = 1_000_000
_MAX_PERIOD_SHARE = 0.01


def top_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    output_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based row number in ``output_col``.

    Spark applies the limit to each input partition before the shuffle when ``n`` is at most
    ``spark.sql.optimizer.windowGroupLimitThreshold``. For larger ``n``, use ``number_rows``.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= n)


def dedupe_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the entire first row according to ``order_by``."""
    # IDs often share a long prefix, so sort by their hash first for cheaper numeric comparisons.
    hashed_df = df.withColumn("_hash", F.xxhash64(*keys))
    return top_per_group(hashed_df, ["_hash", *keys], order_by, 1, "_place").drop(
        "_hash", "_place"
    )


def top_rows(
    df: DataFrame, order_by: Sequence[Column], n: int, output_col: str
) -> DataFrame:
    """Return the top ``n`` rows overall, prepending a 1-based row number as ``output_col``."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(row_number.alias(output_col), "*")


def number_rows(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a bigint ``output_col`` with the 1-based row number per group, sorted by ``order_by``.

    The data is sorted into balanced range partitions. A row's number is its position among the
    group's rows in its partition, plus the group's row count in earlier partitions. End
    ``order_by`` with an ID tiebreaker so that long runs of ties are also split across partitions.
    """
    sorted_df = materialize(
        df.repartitionByRange(*by, *order_by)
        .sortWithinPartitions(*by, *order_by)
        .withColumns(
            {"_slice": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    ).withColumn("_group", F.struct(*by))
    stats_df = sorted_df.groupBy("_group", "_slice").agg(
        F.count("*").alias("size"), F.max("_row").alias("last_row")
    )
    cum_size = F.sum("size").over(Window.partitionBy("_group").orderBy("_slice"))
    offsets_df = stats_df.select(
        "_group", "_slice", (cum_size - F.col("last_row")).alias("_shift")
    )
    joined_df = lookup_join(sorted_df, materialize(offsets_df), ["_group", "_slice"])
    return joined_df.select(
        *df.columns, (F.col("_row") + F.col("_shift")).alias(output_col)
    )


def rank_descending(
    df: DataFrame, by: Sequence[str], measure_col: str, id_col: str, output_col: str
) -> DataFrame:
    """Rank rows per group by ``measure_col`` descending, with gaps after ties like SQL ``RANK``."""
    numbered_df = number_rows(df, by, [F.desc(measure_col), F.asc(id_col)], "_number")
    numbered_df = numbered_df.withColumn("_tie", F.struct(*by, measure_col))
    ties_df = (
        numbered_df.groupBy("_tie")
        .agg(F.min("_number").alias("_shared"), F.count("*").alias("size"))
        .filter(F.col("size") > 1)
        .drop("size")
    )
    ranked_df = lookup_join(numbered_df, materialize(ties_df), ["_tie"])
    return ranked_df.select(
        *df.columns, F.coalesce("_shared", "_number").alias(output_col)
    )


def add_running_totals(
    df: DataFrame, by: Sequence[str], ts_col: str, measures: Mapping[str, Column]
) -> DataFrame:
    """Add a per-group running total for each measure, over rows at or before the row's ``ts_col``.

    One window runs within each period of a few hours, and another over the period totals. If any
    period is skewed, rows are pre-aggregated by timestamp and the results are joined back, with
    timestamps salted to keep the join balanced. Rows with a null group key or timestamp are dropped.
    """
    values = {name: F.coalesce(value, F.lit(0)) for name, value in measures.items()}
    period = F.floor(F.unix_seconds(ts_col) / _PERIOD_SECONDS)
    valid_df = (
        materialize(df)
        .dropna(subset=[*by, ts_col])
        .withColumns({**values, "_period": period})
    )
    sums = [F.sum(name).alias(name) for name in measures]

    prior_window = (
        Window.partitionBy(*by)
        .orderBy("_period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_totals = F.struct(
        *(F.zeroifnull(F.sum(name).over(prior_window)).alias(name) for name in measures)
    )
    periods_df = valid_df.groupBy(*by, "_period").agg(
        F.count("*").alias("_size"), *sums
    )
    periods_df = materialize(
        periods_df.select(*by, "_period", "_size", prior_totals.alias("_opening"))
    )

    def accumulate(input_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*by, "_period").orderBy(ts_col)
        subtotals_df = input_df.withColumns(
            {name: F.sum(name).over(window) for name in measures}
        )
        running_totals = {
            name: F.col("_opening")[name] + F.col(name) for name in measures
        }
        return lookup_join(subtotals_df, periods_df, [*by, "_period"]).withColumns(
            running_totals
        )

    skew_threshold = F.least(
        F.sum("_size") * _MAX_PERIOD_SHARE, F.lit(_MAX_PERIOD_ROWS)
    )
    if not periods_df.agg(F.max("_size") > skew_threshold).first()[0]:
        return accumulate(valid_df).select(*df.columns, *measures)
    join_keys = [ts_col, *by, "_share"]
    salted_df = valid_df.withColumn(
        "_share", F.pmod(F.hash(*df.columns), F.lit(_SALTS_PER_TIMESTAMP))
    )
    totals_df = accumulate(salted_df.groupBy(*join_keys, "_period").agg(*sums)).select(
        *join_keys, *measures
    )
    joined_df = salted_df.drop(*measures).join(totals_df.hint("merge"), join_keys)
    return joined_df.select(*df.columns, *measures)
