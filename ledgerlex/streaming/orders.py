"""Streaming jobs over raw orders. Each stores its output table and checkpoint under ``path``."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlex.functions.parsing import parse_utc_timestamp, to_utc_date
from ledgerlex.operators.lookup import Lookup
from ledgerlex.operators.sales import orders, quality
from ledgerlex.sources import schemas
from ledgerlex.sources.batch_table import BatchTable
from ledgerlex.sources.scratch import materialize
from ledgerlex.streaming.job import StreamJob

_COUNTS_SCHEMA = (
    "order_day date, n_rows bigint, missing_key bigint, invalid_rows bigint, "
    "unlisted_product bigint"
)
_TOTALS_KEY = ("country", "order_day", "outlier")
_TOTALS_SCHEMA = (
    "country string, order_day date, outlier double, orders bigint, priced_orders bigint, "
    "ordinary_revenue decimal(38, 12)"
)
# Amounts below this threshold are summed as decimals so that retractions are exact.
_OUTLIER_THRESHOLD = 1e13
# Spark rejects chained streaming aggregations because a watermark could drop intermediate rows.
# These jobs set no watermark, so the check is safe to disable.
_CHAINED_AGGREGATION_SETTINGS = {
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
}


def _order_day() -> Column:
    return to_utc_date(parse_utc_timestamp(F.col("order_timestamp"))).alias("order_day")


def _build_listing_lookup(catalog: DataFrame) -> Lookup:
    return Lookup(materialize(orders.count_product_listings(catalog)), ["product_id"])


def ingest_orders(raw_orders: DataFrame, path: str) -> StreamJob:
    """Clean and append each order on first arrival, dropping duplicates however late they arrive.

    The state store holds only order IDs. Each task deduplicates locally before the shuffle, so a
    heavily duplicated order does not cause partition skew.
    """
    standardized = orders.standardize_orders(raw_orders)
    deduplicated = standardized.mapInArrow(
        _deduplicate_order_batches, standardized.schema
    ).dropDuplicates(["order_id"])
    table = BatchTable(raw_orders.sparkSession, path, schemas.CLEAN_ORDERS)
    return StreamJob(orders.with_order_time(deduplicated), table)


def monitor_feed(raw_orders: DataFrame, catalog: DataFrame, path: str) -> StreamJob:
    """Maintain daily counts of raw rows, missing keys, negative values and unlisted products."""
    listings = _build_listing_lookup(catalog)
    counts = BatchTable(raw_orders.sparkSession, path, _COUNTS_SCHEMA, ["order_day"])
    metric_conditions = {
        "n_rows": F.lit(True),
        "missing_key": orders.has_missing_key(),
        "invalid_rows": quality.is_invalid(),
        "unlisted_product": F.isnotnull("product_id") & F.isnull("listings"),
    }
    indicators = [
        F.when(condition, 1).otherwise(0).alias(name)
        for name, condition in metric_conditions.items()
    ]

    def compute_updated_counts(batch_df: DataFrame, batch_id: int) -> DataFrame:
        return _apply_deltas(
            counts, batch_id, listings.join(batch_df).select(_order_day(), *indicators)
        )

    return StreamJob(raw_orders, counts, compute_updated_counts)


def track_daily_revenue(
    raw_orders: DataFrame, catalog: DataFrame, path: str
) -> StreamJob:
    """Maintain order totals per country and day, from which ``daily_revenue`` builds the report.

    A late duplicate can supersede an order version that was already counted. Keyed state tracks
    each order's current version, so a micro-batch looks up only its own orders, adds the new
    version (+1), retracts the superseded one (-1), and updates only the affected totals.
    """
    listings = _build_listing_lookup(catalog)
    totals = BatchTable(raw_orders.sparkSession, path, _TOTALS_SCHEMA, _TOTALS_KEY)

    def compute_updated_totals(batch_df: DataFrame, batch_id: int) -> DataFrame:
        return _apply_deltas(totals, batch_id, _compute_deltas(listings.join(batch_df)))

    changelog = _build_order_changelog(orders.standardize_orders(raw_orders))
    return StreamJob(
        changelog, totals, compute_updated_totals, _CHAINED_AGGREGATION_SETTINGS
    )


def daily_revenue(totals: DataFrame) -> DataFrame:
    """Return ``(country, order_day, orders, revenue)`` from the ``track_daily_revenue`` table."""
    outlier_revenue = F.col("outlier") * F.col("orders")
    revenue = F.coalesce(outlier_revenue, F.col("ordinary_revenue").cast("double"))
    return (
        totals.filter(F.col("orders") > 0)
        .groupBy("country", "order_day")
        .agg(
            F.sum("orders").alias("orders"),
            F.sum(F.when(F.col("priced_orders") > 0, revenue)).alias("revenue"),
        )
    )


def _deduplicate_order_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, first_indices = np.unique(
            batch["order_id"].dictionary_encode().indices, return_index=True
        )
        yield batch.take(first_indices)


def _build_order_changelog(orders_df: DataFrame) -> DataFrame:
    """Emit ``sign`` +1 for each order's new best version and -1 for the version it supersedes.

    The first aggregation reduces an order's rows before the shuffle and emits its best version
    only if it arrived in this micro-batch. The second keeps the short history of emitted versions
    in state, each of which supersedes the previous one.
    """
    nulls_last_keys = [
        column
        for name in orders.VERSION_COLUMNS
        for column in (F.isnull(name).alias(f"lacks_{name}"), F.col(name))
    ]
    # current_timestamp() is the micro-batch timestamp, which is stable across replays.
    timestamped = orders_df.withColumn("arrival", F.current_timestamp())
    version_history = (
        timestamped.groupBy("order_id")
        .agg(
            F.min(F.struct(*nulls_last_keys, "arrival")).alias("best"),
            F.max("arrival").alias("last"),
        )
        .filter(F.col("best.arrival") == F.col("last"))
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_list("best")).alias("winners"))
    )
    changes = version_history.select(
        F.posexplode(F.slice("winners", 1, 2)).alias("place", "version")
    )
    return changes.select("version.*", (1 - 2 * F.col("place")).alias("sign"))


def _compute_deltas(changelog: DataFrame) -> DataFrame:
    """Compute each changelog row's signed contribution to the totals.

    NaN, infinite and very large amounts cannot be retracted from a sum, so each distinct
    ``outlier`` value is counted in its own group.
    """
    signed_count = F.col("sign") * F.coalesce("listings", F.lit(1))
    amount = orders.total_amount()
    is_in_range = F.abs(amount) < _OUTLIER_THRESHOLD
    return changelog.select(
        "country",
        _order_day(),
        F.when(~is_in_range, amount).alias("outlier"),
        signed_count.alias("orders"),
        F.when(amount.isNotNull(), signed_count).alias("priced_orders"),
        F.when(is_in_range, signed_count * amount)
        .cast("decimal(38, 12)")
        .alias("ordinary_revenue"),
    )


def _apply_deltas(totals: BatchTable, batch_id: int, deltas: DataFrame) -> DataFrame:
    """Return the updated totals for the keys present in a micro-batch's ``deltas``."""
    sums = [
        F.sum(name).alias(name) for name in deltas.columns if name not in totals.key
    ]
    return (
        deltas.withColumn("is_touched", F.lit(True))
        .unionByName(totals.read(before=batch_id), allowMissingColumns=True)
        .groupBy(*totals.key)
        .agg(*sums, F.bool_or("is_touched").alias("is_touched"))
        .filter("is_touched")
        .drop("is_touched")
    )
