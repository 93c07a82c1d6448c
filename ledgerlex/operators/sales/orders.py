"""Clean raw orders and the product catalog, and join them into the enriched orders table."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlex.functions.numbers import bucketize
from ledgerlex.functions.parsing import parse_date, parse_utc_timestamp
from ledgerlex.operators.lookup import lookup_join
from ledgerlex.operators.ranking import dedupe_by_key

DEFAULTS = {"quantity": 0, "country": "UNKNOWN"}
# Columns that distinguish versions of an order, listed by sort priority for deduplication.
VERSION_COLUMNS = (
    "product_id",
    "quantity",
    "price",
    "user_id",
    "order_timestamp",
    "country",
)
# Inclusive lower bounds on unit price for each bucket after the first.
PRICE_BOUNDS = (50, 200)
PRICE_BUCKETS = ("low", "medium", "high")


def has_missing_key() -> Column:
    """Return a predicate that is true when ``order_id`` or ``product_id`` is null."""
    return F.isnull("order_id") | F.isnull("product_id")


def version_sort_order() -> list[Column]:
    """Return a total ordering of order versions, so deduplication is independent of input order."""
    return [F.asc_nulls_last(name) for name in VERSION_COLUMNS]


def total_amount() -> Column:
    """Return quantity times unit price, or null if the price is null."""
    return F.col("quantity") * F.col("price")


def standardize_orders(raw_orders_df: DataFrame) -> DataFrame:
    """Drop rows with null keys, normalize the country, cast numeric columns and fill defaults."""
    standardized_cols = {
        "country": F.upper(F.trim("country")),
        "quantity": F.col("quantity").try_cast("int"),
        "price": F.col("price").try_cast("double"),
    }
    return (
        raw_orders_df.filter(~has_missing_key())
        .withColumns(standardized_cols)
        .fillna(DEFAULTS)
    )


def with_order_time(orders_df: DataFrame) -> DataFrame:
    """Add ``order_ts`` parsed from ``order_timestamp``, or null if parsing fails."""
    return orders_df.withColumn(
        "order_ts", parse_utc_timestamp(F.col("order_timestamp"))
    )


def find_unparseable_order_times(raw_orders_df: DataFrame) -> DataFrame:
    """Return ``(raw_value, n_rows, first_id)`` for each non-null, unparseable order timestamp."""
    return _find_unparseable_values(
        raw_orders_df, "order_timestamp", parse_utc_timestamp, "order_id"
    )


def find_unparseable_launch_dates(raw_products_df: DataFrame) -> DataFrame:
    """Return ``(raw_value, n_rows, first_id)`` for each non-null, unparseable launch date."""
    return _find_unparseable_values(
        raw_products_df, "launch_date", parse_date, "product_id"
    )


def _find_unparseable_values(
    df: DataFrame, input_col: str, parse: Callable[[Column], Column], id_col: str
) -> DataFrame:
    unparseable_df = df.filter(
        F.isnotnull(input_col) & parse(F.col(input_col)).isNull()
    )
    return unparseable_df.groupBy(F.col(input_col).alias("raw_value")).agg(
        F.count("*").alias("n_rows"), F.min(id_col).alias("first_id")
    )


def raise_if_unparseable(unparseable_df: DataFrame, field_label: str) -> None:
    """Raise ``ValueError`` with an example value if any timestamp or date failed to parse."""
    for raw_value, n_rows, first_id in unparseable_df.orderBy("raw_value").take(1):
        details = f"in {n_rows} row(s), first id {first_id!r}"
        raise ValueError(f"Unreadable {field_label} {raw_value!r} {details}.")


def clean_orders(raw_orders_df: DataFrame, strict: bool = False) -> DataFrame:
    """Standardize and deduplicate orders, and parse their timestamps. Negative values are kept.

    If ``strict``, an unparseable timestamp in any raw row raises an error instead of becoming null.
    """
    if strict:
        raise_if_unparseable(find_unparseable_order_times(raw_orders_df), "order time")
    deduped_df = dedupe_by_key(
        standardize_orders(raw_orders_df), ["order_id"], version_sort_order()
    )
    return with_order_time(deduped_df)


def clean_products(raw_products_df: DataFrame, strict: bool = False) -> DataFrame:
    """Trim names, trim and lowercase categories, and parse launch dates. No rows are dropped.

    If ``strict``, an unparseable launch date raises an error instead of becoming null.
    """
    if strict:
        raise_if_unparseable(
            find_unparseable_launch_dates(raw_products_df), "launch date"
        )
    return raw_products_df.withColumns(
        {
            "product_name": F.trim("product_name"),
            "category": F.lower(F.trim("category")),
            "launch_date": parse_date(F.col("launch_date")),
        }
    )


def count_product_listings(products_df: DataFrame) -> DataFrame:
    """Count the catalog rows for each product, returning ``(product_id, listings)``."""
    valid_df = products_df.dropna(subset=["product_id"])
    return valid_df.groupBy("product_id").agg(F.count("*").alias("listings"))


def join_catalog(orders_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Return the ``enrich_orders`` output plus an ``in_catalog`` flag for matched products."""
    catalog_df = products_df.withColumn("_listed", F.lit(True))
    return (
        lookup_join(orders_df, catalog_df, ["product_id"])
        .withColumns(
            {
                "total_amount": total_amount(),
                "price_bucket": bucketize(F.col("price"), PRICE_BOUNDS, PRICE_BUCKETS),
                "in_catalog": F.col("_listed").isNotNull(),
            }
        )
        .drop("_listed")
    )


def enrich_orders(orders_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Enrich cleaned orders with product attributes, total amount and price bucket.

    This is a left join: unmatched orders are kept, and a product listed twice duplicates its
    orders. Drop unneeded product columns first so that larger catalogs can still be broadcast.
    """
    return join_catalog(orders_df, products_df).drop("in_catalog")
