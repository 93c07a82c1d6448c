"""Sales queries over the tables ``order_feed``, ``order_csv_lines`` and ``product_catalog``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from ledgerlex.operators.reshape import union_labelled
from ledgerlex.operators.sales import orders
from ledgerlex.plans.inputs import restore_order_exports
from ledgerlex.sources import schemas
from ledgerlex.sources.files import read_csv, write_and_reload, write_parquet
from ledgerlex.sources.scratch import create_scratch_folder
from ledgerlex.sources.tables import load_table, table_path


def _enrich_orders(
    spark: SparkSession, data_dir: str, *product_columns: str
) -> DataFrame:
    """Apply ``join_catalog`` with only the given catalog columns to reduce the broadcast size."""
    products = clean_products(spark, data_dir).select("product_id", *product_columns)
    return orders.join_catalog(clean_orders(spark, data_dir), products)


# Reading and cleaning


def read_order_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV exports with the order schema; malformed fields become null."""
    return read_csv(spark, restore_order_exports(spark, data_dir), schemas.ORDERS)


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the order feed and deduplicate it to one row per order."""
    return orders.clean_orders(load_table(spark, data_dir, "order_feed"))


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the catalog's product names, categories and launch dates."""
    return orders.clean_products(load_table(spark, data_dir, "product_catalog"))


def enrich_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich cleaned orders with product attributes, total amount and price bucket."""
    return orders.enrich_orders(
        clean_orders(spark, data_dir), clean_products(spark, data_dir)
    )


# Loading


# Revenue


# Profiling


# Data quality


def strict_date_check(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report unparseable order timestamps and launch dates that lenient cleaning sets to null.

    If ``strict`` is true, raise on any such value, as strict cleaning does.
    """
    invalid_times = orders.find_unparseable_order_times(
        load_table(spark, data_dir, "order_feed")
    )
    invalid_dates = orders.find_unparseable_launch_dates(
        load_table(spark, data_dir, "product_catalog")
    )
    if strict:
        orders.raise_if_unparseable(invalid_times, "order time")
        orders.raise_if_unparseable(invalid_dates, "launch date")
    rejected = union_labelled(
        {"order_feed": invalid_times, "product_catalog": invalid_dates}, "source_table"
    )
    return rejected.select("source_table", *invalid_times.columns)
