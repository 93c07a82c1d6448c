"""Shared query inputs built from the tables in ``data_dir``."""

from pyspark.sql import SparkSession

from ledgerlex.operators.sentiment.cleaning import TextCleaner
from ledgerlex.sources import schemas
from ledgerlex.sources.exports import restore_exports
from ledgerlex.sources.scratch import create_scratch_folder
from ledgerlex.sources.tables import load_table


def restore_order_exports(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived order exports as CSV files in a scratch folder and return its path."""
    path = f"{create_scratch_folder(spark, 'exports')}/csv"
    restore_exports(
        load_table(spark, data_dir, "order_csv_lines"), path, schemas.ORDERS
    )
    return path


def build_text_cleaner(spark: SparkSession, data_dir: str) -> TextCleaner:
    """Build the review text cleaner from the ``stop_words`` and ``lexicon`` tables."""
    stop_words = load_table(spark, data_dir, "stop_words")
    return TextCleaner(stop_words, load_table(spark, data_dir, "lexicon"))
