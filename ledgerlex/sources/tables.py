"""Loaders for the input tables, stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlex.sources.parallelism import repartition_if_small
from ledgerlex.sources.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def load_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a text table, repartitioning it across all cores if it is small.

    The first column must be a unique id and is used as the partition key.
    """
    corpus = load_table(spark, data_dir, name)
    return repartition_if_small(corpus, corpus.columns[0])
