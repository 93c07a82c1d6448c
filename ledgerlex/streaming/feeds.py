"""Streaming file sources with explicit schemas, for live ingestion and replay of stored data."""

import math

from pyspark.sql import DataFrame, SparkSession

from ledgerlex.sources.files import load_csv, read_csv, read_parquet, write_and_reload
from ledgerlex.sources.scratch import create_scratch_folder

FILES_PER_BATCH = 1000
REPLAY_BATCHES = 3


def read_csv_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream CSV files with headers as they arrive under ``path``."""
    return load_csv(
        spark.readStream.option("maxFilesPerTrigger", files_per_batch), path, schema
    )


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream Parquet files as they arrive in ``path``."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def replay_csv(
    spark: SparkSession, path: str, schema: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a folder of CSV files in about ``num_batches`` micro-batches, for a backfill."""
    return read_csv_stream(
        spark,
        path,
        schema,
        _files_per_batch(read_csv(spark, path, schema), num_batches),
    )


def replay_parquet(
    spark: SparkSession, path: str, schema: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a Parquet table in about ``num_batches`` micro-batches, for a backfill.

    Micro-batches consume whole files, so a table with too few files is first repartitioned into
    a scratch copy.
    """
    df = read_parquet(spark, path, schema)
    if len(df.inputFiles()) <= num_batches:
        path = f"{create_scratch_folder(spark, 'replay')}/files"
        df = write_and_reload(
            df.repartition(num_batches * spark.sparkContext.defaultParallelism), path
        )
    return read_parquet_stream(spark, path, schema, _files_per_batch(df, num_batches))


def _files_per_batch(df: DataFrame, num_batches: int) -> int:
    return max(1, math.ceil(len(df.inputFiles()) / num_batches))
