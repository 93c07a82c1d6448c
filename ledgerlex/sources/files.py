"""CSV and Parquet I/O with explicit schemas."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from ledgerlex.functions.parsing import is_decimal, is_int32
from ledgerlex.session import map_concurrently
from ledgerlex.sources.parallelism import rebalance_by_keys

# The parser fails on lines with more than ``maxColumns`` fields and preallocates that many slots.
_CSV_OPTIONS = {
    "header": "true",
    "mode": "PERMISSIVE",
    "recursiveFileLookup": "true",
    "maxColumns": "1000000",
}
# Validate before casting: Spark's parser also accepts non-ASCII digits and values like -NaN.
_VALIDATORS_BY_TYPE = {IntegerType(): is_int32, DoubleType(): is_decimal}


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV file with a header, or all such files under a folder; see ``load_csv``."""
    return load_csv(spark.read, path, schema)


def load_csv(
    reader: DataFrameReader | DataStreamReader, path: str, schema: StructType | str
) -> DataFrame:
    """Load CSV files with headers as a batch or streaming DataFrame.

    Fields are matched to the schema by position, and extra fields are ignored. Malformed values
    become null and their rows are kept.
    """
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    numeric_types = {
        f.name: f.dataType for f in target_schema if f.dataType in _VALIDATORS_BY_TYPE
    }
    raw_fields = [
        StructField(f.name, StringType()) if f.name in numeric_types else f
        for f in target_schema
    ]
    raw_df = reader.schema(StructType(raw_fields)).options(**_CSV_OPTIONS).csv(path)
    return raw_df.withColumns(
        {
            name: F.when(
                _VALIDATORS_BY_TYPE[data_type](F.col(name)),
                F.col(name).try_cast(data_type),
            )
            for name, data_type in numeric_types.items()
        }
    )


def read_parquet(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read Parquet with all columns, including partition columns, in schema order."""
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.read.schema(target_schema).parquet(path).select(*target_schema.names)


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite all data at ``path`` with ``df``, partitioned by ``partition_by``.

    Small partitions are written as one file, and large ones are split across tasks.
    An empty string partition value is written to the null partition and reads back as null.
    """
    if partition_by:
        df = rebalance_by_keys(df, *partition_by)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def write_and_reload(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` with ``write_parquet`` and read it back."""
    write_parquet(df, path, partition_by)
    return read_parquet(df.sparkSession, path, df.schema)


def write_and_reload_all(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write each table to ``<output_dir>/<name>`` and return the reloaded tables by name."""
    reloaded = map_concurrently(
        spark,
        lambda name: write_and_reload(tables[name], f"{output_dir}/{name}"),
        tables,
    )
    return dict(zip(tables, reloaded))
