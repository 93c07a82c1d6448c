"""Build small DataFrames from values already computed on the driver."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from ``rows`` via Arrow, so reading it does not start a Python worker."""
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(target_schema.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, schema=to_arrow_schema(target_schema))
    return spark.createDataFrame(arrow_table, target_schema)
