"""Restore CSV exports archived as a table of ``(file_name, line_no, line)`` rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlex.sources.parallelism import repartition_if_small
from ledgerlex.sources.schemas import column_names

LINES_PER_CHUNK = 500_000


def restore_exports(
    lines: DataFrame, path: str, schema: str, lines_per_piece: int = LINES_PER_CHUNK
) -> None:
    """Write archived exports as CSV files with headers under ``path``, which must not exist.

    Line content and order are preserved. Large exports are split into chunks so they can be
    written in parallel. A chunk without a header gets one generated from ``schema``; otherwise
    the reader would skip its first record.
    """
    header = ",".join(column_names(schema))
    line, line_no = F.col("line"), F.col("line_no")
    chunk_id = F.concat_ws(".", "file_name", F.floor((line_no - 1) / lines_per_piece))
    is_chunk_start = (
        F.row_number().over(Window.partitionBy("piece").orderBy(line_no)) == 1
    )
    text = (
        F.when(line_no == 1, F.when(line.rlike(r"\w"), line).otherwise(header))
        .when(is_chunk_start, F.concat(F.lit(f"{header}\n"), line))
        .otherwise(line)
    )
    (
        repartition_if_small(lines.withColumn("piece", chunk_id), "piece")
        .withColumn("text", text)
        .sortWithinPartitions("piece", "line_no")
        .select("piece", "text")
        .write.partitionBy("piece")
        .text(path)
    )
