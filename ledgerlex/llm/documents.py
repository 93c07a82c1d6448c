"""Input contract for document DataFrames, and helpers for joining operator results onto them.

The input needs an integer ``doc_id`` and a string ``text``. Unless an operator states otherwise:

* null text is treated as empty, and text is never truncated;
* a document is keyed by both id and text, so rows that share only an id are processed
  independently, and duplicate rows all get the same result;
* null ids sort last;
* other columns pass through, except that a result column overwrites one with the same name;
* empty input returns an empty result with the usual schema.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlex.operators.lookup import broadcast_if_small
from ledgerlex.sources.parallelism import has_small_input, repartition_if_small

NULL_ID = 2**63 - 1


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def document_key() -> Column:
    """Build the non-null, sortable ``document`` struct of ``id`` and text hash (``variant``)."""
    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_ID))
    return F.struct(doc_id.alias("id"), F.hash(text_or_empty()).alias("variant")).alias(
        "document"
    )


def repartition_documents(docs_df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores if it has fewer files than cores."""
    parallelism = docs_df.sparkSession.sparkContext.defaultParallelism
    needs_repartition = (
        has_small_input(docs_df) and len(docs_df.inputFiles()) < parallelism
    )
    return repartition_if_small(docs_df, "doc_id") if needs_repartition else docs_df


def select_keyed_texts(docs_df: DataFrame) -> DataFrame:
    """Select the ``document`` key and ``text``, repartitioning small inputs to use all cores."""
    return repartition_documents(docs_df).select(document_key(), "text")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def annotate(
    docs_df: DataFrame,
    results_df: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
    sparse: bool = False,
) -> DataFrame:
    """Left-join ``results_df`` onto ``docs_df`` and add the columns derived from it.

    ``results_df`` must have at most one row per ``document``. ``build_columns`` receives each
    document's result as a struct, or null if it has none. If ``sparse`` is set, the results are
    measured and broadcast when small enough, which avoids shuffling the texts.
    """
    join_key = unique_column_name(docs_df, "document")
    result_col = unique_column_name(docs_df, "found")
    result_struct = F.struct(*results_df.drop("document").columns)
    lookup_df = results_df.select(
        F.col("document").alias(join_key), result_struct.alias(result_col)
    )
    lookup_df = broadcast_if_small(lookup_df) if sparse else lookup_df.hint("merge")
    joined_df = docs_df.withColumn(join_key, document_key()).join(
        lookup_df, join_key, "left"
    )
    return joined_df.withColumns(dict(build_columns(F.col(result_col)))).drop(
        join_key, result_col
    )
