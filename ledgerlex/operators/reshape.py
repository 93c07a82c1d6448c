"""Reshaping helpers shared by several reports."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlex.sources.scratch import materialize

# One spec per report row, mapping column names to aggregate expressions.
RowSpecs = Iterable[Mapping[str, Column]]


def union_labelled(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames by column position, adding each one's label as ``label_col``."""
    labelled_dfs = [df.withColumn(label_col, F.lit(label)) for label, df in dfs.items()]
    return reduce(lambda acc, df: acc.union(df), labelled_dfs)


def aggregate_to_rows(
    df: DataFrame, specs: RowSpecs, by: Sequence[str] = ()
) -> DataFrame:
    """Run a single aggregation and return one row per group and row spec.

    Without ``by``, each spec produces a row even if the input is empty.
    """
    return (
        df.groupBy(*by)
        .agg(_to_struct_array(specs).alias("lines"))
        .select(*by, F.inline("lines"))
    )


def aggregate_together(
    df: DataFrame, reports: Mapping[str, RowSpecs]
) -> dict[str, DataFrame]:
    """Compute several ungrouped ``aggregate_to_rows`` reports in a single pass over ``df``."""
    agg_df = materialize(
        df.agg(
            *(_to_struct_array(specs).alias(name) for name, specs in reports.items())
        )
    )
    return {name: agg_df.select(F.inline(name)) for name in reports}


def _to_struct_array(specs: RowSpecs) -> Column:
    structs = [
        F.struct(*(expr.alias(name) for name, expr in spec.items())) for spec in specs
    ]
    return F.array(*structs)
