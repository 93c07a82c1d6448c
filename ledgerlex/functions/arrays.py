"""Helpers for array columns with one element per token."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def zip_named(**arrays: Column) -> Column:
    """Zip arrays into an array of structs with named fields, padding shorter arrays with nulls."""
    return F.arrays_zip(*(array.alias(name) for name, array in arrays.items()))


def lag_elements(array: Column, default: str | None = None) -> Column:
    """Shift the array right by one, filling the first position with ``default``."""
    return F.slice(
        F.concat(F.array(F.lit(default).cast("string")), array), 1, F.size(array)
    )


def lead_elements(array: Column, default: str | None = None) -> Column:
    """Shift the array left by one, filling the last position with ``default``."""
    return F.slice(
        F.concat(array, F.array(F.lit(default).cast("string"))), 2, F.size(array)
    )


def concat_ordered(order_column: str, text_column: str, separator: str = " ") -> Column:
    """Aggregate a group's non-null strings by concatenating them in ascending ``order_column``."""
    ordered = F.sort_array(F.collect_list(F.struct(order_column, text_column)))
    return F.array_join(ordered[text_column], separator)
