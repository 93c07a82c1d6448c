"""Registry of the public queries in all ``queries`` modules, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerlex.plans.sales import queries as sales
from ledgerlex.plans.sentiment import queries as sentiment
from ledgerlex.plans.streams import queries as streams
from ledgerlex.plans.text import queries as text

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in (sales, text, sentiment, streams)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
