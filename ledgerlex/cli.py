"""Command-line interface. Each subcommand's arguments are derived from its function signature."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ledgerlex.plans.catalog import QUERIES
from ledgerlex.plans.inputs import build_text_cleaner
from ledgerlex.plans.sales import jobs as sales
from ledgerlex.plans.sentiment import jobs as sentiment
from ledgerlex.plans.text import jobs as text
from ledgerlex.session import build_session
from ledgerlex.sources import jdbc, schemas
from ledgerlex.sources.files import read_parquet
from ledgerlex.sources.tables import load_corpus, load_table
from ledgerlex.streaming import feeds, orders

_PREVIEW_ROWS = 20


def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a named query; preview its result or write it to a new Parquet folder."""
    _show_or_write(QUERIES[name](spark, data_dir), output)


def sales_etl(
    spark: SparkSession, exports: str, catalog: str, curated: str, reports: str
) -> None:
    """Replace the curated orders and their reports, from CSV exports and a Parquet catalog."""
    _preview_tables(
        sales.run_sales_etl(spark, exports, catalog, curated, reports).side_tables
    )


def database_etl(
    spark: SparkSession,
    source_url: str,
    source_table: str,
    catalog: str,
    target_url: str,
    target_table: str,
    reports: str,
    credentials: str | None = None,
    reads: int = jdbc.CONNECTIONS,
    writes: int = jdbc.CONNECTIONS,
    load_id: str | None = None,
) -> None:
    """Append curated orders between databases; CREDENTIALS is a JSON file of properties by URL."""
    properties_by_url = json.loads(Path(credentials).read_text()) if credentials else {}
    source, target = (
        jdbc.Database(url, properties_by_url.get(url, {}))
        for url in (source_url, target_url)
    )
    result = sales.run_database_etl(
        spark,
        source,
        source_table,
        catalog,
        target,
        target_table,
        reports,
        reads,
        writes,
        load_id,
    )
    _preview_tables(result.side_tables)


def merge_exports(
    spark: SparkSession, exports: str, catalog: str, curated: str
) -> None:
    """Upsert CSV exports into the curated orders that sales-etl wrote."""
    sales.merge_exports(spark, exports, catalog, curated)


def ingest_orders(
    spark: SparkSession, inbox: str, table: str, every: str | None = None
) -> None:
    """Load new CSV files into a cleaned order table, once or e.g. --every "5 minutes"."""
    job = orders.ingest_orders(
        feeds.read_csv_stream(spark, inbox, schemas.ORDERS), table
    )
    if every is None:
        job.catch_up()
    else:
        job.start(processingTime=every).awaitTermination()


def train_sentiment(
    spark: SparkSession, data_dir: str, output: str, model: str = "naive_bayes"
) -> None:
    """Train a classifier on the reviews, save it as OUTPUT/model and report its test scores."""
    reviews = load_corpus(spark, data_dir, "reviews")
    cleaner = build_text_cleaner(spark, data_dir)
    _preview_tables(
        sentiment.train_sentiment(reviews, cleaner, output, model).side_tables
    )


def predict_sentiment(
    spark: SparkSession,
    data_dir: str,
    model_path: str,
    reviews: str,
    output: str | None = None,
) -> None:
    """Label a Parquet table of reviews with a saved classifier and DATA_DIR's word lists."""
    reviews_df = read_parquet(spark, reviews, "review_id bigint, text string")
    _show_or_write(
        sentiment.predict_sentiment(
            reviews_df, build_text_cleaner(spark, data_dir), model_path
        ),
        output,
    )


def train_entities(spark: SparkSession, data_dir: str, models: str) -> None:
    """Train and save a part-of-speech tagger and an entity chunker, and report the span scores."""
    tagged_sentences = load_corpus(spark, data_dir, "tagged_sentences")
    gazetteer = load_table(spark, data_dir, "gazetteer")
    _preview_tables(
        text.train_entity_chunker(tagged_sentences, gazetteer, models).side_tables
    )


def find_entities(
    spark: SparkSession, models: str, speeches: str, output: str | None = None
) -> None:
    """Find the named entities in a Parquet table of speeches with saved models."""
    speeches_df = read_parquet(spark, speeches, "speech_id bigint, text string")
    _show_or_write(text.find_named_entities(speeches_df, models), output)


_COMMANDS = (
    query,
    sales_etl,
    database_etl,
    merge_exports,
    ingest_orders,
    train_sentiment,
    predict_sentiment,
    train_entities,
    find_entities,
)
_CHOICES = {"name": QUERIES, "model": sentiment.MODELS}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand in the active SparkSession, creating one if needed."""
    args = vars(_build_parser().parse_args(argv))
    if command := args.pop("command", None):
        command(SparkSession.getActiveSession() or build_session(), **args)
    else:
        print(
            "\n".join(
                f"{name:32} {_get_docstring_summary(query_fn)}"
                for name, query_fn in QUERIES.items()
            )
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerlex")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.")
    for command in _COMMANDS:
        name = command.__name__.replace("_", "-")
        summary = _get_docstring_summary(command)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        _spark, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            options = {
                "choices": _CHOICES.get(parameter.name),
                "metavar": parameter.name.upper(),
            }
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **options)
            else:
                flag = f"--{parameter.name.replace('_', '-')}"
                arg_type = type(parameter.default or "")
                subparser.add_argument(
                    flag, type=arg_type, default=parameter.default, **options
                )
    return parser


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _preview_tables(tables: dict[str, DataFrame]) -> None:
    for name, table in tables.items():
        print(name)
        table.show(_PREVIEW_ROWS)


def _show_or_write(result: DataFrame, output: str | None) -> None:
    if output is None:
        result.show(_PREVIEW_ROWS)
    else:
        result.write.parquet(output)
