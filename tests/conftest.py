"""Shared fixtures: a single Spark session and the sample tables extended with edge-case rows."""

import os
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerlex.operators.lookup import BROADCAST_LIMIT_SETTING, DEFAULT_BROADCAST_LIMIT
from ledgerlex.plans.inputs import build_text_cleaner
from ledgerlex.session import build_session
from ledgerlex.sources.schemas import TABLES
from tests.support import plain_models, plain_text
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.odd_rows import EDGE_CASE_ROWS


def pytest_addoption(parser):
    parser.addoption(
        "--tables", default="sf0.01", help="folder in TEST_DATA_DIR to test on"
    )
    parser.addoption(
        "--broadcast-limit", default=str(DEFAULT_BROADCAST_LIMIT), help="in bytes"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory, pytestconfig):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Use a non-UTC zone to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            BROADCAST_LIMIT_SETTING: pytestconfig.getoption("--broadcast-limit"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def no_broadcast(spark):
    """Disable broadcasting of lookup tables for the duration of a test."""
    original_limit = spark.conf.get(BROADCAST_LIMIT_SETTING)
    spark.conf.set(BROADCAST_LIMIT_SETTING, "-1")
    yield
    spark.conf.set(BROADCAST_LIMIT_SETTING, original_limit)


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory, pytestconfig) -> str:
    source_dir = Path(os.environ["TEST_DATA_DIR"]) / pytestconfig.getoption("--tables")
    output_dir = tmp_path_factory.mktemp("tables")
    for name in TABLES:
        sample = pq.read_table(source_dir / f"{name}.parquet")
        records = [
            dict(zip(sample.column_names, row)) for row in EDGE_CASE_ROWS.get(name, [])
        ]
        edge_cases = pa.Table.from_pylist(records, sample.schema)
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, data_dir) -> str:
    """Return a data directory in which every table except the subword vocabulary is empty."""
    output_dir = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        sample = pq.read_table(f"{data_dir}/{name}.parquet")
        pq.write_table(
            sample if name == "wordpiece_vocab" else sample[:0],
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def table(data_dir):
    """Return a function that loads an input table's rows by table name."""
    return cache(lambda name: collect_rows(pq.read_table(f"{data_dir}/{name}.parquet")))


@pytest.fixture(scope="session")
def run(spark, data_dir):
    """Return a function that runs a query and caches the collected rows."""
    return cache(lambda query: collect_rows(query(spark, data_dir)))


@pytest.fixture(scope="session")
def run_sql(data_dir):
    """Return a function that runs DuckDB SQL against the input tables."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create(name)
        yield lambda sql: pa.table(connection.sql(sql))


@pytest.fixture(scope="session")
def assert_matches_sql(spark, data_dir, run_sql):
    """Return a function that checks a query's column names and rows against reference SQL."""

    def check(query, sql):
        actual = query(spark, data_dir)
        expected = run_sql(sql)
        assert actual.columns == expected.column_names
        assert expected.num_rows > 0
        assert_same_rows(actual, expected)

    return check


@pytest.fixture(scope="session")
def speech_words(table):
    """Map (speech_id, sent_idx) to the sentence's tokens, using the pure-Python reference."""
    return {
        (speech.speech_id, sent_idx): words
        for speech in table("speeches")
        for sent_idx, words in enumerate(plain_text.sentence_words(speech.text))
    }


@pytest.fixture(scope="session")
def speech_tokens(speech_words):
    return [
        (*key, *token)
        for key, words in speech_words.items()
        for token in enumerate(words)
    ]


@pytest.fixture(scope="session")
def english_stop_words(table):
    return {word for lang, word in table("stop_words") if lang == "english"}


@pytest.fixture(scope="session")
def dictionary(table):
    return plain_text.Dictionary(table("lexicon"))


@pytest.fixture(scope="session")
def train_sentences(table):
    return [
        sentence for sentence in table("tagged_sentences") if sentence.split == "train"
    ]


@pytest.fixture(scope="session")
def majority_tagger(train_sentences):
    return plain_text.MajorityTagger(train_sentences)


@pytest.fixture(scope="session")
def reviews(table, english_stop_words, dictionary):
    return plain_text.Reviews(table("reviews"), english_stop_words, dictionary)


@pytest.fixture(scope="session")
def bayes_scores(reviews):
    """Return the exact naive Bayes probability for each review outside the train split."""
    model = plain_models.naive_bayes(reviews.examples(reviews.labelled("train")))
    return {
        review: model(reviews.terms(review))
        for review in reviews.with_text
        if review.split != "train"
    }


@pytest.fixture(scope="session")
def cleaner(spark, data_dir):
    return build_text_cleaner(spark, data_dir)
