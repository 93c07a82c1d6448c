"""Test that streaming results match batch results, regardless of micro-batching or restarts."""

import math
from collections import Counter
from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from ledgerlex.operators.sales.orders import standardize_orders, with_order_time
from ledgerlex.operators.sentiment.cleaning import BIAS
from ledgerlex.operators.sentiment.linear import LinearModel
from ledgerlex.operators.sentiment.naive_bayes import weights_from_counts
from ledgerlex.plans.sales.queries import read_order_csv
from ledgerlex.plans.streams import queries, sql
from ledgerlex.sources import schemas
from ledgerlex.sources.batch_table import BatchTable
from ledgerlex.sources.literals import create_small_df
from ledgerlex.streaming import feeds, orders
from ledgerlex.streaming.reviews import score_new_reviews, track_term_counts
from tests.support.compare import assert_same_rows, collect_rows

QUERIES_WITH_SQL = [name for name in vars(queries) if hasattr(sql, name.upper())]
MAY_1 = "2024-05-01 23:59:59"
MAY_2 = "2024-05-02 00:00:00"


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def deliver(spark, inbox):
    def write_input_file(rows, schema=schemas.ORDERS):
        create_small_df(spark, rows, schema).coalesce(1).write.mode("append").parquet(
            str(inbox)
        )

    return write_input_file


@pytest.fixture
def crash(monkeypatch):
    """Run a job and inject a failure after it writes a batch but before Spark commits it."""
    original_write = BatchTable.write

    def run_until_failure(job):
        def write_and_fail(table, rows, batch_no):
            original_write(table, rows, batch_no)
            if table is job.table:
                raise OSError("made-up failure")

        expected_failure = pytest.raises(StreamingQueryException, match="made-up")
        with monkeypatch.context() as patch, expected_failure:
            patch.setattr(BatchTable, "write", write_and_fail)
            job.catch_up()

    return run_until_failure


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql(name, assert_matches_sql):
    assert_matches_sql(getattr(queries, name), getattr(sql, name.upper()))


def test_ingest_stores_one_cleaned_row_per_order(spark, data_dir, run):
    batch_rows = collect_rows(
        with_order_time(standardize_orders(read_order_csv(spark, data_dir)))
    )
    stored = run(queries.stream_csv_ingest)
    assert sorted(row.order_id for row in stored) == sorted(
        {row.order_id for row in batch_rows}
    )
    assert set(map(repr, stored)) <= set(map(repr, batch_rows))


def test_streamed_scores(run, reviews, bayes_scores):
    expected = [
        (
            *review[:2],
            reviews.cleaned(review),
            float(p),
            "positive" if p > 0.5 else "negative",
        )
        for review, p in bayes_scores.items()
        if review.split == "new"
    ]
    assert_same_rows(run(queries.stream_review_sentiment), expected)


def test_streamed_term_counts(run, reviews):
    negative, positive = counts = Counter(), Counter()
    for label, terms in reviews.examples(reviews.labelled("train")):
        counts[label].update(terms)
    expected = [(term, negative[term], positive[term]) for term in negative + positive]
    assert_same_rows(run(queries.stream_sentiment_term_counts), expected)


def test_ingest_recovers_from_failure_and_drops_late_duplicates(
    spark, inbox, tmp_path, crash
):
    def create_job():
        stream_df = feeds.read_csv_stream(spark, str(inbox), schemas.ORDERS)
        return orders.ingest_orders(stream_df, str(tmp_path / "orders"))

    (inbox / "1.csv").write_text(f"header\nA,u,P2,1,5,{MAY_2},x\nB,u,,1,5,{MAY_2},x\n")
    create_job().catch_up()
    (inbox / "2.csv").write_text(
        f"header\nA,u,P1,1,5,{MAY_1},x\n" + "B,u,P1,1,5,n/a,x\n" * 3
    )
    crash(create_job())
    stored_df = create_job().catch_up().select("order_id", "product_id")
    assert_same_rows(stored_df, [("A", "P2"), ("B", "P1")])
    state = spark.read.format("statestore").load(
        str(tmp_path / "orders" / "_checkpoint")
    )
    assert (
        "order_id" in state.schema.simpleString()
        and "price" not in state.schema.simpleString()
    )


def test_revenue_retracts_superseded_order_versions(
    spark, inbox, tmp_path, deliver, crash
):
    catalog_df = create_small_df(spark, [("P1",), ("P1",)], "product_id string")

    def create_job():
        stream_df = feeds.read_parquet_stream(spark, str(inbox), schemas.ORDERS)
        revenue_job = orders.track_daily_revenue(
            stream_df, catalog_df, str(tmp_path / "revenue")
        )
        return replace(revenue_job, compact_every=2)

    retained_order = ("kept", "u", "P2", 1, 0.1, MAY_1, "x")
    deliver(
        [
            retained_order,
            ("nan", "u", "P2", 1, float("nan"), MAY_1, "x"),
            ("huge", "u", "P2", 1, 1e300, MAY_1, "x"),
            ("moves", "u", "P3", 1, 7.0, MAY_2, "emptied"),
        ]
    )
    create_job().catch_up()
    deliver(
        [
            retained_order,
            ("nan", "u", "P1", 1, 2.0, MAY_1, "x"),
            ("moves", "u", "P2", 1, 8.0, None, "y"),
        ]
    )
    create_job().catch_up()
    deliver(
        [
            ("kept", "u", "P3", 1, 99.0, MAY_2, "x"),
            ("huge", "u", "P2", 1, 1.0, MAY_1, "x"),
            ("moves", "u", "P0", 1, None, None, "y"),
        ]
    )
    crash(create_job())
    expected = [("X", date(2024, 5, 1), 4, 5.1), ("Y", None, 1, None)]
    assert_same_rows(orders.daily_revenue(create_job().catch_up()), expected)


def test_term_counts_recover_from_failure(
    spark, inbox, tmp_path, deliver, crash, cleaner
):
    def create_job():
        stream_df = feeds.read_parquet_stream(spark, str(inbox), schemas.REVIEWS)
        return track_term_counts(stream_df, cleaner, str(tmp_path / "counts"))

    first_batch = [
        (1, 1, None, "train", "Fine plot", 1),
        (2, 1, None, "test", "plot", 1),
    ]
    deliver(first_batch, schemas.REVIEWS)
    create_job().catch_up()
    deliver([(3, 1, None, "train", "plot, plot", 0)], schemas.REVIEWS)
    crash(create_job())
    counts_df = create_job().catch_up()
    assert_same_rows(counts_df, [(BIAS, 1, 1), ("fine", 0, 1), ("plot", 2, 1)])
    expected_weights = [(BIAS, 0.0), ("fine", math.log(2)), ("plot", math.log(2 / 3))]
    assert_same_rows(weights_from_counts(counts_df), expected_weights)


def test_monitoring_recovers_from_failure(spark, inbox, tmp_path, deliver, crash):
    def create_job():
        stream_df = feeds.read_parquet_stream(spark, str(inbox), schemas.ORDERS)
        catalog_df = create_small_df(spark, [("P1",)], "product_id string")
        return orders.monitor_feed(stream_df, catalog_df, str(tmp_path / "counts"))

    deliver(
        [("A", "u", "P1", 1, 1.0, MAY_1, "x"), (None, "u", "P1", 1, 1.0, MAY_2, "x")]
    )
    create_job().catch_up()
    deliver([("B", "u", "P2", -1, 1.0, MAY_1, "x")])
    crash(create_job())
    expected = [(date(2024, 5, 1), 2, 0, 1, 1), (date(2024, 5, 2), 1, 1, 0, 0)]
    assert_same_rows(create_job().catch_up(), expected)


def test_scoring_recovers_from_failure(spark, inbox, tmp_path, deliver, crash, cleaner):
    weights = create_small_df(
        spark, [("fine", 1.0), ("dull", -1.0)], "term string, weight double"
    )
    LinearModel(weights).save(f"{tmp_path}/model")

    def create_job():
        stream_df = feeds.read_parquet_stream(spark, str(inbox), schemas.REVIEWS)
        return score_new_reviews(
            stream_df, cleaner, f"{tmp_path}/model", f"{tmp_path}/scores"
        )

    deliver([(1, 1, None, "new", "Fine plot", None)], schemas.REVIEWS)
    create_job().catch_up()
    deliver([(2, 1, None, "new", "Dull plot", None)], schemas.REVIEWS)
    crash(create_job())
    stored_df = create_job().catch_up().select("review_id", "sentiment")
    assert_same_rows(stored_df, [(1, "positive"), (2, "negative")])


def test_monitoring_with_catalog_too_large_to_broadcast(
    no_broadcast, assert_matches_sql
):
    assert_matches_sql(queries.stream_feed_quality, sql.STREAM_FEED_QUALITY)


@pytest.mark.parametrize(
    "query", [queries.stream_csv_ingest, queries.stream_daily_revenue]
)
def test_empty_feeds(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
