"""Queries that replay a full table through a streaming job and return its persisted output."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlex.operators.sentiment.cleaning import is_bias
from ledgerlex.plans.inputs import restore_order_exports, build_text_cleaner
from ledgerlex.plans.sentiment.jobs import naive_bayes_model
from ledgerlex.sources import schemas
from ledgerlex.sources.scratch import create_scratch_folder
from ledgerlex.sources.tables import load_corpus, load_table, table_path
from ledgerlex.streaming import feeds, orders, reviews


def _replay_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return feeds.replay_parquet(spark, table_path(data_dir, name), schemas.TABLES[name])


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the CSV exports into a cleaned, deduplicated orders table."""
    order_stream = feeds.replay_csv(
        spark, restore_order_exports(spark, data_dir), schemas.ORDERS
    )
    return orders.ingest_orders(
        order_stream, create_scratch_folder(spark, "ingest")
    ).catch_up()


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order counts and revenue by country and day, handling late and duplicate orders."""
    order_stream = _replay_table(spark, data_dir, "order_feed")
    catalog = load_table(spark, data_dir, "product_catalog")
    job = orders.track_daily_revenue(
        order_stream, catalog, create_scratch_folder(spark, "revenue")
    )
    return orders.daily_revenue(job.catch_up())


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing keys, negative values and unmatched products per day in the raw feed."""
    order_stream = _replay_table(spark, data_dir, "order_feed")
    catalog = load_table(spark, data_dir, "product_catalog")
    return orders.monitor_feed(
        order_stream, catalog, create_scratch_folder(spark, "quality")
    ).catch_up()


def stream_review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a naive Bayes model, then use it to score the stream of new reviews."""
    cleaner = build_text_cleaner(spark, data_dir)
    scratch_dir = create_scratch_folder(spark, "scoring")
    naive_bayes_model(load_corpus(spark, data_dir, "reviews"), cleaner).save(
        f"{scratch_dir}/model"
    )
    review_stream = _replay_table(spark, data_dir, "reviews")
    job = reviews.score_new_reviews(
        review_stream, cleaner, f"{scratch_dir}/model", f"{scratch_dir}/scores"
    )
    return job.catch_up()


def stream_sentiment_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update per-class term counts from the stream of labelled reviews."""
    review_stream = _replay_table(spark, data_dir, "reviews")
    cleaner = build_text_cleaner(spark, data_dir)
    job = reviews.track_term_counts(
        review_stream, cleaner, create_scratch_folder(spark, "counts")
    )
    return job.catch_up().filter(~is_bias())
