"""Streaming jobs over reviews. Each stores its output table and checkpoint under ``path``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlex.operators.sentiment.cleaning import TextCleaner
from ledgerlex.operators.sentiment.corpus import labelled
from ledgerlex.operators.sentiment.linear import LinearModel
from ledgerlex.operators.sentiment.naive_bayes import count_terms_by_class
from ledgerlex.sources.batch_table import BatchTable
from ledgerlex.sources.schemas import column_names
from ledgerlex.streaming.job import StreamJob

_SCORES_SCHEMA = "review_id bigint, film_id bigint, cleaned_text string, p_positive double, sentiment string"


def score_new_reviews(
    reviews: DataFrame, cleaner: TextCleaner, model_path: str, path: str
) -> StreamJob:
    """Clean, score and append each unlabelled review, loading the saved model only once."""
    spark = reviews.sparkSession
    model = LinearModel.load(spark, model_path)

    def score_batch(batch_df: DataFrame, _batch_id: int) -> DataFrame:
        scored = model.predict(batch_df, cleaner, ["review_id", "film_id"])
        return scored.select(*column_names(_SCORES_SCHEMA))

    new_reviews = reviews.filter((F.col("split") == "new") & F.isnotnull("text"))
    return StreamJob(new_reviews, BatchTable(spark, path, _SCORES_SCHEMA), score_batch)


def track_term_counts(reviews: DataFrame, cleaner: TextCleaner, path: str) -> StreamJob:
    """Maintain per-class term counts for the train split, upserting only the changed terms.

    ``weights_from_counts`` refreshes the naive Bayes model from this table without a corpus scan.
    """
    counts = count_terms_by_class(cleaner.terms(labelled(reviews, "train"), ["label"]))
    return StreamJob(
        counts, BatchTable(reviews.sparkSession, path, counts.schema, ["term"])
    )
