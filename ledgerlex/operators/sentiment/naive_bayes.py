"""Multinomial naive Bayes with add-one smoothing, fitted in a single aggregation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlex.operators.lookup import lookup_join
from ledgerlex.operators.sentiment.cleaning import CLEANING_LEVELS, TextCleaner, is_bias
from ledgerlex.operators.sentiment.linear import LinearModel
from ledgerlex.sources.literals import create_small_df
from ledgerlex.sources.scratch import materialize


def count_terms_by_class(terms: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(*by, term, n_negative, n_positive)``; the ``BIAS`` row holds document counts."""
    return terms.groupBy(*by, "term").agg(
        F.count_if(F.col("label") == 0).alias("n_negative"),
        F.count_if(F.col("label") == 1).alias("n_positive"),
    )


def weights_from_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute linear weights from ``count_terms_by_class`` output. Scans ``counts`` twice."""
    negative = F.col("n_negative") + 1
    positive = F.col("n_positive") + 1
    word_counts = counts.filter(~is_bias())
    total_ratio = (F.log(F.sum(positive)) - F.log(F.sum(negative))).alias("total_ratio")
    if by:
        counts = lookup_join(counts, word_counts.groupBy(*by).agg(total_ratio), by)
    else:
        counts = counts.withColumn("total_ratio", word_counts.agg(total_ratio).scalar())
    log_ratio = F.log(positive) - F.log(negative)
    weight = F.when(is_bias(), log_ratio).otherwise(log_ratio - F.col("total_ratio"))
    return counts.select(*by, "term", weight.alias("weight"))


def fit_naive_bayes(terms: DataFrame) -> DataFrame:
    """Fit a model on a term table with a 0/1 ``label`` and return its weights."""
    return weights_from_counts(materialize(count_terms_by_class(terms)))


def compare_cleaning_levels(
    train: DataFrame, test: DataFrame, key: str, cleaner: TextCleaner
) -> DataFrame:
    """Fit and evaluate a model at each cleaning level, tokenizing every text only once.

    Returns ``(cleaning, n_terms, n_test, n_right, accuracy)`` with one row per level.
    """
    group_cols = ["cleaning"]
    counts = materialize(
        count_terms_by_class(cleaner.terms_by_level(train, ["label"]), group_cols)
    )
    model = LinearModel(
        materialize(weights_from_counts(counts, group_cols)), by=group_cols
    )
    scored = model.score(
        cleaner.terms_by_level(test, [key, "label"]), [key, "label", *group_cols]
    )
    vocab_sizes = counts.groupBy(*group_cols).agg(
        F.count_if(~is_bias()).alias("n_terms")
    )
    test_counts = scored.groupBy(*group_cols).agg(
        F.count("*").alias("n_test"),
        F.count_if(F.col("predicted") == F.col("label")).alias("n_right"),
    )
    levels = create_small_df(
        train.sparkSession, list(zip(CLEANING_LEVELS)), "cleaning string"
    )
    return (
        levels.join(vocab_sizes, group_cols, "left")
        .join(test_counts, group_cols, "left")
        .fillna(0)
        .withColumn("accuracy", F.try_divide("n_right", "n_test"))
    )
