"""Labelled corpora: tables with ``text``, ``label`` (0 negative, 1 positive) and ``split``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlex.operators.sampling import DEFAULT_SEED, seeded_fold

CLASS_NAMES = ("negative", "positive")


def is_labelled(split: str) -> Column:
    """Return a predicate that matches rows in ``split`` with non-null text and a 0 or 1 label."""
    return (F.col("split") == split) & F.col("label").isin(0, 1) & F.isnotnull("text")


def labelled(corpus_df: DataFrame, split: str) -> DataFrame:
    """Return the rows in ``split`` that are usable for training or evaluation."""
    return corpus_df.filter(is_labelled(split))


def split_sizes(corpus_df: DataFrame) -> DataFrame:
    """Return each split's size, class balance, and counts of rows missing text or a label."""
    has_text = F.isnotnull("text")
    n_negative, n_positive = (
        F.count_if(has_text & (F.col("label") == label)) for label in (0, 1)
    )
    return corpus_df.groupBy("split").agg(
        F.count("*").alias("n_reviews"),
        F.count_if(~has_text).alias("n_no_text"),
        n_negative.alias("n_negative"),
        n_positive.alias("n_positive"),
        (F.count("text") - n_negative - n_positive).alias("n_unlabelled"),
    )


def build_labelled_corpus(
    docs_df: DataFrame, labels_df: DataFrame, label_col: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Build a ``(doc_id, text, label, split)`` corpus with an 80/10/10 train/validation/test split.

    For a given seed, a document's split depends only on its ID, so it is stable as the corpus grows.
    """
    doc_labels_df = labels_df.select("doc_id", F.col(label_col).alias("label"))
    fold = seeded_fold("doc_id", 10, seed)
    split = F.when(fold == 0, "test").when(fold == 1, "validation").otherwise("train")
    return (
        docs_df.select("doc_id", "text")
        .filter(F.isnotnull("text"))
        .join(doc_labels_df.filter(F.col("label").isin(0, 1)), "doc_id")
        .withColumn("split", split)
    )
