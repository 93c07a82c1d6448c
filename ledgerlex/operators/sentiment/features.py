"""TF-IDF weights and approximate term frequencies for a term table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlex.operators.lookup import lookup_join
from ledgerlex.operators.sentiment.cleaning import is_bias
from ledgerlex.sources.scratch import materialize, stage_as_parquet

_SKETCH_GROUPS = 64


def tfidf(terms: DataFrame, key: str, training_flag_col: str) -> DataFrame:
    """Return ``(key, term, term_count, doc_freq, weight)`` for terms in the training vocabulary.

    Only texts where ``training_flag_col`` is true count towards ``doc_freq`` and the document
    count N. The weight is ``term_count * ln((N + 1) / (doc_freq + 1))``.
    """
    grouped = terms.groupBy(key, training_flag_col, "term")
    counts = stage_as_parquet(grouped.agg(F.count("*").alias("term_count")))
    doc_freqs = materialize(
        counts.filter(F.col(training_flag_col))
        .groupBy("term")
        .agg(F.count("*").alias("doc_freq"))
    )
    n_training = doc_freqs.filter(is_bias()).agg(F.sum("doc_freq")).scalar()
    weight = F.col("term_count") * F.log((n_training + 1) / (F.col("doc_freq") + 1))
    joined = lookup_join(counts.filter(~is_bias()), doc_freqs, ["term"], "inner")
    return joined.select(key, "term", "term_count", "doc_freq", weight.alias("weight"))


def approx_frequent_terms(terms: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Return ``(term, n_estimate)`` for terms with relative frequency of at least ``min_support``.

    Terms below half that threshold are never returned, and the estimation error is less than a
    quarter of it. Only fixed-size sketches are shuffled, and they are merged in two stages.
    """
    # A sketch that tracks k terms has an error of at most 3.5 / k of all occurrences.
    max_tracked = F.lit(int(20 / min_support))
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("term"), max_tracked
    ).alias("sketch")
    combined_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_tracked
    ).alias("sketch")
    groups = terms.filter(~is_bias()).groupBy(F.spark_partition_id() % _SKETCH_GROUPS)
    sketches = groups.agg(sketch, F.count("*").alias("n"))
    # Combining zero sketches fails. Unlike a global aggregate, a grouped one yields no row then.
    merged = sketches.groupBy(F.lit(True)).agg(combined_sketch, F.sum("n").alias("n"))
    top_terms = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(int(2 / min_support))
    )
    return (
        merged.select(F.inline(top_terms).alias("term", "n_estimate"), "n")
        .filter(F.col("n_estimate") >= 0.75 * min_support * F.col("n"))
        .drop("n")
    )
