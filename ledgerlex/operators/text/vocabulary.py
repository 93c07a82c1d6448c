"""Vocabulary operators. Each distinct word is stemmed or lemmatized only once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlex.functions.segmentation import whitespace_tokens
from ledgerlex.functions.stemming import STEMMERS, Stemmer
from ledgerlex.operators.lookup import lookup_join
from ledgerlex.operators.reshape import aggregate_to_rows
from ledgerlex.operators.text.lemmas import PARTS_OF_SPEECH, Lemmatizer
from ledgerlex.sources.parallelism import repartition_if_small
from ledgerlex.sources.scratch import materialize

# 2**14 HyperLogLog registers give a relative standard error of 0.8%.
_SKETCH_BITS = 14


def token_counts(tokens: DataFrame) -> DataFrame:
    """Count occurrences of each case-sensitive token, returning ``(token, n)``."""
    return tokens.groupBy("token").agg(F.count("*").alias("n"))


def word_counts(tokens: DataFrame) -> DataFrame:
    """Count occurrences of each lowercased token, returning ``(word, n)``."""
    return tokens.groupBy(F.lower("token").alias("word")).agg(F.count("*").alias("n"))


def dispersion(
    occurrences: DataFrame, document_id_column: str, *item_columns: str
) -> DataFrame:
    """Return each item's total count and document frequency: ``(*item_columns, n, n_documents)``."""
    per_document = occurrences.groupBy(*item_columns, document_id_column).count()
    return per_document.groupBy(*item_columns).agg(
        F.sum("count").alias("n"), F.count("*").alias("n_documents")
    )


def stem_index(tokens: DataFrame, stemmer: Stemmer) -> DataFrame:
    """Return ``(token, stem, n)`` for each distinct token."""
    counts = repartition_if_small(token_counts(tokens), "token", "n")
    return counts.select("token", stemmer(F.col("token")).alias("stem"), "n")


def find_stem_conflations(index: DataFrame) -> DataFrame:
    """Return the ``stem_index`` rows whose stem is shared by multiple tokens.

    Adds ``n_forms`` (distinct tokens per stem) and ``stem_n`` (total occurrences per stem).
    """
    index = materialize(index)
    stems = index.groupBy("stem").agg(
        F.count("*").alias("n_forms"), F.sum("n").alias("stem_n")
    )
    return lookup_join(
        index, materialize(stems.filter(F.col("n_forms") > 1)), ["stem"], "inner"
    )


def with_stems(words: DataFrame) -> DataFrame:
    """Add ``porter_stem``, ``snowball_stem`` and ``regexp_stem`` columns derived from ``word``."""
    return repartition_if_small(words, *words.columns).withColumns(
        {f"{name}_stem": stemmer(F.col("word")) for name, stemmer in STEMMERS.items()}
    )


def stemmer_disagreements(stems: DataFrame) -> DataFrame:
    """Filter ``with_stems`` output to rows where the Porter and Snowball stems differ."""
    return stems.filter(F.col("porter_stem") != F.col("snowball_stem"))


def with_lemmas(
    words: DataFrame, lexicon: DataFrame, *parts_of_speech: str
) -> DataFrame:
    """Add a lemma column, e.g. ``noun_lemma``, per given part of speech (all four by default)."""
    pos_tags = {
        name: PARTS_OF_SPEECH[name] for name in parts_of_speech or PARTS_OF_SPEECH
    }
    lemmatizer = Lemmatizer(lexicon, list(pos_tags.values()))
    for name, pos in pos_tags.items():
        words = lemmatizer.lemmatize(words, F.col("word"), pos, f"{name}_lemma")
    return words


def vocabulary_reduction_by_method(words: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Measure how much each stemmer and lemmatizer reduces the vocabulary ``(word, n)``.

    Returns one row per method with counts of distinct forms, changed words and changed tokens.
    """
    method_columns = {
        "none": "word",
        **{name: f"{name}_stem" for name in STEMMERS},
        "noun_lemma": "noun_lemma",
        "verb_lemma": "verb_lemma",
    }
    normalized = with_lemmas(materialize(with_stems(words)), lexicon, "noun", "verb")
    is_changed = F.col("form") != F.col("word")
    form_counts = (
        normalized.select(
            "word",
            "n",
            F.posexplode(F.array(*method_columns.values())).alias("no", "form"),
        )
        .groupBy("no", "form")
        .agg(
            F.count_if(is_changed).alias("words"),
            F.sum(F.when(is_changed, F.col("n"))).alias("n"),
        )
    )
    row_exprs = []
    for method_index, method in enumerate(method_columns):
        is_method = F.col("no") == method_index
        row_exprs.append(
            {
                "method": F.lit(method),
                "n_forms": F.count_if(is_method),
                "changed_words": F.zeroifnull(F.sum(F.when(is_method, F.col("words")))),
                "changed_tokens": F.zeroifnull(F.sum(F.when(is_method, F.col("n")))),
            }
        )
    return aggregate_to_rows(form_counts, row_exprs)


def approx_vocabulary_size(documents: DataFrame, group_column: str) -> DataFrame:
    """Estimate vocabulary size per group, returning ``(group_column, n_tokens, n_distinct)``.

    Text is lowercased and split on whitespace. ``n_distinct`` is a HyperLogLog estimate.
    """
    tokens = F.explode_outer(whitespace_tokens(F.lower("text")))
    sketch = F.hll_sketch_agg("token", _SKETCH_BITS)
    return (
        documents.select(group_column, tokens.alias("token"))
        .groupBy(group_column)
        .agg(
            F.count("token").alias("n_tokens"),
            F.hll_sketch_estimate(sketch).alias("n_distinct"),
        )
    )
