"""A unigram part-of-speech tagger that assigns each word its most frequent tag, ignoring context.

``annotated`` DataFrames have a ``tokens`` column: an array of ``(word, tag, entity)`` structs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlex.operators.lookup import Lookup, lookup_join
from ledgerlex.sources.scratch import materialize

SUFFIX_LENGTH = 3
DEFAULT_TAG = "NN"


def _suffix(word: Column) -> Column:
    return F.when(
        F.length(word) > SUFFIX_LENGTH, F.substring(word, -SUFFIX_LENGTH, SUFFIX_LENGTH)
    )


def _tagged_words(annotated: DataFrame) -> DataFrame:
    return annotated.select(F.inline("tokens")).select("word", "tag").dropna()


def fit_tag_tables(annotated: DataFrame) -> DataFrame:
    """Return the most frequent tag per word and per suffix as ``(kind, entry, tag, n_tag, n)``.

    ``n`` is the entry's total token count and ``n_tag`` is the count with that tag. Ties are
    broken by tag in ascending order.
    """
    word = F.col("word")
    entries = F.stack(F.lit(2), F.lit("word"), word, F.lit("suffix"), _suffix(word))
    counts = (
        _tagged_words(annotated)
        .select(entries.alias("kind", "entry"), "tag")
        .dropna()
        .groupBy("kind", "entry", "tag")
        .count()
    )
    return counts.groupBy("kind", "entry").agg(
        F.min(F.struct(-F.col("count"), "tag"))["tag"].alias("tag"),
        F.max("count").alias("n_tag"),
        F.sum("count").alias("n"),
    )


class LookupTagger:
    """Tags by word lookup, backing off to shape (numeric, capitalized), then suffix, then noun."""

    def __init__(self, tag_tables: DataFrame):
        def get_entries(kind: str) -> DataFrame:
            return tag_tables.filter(F.col("kind") == kind).select("entry", "tag")

        self._words = Lookup(get_entries("word").toDF("token", "_word_tag"), ["token"])
        self._suffixes = Lookup(
            get_entries("suffix").toDF("_suffix", "_suffix_tag"), ["_suffix"]
        )

    @classmethod
    def fit(cls, annotated: DataFrame) -> "LookupTagger":
        """Fit a tagger on annotated sentences using ``fit_tag_tables``."""
        return cls(materialize(fit_tag_tables(annotated)))

    def tag(self, tokens: DataFrame) -> DataFrame:
        """Add a ``tag`` for each ``token`` and flag out-of-vocabulary tokens as ``is_unseen``."""
        token = F.col("token")
        joined = self._suffixes.join(
            self._words.join(tokens).withColumn("_suffix", _suffix(token))
        )
        shape_tag = F.when(token.rlike(r"\A[0-9]"), "CD").when(
            token.rlike(r"\A\p{Lu}"), "NNP"
        )
        tag = F.coalesce("_word_tag", shape_tag, "_suffix_tag", F.lit(DEFAULT_TAG))
        is_unseen = F.isnull("_word_tag")
        return joined.select(
            *tokens.columns, tag.alias("tag"), is_unseen.alias("is_unseen")
        )

    def confusion(self, annotated: DataFrame) -> DataFrame:
        """Return the confusion matrix as ``(true_tag, predicted_tag, n, n_unseen)`` rows."""
        tagged = self.tag(_tagged_words(annotated).toDF("token", "true_tag"))
        return tagged.groupBy("true_tag", F.col("tag").alias("predicted_tag")).agg(
            F.count("*").alias("n"), F.count_if("is_unseen").alias("n_unseen")
        )


def describe_tags(tagged: DataFrame, tagset: DataFrame) -> DataFrame:
    """Add each ``tag``'s ``description``; null for tags not in ``tagset``, such as punctuation."""
    return lookup_join(tagged, tagset, ["tag"]).select(*tagged.columns, "description")
