"""Clean text for classifiers and build the term tables used as model input.

A term table has one row per word occurrence in the cleaned text, plus one ``BIAS`` row per text.
The bias row keeps texts with no words in the table, lets a single aggregation count both texts and
words, and allows a model's intercept to be stored with its weights.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlex.functions.segmentation import is_alphabetic
from ledgerlex.operators.text.lemmas import NOUN, Lemmatizer
from ledgerlex.operators.text.stopwords import StopList
from ledgerlex.operators.text.tokens import concat_tokens, explode_word_tokens
from ledgerlex.sources.parallelism import partition_by_id

BIAS = ""
CLEANING_LEVELS = ("tokens", "alphabetic", "no_stop_words", "lemmas")


def is_bias() -> Column:
    """Return a predicate that matches each text's ``BIAS`` row in a term table."""
    return F.col("term") == BIAS


class TextCleaner:
    """Lowercases and tokenizes ``text``, keeps alphabetic non-stop words and lemmatizes as nouns.

    ``keys`` identify a text. The first must be an ID; the rest may be small passthrough columns.
    """

    def __init__(
        self, stop_words: DataFrame, lexicon: DataFrame, lang: str = "english"
    ):
        self._stop_list = StopList(stop_words, lang)
        self._lemmatizer = Lemmatizer(lexicon, [NOUN])

    def clean(
        self, df: DataFrame, keys: Sequence[str], extra_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Clean each text and return ``(*keys, *extra_cols, cleaned_text)``.

        ``cleaned_text`` is null if the text is null, and ``''`` if no tokens remain.
        """
        keys = [*keys, "_has_text"]
        texts_df = partition_by_id(df, keys[0]).withColumn(
            "_has_text", F.isnotnull("text")
        )
        cleaned_df = concat_tokens(
            self._lemmas(texts_df, keys, extra_cols), keys, "cleaned_text"
        )
        text_or_null = F.when(F.col("_has_text"), F.col("cleaned_text"))
        return cleaned_df.withColumn("cleaned_text", text_or_null).drop("_has_text")

    def terms(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Build the term table ``(*keys, term)``. Requires no shuffle and supports streaming."""
        return _tokens_to_terms(self._lemmas(df, keys), keys)

    def terms_by_level(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Build a term table ``(*keys, cleaning, term)`` covering all ``CLEANING_LEVELS``."""
        token = F.col("token")
        tokens_df = self._stop_list.flag(
            explode_word_tokens(df, keys, F.lower("text")), "is_stop"
        )
        tokens_df = self._lemmatizer.lemmatize(tokens_df, token, NOUN, "lemma")
        n_levels = (
            F.when(~is_alphabetic(token), 1)
            .when(F.col("is_stop"), 2)
            .otherwise(len(CLEANING_LEVELS))
        )
        token_levels = F.slice(F.lit(list(CLEANING_LEVELS)), 1, n_levels)
        exploded_df = tokens_df.withColumn(
            "cleaning", F.explode(token_levels)
        ).withColumn(
            "token",
            F.when(F.col("cleaning") == "lemmas", F.col("lemma")).otherwise(token),
        )
        return _tokens_to_terms(exploded_df, [*keys, "cleaning"])

    def _lemmas(
        self, df: DataFrame, keys: Sequence[str], extra_cols: Sequence[str] = ()
    ) -> DataFrame:
        tokens_df = explode_word_tokens(df, keys, F.lower("text"), extra_cols)
        words_df = tokens_df.filter(F.isnull("token") | is_alphabetic(F.col("token")))
        filtered_df = self._stop_list.remove_from(words_df)
        return self._lemmatizer.lemmatize(filtered_df, F.col("token"), NOUN, "token")


def _tokens_to_terms(tokens_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Map null-token header rows to ``BIAS`` and split multi-word lemmas into separate terms."""
    token = F.col("token")
    parts = F.when(token.contains(" "), F.split(token, " ")).otherwise(F.array(token))
    terms_df = tokens_df.select(*keys, F.explode(parts).alias("term"))
    return terms_df.filter(~F.col("term").eqNullSafe("")).fillna({"term": BIAS})
