"""Text normalization: stop-word removal followed by stemming or lemmatization."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlex.functions.stemming import Stemmer
from ledgerlex.operators.lookup import Lookup
from ledgerlex.operators.text.lemmas import Lemmatizer
from ledgerlex.operators.text.stopwords import StopList
from ledgerlex.operators.text.tokens import concat_tokens, explode_word_tokens
from ledgerlex.operators.text.vocabulary import token_counts
from ledgerlex.sources.parallelism import partition_by_id, repartition_if_small
from ledgerlex.sources.scratch import materialize

# Replaces the ``token`` column of a token table without dropping any rows.
TokenNormalizer = Callable[[DataFrame], DataFrame]

MAX_PRESTEMMED = 1_000_000


def make_stem_normalizer(
    stemmer: Stemmer, sample_tokens: DataFrame, max_prestemmed: int = MAX_PRESTEMMED
) -> TokenNormalizer:
    """Build a normalizer that stems every token; see ``make_chained_stem_normalizers``."""
    return make_chained_stem_normalizers([stemmer], sample_tokens, max_prestemmed)[0]


def make_chained_stem_normalizers(
    stemmers: Sequence[Stemmer],
    sample_tokens: DataFrame,
    max_prestemmed: int = MAX_PRESTEMMED,
) -> list[TokenNormalizer]:
    """Build one normalizer per stemmer, each to be applied to the output of the previous one.

    The vocabulary grows with the corpus, so joining against all of it would shuffle every token.
    To bound the lookup size, stems are precomputed only for tokens with a relative frequency of
    at least ``1 / max_prestemmed`` in ``sample_tokens``, a representative token table. All other
    tokens are stemmed on the fly.
    """
    counts = materialize(token_counts(sample_tokens))
    frequent = counts.filter(
        F.col("n") >= counts.agg(F.sum("n")).scalar() / max_prestemmed
    )
    normalizers = []
    for stemmer in stemmers:
        stem = stemmer(F.col("token"))
        stems = materialize(
            repartition_if_small(frequent, "token").select("token", stem.alias("_stem"))
        )
        normalizers.append(partial(_replace_with_stems, Lookup(stems, ["token"]), stem))
        frequent = stems.select(F.col("_stem").alias("token")).distinct()
    return normalizers


def _replace_with_stems(known: Lookup, stem: Column, tokens: DataFrame) -> DataFrame:
    return (
        known.join(tokens).withColumn("token", F.coalesce("_stem", stem)).drop("_stem")
    )


def make_lemma_normalizer(lexicon: DataFrame, pos: str) -> TokenNormalizer:
    """Build a normalizer that lowercases every token and replaces it with its lemma for ``pos``."""
    lemmatizer = Lemmatizer(lexicon, [pos])
    return lambda tokens: lemmatizer.lemmatize(tokens, F.lower("token"), pos, "token")


def normalize(
    df: DataFrame,
    keys: Sequence[str],
    text: Column,
    stop_list: StopList,
    normalizer: TokenNormalizer,
    name: str,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Remove stop words from ``text``, normalize the remaining tokens and join them with spaces.

    Returns ``(*keys, *passthrough_cols, name)``. ``keys`` identify a row, and the first must be an
    ID column. Stop words are removed before normalization, so with a case-sensitive list "We" is
    kept and becomes "we". Punctuation is preserved, and a text with no tokens left yields ``''``.
    """
    tokens = explode_word_tokens(
        partition_by_id(df, keys[0]), keys, text, passthrough_cols
    )
    return concat_tokens(normalizer(stop_list.remove_from(tokens)), keys, name)
