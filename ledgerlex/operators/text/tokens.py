"""Sentence and token tables. Building them needs no shuffle; only regrouping tokens does.

``documents`` is any DataFrame with a ``text`` column. Its other columns are repeated on every
output row, so select the ones you need first. Positions are zero-based; null or blank texts
produce no rows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlex.functions import segmentation
from ledgerlex.functions.arrays import concat_ordered, zip_named

_CARRIED = "_carried"


def _split(
    df: DataFrame, source_col: str, parts: Column, index_col: str, name: str
) -> DataFrame:
    return df.select("*", F.posexplode(parts).alias(index_col, name)).drop(source_col)


def sentence_table(
    documents: DataFrame, abbreviations: Sequence[str] = segmentation.ABBREVIATIONS
) -> DataFrame:
    """Return one row per sentence, with ``sent_idx`` and ``sentence``."""
    sentences = segmentation.sentences(F.col("text"), abbreviations)
    return _split(documents, "text", sentences, "sent_idx", "sentence")


def sentence_words(documents: DataFrame) -> DataFrame:
    """Return one row per sentence, with ``sent_idx`` and the token array ``words``."""
    words = segmentation.sentence_tokens(F.col("sentence"))
    return sentence_table(documents).withColumn("words", words).drop("sentence")


def word_token_table(documents: DataFrame) -> DataFrame:
    """Return one row per token of each sentence, with ``sent_idx``, ``tok_idx`` and ``token``."""
    tokens = segmentation.sentence_tokens(F.col("sentence"))
    return _split(sentence_table(documents), "sentence", tokens, "tok_idx", "token")


def treebank_token_table(documents: DataFrame) -> DataFrame:
    """Return one row per Treebank token of the full text, with ``tok_idx`` and ``token``."""
    tokens = segmentation.treebank_tokens(F.col("text"))
    return _split(documents, "text", tokens, "tok_idx", "token")


def wordpunct_token_table(documents: DataFrame) -> DataFrame:
    """Return one row per run of word characters or punctuation, with ``tok_idx`` and ``token``."""
    tokens = segmentation.wordpunct_tokens(F.col("text"))
    return _split(documents, "text", tokens, "tok_idx", "token")


def whitespace_token_table(documents: DataFrame) -> DataFrame:
    """Return one row per whitespace-delimited token, with ``tok_idx`` and ``token``."""
    tokens = segmentation.whitespace_tokens(F.col("text"))
    return _split(documents, "text", tokens, "tok_idx", "token")


def alpha_tokens(tokens: DataFrame) -> DataFrame:
    """Lowercase the tokens, then keep only the alphabetic ones."""
    lowercased = tokens.withColumn("token", F.lower("token"))
    return lowercased.filter(segmentation.is_alphabetic(F.col("token")))


def collect_token_arrays(
    tokens: DataFrame, keys: Sequence[str], **arrays: str
) -> DataFrame:
    """Group tokens by ``keys`` into ordered parallel arrays; inverse of ``explode_token_arrays``.

    ``arrays`` maps output array names to input columns. ``tok_idx`` always becomes ``positions``.
    """
    arrays = {"positions": "tok_idx", **arrays}
    sorted_tokens = F.sort_array(F.collect_list(F.struct(*arrays.values())))
    grouped = tokens.groupBy(*keys).agg(sorted_tokens.alias("_items"))
    return grouped.select(
        *keys, *(F.col("_items")[old].alias(new) for new, old in arrays.items())
    )


def explode_token_arrays(
    sentences: DataFrame, keys: Sequence[str], **columns: str
) -> DataFrame:
    """Explode arrays to ``(*keys, tok_idx, *columns)``; ``columns`` maps output names to arrays."""
    arrays = {
        name: F.col(array)
        for name, array in {"tok_idx": "positions", **columns}.items()
    }
    return sentences.select(*keys, F.inline(zip_named(**arrays)))


def explode_tokens(
    df: DataFrame,
    keys: Sequence[str],
    parts: Column,
    tokenizer: Callable[[Column], Column],
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Tokenize the text array ``parts`` into ``(*keys, place, token)`` rows.

    Each input row also emits a leading sentinel row with a null token. As long as sentinel rows
    are kept, ``aggregate_tokens`` can restore every input row without a join, even if all its
    tokens were filtered out. Only the sentinel row stores ``passthrough_cols``, so a long text is
    not duplicated for each of its tokens.
    """
    arrays = {
        "text": F.concat(
            F.array(F.lit(None).cast("string")), F.coalesce(parts, F.array())
        )
    }
    if passthrough_cols:
        arrays[_CARRIED] = F.array(F.struct(*passthrough_cols))
    parts_df = df.select(
        *keys, F.posexplode(zip_named(**arrays)).alias("_part_no", "_part")
    )
    tokens = F.posexplode_outer(tokenizer(F.col("_part.text"))).alias(
        "_token_no", "token"
    )
    sort_key = F.shiftleft(F.col("_part_no").cast("bigint"), 32) + F.col("_token_no")
    passthrough_fields = [f"_part.{_CARRIED}"] if passthrough_cols else []
    return (
        parts_df.select("*", tokens)
        .filter((F.col("_part_no") == 0) | F.isnotnull("token"))
        .select(*keys, sort_key.alias("place"), "token", *passthrough_fields)
    )


def explode_word_tokens(
    df: DataFrame,
    keys: Sequence[str],
    text: Column,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Split ``text`` into sentences and tokenize them with ``explode_tokens``."""
    return explode_tokens(
        df,
        keys,
        segmentation.sentences(text),
        segmentation.sentence_tokens,
        passthrough_cols,
    )


def aggregate_tokens(
    tokens: DataFrame, keys: Sequence[str], name: str, agg_expr: Column
) -> DataFrame:
    """Regroup ``explode_tokens`` rows as keys, passthrough columns and ``agg_expr`` as ``name``."""
    grouped = tokens.groupBy(*keys)
    if _CARRIED not in tokens.columns:
        return grouped.agg(agg_expr.alias(name))
    # ``collect_list`` yields a single element here; ``first`` would copy it once per token.
    passthrough = F.get(F.collect_list(_CARRIED), 0).alias(_CARRIED)
    return grouped.agg(passthrough, agg_expr.alias(name)).select(
        *keys, f"{_CARRIED}.*", name
    )


def concat_tokens(tokens: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Concatenate each group's tokens in order with single spaces; no tokens yields ``''``."""
    return aggregate_tokens(tokens, keys, name, concat_ordered("place", "token"))
