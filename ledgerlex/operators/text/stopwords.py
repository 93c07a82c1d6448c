"""Stop-word removal using a ``(lang, word)`` lookup table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlex.operators.lookup import Lookup, flag_matches
from ledgerlex.operators.text.tokens import collect_token_arrays
from ledgerlex.sources.parallelism import partition_by_id

# Longer lists are joined instead of being inlined as literals in the query plan.
_MAX_INLINED_WORDS = 5000


class StopList:
    """Stop-word filter for ``lang`` or, if omitted, for the language in each row's ``lang`` column.

    The stop word "we" matches "We" only if ``case_sensitive`` is False. Token case is preserved.
    """

    def __init__(
        self,
        stop_words: DataFrame,
        lang: str | None = None,
        case_sensitive: bool = True,
    ):
        self._case_sensitive = case_sensitive
        entries = stop_words.select(
            "lang", self._compared(F.col("word")).alias("_stop_word")
        )
        if lang is not None:
            entries = entries.filter(F.col("lang") == lang).drop("lang")
        self._listed = entries
        self._lookup = Lookup(entries, entries.columns)

    def remove_from(self, tokens: DataFrame) -> DataFrame:
        """Drop rows whose ``token`` is a stop word. Positions are not renumbered."""
        return self._lookup.join(self._keyed(tokens), "left_anti").select(
            *tokens.columns
        )

    def flag(self, tokens: DataFrame, name: str) -> DataFrame:
        """Add a boolean column ``name`` indicating whether ``token`` is a stop word."""
        return flag_matches(self._keyed(tokens), self._listed.distinct(), name).drop(
            "_stop_word"
        )

    def remove_from_sentences(
        self, sentences: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Remove stop words from each ``words`` array, dropping sentences that end up empty.

        Returns ``(*keys, positions, words)``. ``keys`` identify a sentence, and the first must be
        an ID column. A small single-language list is inlined as an array filter to avoid a shuffle.
        """
        can_inline = self._lookup.is_small and "lang" not in self._listed.columns
        stop_words = (
            self._listed.dropna().take(_MAX_INLINED_WORDS + 1) if can_inline else []
        )
        if not can_inline or len(stop_words) > _MAX_INLINED_WORDS:
            exploded = F.posexplode("words").alias("tok_idx", "token")
            tokens = (
                partition_by_id(sentences, keys[0]).select("*", exploded).drop("words")
            )
            return collect_token_arrays(self.remove_from(tokens), keys, words="token")

        def nullify_stop_word(word: Column, position: Column) -> Column:
            is_stop_word = self._compared(word).isin(
                [stop_word for (stop_word,) in stop_words]
            )
            return F.when(
                ~is_stop_word,
                F.struct(position.alias("positions"), word.alias("words")),
            )

        filtered = F.array_compact(F.transform("words", nullify_stop_word))
        # Explode a zero- or one-element array to drop empty sentences without tokenizing twice.
        non_empty = F.explode(F.filter(F.array(filtered), lambda arr: F.size(arr) > 0))
        return sentences.select(*keys, non_empty.alias("kept")).select(
            *keys, "kept.positions", "kept.words"
        )

    def _keyed(self, tokens: DataFrame) -> DataFrame:
        return tokens.withColumn("_stop_word", self._compared(F.col("token")))

    def _compared(self, word: Column) -> Column:
        return word if self._case_sensitive else F.lower(word)
