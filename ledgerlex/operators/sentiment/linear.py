"""Linear binary classifiers backed by a ``(term, weight)`` table of any size.

A text's log-odds of being positive are the sum of its term weights. The weight of ``BIAS`` is
the intercept, and out-of-vocabulary terms are ignored.
"""

from collections.abc import Sequence
from dataclasses import KW_ONLY, dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlex.operators.lookup import Lookup
from ledgerlex.operators.sentiment.cleaning import BIAS, TextCleaner
from ledgerlex.operators.sentiment.metrics import decode_scores
from ledgerlex.operators.text.tokens import aggregate_tokens, explode_tokens
from ledgerlex.sources.files import read_parquet, write_parquet
from ledgerlex.sources.parallelism import partition_by_id

_MODEL_SCHEMA = "term string, weight double, counts_repeats boolean"
# Round sums to this many decimals so that floating-point summation order cannot break a tie.
_SCORE_DECIMALS = 11


@dataclass(frozen=True)
class LinearModel:
    """Scores texts. If ``counts_repeats`` is false, terms are deduplicated within each text.

    If ``by`` columns are given, ``weights`` holds one model per group.
    """

    weights: DataFrame
    _: KW_ONLY
    counts_repeats: bool = True
    by: Sequence[str] = ()

    def save(self, path: str) -> None:
        """Write the weights, which also define the vocabulary, and the ``counts_repeats`` flag."""
        model_df = self.weights.select(*self.by, "term", "weight")
        write_parquet(
            model_df.withColumn("counts_repeats", F.lit(self.counts_repeats)), path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load a model written by ``save``."""
        model_df = read_parquet(spark, path, _MODEL_SCHEMA)
        return cls(
            model_df, counts_repeats=all(row.counts_repeats for row in model_df.take(1))
        )

    def score(self, terms: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Score a term table, returning one row per text with ``log_odds`` and decoded scores."""
        return decode_scores(
            self._sum(terms if self.counts_repeats else terms.distinct(), keys)
        )

    def score_texts(
        self, df: DataFrame, cleaner: TextCleaner, keys: Sequence[str]
    ) -> DataFrame:
        """Apply ``score`` to raw texts. If ``counts_repeats``, shuffle only one sum per text."""
        texts = df if self.counts_repeats else partition_by_id(df, keys[0])
        return self.score(cleaner.terms(texts, keys), keys)

    def predict(
        self,
        df: DataFrame,
        cleaner: TextCleaner,
        keys: Sequence[str],
        carry: Sequence[str] = (),
    ) -> DataFrame:
        """Clean and score raw texts, keeping ``cleaned_text``. A null text gets null scores."""
        cleaned = cleaner.clean(df, keys, carry)
        carry_cols = [*carry, "cleaned_text"]
        tokens = explode_tokens(
            cleaned, keys, F.array("cleaned_text"), self._counted_words, carry_cols
        )
        scored = self._sum(
            tokens.withColumn("term", F.coalesce("token", F.lit(BIAS))), keys
        )
        log_odds = F.when(F.isnotnull("cleaned_text"), F.col("log_odds"))
        return decode_scores(scored.withColumn("log_odds", log_odds))

    @cached_property
    def _lookup(self) -> Lookup:
        return Lookup(
            self.weights.select(*self.by, "term", "weight"), [*self.by, "term"]
        )

    def _counted_words(self, cleaned_text: Column) -> Column:
        words = F.array_remove(F.split(cleaned_text, " "), "")
        return words if self.counts_repeats else F.array_distinct(words)

    def _sum(self, terms: DataFrame, keys: Sequence[str]) -> DataFrame:
        log_odds = F.round(F.coalesce(F.sum("weight"), F.lit(0.0)), _SCORE_DECIMALS)
        return aggregate_tokens(self._lookup.join(terms), keys, "log_odds", log_odds)
