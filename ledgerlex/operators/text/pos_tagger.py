"""A context-aware part-of-speech tagger based on a hidden Markov model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlex.functions.arrays import zip_named
from ledgerlex.functions.numbers import ratio_or_zero
from ledgerlex.operators.text.sequence_model import (
    SequenceLabeller,
    SequenceModel,
    extract_observations,
)

# Features: the word shape alone, then the shape plus suffixes of one to four characters.
_MODEL = SequenceModel({"spelling": (1, 2, 3, 4, 5)})


def spelling(word: Column) -> Column:
    """Encode a word as a shape marker plus its reversed characters, masking digits in numbers."""
    # Fast path: a range check handles words starting with a lowercase ASCII letter without a regex.
    shape = (
        F.when(word.between("a", "{"), "a")
        .when(word.rlike(r"\A\p{Lu}"), "A")
        .otherwise("a")
    )
    masked = F.concat(F.lit("9"), F.reverse(F.regexp_replace(word, r"\d", "9")))
    return F.when((word >= "0") & (word < ":"), masked).otherwise(
        F.concat(shape, F.reverse(word))
    )


def _build_feature_views(words: Column) -> dict[str, Column]:
    return {"spelling": F.transform(words, spelling)}


def train_tagger(annotated: DataFrame, path: str) -> None:
    """Train on the words and non-null tags of ``annotated`` and save the model to ``path``."""
    _MODEL.train(
        extract_observations(
            annotated, _build_feature_views(F.col("tokens.word")), F.col("tokens.tag")
        ),
        path,
    )


class PosTagger:
    """Tags sentences using a model saved by ``train_tagger``."""

    def __init__(self, spark: SparkSession, path: str):
        self._labeller = SequenceLabeller(_MODEL, spark, path)

    def tag(self, sentences: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add a ``tags`` array aligned with the ``words`` array; ``keys`` identify a sentence."""
        return self._labeller.label(
            sentences, keys, _build_feature_views(F.col("words")), "tags"
        )

    def retag(self, annotated: DataFrame) -> DataFrame:
        """Predict tags for annotated sentences using only their words.

        Returns ``(sentence_id, tok_idx, word, true_tag, predicted_tag)``.
        """
        words = F.col("tokens.word")
        tokens = zip_named(
            word=words, true_tag=F.col("tokens.tag"), predicted_tag=F.col("tags")
        )
        return (
            self.tag(annotated.withColumn("words", words), ["sentence_id"])
            .select("sentence_id", F.posexplode(tokens).alias("tok_idx", "item"))
            .select("sentence_id", "tok_idx", "item.*")
            .dropna(subset=["word"])
        )


def tagging_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute ``(n, n_right, accuracy)`` over the ``PosTagger.retag`` rows that have a true tag."""
    n = F.count("true_tag")
    n_correct = F.count_if(F.col("true_tag") == F.col("predicted_tag"))
    return predictions.agg(
        n.alias("n"),
        n_correct.alias("n_right"),
        ratio_or_zero(n_correct, n).alias("accuracy"),
    )
