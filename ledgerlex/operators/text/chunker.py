"""A trainable named-entity chunker for part-of-speech tagged sentences."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlex.functions.arrays import lag_elements, lead_elements
from ledgerlex.functions.segmentation import whitespace_tokens
from ledgerlex.operators.text.pos_tagger import PosTagger, spelling
from ledgerlex.operators.text.sequence_model import (
    SequenceLabeller,
    SequenceModel,
    extract_observations,
)
from ledgerlex.operators.text.spans import extract_bio_spans, normalize_bio_labels

# Features: a word's POS tag, shape and two- to four-letter suffixes, plus the full adjacent words.
_MODEL = SequenceModel({"word": (4, 6, 7, 8), "before": (), "after": ()})


def _build_word_feature(word: Column, tag: Column) -> Column:
    return F.concat(F.rpad(tag, 3, " "), spelling(word))


def _build_feature_views(words: Column, tags: Column) -> dict[str, Column]:
    return {
        "word": F.zip_with(words, tags, _build_word_feature),
        "before": lag_elements(words, ""),
        "after": lead_elements(words, ""),
    }


def _build_gazetteer_observations(
    gazetteer: DataFrame, annotated: DataFrame
) -> DataFrame:
    """Build one observation per capitalised gazetteer word whose label occurs in ``annotated``."""
    exploded = F.posexplode(whitespace_tokens(F.col("phrase")))
    words = gazetteer.select("kind", exploded.alias("at", "word"))
    observations = words.filter(F.col("word").rlike(r"\A\p{Lu}")).select(
        F.lit("word").alias("view"),
        _build_word_feature(F.col("word"), F.lit("NNP")).alias("description"),
        F.concat(F.when(F.col("at") == 0, "B-").otherwise("I-"), "kind").alias("label"),
    )
    labels = annotated.select(F.explode("tokens.entity").alias("label")).distinct()
    return observations.distinct().join(labels, "label", "left_semi")


def train_chunker(annotated: DataFrame, gazetteer: DataFrame, path: str) -> None:
    """Train a chunker on annotated sentences and gazetteer entries, and save it to ``path``."""
    views = _build_feature_views(F.col("tokens.word"), F.col("tokens.tag"))
    observations = extract_observations(annotated, views, F.col("tokens.entity"))
    _MODEL.train(
        observations.unionByName(_build_gazetteer_observations(gazetteer, annotated)),
        path,
    )


class EntityChunker:
    """Runs a POS tagger followed by a chunker saved by ``train_chunker``."""

    def __init__(self, spark: SparkSession, path: str, tagger: PosTagger):
        self._labeller = SequenceLabeller(_MODEL, spark, path)
        self._tagger = tagger

    def entities(self, sentences: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Extract typed, non-overlapping entity spans from each sentence's ``words`` array."""
        return extract_bio_spans(self._label(sentences, keys), keys)

    def annotate(self, sentences: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add the array columns ``tags`` (POS tags) and ``labels`` (BIO-encoded ``entities``)."""
        return normalize_bio_labels(self._label(sentences, keys))

    def _label(self, sentences: DataFrame, keys: Sequence[str]) -> DataFrame:
        tagged = self._tagger.tag(sentences, keys)
        views = _build_feature_views(F.col("words"), F.col("tags"))
        return self._labeller.label(tagged, keys, views, "labels")
