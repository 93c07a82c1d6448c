"""A hidden Markov model for sequence labelling, used for tagging and chunking.

Each feature view encodes a token as one string (``description``), ordered from general to
specific: for example, its shape followed by its reversed characters. Increasingly long prefixes
of that string are the token's features (``cue``). Each feature's label counts refine the estimate
from the next shorter prefix, so an unseen word backs off to its suffix (Brants, "TnT: a
statistical part-of-speech tagger", 2000). Views are treated as independent evidence.

Training aggregates a table of counts, which is saved as the model.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlex.functions.arrays import lag_elements, zip_named
from ledgerlex.operators.lookup import fits_broadcast, lookup_join
from ledgerlex.operators.text.decoding import (
    PREVIOUS_LABEL,
    SENTENCE_START,
    FULL_LENGTH,
    Decoder,
)
from ledgerlex.sources.files import read_parquet, write_parquet
from ledgerlex.sources.scratch import materialize

_CUE = ("view", "length", "cue")
_COUNTS_SCHEMA = "view string, length int, cue string, label string, n bigint"
# Row count and feature size limits for the broadcast subset when the full model is too large.
_MAX_COMMON_COUNTS = 300_000
_MAX_COMMON_CUE_BYTES = 100


@dataclass(frozen=True)
class SequenceModel:
    """Model specification: the prefix lengths each view uses in addition to the full string."""

    prefix_lengths: Mapping[str, Sequence[int]]

    @property
    def cue_lengths(self) -> dict[str, list[int]]:
        """All feature lengths for each view, from general to specific."""
        return {
            view: [*lengths, FULL_LENGTH]
            for view, lengths in self.prefix_lengths.items()
        }

    def cues(self, df: DataFrame) -> DataFrame:
        """Explode ``(view, description)`` to one row per feature, adding ``length`` and ``cue``."""
        view = F.col("view")
        cases = [
            F.when(view == name, F.lit(lengths))
            for name, lengths in self.cue_lengths.items()
        ]
        exploded = df.withColumn(
            "length", F.explode(F.coalesce(*cases, F.lit([FULL_LENGTH])))
        )
        return exploded.withColumn("cue", F.left("description", "length"))

    def train(self, observations: DataFrame, path: str) -> None:
        """Count labels per feature in ``extract_observations`` output and write to ``path``."""
        preaggregated = observations.groupBy("view", "description", "label").count()
        counts = (
            self.cues(preaggregated)
            .groupBy(*_CUE, "label")
            .agg(F.sum("count").alias("n"))
        )
        write_parquet(counts, path)


def extract_observations(
    sentences: DataFrame, views: Mapping[str, Column], labels: Column
) -> DataFrame:
    """Explode parallel arrays into ``(label, view, description)`` rows for each labelled token."""
    views = {**views, PREVIOUS_LABEL: lag_elements(labels, SENTENCE_START)}
    tokens = sentences.select(F.inline(zip_named(**views, label=labels)))
    return tokens.unpivot("label", list(views), "view", "description").dropna()


class SequenceLabeller:
    """Loads a saved model for inference.

    If the model is small enough to broadcast, labelling needs no shuffle. Otherwise only common
    features are broadcast, and each sentence is joined to the counts of its rare features. Both
    strategies produce the same labels.
    """

    def __init__(self, model: SequenceModel, spark: SparkSession, path: str):
        counts = read_parquet(spark, path, _COUNTS_SCHEMA)
        labels = counts.select("label").distinct().collect()
        self._model = model
        self._labels = sorted(label for (label,) in labels)
        self._common, self._rare = (
            (counts, None) if fits_broadcast(counts) else _split_common_and_rare(counts)
        )
        self._shared = spark.sparkContext.broadcast(self._common.toArrow())

    def label(
        self,
        sentences: DataFrame,
        keys: Sequence[str],
        views: Mapping[str, Column],
        name: str,
    ) -> DataFrame:
        """Add the most likely labels as the array column ``name``; ``keys`` identify a sentence."""
        if not self._labels:
            error = F.raise_error(
                "Cannot label text with a model that saw no label in training."
            )
            return sentences.withColumn(name, error.cast("array<string>"))
        broadcast_counts = self._shared
        labels = self._labels
        lengths = self._model.cue_lengths

        @F.arrow_udf("array<string>")
        def decode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            decoder = Decoder(broadcast_counts.value, labels, lengths)
            for views_batch, rare_batch in batches:
                if rare_counts := pa.Table.from_struct_array(rare_batch.flatten()):
                    counts = pa.concat_tables(
                        [broadcast_counts.value, rare_counts], promote_options="default"
                    )
                    decoder = Decoder(counts, labels, lengths)
                yield decoder.decode(views_batch)

        views_struct = F.struct(*(views[view].alias(view) for view in lengths))
        decoder_input = self._with_rare_counts(
            sentences.withColumn("_views", views_struct), keys
        )
        return decoder_input.select(
            *sentences.columns, decode("_views", "_rare").alias(name)
        )

    def _with_rare_counts(self, sentences: DataFrame, keys: Sequence[str]) -> DataFrame:
        if self._rare is None:
            null_counts = F.lit(None).cast(f"array<struct<{_COUNTS_SCHEMA}>>")
            return sentences.withColumn("_rare", null_counts)
        sentences = materialize(sentences)
        views = {view: F.col("_views")[view] for view in self._model.cue_lengths}
        tokens = sentences.select(*keys, F.inline(zip_named(**views)))
        unpivoted = tokens.unpivot(list(keys), list(views), "view", "description")
        features = self._model.cues(unpivoted.fillna({"description": ""}))
        unmatched_features = lookup_join(
            features, self._common.select(*_CUE), _CUE, "left_anti"
        )
        rare_matches = lookup_join(unmatched_features, self._rare, _CUE, "inner")
        counts = F.collect_set(F.struct(*self._rare.columns)).alias("_rare")
        return sentences.join(
            rare_matches.groupBy(*keys).agg(counts), list(keys), "left"
        )


def _split_common_and_rare(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split counts into common (transitions and short, frequent features) and rare (the rest)."""
    min_count = counts.agg(F.sum("n")).scalar() / _MAX_COMMON_COUNTS
    is_frequent = F.avg("n").over(Window.partitionBy(*_CUE)) >= min_count
    is_short = F.octet_length("cue") <= _MAX_COMMON_CUE_BYTES
    is_common = (F.col("view") == PREVIOUS_LABEL) | (is_frequent & is_short)
    flagged = materialize(counts.withColumn("is_common", is_common))
    common = flagged.filter("is_common")
    rare = flagged.filter("NOT is_common")
    return common.drop("is_common"), rare.drop("is_common")
