"""Typed token spans ``(start_tok, end_tok, entity, kind)`` with inclusive boundaries."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlex.functions.numbers import ratio_or_zero

SPAN_COLUMNS = ("start_tok", "end_tok", "entity", "kind")


def extract_spans(
    sentences: DataFrame,
    keys: Sequence[str],
    is_first: Callable[[Column], Column],
    is_last: Callable[[Column], Column],
    kind_of: Callable[[Column, Column], Column],
) -> DataFrame:
    """Extract spans from the ``words`` array as ``(*keys, *SPAN_COLUMNS)``.

    ``is_first`` and ``is_last`` are predicates on a token position; the n-th start is paired with
    the n-th end. ``kind_of`` takes a span's start position and text. Spans are built before
    exploding to avoid copying the sentence for each span.
    """

    def build_span(start: Column, end: Column) -> Column:
        entity = F.array_join(F.slice("words", start + 1, end - start + 1), " ")
        fields = start, end, entity, kind_of(start, entity)
        return F.struct(
            *(field.alias(name) for field, name in zip(fields, SPAN_COLUMNS))
        )

    positions = F.transform("words", lambda _, position: position)
    spans = F.zip_with(
        F.filter(positions, is_first), F.filter(positions, is_last), build_span
    )
    return sentences.select(*keys, F.inline(spans))


def extract_bio_spans(sentences: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Extract spans from the ``words`` array using the BIO tags in the ``labels`` array.

    ``B-kind`` starts a span; ``I-kind`` continues a span of the same kind or else starts a new one.
    Tokens with any other label or a null word are outside all spans.
    """
    return extract_spans(
        _inside_labels_only(sentences),
        keys,
        is_first=lambda position: _kind_at(position).isNotNull()
        & ~_continues_span(position),
        is_last=lambda position: _kind_at(position).isNotNull()
        & ~_continues_span(position + 1),
        kind_of=lambda start, _entity: _kind_at(start),
    )


def normalize_bio_labels(sentences: DataFrame) -> DataFrame:
    """Convert ``labels`` to IOB2: ``extract_bio_spans`` spans start with B; other tokens are O."""

    def to_iob2(_label: Column, position: Column) -> Column:
        prefix = F.when(_continues_span(position), "I-").otherwise("B-")
        return F.coalesce(F.concat(prefix, _kind_at(position)), F.lit("O"))

    return _inside_labels_only(sentences).withColumn(
        "labels", F.transform("labels", to_iob2)
    )


def _inside_labels_only(sentences: DataFrame) -> DataFrame:
    def get_span_label(word: Column, label: Column) -> Column:
        is_span_label = F.substring(label, 1, 2).isin("B-", "I-") & (
            F.length(label) > 2
        )
        return F.when(is_span_label & word.isNotNull(), label)

    return sentences.withColumn("labels", F.zip_with("words", "labels", get_span_label))


def _kind_at(position: Column) -> Column:
    return F.substr(F.get("labels", position), F.lit(3))


def _continues_span(position: Column) -> Column:
    is_continuation = F.get("labels", position) == F.concat(
        F.lit("I-"), _kind_at(position - 1)
    )
    return F.coalesce(is_continuation, F.lit(False))


def annotated_spans(annotated: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Extract ground-truth spans from the entity labels in the ``tokens`` array."""
    arrays = {"words": F.col("tokens.word"), "labels": F.col("tokens.entity")}
    return extract_bio_spans(annotated.withColumns(arrays), keys)


def span_scores(
    predicted: DataFrame, ground_truth: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute precision, recall and F1 per kind, plus a micro-average row with a null kind.

    A predicted span is correct if a ground-truth span has the same sentence, boundaries and kind.
    """
    join_keys = [*keys, "start_tok", "end_tok", "kind"]
    spans = predicted.select(*join_keys, F.lit(True).alias("predicted")).join(
        ground_truth.select(*join_keys, F.lit(True).alias("annotated")),
        join_keys,
        "full",
    )
    counts = spans.rollup("kind").agg(
        F.count("annotated").alias("n_true"),
        F.count("predicted").alias("n_predicted"),
        F.count_if(F.col("annotated") & F.col("predicted")).alias("n_right"),
    )
    n_true = F.col("n_true")
    n_predicted = F.col("n_predicted")
    n_correct = F.col("n_right")
    return counts.withColumns(
        {
            "precision_score": ratio_or_zero(n_correct, n_predicted),
            "recall_score": ratio_or_zero(n_correct, n_true),
            "f1_score": ratio_or_zero(2 * n_correct, n_true + n_predicted),
        }
    )
