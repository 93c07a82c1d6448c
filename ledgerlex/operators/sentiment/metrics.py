"""Convert model scores to predictions and compute classification metrics.

``predictions`` must have a 0/1 ``label``, the ``log_odds`` of class 1 and the ``predicted`` class.
A metric with a zero denominator is reported as 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlex.functions.numbers import is_finite, log_loss, ratio_or_zero, sigmoid
from ledgerlex.operators.reshape import aggregate_to_rows
from ledgerlex.operators.sentiment.corpus import CLASS_NAMES
from ledgerlex.sources.scratch import materialize

_SCORE_COLUMNS = ("precision_score", "recall_score", "f1_score")
# Losses that agree to this many decimals are ties: they differ only by summation order.
_TIE_DECIMALS = 12


def decode_scores(scored: DataFrame) -> DataFrame:
    """Add ``p_negative``, ``p_positive``, ``predicted`` and ``sentiment``; ties are negative."""
    log_odds = F.col("log_odds")
    predicted = (log_odds > 0).cast("int")
    return scored.withColumns(
        {
            "p_negative": sigmoid(-log_odds),
            "p_positive": sigmoid(log_odds),
            "predicted": predicted,
            "sentiment": F.get(F.lit(list(CLASS_NAMES)), predicted),
        }
    )


def decode_logits(logits_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Decode the ``logits`` array column into scores and deduplicate the result.

    Scores are null unless the array holds exactly two finite numbers.
    """
    negative = F.get("logits", 0)
    positive = F.get("logits", 1)
    is_valid = (F.size("logits") == 2) & is_finite(negative) & is_finite(positive)
    log_odds = F.when(is_valid, positive - negative).alias("log_odds")
    return decode_scores(logits_df.select(*keys, log_odds).distinct())


def classification_metrics(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(*by, n, accuracy, weighted_f1, log_loss)``, with F1 weighted by class support."""
    return predictions.groupBy(*by).agg(
        F.count("*").alias("n"),
        _accuracy().alias("accuracy"),
        _weighted_average(_class_scores(), "f1_score").alias("weighted_f1"),
        F.avg(log_loss(F.col("log_odds"), F.col("label"))).alias("log_loss"),
    )


def classification_report(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Report per-class precision, recall, F1 and support, accuracy, and macro/weighted averages."""
    class_scores = _class_scores()
    defaults = dict.fromkeys(_SCORE_COLUMNS, F.lit(None).cast("double")) | {
        "support": F.count("*")
    }
    report_rows = {
        **dict(zip(CLASS_NAMES, class_scores)),
        "accuracy": defaults | {"f1_score": _accuracy()},
        "macro avg": defaults
        | {name: _macro_average(class_scores, name) for name in _SCORE_COLUMNS},
        "weighted avg": defaults
        | {name: _weighted_average(class_scores, name) for name in _SCORE_COLUMNS},
    }
    named_rows = [
        {"row_name": F.lit(row_name), **row} for row_name, row in report_rows.items()
    ]
    return aggregate_to_rows(predictions, named_rows, by)


def flag_best_candidate(candidates: DataFrame, id_col: str) -> DataFrame:
    """Add ``is_best``, true only for the lowest ``log_loss``. Break ties by lowest ``id_col``."""
    candidates = materialize(candidates)
    sort_key = F.struct(F.round("log_loss", _TIE_DECIMALS), id_col)
    best_id = candidates.agg(F.min_by(id_col, sort_key)).scalar()
    return candidates.withColumn("is_best", F.col(id_col) == best_id)


def _accuracy() -> Column:
    return ratio_or_zero(F.count_if(F.col("predicted") == F.col("label")), F.count("*"))


def _class_scores() -> list[dict[str, Column]]:
    scores = []
    for label in range(len(CLASS_NAMES)):
        is_actual = F.col("label") == label
        is_predicted = F.col("predicted") == label
        support = F.count_if(is_actual)
        n_predicted = F.count_if(is_predicted)
        true_positives = F.count_if(is_actual & is_predicted)
        scores.append(
            {
                "precision_score": ratio_or_zero(true_positives, n_predicted),
                "recall_score": ratio_or_zero(true_positives, support),
                "f1_score": ratio_or_zero(2 * true_positives, support + n_predicted),
                "support": support,
            }
        )
    return scores


def _macro_average(class_scores: list[dict[str, Column]], metric: str) -> Column:
    return sum(scores[metric] for scores in class_scores) / len(class_scores)


def _weighted_average(class_scores: list[dict[str, Column]], metric: str) -> Column:
    return ratio_or_zero(
        sum(scores[metric] * scores["support"] for scores in class_scores), F.count("*")
    )
