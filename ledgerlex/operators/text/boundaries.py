"""A sentence splitter trained on unlabelled text.

Based on Kiss and Strunk, "Unsupervised multilingual sentence boundary detection" (2006): an
abbreviation is a word that strongly collocates with a trailing period in mid-sentence, and shorter
words score higher. A sentence ends after an abbreviation only if a known sentence starter follows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlex.functions.arrays import concat_ordered, lag_elements, zip_named
from ledgerlex.functions.segmentation import (
    CLOSING_PUNCTUATION,
    NON_SPACE,
    OPENING_PUNCTUATION,
    SPACE,
    find_all,
    whitespace_tokens,
)
from ledgerlex.operators.lookup import flag_matches
from ledgerlex.sources.scratch import materialize

# Expected and minimum fraction of an abbreviation's occurrences that have a trailing period.
_EXPECTED_STOP_RATE = 0.99
_MIN_STOP_RATE = 0.9
_MIN_TEXTS = 3
_MIN_ABBREVIATION_SCORE = 0.3
# A word followed by sentence starters above this rate is a sentence ender, not an abbreviation.
_MAX_STARTER_RATE = 0.5
# Minimum count and fraction of sentence-initial occurrences for a sentence starter.
_MIN_STARTS = 3
_MIN_START_RATE = 0.6

_WORD_CORE = rf"\A{OPENING_PUNCTUATION}*+(\p{{L}}++(?:\.\p{{L}}++)*+)"


@dataclass(frozen=True)
class BoundaryModel:
    """Lower-cased ``abbreviations`` and capitalised ``starters``, each as ``(word, n, score)``."""

    abbreviations: DataFrame
    starters: DataFrame


def learn_boundaries(documents: DataFrame) -> BoundaryModel:
    """Learn abbreviations and sentence starters in one pass over the ``text`` column."""
    usage = materialize(_count_word_usage(documents))
    abbreviations = materialize(_find_abbreviations(usage))
    return BoundaryModel(
        abbreviations, materialize(_find_sentence_starters(usage, abbreviations))
    )


def split_sentences(
    documents: DataFrame, keys: Sequence[str], model: BoundaryModel
) -> DataFrame:
    """Split texts into ``(*keys, sent_idx, sentence)``, keeping every word once and in order.

    Texts are split at every candidate boundary, then false splits after abbreviations are merged.
    """
    segment_pattern = (
        rf"(?s)(?={NON_SPACE}).*?(?:[.!?]{CLOSING_PUNCTUATION}*+{SPACE}++|\z)"
    )
    exploded = F.posexplode(find_all(F.col("text"), segment_pattern)).alias(
        "piece_no", "piece"
    )
    last_word = F.regexp_extract(
        "piece", rf"(?s)\A.*(?<!{NON_SPACE})({NON_SPACE}++)", 1
    )
    segments = documents.select(*keys, exploded).withColumns(
        {
            "opening": _extract_word_core(F.col("piece")),
            "stopped": _extract_abbreviation_candidate(last_word),
        }
    )
    segments = _flag_known_words(segments, "opening", model.starters, "is_starter")
    segments = _flag_known_words(
        segments, "stopped", model.abbreviations, "is_abbreviation"
    )

    window = Window.partitionBy(*keys).orderBy("piece_no")
    follows_abbreviation = F.lag(
        _is_abbreviation_or_initial("stopped"), default=False
    ).over(window)
    starts_sentence = F.col("is_starter") | ~follows_abbreviation
    numbered = segments.withColumn("opens", starts_sentence).withColumn(
        "sent_idx", (F.count_if("opens").over(window) - 1).cast("int")
    )
    concatenated = concat_ordered("piece_no", "piece", separator="")
    trimmed = F.regexp_extract(concatenated, rf"(?s)\A.*{NON_SPACE}", 0)
    return numbered.groupBy(*keys, "sent_idx").agg(trimmed.alias("sentence"))


def _extract_word_core(word: Column) -> Column:
    """Return the word's leading letters, including internal periods, or ``''`` if it has none."""
    return F.regexp_extract(word, _WORD_CORE, 1)


def _extract_abbreviation_candidate(word: Column) -> Column:
    """Return the lower-cased word core if only a period follows it, otherwise ``''``."""
    return F.lower(F.regexp_extract(word, rf"{_WORD_CORE}\.\z", 1))


def _is_abbreviation_or_initial(candidate_col: str) -> Column:
    return F.col("is_abbreviation") | (F.length(candidate_col) == 1)


def _flag_known_words(
    df: DataFrame, word_col: str, known_words: DataFrame, flag_col: str
) -> DataFrame:
    return flag_matches(df, known_words.select(F.col("word").alias(word_col)), flag_col)


def _count_word_usage(documents: DataFrame) -> DataFrame:
    """Count occurrences by word, trailing period and preceding candidate boundary.

    Each text is also hashed to one bit of the 64-bit ``texts`` bitmap. Duplicates set the same
    bit, so a heavily duplicated text cannot inflate the distinct text count.
    """
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.hash("text")).alias(
        "bit"
    )
    words = documents.select(bit, whitespace_tokens(F.col("text")).alias("words"))
    bigrams = words.select(
        "bit",
        F.inline(zip_named(word=F.col("words"), before=lag_elements(F.col("words")))),
    )
    boundary_word = F.when(
        F.col("before").rlike(rf"[.!?]{CLOSING_PUNCTUATION}*+\z"),
        _extract_abbreviation_candidate(F.col("before")),
    )
    counts = bigrams.groupBy("word", boundary_word.alias("after")).agg(
        F.count("*").alias("n"), F.bit_or("bit").alias("texts")
    )
    has_period = F.col("word").rlike(rf"{_WORD_CORE}\.(?!\.)")
    return counts.withColumns(
        {"has_stop": has_period, "word": _extract_word_core(F.col("word"))}
    )


def _find_abbreviations(usage: DataFrame) -> DataFrame:
    """Find abbreviations by the log-likelihood ratio of a trailing period, penalised by length."""
    n_with_period = F.sum(F.when(F.col("has_stop"), F.col("n")).otherwise(0))
    period_rate = usage.agg((n_with_period + 1) / (F.sum("n") + 2)).scalar()
    word_counts = usage.groupBy(F.lower("word").alias("word")).agg(
        F.sum("n").alias("n"),
        n_with_period.alias("n_stopped"),
        F.bit_or("texts").alias("texts"),
    )
    with_period = F.col("n_stopped")
    without_period = F.col("n") - F.col("n_stopped")
    log_likelihood_ratio = 2 * (
        with_period * F.log(_EXPECTED_STOP_RATE / period_rate)
        + without_period * F.log((1 - _EXPECTED_STOP_RATE) / (1 - period_rate))
    )
    n_internal_periods = F.regexp_count("word", F.lit(r"\."))
    n_letters = F.length("word") - n_internal_periods
    score = log_likelihood_ratio * (n_internal_periods + 1) / F.exp(n_letters)
    return (
        word_counts.filter(n_letters > 0)
        .filter(
            (F.bit_count("texts") >= _MIN_TEXTS)
            & (with_period >= _MIN_STOP_RATE * F.col("n"))
        )
        .select("word", "n", score.alias("score"))
        .filter(F.col("score") >= _MIN_ABBREVIATION_SCORE)
        .join(_find_sentence_enders(usage), "word", "left_anti")
    )


def _find_sentence_enders(usage: DataFrame) -> DataFrame:
    """Find words whose period usually precedes a capitalised word also seen in lower case."""
    lowercase_words = (
        usage.filter(F.col("word").rlike(r"\A\p{Ll}")).select("word").distinct()
    )
    is_capitalised = F.col("word").rlike(r"\A\p{Lu}") & ~F.col("has_stop")
    next_words = usage.filter(F.col("after") != "").select(
        "after", "n", F.when(is_capitalised, F.lower("word")).alias("lowered")
    )
    flagged = _flag_known_words(
        next_words, "lowered", materialize(lowercase_words), "is_starter"
    )
    starter_rate = F.sum(F.when(F.col("is_starter"), F.col("n"))) / F.sum("n")
    rates = flagged.groupBy(F.col("after").alias("word")).agg(
        starter_rate.alias("rate")
    )
    return rates.filter(F.col("rate") > _MAX_STARTER_RATE)


def _find_sentence_starters(usage: DataFrame, abbreviations: DataFrame) -> DataFrame:
    """Find capitalised words that usually follow a boundary not caused by an abbreviation."""
    capitalised = usage.filter(F.col("word").rlike(r"\A\p{Lu}") & ~F.col("has_stop"))
    flagged = _flag_known_words(capitalised, "after", abbreviations, "is_abbreviation")
    n_starts = F.sum(
        F.when(F.isnotnull("after") & ~_is_abbreviation_or_initial("after"), F.col("n"))
    )
    return (
        flagged.groupBy("word")
        .agg(
            F.sum("n").alias("n"),
            n_starts.alias("starts"),
            (n_starts / F.sum("n")).alias("score"),
        )
        .filter((F.col("starts") >= _MIN_STARTS) & (F.col("score") >= _MIN_START_RATE))
        .drop("starts")
    )
