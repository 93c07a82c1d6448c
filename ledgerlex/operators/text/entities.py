"""Rule-based entity extraction: gazetteer matches, numeric expressions and proper noun sequences.

``keys`` identify a sentence. Every extractor returns non-overlapping spans as
``(*keys, start_tok, end_tok, entity, kind)``. All matching is case-sensitive.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlex.functions.arrays import concat_ordered
from ledgerlex.functions.segmentation import regex_alternation, whitespace_tokens
from ledgerlex.operators.lookup import lookup_join
from ledgerlex.operators.text.spans import SPAN_COLUMNS, extract_spans
from ledgerlex.sources.scratch import materialize

PROPER_NOUN_TAGS = ("NNP", "NNPS")
TITLES = ("Mr.", "Mrs.", "Ms.", "Dr.", "Prof.", "Professor")
COMPANY_SUFFIXES = ("Limited", "Company", "Corporation")
NUMBER_WORDS = (
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
    "ten",
    "twenty",
    "thirty",
    "forty",
    "fifty",
    "sixty",
    "seventy",
    "eighty",
    "ninety",
)
MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

_NUMBER = rf"(?:\d++(?:,\d{{3}})*+(?:\.\d+)?|{regex_alternation(NUMBER_WORDS)})"
_AMOUNT = f"{_NUMBER}(?: thousand| million| billion)?"
_DAY = r"\d\d?"
_MONTH = regex_alternation(MONTHS)
_YEAR = r"(?:1\d|20)\d\d"
# Patterns match tokens joined by single spaces. Alternatives that share a prefix go longest first.
NUMERIC_PATTERNS = {
    "MONEY": rf"\$ {_AMOUNT}|{_AMOUNT} dollars?",
    "PERCENT": f"{_NUMBER} (?:%|percent)",
    "TIME": r"\d\d?:\d\d(?: ?[ap]m)?",
    "DATE": (
        rf"\d\d-\d\d-\d{{4}}|{_DAY} {_MONTH} {_YEAR}|{_MONTH} {_DAY} , {_YEAR}"
        f"|{_MONTH} {_YEAR}|{_MONTH}|{_YEAR}"
    ),
}


def normalize_gazetteer(gazetteer: DataFrame) -> DataFrame:
    """Normalize whitespace and deduplicate phrases into ``(entity, kind)``, using the min kind."""
    entity = F.array_join(whitespace_tokens(F.col("phrase")), " ").alias("entity")
    return (
        gazetteer.groupBy(entity)
        .agg(F.min("kind").alias("kind"))
        .filter(F.col("entity") != "")
    )


def extract_gazetteer_entities(
    sentences: DataFrame, keys: Sequence[str], gazetteer: DataFrame
) -> DataFrame:
    """Extract gazetteer phrases from the ``words`` array using leftmost-longest matching.

    Each token generates one candidate per distinct length of the phrases that start with it, so
    the cost does not grow with the number of phrases sharing a first word. Only matches are
    shuffled.
    """
    phrases = materialize(normalize_gazetteer(gazetteer))
    phrase_words = F.split("entity", " ")
    phrase_lengths = materialize(
        phrases.select(
            phrase_words[0].alias("token"), F.size(phrase_words).alias("length")
        ).distinct()
    )
    # posexplode_outer stops Spark from inferring a filter that would evaluate ``words`` twice.
    tokens = sentences.select(
        "*", F.posexplode_outer("words").alias("start_tok", "token")
    )
    max_length = phrase_lengths.agg(F.max("length")).first()[0] or 0
    lookahead = F.slice("words", F.col("start_tok") + 1, max_length)
    with_lookahead = tokens.select(
        *keys, "start_tok", "token", lookahead.alias("ahead")
    )
    candidates = (
        lookup_join(with_lookahead, phrase_lengths, ["token"], "inner")
        .filter(F.col("length") <= F.size("ahead"))
        .select(
            *keys,
            "start_tok",
            (F.col("start_tok") + F.col("length") - 1).alias("end_tok"),
            F.array_join(F.slice("ahead", 1, F.col("length")), " ").alias("entity"),
        )
    )
    return _resolve_overlaps(
        lookup_join(candidates, phrases, ["entity"], "inner"), keys
    )


def _resolve_overlaps(matches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Greedily select the leftmost-longest matches within each cluster of overlapping matches."""
    window = Window.partitionBy(*keys).orderBy("start_tok", "end_tok")
    max_previous_end = F.max("end_tok").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    clustered = matches.withColumn(
        "_apart", F.col("start_tok") > max_previous_end
    ).withColumn("_cluster", F.count_if("_apart").over(window))
    match = F.struct("start_tok", -F.col("end_tok"), "end_tok", "entity", "kind")
    clusters = clustered.groupBy(*keys, "_cluster").agg(
        F.sort_array(F.collect_list(match)).alias("matches")
    )

    def append_if_disjoint(acc: Column, match: Column) -> Column:
        is_disjoint = match["start_tok"] > F.element_at(acc, -1)["end_tok"]
        return F.when(is_disjoint, F.concat(acc, F.array(match))).otherwise(acc)

    selected = F.aggregate("matches", F.slice("matches", 1, 1), append_if_disjoint)
    return clusters.select(*keys, F.inline(selected)).select(*keys, *SPAN_COLUMNS)


def extract_numeric_entities(sentences: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Extract dates, times, monetary amounts and percentages from ``words`` without a shuffle."""
    combined_pattern = "|".join(NUMERIC_PATTERNS.values())
    text = F.array_join("words", " ")
    # Ruling out most tokens before the patterns are tried halves the cost of the scan.
    prefilter = rf"(?<![^ ])(?=[\d$]|{regex_alternation(NUMBER_WORDS + MONTHS)})"
    # Tokens contain no whitespace, so a tab and a newline can mark a match's first and last tokens.
    marked_text = F.regexp_replace(
        text, f"{prefilter}(?:{combined_pattern})(?![^ ])", "\t$0\n"
    )
    return extract_spans(
        sentences.withColumn("_marked", F.split(marked_text, " ")),
        keys,
        is_first=lambda position: F.get("_marked", position).startswith("\t"),
        is_last=lambda position: F.get("_marked", position).endswith("\n"),
        kind_of=lambda _start, entity: _classify_numeric_entity(entity),
    )


def _classify_numeric_entity(entity: Column) -> Column:
    kinds = [
        F.when(entity.rlike(rf"\A(?:{pattern})\z"), kind)
        for kind, pattern in NUMERIC_PATTERNS.items()
    ]
    return F.coalesce(*kinds)


def extract_proper_name_entities(
    tagged: DataFrame, keys: Sequence[str], gazetteer: DataFrame
) -> DataFrame:
    """Extract runs of consecutive proper nouns from tagged tokens, excluding a leading title.

    The kind is looked up in the gazetteer. Unmatched entities fall back to PERSON if preceded by
    a title, ORGANIZATION if they end in a company suffix, and OTHER otherwise.
    """
    position = F.col("tok_idx")
    window = Window.partitionBy(*keys).orderBy(position)
    is_run_start = ~F.lag(position).over(window).eqNullSafe(position - 1)
    proper_nouns = tagged.filter(F.col("tag").isin(*PROPER_NOUN_TAGS)).withColumns(
        {
            "_run": position - F.row_number().over(window),
            "_name_word": F.when(
                ~(is_run_start & F.col("token").isin(*TITLES)), F.col("token")
            ),
        }
    )
    runs = proper_nouns.groupBy(*keys, "_run").agg(
        F.min(F.when(F.isnotnull("_name_word"), position)).alias("start_tok"),
        F.max(position).alias("end_tok"),
        concat_ordered("tok_idx", "_name_word").alias("entity"),
        F.bool_or(F.isnull("_name_word")).alias("has_title"),
    )
    fallback_kind = (
        F.when(F.col("has_title"), "PERSON")
        .when(
            F.substring_index("entity", " ", -1).isin(*COMPANY_SUFFIXES), "ORGANIZATION"
        )
        .otherwise("OTHER")
    )
    entities = runs.dropna(subset=["start_tok"])
    joined = lookup_join(
        entities, materialize(normalize_gazetteer(gazetteer)), ["entity"]
    )
    return joined.withColumn("kind", F.coalesce("kind", fallback_kind)).select(
        *keys, *SPAN_COLUMNS
    )
