"""Lemmatization using a lexicon table ``(word, pos, base_form)``.

Rows with a null base form are headwords; all other rows are irregular forms. A word's candidate
lemmas are the word itself plus its listed base forms or, if it has none, the results of the
suffix rules. The lemma is the shortest candidate that is a headword, with ties broken by code
point order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlex.operators.lookup import Lookup
from ledgerlex.operators.reshape import union_labelled
from ledgerlex.sources.scratch import materialize

NOUN, VERB, ADJECTIVE, ADVERB = "n", "v", "a", "r"
PARTS_OF_SPEECH = {"noun": NOUN, "verb": VERB, "adjective": ADJECTIVE, "adverb": ADVERB}

# Regular English inflections as (inflected suffix, headword suffix) pairs.
INFLECTIONS = {
    NOUN: (
        ("s", ""),
        ("ses", "s"),
        ("ves", "f"),
        ("xes", "x"),
        ("zes", "z"),
        ("ches", "ch"),
        ("shes", "sh"),
        ("men", "man"),
        ("ies", "y"),
    ),
    VERB: (
        ("s", ""),
        ("ies", "y"),
        ("es", "e"),
        ("es", ""),
        ("ed", "e"),
        ("ed", ""),
        ("ing", "e"),
        ("ing", ""),
    ),
    ADJECTIVE: (("er", ""), ("est", ""), ("er", "e"), ("est", "e")),
    ADVERB: (),
}


def pos_of_tag(tag: Column) -> Column:
    """Map a Penn Treebank tag to the lexicon's part of speech, defaulting to noun."""
    return (
        F.when(tag.startswith("VB"), VERB)
        .when(tag.startswith("JJ"), ADJECTIVE)
        .when(tag.startswith("RB"), ADVERB)
        .otherwise(NOUN)
    )


def build_lemma_table(lexicon: DataFrame, parts_of_speech: Sequence[str]) -> DataFrame:
    """Build a ``(pos, form, lemma)`` lookup table of all forms that differ from their lemma.

    Inflected forms are generated from the headwords, so the table size depends only on the
    lexicon and a corpus of any size can be lemmatized with one lookup per token.
    """
    entries = lexicon.filter(F.col("pos").isin(*parts_of_speech))
    headwords = entries.filter(F.isnull("base_form")).select(
        "pos", F.col("word").alias("lemma")
    )
    uninflected = headwords.withColumn("form", F.col("lemma"))
    regular = headwords.withColumn(
        "form", F.explode(_inflect(parts_of_speech))
    ).dropna()
    irregular = entries.select(
        "pos", F.col("base_form").alias("lemma"), "word"
    ).dropna()
    sources = {
        "itself": uninflected,
        "rule": regular,
        "list": irregular.join(headwords, ["pos", "lemma"], "left_semi"),
        # Suffix rules never apply to an irregular form, even if no base form is a headword.
        "block": irregular.withColumn("lemma", F.lit(None)),
    }
    candidates = union_labelled(sources, "source")

    sort_key = F.when(F.isnotnull("lemma"), F.struct(F.length("lemma"), "lemma"))
    best_without_rules = F.min(F.when(F.col("source") != "rule", sort_key))
    is_irregular = F.bool_or(F.col("source") == "block")
    best = F.when(is_irregular, best_without_rules).otherwise(F.min(sort_key))
    lemmas = candidates.groupBy("pos", "form").agg(best["lemma"].alias("lemma"))
    return lemmas.filter(F.col("lemma") != F.col("form"))


def _inflect(parts_of_speech: Sequence[str]) -> Column:
    """Return the regular inflections of ``lemma``, with null for each rule that does not apply."""
    lemma = F.col("lemma")
    forms = [
        F.when(
            (F.col("pos") == pos) & lemma.endswith(base_suffix),
            F.concat(F.left(lemma, F.length(lemma) - len(base_suffix)), F.lit(suffix)),
        )
        for pos in parts_of_speech
        for suffix, base_suffix in INFLECTIONS[pos]
    ]
    return F.array(*forms).cast("array<string>")


class Lemmatizer:
    """Looks up lemmas for the given parts of speech, leaving unknown words unchanged."""

    def __init__(
        self, lexicon: DataFrame, parts_of_speech: Sequence[str] = tuple(INFLECTIONS)
    ):
        table = materialize(build_lemma_table(lexicon, parts_of_speech))
        self._lemmas = Lookup(table.toDF("_pos", "_form", "_lemma"), ["_pos", "_form"])

    def lemmatize(
        self, df: DataFrame, word: Column, pos: Column | str, name: str
    ) -> DataFrame:
        """Set the column ``name`` to the lemma of ``word``, for a fixed or per-row ``pos``."""
        joined = self._lemmas.join(df.withColumns({"_pos": F.lit(pos), "_form": word}))
        return joined.withColumn(name, F.coalesce("_lemma", "_form")).drop(
            "_pos", "_form", "_lemma"
        )
