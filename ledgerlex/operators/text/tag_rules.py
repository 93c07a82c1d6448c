"""Context rules that correct a tagger, learned as in Brill, "A simple rule-based part of speech
tagger" (1992). Each rule replaces one tag with another when it directly follows a given tag.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlex.functions.arrays import lag_elements, zip_named
from ledgerlex.operators.text.lookup_tagger import LookupTagger
from ledgerlex.operators.text.tokens import collect_token_arrays, explode_token_arrays
from ledgerlex.sources.scratch import materialize

RULES_SCHEMA = (
    "round_no int, from_tag string, to_tag string, previous_tag string, gain bigint, "
    "errors_left bigint"
)


class ContextRule(NamedTuple):
    """A rule changing ``from_tag`` to ``to_tag`` after ``previous_tag``, with training metrics."""

    round_no: int
    from_tag: str
    to_tag: str
    previous_tag: str
    gain: int
    errors_left: int

    def apply(self, sentences: DataFrame) -> DataFrame:
        """Apply the rule simultaneously at every position of each sentence's ``tags``."""

        def correct_tag(tag: Column, previous_tag: Column) -> Column:
            is_match = (tag == self.from_tag) & (previous_tag == self.previous_tag)
            return F.when(is_match, self.to_tag).otherwise(tag)

        tags = F.col("tags")
        return sentences.withColumn(
            "tags", F.zip_with(tags, lag_elements(tags), correct_tag)
        )


def learn_context_rules(
    annotated: DataFrame, tagger: LookupTagger, max_rules: int = 10
) -> list[ContextRule]:
    """Learn rules greedily, applying the one with the largest net error reduction each round.

    Stops early when no rule reduces the error count. Each rule takes one pass over the tags.
    """
    exploded = annotated.select(
        "sentence_id", F.posexplode("tokens").alias("tok_idx", "item")
    )
    tokens = exploded.withColumns(
        {"token": F.col("item.word"), "truth": F.col("item.tag")}
    )
    grouped = collect_token_arrays(
        tagger.tag(tokens), ["sentence_id"], tags="tag", truth="truth"
    )
    sentences = materialize(grouped.select("tags", "truth"))
    rules = []
    for round_no in range(1, max_rules + 1):
        best, n_errors = _best_rule(sentences).first()
        if best is None or best.loss >= 0:
            break
        loss, *tags = best
        rules.append(
            ContextRule(round_no, *tags, gain=-loss, errors_left=n_errors + loss)
        )
        sentences = rules[-1].apply(sentences)
    return rules


def apply_context_rules(
    tagged: DataFrame, keys: Sequence[str], rules: Sequence[ContextRule]
) -> DataFrame:
    """Apply rules in order, giving ``(*keys, tok_idx, token, tag)``; keys identify a sentence."""
    sentences = collect_token_arrays(tagged, keys, words="token", tags="tag")
    for rule in rules:
        sentences = rule.apply(sentences)
    return explode_token_arrays(sentences, keys, token="words", tag="tags")


def _best_rule(sentences: DataFrame) -> DataFrame:
    """Return the rule with the lowest ``loss`` (errors caused minus fixed) and the error count."""
    tags = F.col("tags")
    contexts = zip_named(
        from_tag=tags, to_tag=F.col("truth"), previous_tag=lag_elements(tags)
    )
    counts = (
        sentences.select(F.inline(contexts))
        .dropna(subset=["to_tag"])
        .groupBy("from_tag", "to_tag", "previous_tag")
        .count()
    )
    is_correct = F.col("from_tag") == F.col("to_tag")
    context_window = Window.partitionBy("from_tag", "previous_tag")
    n_new_errors = F.sum(F.when(is_correct, F.col("count")).otherwise(0)).over(
        context_window
    )
    errors = counts.withColumn("loss", n_new_errors - F.col("count")).filter(
        ~is_correct
    )
    rule = F.struct("loss", "from_tag", "to_tag", "previous_tag")
    return errors.agg(F.min(F.when(F.isnotnull("previous_tag"), rule)), F.sum("count"))
