"""Tests for unsupervised sentence boundary detection."""

import math
from collections import defaultdict

from ledgerlex.operators.text import boundaries
from ledgerlex.plans.text import queries
from ledgerlex.sources.literals import create_small_df
from tests.support import plain_text
from tests.support.compare import assert_same_rows


def test_splitting_preserves_word_sequence(run, table):
    sentences_by_speech = defaultdict(list)
    for speech_id, sent_idx, sentence in sorted(run(queries.learned_sentence_splitter)):
        assert sent_idx == len(sentences_by_speech[speech_id])
        sentences_by_speech[speech_id].append(sentence)
    for speech in table("speeches"):
        words = plain_text.WORD.findall(" ".join(sentences_by_speech[speech.speech_id]))
        assert words == plain_text.WORD.findall(speech.text or "")
        assert all(
            sentence in speech.text
            for sentence in sentences_by_speech[speech.speech_id]
        )


def test_learned_splitter_closely_matches_rule_based_splitter(run):
    learned, rule_based = (
        {(row.speech_id, row.sentence) for row in run(query)}
        for query in (queries.learned_sentence_splitter, queries.split_sentences)
    )
    assert len(learned & rule_based) >= 0.97 * len(learned | rule_based)
    words = {row[:2] for row in run(queries.learned_boundary_words)}
    assert {
        ("abbreviation", "dr"),
        ("abbreviation", "prof"),
        ("starter", "The"),
    } <= words


def test_learns_unlisted_abbreviation(spark):
    def create_corpus_df(*texts):
        return create_small_df(spark, list(enumerate(texts)), "id int, text string")

    text = "We met Gen. Vale at the harbour. They spoke of a map. We saw the map yesterday."
    distinct_texts = [f"{text} {idx}" for idx in range(10)]
    duplicates = ["and then they all went to war."] * 30
    model = boundaries.learn_boundaries(
        create_corpus_df(*distinct_texts, *duplicates, None, "")
    )
    assert [row.word for row in model.abbreviations.collect()] == ["gen"]
    unseen_df = create_corpus_df(
        "Ask Gen. Rook or J. Doe for a map. or the Gen. They know!  "
    )
    actual = sorted(boundaries.split_sentences(unseen_df, ["id"], model).collect())
    expected = ["Ask Gen. Rook or J. Doe for a map.", "or the Gen.", "They know!"]
    assert [row.sentence for row in actual] == expected


def test_distinguishes_long_abbreviation_from_sentence_final_word(spark):
    template = "It took approx. {} days de facto. The rest of the way was easy"
    texts_df = create_small_df(
        spark, [(template.format(idx),) for idx in range(2000)], "text string"
    )
    model = boundaries.learn_boundaries(texts_df)
    expected_score = 2 * 2000 * math.log(0.99 / (4001 / 28002)) / math.exp(6)
    assert_same_rows(model.abbreviations, [("approx", 2000, expected_score)])
    assert_same_rows(model.starters, [("The", 2000, 1.0)])
