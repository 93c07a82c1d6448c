"""Test rule-based NER against Python references and the trained chunker on held-out text."""

import calendar
import re
from collections import Counter
from itertools import groupby

import pytest

from ledgerlex.plans.text import queries
from tests.support import plain_text
from tests.support.compare import assert_same_rows

NUMBER = (
    r"([0-9]+(,[0-9]{3})*(\.[0-9]+)?|one|two|three|four|five|six|seven|eight|nine|ten"
    "|(twen|thir|for|fif|six|seven|eigh|nine)ty)"
)
AMOUNT = f"{NUMBER}( (thousand|million|billion))?"
MONTH = f"({'|'.join(calendar.month_name[1:])})"
DAY = "[0-9]{1,2}"
YEAR = "(1[0-9]{3}|20[0-9]{2})"
NUMERIC = re.compile(
    rf"(?P<MONEY>\$ {AMOUNT}|{AMOUNT} dollars?)|(?P<PERCENT>{NUMBER} (%|percent))"
    r"|(?P<TIME>[0-9]{1,2}:[0-9]{2}( ?(am|pm))?)|(?P<DATE>[0-9]{2}-[0-9]{2}-[0-9]{4}"
    rf"|{YEAR}|{MONTH}|{MONTH} {YEAR}|{DAY} {MONTH} {YEAR}|{MONTH} {DAY} , {YEAR})"
)


@pytest.fixture(scope="module")
def kinds(table):
    rows_by_kind_desc = sorted(
        table("gazetteer"), key=lambda row: row.kind, reverse=True
    )
    return {
        " ".join(plain_text.WORD.findall(phrase)): kind
        for phrase, kind in rows_by_kind_desc
    }


def find_entity_spans(speech_words, get_kind, max_length):
    return [
        (*key, *span)
        for key, words in speech_words.items()
        for span in plain_text.longest_matches(words, get_kind, max_length)
    ]


def covered_token_positions(spans):
    """Return the token positions covered by each span, keeping duplicates where spans overlap."""
    return [
        (*span[:-4], idx)
        for span in spans
        for idx in range(span.start_tok, span.end_tok + 1)
    ]


def test_gazetteer_mentions(run, speech_words, kinds):
    max_length = max(phrase.count(" ") for phrase in kinds) + 1
    assert_same_rows(
        run(queries.gazetteer_entities),
        find_entity_spans(speech_words, kinds.get, max_length),
    )


def test_mention_counts(run):
    mentions = run(queries.gazetteer_entities)
    speech_counts = Counter(
        entity for _, entity in {(row.speech_id, row.entity) for row in mentions}
    )
    mention_counts = Counter((row.entity, row.kind) for row in mentions)
    expected = [(*key, n, speech_counts[key[0]]) for key, n in mention_counts.items()]
    assert_same_rows(run(queries.entity_mention_counts), expected)


def test_numeric_entities(run, speech_words):
    def get_kind(entity):
        return (match := NUMERIC.fullmatch(entity)) and match.lastgroup

    assert_same_rows(
        run(queries.numeric_entities), find_entity_spans(speech_words, get_kind, 4)
    )


def test_proper_names(run, speech_words, majority_tagger, kinds):
    def is_proper_noun(indexed_word):
        return majority_tagger.tag(indexed_word[1]) in ("NNP", "NNPS")

    expected = []
    for key, words in speech_words.items():
        groups = groupby(enumerate(words), is_proper_noun)
        for nouns in [list(group) for is_proper, group in groups if is_proper]:
            has_title = nouns[0][1] in "Mr. Mrs. Ms. Dr. Prof. Professor".split()
            if name := nouns[has_title:]:
                entity = " ".join(word for _, word in name)
                is_company = name[-1][1] in ("Limited", "Company", "Corporation")
                fallback_kind = (
                    "PERSON" if has_title else "ORGANIZATION" if is_company else "OTHER"
                )
                expected.append(
                    (
                        *key,
                        name[0][0],
                        name[-1][0],
                        entity,
                        kinds.get(entity, fallback_kind),
                    )
                )
    assert_same_rows(run(queries.proper_name_entities), expected)


def test_chunker_spans_overlap_rule_based_entities(run, speech_words, train_sentences):
    predicted_spans = run(queries.named_entity_job)
    for span in predicted_spans:
        assert span.entity == " ".join(
            speech_words[span[:2]][span.start_tok : span.end_tok + 1]
        )
    positions = Counter(covered_token_positions(predicted_spans))
    assert max(positions.values()) == 1
    for query in (queries.gazetteer_entities, queries.numeric_entities):
        overlaps = [
            any(position in positions for position in covered_token_positions([span]))
            for span in run(query)
        ]
        assert sum(overlaps) >= 0.85 * len(overlaps)

    labels = [
        label for row in train_sentences for *_, label in plain_text.annotations(row)
    ]
    train_entity_ratio = sum(label not in ("O", None) for label in labels) / len(labels)
    assert (
        len(positions) / sum(map(len, speech_words.values())) <= 2 * train_entity_ratio
    )
