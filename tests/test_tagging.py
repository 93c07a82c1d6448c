"""Test lookup tags and rules against a Python reference, and trained taggers on held-out text."""

import itertools
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.errors import PySparkException

from ledgerlex.operators.text.decoding import compute_pruning_bounds, viterbi
from ledgerlex.operators.text.lookup_tagger import LookupTagger
from ledgerlex.operators.text.pos_tagger import PosTagger, train_tagger
from ledgerlex.operators.text.tag_rules import learn_context_rules
from ledgerlex.plans.text import jobs, queries
from ledgerlex.sources.schemas import TABLES
from ledgerlex.sources.tables import load_table
from tests.support.compare import assert_same_rows
from tests.support.plain_text import annotations


@pytest.fixture
def plans(spark):
    """Return sentences where only context determines whether "plan" is a noun or a verb."""
    texts = ["the/DT plan/NN"] * 6 + ["to/TO plan/VB"] * 4
    rows = [
        (sentence_id, "train", [(*token.split("/"), "O") for token in text.split()])
        for sentence_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, TABLES["tagged_sentences"])


def test_lookup_tags(run, table, speech_tokens, majority_tagger):
    descriptions = dict(table("tagset"))
    tagged = [(*row, majority_tagger.tag(row[3])) for row in speech_tokens]
    expected = [(*row, descriptions.get(row[4])) for row in tagged]
    assert_same_rows(run(queries.lookup_pos_tags), expected)


def test_tag_aware_lemmas(run, speech_tokens, majority_tagger, dictionary):
    expected = []
    for row in speech_tokens:
        tag = majority_tagger.tag(row[3])
        pos = {"VB": "v", "JJ": "a", "RB": "r"}.get(tag[:2], "n")
        expected.append((*row, tag, pos, dictionary.lemma(row[3].lower(), pos)))
    assert_same_rows(run(queries.tag_aware_lemmas), expected)


def test_context_rules(run, train_sentences, majority_tagger):
    # Flatten the sentences into one list, with None marking the start of each.
    tokens = [
        token
        for sentence in train_sentences
        for token in [None, *annotations(sentence)]
    ]
    tags = [token and majority_tagger.tag(token[0]) for token in tokens]
    gold_tags = [token and token[1] for token in tokens]
    expected = []
    for rule_no in range(1, 11):
        counts = Counter(
            context for context in zip(tags[1:], gold_tags[1:], tags) if all(context)
        )
        gains = {
            rule: n - counts[rule[0], rule[0], rule[2]] for rule, n in counts.items()
        }
        old, new, prev = rule = min(
            gains, key=lambda candidate: (-gains[candidate], candidate)
        )
        if gains[rule] <= 0:
            break
        tags = [
            new if pair == (prev, old) else pair[1] for pair in zip([None, *tags], tags)
        ]
        n_errors = sum(
            gold is not None and tag != gold for tag, gold in zip(tags, gold_tags)
        )
        expected.append((rule_no, *rule, gains[rule], n_errors))
    assert_same_rows(run(queries.learn_tag_context_rules), expected)


def test_corrected_tags(run, speech_words, majority_tagger):
    expected = []
    for key, words in speech_words.items():
        tags = [majority_tagger.tag(word) for word in words]
        for _, old, new, prev, *_ in sorted(run(queries.learn_tag_context_rules)):
            tags = [
                new if pair == (prev, old) else pair[1]
                for pair in zip([None, *tags], tags)
            ]
        expected += [
            (*key, position, *token) for position, token in enumerate(zip(words, tags))
        ]
    assert_same_rows(run(queries.corrected_pos_tags), expected)


def test_rule_learning_stops_without_positive_gain(plans):
    rules_df = learn_context_rules(plans, LookupTagger.fit(plans))
    assert_same_rows(rules_df, [(1, "NN", "VB", "TO", 4, 0)])


def test_trained_tagger_outperforms_lookup_tagger(
    run, table, train_sentences, majority_tagger
):
    tagged = run(queries.train_pos_tagger)
    expected = [
        (sentence.sentence_id, position, word, tag)
        for sentence in table("tagged_sentences")
        for position, (word, tag, _) in enumerate(annotations(sentence))
        if sentence.split == "test" and word is not None
    ]
    assert_same_rows([row[:4] for row in tagged], expected)
    known_tags = {
        tag for sent in train_sentences for _, tag, _ in annotations(sent)
    } - {None}
    assert {row.predicted_tag for row in tagged} <= known_tags
    n_correct = sum(row.predicted_tag == row.true_tag for row in tagged)
    assert n_correct > sum(
        majority_tagger.tag(row.word) == row.true_tag for row in tagged
    )


def test_tagger_job_reports_accuracy(spark, data_dir, tmp_path, run):
    result = jobs.train_pos_tagger(
        load_table(spark, data_dir, "tagged_sentences"), str(tmp_path)
    )
    assert_same_rows(result.table, run(queries.train_pos_tagger))
    correct = [
        r.true_tag == r.predicted_tag
        for r in run(queries.train_pos_tagger)
        if r.true_tag
    ]
    assert_same_rows(
        result.side_tables["accuracy"], [(len(correct), sum(correct), np.mean(correct))]
    )


def test_saved_tagger_uses_context_and_handles_null_and_empty_input(
    spark, plans, tmp_path
):
    train_tagger(plans, str(tmp_path))
    sentences = [["to", "plan"], ["the", "plan"], ["the", None], [], None]
    words_df = spark.createDataFrame(
        enumerate(sentences), "no int, words array<string>"
    )
    tagged = sorted(PosTagger(spark, str(tmp_path)).tag(words_df, ["no"]).collect())
    assert [row.tags for row in tagged] == [
        ["TO", "VB"],
        ["DT", "NN"],
        ["DT", "NN"],
        [],
        [],
    ]


def test_tagger_and_chunker_support_hundreds_of_labels(spark, tmp_path):
    def make_word(index):
        return "".join(chr(ord("a") + int(digit)) for digit in f"{index:03}")

    tokens = [(make_word(i), make_word(i).upper(), f"B-KIND{i}") for i in range(300)]
    rows = [(i, "train", [tokens[i % 300]]) for i in range(900)]
    annotated_df = spark.createDataFrame(rows, TABLES["tagged_sentences"])
    gazetteer_df = spark.createDataFrame([], TABLES["gazetteer"])
    jobs.save_entity_models(annotated_df, gazetteer_df, str(tmp_path))
    texts_df = spark.createDataFrame(
        [(i, make_word(i)) for i in range(300)], "id int, text string"
    )
    tagset_df = spark.createDataFrame([], TABLES["tagset"])
    actual_df = jobs.annotate_corpus(
        texts_df, tagset_df, str(tmp_path), f"{tmp_path}/tokens"
    )
    assert_same_rows(actual_df.select("token", "tag", "entity_label"), tokens)


def test_annotated_corpus_has_every_token_and_entity(
    run, speech_tokens, majority_tagger
):
    rows = run(queries.annotate_corpus_job)
    assert_same_rows([row[:4] for row in rows], speech_tokens)
    assert np.mean([row.tag == majority_tagger.tag(row.token) for row in rows]) > 0.8
    labels = {
        (
            *span[:2],
            position,
        ): f"{'B' if position == span.start_tok else 'I'}-{span.kind}"
        for span in run(queries.named_entity_job)
        for position in range(span.start_tok, span.end_tok + 1)
    }
    assert all(row.entity_label == labels.get(row[:3], "O") for row in rows)


@pytest.mark.parametrize(
    "query", [queries.pos_tagging_job, queries.annotate_corpus_job]
)
def test_predicted_tags_have_tagset_descriptions(run, table, query):
    descriptions = dict(table("tagset"))
    assert all(row.description == descriptions.get(row.tag) for row in run(query))
    assert len({row.description for row in run(query)}) > 10


def test_tagger_without_training_labels_raises(spark, plans, tmp_path):
    train_tagger(plans.limit(0), str(tmp_path))
    tagger = PosTagger(spark, str(tmp_path))
    assert tagger.retag(plans.limit(0)).collect() == []
    with pytest.raises(PySparkException, match="saw no label"):
        tagger.retag(plans).collect()


def test_tagging_after_stop_word_removal(
    run, speech_tokens, english_stop_words, majority_tagger
):
    tagged = run(queries.pos_tagging_job)
    expected_tokens = [row for row in speech_tokens if row[3] not in english_stop_words]
    assert_same_rows([row[:4] for row in tagged], expected_tokens)

    unambiguous = {
        word
        for word, tag_counts in majority_tagger.words.items()
        if tag_counts.total() >= 20
        and max(tag_counts.values()) >= 0.95 * tag_counts.total()
    }
    matches = [
        r.tag == majority_tagger.tag(r.token) for r in tagged if r.token in unambiguous
    ]
    assert np.mean(matches) >= 0.98

    sentences = defaultdict(list)
    tag_sequences = defaultdict(set)
    for row in sorted(tagged):
        sentences[row[:2]].append((row.token, row.tag))
    for words, tags in (zip(*sentence) for sentence in sentences.values()):
        tag_sequences[words].add(tags)
    assert all(len(sequences) == 1 for sequences in tag_sequences.values())


@pytest.mark.parametrize("seed", range(8))
def test_viterbi_matches_brute_force_search(seed):
    rng, n_labels = np.random.default_rng(seed), 4
    transitions = rng.normal(size=(n_labels + 1, n_labels))
    sentences = [rng.normal(size=(length, n_labels)) for length in (6, 4, 4, 1)]
    step_emissions = [
        np.stack([sent[t] for sent in sentences if t < len(sent)]) for t in range(6)
    ]
    decoded = viterbi(step_emissions, transitions, compute_pruning_bounds(transitions))
    for i, emissions in enumerate(sentences):
        scores = {
            path: transitions[(-1, *path[:-1]), path].sum()
            + emissions[range(len(path)), path].sum()
            for path in itertools.product(range(n_labels), repeat=len(emissions))
        }
        assert tuple(step[i] for step in decoded[: len(emissions)]) == max(
            scores, key=scores.get
        )
