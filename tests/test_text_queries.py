"""Test token, vocabulary and normalization queries against SQL and plain Python references."""

import re
from collections import Counter, defaultdict

import pytest

from ledgerlex.plans.text import jobs, queries, sql
from ledgerlex.sources.tables import load_table
from tests.support import plain_stemmers, plain_text
from tests.support.compare import assert_same_rows

QUERIES_WITH_SQL = [name for name in vars(queries) if hasattr(sql, name.upper())]


@pytest.fixture(scope="module")
def sentences(table):
    return [
        (speech.speech_id, sent_idx, sentence)
        for speech in table("speeches")
        for sent_idx, sentence in enumerate(plain_text.sentences(speech.text))
    ]


@pytest.fixture(scope="module")
def words(speech_tokens):
    return Counter(token.lower() for *_, token in speech_tokens)


@pytest.fixture(scope="module")
def rewrite(english_stop_words):
    def normalize_text(text, normalizer):
        tokens = [
            token
            for token in plain_text.word_tokens(text)
            if token not in english_stop_words
        ]
        return " ".join(map(normalizer, tokens))

    return normalize_text


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql(name, assert_matches_sql):
    assert_matches_sql(getattr(queries, name), getattr(sql, name.upper()))


def test_split_sentences(run, sentences):
    assert_same_rows(run(queries.split_sentences), sentences)


def test_word_tokens(run, speech_tokens):
    assert_same_rows(run(queries.word_tokens), speech_tokens)


def test_treebank_tokens(run, table):
    expected = [
        (speech.speech_id, *indexed_token)
        for speech in table("speeches")
        for indexed_token in enumerate(plain_text.treebank(speech.text or ""))
    ]
    assert_same_rows(run(queries.treebank_tokens), expected)


def test_tokenize_job_counts_match_each_tokenizer(run, table):
    query_names = (
        "split_sentences",
        "word_tokens",
        "wordpunct_tokens",
        "treebank_tokens",
    )
    row_counts = [
        Counter(row.speech_id for row in run(getattr(queries, name)))
        for name in query_names
    ]
    speech_ids = [speech.speech_id for speech in table("speeches")]
    expected = [
        (speech_id, *(counts[speech_id] for counts in row_counts))
        for speech_id in speech_ids
    ]
    assert_same_rows(run(queries.tokenize_corpus_job), expected)


def test_removes_stop_words_by_speech_language(run, table, speech_tokens):
    stop_words = set(table("stop_words"))
    lang_by_id = {row.speech_id: row.lang for row in table("speeches")}
    expected = [
        row for row in speech_tokens if (lang_by_id[row[0]], row[3]) not in stop_words
    ]
    assert_same_rows(run(queries.remove_stop_words), expected)


def test_alphabetic_word_counts(run, speech_tokens, words):
    doc_freq = Counter(
        word for _, word in {(row[0], row[3].lower()) for row in speech_tokens}
    )
    expected = [
        (word, n, doc_freq[word]) for word, n in words.items() if word.isalpha()
    ]
    assert_same_rows(run(queries.alphabetic_word_counts), expected)


def test_approx_vocabulary_size_is_within_tolerance(run, table):
    tokens = defaultdict(list)
    for document in table("documents"):
        tokens[document.lang] += plain_text.WORD.findall((document.text or "").lower())
    estimates = run(queries.approx_vocabulary_size)
    assert {row.lang: row.n_tokens for row in estimates} == {
        k: len(v) for k, v in tokens.items()
    }
    for row in estimates:
        assert row.n_distinct == pytest.approx(
            len(set(tokens[row.lang])), rel=0.04, abs=2
        )


@pytest.mark.parametrize(
    ("query", "stem"),
    [
        (queries.porter_stem_index, plain_stemmers.porter),
        (queries.snowball_stem_index, plain_stemmers.porter2),
        (queries.regexp_stem_index, plain_stemmers.simple),
    ],
)
def test_stem_index(run, speech_tokens, query, stem):
    counts = Counter(token for *_, token in speech_tokens)
    assert_same_rows(
        run(query), [(token, stem(token), n) for token, n in counts.items()]
    )


def test_stem_conflations_with_prefix_pattern(run, speech_tokens, english_stop_words):
    token_counts = Counter(
        token for *_, token in speech_tokens if token.lower() not in english_stop_words
    )
    forms = defaultdict(Counter)
    for token, n in token_counts.items():
        forms[re.sub("^re|ing$|s$|e$|able$", "", token) if len(token) >= 4 else token][
            token
        ] = n
    expected = [
        (stem, token, n, len(counts), counts.total())
        for stem, counts in forms.items()
        for token, n in counts.items()
        if len(counts) > 1
    ]
    assert_same_rows(run(queries.pattern_stem_conflations), expected)


def test_stemmer_comparison(spark, data_dir, tmp_path, run, words):
    stemmers = plain_stemmers.porter, plain_stemmers.porter2, plain_stemmers.simple
    stems = [(word, n, *(stem(word) for stem in stemmers)) for word, n in words.items()]
    assert_same_rows(
        run(queries.compare_stemmers_job), [row for row in stems if row[2] != row[3]]
    )
    result = jobs.compare_stemmers(
        load_table(spark, data_dir, "speeches"), str(tmp_path)
    )
    assert_same_rows(result.side_tables["stems"], stems)


def test_vocabulary_lemmas(run, words, dictionary):
    expected = [
        (w, n, *(dictionary.lemma(w, pos) for pos in "nvar")) for w, n in words.items()
    ]
    assert_same_rows(run(queries.lemmatize_vocabulary_job), expected)


def test_vocabulary_size_by_method(run, words, dictionary):
    methods = {
        "none": str,
        "porter": plain_stemmers.porter,
        "snowball": plain_stemmers.porter2,
        "regexp": plain_stemmers.simple,
        "noun_lemma": lambda word: dictionary.lemma(word, "n"),
        "verb_lemma": lambda word: dictionary.lemma(word, "v"),
    }
    expected = []
    for method, normalizer in methods.items():
        forms = {word: normalizer(word) for word in words if word.isalpha()}
        changed_counts = [words[word] for word, form in forms.items() if form != word]
        expected.append(
            (method, len(set(forms.values())), len(changed_counts), sum(changed_counts))
        )
    assert_same_rows(run(queries.vocabulary_size_by_method), expected)


def test_empty_input_returns_zero_counts_for_each_method(spark, empty_dir):
    rows = queries.vocabulary_size_by_method(spark, empty_dir).collect()
    assert [row[1:] for row in rows] == [(0, 0, 0)] * 6


@pytest.mark.parametrize(
    ("query", "stem"),
    [
        (queries.porter_sentences, plain_stemmers.porter),
        (queries.snowball_sentences, plain_stemmers.porter2),
    ],
)
def test_stemmed_sentences(run, sentences, rewrite, query, stem):
    assert_same_rows(
        run(query), [(*key, rewrite(text, stem)) for *key, text in sentences]
    )


def test_lemma_sentences(run, sentences, rewrite, dictionary):
    expected = [
        (*key, rewrite(text, dictionary.verb_of_token)) for *key, text in sentences
    ]
    assert_same_rows(run(queries.lemma_sentences), expected)


def test_normalize_job_chains_stemming_and_lemmatization(
    run, sentences, rewrite, dictionary
):
    expected = []
    for *key, text in sentences:
        porter_text = rewrite(text, plain_stemmers.porter)
        snowball_text = rewrite(porter_text, plain_stemmers.porter2)
        expected.append(
            (
                *key,
                porter_text,
                snowball_text,
                rewrite(snowball_text, dictionary.verb_of_token),
            )
        )
    assert_same_rows(run(queries.normalize_sentences_job), expected)
