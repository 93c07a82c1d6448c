"""Test review cleaning, features, encodings and models against SQL and pure-Python references."""

import hashlib
import math
from collections import Counter, defaultdict
from itertools import groupby
from statistics import mean

import pytest
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from ledgerlex.plans.sentiment import queries, sql
from tests.support import plain_models, plain_text
from tests.support.compare import assert_same_rows

QUERIES_WITH_SQL = [name for name in vars(queries) if hasattr(sql, name.upper())]


@pytest.fixture(scope="module")
def encodings(table, reviews):
    """Return each review's token IDs from an independent WordPiece implementation."""
    vocab = {piece: piece_id for piece_id, piece in table("wordpiece_vocab")}
    tokenizer = Tokenizer(models.WordPiece(vocab, unk_token="[UNK]"))
    tokenizer.normalizer = normalizers.BertNormalizer(
        clean_text=False,
        handle_chinese_chars=False,
        strip_accents=True,
        lowercase=False,
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    return {
        review: [
            vocab["[CLS]"],
            *tokenizer.encode(reviews.cleaned(review)).ids[:510],
            vocab["[SEP]"],
        ]
        for review in reviews.with_text
    }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql(name, assert_matches_sql):
    assert_matches_sql(getattr(queries, name), getattr(sql, name.upper()))


def test_cleaning(run, table, reviews):
    expected = [
        (review.review_id, reviews.cleaned(review)) for review in table("reviews")
    ]
    assert_same_rows(run(queries.clean_reviews), expected)


def test_approx_frequent_terms_are_within_error_bounds(run, reviews):
    counts = Counter(
        term for review in reviews.with_text for term in reviews.terms(review)
    )
    estimates = dict(run(queries.approx_frequent_terms))
    max_error = counts.total() / 1000
    assert {
        term for term, n in counts.items() if n >= 2 * max_error
    } <= estimates.keys()
    assert all(
        counts[term] >= max_error >= abs(n - counts[term])
        for term, n in estimates.items()
    )


def test_tfidf(run, reviews):
    train = reviews.labelled("train")
    doc_freq = Counter(term for review in train for term in set(reviews.terms(review)))
    idf = {term: math.log((len(train) + 1) / (n + 1)) for term, n in doc_freq.items()}
    expected = [
        (review.review_id, term, n, doc_freq[term], n * idf[term])
        for review in reviews.with_text
        for term, n in Counter(reviews.terms(review)).items()
        if term in doc_freq
    ]
    assert_same_rows(run(queries.review_tfidf), expected)


def test_encoding(run, encodings):
    expected = [
        (review.review_id, review.split, review.label, ids, [1] * len(ids))
        for review, ids in encodings.items()
    ]
    assert_same_rows(run(queries.encode_reviews_job), expected)


def test_padded_batches(run, table, encodings):
    [pad_id] = [
        piece_id for piece_id, piece in table("wordpiece_vocab") if piece == "[PAD]"
    ]
    sorted_reviews = sorted(
        encodings, key=lambda review: (review.split, review.review_id)
    )
    expected = []
    for split, split_reviews in groupby(sorted_reviews, lambda review: review.split):
        split_reviews = list(split_reviews)
        for position, review in enumerate(split_reviews):
            batch_no, ids = position // 8, encodings[review]
            batch = split_reviews[8 * batch_no : 8 * batch_no + 8]
            pad_length = max(len(encodings[r]) for r in batch) - len(ids)
            padded = ids + [pad_id] * pad_length, [1] * len(ids) + [0] * pad_length
            expected.append((review.review_id, split, batch_no, review.label, *padded))
    assert_same_rows(run(queries.pad_review_batches), expected)


def test_naive_bayes(run, bayes_scores):
    expected = [
        (r.review_id, r.split, float(p), int(p > 0.5)) for r, p in bayes_scores.items()
    ]
    assert_same_rows(run(queries.naive_bayes_sentiment), expected)


def test_film_sentiment(run, bayes_scores):
    scores = defaultdict(list)
    for review, p in bayes_scores.items():
        if review.split == "new":
            scores[review.film_id].append(float(p))
    expected = [
        (film, len(ps), sum(p > 0.5 for p in ps), mean(ps))
        for film, ps in scores.items()
    ]
    assert_same_rows(run(queries.film_sentiment), expected)


def test_cleaning_levels(run, reviews, english_stop_words):
    def tokenize(review):
        return plain_text.word_tokens(review.text.lower())

    def get_alpha_tokens(review):
        return [token for token in tokenize(review) if token.isalpha()]

    levels = {
        "tokens": tokenize,
        "alphabetic": get_alpha_tokens,
        "no_stop_words": lambda r: [
            w for w in get_alpha_tokens(r) if w not in english_stop_words
        ],
        "lemmas": reviews.terms,
    }
    expected, test = [], reviews.labelled("test")
    for level, extract_terms in levels.items():
        examples = [
            (review.label, extract_terms(review))
            for review in reviews.labelled("train")
        ]
        model = plain_models.naive_bayes(examples)
        n_correct = sum(
            (model(extract_terms(review)) > 0.5) == review.label for review in test
        )
        vocab_size = len({term for _, terms in examples for term in terms})
        expected.append(
            (level, vocab_size, len(test), n_correct, n_correct / len(test))
        )
    assert_same_rows(run(queries.compare_cleaning_levels), expected)


def test_training_job_scores_test_split(run, reviews, bayes_scores):
    scores = [(review, bayes_scores[review]) for review in reviews.labelled("test")]
    expected = [
        (r.review_id, r.label, float(1 - p), float(p), int(p > 0.5)) for r, p in scores
    ]
    assert_same_rows(run(queries.sentiment_training_job), expected)


def test_prediction_job_labels_every_new_review(run, table, reviews, bayes_scores):
    expected = []
    for review in (row for row in table("reviews") if row.split == "new"):
        prediction = (None,) * 3
        if (p := bayes_scores.get(review)) is not None:
            prediction = "positive" if p > 0.5 else "negative", float(1 - p), float(p)
        expected.append(
            (review.review_id, review.text, reviews.cleaned(review), *prediction)
        )
    assert_same_rows(run(queries.predict_sentiment_job), expected)


def test_logistic_regression_converges_to_reference(run, reviews):
    model = plain_models.fit_logistic_regression(
        reviews.examples(reviews.labelled("train")), 0.01
    )
    held_out = [review for review in reviews.with_text if review.split != "train"]
    expected = [(r.review_id, r.split, model(reviews.terms(r))) for r in held_out]
    assert_same_rows(run(queries.logistic_sentiment), expected, rel_tol=1e-3)


def test_model_selection(run, reviews):
    train, validation = [], []
    for review in reviews.labelled("train"):
        digest = hashlib.md5(f"42:{review.review_id}".encode()).hexdigest()
        (train if int(digest[:8], 16) % 5 else validation).append(review)
    losses = {}
    for penalty in (0.001, 0.01, 0.1):
        model = plain_models.fit_logistic_regression(reviews.examples(train), penalty)
        likelihoods = [
            abs(1 - label - model(terms))
            for label, terms in reviews.examples(validation)
        ]
        losses[penalty] = -mean(map(math.log, likelihoods))
    expected = [
        (
            trial,
            penalty,
            len(train),
            len(validation),
            loss,
            loss == min(losses.values()),
        )
        for trial, (penalty, loss) in enumerate(losses.items(), 1)
    ]
    assert_same_rows(run(queries.select_sentiment_model), expected, rel_tol=1e-3)


def test_training_reduces_loss_and_selects_best_epoch(run, reviews):
    epochs = sorted(run(queries.resume_sentiment_training))
    split_sizes = len(reviews.labelled("train")), len(reviews.labelled("test"))
    assert [row[:3] for row in epochs] == [(epoch, *split_sizes) for epoch in (1, 2, 3)]
    [best_epoch] = [row for row in epochs if row.is_best]
    assert best_epoch.log_loss == min(row.log_loss for row in epochs) < 0.6


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (queries.approx_frequent_terms, []),
        (queries.pad_review_batches, []),
        (queries.sentiment_training_job, []),
        (queries.epoch_metrics, []),
        (
            queries.compare_cleaning_levels,
            [
                (level, 0, 0, 0, None)
                for level in ("tokens", "alphabetic", "no_stop_words", "lemmas")
            ],
        ),
    ],
)
def test_empty_tables(spark, empty_dir, query, expected):
    assert_same_rows(query(spark, empty_dir), expected)
