"""Tests for classifier training, persistence, checkpoint recovery and evaluation."""

import math

import pytest

from ledgerlex.operators.sampling import seeded_fold
from ledgerlex.operators.sentiment import metrics
from ledgerlex.operators.sentiment.corpus import CLASS_NAMES, labelled
from ledgerlex.operators.sentiment.linear import LinearModel
from ledgerlex.plans.sentiment import jobs, queries
from ledgerlex.sources.literals import create_small_df
from ledgerlex.sources.tables import load_table
from tests.support import plain_models
from tests.support.compare import assert_same_rows

EXAMPLES = [
    (1, "fine fine plot"),
    (1, "fine cast"),
    (0, "dull plot"),
    (0, ""),
    (1, "dull fine"),
]


def create_reviews_df(spark, examples, split="train"):
    rows = [(idx, split, label, text) for idx, (label, text) in enumerate(examples)]
    return create_small_df(
        spark, rows, "review_id bigint, split string, label int, text string"
    )


@pytest.mark.parametrize("model", jobs.MODELS)
def test_saved_model_predictions_match_reference(spark, cleaner, tmp_path, model):
    jobs.train_sentiment(
        create_reviews_df(spark, EXAMPLES), cleaner, str(tmp_path), model
    )
    examples = [(label, text.split()) for label, text in EXAMPLES]
    reference_model = {
        "naive_bayes": plain_models.naive_bayes(examples),
        "logistic": plain_models.fit_logistic_regression(
            examples, jobs.DEFAULT_PENALTY
        ),
    }[model]
    texts = ["fine fine fine", "DULL unheard", "", "dull " * 5000]
    unlabelled_df = create_reviews_df(spark, [(None, text) for text in texts], "new")
    predictions_df = jobs.predict_sentiment(
        unlabelled_df, cleaner, f"{tmp_path}/model"
    ).select("text", "p_positive")
    expected = [(text, float(reference_model(text.lower().split()))) for text in texts]
    assert_same_rows(predictions_df, expected, rel_tol=1e-3)


def test_logistic_fit_matches_reference_without_broadcast(spark, cleaner, no_broadcast):
    reviews_df = create_reviews_df(spark, EXAMPLES).coalesce(2)
    model = jobs.logistic_model(reviews_df, cleaner, penalty=1.0)
    reference_model = plain_models.fit_logistic_regression(
        [(label, text.split()) for label, text in EXAMPLES], 1.0
    )
    predictions_df = model.predict(reviews_df, cleaner, ["review_id"]).select(
        "review_id", "p_positive"
    )
    expected = [
        (idx, reference_model(text.split())) for idx, (_, text) in enumerate(EXAMPLES)
    ]
    assert_same_rows(predictions_df, expected, rel_tol=1e-3)


def test_default_penalty_converges_without_broadcast(spark, data_dir, run, request):
    expected = run(queries.logistic_sentiment)
    request.getfixturevalue("no_broadcast")
    assert_same_rows(
        queries.logistic_sentiment(spark, data_dir), expected, rel_tol=1e-6
    )


def test_model_selection_saves_best_candidate(spark, cleaner, tmp_path):
    reviews_df = create_reviews_df(spark, EXAMPLES * 6)
    rows = jobs.select_model(
        reviews_df, cleaner, str(tmp_path), penalties=(100.0, 1.0)
    ).collect()
    assert [row.is_best for row in rows] == [False, True]
    validation_df = reviews_df.filter(
        seeded_fold("review_id", jobs.VALIDATION_FOLDS) == 0
    )
    saved_model = LinearModel.load(spark, f"{tmp_path}/model")
    scored_df = saved_model.score_texts(validation_df, cleaner, ["review_id", "label"])
    assert metrics.classification_metrics(scored_df).first().log_loss == pytest.approx(
        rows[1].log_loss
    )


def test_training_reports_split_sizes_and_test_metrics(spark, cleaner, tmp_path):
    test_df = create_reviews_df(
        spark, [(1, "fine"), (1, "cast"), (0, "fine"), (0, "dull dull")], "test"
    )
    reviews_df = create_reviews_df(spark, EXAMPLES).union(test_df)
    reports = jobs.train_sentiment(reviews_df, cleaner, str(tmp_path)).side_tables
    sizes = [row[:2] for row in reports["split_sizes"].collect()]
    assert_same_rows(sizes, [("train", 5), ("test", 4)])
    assert_same_rows(reports["metrics"].drop("log_loss"), [(4, 0.75, 11 / 15)])
    class_metrics = [
        row for row in reports["class_report"].collect() if row[0] in CLASS_NAMES
    ]
    assert_same_rows(
        class_metrics,
        [("negative", 1.0, 0.5, 2 / 3, 2), ("positive", 2 / 3, 1.0, 0.8, 2)],
    )


def test_logistic_fit_raises_on_missing_class(spark, cleaner):
    with pytest.raises(ValueError, match="'negative' has no training row"):
        jobs.logistic_model(create_reviews_df(spark, EXAMPLES[:2]), cleaner)


def test_model_selection_requires_validation_rows(spark, cleaner, tmp_path):
    with pytest.raises(ValueError, match="held out for validation"):
        jobs.select_model(create_reviews_df(spark, []), cleaner, str(tmp_path))


def test_exact_tie_predicts_negative(spark, cleaner):
    examples = [(1, "fine " * 8 + "plot"), (0, "dull dull slow slow " + "plot " * 5)]
    model = jobs.naive_bayes_model(create_reviews_df(spark, examples), cleaner)
    tied_df = create_reviews_df(
        spark, [(None, "dull fine slow"), (None, "slow dull fine"), (None, "")]
    )
    predictions_df = model.predict(tied_df, cleaner, ["review_id"]).select(
        "p_positive", "sentiment"
    )
    assert predictions_df.collect() == [(0.5, "negative")] * 3


def test_resumed_training_matches_uninterrupted_run(
    spark, data_dir, cleaner, tmp_path, run
):
    reviews_df = load_table(spark, data_dir, "reviews")
    jobs.EpochTrainer(reviews_df, cleaner, str(tmp_path)).train(epochs=3)
    checkpoint_files = sorted(tmp_path.glob("checkpoints/*/*.parquet"))

    resumed_trainer = jobs.EpochTrainer(reviews_df, cleaner, str(tmp_path))
    resumed_trainer.train(epochs=3)
    assert sorted(tmp_path.glob("checkpoints/*/*.parquet")) == checkpoint_files
    assert_same_rows(resumed_trainer.conclude(), run(queries.resume_sentiment_training))

    keys = ["review_id", "label"]
    saved_model = LinearModel.load(spark, f"{tmp_path}/model")
    scored_df = saved_model.score(
        cleaner.terms(labelled(reviews_df, "test"), keys), keys
    )
    [best_epoch] = [
        row for row in run(queries.resume_sentiment_training) if row.is_best
    ]
    assert metrics.classification_metrics(scored_df).first().log_loss == pytest.approx(
        best_epoch.log_loss
    )


def test_metrics_match_hand_computed_values(spark):
    rows = list(zip([0, 0, 0, 0, 1, 1], [-1.0, 0.0, 1.0, 2000.0, 1.0, -1.0]))
    scored_df = metrics.decode_scores(
        create_small_df(spark, rows, "label int, log_odds double")
    )
    loss = (
        2 * math.log1p(1 / math.e) + 2 * math.log1p(math.e) + math.log(2) + 2000
    ) / 6
    assert_same_rows(
        metrics.classification_metrics(scored_df), [(6, 0.5, 18 / 35, loss)]
    )
    assert_same_rows(
        metrics.classification_report(scored_df),
        [
            ("negative", 2 / 3, 0.5, 4 / 7, 4),
            ("positive", 1 / 3, 0.5, 0.4, 2),
            ("accuracy", None, None, 0.5, 6),
            ("macro avg", 0.5, 0.5, 17 / 35, 6),
            ("weighted avg", 5 / 9, 0.5, 18 / 35, 6),
        ],
    )


def test_selects_earliest_epoch_when_losses_tie(spark):
    losses_df = create_small_df(
        spark, [(3, 0.3), (2, 0.1 + 0.2), (1, 0.5)], "no int, log_loss double"
    )
    assert [
        row.no
        for row in metrics.flag_best_candidate(losses_df, "no")
        .filter("is_best")
        .collect()
    ] == [2]
