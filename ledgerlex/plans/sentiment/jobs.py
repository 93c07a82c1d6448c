"""End-to-end classifier jobs over reviews ``(review_id, split, text, label)``."""

from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlex.operators.sampling import seeded_fold
from ledgerlex.operators.sentiment import descent, metrics
from ledgerlex.operators.sentiment.cleaning import TextCleaner
from ledgerlex.operators.sentiment.corpus import labelled, split_sizes
from ledgerlex.operators.sentiment.encoding import WordPieceEncoder, assign_batches
from ledgerlex.operators.sentiment.epochs import TrainingRun
from ledgerlex.operators.sentiment.linear import LinearModel
from ledgerlex.operators.sentiment.logistic import fit_logistic
from ledgerlex.operators.sentiment.naive_bayes import fit_naive_bayes
from ledgerlex.plans.result import JobResult
from ledgerlex.session import map_concurrently
from ledgerlex.sources.files import write_and_reload, write_and_reload_all
from ledgerlex.sources.literals import create_small_df
from ledgerlex.sources.parallelism import partition_by_id

KEY = "review_id"
DEFAULT_PENALTY = 0.01
CANDIDATE_PENALTIES = (0.001, 0.01, 0.1)
VALIDATION_FOLDS = 5

_CANDIDATES_SCHEMA = (
    "candidate_no int, penalty double, n_fit bigint, n_validation bigint, log_loss double, "
    "is_best boolean"
)


def _examples(reviews: DataFrame, cleaner: TextCleaner) -> DataFrame:
    return descent.build_example_table(
        cleaner.terms(partition_by_id(reviews, KEY), [KEY, "label"]), KEY
    )


def _score_examples(examples: DataFrame, weights: DataFrame) -> DataFrame:
    terms = examples.select("example", "label", F.explode("terms").alias("term"))
    return LinearModel(weights).score(terms, ["example", "label"])


def encode_reviews(
    reviews: DataFrame, cleaner: TextCleaner, encoder: WordPieceEncoder
) -> DataFrame:
    """Encode reviews with non-null text as subword IDs and attention masks, dropping the text."""
    texts = reviews.filter(F.isnotnull("text"))
    return encoder.encode(cleaner.clean(texts, [KEY, "split", "label"]))


def encode_batches(
    reviews: DataFrame, cleaner: TextCleaner, encoder: WordPieceEncoder
) -> DataFrame:
    """Encode and batch reviews, padding each batch to its longest sequence."""
    texts = reviews.filter(F.isnotnull("text"))
    # Sort only the IDs to assign batches; the join reuses the partitioning of the cleaned text.
    batches = assign_batches(texts.select(KEY, "split"), "split", KEY)
    cleaned = cleaner.clean(texts, [KEY, "label"]).join(batches.hint("merge"), KEY)
    padded = encoder.pad_batches(encoder.encode(cleaned), "split")
    return padded.select(
        KEY, "split", "batch_no", "label", "input_ids", "attention_mask"
    )


def naive_bayes_model(reviews: DataFrame, cleaner: TextCleaner) -> LinearModel:
    """Fit a naive Bayes model on the train split."""
    return LinearModel(
        fit_naive_bayes(cleaner.terms(labelled(reviews, "train"), ["label"]))
    )


def logistic_model(
    reviews: DataFrame, cleaner: TextCleaner, penalty: float = DEFAULT_PENALTY
) -> LinearModel:
    """Fit a logistic regression model on the train split."""
    [weights] = fit_logistic(_examples(labelled(reviews, "train"), cleaner), [penalty])
    return LinearModel(weights, counts_repeats=False)


MODELS = {"naive_bayes": naive_bayes_model, "logistic": logistic_model}


def train_sentiment(
    reviews: DataFrame, cleaner: TextCleaner, output: str, model: str = "naive_bayes"
) -> JobResult:
    """Fit one of the ``MODELS``, save it to ``<output>/model`` and evaluate it on the test split.

    Test rows are scored with the reloaded model and are never used for training.
    """
    spark, keys = reviews.sparkSession, [KEY, "label"]
    MODELS[model](reviews, cleaner).save(f"{output}/model")
    saved_model = LinearModel.load(spark, f"{output}/model")
    scored = saved_model.score_texts(labelled(reviews, "test"), cleaner, keys)
    test_scores = write_and_reload(scored, f"{output}/test_scores")
    reports = {
        "split_sizes": split_sizes(reviews),
        "metrics": metrics.classification_metrics(test_scores),
        "class_report": metrics.classification_report(test_scores),
    }
    predictions = test_scores.select(*keys, "p_negative", "p_positive", "predicted")
    return JobResult(predictions, write_and_reload_all(spark, reports, output))


def predict_sentiment(
    reviews: DataFrame, cleaner: TextCleaner, model_path: str
) -> DataFrame:
    """Predict sentiment with a saved model, including cleaned text and class probabilities."""
    model = LinearModel.load(reviews.sparkSession, model_path)
    return model.predict(reviews, cleaner, [KEY], carry=["text"]).select(
        KEY, "text", "cleaned_text", "sentiment", "p_negative", "p_positive"
    )


def select_model(
    reviews: DataFrame,
    cleaner: TextCleaner,
    output: str,
    penalties: Sequence[float] = CANDIDATE_PENALTIES,
) -> DataFrame:
    """Compare logistic regression models on a 20% holdout of the train split.

    Returns one row per penalty and saves the model with the lowest validation loss to
    ``<output>/model``.
    """
    spark = reviews.sparkSession
    train = labelled(reviews, "train")
    is_held_out = seeded_fold(KEY, VALIDATION_FOLDS) == 0
    fit_examples, validation_examples = map_concurrently(
        spark,
        lambda predicate: _examples(train.filter(predicate), cleaner),
        [~is_held_out, is_held_out],
    )
    n_fit = fit_examples.count()
    n_validation = validation_examples.count()
    if n_validation == 0:
        raise ValueError(
            "Cannot select a model: no training row is held out for validation."
        )

    def compute_validation_loss(weights: DataFrame) -> float:
        return (
            metrics.classification_metrics(
                _score_examples(validation_examples, weights)
            )
            .first()
            .log_loss
        )

    candidates = fit_logistic(fit_examples, penalties)
    losses = map_concurrently(spark, compute_validation_loss, candidates)
    best_index = losses.index(min(losses))
    LinearModel(candidates[best_index], counts_repeats=False).save(f"{output}/model")
    rows = [
        (index + 1, penalty, n_fit, n_validation, loss, index == best_index)
        for index, (penalty, loss) in enumerate(zip(penalties, losses))
    ]
    return create_small_df(spark, rows, _CANDIDATES_SCHEMA)


class EpochTrainer:
    """Trains a logistic regression model, evaluating each epoch on the test split.

    Checkpoints are written to ``output``. Calling ``train`` again, even from another Spark
    application, resumes after the last completed epoch.
    """

    def __init__(
        self,
        reviews: DataFrame,
        cleaner: TextCleaner,
        output: str,
        penalty: float = DEFAULT_PENALTY,
    ):
        self._spark = reviews.sparkSession
        self._output = output
        self._penalty = penalty
        self._train, self._evaluation = map_concurrently(
            self._spark,
            lambda split: _examples(labelled(reviews, split), cleaner),
            ["train", "test"],
        )
        self._n_train = self._train.count()
        self._run = TrainingRun(self._spark, output, descent.state_schema())

    def train(self, epochs: int) -> None:
        """Run, evaluate and checkpoint the remaining epochs, up to a total of ``epochs``."""

        def run_epoch(_epoch_no: int, checkpoint: DataFrame | None) -> DataFrame:
            if checkpoint is not None:
                optimizer.restore(checkpoint)
            optimizer.step()
            return optimizer.state

        def score_checkpoint(checkpoint: DataFrame) -> DataFrame:
            return _score_examples(
                self._evaluation, descent.select_model_weights(checkpoint)
            )

        with closing(
            descent.DescentOptimizer(self._train, [self._penalty])
        ) as optimizer:
            self._run.train(epochs, run_epoch, score_checkpoint)

    def conclude(self) -> DataFrame:
        """Save the best checkpoint's weights to ``<output>/model`` and return per-epoch metrics."""
        history, best_checkpoint = self._run.conclude()
        LinearModel(
            descent.select_model_weights(best_checkpoint), counts_repeats=False
        ).save(f"{self._output}/model")
        return history.select(
            "epoch_no",
            F.lit(self._n_train).cast("bigint").alias("n_train"),
            F.col("n").alias("n_eval"),
            *("accuracy", "weighted_f1", "log_loss", "is_best"),
        )
