"""Classifier queries over ``reviews``, ``eval_logits``, ``documents`` and the word lists."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlex.operators.sampling import DEFAULT_SEED, seeded_sample
from ledgerlex.operators.sentiment import corpus, features, metrics, naive_bayes
from ledgerlex.operators.sentiment.encoding import WordPieceEncoder
from ledgerlex.plans.inputs import build_text_cleaner
from ledgerlex.plans.sentiment import jobs
from ledgerlex.sources.parallelism import partition_by_id
from ledgerlex.sources.scratch import create_scratch_folder
from ledgerlex.sources.tables import load_corpus, load_table

SAMPLE_SIZES = {"train": 2000, "test": 500}


def _load_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_corpus(spark, data_dir, "reviews")


def _load_encoder(spark: SparkSession, data_dir: str) -> WordPieceEncoder:
    return WordPieceEncoder(load_table(spark, data_dir, "wordpiece_vocab"))


def _score_non_train_reviews(
    spark: SparkSession, data_dir: str, model: str
) -> DataFrame:
    reviews = _load_reviews(spark, data_dir)
    cleaner = build_text_cleaner(spark, data_dir)
    keys = ["review_id", "split", "film_id"]
    non_train_reviews = reviews.filter(
        (F.col("split") != "train") & F.isnotnull("text")
    )
    return jobs.MODELS[model](reviews, cleaner).score_texts(
        non_train_reviews, cleaner, keys
    )


def _load_logged_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    logits = load_table(spark, data_dir, "eval_logits")
    return metrics.decode_logits(logits, ["review_id", "epoch_no"])


def _load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = load_table(spark, data_dir, "reviews").select("review_id", "label")
    valid_scores = _load_logged_scores(spark, data_dir).filter(F.isnotnull("log_odds"))
    return valid_scores.join(labels.filter(F.col("label").isin(0, 1)), "review_id")


# Corpus preparation


def review_split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each split's size, class balance and counts of rows without text or a valid label."""
    return corpus.split_sizes(load_table(spark, data_dir, "reviews"))


def labelled_document_split(
    spark: SparkSession,
    data_dir: str,
    label_column: str = "toxic",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign labelled documents to deterministic, disjoint train, validation and test splits."""
    documents = load_table(spark, data_dir, "documents")
    labels = load_table(spark, data_dir, "labels")
    return corpus.build_labelled_corpus(documents, labels, label_column, seed)


def sample_reviews(
    spark: SparkSession,
    data_dir: str,
    sizes: Mapping[str, int] = SAMPLE_SIZES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Draw a seeded, exact-size sample for quick experiments (default: 2,000 train, 500 test)."""
    reviews = load_table(spark, data_dir, "reviews")
    sampled = seeded_sample(reviews, "review_id", "split", sizes, seed)
    return sampled.select("review_id", "split", "draw_no", "text", "label")


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each review to the noun lemmas of its alphabetic tokens, removing stop words."""
    return build_text_cleaner(spark, data_dir).clean(
        _load_reviews(spark, data_dir), ["review_id"]
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent terms after cleaning to identify stop word candidates."""
    terms = build_text_cleaner(spark, data_dir).terms(
        _load_reviews(spark, data_dir), []
    )
    return features.approx_frequent_terms(terms)


def review_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF for all reviews, using document frequencies from the training rows only."""
    reviews = partition_by_id(_load_reviews(spark, data_dir), "review_id")
    flagged = reviews.withColumn("is_training", corpus.is_labelled("train"))
    terms = build_text_cleaner(spark, data_dir).terms(
        flagged, ["review_id", "is_training"]
    )
    return features.tfidf(terms, "review_id", "is_training")


def encode_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode reviews as truncated, unpadded subword IDs and attention masks, dropping the text."""
    cleaner = build_text_cleaner(spark, data_dir)
    encoder = _load_encoder(spark, data_dir)
    return jobs.encode_reviews(_load_reviews(spark, data_dir), cleaner, encoder)


def pad_review_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode reviews in batches of eight, padding each batch to its longest sequence."""
    cleaner = build_text_cleaner(spark, data_dir)
    encoder = _load_encoder(spark, data_dir)
    return jobs.encode_batches(load_table(spark, data_dir, "reviews"), cleaner, encoder)


# Training and scoring


def naive_bayes_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit naive Bayes on the train split and score the reviews in the other splits."""
    scored = _score_non_train_reviews(spark, data_dir, "naive_bayes")
    return scored.select("review_id", "split", "p_positive", "predicted")


def logistic_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit regularized logistic regression on the train split and score the other splits."""
    scored = _score_non_train_reviews(spark, data_dir, "logistic")
    return scored.select("review_id", "split", "p_positive")


def film_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the naive Bayes sentiment scores of new, unlabelled reviews by film."""
    scored = _score_non_train_reviews(spark, data_dir, "naive_bayes")
    return (
        scored.filter(F.col("split") == "new")
        .groupBy("film_id")
        .agg(
            F.count("*").alias("n_reviews"),
            F.sum("predicted").alias("n_positive"),
            F.avg("p_positive").alias("mean_p_positive"),
        )
    )


def compare_cleaning_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare vocabulary size and naive Bayes test accuracy after each cleaning step."""
    reviews = _load_reviews(spark, data_dir)
    train = corpus.labelled(reviews, "train")
    test = corpus.labelled(reviews, "test")
    cleaner = build_text_cleaner(spark, data_dir)
    return naive_bayes.compare_cleaning_levels(train, test, "review_id", cleaner)


def sentiment_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and evaluate a classifier, returning its predictions for the test split."""
    reviews = _load_reviews(spark, data_dir)
    cleaner = build_text_cleaner(spark, data_dir)
    return jobs.train_sentiment(
        reviews, cleaner, create_scratch_folder(spark, "sentiment")
    ).table


def predict_sentiment_job(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Score new reviews with a saved model, training and saving one if ``model_path`` is None."""
    reviews = _load_reviews(spark, data_dir)
    cleaner = build_text_cleaner(spark, data_dir)
    if model_path is None:
        model_path = f"{create_scratch_folder(spark, 'sentiment')}/model"
        jobs.naive_bayes_model(reviews, cleaner).save(model_path)
    return jobs.predict_sentiment(
        reviews.filter(F.col("split") == "new"), cleaner, model_path
    )


def select_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report logistic regression validation loss per candidate penalty and save the best model."""
    reviews = _load_reviews(spark, data_dir)
    cleaner = build_text_cleaner(spark, data_dir)
    return jobs.select_model(
        reviews, cleaner, create_scratch_folder(spark, "selection")
    )


def resume_sentiment_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train for two epochs, resume for a third and return per-epoch metrics."""
    reviews = _load_reviews(spark, data_dir)
    cleaner = build_text_cleaner(spark, data_dir)
    trainer = jobs.EpochTrainer(
        reviews, cleaner, create_scratch_folder(spark, "epochs")
    )
    trainer.train(epochs=2)
    trainer.train(epochs=3)
    return trainer.conclude()


# Evaluating logged scores


def decode_logits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert logged logits to class probabilities and a sentiment label."""
    return _load_logged_scores(spark, data_dir).drop("log_odds")


def epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, weighted F1 and log loss per logged epoch and flag the best epoch."""
    per_epoch = metrics.classification_metrics(
        _load_labelled_scores(spark, data_dir), ["epoch_no"]
    )
    return metrics.flag_best_candidate(per_epoch, "epoch_no")


def per_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-class and average precision, recall and F1, with support, per logged epoch."""
    return metrics.classification_report(
        _load_labelled_scores(spark, data_dir), ["epoch_no"]
    )
