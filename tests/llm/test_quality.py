"""Test the quality classifier on held-out documents and its components against pure Python."""

import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlex.llm import queries, word_vectors
from ledgerlex.llm.quality import QualityModel, fit_quality_model, fit_temperature
from ledgerlex.llm.words import WordHasher
from ledgerlex.sources.literals import create_small_df
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    collect_and_check_columns,
    create_documents_df,
    generate_text,
)
from tests.support.odd_rows import FIRST_ID

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_corrupted_text(seed):
    """Generate synthetic low-quality text: all uppercase, with excessive punctuation."""
    return generate_text(seed, 40).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_text(i, 40) if i % 3 else generate_corrupted_text(i))
        for i in range(90)
    ]
    labels = [(i, int(i % 3 > 0)) for i in range(90)]
    edge_case_labels = [
        (None, 0),
        (1, None),
        (2, 7),
        (4, 1),
        (12345, 0),
        (907, 1),
        (908, 1),
    ]
    labels_df = create_small_df(spark, labels + edge_case_labels, LABELS_SCHEMA)
    return fit_quality_model(
        create_documents_df(spark, rows + EDGE_CASE_DOCUMENTS),
        labels_df,
        max_training_rows=80,
    )


def test_classifies_held_out_sample_documents(run, table):
    rows, labels = run(queries.quality_scores), {
        row.doc_id: row.quality for row in table("labels")
    }
    assert sorted(row.doc_id for row in rows) == sorted(
        doc.doc_id for doc in table("documents")
    )
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    # Exclude the edge-case rows added by the fixtures, since their labels are arbitrary.
    labels = {doc_id: label for doc_id, label in labels.items() if doc_id < FIRST_ID}
    eval_rows = [
        row for row in rows if row.held_out and labels.get(row.doc_id) in (0, 1)
    ]
    for label, min_recall in ((0, 0.8), (1, 0.97)):
        assert (
            np.mean(
                [r.predicted == label for r in eval_rows if labels[r.doc_id] == label]
            )
            >= min_recall
        )
    assert np.mean([(row.score - labels[row.doc_id]) ** 2 for row in eval_rows]) < 0.04


def test_edge_case_scores_depend_only_on_text(spark, model):
    docs = create_documents_df(spark, EDGE_CASE_DOCUMENTS).withColumn(
        "score", F.lit("replaced")
    )
    scores = [row["score"] for row in collect_and_check_columns(model.score(docs))]
    assert len(scores) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= score <= 1 for score in scores
    )
    assert scores[0] == scores[1] == scores[2] and scores[7] == scores[8]
    assert model.score(docs.limit(0)).collect() == []


def test_reloaded_model_filters_out_low_quality_documents(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model")
    loaded = QualityModel.load(spark, f"{tmp_path}/model")
    docs = create_documents_df(
        spark, [(1, generate_text(501, 40)), (2, generate_corrupted_text(502))]
    ).withColumn("score", F.lit("own"))
    assert loaded.score(docs).collect() == model.score(docs).collect()
    filtered_rows = collect_and_check_columns(loaded.keep_good(docs))
    assert [(row["doc_id"], row["score"]) for row in filtered_rows] == [(1, "own")]


@pytest.mark.parametrize(("labels", "expected"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_falls_back_to_prior_when_a_class_is_missing(spark, labels, expected):
    docs = create_documents_df(spark, [(1, "some words"), (2, None)])
    scored = fit_quality_model(
        docs, create_small_df(spark, labels, LABELS_SCHEMA)
    ).score(docs)
    assert [row.score for row in scored.collect()] == [expected] * 2


def test_word_hasher_tokenizes_and_hashes_without_collisions():
    texts = ["It's $$$ it's... é 漢字 x1", None, "", "it It é"]
    for verbatim, pattern, normalize in (
        (True, r"\w+|[^\w\s]+", str),
        (False, r"\w+", str.lower),
    ):
        words_per_text = [re.findall(pattern, normalize(text or "")) for text in texts]
        hashes, offsets = WordHasher(verbatim)(pa.array(texts))
        assert np.diff(offsets).tolist() == [len(words) for words in words_per_text]
        all_words = sum(words_per_text, [])
        assert (
            len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))
        )


def test_words_with_same_context_get_same_vector(spark):
    texts = ["the cat sleeps", "the dog sleeps", "a stone falls"]
    embeddings = word_vectors.fit_word_vectors(
        create_documents_df(spark, list(enumerate(texts)))
    )
    pooled = word_vectors.Pooler(embeddings)(pa.array(["cat", "dog", "stone"]))
    cat, dog, stone = pooled[:, : word_vectors.DIMENSIONS]
    assert cat @ dog == pytest.approx(1) and abs(cat @ stone) < 0.5


def test_temperature_scaling_calibrates_overconfident_logits():
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 2, 20_000)
    targets = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(float)
    assert fit_temperature(3 * logits, targets) == pytest.approx(3, rel=0.06)
