"""Test multiset fingerprints against a reference and check their algebraic properties."""

from hashlib import shake_128

import pytest
from pyspark.sql import functions as F

from ledgerlex.llm import fingerprints
from ledgerlex.llm.fingerprints import (
    fingerprint,
    fingerprint_documents,
    estimate_cosine_similarity,
    update,
)
from ledgerlex.sources.literals import create_small_df
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    collect_and_check_columns,
    create_documents_df,
)
from tests.support.compare import get_physical_plan


def reference_fingerprint(text):
    lanes = [0] * fingerprints.LANES
    for paragraph in (text or "").encode().split(b"\n"):
        digest = shake_128(paragraph).digest(4 * len(lanes))
        for lane in range(len(lanes) if paragraph.strip() else 0):
            bits = int.from_bytes(digest[4 * lane : 4 * lane + 4], "little")
            lanes[lane] += (bits >> 16 << 16) + (1 if bits & 2 else -1)
    return b"".join((lane % 2**32).to_bytes(4, "little") for lane in lanes)


def compute_similarities(spark, pairs):
    pairs_df = create_small_df(spark, pairs, "one string, other string")
    similarity = estimate_cosine_similarity(
        fingerprint(F.col("one")), fingerprint(F.col("other"))
    )
    return [value for (value,) in pairs_df.select(similarity).collect()]


def test_edge_cases_match_reference(spark):
    docs = create_documents_df(spark, EDGE_CASE_DOCUMENTS).withColumn(
        "fingerprint", F.lit("replaced")
    )
    result = fingerprint_documents(docs)
    assert (
        "Exchange" not in get_physical_plan(result) and result.columns == docs.columns
    )
    actual = [row["fingerprint"] for row in collect_and_check_columns(result)]
    assert actual == [reference_fingerprint(text) for _, text in EDGE_CASE_DOCUMENTS]
    assert fingerprint_documents(docs.limit(0)).collect() == []


def test_fingerprint_depends_on_paragraph_counts_not_order(spark):
    texts = ["a\nb\nc", "c\n\na\nb\n", "a\nb\nc\na", "a\nb\nC", "", "a\n" * 2**16]
    rows = collect_and_check_columns(
        fingerprint_documents(create_documents_df(spark, list(enumerate(texts))))
    )
    actual = [row["fingerprint"] for row in rows]
    assert actual[0] == actual[1] and len(set(actual)) == len(texts) - 1


def test_incremental_update_matches_full_recompute(spark):
    long_text = "\n".join(map(str, range(5000)))
    edits = [
        ("a\nb\nb", "c\nd", "b", "d\nb\na\nc"),
        ("a", None, "a", None),
        (None, long_text, None, long_text),
        ("a", "owed", "owed", "a"),
    ]
    edits_df = create_small_df(
        spark, edits, "old string, added string, removed string, new string"
    )
    original = F.when(F.isnotnull("old"), fingerprint(F.col("old")))
    updated = update(original, F.col("added"), F.col("removed"))
    assert edits_df.select(updated == fingerprint(F.col("new"))).collect() == [
        (True,)
    ] * len(edits)


def test_similarity_approximates_paragraph_overlap(spark):
    def build_text(start):
        return "\n".join(f"paragraph {i}" for i in range(start, start + 100))

    similarities = compute_similarities(
        spark, [(build_text(0), build_text(shift)) for shift in (0, 10, 50, 100)]
    )
    assert similarities[0] == 1 and similarities == sorted(similarities, reverse=True)
    assert similarities == pytest.approx([1, 0.9, 0.5, 0], abs=0.2)
    assert compute_similarities(spark, [(None, ""), (None, "a")]) == [1, 0]
