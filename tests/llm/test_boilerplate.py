"""Test boilerplate removal against exact distinct-site counts."""

import re

from pyspark.sql import functions as F

from ledgerlex.llm import queries, sql
from ledgerlex.llm.boilerplate import remove_boilerplate, find_boilerplate_lines
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    collect_and_check_columns,
    create_documents_df,
)
from tests.support.compare import assert_same_rows, get_physical_plan


def test_sample_corpus_matches_sql(assert_matches_sql):
    assert_matches_sql(queries.texts_without_boilerplate, sql.TEXTS_WITHOUT_BOILERPLATE)


def test_threshold_counts_distinct_sites_not_occurrences(spark):
    cases = [
        ("a", "Menu\nown\n\nMenu\ntwo sites", "own\n\ntwo sites", 2),
        ("b", "two sites\n  Menu\r\n", "two sites\n", 1),
        ("", "Menu", "", 1),
        (None, "two sites\nMenu\nmenu", "two sites\nmenu", 1),
        ("a", "Menu\nx\n" * 50_000, "x\n" * 50_000, 50_000),
        *[("a", "one site\n", "one site\n", 0)] * 20,
        *((None, text, text, 0) for _, text in EDGE_CASE_DOCUMENTS),
    ]
    ids = [1, 1, None, 2, 3, *[4] * 20, *(doc_id for doc_id, _ in EDGE_CASE_DOCUMENTS)]
    rows = [(doc_id, case[1]) for doc_id, case in zip(ids, cases)]
    cleaned = remove_boilerplate(
        create_documents_df(spark, rows, lambda i: cases[i][0]), min_sites=3
    )
    assert not re.search(
        "Python|Pandas|Arrow|Exchange hash", get_physical_plan(cleaned)
    )
    actual = [
        (row["doc_id"], row["text"], row["lines_removed"])
        for row in collect_and_check_columns(cleaned)
    ]
    assert_same_rows(actual, [(doc_id, *case[2:]) for doc_id, case in zip(ids, cases)])


def test_result_is_exact_with_low_precision_sketches(spark, no_broadcast):
    sites = F.explode(F.sequence(F.lit(1), "line_hash")).alias("no")
    lines = spark.range(1, 700).toDF("line_hash").select("line_hash", sites)
    lines = lines.withColumn("site", F.concat_ws("-", "line_hash", "no"))
    actual = find_boilerplate_lines(lines, min_sites=300, sketch_bits=7)
    assert_same_rows(actual, [(n_sites,) for n_sites in range(300, 700)])


def test_empty_input(spark):
    assert remove_boilerplate(create_documents_df(spark, [])).collect() == []
