"""Test that every pipeline stage takes effect and leaves clean documents unchanged."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerlex.llm.queries import WORD_TOKENIZER
from ledgerlex.llm.tokenizer import resolve_tokenizer_path
from ledgerlex.sources.literals import create_small_df
from ledgerlex.sources.schemas import TABLES
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    collect_and_check_columns,
    create_documents_df,
    generate_text,
)

# Synthetic benchmark item and low-quality texts.
BENCHMARK_ITEM = generate_text(7000, 30)
LOW_QUALITY_TEXTS = {
    doc_id: generate_text(doc_id, 60).upper().replace(" ", "!! ")
    for doc_id in range(100, 130)
}
CLEAN_TEXTS = {doc_id: generate_text(doc_id, 60) for doc_id in range(60)}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    texts = {
        doc_id: f"Cookie notice\n{text}" if doc_id % 2 else text
        for doc_id, text in CLEAN_TEXTS.items()
    }
    duplicates = {200: CLEAN_TEXTS[1], 201: CLEAN_TEXTS[2].replace("a", "A")}
    texts |= (
        LOW_QUALITY_TEXTS
        | duplicates
        | {202: f"{generate_text(202, 30)} {BENCHMARK_ITEM}"}
    )
    tables = {
        "documents": [
            (doc_id, text, "en", f"site{doc_id % 13}", len(text))
            for doc_id, text in texts.items()
        ],
        "labels": [
            (doc_id, int(doc_id not in LOW_QUALITY_TEXTS), 0) for doc_id in texts
        ],
        "benchmark": [(1, BENCHMARK_ITEM)],
    }
    output_dir = tmp_path_factory.mktemp("corpus")
    for name, rows in tables.items():
        create_small_df(spark, rows, TABLES[name]).coalesce(1).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def test_encodes_only_clean_documents(spark, corpus_dir):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    rows = corpus_pipeline.run(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == list(CLEAN_TEXTS)
    for row in rows:
        assert row.ids == tokenizer.encode(CLEAN_TEXTS[row.doc_id]).ids
        assert (row.n_tokens, row.decoded) == (len(row.ids), tokenizer.decode(row.ids))


@pytest.mark.parametrize(("name", "apply_stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_column_name_collisions(
    spark, corpus_dir, name, apply_stage
):
    docs = create_documents_df(spark, EDGE_CASE_DOCUMENTS)
    output_names = ["score", "lines_removed", "fingerprint", "contaminated", "ids"]
    passthrough_cols = dict.fromkeys(output_names, docs["row"])
    docs = docs.withColumns({"n_chars": docs.doc_id, **passthrough_cols})
    result = apply_stage(spark, docs, corpus_dir)
    if name == corpus_pipeline.STAGES[-1][0]:
        assert len(result.toArrow()) == len(EDGE_CASE_DOCUMENTS)
    else:
        rows = collect_and_check_columns(result)
        assert result.dtypes == docs.dtypes and {
            row[column] for row in rows for column in passthrough_cols
        } == {"row"}
        assert {(row["doc_id"], row["text"]) for row in rows} <= set(
            EDGE_CASE_DOCUMENTS
        )


def test_empty_input(spark, empty_dir):
    assert corpus_pipeline.run(spark, empty_dir).collect() == []
