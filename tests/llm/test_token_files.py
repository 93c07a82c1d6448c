"""Test that token files round-trip ids in order using an optimal length-limited Huffman code."""

import zlib
from itertools import combinations_with_replacement

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from ledgerlex.llm import queries, token_files
from ledgerlex.llm.huffman import CanonicalCode, compute_code_lengths
from ledgerlex.llm.tokenizer import resolve_tokenizer_path
from ledgerlex.session import with_setting
from tests.llm.support import EDGE_CASE_DOCUMENTS, create_documents_df
from tests.support.compare import assert_same_rows


@pytest.fixture(scope="module")
def vocabulary():
    return resolve_tokenizer_path(queries.BYTE_TOKENIZER)


def reference_token_stream(tokenizer_path, rows, end_id):
    """Yield the doc_id, start offset, token count and packed token ids for each document."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    offset = 0
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is None, row[0] or 0, row[1] or "")
    ):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        yield doc_id, offset, len(ids), np.array(ids, "<u4").tobytes()
        offset += len(ids)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 1000), min_size=1, max_size=8), st.integers(3, 6))
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    lengths = compute_code_lengths(np.array([0, *counts]), max_bits).astype(int)
    assert lengths[0] == 0 and 1 <= lengths[1:].min() and lengths.max() <= max_bits
    assert (0.5 ** lengths[1:]).sum() <= 1
    codes = combinations_with_replacement(range(1, max_bits + 1), len(counts))
    costs = [
        np.dot(code, sorted(counts)[::-1])
        for code in codes
        if sum(0.5**n for n in code) <= 1
    ]
    assert lengths[1:] @ counts == min(costs)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 29), min_size=1, max_size=200), st.integers(1, 40))
def test_blocks_decode_independently(ids, block_size):
    code = CanonicalCode(compute_code_lengths(2 ** np.arange(30), 20))
    bits, checkpoints = code.encode(np.array(ids), block_size)
    assert code.decode(bits, checkpoints, block_size, len(ids)).tolist() == ids
    for idx in range(len(checkpoints)):
        block = ids[idx * block_size : (idx + 1) * block_size]
        assert (
            code.decode(
                bits, checkpoints[idx : idx + 1], block_size, len(block)
            ).tolist()
            == block
        )


def test_codes_are_canonical():
    bits, checkpoints = CanonicalCode(np.array([3, 1, 0, 3, 2])).encode(
        np.array([0, 1, 3, 4]), 2
    )
    assert bits == bytes([0b110_0_111_1, 0, 0, 0]) and checkpoints.tolist() == [0, 4]


def test_sample_corpus_round_trips_across_segments(
    spark, data_dir, table, vocabulary, tmp_path
):
    with with_setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        index_df = queries.token_file_index(spark, data_dir, f"{tmp_path}/tokens")
    stream = list(
        reference_token_stream(
            vocabulary, [(d.doc_id, d.text) for d in table("documents")], 0
        )
    )
    assert_same_rows(index_df, [(*row[:3], zlib.crc32(row[3])) for row in stream])

    ids = np.frombuffer(b"".join(row[3] for row in stream), "<u4")
    token_probs = np.unique(ids, return_counts=True)[1] / len(ids)
    segments = pq.read_table(tmp_path / "tokens" / "stream")["bits"].to_pylist()
    assert len(segments) > 1
    assert 8 * sum(map(len, segments)) / len(ids) < 0.1 - token_probs @ np.log2(
        token_probs
    )

    start, end = len(ids) // 3, 2 * len(ids) // 3
    chunks = sorted(
        token_files.read_token_range(spark, f"{tmp_path}/tokens", start, end).collect()
    )
    assert chunks[0].start == start
    assert [token_id for chunk in chunks for token_id in chunk.ids] == ids[
        start:end
    ].tolist()


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_DOCUMENTS, [(1, None)], []], ids=["odd", "one id", "empty"]
)
def test_edge_cases_round_trip_with_end_id_over_16_bits(
    spark, vocabulary, tmp_path, monkeypatch, rows
):
    monkeypatch.setattr(token_files, "_SEGMENT_TEXT_BYTES", 500)
    monkeypatch.setattr(token_files, "_REMEMBERED_WORDS", 70)
    path = f"{tmp_path}/tokens"
    token_files.write_token_files(
        create_documents_df(spark, rows), path, vocabulary, 70_000, block_ids=7
    )
    expected = list(reference_token_stream(vocabulary, rows, 70_000))
    assert_same_rows(token_files.read_token_files(spark, path), expected)


def test_write_fails_if_output_directory_exists(spark, vocabulary, tmp_path):
    (tmp_path / "stream").mkdir()
    with pytest.raises(AnalysisException, match="already exists"):
        token_files.write_token_files(
            create_documents_df(spark, [(1, "a")]), str(tmp_path), vocabulary, 0
        )
