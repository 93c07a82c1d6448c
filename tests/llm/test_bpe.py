"""Test per-word encoding and decoding against the tokenizers library applied to whole texts."""

from collections import Counter
from functools import cache
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from ledgerlex.llm import bpe, queries
from ledgerlex.llm.tokenizer import (
    encode_words,
    load_tokenizer,
    split_words,
    resolve_tokenizer_path,
)
from ledgerlex.sources.literals import create_small_df
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    collect_and_check_columns,
    create_documents_df,
    generate_text,
)
from tests.support.compare import assert_same_rows

TOKENIZERS = [queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER]
SPACES = " \n\t\r\x0b\x1c\x85\xa0\u2003\u3000"
EDGE_CASE_FRAGMENTS = [
    *SPACES,
    *".,!?'<|>=s1Aéİ×÷ß漢\u0301\u0338",
    "'ll",
    "<|endoftext|>",
]
EDGE_CASE_TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8")
).map("".join)


@cache
def library(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def reference_round_trip(name, text):
    ids = library(name).encode(text or "", add_special_tokens=False).ids
    return ids, library(name).decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(EDGE_CASE_TEXTS, max_size=3))
def test_word_splitting_preserves_token_ids(name, texts):
    words, offsets = split_words(pa.array(texts, pa.string()))
    ids = encode_words(library(name), words.to_pylist())
    for text, start, end in zip(texts, offsets, offsets[1:]):
        assert (
            ids[start:end].flatten().to_pylist() == reference_round_trip(name, text)[0]
        )


def test_sample_corpus_matches_reference(run, table):
    expected = []
    for doc in table("documents"):
        ids, decoded = reference_round_trip(queries.WORD_TOKENIZER, doc.text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), decoded)
        )
        expected.append((doc.doc_id, len(ids), *digests))
    assert_same_rows(run(queries.bpe_round_trip), expected)


@pytest.mark.parametrize(("name", "frequent_words"), list(zip(TOKENIZERS, [300, 0])))
def test_edge_cases_match_reference_with_shuffle_join(spark, name, frequent_words):
    docs = create_documents_df(spark, EDGE_CASE_DOCUMENTS).withColumn(
        "ids", F.lit("replaced")
    )
    encoded = bpe.encode_documents(
        docs, resolve_tokenizer_path(name), frequent_words=frequent_words
    )
    actual = collect_and_check_columns(
        bpe.decode_documents(encoded, resolve_tokenizer_path(name))
    )
    assert_same_rows(
        [(row["doc_id"], row["text"]) for row in actual], EDGE_CASE_DOCUMENTS
    )
    assert all(
        (r["ids"], r["decoded"]) == reference_round_trip(name, r["text"])
        for r in actual
    )


def test_word_table_has_one_row_per_word(spark):
    docs = create_documents_df(spark, [(1, "a b b, b"), (2, "a b")])
    word_table = bpe.build_word_table(
        docs, resolve_tokenizer_path(queries.WORD_TOKENIZER)
    )
    assert_same_rows(word_table.select("word", "n"), [(b"a", 2), (b" b", 4), (b",", 1)])


def test_word_counts_are_exact_when_task_flushes_early(monkeypatch):
    monkeypatch.setattr(bpe, "_COUNTED_BYTES_AT_ONCE", 400)
    monkeypatch.setattr(bpe, "_WORDS_COUNTED_AT_ONCE", 150)
    texts = pa.array(
        [
            None,
            *(f"{generate_text(i % 3, 20)} {generate_text(i, 30)}" for i in range(40)),
            "",
        ]
    )
    batches = list(bpe._count_words([pa.record_batch({"text": texts})]))
    counts = Counter()
    for row in pa.Table.from_batches(batches).to_pylist():
        counts[row["word"]] += row["n"]
    assert len(batches) > 5 and counts == Counter(split_words(texts)[0].to_pylist())
    assert not sum(map(len, bpe._count_words([pa.record_batch({"text": texts[:1]})])))


def test_long_word_is_broadcast_if_frequent_relative_to_size(spark):
    separator, blob = b"=" * 90, b"x" * 3200
    counts = [
        (separator, 9000),
        (b"the", 1000),
        (b"odd", 20),
        (blob, 1000),
        (b"once", 1),
    ]
    word_table = create_small_df(spark, counts, "word binary, n bigint")
    for capacity, expected in [
        (2, []),
        (4, [separator, b"the"]),
        (50, [separator, b"the", b"odd"]),
    ]:
        frequent = word_table.filter(
            bpe._build_frequency_filter(word_table, capacity)
        ).select("word")
        assert_same_rows(frequent, [(word,) for word in expected])


def test_decoding_skips_invalid_token_ids(spark):
    ids_df = create_small_df(
        spark, [([64, None, -1, 10**6, 65],), (None,), ([],)], "ids array<int>"
    )
    decoded = bpe.decode_documents(
        ids_df, resolve_tokenizer_path(queries.BYTE_TOKENIZER)
    )
    assert [row.decoded for row in decoded.collect()] == ["ab", "", ""]


def test_rejects_tokenizer_incompatible_with_per_word_encoding(tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.BYTE_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(f"{tmp_path}/tokenizer.json")
    with pytest.raises(ValueError, match="word by word"):
        load_tokenizer(f"{tmp_path}/tokenizer.json")


def test_empty_input(spark, empty_dir):
    assert queries.bpe_round_trip(spark, empty_dir).collect() == []
