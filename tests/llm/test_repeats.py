"""Test substring deduplication against brute force, and BWT merging against a naive suffix sort."""

import random
import re
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlex.llm import bwt, queries
from ledgerlex.llm.columnar import lengths_to_offsets
from ledgerlex.llm.repeats import remove_repeats
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    collect_and_check_columns,
    create_documents_df,
    generate_text,
)
from tests.support.compare import assert_same_rows

STRINGS = st.lists(
    st.text("ab\x00", max_size=12).map(str.encode), min_size=1, max_size=5
)


def reference_remove_repeats(rows, window):
    """Map each (doc_id, text) to its removed spans and remaining bytes."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        results[doc_id, text] = spans, bytes(
            b for b, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
    return results


def assert_matches_reference(spark, rows, window, **options):
    actual = collect_and_check_columns(
        remove_repeats(create_documents_df(spark, rows), window, **options)
    )
    expected = reference_remove_repeats(rows, window)
    assert len(actual) == len(rows)
    for row in actual:
        spans = [(span["start"], span["end"]) for span in row["removed"]]
        assert (spans, row["kept"]) == expected[row["doc_id"], row["text"]]


def encode_symbols(strings):
    data = np.frombuffer(b"".join(strings), np.uint8)
    return bwt.to_symbols(data, lengths_to_offsets([len(string) for string in strings]))


@settings(deadline=None, database=None)
@given(st.lists(STRINGS, min_size=1, max_size=4))
def test_merged_shards_match_global_suffix_sort(shards):
    strings = [string for shard in shards for string in shard]
    suffixes = sorted(
        (s[pos:], i, pos) for i, s in enumerate(strings) for pos in range(len(s) + 1)
    )
    transforms = [bwt.transform(encode_symbols(shard))[0] for shard in shards]

    order, lcp = bwt.merge(transforms, np.arange(len(suffixes)), depth=13)

    expected_bwt = [
        strings[i][pos - 1] + 1 if pos else bwt.END_SYMBOL for _, i, pos in suffixes
    ]
    expected_lcp = [
        len(commonprefix([a[0], b[0]])) for a, b in zip(suffixes, suffixes[1:])
    ]
    assert np.concatenate(transforms)[order].tolist() == expected_bwt
    assert lcp.tolist() == [0, *expected_lcp]


def test_sample_corpus_matches_reference(run, table):
    reference = reference_remove_repeats(
        [(row.doc_id, row.text) for row in table("documents")], 100
    )
    expected = []
    for (doc_id, text), (spans, remaining) in reference.items():
        size = len((text or "").encode())
        expected.append(
            (
                doc_id,
                size,
                size - len(remaining),
                len(spans),
                sha256(remaining).hexdigest(),
            )
        )
    assert_same_rows(run(queries.repeated_spans), expected)


def test_edge_cases_and_matches_at_window_size_boundary(spark):
    passage = generate_text(1, 80).replace("é", "e")
    rows = [
        (5, passage),
        (2, f"ahead {passage[:150]}"),
        (6, f"#{passage[:99]}#{passage[200:300]}#"),
        (7, passage[300:350]),
        (8, passage[350:400]),
        (9, "éa" * 200),
        (10, passage[:100] + passage[200:300]),
        (None, passage),
        *EDGE_CASE_DOCUMENTS,
    ]
    assert_matches_reference(spark, rows, 100)


@pytest.mark.parametrize(("window", "most_fragments"), [(1, 4096), (12, 2)])
def test_binary_alphabet_with_skewed_anchors(spark, window, most_fragments):
    rng = random.Random(window)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randint(0, 90))))
        for doc_id in range(80)
    ]
    assert_matches_reference(
        spark, rows, window, max_fragments_per_anchor=most_fragments
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_empty_input_and_texts_shorter_than_window(spark, rows):
    assert_matches_reference(spark, rows, 100)
