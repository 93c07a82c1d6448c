"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random

import pytest

from ledgerlex.llm import pigeonring, queries
from ledgerlex.llm.components import find_connected_components
from ledgerlex.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from ledgerlex.sources.literals import create_small_df
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    pairs_within_hamming_distance,
    collect_and_check_columns,
    create_documents_df,
    reference_connected_components,
    reference_simhash,
    generate_text,
)
from tests.support.compare import assert_same_rows

LONG_TEXT = generate_text(1, 2000)
ROWS = [
    (3, LONG_TEXT),
    (1, f"{LONG_TEXT} more"),
    (2, LONG_TEXT.replace("a", "A")),
    (4, "one"),
    *EDGE_CASE_DOCUMENTS,
]


def reference_duplicate_groups(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    values = {value for _, value in fingerprints}
    roots = reference_connected_components(
        values, pairs_within_hamming_distance(values, 3)
    )
    min_doc_ids = {}
    for doc_id, value in sorted(row for row in fingerprints if row[0] is not None):
        min_doc_ids.setdefault(roots[value], doc_id)
    return [
        (doc_id, value, min_doc_ids.get(roots[value])) for doc_id, value in fingerprints
    ]


def generate_fingerprint_clusters(seed, num_clusters, cluster_size):
    """Generate signed 64-bit fingerprints within a few bits of random cluster centres."""
    rng, values = random.Random(seed), set()
    for centre in [rng.getrandbits(64) for _ in range(num_clusters)]:
        for _ in range(cluster_size):
            flipped_bits = rng.sample(range(64), rng.randint(0, 5))
            values.add((centre ^ sum(1 << bit for bit in flipped_bits)) - 2**63)
    return values


def test_groups_match_reference_on_sample_corpus(run, table):
    expected = reference_duplicate_groups(
        [(row.doc_id, row.text) for row in table("documents")]
    )
    expected_hex = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in expected
    ]
    assert len({row[2] for row in expected_hex}) < len(expected_hex)
    assert_same_rows(run(queries.simhash_groups), expected_hex)


def test_groups_match_reference_on_edge_cases(spark):
    actual = find_near_duplicate_groups(create_documents_df(spark, ROWS)).collect()
    assert_same_rows(
        [(a, value % 2**64, b) for a, value, b in actual],
        reference_duplicate_groups(ROWS),
    )
    assert {row.doc_id for row in actual if row.component_id == 1} == {1, 2, 3}


def test_deduplication_keeps_one_row_per_group(spark):
    docs_df = create_documents_df(spark, ROWS)
    deduped_df = drop_near_duplicates(docs_df)
    expected = [1, 4, 900, 904, 905, 906, 907, 908, 908, None, -(2**62)]
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        [(row["doc_id"],) for row in collect_and_check_columns(deduped_df)],
        [(doc_id,) for doc_id in expected],
    )


@pytest.mark.parametrize(
    ("values", "distance", "max_bucket"),
    [
        (generate_fingerprint_clusters(1, 150, 8), 3, 4096),
        (generate_fingerprint_clusters(2, 2, 400), 3, 45),
        (generate_fingerprint_clusters(3, 150, 6), 5, 4096),
    ],
    ids=["small groups", "crowded buckets", "wider distance"],
)
def test_spanning_edges_preserve_connected_components(
    spark, values, distance, max_bucket
):
    fingerprints_df = create_small_df(
        spark, [(value,) for value in values], "fingerprint bigint"
    )
    edges = pigeonring.find_spanning_edges(
        fingerprints_df, distance, max_bucket
    ).collect()
    assert all(high > low for high, low in edges)
    all_edges = pairs_within_hamming_distance(values, distance)
    assert reference_connected_components(
        values, edges
    ) == reference_connected_components(values, all_edges)


def test_connected_components_of_long_path_and_large_star_graphs(spark):
    path = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 900) if leaf != 500),
    ]
    edges_df = create_small_df(
        spark, [(max(edge), min(edge)) for edge in edges * 2], "high bigint, low bigint"
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert_same_rows(find_connected_components(edges_df), list(expected.items()))


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).collect() == []
