"""Test that shards are exactly sized, uniformly shuffled and deterministic across clusters."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlex.llm import queries, sharding
from ledgerlex.sources.literals import create_small_df
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    collect_and_check_columns,
    create_documents_df,
)
from tests.support.compare import assert_same_rows, get_physical_plan


def expected_shard_positions(n_rows, n_shards):
    return sorted((i % n_shards, i // n_shards) for i in range(n_rows))


def collect_samples(spark, n_good, n_bad, n_draws, n_samples):
    params = (F.lit(value).cast("bigint") for value in (n_good, n_bad, n_draws))
    samples = spark.range(n_samples).select(
        sharding.sample_hypergeometric(*params, F.xxhash64("id"))
    )
    return np.array(samples.collect()).ravel()


def test_sample_corpus_is_sharded_evenly(run, table):
    rows = run(queries.shuffled_shards)
    docs = table("documents")
    assert sorted((row.shard, row.slot) for row in rows) == expected_shard_positions(
        len(docs), 24
    )
    encoded = [(doc.doc_id, (doc.text or "").encode()) for doc in docs]
    expected = [
        (doc_id, len(data) + 8, zlib.crc32(data), "rows") for doc_id, data in encoded
    ]
    assert_same_rows([row[:4] for row in rows], expected)


@pytest.mark.parametrize(
    ("rows", "shards"),
    [(EDGE_CASE_DOCUMENTS, 3), (EDGE_CASE_DOCUMENTS[:2], 5), ([], 2)],
)
def test_edge_case_rows_get_unique_shard_positions(spark, rows, shards):
    docs = create_documents_df(spark, rows).withColumn("slot", F.lit("replaced"))
    actual = collect_and_check_columns(sharding.assign_shards(docs, shards))
    assert sorted(
        (row["shard"], row["slot"]) for row in actual
    ) == expected_shard_positions(len(rows), shards)
    assert_same_rows([(row["doc_id"], row["text"]) for row in actual], rows)


def test_shuffle_is_uniform_spark_native_and_deterministic(spark, tmp_path):
    ids = spark.range(8000).toDF("doc_id")
    sharded = sharding.assign_shards(ids, 4)
    assert not re.search("Python|Pandas|Arrow|RDD", get_physical_plan(sharded))
    doc_id, shard, slot = np.array(sorted(sharded.collect())).T

    # Chi-squared test: neither ID ranges nor adjacent IDs should predict the shard or slot.
    quartile = doc_id // 2000
    for x, y in [(quartile, shard), (quartile, slot // 500), (shard[1:], shard[:-1])]:
        counts = np.bincount(4 * x + y)
        assert ((counts - 500) ** 2 / 500).sum() < 33

    sharding.write_shards(
        sharding.assign_shards(ids.repartition(3), 4), f"{tmp_path}/shards"
    )
    files = sorted(tmp_path.glob("shards/shard=2/*.parquet"))
    written_ids = [
        value for file in files for value in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert written_ids == doc_id[shard == 2][np.argsort(slot[shard == 2])].tolist()


def test_communication_matrix_preserves_row_and_column_sums(spark):
    block_sizes = {0: 10, 1: 1, 3: 3_000_000_000, 6: 39}
    quotas = [1_000_000_000, 0, 2_000_000_045, 5]
    sizes_df = create_small_df(
        spark, list(block_sizes.items()), "block bigint, count bigint"
    )
    matrix_rows = sorted(
        sharding.build_communication_matrix(sizes_df, 3, quotas, 1).collect()
    )
    matrix = np.array([row.counts for row in matrix_rows])
    assert matrix.min() >= 0 and matrix.sum(axis=0).tolist() == quotas
    assert matrix.sum(axis=1).tolist() == [
        block_sizes.get(block, 0) for block in range(8)
    ]


def test_samples_follow_hypergeometric_distribution(spark):
    observed = Counter(collect_samples(spark, 6, 4, 5, 8000).tolist())
    expected_pmf = {
        k: math.comb(6, k) * math.comb(4, 5 - k) / math.comb(10, 5) for k in range(1, 6)
    }
    assert {k: n / 8000 for k, n in observed.items()} == pytest.approx(
        expected_pmf, abs=0.02
    )

    large_population_samples = collect_samples(spark, 3000, 7000, 5000, 1000)
    assert large_population_samples.mean() == pytest.approx(1500, abs=3)
    assert large_population_samples.var() == pytest.approx(
        5000 * 0.3 * 0.7 * 5000 / 9999, rel=0.15
    )
