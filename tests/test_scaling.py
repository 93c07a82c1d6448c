"""Properties that matter on a large cluster: skew, broadcasts, shuffles and pushdown."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlex.functions.stemming import porter_stem
from ledgerlex.operators import ranking
from ledgerlex.operators.lookup import (
    BROADCAST_LIMIT_SETTING,
    find_hot_keys,
    lookup_join,
)
from ledgerlex.operators.sampling import seeded_digest, seeded_sample
from ledgerlex.operators.text import sequence_model
from ledgerlex.operators.text.normalize import make_stem_normalizer
from ledgerlex.plans.sales import queries as sales
from ledgerlex.plans.sentiment import queries as sentiment
from ledgerlex.plans.text import queries as text
from ledgerlex.session import with_setting
from ledgerlex.sources import parallelism
from ledgerlex.sources.files import write_and_reload
from tests.support.compare import assert_same_rows, get_physical_plan


@pytest.fixture
def skewed(spark):
    """Two thirds of the rows share a group, and half of those share their value and time."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield spark.range(0, 30_000, numPartitions=16).selectExpr(
        "id",
        "CASE WHEN id % 3 > 0 THEN 'hot' WHEN id % 5 > 0 THEN string(id % 7) END AS name",
        "CASE WHEN id % 3 = 1 THEN 5D WHEN id % 11 > 0 THEN double(id * 7919 % 1000) END AS value",
        "timestamp_seconds(IF(id % 3 = 1, 0, id * 7919 % 500000 - 250000)) AS time",
    )
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def large_corpus(monkeypatch):
    """Treat every corpus as large, so it is not repartitioned on read."""
    monkeypatch.setattr(parallelism, "SMALL_INPUT_BYTES_PER_CORE", 0)


def largest_partition_fraction(df) -> float:
    partition_ids = df.select("*", F.spark_partition_id().alias("task")).toPandas()[
        "task"
    ]
    return partition_ids.value_counts(normalize=True).max()


def test_row_numbering_splits_skewed_group(skewed):
    order_by = [F.desc("value"), F.asc("id")]
    numbered_df = ranking.number_rows(skewed, ["name"], order_by, "number")
    expected_number = F.row_number().over(Window.partitionBy("name").orderBy(*order_by))
    assert_same_rows(numbered_df, skewed.withColumn("number", expected_number))
    assert largest_partition_fraction(numbered_df) < 0.2


def test_ranking_splits_skewed_ties(skewed):
    ranked_df = ranking.rank_descending(skewed, ["name"], "value", "id", "rank")
    expected_rank = F.rank().over(Window.partitionBy("name").orderBy(F.desc("value")))
    assert_same_rows(ranked_df, skewed.withColumn("rank", expected_rank))
    assert largest_partition_fraction(ranked_df) < 0.2


def test_running_totals_split_skewed_timestamp(skewed):
    input_df = skewed.dropna(subset=["name"])
    totals_df = ranking.add_running_totals(
        input_df, ["name"], "time", {"total": F.col("value")}
    )
    expected_total = F.sum(F.zeroifnull("value")).over(
        Window.partitionBy("name").orderBy("time")
    )
    assert_same_rows(totals_df, input_df.withColumn("total", expected_total))
    assert largest_partition_fraction(totals_df) < 0.2


def test_large_lookup_join_salts_only_hot_keys(spark, skewed, no_broadcast):
    df = skewed.selectExpr("id", "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS k")
    lookup_df = (
        spark.range(-1, 20_000)
        .union(spark.range(-1, 5))
        .selectExpr("id AS k", "-id AS n")
    )
    joined_df = lookup_join(df, lookup_df, ["k"])
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert_same_rows(find_hot_keys(df, ["k"]), [(-1, 11), (None, 11)])
    assert_same_rows(joined_df, df.join(lookup_df, "k", "left"))
    assert largest_partition_fraction(joined_df) < 0.25


def test_aqe_skew_optimization_applies_to_salted_join(spark):
    session = spark.newSession()
    for key, value in {
        BROADCAST_LIMIT_SETTING: "-1",
        "spark.sql.shuffle.partitions": "100",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    }.items():
        session.conf.set(key, value)
    df = session.range(0, 200_000, numPartitions=32).selectExpr(
        "id", "IF(id % 3 = 0, id, 0) k"
    )
    lookup_df = session.range(10).groupBy(F.col("id").alias("k")).count()
    joined_df = lookup_join(df, lookup_df, ["k"]).agg(F.sum("id"), F.sum("count"))
    joined_df.collect()
    assert "skew=true" in get_physical_plan(joined_df)


def test_large_write_splits_only_skewed_partition(
    spark, skewed, large_corpus, tmp_path
):
    with with_setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k"):
        stored_df = write_and_reload(skewed, str(tmp_path), ["name"])
    assert_same_rows(stored_df, skewed)
    n_files = {
        name: len(list(tmp_path.glob(f"name={name}/*.parquet")))
        for name in ("hot", "1")
    }
    assert n_files["hot"] > 2 and n_files["1"] == 1


@pytest.mark.parametrize(
    "query",
    [
        sales.enrich_orders,
        text.gazetteer_entities,
        text.tag_aware_lemmas,
        text.pos_tagging_job,
        sentiment.predict_sentiment_job,
    ],
)
def test_results_match_with_broadcast_disabled(spark, data_dir, run, request, query):
    expected = run(query)
    request.getfixturevalue("no_broadcast")
    assert_same_rows(query(spark, data_dir), expected)


def test_sequence_model_labels_match_when_too_large_to_broadcast(
    spark, data_dir, run, request, monkeypatch
):
    expected = run(text.named_entity_job)
    request.getfixturevalue("no_broadcast")
    monkeypatch.setattr(sequence_model, "_MAX_COMMON_COUNTS", 500)
    assert_same_rows(text.named_entity_job(spark, data_dir), expected)


def test_rare_and_frequent_tokens_are_stemmed_consistently(spark, data_dir):
    tokens_df = text.word_tokens(spark, data_dir)
    stemmed_df = make_stem_normalizer(porter_stem, tokens_df, max_prestemmed=100)(
        tokens_df
    ).select(*tokens_df.columns)
    assert_same_rows(
        stemmed_df, tokens_df.withColumn("token", porter_stem(F.col("token")))
    )


@pytest.mark.parametrize("size", [0, 1, 70, 5000])
def test_sample_is_prefix_of_seeded_hash_order(skewed, size):
    df = skewed.select("id", "name")
    draw_no = (
        F.row_number().over(Window.partitionBy("name").orderBy(seeded_digest("id", 7)))
        - 1
    )
    expected_df = df.where(F.col("name").isin("hot", "1")).withColumn(
        "draw_no", draw_no
    )
    sampled_df = seeded_sample(df, "id", "name", {"hot": size, "1": size}, seed=7)
    assert_same_rows(sampled_df, expected_df.where(F.col("draw_no") < size))


@pytest.mark.parametrize("is_large", [False, True])
@pytest.mark.parametrize(
    ("query", "shuffle_keys"),
    [
        (text.lemma_sentences, ["speech_id"]),
        (text.normalize_sentences_job, ["speech_id"]),
        (sentiment.predict_sentiment_job, ["review_id"]),
        # Shuffles from the top of the plan: encodings into batches, texts, then batch numbers.
        (sentiment.pad_review_batches, ["split", "review_id", "review_id"]),
    ],
)
def test_shuffles_texts_once_and_never_shuffles_tokens(
    spark, data_dir, request, query, shuffle_keys, is_large
):
    if is_large:
        request.getfixturevalue("large_corpus")
    plan = get_physical_plan(query(spark, data_dir))
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == shuffle_keys
    assert not re.search(r"Exchange.*\n.*partial_|FileScan.*after_porter", plan)


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (text.word_tokens, 0),
        (text.numeric_entities, 0),
        (text.lookup_pos_tags, 0),
        (text.pos_tagging_job, 0),
        (text.named_entity_job, 0),
        (text.porter_stem_index, 1),
        (text.gazetteer_entities, 1),
        (sentiment.encode_reviews_job, 1),
    ],
)
def test_tokenizes_once_with_minimal_shuffles(
    spark, data_dir, large_corpus, query, shuffles
):
    plan = get_physical_plan(query(spark, data_dir))
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert plan.count("regexp_extract_all") == 2
    assert not any(
        node in plan for node in ("Cartesian", "NestedLoop", "BatchEvalPython")
    )
