"""Test behaviour shared by all corpus operators."""

from ledgerlex.llm.documents import select_keyed_texts
from tests.llm.support import create_documents_df
from tests.support.compare import get_physical_plan


def test_small_table_is_repartitioned_only_with_fewer_files_than_cores(spark, tmp_path):
    n_cores = spark.sparkContext.defaultParallelism
    docs = create_documents_df(
        spark, [(doc_id, "some words") for doc_id in range(n_cores)]
    )
    docs.write.option("maxRecordsPerFile", 1).parquet(f"{tmp_path}/files")
    parquet_texts = select_keyed_texts(spark.read.parquet(f"{tmp_path}/files"))
    assert "Exchange" in get_physical_plan(select_keyed_texts(docs))
    assert "Exchange" not in get_physical_plan(parquet_texts)
    assert parquet_texts.rdd.getNumPartitions() == n_cores
