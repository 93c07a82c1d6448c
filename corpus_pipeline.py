"""Corpus preprocessing pipeline: filter, clean, deduplicate, decontaminate and tokenize documents.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve the input columns. Null, empty, long and duplicate texts are handled as
described in ``ledgerlex.llm.documents``, and empty input produces empty output.

Usage: ``python corpus_pipeline.py DATA_DIR OUTPUT``
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlex.llm import bpe
from ledgerlex.llm.boilerplate import remove_boilerplate
from ledgerlex.llm.columnar import set_default_arrow_batch_size
from ledgerlex.llm.decontamination import drop_contaminated
from ledgerlex.llm.documents import unique_column_name
from ledgerlex.llm.queries import WORD_TOKENIZER, train_quality_classifier
from ledgerlex.llm.simhash import drop_near_duplicates
from ledgerlex.llm.tokenizer import resolve_tokenizer_path
from ledgerlex.session import build_session
from ledgerlex.sources.scratch import stage_and_release_shuffles
from ledgerlex.sources.tables import load_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the ``labels`` table and drop the rows that it rejects."""
    set_default_arrow_batch_size(spark)
    return train_quality_classifier(docs, sf_dir).keep_good(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources and recompute ``n_chars``. No rows are dropped."""
    count_column = unique_column_name(docs, "lines_removed")
    cleaned = remove_boilerplate(docs, count_column=count_column).drop(count_column)
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first row of each near-duplicate group. Texts without words form a single group."""
    set_default_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    set_default_arrow_batch_size(spark)
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count and decoded text."""
    set_default_arrow_batch_size(spark)
    encoded = bpe.encode_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), decode=True
    )
    n_tokens = F.size("ids").cast("bigint").alias("n_tokens")
    return encoded.select("doc_id", n_tokens, "ids", "decoded")


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in shared storage."""
    docs = load_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = stage_and_release_shuffles(apply_stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and write its result to a new Parquet folder."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="folder to create")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
