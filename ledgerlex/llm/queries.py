"""Queries that run the corpus operators on a data directory and return per-document summaries."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlex.llm import bpe, token_files
from ledgerlex.llm.boilerplate import remove_boilerplate
from ledgerlex.llm.decontamination import flag_contaminated
from ledgerlex.llm.documents import text_or_empty
from ledgerlex.llm.quality import QualityModel, fit_quality_model
from ledgerlex.llm.repeats import remove_repeats
from ledgerlex.llm.sharding import assign_shards
from ledgerlex.llm.simhash import find_near_duplicate_groups
from ledgerlex.llm.tokenizer import resolve_tokenizer_path
from ledgerlex.sources.scratch import create_scratch_folder
from ledgerlex.sources.tables import load_corpus, load_table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"

_ID_BYTES = 8
_FOLDS = 5


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and its near-duplicate group."""
    groups_df = find_near_duplicate_groups(load_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics from removing duplicate 100-byte substrings."""
    n_bytes = F.octet_length(text_or_empty()).cast("bigint")
    return remove_repeats(load_table(spark, data_dir, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def shuffled_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Return each document's shard and slot after a uniform shuffle, with its size and checksum.

    Shards are balanced by row count. Adding a shard reshuffles all rows, so ``grown_shard`` is null.
    """
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    return assign_shards(docs, shards).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("bigint") + _ID_BYTES).alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score from a model trained without the held-out labels."""
    model = train_quality_classifier(load_table(spark, data_dir, "documents"), data_dir)
    scored_df = model.score(load_corpus(spark, data_dir, "documents"))
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def train_quality_classifier(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train a classifier on ``docs`` and the ``labels`` table, holding out a fifth of the labels."""
    labels = load_table(docs.sparkSession, data_dir, "labels")
    return fit_quality_model(docs, labels.filter(~_is_held_out()))


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text without lines shared by many sources, and the number of lines removed."""
    cleaned_df = remove_boilerplate(load_table(spark, data_dir, "documents"))
    return cleaned_df.select("doc_id", "text", "lines_removed")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenizer_path = tokenizer_path or resolve_tokenizer_path(WORD_TOKENIZER)
    docs = load_table(spark, data_dir, "documents")
    return bpe.encode_documents(docs, tokenizer_path, decode=True).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and its highest-coverage benchmark item."""
    docs, benchmark = (
        load_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    flagged_df = flag_contaminated(docs, benchmark)
    n_tiles = F.array_size("tiles").alias("n_tiles")
    return flagged_df.select(
        "doc_id", "contaminated", "n_items", "item_id", "coverage", n_tiles
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, length and checksum."""
    path = path or f"{create_scratch_folder(spark, 'tokens')}/corpus"
    docs = load_table(spark, data_dir, "documents")
    tokenizer_path = tokenizer_path or resolve_tokenizer_path(BYTE_TOKENIZER)
    token_files.write_token_files(docs, path, tokenizer_path, end_id=0)
    tokens_df = token_files.read_token_files(spark, path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % _FOLDS == 0
