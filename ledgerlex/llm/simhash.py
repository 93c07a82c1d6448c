"""Near-duplicate detection with SimHash (Charikar 2002; Manku et al. 2007).

Texts are ASCII-lowercased and split on ASCII whitespace. Each shingle (a space-joined word n-gram)
is hashed with XXH64, and a fingerprint bit is set if it is set in more than half of those hashes.
A text with fewer words than a shingle is treated as one shingle. Null, empty and blank texts have
fingerprint zero, which is matched like any other. See ``documents`` for other edge cases.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerlex.llm.columnar import map_slices
from ledgerlex.llm.components import find_connected_components
from ledgerlex.llm.documents import (
    NULL_ID,
    document_key,
    select_keyed_texts,
    unique_column_name,
)
from ledgerlex.llm.pigeonring import MAX_BUCKET_SIZE, find_spanning_edges
from ledgerlex.operators.lookup import (
    Lookup,
    broadcast_if_small,
    fits_broadcast,
    lookup_join,
)
from ledgerlex.operators.ranking import top_per_group
from ledgerlex.sources.scratch import stage_and_release_shuffles

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42
_SHINGLES_PER_BATCH = 2**16 - 1


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash fingerprint of the full text as a bigint."""
    return map_slices(
        text,
        lambda: partial(_compute_fingerprints, shingle_words=shingle_words),
        "bigint",
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``.
    ``component_id`` is the smallest id in the connected component, and is null only if all its ids
    are null. ``max_bucket_size`` limits the work per task and does not affect the result.
    """
    return _assign_representatives(
        docs, shingle_words, max_distance, max_bucket_size
    ).select(
        F.nullif("document.id", F.lit(NULL_ID)).alias("doc_id"),
        "fingerprint",
        F.nullif("leader.id", F.lit(NULL_ID)).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with the smallest id, per group from ``find_near_duplicate_groups``."""
    groups_df = _assign_representatives(
        docs, shingle_words, max_distance, MAX_BUCKET_SIZE
    )
    is_representative = (F.col("document") == F.col("leader")).alias("leads")
    key_col = unique_column_name(docs, "document")
    rank_col = unique_column_name(docs, "place")
    counts_df = groups_df.groupBy(
        F.col("document").alias(key_col), is_representative
    ).count()
    duplicates_df = stage_and_release_shuffles(
        counts_df.filter(~F.col("leads") | (F.col("count") > 1))
    )

    keyed_df = docs.withColumn(key_col, document_key())
    unique_df = keyed_df.join(
        broadcast_if_small(duplicates_df.select(key_col)), key_col, "left_anti"
    )
    tied_df = keyed_df.join(
        broadcast_if_small(duplicates_df.filter("leads").select(key_col)),
        key_col,
        "left_semi",
    )
    deduped_df = top_per_group(
        tied_df, [key_col], [F.struct(docs["*"]).cast("string")], 1, rank_col
    )
    return unique_df.drop(key_col).union(deduped_df.drop(key_col, rank_col))


def _assign_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return each row's ``document``, ``fingerprint`` and ``leader`` (its group's minimum key)."""
    fingerprint = simhash(F.col("text"), shingle_words).alias("fingerprint")
    fingerprints_df = stage_and_release_shuffles(
        select_keyed_texts(docs).select("document", fingerprint)
    )

    # Deduplicate by fingerprint so that exact duplicates enter the search as a single row.
    distinct_df = stage_and_release_shuffles(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min("document").alias("first"), F.count("*").alias("n")
        )
    )
    edges_df = find_spanning_edges(
        distinct_df.select("fingerprint"), max_distance, max_bucket_size
    )
    members_df = stage_and_release_shuffles(
        distinct_df.join(
            find_connected_components(edges_df).toDF("fingerprint", "root"),
            "fingerprint",
            "left",
        )
        .filter(F.col("root").isNotNull() | (F.col("n") > 1))
        .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    )
    representatives_df = members_df.groupBy("root").agg(F.min("first").alias("leader"))
    mapping_df = Lookup(
        representatives_df, ["root"], is_small=fits_broadcast(members_df)
    ).join(members_df)
    mapping_df = stage_and_release_shuffles(mapping_df.select("fingerprint", "leader"))
    joined_df = lookup_join(fingerprints_df, mapping_df, ["fingerprint"])
    return joined_df.withColumn("leader", F.coalesce("leader", "document"))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    packed = b"".join(
        _compute_fingerprint(text or b"", shingle_words) for text in raw_texts
    )
    return pa.array(np.frombuffer(packed, "<i8"))


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()
