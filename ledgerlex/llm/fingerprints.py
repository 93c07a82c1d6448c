"""Homomorphic multiset fingerprints of texts (Bellare and Micciancio 1997; Lewi et al. 2019).

Each paragraph is hashed to a vector of 128 lanes, and a fingerprint is the sum of those vectors
modulo 2**32. It therefore depends on paragraph counts but not their order, and it can be updated
incrementally from the changed paragraphs alone.

Each lane of a paragraph vector is 16 hash bits times 2**16, plus or minus one. Modulo 2**16, the
same sum is a random projection of the paragraph counts, which is used to estimate text similarity.

A paragraph is a non-blank line, hashed without normalization. Null, empty and blank texts have the
zero fingerprint, and a null fingerprint is treated as zero. All functions operate row by row.
"""

from collections import Counter
from hashlib import shake_128

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlex.llm.columnar import binary_array, flatten_bytes

LANES = 128
FINGERPRINT_BYTES = 4 * LANES

_PARAGRAPHS_PER_BATCH = 4096


def fingerprint_documents(docs_df: DataFrame) -> DataFrame:
    """Add or replace the binary column ``fingerprint``. Keeps all rows and does not shuffle."""
    return docs_df.withColumn("fingerprint", fingerprint(F.col("text")))


def fingerprint(text: Column) -> Column:
    """Compute the fingerprint of a full text of any length, encoded as little-endian lanes."""

    @F.arrow_udf("binary")
    def multiset_hash_udf(texts: pa.Array) -> pa.Array:
        return _pack_lanes(_compute_lane_sums(texts))

    return multiset_hash_udf(text)


def update(
    old_fingerprint: Column, inserted_text: Column, deleted_text: Column
) -> Column:
    """Incrementally update a fingerprint with inserted and deleted paragraphs.

    Deleting an absent paragraph gives it a negative count, which a later insertion cancels out.
    """

    @F.arrow_udf("binary")
    def update_udf(
        fingerprints: pa.Array, inserted: pa.Array, deleted: pa.Array
    ) -> pa.Array:
        return _pack_lanes(
            _unpack_lanes(fingerprints)
            + _compute_lane_sums(inserted)
            - _compute_lane_sums(deleted)
        )

    return update_udf(old_fingerprint, inserted_text, deleted_text)


def estimate_cosine_similarity(
    left_fingerprint: Column, right_fingerprint: Column
) -> Column:
    """Estimate the cosine similarity (0 to 1) of paragraph counts from two fingerprints.

    Equal fingerprints score exactly 1, and a zero fingerprint scores 0 against any nonzero one. The
    standard error is below 0.09.
    """

    @F.arrow_udf("double")
    def cosine_similarity_udf(left: pa.Array, right: pa.Array) -> pa.Array:
        left, right = _unpack_lanes(left), _unpack_lanes(right)
        a, b = (lanes.astype(np.int16).astype(np.float64) for lanes in (left, right))
        norms = np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))
        similarity = np.clip((a * b).sum(axis=1) / np.maximum(norms, 1), 0, 1)
        return pa.array(np.where((left == right).all(axis=1), 1.0, similarity))

    return cosine_similarity_udf(left_fingerprint, right_fingerprint)


def _compute_lane_sums(texts: pa.Array) -> np.ndarray:
    sums = np.zeros((len(texts), LANES), "<u4")
    for row_sums, text in zip(sums, texts.cast(pa.large_binary())):
        line_counts = Counter((text.as_py() or b"").split(b"\n"))
        paragraph_counts = [
            (line, count) for line, count in line_counts.items() if line.strip()
        ]
        for start in range(0, len(paragraph_counts), _PARAGRAPHS_PER_BATCH):
            paragraphs, counts = zip(
                *paragraph_counts[start : start + _PARAGRAPHS_PER_BATCH]
            )
            row_sums += np.array(counts, np.uint32) @ _vectors(paragraphs)
    return sums


def _vectors(paragraphs: tuple[bytes, ...]) -> np.ndarray:
    digests = b"".join(
        shake_128(paragraph).digest(FINGERPRINT_BYTES) for paragraph in paragraphs
    )
    bits = np.frombuffer(digests, "<u4").reshape(-1, LANES)
    return (bits & 0xFFFF0000) + (bits & 2) - 1


def _unpack_lanes(fingerprints: pa.Array) -> np.ndarray:
    data, _ = flatten_bytes(
        fingerprints.cast(pa.binary()).fill_null(bytes(FINGERPRINT_BYTES))
    )
    return data.view("<u4").reshape(len(fingerprints), LANES)


def _pack_lanes(lanes: np.ndarray) -> pa.Array:
    return binary_array(lanes.ravel(), np.arange(len(lanes) + 1) * FINGERPRINT_BYTES)
