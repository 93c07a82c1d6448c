"""Learn word vectors with random indexing (Kanerva et al. 2000) and pool them per document.

Each word has a sparse index vector with a few +1 and -1 entries, derived from its hash. A word's
vector is the sum of its neighbours' index vectors across the corpus, so words with similar contexts
get similar vectors. Partial sums can be merged, so training takes one pass and one aggregation
regardless of corpus size.

Words are mapped to the rows of a fixed-size table using the hashing trick. There are no
out-of-vocabulary words, and the table is 8 MiB regardless of vocabulary size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlex.llm.columnar import list_array, offsets_to_parent_indices, slice_batches
from ledgerlex.llm.words import WordHasher

TABLE_BITS = 15
DIMENSIONS = 64
# Per-dimension mean and standard deviation, plus four length and repetition features.
POOLED_SIZE = 2 * DIMENSIONS + 4

_INDEX_SIGNS = (1, -1, 1, -1)


def fit_word_vectors(docs_df: DataFrame) -> np.ndarray:
    """Fit a table of L2-normalized word vectors on the ``text`` column. Unused rows are zero."""
    partial_df = docs_df.select("text").mapInArrow(
        _sum_context_vectors, "row bigint, sums array<bigint>"
    )
    vector_sum = F.array(
        *(F.sum(F.col("sums")[dimension]) for dimension in range(DIMENSIONS))
    )
    totals = partial_df.groupBy("row").agg(vector_sum.alias("sums")).toArrow()
    table = np.zeros((2**TABLE_BITS, DIMENSIONS))
    sums = totals["sums"].combine_chunks().flatten().to_numpy()
    table[totals["row"].to_numpy()] = sums.reshape(-1, DIMENSIONS)
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1)).astype(
        np.float32
    )


class Pooler:
    """Pools each text into ``POOLED_SIZE`` features. A text with no words gets a zero vector."""

    def __init__(self, word_vectors: np.ndarray):
        self._vectors = word_vectors
        self._hash_words = WordHasher(verbatim=True)

    def __call__(self, texts: pa.Array) -> np.ndarray:
        hashes, offsets = self._hash_words(texts)
        pooled = np.zeros((len(texts), POOLED_SIZE), np.float32)
        for row_idx in np.flatnonzero(np.diff(offsets)):
            pooled[row_idx] = self._pool(
                hashes[offsets[row_idx] : offsets[row_idx + 1]]
            )
        return pooled

    def _pool(self, hashes: np.ndarray) -> np.ndarray:
        indices, counts = np.unique(_to_row_indices(hashes), return_counts=True)
        weights = (counts / len(hashes)).astype(np.float32)
        vectors = self._vectors[indices]
        mean = weights @ vectors
        std = np.sqrt(np.maximum(weights @ vectors**2 - mean**2, 0))
        bigrams = np.sort(3 * hashes[:-1] + hashes[1:])
        repetition_rate = np.count_nonzero(bigrams[1:] == bigrams[:-1]) / len(hashes)
        stats = [
            np.log1p(len(hashes)),
            len(indices) / len(hashes),
            weights.max(),
            repetition_rate,
        ]
        return np.concatenate([mean, std, stats])


def _to_row_indices(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - TABLE_BITS)).astype(np.int32)


def _sum_context_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hash_words = WordHasher(verbatim=True)
    sums = np.zeros(2**TABLE_BITS * DIMENSIONS, np.int64)
    for batch in slice_batches(batches, "text"):
        hashes, offsets = hash_words(batch["text"])
        bigram_starts = np.flatnonzero(np.diff(offsets_to_parent_indices(offsets)) == 0)
        left = hashes[bigram_starts]
        right = hashes[bigram_starts + 1]
        for targets, contexts in ((left, right), (right, left)):
            row_starts = _to_row_indices(targets).astype(np.int64) * DIMENSIONS
            hash_bytes = contexts.view(np.uint8).reshape(-1, 8)
            for byte_idx, sign in enumerate(_INDEX_SIGNS):
                np.add.at(
                    sums,
                    row_starts + (hash_bytes[:, byte_idx] & (DIMENSIONS - 1)),
                    sign,
                )
    sums = sums.reshape(-1, DIMENSIONS)
    nonzero_rows = np.flatnonzero(sums.any(axis=1))
    vectors = list_array(
        sums[nonzero_rows].ravel(), np.arange(len(nonzero_rows) + 1) * DIMENSIONS
    )
    yield pa.record_batch({"row": nonzero_rows, "sums": vectors})
