"""Store a tokenized corpus as a single Huffman-encoded stream of token IDs, ordered by ``doc_id``.

A token directory contains two Parquet tables, so writes use Spark's commit protocol and the data
can be read from any storage backend:

``code``
    ``token_id``, ``count`` and ``bits`` (the canonical code length). This table is written last.
``stream``
    One partition per document range and one row per segment of complete documents: ``start``, the
    global token offset; ``doc_ids`` and their ``lengths`` in tokens; the encoded ``bits``; and
    ``checkpoints``, the bit offset of every ``block_ids``-th token, where decoding can start.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlex.llm import columnar
from ledgerlex.llm.huffman import MAX_CODE_BITS, CanonicalCode, compute_code_lengths
from ledgerlex.llm.tokenizer import (
    encode_words,
    load_tokenizer,
    broadcast_tokenizer,
    split_words,
)
from ledgerlex.sources.scratch import stage_and_release_shuffles

BLOCK_IDS = 512

_SEGMENT_TEXT_BYTES = 1 << 21
_REMEMBERED_WORDS = 1 << 19
_DOCUMENTS = "doc_ids array<bigint>, lengths array<bigint>"
_PLAIN = f"part bigint, start bigint, n_ids bigint, {_DOCUMENTS}, ids binary"
_STREAM = (
    f"part bigint, start bigint, n_ids bigint, {_DOCUMENTS}, "
    "block_ids bigint, checkpoints array<bigint>, bits binary"
)
_CODE = "token_id bigint, count bigint, bits int"


def write_token_files(
    docs_df: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    max_code_bits: int = MAX_CODE_BITS,
    block_ids: int = BLOCK_IDS,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id`` and write the IDs to a new directory.

    The Huffman code is built from corpus-wide token counts. All rows are written, including
    duplicates, and a null or empty text produces only ``end_id``. Rows are sorted by ``doc_id``
    (nulls last), then by text. Other columns are ignored. Empty input produces a directory with no
    documents.
    """
    if end_id < 0 or block_ids < 1:
        raise ValueError("end_id must not be negative, and a block needs an id")
    spark = docs_df.sparkSession
    tokenizer = load_tokenizer(tokenizer_path)
    n_ids = max(end_id, *tokenizer.get_vocab().values()) + 1
    id_type = np.min_scalar_type(n_ids)

    id_order = F.asc_nulls_last("doc_id")
    texts_df = docs_df.select(F.col("doc_id").cast("bigint"), "text")
    tokenize = partial(
        _tokenize,
        tokenizer=broadcast_tokenizer(spark, tokenizer),
        end_id=end_id,
        id_type=id_type,
    )
    sorted_df = texts_df.repartitionByRange(id_order).sortWithinPartitions(
        id_order, "text"
    )
    segments_df = stage_and_release_shuffles(sorted_df.mapInArrow(tokenize, _PLAIN))

    # The driver collects only one row per token ID or per shuffle partition.
    count_ids = partial(_count_ids, n_ids=n_ids, id_type=id_type)
    id_counts = segments_df.select("ids").mapInArrow(
        count_ids, "token_id bigint, count bigint"
    )
    id_counts = (
        id_counts.groupBy("token_id").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(n_ids, np.int64)
    counts[id_counts["token_id"].to_numpy()] = id_counts["count"].to_numpy()
    lengths = compute_code_lengths(counts, max_code_bits)
    sizes = dict(sorted(segments_df.groupBy("part").agg(F.sum("n_ids")).collect()))
    part_starts = dict(
        zip(sizes, columnar.lengths_to_offsets(list(sizes.values())).tolist())
    )

    compress = partial(
        _compress, lengths=lengths, part_starts=part_starts, block_ids=block_ids
    )
    stream_df = segments_df.mapInArrow(compress, _STREAM).sortWithinPartitions(
        "part", "start"
    )
    stream_df.write.partitionBy("part").parquet(f"{path}/stream")
    codebook = id_counts.append_column(
        "bits", pa.array(lengths[id_counts["token_id"]], pa.int32())
    )
    spark.createDataFrame(codebook, _CODE).coalesce(1).write.parquet(f"{path}/code")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a token directory as one ``(doc_id, start, n_tokens, ids)`` row per document.

    ``start`` is the document's global token offset. ``ids`` includes the end-of-document ID and is
    packed as little-endian unsigned 32-bit integers, ready for ``numpy.frombuffer``.
    """
    code_lengths = _read_code_lengths(spark, path)

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = CanonicalCode(code_lengths)
        for segment in _rows(batches):
            offsets = columnar.lengths_to_offsets(segment["lengths"])
            ids = _decode_range(code, segment, 0, segment["n_ids"]).astype(
                "<u4", copy=False
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(segment["doc_ids"], pa.int64()),
                    "start": segment["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": columnar.binary_array(ids, 4 * offsets),
                }
            )

    df = spark.read.schema(_STREAM).parquet(f"{path}/stream")
    return df.mapInArrow(
        decompress, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def read_token_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Read the tokens at positions ``[start, end)`` as rows of ``start`` and an ``ids`` array.

    Only the blocks that overlap the range are decoded.
    """
    code_lengths = _read_code_lengths(spark, path)

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = CanonicalCode(code_lengths)
        for segment in _rows(batches):
            lower, upper = np.clip(
                np.array([start, end]) - segment["start"], 0, segment["n_ids"]
            )
            ids = _decode_range(code, segment, lower, upper).astype(np.int32)
            yield pa.record_batch({"start": [segment["start"] + lower], "ids": [ids]})

    df = spark.read.schema(_STREAM).parquet(f"{path}/stream")
    overlaps = (
        (F.col("start") < end)
        & (F.col("start") + F.col("n_ids") > start)
        & (start < end)
    )
    return df.filter(overlaps).mapInArrow(decompress, "start bigint, ids array<int>")


class _CachingEncoder:
    """Text encoder with a bounded cache of token IDs for previously seen words."""

    def __init__(self, tokenizer: Tokenizer, id_type: np.dtype):
        self._tokenizer = tokenizer
        self._id_type = id_type
        self._words = self._ids = pa.array([], pa.binary())

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token IDs and each text's offset into it."""
        words, offsets = split_words(texts)
        # Dictionary indices follow order of first appearance, so cached words keep their indices.
        dict_encoded = pc.dictionary_encode(pa.concat_arrays([self._words, words]))
        new_words = dict_encoded.dictionary[len(self._words) :].to_pylist()
        new_ids, id_offsets = columnar.flatten_lists(
            encode_words(self._tokenizer, new_words)
        )
        width = self._id_type.itemsize
        packed = columnar.binary_array(
            new_ids.to_numpy().astype(self._id_type), width * id_offsets
        )
        dictionary_ids = pa.concat_arrays([self._ids, packed])
        ids_per_word = dictionary_ids.take(dict_encoded.indices[len(self._words) :])
        data, word_offsets = columnar.flatten_bytes(ids_per_word)
        self._words = dict_encoded.dictionary[:_REMEMBERED_WORDS]
        self._ids = dictionary_ids[:_REMEMBERED_WORDS]
        return data.view(self._id_type), word_offsets[offsets] // width


def _tokenize(
    batches: Iterator[pa.RecordBatch],
    tokenizer: Broadcast,
    end_id: int,
    id_type: np.dtype,
) -> Iterator[pa.RecordBatch]:
    """Yield segments of uncompressed token IDs, with ``start`` relative to the partition."""
    encode = _CachingEncoder(tokenizer.value, id_type)
    start = 0
    for batch in columnar.slice_batches(batches, "text", _SEGMENT_TEXT_BYTES):
        ids, offsets = encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        yield pa.record_batch(
            {
                "part": [TaskContext.get().partitionId()],
                "start": [start],
                "n_ids": [len(ids)],
                "doc_ids": columnar.list_array(
                    batch["doc_id"], np.array([0, len(batch)])
                ),
                "lengths": [np.diff(offsets) + 1],
                "ids": [ids.tobytes()],
            }
        )
        start += len(ids)


def _count_ids(
    batches: Iterator[pa.RecordBatch], n_ids: int, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(n_ids, np.int64)
    for segment in _rows(batches):
        counts += np.bincount(np.frombuffer(segment["ids"], id_type), minlength=n_ids)
    yield pa.record_batch(
        {"token_id": np.flatnonzero(counts), "count": counts[counts > 0]}
    )


def _compress(
    batches: Iterator[pa.RecordBatch],
    lengths: np.ndarray,
    part_starts: dict[int, int],
    block_ids: int,
) -> Iterator[pa.RecordBatch]:
    code = CanonicalCode(lengths)
    id_type = np.min_scalar_type(len(lengths))
    for segment in _rows(batches):
        bits, checkpoints = code.encode(
            np.frombuffer(segment["ids"], id_type), block_ids
        )
        yield pa.record_batch(
            {
                "part": [segment["part"]],
                "start": [part_starts[segment["part"]] + segment["start"]],
                "n_ids": [segment["n_ids"]],
                "doc_ids": pa.array([segment["doc_ids"]], pa.list_(pa.int64())),
                "lengths": [segment["lengths"]],
                "block_ids": [block_ids],
                "checkpoints": [checkpoints],
                "bits": [bits],
            }
        )


def _decode_range(
    code: CanonicalCode, segment: dict, start: int, end: int
) -> np.ndarray:
    block_size = segment["block_ids"]
    first_block, offset = divmod(start, block_size)
    checkpoints = np.array(segment["checkpoints"][first_block : -(-end // block_size)])
    return code.decode(segment["bits"], checkpoints, block_size, offset + end - start)[
        offset:
    ]


def _read_code_lengths(spark: SparkSession, path: str) -> np.ndarray:
    codebook = spark.read.schema(_CODE).parquet(f"{path}/code").toArrow()
    ids = codebook["token_id"].to_numpy()
    lengths = np.zeros(ids.max(initial=0) + 1, np.uint8)
    lengths[ids] = codebook["bits"].to_numpy()
    return lengths


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield segments one at a time to limit memory use, since each is about 1 MB."""
    for batch in batches:
        for row_idx in range(len(batch)):
            yield batch.slice(row_idx, 1).to_pylist()[0]
