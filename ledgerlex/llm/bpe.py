"""BPE encoding via a lookup table of distinct words, and decoding via the tokenizer's vocabulary.

Each distinct word is encoded once, and its token ids are joined back to every occurrence. The most
frequent words, which would be hot keys in a shuffle, are broadcast and joined map-side. The rest
are too rare to cause partition skew and use a shuffle join, so the number of distinct words in the
corpus is not limited.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import decoders

from ledgerlex.llm import columnar
from ledgerlex.llm.documents import annotate, select_keyed_texts, unique_column_name
from ledgerlex.llm.tokenizer import (
    encode_words,
    load_tokenizer,
    broadcast_tokenizer,
    split_words,
)
from ledgerlex.sources.scratch import stage_and_release_shuffles

FREQUENT_WORDS = 1 << 19

# Longer words count as multiple entries, so the broadcast is also bounded in bytes.
_FREQUENT_WORD_BYTES = 32
_TEXT_BYTES_AT_ONCE = 1 << 21
_WORD_BYTES_AT_ONCE = 1 << 16
_COUNTED_BYTES_AT_ONCE = 1 << 20
_WORDS_COUNTED_AT_ONCE = 1 << 19
_WORDS_JOINED_AT_ONCE = 1 << 18
_COUNTS_SENT_AT_ONCE = 1 << 15


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    decode: bool = False,
    frequent_words: int = FREQUENT_WORDS,
) -> DataFrame:
    """Add an ``ids`` column with the token ids of the full text, without adding special tokens.

    Null or empty text yields no ids. If ``decode`` is set, the output of ``decode_documents`` is
    also added, in the same Python worker. ``frequent_words`` caps the number of broadcast words and
    does not affect the result. See ``documents`` for other edge cases.
    """
    spark = docs.sparkSession
    texts = select_keyed_texts(docs)
    word_table = stage_and_release_shuffles(build_word_table(texts, tokenizer_path))
    is_frequent = _build_frequency_filter(word_table, frequent_words)
    frequent_table = (
        word_table.filter(is_frequent).toArrow().sort_by([("n", "descending")])
    )
    broadcast_words, broadcast_ids = (
        spark.sparkContext.broadcast(frequent_table[name].combine_chunks())
        for name in ("word", "ids")
    )

    rare_words = texts.mapInArrow(
        partial(_extract_rare_words, frequent_words=broadcast_words),
        "document struct<id: bigint, variant: int>, position bigint, word binary",
    )
    ids_by_position = F.sort_array(F.collect_set(F.struct("position", "ids")))
    rare_ids = stage_and_release_shuffles(
        rare_words.join(
            word_table.filter(~is_frequent).select("word", "ids").hint("merge"), "word"
        )
        .repartition("document")
        .groupBy("document")
        .agg(ids_by_position["ids"].alias("ids"))
    )
    decode_ids = _build_piece_decoder(spark, tokenizer_path) if decode else None

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def assemble_ids(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for encoded_texts, batch_rare_ids in columnar.release_memory_after(batches):
            n_words = encoded_texts.field("n_words").to_numpy()
            for rows in columnar.slice_by_size(n_words, _WORDS_JOINED_AT_ONCE):
                ids = _assemble_token_ids(
                    encoded_texts[rows], batch_rare_ids[rows], broadcast_ids.value
                )
                decoded = decode_ids(ids) if decode else pa.nulls(len(ids), pa.string())
                yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])

    def build_output_columns(annotation: Column) -> dict[str, Column]:
        result = assemble_ids(F.col(indices_column), annotation["ids"])
        return {
            name: result[name] for name in (["ids", "decoded"] if decode else ["ids"])
        }

    # Dictionary-encode frequent words to reduce shuffle size when joining with the rare word ids.
    indices_column = unique_column_name(docs, "numbers")
    word_indices = columnar.map_slices(
        F.col("text"),
        lambda: partial(_dictionary_encode_words, frequent_words=broadcast_words.value),
        "struct<n_words: bigint, packed: binary>",
        _TEXT_BYTES_AT_ONCE,
    )
    return annotate(
        docs.withColumn(indices_column, word_indices), rare_ids, build_output_columns
    ).drop(indices_column)


def decode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from ``ids``, including special tokens.

    Ids are looked up in a broadcast copy of the tokenizer's vocabulary, which avoids a shuffle.
    Null and unknown ids are skipped, and a null list decodes to an empty string.
    """
    decode_ids = _build_piece_decoder(docs.sparkSession, tokenizer_path)
    decoded = columnar.map_slices(F.col("ids"), lambda: decode_ids, "string")
    return docs.withColumn("decoded", decoded)


def build_word_table(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each distinct ``word`` as bytes, with its frequency ``n`` and token ``ids``."""
    tokenizer = broadcast_tokenizer(docs.sparkSession, load_tokenizer(tokenizer_path))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in columnar.slice_batches(batches, "word", _WORD_BYTES_AT_ONCE):
            yield batch.append_column(
                "ids", encode_words(tokenizer.value, batch["word"].tolist())
            )

    partial_counts = docs.select("text").mapInArrow(
        _count_words, "word binary, n bigint"
    )
    word_counts = partial_counts.groupBy("word").agg(F.sum("n").alias("n"))
    return word_counts.mapInArrow(
        encode_batches, "word binary, n bigint, ids array<int>"
    )


def _build_frequency_filter(word_table: DataFrame, max_words: int) -> Column:
    """Build a predicate that selects up to ``max_words`` of the most frequent words."""
    weight = F.ceil(F.octet_length("word") / _FREQUENT_WORD_BYTES)
    # Bucket frequency per unit of size in log2 steps of 0.25, which gives fewer than 400 buckets.
    bucket = F.floor(4 * F.log2(F.col("n") / weight))
    histogram = sorted(
        word_table.groupBy(bucket).agg(F.sum(weight)).collect(), reverse=True
    )
    n_buckets = np.searchsorted(
        np.cumsum([size for _, size in histogram]), max_words, "right"
    )
    return bucket >= histogram[n_buckets - 1][0] if n_buckets else F.lit(False)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts in bounded memory, flushing the rarer half when the buffer fills."""
    buffer = []
    for batch in columnar.slice_batches(batches, "text", _COUNTED_BYTES_AT_ONCE):
        words, _ = split_words(batch["text"])
        buffer.append(pa.table(pc.value_counts(words).flatten(), ["word", "n"]))
        if sum(map(len, buffer)) >= _WORDS_COUNTED_AT_ONCE:
            totals = _merge_word_counts(buffer)
            is_frequent = pc.greater(totals["n"], int(np.median(totals["n"])))
            buffer = [totals.filter(is_frequent)]
            yield from totals.filter(pc.invert(is_frequent)).to_batches(
                _COUNTS_SENT_AT_ONCE
            )
    if buffer:
        yield from _merge_word_counts(buffer).to_batches(_COUNTS_SENT_AT_ONCE)


def _merge_word_counts(counts: list[pa.Table]) -> pa.Table:
    words, n = (column.combine_chunks() for column in pa.concat_tables(counts).columns)
    encoded_words = words.dictionary_encode()
    totals = np.zeros(len(encoded_words.dictionary), np.int64)
    np.add.at(totals, encoded_words.indices.to_numpy(), n.to_numpy())
    return pa.table({"word": encoded_words.dictionary, "n": totals})


def _lookup_word_indices(vocabulary: pa.Array, words: pa.Array) -> np.ndarray:
    """Return each word's vocabulary index, or -1, via a local hash join built on the smaller side."""
    encoded_words = words.dictionary_encode()
    matches = pc.index_in(vocabulary, encoded_words.dictionary)
    indices = np.full(len(encoded_words.dictionary), -1, "<i4")
    indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
        matches.is_valid()
    ).to_numpy()
    return indices[encoded_words.indices.to_numpy()]


def _extract_rare_words(
    batches: Iterator[pa.RecordBatch], frequent_words: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in columnar.slice_batches(batches, "text", _TEXT_BYTES_AT_ONCE):
        words, offsets = split_words(batch["text"])
        rare_indices = np.flatnonzero(
            _lookup_word_indices(frequent_words.value, words) < 0
        )
        row_indices = np.searchsorted(offsets, rare_indices, "right") - 1
        yield pa.record_batch(
            {
                "document": batch["document"].take(row_indices),
                "position": rare_indices - offsets[row_indices],
                "word": words.take(rare_indices),
            }
        )


def _dictionary_encode_words(texts: pa.Array, frequent_words: pa.Array) -> pa.Array:
    """Encode each text as word indices (0 for rare words), then byte-shuffle and compress them."""
    words, offsets = split_words(texts)
    index_bytes = (
        (_lookup_word_indices(frequent_words, words) + 1).view(np.uint8).reshape(-1, 4)
    )
    compress = zstandard.ZstdCompressor(level=1).compress
    packed = [
        compress(index_bytes[start:end].T.tobytes()) for start, end in pairwise(offsets)
    ]
    return pa.StructArray.from_arrays([np.diff(offsets), packed], ["n_words", "packed"])


def _assemble_token_ids(
    encoded_texts: pa.Array, rare_ids: pa.Array, frequent_ids: pa.Array
) -> pa.Array:
    """Return the token ids of each dictionary-encoded text. ``rare_ids`` must be in text order."""
    unpacked = map(
        zstandard.ZstdDecompressor().decompress,
        encoded_texts.field("packed").to_pylist(),
    )
    index_bytes = np.hstack(
        [np.frombuffer(buffer, np.uint8).reshape(4, -1) for buffer in unpacked]
    )
    indices = index_bytes.T.ravel().view("<i4") - 1
    rare_ids = rare_ids.flatten().cast(frequent_ids.type)
    indices[indices < 0] = len(frequent_ids) + np.arange(len(rare_ids))
    ids, word_offsets = columnar.flatten_lists(
        pa.concat_arrays([frequent_ids, rare_ids]).take(indices)
    )
    return columnar.list_array(
        ids, word_offsets[columnar.lengths_to_offsets(encoded_texts.field("n_words"))]
    )


def _build_piece_decoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[pa.Array], pa.Array]:
    tokenizer = load_tokenizer(tokenizer_path)
    decoder = tokenizer.decoder
    vocab_ids = range(max(tokenizer.get_vocab().values()) + 1)
    if decoder is not None and not isinstance(decoder, decoders.ByteLevel):
        raise ValueError(
            "Only tokenizers with a byte-level decoder, or with none, can be decoded"
        )
    pieces = spark.sparkContext.broadcast(
        pa.array(map(tokenizer.id_to_token, vocab_ids))
    )
    return lambda id_lists: _decode_pieces(id_lists, pieces.value, decoder)


def _decode_pieces(
    id_lists: pa.Array, pieces: pa.Array, decoder: decoders.ByteLevel | None
) -> pa.Array:
    ids, offsets = columnar.flatten_lists(id_lists)
    ids = ids.fill_null(-1).to_numpy()
    tokens = pieces.take(pa.array(ids, mask=(ids < 0) | (ids >= len(pieces))))
    if tokens.null_count:
        offsets = columnar.lengths_to_offsets(
            tokens.is_valid().to_numpy(zero_copy_only=False)
        )[offsets]
    token_lists = columnar.list_array(tokens.drop_null(), offsets)
    if decoder is None:
        return pc.binary_join(token_lists, " ")
    joined = pc.binary_join(token_lists, "").to_pylist()
    return pa.array([decoder.decode([text]) for text in joined], pa.string())
