"""Subword encoding with a WordPiece vocabulary ``(piece_id, piece)``, plus batching and padding."""

import unicodedata
from collections.abc import Iterator, Mapping
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlex.operators.lookup import BROADCAST_LIMIT_SETTING, fits_broadcast
from ledgerlex.operators.ranking import number_rows

MAX_LENGTH = 512
BATCH_SIZE = 8
MAX_WORD_LENGTH = 100
PAD = "[PAD]"
UNKNOWN = "[UNK]"
START = "[CLS]"
END = "[SEP]"

_REMEMBERED_WORDS = 200_000


class WordPieceEncoder:
    """Encodes the ``cleaned_text`` column without a shuffle.

    The vocabulary is broadcast because it is fixed by the model and does not grow with the corpus.
    """

    def __init__(self, vocabulary: DataFrame):
        pieces = vocabulary.select("piece", "piece_id")
        if not fits_broadcast(pieces):
            raise ValueError(
                f"Raise {BROADCAST_LIMIT_SETTING} to fit the subword vocabulary."
            )
        self.piece_ids: dict[str, int] = dict(pieces.collect())
        if missing := {PAD, UNKNOWN, START, END} - self.piece_ids.keys():
            raise ValueError(
                f"The subword vocabulary lacks {', '.join(sorted(missing))}."
            )

    def encode(self, cleaned: DataFrame, max_length: int = MAX_LENGTH) -> DataFrame:
        """Replace ``cleaned_text`` with unpadded ``input_ids`` and an ``attention_mask`` of ones.

        Sequences are truncated to ``max_length`` ids, including the start and end tokens.
        """
        broadcast_ids = cleaned.sparkSession.sparkContext.broadcast(self.piece_ids)

        @F.arrow_udf("array<bigint>")
        def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode_cached = lru_cache(_REMEMBERED_WORDS)(
                lambda word: _encode_word(word, broadcast_ids.value)
            )
            for texts in batches:
                words = pc.split_pattern(texts.fill_null(""), " ")
                distinct = words.flatten().dictionary_encode()
                ids = pa.array(
                    map(encode_cached, distinct.dictionary.to_pylist()),
                    pa.list_(pa.int64()),
                )
                ids_by_word = ids.take(distinct.indices)
                yield pa.ListArray.from_arrays(
                    ids_by_word.offsets.take(words.offsets), ids_by_word.values
                )

        start, end = (
            F.array(F.lit(self.piece_ids[name]).cast("bigint")) for name in (START, END)
        )
        input_ids = F.concat(start, F.slice("_pieces", 1, max_length - 2), end)
        return (
            cleaned.withColumn("_pieces", encode_texts("cleaned_text"))
            .withColumn("input_ids", input_ids)
            .withColumn("attention_mask", F.array_repeat(F.lit(1), F.size("input_ids")))
            .drop("cleaned_text", "_pieces")
        )

    def pad_batches(self, encoded: DataFrame, by: str) -> DataFrame:
        """Right-pad ids and masks to the longest sequence in each ``(by, batch_no)`` group."""
        length = F.size("input_ids")
        pad_length = F.max(length).over(Window.partitionBy(by, "batch_no")) - length
        pad_id = F.lit(self.piece_ids[PAD]).cast("bigint")
        pad_values = {"input_ids": pad_id, "attention_mask": F.lit(0)}
        padded = {
            name: F.concat(name, F.array_repeat(pad_value, F.col("_missing")))
            for name, pad_value in pad_values.items()
        }
        return (
            encoded.withColumn("_missing", pad_length)
            .withColumns(padded)
            .drop("_missing")
        )


def assign_batches(
    df: DataFrame, by: str, key: str, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Add a zero-based ``batch_no`` that splits each group into batches in ``key`` order."""
    numbered = number_rows(df, [by], [F.asc(key)], "batch_no")
    return numbered.withColumn(
        "batch_no", F.floor((F.col("batch_no") - 1) / batch_size)
    )


def _encode_word(word: str, piece_ids: Mapping[str, int]) -> list[int]:
    """Strip accents and encode by greedy longest-prefix match, falling back to one unknown id."""
    decomposed = unicodedata.normalize("NFD", word)
    remaining = "".join(
        char for char in decomposed if unicodedata.category(char) != "Mn"
    )
    if len(remaining) > MAX_WORD_LENGTH:
        return [piece_ids[UNKNOWN]]
    ids = []
    while remaining:
        prefix = "##" if ids else ""
        end = next(
            (
                n
                for n in range(len(remaining), 0, -1)
                if prefix + remaining[:n] in piece_ids
            ),
            0,
        )
        if not end:
            return [piece_ids[UNKNOWN]]
        ids.append(piece_ids[prefix + remaining[:end]])
        remaining = remaining[end:]
    return ids
