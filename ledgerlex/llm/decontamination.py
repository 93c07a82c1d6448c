"""Detect benchmark contamination in documents using greedy string tiling (Wise 1993).

A tile is a contiguous word sequence shared by a document and a benchmark item; tiles never overlap.
Coverage is the fraction of an item's words inside tiles. Tiles can appear in any order, so an item
is detected even if its sentences were reordered, interrupted or lightly edited. Case and
punctuation are ignored.

Candidate pairs come from a join on seeds, the n-grams of the minimum tile length. Seed coverage is
an upper bound on tile coverage, so tiling only the pairs whose seed coverage meets the threshold
causes no false negatives.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerlex.llm.columnar import (
    expand_ranges,
    offsets_to_parent_indices,
    slice_batches,
)
from ledgerlex.llm.documents import annotate, select_keyed_texts, unique_column_name
from ledgerlex.llm.words import KarpRabin, WordHasher
from ledgerlex.sources.scratch import stage_and_release_shuffles

MIN_TILE_WORDS = 4
MIN_COVERAGE = 0.5
BLOCK_BYTES = 8 * 1024 * 1024

_TILE = pa.struct(
    {"doc_word": pa.int64(), "item_word": pa.int64(), "words": pa.int64()}
)
_CONTAMINATION_SCHEMA = pa.schema(
    {
        "document": pa.struct({"id": pa.int64(), "variant": pa.int32()}),
        "item_id": pa.int64(),
        "coverage": pa.float64(),
        "tiles": pa.list_(_TILE),
    }
)


def flag_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    min_coverage: float = MIN_COVERAGE,
    min_tile_words: int = MIN_TILE_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Flag each document that covers at least ``min_coverage`` of any benchmark item.

    Adds ``contaminated``, ``n_items`` (the number of matching items), and the ``item_id``,
    ``coverage`` and ``tiles`` of the item with the highest coverage, breaking ties by smallest id.
    The last three are null for a clean document. Each tile holds its word offset in the document,
    its word offset in the item, and its length.

    ``benchmark_df`` has ``item_id`` and ``text``. Items are deduplicated, and an item or document
    that is null or shorter than ``min_tile_words`` never matches. Items are broadcast in blocks of
    about ``block_bytes`` of text, and the documents are scanned once per block. See the
    ``documents`` module for other edge cases.
    """

    def build_columns(result: Column) -> dict[str, Column]:
        best_match = {
            name: result["best"][name] for name in ("item_id", "coverage", "tiles")
        }
        return {
            "contaminated": result.isNotNull(),
            "n_items": F.zeroifnull(result["n_items"]),
        } | best_match

    contamination_df = _summarize_contamination(
        docs_df, benchmark_df, min_coverage, min_tile_words, block_bytes
    )
    return annotate(docs_df, contamination_df, build_columns, sparse=True)


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    min_coverage: float = MIN_COVERAGE,
    min_tile_words: int = MIN_TILE_WORDS,
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, preserving the input columns."""
    contamination_df = _summarize_contamination(
        docs_df, benchmark_df, min_coverage, min_tile_words, BLOCK_BYTES
    ).drop("best")
    is_clean_col = unique_column_name(docs_df, "is_clean")
    flagged_df = annotate(
        docs_df,
        contamination_df,
        lambda result: {is_clean_col: result.isNull()},
        sparse=True,
    )
    return flagged_df.where(F.col(is_clean_col)).drop(is_clean_col)


def _summarize_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    min_coverage: float,
    min_tile_words: int,
    block_bytes: int,
) -> DataFrame:
    """Return each contaminated ``document`` with its ``best`` match and match count ``n_items``."""
    if not 0 < min_coverage <= 1 or min_tile_words < 1:
        raise ValueError(
            "min_coverage must be above 0 and at most 1, and a tile needs a word"
        )
    items_df = benchmark_df.select(F.col("item_id").cast("bigint"), "text").distinct()
    total_bytes = items_df.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1
    n_blocks = math.ceil(total_bytes / block_bytes)
    texts_df = select_keyed_texts(docs_df)

    def find_block_matches(block_idx: int) -> DataFrame:
        in_block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_idx
        block = items_df.where(in_block & F.col("text").isNotNull()).toArrow()
        find_matches = partial(
            _find_contamination,
            block=docs_df.sparkSession.sparkContext.broadcast(block),
            min_coverage=min_coverage,
            min_words=min_tile_words,
        )
        return texts_df.mapInArrow(
            find_matches, from_arrow_schema(_CONTAMINATION_SCHEMA)
        )

    ranked_match = F.struct(
        (-F.col("coverage")).alias("rank"), "item_id", "coverage", "tiles"
    )
    return stage_and_release_shuffles(
        reduce(DataFrame.union, map(find_block_matches, range(n_blocks)))
        .groupBy("document", "item_id")
        .agg(F.min(ranked_match).alias("best"))
        .groupBy("document")
        .agg(F.min("best").alias("best"), F.count("*").alias("n_items"))
    )


def find_greedy_tiles(
    text: np.ndarray, item: np.ndarray, min_words: int
) -> list[tuple[int, int, int]]:
    """Return the tiles of two word hash sequences as ``(text_start, item_start, length)`` tuples.

    The longest unmarked matches are marked first, with ties broken by earliest position in the item
    and then in the text. The match length is found by binary search over Karp-Rabin hashes, so
    repetitive text is no more expensive than other text.
    """
    unmarked_text = _UnmarkedWords(text)
    unmarked_item = _UnmarkedWords(item)

    def has_no_match(length: int) -> bool:
        return not np.isin(
            unmarked_item.windows(length)[1], unmarked_text.windows(length)[1]
        ).any()

    tiles, max_length = [], min(len(text), len(item))
    while n_matching_lengths := bisect_left(
        range(min_words, max_length + 1), True, key=has_no_match
    ):
        length = min_words + n_matching_lengths - 1
        text_starts, text_hashes = unmarked_text.windows(length)
        for item_start, item_hash in zip(*unmarked_item.windows(length)):
            for text_start in (
                text_starts[text_hashes == item_hash]
                if unmarked_item.is_free(item_start, length)
                else ()
            ):
                is_match = np.array_equal(
                    text[text_start : text_start + length],
                    item[item_start : item_start + length],
                )
                if is_match and unmarked_text.is_free(text_start, length):
                    unmarked_text.mark(text_start, length)
                    unmarked_item.mark(item_start, length)
                    tiles.append((int(text_start), int(item_start), length))
                    break
        max_length = min(
            length - 1, len(item) - sum(tile_length for _, _, tile_length in tiles)
        )
    return tiles


class _UnmarkedWords:
    """Tracks which words of a sequence are not yet covered by a tile."""

    def __init__(self, words: np.ndarray):
        self._hashes = KarpRabin(words)
        # Number of consecutive unmarked words starting at each position.
        self._room = np.arange(len(words), 0, -1)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        starts = np.flatnonzero(self._room >= length)
        return starts, self._hashes.of_runs(starts, starts + length)

    def is_free(self, start: int, length: int) -> bool:
        return self._room[start] >= length

    def mark(self, start: int, length: int) -> None:
        np.minimum(self._room[:start], np.arange(start, 0, -1), out=self._room[:start])
        self._room[start : start + length] = 0


class _SeedIndex:
    """Index of the seeds in a block of benchmark items, used as the build side of a hash join."""

    def __init__(self, words: np.ndarray, offsets: np.ndarray, seed_words: int):
        hashes, starts = _hash_seeds(words, offsets, seed_words)
        self._seed_words = seed_words
        self._n_words = len(words)
        self._items = offsets_to_parent_indices(offsets)
        self._item_lengths = np.diff(offsets)
        self._starts = starts[np.argsort(hashes)]
        self._hashes, self._firsts, self._counts = np.unique(
            np.sort(hashes), return_index=True, return_counts=True
        )
        # A bitmap of hash prefixes filters out most non-matching seeds before the binary search.
        self._shift = 64 - 4 - len(hashes).bit_length()
        self._maybe = np.zeros(2 ** (64 - self._shift), bool)
        self._maybe[hashes >> self._shift] = True

    def candidates(
        self, words: np.ndarray, offsets: np.ndarray, min_coverage: float
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(text_idx, item_idx)`` pairs whose seed coverage is at least ``min_coverage``."""
        hashes, starts = _hash_seeds(words, offsets, self._seed_words)
        probe_indices = np.flatnonzero(
            self._maybe[(hashes >> self._shift).view(np.int64)]
        )
        seeds = np.minimum(
            np.searchsorted(self._hashes, hashes[probe_indices]), len(self._hashes) - 1
        )
        is_match = self._hashes[seeds] == hashes[probe_indices]
        seeds = seeds[is_match]
        seed_offsets = np.searchsorted(starts[probe_indices[is_match]], offsets)
        for text_idx in np.flatnonzero(np.diff(seed_offsets)):
            matched_seeds = np.unique(
                seeds[seed_offsets[text_idx] : seed_offsets[text_idx + 1]]
            )
            positions = np.sort(
                self._starts[
                    expand_ranges(
                        self._firsts[matched_seeds], self._counts[matched_seeds]
                    )
                ]
            )
            covered_lengths = np.minimum(
                np.diff(positions, append=self._n_words), self._seed_words
            )
            item_indices, group_starts = np.unique(
                self._items[positions], return_index=True
            )
            coverage = (
                np.add.reduceat(covered_lengths, group_starts)
                / self._item_lengths[item_indices]
            )
            yield from (
                (text_idx, item_idx)
                for item_idx in item_indices[coverage >= min_coverage]
            )


def _hash_seeds(
    words: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start offset of each ``length``-word n-gram within a single text."""
    hashes = KarpRabin(words).of_windows(length)
    text_indices = offsets_to_parent_indices(offsets)
    starts = np.flatnonzero(text_indices[: len(hashes)] == text_indices[length - 1 :])
    return hashes[starts], starts


def _find_contamination(
    batches: Iterator[pa.RecordBatch],
    block: Broadcast,
    min_coverage: float,
    min_words: int,
) -> Iterator[pa.RecordBatch]:
    hash_words = WordHasher(verbatim=False)
    item_ids = block.value["item_id"].to_pylist()
    item_words, item_offsets = hash_words(block.value["text"].combine_chunks())
    seed_index = _SeedIndex(item_words, item_offsets, min_words)
    for batch in slice_batches(batches, "text"):
        words, offsets = hash_words(batch["text"])
        matches = []
        for row_idx, item_idx in seed_index.candidates(words, offsets, min_coverage):
            item = item_words[item_offsets[item_idx] : item_offsets[item_idx + 1]]
            tiles = find_greedy_tiles(
                words[offsets[row_idx] : offsets[row_idx + 1]], item, min_words
            )
            coverage = sum(length for _, _, length in tiles) / len(item)
            if coverage >= min_coverage:
                record = (
                    batch["document"][row_idx].as_py(),
                    item_ids[item_idx],
                    coverage,
                    sorted(tiles),
                )
                matches.append(dict(zip(_CONTAMINATION_SCHEMA.names, record)))
        yield pa.RecordBatch.from_pylist(matches, _CONTAMINATION_SCHEMA)
