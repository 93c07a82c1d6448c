"""Build Burrows-Wheeler transforms (BWTs) of string collections and merge by interleave refinement.

See Holt and McMillan (2014) for the merge, and Egidi and Manzini (2017) for computing longest
common prefixes (LCPs) and skipping resolved rows. A collection is a symbol array in which every
string is terminated by ``END_SYMBOL``. Terminators never compare equal: earlier ones sort first.
"""

from collections.abc import Sequence

import numpy as np

from ledgerlex.llm.columnar import lengths_to_offsets

END_SYMBOL = 0
ALPHABET_SIZE = 257


def to_symbols(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Convert byte strings to a symbol array, terminating each with ``END_SYMBOL``."""
    return np.insert(data.astype(np.uint16) + 1, offsets[1:], END_SYMBOL)


def transform(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's BWT (the symbol preceding each sorted suffix) and its suffix array.

    Each pass packs as many of the previous pass's ranks as fit into one integer sort key.
    """
    end_positions = np.flatnonzero(symbols == END_SYMBOL)
    ranks = symbols.astype(np.int64) + len(end_positions)
    ranks[end_positions] = np.arange(len(end_positions))
    rank_bits = (len(symbols) + ALPHABET_SIZE).bit_length()
    prefix_length = 1
    while True:
        keys = ranks.copy()
        for offset in range(
            prefix_length, prefix_length * (63 // rank_bits), prefix_length
        ):
            keys <<= rank_bits
            keys[:-offset] |= ranks[offset:]
        suffix_array = np.argsort(keys)
        keys = keys[suffix_array]
        is_new_key = keys[1:] != keys[:-1]
        if is_new_key.all():
            return symbols[suffix_array - 1], suffix_array
        ranks[suffix_array] = lengths_to_offsets(is_new_key)
        prefix_length *= 63 // rank_bits


def merge(
    transforms: Sequence[np.ndarray], rows: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the suffixes of multiple shards, ordering them by their first ``depth`` symbols.

    ``rows`` holds the ascending positions of the suffixes in the concatenated transforms. Returns
    these rows in merged order, along with the LCP length of each and its predecessor, capped at
    ``depth``. Only the transforms are read.

    The interleave starts as a single block in shard order. Pass h splits each block by the h-th
    symbol of its suffixes. Rows within a shard keep their relative order, so this only merges
    sorted runs. A boundary created in pass h marks an LCP of length h, and single-row blocks are
    resolved and skipped.
    """
    shard_starts = lengths_to_offsets([len(shard) for shard in transforms])
    # The inverse last-to-first (LF) mapping takes each suffix to the one starting a symbol later.
    inverse_lf = np.concatenate(
        [
            np.argsort(shard, kind="stable") + start
            for shard, start in zip(transforms, shard_starts)
        ]
    )
    first_symbols = np.concatenate(transforms)[inverse_lf]

    interleave = rows.copy()
    lcp = np.full(len(rows), depth)
    lcp[:1] = 0
    positions = np.arange(len(rows))
    cursors = rows
    blocks = np.zeros(len(rows), np.int64)
    for prefix_length in range(depth):
        if not len(positions):
            break
        keys = blocks + first_symbols[cursors]
        if (keys[1:] < keys[:-1]).any():
            sort_order = np.argsort(keys, kind="stable")
            keys = keys[sort_order]
            cursors = cursors[sort_order]
            interleave[positions] = interleave[positions[sort_order]]
        is_boundary = np.ones(len(positions) + 1, bool)
        is_boundary[1:-1] = (keys[1:] != keys[:-1]) | (
            keys[1:] == blocks[1:] + END_SYMBOL
        )
        lcp[positions[1:][is_boundary[1:-1] & (blocks[1:] == blocks[:-1])]] = (
            prefix_length
        )

        unresolved = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        positions = positions[unresolved]
        cursors = inverse_lf[cursors[unresolved]]
        blocks = np.cumsum(is_boundary[unresolved]) * ALPHABET_SIZE
    return interleave, lcp
