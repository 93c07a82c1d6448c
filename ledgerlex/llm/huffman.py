"""A canonical, length-limited Huffman code for token ids."""

import numpy as np

MAX_CODE_BITS = 20

_MAX_SUPPORTED_CODE_BITS = 24


def compute_code_lengths(
    counts: np.ndarray, max_bits: int = MAX_CODE_BITS
) -> np.ndarray:
    """Return each id's optimal code length, limited to ``max_bits``, or 0 if its count is zero.

    Uses package-merge (Larmore and Hirschberg 1990). If only one id occurs, it gets a one-bit code.
    """
    ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= _MAX_SUPPORTED_CODE_BITS or len(ids) > 2**max_bits:
        raise ValueError(
            f"{len(ids)} ids cannot be given codes of at most {max_bits} bits"
        )
    ids = ids[np.argsort(counts[ids], kind="stable")]

    leaf_masks, weights = [], counts[:0]
    for _ in range(max_bits):
        packages = weights[:-1:2] + weights[1::2]
        weights = np.concatenate([counts[ids], packages])
        order = np.argsort(weights, kind="stable")
        leaf_masks.append(order < len(ids))
        weights = weights[order]

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(ids) - 2, 1)
    for is_leaf in reversed(leaf_masks):
        n_selected_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[ids[:n_selected_leaves]] += 1
        n_selected = 2 * (n_selected - n_selected_leaves)
    return lengths


class CanonicalCode:
    """Canonical Huffman codec, with codes ordered by length and then by token id.

    The bitstream is written most significant bit first and zero-padded to a multiple of 32 bits.
    """

    def __init__(self, lengths: np.ndarray):
        ids = np.flatnonzero(lengths)
        ids = ids[np.argsort(lengths[ids], kind="stable")]
        self._lengths = lengths.astype(np.uint64)
        self._table_bits = int(lengths.max(initial=1))
        # The decoding table has an entry for every value of the next ``_table_bits`` bits.
        entry_counts = np.left_shift(
            1, self._table_bits - lengths[ids].astype(np.int64)
        )
        self._table = np.repeat(ids.astype(np.uint32), entry_counts)
        # Codes are stored left-aligned in 64-bit integers.
        self._codes = np.zeros(len(lengths), np.uint64)
        self._codes[ids] = (np.cumsum(entry_counts) - entry_counts).astype(
            np.uint64
        ) << 64 - self._table_bits

    def encode(self, ids: np.ndarray, block_ids: int) -> tuple[bytes, np.ndarray]:
        """Encode one or more ids; return the bitstream and a bit offset every ``block_ids`` ids."""
        lengths = self._lengths.take(ids)
        if not lengths.all():
            raise ValueError("An id has no code")
        bit_offsets = np.cumsum(lengths) - lengths
        # A code spans at most two consecutive 32-bit words.
        word_indices = bit_offsets >> 5
        group_starts = np.concatenate(
            [[0], np.flatnonzero(word_indices[1:] != word_indices[:-1]) + 1]
        )
        word_pairs = np.bitwise_or.reduceat(
            self._codes.take(ids) >> (bit_offsets & 31), group_starts
        )
        words = np.append(word_pairs >> 32, np.uint64(0))
        words[1:] |= word_pairs & 0xFFFFFFFF
        n_words = (int(bit_offsets[-1] + lengths[-1]) + 31) // 32
        return words[:n_words].astype(">u4").tobytes(), bit_offsets[::block_ids].astype(
            np.int64
        )

    def decode(
        self, bitstream: bytes, block_offsets: np.ndarray, block_ids: int, n_ids: int
    ) -> np.ndarray:
        """Decode the first ``n_ids`` ids from the blocks that start at the given bit offsets.

        Blocks are independent, so decoding is vectorized across them, one table lookup per step.
        """
        words = np.frombuffer(bitstream + bytes(4), ">u4").astype(np.uint64)
        word_pairs = words[:-1] << 32 | words[1:]
        bit_offsets = block_offsets.astype(np.uint64)
        ids = np.empty((min(block_ids, n_ids), len(bit_offsets)), np.uint32)
        for step_ids in ids:
            # A partial last block is read past its end; the extra ids are truncated on return.
            lookahead = word_pairs.take(
                (bit_offsets >> 5).view(np.int64), mode="clip"
            ) << (bit_offsets & 31)
            self._table.take(
                (lookahead >> 64 - self._table_bits).view(np.int64),
                out=step_ids,
                mode="clip",
            )
            bit_offsets += self._lengths.take(step_ids)
        return ids.T.ravel()[:n_ids]
