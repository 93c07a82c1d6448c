"""Convert texts to sequences of 64-bit word hashes and compute Karp-Rabin rolling hashes."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerlex.llm.columnar import lengths_to_offsets

# Odd multipliers: the 64-bit golden ratio constant and the SplitMix64 finalizer constants.
_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_GAP, _WORD, _SYMBOL = 0, 1, 2


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective mix to uint64 values so that all output bits are well distributed."""
    for multiplier in _MIX_MULTIPLIERS:
        hashes = (hashes ^ (hashes >> 31)) * np.uint64(multiplier)
    return hashes ^ (hashes >> 31)


class KarpRabin:
    """Computes the polynomial hash (modulo 2**64) of any slice of a sequence in constant time."""

    def __init__(self, values: np.ndarray):
        self._prefixes = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(_BASE, len(values)), out=self._prefixes[1:])
        self._unshift = _powers(pow(_BASE, -1, 2**64), len(values))

    def of_runs(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each half-open range ``[start, end)``."""
        return (self._prefixes[ends] - self._prefixes[starts]) * self._unshift[starts]

    def of_windows(self, window_size: int) -> np.ndarray:
        """Return the hash of each sliding window of ``window_size`` values, indexed by start."""
        sums = self._prefixes[window_size:] - self._prefixes[:-window_size]
        return sums * self._unshift[: len(sums)]


class WordHasher:
    """Splits texts into words (runs of Unicode letters and digits) and hashes them.

    If ``verbatim`` is true, case is preserved and each run of other visible characters also counts
    as a word. Otherwise, texts are lowercased and punctuation is ignored.
    """

    def __init__(self, verbatim: bool):
        characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
        self._verbatim = verbatim
        self._kinds = np.full(len(characters), _SYMBOL if verbatim else _GAP, np.uint8)
        self._kinds[np.strings.isspace(characters)] = _GAP
        self._kinds[np.strings.isalnum(characters)] = _WORD

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of word hashes and each text's offset into it."""
        texts = texts.fill_null("")
        strings = (texts if self._verbatim else pc.utf8_lower(texts)).to_pylist()
        code_points = np.frombuffer(
            " ".join(["", *strings, ""]).encode("utf-32-le"), np.uint32
        )
        char_classes = self._kinds.take(code_points)
        boundaries = np.flatnonzero(char_classes[1:] != char_classes[:-1]) + 1
        word_indices = np.flatnonzero(char_classes[boundaries] != _GAP)
        starts = boundaries[word_indices]
        ends = boundaries[word_indices + 1]
        text_starts = lengths_to_offsets([len(string) + 1 for string in strings])
        hashes = mix_hashes(KarpRabin(code_points).of_runs(starts, ends))
        return hashes, np.searchsorted(starts, text_starts)


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.full(n, base, np.uint64))
