"""Apply a BPE tokenizer word by word, so repeated words do not need to be re-encoded.

A word is the span between two boundaries where the tokenizer would split anyway, including leading
whitespace. Normalization, further splitting and merging are delegated to the ``tokenizers``
library, so concatenating the per-word token IDs gives exactly the IDs of the full text.
"""

import os
import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ledgerlex.llm.columnar import (
    binary_array,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
)

_OTHER, _SPACE, _LETTER, _STOP = range(4)
_BYTE_CLASSES = np.full(256, _OTHER, np.uint8)
_BYTE_CLASSES[list(string.whitespace.encode())] = _SPACE
_BYTE_CLASSES[list(string.ascii_letters.encode())] = _LETTER
# Punctuation that neither starts a contraction nor occurs inside a special token.
_BYTE_CLASSES[list(b'!"#$%&()*,.:;?')] = _STOP

# The tokenizers library is a third faster when its working set fits in the CPU cache.
_WORDS_PER_CALL = 256
_PROBE_TEXT = "It's  a café, isn't it?\n\n\tYes: 12.5%  (of all)! "


def resolve_tokenizer_path(filename: str) -> str:
    """Return the path of ``filename`` under the directory set by the ``TOKENIZER_DIR`` env var."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer file with truncation and padding disabled.

    Raises ``ValueError`` if the tokenizer merges across whitespace or adds a prefix to each text.
    """
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probe_text = _PROBE_TEXT.join(["", *added_tokens, " end"])
    words, _ = split_words(pa.array([probe_text]))
    per_word_ids = encode_words(tokenizer, words.to_pylist()).flatten().to_pylist()
    if per_word_ids != tokenizer.encode(probe_text, add_special_tokens=False).ids:
        raise ValueError(f"The tokenizer in {path} cannot be applied word by word")
    return tokenizer


def broadcast_tokenizer(spark: SparkSession, tokenizer: Tokenizer) -> Broadcast:
    """Broadcast a tokenizer so executors parse it only once and need no access to its file."""
    return spark.sparkContext.broadcast(tokenizer)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat binary array of words and each text's offset into it.

    A word starts where ASCII whitespace follows a visible character, or where punctuation follows
    a Latin letter. Ambiguous boundaries are skipped, which is safe as it only makes a word longer.
    """
    data, offsets = flatten_bytes(texts)
    byte_classes = _BYTE_CLASSES.take(data)
    candidates = np.flatnonzero((byte_classes == _SPACE) | (byte_classes == _STOP))
    prev1, prev2, prev3 = (
        data.take(candidates - lag, mode="clip") for lag in (1, 2, 3)
    )
    # In UTF-8, non-ASCII whitespace is C2 xx, or E1, E2 or E3 followed by two more bytes.
    maybe_space = (
        (prev1 <= 0x20) | (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    # C3 xx is a letter, except for the multiplication and division signs.
    is_letter = (_BYTE_CLASSES.take(prev1) == _LETTER) | (
        (prev2 == 0xC3) & (prev1 | 0x20 != 0xB7)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = np.where(
        byte_classes[candidates] == _SPACE, ~maybe_space, is_letter
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def encode_words(tokenizer: Tokenizer, words: Sequence[bytes]) -> pa.Array:
    """Return the token IDs of each word as an Arrow list array."""
    ids, lengths = [], np.zeros(len(words), np.int64)
    for start in range(0, len(words), _WORDS_PER_CALL):
        batch = [
            word.decode(errors="replace")
            for word in words[start : start + _WORDS_PER_CALL]
        ]
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids += encoding.ids
        np.add.at(lengths, start + np.array(encoding.word_ids, np.int64), 1)
    return list_array(np.array(ids, np.int32), lengths_to_offsets(lengths))
