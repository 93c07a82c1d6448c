"""Synthetic documents, edge cases every operator must handle, and reference implementations."""

import random
from collections import defaultdict
from itertools import combinations

import xxhash

from ledgerlex.sources.literals import create_small_df

# Passthrough columns whose names collide with the operators' temporary columns.
CLASHING_COLUMNS = (
    "document",
    "found",
    "row",
    "split",
    "doomed",
    "place",
    "order",
    "block",
    "a.b",
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words separated by spaces and occasional line breaks."""
    rng = random.Random(seed)
    letters = "abcdeéfghijklmnop"
    words = ("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n_words))
    return "".join(word + rng.choice(" " * 14 + "\n") for word in words).strip()


EDGE_CASE_DOCUMENTS = [
    (900, None),
    (901, ""),
    (902, " \n\t\r\n"),
    (903, "One"),
    (
        904,
        "Ünï\u0301code 🙂 漢字\u00a0\u2003 İ ẞ ΑΣ\x00 it's <|endoftext|> <|ENDOFTEXT|>",
    ),
    (905, generate_text(905, 30_000)),
    (906, "x" * 3000),
    (907, generate_text(907, 60)),
    (907, generate_text(907, 60)),
    (908, generate_text(1908, 60)),
    (908, generate_text(2908, 60)),
    (None, generate_text(909, 60)),
    (None, None),
    (-(2**62), generate_text(910, 60)),
]


def create_documents_df(spark, rows, source_fn=lambda i: None):
    """Build a DataFrame from (doc_id, text) rows, adding ``source`` and the clashing columns."""
    extra_schema = ", ".join(f"`{name}` string" for name in CLASHING_COLUMNS)
    records = [
        (doc_id, text, source_fn(i), *CLASHING_COLUMNS)
        for i, (doc_id, text) in enumerate(rows)
    ]
    return create_small_df(
        spark, records, f"doc_id bigint, text string, source string, {extra_schema}"
    )


def collect_and_check_columns(df) -> list[dict]:
    """Collect an operator's output and assert that the clashing columns are unchanged."""
    rows = df.toArrow().to_pylist()
    assert all(row[name] == name for row in rows for name in CLASHING_COLUMNS)
    return rows


def reference_simhash(text: str | None, shingle_words: int = 3) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_words + 1, 1)) if words else []
    shingles = [b" ".join(words[start : start + shingle_words]) for start in starts]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using depth-first search."""
    neighbours, component_ids = defaultdict(set), {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids


def pairs_within_hamming_distance(fingerprints, max_distance: int):
    pairs = combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]
