"""Corpus queries expressible in DuckDB SQL, run against views named after the input tables."""

_SPACES = r"\t-\r\x{85}\p{Z}"


def _regex_tokens_sql(table: str, key: str, pattern: str) -> str:
    return f"""
    SELECT {key}, CAST(generate_subscripts(tokens, 1) - 1 AS INTEGER) AS tok_idx,
           unnest(tokens) AS token
    FROM (SELECT {key}, regexp_extract_all(text, '{pattern}') AS tokens FROM {table})
    """


WHITESPACE_TOKENS = _regex_tokens_sql("documents", "doc_id", f"[^{_SPACES}]+")

WORDPUNCT_TOKENS = _regex_tokens_sql(
    "speeches", "speech_id", rf"[\pL\pN_]+|[^\pL\pN_{_SPACES}]+"
)

_TOKENS = """
SELECT sentence_id, split, CAST(generate_subscripts(tokens, 1) - 1 AS INTEGER) AS tok_idx,
       unnest(tokens, recursive := true)
FROM tagged_sentences
"""

FIT_TAG_TABLES = f"""
WITH train AS (
    SELECT * FROM ({_TOKENS}) WHERE split = 'train' AND word IS NOT NULL AND tag IS NOT NULL
)
SELECT kind, entry, first(tag ORDER BY n DESC, tag) AS tag, max(n) AS n_tag,
       CAST(sum(n) AS BIGINT) AS n
FROM (
    SELECT 'word' AS kind, word AS entry, tag, count(*) AS n FROM train GROUP BY ALL
    UNION ALL
    SELECT 'suffix', right(word, 3), tag, count(*) FROM train WHERE length(word) > 3 GROUP BY ALL
)
GROUP BY kind, entry
"""

LOOKUP_TAGGER_CONFUSION = rf"""
WITH entries AS ({FIT_TAG_TABLES})
SELECT test.tag AS true_tag,
       coalesce(by_word.tag,
                CASE WHEN regexp_matches(word, '^[0-9]') THEN 'CD'
                     WHEN regexp_matches(word, '^\p{{Lu}}') THEN 'NNP' END,
                by_suffix.tag, 'NN') AS predicted_tag,
       count(*) AS n, count(*) FILTER (by_word.tag IS NULL) AS n_unseen
FROM (SELECT *, CASE WHEN length(word) > 3 THEN right(word, 3) END AS suffix FROM ({_TOKENS})) test
LEFT JOIN entries by_word ON by_word.kind = 'word' AND by_word.entry = word
LEFT JOIN entries by_suffix ON by_suffix.kind = 'suffix' AND by_suffix.entry = test.suffix
WHERE split = 'test' AND word IS NOT NULL AND test.tag IS NOT NULL
GROUP BY ALL
"""

ANNOTATED_ENTITY_SPANS = f"""
WITH inside AS (
    SELECT *, entity[3:] AS kind,
           coalesce(entity LIKE 'I-%' AND lag(entity[3:]) OVER in_order = entity[3:]
                    AND lag(tok_idx) OVER in_order = tok_idx - 1, false) AS continues
    FROM ({_TOKENS})
    WHERE word IS NOT NULL AND (entity LIKE 'B-_%' OR entity LIKE 'I-_%')
    WINDOW in_order AS (PARTITION BY sentence_id ORDER BY tok_idx)
)
SELECT sentence_id, split, min(tok_idx) AS start_tok, max(tok_idx) AS end_tok,
       string_agg(word, ' ' ORDER BY tok_idx) AS entity, kind
FROM (
    SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY sentence_id ORDER BY tok_idx)
                  AS span_no
    FROM inside
)
GROUP BY sentence_id, split, span_no, kind
"""
