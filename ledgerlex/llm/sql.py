"""DuckDB SQL equivalents of this package's queries, used to cross-check results."""

TEXTS_WITHOUT_BOILERPLATE = """
WITH lines AS (
    SELECT doc_id, source, line, line_no,
           trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents)
    )
), boilerplate AS (
    SELECT content FROM lines WHERE content <> ''
    GROUP BY content HAVING count(DISTINCT source) >= 10
), cleaned AS (
    SELECT doc_id, count(boilerplate.content) AS lines_removed,
           string_agg(line, chr(10) ORDER BY line_no) FILTER (boilerplate.content IS NULL) AS rest
    FROM lines LEFT JOIN boilerplate ON lines.content = boilerplate.content
    GROUP BY doc_id
)
SELECT doc_id, CASE WHEN text IS NOT NULL THEN coalesce(rest, '') END AS text,
       coalesce(lines_removed, 0)::INTEGER AS lines_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
"""
