"""DuckDB SQL for the corpus and evaluation queries, over views named after the source tables."""

REVIEW_SPLIT_SIZES = """
SELECT split, count(*) AS n_reviews,
       count(*) FILTER (text IS NULL) AS n_no_text,
       count(text) FILTER (label = 0) AS n_negative,
       count(text) FILTER (label = 1) AS n_positive,
       count(text) FILTER (label IS NULL OR label NOT IN (0, 1)) AS n_unlabelled
FROM reviews
GROUP BY split
"""

LABELLED_DOCUMENT_SPLIT = """
SELECT doc_id, text, toxic AS label,
       CASE CAST('0x' || md5('42:' || doc_id)[:8] AS BIGINT) % 10
            WHEN 0 THEN 'test' WHEN 1 THEN 'validation' ELSE 'train' END AS split
FROM documents JOIN labels USING (doc_id)
WHERE text IS NOT NULL AND toxic IN (0, 1)
"""

SAMPLE_REVIEWS = """
SELECT review_id, split,
       CAST(row_number() OVER (
           PARTITION BY split ORDER BY md5('42:' || review_id), review_id) - 1 AS INTEGER)
           AS draw_no,
       text, label
FROM reviews
QUALIFY draw_no < CASE split WHEN 'train' THEN 2000 WHEN 'test' THEN 500 END
"""

_LOG_ODDS = """
SELECT DISTINCT review_id, epoch_no,
       CASE WHEN len(logits) = 2 AND isfinite(logits[1]) AND isfinite(logits[2])
            THEN logits[2] - logits[1] END AS log_odds
FROM eval_logits
"""

DECODE_LOGITS = f"""
SELECT review_id, epoch_no, 1 / (1 + exp(log_odds)) AS p_negative,
       1 / (1 + exp(-log_odds)) AS p_positive, CAST(log_odds > 0 AS INTEGER) AS predicted,
       CASE WHEN log_odds > 0 THEN 'positive' WHEN log_odds <= 0 THEN 'negative' END AS sentiment
FROM ({_LOG_ODDS})
"""

_CASES_AND_CLASSES = f"""
WITH cases AS (
    SELECT epoch_no, label, CAST(log_odds > 0 AS INTEGER) AS predicted,
           (1 - 2 * label) * log_odds AS against
    FROM ({_LOG_ODDS}) JOIN reviews USING (review_id)
    WHERE log_odds IS NOT NULL AND label IN (0, 1)
),
counts AS (
    SELECT epoch_no, class, count(*) FILTER (label = class) AS support,
           count(*) FILTER (predicted = class) AS n_predicted,
           count(*) FILTER (label = class AND predicted = class) AS n_right
    FROM (SELECT *, unnest([0, 1]) AS class FROM cases)
    GROUP BY ALL
),
classes AS (
    SELECT *, coalesce(n_right / nullif(n_predicted, 0), 0) AS precision_score,
              coalesce(n_right / nullif(support, 0), 0) AS recall_score,
              coalesce(2 * n_right / nullif(support + n_predicted, 0), 0) AS f1_score
    FROM counts
)
"""

EPOCH_METRICS = f"""
{_CASES_AND_CLASSES}
SELECT epoch_no, n, accuracy, weighted_f1, log_loss,
       row_number() OVER (ORDER BY log_loss, epoch_no) = 1 AS is_best
FROM (
    SELECT epoch_no, count(*) AS n, avg(CAST(predicted = label AS INTEGER)) AS accuracy,
           avg(greatest(against, 0) + ln(1 + exp(-abs(against)))) AS log_loss
    FROM cases
    GROUP BY epoch_no
) JOIN (
    SELECT epoch_no, weighted_avg(f1_score, support) AS weighted_f1 FROM classes GROUP BY epoch_no
) USING (epoch_no)
"""

PER_CLASS_REPORT = f"""
{_CASES_AND_CLASSES}
SELECT * REPLACE (CAST(support AS BIGINT) AS support)
FROM (
    SELECT epoch_no, ['negative', 'positive'][class + 1] AS row_name, precision_score,
           recall_score, f1_score, support
    FROM classes
    UNION ALL
    SELECT epoch_no, 'accuracy', NULL, NULL, sum(n_right) / sum(support), sum(support)
    FROM classes GROUP BY epoch_no
    UNION ALL
    SELECT epoch_no, 'macro avg', avg(precision_score), avg(recall_score), avg(f1_score),
           sum(support)
    FROM classes GROUP BY epoch_no
    UNION ALL
    SELECT epoch_no, 'weighted avg', weighted_avg(precision_score, support),
           weighted_avg(recall_score, support), weighted_avg(f1_score, support), sum(support)
    FROM classes GROUP BY epoch_no
)
"""
