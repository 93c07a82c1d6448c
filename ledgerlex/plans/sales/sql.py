"""DuckDB SQL equivalents of the sales queries, over views named after the source tables."""

_CSV_LINES = r"""
SELECT file_name, line_no, fields,
       CASE WHEN regexp_full_match(fields[4], '[+-]?\d+')
            THEN TRY_CAST(fields[4] AS INTEGER) END AS quantity,
       CASE WHEN regexp_full_match(fields[5], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN')
            THEN TRY_CAST(fields[5] AS DOUBLE) END AS price
FROM (
    SELECT *, [nullif(trim(field, '"'), '')
               FOR field IN regexp_extract_all(',' || line, ',("[^"]*"|[^,]*)', 1)] AS fields
    FROM order_csv_lines
    WHERE line <> '' OR line_no = 1
)
"""

READ_ORDER_CSV = f"""
SELECT fields[1] AS order_id, fields[2] AS user_id, fields[3] AS product_id, quantity, price,
       fields[6] AS order_timestamp, fields[7] AS country
FROM ({_CSV_LINES})
WHERE line_no > 1
"""

CSV_SCHEMA_VIOLATIONS = f"""
SELECT file_name,
       bool_or(line_no = 1 AND fields IS NOT DISTINCT FROM ['order_id', 'user_id', 'product_id',
               'quantity', 'price', 'order_timestamp', 'country']) AS header_ok,
       count(*) FILTER (line_no > 1) AS data_lines,
       count(*) FILTER (line_no > 1 AND len(fields) < 7) AS short_lines,
       count(*) FILTER (line_no > 1 AND len(fields) > 7) AS long_lines,
       count(*) FILTER (line_no > 1 AND lost_quantity) AS bad_quantity,
       count(*) FILTER (line_no > 1 AND lost_price) AS bad_price,
       count(*) FILTER (line_no > 1 AND (len(fields) <> 7 OR lost_quantity OR lost_price))
           AS bad_lines
FROM (
    SELECT *, fields[4] IS NOT NULL AND quantity IS NULL AS lost_quantity,
              fields[5] IS NOT NULL AND price IS NULL AS lost_price
    FROM ({_CSV_LINES})
)
GROUP BY file_name
"""

ORDER_TIME = r"""
CASE WHEN regexp_full_match(order_timestamp, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
          AND order_timestamp NOT LIKE '0000%'
     THEN try_strptime(order_timestamp, '%Y-%m-%d %H:%M:%S') END
"""

_DATED_PRODUCTS = r"""
SELECT *, CAST(try_strptime(
           CASE WHEN written LIKE '0000%' THEN NULL
                WHEN regexp_full_match(written, '\d{4}') THEN written || '-1-1'
                WHEN regexp_full_match(written, '\d{4}-\d\d?') THEN written || '-1'
                ELSE regexp_extract(written, '^(\d{4}-\d\d?-\d\d?)([ T]|$)', 1) END,
           '%Y-%m-%d') AS DATE) AS launched
FROM (
    SELECT *, regexp_replace(launch_date, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS written
    FROM product_catalog
)
"""

CLEAN_PRODUCTS = f"""
SELECT product_id, trim(product_name, ' ') AS product_name,
       lower(trim(category, ' ')) AS category, launched AS launch_date
FROM ({_DATED_PRODUCTS})
"""

STRICT_DATE_CHECK = f"""
SELECT 'order_feed' AS source_table, order_timestamp AS raw_value, count(*) AS n_rows,
       min(order_id) AS first_id
FROM order_feed
WHERE order_timestamp IS NOT NULL AND {ORDER_TIME} IS NULL
GROUP BY order_timestamp
UNION ALL
SELECT 'product_catalog', launch_date, count(*), min(product_id)
FROM ({_DATED_PRODUCTS})
WHERE launch_date IS NOT NULL AND launched IS NULL
GROUP BY launch_date
"""


def _standardized_orders_sql(raw_orders: str) -> str:
    return f"""
    SELECT * REPLACE (coalesce(quantity, 0) AS quantity,
                      coalesce(upper(trim(country, ' ')), 'UNKNOWN') AS country)
    FROM ({raw_orders})
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
    """


def _cleaned(raw_orders: str) -> str:
    return f"""
    SELECT *, {ORDER_TIME} AS order_ts
    FROM ({_standardized_orders_sql(raw_orders)})
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY product_id, quantity, price NULLS LAST, user_id NULLS LAST,
                 order_timestamp NULLS LAST, country) = 1
    """


def _enriched_orders_sql(raw_orders: str) -> str:
    return f"""
    SELECT product_id, order_id, user_id, quantity, price, order_timestamp, country, order_ts,
           product_name, category, launch_date, quantity * price AS total_amount,
           CASE WHEN price < 50 THEN 'low' WHEN price < 200 THEN 'medium' ELSE 'high' END
               AS price_bucket
    FROM ({_cleaned(raw_orders)}) LEFT JOIN ({CLEAN_PRODUCTS}) USING (product_id)
    """


def _nullify_empty_partitions_sql(subquery: str) -> str:
    return f"""
    SELECT * REPLACE (nullif(country, '') AS country, nullif(category, '') AS category)
    FROM ({subquery})
    """


_FEED = "SELECT * FROM order_feed"
_IS_LISTED = "product_id IN (SELECT product_id FROM product_catalog WHERE product_id IS NOT NULL)"

CLEAN_ORDERS = _cleaned(_FEED)

ENRICH_ORDERS = _enriched_orders_sql(_FEED)

SALES_ETL_JOB = _nullify_empty_partitions_sql(_enriched_orders_sql(READ_ORDER_CSV))

WRITE_CURATED_ORDERS = f"""
SELECT country, category, count(*) AS n_rows, sum(total_amount) AS revenue
FROM ({_nullify_empty_partitions_sql(ENRICH_ORDERS)})
GROUP BY ALL
"""

MERGE_ORDER_EXPORTS = f"""
WITH batch AS ({SALES_ETL_JOB})
SELECT * FROM ({_nullify_empty_partitions_sql(ENRICH_ORDERS)}) ANTI JOIN batch USING (order_id)
UNION ALL
SELECT * FROM batch
"""

APPEND_ORDERS_TO_DATABASE = f"""
SELECT * REPLACE (CASE WHEN isfinite(price) THEN price END AS price,
                  CASE WHEN isfinite(total_amount) THEN total_amount END AS total_amount)
FROM ({ENRICH_ORDERS})
"""

READ_ORDERS_FROM_DATABASE = """
SELECT * REPLACE (CASE WHEN isfinite(price) THEN price END AS price) FROM order_feed
"""

DATABASE_SALES_JOB = f"""
SELECT country, count(*) AS n_rows, count(DISTINCT order_id) AS n_orders,
       sum(total_amount) FILTER (isfinite(total_amount)) AS revenue,
       count(*) FILTER (quantity < 0 OR price < 0) AS invalid_rows,
       count(*) FILTER (product_name IS NULL) AS missing_mappings
FROM ({_enriched_orders_sql(READ_ORDERS_FROM_DATABASE)})
GROUP BY country
"""

REVENUE_BY_COUNTRY = f"""
SELECT country, sum(total_amount) AS revenue, count(*) AS orders
FROM ({ENRICH_ORDERS})
GROUP BY country
ORDER BY revenue DESC NULLS LAST
"""

REVENUE_BY_CATEGORY = f"""
SELECT category, sum(total_amount) AS revenue
FROM ({ENRICH_ORDERS})
GROUP BY category
ORDER BY revenue DESC NULLS LAST
"""

REVENUE_BY_PRICE_BUCKET = f"""
SELECT category, price_bucket, count(*) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
       sum(total_amount) AS revenue
FROM ({ENRICH_ORDERS})
GROUP BY ALL
"""

TOP_ORDERS_PER_COUNTRY = f"""
SELECT country,
       CAST(row_number() OVER (
           PARTITION BY country ORDER BY total_amount DESC NULLS LAST, order_id) AS INTEGER)
           AS rank_in_country,
       order_id, product_id, total_amount
FROM ({ENRICH_ORDERS})
QUALIFY rank_in_country <= 5
"""

RANK_PRODUCTS_IN_COUNTRY = f"""
SELECT *, rank() OVER (PARTITION BY country ORDER BY revenue DESC NULLS LAST) AS product_rank
FROM (
    SELECT country, product_id, count(*) AS orders, round(sum(total_amount), 2) AS revenue
    FROM ({ENRICH_ORDERS})
    GROUP BY ALL
)
"""

TOP_PRODUCTS = f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_id) AS INTEGER) AS place, *
FROM (
    SELECT product_id, count(*) AS orders, round(sum(total_amount), 2) AS revenue
    FROM ({ENRICH_ORDERS})
    GROUP BY product_id
)
QUALIFY place <= 20
"""

RUNNING_REVENUE_IN_COUNTRY = f"""
SELECT country, order_id, order_ts, total_amount, count(*) OVER so_far AS running_orders,
       sum(coalesce(total_amount, 0)) OVER so_far AS running_revenue
FROM ({ENRICH_ORDERS})
WHERE order_ts IS NOT NULL
WINDOW so_far AS (PARTITION BY country ORDER BY order_ts)
"""

ORDER_SUMMARY_STATS = f"WITH enriched AS ({ENRICH_ORDERS})" + " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(x) AS n, avg(x) AS mean,
           CASE WHEN bool_and(isfinite(x)) THEN stddev_samp(x) FILTER (isfinite(x))
                WHEN count(x) > 1 THEN CAST('NaN' AS DOUBLE) END AS stddev,
           min(x) AS min_value, max(x) AS max_value
    FROM (SELECT CAST({name} AS DOUBLE) AS x FROM enriched)
    """ for name in ("quantity", "price", "total_amount"))

ORDER_NULL_PROFILE = f"""
SELECT column_name,
       CASE column_name WHEN 'quantity' THEN 'int' WHEN 'price' THEN 'double'
            WHEN 'total_amount' THEN 'double' WHEN 'order_ts' THEN 'timestamp'
            WHEN 'launch_date' THEN 'date' ELSE 'string' END AS data_type,
       n_rows, n_rows - n_filled AS n_null
FROM (
    UNPIVOT (SELECT count(*) AS n_rows, count(COLUMNS(*)) FROM ({ENRICH_ORDERS}))
    ON COLUMNS(* EXCLUDE n_rows) INTO NAME column_name VALUE n_filled
)
"""

EXACT_ORDER_CARDINALITY = f"""
SELECT country, count(DISTINCT user_id) AS unique_users,
       count(DISTINCT product_id) AS unique_products
FROM ({ENRICH_ORDERS})
GROUP BY ROLLUP (country)
"""

ORDER_QUALITY_COUNTS = f"""
SELECT count(*) AS n_rows,
       count(*) FILTER (quantity < 0) AS negative_quantity,
       count(*) FILTER (price < 0) AS negative_price,
       count(*) FILTER (quantity < 0 OR price < 0) AS invalid_rows,
       count(*) FILTER (product_name IS NULL) AS missing_mappings,
       count(*) FILTER (NOT {_IS_LISTED}) AS true_orphans
FROM ({ENRICH_ORDERS})
"""

INVALID_ORDERS = f"SELECT * FROM ({ENRICH_ORDERS}) WHERE quantity < 0 OR price < 0"

ORPHAN_ORDERS = f"""
SELECT order_id, product_id, country, total_amount, {_IS_LISTED} AS in_catalog
FROM ({ENRICH_ORDERS})
WHERE product_name IS NULL
"""

ORDER_CLEANING_AUDIT = f"""
SELECT * EXCLUDE (clean_rows), raw_rows - missing_key - clean_rows AS repeats_dropped, clean_rows,
       (SELECT count(*) FROM ({ENRICH_ORDERS})) AS enriched_rows
FROM (
    SELECT count(*) AS raw_rows,
           count(*) FILTER (NOT keyed) AS missing_key,
           count(*) FILTER (keyed AND quantity IS NULL) AS filled_quantity,
           count(*) FILTER (keyed AND country IS NULL) AS filled_country,
           count(order_timestamp) FILTER (keyed AND {ORDER_TIME} IS NULL) AS unparsed_times,
           count(DISTINCT order_id) FILTER (keyed) AS clean_rows
    FROM (SELECT *, order_id IS NOT NULL AND product_id IS NOT NULL AS keyed FROM order_feed)
)
"""

CONFLICTING_ORDER_REPEATS = f"""
SELECT order_id, count(*) AS n_rows,
       count(DISTINCT (user_id, product_id, quantity, price, order_timestamp, country))
           AS n_versions
FROM ({_standardized_orders_sql(_FEED)})
GROUP BY order_id
HAVING n_versions > 1
"""

REPEATED_CATALOG_KEYS = f"""
SELECT product_id, listings, count(order_id) AS orders,
       count(order_id) * (listings - 1) AS extra_rows,
       coalesce(sum(quantity * price), 0) * (listings - 1) AS extra_revenue
FROM (
    SELECT product_id, count(*) AS listings
    FROM product_catalog
    WHERE product_id IS NOT NULL
    GROUP BY product_id
    HAVING listings > 1
) LEFT JOIN ({CLEAN_ORDERS}) USING (product_id)
GROUP BY product_id, listings
"""
