"""DuckDB batch queries that define the expected output of the streaming order jobs."""

from ledgerlex.plans.sales.sql import ENRICH_ORDERS, ORDER_TIME

STREAM_DAILY_REVENUE = f"""
SELECT country, CAST(order_ts AS DATE) AS order_day, count(*) AS orders,
       sum(total_amount) AS revenue
FROM ({ENRICH_ORDERS})
GROUP BY ALL
"""

STREAM_FEED_QUALITY = f"""
SELECT CAST({ORDER_TIME} AS DATE) AS order_day,
       count(*) AS n_rows,
       count(*) FILTER (order_id IS NULL OR product_id IS NULL) AS missing_key,
       count(*) FILTER (quantity < 0 OR price < 0) AS invalid_rows,
       count(product_id) FILTER (listed IS NULL) AS unlisted_product
FROM order_feed
LEFT JOIN (SELECT DISTINCT product_id, true AS listed FROM product_catalog) USING (product_id)
GROUP BY ALL
"""
