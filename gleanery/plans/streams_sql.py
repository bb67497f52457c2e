"""DuckDB SQL for the queries in ``streams`` that have no batch equivalent."""

from gleanery.plans.pages_sql import CURRENT_PAGES
from gleanery.plans.reviews_sql import HALF_UP, parse_integer_sql

DAILY_REVIEW_STATS = f"""
SELECT app_id, posted_day, total AS total_reviews, helpful AS helpful_reviews_count,
    {HALF_UP} AS helpful_percentage
FROM (
    SELECT app_id, make_timestamp(epoch_us(posted_at))::DATE AS posted_day, count(*) AS total,
        count(*) FILTER ({parse_integer_sql("votes_helpful", "INTEGER")} >= 3) AS helpful
    FROM reviews GROUP BY ALL)
"""

LATEST_PAGE_POSTINGS = (
    f"WITH {CURRENT_PAGES} SELECT doc_id, word, tf, fetch_id FROM page_counts"
)

REGISTRY_AFTER_REQUESTS = """
WITH requests AS (
    SELECT DISTINCT request_id, argument AS url, request_kind = 'register_document' AS wanted
    FROM index_requests
    WHERE request_kind IN ('register_document', 'unregister_document') AND argument NOTNULL
), changes AS (
    FROM requests LEFT JOIN registry USING (url)
    QUALIFY wanted <> lag(wanted, 1, doc_id NOTNULL) OVER (PARTITION BY url ORDER BY request_id)
)
SELECT doc_id, url FROM registry ANTI JOIN changes USING (url)
UNION ALL
SELECT (SELECT coalesce(max(doc_id), 0) FROM registry)
    + count(*) FILTER (wanted) OVER (ORDER BY request_id), url
FROM changes QUALIFY wanted AND request_id = max(request_id) OVER (PARTITION BY url)
"""
