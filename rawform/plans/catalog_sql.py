"""Reference SQL (DuckDB dialect) for catalog queries that need no HTML parsing.

Each constant states, over the landed tables registered as views under their own
names, what the query of the same name returns; the tests compare the Spark jobs
with them.
"""

GATE_PAGE_FETCHES_SQL = """
SELECT fetch_id, load_date, url, status,
       CASE WHEN status <> 200 THEN 'status' ELSE 'empty_body' END AS reason
FROM page_fetches
WHERE NOT (status = 200 AND html IS NOT NULL)
"""

LATE_LANDED_FETCHES_SQL = """
SELECT fetch_id, url, fetched_at, load_date,
       CAST(load_date - CAST(timezone('UTC', fetched_at) AS DATE) AS INTEGER) AS days_late
FROM page_fetches
WHERE load_date > CAST(timezone('UTC', fetched_at) AS DATE)
"""

FETCH_STATUS_SUMMARY_SQL = """
SELECT load_date, status, COUNT(*) AS fetches, COUNT(DISTINCT url) AS distinct_urls,
       COUNT(*) FILTER (WHERE html IS NULL) AS null_html
FROM page_fetches
GROUP BY load_date, status
"""

DUPLICATE_PAGE_FETCHES_SQL = """
SELECT url, load_date, status, COUNT(*) AS copies,
       arg_min(fetch_id, (fetched_at, fetch_id)) AS first_fetch_id,
       list_sort(list(fetch_id)) AS fetch_ids
FROM page_fetches
GROUP BY url, load_date, status, html
HAVING COUNT(*) > 1
"""

CHANGED_PAGE_SNAPSHOTS_SQL = """
WITH ordered AS (
  SELECT fetch_id, url, fetched_at, html,
         lag(fetch_id) OVER w AS previous_fetch_id,
         lag(html) OVER w AS previous_html
  FROM page_fetches
  WHERE status = 200 AND html IS NOT NULL
  WINDOW w AS (PARTITION BY url ORDER BY fetched_at, fetch_id)
)
SELECT fetch_id, url, fetched_at, previous_fetch_id
FROM ordered
WHERE previous_fetch_id IS NULL OR html <> previous_html
"""

CLASSIFY_COLOR_SQL = """
SELECT url,
       CASE WHEN contains(lower(url), 'space-gray') THEN 'space-gray'
            WHEN contains(lower(url), 'silver') THEN 'silver'
            ELSE 'N/A' END AS color
FROM (SELECT DISTINCT url FROM page_fetches)
"""

EXTRACT_PRODUCT_ID_SQL = """
SELECT url,
       CASE WHEN len(string_split(url, '/')) >= 6 THEN lower(string_split(url, '/')[6]) END
         AS id_num
FROM (SELECT DISTINCT url FROM page_fetches)
"""

APPROX_DISTINCT_URLS_PER_DAY_SQL = """
SELECT load_date, CAST(COUNT(DISTINCT url) AS DOUBLE) AS approx_urls
FROM page_fetches
WHERE status = 200
GROUP BY load_date
"""
