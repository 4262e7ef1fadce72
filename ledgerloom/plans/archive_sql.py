"""Expected-result SQL (DuckDB dialect) for the archive steps, with 500-row batches and a 200,000 cap."""

RETIRED_CTE = """
retired AS (
  SELECT * FROM promotion_items
  WHERE promotion_code IN (SELECT promotion_code FROM retired_codes)
),
moved AS (
  SELECT transaction_number, CAST((rn - 1) // 500 + 1 AS INTEGER) AS batch_number
  FROM (SELECT transaction_number, row_number() OVER (ORDER BY transaction_number) AS rn FROM retired)
  WHERE rn <= 200000
)"""

SELECT_RETIRED_ITEMS_SQL = "WITH " + RETIRED_CTE + " SELECT * FROM retired"

COUNT_RETIRED_ITEMS_SQL = """
SELECT COUNT(a.transaction_number) AS n
FROM promotion_items a JOIN retired_codes b ON a.promotion_code = b.promotion_code"""

ARCHIVE_BATCHES_SQL = "WITH " + RETIRED_CTE + " SELECT * FROM moved"

ARCHIVE_MOVED_COUNTS_SQL = "WITH " + RETIRED_CTE + """
SELECT batch_number, COUNT(*) AS n_moved FROM moved GROUP BY batch_number"""

ARCHIVE_RETIRED_ITEMS_SQL = "WITH " + RETIRED_CTE + """
SELECT * FROM promotion_items_history
UNION ALL
SELECT r.* FROM retired r
WHERE r.transaction_number IN (SELECT transaction_number FROM moved)
  AND NOT EXISTS (SELECT 1 FROM promotion_items_history h
                  WHERE h.transaction_number = r.transaction_number)"""

ARCHIVE_LIVE_ITEMS_SQL = "WITH " + RETIRED_CTE + """
SELECT * FROM promotion_items
WHERE transaction_number NOT IN (SELECT transaction_number FROM moved)"""

ARCHIVE_OVERLAP_ITEMS_SQL = """
SELECT l.*,
       EXISTS (SELECT 1 FROM promotion_items_history h
               WHERE h.transaction_number = l.transaction_number
                 AND h.promotion_code IS NOT DISTINCT FROM l.promotion_code
                 AND h.item_number IS NOT DISTINCT FROM l.item_number
                 AND h.discount_amount IS NOT DISTINCT FROM l.discount_amount
                 AND h.qty IS NOT DISTINCT FROM l.qty
                 AND h.description IS NOT DISTINCT FROM l.description
                 AND h.in_date IS NOT DISTINCT FROM l.in_date
                 AND h.in_user IS NOT DISTINCT FROM l.in_user) AS same_values
FROM promotion_items l
WHERE EXISTS (SELECT 1 FROM promotion_items_history h WHERE h.transaction_number = l.transaction_number)"""

PROMOTION_CODE_USAGE_SQL = """
WITH c AS (
  SELECT promotion_code, 1 AS l, 0 AS h FROM promotion_items
  UNION ALL
  SELECT promotion_code, 0 AS l, 1 AS h FROM promotion_items_history
)
SELECT promotion_code, CAST(SUM(l) AS BIGINT) AS live_items, CAST(SUM(h) AS BIGINT) AS history_items,
       COALESCE(promotion_code IN (SELECT promotion_code FROM retired_codes), false) AS retired
FROM c GROUP BY promotion_code"""

ARCHIVE_CODE_BACKLOG_SQL = "WITH " + RETIRED_CTE + """
SELECT r.promotion_code, COUNT(*) AS live_items, COUNT(m.batch_number) AS moved_this_run,
       MIN(m.batch_number) AS first_batch, MAX(m.batch_number) AS last_batch
FROM retired r LEFT JOIN moved m ON m.transaction_number = r.transaction_number
GROUP BY r.promotion_code"""

MISSED_RETIRED_ITEMS_SQL = """
SELECT i.transaction_number, i.promotion_code, min(r.promotion_code) AS retired_code
FROM promotion_items i
JOIN retired_codes r ON lower(rtrim(i.promotion_code, ' ')) = lower(rtrim(r.promotion_code, ' '))
WHERE i.promotion_code NOT IN (SELECT promotion_code FROM retired_codes)
GROUP BY ALL"""
