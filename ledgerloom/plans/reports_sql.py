"""Expected-result SQL (DuckDB dialect) for the exact reports."""

INVOICE_DUPLICATES_SQL = """
SELECT invoice_number, MIN(customer_number) AS customer_number, COUNT(*) AS n_rows
FROM invoice GROUP BY invoice_number HAVING COUNT(*) >= 2"""

MERCHANT_DAILY_INVOICE_TOTALS_SQL = """
WITH mi AS (
  SELECT DISTINCT mc.merchant_id, i.invoice_number, i.invoice_amount, i.invoice_date
  FROM (SELECT DISTINCT customer_number, merchant_id FROM merchant_contact) mc
  JOIN invoice i ON i.customer_number = mc.customer_number
)
SELECT merchant_id, CAST(invoice_date AS DATE) AS day, COUNT(*) AS n_invoices,
       SUM(invoice_amount) AS total_amount
FROM mi GROUP BY merchant_id, CAST(invoice_date AS DATE)"""

TRACKER_STATUS_SUMMARY_SQL = """
SELECT point_status, active_date, COUNT(*) AS n FROM award_tracker GROUP BY point_status, active_date"""

LEDGER_BALANCE_BY_CUSTOMER_SQL = """
SELECT customer_number, country_code, status, COUNT(*) AS n_rows,
       CAST(SUM(init_points) AS BIGINT) AS init_total, CAST(SUM(left_points) AS BIGINT) AS left_total,
       CAST(COALESCE(SUM(CASE WHEN left_points > 0 THEN left_points END), 0) AS BIGINT) AS positive_left
FROM point_ledger GROUP BY customer_number, country_code, status"""

NEGATIVE_PROFILE_BALANCES_SQL = """
SELECT * FROM customer_profile WHERE pending_points < 0 OR active_points < 0"""

PENDING_POINTS_RECONCILIATION_SQL = """
WITH p AS (
  SELECT customer_number, CAST(SUM(COALESCE(pending_points, 0)) AS BIGINT) AS profile_pending
  FROM customer_profile WHERE country_code = 'USB' GROUP BY customer_number
),
l AS (
  SELECT customer_number, CAST(SUM(left_points) AS BIGINT) AS ledger_pending
  FROM point_ledger WHERE event_type = 'CourtesyPoint' AND country_code = 'USB' AND status = 'P'
  GROUP BY customer_number
)
SELECT COALESCE(p.customer_number, l.customer_number) AS customer_number,
       COALESCE(profile_pending, 0) AS profile_pending, COALESCE(ledger_pending, 0) AS ledger_pending,
       COALESCE(profile_pending, 0) - COALESCE(ledger_pending, 0) AS difference
FROM p FULL OUTER JOIN l ON p.customer_number = l.customer_number
WHERE COALESCE(profile_pending, 0) <> COALESCE(ledger_pending, 0)"""

DUPLICATE_MERCHANT_AWARDS_SQL = """
SELECT merchant_id, COUNT(*) AS n_rows, COUNT(DISTINCT customer_number) AS n_customers,
       MIN(tracker_id) AS first_tracker_id
FROM award_tracker GROUP BY merchant_id HAVING COUNT(*) >= 2"""

AWARD_LEDGER_CONSISTENCY_SQL = """
SELECT * FROM (
  SELECT t.tracker_id, t.point_trans_no,
         CASE WHEN l.transaction_number IS NULL THEN 'missing'
              WHEN l.customer_number IS DISTINCT FROM t.customer_number THEN 'other_customer'
              WHEN l.event_type IS DISTINCT FROM 'CourtesyPoint' THEN 'not_courtesy'
              WHEN (t.point_status = 'A' AND l.status IS DISTINCT FROM 'A')
                OR (t.point_status = 'P' AND l.status IS DISTINCT FROM 'P') THEN 'state_mismatch'
         END AS problem
  FROM award_tracker t LEFT JOIN point_ledger l ON l.transaction_number = t.point_trans_no
  WHERE t.point_trans_no IS NOT NULL
) WHERE problem IS NOT NULL"""

PROMOTION_RETURN_SQL = """
WITH bought AS (
  SELECT DISTINCT c.merchant_id, i.invoice_number, i.invoice_amount, i.invoice_date
  FROM merchant_contact c JOIN invoice i USING (customer_number) WHERE coalesce(i.rma_number, 0) = 0),
sums AS (
  SELECT merchant_id,
    sum(invoice_amount) FILTER (invoice_date >= TIMESTAMP '2021-01-18' AND invoice_date < TIMESTAMP '2021-02-15') AS b,
    sum(invoice_amount) FILTER (invoice_date BETWEEN TIMESTAMP '2021-02-15' AND TIMESTAMP '2021-03-15') AS d
  FROM bought GROUP BY ALL),
awards AS (
  SELECT merchant_id, count(*) AS n, count(*) FILTER (point_status = 'A') AS a FROM award_tracker GROUP BY ALL),
merchants AS (SELECT merchant_id FROM merchant_contact UNION SELECT merchant_id FROM award_tracker)
SELECT merchant_id, coalesce(n, 0) AS n_awards, coalesce(a, 0) AS n_activated,
  CAST(25 * coalesce(a, 0) AS DECIMAL(19,4)) AS reward_cost,
  CAST(coalesce(b, 0) AS DECIMAL(29,4)) AS before_amount, CAST(coalesce(d, 0) AS DECIMAL(29,4)) AS during_amount
FROM merchants LEFT JOIN awards USING (merchant_id) LEFT JOIN sums USING (merchant_id)"""

LINKED_MERCHANT_AWARDS_SQL = """
WITH RECURSIVE pairs AS (SELECT DISTINCT customer_number, merchant_id FROM merchant_contact),
links AS (SELECT DISTINCT x.merchant_id AS a, y.merchant_id AS b
          FROM pairs x JOIN pairs y USING (customer_number)),
reach AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b),
groups AS (SELECT a AS merchant_id, MIN(b) AS group_id FROM reach GROUP BY a),
sizes AS (SELECT group_id, COUNT(DISTINCT merchant_id) AS n_merchants, COUNT(DISTINCT customer_number) AS n_contacts
          FROM pairs JOIN groups USING (merchant_id) GROUP BY group_id),
awards AS (SELECT group_id, COUNT(*) AS n_awards, COUNT(*) FILTER (point_status = 'A') AS n_activated
           FROM award_tracker JOIN groups USING (merchant_id) GROUP BY group_id)
SELECT group_id, n_merchants, n_contacts, n_awards, n_activated
FROM sizes JOIN awards USING (group_id) WHERE n_merchants > 1 AND n_awards > 1"""
