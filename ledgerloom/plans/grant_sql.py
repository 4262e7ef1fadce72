"""Expected-result SQL (DuckDB dialect) for the granting steps, run at 2021-03-10 12:00."""

GRANTED_CTE = """
fresh AS (
  SELECT * FROM award_tracker t
  WHERE point_status IS NULL
    AND NOT EXISTS (SELECT 1 FROM point_ledger l
                    WHERE l.customer_number = t.customer_number AND l.event_type = 'CourtesyPoint'
                      AND l.country_code = 'USB' AND l.status = 'P')
),
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_number ORDER BY tracker_id) AS rk
                 FROM fresh) WHERE rk = 1
),
granted AS (
  SELECT *, row_number() OVER (ORDER BY tracker_id) AS position,
         (SELECT COALESCE(MAX(transaction_number), 0) FROM point_ledger)
           + row_number() OVER (ORDER BY tracker_id) AS new_transaction_number
  FROM firsts
)"""

NEW_AWARD_WORKLIST_SQL = "WITH " + GRANTED_CTE + """
SELECT tracker_id, customer_number, position FROM granted"""

GRANT_PENDING_POINTS_SQL = "WITH " + GRANTED_CTE + """
SELECT new_transaction_number AS transaction_number, 926 AS pt_acct_id, customer_number,
       2500 AS init_points, 2500 AS left_points, CAST(NULL AS BIGINT) AS available_balance,
       so_number, '' AS item_number, 0 AS combo_id, 0 AS qty, 'P' AS status,
       TIMESTAMP '2021-03-10 12:00:00' AS so_date, qualify_invoice_number AS invoice_number,
       CAST(invoice_date AS DATE) AS invoice_date, 'CourtesyPoint' AS event_type, 0 AS steps,
       'USB' AS country_code, 1003 AS company_code, 'Courtesy Points' AS memo,
       CAST(invoice_date AS DATE) + 30 AS activate_date, CAST(invoice_date AS DATE) + 150 AS expire_date,
       TIMESTAMP '2021-03-10 12:00:00' AS in_date, 'Job' AS in_user,
       TIMESTAMP '2021-03-10 12:00:00' AS last_edit_date, 'Courtesyjob' AS last_edit_user
FROM granted"""

GRANT_TRACKER_STATE_SQL = "WITH " + GRANTED_CTE + """
SELECT t.tracker_id, t.customer_number, t.merchant_id, t.entered_date, t.enrolled_date,
       t.qualify_invoice_number, t.invoice_date, t.so_number, t.country_code,
       CASE WHEN g.tracker_id IS NULL THEN t.point_status ELSE 'P' END AS point_status,
       CASE WHEN g.tracker_id IS NULL THEN t.active_date
            ELSE CAST(CAST(t.invoice_date AS DATE) + 30 AS DATE) END AS active_date,
       CASE WHEN g.tracker_id IS NULL THEN t.point_trans_no ELSE g.new_transaction_number END AS point_trans_no,
       CASE WHEN g.tracker_id IS NULL THEN t.memo ELSE '; Insert Pending Point' END AS memo,
       t.in_date, t.in_user, t.last_edit_date, t.last_edit_user
FROM award_tracker t LEFT JOIN granted g ON g.tracker_id = t.tracker_id"""

GRANT_PROFILE_STATE_SQL = "WITH " + GRANTED_CTE + """,
ranked AS (
  SELECT p.*, row_number() OVER (
           PARTITION BY p.customer_number, p.country_code
           ORDER BY in_date NULLS FIRST, company_code NULLS FIRST, pending_points NULLS FIRST,
                    active_points NULLS FIRST, points_last_expire_date NULLS FIRST, in_user NULLS FIRST,
                    last_edit_date NULLS FIRST, last_edit_user NULLS FIRST) AS rk,
         p.country_code = 'USB' AND p.customer_number IN (SELECT customer_number FROM granted) AS hit
  FROM customer_profile p
)
SELECT customer_number, country_code, company_code,
       CASE WHEN hit AND rk = 1 THEN COALESCE(pending_points, 0) + 2500 ELSE pending_points END AS pending_points,
       active_points, points_last_expire_date, in_date, in_user,
       CASE WHEN hit AND rk = 1 THEN TIMESTAMP '2021-03-10 12:00:00' ELSE last_edit_date END AS last_edit_date,
       CASE WHEN hit AND rk = 1 THEN 'Courtesyjob' ELSE last_edit_user END AS last_edit_user
FROM ranked
UNION ALL
SELECT customer_number, 'USB', 1003, 2500, NULL, NULL, TIMESTAMP '2021-03-10 12:00:00', 'Job',
       TIMESTAMP '2021-03-10 12:00:00', 'Courtesyjob'
FROM granted g
WHERE NOT EXISTS (SELECT 1 FROM customer_profile p
                  WHERE p.customer_number = g.customer_number AND p.country_code = 'USB')"""

BLOCKED_CUSTOMERS_SQL = """
SELECT t.tracker_id, t.customer_number, MIN(l.transaction_number) AS blocking_transaction,
       COUNT(*) AS n_blocking
FROM award_tracker t
JOIN point_ledger l ON l.customer_number = t.customer_number AND l.event_type = 'CourtesyPoint'
                   AND l.country_code = 'USB' AND l.status = 'P'
WHERE t.point_status IS NULL
GROUP BY t.tracker_id, t.customer_number"""

LATEST_COURTESY_TRANSACTION_SQL = """
SELECT customer_number, MAX(transaction_number) AS transaction_number, COUNT(*) AS n_rows
FROM point_ledger WHERE event_type = 'CourtesyPoint' AND country_code = 'USB'
GROUP BY customer_number"""

GRANT_PROFILE_CHOICE_SQL = "WITH " + GRANTED_CTE + """,
profiles AS (SELECT * FROM customer_profile UNION ALL SELECT * FROM customer_profile_import),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY customer_number) AS n_profiles,
         row_number() OVER (
           PARTITION BY customer_number
           ORDER BY in_date NULLS FIRST, company_code NULLS FIRST, pending_points NULLS FIRST,
                    active_points NULLS FIRST, points_last_expire_date NULLS FIRST, in_user NULLS FIRST,
                    last_edit_date NULLS FIRST, last_edit_user NULLS FIRST) AS rk
  FROM profiles WHERE country_code = 'USB' AND customer_number IN (SELECT customer_number FROM granted)
)
SELECT customer_number, company_code, pending_points, active_points, points_last_expire_date, in_date, in_user,
       last_edit_date, last_edit_user, n_profiles, COALESCE(pending_points, 0) + 2500 AS new_pending_points
FROM ranked WHERE rk = 1"""
