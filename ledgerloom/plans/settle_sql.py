"""Expected-result SQL (DuckDB dialect) for the settle checks that need no sequential state.

The run is 2021-04-09 12:00.
"""

DUE_AWARDS_SQL = """
SELECT * FROM award_tracker WHERE point_status = 'P' AND active_date = DATE '2021-04-09'"""

DUE_AWARDS_CATCH_UP_SQL = """
SELECT *, CAST(date_diff('day', active_date, DATE '2021-04-09') AS INTEGER) AS days_overdue
FROM award_tracker WHERE point_status = 'P' AND active_date <= DATE '2021-04-09'"""

STRANDED_AWARDS_SQL = """
SELECT tracker_id, customer_number, active_date,
       CAST(date_diff('day', active_date, DATE '2021-04-09') AS INTEGER) AS days_overdue
FROM award_tracker WHERE point_status = 'P' AND active_date < DATE '2021-04-09'"""

STILL_QUALIFIED_SQL = """
SELECT t.tracker_id, t.customer_number,
       EXISTS (SELECT 1 FROM premier_account pa
               WHERE pa.customer_number = t.customer_number AND pa.status = 'A'
                 AND pa.country_code = 'USB'
                 AND TIMESTAMP '2021-04-09 12:00:00' BETWEEN pa.start_date AND pa.expiration_date)
       AND EXISTS (SELECT 1 FROM invoice i
                   WHERE i.customer_number = t.customer_number AND COALESCE(i.rma_number, 0) = 0)
         AS qualified
FROM award_tracker t WHERE t.point_status = 'P' AND t.active_date = DATE '2021-04-09'"""

ACTIVE_BALANCE_SQL = """
SELECT customer_number,
       CAST(COALESCE(SUM(CASE WHEN status = 'A' AND country_code = 'USB' AND left_points > 0
                              THEN left_points END), 0) AS BIGINT) AS balance
FROM point_ledger GROUP BY customer_number"""
