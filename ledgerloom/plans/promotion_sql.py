"""Expected-result SQL (DuckDB dialect) for two plain selections of the qualification.

The tables are registered as views under their own names. Tests compare the Spark plans with these
statements.
"""

RECENT_INVOICES_SQL = """
SELECT DISTINCT invoice_number, customer_number, invoice_amount, invoice_date, so_number, rma_number
FROM invoice WHERE CAST(invoice_date AS DATE) >= DATE '2021-03-09'"""

VALID_MEMBERSHIPS_SQL = """
SELECT * FROM premier_account
WHERE status = 'A' AND country_code = 'USB'
  AND start_date <= TIMESTAMP '2021-04-09 12:00:00'
  AND expiration_date >= TIMESTAMP '2021-04-09 12:00:00'"""
