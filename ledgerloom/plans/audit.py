"""Checks of the promotion's tables: dangling references, and awards that its terms promised."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import ts_lit
from ..operators.filters import within_period
from ..sources.tables import scan_table
from .params import DEFAULT_PROMOTION, Promotion, PromotionTables

# For each column that others refer to, the tables and columns that do.
REFERENCES = {
    ("customer_master", "customer_number"): [(table, "customer_number") for table in (
        "premier_account", "merchant_contact", "invoice", "award_tracker", "point_ledger", "customer_profile")],
    ("merchant_contact", "merchant_id"): [("award_tracker", "merchant_id")],
    ("invoice", "invoice_number"): [("award_tracker", "qualify_invoice_number"), ("point_ledger", "invoice_number")],
    ("point_ledger", "transaction_number"): [("award_tracker", "point_trans_no")],
}


def unknown_references(read, references=REFERENCES) -> DataFrame:
    """Values that a table uses but the table they refer to lacks: ``table_name, column_name, missing_value, n_rows``.

    ``read(table, columns)`` gives a table. Each referring column is reduced to its values first, so a
    value that very many rows hold is one row when it is looked up, and all columns that refer to the
    same one are looked up together.
    """
    def used(table: str, column: str) -> DataFrame:
        return (read(table, [column]).where(F.col(column).isNotNull()).groupBy(F.col(column).alias("missing_value"))
                .agg(F.count(F.lit(1)).alias("n_rows"))
                .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "missing_value", "n_rows"))

    found = []
    for (table, column), users in references.items():
        known = read(table, [column]).select(F.col(column).alias("missing_value"))
        found.append(reduce(DataFrame.unionByName, [used(*u) for u in users]).join(known, "missing_value", "left_anti"))
    return reduce(DataFrame.unionByName, found).select("table_name", "column_name", "missing_value", "n_rows")


def award_terms_audit(tables: PromotionTables, promo: Promotion = DEFAULT_PROMOTION, days: int = 30) -> DataFrame:
    """Merchants with an enrolled customer, and whether they earned an award by the announced terms but got none.

    A merchant earns one on the first day on which the purchases of all its contacts since one of its
    enrolments, at most ``days`` days before, reach the minimum. Returned purchases don't count. Returns
    ``merchant_id, n_enrolled, met_date, n_awards, missed``.

    Purchases become one total for each merchant and day before they meet the enrolment days, of which
    the promotion's period has few, so the work grows with the invoices alone.
    """
    registered = within_period(tables.customers, "entered_date", promo.begin, promo.end).select("customer_number")
    enrolments = within_period(tables.accounts.where(promo.membership()), "in_date", promo.begin, promo.end) \
        .join(registered, "customer_number", "left_semi").select("customer_number", F.to_date("in_date").alias("enrolled"))
    contacts = tables.contacts.select("customer_number", "merchant_id").distinct()
    joined = contacts.join(enrolments.distinct(), "customer_number")
    merchants = joined.groupBy("merchant_id").agg(F.count_distinct("customer_number").alias("n_enrolled"))

    bought = tables.invoices.where((F.col("invoice_date") >= ts_lit(promo.begin)) & (F.coalesce("rma_number", F.lit(0)) == 0)) \
        .select("invoice_number", "customer_number", "invoice_amount", F.to_date("invoice_date").alias("day")) \
        .dropDuplicates(["invoice_number"])
    daily = (bought.groupBy("customer_number", "day").agg(F.sum("invoice_amount").alias("amount"))
             .join(contacts.join(merchants, "merchant_id", "left_semi"), "customer_number")
             .groupBy("merchant_id", "day").agg(F.sum("amount").alias("amount")))
    since = joined.select("merchant_id", "enrolled").distinct().join(daily, "merchant_id") \
        .where(F.col("day").between(F.col("enrolled"), F.date_add("enrolled", days)))
    total = F.sum("amount").over(Window.partitionBy("merchant_id", "enrolled").orderBy("day"))
    met = since.withColumn("total", total).where(F.col("total") >= promo.min_total) \
        .groupBy("merchant_id").agg(F.min("day").alias("met_date"))
    awards = tables.tracker.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("n_awards"))
    n_awards = F.coalesce("n_awards", F.lit(0))
    return merchants.join(met, "merchant_id", "left").join(awards, "merchant_id", "left").select(
        "merchant_id", "n_enrolled", "met_date", n_awards.alias("n_awards"),
        (F.col("met_date").isNotNull() & (n_awards == 0)).alias("missed"))


# Folder-level entry points.

def unknown_references_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return unknown_references(lambda table, columns: scan_table(spark, folder, table, columns))


def award_terms_audit_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return award_terms_audit(PromotionTables.load(spark, folder))
