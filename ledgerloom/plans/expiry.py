"""Expiry: take back points whose last valid day has passed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import date_lit
from ..sources.tables import scan_table, work_folder, write_table
from .params import SETTLE_AS_OF

EXPIRED_BALANCES_SQL = """
SELECT customer_number, country_code, COUNT(*) FILTER (gone) AS n_expired,
       CAST(SUM(left_points) FILTER (gone) AS BIGINT) AS expired_points,
       CAST(COALESCE(SUM(left_points) FILTER (NOT gone), 0) AS BIGINT) AS kept_points
FROM (SELECT *, COALESCE(expire_date < DATE '2021-04-09', FALSE) AS gone
      FROM point_ledger WHERE status = 'A' AND left_points > 0)
GROUP BY customer_number, country_code HAVING COUNT(*) FILTER (gone) > 0"""


def is_live() -> Column:
    return (F.col("status") == "A") & (F.col("left_points") > 0)


def is_expired(as_of) -> Column:
    """Points are valid through ``expire_date``; without one they never expire."""
    return F.coalesce(F.col("expire_date") < date_lit(as_of), F.lit(False))


def expired_balances(ledger: DataFrame, as_of=SETTLE_AS_OF) -> DataFrame:
    """What each customer loses and keeps per country; only those who lose points have a row."""
    points = F.col("left_points").cast("bigint")
    return (ledger.where(is_live()).groupBy("customer_number", "country_code")
            .agg(F.count_if(is_expired(as_of)).alias("n_expired"),
                 F.sum(F.when(is_expired(as_of), points).otherwise(0)).alias("expired_points"),
                 F.sum(F.when(is_expired(as_of), 0).otherwise(points)).alias("kept_points"))
            .where("n_expired > 0"))


def expire_points(ledger: DataFrame, as_of=SETTLE_AS_OF) -> DataFrame:
    """The ledger with no points left on expired rows; a second run finds nothing to expire."""
    gone = is_live() & is_expired(as_of)
    return ledger.withColumn("left_points", F.when(gone, F.lit(0)).otherwise(F.col("left_points")))


def expire_points_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Write the next ledger, and give the balances that the run changed."""
    ledger = scan_table(spark, folder, "point_ledger")
    write_table(expire_points(ledger), work_folder(spark, "expired"), "point_ledger")
    return expired_balances(ledger)
