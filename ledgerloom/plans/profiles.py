"""Changes to customer profiles from outside the promotion: an older service's profiles, and listed customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import ts_lit
from ..operators.joins import flag_existing
from ..operators.ordering import assign_ids
from ..sources.tables import scan_table, stored, work_folder, write_table
from ..sources.workbooks import listed_numbers
from .grant import ledger_rows, pending_courtesy, profile_after_grant
from .params import DEFAULT_PROMOTION, QUALIFY_AS_OF, Promotion
from .promotion import next_id

PROFILE_KEY = ["customer_number", "country_code"]


def merged_profiles(profiles: DataFrame) -> DataFrame:
    """One profile for each customer and country, with the points of all, and ``n_merged``.

    Rows that are equal in every column count once. The texts and the company are those of the
    earliest profile that has them; dates of edits and expiry are the latest.
    """
    latest = {"points_last_expire_date", "last_edit_date"}
    first = F.struct("in_date", *[c for c in profiles.columns if c != "in_date"])
    points = {c: F.sum(F.coalesce(c, F.lit(0)).cast("bigint")).alias(c) for c in ("pending_points", "active_points")}
    values = [points[c] if c in points else F.max(c).alias(c) if c in latest else F.min(c).alias(c) if c == "in_date"
              else F.min_by(c, F.when(F.col(c).isNotNull(), first)).alias(c)
              for c in profiles.columns if c not in PROFILE_KEY]
    return profiles.distinct().groupBy(*PROFILE_KEY).agg(*values, F.count(F.lit(1)).alias("n_merged"))


def merge_imported_profiles(profile: DataFrame, imported: DataFrame, out_folder: str, taken: DataFrame | None = None) -> DataFrame:
    """Merge ``imported`` into ``profile``, and write the result under the new folder ``out_folder``.

    Writes the next ``customer_profile`` and ``imported_profiles``, all rows taken over so far. Given
    back as ``taken``, these are passed over, so running again with the same import adds no points
    twice. Returns the merged profiles with ``n_merged``.
    """
    seen = taken.select(*imported.columns) if taken is not None else imported.limit(0)
    # exceptAll would keep further copies of a row, subtract drops them all.
    new = stored(imported.subtract(seen))
    merged = stored(merged_profiles(profile.unionByName(new)))
    following = merged.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in profile.schema.fields])
    write_table(seen.unionByName(new), out_folder, "imported_profiles")
    write_table(following, out_folder, "customer_profile")
    return merged


def grant_listed_customers(files: DataFrame, ledger: DataFrame, profile: DataFrame, out_folder: str,
                           promo: Promotion = DEFAULT_PROMOTION, as_of=QUALIFY_AS_OF) -> DataFrame:
    """Grant pending courtesy points to the customers that workbooks list, each at most once.

    The first cell of each row below the header is a customer's number. Customers who already hold a
    pending courtesy row get nothing, so running again grants nothing. Writes the next
    ``point_ledger`` and ``customer_profile`` and ``rejects(path, row_number, reason)`` under the new
    folder ``out_folder``. The points fall due as for a purchase on the day of the run. Returns
    ``customer_number, n_listed, granted, new_profile``.
    """
    rows = stored(listed_numbers(files, "customer_number"))
    write_table(rows.where("reason IS NOT NULL").select("path", "row_number", "reason"), out_folder, "rejects")
    listed = rows.where("reason IS NULL").groupBy("customer_number").agg(F.count(F.lit(1)).alias("n_listed"))
    listed = flag_existing(listed, pending_courtesy(ledger, promo), "customer_number", "_pending")
    known = profile.where(F.col("country_code") == promo.country)
    listed = stored(flag_existing(listed, known, "customer_number", "_known"))
    chosen = listed.where(~F.col("_pending")).select("customer_number")
    granted = stored(assign_ids(chosen, "customer_number", "transaction_number", next_id(ledger, "transaction_number"))
                     .withColumns({"so_number": F.lit(None).cast("bigint"), "qualify_invoice_number": F.lit(None).cast("bigint"),
                                   "invoice_date": ts_lit(as_of)}))
    write_table(ledger.unionByName(ledger_rows(granted, ledger, promo, as_of)), out_folder, "point_ledger")
    write_table(profile_after_grant(profile, granted, promo, as_of), out_folder, "customer_profile")
    return listed.select("customer_number", "n_listed", (~F.col("_pending")).alias("granted"),
                         (~F.col("_pending") & ~F.col("_known")).alias("new_profile"))


# Folder-level entry points.

def merge_imported_profiles_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    merged = merge_imported_profiles(scan_table(spark, folder, "customer_profile"),
                                     scan_table(spark, folder, "customer_profile_import"), work_folder(spark, "merged"))
    return merged.select("customer_number", "country_code", "company_code", "pending_points", "active_points",
                         "points_last_expire_date", "in_date", "n_merged")


def grant_listed_customers_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return grant_listed_customers(scan_table(spark, folder, "workbook_files", ["path", "content"]),
                                  scan_table(spark, folder, "point_ledger"), scan_table(spark, folder, "customer_profile"),
                                  work_folder(spark, "listed"))
