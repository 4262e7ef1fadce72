"""Parameters of the loyalty promotion and the tables it reads."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession

from ..operators.filters import equal_texts
from ..sources.tables import scan_table

# Default run clocks: the qualifying and granting run, and the settling day.
QUALIFY_AS_OF = datetime(2021, 3, 10, 12, 0)
SETTLE_AS_OF = datetime(2021, 4, 9, 12, 0)


@dataclass(frozen=True)
class Promotion:
    """One promotion: who qualifies, what is granted and which texts are written."""

    account_id: int = 926                      # point account charged for the award
    points: int = 2500                         # points per award
    begin: datetime = datetime(2021, 2, 15)    # period, inclusive at both ends
    end: datetime = datetime(2021, 3, 15)
    member_status: str = "A"
    country: str = "USB"
    collation: str | None = None               # how status and country of a membership compare; None: exactly
    company: int = 1003
    min_total: Decimal = Decimal("500")        # recent purchases must exceed this
    invoice_days: int = 1                      # invoices dated at most this many days back
    enrol_days: int = 30                       # enrolment at most this many days back
    activate_days: int = 30                    # due day = invoice day + this
    expire_days: int = 150                     # ledger expiry = invoice day + this
    profile_expire_days: int = 120             # profile expiry = run time + this
    memo_len: int = 50                         # width of the settle message
    # Texts written by the job.
    tracker_user: str = "B2B Courtesyjob"
    job_user: str = "Job"
    edit_user: str = "Courtesyjob"
    ledger_edit_user: str = "B2B Courtesyjob"
    courtesy_event: str = "CourtesyPoint"
    ledger_memo: str = "Courtesy Points"
    grant_memo: str = "; Insert Pending Point"
    not_qualified_msg: str = ";Cust Not Qualify"
    revoke_ledger_missed_msg: str = ";Point Transaction update fail"
    revoke_profile_missed_msg: str = ";Profile data erro"
    activate_ledger_msg: str = ";Active Courtesy Points"
    activated_msg: str = ";Actived"
    activate_ledger_missed_msg: str = ";Point Transaction update fail;"
    activate_profile_missed_msg: str = ";Profile data error"


    def membership(self) -> Column:
        """Whether a row of the memberships is active and in the country."""
        return equal_texts(self.collation, status=self.member_status, country_code=self.country)


DEFAULT_PROMOTION = Promotion()


@dataclass
class PromotionTables:
    """Source tables (read only) and state tables (rewritten by each run)."""

    accounts: DataFrame     # premier_account
    customers: DataFrame    # customer_master
    contacts: DataFrame     # merchant_contact
    invoices: DataFrame     # invoice
    tracker: DataFrame      # award_tracker
    ledger: DataFrame       # point_ledger
    profile: DataFrame      # customer_profile

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "PromotionTables":
        return cls(accounts=scan_table(spark, folder, "premier_account"),
                   customers=scan_table(spark, folder, "customer_master"),
                   contacts=scan_table(spark, folder, "merchant_contact"),
                   invoices=scan_table(spark, folder, "invoice"),
                   tracker=scan_table(spark, folder, "award_tracker"),
                   ledger=scan_table(spark, folder, "point_ledger"),
                   profile=scan_table(spark, folder, "customer_profile"))

    def with_state(self, tracker: DataFrame, ledger: DataFrame, profile: DataFrame) -> "PromotionTables":
        return PromotionTables(self.accounts, self.customers, self.contacts, self.invoices,
                               tracker, ledger, profile)
