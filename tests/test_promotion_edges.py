"""Hand-built grant and settle cases, one rule each."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from ledgerloom.plans import grant as G
from ledgerloom.plans import settle as T
from ledgerloom.plans.params import PromotionTables

TRACKER = ("tracker_id bigint, customer_number bigint, merchant_id bigint, entered_date timestamp_ntz, "
           "enrolled_date timestamp_ntz, qualify_invoice_number bigint, invoice_date timestamp_ntz, "
           "so_number bigint, country_code string, point_status string, active_date date, "
           "point_trans_no bigint, memo string, in_date timestamp_ntz, in_user string, "
           "last_edit_date timestamp_ntz, last_edit_user string")
LEDGER = ("transaction_number bigint, pt_acct_id int, customer_number bigint, init_points int, "
          "left_points int, available_balance bigint, so_number bigint, item_number string, combo_id int, "
          "qty int, status string, so_date timestamp_ntz, invoice_number bigint, invoice_date date, "
          "event_type string, steps int, country_code string, company_code int, memo string, "
          "activate_date date, expire_date date, in_date timestamp_ntz, in_user string, "
          "last_edit_date timestamp_ntz, last_edit_user string")
PROFILE = ("customer_number bigint, country_code string, company_code int, pending_points int, "
           "active_points int, points_last_expire_date timestamp_ntz, in_date timestamp_ntz, in_user string, "
           "last_edit_date timestamp_ntz, last_edit_user string")
ACCOUNTS = ("customer_number bigint, status string, country_code string, in_date timestamp_ntz, "
            "start_date timestamp_ntz, expiration_date timestamp_ntz")
INVOICES = ("invoice_number bigint, customer_number bigint, invoice_amount decimal(19,4), "
            "invoice_date timestamp_ntz, so_number bigint, rma_number bigint")
# Customers, awards and balances below are made up for the test.
DAY = datetime(2021, 3, 1)
SETTLE = datetime(2021, 4, 9, 12)


def award(tid, cust, status="P", due=date(2021, 4, 9), trans=None, memo="; Insert Pending Point",
          invoice_date=datetime(2021, 3, 10)):
    return (tid, cust, 10 + tid, DAY, DAY, 500 + tid, invoice_date, 900 + tid, "USB", status, due, trans,
            memo, DAY, "B2B Courtesyjob", None, None)


def ledger_row(tn, cust, left, status="A", event="Order", memo="m"):
    return (tn, 926, cust, left, left, None, 1, "", 0, 0, status, DAY, 1, date(2021, 3, 1), event, 0, "USB",
            1003, memo, None, None, DAY, "Job", None, None)


def profile_row(cust, pending, active, country="USB"):
    return (cust, country, 1003, pending, active, None, DAY, "Job", None, None)


def member(cust, expires=datetime(2022, 1, 1)):
    return (cust, "A", "USB", DAY, DAY, expires)


def tables(spark, tracker=(), ledger=(), profile=(), accounts=(), invoices=()):
    mk = spark.createDataFrame
    return PromotionTables(mk(list(accounts), ACCOUNTS), mk([], "customer_number bigint, entered_date timestamp_ntz"),
                           mk([], "customer_number bigint, merchant_id bigint"), mk(list(invoices), INVOICES),
                           mk(list(tracker), TRACKER), mk(list(ledger), LEDGER), mk(list(profile), PROFILE))


def bought(cust, rma=None):
    return (cust * 10, cust, Decimal("100"), DAY, 1, rma)


def settle_one(spark, **kw):
    tracker, ledger, profile, outcomes = T.settle(tables(spark, **kw), as_of=SETTLE)
    return ({r.tracker_id: r for r in tracker.collect()}, {r.transaction_number: r for r in ledger.collect()},
            profile.collect(), {r.tracker_id: r for r in outcomes.collect()})


def test_grant_dates_and_balance(spark):
    t = tables(spark, tracker=[award(1, 7, status=None, due=None, memo=None)], profile=[profile_row(7, None, 5)])
    tracker, ledger, profile, new_rows = G.grant_pending(t, as_of=datetime(2021, 3, 10, 12))
    row = new_rows.collect()[0]
    assert (row.activate_date, row.expire_date, row.transaction_number) == (date(2021, 4, 9), date(2021, 8, 7), 1)
    tr = tracker.collect()[0]
    assert (tr.point_status, tr.active_date, tr.point_trans_no, tr.memo) == ("P", date(2021, 4, 9), 1,
                                                                           "; Insert Pending Point")
    assert profile.collect()[0].pending_points == 2500


def test_grant_blocked_by_pending_courtesy_row(spark):
    t = tables(spark, tracker=[award(1, 7, status=None, due=None)],
               ledger=[ledger_row(50, 7, 2500, status="P", event="CourtesyPoint")])
    tracker, _, _, new_rows = G.grant_pending(t, as_of=datetime(2021, 3, 10, 12))
    assert new_rows.count() == 0 and tracker.collect()[0].point_status is None


def test_activation_balance_counts_positive_active_rows(spark):
    tr, led, prof, out = settle_one(
        spark, tracker=[award(1, 7, trans=40)],
        ledger=[ledger_row(40, 7, 2500, status="P", event="CourtesyPoint"), ledger_row(41, 7, 100),
                ledger_row(42, 7, 0), ledger_row(43, 7, -50)],
        profile=[profile_row(7, 2500, 0)], accounts=[member(7)], invoices=[bought(7)])
    assert led[40].status == "A" and led[40].available_balance == 2600
    assert tr[1].point_status == "A" and tr[1].memo.endswith(";Actived")
    assert (prof[0].pending_points, prof[0].active_points) == (0, 2500)
    assert prof[0].points_last_expire_date == datetime(2021, 8, 7, 12)


def test_short_pending_balance_misses_the_profile_step(spark):
    tr, led, prof, out = settle_one(
        spark, tracker=[award(1, 7, trans=40)], ledger=[ledger_row(40, 7, 2500, status="P", event="CourtesyPoint")],
        profile=[profile_row(7, 2499, 0)], accounts=[member(7)], invoices=[bought(7, rma=0)])
    assert led[40].status == "A"
    assert prof[0].pending_points == 2499
    assert tr[1].point_status == "E" and tr[1].memo.endswith(";Profile data error")


@pytest.mark.parametrize("accounts,invoices", [([member(7, datetime(2021, 4, 1))], [bought(7)]),
                                               ([member(7)], [bought(7, rma=99)])])
def test_revoke_when_no_longer_qualified(spark, accounts, invoices):
    tr, led, prof, out = settle_one(
        spark, tracker=[award(1, 7, trans=40)], ledger=[ledger_row(40, 7, 2500, status="P", event="CourtesyPoint")],
        profile=[profile_row(7, 3000, 0)], accounts=accounts, invoices=invoices)
    assert (led[40].left_points, led[40].status) == (0, "P")
    assert led[40].memo == "m;Cust Not Qualify"
    assert prof[0].pending_points == 500
    assert tr[1].point_status == "E" and out[1].qualified is False


def test_revoke_with_nothing_to_change_cuts_the_message(spark):
    tr, _, _, out = settle_one(spark, tracker=[award(1, 7, trans=40)])
    assert tr[1].memo == "; Insert Pending Point;Cust Not Qualify;Point Transaction update fail;Pr"
    assert (out[1].ledger_applied, out[1].profile_applied) == (False, False)


def test_second_award_of_a_customer_sees_the_first(spark):
    tr, led, prof, out = settle_one(
        spark, tracker=[award(1, 7, trans=40), award(2, 7, trans=41)],
        ledger=[ledger_row(40, 7, 2500, status="P", event="CourtesyPoint"),
                ledger_row(41, 7, 2500, status="P", event="CourtesyPoint")],
        profile=[profile_row(7, 2500, 0)], accounts=[member(7)], invoices=[bought(7)])
    assert led[40].available_balance == 2500 and led[41].available_balance == 5000
    assert (out[1].profile_applied, out[2].profile_applied) == (True, False)
    assert (tr[1].point_status, tr[2].point_status) == ("A", "E")


def test_yesterdays_award_waits_unless_catching_up(spark):
    t = tables(spark, tracker=[award(1, 7, trans=40, due=date(2021, 4, 8))],
               ledger=[ledger_row(40, 7, 2500, status="P", event="CourtesyPoint")],
               profile=[profile_row(7, 2500, 0)], accounts=[member(7)], invoices=[bought(7)])
    assert T.settle(t, as_of=SETTLE)[3].count() == 0
    caught = T.settle(t, as_of=SETTLE, catch_up=True)[0].collect()
    assert caught[0].point_status == "A"
