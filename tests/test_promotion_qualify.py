"""Qualification steps against a row-by-row model, plus hand-built edge cases."""

from datetime import datetime
from decimal import Decimal

import pytest

from ledgerloom.operators.filters import LOOSE
from ledgerloom.plans import promotion as P
from ledgerloom.plans import promotion_sql as S
from ledgerloom.plans.params import Promotion, PromotionTables

from .oracle import assert_same
from .promotion_model import Qualification

STEPS = {
    "enrolled": P.enrolled_customers_from_folder,
    "members": P.merchant_group_members_from_folder,
    "recent": P.member_recent_invoices_from_folder,
    "qualifying": P.qualifying_merchants_from_folder,
    "winners": P.winning_invoices_from_folder,
    "awards": P.qualify_awards_from_folder,
    "funnel": P.promotion_funnel_from_folder,
}


@pytest.mark.parametrize("which", ["sf_mid", "sf_odd"])
def test_steps_match_the_row_model(spark, request, which):
    folder = request.getfixturevalue(which)
    t = PromotionTables.load(spark, folder)
    want = Qualification(t.accounts.collect(), t.customers.collect(), t.contacts.collect(),
                         t.invoices.select(*P.INVOICE_COLUMNS).collect(), t.tracker.collect())
    assert want.awards and len(want.qualifying) > len(want.awards)
    for name, step in STEPS.items():
        got = [tuple(r) for r in step(spark, folder).collect()]
        assert len(got) == len(set(got)) and set(got) == getattr(want, name), name


@pytest.mark.parametrize("fn,sql", [(P.recent_invoices_from_folder, S.RECENT_INVOICES_SQL),
                                    (P.valid_memberships_from_folder, S.VALID_MEMBERSHIPS_SQL)])
def test_matches_expected_sql(spark, sf_mid, fn, sql):
    assert_same(fn(spark, sf_mid), sql, sf_mid)


def _tables(spark, accounts, customers, contacts, invoices, tracker=None):
    acc = spark.createDataFrame(accounts, "customer_number bigint, status string, country_code string, "
                                "in_date timestamp_ntz, start_date timestamp_ntz, expiration_date timestamp_ntz")
    cus = spark.createDataFrame(customers, "customer_number bigint, entered_date timestamp_ntz")
    con = spark.createDataFrame(contacts, "customer_number bigint, merchant_id bigint")
    inv = spark.createDataFrame(invoices, "invoice_number bigint, customer_number bigint, "
                                "invoice_amount decimal(19,4), invoice_date timestamp_ntz, "
                                "so_number bigint, rma_number bigint")
    trk = spark.createDataFrame(tracker or [], ", ".join(
        f"{c} {t}" for c, t in [("tracker_id", "bigint"), ("customer_number", "bigint"), ("merchant_id", "bigint"),
                                ("entered_date", "timestamp_ntz"), ("enrolled_date", "timestamp_ntz"),
                                ("qualify_invoice_number", "bigint"), ("invoice_date", "timestamp_ntz"),
                                ("so_number", "bigint"), ("country_code", "string"), ("point_status", "string"),
                                ("active_date", "date"), ("point_trans_no", "bigint"), ("memo", "string"),
                                ("in_date", "timestamp_ntz"), ("in_user", "string"),
                                ("last_edit_date", "timestamp_ntz"), ("last_edit_user", "string")]))
    empty = spark.createDataFrame([], "x int")
    return PromotionTables(acc, cus, con, inv, trk, empty, empty)


def _acct(c, when, status="A"):
    return (c, status, "USB", when, when, datetime(2022, 1, 1))


def test_threshold_is_strict_and_lowest_invoice_wins(spark):
    enrolled_on = datetime(2021, 3, 1)
    t = _tables(spark,
                [_acct(1, enrolled_on), _acct(2, enrolled_on)],
                [(1, enrolled_on), (2, enrolled_on)],
                [(1, 10), (2, 20)],
                [(101, 1, Decimal("500.00"), datetime(2021, 3, 10), 1, None),
                 (205, 2, Decimal("300.00"), datetime(2021, 3, 9), 2, None),
                 (203, 2, Decimal("200.01"), datetime(2021, 3, 10, 23, 59), 3, 0)])
    rows = P.qualify_awards(t, as_of=datetime(2021, 3, 10, 12)).collect()
    assert [(r.merchant_id, r.qualify_invoice_number, r.tracker_id) for r in rows] == [(20, 203, 1)]


def test_invoice_day_window(spark):
    day = datetime(2021, 2, 20)
    t = _tables(spark, [_acct(1, day)], [(1, day)], [(1, 10)],
                [(1, 1, Decimal("600"), datetime(2021, 3, 9, 0, 0), 1, None),       # yesterday midnight: counted
                 (2, 1, Decimal("600"), datetime(2021, 3, 8, 23, 59), 2, None),      # two days back: not counted
                 (3, 1, Decimal("600"), datetime(2021, 3, 11), 3, None)])            # tomorrow: counted
    enrolled = P.enrolled_customers(t.accounts, t.customers, t.contacts, t.tracker)
    recent = P.member_recent_invoices(t.invoices, t.contacts, enrolled, as_of=datetime(2021, 3, 10, 12))
    assert sorted(r.invoice_number for r in recent.collect()) == [1, 3]


def test_enrolment_age_limit(spark):
    promo = Promotion(begin=datetime(2021, 1, 1))
    t = _tables(spark,
                [_acct(1, datetime(2021, 2, 8, 23)), _acct(2, datetime(2021, 2, 7, 23))],
                [(1, datetime(2021, 2, 1)), (2, datetime(2021, 2, 1))],
                [(1, 10), (2, 20)],
                [(1, 1, Decimal("600"), datetime(2021, 3, 10), 1, None),
                 (2, 2, Decimal("600"), datetime(2021, 3, 10), 2, None)])
    enrolled = P.enrolled_customers(t.accounts, t.customers, t.contacts, t.tracker, promo)
    recent = P.member_recent_invoices(t.invoices, t.contacts, enrolled, promo, as_of=datetime(2021, 3, 10, 12))
    # 30 calendar days before the run is eligible, 31 is not.
    assert [r.merchant_id for r in recent.collect()] == [10]


def test_memberships_compare_by_a_collation_on_request(spark):
    day = datetime(2021, 3, 1)
    t = _tables(spark, [_acct(1, day), _acct(2, day, "a"), _acct(3, day, "A "), _acct(4, day, "B")],
                [(c, day) for c in range(1, 5)], [(c, c) for c in range(1, 5)], [])
    found = [sorted(r.customer_number for r in P.enrolled_customers(t.accounts, t.customers, t.contacts, t.tracker, promo).collect())
             for promo in (Promotion(), Promotion(collation=LOOSE))]
    assert found == [[1], [1, 2, 3]]


def test_period_end_is_inclusive_at_midnight(spark):
    t = _tables(spark,
                [_acct(1, datetime(2021, 3, 15)), _acct(2, datetime(2021, 3, 15, 0, 1))],
                [(1, datetime(2021, 3, 1)), (2, datetime(2021, 3, 1))],
                [(1, 10), (2, 20)], [])
    got = P.enrolled_customers(t.accounts, t.customers, t.contacts, t.tracker).collect()
    assert [r.customer_number for r in got] == [1]


def test_shared_invoice_counts_once_per_merchant(spark):
    day = datetime(2021, 3, 1)
    t = _tables(spark, [_acct(1, day), _acct(2, day)], [(1, day), (2, day)],
                [(1, 10), (2, 10), (2, 10)],
                [(7, 1, Decimal("300"), datetime(2021, 3, 10), 1, None),
                 (7, 1, Decimal("300"), datetime(2021, 3, 10), 1, None)])
    assert P.qualify_awards(t, as_of=datetime(2021, 3, 10, 12)).count() == 0
    literal = P.literal_qualified_rows(t, as_of=datetime(2021, 3, 10, 12)).collect()
    # Literally: 3 enrolled rows x 3 contact rows give 9 member rows (3 for customer 1);
    # 2 invoice copies x 3 member rows give 6 winning rows (sum 1,800 > 500);
    # 3 member rows x 6 winning rows are inserted.
    assert sum(r.copies for r in literal) == 18


def test_literal_rows_of_a_customer_in_two_merchants(spark):
    day = datetime(2021, 3, 1)
    t = _tables(spark, [_acct(1, day)], [(1, day)], [(1, 10), (1, 20)],
                [(7, 1, Decimal("600"), datetime(2021, 3, 10), 1, None)])
    rows = P.literal_qualified_rows(t, as_of=datetime(2021, 3, 10, 12)).drop("copies"), \
        P.literal_qualified_rows(t, as_of=datetime(2021, 3, 10, 12)).collect()
    # The invoice is the lowest of both merchants, so its 2 rows are picked twice; 2 member rows each.
    assert sum(r.copies for r in rows[1]) == 8
    assert rows[0].distinct().count() == len(rows[1])


def test_tracked_merchant_gets_no_new_row(spark):
    day = datetime(2021, 3, 1)
    tracker = [(9, 5, 10, day, day, 1, day, 1, "USB", "A", None, None, None, day, "x", None, None)]
    t = _tables(spark, [_acct(1, day)], [(1, day)], [(1, 10)],
                [(1, 1, Decimal("900"), datetime(2021, 3, 10), 1, None)], tracker)
    assert P.qualify_awards(t, as_of=datetime(2021, 3, 10, 12)).count() == 0


def test_rerun_with_same_clock_adds_nothing(spark, sf_mid):
    t = PromotionTables.load(spark, sf_mid)
    new = P.qualify_awards(t).cache()
    assert new.count() > 0
    again = P.qualify_awards(t.with_state(t.tracker.unionByName(new), t.ledger, t.profile))
    assert again.count() == 0
