"""Profile merges, listed grants, dangling references and the terms audit against row-by-row versions."""

import os
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest

from ledgerloom.plans import audit as A
from ledgerloom.plans import profiles as P
from ledgerloom.plans.params import PromotionTables
from ledgerloom.sources.tables import scan_table

from .test_promotion_edges import LEDGER, PROFILE, ledger_row, profile_row
from .test_workbooks import make_xlsx


@pytest.mark.parametrize("which", ["sf_mid", "sf_odd"])
def test_unknown_references(spark, request, which):
    folder = request.getfixturevalue(which)
    want = set()
    for (table, column), users in A.REFERENCES.items():
        known = {r[0] for r in scan_table(spark, folder, table, [column]).collect()}
        for user in users:
            counts = Counter(r[0] for r in scan_table(spark, folder, user[0], [user[1]]).collect())
            want |= {(*user, value, n) for value, n in counts.items() if value is not None and value not in known}
    got = [tuple(r) for r in A.unknown_references_from_folder(spark, folder).collect()]
    assert want and len(got) == len(want) and set(got) == want


@pytest.mark.parametrize("which", ["sf_mid", "sf_odd"])
def test_award_terms(spark, request, which):
    folder = request.getfixturevalue(which)
    t = PromotionTables.load(spark, folder)
    begin, end = datetime(2021, 2, 15), datetime(2021, 3, 15)
    new = {r.customer_number for r in t.customers.collect() if begin <= r.entered_date <= end}
    enrolled = defaultdict(set)
    for r in t.accounts.collect():
        if r.status == "A" and r.country_code == "USB" and begin <= r.in_date <= end and r.customer_number in new:
            enrolled[r.customer_number].add(r.in_date.date())
    contacts, spent = defaultdict(set), defaultdict(Counter)
    for r in t.contacts.collect():
        contacts[r.merchant_id].add(r.customer_number)
    for r in {r.invoice_number: r for r in t.invoices.collect()}.values():
        if not r.rma_number:
            spent[r.customer_number][r.invoice_date.date()] += r.invoice_amount
    awards = Counter(r.merchant_id for r in t.tracker.collect())
    want = {}
    for merchant, people in contacts.items():
        joined = [c for c in people if c in enrolled]
        if joined:
            total = Counter()
            for c in people:
                for day, amount in spent[c].items():
                    total[day] += amount
            met = [start + timedelta(n) for start in {d for c in joined for d in enrolled[c]} for n in range(31)
                   if sum(total[start + timedelta(i)] for i in range(n + 1)) >= 500]
            want[merchant] = (len(joined), min(met, default=None), awards[merchant], bool(met) and not awards[merchant])
    got = {r.merchant_id: tuple(r)[1:] for r in A.award_terms_audit_from_folder(spark, folder).collect()}
    assert got == want and {w[3] for w in want.values()} == {True, False}


def test_merged_profiles_keep_all_points_and_merge_once(spark, sf_mid, scratch):
    profile, imported = (scan_table(spark, sf_mid, n) for n in ("customer_profile", "customer_profile_import"))
    want = defaultdict(lambda: [0, 0, 0])
    for r in {tuple(r): r for r in profile.collect() + imported.collect()}.values():
        entry = want[r.customer_number, r.country_code]
        entry[0] += r.pending_points or 0
        entry[1] += r.active_points or 0
        entry[2] += 1
    merged = P.merge_imported_profiles(profile, imported, scratch + "/1")
    got = {(r.customer_number, r.country_code): [r.pending_points, r.active_points, r.n_merged] for r in merged.collect()}
    assert got == want and max(n for *_, n in want.values()) > 2
    written = scan_table(spark, scratch + "/1", "customer_profile")
    assert written.schema == profile.schema
    P.merge_imported_profiles(written, imported, scratch + "/2", scan_table(spark, scratch + "/1", "imported_profiles"))
    points = [{(r.customer_number, r.country_code): (r.pending_points, r.active_points) for r in
               scan_table(spark, f"{scratch}/{n}", "customer_profile").collect()} for n in (1, 2)]
    assert points[0] == points[1]


def test_listed_customers_get_points_once(spark, scratch):
    # Customers and workbooks made up for the test; one file is damaged on purpose.
    sheet = lambda *cells: make_xlsx([("List", [(1, ["x"]), *((i, [c]) for i, c in enumerate(cells, 2))])])
    files = spark.createDataFrame([("a", sheet("5", "6", "5", "n/a", None, "+8")), ("b", sheet("6", "7", "9" * 30)), ("c", b"PK")],
                                  "path string, content binary")
    ledger = spark.createDataFrame([ledger_row(40, 7, 2500, "P", "CourtesyPoint"), ledger_row(41, 5, 10)], LEDGER)
    profile = spark.createDataFrame([profile_row(5, 100, 0), profile_row(6, 1, 1, "CAN")], PROFILE)
    got = P.grant_listed_customers(files, ledger, profile, scratch + "/1").collect()
    assert sorted(map(tuple, got)) == [(5, 2, True, False), (6, 2, True, True), (7, 1, False, False), (8, 1, True, True)]
    rejects = scan_table(spark, scratch + "/1", "rejects").collect()
    assert sorted((r.path, r.row_number or 0) for r in rejects) == [("a", 5), ("a", 6), ("b", 4), ("c", 0)]
    new_ledger, new_profile = (scan_table(spark, scratch + "/1", n) for n in ("point_ledger", "customer_profile"))
    added = new_ledger.where("transaction_number > 41").collect()
    assert sorted((r.customer_number, r.transaction_number, r.status, r.left_points, r.activate_date) for r in added) == [
        (c, 42 + i, "P", 2500, date(2021, 4, 9)) for i, c in enumerate((5, 6, 8))]
    assert {(r.customer_number, r.country_code): r.pending_points for r in new_profile.collect()} == {
        (5, "USB"): 2600, (6, "CAN"): 1, (6, "USB"): 2500, (8, "USB"): 2500}
    again = P.grant_listed_customers(files, new_ledger, new_profile, scratch + "/2")
    assert again.where("granted").count() == 0 and os.path.isdir(scratch + "/2/point_ledger.parquet")
