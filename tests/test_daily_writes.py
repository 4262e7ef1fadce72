"""What a daily run writes: only the key ranges that it changed. All tables are made up for the tests."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

from ledgerloom.plans import daily as D
from ledgerloom.plans import settle as T
from ledgerloom.plans.params import PromotionTables
from ledgerloom.sources.tables import table_path
from ledgerloom.sources.versions import Version, changed_ranges, read_version, write_version

from .oracle import rows_of
from .settle_model import settle_model
from .test_promotion_edges import ACCOUNTS, INVOICES, LEDGER, PROFILE, TRACKER

DAY = datetime(2021, 3, 9)


def award(tracker_id, customer, status=None, due=None, link=None):
    return (tracker_id, customer, tracker_id, DAY, DAY, tracker_id, DAY, 1, "USB", status, due, link, "m", DAY, "u", None, None)


def points(number, customer, status="V", left=100):
    return (number, 926, customer, 2500, left, None, 1, "", 0, 0, status, DAY, 1, date(2021, 3, 1), "Order", 0, "USB",
            1003, "m", None, None, DAY, "Job", None, None)


def balance(customer, pending, active):
    return (customer, "USB", 1003, pending, active, None, DAY, "Job", None, None)


def write_state(spark, folder, tracker, ledger, profile):
    for name, rows, schema in (("award_tracker", tracker, TRACKER), ("point_ledger", ledger, LEDGER),
                               ("customer_profile", profile, PROFILE)):
        spark.createDataFrame(rows, schema).write.parquet(table_path(folder, name))
    return {name: Version(table_path(folder, name)) for name in D.STATE_KEYS}


def load(spark, folder, accounts=(), invoices=()):
    mk = spark.createDataFrame
    return PromotionTables(mk(list(accounts), ACCOUNTS), mk([], "customer_number bigint, entered_date timestamp_ntz"),
                           mk([], "customer_number bigint, merchant_id bigint"), mk(list(invoices), INVOICES),
                           *[spark.read.parquet(table_path(folder, name)) for name in D.STATE_KEYS])


def test_a_day_with_one_grant_writes_one_range_of_each_table(spark, scratch):
    given = write_state(spark, scratch + "/given", [award(i, i, "A") for i in range(1, 950)] + [award(950, 7)],
                        [points(i, i % 50) for i in range(1, 950)], [balance(i, 0, 0) for i in range(1, 500)])
    before = load(spark, scratch + "/given")
    day = D.run_day(before)
    where = D.write_run(day, scratch + "/run", given, width=100)
    assert {name: sorted(v.ranges) for name, v in where.items()} == {
        "award_tracker": [9], "point_ledger": [9], "customer_profile": [0]}
    assert len(list(Path(table_path(scratch + "/run", "point_ledger")).glob("key_range=*"))) == 1
    written = D.load_run(spark, before, scratch + "/run")
    for got, want in ((written.tracker, day.tables.tracker), (written.ledger, day.tables.ledger),
                      (written.profile, day.tables.profile)):
        assert got.columns == want.columns and rows_of(got.toPandas(), want.columns) == rows_of(want.toPandas(), want.columns)
    assert written.ledger.count() == 950 and written.ledger.where("event_type = 'CourtesyPoint'").count() == 1


def test_a_quiet_day_writes_no_table(spark, scratch):
    given = write_state(spark, scratch + "/given", [award(1, 1, "A")], [points(1, 1)], [balance(1, 0, 0)])
    where = D.write_run(D.run_day(load(spark, scratch + "/given")), scratch + "/run", given)
    assert where == given and {p.name for p in Path(scratch, "run").iterdir()} == {"run_report.parquet"}


def test_versions_keep_all_other_rows(spark, scratch):
    rows = [(k, "old") for k in [None, -7, 0, 3, 9, 10, 25, 2 ** 60]]
    spark.createDataFrame(rows, "k bigint, v string").write.parquet(scratch + "/base")
    version = Version(scratch + "/base")
    for step, keys in enumerate([[-7, 9], [10, 25], [3, 2 ** 60]]):
        table = read_version(spark, version, "k", 10)
        changed = table.selectExpr("k", f"CASE WHEN k IN ({', '.join(map(str, keys))}) THEN 'new' ELSE v END AS v")
        ranges = changed_ranges([spark.createDataFrame([(k,) for k in keys], "k bigint")], 10)
        version = write_version(changed, version, ranges, f"{scratch}/{step}", "t", "k", 10)
    got = {r.k: r.v for r in read_version(spark, version, "k", 10).collect()}
    assert got == {k: "old" if k in (None, 0) else "new" for k, _ in rows}


def test_fifty_awards_of_one_customer_settle_in_one_pass(spark, scratch):
    due = date(2021, 4, 9)
    # Customer 1 qualifies, customer 2 doesn't; some awards share a ledger row or have none.
    tracker = [award(i, 1 + i % 2, "P", due, None if i % 11 == 0 else 1000 + i // 3) for i in range(1, 101)]
    ledger = [points(1000 + i, 1 + i % 2, "P" if i % 5 else "A", 70 * i - 300) for i in range(40)]
    profile = [balance(c, 2500 * n + 10, active) for c in (1, 2) for n, active in ((7, 0), (3, -1), (12, None), (12, None))]
    write_state(spark, scratch, tracker, ledger, profile)
    tables = load(spark, scratch, [(1, "A", "USB", DAY, DAY, datetime(2022, 1, 1))], [(5, 1, Decimal(10), DAY, 1, None)])
    got = T.settle(tables)
    want = settle_model(*[t.toPandas() for t in (tables.tracker, tables.ledger, tables.profile, tables.accounts,
                                                 tables.invoices)], datetime(2021, 4, 9, 12))
    import pandas as pd
    for frame, rows in zip(got, want):
        columns = frame.columns
        assert rows_of(frame.toPandas(), columns) == rows_of(pd.DataFrame(rows, columns=columns), columns)
    assert {(o[2], o[3], o[4]) for o in want[3]} >= {(True, True, True), (True, False, True), (False, True, False)}


def test_days_write_only_the_rows_in_play(spark, scratch):
    """One award is granted and one settled; the latter's ledger number also stands in another customer's row."""
    write_state(spark, scratch + "/given", [award(i, i, "A") for i in range(1, 950)] + [
        award(950, 1007), award(951, 1008, "P", date(2021, 3, 10), 500)],
        [points(i, i % 50) for i in range(1, 950)] + [points(500, 1008, "P")],
        [balance(i, 0, 0) for i in range(1, 500)] + [balance(1008, 2500, 0), balance(None, 1, 1)])
    before = load(spark, scratch + "/given")
    got = D.run_days(spark, before, scratch + "/days", date(2021, 3, 10), date(2021, 3, 10))
    want = D.run_day(before).tables
    for a, b in ((got.tracker, want.tracker), (got.ledger, want.ledger), (got.profile, want.profile)):
        assert a.columns == b.columns and rows_of(a.toPandas(), a.columns) == rows_of(b.toPandas(), b.columns)
    written = [spark.read.parquet(f"{scratch}/days/day=2021-03-10/attempt-*/{name}.parquet").count()
               for name in ("point_ledger", "customer_profile")]
    assert written == [4, 2]
