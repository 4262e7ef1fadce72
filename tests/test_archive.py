"""Archive steps against expected-result SQL, plus conservation and rerun safety."""

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import archive as A
from ledgerloom.plans import archive_sql as S
from ledgerloom.sources.tables import scan_table, write_table

from .oracle import assert_same

CASES = [
    (A.select_retired_items_from_folder, S.SELECT_RETIRED_ITEMS_SQL),
    (A.count_retired_items_from_folder, S.COUNT_RETIRED_ITEMS_SQL),
    (A.archive_batches_from_folder, S.ARCHIVE_BATCHES_SQL),
    (A.archive_moved_counts_from_folder, S.ARCHIVE_MOVED_COUNTS_SQL),
    (A.archive_retired_items_from_folder, S.ARCHIVE_RETIRED_ITEMS_SQL),
    (A.archive_live_items_from_folder, S.ARCHIVE_LIVE_ITEMS_SQL),
    (A.archive_overlap_items_from_folder, S.ARCHIVE_OVERLAP_ITEMS_SQL),
    (A.promotion_code_usage_from_folder, S.PROMOTION_CODE_USAGE_SQL),
    (A.archive_code_backlog_from_folder, S.ARCHIVE_CODE_BACKLOG_SQL),
    (A.missed_retired_items_from_folder, S.MISSED_RETIRED_ITEMS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "sf_odd"])
def test_matches_expected_sql(spark, request, which, fn, sql):
    folder = request.getfixturevalue(which)
    assert_same(fn(spark, folder), sql, folder)


ITEM = "transaction_number bigint, promotion_code string, payload string"


def _items(spark, n, code="R1", start=1):
    return spark.createDataFrame([(start + i, code, "p") for i in range(n)], ITEM)


def test_batches_and_cap(spark):
    items = _items(spark, 1200).unionByName(_items(spark, 5, None, 5000)).unionByName(_items(spark, 5, "r1", 6000))
    retired = spark.createDataFrame([("R1",), ("R1",), ("R9",)], "promotion_code string")
    counts = {r.batch_number: r.n_moved for r in A.moved_counts(A.archive_batches(items, retired)).collect()}
    assert counts == {1: 500, 2: 500, 3: 200}
    assert A.count_retired(items, retired).first().n == 2400   # a code listed twice counts twice
    capped = A.moved_counts(A.archive_batches(items, retired, limit=600)).agg(F.sum("n_moved")).first()[0]
    assert capped == 1000                                       # the cap is checked before each batch


def test_codes_alike_but_for_case_and_trailing_blanks(spark):
    codes = ["R1", "r1", "R1 ", "r1   ", " R1", "R1\t", "É2", "é2 ", "E2", None, "B3", "b3"]
    items = spark.createDataFrame([(i, c, "p") for i, c in enumerate(codes)], ITEM)
    retired = spark.createDataFrame([("R1",), ("R1",), ("r1  ",), ("É2",), ("B3 ",), ("b3",), (None,)], "promotion_code string")
    got = {r.promotion_code: r.retired_code for r in A.missed_retired(items, retired).collect()}
    assert got == {"r1": "R1", "R1 ": "R1", "r1   ": "R1", "é2 ": "É2", "B3": "B3 "}


def test_nothing_retired_changes_nothing(spark):
    items = _items(spark, 10)
    history = spark.createDataFrame([], ITEM)
    retired = spark.createDataFrame([("X",)], "promotion_code string")
    live, hist, batches = A.archive_retired(items, history, retired)
    assert live.count() == 10 and hist.count() == 0 and batches.count() == 0


def test_rows_conserved_and_rerun_after_interruption(spark, scratch):
    items = _items(spark, 700).unionByName(_items(spark, 50, "KEEP", 10_000))
    history = spark.createDataFrame([(3, "R1", "p"), (3, "R1", "p")], ITEM)
    retired = spark.createDataFrame([("R1",)], "promotion_code string")
    report = A.run_archive(items, history, retired, scratch + "/run1")
    live = scan_table(spark, scratch + "/run1", "promotion_items")
    hist = scan_table(spark, scratch + "/run1", "promotion_items_history")
    assert live.count() == 50 and hist.count() == 2 + 699
    assert {r.batch_number: r.n_moved for r in report.collect()} == {1: 500, 2: 200}
    # A run that stopped after writing history: rerun from the old live table.
    rerun = A.run_archive(items, hist, retired, scratch + "/run2")
    hist2 = scan_table(spark, scratch + "/run2", "promotion_items_history")
    live2 = scan_table(spark, scratch + "/run2", "promotion_items")
    assert hist2.count() == hist.count() and live2.count() == 50
    assert rerun.agg(F.sum("n_moved")).first()[0] == 700


def test_archiving_without_a_cap_leaves_nothing_retired(spark, sf_mid):
    items, history, retired = A._load(spark, sf_mid)
    got = A.archive_all_retired_from_folder(spark, sf_mid)
    codes = {r[0] for r in retired.collect()}
    live = got.where("place = 'live'")
    assert live.where(F.col("promotion_code").isin(*[c for c in codes if c])).count() == 0
    expected = {r[0] for r in items.unionByName(history).select("transaction_number").collect()}
    assert {r[0] for r in got.select("transaction_number").collect()} == expected
