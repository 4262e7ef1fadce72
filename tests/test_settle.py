"""Settling against a one-award-at-a-time model, plus expected-result SQL for the simple checks."""

from collections import Counter
from datetime import datetime

import pandas as pd
import pytest

from ledgerloom.plans import settle as T
from ledgerloom.plans import settle_sql as S
from ledgerloom.plans.params import PromotionTables

from .oracle import assert_same, rows_of
from .settle_model import settle_model

CASES = [
    (T.due_awards_from_folder, S.DUE_AWARDS_SQL),
    (T.due_awards_catch_up_from_folder, S.DUE_AWARDS_CATCH_UP_SQL),
    (T.stranded_awards_from_folder, S.STRANDED_AWARDS_SQL),
    (T.still_qualified_from_folder, S.STILL_QUALIFIED_SQL),
    (T.active_balance_from_folder, S.ACTIVE_BALANCE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "sf_odd"])
def test_matches_expected_sql(spark, request, which, fn, sql):
    folder = request.getfixturevalue(which)
    assert_same(fn(spark, folder), sql, folder)


def _same_rows(got_pdf, want_records, columns):
    want = pd.DataFrame(want_records, columns=columns)
    assert rows_of(got_pdf, columns) == rows_of(want, columns)


@pytest.mark.parametrize("which", ["sf_mid", "sf_odd"])
def test_settle_matches_sequential_model(spark, request, which):
    folder = request.getfixturevalue(which)
    t = PromotionTables.load(spark, folder)
    as_of = datetime(2021, 4, 9, 12)
    tracker, ledger, profile, outcomes = T.settle(t, as_of=as_of)
    m_tracker, m_ledger, m_profile, m_outcomes = settle_model(
        t.tracker.toPandas(), t.ledger.toPandas(), t.profile.toPandas(), t.accounts.toPandas(),
        t.invoices.toPandas(), as_of)
    got = outcomes.toPandas()
    assert rows_of(got, T.OUTCOME_COLUMNS) == sorted(m_outcomes)
    assert len(m_outcomes) > 0 and not got["qualified"].all()
    counts = {tuple(r)[:3]: r.n for r in T.settle_outcome_counts_from_folder(spark, folder).collect()}
    assert counts == Counter(o[2:5] for o in m_outcomes)
    _same_rows(tracker.toPandas(), m_tracker, t.tracker.columns)
    _same_rows(ledger.toPandas(), m_ledger, t.ledger.columns)
    _same_rows(profile.toPandas(), m_profile, t.profile.columns)


def test_balances_never_go_negative(spark, sf_odd):
    t = PromotionTables.load(spark, sf_odd)
    before = t.profile.where("pending_points < 0 or active_points < 0").count()
    _, _, profile, _ = T.settle(t)
    assert profile.where("pending_points < 0 or active_points < 0").count() == before
    assert profile.count() == t.profile.count()


def test_daily_run_is_written_whole_and_resumes(spark, sf_small, scratch):
    from datetime import date

    from ledgerloom.plans import daily as D
    sources = PromotionTables.load(spark, sf_small)
    root = scratch + "/days"
    first = D.run_days(spark, sources, root, date(2021, 3, 10), date(2021, 3, 11))
    assert D.latest_complete_day(spark, root, date(2021, 3, 10), date(2021, 3, 12)) == date(2021, 3, 11)
    # Resume: the two completed days are read back, only the third is computed.
    resumed = D.run_days(spark, sources, root, date(2021, 3, 10), date(2021, 3, 12))
    direct = D.run_days(spark, sources, scratch + "/direct", date(2021, 3, 10), date(2021, 3, 12))
    for a, b in [(resumed.tracker, direct.tracker), (resumed.ledger, direct.ledger),
                 (resumed.profile, direct.profile)]:
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert first.tracker.count() <= resumed.tracker.count()
    # A rerun of a day grants nothing twice.
    again = D.run_day(resumed, as_of=datetime(2021, 3, 12, 12))
    granted = {r.step: r.applied for r in again.report.collect()}["granted"]
    assert granted == 0 or again.tables.ledger.where("event_type = 'CourtesyPoint' and status = 'P'") \
        .groupBy("customer_number").count().where("count > 1").count() == 0


def test_multi_day_run_keeps_links_and_balances_sound(spark, sf_small, scratch):
    from datetime import date

    from pyspark.sql import functions as F

    from ledgerloom.plans import daily as D
    from ledgerloom.plans.reports import award_ledger_consistency

    sources = PromotionTables.load(spark, sf_small)
    end = D.run_days(spark, sources, scratch + "/days", date(2021, 4, 6), date(2021, 4, 10))
    before = {r.tracker_id for r in award_ledger_consistency(sources.tracker, sources.ledger).collect()}
    after = award_ledger_consistency(end.tracker, end.ledger).collect()
    # Awards linked by the runs point at a courtesy row of their customer in a matching state.
    assert {r.tracker_id for r in after} <= before
    grants = end.ledger.join(sources.ledger.select("transaction_number"), "transaction_number", "left_anti")
    assert grants.where("status = 'P'").groupBy("customer_number").count().where("count > 1").count() == 0
    negative_before = sources.profile.where("pending_points < 0 or active_points < 0").count()
    assert end.profile.where("pending_points < 0 or active_points < 0").count() <= negative_before
    assert end.tracker.count() >= sources.tracker.count()
    assert end.tracker.where(F.col("point_status").isin("A", "E")).count() >= \
        sources.tracker.where(F.col("point_status").isin("A", "E")).count()


def test_days_restart_after_a_stop_in_any_write(spark, sf_small, scratch, monkeypatch):
    from datetime import date
    from pathlib import Path

    from ledgerloom.plans import daily as D
    sources = PromotionTables.load(spark, sf_small)
    root, day = scratch + "/days", date(2021, 3, 10)
    # What two stopped attempts leave: a table being written, and one written without the report.
    Path(D.day_folder(root, day), "attempt-1", "award_tracker.parquet", "_temporary").mkdir(parents=True)
    sources.tracker.write.parquet(D.day_folder(root, day) + "/attempt-2/award_tracker.parquet")
    assert D.complete_attempt(spark, D.day_folder(root, day)) is None
    first = D.run_days(spark, sources, root, day, day)

    def no_day(*args, **kwargs):
        raise AssertionError("a complete day was computed again")

    monkeypatch.setattr(D, "run_day", no_day)
    again = D.run_days(spark, sources, root, day, day)
    assert first.tracker.exceptAll(again.tracker).count() == 0


def test_stranded_awards_are_settled(spark, sf_mid):
    stranded = {r.tracker_id: r.active_date for r in T.stranded_awards(PromotionTables.load(spark, sf_mid).tracker).collect()}
    got = T.settle_catch_up_outcomes_from_folder(spark, sf_mid).collect()
    assert {r.tracker_id: r.active_date for r in got} == stranded
    assert all((r.point_status == "A") == (r.qualified and r.ledger_applied and r.profile_applied) for r in got)
