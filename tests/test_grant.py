"""Granting steps against expected-result SQL, and the no-second-grant law."""

import pytest

from ledgerloom.plans import grant as G
from ledgerloom.plans import grant_sql as S
from ledgerloom.plans.params import PromotionTables

from .oracle import assert_same

CASES = [
    (G.new_award_worklist_from_folder, S.NEW_AWARD_WORKLIST_SQL),
    (G.grant_pending_points_from_folder, S.GRANT_PENDING_POINTS_SQL),
    (G.grant_tracker_state_from_folder, S.GRANT_TRACKER_STATE_SQL),
    (G.grant_profile_state_from_folder, S.GRANT_PROFILE_STATE_SQL),
    (G.grant_profile_choice_from_folder, S.GRANT_PROFILE_CHOICE_SQL),
    (G.blocked_customers_from_folder, S.BLOCKED_CUSTOMERS_SQL),
    (G.latest_courtesy_transaction_from_folder, S.LATEST_COURTESY_TRANSACTION_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "sf_odd"])
def test_matches_expected_sql(spark, request, which, fn, sql):
    folder = request.getfixturevalue(which)
    assert_same(fn(spark, folder), sql, folder)


def test_second_run_grants_nothing(spark, sf_mid):
    t = PromotionTables.load(spark, sf_mid)
    tracker, ledger, profile, new_rows = G.grant_pending(t)
    assert new_rows.count() > 0
    again = G.grant_pending(t.with_state(tracker.cache(), ledger.cache(), profile.cache()))
    # Customers granted once now hold a pending courtesy row, so nothing repeats for them.
    assert again[3].join(new_rows.select("customer_number"), "customer_number", "left_semi").count() == 0
