"""Random small settling scenarios against the one-award-at-a-time model."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerloom.plans import promotion as P
from ledgerloom.plans import settle as T
from ledgerloom.plans.params import PromotionTables

from .oracle import rows_of
from .settle_model import settle_model
from .test_promotion_edges import ACCOUNTS, INVOICES, LEDGER, PROFILE, TRACKER

# Every scenario is made up for the test.
RUN = datetime(2021, 4, 9, 12)
DAY = datetime(2021, 3, 1)
customers = st.integers(1, 3)
points = st.one_of(st.none(), st.integers(-100, 6000))


@st.composite
def scenario(draw):
    n_awards = draw(st.integers(1, 4))
    awards = []
    for i in range(n_awards):
        due = draw(st.sampled_from([date(2021, 4, 9), date(2021, 4, 9), date(2021, 4, 8)]))
        awards.append((i + 1, draw(customers), 10 + i, DAY, DAY, 500 + i, DAY, 900 + i, "USB", "P", due,
                       draw(st.sampled_from([40, 41, 42, 43, None])),
                       draw(st.sampled_from(["; Insert Pending Point", None])), DAY, "B2B Courtesyjob", None, None))
    ledger = []
    for tn in range(40, 46):
        ledger.append((tn, 926, draw(customers), 2500, draw(st.integers(-50, 2500)), None, 1, "", 0, 0,
                       draw(st.sampled_from(["P", "A", "V"])), DAY, 1, date(2021, 3, 1),
                       draw(st.sampled_from(["CourtesyPoint", "Order"])), 0, draw(st.sampled_from(["USB", "USB", "CAN"])),
                       1003, draw(st.sampled_from(["m", None])), None, None, DAY, "Job", None, None))
    profile = []
    for _ in range(draw(st.integers(0, 5))):
        row = (draw(customers), draw(st.sampled_from(["USB", "USB", "CAN"])), 1003, draw(points), draw(points),
               None, DAY, "Job", None, None)
        profile.extend([row] * draw(st.integers(1, 2)))
    accounts = [(c, "A", "USB", DAY, DAY, DAY + timedelta(days=draw(st.sampled_from([10, 400]))))
                for c in range(1, 4) if draw(st.booleans())]
    invoices = [(100 + c, c, Decimal("10"), DAY, 1, draw(st.sampled_from([None, 0, 7])))
                for c in range(1, 4) if draw(st.booleans())]
    return awards, ledger, profile, accounts, invoices


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(scenario())
def test_settle_matches_model(spark, data):
    awards, ledger, profile, accounts, invoices = data
    mk = spark.createDataFrame
    t = PromotionTables(mk(accounts, ACCOUNTS), mk([], "customer_number bigint, entered_date timestamp_ntz"),
                        mk([], "customer_number bigint, merchant_id bigint"), mk(invoices, INVOICES),
                        mk(awards, TRACKER), mk(ledger, LEDGER), mk(profile, PROFILE))
    tracker, new_ledger, new_profile, outcomes = T.settle(t, as_of=RUN)
    m_tracker, m_ledger, m_profile, m_outcomes = settle_model(
        t.tracker.toPandas(), t.ledger.toPandas(), t.profile.toPandas(), t.accounts.toPandas(),
        t.invoices.toPandas(), RUN)
    assert rows_of(outcomes.toPandas(), T.OUTCOME_COLUMNS) == sorted(m_outcomes)
    for got, want, cols in [(tracker, m_tracker, t.tracker.columns), (new_ledger, m_ledger, t.ledger.columns),
                            (new_profile, m_profile, t.profile.columns)]:
        assert rows_of(got.toPandas(), cols) == rows_of(pd.DataFrame(want, columns=cols), cols)


def test_partition_count_changes_no_result(spark, sf_mid):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = P.qualify_awards_from_folder(spark, sf_mid).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = P.qualify_awards_from_folder(spark, sf_mid).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(a) == sorted(b)
