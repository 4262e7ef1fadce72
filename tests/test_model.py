"""The outcome model against what settling decides for awards that it has not learnt from."""

import os

from pyspark.sql import Observation
from pyspark.sql import functions as F

from ledgerloom.plans import model as M
from ledgerloom.plans.params import PromotionTables
from ledgerloom.plans.settle import settle

from .conftest import data_root


def test_predicts_awards_due_today(spark):
    tables = PromotionTables.load(spark, os.path.join(data_root(), "sf0.1"))
    predicted = {r.tracker_id: r.predicted for r in M.award_outcome_model(tables).collect()}
    settled = [(r.point_status, predicted[r.tracker_id]) for r in settle(tables)[3].collect()]
    right = [sum(s == p == status for s, p in settled) / sum(s == status for s, _ in settled) for status in "AE"]
    assert sum(right) / 2 > 0.8, right


def test_scores_every_pending_award(spark, sf_mid):
    tables = PromotionTables.load(spark, sf_mid)
    scores = M.award_outcome_model(tables)
    assert scores.count() == tables.tracker.where("point_status = 'P'").count()
    assert scores.where("p_activate between 0 and 1").count() == scores.count()


def test_without_overdue_awards_settled_ones_teach(spark, sf_small):
    tables = PromotionTables.load(spark, sf_small)
    due_later = tables.tracker.where("active_date >= date'2021-04-09' or point_status <> 'P'")
    scores = M.award_outcome_model(tables.with_state(due_later, tables.ledger, tables.profile))
    assert scores.count() == due_later.where("point_status = 'P'").count() > 0
    assert scores.where("p_activate between 0 and 1 and predicted in ('A', 'E')").count() == scores.count()


def test_without_any_outcome_nothing_is_predicted(spark, sf_small):
    tables = PromotionTables.load(spark, sf_small)
    pending = tables.tracker.where("active_date >= date'2021-04-09' and point_status = 'P'")
    scores = M.award_outcome_model(tables.with_state(pending, tables.ledger, tables.profile))
    assert scores.count() > 0 and scores.where("p_activate is not null or predicted is not null").count() == 0


def test_predicts_in_a_session_that_has_observed_a_query(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    rows = spark.range(40).select(*[(F.col("id") % 2).cast("double").alias(name) for name in [*M.FEATURES, "label"]])
    right = M.fit_outcome_model(rows).transform(rows).where("prediction = label").count()
    assert (seen.get["n"], right) == (3, 40)
