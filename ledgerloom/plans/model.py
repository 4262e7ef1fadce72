"""Predict whether a pending award will be activated or revoked.

The model learns from all awards whose end is known: those settled in earlier runs, with their features
rebuilt as they stood before settling, and those whose due day has passed without a run, which settling
them now shows. Features are what settling checks: a membership valid on the due day, an invoice that was
not returned, the linked ledger row and the profile balance. Whether an outcome was recorded by an earlier
run is a feature too, since recorded outcomes may follow from rules or corrections of their time; pending
awards are judged as the unrecorded ones, if there are any. Every feature is a per-customer aggregate
joined to the awards, so the large tables are reduced before they meet the tracker.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import ts_lit
from ..sources.tables import stored
from .params import DEFAULT_PROMOTION, SETTLE_AS_OF, Promotion, PromotionTables
from .settle import settlement

FEATURES = ["valid_membership", "unreturned_invoice", "linked_ledger_row", "points_cover_award",
            "pending_points", "earlier_awards", "recorded"]


def award_features(tables: PromotionTables, promo: Promotion = DEFAULT_PROMOTION, as_of=SETTLE_AS_OF) -> DataFrame:
    """One row per pending or settled award with its features before it is, or was, settled.

    Awards already overdue are judged at ``as_of``, when they would be settled, the others at noon of
    their due day. ``earlier_awards`` counts the customer's pending awards that are settled first. The
    points that a settled award and those after it took are given back to the balance; both outcomes
    take them, so this does not tell how an award ended.
    """
    order = Window.partitionBy("customer_number", "recorded").orderBy("active_date", "tracker_id")
    noon = F.to_timestamp_ntz(F.concat(F.col("active_date").cast("string"), F.lit(" 12:00:00")))
    settled = F.col("recorded") == 1
    awards = tables.tracker.where("point_status in ('P', 'A', 'E') and active_date is not null") \
        .withColumn("recorded", (F.col("point_status") != "P").cast("double")) \
        .select("tracker_id", "customer_number", "point_trans_no", "active_date", "point_status", "recorded",
                F.when(settled, noon).otherwise(F.greatest(noon, ts_lit(as_of))).alias("due"),
                F.when(settled, 0).otherwise(F.row_number().over(order) - 1).cast("double").alias("earlier_awards"),
                F.when(settled, F.count("*").over(order.rowsBetween(0, Window.unboundedFollowing))).otherwise(0).alias("taken"))
    customers = awards.select("customer_number").distinct()
    members = tables.accounts.where(promo.membership())
    valid = awards.join(members.select("customer_number", "start_date", "expiration_date"), "customer_number") \
        .where("start_date <= due and expiration_date >= due").select("tracker_id").distinct()
    buyers = tables.invoices.where(F.coalesce("rma_number", F.lit(0)) == 0).select("customer_number").distinct() \
        .join(customers, "customer_number", "left_semi")
    # Before an award was settled, its ledger row was pending.
    rows = tables.ledger.where(F.col("country_code") == promo.country).select(
        F.col("transaction_number").alias("point_trans_no"), "customer_number", (F.col("status") == "P").alias("open"))
    points = tables.profile.where(F.col("country_code") == promo.country).groupBy("customer_number") \
        .agg(F.max(F.coalesce("pending_points", F.lit(0))).cast("double").alias("pending_points"))

    def mark(found: DataFrame, name: str) -> DataFrame:
        return found.withColumn(name, F.lit(1.0))

    before = F.col("pending_points") + F.col("taken") * promo.points
    left = F.col("pending_points") - F.col("earlier_awards") * promo.points
    return (awards.join(mark(valid, "valid_membership"), "tracker_id", "left")
            .join(mark(buyers, "unreturned_invoice"), "customer_number", "left")
            .join(mark(rows, "linked"), ["point_trans_no", "customer_number"], "left")
            .withColumn("linked_ledger_row", (F.col("linked").isNotNull() & (F.col("open") | settled)).cast("double"))
            .join(points, "customer_number", "left").fillna(0.0)
            .withColumn("pending_points", before).withColumn("points_cover_award", (left >= promo.points).cast("double"))
            .select("tracker_id", "customer_number", "active_date", "point_status", *FEATURES))


def fit_outcome_model(labelled: DataFrame):
    """Fit a random forest on features with a ``label``.

    A copy is returned, as it leaves out the training summary. That holds the Spark session, which can't be
    sent to executors once a query of the session was observed.
    """
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=40, maxDepth=6, seed=1,
                                    featureSubsetStrategy="all", subsamplingRate=0.7)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(labelled).copy()


def award_outcome_model(tables: PromotionTables, promo: Promotion = DEFAULT_PROMOTION, as_of=SETTLE_AS_OF) -> DataFrame:
    """Chance of activation and predicted status (``A`` or ``E``) of every pending award.

    Both are null if no award was ever settled and none is overdue, as there is nothing to learn from.
    """
    features = stored(award_features(tables, promo, as_of))
    overdue = settlement(tables, promo, as_of, stranded=True).outcomes.select("tracker_id", F.col("point_status").alias("end"))
    known = features.join(overdue, "tracker_id", "left") \
        .withColumn("end", F.when(F.col("recorded") == 1, F.col("point_status")).otherwise(F.col("end"))).where("end is not null")
    known = stored(known.withColumn("label", (F.col("end") == "A").cast("double")))
    pending = features.where("point_status = 'P'")
    scores = ["tracker_id", "customer_number", "point_status"]
    if known.isEmpty():
        return pending.select(*scores, F.lit(None).cast("double").alias("p_activate"), F.lit(None).cast("string").alias("predicted"))
    chance = vector_to_array("probability")
    scored = fit_outcome_model(known).transform(pending).withColumn(
        "p_activate", F.when(F.size(chance) > 1, F.get(chance, F.lit(1))).otherwise(F.lit(0.0)))
    return scored.select(*scores, "p_activate", F.when(F.col("p_activate") >= 0.5, F.lit("A")).otherwise(F.lit("E")).alias("predicted"))


def award_outcome_model_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return award_outcome_model(PromotionTables.load(spark, folder))
