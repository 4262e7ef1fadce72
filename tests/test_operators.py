"""Core operators against brute force on inputs built by the test."""

import random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from ledgerloom.operators.components import connected_components
from ledgerloom.operators.mutations import move_rows, new_value, update_by_key
from ledgerloom.operators.ordering import assign_ids, first_per_key, plan_batches
from ledgerloom.operators.rejects import first_failure, split_rejects


def test_assign_ids_is_consecutive_in_key_order(spark):
    rng = random.Random(7)
    # Sparse, clustered and negative keys, so the quantile buckets are uneven.
    keys = rng.sample(range(-10_000, 10_000_000), 3000) + list(range(500, 900))
    rows = [(k, f"r{k}") for k in keys]
    df = spark.createDataFrame(rows, "k bigint, payload string").repartition(7)
    got = {r.k: r.id for r in assign_ids(df, "k", id_col="id", start=101, partitions=16).collect()}
    want = {k: 101 + i for i, k in enumerate(sorted(set(keys)))}
    assert got == want


def test_assign_ids_on_dates_and_single_bucket(spark):
    df = spark.createDataFrame([(i, f"2021-01-{i:02d}") for i in range(1, 29)], "i int, d string") \
        .withColumn("d", F.to_date("d"))
    got = [r.id for r in assign_ids(df, "d", id_col="id", partitions=5).orderBy("d").collect()]
    assert got == list(range(1, 29))
    assert [r.id for r in assign_ids(df, "i", partitions=1).orderBy("i").collect()] == list(range(1, 29))


def test_plan_batches_rounds_the_cap_up_to_whole_batches(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 1201)], "k bigint")
    counts = {r.batch_number: r.n for r in plan_batches(df, "k", batch=500, limit=600)
              .groupBy("batch_number").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts == {1: 500, 2: 500}
    assert plan_batches(df, "k", batch=500, limit=None).count() == 1200


def test_first_per_key_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [(rng.randint(1, 20), rng.randint(1, 1000), rng.choice(["a", None, "b"])) for _ in range(2000)]
    df = spark.createDataFrame(rows, "key int, order_col int, payload string")
    got = {(r.key, r.order_col, r.payload) for r in first_per_key(df, "key", ["order_col", "payload"]).collect()}
    want = {}
    for k, o, p in rows:
        cand = (o, "" if p is None else "~" + p)
        if k not in want or cand < want[k][0]:
            want[k] = (cand, (k, o, p))
    assert got == {v[1] for v in want.values()}


def test_update_by_key_and_move_rows(spark):
    target = spark.createDataFrame([(1, 10, "x"), (2, 20, None), (3, 30, "z")], "k int, v int, memo string")
    updates = spark.createDataFrame([(2, 5), (9, 1)], "k int, delta int")
    out = {r.k: (r.v, r.memo) for r in update_by_key(
        target, updates, "k", {"v": F.col("v") + new_value("delta"), "memo": F.concat("memo", F.lit("!"))}).collect()}
    assert out == {1: (10, "x"), 2: (25, None), 3: (30, "z")}
    live = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "k int, s string")
    history = spark.createDataFrame([(2, "b"), (2, "b")], "k int, s string")
    selected = live.where("k >= 2")
    new_live, new_history = move_rows(live, history, selected, "k")
    assert sorted(new_live.collect()) == [(1, "a")]
    assert sorted(tuple(r) for r in new_history.collect()) == [(2, "b"), (2, "b"), (3, "c")]


def test_repeated_update_keys_fail_without_a_further_shuffle(spark):
    target = spark.range(1000).withColumn("v", F.lit(0))
    updates = spark.createDataFrame([(2, 5), (2, 5), (3, None)], "id bigint, v int")
    assign = {"v": new_value("v")}
    with pytest.raises(SparkRuntimeException, match="several update requests for id = 2"):
        update_by_key(target, updates, "id", assign).collect()
    single = update_by_key(target, updates.where("id = 3"), "id", assign, applied="changed").where("changed").collect()
    assert [tuple(r) for r in single] == [(3, None, True)]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plan = update_by_key(target, updates, "id", assign)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("Exchange hashpartitioning") == 2  # the target's and the requests'


def test_split_rejects_of_purchases(spark, scratch):
    # Purchases made up for the test.
    rows = spark.createDataFrame([(1, 5.0, "A"), (2, -1.0, "A"), (3, None, None), (4, 0.0, "B")], "id int, amount double, kind string")
    checks = [("no amount", F.col("amount").isNull()), ("negative", F.col("amount") < 0)]
    split = split_rejects(rows, first_failure(checks), scratch, "purchases", {"kind_a": F.col("kind") == "A"})
    assert sorted(split.good.collect()) == [(1, 5.0, "A"), (4, 0.0, "B")]
    assert {(r.id, r.reason) for r in split.rejects.collect()} == {(2, "negative"), (3, "no amount")}
    assert split.counts == {"good": 2, "rejected": 2, "kind_a": 2} and split.rows.count() == 4


def test_components_equal_search(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(1000 + i, 1001 + i) for i in range(60)] \
        + [(5000, 5001 + i) for i in range(300)] + [(7, 7), (3, None)]
    least = {n: n for e in edges for n in e if n is not None}
    for _ in range(80):
        for a, b in edges:
            if b is not None:
                least[a] = least[b] = min(least[a], least[b])
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert all(got.get(n, n) == c for n, c in least.items())
