"""Skew-safe ranking and sampling, current-state merges and approximate aggregates,
each checked against a brute-force or exact computation."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from claimlens.operators import analytics, current_state
from claimlens.operators.ranking import rank_within, sample_within
from claimlens.plans import jobs
from claimlens.plans.inputs import Inputs
from tests.conftest import data_dir


def hot_group_rows(spark, n=20000):
    # One group holds most rows, as one retailer can hold a third of all claims.
    return spark.range(n).select(
        F.when(F.col("id") % 10 < 7, F.lit("HOT")).otherwise(F.concat(F.lit("G"), (F.col("id") % 37).cast("string")))
        .alias("g"),
        (F.col("id") * 7919 % 1000).cast("double").alias("amount"),
        F.format_string("ID-%06d", "id").alias("id")).repartition(16)


def test_rank_within_matches_window_on_a_hot_group(spark):
    df = hot_group_rows(spark)
    order = [F.col("amount").desc(), F.col("id").asc()]
    ranked = rank_within(df, ["g"], order, "r")
    brute = df.withColumn("b", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    j = ranked.join(brute, ["g", "id"])
    assert j.count() == df.count()
    assert j.where(F.col("r") != F.col("b")).count() == 0


def test_rank_within_null_group(spark):
    df = spark.createDataFrame([(None, 1.0, "a"), (None, 2.0, "b"), ("x", 1.0, "c")], "g string, amount double, id string")
    got = {r.id: r.r for r in rank_within(df, ["g"], [F.col("amount").desc(), F.col("id")], "r").collect()}
    assert got == {"b": 1, "a": 2, "c": 1}


def test_sample_within_counts_and_repeatability(spark):
    df = hot_group_rows(spark)
    s1 = sample_within(df, ["g"], "id", 25, seed=5)
    s2 = sample_within(df, ["g"], "id", 25, seed=5)
    sizes = {r.g: r["count"] for r in df.groupBy("g").count().collect()}
    got = {r.g: r["count"] for r in s1.groupBy("g").count().collect()}
    assert got == {g: min(25, n) for g, n in sizes.items()}
    assert sorted(r.id for r in s1.collect()) == sorted(r.id for r in s2.collect())
    assert s1.join(df, ["g", "id", "amount"]).count() == s1.count()
    assert s1.select("id").distinct().count() == s1.count()


def test_audit_sample_on_claims(spark):
    base = data_dir("sf0.01")
    cur = jobs.current_claims_upsert(spark, base)
    s = jobs.audit_sample_claims(spark, base)
    inv = cur.where(~F.col("is_valid"))
    sizes = {r.reason_code: r["count"] for r in inv.groupBy("reason_code").count().collect()}
    got = {r.reason_code: r["count"] for r in s.groupBy("reason_code").count().collect()}
    assert got == {c: min(50, n) for c, n in sizes.items()}
    assert s.join(inv.select("deduction_id"), "deduction_id").count() == s.count()


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_merge_is_order_free_and_idempotent(spark, sf):
    staged = Inputs(spark, data_dir(sf)).deductions
    full = current_state.latest_versions(staged)
    cut = F.col("extracted_at") < F.lit("2024-06-01").cast("timestamp_ntz")
    early, late = staged.where(cut), staged.where(~cut)
    cur, led = current_state.empty_state(spark)
    for part in (late, early, late):  # newer extract first, then older, then a repeat
        cur, led = current_state.merge_claims(cur, led, part)
        cur, led = cur.checkpoint(), led.checkpoint()
    cols = full.columns
    assert cur.select(*cols).exceptAll(full).count() == 0
    assert full.exceptAll(cur.select(*cols)).count() == 0


def test_approximate_distinct_within_five_percent(spark):
    base = data_dir("sf0.1")
    d = Inputs(spark, base).deductions
    exact = {r.fiscal_quarter: r for r in d.groupBy("fiscal_quarter").agg(
        F.count_distinct("shipment_id").alias("s"), F.count_distinct("retailer_id").alias("r")).collect()}
    for r in analytics.approx_claimed_shipments(d).collect():
        e = exact[r.fiscal_quarter]
        assert abs(r.claimed_shipments - e.s) <= 0.05 * e.s
        assert abs(r.claiming_retailers - e.r) <= 0.05 * e.r


def test_approximate_quantiles_within_rank_tolerance(spark):
    base = data_dir("sf0.01")
    d = Inputs(spark, base).deductions.where(F.col("is_disputed") & F.col("resolution_days").isNotNull())
    values = {}
    for r in d.select("reason_code", "resolution_days").collect():
        values.setdefault(r.reason_code, []).append(r.resolution_days)
    for r in analytics.approx_resolution_quantiles(d).collect():
        v = sorted(values[r.reason_code])
        n = len(v)
        assert r.disputed == n
        qs = [r.p25, r.p50, r.p75, r.p90]
        assert qs == sorted(qs) and v[0] <= qs[0] and qs[-1] <= v[-1]
        for q, x in zip([0.25, 0.5, 0.75, 0.9], qs):
            lo = sum(1 for y in v if y < x)
            hi = sum(1 for y in v if y <= x)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_validity_model_auc(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    m = jobs.claim_validity_model(spark, data_dir("sf0.01"))
    assert m.where(~F.col("deduction_id").endswith("0")).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_valid", labelCol="y").evaluate(
        m.withColumn("y", F.col("is_valid").cast("double")))
    assert auc >= 0.85
    assert m.where((F.col("p_valid") < 0) | (F.col("p_valid") > 1)).count() == 0


def test_forecast_matches_least_squares(spark):
    import numpy as np
    from claimlens.functions.numeric import cents
    base = data_dir("sf0.01")
    got = {r.retailer_id: r for r in jobs.gross_deduction_forecast(spark, base).collect()}
    # A claim that was sent again counts once, with its newest amount.
    cells = jobs.current_claims_upsert(spark, base).groupBy("retailer_id", "fiscal_quarter").agg(
        F.sum(cents("deduction_amount")).alias("c")).collect()
    series = {}
    for r in cells:
        t = int(r.fiscal_quarter[2:6]) * 4 + int(r.fiscal_quarter[7]) - 1
        series.setdefault(r.retailer_id, []).append((t, r.c / 100.0))
    next_t = max(t for s in series.values() for t, _ in s) + 1
    for rid, pts in series.items():
        if len(pts) < 2 or len({t for t, _ in pts}) < 2:
            continue
        t, y = np.array([p[0] for p in pts], float), np.array([p[1] for p in pts])
        b, a = np.polyfit(t, y, 1)
        assert got[rid].trend_per_quarter == pytest.approx(round(b, 2), abs=0.011)
        assert got[rid].forecast_amount == pytest.approx(round(max(0.0, a + b * next_t), 2), abs=0.011)


def test_clusters_cover_each_retailer_once(spark):
    c = jobs.retailer_claim_clusters(spark, data_dir("sf0.01"))
    n = Inputs(spark, data_dir("sf0.01")).deductions.select("retailer_id").distinct().count()
    assert c.count() == n == c.select("retailer_id").distinct().count()
    assert {r.cluster for r in c.select("cluster").distinct().collect()} <= {0, 1, 2, 3}


def test_rank_within_holds_across_many_coalesced_partitions(spark):
    conf = {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000"}
    old = {k: spark.conf.get(k) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        df = hot_group_rows(spark, 30000)
        order = [F.col("amount").desc(), F.col("id").asc()]
        ranked = rank_within(df, ["g"], order, "r")
        brute = df.withColumn("b", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
        j = ranked.join(brute, ["g", "id"])
        assert j.count() == 30000
        assert j.where(F.col("r") != F.col("b")).count() == 0
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
