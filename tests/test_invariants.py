"""Laws that hold across marts and across physical layouts."""

import pytest
from pyspark.sql import functions as F

from claimlens.plans import jobs
from claimlens.plans.inputs import Inputs
from tests.conftest import data_dir
from tests.oracle import rows


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_claim_counts_agree_across_marts(spark, sf):
    base = data_dir(sf)
    n = Inputs(spark, base).deductions.count()
    for job, col in [(jobs.executive_kpis, "total_deductions"), (jobs.retailer_performance, "total_deductions"),
                     (jobs.reason_code_trends, "total"), (jobs.deduction_anomalies, "deduction_count")]:
        assert job(spark, base).agg(F.sum(col)).first()[0] == n


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_anomaly_flag_matches_direction(spark, sf):
    a = jobs.deduction_anomalies(spark, data_dir(sf))
    assert a.where(F.col("is_anomaly") != (F.col("anomaly_direction") != "normal")).count() == 0


@pytest.mark.parametrize("name", ["deduction_anomalies", "trailing_anomaly_scores", "executive_kpis",
                                  "retailer_performance", "warehouse_otif", "reason_code_trends"])
def test_partitioning_changes_nothing(spark, name):
    base = data_dir("odd")
    results = []
    for parts in ("1", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        results.append(rows(getattr(jobs, name)(spark, base).toPandas()))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert results[0] == results[1]


def test_quarantine_and_staging_partition_the_raw_rows(spark):
    base = data_dir("odd")
    raw = Inputs(spark, base).raw("deductions").count()
    assert jobs.stage_deductions(spark, base).count() + jobs.quarantine_bad_deductions(spark, base).count() == raw
    raw_s = Inputs(spark, base).raw("shipments").count()
    assert jobs.stage_shipments(spark, base).count() + jobs.quarantine_bad_shipments(spark, base).count() == raw_s


def test_deduplicated_copies_add_up(spark):
    base = data_dir("odd")
    kept = Inputs(spark, base).raw("shipments").where(F.col("shipment_id").isNotNull()).count()
    assert jobs.deduplicate_shipments(spark, base).agg(F.sum("copies")).first()[0] == kept


def test_kpi_detail_columns(spark):
    base = data_dir("sf0.01")
    i = Inputs(spark, base)
    from claimlens.operators.marts import executive_kpis
    d = executive_kpis(i.deductions, i.shipments, detail=True)
    assert d.columns[-2:] == ["shipments_with_deductions", "disputed_count"]
    assert d.agg(F.sum("disputed_count")).first()[0] == i.deductions.where("is_disputed").count()


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_recovery_funnel_narrows_and_splits_invalid_money(spark, sf):
    f = jobs.recovery_funnel(spark, data_dir(sf))
    got = f.collect()
    assert got
    for x in got:
        assert x.claims >= x.invalid_claims >= x.disputed_claims >= x.won_claims
        assert x.claimed_amount >= x.invalid_amount >= x.disputed_amount
        assert round(x.invalid_amount * 100) == round(x.disputed_amount * 100) + round(x.left_on_table_amount * 100)
    total = f.agg(F.sum("claims")).first()[0]
    assert total == jobs.current_claims_upsert(spark, data_dir(sf)).count()
