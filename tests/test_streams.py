"""Streaming jobs: results equal the batch jobs, and a stop and restart from the
checkpoint loses nothing and counts nothing twice."""

import os
import tempfile
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from claimlens.operators import current_state, marts
from claimlens.plans import jobs
from claimlens.plans.inputs import Inputs
from claimlens.streaming import alerts, claim_state, kpis
from tests.conftest import data_dir
from tests.oracle import rows

PARTS = 6


@pytest.fixture(scope="module")
def feeds(spark):
    """The sf0.01 claims and shipments split into several files each.

    Claims are split by extract time but written newest first, so older
    extracts land after newer ones.
    """
    root = tempfile.mkdtemp(prefix="claimlens-feeds-")
    base = data_dir("sf0.01")
    raw = Inputs(spark, base).raw("deductions")
    bucket = F.ntile(PARTS).over(Window.orderBy("extracted_at", "deduction_id"))
    split = raw.withColumn("_p", bucket)
    for i, p in enumerate(range(PARTS, 0, -1)):
        split.where(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(os.path.join(root, "claims", f"part{i}"))
    ship = Inputs(spark, base).raw("shipments")
    for i in range(3):
        ship.where(F.abs(F.hash("shipment_id")) % 3 == i).coalesce(1).write.parquet(
            os.path.join(root, "shipments", f"part{i}"))
    return root


def _files(root, name):
    # The stream reads the part folders through a glob over the feed folder.
    return os.path.join(root, name, "*")


def _stop_after_first_batch(q):
    deadline = time.time() + 120
    while time.time() < deadline and not q.recentProgress:
        time.sleep(0.2)
    q.stop()


def test_claim_state_stream_equals_batch_after_restart(spark, feeds):
    state = tempfile.mkdtemp(prefix="claim-state-")
    q = claim_state.start_claim_state(spark, _files(feeds, "claims"), state, max_files_per_trigger=1)
    _stop_after_first_batch(q)
    got = claim_state.run_claim_state(spark, _files(feeds, "claims"), state, max_files_per_trigger=2)
    want = current_state.latest_versions(Inputs(spark, data_dir("sf0.01")).deductions)
    want = want.select(*claim_state.STREAM_STATE_COLUMNS)
    assert got.count() == want.count()
    assert rows(got.toPandas()) == rows(want.toPandas())


def test_kpi_streams_equal_batch_after_restart(spark, feeds):
    state = tempfile.mkdtemp(prefix="kpi-state-")
    qs = kpis.start_kpi_streams(spark, _files(feeds, "shipments"), _files(feeds, "claims"), state,
                                max_files_per_trigger=1)
    for q in qs:
        _stop_after_first_batch(q)
    got = kpis.run_kpi_streams(spark, _files(feeds, "shipments"), _files(feeds, "claims"), state,
                               max_files_per_trigger=1)
    want = jobs.executive_kpis(spark, data_dir("sf0.01"))
    assert rows(got.toPandas()) == rows(want.toPandas())


def test_alert_stream_restart_gives_each_alert_once(spark, feeds):
    retailers = Inputs(spark, data_dir("sf0.01")).retailers
    straight = tempfile.mkdtemp(prefix="alerts-a-")
    a = alerts.run_alert_stream(spark, _files(feeds, "claims"), retailers, straight, max_files_per_trigger=1)
    resumed = tempfile.mkdtemp(prefix="alerts-b-")
    q = alerts.start_alert_stream(spark, _files(feeds, "claims"), retailers, resumed, max_files_per_trigger=1)
    _stop_after_first_batch(q)
    b = alerts.run_alert_stream(spark, _files(feeds, "claims"), retailers, resumed, max_files_per_trigger=1)
    keys = ["retailer_name", "reason_code", "fiscal_quarter"]
    assert b.count() == b.select(*keys).distinct().count()
    assert rows(a.toPandas()) == rows(b.toPandas())
    assert b.where(~F.col("direction").isin("spike", "drop")).count() == 0


def test_alerts_do_not_depend_on_micro_batches(spark):
    """One batch, many ordered batches and a restart raise the alerts of the claims extracted in time."""
    i = Inputs(spark, data_dir("sf0.01"))
    root = tempfile.mkdtemp(prefix="claimlens-ordered-")
    split = i.raw("deductions").withColumn("_p", F.ntile(PARTS).over(Window.orderBy("extracted_at", "deduction_id")))
    for p in range(1, PARTS + 1):
        split.where(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(os.path.join(root, f"part{p}"))
        time.sleep(1.1)  # files are taken in the order of their times
    source = os.path.join(root, "*")
    one = alerts.run_alert_stream(spark, source, i.retailers, tempfile.mkdtemp(prefix="alerts-one-"))
    many = alerts.run_alert_stream(spark, source, i.retailers, tempfile.mkdtemp(prefix="alerts-many-"), max_files_per_trigger=1)
    resumed = tempfile.mkdtemp(prefix="alerts-resumed-")
    _stop_after_first_batch(alerts.start_alert_stream(spark, source, i.retailers, resumed, max_files_per_trigger=2))
    again = alerts.run_alert_stream(spark, source, i.retailers, resumed, max_files_per_trigger=2)
    closes = alerts.quarter_closes_at(F.col("fiscal_quarter"), 120)
    newest = i.deductions.agg(F.max("extracted_at")).first()[0]
    in_time = i.deductions.where(F.col("extracted_at") < closes)
    want = marts.trailing_anomaly_scores(in_time, i.retailers).where(F.col("direction").isin("spike", "drop") & (closes <= F.lit(newest)))
    assert rows(one.toPandas()) == rows(many.toPandas()) == rows(again.toPandas()) == rows(want.toPandas())
    assert one.count() > 0


def test_claim_state_reads_the_same_after_compaction(spark, feeds):
    state = tempfile.mkdtemp(prefix="claim-state-")
    q = claim_state.start_claim_state(spark, _files(feeds, "claims"), state, max_files_per_trigger=2)
    _stop_after_first_batch(q)
    before = rows(claim_state.current_claim_state(spark, state).toPandas())
    first = claim_state.compact_claim_state(spark, state)
    assert first is not None
    assert rows(claim_state.current_claim_state(spark, state).toPandas()) == before
    got = claim_state.run_claim_state(spark, _files(feeds, "claims"), state, max_files_per_trigger=1)
    last = claim_state.compact_claim_state(spark, state)
    assert last > first
    after = claim_state.current_claim_state(spark, state)
    want = current_state.latest_versions(Inputs(spark, data_dir("sf0.01")).deductions)
    want = want.select(*claim_state.STREAM_STATE_COLUMNS)
    assert rows(got.toPandas()) == rows(want.toPandas())
    assert rows(after.toPandas()) == rows(want.toPandas())
    assert claim_state.compact_claim_state(spark, state) == last
    assert rows(claim_state.current_claim_state(spark, state).toPandas()) == rows(want.toPandas())
