"""Building, opening and refreshing stored marts; CSV and Parquet round trips;
schema checks before anything is written."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from claimlens.plans import build, jobs
from claimlens.schemas import RAW_TABLES
from claimlens.sources.tables import SchemaMismatch, read_result, write_table
from tests.conftest import data_dir
from tests.oracle import rows

MART_JOBS = {name: getattr(jobs, name) for name in build.MART_NAMES}


def test_build_writes_five_marts_with_their_counts_and_reruns_the_same(spark):
    base = data_dir("sf0.01")
    out = tempfile.mkdtemp(prefix="marts-")
    first = {r.mart: r.row_count for r in build.build_marts(spark, base, out).collect()}
    assert set(first) == set(build.MART_NAMES)
    for name, job in MART_JOBS.items():
        assert first[name] == job(spark, base).count()
    saved = {n: rows(read_result(spark, os.path.join(out, n)).toPandas()) for n in build.MART_NAMES}
    build.build_marts(spark, base, out).collect()
    for n in build.MART_NAMES:
        assert rows(read_result(spark, os.path.join(out, n)).toPandas()) == saved[n]


def test_csv_round_trip_gives_the_same_marts(spark):
    base = data_dir("sf0.001")
    csv_in = tempfile.mkdtemp(prefix="raw-csv-")
    for t in build.BUILD_TABLES:
        write_table(spark.read.schema(RAW_TABLES[t]).parquet(os.path.join(base, f"{t}.parquet")),
                    os.path.join(csv_in, f"{t}.csv"), "csv")
    pq_out, csv_out = tempfile.mkdtemp(prefix="marts-pq-"), tempfile.mkdtemp(prefix="marts-csv-")
    build.build_marts(spark, base, pq_out).collect()
    build.build_marts(spark, csv_in, csv_out, fmt="csv", source_fmt="csv").collect()
    for n in build.MART_NAMES:
        a = read_result(spark, os.path.join(pq_out, n))
        b = read_result(spark, os.path.join(csv_out, n), "csv", schema=a.schema)
        assert rows(a.toPandas()) == rows(b.toPandas())


def test_schema_mismatch_fails_before_writing(spark):
    base = data_dir("sf0.001")
    bad = tempfile.mkdtemp(prefix="raw-bad-")
    for t in build.BUILD_TABLES:
        src = os.path.join(base, f"{t}.parquet")
        if t == "shipments":
            spark.read.parquet(src).withColumnRenamed("on_time", "ontime").write.parquet(os.path.join(bad, f"{t}.parquet"))
        else:
            shutil.copy(src, os.path.join(bad, f"{t}.parquet"))
    out = tempfile.mkdtemp(prefix="marts-bad-")
    with pytest.raises(SchemaMismatch):
        build.build_marts(spark, bad, out)
    assert os.listdir(out) == []


def test_a_part_file_that_lacks_a_column_stops_the_build(spark):
    base = data_dir("sf0.001")
    bad, out = tempfile.mkdtemp(prefix="raw-bad-"), tempfile.mkdtemp(prefix="marts-bad-")
    for t in build.BUILD_TABLES:
        if t != "deductions":
            shutil.copy(os.path.join(base, f"{t}.parquet"), os.path.join(bad, f"{t}.parquet"))
    claims = spark.read.parquet(os.path.join(base, "deductions.parquet"))
    path = os.path.join(bad, "deductions.parquet")
    claims.limit(50).write.parquet(path)
    build.build_marts(spark, bad, tempfile.mkdtemp(prefix="marts-")).collect()
    claims.limit(20).drop("is_valid").write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match="deductions"):
        build.build_marts(spark, bad, out)
    assert os.listdir(out) == []


def test_load_reports_every_missing_mart(spark):
    out = tempfile.mkdtemp(prefix="marts-partial-")
    written = build.build_marts(spark, data_dir("sf0.001"), out, only=("executive_kpis", "reason_code_trends"))
    counts = {r.mart: r.row_count for r in written.collect()}
    got = {r.mart: (r.present, r.row_count) for r in build.load_marts(spark, out).collect()}
    assert got == {n: ((True, counts[n]) if n in counts else (False, None)) for n in build.MART_NAMES}


def test_refresh_replaces_only_one_quarter(spark):
    base = data_dir("sf0.01")
    store = tempfile.mkdtemp(prefix="mart-store-")
    build.build_marts(spark, base, store, partition_by_quarter=True).collect()
    before = {n: read_result(spark, os.path.join(store, n)).cache() for n in build.MART_NAMES}
    for df in before.values():
        df.count()
    q = "FY2024Q2"
    result = {r.mart: r.rows_replaced for r in build.refresh_quarter_partition(spark, base, store, q).collect()}
    for n, job in MART_JOBS.items():
        after = read_result(spark, os.path.join(store, n))
        fresh = job(spark, base).where(F.col("fiscal_quarter") == q)
        cols = fresh.columns
        assert result[n] == fresh.count()
        assert rows(after.where(F.col("fiscal_quarter") == q).select(*cols).toPandas()) == rows(fresh.toPandas())
        others = F.col("fiscal_quarter") != q
        assert rows(after.where(others).select(*cols).toPandas()) == rows(before[n].where(others).select(*cols).toPandas())


def test_staged_and_quarantined_tables_add_up(spark):
    from claimlens.plans.tables import write_staged
    base = data_dir("odd")
    out = tempfile.mkdtemp(prefix="staged-")
    got = {r.table: r.rows for r in write_staged(spark, base, out).collect()}
    raw_d = spark.read.parquet(os.path.join(base, "deductions.parquet")).count()
    raw_s = spark.read.parquet(os.path.join(base, "shipments.parquet")).count()
    assert got["staged_deductions"] + got["quarantine_deductions"] == raw_d
    assert got["staged_shipments"] + got["quarantine_shipments"] == raw_s
    assert got["quarantine_deductions"] > 0


def test_merging_extracts_into_the_claims_table(spark):
    from claimlens.plans.inputs import Inputs
    from claimlens.plans.tables import merge_extract
    base = data_dir("odd")
    raw = Inputs(spark, base).raw("deductions")
    cut = F.col("extracted_at") < F.lit("2024-03-01").cast("timestamp_ntz")
    table = tempfile.mkdtemp(prefix="claims-table-")
    for extract in (raw.where(~cut), raw.where(cut), raw.where(~cut)):  # newer first, older later, then again
        stored = merge_extract(spark, table, extract)
    want = jobs.current_claims_upsert(spark, base)
    assert rows(stored.select(*want.columns).toPandas()) == rows(want.toPandas())


def test_a_merge_that_stops_half_way_loses_no_claim(spark, monkeypatch):
    from claimlens.plans import tables
    from claimlens.plans.inputs import Inputs
    raw = Inputs(spark, data_dir("sf0.001")).raw("deductions")
    table = tempfile.mkdtemp(prefix="claims-table-")
    before = rows(tables.merge_extract(spark, table, raw).toPandas())

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(tables, "_complete", stop)
        with pytest.raises(KeyboardInterrupt):
            tables.merge_extract(spark, table, raw.limit(10))
    assert rows(tables.current_table(spark, table).toPandas()) == before
    assert rows(tables.merge_extract(spark, table, raw.limit(10)).toPandas()) == before


def test_overlapping_merges_lose_no_claim(spark, monkeypatch):
    from claimlens.plans import tables
    from claimlens.plans.inputs import Inputs
    raw = Inputs(spark, data_dir("sf0.001")).raw("deductions").where("deduction_id IS NOT NULL")
    half = F.crc32("deduction_id") % 2 == 0
    table, whole = (tempfile.mkdtemp(prefix="claims-table-") for _ in range(2))
    complete = tables._complete

    def another_first(*args):
        monkeypatch.setattr(tables, "_complete", complete)
        tables.merge_extract(spark, table, raw.where(~half))  # begins and ends before the first one is done
        return complete(*args)

    monkeypatch.setattr(tables, "_complete", another_first)
    got = tables.merge_extract(spark, table, raw.where(half))
    assert rows(got.toPandas()) == rows(tables.merge_extract(spark, whole, raw).toPandas())


def test_an_unreadable_claims_table_is_an_error(spark):
    from claimlens.plans.inputs import Inputs
    from claimlens.plans.tables import merge_extract
    raw = Inputs(spark, data_dir("sf0.001")).raw("deductions").limit(10)
    table = tempfile.mkdtemp(prefix="claims-table-")
    merge_extract(spark, table, raw)
    os.rename(os.path.join(table, "version-1", "current"), os.path.join(table, "version-1", "moved"))
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        merge_extract(spark, table, raw)


@pytest.mark.parametrize("change", [lambda d: d.withColumnRenamed("is_valid", "valid"), lambda d: d.withColumn("is_valid", F.lit("yes"))])
def test_one_odd_part_file_stops_every_job(spark, change):
    base, bad = data_dir("sf0.001"), tempfile.mkdtemp(prefix="raw-part-")
    for t in build.BUILD_TABLES:
        if t != "deductions":
            shutil.copy(os.path.join(base, f"{t}.parquet"), bad)
    claims = spark.read.parquet(os.path.join(base, "deductions.parquet"))
    claims.write.parquet(os.path.join(bad, "deductions.parquet"))
    change(claims.limit(5)).write.mode("append").parquet(os.path.join(bad, "deductions.parquet"))
    out = tempfile.mkdtemp(prefix="marts-bad-")
    for job in (jobs.executive_kpis, lambda s, b: jobs.build_marts(s, b, out)):
        with pytest.raises(SchemaMismatch):
            job(spark, bad)
    assert os.listdir(out) == []


def test_a_quarter_without_rows_is_emptied(spark):
    base, less = data_dir("sf0.001"), tempfile.mkdtemp(prefix="raw-less-")
    store, q = tempfile.mkdtemp(prefix="mart-store-"), "FY2024Q2"
    build.build_marts(spark, base, store, partition_by_quarter=True).collect()
    others = {n: read_result(spark, os.path.join(store, n)).where(F.col("fiscal_quarter") != q).count() for n in build.MART_NAMES}
    for t in build.BUILD_TABLES:
        df = spark.read.parquet(os.path.join(base, f"{t}.parquet"))
        (df.where(F.col("fiscal_quarter") != q) if "fiscal_quarter" in df.columns else df).write.parquet(os.path.join(less, f"{t}.parquet"))
    assert {r.rows_replaced for r in build.refresh_quarter_partition(spark, less, store, q).collect()} == {0}
    for n in build.MART_NAMES:
        after = read_result(spark, os.path.join(store, n))
        assert after.where(F.col("fiscal_quarter") == q).count() == 0 and after.count() == others[n]


def test_csv_marts_from_parquet_tables(spark):
    out = tempfile.mkdtemp(prefix="marts-csv-")
    written = build.build_marts(spark, data_dir("sf0.001"), out, fmt="csv").collect()
    assert {r.mart for r in written} == set(build.MART_NAMES) and all(r.row_count > 0 for r in written)
