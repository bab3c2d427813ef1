"""Each mart equals its plain-SQL statement run in DuckDB over the same tables."""

import pytest

from claimlens.operators import marts, staging
from claimlens.plans import jobs
from tests.conftest import data_dir
from tests.oracle import assert_same

CASES = [
    (jobs.executive_kpis, marts.EXECUTIVE_KPIS_SQL),
    (jobs.retailer_performance, marts.RETAILER_PERFORMANCE_SQL),
    (jobs.warehouse_otif, marts.WAREHOUSE_OTIF_SQL),
    (jobs.reason_code_trends, marts.REASON_CODE_TRENDS_SQL),
    (jobs.deduction_anomalies, marts.DEDUCTION_ANOMALIES_SQL),
    (jobs.trailing_anomaly_scores, marts.TRAILING_ANOMALY_SCORES_SQL),
    (jobs.quarantine_bad_deductions, staging.QUARANTINE_BAD_DEDUCTIONS_SQL),
    (jobs.quarantine_bad_shipments, staging.QUARANTINE_BAD_SHIPMENTS_SQL),
    (jobs.deduplicate_shipments, staging.DEDUPLICATE_SHIPMENTS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, job, sql):
    base = data_dir(sf)
    assert_same(job(spark, base), sql, base)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_staging_matches_sql(spark, sf):
    base = data_dir(sf)
    assert_same(jobs.stage_deductions(spark, base).drop("_loaded_at"), staging.STAGED_DEDUCTIONS_SQL, base)
    assert_same(jobs.stage_shipments(spark, base).drop("_loaded_at"), staging.STAGED_SHIPMENTS_SQL, base)
