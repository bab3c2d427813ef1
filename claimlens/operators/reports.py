"""Report queries over the saved marts: headline totals, summaries, top-k
lists, selectors and anomaly views.

Reports read the rounded mart columns, never the facts, so they run over a
few thousand mart rows whatever the size of the claims. Top-k queries keep
the sort and the limit adjacent so Spark plans them as a single
TakeOrderedAndProject; every sort ends in the grouping keys so ties are
broken the same way on every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions import sqltext as q
from claimlens.functions.numeric import count_if, fixed_avg, money_sum, money_sum_if, pct
from claimlens.functions.numeric import round_half_away as r
from claimlens.operators.marts import (
    DEDUCTION_ANOMALIES_SQL,
    EXECUTIVE_KPIS_SQL,
    REASON_CODE_TRENDS_SQL,
    RETAILER_PERFORMANCE_SQL,
    WAREHOUSE_OTIF_SQL,
)

KPI_METRICS = ("gross_deductions", "invalid_rate_pct", "recovery_rate_pct", "unrecovered_opportunity")
ANOMALY_KEYS = ["retailer_name", "reason_code", "reason_description", "fiscal_quarter"]


def _sum0(c: str) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("double")


def kpi_totals(kpis: DataFrame) -> DataFrame:
    """One row of headline totals over every quarter of the KPI mart.

    Money and counts are sums of the mart's rounded columns (an all-NULL
    column sums to 0); the deduction rate and invalid share are recomputed
    from those sums. The invalid share is by claim count.
    """
    t = kpis.agg(
        *[_sum0(c).alias(c) for c in ("total_invoiced", "gross_deductions", "invalid_deductions",
                                       "recovered", "net_loss", "unrecovered_opportunity")],
        F.coalesce(F.sum("total_deductions"), F.lit(0)).cast("long").alias("total_deductions"),
        F.coalesce(F.sum("invalid_count"), F.lit(0)).cast("long").alias("invalid_count"),
    )
    return t.select(
        "*",
        r(pct("gross_deductions", "total_invoiced"), 2).alias("deduction_rate_pct"),
        r(pct("invalid_count", "total_deductions"), 1).alias("invalid_rate_pct"),
    )


def quarterly_overview(kpis: DataFrame) -> DataFrame:
    """Per quarter: gross claimed, the three rates, trend and unrecovered money."""
    return kpis.select("fiscal_quarter", "gross_deductions", "invalid_rate_pct", "deduction_rate_pct",
                       "recovery_rate_pct", "trend_direction", "unrecovered_opportunity") \
        .orderBy(F.col("fiscal_quarter").asc_nulls_last())


def kpi_series(kpis: DataFrame, metric: str = "gross_deductions") -> DataFrame:
    """One KPI by quarter for charting; ``metric`` must be one of ``KPI_METRICS``."""
    if metric not in KPI_METRICS:
        raise ValueError(f"metric must be one of {KPI_METRICS}, not {metric!r}")
    return kpis.select("fiscal_quarter", metric).orderBy(F.col("fiscal_quarter").asc_nulls_last())


def retailer_summary(perf: DataFrame) -> DataFrame:
    """Per retailer name over all quarters: summed money and plain means of the
    quarterly rates and leakage score (not weighted by claims)."""
    return (perf.where(F.col("retailer_name").isNotNull())
            .groupBy("retailer_name")
            .agg(_sum0("gross_deduction_amt").alias("gross_deduction_amt"),
                 _sum0("invalid_deduction_amt").alias("invalid_deduction_amt"),
                 _sum0("recovered_amt").alias("recovered_amt"),
                 fixed_avg("invalid_rate_pct", 1).alias("invalid_rate_pct"),
                 fixed_avg("recovery_rate_pct", 1).alias("recovery_rate_pct"),
                 fixed_avg("leakage_score", 1).alias("leakage_score"))
            .orderBy(F.col("gross_deduction_amt").desc(), F.col("retailer_name").asc()))


def warehouse_summary(otif: DataFrame) -> DataFrame:
    """Per warehouse name and region: summed claim money and plain means of the
    quarterly late share, short share and claims per shipment."""
    return (otif.where(F.col("warehouse_name").isNotNull() & F.col("region").isNotNull())
            .groupBy("warehouse_name", "region")
            .agg(_sum0("total_deduction_amt").alias("total_deduction_amt"),
                 _sum0("invalid_deduction_amt").alias("invalid_deduction_amt"),
                 fixed_avg("late_pct", 1).alias("late_pct"),
                 fixed_avg("short_pct", 1).alias("short_pct"),
                 fixed_avg("deductions_per_shipment", 3).alias("deductions_per_shipment"))
            .orderBy(F.col("total_deduction_amt").desc(), F.col("warehouse_name").asc(),
                     F.col("region").asc()))


def top_retailers(perf: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` retailer names with the most claimed money, with their mean quarterly invalid rate."""
    return (perf.where(F.col("retailer_name").isNotNull())
            .groupBy("retailer_name")
            .agg(_sum0("gross_deduction_amt").alias("gross_deduction_amt"),
                 fixed_avg("invalid_rate_pct", 1).alias("invalid_rate_pct"))
            .orderBy(F.col("gross_deduction_amt").desc(), F.col("retailer_name").asc())
            .limit(n))


def top_warehouses(otif: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` warehouse names (regions merged) with the most claimed money."""
    return (otif.where(F.col("warehouse_name").isNotNull())
            .groupBy("warehouse_name")
            .agg(_sum0("total_deduction_amt").alias("total_deduction_amt"),
                 fixed_avg("late_pct", 1).alias("late_pct"))
            .orderBy(F.col("total_deduction_amt").desc(), F.col("warehouse_name").asc())
            .limit(n))


def fastest_growing_reasons(trends: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` reason codes whose claim counts grew most per quarter on average."""
    return (trends.where(F.col("count_qoq_change").isNotNull() & F.col("reason_code").isNotNull())
            .groupBy("reason_code")
            .agg((F.sum("count_qoq_change").cast("double") / F.count("count_qoq_change"))
                 .alias("avg_count_qoq_change"))
            .orderBy(F.col("avg_count_qoq_change").desc(), F.col("reason_code").asc())
            .limit(n))


def reason_code_list(trends: DataFrame) -> DataFrame:
    """Sorted distinct non-NULL reason codes of the trend mart."""
    return (trends.where(F.col("reason_code").isNotNull()).select("reason_code").distinct()
            .orderBy("reason_code"))


def reason_history(trends: DataFrame, code: str = "SHORT-SHIP") -> DataFrame:
    """All trend rows of one reason code, in quarter order."""
    return (trends.where(F.col("reason_code") == F.lit(code))
            .orderBy(F.col("fiscal_quarter").asc_nulls_last(), F.col("reason_description").asc_nulls_last()))


def anomaly_view(anomalies: DataFrame, only_anomalies: bool = True) -> DataFrame:
    """Anomaly rows, strongest signed amount then count scores first."""
    df = anomalies.where(F.col("is_anomaly")) if only_anomalies else anomalies
    return df.orderBy(F.col("is_anomaly").desc(), F.col("amount_zscore").desc(),
                      F.col("count_zscore").desc(), *[F.col(k).asc_nulls_last() for k in ANOMALY_KEYS])


def top_anomalies(anomalies: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` flagged rows by absolute amount score, for a run summary."""
    return (anomalies.where(F.col("is_anomaly"))
            .orderBy(F.abs("amount_zscore").desc(), F.abs("count_zscore").desc(),
                     *[F.col(k).asc_nulls_last() for k in ANOMALY_KEYS])
            .limit(n)
            .select("retailer_name", "reason_code", "fiscal_quarter", "amount_zscore"))


def top_spikes(anomalies: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` spike rows with counts, amounts and both scores."""
    return (anomalies.where(F.col("anomaly_direction") == "spike")
            .orderBy(F.col("amount_zscore").desc(), F.col("count_zscore").desc(),
                     *[F.col(k).asc_nulls_last() for k in ANOMALY_KEYS])
            .limit(n)
            .select("retailer_name", "reason_code", "fiscal_quarter", "deduction_count",
                    "total_deduction_amount", "count_zscore", "amount_zscore"))


def dataset_summary(shipments: DataFrame, deductions: DataFrame, promotions: DataFrame) -> DataFrame:
    """Profile of the raw inputs: fact row counts, total claimed, total invalid
    (recoverable) and the invalid share by count. Every raw row counts."""
    s = shipments.agg(F.count(F.lit(1)).alias("shipment_rows"))
    bad = F.col("is_valid") == F.lit(False)
    d = deductions.agg(
        F.count(F.lit(1)).alias("deduction_rows"),
        money_sum("deduction_amount").alias("total_claimed"),
        money_sum_if(bad, "deduction_amount").alias("total_recoverable"),
        count_if(bad).alias("_bad"),
    )
    p = promotions.agg(F.count(F.lit(1)).alias("promotion_rows"))
    # Three one-row aggregates side by side: stack them and take each column's only value.
    stacked = s.unionByName(d, allowMissingColumns=True).unionByName(p, allowMissingColumns=True)
    one = stacked.agg(*[F.max(c).alias(c) for c in stacked.columns])
    return one.select(
        "shipment_rows", "deduction_rows", "promotion_rows", "total_claimed", "total_recoverable",
        F.try_divide(F.col("_bad").cast("double"), F.col("deduction_rows").cast("double")).alias("invalid_share"))


# ---------------------------------------------------------------------------
# Plain-SQL statements of the reports; each wraps its mart's statement.

def _over(mart_sql: str, body: str) -> str:
    return f"WITH m AS ({mart_sql})\n{body}"


KPI_TOTALS_SQL = _over(EXECUTIVE_KPIS_SQL, f"""
SELECT *, {q.rnd(q.pct('gross_deductions', 'total_invoiced'), 2)} AS deduction_rate_pct,
          {q.rnd(q.pct('invalid_count', 'total_deductions'), 1)} AS invalid_rate_pct
FROM (SELECT CAST(COALESCE(SUM(total_invoiced), 0) AS DOUBLE) AS total_invoiced,
             CAST(COALESCE(SUM(gross_deductions), 0) AS DOUBLE) AS gross_deductions,
             CAST(COALESCE(SUM(invalid_deductions), 0) AS DOUBLE) AS invalid_deductions,
             CAST(COALESCE(SUM(recovered), 0) AS DOUBLE) AS recovered,
             CAST(COALESCE(SUM(net_loss), 0) AS DOUBLE) AS net_loss,
             CAST(COALESCE(SUM(unrecovered_opportunity), 0) AS DOUBLE) AS unrecovered_opportunity,
             CAST(COALESCE(SUM(total_deductions), 0) AS BIGINT) AS total_deductions,
             CAST(COALESCE(SUM(invalid_count), 0) AS BIGINT) AS invalid_count
      FROM m) t
""")

QUARTERLY_OVERVIEW_SQL = _over(EXECUTIVE_KPIS_SQL, """
SELECT fiscal_quarter, gross_deductions, invalid_rate_pct, deduction_rate_pct, recovery_rate_pct,
       trend_direction, unrecovered_opportunity FROM m ORDER BY fiscal_quarter
""")

KPI_SERIES_SQL = _over(EXECUTIVE_KPIS_SQL, "SELECT fiscal_quarter, gross_deductions FROM m ORDER BY 1")

RETAILER_SUMMARY_SQL = _over(RETAILER_PERFORMANCE_SQL, f"""
SELECT retailer_name, CAST(COALESCE(SUM(gross_deduction_amt), 0) AS DOUBLE) AS gross_deduction_amt,
       CAST(COALESCE(SUM(invalid_deduction_amt), 0) AS DOUBLE) AS invalid_deduction_amt,
       CAST(COALESCE(SUM(recovered_amt), 0) AS DOUBLE) AS recovered_amt,
       {q.fixed_avg('invalid_rate_pct', 1)} AS invalid_rate_pct,
       {q.fixed_avg('recovery_rate_pct', 1)} AS recovery_rate_pct,
       {q.fixed_avg('leakage_score', 1)} AS leakage_score
FROM m WHERE retailer_name IS NOT NULL GROUP BY retailer_name
""")

WAREHOUSE_SUMMARY_SQL = _over(WAREHOUSE_OTIF_SQL, f"""
SELECT warehouse_name, region, CAST(COALESCE(SUM(total_deduction_amt), 0) AS DOUBLE) AS total_deduction_amt,
       CAST(COALESCE(SUM(invalid_deduction_amt), 0) AS DOUBLE) AS invalid_deduction_amt,
       {q.fixed_avg('late_pct', 1)} AS late_pct, {q.fixed_avg('short_pct', 1)} AS short_pct,
       {q.fixed_avg('deductions_per_shipment', 3)} AS deductions_per_shipment
FROM m WHERE warehouse_name IS NOT NULL AND region IS NOT NULL GROUP BY warehouse_name, region
""")

TOP_RETAILERS_SQL = _over(RETAILER_PERFORMANCE_SQL, f"""
SELECT retailer_name, CAST(COALESCE(SUM(gross_deduction_amt), 0) AS DOUBLE) AS gross_deduction_amt,
       {q.fixed_avg('invalid_rate_pct', 1)} AS invalid_rate_pct
FROM m WHERE retailer_name IS NOT NULL GROUP BY retailer_name
ORDER BY gross_deduction_amt DESC, retailer_name LIMIT 3
""")

TOP_WAREHOUSES_SQL = _over(WAREHOUSE_OTIF_SQL, f"""
SELECT warehouse_name, CAST(COALESCE(SUM(total_deduction_amt), 0) AS DOUBLE) AS total_deduction_amt,
       {q.fixed_avg('late_pct', 1)} AS late_pct
FROM m WHERE warehouse_name IS NOT NULL GROUP BY warehouse_name
ORDER BY total_deduction_amt DESC, warehouse_name LIMIT 3
""")

FASTEST_GROWING_REASONS_SQL = _over(REASON_CODE_TRENDS_SQL, """
SELECT reason_code, CAST(SUM(count_qoq_change) AS DOUBLE) / COUNT(count_qoq_change) AS avg_count_qoq_change
FROM m WHERE count_qoq_change IS NOT NULL AND reason_code IS NOT NULL GROUP BY reason_code
ORDER BY avg_count_qoq_change DESC, reason_code LIMIT 3
""")

REASON_CODE_LIST_SQL = _over(REASON_CODE_TRENDS_SQL, """
SELECT DISTINCT reason_code FROM m WHERE reason_code IS NOT NULL ORDER BY reason_code
""")

REASON_HISTORY_SQL = _over(REASON_CODE_TRENDS_SQL, """
SELECT * FROM m WHERE reason_code = 'SHORT-SHIP' ORDER BY fiscal_quarter, reason_description
""")

ANOMALY_VIEW_SQL = _over(DEDUCTION_ANOMALIES_SQL, "SELECT * FROM m WHERE is_anomaly")

TOP_ANOMALIES_SQL = _over(DEDUCTION_ANOMALIES_SQL, """
SELECT retailer_name, reason_code, fiscal_quarter, amount_zscore FROM m WHERE is_anomaly
ORDER BY abs(amount_zscore) DESC, abs(count_zscore) DESC, retailer_name NULLS LAST,
         reason_code NULLS LAST, reason_description NULLS LAST, fiscal_quarter NULLS LAST
LIMIT 5
""")

TOP_SPIKES_SQL = _over(DEDUCTION_ANOMALIES_SQL, """
SELECT retailer_name, reason_code, fiscal_quarter, deduction_count, total_deduction_amount,
       count_zscore, amount_zscore
FROM m WHERE anomaly_direction = 'spike'
ORDER BY amount_zscore DESC, count_zscore DESC, retailer_name NULLS LAST, reason_code NULLS LAST,
         reason_description NULLS LAST, fiscal_quarter NULLS LAST
LIMIT 10
""")

DATASET_SUMMARY_SQL = f"""
SELECT (SELECT CAST(COUNT(*) AS BIGINT) FROM shipments) AS shipment_rows,
       CAST(COUNT(*) AS BIGINT) AS deduction_rows,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM promotions) AS promotion_rows,
       {q.money_sum('deduction_amount')} AS total_claimed,
       {q.money_sum_if('is_valid = false', 'deduction_amount')} AS total_recoverable,
       CAST(COUNT(*) FILTER (WHERE is_valid = false) AS DOUBLE) / NULLIF(COUNT(*), 0) AS invalid_share
FROM deductions
"""
