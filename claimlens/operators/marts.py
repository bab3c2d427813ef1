"""The five marts: quarterly KPIs, retailer and warehouse scorecards,
reason-code trends and z-score anomalies.

Every mart aggregates first and joins or windows afterwards, so the only
shuffles of fact rows are the partial-then-final hash aggregations (hot
retailers and SKUs are absorbed by the map-side partial aggregate). Joins
after aggregation touch one row per group; dimension lookups are left to
Catalyst's size-checked broadcast. Windows run over the aggregated cells,
never over raw claims.

Wherever a mart takes staged claims or shipments, it also takes stored totals of
them (``operators.totals``) and gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions import sqltext as q
from claimlens.functions.numeric import (
    Rounded as R,
    cents,
    count_if,
    exact_moments,
    exact_zscore,
    pct,
    safe_div,
    select_rounded,
)
from claimlens.operators.ranking import previous_within
from claimlens.operators.staging import STAGED_CTES_SQL
from claimlens.operators.totals import claim_totals, mean, money, shipment_totals


def executive_kpis(deductions: DataFrame, shipments: DataFrame, detail: bool = False) -> DataFrame:
    """Per fiscal quarter with claims: revenue, claimed, invalid, recovered and
    unrecovered money, rates, quarter-over-quarter changes and a trend flag.

    Inputs are staged claims and staged shipments. Revenue comes from all
    shipments of the quarter; a quarter with claims but no shipments keeps
    NULL revenue. Changes compare rounded values with the previous quarter
    present (the first quarter shows 0 and ``better``). ``detail`` adds the
    distinct claimed shipments and the disputed-claim count per quarter.
    """
    kpis = kpis_from_totals(quarter_claim_totals(deductions), quarter_revenue(shipments))
    if not detail:
        return kpis
    extra = deductions.groupBy("fiscal_quarter").agg(
        F.count_distinct("shipment_id").alias("shipments_with_deductions"),
        count_if(F.col("is_disputed")).alias("disputed_count"))
    return kpis.join(extra, "fiscal_quarter", "left").orderBy(F.col("fiscal_quarter").asc_nulls_last())


def quarter_claim_totals(deductions: DataFrame) -> DataFrame:
    """Per fiscal quarter: claim counts, exact money sums and mean resolution
    days of disputed claims. Every column is an additive (or mean) aggregate,
    so the same expression runs as a batch or a streaming aggregation."""
    return claim_totals(deductions, "fiscal_quarter").select(
        "fiscal_quarter", F.col("claims").alias("total_deductions"), F.col("invalid_claims").alias("invalid_count"),
        money("amount_cents").alias("gross"), money("invalid_cents").alias("invalid"),
        money("recovered_cents").alias("recov"), money("loss_cents").alias("loss"),
        mean("dispute_days", "dispute_ends").alias("avg_res"))


def quarter_revenue(shipments: DataFrame) -> DataFrame:
    """Per fiscal quarter: shipment count and exact invoiced money."""
    return shipment_totals(shipments, "fiscal_quarter").select(
        "fiscal_quarter", F.col("shipments").alias("total_shipments"), money("invoice_cents").alias("invoiced"))


def kpis_from_totals(qd: DataFrame, qr: DataFrame) -> DataFrame:
    """The KPI mart from per-quarter claim totals and revenue (one row each per quarter)."""
    j = select_rounded(
        qd.join(qr, "fiscal_quarter", "left"),
        "fiscal_quarter", "total_shipments", "total_deductions", "invalid_count",
        R("invoiced", 0, "total_invoiced"),
        R("gross", 0, "gross_deductions"),
        R("invalid", 0, "invalid_deductions"),
        R("recov", 0, "recovered"),
        R("loss", 0, "net_loss"),
        R(F.col("invalid") - F.col("recov"), 0, "unrecovered_opportunity"),
        R(pct("invalid_count", "total_deductions"), 1, "invalid_rate_pct"),
        R(pct("gross", "invoiced"), 2, "deduction_rate_pct"),
        R(pct("recov", "invalid"), 1, "recovery_rate_pct"),
        R("avg_res", 0, "avg_resolution_days"),
    )
    # One row per quarter: the unpartitioned window sees a handful of rows.
    w = Window.orderBy(F.col("fiscal_quarter").asc_nulls_last())

    def delta(c: str) -> F.Column:
        return F.col(c) - F.coalesce(F.lag(c, 1).over(w), F.col(c))

    prev_gross = F.coalesce(F.lag("gross_deductions", 1).over(w), F.col("gross_deductions"))
    return select_rounded(
        j, *j.columns,
        R(delta("gross_deductions"), 0, "deduction_qoq_change"),
        R(delta("invalid_rate_pct"), 1, "invalid_rate_qoq_pts"),
        R(delta("deduction_rate_pct"), 2, "deduction_rate_qoq_pts"),
        F.when(F.col("gross_deductions") > prev_gross, "worse").otherwise("better").alias("trend_direction"),
    ).orderBy(F.col("fiscal_quarter").asc_nulls_last())


def retailer_performance(deductions: DataFrame, retailers: DataFrame,
                         weights: tuple[float, float, float] = (0.4, 0.3, 0.3)) -> DataFrame:
    """Retailer by quarter scorecard with a weighted leakage score.

    Claims are grouped by retailer name (namesakes merge; unknown retailers
    form a NULL group). The deduction rate divides by the claim rows' own
    invoices. QoQ columns compare with the same name's previous quarter
    present. ``weights`` weigh deduction rate, unrecovered share and invalid
    rate in the leakage score.
    """
    wd, wr, wi = weights
    dims = retailers.select("retailer_id", "retailer_name", F.col("channel").alias("retailer_channel"),
                            "deduction_aggressiveness")
    keys = ["retailer_name", "retailer_channel", "deduction_aggressiveness", "fiscal_quarter"]
    none = F.lit(0.0)
    agg = claim_totals(deductions.join(dims, "retailer_id", "left"), *keys).select(
        *keys, F.col("claims").alias("total_deductions"), F.col("invalid_claims").alias("invalid_deductions"),
        F.col("disputed_claims").alias("disputed_deductions"), money("amount_cents").alias("gross"),
        money("invalid_cents").alias("invalid"), F.coalesce(money("recovered_cents"), none).alias("recov"),
        F.coalesce(money("loss_cents"), none).alias("loss"), money("invoice_cents").alias("invoiced"),
        mean("dispute_days", "dispute_ends").alias("avg_res"))
    g = select_rounded(
        agg, *keys, "total_deductions", "invalid_deductions", "disputed_deductions", "gross",
        R("gross", 0, "gross_deduction_amt"),
        R("invalid", 0, "invalid_deduction_amt"),
        R("recov", 0, "recovered_amt"),
        R("loss", 0, "net_loss_amt"),
        R(pct("invalid_deductions", "total_deductions"), 1, "invalid_rate_pct"),
        R(pct("gross", "invoiced"), 2, "deduction_rate_pct"),
        R(pct("recov", "invalid"), 1, "recovery_rate_pct"),
        R("avg_res", 0, "avg_resolution_days"),
    )
    w = Window.partitionBy("retailer_name").orderBy(
        F.col("fiscal_quarter").asc_nulls_last(), F.col("retailer_channel").asc_nulls_last(),
        F.col("deduction_aggressiveness").asc_nulls_last())
    score = (F.coalesce(F.col("deduction_rate_pct"), F.lit(0.0)) * F.lit(wd)
             + (F.lit(100.0) - F.coalesce(F.col("recovery_rate_pct"), F.lit(0.0))) * F.lit(wr)
             + F.coalesce(F.col("invalid_rate_pct"), F.lit(0.0)) * F.lit(wi))
    return select_rounded(
        g, *keys, "total_deductions", "invalid_deductions", "disputed_deductions",
        "gross_deduction_amt", "invalid_deduction_amt", "recovered_amt", "net_loss_amt",
        "invalid_rate_pct", "deduction_rate_pct", "recovery_rate_pct", "avg_resolution_days",
        R(F.col("invalid_rate_pct") - F.lag("invalid_rate_pct", 1).over(w), 1, "invalid_rate_qoq_pts"),
        R(F.col("gross") - F.lag("gross", 1).over(w), 0, "deduction_amt_qoq_change"),
        R(score, 1, "leakage_score"),
    ).orderBy(F.col("fiscal_quarter").asc_nulls_last(), F.col("gross_deduction_amt").desc_nulls_last(),
              *[F.col(k).asc_nulls_last() for k in keys[:3]])


def warehouse_otif(shipments: DataFrame, deductions: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Warehouse by quarter service failures set against the claims charged.

    Shipments and claims are each aggregated per (warehouse_id, quarter)
    before they meet, which avoids fanning shipments out over their claims;
    only warehouse-quarters with shipments appear.
    """
    k = ["warehouse_id", "fiscal_quarter"]
    sg = shipment_totals(shipments, *k).select(
        *k, F.col("shipments").alias("total_shipments"), F.col("late").alias("late_shipments"), F.col("short").alias("short_shipments"),
        F.col("without_asn").alias("missing_asn"), F.col("mislabelled").alias("label_violations"),
        mean("fill_units", "fills", 10_000.0).alias("avg_fill"), mean("dock_units", "docks", 100.0).alias("avg_dock"))
    dg = claim_totals(deductions, *k).select(
        *k, F.col("claims").alias("n_claims"), money("amount_cents").alias("amt"), money("invalid_cents").alias("inv_amt"),
        mean("amount_cents", "amounts", 100.0).alias("avg_amt"))
    wh = warehouses.select("warehouse_id", "warehouse_name", "region", "capacity_tier")
    j = sg.join(dg, k, "left").join(wh, "warehouse_id", "left")
    n_claims = F.coalesce(F.col("n_claims"), F.lit(0))
    return select_rounded(
        j, "warehouse_name", "region", "capacity_tier", "fiscal_quarter", "total_shipments",
        "late_shipments", R(pct("late_shipments", "total_shipments"), 1, "late_pct"),
        "short_shipments", R(pct("short_shipments", "total_shipments"), 1, "short_pct"),
        "missing_asn", "label_violations",
        R(F.col("avg_fill") * F.lit(100.0), 2, "avg_fill_rate_pct"),
        R("avg_dock", 2, "avg_dock_delay_hrs"),
        n_claims.cast("long").alias("total_deductions"),
        R(F.coalesce(F.col("amt"), F.lit(0.0)), 0, "total_deduction_amt"),
        R(F.coalesce(F.col("inv_amt"), F.lit(0.0)), 0, "invalid_deduction_amt"),
        R(F.coalesce(F.col("avg_amt"), F.lit(0.0)), 0, "avg_deduction_amt"),
        R(safe_div(n_claims, "total_shipments"), 3, "deductions_per_shipment"),
        "warehouse_id",
    ).orderBy(F.col("fiscal_quarter").asc_nulls_last(), F.col("total_deduction_amt").desc_nulls_last(),
              F.col("warehouse_id").asc_nulls_last()).drop("warehouse_id")


def reason_code_trends(deductions: DataFrame) -> DataFrame:
    """Reason code by quarter: volume, money, invalid share, mean claim and the
    change in count from the code's previous quarter present.

    Two wordings of one code are separate rows; the previous row is that of the
    code alone, ordered by quarter then wording. Notes can make very many
    wordings, so the rows of one code are ordered over many tasks.
    """
    keys = ["reason_code", "reason_description", "fiscal_quarter"]
    g = claim_totals(deductions, *keys).select(
        *keys, F.col("claims").alias("total"), F.col("invalid_claims").alias("invalid_count"),
        money("amount_cents").alias("total_amount"), money("invalid_cents").alias("invalid_amount"),
        mean("amount_cents", "amounts", 100.0).alias("avg_amt"))
    g = previous_within(g, ["reason_code"], [F.col("fiscal_quarter").asc_nulls_last(), F.col("reason_description").asc_nulls_last()],
                        "total", "prior_qtr_count")
    return select_rounded(
        g, *keys, "total", "invalid_count", "total_amount", "invalid_amount",
        R(pct("invalid_count", "total"), 1, "invalid_rate_pct"),
        R("avg_amt", 0, "avg_deduction"),
        "prior_qtr_count",
        (F.col("total") - F.col("prior_qtr_count")).alias("count_qoq_change"),
    ).orderBy(F.col("fiscal_quarter").asc_nulls_last(), F.col("total_amount").desc_nulls_last(),
              F.col("reason_code").asc_nulls_last(), F.col("reason_description").asc_nulls_last())


def _named_claims(deductions: DataFrame, retailers: DataFrame) -> DataFrame:
    return deductions.join(retailers.select("retailer_id", "retailer_name"), "retailer_id", "left")


def deduction_anomalies(deductions: DataFrame, retailers: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Retailer by reason by quarter counts and amounts scored against the
    series' own mean and sample deviation, flagging spikes and drops.

    A series is every quarter of one (retailer name, reason code), later
    quarters included. Flags use the rounded scores. The statistics of a series
    are sums of whole numbers, made by an aggregation and joined back, so a long
    series never has to fit into one task.
    """
    keys = ["retailer_name", "reason_code", "reason_description", "fiscal_quarter"]
    base = claim_totals(_named_claims(deductions, retailers), *keys).select(
        *keys, F.col("claims").alias("deduction_count"), F.col("amount_cents").alias("amt_c"),
        F.col("invalid_claims").alias("invalid_count"), F.col("invalid_cents").alias("inv_c"))

    def squares(c: str) -> F.Column:
        return F.sum(F.col(c).cast("decimal(19,0)") * F.col(c).cast("decimal(19,0)"))

    series = base.groupBy(F.col("retailer_name").alias("s_name"), F.col("reason_code").alias("s_code")).agg(
        F.count("deduction_count").alias("nc"), F.sum("deduction_count").alias("s1c"), squares("deduction_count").alias("s2c"),
        F.count("amt_c").alias("na"), F.sum("amt_c").alias("s1a"), squares("amt_c").alias("s2a"))
    stats = base.join(series, F.col("retailer_name").eqNullSafe(F.col("s_name")) & F.col("reason_code").eqNullSafe(F.col("s_code")))
    scored = select_rounded(
        stats, *keys, "deduction_count",
        R(F.col("amt_c") / F.lit(100.0), 0, "total_deduction_amount"),
        "invalid_count",
        R(F.col("inv_c") / F.lit(100.0), 0, "invalid_amount"),
        R(pct("invalid_count", "deduction_count"), 1, "invalid_rate_pct"),
        R(safe_div("s1c", "nc"), 2, "avg_count_hist"),
        R(safe_div("s1a", "na") / F.lit(100.0), 0, "avg_amount_hist"),
        R(exact_zscore(F.col("deduction_count"), F.col("nc"), F.col("s1c"), F.col("s2c")), 2, "count_zscore"),
        R(exact_zscore(F.col("amt_c"), F.col("na"), F.col("s1a"), F.col("s2a")), 2, "amount_zscore"),
    )
    t = F.lit(float(threshold))
    c = F.coalesce(F.col("count_zscore"), F.lit(0.0))
    a = F.coalesce(F.col("amount_zscore"), F.lit(0.0))
    cols = [x for x in scored.columns if x not in ("count_zscore", "amount_zscore")]
    return scored.select(
        *cols, c.alias("count_zscore"), a.alias("amount_zscore"),
        ((F.abs(c) >= t) | (F.abs(a) >= t)).alias("is_anomaly"),
        F.when((c >= t) | (a >= t), "spike").when((c <= -t) | (a <= -t), "drop")
        .otherwise("normal").alias("anomaly_direction"),
    ).orderBy(F.col("is_anomaly").desc(), F.abs(F.col("amount_zscore")).desc(),
              F.abs(F.col("count_zscore")).desc(), *[F.col(k).asc_nulls_last() for k in keys])


def anomaly_cells(deductions: DataFrame, retailers: DataFrame) -> DataFrame:
    """Claim count and exact cent amount per (retailer name, reason code, quarter), wordings merged."""
    return _named_claims(deductions, retailers).groupBy("retailer_name", "reason_code", "fiscal_quarter").agg(
        F.count(F.lit(1)).alias("deduction_count"),
        F.sum(cents("deduction_amount")).alias("amount_cents"),
    )


def score_trailing(cells: DataFrame, threshold: float = 2.0, min_history: int = 4) -> DataFrame:
    """Score each cell against the earlier quarters of its own series only.

    ``cells`` holds ``deduction_count`` and ``amount_cents`` per (retailer
    name, reason code, quarter). With fewer than ``min_history`` earlier
    quarters a cell is left unscored (NULL scores and direction); a history
    without spread scores 0.
    """
    w = (Window.partitionBy("retailer_name", "reason_code")
         .orderBy(F.col("fiscal_quarter").asc_nulls_last())
         .rowsBetween(Window.unboundedPreceding, -1))
    nc, s1c, s2c = exact_moments(F.col("deduction_count"), w)
    na, s1a, s2a = exact_moments(F.col("amount_cents"), w)
    h = cells.select("*", nc.alias("history_quarters"), s1c.alias("s1c"), s2c.alias("s2c"),
                     na.alias("na"), s1a.alias("s1a"), s2a.alias("s2a"))
    z = select_rounded(
        h, "retailer_name", "reason_code", "fiscal_quarter", "deduction_count", "history_quarters",
        R(exact_zscore(F.col("deduction_count"), F.col("history_quarters"), F.col("s1c"), F.col("s2c")), 2, "cz"),
        R(exact_zscore(F.col("amount_cents"), F.col("na"), F.col("s1a"), F.col("s2a")), 2, "az"),
    )
    scored = F.col("history_quarters") >= F.lit(min_history)

    def score(raw: str) -> F.Column:
        return F.when(scored, F.coalesce(F.col(raw), F.lit(0.0)))

    out = z.select("retailer_name", "reason_code", "fiscal_quarter", "deduction_count",
                   F.col("history_quarters").cast("long").alias("history_quarters"),
                   score("cz").alias("count_zscore"), score("az").alias("amount_zscore"))
    t = F.lit(float(threshold))
    c, a = F.col("count_zscore"), F.col("amount_zscore")
    return out.select(
        "*",
        F.when(~scored, F.lit(None).cast("string"))
        .when((c >= t) | (a >= t), "spike").when((c <= -t) | (a <= -t), "drop")
        .otherwise("normal").alias("direction"),
    )


def trailing_anomaly_scores(deductions: DataFrame, retailers: DataFrame, threshold: float = 2.0,
                            min_history: int = 4) -> DataFrame:
    """Judge each retailer-reason quarter only on the history known at the time."""
    return score_trailing(anomaly_cells(deductions, retailers), threshold, min_history)


# ---------------------------------------------------------------------------
# Plain-SQL statements of the marts over the raw tables (staging inlined).

EXECUTIVE_KPIS_SQL = STAGED_CTES_SQL + f""",
qd AS (
  SELECT fiscal_quarter, CAST(COUNT(*) AS BIGINT) AS total_deductions,
         {q.count_if('NOT is_valid')} AS invalid_count,
         {q.money_sum('deduction_amount')} AS gross,
         {q.money_sum_if('NOT is_valid', 'deduction_amount')} AS invalid,
         {q.money_sum('recovered_amount')} AS recov,
         {q.money_sum('net_loss')} AS loss,
         AVG(resolution_days) FILTER (WHERE is_disputed) AS avg_res
  FROM sd GROUP BY fiscal_quarter),
qr AS (
  SELECT fiscal_quarter, CAST(COUNT(*) AS BIGINT) AS total_shipments,
         {q.money_sum('invoice_amount')} AS invoiced
  FROM ss GROUP BY fiscal_quarter),
j AS (
  SELECT d.fiscal_quarter, r.total_shipments, d.total_deductions, d.invalid_count,
         {q.rnd('r.invoiced', 0)} AS total_invoiced,
         {q.rnd('d.gross', 0)} AS gross_deductions,
         {q.rnd('d.invalid', 0)} AS invalid_deductions,
         {q.rnd('d.recov', 0)} AS recovered,
         {q.rnd('d.loss', 0)} AS net_loss,
         {q.rnd('d.invalid - d.recov', 0)} AS unrecovered_opportunity,
         {q.rnd(q.pct('d.invalid_count', 'd.total_deductions'), 1)} AS invalid_rate_pct,
         {q.rnd(q.pct('d.gross', 'r.invoiced'), 2)} AS deduction_rate_pct,
         {q.rnd(q.pct('d.recov', 'd.invalid'), 1)} AS recovery_rate_pct,
         {q.rnd('d.avg_res', 0)} AS avg_resolution_days
  FROM qd d LEFT JOIN qr r USING (fiscal_quarter)),
t AS (
  SELECT *, LAG(gross_deductions) OVER (ORDER BY fiscal_quarter) AS pg,
            LAG(invalid_rate_pct) OVER (ORDER BY fiscal_quarter) AS pi,
            LAG(deduction_rate_pct) OVER (ORDER BY fiscal_quarter) AS pd
  FROM j)
SELECT fiscal_quarter, total_shipments, total_deductions, invalid_count, total_invoiced,
       gross_deductions, invalid_deductions, recovered, net_loss, unrecovered_opportunity,
       invalid_rate_pct, deduction_rate_pct, recovery_rate_pct, avg_resolution_days,
       {q.rnd('gross_deductions - COALESCE(pg, gross_deductions)', 0)} AS deduction_qoq_change,
       {q.rnd('invalid_rate_pct - COALESCE(pi, invalid_rate_pct)', 1)} AS invalid_rate_qoq_pts,
       {q.rnd('deduction_rate_pct - COALESCE(pd, deduction_rate_pct)', 2)} AS deduction_rate_qoq_pts,
       CASE WHEN gross_deductions > COALESCE(pg, gross_deductions) THEN 'worse' ELSE 'better' END
         AS trend_direction
FROM t ORDER BY fiscal_quarter
"""

RETAILER_PERFORMANCE_SQL = STAGED_CTES_SQL + f""",
b AS (
  SELECT r.retailer_name, r.channel AS retailer_channel, r.deduction_aggressiveness, d.fiscal_quarter,
         CAST(COUNT(*) AS BIGINT) AS total_deductions,
         {q.count_if('NOT d.is_valid')} AS invalid_deductions,
         {q.count_if('d.is_disputed')} AS disputed_deductions,
         {q.money_sum('d.deduction_amount')} AS gross,
         {q.money_sum_if('NOT d.is_valid', 'd.deduction_amount')} AS invalid,
         {q.money_sum('COALESCE(d.recovered_amount, 0.0)')} AS recov,
         {q.money_sum('COALESCE(d.net_loss, 0.0)')} AS loss,
         {q.money_sum('d.invoice_amount')} AS invoiced,
         AVG(d.resolution_days) FILTER (WHERE d.is_disputed) AS avg_res
  FROM sd d LEFT JOIN retailers r USING (retailer_id)
  GROUP BY 1, 2, 3, 4),
x AS (
  SELECT *, {q.rnd(q.pct('invalid_deductions', 'total_deductions'), 1)} AS invalid_rate_pct,
            {q.rnd(q.pct('gross', 'invoiced'), 2)} AS deduction_rate_pct,
            {q.rnd(q.pct('recov', 'invalid'), 1)} AS recovery_rate_pct
  FROM b),
t AS (
  SELECT *, LAG(invalid_rate_pct) OVER w AS pi, LAG(gross) OVER w AS pg
  FROM x
  WINDOW w AS (PARTITION BY retailer_name ORDER BY fiscal_quarter ASC NULLS LAST,
               retailer_channel ASC NULLS LAST, deduction_aggressiveness ASC NULLS LAST))
SELECT retailer_name, retailer_channel, deduction_aggressiveness, fiscal_quarter,
       total_deductions, invalid_deductions, disputed_deductions,
       {q.rnd('gross', 0)} AS gross_deduction_amt,
       {q.rnd('invalid', 0)} AS invalid_deduction_amt,
       {q.rnd('recov', 0)} AS recovered_amt,
       {q.rnd('loss', 0)} AS net_loss_amt,
       invalid_rate_pct, deduction_rate_pct, recovery_rate_pct,
       {q.rnd('avg_res', 0)} AS avg_resolution_days,
       {q.rnd('invalid_rate_pct - pi', 1)} AS invalid_rate_qoq_pts,
       {q.rnd('gross - pg', 0)} AS deduction_amt_qoq_change,
       {q.rnd('COALESCE(deduction_rate_pct, 0.0) * 0.4 + (100.0 - COALESCE(recovery_rate_pct, 0.0)) * 0.3'
              ' + COALESCE(invalid_rate_pct, 0.0) * 0.3', 1)} AS leakage_score
FROM t
"""

WAREHOUSE_OTIF_SQL = STAGED_CTES_SQL + f""",
o AS (
  SELECT warehouse_id, fiscal_quarter, CAST(COUNT(*) AS BIGINT) AS total_shipments,
         {q.count_if('NOT on_time')} AS late_shipments,
         {q.count_if('NOT delivered_in_full')} AS short_shipments,
         {q.count_if('NOT asn_submitted')} AS missing_asn,
         {q.count_if('NOT label_compliant')} AS label_violations,
         {q.fixed_avg('fill_rate', 4)} AS avg_fill,
         {q.fixed_avg('dock_delay_hours', 2)} AS avg_dock
  FROM ss GROUP BY 1, 2),
d AS (
  SELECT warehouse_id, fiscal_quarter, CAST(COUNT(*) AS BIGINT) AS n_claims,
         {q.money_sum('deduction_amount')} AS amt,
         {q.money_sum_if('NOT is_valid', 'deduction_amount')} AS inv_amt,
         {q.money_avg('deduction_amount')} AS avg_amt
  FROM sd GROUP BY 1, 2)
SELECT w.warehouse_name, w.region, w.capacity_tier, o.fiscal_quarter, o.total_shipments,
       o.late_shipments, {q.rnd(q.pct('o.late_shipments', 'o.total_shipments'), 1)} AS late_pct,
       o.short_shipments, {q.rnd(q.pct('o.short_shipments', 'o.total_shipments'), 1)} AS short_pct,
       o.missing_asn, o.label_violations,
       {q.rnd('o.avg_fill * 100.0', 2)} AS avg_fill_rate_pct,
       {q.rnd('o.avg_dock', 2)} AS avg_dock_delay_hrs,
       CAST(COALESCE(d.n_claims, 0) AS BIGINT) AS total_deductions,
       {q.rnd('COALESCE(d.amt, 0.0)', 0)} AS total_deduction_amt,
       {q.rnd('COALESCE(d.inv_amt, 0.0)', 0)} AS invalid_deduction_amt,
       {q.rnd('COALESCE(d.avg_amt, 0.0)', 0)} AS avg_deduction_amt,
       {q.rnd(q.ratio('COALESCE(d.n_claims, 0)', 'o.total_shipments'), 3)} AS deductions_per_shipment
FROM o LEFT JOIN d ON o.warehouse_id = d.warehouse_id AND o.fiscal_quarter = d.fiscal_quarter
LEFT JOIN warehouses w ON o.warehouse_id = w.warehouse_id
"""

REASON_CODE_TRENDS_SQL = STAGED_CTES_SQL + f""",
g AS (
  SELECT reason_code, reason_description, fiscal_quarter, CAST(COUNT(*) AS BIGINT) AS total,
         {q.count_if('NOT is_valid')} AS invalid_count,
         {q.money_sum('deduction_amount')} AS total_amount,
         {q.money_sum_if('NOT is_valid', 'deduction_amount')} AS invalid_amount,
         {q.money_avg('deduction_amount')} AS avg_amt
  FROM sd GROUP BY 1, 2, 3)
SELECT reason_code, reason_description, fiscal_quarter, total, invalid_count, total_amount,
       invalid_amount, {q.rnd(q.pct('invalid_count', 'total'), 1)} AS invalid_rate_pct,
       {q.rnd('avg_amt', 0)} AS avg_deduction,
       LAG(total) OVER w AS prior_qtr_count,
       total - LAG(total) OVER w AS count_qoq_change
FROM g
WINDOW w AS (PARTITION BY reason_code ORDER BY fiscal_quarter ASC NULLS LAST,
             reason_description ASC NULLS LAST)
"""

DEDUCTION_ANOMALIES_SQL = STAGED_CTES_SQL + f""",
b AS (
  SELECT r.retailer_name, d.reason_code, d.reason_description, d.fiscal_quarter,
         CAST(COUNT(*) AS BIGINT) AS deduction_count,
         CAST(SUM({q.cents('d.deduction_amount')}) AS BIGINT) AS amt_c,
         {q.count_if('NOT d.is_valid')} AS invalid_count,
         CAST(SUM({q.cents('d.deduction_amount')}) FILTER (WHERE NOT d.is_valid) AS BIGINT) AS inv_c
  FROM sd d LEFT JOIN retailers r USING (retailer_id) GROUP BY 1, 2, 3, 4),
s AS (
  SELECT *, COUNT(deduction_count) OVER w AS nc, SUM(deduction_count) OVER w AS s1c,
            SUM(CAST(deduction_count AS DECIMAL(38,0)) * CAST(deduction_count AS DECIMAL(38,0))) OVER w AS s2c,
            COUNT(amt_c) OVER w AS na, SUM(amt_c) OVER w AS s1a,
            SUM(CAST(amt_c AS DECIMAL(38,0)) * CAST(amt_c AS DECIMAL(38,0))) OVER w AS s2a
  FROM b WINDOW w AS (PARTITION BY retailer_name, reason_code)),
z AS (
  SELECT retailer_name, reason_code, reason_description, fiscal_quarter, deduction_count,
         {q.rnd('CAST(amt_c AS DOUBLE) / 100.0', 0)} AS total_deduction_amount, invalid_count,
         {q.rnd('CAST(inv_c AS DOUBLE) / 100.0', 0)} AS invalid_amount,
         {q.rnd(q.pct('invalid_count', 'deduction_count'), 1)} AS invalid_rate_pct,
         {q.rnd(q.ratio('s1c', 'nc'), 2)} AS avg_count_hist,
         {q.rnd(q.ratio('s1a', 'na') + ' / 100.0', 0)} AS avg_amount_hist,
         COALESCE({q.rnd(q.exact_zscore('deduction_count', 'nc', 's1c', 's2c'), 2)}, 0.0) AS count_zscore,
         COALESCE({q.rnd(q.exact_zscore('amt_c', 'na', 's1a', 's2a'), 2)}, 0.0) AS amount_zscore
  FROM s)
SELECT *, (abs(count_zscore) >= 2 OR abs(amount_zscore) >= 2) AS is_anomaly,
       CASE WHEN count_zscore >= 2 OR amount_zscore >= 2 THEN 'spike'
            WHEN count_zscore <= -2 OR amount_zscore <= -2 THEN 'drop' ELSE 'normal' END
         AS anomaly_direction
FROM z
"""

TRAILING_ANOMALY_SCORES_SQL = STAGED_CTES_SQL + f""",
c AS (
  SELECT r.retailer_name, d.reason_code, d.fiscal_quarter, CAST(COUNT(*) AS BIGINT) AS deduction_count,
         CAST(SUM({q.cents('d.deduction_amount')}) AS BIGINT) AS amount_cents
  FROM sd d LEFT JOIN retailers r USING (retailer_id) GROUP BY 1, 2, 3),
h AS (
  SELECT *, CAST(COUNT(deduction_count) OVER w AS BIGINT) AS history_quarters,
         SUM(deduction_count) OVER w AS s1c,
         SUM(CAST(deduction_count AS DECIMAL(38,0)) * CAST(deduction_count AS DECIMAL(38,0))) OVER w AS s2c,
         COUNT(amount_cents) OVER w AS na, SUM(amount_cents) OVER w AS s1a,
         SUM(CAST(amount_cents AS DECIMAL(38,0)) * CAST(amount_cents AS DECIMAL(38,0))) OVER w AS s2a
  FROM c WINDOW w AS (PARTITION BY retailer_name, reason_code ORDER BY fiscal_quarter
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
z AS (
  SELECT retailer_name, reason_code, fiscal_quarter, deduction_count, history_quarters,
         CASE WHEN history_quarters >= 4 THEN
              COALESCE({q.rnd(q.exact_zscore('deduction_count', 'history_quarters', 's1c', 's2c'), 2)}, 0.0) END
           AS count_zscore,
         CASE WHEN history_quarters >= 4 THEN
              COALESCE({q.rnd(q.exact_zscore('amount_cents', 'na', 's1a', 's2a'), 2)}, 0.0) END
           AS amount_zscore
  FROM h)
SELECT *, CASE WHEN history_quarters < 4 THEN NULL
               WHEN count_zscore >= 2 OR amount_zscore >= 2 THEN 'spike'
               WHEN count_zscore <= -2 OR amount_zscore <= -2 THEN 'drop'
               ELSE 'normal' END AS direction
FROM z
"""
