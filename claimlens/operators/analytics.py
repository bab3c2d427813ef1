"""Operational analyses of claims: who claims what, how late, how disputes end,
where service fails, and how money splits by cause, product, lane and channel.

Each analysis aggregates the facts first (partial aggregation on the map
side absorbs hot retailers and SKUs) and only then joins dimension
attributes or the other fact's aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions import sqltext as q
from claimlens.functions.numeric import (
    cents,
    count_if,
    fixed_avg,
    money_sum,
    money_sum_if,
    pct,
    round_half_away as r,
    safe_div,
)
from claimlens.operators.claims import one_per_shipment, one_per_shipment_sql
from claimlens.operators.current_state import CURRENT_CLAIMS_SQL
from claimlens.operators.enrichment import PRIORITY_HIGH, PRIORITY_MEDIUM, ROOT_CAUSE_BUCKETS
from claimlens.operators.ranking import rank_within, sample_within
from claimlens.operators.staging import STAGED_CTES_SQL


def _invalid():
    return ~F.col("is_valid")


def _zero(c) -> F.Column:
    return F.coalesce(c, F.lit(0.0))


def top_claimed_skus(claims: DataFrame, products: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` SKUs with the most claimed money, with claim counts and invalid share."""
    g = claims.groupBy("sku_id").agg(
        F.count(F.lit(1)).alias("claims"),
        money_sum("deduction_amount").alias("amount"),
        count_if(_invalid()).alias("_inv"),
    )
    top = g.orderBy(F.col("amount").desc_nulls_last(), F.col("sku_id").asc_nulls_last()).limit(n)
    return (top.join(products.select("sku_id", "sku_name", "category"), "sku_id", "left")
            .select("sku_id", "sku_name", "category", "claims", "amount",
                    r(pct("_inv", "claims"), 1).alias("invalid_pct"))
            .orderBy(F.col("amount").desc_nulls_last(), F.col("sku_id").asc_nulls_last()))


def claim_lag_profile(claims: DataFrame, shipments: DataFrame, late_days: int = 45) -> DataFrame:
    """Per retailer: how many days after the appointment claims are raised."""
    s = one_per_shipment(shipments, ["shipment_id", "appointment_dt"])
    lag = F.datediff(F.col("deduction_date"), F.to_date("appointment_dt"))
    j = claims.select("shipment_id", "retailer_id", "deduction_date").join(s, "shipment_id", "inner") \
        .select("retailer_id", lag.alias("lag"))
    return j.groupBy("retailer_id").agg(
        F.count(F.lit(1)).alias("claims"),
        F.avg("lag").alias("mean_lag_days"),
        F.max("lag").cast("int").alias("max_lag_days"),
        count_if(F.col("lag") > late_days).alias("_late"),
    ).select("retailer_id", "claims", "mean_lag_days", "max_lag_days",
             r(pct("_late", "claims"), 1).alias("late_pct"))


def approx_resolution_quantiles(claims: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per reason code: approximate quartiles and 90th percentile of days to
    resolve disputed claims (rank error at most 1/accuracy of the count)."""
    d = claims.where(F.col("is_disputed") & F.col("resolution_days").isNotNull())
    qs = F.percentile_approx("resolution_days", [0.25, 0.5, 0.75, 0.9], accuracy)
    g = d.groupBy("reason_code").agg(F.count(F.lit(1)).alias("disputed"), qs.alias("_q"))
    return g.select("reason_code", "disputed",
                    *[F.col("_q")[i].cast("double").alias(c) for i, c in enumerate(["p25", "p50", "p75", "p90"])])


def approx_claimed_shipments(claims: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per quarter: claim rows and HyperLogLog estimates of distinct claimed
    shipments and claiming retailers (relative standard deviation ``rsd``)."""
    return claims.groupBy("fiscal_quarter").agg(
        F.count(F.lit(1)).alias("claims"),
        F.approx_count_distinct("shipment_id", rsd).alias("claimed_shipments"),
        F.approx_count_distinct("retailer_id", rsd).alias("claiming_retailers"),
    )


def audit_sample_claims(current: DataFrame, k: int = 50, seed: int = 7) -> DataFrame:
    """A stratified random sample of invalid claims, ``k`` per reason code."""
    inv = current.where(_invalid()).select("deduction_id", "reason_code", "retailer_id", "fiscal_quarter",
                                           "deduction_amount")
    return sample_within(inv, ["reason_code"], "deduction_id", k, seed)


def priority(amount: F.Column) -> F.Column:
    return (F.when(amount >= PRIORITY_HIGH, "P1_high").when(amount >= PRIORITY_MEDIUM, "P2_medium")
            .otherwise("P3_low"))


def dispute_worklist(current: DataFrame, retailers: DataFrame) -> DataFrame:
    """Open invalid, undisputed claims ranked within their retailer, largest first."""
    open_ = current.where(_invalid() & ~F.col("is_disputed")).select(
        "deduction_id", "retailer_id", "reason_code", "fiscal_quarter", "deduction_amount")
    ranked = rank_within(open_, ["retailer_id"],
                         [F.col("deduction_amount").desc_nulls_last(), F.col("deduction_id").asc_nulls_last()],
                         "rank_in_retailer")
    return (ranked.join(retailers.select("retailer_id", "retailer_name"), "retailer_id", "left")
            .select("deduction_id", "retailer_id", "retailer_name", "reason_code", "fiscal_quarter",
                    "deduction_amount", priority(F.col("deduction_amount")).alias("dispute_priority"),
                    "rank_in_retailer"))


def dispute_outcome_summary(current: DataFrame) -> DataFrame:
    """Per retailer and quarter with disputes: filed, won, lost, win rate,
    money recovered and mean days to resolve."""
    disp = F.col("is_disputed")
    g = current.groupBy("retailer_id", "fiscal_quarter").agg(
        count_if(disp).alias("disputed"),
        count_if(disp & (F.col("recovered_amount") > 0)).alias("won"),
        money_sum_if(disp, "recovered_amount").alias("recovered"),
        F.avg(F.when(disp, F.col("resolution_days"))).alias("avg_resolution_days"),
    ).where(F.col("disputed") > 0)
    return g.select("retailer_id", "fiscal_quarter", "disputed", "won",
                    (F.col("disputed") - F.col("won")).alias("lost"),
                    r(pct("won", "disputed"), 1).alias("win_rate_pct"),
                    "recovered", "avg_resolution_days")


def root_cause_summary(enriched: DataFrame) -> DataFrame:
    """Per quarter, root-cause bucket and causing party: claims, money, invalid
    money and share of the quarter's claimed money."""
    party = (F.when(F.col("retailer_caused"), "retailer").when(F.col("supplier_caused"), "supplier")
             .otherwise("undetermined"))
    g = enriched.withColumn("party", party).groupBy("fiscal_quarter", "root_cause_bucket", "party").agg(
        F.count(F.lit(1)).alias("claims"),
        F.sum(cents("deduction_amount")).alias("_c"),
        money_sum_if(_invalid(), "deduction_amount").alias("invalid_amount"),
    )
    quarter_total = F.sum("_c").over(Window.partitionBy("fiscal_quarter"))
    return g.select("fiscal_quarter", "root_cause_bucket", "party", "claims",
                    (F.col("_c") / F.lit(100.0)).alias("amount"),
                    _zero(F.col("invalid_amount")).alias("invalid_amount"),
                    r(pct("_c", quarter_total), 2).alias("share_pct"))


def carrier_performance(shipments: DataFrame, claims: DataFrame, carriers: DataFrame) -> DataFrame:
    """Per carrier and quarter with shipments: loads, late deliveries and the
    claims charged against them."""
    k = ["carrier_id", "fiscal_quarter"]
    sg = shipments.groupBy(*k).agg(F.count(F.lit(1)).alias("shipments"),
                                   count_if(~F.col("on_time")).alias("late"))
    dg = claims.groupBy(*k).agg(
        F.count(F.lit(1)).alias("_claims"),
        money_sum("deduction_amount").alias("_amt"),
        money_sum_if(F.col("reason_code") == "OTIF-LATE", "deduction_amount").alias("_otif"),
    )
    c = carriers.select("carrier_id", "carrier_name", "tier", "on_time_rate")
    return sg.join(dg, k, "left").join(c, "carrier_id", "left").select(
        "carrier_id", "fiscal_quarter", "carrier_name", "tier", "shipments", "late",
        r(pct("late", "shipments"), 1).alias("late_pct"), "on_time_rate",
        F.coalesce(F.col("_claims"), F.lit(0)).cast("long").alias("claims"),
        _zero(F.col("_amt")).alias("claim_amount"),
        _zero(F.col("_otif")).alias("otif_claim_amount"))


def product_deduction_summary(claims: DataFrame, shipments: DataFrame, products: DataFrame) -> DataFrame:
    """Per category, brand and quarter with claims: claims, claimed and invalid
    money and the claimed share of the group's invoiced revenue. Unknown SKUs
    form the NULL category and brand."""
    p = products.select("sku_id", "category", "brand")
    k = ["category", "brand", "fiscal_quarter"]
    # SKU-level partial aggregates first, so the product lookup touches one row per SKU and quarter.
    cg = (claims.groupBy("sku_id", "fiscal_quarter").agg(
        F.count(F.lit(1)).alias("n"), F.sum(cents("deduction_amount")).alias("c"),
        F.sum(F.when(_invalid(), cents("deduction_amount"))).alias("ic"))
        .join(p, "sku_id", "left").groupBy(*k).agg(
            F.sum("n").alias("claims"), (F.sum("c") / F.lit(100.0)).alias("amount"),
            (F.sum("ic") / F.lit(100.0)).alias("invalid_amount")))
    sg = (shipments.groupBy("sku_id", "fiscal_quarter").agg(F.sum(cents("invoice_amount")).alias("v"))
          .join(p, "sku_id", "left").groupBy(*k).agg((F.sum("v") / F.lit(100.0)).alias("invoiced")))
    cond = [cg[c].eqNullSafe(sg[c]) for c in k]
    j = cg.join(sg, cond, "left")
    return j.select(*[cg[c] for c in k], "claims", "amount", _zero(F.col("invalid_amount")).alias("invalid_amount"),
                    "invoiced", r(pct("amount", "invoiced"), 2).alias("deduction_rate_pct"))


def lane_claim_rates(shipments: DataFrame, claims: DataFrame) -> DataFrame:
    """Per warehouse-to-retailer lane with shipments: claims per shipment and claimed money."""
    k = ["warehouse_id", "retailer_id"]
    sg = shipments.groupBy(*k).agg(F.count(F.lit(1)).alias("shipments"))
    dg = claims.groupBy(*k).agg(F.count(F.lit(1)).alias("_n"), money_sum("deduction_amount").alias("_amt"),
                                money_sum_if(_invalid(), "deduction_amount").alias("_inv"))
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    return sg.join(dg, k, "left").select(
        *k, "shipments", n.alias("claims"), r(safe_div(n, "shipments"), 3).alias("claims_per_shipment"),
        _zero(F.col("_amt")).alias("claim_amount"), _zero(F.col("_inv")).alias("invalid_amount"))


def retailer_otif_rate(shipments: DataFrame, retailers: DataFrame) -> DataFrame:
    """Per retailer and quarter: share of shipments on time and in full against
    the retailer's OTIF threshold."""
    g = shipments.groupBy("retailer_id", "fiscal_quarter").agg(
        F.count(F.lit(1)).alias("shipments"),
        count_if(F.col("on_time") & F.col("delivered_in_full")).alias("otif"))
    j = g.join(retailers.select("retailer_id", "otif_threshold"), "retailer_id", "left")
    rate = r(safe_div("otif", "shipments"), 4)
    return j.select("retailer_id", "fiscal_quarter", "shipments", "otif", rate.alias("otif_rate"),
                    "otif_threshold", (rate < F.col("otif_threshold")).alias("below_threshold"))


def channel_quarter_rollup(claims: DataFrame, retailers: DataFrame) -> DataFrame:
    """Claimed and invalid money by channel and quarter, with channel, quarter
    and grand subtotals in one table (grouping sets, told apart by ``level``).

    Claims are first reduced to one row per (channel, quarter) with counts and
    exact cent sums; the cube then re-aggregates those cells, so the fact rows
    are aggregated once instead of once per grouping set.
    """
    j = claims.select("retailer_id", "fiscal_quarter", "deduction_amount", "is_valid") \
        .join(retailers.select("retailer_id", "channel"), "retailer_id", "left")
    cells = j.groupBy("channel", "fiscal_quarter").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(cents("deduction_amount")).alias("_c"),
        F.sum(F.when(_invalid(), cents("deduction_amount"))).alias("_ic"))
    g = cells.cube("channel", "fiscal_quarter").agg(
        F.grouping_id().alias("_gid"),
        F.sum("_n").cast("long").alias("claims"),
        (F.sum("_c") / F.lit(100.0)).alias("amount"),
        (F.sum("_ic") / F.lit(100.0)).alias("_inv"))
    level = (F.when(F.col("_gid") == 0, "detail").when(F.col("_gid") == 1, "channel")
             .when(F.col("_gid") == 2, "quarter").otherwise("total"))
    return g.select(level.alias("level"), "channel", "fiscal_quarter", "claims", "amount",
                    _zero(F.col("_inv")).alias("invalid_amount"))


BUCKET_COLUMNS = {"OTIF": "otif_amt", "Compliance": "compliance_amt", "Fulfillment": "fulfillment_amt",
                  "Promotional": "promotional_amt", "Other": "other_amt"}


def retailer_bucket_pivot(enriched: DataFrame) -> DataFrame:
    """Per retailer name and quarter: claimed money spread over root-cause
    buckets as columns (one pass of conditional sums), and their total."""
    assert set(BUCKET_COLUMNS) == set(ROOT_CAUSE_BUCKETS) | {"Other"}
    sums = [F.coalesce(F.sum(F.when(F.col("root_cause_bucket") == b, cents("deduction_amount"))), F.lit(0))
            .alias(c) for b, c in BUCKET_COLUMNS.items()]
    g = enriched.groupBy("retailer_name", "fiscal_quarter").agg(*sums)
    total = sum((F.col(c) for c in BUCKET_COLUMNS.values()), F.lit(0))
    return g.select("retailer_name", "fiscal_quarter",
                    *[(F.col(c) / F.lit(100.0)).alias(c) for c in BUCKET_COLUMNS.values()],
                    (total / F.lit(100.0)).alias("total_amt"))


def late_claim_restatements(claims: DataFrame, grace_days: int = 45) -> DataFrame:
    """Per quarter: claims extracted after the quarter's books closed (its last
    day plus ``grace_days``), and so restating it."""
    year = F.substring("fiscal_quarter", 3, 4).cast("int")
    qtr = F.substring("fiscal_quarter", 8, 1).cast("int")
    quarter_end = F.last_day(F.make_date(year, qtr * 3, F.lit(1)))
    late = F.to_date("extracted_at") > F.date_add(quarter_end, grace_days)
    g = claims.groupBy("fiscal_quarter").agg(
        F.count(F.lit(1)).alias("claims"),
        count_if(late).alias("late_claims"),
        money_sum_if(late, "deduction_amount").alias("_amt"),
        F.max("extracted_at").alias("last_extracted_at"))
    return g.select("fiscal_quarter", "claims", "late_claims", _zero(F.col("_amt")).alias("late_amount"),
                    r(pct("late_claims", "claims"), 1).alias("late_share_pct"), "last_extracted_at")


def promotion_claim_summary(claims: DataFrame, promotions: DataFrame) -> DataFrame:
    """Per promotion receiving links: linked claims and their money against the
    agreed allowance."""
    best = promotions.groupBy("retailer_id", "sku_id").agg(F.min("promo_id").alias("promo_id"))
    # All claims of a retailer and SKU go to one promotion, so they are summed before the join.
    pairs = claims.where(F.col("reason_code") == "PROMO-DISCREP").groupBy("retailer_id", "sku_id").agg(
        F.count(F.lit(1)).alias("linked_claims"), money_sum("deduction_amount").alias("claimed_amount"),
        fixed_avg("deduction_pct", 4).alias("mean_claim_pct"))
    g = pairs.join(best, ["retailer_id", "sku_id"]).drop("retailer_id", "sku_id")
    attrs = promotions.groupBy("promo_id").agg(
        F.min("retailer_id").alias("retailer_id"), F.min("sku_id").alias("sku_id"),
        F.min("promo_type").alias("promo_type"), F.min("agreed_allowance_pct").alias("agreed_allowance_pct"))
    return g.join(attrs, "promo_id", "left").select(
        "promo_id", "retailer_id", "sku_id", "promo_type", "agreed_allowance_pct", "linked_claims",
        "claimed_amount", "mean_claim_pct")


AGE_BUCKETS = [(0, 30, "0-30"), (31, 60, "31-60"), (61, 90, "61-90"), (91, 180, "91-180")]
OLDEST_BUCKET = "181+"
# Claims dated after the day that ages are counted to.
FUTURE_BUCKET = "future"


def age_bucket(days: F.Column) -> F.Column:
    """Age band of an open claim in days: 0-30, 31-60, 61-90, 91-180 or 181+."""
    out = None
    for lo, hi, label in AGE_BUCKETS:
        cond = days.between(lo, hi)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out.when(days > AGE_BUCKETS[-1][1], OLDEST_BUCKET).when(days < 0, FUTURE_BUCKET)


def claim_aging(current: DataFrame, as_of) -> DataFrame:
    """Open invalid claims not yet disputed, per retailer and age band.

    Age is days from the claim date to ``as_of`` (a date). Collectors work
    the oldest money first, because retailers stop accepting disputes after
    their dispute window. Claims dated after ``as_of`` have a band of their own.
    """
    open_ = current.where(_invalid() & ~F.col("is_disputed"))
    aged = open_.select("retailer_id", "deduction_amount",
                        F.datediff(F.lit(as_of).cast("date"), F.col("deduction_date")).alias("age_days"))
    g = aged.where(F.col("age_days").isNotNull()).groupBy("retailer_id", age_bucket(F.col("age_days")).alias("age_bucket")) \
        .agg(F.count(F.lit(1)).alias("open_claims"), money_sum("deduction_amount").alias("open_amount"),
             F.max("age_days").alias("oldest_days"))
    return g


def latest_extract_date(current: DataFrame):
    """The date of the newest extract among the claims: the natural ``as_of`` of an aging run."""
    return current.agg(F.max(F.to_date("extracted_at"))).first()[0]


def reason_code_pareto(claims: DataFrame) -> DataFrame:
    """Reason codes ranked by claimed money with their share and the cumulative
    share, to show which few codes carry most of the leakage.

    The window runs over one row per reason code, after aggregation.
    """
    g = claims.groupBy("reason_code").agg(F.count(F.lit(1)).alias("claims"),
                                          F.sum(cents("deduction_amount")).alias("_c"),
                                          money_sum_if(_invalid(), "deduction_amount").alias("_inv"))
    order = [F.col("_c").desc(), F.col("reason_code").asc_nulls_last()]
    total = F.sum("_c").over(Window.partitionBy())
    running = F.sum("_c").over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    return g.select(
        "reason_code", "claims", (F.col("_c") / F.lit(100.0)).alias("amount"),
        F.coalesce(F.col("_inv"), F.lit(0.0)).alias("invalid_amount"),
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        r(pct("_c", total), 2).alias("share_pct"),
        r(pct(running, total), 2).alias("cumulative_share_pct"),
    ).orderBy("rank")


def recovery_funnel(current: DataFrame, retailers: DataFrame) -> DataFrame:
    """Per retailer: claimed money narrowed to invalid claims, to invalid claims
    disputed and to disputes won, the money recovered, and the invalid money
    never disputed (left on the table), with the shares of invalid money
    disputed and recovered.

    One aggregation of exact cent sums per retailer; the retailer names are a
    dimension lookup after it.
    """
    inv = _invalid()
    disp = inv & F.col("is_disputed")
    amt = cents("deduction_amount")
    g = current.groupBy("retailer_id").agg(
        F.count(F.lit(1)).alias("claims"),
        F.coalesce(F.sum(amt), F.lit(0)).alias("_c"),
        count_if(inv).alias("invalid_claims"),
        F.coalesce(F.sum(F.when(inv, amt)), F.lit(0)).alias("_ic"),
        count_if(disp).alias("disputed_claims"),
        F.coalesce(F.sum(F.when(disp, amt)), F.lit(0)).alias("_dc"),
        count_if(disp & (F.col("recovered_amount") > 0)).alias("won_claims"),
        F.coalesce(F.sum(F.when(disp, cents("recovered_amount"))), F.lit(0)).alias("_rc"),
        F.coalesce(F.sum(F.when(inv & ~F.col("is_disputed"), amt)), F.lit(0)).alias("_lc"),
    )

    def money(c: str) -> F.Column:
        return F.col(c).cast("double") / F.lit(100.0)

    return g.join(retailers.select("retailer_id", "retailer_name"), "retailer_id", "left").select(
        "retailer_id", "retailer_name", "claims", money("_c").alias("claimed_amount"),
        "invalid_claims", money("_ic").alias("invalid_amount"),
        "disputed_claims", money("_dc").alias("disputed_amount"),
        "won_claims", money("_rc").alias("recovered_amount"),
        money("_lc").alias("left_on_table_amount"),
        r(pct("_dc", "_ic"), 1).alias("dispute_coverage_pct"),
        r(pct("_rc", "_ic"), 1).alias("recovery_pct"))


# ---------------------------------------------------------------------------
# Plain-SQL statements of the exact analyses.

TOP_CLAIMED_SKUS_SQL = STAGED_CTES_SQL + f""",
g AS (SELECT sku_id, CAST(COUNT(*) AS BIGINT) AS claims, {q.money_sum('deduction_amount')} AS amount,
             {q.count_if('NOT is_valid')} AS inv
      FROM sd GROUP BY sku_id)
SELECT g.sku_id, p.sku_name, p.category, g.claims, g.amount, {q.rnd(q.pct('g.inv', 'g.claims'), 1)} AS invalid_pct
FROM g LEFT JOIN products p USING (sku_id)
ORDER BY g.amount DESC NULLS LAST, g.sku_id NULLS LAST LIMIT 20
"""

CLAIM_LAG_PROFILE_SQL = STAGED_CTES_SQL + f""",
s1 AS {one_per_shipment_sql(['shipment_id', 'appointment_dt'])},
j AS (SELECT d.retailer_id, date_diff('day', CAST(s.appointment_dt AS DATE), d.deduction_date) AS lag
      FROM sd d JOIN s1 s USING (shipment_id))
SELECT retailer_id, CAST(COUNT(*) AS BIGINT) AS claims, AVG(lag) AS mean_lag_days,
       CAST(MAX(lag) AS INTEGER) AS max_lag_days, {q.rnd(q.pct(q.count_if('lag > 45'), 'COUNT(*)'), 1)} AS late_pct
FROM j GROUP BY retailer_id
"""

DISPUTE_OUTCOME_SUMMARY_SQL = CURRENT_CLAIMS_SQL + f""",
g AS (SELECT retailer_id, fiscal_quarter, {q.count_if('is_disputed')} AS disputed,
             {q.count_if('is_disputed AND recovered_amount > 0')} AS won,
             {q.money_sum_if('is_disputed', 'recovered_amount')} AS recovered,
             AVG(resolution_days) FILTER (WHERE is_disputed) AS avg_resolution_days
      FROM cur GROUP BY 1, 2)
SELECT retailer_id, fiscal_quarter, disputed, won, disputed - won AS lost,
       {q.rnd(q.pct('won', 'disputed'), 1)} AS win_rate_pct, recovered, avg_resolution_days
FROM g WHERE disputed > 0
"""

DISPUTE_WORKLIST_SQL = CURRENT_CLAIMS_SQL + """
SELECT c.deduction_id, c.retailer_id, r.retailer_name, c.reason_code, c.fiscal_quarter, c.deduction_amount,
       CASE WHEN c.deduction_amount >= 1000 THEN 'P1_high' WHEN c.deduction_amount >= 400 THEN 'P2_medium'
            ELSE 'P3_low' END AS dispute_priority,
       CAST(row_number() OVER (PARTITION BY c.retailer_id ORDER BY c.deduction_amount DESC NULLS LAST,
                                c.deduction_id ASC NULLS LAST) AS INTEGER) AS rank_in_retailer
FROM cur c LEFT JOIN retailers r USING (retailer_id)
WHERE NOT c.is_valid AND NOT c.is_disputed
"""

CARRIER_PERFORMANCE_SQL = STAGED_CTES_SQL + f""",
s AS (SELECT carrier_id, fiscal_quarter, CAST(COUNT(*) AS BIGINT) AS shipments,
             {q.count_if('NOT on_time')} AS late FROM ss GROUP BY 1, 2),
d AS (SELECT carrier_id, fiscal_quarter, CAST(COUNT(*) AS BIGINT) AS n, {q.money_sum('deduction_amount')} AS amt,
             {q.money_sum_if("reason_code = 'OTIF-LATE'", 'deduction_amount')} AS otif
      FROM sd GROUP BY 1, 2)
SELECT s.carrier_id, s.fiscal_quarter, c.carrier_name, c.tier, s.shipments, s.late,
       {q.rnd(q.pct('s.late', 's.shipments'), 1)} AS late_pct, c.on_time_rate,
       CAST(COALESCE(d.n, 0) AS BIGINT) AS claims, COALESCE(d.amt, 0.0) AS claim_amount,
       COALESCE(d.otif, 0.0) AS otif_claim_amount
FROM s LEFT JOIN d ON s.carrier_id = d.carrier_id AND s.fiscal_quarter = d.fiscal_quarter
LEFT JOIN carriers c ON s.carrier_id = c.carrier_id
"""

PRODUCT_DEDUCTION_SUMMARY_SQL = STAGED_CTES_SQL + f""",
d AS (SELECT p.category, p.brand, x.fiscal_quarter, CAST(COUNT(*) AS BIGINT) AS claims,
             {q.money_sum('x.deduction_amount')} AS amount,
             {q.money_sum_if('NOT x.is_valid', 'x.deduction_amount')} AS invalid_amount
      FROM sd x LEFT JOIN products p USING (sku_id) GROUP BY 1, 2, 3),
s AS (SELECT p.category, p.brand, x.fiscal_quarter, {q.money_sum('x.invoice_amount')} AS invoiced
      FROM ss x LEFT JOIN products p USING (sku_id) GROUP BY 1, 2, 3)
SELECT d.category, d.brand, d.fiscal_quarter, d.claims, d.amount, COALESCE(d.invalid_amount, 0.0) AS invalid_amount,
       s.invoiced, {q.rnd(q.pct('d.amount', 's.invoiced'), 2)} AS deduction_rate_pct
FROM d LEFT JOIN s ON d.category IS NOT DISTINCT FROM s.category AND d.brand IS NOT DISTINCT FROM s.brand
                  AND d.fiscal_quarter IS NOT DISTINCT FROM s.fiscal_quarter
"""

LANE_CLAIM_RATES_SQL = STAGED_CTES_SQL + f""",
s AS (SELECT warehouse_id, retailer_id, CAST(COUNT(*) AS BIGINT) AS shipments FROM ss GROUP BY 1, 2),
d AS (SELECT warehouse_id, retailer_id, CAST(COUNT(*) AS BIGINT) AS n, {q.money_sum('deduction_amount')} AS amt,
             {q.money_sum_if('NOT is_valid', 'deduction_amount')} AS inv FROM sd GROUP BY 1, 2)
SELECT s.warehouse_id, s.retailer_id, s.shipments, CAST(COALESCE(d.n, 0) AS BIGINT) AS claims,
       {q.rnd(q.ratio('COALESCE(d.n, 0)', 's.shipments'), 3)} AS claims_per_shipment,
       COALESCE(d.amt, 0.0) AS claim_amount, COALESCE(d.inv, 0.0) AS invalid_amount
FROM s LEFT JOIN d ON s.warehouse_id = d.warehouse_id AND s.retailer_id = d.retailer_id
"""

RETAILER_OTIF_RATE_SQL = STAGED_CTES_SQL + f""",
g AS (SELECT retailer_id, fiscal_quarter, CAST(COUNT(*) AS BIGINT) AS shipments,
             {q.count_if('on_time AND delivered_in_full')} AS otif FROM ss GROUP BY 1, 2),
x AS (SELECT g.*, {q.rnd(q.ratio('g.otif', 'g.shipments'), 4)} AS otif_rate, r.otif_threshold
      FROM g LEFT JOIN retailers r USING (retailer_id))
SELECT retailer_id, fiscal_quarter, shipments, otif, otif_rate, otif_threshold,
       otif_rate < otif_threshold AS below_threshold
FROM x
"""

CHANNEL_QUARTER_ROLLUP_SQL = STAGED_CTES_SQL + f""",
j AS (SELECT r.channel, d.fiscal_quarter, d.deduction_amount, d.is_valid
      FROM sd d LEFT JOIN retailers r USING (retailer_id)),
g AS (SELECT grouping(channel, fiscal_quarter) AS gid, channel, fiscal_quarter, CAST(COUNT(*) AS BIGINT) AS claims,
             {q.money_sum('deduction_amount')} AS amount,
             {q.money_sum_if('NOT is_valid', 'deduction_amount')} AS inv
      FROM j GROUP BY CUBE (channel, fiscal_quarter))
SELECT CASE gid WHEN 0 THEN 'detail' WHEN 1 THEN 'channel' WHEN 2 THEN 'quarter' ELSE 'total' END AS level,
       channel, fiscal_quarter, claims, amount, COALESCE(inv, 0.0) AS invalid_amount
FROM g
"""

LATE_CLAIM_RESTATEMENTS_SQL = STAGED_CTES_SQL + f""",
x AS (SELECT *, CAST(extracted_at AS DATE) > last_day(make_date(CAST(substr(fiscal_quarter, 3, 4) AS INTEGER),
                 CAST(substr(fiscal_quarter, 8, 1) AS INTEGER) * 3, 1)) + INTERVAL 45 DAY AS late
      FROM sd)
SELECT fiscal_quarter, CAST(COUNT(*) AS BIGINT) AS claims, {q.count_if('late')} AS late_claims,
       COALESCE({q.money_sum_if('late', 'deduction_amount')}, 0.0) AS late_amount,
       {q.rnd(q.pct(q.count_if('late'), 'COUNT(*)'), 1)} AS late_share_pct, MAX(extracted_at) AS last_extracted_at
FROM x GROUP BY fiscal_quarter
"""

PROMOTION_CLAIM_SUMMARY_SQL = STAGED_CTES_SQL + f""",
b AS (SELECT retailer_id, sku_id, MIN(promo_id) AS promo_id FROM promotions GROUP BY 1, 2),
l AS (SELECT b.promo_id, d.deduction_amount, d.deduction_pct FROM sd d JOIN b USING (retailer_id, sku_id)
      WHERE d.reason_code = 'PROMO-DISCREP'),
g AS (SELECT promo_id, CAST(COUNT(*) AS BIGINT) AS linked_claims, {q.money_sum('deduction_amount')} AS claimed_amount,
             {q.fixed_avg('deduction_pct', 4)} AS mean_claim_pct FROM l GROUP BY promo_id),
a AS (SELECT promo_id, MIN(retailer_id) AS retailer_id, MIN(sku_id) AS sku_id, MIN(promo_type) AS promo_type,
             MIN(agreed_allowance_pct) AS agreed_allowance_pct FROM promotions GROUP BY promo_id)
SELECT g.promo_id, a.retailer_id, a.sku_id, a.promo_type, a.agreed_allowance_pct, g.linked_claims,
       g.claimed_amount, g.mean_claim_pct
FROM g LEFT JOIN a USING (promo_id)
"""

CLAIM_AGING_SQL = CURRENT_CLAIMS_SQL + """,
a AS (SELECT retailer_id, deduction_amount,
             date_diff('day', deduction_date,
                       (SELECT MAX(CAST(extracted_at AS DATE)) FROM cur)) AS age_days
      FROM cur WHERE NOT is_valid AND NOT is_disputed)
SELECT retailer_id,
       CASE """ + " ".join(f"WHEN age_days BETWEEN {lo} AND {hi} THEN '{label}'" for lo, hi, label in AGE_BUCKETS) + \
    f""" WHEN age_days < 0 THEN '{FUTURE_BUCKET}' ELSE '{OLDEST_BUCKET}' END AS age_bucket,
       CAST(COUNT(*) AS BIGINT) AS open_claims, {q.money_sum('deduction_amount')} AS open_amount,
       MAX(age_days) AS oldest_days
FROM a WHERE age_days IS NOT NULL GROUP BY 1, 2
"""

REASON_CODE_PARETO_SQL = CURRENT_CLAIMS_SQL + f""",
g AS (SELECT reason_code, CAST(COUNT(*) AS BIGINT) AS claims, SUM({q.cents('deduction_amount')}) AS c,
             {q.money_sum_if('NOT is_valid', 'deduction_amount')} AS inv
      FROM cur GROUP BY reason_code)
SELECT reason_code, claims, CAST(c AS DOUBLE) / 100.0 AS amount, COALESCE(inv, 0.0) AS invalid_amount,
       CAST(row_number() OVER (ORDER BY c DESC, reason_code ASC NULLS LAST) AS INTEGER) AS rank,
       {q.rnd(q.pct('c', 'SUM(c) OVER ()'), 2)} AS share_pct,
       {q.rnd(q.pct('SUM(c) OVER (ORDER BY c DESC, reason_code ASC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)', 'SUM(c) OVER ()'), 2)}
         AS cumulative_share_pct
FROM g ORDER BY rank
"""

RECOVERY_FUNNEL_SQL = CURRENT_CLAIMS_SQL + f""",
g AS (SELECT retailer_id, CAST(COUNT(*) AS BIGINT) AS claims,
             COALESCE(SUM({q.cents('deduction_amount')}), 0) AS c,
             {q.count_if('NOT is_valid')} AS invalid_claims,
             COALESCE(SUM({q.cents('deduction_amount')}) FILTER (WHERE NOT is_valid), 0) AS ic,
             {q.count_if('NOT is_valid AND is_disputed')} AS disputed_claims,
             COALESCE(SUM({q.cents('deduction_amount')}) FILTER (WHERE NOT is_valid AND is_disputed), 0) AS dc,
             {q.count_if('NOT is_valid AND is_disputed AND recovered_amount > 0')} AS won_claims,
             COALESCE(SUM({q.cents('recovered_amount')}) FILTER (WHERE NOT is_valid AND is_disputed), 0) AS rc,
             COALESCE(SUM({q.cents('deduction_amount')}) FILTER (WHERE NOT is_valid AND NOT is_disputed), 0) AS lc
      FROM cur GROUP BY 1)
SELECT g.retailer_id, r.retailer_name, claims, CAST(c AS DOUBLE) / 100.0 AS claimed_amount,
       invalid_claims, CAST(ic AS DOUBLE) / 100.0 AS invalid_amount,
       disputed_claims, CAST(dc AS DOUBLE) / 100.0 AS disputed_amount,
       won_claims, CAST(rc AS DOUBLE) / 100.0 AS recovered_amount,
       CAST(lc AS DOUBLE) / 100.0 AS left_on_table_amount,
       {q.rnd(q.pct('dc', 'ic'), 1)} AS dispute_coverage_pct,
       {q.rnd(q.pct('rc', 'ic'), 1)} AS recovery_pct
FROM g LEFT JOIN retailers r USING (retailer_id)
"""
