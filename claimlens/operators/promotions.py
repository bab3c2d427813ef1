"""What promotions bring: deliveries while they ran against the usual rate."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions import sqltext as q
from claimlens.functions.numeric import cents
from claimlens.operators.staging import deduplicate_shipments

PAIR = ["retailer_id", "sku_id"]


def promotion_lift(shipments: DataFrame, promotions: DataFrame) -> DataFrame:
    """Cases and revenue that each promotion delivered, the usual cases of as many days, and its cost.

    Takes raw shipments and promotions; repeated rows count once, and
    promotions that end before they start are left out. A shipment counts for
    every promotion of its retailer and SKU that runs on its appointment date.
    Only days from the first to the last appointment of all shipments count.
    The usual rate comes from the days without any promotion of that retailer
    and SKU; it is NULL if there is none.

    Shipments are summed by retailer, SKU and day first. Running totals over
    these days then answer any promotion by its two ends, so no row is made for
    a day or shipment within a promotion, and the work on one retailer and SKU
    is bounded by the number of days.
    """
    day = F.to_date("appointment_dt")
    # One row: the first and last day on which anything was due.
    low, high = shipments.where("shipment_id IS NOT NULL").agg(F.min(day), F.max(day)).first()
    if low is None:  # without shipments no day counts
        low, high = dt.date(1970, 1, 2), dt.date(1970, 1, 1)
    low, high = F.lit(low), F.lit(high)

    daily = deduplicate_shipments(shipments).groupBy(*PAIR, day.alias("day")).agg(
        F.sum("cases_received").alias("cases"), F.sum(cents("invoice_amount")).alias("cents"))
    runs = promotions.distinct().where("promo_end_date >= promo_start_date")
    begin, after = F.greatest("promo_start_date", low), F.date_add(F.least("promo_end_date", high), 1)
    # One that ran on no counted day begins and ends on the first.
    runs = runs.select("*", F.when(begin < after, begin).otherwise(low).alias("begin"), F.when(begin < after, after).otherwise(low).alias("after"))

    def ends(column: str, change: int) -> DataFrame:
        return runs.groupBy(*PAIR, F.col(column).alias("day")).agg((F.count(F.lit(1)) * F.lit(change)).alias("running"))

    events = daily.unionByName(ends("begin", 1), True).unionByName(ends("after", -1), True)
    events = events.groupBy(*PAIR, "day").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("cases", "cents", "running")])

    # A row stands for its day and the days up to the next row, on which as many promotions run and nothing is due.
    pair = Window.partitionBy(*PAIR)
    upto = pair.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    events = events.select(
        *PAIR, "day", "cases", (F.sum("cases").over(upto) - F.col("cases")).alias("cases_before"),
        (F.sum("cents").over(upto) - F.col("cents")).alias("cents_before"), (F.sum("running").over(upto) == 0).alias("free"),
        F.datediff(F.coalesce(F.lead("day").over(pair.orderBy("day")), F.date_add(high, 1)), "day").alias("days"),
        F.min("day").over(pair).alias("first"))

    def free(c: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("free"), F.col(c))).over(pair), F.lit(0))

    free_days = free("days") + F.datediff("first", low)
    points = events.select(*PAIR, "day", "cases_before", "cents_before", F.try_divide(free("cases").cast("double"), free_days.cast("double")).alias("usual"))
    starts = points.withColumnsRenamed({"day": "begin", "cases_before": "cases_0", "cents_before": "cents_0"})
    stops = points.drop("usual").withColumnRenamed("day", "after")
    found = runs.join(starts, [*PAIR, "begin"], "left").join(stops, [*PAIR, "after"], "left")

    days = F.datediff("after", "begin")
    cases = F.coalesce(F.col("cases_before") - F.col("cases_0"), F.lit(0))
    revenue = F.coalesce(F.col("cents_before") - F.col("cents_0"), F.lit(0)) / F.lit(100.0)
    baseline = days * F.col("usual")
    return found.select(
        "promo_id", *PAIR, "promo_type", days.alias("promo_days"), cases.alias("promo_cases"), revenue.alias("promo_revenue"),
        baseline.alias("baseline_cases"), (cases - baseline).alias("lift_cases"),
        (F.col("agreed_allowance_pct") * revenue).alias("allowance_cost"))


#: Day by day, without running totals.
PROMOTION_LIFT_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM shipments WHERE shipment_id IS NOT NULL),
p AS (SELECT DISTINCT * FROM promotions WHERE promo_end_date >= promo_start_date),
days AS (SELECT CAST(unnest(generate_series(MIN(CAST(appointment_dt AS DATE)), MAX(CAST(appointment_dt AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day
         FROM s),
due AS (SELECT retailer_id, sku_id, CAST(appointment_dt AS DATE) AS day, SUM(cases_received) AS cases, {q.money_sum('invoice_amount')} AS revenue
        FROM s GROUP BY ALL),
pairs AS (SELECT DISTINCT retailer_id, sku_id FROM p),
usual AS (SELECT x.retailer_id, x.sku_id, COALESCE(SUM(due.cases), 0) / CAST(COUNT(*) AS DOUBLE) AS rate
          FROM (SELECT * FROM pairs, days WHERE NOT EXISTS (
                  SELECT 1 FROM p WHERE p.retailer_id = pairs.retailer_id AND p.sku_id = pairs.sku_id
                  AND day BETWEEN promo_start_date AND promo_end_date)) x
          LEFT JOIN due USING (retailer_id, sku_id, day) GROUP BY ALL),
ran AS (SELECT p.promo_id, CAST(COUNT(day) AS INT) AS promo_days, CAST(COALESCE(SUM(cases), 0) AS BIGINT) AS promo_cases,
               COALESCE(SUM(revenue), 0.0) AS promo_revenue
        FROM p LEFT JOIN days ON day BETWEEN promo_start_date AND promo_end_date
        LEFT JOIN due USING (retailer_id, sku_id, day) GROUP BY ALL)
SELECT promo_id, retailer_id, sku_id, promo_type, promo_days, promo_cases, promo_revenue, promo_days * rate AS baseline_cases,
       promo_cases - promo_days * rate AS lift_cases, agreed_allowance_pct * promo_revenue AS allowance_cost
FROM p JOIN ran USING (promo_id) LEFT JOIN usual USING (retailer_id, sku_id)
"""
