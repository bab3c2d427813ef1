"""Money per account: what claims leave of the margin, and claims as ledger postings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions import sqltext as q
from claimlens.functions.numeric import cents, pct
from claimlens.operators.current_state import CURRENT_CLAIMS_SQL
from claimlens.operators.staging import STAGED_CTES_SQL, deduplicate_shipments

ACCOUNT = ["retailer_id", "reason_code", "fiscal_quarter"]


def account_margin(shipments: DataFrame, claims: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, product cost and claims per retailer, product category and quarter, and what is left.

    Takes raw shipments (exact repeats count once) and the current claims. Both
    are summed per retailer, SKU and quarter before they meet, so products are
    looked up once per sum and not once per row. Cost and margin are NULL where
    the category is unknown.
    """
    keys = ["retailer_id", "sku_id", "fiscal_quarter"]
    delivered = deduplicate_shipments(shipments).groupBy(*keys).agg(
        F.sum(cents("invoice_amount")).alias("revenue"), F.sum("cases_shipped").alias("cases"))
    charged = claims.groupBy(*keys).agg(F.sum(cents("deduction_amount")).alias("claimed"), F.sum(cents("recovered_amount")).alias("recovered"))
    sums = delivered.unionByName(charged, allowMissingColumns=True).join(products.select("sku_id", "category", "unit_cost"), "sku_id", "left")

    def total(c: str) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)) / F.lit(100.0)

    cost = F.coalesce(F.sum(F.col("cases") * F.col("unit_cost")), F.lit(0.0))
    rows = sums.groupBy("retailer_id", "category", "fiscal_quarter").agg(
        total("revenue").alias("revenue"), F.when(F.col("category").isNotNull(), cost).alias("product_cost"),
        total("claimed").alias("claimed"), total("recovered").alias("recovered"))
    gross, lost = F.col("revenue") - F.col("product_cost"), F.col("claimed") - F.col("recovered")
    return rows.select("*", (gross - lost).alias("net_margin"), F.when(gross > 0, pct(lost, gross)).alias("margin_lost_pct"))


def claim_ledger(staged: DataFrame) -> DataFrame:
    """Postings that book each version of a claim and take back the version before it.

    An account is a retailer, reason code and fiscal quarter. Summed up to any
    time, the postings of an account give the amounts on the versions that were
    newest then. A version that moves its claim to another account gives two
    postings, one that changes no amount gives none. Repeated rows count once.

    One claim has at most one version per extract, so its history stays small
    however often it is sent again.
    """
    # The same choice between versions of one time as in the current claims.
    values = ["retailer_id", "reason_code", "deduction_amount", "recovered_amount", "fiscal_quarter"]
    versions = staged.groupBy("deduction_id", "extracted_at").agg(F.max(F.struct(*values)).alias("now"))
    versions = versions.withColumn("before", F.lag("now").over(Window.partitionBy("deduction_id").orderBy("extracted_at")))

    def posting(account: str, booked: Column, taken: Column) -> Column:
        return F.struct(*[F.col(f"{account}.{c}").alias(c) for c in ACCOUNT], *[
            (cents(booked[c]) - cents(taken[c])).alias(c) for c in ("deduction_amount", "recovered_amount")])

    now, before = F.col("now"), F.col("before")
    nothing = F.struct(F.lit(0.0).alias("deduction_amount"), F.lit(0.0).alias("recovered_amount"))
    same = F.struct(*[now[c] for c in ACCOUNT]).eqNullSafe(F.struct(*[before[c] for c in ACCOUNT]))
    postings = (F.when(before.isNull(), F.array(posting("now", now, nothing)))
                .when(same, F.array(posting("now", now, before)))
                .otherwise(F.array(posting("now", now, nothing), posting("before", nothing, before))))
    rows = versions.select("deduction_id", F.col("extracted_at").alias("posted_at"), F.explode(postings).alias("p"))
    return rows.where("p.deduction_amount <> 0 OR p.recovered_amount <> 0").select(
        "deduction_id", "posted_at", *[f"p.{c}" for c in ACCOUNT], (F.col("p.deduction_amount") / F.lit(100.0)).alias("claimed_change"),
        (F.col("p.recovered_amount") / F.lit(100.0)).alias("recovered_change"))


ACCOUNT_MARGIN_SQL = CURRENT_CLAIMS_SQL + f""",
s AS (SELECT DISTINCT * FROM shipments WHERE shipment_id IS NOT NULL),
movements AS (
  SELECT s.retailer_id, p.category, s.fiscal_quarter, s.invoice_amount AS revenue, s.cases_shipped * p.unit_cost AS cost, 0.0 AS claimed, 0.0 AS recovered
  FROM s LEFT JOIN products p USING (sku_id)
  UNION ALL
  SELECT cur.retailer_id, p.category, cur.fiscal_quarter, 0.0, CASE WHEN p.category IS NOT NULL THEN 0.0 END, cur.deduction_amount, cur.recovered_amount FROM cur LEFT JOIN products p USING (sku_id)),
sums AS (SELECT retailer_id, category, fiscal_quarter, {q.money_sum('revenue')} AS revenue, SUM(cost) AS product_cost,
                {q.money_sum('claimed')} AS claimed, {q.money_sum('recovered')} AS recovered FROM movements GROUP BY ALL)
SELECT *, revenue - product_cost - claimed + recovered AS net_margin,
       CASE WHEN revenue > product_cost THEN 100 * (claimed - recovered) / (revenue - product_cost) END AS margin_lost_pct FROM sums
"""

#: Books and takes back in separate rows, then sums them.
CLAIM_LEDGER_SQL = STAGED_CTES_SQL + """,
v AS (SELECT * FROM sd QUALIFY row_number() OVER (PARTITION BY deduction_id, extracted_at ORDER BY retailer_id DESC NULLS LAST,
        reason_code DESC NULLS LAST, deduction_amount DESC, recovered_amount DESC, fiscal_quarter DESC NULLS LAST) = 1),
booked AS (
  SELECT deduction_id, extracted_at AS posted_at, retailer_id, reason_code, fiscal_quarter, deduction_amount AS claimed, recovered_amount AS recovered FROM v
  UNION ALL
  SELECT deduction_id, lead(extracted_at) OVER later, retailer_id, reason_code, fiscal_quarter, -deduction_amount, -recovered_amount FROM v
  WINDOW later AS (PARTITION BY deduction_id ORDER BY extracted_at))
SELECT deduction_id, posted_at, retailer_id, reason_code, fiscal_quarter, round(SUM(claimed), 2) + 0.0 AS claimed_change, round(SUM(recovered), 2) + 0.0 AS recovered_change
FROM booked WHERE posted_at IS NOT NULL GROUP BY ALL HAVING round(SUM(claimed), 2) <> 0 OR round(SUM(recovered), 2) <> 0
"""
