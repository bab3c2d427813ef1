"""How much claimed money is still to arrive, by the development of earlier quarters.

Claims for a quarter keep coming for months. Finance books the expected rest
before it lands. Claims are first summed per quarter and month seen; all further
steps work on that small table, whatever the number of claims.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions.numeric import cents


def last_month(fiscal_quarter: Column) -> Column:
    """The last month of a quarter labelled FYyyyyQn, as a running month number."""
    return F.substring(fiscal_quarter, 3, 4).cast("int") * 12 + F.substring(fiscal_quarter, 8, 1).cast("int") * 3 - 1


def deduction_accrual(staged: DataFrame, as_of: str | None = None) -> DataFrame:
    """Per fiscal quarter: money claimed by the month ``as_of`` (yyyy-mm), the
    money expected later and what really came later.

    A claim counts with its newest amount, in the month it was first seen. The
    default month is the last one of the latest quarter.
    """
    claims = staged.groupBy("deduction_id").agg(
        F.max(F.struct("extracted_at", "fiscal_quarter", "deduction_amount")).alias("newest"), F.min("extracted_at").alias("first"))
    seen = F.year("first") * 12 + F.month("first") - 1
    cells = (claims.groupBy(F.col("newest.fiscal_quarter").alias("fiscal_quarter"), seen.alias("seen"))
             .agg(F.sum(cents("newest.deduction_amount")).alias("c")).withColumn("last", last_month(F.col("fiscal_quarter"))))
    month = F.max("last").over(Window.partitionBy()) if as_of is None else F.lit(int(as_of[:4]) * 12 + int(as_of[5:7]) - 1)
    cells = cells.withColumn("as_of", month).where("last <= as_of").withColumn("age", F.col("as_of") - F.col("last"))
    known = F.col("seen") <= F.col("as_of")
    totals = cells.groupBy("fiscal_quarter", "age").agg(F.sum(F.when(known, F.col("c"))).alias("to_date"),
                                                        F.sum(F.when(~known, F.col("c"))).alias("later")).where("to_date IS NOT NULL")
    grown = (cells.where(known).withColumn("a", F.explode(F.sequence(F.lit(0), F.col("age"))))
             .groupBy("fiscal_quarter", "age", "a").agg(F.sum(F.when(F.col("seen") - F.col("last") <= F.col("a"), F.col("c")).otherwise(0)).alias("c")))
    grown = grown.withColumn("next", F.lead("c").over(Window.partitionBy("fiscal_quarter").orderBy("a"))).where("a < age")
    growth = grown.groupBy("a").agg(F.sum("next").alias("next"), F.sum("c").alias("c"))
    growth = growth.select("a", F.when(F.col("c") == 0, 1.0).otherwise(F.col("next") / F.col("c")).alias("growth"))
    onward = growth.select(F.col("a").alias("age"), F.product("growth").over(Window.orderBy(F.desc("a"))).alias("growth"))
    money = lambda c: F.coalesce(F.col(c), F.lit(0)) / F.lit(100.0)
    return totals.join(onward, "age", "left").select(
        "fiscal_quarter", money("to_date").alias("claimed_to_date"),
        (money("to_date") * (F.coalesce("growth", F.lit(1.0)) - 1)).alias("expected_later"), money("later").alias("claimed_later"))
