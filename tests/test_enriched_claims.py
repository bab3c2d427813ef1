"""Enriched claims and the summaries built on them, worked out by hand."""
from claimlens.operators.ranking import previous_within
from claimlens.operators.staging import stage_deductions, stage_shipments
from pyspark.sql import Window
from pyspark.sql import functions as F
from tests.rows import claims, retailers, shipments


ROWS = [
    dict(deduction_id="a", shipment_id="S1", deduction_amount=1000.0),
    dict(deduction_id="b", shipment_id="S2", deduction_amount=400.0, is_disputed=True, recovered_amount=5.0),
    dict(deduction_id="c", shipment_id="S9", reason_code="short-ship ", is_valid=True, warehouse_id="WH9", sku_id=None),
    dict(deduction_id="d", shipment_id=None, reason_code="EDI-ERROR", deduction_amount=399.99, is_disputed=True, retailer_id="R9"),
    dict(deduction_id="e", shipment_id="S3", reason_code="PRICE-VAR", is_valid=None, carrier_id="C9", deduction_amount=0.01),
]


def test_previous_rows_of_a_long_group_over_many_tasks(spark):
    df = spark.range(100_000).select(F.when(F.col("id") % 10 > 0, "hot").otherwise(F.concat(F.lit("g"), F.col("id") % 70)).alias("g"), "id",
                                     F.when(F.col("id") % 7 > 0, F.col("id") * 3).alias("v"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    got = previous_within(df, ["g"], [F.col("id")], "v", "before")
    counts = got.rdd.mapPartitions(lambda rows: [sum(r.g == "hot" for r in rows)]).collect()
    want = df.withColumn("before", F.lag("v").over(Window.partitionBy("g").orderBy("id")))
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(n > 0 for n in counts) > 2 and max(counts) < 90_000
