"""Who drives OTIF claims: effects of warehouses, carriers and retailers, each apart from the others."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.operators.staging import deduplicate_shipments
from claimlens.session import require_checkpoint_dir

KINDS = ["warehouse", "carrier", "retailer"]
OTIF_REASONS = ["OTIF-LATE", "OTIF-INFULL"]
EFFECTS = "kind string, key string, effect double"


def fitted_effects(cells: DataFrame) -> DataFrame:
    """``kind, key, effect`` by least squares over ``cells`` of ``n`` shipments with ``mean`` claims.

    The model has one number per id of the three kinds, whatever the number of
    shipments. An id's effect is against the last id of its kind.
    """
    indexer = StringIndexer(inputCols=KINDS, outputCols=[f"{k}_i" for k in KINDS]).fit(cells)
    labels = dict(zip(KINDS, indexer.labelsArray))
    several = [k for k in KINDS if len(labels[k]) > 1]  # a single id has no effect of its own
    effects: list[float] = []
    if several:
        encoder = OneHotEncoder(inputCols=[f"{k}_i" for k in several], outputCols=[f"{k}_v" for k in several])
        vector = VectorAssembler(inputCols=[f"{k}_v" for k in several], outputCol="features")
        model = LinearRegression(labelCol="mean", weightCol="n", tol=1e-12, maxIter=1000)
        effects = Pipeline(stages=[encoder, vector, model]).fit(indexer.transform(cells)).stages[-1].coefficients.tolist()
    rows = []
    for kind in KINDS:
        for label in labels[kind][:-1]:
            rows.append((kind, label, effects.pop(0)))
        rows.append((kind, labels[kind][-1], 0.0))
    return cells.sparkSession.createDataFrame(rows, EFFECTS)


def otif_claim_drivers(shipments: DataFrame, claims: DataFrame) -> DataFrame:
    """Claims per shipment of each warehouse, carrier and retailer, raw and adjusted for the other two.

    Takes raw shipments (exact repeats count once) and the current claims. The
    adjusted rate is what an id would have if it dealt with the average mix of
    the others. Shipments are summed per combination of ids before fitting.
    """
    charged = claims.where(F.col("reason_code").isin(OTIF_REASONS)).groupBy("shipment_id").agg(F.count(F.lit(1)).alias("y"))
    # The sign in front tells an id from a missing one.
    keys = [F.coalesce(F.concat(F.lit("="), f"{k}_id"), F.lit("?")).alias(k) for k in KINDS]
    cells = deduplicate_shipments(shipments).join(charged, "shipment_id", "left").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("y"), F.lit(0)).alias("y"))
    require_checkpoint_dir(cells.sparkSession)
    cells = cells.withColumn("mean", F.col("y") / F.col("n")).checkpoint()
    effects = cells.sparkSession.createDataFrame([], EFFECTS) if cells.isEmpty() else fitted_effects(cells)

    by_kind = F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("key")) for k in KINDS])).alias("of")
    sums = cells.select(by_kind, "n", "y").groupBy("of.kind", "of.key").agg(F.sum("n").alias("n"), F.sum("y").alias("y"))
    whole = Window.partitionBy("kind")  # one row per id
    centre = F.sum(F.col("y") - F.col("effect") * F.col("n")).over(whole) / F.sum("n").over(whole)
    return sums.join(effects, ["kind", "key"]).select(
        "kind", F.when(F.col("key") != "?", F.substring("key", 2, 1 << 30)).alias("id"), F.col("n").alias("shipments"),
        F.col("y").alias("otif_claims"), (F.col("y") / F.col("n")).alias("raw_rate"), (F.col("effect") + centre).alias("adjusted_rate"))
