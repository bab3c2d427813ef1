"""Build, open and refresh the stored marts.

``build_marts`` is the batch entry point: read the raw tables with their
declared schemas, stage claims and shipments, compute the five marts and
write each to its own folder. ``load_marts`` opens a folder of saved marts
and reports every missing one at once. ``refresh_quarter_partition``
recomputes one fiscal quarter after late claims and replaces only that
quarter's partition in a store partitioned by quarter. ``reconcile_marts``
checks stored marts against the claims.

The claims and the shipments are each scanned once. Their totals by the marts'
finest keys are stored beside the marts, below ``_totals``, and all five marts
are computed from these. A refresh reads only the quarter's own raw rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from claimlens.functions.numeric import cents
from claimlens.operators import marts, totals
from claimlens.plans.inputs import Inputs
from claimlens.schemas import RAW_TABLES
from claimlens.session import state_path
from claimlens.sources.tables import SchemaMismatch, read_result, table_path, write_table

MART_NAMES = ("executive_kpis", "retailer_performance", "warehouse_otif", "reason_code_trends",
              "deduction_anomalies")

BUILD_TABLES = ("shipments", "deductions", "retailers", "warehouses")


def quarter_key() -> Column:
    """Names the folder that holds a quarter's totals."""
    return F.coalesce(F.concat(F.lit("q"), F.col("fiscal_quarter")), F.lit("none"))


def _fact_totals(inputs: Inputs, quarter: str | None = None) -> dict[str, DataFrame]:
    """Totals of the staged claims and shipments by the marts' finest keys, of one quarter if given."""
    wanted = F.lit(True) if quarter is None else F.col("fiscal_quarter") == F.lit(quarter)
    return {"claims": totals.claim_totals(inputs.deductions.where(wanted), *totals.CLAIM_KEYS),
            "shipments": totals.shipment_totals(inputs.shipments.where(wanted), *totals.SHIPMENT_KEYS)}


def store_totals(inputs: Inputs, store: str, quarter: str | None = None) -> dict[str, DataFrame]:
    """Writes the totals of both facts below ``store`` and returns the stored ones of all quarters.

    With ``quarter``, only that quarter's raw rows are read and its totals replaced.
    """
    stored = {}
    for name, df in _fact_totals(inputs, quarter).items():
        path = f"{store.rstrip('/')}/_totals/{name}"
        if quarter is None:
            write_table(df.withColumn("part", quarter_key()), path, partition_by=["part"])
        else:
            write_table(df, f"{path}/part=q{quarter}")
        stored[name] = inputs.spark.read.schema(df.schema).parquet(path)
    return stored


def _has_totals(spark: SparkSession, store: str) -> bool:
    marks = [spark._jvm.org.apache.hadoop.fs.Path(f"{store.rstrip('/')}/_totals/{name}/_SUCCESS") for name in ("claims", "shipments")]
    return all(m.getFileSystem(spark._jsc.hadoopConfiguration()).exists(m) for m in marks)


def mart_plans(inputs: Inputs, facts: dict[str, DataFrame]) -> dict[str, Callable[[], DataFrame]]:
    """The five marts over totals of the claims and shipments, built lazily."""
    d, s = facts["claims"], facts["shipments"]
    return {
        "executive_kpis": lambda: marts.executive_kpis(d, s),
        "retailer_performance": lambda: marts.retailer_performance(d, inputs.retailers),
        "warehouse_otif": lambda: marts.warehouse_otif(s, d, inputs.warehouses),
        "reason_code_trends": lambda: marts.reason_code_trends(d),
        "deduction_anomalies": lambda: marts.deduction_anomalies(d, inputs.retailers),
    }


def check_inputs(spark: SparkSession, base: str, fmt: str) -> Inputs:
    """Open every raw table the build needs and check it against its schema.

    Parquet footers are compared at open. CSV headers are compared by reading
    the first line, so a renamed or reordered column fails before anything is
    written.
    """
    inputs = Inputs(spark, base, fmt, check=True)
    for t in BUILD_TABLES:
        inputs.raw(t)
        if fmt == "csv":
            first = spark.read.text(table_path(base, t, fmt)).limit(1).collect()
            header = first[0][0].split(",") if first else []
            want = [f.name for f in RAW_TABLES[t].fields]
            if [h.strip().strip('"') for h in header] != want:
                raise SchemaMismatch(f"{t}: header {header} differs from {want}")
    return inputs


def _schema_result(rows: list[tuple], schema: StructType, spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(rows, schema)


BUILD_RESULT = StructType([StructField("mart", StringType(), False), StructField("row_count", LongType(), True)])


def build_marts(spark: SparkSession, base: str, out: str, fmt: str = "parquet",
                only: tuple[str, ...] | None = None, partition_by_quarter: bool = False,
                source_fmt: str = "parquet") -> DataFrame:
    """Stage the raw tables below ``base`` and write the five marts below ``out``.

    Each mart goes to ``<out>/<mart>`` in the format ``fmt``, replacing earlier
    output of that name. ``source_fmt`` is the format of the raw tables.
    ``only`` restricts the build to some marts; ``partition_by_quarter``
    writes each mart partitioned by ``fiscal_quarter`` (for later quarter
    refreshes). Returns one row per mart written with its row count, read
    back from the written files.
    """
    inputs = check_inputs(spark, base, source_fmt)
    plans = mart_plans(inputs, store_totals(inputs, out))
    rows = []
    for name in MART_NAMES:
        if only is not None and name not in only:
            continue
        path = _mart_path(out, name)
        write_table(plans[name](), path, fmt, ["fiscal_quarter"] if partition_by_quarter else None)
        rows.append((name, read_result(spark, path, fmt).count()))
    return _schema_result(rows, BUILD_RESULT, spark)


def _mart_path(out: str, name: str) -> str:
    return out.rstrip("/") + "/" + name


LOAD_RESULT = StructType([StructField("mart", StringType(), False), StructField("present", BooleanType(), False),
                          StructField("row_count", LongType(), True)])


def open_marts(spark: SparkSession, out: str, fmt: str = "parquet") -> tuple[dict[str, DataFrame], list[str]]:
    """Open every saved mart below ``out``; returns the opened marts and the
    names of all missing ones (never stopping at the first)."""
    found, missing = {}, []
    for name in MART_NAMES:
        try:
            found[name] = read_result(spark, _mart_path(out, name), fmt)
        except AnalysisException:
            missing.append(name)
    return found, missing


def load_marts(spark: SparkSession, out: str, fmt: str = "parquet") -> DataFrame:
    """One row per expected mart: whether it can be read and its row count."""
    found, _ = open_marts(spark, out, fmt)
    rows = [(n, n in found, found[n].count() if n in found else None) for n in MART_NAMES]
    return _schema_result(rows, LOAD_RESULT, spark)


REFRESH_RESULT = StructType([StructField("mart", StringType(), False),
                             StructField("rows_replaced", LongType(), True)])


def refresh_quarter_partition(spark: SparkSession, base: str, store: str, quarter: str,
                              fmt: str = "parquet") -> DataFrame:
    """Replace the rows of fiscal quarter ``quarter`` in each mart of a store
    partitioned by quarter with a full rebuild's rows for that quarter.

    Lags and z-scores see the whole history. It comes from the stored totals, of
    which only this quarter's are made anew; other quarters count as they were
    when they were last built or refreshed. A store without totals gets those of
    all quarters. Only the quarter's own folder is written in each mart, so other
    quarters stay untouched and a quarter without rows ends up empty.
    """
    inputs = check_inputs(spark, base, "parquet")
    plans = mart_plans(inputs, store_totals(inputs, store, quarter if _has_totals(spark, store) else None))
    rows = []
    for name in MART_NAMES:
        part = plans[name]().where(F.col("fiscal_quarter") == F.lit(quarter))
        path = _mart_path(store, name)
        write_table(part.drop("fiscal_quarter"), f"{path}/fiscal_quarter={quarter}", fmt)
        stored = read_result(spark, path, fmt).where(F.col("fiscal_quarter") == F.lit(quarter))
        rows.append((name, stored.count()))
    return _schema_result(rows, REFRESH_RESULT, spark)


#: Where each mart keeps its number of claims and the claimed money.
CLAIM_COLUMNS = {
    "executive_kpis": ("total_deductions", "gross_deductions"),
    "retailer_performance": ("total_deductions", "gross_deduction_amt"),
    "warehouse_otif": ("total_deductions", "total_deduction_amt"),
    "reason_code_trends": ("total", "total_amount"),
    "deduction_anomalies": ("deduction_count", "total_deduction_amount"),
}


def reconcile_marts(spark: SparkSession, base: str, store: str, fmt: str = "parquet", source_fmt: str = "parquet") -> DataFrame:
    """One row per mart and quarter: its claims and money beside those of the raw claims below ``base``.

    ``status`` is ``missing`` where a mart can't be read or lacks a quarter that
    has claims, and ``differs`` where counts differ, or amounts by more than the
    marts' rounding to whole units explains. ``warehouse_otif`` only has claims of
    warehouses that also shipped in the quarter.
    """
    found, readable = [], []
    for name, (count, amount) in CLAIM_COLUMNS.items():
        try:
            mart = read_result(spark, _mart_path(store, name), fmt).groupBy("fiscal_quarter")
            # One row per quarter.
            rows = mart.agg(F.count(F.lit(1)), F.sum(F.col(count).cast("long")), F.sum(cents(F.col(amount).cast("double")))).collect()
        except (PySparkException, Py4JJavaError):  # lost, damaged or of another shape
            continue
        readable.append(name)
        found += [(name, *r) for r in rows]
    stored = spark.createDataFrame(found, "mart string, quarter string, mart_rows bigint, mart_claims bigint, mart_cents bigint")

    inputs = Inputs(spark, base, source_fmt)
    keys = ["warehouse_id", "fiscal_quarter"]
    shipped = inputs.shipments.select(*keys).distinct().withColumn("shipped", F.lit(True))
    claims = totals.claim_totals(inputs.deductions, *keys).join(shipped, keys, "left")
    source = claims.groupBy("fiscal_quarter").agg(
        F.sum("claims").alias("all_claims"), F.sum("amount_cents").alias("all_cents"),
        F.sum(F.when(F.col("shipped"), F.col("claims"))).alias("shipped_claims"),
        F.sum(F.when(F.col("shipped"), F.col("amount_cents"))).alias("shipped_cents"))
    by_warehouse = F.col("source_mart") == "warehouse_otif"
    source = source.withColumn("source_mart", F.explode(F.array(*map(F.lit, MART_NAMES)))).select(
        "source_mart", F.col("fiscal_quarter").alias("source_quarter"),
        F.when(by_warehouse, F.col("shipped_claims")).otherwise(F.col("all_claims")).alias("source_claims"),
        F.when(by_warehouse, F.col("shipped_cents")).otherwise(F.col("all_cents")).alias("source_cents"))
    both = stored.join(source, (F.col("mart") == F.col("source_mart")) & F.col("quarter").eqNullSafe(F.col("source_quarter")), "full")
    both = both.select(
        F.coalesce("mart", "source_mart").alias("mart"), F.coalesce("quarter", "source_quarter").alias("fiscal_quarter"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("mart_rows", "mart_claims", "source_claims", "mart_cents", "source_cents")])
    apart = F.abs(F.col("mart_cents") - F.col("source_cents"))
    lost = ~F.col("mart").isin(readable) | ((F.col("mart_rows") == 0) & (F.col("source_claims") > 0))
    same = (F.col("mart_claims") == F.col("source_claims")) & ((apart == 0) | (apart < 100 * F.col("mart_rows")))
    return both.select("mart", "fiscal_quarter", "mart_claims", "source_claims", (F.col("mart_cents") / 100.0).alias("mart_amount"),
                       (F.col("source_cents") / 100.0).alias("source_amount"),
                       F.when(lost, "missing").when(same, "ok").otherwise("differs").alias("status"))


def fresh_output(spark: SparkSession, name: str) -> str:
    """A new folder below the session's shared checkpoint folder for one run's output."""
    return state_path(spark, f"{name}-{uuid.uuid4().hex}")
