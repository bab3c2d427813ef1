"""Persisted tables: staged and quarantined rows, and the current-state claims table.

``write_staged`` writes the staged claims and shipments next to the rows
staging rejected, so every raw row ends up in exactly one table.
``merge_extract`` folds one claim extract into a stored current-state table.
Every merge writes a whole new version into a folder of its own, which then takes
the version's name in one step. A merge that stops before leaves the table as it
was. Of two merges that overlap, the later one starts again from the result of
the first, so no claim is lost.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from claimlens.operators import current_state, staging
from claimlens.plans.inputs import Inputs
from claimlens.session import state_path
from claimlens.sources.tables import read_result, write_table

STAGED_RESULT = StructType([StructField("table", StringType(), False), StructField("rows", LongType(), True)])


def write_staged(spark: SparkSession, base: str, out: str, fmt: str = "parquet") -> DataFrame:
    """Stage the raw claims and shipments below ``base`` into ``out``.

    Writes ``staged_deductions``, ``staged_shipments``, ``quarantine_deductions``
    and ``quarantine_shipments``; returns each table's row count as written.
    The staged and quarantined row counts of a fact add up to its raw count.
    """
    i = Inputs(spark, base, fmt, check=True)
    tables = {
        "staged_deductions": staging.stage_deductions(i.raw("deductions")),
        "staged_shipments": staging.stage_shipments(i.raw("shipments")),
        "quarantine_deductions": staging.quarantine_bad_deductions(i.raw("deductions")),
        "quarantine_shipments": staging.quarantine_bad_shipments(i.raw("shipments")),
    }
    rows = []
    for name, df in tables.items():
        path = out.rstrip("/") + "/" + name
        write_table(df, path, fmt)
        rows.append((name, read_result(spark, path, fmt).count()))
    return spark.createDataFrame(rows, STAGED_RESULT)


def _written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table below the shared checkpoint folder, and read from there."""
    path = state_path(df.sparkSession, f"{name}-{uuid.uuid4().hex}")
    write_table(df, path)
    return read_result(df.sparkSession, path)


def staged_deductions(spark: SparkSession, base: str) -> DataFrame:
    """Write the staged claims table."""
    return _written(staging.stage_deductions(Inputs(spark, base).raw("deductions")), "staged_deductions")


def staged_shipments(spark: SparkSession, base: str) -> DataFrame:
    """Write the staged shipments table."""
    return _written(staging.stage_shipments(Inputs(spark, base).raw("shipments")), "staged_shipments")


def quarantined_deductions(spark: SparkSession, base: str) -> DataFrame:
    """Write the table of claim rows that staging rejects."""
    return _written(staging.quarantine_bad_deductions(Inputs(spark, base).raw("deductions")), "quarantine_deductions")


def quarantined_shipments(spark: SparkSession, base: str) -> DataFrame:
    """Write the table of shipment rows that staging rejects."""
    return _written(staging.quarantine_bad_shipments(Inputs(spark, base).raw("shipments")), "quarantine_shipments")


def _newest_version(spark: SparkSession, table: str) -> int:
    """Number of the newest version of the table; 0 if there is none."""
    versions = spark._jvm.org.apache.hadoop.fs.Path(table.rstrip("/") + "/version-*")
    found = versions.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(versions)
    return max((int(f.getPath().getName().rpartition("-")[2]) for f in found or []), default=0)


def _complete(spark: SparkSession, table: str, written: str, version: int) -> bool:
    """Makes the folder ``written`` the given version; false if another merge has made that version already."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    source, target = (jvm.org.apache.hadoop.fs.Path(p) for p in (written, f"{table.rstrip('/')}/version-{version}"))
    files = source.getFileSystem(conf)
    source, target = files.makeQualified(source), files.makeQualified(target)
    no_options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    try:
        jvm.org.apache.hadoop.fs.FileContext.getFileContext(source.toUri(), conf).rename(source, target, no_options)
    except Py4JJavaError as e:
        if files.exists(target):
            return False
        raise e
    return True


def current_table(spark: SparkSession, table: str) -> DataFrame:
    """The stored current state at ``table``."""
    version = _newest_version(spark, table)
    return spark.read.parquet(f"{table.rstrip('/')}/version-{version}/current") if version else current_state.empty_state(spark)[0]


def merge_extract(spark: SparkSession, table: str, raw_extract: DataFrame) -> DataFrame:
    """Merge one raw claim extract into the current-state claims table at ``table``.

    Rows failing the staging guard are skipped. An older version of a claim
    never replaces a newer one, and merging the same extract again leaves the
    table as it was. Only a table that never had a version counts as empty; one
    that can't be read is an error. Returns the stored current state. Earlier
    versions stay until the caller removes them.
    """
    staged = staging.stage_deductions(raw_extract, with_load_time=False)
    while True:
        version = _newest_version(spark, table)
        if version:
            old = f"{table.rstrip('/')}/version-{version}"
            cur, ledger = spark.read.parquet(f"{old}/current"), spark.read.parquet(f"{old}/versions")
        else:
            cur, ledger = current_state.empty_state(spark)
        cur, ledger = current_state.merge_claims(cur, ledger, staged)
        new = f"{table.rstrip('/')}/merge-{uuid.uuid4().hex}"
        ledger.write.parquet(f"{new}/versions")
        cur.write.parquet(f"{new}/current")
        if _complete(spark, table, new, version + 1):
            return current_table(spark, table)
