"""The marts as the CSV files that the dashboard opens."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.plans.build import CLAIM_COLUMNS, check_inputs, fresh_output, mart_plans, store_totals

#: File name of each mart.
FILES = {
    "executive_kpis": "exec_kpis.csv",
    "retailer_performance": "retailer_performance.csv",
    "warehouse_otif": "warehouse_otif.csv",
    "reason_code_trends": "reason_code_analysis.csv",
    "deduction_anomalies": "deduction_anomalies.csv",
}
#: Quotes within text are doubled, as spreadsheets and pandas expect.
CSV = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv_file(df: DataFrame, path: str) -> None:
    """Writes ``df`` as one CSV file in the order of its rows, replacing the file at ``path`` in one step.

    NULL becomes an empty field. One task writes the file, range by range of the
    sorted rows, so its memory doesn't grow with them.
    """
    spark = df.sparkSession
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    folder, _, name = path.rpartition("/")
    # Names that start with an underscore are passed over by readers of the folder.
    work = f"{folder}/_{name}-{uuid.uuid4().hex}"
    df.coalesce(1).write.options(**CSV, nullValue="", emptyValue='""').csv(work)
    made = jvm.org.apache.hadoop.fs.Path(work)
    files = made.getFileSystem(conf)
    part = files.globStatus(jvm.org.apache.hadoop.fs.Path(f"{work}/part-*"))[0].getPath()
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    target = files.makeQualified(jvm.org.apache.hadoop.fs.Path(path))
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(files.getUri(), conf).rename(part, target, options)
    files.delete(made, True)


def read_csv_file(spark: SparkSession, path: str) -> DataFrame:
    """A file that ``write_csv_file`` wrote, all columns as text."""
    return spark.read.options(**CSV, multiLine=True).csv(path)


def export_dashboard_files(spark: SparkSession, base: str, out: str | None = None, source_fmt: str = "parquet") -> DataFrame:
    """Computes the five marts from the raw tables below ``base`` and writes the dashboard's files to ``out``.

    ``source_fmt`` is the raw tables' own format, and ``out`` a new folder below the
    shared checkpoint folder when not given. Returns one row per file, as read
    back: its name, rows and claims.
    """
    out = (out or fresh_output(spark, "dashboard")).rstrip("/")
    inputs = check_inputs(spark, base, source_fmt)
    plans = mart_plans(inputs, store_totals(inputs, fresh_output(spark, "dashboard-totals")))
    rows = []
    for mart, file in FILES.items():
        write_csv_file(plans[mart](), f"{out}/{file}")
        written = read_csv_file(spark, f"{out}/{file}").agg(F.count(F.lit(1)), F.sum(F.col(CLAIM_COLUMNS[mart][0]).cast("long"))).first()
        rows.append((file, *written))
    return spark.createDataFrame(rows, "file string, row_count bigint, claims bigint")
