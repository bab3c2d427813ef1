"""Reading raw tables and writing result tables.

Raw tables are Parquet (the default) or headered CSV. Each is read with its
declared schema and checked against it before any work starts. Paths always
come from the caller.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from claimlens.schemas import RAW_TABLES


class SchemaMismatch(ValueError):
    """A raw file's columns differ in name, order or type from the declared schema."""


def table_path(base: str, table: str, fmt: str = "parquet") -> str:
    """Location of ``table`` below ``base``: ``<base>/<table>.parquet`` or ``<base>/<table>.csv``."""
    ext = "parquet" if fmt == "parquet" else "csv"
    sep = "/" if "://" in base else os.sep
    return base.rstrip("/" + os.sep) + sep + f"{table}.{ext}"


def _describe(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(found: StructType, declared: StructType, what: str) -> None:
    got, want = _describe(found), _describe(declared)
    if got != want:
        missing = [c for c in want if c not in got]
        extra = [c for c in got if c not in want]
        raise SchemaMismatch(f"{what}: expected {want}; missing or retyped {missing}; unexpected {extra}")


#: Schemas of deliveries already checked, by path, table and state of the files.
_CHECKED: set[tuple] = set()


def _state(spark: SparkSession, path: str) -> tuple:
    """What changes when files at ``path`` are added, removed or replaced."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return ()
    size = fs.getContentSummary(p)
    return size.getFileCount(), size.getLength(), fs.getFileStatus(p).getModificationTime()


def file_schemas(spark: SparkSession, path: str) -> DataFrame:
    """``path, schema`` of every Parquet file below ``path``, read from the footers by Spark tasks.

    ``schema`` lists names and types. It is NULL where the storage can only be opened by Spark's own readers.
    """
    def footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for file in batch.column(0).to_pylist():
                try:
                    fs, name = pa.fs.FileSystem.from_uri(file)
                    schema = pq.read_schema(name, filesystem=fs)
                except (pa.ArrowInvalid, OSError):
                    found.append(None)
                    continue
                plain = [f.with_type(f.type.value_type) if pa.types.is_dictionary(f.type) else f for f in schema]
                found.append(repr(_describe(from_arrow_schema(pa.schema(plain), prefer_timestamp_ntz=True))))
            yield pa.RecordBatch.from_pydict({"path": batch.column(0), "schema": pa.array(found, pa.string())})

    # Only names are listed; no content is read.
    files = spark.read.format("binaryFile").load(path).select("path")
    return files.mapInArrow(footers, "path string, schema string")


def check_files(spark: SparkSession, path: str, table: str, declared: StructType) -> None:
    """Raises ``SchemaMismatch`` unless every Parquet file at ``path`` has the declared columns in name, order and type.

    A delivery is checked once; later calls notice whether its files have changed.
    """
    state = (path, repr(_describe(declared)), *_state(spark, path))
    if state in _CHECKED:
        return
    what = f"{table} at {path}"
    try:
        check_schema(spark.read.option("mergeSchema", True).parquet(path).schema, declared, what)
    except Py4JJavaError as e:
        if "CANNOT_MERGE" not in str(e.java_exception):
            raise
        raise SchemaMismatch(f"{what}: files differ in a column's type") from e
    # All files together have the declared columns; one of them may still lack some.
    other = file_schemas(spark, path).where(F.col("schema") != F.lit(repr(_describe(declared)))).first()
    if other is not None:
        raise SchemaMismatch(f"{table}: {other.path} has {other.schema}; expected {_describe(declared)}")
    _CHECKED.add(state)


def read_table(spark: SparkSession, path: str, table: str, fmt: str = "parquet",
               schema: StructType | None = None, check: bool = True) -> DataFrame:
    """Read one raw table at ``path`` with its declared schema.

    Parquet with ``check``: a column that any file lacks, renames, adds or retypes
    raises ``SchemaMismatch`` before any job runs. Without ``check`` the declared
    schema is applied directly (a retyped column still fails when read). CSV: the header must name the declared columns
    in order and every value must parse (FAILFAST), so a malformed file
    fails instead of turning into NULLs.
    """
    declared = schema or RAW_TABLES[table]
    if fmt == "parquet":
        if check:
            check_files(spark, path, table, declared)
        return spark.read.schema(declared).parquet(path)
    if fmt == "csv":
        return (spark.read.schema(declared)
                .option("header", True)
                .option("enforceSchema", False)
                .option("mode", "FAILFAST")
                .csv(path))
    raise ValueError(f"unknown format {fmt!r}; use 'parquet' or 'csv'")


def read_tables(spark: SparkSession, base: str, names: list[str] | tuple[str, ...],
                fmt: str = "parquet") -> dict[str, DataFrame]:
    """Read several raw tables that live side by side below ``base``."""
    return {n: read_table(spark, table_path(base, n, fmt), n, fmt) for n in names}


def stream_table(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None,
                 schema: StructType | None = None) -> DataFrame:
    """Read a raw table as a stream of the files that land at ``path``.

    ``path`` may be a folder that new files arrive in, or a single file; the
    last path element is turned into a one-name glob so both work. Every
    micro-batch takes at most ``max_files_per_trigger`` new files.
    """
    sep = path.rstrip("/").rfind("/")
    head, tail = path.rstrip("/")[:sep + 1], path.rstrip("/")[sep + 1:]
    glob = path if any(ch in tail for ch in "*?[{") else f"{head}{{{tail}}}"
    r = spark.readStream.schema(schema or RAW_TABLES[table])
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(glob)


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: list[str] | None = None) -> None:
    """Write a result table, replacing earlier output at ``path``.

    CSV output has a header row and writes NULL as an empty field.
    """
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if fmt == "parquet":
        w.parquet(path)
    elif fmt == "csv":
        # Keep outer spaces: names that differ only by a trailing space must stay distinct.
        (w.option("header", True).option("nullValue", "").option("emptyValue", '""')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    else:
        raise ValueError(f"unknown format {fmt!r}; use 'parquet' or 'csv'")


def read_result(spark: SparkSession, path: str, fmt: str = "parquet",
                schema: StructType | None = None) -> DataFrame:
    """Read a result table written by ``write_table``."""
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        r = spark.read.option("header", True)
        r = r.schema(schema) if schema is not None else r.option("inferSchema", True)
        return r.csv(path)
    raise ValueError(f"unknown format {fmt!r}; use 'parquet' or 'csv'")
