"""Sources and sinks: snapshots, staging, CSV, workbook tables, catalog tables.

All reads and writes go through Spark's own readers and writers, so they
work the same on local disk, HDFS or object stores.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.operators import workbook as WB
from dimforge.operators.changes import current_rows, nan_as_null
from dimforge.sources.store import CommitLog


def extract_snapshot(spark: SparkSession, path: str, only_current: bool = False) -> DataFrame:
    """Read a whole table, or only its current rows (``is_current`` true;
    the filter is pushed into the Parquet scan)."""
    df = spark.read.parquet(path)
    return current_rows(df) if only_current else df


def stage_parquet(df: DataFrame, location: str) -> DataFrame:
    """Replace the staging copy named ``location`` with ``df`` and read it back.

    Each call writes a fresh version folder under ``location`` and records
    it in the location's commit log; the latest committed version is the
    staging copy.  Earlier versions are superseded, never deleted, so a
    reader of the previous copy is never cut off.
    """
    version = f"{location.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    df.write.parquet(version)
    CommitLog(df.sparkSession, f"{location.rstrip('/')}/_commits").append(None, None, version)
    return read_staged(df.sparkSession, location)


def read_staged(spark: SparkSession, location: str) -> DataFrame:
    """The staging copy named ``location``, as last replaced by ``stage_parquet``."""
    versions = CommitLog(spark, f"{location.rstrip('/')}/_commits").rows()
    if not versions:
        raise FileNotFoundError(f"nothing is staged as {location}")
    return spark.read.parquet(versions[-1]["run_path"])


def full_refresh(df: DataFrame, name: str, location: str) -> None:
    """Replace all rows of the catalog table ``name`` with ``df``; it is created if absent.

    The rows go to a fresh folder under ``location`` first, and the table then
    points there: until the moment of the switch readers see the previous rows,
    and a refresh that stops changes nothing.  NaN is stored as NULL, all else
    as it is.  The new rows may have other columns than the old ones, unless
    the catalog manages the table's files itself.
    """
    spark = df.sparkSession
    folder = f"{location.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    types = {f.name: f.dataType for f in df.schema.fields}
    df.select(*[nan_as_null(F.col(f"`{c}`"), t).alias(c) for c, t in types.items()]).write.parquet(folder)
    if spark.catalog.tableExists(name):
        if [(f.name, f.dataType) for f in spark.table(name).schema.fields] == list(types.items()):
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
            return
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} has other columns, and replacing it would delete its files")
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, folder, "parquet")


CSV_FORMAT = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}


def write_csv(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write ``df`` as CSV files into the folder ``path``, with one header line in all.

    ``mode="overwrite"`` starts the folder, which must be one the caller's job
    owns, with a file that holds just the header; ``mode="append"`` adds rows to
    a folder started so.  Fields holding commas, quotes or line breaks are quoted.
    """
    if mode == "overwrite":
        df.sparkSession.createDataFrame([], df.schema).write.mode(mode).options(header=True, **CSV_FORMAT).csv(path)
    df.write.mode("append").options(header=False, **CSV_FORMAT).csv(path)


def read_csv(spark: SparkSession, path: str, columns: dict[str, str]) -> DataFrame:
    """Read CSV at ``path``, a file or a folder, and select ``columns`` (name to type) by its header.

    The header is the record that names all of them.  It may stand in one file
    or at the top of each, and is never returned as data.  Values may hold
    commas, quotes and line breaks.  A missing path or one without any record
    gives an empty result with the requested columns, not an error.
    """
    nothing = spark.createDataFrame([], ", ".join(f"`{c}` {t}" for c, t in columns.items()))
    try:
        records = spark.read.options(header=False, multiLine=True, **CSV_FORMAT).csv(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return nothing
        raise
    if not records.columns:
        return nothing
    fields = F.array(*records.columns)
    header = records.where(F.forall(F.array(*map(F.lit, columns)), lambda name: F.array_contains(fields, name))).first()
    if header is None:
        raise ValueError(f"no header with {list(columns)} in {path}")
    is_header = reduce(and_, [F.col(c).eqNullSafe(F.lit(header[c])) for c in records.columns])
    at = {name: c for c, name in reversed(list(header.asDict().items()))}
    return records.where(~is_header).select(*[F.col(at[c]).try_cast(t).alias(c) for c, t in columns.items()])


def upsert_by_key(target: DataFrame, updates: DataFrame, key: str = "id") -> DataFrame:
    """Insert ``updates``; where the key already exists, every column comes
    from the update row.  Fails when ``updates`` has no key column or a NULL
    key.  Returns the new snapshot (lazy); one shuffle of both sides by key.
    """
    if key not in updates.columns:
        raise ValueError(f"updates have no key column {key!r}")
    checked = updates.withColumn(
        key, F.when(F.col(key).isNotNull(), F.col(key)).otherwise(F.raise_error(F.lit(f"NULL {key} in updates")))
    )
    cols = target.columns
    u = checked.select(*[F.col(c).alias(f"_u_{c}") if c in updates.columns else F.lit(None).alias(f"_u_{c}") for c in cols],
                       F.lit(True).alias("_u_present"))
    joined = target.join(u, target[key] == u[f"_u_{key}"], "full_outer")
    present = F.coalesce(F.col("_u_present"), F.lit(False))
    supplied = set(updates.columns)
    out = []
    for c in cols:
        if c in supplied:
            out.append(F.when(present, F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c).alias(c))
    return joined.select(*out)


def truncate_tables(spark: SparkSession, names: list[str]) -> DataFrame:
    """Empty the listed catalog tables, skipping missing ones, keeping their
    schemas.  Reports ``table_name, existed, rows_removed``."""
    report = []
    for name in names:
        if not spark.catalog.tableExists(name):
            report.append((name, False, None))
            continue
        n = spark.table(name).count()
        spark.sql(f"TRUNCATE TABLE {name}")
        report.append((name, True, n))
    return spark.createDataFrame(report, "table_name string, existed boolean, rows_removed bigint")


def bootstrap_workbooks(spark: SparkSession, rows: DataFrame, out_dir: str) -> DataFrame:
    """Replace the typed tables under ``out_dir`` with those of the exported workbooks.

    Workbooks with the same column names are exports of one kind and share a
    table, named by their layout; ``read_staged`` reads it.  Headers are
    normalised, types inferred from the values and cells typed.  Workbooks
    without data rows give an empty table.  Returns ``table_path, files, rows,
    columns`` per table.

    The sheet rows are dealt into one folder per layout in a single pass, and
    each table reads its own folder.  Only the column lists of the layouts,
    not of the files, come to the driver.
    """
    root = out_dir.rstrip("/")
    layouts = stage_parquet(WB.sheet_layouts(rows), f"{root}/layouts")
    data = WB.data_rows(rows).join(layouts.select("file_name", "layout"), "file_name")
    dealt = f"{root}/sheets/v-{uuid.uuid4().hex[:12]}"
    data.write.partitionBy("layout").parquet(dealt)
    kinds: dict[str, list[tuple[int, str, str]]] = {}
    for r in WB.layout_types(layouts).orderBy("layout", "position").collect():
        kinds.setdefault(r["layout"], []).append((r["position"], r["name"], r["inferred_type"]))
    sheets = spark.read.schema(data.schema).parquet(dealt)
    report = []
    for layout, columns in kinds.items():
        table = stage_parquet(WB.typed_rows(sheets.where(F.col("layout") == layout), columns), f"{root}/{layout}")
        report.append((layout, f"{root}/{layout}", table.count(), len(columns)))
    tables = spark.createDataFrame(report, "layout string, table_path string, rows bigint, columns int")
    files = layouts.groupBy("layout").agg(F.count(F.lit(1)).alias("files"))
    return tables.join(files, "layout").select("table_path", "files", "rows", "columns")


# DuckDB statement of extract_snapshot with only_current, for the tests.
CURRENT_LEAD_ROWS_SQL = "SELECT * FROM lead_history WHERE is_current"
