"""Append-only stores on shared storage: the versioned history and the correction cache.

A load writes its results first and becomes visible only when one row is
appended to the store's commit log.  A stopped run leaves files that readers
never see, the previous state stays readable throughout, and nothing is ever
overwritten or removed.  One writer per store is assumed.

History layout under ``root``::

    _commits/                     one row per completed load or compaction, with its counts
    current-<uid>/                the current rows a store starts from, in buckets by key
    closed-<uid>/                 the closed rows a compaction found
    versions/                     new versions of all loads, in buckets by key
    quarantine/_run=<run>/        rows set aside, with the reason
    runs/<load_date>-<uid>/
        cleaned/                  the cleaned batch, staged once
        constraints/              constraint report of the batch
        latest/                   the last row of each key
        changes/                  what the batch closes and adds, before numbering

A load appends its new versions and nothing else: a stored version ends where
the key's next one starts, so no stored row is written again.  Both tables have
the same buckets, so a batch meets the stored rows of its keys where they lie,
and only the batch is shuffled.  ``compact`` folds the appended versions into a
new start when many have gathered.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

COMMIT_DDL = (
    "seq bigint, load_date date, as_of timestamp_ntz, run_path string, committed_at timestamp, "
    "counts map<string, bigint>, columns string, buckets int, closed_path string"
)

# What a load counts: all rows, and what became of them.
LOAD_COUNTS = ["rows_read", "repeats_dropped", "quarantined", "superseded", "new_keys", "changed_keys", "unchanged_keys", "several_current"]


def read_or_empty(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read Parquet at ``path`` with schema ``ddl``; a missing path is no rows."""
    try:
        return spark.read.schema(ddl).parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return spark.createDataFrame([], ddl)
        raise


class CommitLog:
    """A tiny append-only Parquet table of completed runs."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def rows(self) -> list:
        df = read_or_empty(self.spark, self.path, COMMIT_DDL)
        return sorted(df.collect(), key=lambda r: r["seq"])

    def append(self, load_date, as_of, run_path: str, **details) -> None:
        """Commit a run; ``details`` fill the further columns of the log."""
        seq = len(self.rows()) + 1
        now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
        row = [(seq, load_date, as_of, run_path, now, *[details.get(c) for c in ("counts", "columns", "buckets", "closed_path")])]
        self.spark.createDataFrame(row, COMMIT_DDL).coalesce(1).write.mode("append").parquet(self.path)


def _columns(ddl: str) -> dict[str, str]:
    """Column names and types of a flat schema."""
    return dict(c.strip().split(" ", 1) for c in ddl.split(","))


class HistoryStore:
    """Versioned type 2 history on shared storage.

    ``base`` is the history before the first load.  ``ddl`` may name columns
    that the stored history lacks: older rows then hold NULL in them.  Columns
    that only stored rows have are kept.  ``buckets`` counts for a new store
    only and defaults to the session's shuffle partitions.
    """

    def __init__(self, spark: SparkSession, root: str, ddl: str, base: DataFrame | None = None, buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base
        self.log = CommitLog(spark, f"{self.root}/_commits")
        stored = [r["columns"] for r in self.log.rows() if r["columns"]]
        self.columns = _columns(ddl) | (_columns(stored[-1]) if stored else {})
        self._new_buckets = buckets

    @property
    def ddl(self) -> str:
        return ", ".join(f"{c} {t}" for c, t in self.columns.items())

    def commits(self) -> list:
        """The completed loads, oldest first."""
        return [r for r in self.log.rows() if r["load_date"] is not None]

    def is_loaded(self, load_date) -> bool:
        return any(r["load_date"] == load_date for r in self.commits())

    # ---- tables in buckets

    def _table(self, folder: str, ddl: str, buckets: int) -> str:
        """The catalog name of a bucketed folder.  A wider schema gets a name of its own over the same files."""
        name = "history_" + hashlib.md5(f"{self.root}/{folder} {ddl}".encode()).hexdigest()
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet "
            f"CLUSTERED BY (src_id) INTO {buckets} BUCKETS LOCATION '{self.root}/{folder}'"
        )
        self.spark.catalog.refreshTable(name)
        return name

    def _write(self, rows: DataFrame, folder: str, ddl: str, buckets: int) -> None:
        """Append rows to a bucketed folder, one file for each bucket that gets any."""
        rows.select(*_columns(ddl)).repartition(buckets, "src_id").write.insertInto(self._table(folder, ddl, buckets))

    def _fitted(self, rows: DataFrame) -> DataFrame:
        """Rows with the store's columns; missing ones are NULL."""
        return rows.select(*[(F.col(c) if c in rows.columns else F.lit(None)).cast(t).alias(c) for c, t in self.columns.items()])

    def _log(self, before=None) -> tuple[Row, list[Row]]:
        """The commit that the history starts from and the loads since, of those before the first load of the date ``before``.

        A new store first puts the base's current rows into buckets."""
        rows = self.log.rows()
        stop = min((r["seq"] for r in rows if before is not None and r["load_date"] == before), default=len(rows) + 1)
        rows = rows[:stop - 1]
        starts = [r for r in rows if r["buckets"]]
        if starts:
            return starts[-1], [r for r in rows if r["seq"] > starts[-1]["seq"]]
        buckets = self._new_buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return self._start_from(self._base().where(F.col("is_current")), None, buckets), []

    def _start_from(self, current: DataFrame, closed_path: str | None, buckets: int) -> Row:
        folder = f"current-{uuid.uuid4().hex[:12]}"
        self._write(current, folder, self.ddl, buckets)
        self.log.append(None, None, folder, columns=self.ddl, buckets=buckets, closed_path=closed_path)
        return self.log.rows()[-1]

    def _base(self) -> DataFrame:
        return self._fitted(self.base) if self.base is not None else self.spark.createDataFrame([], self.ddl)

    def _parts(self, before=None) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Rows closed before the start, rows current at the start, and versions added since (with their ``_load``)."""
        start, later = self._log(before)
        closed = self.spark.read.schema(self.ddl).parquet(start["closed_path"]) if start["closed_path"] else self._base().where(~F.coalesce("is_current", F.lit(False)))
        current = self.spark.table(self._table(start["run_path"], self.ddl, start["buckets"]))
        loads = {r["run_path"]: r["seq"] for r in later}
        versions = self.spark.table(self._table("versions", f"{self.ddl}, _run string", start["buckets"]))
        number = F.element_at(F.create_map(*[F.lit(x) for pair in loads.items() for x in pair]), F.col("_run")) if loads else F.lit(0)
        return closed, current, versions.where(F.col("_run").isin(list(loads))).withColumn("_load", number).drop("_run")

    def _ended(self, current: DataFrame, added: DataFrame) -> list[DataFrame]:
        """The rows current at the start and the versions since, each ended where the key's next version starts."""

        def ended(rows: DataFrame) -> DataFrame:
            end = {"effective_end_date": F.coalesce("_next", "effective_end_date"), "is_current": F.col("_next").isNull()}
            return rows.withColumns(end).select(*self.columns)

        first = added.groupBy("src_id").agg(F.min_by("effective_start_date", "_load").alias("_next"))
        later = F.lead("effective_start_date").over(Window.partitionBy("src_id").orderBy("_load"))
        # The versions since the start are few: each bucket's are looked up while the bucket is read.
        return [ended(current.join(first.hint("shuffle_hash"), "src_id", "left")), ended(added.withColumn("_next", later))]

    def read(self, before=None) -> DataFrame:
        """The history as of the latest completed load, or as it was before the date ``before`` was first loaded."""
        if not self.log.rows():
            return self._base()
        closed, current, added = self._parts(before)
        return reduce(DataFrame.unionByName, [closed.select(*self.columns), *self._ended(current, added)])

    def current(self) -> list[DataFrame]:
        """The current rows in two parts, each in buckets by ``src_id``; a key's rows lie in one of them."""
        return [part.where(F.col("is_current")) for part in self._ended(*self._parts()[1:])]

    def several_current(self) -> DataFrame:
        """Keys that had more than one current row at the start."""
        return self._parts()[1].groupBy("src_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("src_id")

    def next_id(self) -> int:
        """The smallest surrogate id above all stored ones."""
        largest = [part.agg(F.max("id").alias("id")) for part in self._parts()]
        return (largest[0].unionByName(largest[1]).unionByName(largest[2]).agg(F.max("id")).first()[0] or 0) + 1

    # ---- loads

    def new_run(self, load_date) -> str:
        """A name for a load, which is also its folder under ``runs``."""
        return f"{load_date}-{uuid.uuid4().hex[:12]}"

    def run_path(self, run: str) -> str:
        return f"{self.root}/runs/{run}"

    def latest_rows(self, load_date) -> DataFrame | None:
        """The last row of each key as the date's load merged them, or None if the history was replaced since."""
        runs = [r["run_path"] for r in self._log()[1] if r["load_date"] == load_date]
        return self.spark.read.parquet(f"{self.run_path(runs[-1])}/latest") if runs else None

    def add_versions(self, run: str, versions: DataFrame) -> None:
        """Append a run's new versions; they count once the run is committed."""
        start, _ = self._log()
        self._write(self._fitted(versions).withColumn("_run", F.lit(run)), "versions", f"{self.ddl}, _run string", start["buckets"])

    def set_aside(self, run: str, rows: DataFrame) -> None:
        """Store rows that a run does not load."""
        rows.write.parquet(f"{self.root}/quarantine/_run={run}")

    def quarantine(self, ddl: str) -> DataFrame:
        """The rows that committed loads set aside, with the load's name as ``run``."""
        rows = read_or_empty(self.spark, f"{self.root}/quarantine", f"{ddl}, _run string")
        return rows.where(F.col("_run").isin([r["run_path"] for r in self.commits()])).withColumnRenamed("_run", "run")

    def commit(self, run: str, load_date, as_of, counts: dict[str, int] | None = None) -> None:
        self.log.append(load_date, as_of, run, counts=counts, columns=self.ddl)

    def load_report(self) -> DataFrame:
        """One row per committed load: its ``load_date`` and ``LOAD_COUNTS``."""
        log = read_or_empty(self.spark, self.log.path, COMMIT_DDL).where(F.col("load_date").isNotNull())
        return log.select("load_date", *[F.col("counts")[c].alias(c) for c in LOAD_COUNTS])

    def compact(self) -> None:
        """Write the history anew as a start without later versions, so that reads need not end rows any more."""
        self.replace(self.read())

    def replace(self, history: DataFrame) -> None:
        """Make ``history`` what the store holds from now on, with the completed loads still counting as loaded."""
        buckets = self._log()[0]["buckets"]
        closed = f"{self.root}/closed-{uuid.uuid4().hex[:12]}"
        history.where(~F.col("is_current")).write.parquet(closed)
        self._start_from(history.where(F.col("is_current")), closed, buckets)


CACHE_DDL = "best_time_to_call string, correction_best_time_to_call string, entry_no bigint"


class CorrectionCache:
    """Append-only cache of corrections: the base table plus committed appends.

    Per key the entry with the largest ``entry_no`` wins.  Appended entries
    are numbered above the largest existing ``entry_no``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base: DataFrame | None = None,
        key: str = "best_time_to_call",
        value: str = "correction_best_time_to_call",
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base
        self.key = key
        self.value = value
        self.ddl = f"{key} string, {value} string, entry_no bigint"
        self.log = CommitLog(spark, f"{self.root}/_commits")

    def read(self) -> DataFrame:
        cols = [self.key, self.value, "entry_no"]
        base = self.base.select(*cols) if self.base is not None else self.spark.createDataFrame([], self.ddl)
        paths = [r["run_path"] for r in self.log.rows()]
        if not paths:
            return base
        return base.unionByName(self.spark.read.schema(self.ddl).parquet(*paths).select(*cols))

    def winners(self) -> DataFrame:
        """One row per key: the correction of its largest ``entry_no``."""
        return (
            self.read()
            .groupBy(self.key)
            .agg(F.max_by(self.value, "entry_no").alias(self.value))
        )

    def append(self, entries: DataFrame) -> int:
        """Append ``(key, value)`` rows with fresh entry numbers; returns the
        number of rows appended.

        ``entries`` is evaluated exactly once: it is written as it comes,
        and the numbering reads the written rows.  When the entries come
        from model calls, no value is sent twice.
        """
        from dimforge.operators.keys import assign_dense_ids

        start = (self.read().agg(F.max("entry_no").alias("m")).collect()[0]["m"] or 0) + 1
        run = f"{self.root}/appends/{uuid.uuid4().hex[:12]}"
        entries.select(self.key, self.value).write.parquet(f"{run}/raw")
        raw = self.spark.read.schema(f"{self.key} string, {self.value} string").parquet(f"{run}/raw")
        numbered = assign_dense_ids(raw, start, [self.key], id_col="entry_no")
        numbered.select(self.key, self.value, "entry_no").write.parquet(f"{run}/entries")
        written = self.spark.read.schema(self.ddl).parquet(f"{run}/entries").count()
        self.log.append(None, None, f"{run}/entries")
        return written
