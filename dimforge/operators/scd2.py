"""Type 2 slowly changing dimension operators.

History rows carry the business key as ``src_id``, a surrogate ``id`` and
the validity columns ``effective_start_date``, ``effective_end_date`` (NULL
while current), ``is_current`` and ``version_id``; validity is the half-open
interval ``[start, end)``.

The merge is a pure DataFrame function.  The batch joins the current rows on
the key, and kept, closed and new rows come out of that join.  Non-current
history rows are never shuffled: they pass through untouched.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimforge.operators.changes import all_equal, current_rows, nan_as_null
from dimforge.operators.keys import assign_dense_ids
from dimforge.operators.ordered import OrderedRows, microseconds
from dimforge.tables import TableSpec


def as_timestamp(value) -> Column:
    """A ``timestamp_ntz`` literal from a datetime, date or ISO text."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    elif isinstance(value, _dt.date):
        value = f"{value.isoformat()} 00:00:00"
    return F.lit(str(value)).cast("timestamp_ntz")


def merge_rows(current: list[DataFrame], batch_latest: DataFrame, spec: TableSpec, as_of, only_changes: bool = False) -> DataFrame:
    """The effect of one batch on the current rows, as history rows tagged ``_kind``.

    ``current`` may come in several parts that share no key.  ``batch_latest``
    has one row per key (``spec.key`` and the tracked attributes).  The kinds are

    * kept: current rows that stay current (key absent from the batch, or
      some current row of the key equals the batch row); none with ``only_changes``;
    * closed: current rows of changed keys, ended at ``as_of``;
    * next: one row per changed key, ``id`` still NULL, with the highest
      current version plus 1;
    * first: one row per key without a current row, ``id`` still NULL, version 1.

    Several current rows for one key are all closed when the key changes.
    NaN in a stored row counts as NULL, as it does in a cleaned batch.

    The join leaves the current rows partitioned by key, which is all that the
    comparison within a key needs: they are shuffled once, and not at all where
    they are stored in buckets by key.
    """
    ts = as_timestamp(as_of)
    types = {f.name: f.dataType for f in current[0].schema.fields}
    batch = batch_latest.select(F.col(spec.key).alias("_key"), *[F.col(a).alias(f"_b_{a}") for a in spec.tracked])

    sent = F.col("_key").isNotNull()
    same = sent & all_equal([(F.col(f"_b_{a}"), nan_as_null(F.col(a), types[a])) for a in spec.tracked])
    by_id = Window.partitionBy("src_id").orderBy("id")
    whole = by_id.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    closing = {"effective_end_date": ts, "is_current": F.lit(False)}

    def row(kind: Column, values: dict[str, Column]) -> Column:
        return F.struct(kind.alias("_kind"), *[values[c].cast(types[c]).alias(c) for c in spec.history_columns])

    def opening(kind: str, version: Column) -> Column:
        values = {
            "id": F.lit(None), "src_id": F.col("_key"), "effective_start_date": ts, "effective_end_date": F.lit(None),
            "is_current": F.lit(True), "version_id": version, **{a: F.col(f"_b_{a}") for a in spec.tracked},
        }
        return row(F.lit(kind), values)

    old = row(
        F.when(F.col("_changed"), F.lit("closed")).otherwise(F.lit("kept")),
        {c: F.when(F.col("_changed"), closing[c]).otherwise(F.col(c)) if c in closing else F.col(c) for c in spec.history_columns},
    )
    rows = F.array_compact(F.array(old, F.when(F.col("_changed") & F.col("_first"), opening("next", F.col("_version")))))

    def compared(part: DataFrame) -> DataFrame:
        pairs = (
            part.select(*spec.history_columns).join(batch, F.col("src_id") == F.col("_key"), "inner" if only_changes else "left")
            .withColumn("_changed", sent & ~F.max(same).over(whole))
            .withColumn("_version", F.max("version_id").over(whole) + 1)
            .withColumn("_first", F.row_number().over(by_id) == 1)
        )
        return (pairs.where("_changed") if only_changes else pairs).select(F.explode(rows).alias("_row"))

    unknown = batch.where(sent)
    for part in current:
        unknown = unknown.join(part.select("src_id"), F.col("_key") == F.col("src_id"), "left_anti")
    first = unknown.select(opening("first", F.lit(1)).alias("_row"))
    return reduce(DataFrame.unionByName, [*map(compared, current), first]).select("_row.*")


def next_id_value(history: DataFrame) -> int:
    """Largest surrogate id plus one (1 for an empty history)."""
    row = history.agg(F.max("id").alias("m")).collect()[0]
    return (row["m"] or 0) + 1


def number_new_rows(new: DataFrame, start: int, materialize: bool = True) -> DataFrame:
    """Give new versions dense surrogate ids from ``start`` in an open order.

    Numbering reads its input twice (bucket counts, then ids); with
    ``materialize`` the input is checkpointed first so the plan that
    produced it runs once.  Pass False when ``new`` is already a scan of
    written files.
    """
    rows = new.drop("id")
    if materialize:
        rows = rows.checkpoint()
    return assign_dense_ids(rows, start, ["src_id", "version_id"], id_col="id").select(*new.columns)


def scd2_merge(history: DataFrame, batch_latest: DataFrame, spec: TableSpec, as_of) -> DataFrame:
    """The full history after merging one batch (one row per key).

    Unchanged keys keep their rows; a changed key's current row is closed at
    ``as_of`` and version + 1 added; a key without a current row starts at
    version 1; keys missing from the batch stay as they are.  New surrogate
    ids form the dense range above the largest existing id.
    """
    # Numbering reads the new rows more than once, so the merge is written out first.
    rows = merge_rows([current_rows(history)], batch_latest, spec, as_of).checkpoint()
    new = rows.where(F.col("_kind").isin("next", "first")).select(*spec.history_columns)
    numbered = number_new_rows(new, next_id_value(history), materialize=False)
    untouched = history.where(~F.coalesce(F.col("is_current"), F.lit(False))).select(*spec.history_columns)
    return untouched.unionByName(rows.where(F.col("_kind").isin("kept", "closed")).drop("_kind")).unionByName(numbered)


def scd2_expire(history: DataFrame, batch_latest: DataFrame, spec: TableSpec, as_of) -> DataFrame:
    """Current rows the batch closes: ``id, src_id, version_id, effective_end_date``."""
    closed = merge_rows([current_rows(history)], batch_latest, spec, as_of, only_changes=True).where("_kind = 'closed'")
    return closed.select("id", "src_id", "version_id", "effective_end_date")


def scd2_new_versions(history: DataFrame, batch_latest: DataFrame, spec: TableSpec, as_of) -> DataFrame:
    """New current versions the batch inserts, without surrogate ids."""
    new = merge_rows([current_rows(history)], batch_latest, spec, as_of, only_changes=True).where(F.col("_kind").isin("next", "first"))
    return new.select("src_id", *spec.tracked, "effective_start_date", "version_id")


def scd2_initial_load(batch_latest: DataFrame, spec: TableSpec, as_of) -> DataFrame:
    """Every key of the first batch becomes version 1 with ids 1..n."""
    ts = as_timestamp(as_of)
    rows = batch_latest.select(
        F.lit(None).cast("long").alias("id"),
        F.col(spec.key).alias("src_id"),
        *[F.col(a) for a in spec.tracked],
        ts.alias("effective_start_date"),
        F.lit(None).cast("timestamp_ntz").alias("effective_end_date"),
        F.lit(True).alias("is_current"),
        F.lit(1).cast("long").alias("version_id"),
    )
    return number_new_rows(rows, 1)


def scd2_replay(cleaned: DataFrame, spec: TableSpec, batch: str = "load_date", order_by: str = "seq", share: int | None = None) -> DataFrame:
    """Replay landing rows as a change log into a fresh history.

    Per key, rows ordered by (batch, order_by); a row equal to the previous
    one on every tracked attribute is dropped; each remaining row is a
    version starting at its batch date plus ``order_by`` microseconds and
    ending where the next begins.  Ids are dense from 1 in an open order.
    A key with more than ``share`` rows is replayed by several tasks.
    """
    start = F.timestamp_add("MICROSECOND", F.col(order_by), F.col(batch).cast("timestamp_ntz"))
    rows = cleaned.select(*spec.columns, start.alias("effective_start_date"), batch, order_by).checkpoint()
    log = OrderedRows(rows, spec.key, [batch, order_by], microseconds("effective_start_date"), share)
    state = F.struct(*spec.tracked)
    versions = log.neighbour("_before", state).where(~state.eqNullSafe(F.col("_before"))).checkpoint()
    numbered = versions.sum_before("_earlier", F.lit(1)).neighbour("effective_end_date", F.col("effective_start_date"), after=True).rows
    history = numbered.withColumns({
        "version_id": (F.col("_earlier") + 1).cast("long"), "is_current": F.col("effective_end_date").isNull(),
        "src_id": F.col(spec.key), "id": F.lit(None).cast("long"),
    })
    return number_new_rows(history.select(*spec.history_columns), 1)


def rows_valid_at(history: DataFrame, t) -> DataFrame:
    """The version of each key valid at instant ``t`` (half-open intervals)."""
    ts = as_timestamp(t)
    return history.where(
        (F.col("effective_start_date") <= ts)
        & (F.col("effective_end_date").isNull() | (ts < F.col("effective_end_date")))
    )


def history_integrity(history: DataFrame, table_name: str, share: int | None = None) -> DataFrame:
    """Count breaches of the history invariants; zero counts are listed.

    * duplicate_id: rows whose id occurs more than once;
    * multiple_current / no_current: keys with more than one / no current row;
    * open_closed: current rows with an end, or closed rows without one;
    * bad_interval: rows whose end is not after their start;
    * overlap: pairs of rows of one key whose intervals intersect, counted
      by a sweep over start and end events, never by listing pairs;
    * version_gap: keys whose versions by start date are not 1..n.

    A key with more than ``share`` rows is checked by several tasks.
    """
    h = history.select("id", "src_id", "effective_start_date", "effective_end_date", "is_current", "version_id")
    current, ended = F.col("is_current"), F.col("effective_end_date").isNotNull()
    dup = h.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").agg(F.sum("n").alias("duplicate_id"))
    per_key = h.groupBy("src_id").agg(
        F.count_if(current).alias("current"),
        F.count_if(current == ended).alias("open_closed"),
        F.count_if(F.col("effective_end_date") <= F.col("effective_start_date")).alias("bad_interval"),
    )
    by_key = per_key.agg(
        F.count_if(F.col("current") > 1).alias("multiple_current"), F.count_if(F.col("current") == 0).alias("no_current"),
        F.sum("open_closed").alias("open_closed"), F.sum("bad_interval").alias("bad_interval"),
    )
    # Sweep: +1 at each start, -1 at each end; ends sort before starts at
    # the same instant because intervals are half-open.  At a start, the
    # number of open intervals is the number of earlier intervals it meets.
    nonempty = h.where(
        F.col("effective_start_date").isNotNull()
        & (F.col("effective_end_date").isNull() | (F.col("effective_end_date") > F.col("effective_start_date")))
    )
    ends = F.array(*[F.struct(F.col(c).alias("t"), F.lit(kind).alias("kind")) for kind, c in ((1, "effective_start_date"), (0, "effective_end_date"))])
    events = nonempty.select("src_id", "id", F.explode(ends).alias("_end")).select("src_id", "id", "_end.*").where("t is not null")
    delta = F.when(F.col("kind") == 1, 1).otherwise(-1)
    swept = OrderedRows(events, "src_id", ["t", "kind", "id"], microseconds("t"), share).sum_before("_open", delta)
    overlap = swept.rows.where(F.col("kind") == 1).agg(F.sum("_open").alias("overlap"))
    order = ["effective_start_date", "version_id", "id"]
    ranked = OrderedRows(h, "src_id", order, F.coalesce(microseconds(order[0]), F.lit(-(2**63))), share).sum_before("_earlier", F.lit(1))
    gaps = (
        ranked.rows.groupBy("src_id")
        .agg(F.count_if(~F.col("version_id").eqNullSafe(F.col("_earlier") + 1)).alias("bad"))
        .agg(F.count_if(F.col("bad") > 0).alias("version_gap"))
    )
    counts = [
        df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("check_name"), F.coalesce(c, F.lit(0)).cast("long").alias("violations")) for c in df.columns])).alias("c"))
        for df in (dup, by_key, overlap, gaps)
    ]
    return reduce(DataFrame.unionByName, counts).select(F.lit(table_name).alias("table_name"), "c.*")


# DuckDB statements of the same results, for the tests.
LEADS_VALID_AT_SQL = """
SELECT src_id, version_id, status_name, updated_at FROM lead_history
WHERE effective_start_date <= TIMESTAMP '2025-07-01 00:00:00'
  AND (effective_end_date IS NULL OR TIMESTAMP '2025-07-01 00:00:00' < effective_end_date)
"""

_INTEGRITY_TEMPLATE = """
WITH h AS (SELECT * FROM {t}),
k AS (SELECT src_id, count(*) FILTER (WHERE is_current) AS cur FROM h GROUP BY src_id),
ne AS (SELECT * FROM h WHERE effective_start_date IS NOT NULL
       AND (effective_end_date IS NULL OR effective_end_date > effective_start_date)),
v AS (SELECT src_id, version_id,
             row_number() OVER (PARTITION BY src_id ORDER BY effective_start_date, version_id, id) AS rn FROM h)
SELECT '{t}' AS table_name, 'duplicate_id' AS check_name,
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM h GROUP BY id HAVING count(*) > 1)) AS violations
UNION ALL SELECT '{t}', 'multiple_current', (SELECT count(*) FROM k WHERE cur > 1)
UNION ALL SELECT '{t}', 'no_current', (SELECT count(*) FROM k WHERE cur = 0)
UNION ALL SELECT '{t}', 'open_closed', (SELECT count(*) FROM h WHERE (is_current AND effective_end_date IS NOT NULL)
                                        OR (NOT is_current AND effective_end_date IS NULL))
UNION ALL SELECT '{t}', 'bad_interval', (SELECT count(*) FROM h WHERE effective_end_date <= effective_start_date)
UNION ALL SELECT '{t}', 'overlap', (SELECT count(*) FROM ne a JOIN ne b ON a.src_id = b.src_id AND a.id < b.id
                                    AND greatest(a.effective_start_date, b.effective_start_date)
                                        < least(coalesce(a.effective_end_date, TIMESTAMP '9999-12-31'),
                                                coalesce(b.effective_end_date, TIMESTAMP '9999-12-31')))
UNION ALL SELECT '{t}', 'version_gap', (SELECT count(DISTINCT src_id) FROM v WHERE version_id IS DISTINCT FROM rn)
"""

HISTORY_INTEGRITY_SQL = (
    "SELECT * FROM (" + _INTEGRITY_TEMPLATE.format(t="lead_history") + ") UNION ALL SELECT * FROM ("
    + _INTEGRITY_TEMPLATE.format(t="sale_history") + ")"
)
