"""Work on whole histories: mending them, logging what changed, looking up past states."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from dimforge.operators.changes import current_rows, nan_as_null
from dimforge.operators.ordered import OrderedRows, microseconds
from dimforge.tables import TableSpec

ORDER = ["effective_start_date", "version_id", "id"]
# Versions of one key that an as-of lookup compares with one row.
CELL_VERSIONS = 64


def versions_in_order(history: DataFrame, share: int | None = None) -> OrderedRows:
    """The rows of each key by start, version and id."""
    return OrderedRows(history, "src_id", ORDER, microseconds("effective_start_date"), share)


def last_of_each_start(history: DataFrame, share: int | None = None) -> tuple[OrderedRows, DataFrame]:
    """The rows of each key in order, one for each start, and the rows that another one with the same start replaces."""
    rows = versions_in_order(history, share).neighbour("_next_start", F.col("effective_start_date"), after=True).checkpoint()
    replaced = F.col("_next_start").eqNullSafe(F.col("effective_start_date"))
    return rows.where(~replaced), rows.where(replaced).rows.select(history.columns)


def repair_history(history: DataFrame, share: int | None = None) -> tuple[DataFrame, DataFrame]:
    """``history`` with one unbroken line of versions per key, and the rows that were set aside for it.

    Of rows with the same start the last version stays.  Versions are numbered
    anew from 1, each ends where the next begins, and the last one is current,
    also for a key that had closed rows only: a load closes a version only by
    opening the next.  All other columns stay as they are.
    """
    kept, aside = last_of_each_start(history, share)
    numbered = kept.sum_before("_earlier", F.lit(1)).rows
    # With replaced rows gone, the next start is that of the next row that stayed.
    mended = numbered.withColumns({
        "version_id": (F.col("_earlier") + 1).cast("long"), "effective_end_date": F.col("_next_start"), "is_current": F.col("_next_start").isNull(),
    })
    return mended.select(history.columns), aside


def attribute_changes(history: DataFrame, spec: TableSpec, table_name: str, share: int | None = None) -> DataFrame:
    """One row per version and attribute that differs from the version before, with both values as text.

    NULL, NaN and '' count as the same missing value; other text is compared
    exactly.  A key's first version changes nothing.
    """
    types = {f.name: f.dataType for f in history.schema.fields}

    def value(name: str) -> Column:
        c = nan_as_null(F.col(name), types[name])
        return F.nullif(c, F.lit("")) if isinstance(types[name], StringType) else c

    now = F.struct(*[value(a).alias(a) for a in spec.tracked])
    rows = versions_in_order(history, share).neighbour("_before", now).rows.where("_before IS NOT NULL").withColumn("_now", now)

    def change(name: str) -> Column:
        old, new = F.col("_before")[name], F.col("_now")[name]
        return F.when(~old.eqNullSafe(new), F.struct(F.lit(name).alias("column_name"), old.cast("string").alias("old_value"), new.cast("string").alias("new_value")))

    changes = F.explode(F.array_compact(F.array(*map(change, spec.tracked))))
    return rows.select("id", "src_id", "version_id", "effective_start_date", changes.alias("c")).select(
        F.lit(table_name).alias("table_name"), "id", "c.column_name", "src_id", "version_id", "effective_start_date", "c.old_value", "c.new_value")


def valid_version(rows: DataFrame, key: str, at: str, id_column: str, history: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` with the ``columns`` of the version of ``key`` that was valid at the instant ``at``, as a struct ``_valid``.

    Where several versions were valid, the one that sorts last by start,
    version and id counts; where none was, ``_valid`` is NULL.  ``id_column``
    names each of the rows.  ``is_current`` plays no part.

    Keys with many versions are cut into cells of equal duration, about
    ``CELL_VERSIONS`` versions long.  A version lies in every cell that it
    touches, a row in one, so both sides of such a key spread over many tasks
    and a row meets few versions.
    """
    start, end = microseconds("effective_start_date"), microseconds("effective_end_date")
    versions = history.select("src_id", *ORDER, "effective_end_date", *[c for c in columns if c not in ORDER])
    spans = versions.groupBy("src_id").agg(F.count(F.lit(1)).alias("n"), F.min(start).alias("_from"), F.max(start).alias("_to")).where(F.col("n") > CELL_VERSIONS)
    cells = spans.select(F.col("src_id").alias("_of"), "_from", "_to", F.greatest(F.expr(f"(_to - _from) * {CELL_VERSIONS} div n"), F.lit(1)).alias("_width"))

    def cell(instant: Column) -> Column:
        """The cell of an instant; those before the first start or after the last count as these."""
        inside = F.greatest(F.least(F.coalesce(instant, F.col("_to")), F.col("_to")), F.col("_from")) - F.col("_from")
        return F.when(F.col("_of").isNull(), 0).otherwise(F.floor(inside / F.col("_width")))

    touched = versions.join(cells, F.col("src_id") == F.col("_of"), "left").where(end.isNull() | (end > start))
    touched = touched.withColumn("_cell", F.explode(F.sequence(cell(start), F.greatest(cell(end), cell(start)))))
    found = F.struct(*[F.col(c) for c in ORDER], *[F.col(c) for c in columns if c not in ORDER])
    touched = touched.select("src_id", "_cell", F.col("effective_start_date").alias("_start"), F.col("effective_end_date").alias("_end"), found.alias("_version"))
    asked = rows.join(cells, F.col(key) == F.col("_of"), "left").withColumn("_at", cell(microseconds(at))).select(*rows.columns, "_at")
    valid = (F.col(key) == F.col("src_id")) & (F.col("_at") == F.col("_cell")) & (F.col("_start") <= F.col(at)) & (F.col("_end").isNull() | (F.col("_end") > F.col(at)))
    others = [c for c in rows.columns if c != id_column]
    best = asked.join(touched, valid, "left").groupBy(id_column).agg(*[F.any_value(c).alias(c) for c in others], F.max("_version").alias("_valid"))
    return best.select(*rows.columns, "_valid")


def sales_lead_at_reservation(sales: DataFrame, leads: DataFrame) -> DataFrame:
    """Each current sale with its lead's status, source and campaign as of the reservation."""
    current = current_rows(sales).select("id", F.col("src_id").alias("sale_id"), "lead_id", "date_of_reservation", "actual_value")
    found = valid_version(current, "lead_id", "date_of_reservation", "id", leads, ["version_id", "status_name", "lead_source", "campaign"])
    return found.select(*current.columns, F.col("_valid.version_id").alias("lead_version_id"), "_valid.status_name", "_valid.lead_source", "_valid.campaign")


def source_deletes(landing: DataFrame, history: DataFrame, table_name: str, key: str = "id", batch: str = "load_date") -> DataFrame:
    """Keys known from the current history or any extract that the newest extract no longer has.

    ``last_load_date`` is the newest extract that had the key, ``in_history``
    whether the history has it as current.  Without any extract every current
    key is listed.
    """
    newest = landing.agg(F.max(batch)).first()[0]
    sent = landing.where(F.col(key).isNotNull()).select(F.col(key).alias("src_id"), F.col(batch).alias("last_load_date"), F.lit(False).alias("in_history"))
    held = current_rows(history).select("src_id", F.lit(None).cast("date").alias("last_load_date"), F.lit(True).alias("in_history"))
    known = sent.unionByName(held).groupBy("src_id").agg(F.max("last_load_date").alias("last_load_date"), F.bool_or("in_history").alias("in_history"))
    gone = F.coalesce(F.col("last_load_date") < F.lit(newest).cast("date"), F.lit(True))
    return known.where(gone).select(F.lit(table_name).alias("table_name"), "src_id", "last_load_date", "in_history")


def typed_history(stored: DataFrame, spec: TableSpec, date_format: str = "MM/dd/yyyy HH:mm:ss") -> DataFrame:
    """A history from a store that keeps dates as text, flags as numbers and ids as doubles.

    Missing text, dates and numbers may be '' or NaN there; all become NULL.
    Other text stays as it is, and so do ids, versions and intervals, also
    where the history is broken.  A date that doesn't fit the format fails.
    """
    held = {f.name: f.dataType for f in stored.schema.fields}

    def value(name: str, wanted: str) -> Column:
        c = nan_as_null(F.col(name), held[name])
        if isinstance(held[name], StringType):
            c = F.nullif(c, F.lit(""))
        if wanted == "timestamp_ntz" and isinstance(held[name], StringType):
            return F.to_timestamp_ntz(c, F.lit(date_format))
        return c.cast(wanted)

    return stored.select(*[value(c, spec.history_types[c]).alias(c) for c in spec.history_columns])


def latest_current(history: DataFrame) -> DataFrame:
    """One current row per key: the last by start, version and id."""
    rest = [c for c in history.columns if c != "src_id"]
    last = current_rows(history).groupBy("src_id").agg(F.max_by(F.struct(*rest), F.struct(*ORDER)).alias("_row"))
    return last.select("src_id", *[F.col("_row")[c].alias(c) for c in rest])


def campaign_results(leads: DataFrame, sales: DataFrame) -> DataFrame:
    """Leads, buyers, sales and money for each lead source and campaign.

    Sales are summed per lead before they meet the leads.  '' counts as NULL,
    and NULL is a source or campaign of its own."""
    blank = lambda name: F.nullif(F.col(name), F.lit("")).alias(name)
    money = lambda name: F.when(~F.isnan(name), F.col(name))
    variance = money("actual_value") - money("expected_value")
    per_lead = latest_current(sales.select("src_id", "lead_id", "actual_value", "expected_value", "is_current", *ORDER)).groupBy("lead_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(money("actual_value")).alias("total"), F.sum(variance).alias("variance"), F.count(variance).alias("compared"))
    kept = latest_current(leads.select("src_id", "lead_source", "campaign", "is_current", *ORDER)).select("src_id", blank("lead_source"), blank("campaign"))
    return kept.join(per_lead, F.col("src_id") == F.col("lead_id"), "left").groupBy("lead_source", "campaign").agg(
        F.count(F.lit(1)).alias("leads"), F.count("n").alias("buyers"), F.coalesce(F.sum("n"), F.lit(0)).alias("sales_count"),
        F.sum("total").alias("total_actual_value"), (F.sum("variance") / F.nullif(F.sum("compared"), F.lit(0))).alias("avg_variance_value"))


def status_flow(leads: DataFrame, share: int | None = None) -> DataFrame:
    """How often and how long leads stayed in each status, by the status that followed.

    Successive versions with one status are one stay, which lasts until the
    next begins.  Last stays have no next status and no length.
    """
    rows, _ = last_of_each_start(leads.select("src_id", *ORDER, "status_name"), share)
    status = F.struct("status_name")
    stays = rows.neighbour("_before", status).where(~status.eqNullSafe(F.col("_before"))).checkpoint()
    following = F.struct(F.col("status_name").alias("status"), F.col("effective_start_date").alias("start"))
    followed = stays.neighbour("_next", following, after=True).rows
    days = F.timestamp_diff("MICROSECOND", F.col("effective_start_date"), F.col("_next.start")) / F.lit(86_400_000_000)
    return followed.groupBy("status_name", F.col("_next.status").alias("next_status"), F.col("_next").isNull().alias("last")).agg(
        F.count(F.lit(1)).alias("stays"), F.avg(days).alias("avg_days"), F.median(days).alias("median_days")).drop("last")


# DuckDB statements of the same results, for the tests.
SALES_LEAD_AT_RESERVATION_SQL = """
SELECT s.id, s.src_id AS sale_id, s.lead_id, s.date_of_reservation, s.actual_value,
       l.version_id AS lead_version_id, l.status_name, l.lead_source, l.campaign
FROM sale_history s LEFT JOIN lead_history l
  ON l.src_id = s.lead_id AND l.effective_start_date <= s.date_of_reservation
 AND (l.effective_end_date IS NULL OR l.effective_end_date > s.date_of_reservation)
WHERE s.is_current
QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY l.effective_start_date DESC NULLS LAST, l.version_id DESC, l.id DESC) = 1
"""

_REPAIRED = """
SELECT '{t}' AS table_name, id, src_id, effective_start_date,
       lead(effective_start_date) OVER w AS effective_end_date,
       lead(effective_start_date) OVER w IS NULL AS is_current, row_number() OVER w AS version_id
FROM (SELECT * FROM {t} QUALIFY row_number() OVER (PARTITION BY src_id, effective_start_date ORDER BY version_id DESC, id DESC) = 1)
WINDOW w AS (PARTITION BY src_id ORDER BY effective_start_date)
"""
REPAIRED_HISTORIES_SQL = " UNION ALL ".join(f"SELECT * FROM ({_REPAIRED.format(t=t)})" for t in ("lead_history", "sale_history"))

_DELETED = """
SELECT '{t}_history' AS table_name, k.src_id, e.last_load_date, h.src_id IS NOT NULL AS in_history
FROM (SELECT src_id FROM {t}_history WHERE is_current UNION SELECT id FROM {t}_landing WHERE id IS NOT NULL) k
LEFT JOIN (SELECT id, max(load_date) AS last_load_date FROM {t}_landing GROUP BY id) e ON e.id = k.src_id
LEFT JOIN (SELECT DISTINCT src_id FROM {t}_history WHERE is_current) h ON h.src_id = k.src_id
WHERE e.last_load_date IS NULL OR e.last_load_date < (SELECT max(load_date) FROM {t}_landing)
"""
SOURCE_DELETES_SQL = " UNION ALL ".join(f"SELECT * FROM ({_DELETED.format(t=t)})" for t in ("lead", "sale"))

STATUS_FLOW_SQL = """
WITH v AS (SELECT * FROM lead_history
           QUALIFY row_number() OVER (PARTITION BY src_id, effective_start_date ORDER BY version_id DESC, id DESC) = 1),
c AS (SELECT *, lag(status_name) OVER w AS before, row_number() OVER w AS n FROM v WINDOW w AS (PARTITION BY src_id ORDER BY effective_start_date)),
s AS (SELECT status_name, effective_start_date AS a, lead(status_name) OVER w AS next_status, lead(effective_start_date) OVER w AS b
      FROM c WHERE n = 1 OR status_name IS DISTINCT FROM before WINDOW w AS (PARTITION BY src_id ORDER BY effective_start_date))
SELECT status_name, next_status, count(*) AS stays, avg((epoch_us(b) - epoch_us(a)) / 86400e6) AS avg_days,
       median((epoch_us(b) - epoch_us(a)) / 86400e6) AS median_days
FROM s GROUP BY ALL
"""

_ONE_CURRENT = "SELECT * FROM {t} WHERE is_current QUALIFY row_number() OVER (PARTITION BY src_id ORDER BY effective_start_date DESC, version_id DESC, id DESC) = 1"
CAMPAIGN_RESULTS_SQL = f"""
WITH l AS ({_ONE_CURRENT.format(t="lead_history")}),
s AS (SELECT lead_id, CASE WHEN NOT isnan(actual_value) THEN actual_value END AS a, CASE WHEN NOT isnan(expected_value) THEN expected_value END AS e
      FROM ({_ONE_CURRENT.format(t="sale_history")}))
SELECT nullif(lead_source, '') AS lead_source, nullif(campaign, '') AS campaign, count(DISTINCT l.src_id) AS leads, count(DISTINCT s.lead_id) AS buyers,
       count(s.lead_id) AS sales_count, sum(a) AS total_actual_value, avg(a - e) AS avg_variance_value
FROM l LEFT JOIN s ON s.lead_id = l.src_id GROUP BY 1, 2
"""
