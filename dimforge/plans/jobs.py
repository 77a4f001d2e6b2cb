"""Runnable jobs over a folder of tables.

Each ``run_*`` function takes a session and the folder holding the Parquet
tables (``lead_landing``, ``sale_landing``, ``lead_history``,
``sale_history``, ``call_time_cache``, ``workbook_rows``) and returns the
job's result as a DataFrame.  Jobs that write (loads, cache appends,
exports) write under a fresh folder inside the session's shared work folder
(``spark.checkpoint.dir``) and return what they read back.  Parameters that
a caller would normally pass (the batch date, an instant, a corrector) have
documented defaults derived from the data.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.functions import parse as P
from dimforge.functions import text as T
from dimforge.operators import constraints as K
from dimforge.operators import correction as C
from dimforge.operators import dedup as D
from dimforge.operators import histories as H
from dimforge.operators import keys as KEYS
from dimforge.operators import profile as PR
from dimforge.operators import reports as R
from dimforge.operators import scd2 as S
from dimforge.operators import workbook as WB
from dimforge.operators.changes import classify_changes, current_rows, exclude_unchanged
from dimforge.plans import loads as L
from dimforge.plans.cleaning import clean_table, clean_text_columns, spread
from dimforge.session import lasting_work_path, new_work_path
from dimforge.sources import files as FS
from dimforge.sources.store import CorrectionCache, HistoryStore
from dimforge.tables import LEADS, SALES, TableSpec, history_ddl, read_table

LOG = logging.getLogger(__name__)

# Instant of the point-in-time lead view when none is given.
DEFAULT_AS_OF_INSTANT = "2025-07-01 00:00:00"
# Preview length of head_rows and tail length of tail_non_null.
HEAD_ROWS = 500
TAIL_ROWS = 20
# Workbook headers of the flag columns, and the lead columns they feed.
WORKBOOK_FLAG_HEADERS = [
    ("Buyer", "buyer"), ("Seller", "seller"), ("Commercial", "commercial"),
    ("Merged", "merged"), ("Do Not Call", "do_not_call"),
]


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def first_load_date(landing: DataFrame) -> _dt.date:
    """The earliest batch date (one aggregated value)."""
    return landing.agg(F.min("load_date")).collect()[0][0]


def _batch(spark, tables_dir, spec: TableSpec, load_date=None) -> tuple[DataFrame, _dt.date]:
    landing = _t(spark, tables_dir, f"{spec.name}_landing")
    d = load_date or first_load_date(landing)
    return landing.where(F.col("load_date") == F.lit(d)), d


def _cleaned_latest(spark, tables_dir, spec, load_date=None):
    batch, d = _batch(spark, tables_dir, spec, load_date)
    cleaned = clean_table(batch, spec)
    latest = D.latest_per_key(cleaned.select(*spec.columns, spec.order_by), spec.key, spec.order_by)
    return latest, d


def _per_column_values(sources: list[tuple[DataFrame, str, str]]) -> DataFrame:
    """Distinct ``(column_name, raw_value)`` over several columns, NULL kept."""
    out = None
    for df, column, label in sources:
        part = df.select(F.lit(label).alias("column_name"), F.col(column).cast("string").alias("raw_value")).distinct()
        out = part if out is None else out.unionByName(part)
    return out.distinct()


def _text_sources(spark, tables_dir) -> list:
    return [
        (_t(spark, tables_dir, "lead_landing"), "location", "location"),
        (_t(spark, tables_dir, "sale_landing"), "unit_location", "unit_location"),
    ]


def _lead_columns(spark, tables_dir, columns) -> list:
    leads = _t(spark, tables_dir, "lead_landing")
    return [(leads, c, c) for c in columns]


def _apply(values: DataFrame, fn, out: str = "result") -> DataFrame:
    return values.select("column_name", "raw_value", fn(F.col("raw_value")).alias(out))


# ---- cleaning -------------------------------------------------------------

def run_clean_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lead landing table cleaned and typed, exact repeats dropped."""
    return clean_table(_t(spark, tables_dir, "lead_landing"), LEADS)


def run_clean_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sale landing table cleaned and typed, exact repeats dropped."""
    return clean_table(_t(spark, tables_dir, "sale_landing"), SALES)


def run_normalize_text(spark, tables_dir):
    """Distinct category values of the lead table and their normalised text."""
    cols = ["status_name", "method_of_contact", "lead_source", "campaign", "lead_type"]
    return _apply(_per_column_values(_lead_columns(spark, tables_dir, cols)), T.normalize_text)


def run_expand_abbreviations(spark, tables_dir):
    """Distinct location and campaign values with abbreviations expanded."""
    return _apply(_per_column_values(_lead_columns(spark, tables_dir, ["location", "campaign"])), T.expand_abbreviations)


def run_title_case(spark, tables_dir):
    """Distinct location, campaign and call-time values in title case."""
    cols = ["location", "campaign", "best_time_to_call"]
    return _apply(_per_column_values(_lead_columns(spark, tables_dir, cols)), T.title_case)


def run_strip_escaped_controls(spark, tables_dir):
    """Distinct location values with textual control escapes removed."""
    return _apply(_per_column_values(_text_sources(spark, tables_dir)), T.strip_escaped_controls)


def run_decode_percent(spark, tables_dir):
    """Distinct location values with percent-encoded Arabic decoded."""
    return _apply(_per_column_values(_text_sources(spark, tables_dir)), T.decode_percent)


def run_repair_mojibake(spark, tables_dir):
    """Distinct location values with Arabic mojibake repaired."""
    return _apply(_per_column_values(_text_sources(spark, tables_dir)), T.repair_mojibake)


def run_strip_controls(spark, tables_dir):
    """Distinct location values with control characters deleted."""
    return _apply(_per_column_values(_text_sources(spark, tables_dir)), T.strip_controls)


def run_repair_text(spark, tables_dir):
    """Distinct location values after the full text repair."""
    values = _per_column_values(_text_sources(spark, tables_dir))
    steps = [T.strip_escaped_controls, T.decode_percent, T.repair_mojibake, T.strip_controls]
    out = values.withColumn("result", F.col("raw_value"))
    for step in steps:
        out = out.withColumn("result", step(F.col("result")))
    return out


def run_parse_dates(spark, tables_dir):
    """Distinct raw values of every date column and their parsed timestamp."""
    leads = _lead_columns(spark, tables_dir, LEADS.dates)
    sales = _t(spark, tables_dir, "sale_landing")
    values = _per_column_values(leads + [(sales, c, c) for c in SALES.dates])
    return _apply(values, P.parse_dates, "parsed")


def run_parse_booleans(spark, tables_dir):
    """Distinct flag values of the lead table (as decimal text) and of the
    workbook flag columns, and their parsed boolean."""
    leads = _lead_columns(spark, tables_dir, LEADS.booleans)
    values = _per_column_values(leads)
    rows = _t(spark, tables_dir, "workbook_rows")
    names = WB.normalize_headers(rows).select("file_name", "position", "raw_name")
    cells = WB.data_cells(rows).join(names, ["file_name", "position"])
    mapping = F.create_map(*[x for h, c in WORKBOOK_FLAG_HEADERS for x in (F.lit(h), F.lit(c))])
    wb = cells.where(F.col("raw_name").isin([h for h, _ in WORKBOOK_FLAG_HEADERS])).select(
        F.element_at(mapping, F.col("raw_name")).alias("column_name"), F.col("cell").alias("raw_value")
    )
    return _apply(values.unionByName(wb).distinct(), P.parse_booleans, "parsed")


def run_unparsed_values(spark, tables_dir):
    """Raw date values of the lead table that fail to parse, with row counts."""
    leads = _t(spark, tables_dir, "lead_landing")
    stacked = leads.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in LEADS.dates])).alias("s")
    ).select("s.*")
    counts = stacked.where(F.col("raw_value").isNotNull()).groupBy("column_name", "raw_value").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return counts.where(P.parse_dates(F.col("raw_value")).isNull())


# ---- history operators ----------------------------------------------------

def run_scd2_merge(spark, tables_dir, load_date=None, as_of=None):
    """Full lead history after merging the earliest batch (pure merge)."""
    latest, d = _cleaned_latest(spark, tables_dir, LEADS, load_date)
    return S.scd2_merge(_t(spark, tables_dir, "lead_history"), latest, LEADS, as_of or L.midnight(d))


def run_scd2_expire(spark, tables_dir, load_date=None, as_of=None):
    """Current lead rows the earliest batch closes."""
    latest, d = _cleaned_latest(spark, tables_dir, LEADS, load_date)
    return S.scd2_expire(_t(spark, tables_dir, "lead_history"), latest, LEADS, as_of or L.midnight(d))


def run_scd2_new_versions(spark, tables_dir, load_date=None, as_of=None):
    """New lead versions the earliest batch inserts."""
    latest, d = _cleaned_latest(spark, tables_dir, LEADS, load_date)
    return S.scd2_new_versions(_t(spark, tables_dir, "lead_history"), latest, LEADS, as_of or L.midnight(d))


def run_classify_changes(spark, tables_dir, load_date=None):
    """Each key of the earliest lead batch labelled new, changed or unchanged."""
    latest, _ = _cleaned_latest(spark, tables_dir, LEADS, load_date)
    return classify_changes(latest, current_rows(_t(spark, tables_dir, "lead_history")), LEADS)


def run_exclude_unchanged(spark, tables_dir, load_date=None):
    """Rows of the earliest cleaned lead batch that differ from the current history."""
    batch, _ = _batch(spark, tables_dir, LEADS, load_date)
    cleaned = clean_table(batch, LEADS)
    return exclude_unchanged(cleaned, current_rows(_t(spark, tables_dir, "lead_history")), LEADS)


def run_drop_exact_duplicates(spark, tables_dir):
    """Lead landing rows with exact repeats removed: ``id, load_date, seq``.

    The result is written, and how many rows were removed is logged."""
    report = D.DedupReport(_t(spark, tables_dir, "lead_landing"))
    path = new_work_path(spark, "lead_landing_distinct")
    report.result.select("id", "load_date", "seq").write.parquet(path)
    LOG.info("lead_landing: %d exact repeats removed", report.removed)
    return spark.read.parquet(path)


def run_latest_per_key(spark, tables_dir):
    """The last row per lead key within each batch: ``id, load_date, seq``."""
    df = _t(spark, tables_dir, "lead_landing").select("id", "load_date", "seq")
    return D.latest_per_key(df, "id", "seq", within=["load_date"])


def run_next_surrogate_key(spark, tables_dir):
    """Next free surrogate id of each history table."""
    parts = [
        KEYS.next_surrogate_key(_t(spark, tables_dir, name)).select(F.lit(name).alias("table_name"), "next_id")
        for name in ("lead_history", "sale_history")
    ]
    return parts[0].unionByName(parts[1])


def run_allocate_keys(spark, tables_dir, start: int = 1):
    """Smallest unused surrogate ids for lead keys not yet in the history."""
    history = _t(spark, tables_dir, "lead_history")
    keys = _t(spark, tables_dir, "lead_landing").select(F.col("id").alias("src_id")).where("src_id is not null").distinct()
    fresh = keys.join(history.select("src_id").distinct(), "src_id", "left_anti")
    return KEYS.allocate_keys(fresh, history.select("id"), start=start)


def run_rekey(spark, tables_dir):
    """The earliest sale batch renumbered: ``id`` by row order, key as ``src_id``."""
    batch, _ = _batch(spark, tables_dir, SALES)
    return KEYS.rekey(batch.select("id", "load_date", "seq")).select("id", "src_id", "load_date", "seq")


def run_scd2_replay(spark, tables_dir):
    """The whole lead landing table replayed as a change log into a fresh history."""
    cleaned = clean_table(_t(spark, tables_dir, "lead_landing"), LEADS)
    return S.scd2_replay(cleaned, LEADS)


def run_sales_replay(spark, tables_dir):
    """The whole sale landing table replayed as a change log into a fresh history."""
    return S.scd2_replay(clean_table(_t(spark, tables_dir, "sale_landing"), SALES), SALES)


def run_sales_classify_changes(spark, tables_dir, load_date=None):
    """Each key of the earliest sale batch labelled new, changed or unchanged."""
    latest, _ = _cleaned_latest(spark, tables_dir, SALES, load_date)
    return classify_changes(latest, current_rows(_t(spark, tables_dir, "sale_history")), SALES)


def run_key_history(spark, tables_dir, key=None):
    """Every stored version of one lead (default: the smallest key with a
    third version)."""
    h = _t(spark, tables_dir, "lead_history")
    if key is None:
        key = h.where(F.col("version_id") == 3).agg(F.min("src_id")).collect()[0][0]
    return PR.key_history(h, key)


def run_leads_as_of(spark, tables_dir, t=DEFAULT_AS_OF_INSTANT):
    """The lead versions valid at one instant."""
    h = _t(spark, tables_dir, "lead_history")
    return S.rows_valid_at(h, t).select("src_id", "version_id", "status_name", "updated_at")


def run_history_integrity(spark, tables_dir):
    """Breaches of the history invariants in both history tables."""
    return S.history_integrity(_t(spark, tables_dir, "lead_history"), "lead_history").unionByName(
        S.history_integrity(_t(spark, tables_dir, "sale_history"), "sale_history")
    )


def run_repair_histories(spark, tables_dir):
    """Both histories mended and stored with the rows set aside; returns the mended validity columns."""
    root, out = new_work_path(spark, "repaired"), []
    for name in ("lead_history", "sale_history"):
        mended, aside = H.repair_history(_t(spark, tables_dir, name))
        mended.write.parquet(f"{root}/{name}")
        aside.write.parquet(f"{root}/{name}_set_aside")
        out.append(spark.read.parquet(f"{root}/{name}").select(
            F.lit(name).alias("table_name"), "id", "src_id", "effective_start_date", "effective_end_date", "is_current", "version_id"))
    return out[0].unionByName(out[1])


def run_attribute_changes(spark, tables_dir):
    """Every attribute that a new version changed, in both histories."""
    parts = [H.attribute_changes(_t(spark, tables_dir, f"{spec.name}_history"), spec, f"{spec.name}_history") for spec in (LEADS, SALES)]
    return parts[0].unionByName(parts[1])


def run_sales_lead_at_reservation(spark, tables_dir):
    """Current sales with their lead's state when the unit was reserved."""
    return H.sales_lead_at_reservation(_t(spark, tables_dir, "sale_history"), _t(spark, tables_dir, "lead_history"))


def run_source_deletes(spark, tables_dir):
    """Leads and sales that the newest extract no longer has."""
    parts = [H.source_deletes(_t(spark, tables_dir, f"{n}_landing"), _t(spark, tables_dir, f"{n}_history"), f"{n}_history") for n in ("lead", "sale")]
    return parts[0].unionByName(parts[1])


def run_campaign_results(spark, tables_dir):
    """What each lead source and campaign brought."""
    return H.campaign_results(_t(spark, tables_dir, "lead_history"), _t(spark, tables_dir, "sale_history"))


def run_status_flow(spark, tables_dir):
    """Stays of leads in each status and the status that follows."""
    return H.status_flow(_t(spark, tables_dir, "lead_history"))


def run_extract_snapshot(spark, tables_dir, only_current: bool = True):
    """The lead history, or only its current rows, as a load starts from it."""
    return FS.extract_snapshot(spark, f"{tables_dir.rstrip('/')}/lead_history.parquet", only_current)


# ---- reports --------------------------------------------------------------

def run_lead_sale_summary(spark, tables_dir):
    """The lead-to-sale summary over the stored histories."""
    return R.lead_sale_summary(_t(spark, tables_dir, "lead_history"), _t(spark, tables_dir, "sale_history"))


def run_summary_history(spark, tables_dir, t=DEFAULT_AS_OF_INSTANT):
    """The lead-to-sale summary as it was at one instant."""
    valid = [S.rows_valid_at(_t(spark, tables_dir, name), t).withColumn("is_current", F.lit(True)) for name in ("lead_history", "sale_history")]
    return R.lead_sale_summary(*valid)


def run_sales_metrics(spark, tables_dir):
    """Per lead, count and averages of its current sales."""
    return R.sales_metrics(_t(spark, tables_dir, "sale_history"))


def run_distinct_json_array(spark, tables_dir):
    """Per lead, distinct property types and sale ids of its current sales as JSON."""
    return R.sale_arrays(_t(spark, tables_dir, "sale_history"))


def run_leads_with_sales(spark, tables_dir):
    """Current leads left-joined to their current sales."""
    return R.leads_with_sales(_t(spark, tables_dir, "lead_history"), _t(spark, tables_dir, "sale_history"))


def run_unmatched_sales(spark, tables_dir):
    """Current sales the summary drops because their lead is not current."""
    return R.unmatched_sales(_t(spark, tables_dir, "lead_history"), _t(spark, tables_dir, "sale_history"))


def run_current_leads(spark, tables_dir):
    """The current-lead view."""
    return R.current_leads(_t(spark, tables_dir, "lead_history"))


def run_current_sales(spark, tables_dir):
    """The current-sale view."""
    return R.current_sales(_t(spark, tables_dir, "sale_history"))


def run_elapsed_days(spark, tables_dir):
    """Days from creation to last update of each current lead row."""
    h = current_rows(_t(spark, tables_dir, "lead_history"))
    return h.select("id", R.elapsed_days(F.col("created_at"), F.col("updated_at")).alias("days"))


# ---- profiling ------------------------------------------------------------

def run_distinct_values(spark, tables_dir):
    """Distinct raw status values of the lead table with their row counts."""
    return D.distinct_values(_t(spark, tables_dir, "lead_landing"), "status_name")


def run_duplicate_keys(spark, tables_dir):
    """Lead landing rows whose key repeats within its batch."""
    return D.duplicate_keys(_t(spark, tables_dir, "lead_landing")).select("load_date", "seq", "id", "copies")


def run_duplicate_rows(spark, tables_dir):
    """Lead landing rows identical to another apart from row position."""
    return D.duplicate_rows(_t(spark, tables_dir, "lead_landing")).select("load_date", "seq", "id", "copies")


def run_sort_rows(spark, tables_dir):
    """Lead landing rows by key, NULL keys last."""
    return PR.sort_rows(_t(spark, tables_dir, "lead_landing").select("id", "load_date", "seq"), "id", ["load_date", "seq"])


def run_head_rows(spark, tables_dir, n: int = HEAD_ROWS):
    """The first rows of the earliest lead batch in source order."""
    batch, _ = _batch(spark, tables_dir, LEADS)
    return PR.head_rows(batch.select("seq", "id", "location"), n, ["seq"])


def run_tail_non_null(spark, tables_dir, n: int = TAIL_ROWS):
    """The last non-NULL call-time values in source order."""
    df = _t(spark, tables_dir, "lead_landing").select("load_date", "seq", "best_time_to_call")
    return PR.tail_non_null(df, "best_time_to_call", n, ["load_date", "seq"])


def run_column_cardinality_approx(spark, tables_dir):
    """Approximate distinct and exact NULL counts of every lead landing column."""
    return PR.column_cardinality_approx(_t(spark, tables_dir, "lead_landing"))


def run_non_blank_rows(spark, tables_dir):
    """Lead landing rows with a non-blank call time."""
    df = _t(spark, tables_dir, "lead_landing").select("load_date", "seq", "best_time_to_call")
    return C.non_blank(df, "best_time_to_call")


# ---- schema ---------------------------------------------------------------

def run_normalize_for_load(spark, tables_dir):
    """Lead history prepared for a text-typed store."""
    h = _t(spark, tables_dir, "lead_history").select(
        "id", "created_at", "updated_at", "effective_start_date", "budget", "meeting_flag"
    )
    return K.normalize_for_load(h)


def run_cast_like(spark, tables_dir):
    """Lead landing ids cast to the history's integer type."""
    landing = _t(spark, tables_dir, "lead_landing")
    history = _t(spark, tables_dir, "lead_history")
    types = {f.name: f.dataType.simpleString() for f in history.schema.fields}
    cols = ["user_id", "area_id", "compound_id", "developer_id"]
    return K.cast_like(landing.select("load_date", "seq", *cols), types, cols)


def run_fill_nulls_by_type(spark, tables_dir):
    """Current lead rows with missing text filled with ''."""
    h = current_rows(_t(spark, tables_dir, "lead_history")).select(
        "id", "location", "campaign", "merged", "budget", "date_of_last_contact"
    )
    return K.fill_nulls_by_type(h, fill_str="")


def run_format_timestamps(spark, tables_dir):
    """Creation times rendered month-first and read back."""
    h = _t(spark, tables_dir, "lead_history").select("id", "created_at")
    out = K.format_timestamps(h, "created_at")
    return out.select("id", F.col("_text").alias("created_text"), F.col("_back").alias("created_back"))


def run_union_evolving(spark, tables_dir):
    """Lead history followed by the earliest cleaned batch, matched by name."""
    target = _t(spark, tables_dir, "lead_history")
    batch, _ = _batch(spark, tables_dir, LEADS)
    other = clean_table(batch, LEADS)
    return K.union_evolving(target, other).select("id", "src_id", "version_id", "load_date", "seq")


def run_check_constraints(spark, tables_dir):
    """Constraint breaches of the cleaned lead batches."""
    return K.check_constraints(run_clean_leads(spark, tables_dir), LEADS)


def run_load_quarantine(spark, tables_dir):
    """Landing rows the loads set aside, with the reason."""
    leads = K.load_quarantine(run_clean_leads(spark, tables_dir), LEADS, "lead_landing")
    sales = K.load_quarantine(run_clean_sales(spark, tables_dir), SALES, "sale_landing")
    found = leads.unionByName(sales)
    path = new_work_path(spark, "load_quarantine")
    found.write.partitionBy("load_date").parquet(path)
    return spark.read.schema(found.schema).parquet(path).select(found.columns)


# ---- workbooks ------------------------------------------------------------

def run_normalize_headers(spark, tables_dir):
    """Safe, unique column names of every exported workbook."""
    return WB.normalize_headers(_t(spark, tables_dir, "workbook_rows"))


def run_infer_column_types(spark, tables_dir):
    """Inferred type of every workbook column."""
    return WB.infer_column_types(_t(spark, tables_dir, "workbook_rows")).select(
        "file_name", "name", "inferred_type", "non_null"
    )


def run_detect_date_format(spark, tables_dir):
    """Best date format of every workbook column."""
    return WB.detect_date_format(_t(spark, tables_dir, "workbook_rows"))


def run_derive_table_schema(spark, tables_dir):
    """Derived schema of every workbook file."""
    return WB.derive_table_schema(_t(spark, tables_dir, "workbook_rows"))


def run_workbook_bootstrap(spark, tables_dir):
    """Typed landing tables replaced from the exported workbooks; returns one
    row per table with its location and size."""
    rows = _t(spark, tables_dir, "workbook_rows")
    return FS.bootstrap_workbooks(spark, rows, lasting_work_path(spark, "workbook_tables", tables_dir))


# ---- files ----------------------------------------------------------------

def run_stage_parquet(spark, tables_dir):
    """The sale landing table staged to Parquet and read back."""
    return FS.stage_parquet(_t(spark, tables_dir, "sale_landing"), new_work_path(spark, "staging") + "/sale_landing")


def run_full_refresh(spark, tables_dir, name: str = "lead_sheet"):
    """The named table replaced with each lead extract in turn, then read by its name."""
    landing = _t(spark, tables_dir, "lead_landing")
    location = new_work_path(spark, name)
    for d in L.load_dates(landing):
        FS.full_refresh(landing.where(F.col("load_date") == F.lit(d)), name, location)
    return spark.table(name)


def run_write_csv(spark, tables_dir):
    """The summary exported to CSV by overwrite, then appended, and read back."""
    summary = run_lead_sale_summary(spark, tables_dir).select("lead_id", "sales_count", "sales_ids")
    path = new_work_path(spark, "summary_csv")
    FS.write_csv(summary, path, mode="overwrite")
    FS.write_csv(summary, path, mode="append")
    return FS.read_csv(spark, path, {"lead_id": "bigint", "sales_count": "bigint", "sales_ids": "string"})


# ---- correction -----------------------------------------------------------

def _lead_cache(spark, tables_dir, root=None) -> CorrectionCache:
    return CorrectionCache(spark, root or new_work_path(spark, "call_time_cache"), _t(spark, tables_dir, "call_time_cache"))


def _cleaned_call_times(spark, tables_dir) -> DataFrame:
    leads = _t(spark, tables_dir, "lead_landing").select("load_date", "seq", "best_time_to_call")
    return clean_text_columns(spread(leads), ["best_time_to_call"])


def run_correct_with_cache(spark, tables_dir, corrector=C.upper_case_corrector, root=None):
    """Cleaned call times corrected through the cache; new answers appended.

    The cache lies at ``root``, by default one folder for these tables, so a
    second run finds the first one's answers."""
    df = _cleaned_call_times(spark, tables_dir)
    cache = _lead_cache(spark, tables_dir, root or lasting_work_path(spark, "correct_with_cache", tables_dir))
    return C.correct_with_cache(df, "best_time_to_call", corrector, cache, out="corrected").select(
        "load_date", "seq", "best_time_to_call", "corrected"
    )


def run_cache_misses(spark, tables_dir):
    """Distinct cleaned call times the cache cannot answer."""
    cache = _lead_cache(spark, tables_dir)
    return C.cache_misses(_cleaned_call_times(spark, tables_dir), "best_time_to_call", cache.winners(), cache.key, cache.value)


def run_lookup_replace(spark, tables_dir):
    """Raw call times replaced through the cache used as a dictionary."""
    cache = _lead_cache(spark, tables_dir)
    df = _t(spark, tables_dir, "lead_landing").select("load_date", "seq", "best_time_to_call")
    winners = cache.winners().where(F.col(cache.value).isNotNull())
    out = C.lookup_replace(df, "best_time_to_call", winners, cache.key, cache.value, out="value")
    return out.select("load_date", "seq", "value")


def run_map_distinct_batched(spark, tables_dir, fn=C.lower_trim_batch):
    """Locations with a batch function applied to their distinct values."""
    df = _t(spark, tables_dir, "lead_landing").select("load_date", "seq", "location")
    return C.map_distinct_batched(df, "location", fn)


def run_correct_with_model(spark, tables_dir, corrector=C.upper_case_corrector):
    """Cleaned call times corrected by the model, without a cache."""
    df = _cleaned_call_times(spark, tables_dir)
    return C.correct_with_model(df, "best_time_to_call", corrector).select(
        "load_date", "seq", "best_time_to_call", "corrected"
    )


def run_rebuild_cache(spark, tables_dir, corrector=C.upper_case_corrector):
    """Every cache key corrected again into a new cache."""
    cache = _t(spark, tables_dir, "call_time_cache")
    return C.rebuild_cache(cache, corrector, "best_time_to_call", "correction_best_time_to_call",
                           new_work_path(spark, "call_time_cache_rebuilt"))


# ---- loads ----------------------------------------------------------------

def history_store(spark, tables_dir, spec: TableSpec, root=None, empty: bool = False) -> HistoryStore:
    """A store over the stored history table, writing under a fresh folder."""
    base = None if empty else _t(spark, tables_dir, f"{spec.name}_history")
    return HistoryStore(spark, root or new_work_path(spark, f"{spec.name}_history"), history_ddl(spec), base)


def run_leads_daily_load(spark, tables_dir, load_date=None, corrector=C.upper_case_corrector, root=None):
    """One daily lead load (earliest batch by default) with cached correction.

    With ``root`` the history and the cache stay there, and the next date's load builds on them."""
    landing = _t(spark, tables_dir, "lead_landing")
    d = load_date or first_load_date(landing)
    store = history_store(spark, tables_dir, LEADS, root and f"{root}/lead_history")
    cache = _lead_cache(spark, tables_dir, root and f"{root}/call_time_cache")
    return L.daily_load(spark, landing, store, LEADS, d, corrector=corrector, cache=cache)


def run_sales_daily_load(spark, tables_dir, load_date=None, root=None):
    """One daily sale load (earliest batch by default); with ``root`` the history stays there for the next date."""
    landing = _t(spark, tables_dir, "sale_landing")
    d = load_date or first_load_date(landing)
    return L.daily_load(spark, landing, history_store(spark, tables_dir, SALES, root and f"{root}/sale_history"), SALES, d)


def run_leads_initial_load(spark, tables_dir, corrector=C.upper_case_corrector):
    """First lead load into an empty history."""
    landing = _t(spark, tables_dir, "lead_landing")
    store = history_store(spark, tables_dir, LEADS, empty=True)
    return L.initial_load(spark, landing, store, LEADS, corrector, _lead_cache(spark, tables_dir))


def run_sales_initial_load(spark, tables_dir):
    """First sale load into an empty history."""
    landing = _t(spark, tables_dir, "sale_landing")
    return L.initial_load(spark, landing, history_store(spark, tables_dir, SALES, empty=True), SALES)


class StopRun(Exception):
    """Raised by a step hook to stop a load part-way."""


def _stop_at(step_name: str):
    def hook(name: str) -> None:
        if name == step_name:
            raise StopRun(name)

    return hook


def _rerun(spark, tables_dir, spec, stop_step: str, corrector=None, cache=None):
    landing = _t(spark, tables_dir, f"{spec.name}_landing")
    d = first_load_date(landing)
    store = history_store(spark, tables_dir, spec)
    try:
        L.daily_load(spark, landing, store, spec, d, corrector=corrector, cache=cache, on_step=_stop_at(stop_step))
    except StopRun:
        pass
    L.daily_load(spark, landing, store, spec, d, corrector=corrector, cache=cache)
    return L.daily_load(spark, landing, store, spec, d, corrector=corrector, cache=cache)


def run_leads_load_rerun(spark, tables_dir, stop_step: str = "merged"):
    """A lead load stopped after ``stop_step``, run again, then once more;
    the result equals one clean run."""
    return _rerun(spark, tables_dir, LEADS, stop_step, C.upper_case_corrector, _lead_cache(spark, tables_dir))


def run_sales_load_rerun(spark, tables_dir, stop_step: str = "merged"):
    """A sale load stopped after ``stop_step``, run again, then once more."""
    return _rerun(spark, tables_dir, SALES, stop_step)


def run_leads_backfill(spark, tables_dir, corrector=C.upper_case_corrector):
    """Every lead batch applied in date order as daily loads."""
    landing = _t(spark, tables_dir, "lead_landing")
    return L.backfill(spark, landing, history_store(spark, tables_dir, LEADS), LEADS, corrector, _lead_cache(spark, tables_dir))


def run_sales_backfill(spark, tables_dir):
    """Every sale batch applied in date order as daily loads."""
    landing = _t(spark, tables_dir, "sale_landing")
    return L.backfill(spark, landing, history_store(spark, tables_dir, SALES), SALES)


def _nightly_loads(spark, tables_dir, corrector):
    """Every extract date loaded in turn, leads and sales, each run knowing only what earlier runs stored; returns both stores."""
    root = new_work_path(spark, "nightly")
    lead_dates, sale_dates = (L.load_dates(_t(spark, tables_dir, name)) for name in ("lead_landing", "sale_landing"))
    for d in sorted({*lead_dates, *sale_dates}):
        if d in lead_dates:
            run_leads_daily_load(spark, tables_dir, d, corrector, root)
        if d in sale_dates:
            run_sales_daily_load(spark, tables_dir, d, root)
    return [(spec, history_store(spark, tables_dir, spec, f"{root}/{spec.name}_history")) for spec in (LEADS, SALES)]


def run_nightly_load_report(spark, tables_dir, corrector=C.upper_case_corrector):
    """What each nightly load of leads and sales did with its rows."""
    reports = [store.load_report().select(F.lit(f"{spec.name}_landing").alias("table_name"), "*") for spec, store in _nightly_loads(spark, tables_dir, corrector)]
    return reports[0].unionByName(reports[1])


def run_quarantine_history(spark, tables_dir, corrector=C.upper_case_corrector):
    """What all nightly loads of leads and sales set aside, with the run and the reason."""
    columns = "id bigint, load_date date, seq bigint, reason string"
    parts = [store.quarantine(columns).select(F.lit(f"{spec.name}_landing").alias("table_name"), "load_date", "seq", "run", "id", "reason")
             for spec, store in _nightly_loads(spark, tables_dir, corrector)]
    return parts[0].unionByName(parts[1])


def run_table_shape(spark, tables_dir):
    """Row and column counts at each step of the earliest daily lead load."""
    landing = _t(spark, tables_dir, "lead_landing")
    d = first_load_date(landing)
    batch = landing.where(F.col("load_date") == F.lit(d))
    history = _t(spark, tables_dir, "lead_history")
    dedup = D.drop_exact_duplicates(batch)
    changed = exclude_unchanged(clean_table(batch, LEADS), current_rows(history), LEADS)
    after = run_leads_daily_load(spark, tables_dir, d)
    steps = [
        ("extract", batch), ("deduplicated", dedup), ("changed", changed),
        ("history_current", current_rows(history)), ("history_after", after),
    ]
    return PR.table_shape(spark, steps)


def run_nightly_run(spark, tables_dir, load_date=None):
    """Lead and sale loads of one date, then the summary over the new histories,
    published as a table.  If one load fails the other still runs; the summary
    is left out and the failures are raised."""
    leads = _t(spark, tables_dir, "lead_landing")
    d = load_date or first_load_date(leads)
    histories, failures = [], []
    for load in (run_leads_daily_load, run_sales_daily_load):
        try:
            histories.append(load(spark, tables_dir, d))
        except Exception as e:
            failures.append(e)
    if failures:
        raise ExceptionGroup(f"loads of {d} failed", failures)
    lead_h, sale_h = histories
    R.current_leads(lead_h).createOrReplaceTempView("current_leads")
    R.current_sales(sale_h).createOrReplaceTempView("current_sales")
    path = new_work_path(spark, "lead_sale_summary")
    R.lead_sale_summary(lead_h, sale_h).write.parquet(path)
    return spark.read.parquet(path)
