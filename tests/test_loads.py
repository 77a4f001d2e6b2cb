"""Daily loads, reruns, cached correction and streaming over the small tables."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from sample_tables import data_dir
from dimforge.functions.parse import integral_to_long
from dimforge.operators import correction as C
from dimforge.plans import jobs
from dimforge.plans import loads as L
from dimforge.session import new_work_path
from dimforge.sources.store import CorrectionCache
from dimforge.streaming.landing_stream import announce, stream_load
from dimforge.tables import LEADS, SALES, read_table

KEY = ["src_id", "version_id", "effective_start_date"]


def rows(df):
    return sorted((tuple(r) for r in df.select(*df.columns).collect()), key=repr)


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.001")


def check_history(h):
    ids = [r[0] for r in h.select("id").collect()]
    assert len(ids) == len(set(ids))
    assert h.groupBy(*KEY).count().where("count > 1").count() == 0


def test_sales_daily_load_rerun_and_reload(spark, tables):
    landing = read_table(spark, tables, "sale_landing")
    d = jobs.first_load_date(landing)
    once = jobs.history_store(spark, tables, SALES)
    clean = L.daily_load(spark, landing, once, SALES, d)
    check_history(clean)
    stopped = jobs.history_store(spark, tables, SALES)
    with pytest.raises(jobs.StopRun):
        L.daily_load(spark, landing, stopped, SALES, d, on_step=jobs._stop_at("merged"))
    assert rows(stopped.read()) == rows(read_table(spark, tables, "sale_history").select(*clean.columns))
    resumed = L.daily_load(spark, landing, stopped, SALES, d)
    strip = [c for c in clean.columns if c != "id"]
    assert rows(resumed.select(*strip)) == rows(clean.select(*strip))
    again = L.daily_load(spark, landing, stopped, SALES, d)
    assert rows(again) == rows(resumed)


def test_new_ids_are_dense_above_the_old_maximum(spark, tables):
    history = read_table(spark, tables, "sale_history")
    top = history.agg(F.max("id")).collect()[0][0]
    h = jobs.run_sales_daily_load(spark, tables)
    new_ids = sorted(r[0] for r in h.where(F.col("id") > top).select("id").collect())
    assert new_ids == list(range(top + 1, top + 1 + len(new_ids)))


def test_quarantined_rows_are_not_loaded(spark, tables):
    h = jobs.run_leads_daily_load(spark, tables)
    q = jobs.run_load_quarantine(spark, tables).where(F.col("table_name") == "lead_landing")
    first = jobs.first_load_date(read_table(spark, tables, "lead_landing"))
    bad_ids = {r[0] for r in q.where(F.col("load_date") == F.lit(first)).select("id").collect() if r[0] is not None}
    new_keys = {r[0] for r in h.where(F.col("effective_start_date") == F.lit(L.midnight(first))).select("src_id").collect()}
    clean_ids = {r[0] for r in jobs.run_clean_leads(spark, tables).where(F.col("load_date") == F.lit(first))
                 .where(" AND ".join(f"{c} IS NOT NULL" for c in LEADS.quarantine)).select("id").collect()}
    assert new_keys <= clean_ids
    assert not (new_keys & (bad_ids - clean_ids))


def test_second_cached_correction_makes_no_calls(spark, tables):
    df = spark.createDataFrame(
        [("x",), ("y",), ("y",), ("",), (None,), ("z",)], "best_time_to_call string"
    )
    base = spark.createDataFrame([("x", "X!", 1), ("z", None, 2)], "best_time_to_call string, correction_best_time_to_call string, entry_no bigint")
    cache = CorrectionCache(spark, new_work_path(spark, "cache_test"), base)
    out = C.correct_with_cache(df, "best_time_to_call", C.upper_case_corrector, cache, out="corrected")
    assert sorted(out.collect(), key=lambda r: str(r)) == sorted(
        [("x", "X!"), ("y", "Y"), ("y", "Y"), ("", ""), (None, None), ("z", "Z")], key=str)
    size = cache.read().count()
    assert size == 4
    C.correct_with_cache(df, "best_time_to_call", C.upper_case_corrector, cache, out="corrected").collect()
    assert cache.read().count() == size


def test_stream_with_many_files_and_a_restart_matches_backfill(spark, tables):
    landing = read_table(spark, tables, "sale_landing")
    backfilled = L.backfill(spark, landing, jobs.history_store(spark, tables, SALES), SALES)
    folder, complete, progress = (new_work_path(spark, x) for x in ("arrivals", "complete", "progress"))
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in landing.schema.fields)
    store = jobs.history_store(spark, tables, SALES)
    dates = L.load_dates(landing)
    for part in (dates[:1], dates[1:]):
        rows_now = landing.where(F.col("load_date").isin(part))
        rows_now.repartition(3).write.mode("append").parquet(folder)
        announce(rows_now, complete)
        streamed = stream_load(spark, folder, ddl, complete, store, SALES, progress)
    strip = [c for c in backfilled.columns if c != "id"]
    assert rows(streamed.select(*strip)) == rows(backfilled.select(*strip))
    landing.where(F.col("load_date") == F.lit(dates[0])).limit(1).write.mode("append").parquet(folder)
    announce(landing.where(F.col("load_date") == F.lit(dates[0])), complete)
    with pytest.raises(StreamingQueryException, match="rows were loaded"):
        stream_load(spark, folder, ddl, complete, store, SALES, progress)


def test_two_daily_loads_in_one_place_equal_their_backfill(spark, tables):
    landing = read_table(spark, tables, "sale_landing")
    dates = L.load_dates(landing)[:2]
    backfilled = L.backfill(spark, landing.where(F.col("load_date").isin(dates)), jobs.history_store(spark, tables, SALES), SALES)
    root = new_work_path(spark, "daily")
    for d in dates:
        history = jobs.run_sales_daily_load(spark, tables, d, root=root)
    strip = [c for c in backfilled.columns if c != "id"]
    assert rows(history.select(*strip)) == rows(backfilled.select(*strip))


def test_one_failed_load_leaves_the_other_written(spark, tables, monkeypatch):
    done = []

    def fail(*args):
        raise ValueError("no leads today")

    monkeypatch.setattr(jobs, "run_leads_daily_load", fail)
    monkeypatch.setattr(jobs, "run_sales_daily_load", lambda *args: done.append("sales"))
    with pytest.raises(ExceptionGroup):
        jobs.run_nightly_run(spark, tables)
    assert done == ["sales"]


def test_whole_numbers_up_to_the_bigint_limit_are_kept(spark):
    df = spark.createDataFrame([(9.21e18,), (2.0**63,), (-(2.0**63),), (1.5,), (float("nan"),), (None,)], "x double")
    assert [r[0] for r in df.select(integral_to_long("x")).collect()] == [9210000000000000000, None, -(2**63), None, None, None]


def test_a_correction_cleans_only_extracts_that_changed(spark, tables, monkeypatch):
    landing, store = read_table(spark, tables, "sale_landing"), jobs.history_store(spark, tables, SALES)
    right = L.backfill(spark, landing, store, SALES).drop("id")
    expected, second = rows(right), L.load_dates(landing)[1]
    cleaned, clean = [], L.clean_table
    monkeypatch.setattr(L, "clean_table", lambda batch, spec: cleaned.append(spec.name) or clean(batch, spec))
    assert rows(L.correct_load(spark, landing, store, SALES, second).drop("id")) == expected
    assert len(cleaned) == 1
    # The history was replaced, so that the stored rows of later loads may be wrong ones.
    assert store.latest_rows(L.load_dates(landing)[2]) is None
