"""Histories mended, compared and looked up, on small rows worked out by hand and against DuckDB."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dimforge.operators import histories as H
from dimforge.operators.scd2 import history_integrity
from dimforge.plans import jobs
from dimforge.session import new_work_path
from dimforge.sources import files as FS
from dimforge.tables import SALES, TableSpec, history_ddl, read_table
from oracle import assert_same, duckdb_result
from sample_tables import data_dir

TANKS = TableSpec(
    name="tank", attributes=["liquid", "level"],
    history_types={"id": "bigint", "src_id": "bigint", "liquid": "string", "level": "double", "effective_start_date": "timestamp_ntz",
                   "effective_end_date": "timestamp_ntz", "is_current": "boolean", "version_id": "bigint"},
)
D = [dt.datetime(2024, 1, d) for d in range(1, 29)]


def tanks(spark, rows):
    return spark.createDataFrame(rows, history_ddl(TANKS))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_a_broken_history_is_mended_once(spark):
    broken = tanks(spark, [
        (1, 1, "oil", 1.0, D[0], None, True, 1), (2, 1, "wax", 1.0, D[4], None, True, 1), (3, 1, "tar", 1.0, D[4], D[5], False, 2),
        (4, 2, "oil", 1.0, D[0], D[2], False, 3), (5, 2, "oil", 1.0, D[6], D[1], False, 3), (6, 3, "oil", 1.0, D[0], None, True, 1)])
    mended, aside = H.repair_history(broken)
    assert rows(mended) == [
        (1, 1, "oil", 1.0, D[0], D[4], False, 1), (3, 1, "tar", 1.0, D[4], None, True, 2),
        (4, 2, "oil", 1.0, D[0], D[6], False, 1), (5, 2, "oil", 1.0, D[6], None, True, 2), (6, 3, "oil", 1.0, D[0], None, True, 1)]
    assert [r.id for r in aside.collect()] == [2]
    assert {r.violations for r in history_integrity(mended, "t").collect()} == {0}
    again, none = H.repair_history(mended, share=1)
    assert rows(again) == rows(mended) and none.count() == 0


def test_only_attributes_that_differ_are_logged(spark):
    history = tanks(spark, [
        (1, 1, "", float("nan"), D[0], D[1], False, 1), (2, 1, None, None, D[1], D[2], False, 2), (3, 1, "Oil", 2.0, D[2], D[3], False, 3),
        (4, 1, "oil", 2.0, D[3], D[4], False, 4), (5, 1, "oil", None, D[4], None, True, 5), (6, 2, "wax", 1.0, D[0], None, True, 1)])
    log = H.attribute_changes(history, TANKS, "t")
    assert rows(log.select("id", "column_name", "version_id", "old_value", "new_value")) == [
        (3, "level", 3, None, "2.0"), (3, "liquid", 3, None, "Oil"), (4, "liquid", 4, "Oil", "oil"), (5, "level", 5, "2.0", None)]


def test_the_version_valid_at_an_instant_among_very_many(spark):
    # Key 1 has 2,000 versions an hour long, one that spans them all and one that ends before it starts.
    hours = [D[0] + dt.timedelta(hours=h) for h in range(2001)]
    versions = [(h, 1, str(h), 0.0, hours[h], hours[h + 1], False, h + 1) for h in range(2000)]
    versions += [(5000, 1, "all", 0.0, hours[0], None, True, 0), (5001, 1, "never", 0.0, hours[50], hours[40], False, 9), (5002, 2, "open", 0.0, D[3], None, False, 1)]
    asked = [(0, 1, hours[0]), (1, 1, hours[777]), (2, 1, hours[1999] + dt.timedelta(minutes=59)), (3, 1, hours[2000]), (4, 1, D[0] - dt.timedelta(1)),
             (5, 2, D[3]), (6, 2, D[2]), (7, 3, D[3]), (8, None, D[3]), (9, 1, None), (10, 1, D[0] + dt.timedelta(days=900))]
    found = H.valid_version(spark.createDataFrame(asked, "n int, k long, t timestamp_ntz"), "k", "t", "n", tanks(spark, versions), ["liquid"])
    assert dict(found.select("n", "_valid.liquid").collect()) == {
        0: "0", 1: "777", 2: "1999", 3: "all", 4: None, 5: "open", 6: None, 7: None, 8: None, 9: None, 10: "all"}


@pytest.mark.parametrize("job, sql", [
    (jobs.run_repair_histories, H.REPAIRED_HISTORIES_SQL), (jobs.run_sales_lead_at_reservation, H.SALES_LEAD_AT_RESERVATION_SQL),
    (jobs.run_source_deletes, H.SOURCE_DELETES_SQL), (jobs.run_status_flow, H.STATUS_FLOW_SQL),
    (jobs.run_campaign_results, H.CAMPAIGN_RESULTS_SQL)])
def test_jobs_match_their_statement(spark, job, sql):
    expected = duckdb_result(data_dir("sf0.001"), sql)
    assert len(expected)
    assert_same(job(spark, data_dir("sf0.001")).select(*expected.columns), expected)


def test_keys_missing_from_the_newest_extract(spark):
    day = [dt.date(2026, 1, d) for d in (6, 7)]
    landing = spark.createDataFrame([(1, day[0]), (1, day[1]), (2, day[0]), (2, day[0]), (None, day[0])], "id long, load_date date")
    held = tanks(spark, [(1, 2, "", 0.0, D[0], None, True, 1), (2, 3, "", 0.0, D[0], None, True, 1), (3, 4, "", 0.0, D[0], D[1], False, 1)])
    assert rows(H.source_deletes(landing, held, "t")) == [("t", 2, day[0], True), ("t", 3, None, True)]
    assert rows(H.source_deletes(landing.where("false"), held, "t")) == [("t", 2, None, True), ("t", 3, None, True)]


def test_a_refreshed_table_holds_only_the_newest_export(spark):
    location, name = new_work_path(spark, "sheet"), "refreshed_sheet"
    first = spark.createDataFrame([(1, "old", 1.0)], "a int, `b c` string, x double")
    newest = spark.createDataFrame([(2, "", float("nan")), (2, "", float("nan")), (3, " \t", None)], first.schema)
    for export in (first, newest, newest):
        FS.full_refresh(export, name, location)
    assert rows(spark.table(name)) == [(2, "", None), (2, "", None), (3, " \t", None)]
    FS.full_refresh(newest.select("a").limit(1), name, location)
    assert rows(spark.table(name)) == [(2,)]


def test_the_last_extract_is_read_by_name(spark):
    landing = read_table(spark, data_dir("sf0.001"), "lead_landing")
    last = landing.where(F.col("load_date") == landing.agg(F.max("load_date")).first()[0])
    got = jobs.run_full_refresh(spark, data_dir("sf0.001"))
    assert got.schema == landing.schema and rows(got.drop("merged")) == rows(last.replace(float("nan"), None).drop("merged"))


def test_quarantine_and_counts_of_committed_loads_only(spark):
    tables = data_dir("sf0.001")
    report = jobs.run_nightly_load_report(spark, tables)
    landing = [read_table(spark, tables, f"{n}_landing").groupBy("load_date").count().withColumn("t", F.lit(f"{n}_landing")) for n in ("lead", "sale")]
    assert rows(report.select("table_name", "load_date", "rows_read")) == rows(landing[0].unionByName(landing[1]).select("t", "load_date", "count"))
    assert report.where("rows_read <> repeats_dropped + quarantined + superseded + new_keys + changed_keys + unchanged_keys + several_current").count() == 0

    store = jobs.history_store(spark, tables, SALES)
    sales = read_table(spark, tables, "sale_landing")
    first = jobs.first_load_date(sales)
    stop = jobs._stop_at("checked")
    with pytest.raises(jobs.StopRun):
        jobs.L.daily_load(spark, sales, store, SALES, first, on_step=stop)
    columns = "id bigint, load_date date, seq bigint, reason string"
    assert store.quarantine(columns).count() == 0
    for _ in range(2):
        jobs.L.daily_load(spark, sales, store, SALES, first)
    expected = jobs.run_load_quarantine(spark, tables).where((F.col("table_name") == "sale_landing") & (F.col("load_date") == F.lit(first)))
    found = store.quarantine(columns)
    assert rows(found.select("load_date", "seq", "id", "reason")) == rows(expected.select("load_date", "seq", "id", "reason"))
    assert found.select("run").distinct().count() == min(1, expected.count())
