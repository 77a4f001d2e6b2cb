"""The history store: what loads write and read, how it grows and what it never shows."""

import datetime as dt

import pytest

from dimforge.operators.scd2 import merge_rows
from dimforge.plans.loads import daily_load
from dimforge.session import new_work_path
from dimforge.sources.store import HistoryStore
from dimforge.tables import TableSpec, history_ddl

TYPES = {
    "id": "bigint", "src_id": "bigint", "liquid": "string", "level": "double", "effective_start_date": "timestamp_ntz",
    "effective_end_date": "timestamp_ntz", "is_current": "boolean", "version_id": "bigint",
}
TANKS = TableSpec(name="tank", attributes=["liquid"], text=["liquid"], quarantine=["id"], required=["id"], history_types=TYPES)
GAUGED = TableSpec(name="tank", attributes=["liquid", "level"], text=["liquid"], doubles=["level"], quarantine=["id"], required=["id"], history_types=TYPES)
DAYS = [dt.date(2026, 1, d) for d in (6, 7, 8)]
NOON = [dt.datetime(2026, 1, d) for d in (6, 7, 8)]
START = dt.datetime(2025, 1, 1)
LANDING = "id bigint, liquid string, level double, load_date date, seq bigint"
COLUMNS = ["src_id", "version_id", "liquid", "effective_start_date", "effective_end_date", "is_current"]


def base(spark):
    rows = [(5, 1, "Oil", START, None, True, 1), (6, 2, "Oil", START, None, True, 1), (7, 3, "Wax", START, NOON[0], False, 1),
            (8, 4, "Oil", START, None, True, 1), (9, 4, "Wax", START, None, True, 2)]
    return spark.createDataFrame(rows, history_ddl(TANKS))


def landing(spark):
    rows = [(1, "Wax", None, DAYS[0], 0), (2, "Oil", None, DAYS[0], 1), (2, "Oil", None, DAYS[0], 2), (None, "Oil", None, DAYS[0], 3), (4, "Tar", None, DAYS[0], 4),
            (1, "Oil", 2.0, DAYS[1], 0), (2, "Oil", 1.0, DAYS[1], 1), (9, "Oil", None, DAYS[1], 2), (9, "Wax", None, DAYS[1], 3), (4, "Tar", None, DAYS[1], 4),
            (2, "Oil", 1.0, DAYS[2], 0)]
    return spark.createDataFrame(rows, LANDING)


NEVER = dt.datetime.max


def versions(history):
    return sorted(tuple(NEVER if x is None else x for x in r) for r in history.select(*COLUMNS).collect())


AFTER_ONE = [
    (1, 1, "Oil", START, NOON[0], False), (1, 2, "Wax", NOON[0], NEVER, True), (2, 1, "Oil", START, NEVER, True), (3, 1, "Wax", START, NOON[0], False),
    (4, 1, "Oil", START, NOON[0], False), (4, 2, "Wax", START, NOON[0], False), (4, 3, "Tar", NOON[0], NEVER, True),
]


def test_versions_end_where_the_next_begins_and_stopped_loads_stay_hidden(spark):
    store = HistoryStore(spark, new_work_path(spark, "tanks"), history_ddl(TANKS), base(spark), buckets=3)
    assert versions(daily_load(spark, landing(spark), store, TANKS, DAYS[0])) == AFTER_ONE

    def stop(step):
        if step == "numbered":
            raise InterruptedError

    with pytest.raises(InterruptedError):
        daily_load(spark, landing(spark), store, TANKS, DAYS[1], on_step=stop)
    assert versions(store.read()) == AFTER_ONE
    after = daily_load(spark, landing(spark), store, TANKS, DAYS[1])
    expected = [r for r in AFTER_ONE if r[:2] != (1, 2)] + [(1, 2, "Wax", NOON[0], NOON[1], False), (1, 3, "Oil", NOON[1], NEVER, True), (9, 1, "Wax", NOON[1], NEVER, True)]
    assert versions(after) == sorted(expected)
    assert sorted(r.id for r in after.where("id > 9").collect()) == [10, 11, 12, 13]
    counts = [r["counts"] for r in store.commits()]
    none = dict.fromkeys(["repeats_dropped", "quarantined", "superseded", "new_keys", "changed_keys", "unchanged_keys", "several_current"], 0)
    assert counts == [
        none | {"rows_read": 5, "repeats_dropped": 1, "quarantined": 1, "changed_keys": 1, "unchanged_keys": 1, "several_current": 1},
        none | {"rows_read": 5, "superseded": 1, "new_keys": 1, "changed_keys": 1, "unchanged_keys": 1, "several_current": 1}]

    store.compact()
    assert versions(store.read()) == sorted(expected)
    reopened = HistoryStore(spark, store.root, history_ddl(TANKS))
    assert versions(daily_load(spark, landing(spark), reopened, TANKS, DAYS[2])) == sorted(expected)


def test_a_history_takes_on_columns_and_tracks_them(spark):
    root = new_work_path(spark, "tanks")
    daily_load(spark, landing(spark), HistoryStore(spark, root, history_ddl(TANKS), base(spark)), TANKS, DAYS[0])
    wider = HistoryStore(spark, root, history_ddl(GAUGED), base(spark))
    assert {r.level for r in wider.read().collect()} == {None}
    after = daily_load(spark, landing(spark), wider, GAUGED, DAYS[1])
    assert sorted((r.version_id, r.level or 0, r.is_current) for r in after.where("src_id = 2").collect()) == [(1, 0, False), (2, 1.0, True)]
    narrow = HistoryStore(spark, root, history_ddl(TANKS), base(spark))
    assert "level" in narrow.read().columns
    assert daily_load(spark, landing(spark), wider, GAUGED, DAYS[2]).count() == after.count()


def shuffled(plan):
    """The part of a printed plan under each exchange by key."""
    lines = plan.splitlines()
    depth = [len(x) - len(x.lstrip(" :+-")) for x in lines]
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning" in line:
            below = next((j for j in range(i + 1, len(lines)) if depth[j] <= depth[i]), len(lines))
            yield "\n".join(lines[i:below])


def test_a_load_shuffles_no_stored_row(spark):
    store = HistoryStore(spark, new_work_path(spark, "tanks"), history_ddl(TANKS), base(spark), buckets=5)
    daily_load(spark, landing(spark), store, TANKS, DAYS[0])
    batch = spark.createDataFrame([(1, "Tar")], "id bigint, liquid string")
    # As for tables too large to broadcast.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = merge_rows(store.current(), batch, TANKS, NOON[1], only_changes=True)._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "history_" in plan and not any("history_" in part for part in shuffled(plan))
