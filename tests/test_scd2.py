"""Type 2 rules on small histories of storage tanks, worked out by hand."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from dimforge.operators import keys as K
from dimforge.operators import scd2 as S
from dimforge.operators.changes import classify_changes, current_rows, exclude_unchanged
from dimforge.operators.ordered import OrderedRows
from dimforge.tables import TableSpec, history_ddl

TANKS = TableSpec(
    name="tank",
    attributes=["liquid", "level", "sealed"],
    history_types={
        "id": "bigint", "src_id": "bigint", "liquid": "string", "level": "double", "sealed": "boolean",
        "effective_start_date": "timestamp_ntz", "effective_end_date": "timestamp_ntz",
        "is_current": "boolean", "version_id": "bigint",
    },
)
BATCH = "id bigint, liquid string, level double, sealed boolean"
T1, T2, T3 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)
NAN = float("nan")

HISTORY = [
    (10, 1, "oil", 2.5, True, T1, None, True, 1),      # sent again as it is
    (11, 2, "oil", 2.5, None, T1, None, True, 4),      # a value for a NULL
    (12, 3, None, NAN, False, T1, None, True, 1),      # NaN stored, NULL sent
    (13, 4, "brine", 1.0, True, T1, None, True, 1),    # not sent
    (14, 5, "oil", 1.0, True, T1, T2, False, 7),       # only a closed row
    (15, 6, "oil", 1.0, True, T1, None, True, 1),      # two current rows, neither is sent
    (16, 6, "oil", 2.0, True, T2, None, True, 2),
    (17, 7, "oil", 1.0, True, T1, None, True, 1),      # two current rows, one is sent
    (18, 7, "oil", 2.0, True, T2, None, True, 2),
]
SENT = [(1, "oil", 2.5, True), (2, "oil", 2.5, False), (3, None, None, False), (5, "oil", 1.0, True), (6, "wax", 1.0, True), (7, "oil", 2.0, True), (8, None, None, None)]
CLOSED = [(11, 2, 4), (15, 6, 1), (16, 6, 2)]
ADDED = [(2, "oil", 2.5, False, 5), (5, "oil", 1.0, True, 1), (6, "wax", 1.0, True, 3), (8, None, None, None, 1)]


@pytest.fixture(scope="module")
def history(spark):
    return spark.createDataFrame(HISTORY, history_ddl(TANKS))


@pytest.fixture(scope="module")
def sent(spark):
    return spark.createDataFrame(SENT, BATCH)


def in_order(rows):
    """Sorted rows, with a word for NaN, which equals nothing."""
    return sorted((tuple("NaN" if x != x else x for x in r) for r in rows), key=repr)


def found(df, *columns):
    return in_order(df.select(*columns).collect())


def test_a_merge_closes_and_adds_what_changed_and_nothing_else(history, sent):
    merged = S.scd2_merge(history, sent, TANKS, T3)
    closed = {i for i, *_ in CLOSED}
    kept = [r for r in HISTORY if r[0] not in closed] + [(*r[:6], T3, False, r[8]) for r in HISTORY if r[0] in closed]
    added = [(k, *values, T3, None, True, version) for k, *values, version in ADDED]
    old = merged.where("id < 19")
    assert found(old, *TANKS.history_columns) == in_order(kept)
    assert found(merged.where("id >= 19"), *TANKS.history_columns[1:]) == in_order(added)
    assert sorted(r.id for r in merged.where("id >= 19").collect()) == [19, 20, 21, 22]


def test_closed_rows_and_new_versions_by_themselves(history, sent):
    assert found(S.scd2_expire(history, sent, TANKS, T3), "id", "src_id", "version_id", "effective_end_date") == [(*r, T3) for r in CLOSED]
    new = S.scd2_new_versions(history, sent, TANKS, T3)
    assert found(new, "src_id", *TANKS.tracked, "version_id", "effective_start_date") == in_order((*r, T3) for r in ADDED)


def test_labels_agree_with_the_merge(history, sent):
    labels = dict(classify_changes(sent, current_rows(history), TANKS).collect())
    assert labels == {1: "unchanged", 2: "changed", 3: "unchanged", 5: "new", 6: "changed", 7: "unchanged", 8: "new"}
    assert {r.id for r in exclude_unchanged(sent, current_rows(history), TANKS).collect()} == {2, 5, 6, 8}


def test_merging_again_or_nothing_changes_nothing(history, sent):
    once = S.scd2_merge(history, sent, TANKS, T2).checkpoint()
    again = S.scd2_merge(once, sent, TANKS, T3)
    assert found(again, *TANKS.history_columns) == found(once, *TANKS.history_columns)
    assert found(S.scd2_merge(history, sent.where("false"), TANKS, T3), "id") == found(history, "id")


def test_a_first_load_numbers_every_key(spark, sent):
    first = S.scd2_initial_load(sent, TANKS, T1)
    assert found(first, "src_id", "version_id", "is_current") == [(k, 1, True) for k, *_ in SENT]
    assert sorted(r.id for r in first.collect()) == list(range(1, 8))


def test_allocate_keys_fills_gaps(spark):
    used = spark.createDataFrame([(1,), (2,), (4,)], "id bigint")
    rows = spark.createDataFrame([(300,), (100,), (200,)], "src_id bigint")
    got = dict(K.allocate_keys(rows, used, start=2).collect())
    assert got == {100: 3, 200: 5, 300: 6}


def test_allocate_keys_dense_block_of_used_ids(spark):
    used = spark.range(1, 1001).select(F.col("id"))
    rows = spark.createDataFrame([(9,), (8,)], "src_id bigint")
    assert dict(K.allocate_keys(rows, used, start=1).collect()) == {8: 1001, 9: 1002}


def test_dense_ids_are_unique_and_contiguous(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5003).alias("k"))
    for ordered in (False, True):
        ids = sorted(r[0] for r in K.assign_dense_ids(df, 10, ["k"], id_col="n", ordered=ordered).select("n").collect())
        assert ids == list(range(10, 5010))


def test_a_replay_keeps_each_change_and_each_return(spark):
    day, next_day = dt.date(2026, 1, 6), dt.date(2026, 1, 7)
    log = [(1, "oil", 1.0, None, day, 0), (1, "oil", 1.0, None, day, 1), (1, "wax", 1.0, None, day, 5), (1, "oil", 1.0, None, next_day, 0), (None, "oil", 1.0, None, day, 2)]
    out = S.scd2_replay(spark.createDataFrame(log, BATCH + ", load_date date, seq bigint"), TANKS)
    start = dt.datetime(2026, 1, 6)
    changed, back = start + dt.timedelta(microseconds=5), start + dt.timedelta(days=1)
    assert found(out, "src_id", "version_id", "liquid", "effective_start_date", "effective_end_date", "is_current") == [
        (1, 1, "oil", start, changed, False), (1, 2, "wax", changed, back, False), (1, 3, "oil", back, None, True)]


def test_history_integrity_counts(spark):
    h = spark.createDataFrame(
        [(1, 5, T1, T3, False, 1), (2, 5, T2, None, True, 2), (2, 6, T1, None, True, 1), (4, 7, T2, T1, False, 1)],
        "id bigint, src_id bigint, effective_start_date timestamp_ntz, effective_end_date timestamp_ntz, "
        "is_current boolean, version_id bigint",
    )
    got = {r["check_name"]: r["violations"] for r in S.history_integrity(h, "t").collect()}
    assert got == {"duplicate_id": 2, "multiple_current": 0, "no_current": 1, "open_closed": 0,
                   "bad_interval": 1, "overlap": 1, "version_gap": 0}


def test_a_large_key_gives_the_same_history_in_parts(spark):
    # One key holds most rows; many of them repeat the state before them.
    choose = random.Random(2)
    log = [(1 if i % 3 else i, choose.choice(["oil", "wax", None]), choose.choice([1.0, None]), None, dt.date(2026, 1, 1 + i // 200), i) for i in range(600)]
    df = spark.createDataFrame(log, BATCH + ", load_date date, seq bigint")
    columns = [c for c in TANKS.history_columns if c != "id"]
    whole = S.scd2_replay(df, TANKS, share=1000).select(*columns).checkpoint()
    assert found(S.scd2_replay(df, TANKS, share=37), *columns) == found(whole, *columns)
    broken = whole.withColumn("id", F.monotonically_increasing_id()).withColumn(
        "effective_end_date", F.when(F.col("version_id") % 5 > 0, F.col("effective_end_date")).otherwise(F.lit(T1) + F.expr("interval 3 years")))
    broken = broken.withColumn("version_id", F.when(F.col("src_id") % 7 == 3, 9).otherwise(F.col("version_id")))
    counts = found(S.history_integrity(broken, "t", share=1000), "check_name", "violations")
    assert dict(counts)["overlap"] > 100 and dict(counts)["version_gap"] > 10
    assert found(S.history_integrity(broken, "t", share=23), "check_name", "violations") == counts


def test_parts_of_a_large_key_are_of_like_size(spark):
    rows = spark.range(30000).select(F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id")).alias("k"), "id")
    parts = OrderedRows(rows, "k", ["id"], F.col("id"), share=1000).rows.groupBy("k", "_part").count()
    assert parts.agg(F.max("count")).first()[0] < 1200
