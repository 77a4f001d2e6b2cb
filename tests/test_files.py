"""Staging, CSV round trips and upserts on small hand-made rows."""

import pytest
from pyspark.sql import functions as F

from dimforge.session import new_work_path
from dimforge.sources import files as FS


def test_stage_replaces_previous_copy(spark):
    loc = new_work_path(spark, "stage")
    FS.stage_parquet(spark.createDataFrame([(1,), (1,)], "a bigint"), loc)
    again = FS.stage_parquet(spark.createDataFrame([(2,)], "a bigint"), loc)
    assert [r[0] for r in again.collect()] == [2]
    assert [r[0] for r in FS.read_staged(spark, loc).collect()] == [2]
    with pytest.raises(FileNotFoundError):
        FS.read_staged(spark, new_work_path(spark, "stage"))


def test_csv_round_trip_and_missing_file(spark):
    # Values made up for the test, with commas, quotes and line breaks.
    rows = [("after 5, weekdays", 'say "hi"'), ("line\nbreak", None), ("x", ""), (" spaces ", "1")]
    df = spark.createDataFrame(rows, "k string, v string")
    path = new_work_path(spark, "csv")
    FS.write_csv(df, path, mode="overwrite")
    FS.write_csv(df, path, mode="append")
    back = FS.read_csv(spark, path, {"k": "string", "v": "string"})
    got = sorted((r["k"], r["v"]) for r in back.collect() if r["k"] != "x")
    assert got == sorted([("after 5, weekdays", 'say "hi"'), ("line\nbreak", None), (" spaces ", "1")] * 2)
    assert back.count() == 8
    lines = spark.read.text(path)
    assert lines.where("value = 'k,v'").count() == 1
    by_name = FS.read_csv(spark, path, {"v": "string"})
    assert by_name.where(F.col("v") == 'say "hi"').count() == 2
    with pytest.raises(ValueError):
        FS.read_csv(spark, path, {"other": "string"})
    headed = new_work_path(spark, "headed_csv")
    df.repartition(2).write.options(header=True, **FS.CSV_FORMAT).csv(headed)
    assert FS.read_csv(spark, headed, {"k": "string"}).count() == 4
    empty = FS.read_csv(spark, new_work_path(spark, "absent"), {"k": "string"})
    assert empty.count() == 0 and empty.columns == ["k"]


def test_upsert_by_key(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "id bigint, s string, n bigint")
    updates = spark.createDataFrame([(2, "B"), (3, "C")], "id bigint, s string")
    got = sorted(tuple(r) for r in FS.upsert_by_key(target, updates).collect())
    assert got == [(1, "a", 10), (2, "B", 20), (3, "C", None)]
    with pytest.raises(ValueError):
        FS.upsert_by_key(target, updates.drop("id"))
    with pytest.raises(Exception):
        FS.upsert_by_key(target, spark.createDataFrame([(None, "x")], "id bigint, s string")).collect()
