"""Schema, comparison and correction operators on small rows made up for the tests."""

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from dimforge.operators import constraints as K
from dimforge.operators import correction as C
from dimforge.operators.changes import exclude_unchanged
from dimforge.operators.profile import column_cardinality_approx, table_shape
from dimforge.plans import jobs
from dimforge.session import new_work_path
from dimforge.tables import TableSpec

PETS = TableSpec(name="pet", attributes=["name", "weight"], history_types={"id": "bigint"}, required=["id", "name"])
DAY1, DAY2 = dt.date(2026, 1, 6), dt.date(2026, 1, 7)


class Recorder:
    """Upper-cases values and leaves a file for each batch that it was sent."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self, values):
        with open(os.path.join(self.folder, uuid.uuid4().hex), "w") as f:
            f.write("\n".join(values))
        return [v.upper() for v in values]

    def sent(self):
        return sorted(v for name in os.listdir(self.folder) for v in open(os.path.join(self.folder, name)).read().split("\n"))


def test_constraint_breaches_are_counted_per_batch(spark):
    rows = [(1, "a", DAY1), (1, "b", DAY1), (2, None, DAY1), (None, None, DAY1), (None, "x", DAY1), (1, "a", DAY2)]
    got = {tuple(r) for r in K.check_constraints(spark.createDataFrame(rows, "id bigint, name string, load_date date"), PETS).collect()}
    assert got == {
        (DAY1, "id", "not_null", 2), (DAY1, "name", "not_null", 2), (DAY1, "id", "duplicate_key", 1),
        (DAY2, "id", "not_null", 0), (DAY2, "name", "not_null", 0), (DAY2, "id", "duplicate_key", 0),
    }


def test_unchanged_rows_are_excluded_and_repeats_kept(spark):
    current = spark.createDataFrame([(1, "a", None), (2, "b", 2.0), (3, None, 3.0)], "src_id bigint, name string, weight double")
    batch = spark.createDataFrame([(1, "a", None), (2, "b", None), (2, "b", None), (3, "", 3.0), (4, "d", 4.0)], "id bigint, name string, weight double")
    assert sorted(r["id"] for r in exclude_unchanged(batch, current, PETS).collect()) == [2, 2, 4]


def test_timestamps_are_written_month_first_and_read_back(spark):
    at = dt.datetime(2024, 3, 7, 15, 4, 5, 600000)
    out = K.format_timestamps(spark.createDataFrame([(at,), (None,)], "t timestamp_ntz"), "t")
    assert {tuple(r)[1:] for r in out.collect()} == {("03/07/2024 15:04:05", at.replace(microsecond=0)), (None, None)}


def test_union_keeps_columns_of_both_sides(spark):
    out = K.union_evolving(spark.createDataFrame([(1, "a")], "id bigint, x string"), spark.createDataFrame([(True, 2)], "y boolean, id bigint"))
    assert out.columns == ["id", "x", "y"]
    assert sorted(map(tuple, out.collect())) == [(1, "a", None), (2, None, True)]


def test_shape_and_cardinality(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (2, "a")], "n bigint, s string")
    assert [tuple(r) for r in table_shape(spark, [("all", df), ("some", df.where("n = 2").select("s"))]).collect()] == [("all", 3, 2), ("some", 2, 1)]
    assert sorted(tuple(r) for r in column_cardinality_approx(df).collect()) == [("n", 2, 0), ("s", 1, 1)]


def test_each_value_is_sent_to_the_model_once(spark, tmp_path):
    df = spark.createDataFrame([("a",), ("a",), ("b",), ("",), (None,)], "t string")
    model = Recorder(str(tmp_path))
    out = C.correct_with_model(df, "t", model).collect()
    assert sorted((str(r["t"]), str(r["corrected"])) for r in out) == [("", ""), ("None", "None"), ("a", "A"), ("a", "A"), ("b", "B")]
    assert model.sent() == ["a", "b"]


def test_a_rebuilt_cache_answers_each_key_once(spark, tmp_path):
    cache = spark.createDataFrame([("a", "old", 1), ("a", None, 2), ("b", "", 3)], "k string, v string, entry_no bigint")
    model = Recorder(str(tmp_path))
    rows = C.rebuild_cache(cache, model, "k", "v", new_work_path(spark, "cache")).collect()
    assert sorted((r["k"], r["v"]) for r in rows) == [("a", "A"), ("b", "B")]
    assert sorted(r["entry_no"] for r in rows) == [1, 2] and model.sent() == ["a", "b"]


def test_misses_are_values_without_a_correction(spark):
    df = spark.createDataFrame([("a",), ("b",), ("b",), ("c",), ("",), (None,)], "t string")
    winners = spark.createDataFrame([("a", "A"), ("b", None)], "k string, v string")
    assert sorted(r[0] for r in C.cache_misses(df, "t", winners, "k", "v").collect()) == ["b", "c"]


def test_batch_function_results_join_back_to_every_row(spark):
    df = spark.createDataFrame([(1, " A "), (2, " A "), (3, None)], "n bigint, t string")
    assert sorted(map(tuple, C.map_distinct_batched(df, "t", C.lower_trim_batch).collect())) == [(1, " A ", "a"), (2, " A ", "a"), (3, None, None)]


def test_unparsed_dates_are_counted_by_column(spark):
    folder = new_work_path(spark, "tables")
    values = ["soon", "soon", "2024-03-07", "31/02/2024", None]
    df = spark.createDataFrame([(v,) for v in values], "created_at string")
    others = ["date_of_last_request", "updated_at", "date_of_last_contact"]
    df.withColumns({c: F.lit(None).cast("string") for c in others}).write.parquet(f"{folder}/lead_landing.parquet")
    assert {tuple(r) for r in jobs.run_unparsed_values(spark, folder).collect()} == {("created_at", "soon", 2), ("created_at", "31/02/2024", 1)}
