"""Header normalisation, type inference and date format detection on small sheets."""

from dimforge.operators import workbook as WB
from dimforge.session import new_work_path
from dimforge.sources import files as FS

DDL = "file_name string, sheet_name string, row_no bigint, cells array<string>"


def sheet(spark, rows):
    return spark.createDataFrame([("f.xlsx", "Sheet1", i + 1, r) for i, r in enumerate(rows)], DDL)


def test_header_names(spark):
    rows = sheet(spark, [["Unit Value ($)", "2nd", "?", "a", "a", "A_1", None], ["1", "2", "3", "4", "5", "6", "7"]])
    names = [r["name"] for r in WB.normalize_headers(rows).orderBy("position").collect()]
    assert names == ["Unit_Value", "col_2nd", "col", "a", "a_1", "A_1_1", "col_1"]


def test_inference_threshold_and_blanks(spark):
    data = [[str(i), f"{i}.5", "n/a" if i == 0 else str(i), "1,000", " "] for i in range(30)]
    rows = sheet(spark, [["i", "r", "mostly", "sep", "blank"]] + data + [[None, None, None, None, None]])
    got = {r["name"]: (r["inferred_type"], r["non_null"]) for r in WB.infer_column_types(rows).collect()}
    assert got == {"i": ("integer", 30), "r": ("real", 30), "mostly": ("integer", 30),
                   "sep": ("text", 30), "blank": ("text", 0)}
    schema = {r["name"]: (r["spark_type"], r["nullable"]) for r in WB.derive_table_schema(rows).collect()}
    assert schema["i"] == ("bigint", False) and schema["blank"] == ("string", True)


def test_date_format_detection(spark):
    data = [["2024-03-07", "07/03/2024", "03/25/2024 10:11", "x"], ["2024-3-8", "31/12/2024", "12/31/2024 1:02", None]]
    rows = sheet(spark, [["a", "b", "c", "d"]] + data)
    got = {r["name"]: (r["best_format"], r["share"]) for r in WB.detect_date_format(rows).collect()}
    assert got == {"a": ("yyyy-MM-dd", 1.0), "b": ("dd/MM/yyyy", 1.0), "c": ("MM/dd/yyyy HH:mm", 1.0), "d": (None, 0.0)}


def test_a_file_with_only_a_header_keeps_its_columns(spark):
    rows = sheet(spark, [["a", "b"]])
    assert {tuple(r) for r in WB.infer_column_types(rows).collect()} == {("f.xlsx", 0, "a", "text", 0), ("f.xlsx", 1, "b", "text", 0)}
    assert {tuple(r) for r in WB.detect_date_format(rows).collect()} == {("f.xlsx", "a", None, 0.0), ("f.xlsx", "b", None, 0.0)}
    assert {r["name"]: r["spark_type"] for r in WB.derive_table_schema(rows).collect()} == {"a": "string", "b": "string"}


def test_bootstrap_makes_one_table_per_layout_and_replaces_it(spark):
    def book(name, *sheet_rows):
        return [(name, "Sheet1", i + 1, r) for i, r in enumerate(sheet_rows)]

    first = book("x", ["n", "t"], ["1", "u"], [None, None], ["2"]) + book("y", ["n", "t"], ["1.5", "v"]) + book("z", ["only"])
    out = new_work_path(spark, "tables")
    report = FS.bootstrap_workbooks(spark, spark.createDataFrame(first, DDL), out).collect()
    assert sorted((r["files"], r["rows"], r["columns"]) for r in report) == [(1, 0, 1), (2, 3, 2)]
    path = next(r["table_path"] for r in report if r["files"] == 2)
    assert sorted(map(tuple, FS.read_staged(spark, path).collect())) == [("x", 2, 1.0, "u"), ("x", 4, 2.0, None), ("y", 2, 1.5, "v")]
    FS.bootstrap_workbooks(spark, spark.createDataFrame(book("x", ["n", "t"], ["7", "w"]), DDL), out)
    assert list(map(tuple, FS.read_staged(spark, path).collect())) == [("x", 2, 7, "w")]
