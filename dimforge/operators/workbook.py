"""Workbook bootstrap: headers, value-based type inference and typing.

Input is the long form of exported sheets: one row per sheet row with
``file_name``, ``sheet_name``, ``row_no`` and ``cells`` (an array of cell
text).  Per file the row with the smallest ``row_no`` is the header; the
other rows with at least one non-NULL cell are data.  Everything is
computed per file and column with one aggregation over exploded cells, so a
large sheet is spread over all tasks rather than read by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.functions.parse import is_decimal_text
from dimforge.functions.text import trim_ws

# Date formats tried on each column, in order, with the shape each must
# have (day, month and time fields of one or two digits).
DATE_FORMATS = [
    ("yyyy-MM-dd", "yyyy-M-d", r"^\d{4}-\d{1,2}-\d{1,2}$"),
    ("yyyy-MM-dd HH:mm:ss", "yyyy-M-d H:m:s", r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}$"),
    ("yyyy-MM-dd HH:mm", "yyyy-M-d H:m", r"^\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}$"),
    ("dd/MM/yyyy", "d/M/yyyy", r"^\d{1,2}/\d{1,2}/\d{4}$"),
    ("dd/MM/yyyy HH:mm:ss", "d/M/yyyy H:m:s", r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}$"),
    ("dd/MM/yyyy HH:mm", "d/M/yyyy H:m", r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}$"),
    ("MM/dd/yyyy", "M/d/yyyy", r"^\d{1,2}/\d{1,2}/\d{4}$"),
    ("MM/dd/yyyy HH:mm:ss", "M/d/yyyy H:m:s", r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}$"),
    ("MM/dd/yyyy HH:mm", "M/d/yyyy H:m", r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}$"),
]
# A share at or above this stops the search for a better date format.
DATE_SHARE_ENOUGH = 0.99
# Share of numeric cells above which a column is numeric.
NUMERIC_SHARE = 0.95

SPARK_TYPES = {"integer": "bigint", "real": "double", "text": "string"}


def header_rows(rows: DataFrame) -> DataFrame:
    """Per file: ``file_name, header_row, headers`` (the cells of its first row)."""
    first = rows.groupBy("file_name").agg(F.min_by(F.struct("row_no", "cells"), F.col("row_no")).alias("h"))
    return first.select("file_name", F.col("h.row_no").alias("header_row"), F.col("h.cells").alias("headers"))


def safe_name(raw) -> F.Column:
    """Characters outside [0-9A-Za-z_] become '_', runs collapse, edge
    underscores go; empty gives 'col'; a leading digit gets 'col_'."""
    s = F.regexp_replace(F.coalesce(raw, F.lit("")), "[^0-9A-Za-z_]", "_")
    s = F.regexp_replace(s, "_+", "_")
    s = F.regexp_replace(s, "^_+|_+$", "")
    s = F.when(s == "", F.lit("col")).otherwise(s)
    return F.when(s.rlike("^[0-9]"), F.concat(F.lit("col_"), s)).otherwise(s)


def _unique_names(names) -> F.Column:
    """Left to right, a name equal (ignoring case) to an earlier one gets the
    first suffix _1, _2, ... that makes it unused."""
    def resolve(acc, n):
        candidates = F.transform(
            F.sequence(F.lit(0), F.size(acc)),
            lambda k: F.when(k == 0, n).otherwise(F.concat(n, F.lit("_"), k.cast("string"))),
        )
        lowered = F.transform(acc, lambda a: F.lower(a))
        free = F.filter(candidates, lambda c: ~F.array_contains(lowered, F.lower(c)))
        return F.concat(acc, F.array(F.element_at(free, 1)))

    return F.aggregate(names, F.array().cast("array<string>"), resolve)


def normalize_headers(rows: DataFrame) -> DataFrame:
    """One row per file and header position: ``raw_name`` and safe, unique ``name``."""
    h = header_rows(rows)
    named = h.select(
        "file_name",
        "headers",
        _unique_names(F.transform("headers", lambda x: safe_name(x))).alias("names"),
    )
    return named.select(
        "file_name", F.posexplode(F.arrays_zip("headers", "names")).alias("position", "z")
    ).select("file_name", F.col("position").cast("int"), F.col("z.headers").alias("raw_name"), F.col("z.names").alias("name"))


def data_rows(rows: DataFrame) -> DataFrame:
    """Sheet rows below the header that hold a cell: ``file_name, row_no, cells, width`` (the header's)."""
    h = header_rows(rows).select("file_name", "header_row", F.size("headers").alias("width"))
    data = rows.join(h, "file_name").where(F.col("row_no") != F.col("header_row"))
    return data.where(F.exists("cells", lambda c: c.isNotNull())).select("file_name", "row_no", "cells", "width")


def data_cells(rows: DataFrame) -> DataFrame:
    """Long form of data cells: ``file_name, row_no, position, cell``, one
    row per header position (cells beyond a short row are NULL)."""
    return data_rows(rows).select(
        "file_name", "row_no",
        F.posexplode(F.sequence(F.lit(0), F.col("width") - 1)).alias("_i", "position"),
        "cells",
    ).select(
        "file_name", "row_no", F.col("position").cast("int"),
        F.get(F.col("cells"), F.col("position")).alias("cell"),
    )


def column_profile(rows: DataFrame) -> DataFrame:
    """Per file and header position: its names, and counts used by inference and
    date detection, all 0 where a file has no data rows."""
    cells = data_cells(rows)
    t = trim_ws(F.col("cell"))
    present = F.col("cell").isNotNull() & (t != "")
    numeric = present & is_decimal_text(F.col("cell"))
    value = F.when(numeric, t.try_cast("double"))
    aggs = [
        F.count("cell").alias("non_null_raw"),
        F.count_if(present).alias("non_null"),
        F.count_if(numeric).alias("numeric"),
        F.max((numeric & ((value % 1) != 0)).cast("int")).alias("fractional"),
        F.count_if(F.col("cell").isNull() | ~present).alias("blank_or_null"),
    ]
    for i, (_, pattern, shape) in enumerate(DATE_FORMATS):
        ok = F.col("cell").rlike(shape) & F.try_to_timestamp(F.col("cell"), F.lit(pattern)).isNotNull()
        aggs.append(F.count_if(ok).alias(f"fmt{i}"))
    counts = cells.groupBy("file_name", "position").agg(*aggs)
    return normalize_headers(rows).join(counts, ["file_name", "position"], "left").fillna(0)


def infer_column_types(rows: DataFrame) -> DataFrame:
    """Per file and column: ``name``, ``inferred_type`` (integer, real or text)
    and ``non_null`` (cells neither NULL nor blank)."""
    return _typed(column_profile(rows)).select("file_name", "position", "name", "inferred_type", F.col("non_null").cast("long"))


def _typed(profile: DataFrame) -> DataFrame:
    """A column profile with ``inferred_type``."""
    inferred = (
        F.when(F.col("non_null") == 0, F.lit("text"))
        .when(F.col("numeric") > F.col("non_null") * F.lit(NUMERIC_SHARE),
              F.when(F.col("fractional") == 1, F.lit("real")).otherwise(F.lit("integer")))
        .otherwise(F.lit("text"))
    )
    return profile.withColumn("inferred_type", inferred)


def detect_date_format(rows: DataFrame) -> DataFrame:
    """Per file and column: the first date format with the highest share of
    parsed cells among non-NULL cells; the search stops at the first format
    reaching 0.99.  NULL format when the share is 0."""
    p = column_profile(rows)
    denom = F.col("non_null_raw")
    shares = [F.when(denom > 0, F.col(f"fmt{i}") / denom).otherwise(F.lit(0.0)) for i in range(len(DATE_FORMATS))]
    p = p.select("file_name", "name", F.array(*shares).alias("shares"))
    enough = F.array_position(F.transform("shares", lambda s: s >= F.lit(DATE_SHARE_ENOUGH)), F.lit(True))
    best_share = F.array_max("shares")
    first_best = F.array_position(F.col("shares"), best_share)
    idx = F.when(enough > 0, enough).otherwise(first_best)
    fmts = F.array(*[F.lit(f) for f, _, _ in DATE_FORMATS])
    share = F.element_at("shares", idx.cast("int"))
    return p.select(
        "file_name", "name",
        F.when(share > 0, F.element_at(fmts, idx.cast("int"))).alias("best_format"),
        share.cast("double").alias("share"),
    )


def derive_table_schema(rows: DataFrame) -> DataFrame:
    """Per file and position: ``name``, ``spark_type`` and ``nullable``
    (false only when no data cell of the column is NULL or blank)."""
    spark_type = F.element_at(F.create_map(*[x for k, v in SPARK_TYPES.items() for x in (F.lit(k), F.lit(v))]), F.col("inferred_type"))
    return _typed(column_profile(rows)).select(
        "file_name", "position", "name", spark_type.alias("spark_type"), (F.col("blank_or_null") > 0).alias("nullable")
    )


def sheet_layouts(rows: DataFrame) -> DataFrame:
    """Per file, the ``layout`` of its sheet (a digest of its column names, the
    same for all exports of one kind) and its ``columns`` (name and type, in order)."""
    columns = F.sort_array(F.collect_list(F.struct("position", "name", "inferred_type", "non_null")))
    files = infer_column_types(rows).groupBy("file_name").agg(columns.alias("columns"))
    return files.select("file_name", F.md5(F.concat_ws("\n", "columns.name")).alias("layout"), "columns")


def layout_types(layouts: DataFrame) -> DataFrame:
    """Per ``layout`` and ``position``: ``name`` and the type that holds the cells of all
    its files: text if some file needs it, else real, else integer; text if all are empty."""
    columns = layouts.select("layout", F.explode("columns").alias("c")).select("layout", "c.*")
    filled = F.when(F.col("non_null") > 0, F.col("inferred_type"))
    # The names of the types rise in the order of what they can hold.
    return columns.groupBy("layout", "position", "name").agg(F.coalesce(F.max(filled), F.lit("text")).alias("inferred_type"))


def typed_rows(data: DataFrame, columns: list[tuple[int, str, str]]) -> DataFrame:
    """Rows with ``cells`` as a table: ``_file_name, _row_no`` and one typed column
    for each ``(position, name, inferred_type)``."""
    out = []
    for position, name, kind in columns:
        cell = F.get("cells", F.lit(position))
        number = F.when(is_decimal_text(cell), trim_ws(cell).try_cast("double"))
        out.append({"integer": number.try_cast("long"), "real": number, "text": cell}[kind].alias(name))
    return data.select(F.col("file_name").alias("_file_name"), F.col("row_no").alias("_row_no"), *out)


__all__ = [
    "DATE_FORMATS",
    "column_profile",
    "data_cells",
    "derive_table_schema",
    "detect_date_format",
    "header_rows",
    "infer_column_types",
    "layout_types",
    "normalize_headers",
    "safe_name",
    "sheet_layouts",
    "typed_rows",
]
