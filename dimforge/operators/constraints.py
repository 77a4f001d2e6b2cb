"""Schema-level operators: constraint checks, type alignment, null filling,
store preparation and appends across differing schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, FloatType, NumericType, StringType, TimestampNTZType, TimestampType

from dimforge.functions.parse import integral_to_long, nan_to_null
from dimforge.tables import TableSpec


def check_constraints(cleaned: DataFrame, spec: TableSpec) -> DataFrame:
    """Breaches of the history constraints per batch, zero counts included.

    One row per batch, required column and ``not_null`` (rows where it is
    NULL), plus per batch a ``duplicate_key`` row for the key (distinct keys
    occurring more than once).  One aggregation pass for the NULL counts
    and one for the key counts.
    """
    b = spec.batch
    nulls = cleaned.groupBy(b).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in spec.required])
    stacked = nulls.select(
        b,
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("violations")) for c in spec.required])).alias("s"),
    ).select(b, "s.column_name", F.lit("not_null").alias("check_name"), "s.violations")
    dups = (
        cleaned.where(F.col(spec.key).isNotNull())
        .groupBy(b, spec.key).agg(F.count(F.lit(1)).alias("n"))
        .groupBy(b).agg(F.count_if(F.col("n") > 1).cast("long").alias("violations"))
    )
    batches = cleaned.select(b).distinct()
    dup_rows = batches.join(dups, b, "left").select(
        b, F.lit(spec.key).alias("column_name"), F.lit("duplicate_key").alias("check_name"),
        F.coalesce(F.col("violations"), F.lit(0)).cast("long").alias("violations"),
    )
    return stacked.unionByName(dup_rows)


def cast_like(df: DataFrame, target_types: dict[str, str], columns: list[str]) -> DataFrame:
    """Cast ``columns`` to the target's types before comparing.  Doubles
    going to an integer type keep only integral finite values; other
    casts use ``try_cast`` so bad values become NULL."""
    types = {f.name: f.dataType for f in df.schema.fields}
    out = {}
    for c in columns:
        t = target_types[c]
        if t in ("bigint", "long", "int", "integer") and isinstance(types.get(c), (DoubleType, FloatType)):
            out[c] = integral_to_long(F.col(c)).cast(t)
        else:
            out[c] = F.col(c).try_cast(t)
    return df.withColumns(out)


def fill_nulls_by_type(df: DataFrame, fill_str: str | None = "", fill_bool=None, fill_num=None, fill_dt=None) -> DataFrame:
    """Fill missing values by column type: text with ``fill_str``; booleans,
    numbers (NULL and NaN) and timestamps only when a fill value is given."""
    out = {}
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, StringType) and fill_str is not None:
            out[f.name] = F.coalesce(c, F.lit(fill_str))
        elif isinstance(f.dataType, BooleanType) and fill_bool is not None:
            out[f.name] = F.coalesce(c, F.lit(bool(fill_bool)))
        elif isinstance(f.dataType, NumericType) and fill_num is not None:
            v = nan_to_null(c) if isinstance(f.dataType, (DoubleType, FloatType)) else c
            out[f.name] = F.coalesce(v, F.lit(fill_num).cast(f.dataType))
        elif isinstance(f.dataType, (TimestampType, TimestampNTZType)) and fill_dt is not None:
            out[f.name] = F.coalesce(c, F.lit(fill_dt).cast(f.dataType))
    return df.withColumns(out) if out else df


def normalize_for_load(df: DataFrame, fmt: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Prepare rows for a text-typed store: timestamps rendered as text,
    NaN as NULL."""
    out = {}
    for f in df.schema.fields:
        if isinstance(f.dataType, (TimestampType, TimestampNTZType)):
            out[f.name] = F.date_format(F.col(f.name), fmt)
        elif isinstance(f.dataType, (DoubleType, FloatType)):
            out[f.name] = nan_to_null(F.col(f.name))
    return df.withColumns(out) if out else df


def union_evolving(target: DataFrame, other: DataFrame) -> DataFrame:
    """Append ``other`` to ``target`` by column name: the target's columns
    first, then other-only columns; a column missing on a side is NULL."""
    return target.unionByName(other, allowMissingColumns=True)


def format_timestamps(df: DataFrame, column: str, fmt: str = "MM/dd/yyyy HH:mm:ss") -> DataFrame:
    """Render ``column`` as text with ``fmt`` and read the text back."""
    text = F.date_format(F.col(column), fmt)
    return df.select(
        "*", text.alias("_text")
    ).withColumn("_back", F.to_timestamp_ntz(F.col("_text"), F.lit(fmt)))


def load_quarantine(cleaned: DataFrame, spec: TableSpec, table_name: str) -> DataFrame:
    """Rows set aside instead of loaded, with the reason: the NULL columns
    among the key, flag and number columns, in spec order, comma-joined."""
    from dimforge.plans.cleaning import split_quarantine

    _, bad = split_quarantine(cleaned, spec)
    return bad.select(F.lit(table_name).alias("table_name"), spec.batch, spec.order_by, spec.key, "reason")


# DuckDB statements of the same results, for the tests.
HISTORY_FOR_TEXT_STORE_SQL = """
SELECT id, strftime(created_at, '%Y-%m-%d %H:%M:%S') AS created_at,
       strftime(updated_at, '%Y-%m-%d %H:%M:%S') AS updated_at,
       strftime(effective_start_date, '%Y-%m-%d %H:%M:%S') AS effective_start_date,
       CASE WHEN isnan(budget) THEN NULL ELSE budget END AS budget,
       CASE WHEN isnan(meeting_flag) THEN NULL ELSE meeting_flag END AS meeting_flag
FROM lead_history
"""

INTEGRAL_IDS_SQL = """
SELECT load_date, seq,
""" + ",\n".join(
    f"CASE WHEN isfinite({c}) AND {c} = floor({c}) AND abs({c}) < 9.2e18 THEN {c}::BIGINT END AS {c}"
    for c in ("user_id", "area_id", "compound_id", "developer_id")
) + "\nFROM lead_landing"

TEXT_FILLED_SQL = """
SELECT id, coalesce(location, '') AS location, coalesce(campaign, '') AS campaign, merged, budget,
       date_of_last_contact
FROM lead_history WHERE is_current
"""
