"""Cleaning of a landing table, driven by its ``TableSpec``.

Order: drop exact repeats on the raw values, undo workbook export damage,
repair text, normalise text, then parse dates, flags and numbers.  Each text
step is its own projection over all text columns: the repair steps use their
input several times, and separate projections keep Catalyst from inlining
one step's expression into every use by the next.  A value goes only through
the steps that may change it: most text needs no repair, and much of it only
single spaces and new case, which two pattern tests tell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.functions import parse as P
from dimforge.functions import text as T
from dimforge.operators.dedup import drop_exact_duplicates
from dimforge.tables import TableSpec

REPAIR_STEPS = [
    T.unescape_workbook,
    T.strip_escaped_controls,
    T.decode_percent,
    T.repair_mojibake,
    T.strip_controls,
]


def spread(df: DataFrame) -> DataFrame:
    """Spread rows evenly over the session's shuffle partitions before CPU-heavy row work."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def map_columns(df: DataFrame, columns: list[str], fn) -> DataFrame:
    """Apply a Column cleanser to the named columns in one projection."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: fn(F.col(c)) for c in present}) if present else df


def clean_text_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    present = [c for c in columns if c in df.columns]
    tidy, damaged = ({c: f"_{kind}_{c}" for c in present} for kind in ("tidy", "damaged"))
    df = df.withColumns({tidy[c]: T.single_spaced(c) for c in present})
    df = df.withColumns({tidy[c]: T.tidy_text(tidy[c]) for c in present})
    # Every step gives NULL for NULL at once, so finished values are set to NULL for the steps they skip.
    df = df.withColumns({c: F.when(F.col(tidy[c]).isNull(), F.col(c)) for c in present})
    df = df.withColumns({damaged[c]: F.when(T.maybe_damaged(c), F.col(c)) for c in present})
    for step in REPAIR_STEPS:
        df = map_columns(df, list(damaged.values()), step)
    df = df.withColumns({c: T.normalize_text(F.coalesce(damaged[c], c)) for c in present})
    return df.withColumns({c: F.coalesce(tidy[c], c) for c in present}).drop(*tidy.values(), *damaged.values())


def type_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse dates and flags, make integral ids bigint and NaN NULL."""
    df = P.parse_date_columns(df, spec.dates)
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = {}
    for c in spec.booleans:
        cols[c] = P.parse_booleans(F.col(c), types.get(c))
    for c in spec.integral_ids:
        cols[c] = P.integral_to_long(F.col(c).cast("double"))
    for c in spec.doubles:
        cols[c] = P.nan_to_null(F.col(c).cast("double"))
    return df.withColumns(cols)


def clean_table(df: DataFrame, spec: TableSpec, drop_repeats: bool = True) -> DataFrame:
    """Typed, cleaned landing rows: the key and attributes, then any other
    landing columns (``load_date``, ``seq``) unchanged."""
    if drop_repeats:
        df = drop_exact_duplicates(df, spec.order_by)
    df = clean_text_columns(df, spec.text)
    df = type_columns(df, spec)
    extra = [c for c in df.columns if c not in spec.columns]
    return df.select(*spec.columns, *extra)


def quarantine_reason(spec: TableSpec):
    """Comma-joined names of NULL quarantine columns, in spec order; NULL
    when the row may be loaded."""
    parts = [F.when(F.col(c).isNull(), F.lit(c)) for c in spec.quarantine]
    joined = F.concat_ws(",", *parts)
    return F.nullif(joined, F.lit(""))


def split_quarantine(cleaned: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """(loadable rows, quarantined rows with ``reason``)."""
    reason = quarantine_reason(spec)
    tagged = cleaned.withColumn("_reason", reason)
    ok = tagged.where(F.col("_reason").isNull()).drop("_reason")
    bad = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return ok, bad
