"""Duplicate handling for landing batches.

Groups are found with aggregations, which combine map-side before the
shuffle, rather than with windows that pull a whole key into one task: a
single business key or a single repeated row may hold a large share of a
batch.  Listing the members of large groups is a join back to the rows,
which adaptive execution splits when one key dominates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def drop_exact_duplicates(df: DataFrame, order_by: str = "seq") -> DataFrame:
    """Keep one row per group of rows equal in every column but ``order_by``.

    NULL equals NULL and NaN equals NaN (Spark's grouping semantics); the
    kept row is the one with the smallest ``order_by``.
    """
    others = [c for c in df.columns if c != order_by]
    return df.groupBy(*others).agg(F.min(order_by).alias(order_by)).select(*df.columns)


class DedupReport:
    """Counts of rows in and out of ``drop_exact_duplicates``.

    The counts are filled in by the first action that evaluates the
    returned DataFrame; ``removed`` is then available without another pass.
    """

    def __init__(self, df: DataFrame, order_by: str = "seq"):
        self._in = Observation("rows_in")
        self._out = Observation("rows_out")
        observed = df.observe(self._in, F.count(F.lit(1)).alias("n"))
        self.result = drop_exact_duplicates(observed, order_by).observe(self._out, F.count(F.lit(1)).alias("n"))

    @property
    def removed(self) -> int:
        return int(self._in.get["n"]) - int(self._out.get["n"])


def latest_per_key(df: DataFrame, key: str = "id", order_by: str = "seq", within: list[str] | None = None) -> DataFrame:
    """One row per ``key`` (and ``within`` columns): the one with the largest
    ``order_by``.  Rows with a NULL key are dropped.

    ``max_by`` over a struct is a partial aggregation, so each map task keeps
    one row per key before the shuffle and a hot key costs nothing extra.
    """
    group = [*(within or []), key]
    rest = [c for c in df.columns if c not in group]
    packed = F.struct(*[F.col(c) for c in rest])
    latest = (
        df.where(F.col(key).isNotNull())
        .groupBy(*group)
        .agg(F.max_by(packed, F.col(order_by)).alias("_row"))
    )
    return latest.select(*group, *[F.col(f"_row.{c}").alias(c) for c in rest]).select(*df.columns)


def duplicate_keys(df: DataFrame, key: str = "id", batch: str = "load_date") -> DataFrame:
    """Every row whose (batch, key) occurs in two or more rows, with ``copies``.
    NULL keys are not keys and are left out."""
    keyed = df.where(F.col(key).isNotNull())
    counts = keyed.groupBy(batch, key).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    return keyed.join(counts, [batch, key], "inner")


def duplicate_rows(df: DataFrame, order_by: str = "seq") -> DataFrame:
    """Every row that has at least one identical row (all columns but
    ``order_by``; NULL equals NULL, NaN equals NaN), with ``copies``, the
    size of its group."""
    others = [c for c in df.columns if c != order_by]
    groups = (
        df.groupBy(*others).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
        .select(*[F.col(c).alias(f"_g_{c}") for c in others], "copies")
    )
    cond = [F.col(c).eqNullSafe(F.col(f"_g_{c}")) for c in others]
    return df.join(groups, cond, "inner").select(*df.columns, "copies")


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of ``column`` (NULL included, compared exactly) with
    the number of rows holding each, as ``rows``."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))


# DuckDB statements of the same results over lead_landing, for the tests.
_LEAD_LANDING_COLUMNS = (
    "id, date_of_last_request, buyer, seller, best_time_to_call, budget, created_at, updated_at, "
    "user_id, location, date_of_last_contact, status_name, commercial, merged, area_id, compound_id, "
    "developer_id, meeting_flag, do_not_call, lead_type_id, customer_id, method_of_contact, "
    "lead_source, campaign, lead_type, load_date"
)

FIRST_OF_EXACT_REPEATS_SQL = f"""
SELECT id, load_date, min(seq) AS seq FROM lead_landing GROUP BY {_LEAD_LANDING_COLUMNS}
"""

DUPLICATE_ROWS_SQL = f"""
SELECT load_date, seq, id, count(*) OVER (PARTITION BY {_LEAD_LANDING_COLUMNS}) AS copies
FROM lead_landing QUALIFY copies > 1
"""

LATEST_PER_KEY_SQL = """
SELECT id, load_date, max(seq) AS seq FROM lead_landing WHERE id IS NOT NULL GROUP BY id, load_date
"""

DUPLICATE_KEYS_SQL = """
SELECT load_date, seq, id, count(*) OVER (PARTITION BY load_date, id) AS copies
FROM lead_landing WHERE id IS NOT NULL
QUALIFY copies > 1
"""

STATUS_FREQUENCIES_SQL = """
SELECT status_name, count(*) AS rows FROM lead_landing GROUP BY status_name
"""
