"""Profiling and inspection: sorted listings, previews, cardinalities, shapes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch: 2% keeps the
# estimate within 5% of the exact count with probability above 0.95.
CARDINALITY_RSD = 0.02


def key_history(history: DataFrame, key) -> DataFrame:
    """All stored versions of one business key; the filter reaches the scan."""
    return history.where(F.col("src_id") == F.lit(key))


def sort_rows(df: DataFrame, key: str, ties: list[str]) -> DataFrame:
    """Rows ordered by ``key`` ascending with NULL keys last, ties by ``ties``.
    A global sort: range-partitioned, so it spreads over all tasks."""
    return df.orderBy(F.col(key).asc_nulls_last(), *[F.col(c).asc() for c in ties])


def head_rows(df: DataFrame, n: int, order: list[str]) -> DataFrame:
    """The first ``n`` rows in ``order`` (top-k per task, then merged)."""
    return df.orderBy(*order).limit(n)


def tail_non_null(df: DataFrame, column: str, n: int, order: list[str]) -> DataFrame:
    """The last ``n`` rows with a non-NULL ``column``, in ascending order."""
    last = df.where(F.col(column).isNotNull()).orderBy(*[F.col(c).desc() for c in order]).limit(n)
    return last.orderBy(*order)


def column_cardinality_approx(df: DataFrame) -> DataFrame:
    """Per column: approximate count of distinct non-NULL values and exact
    NULL count, all from one aggregation pass."""
    aggs = []
    for c in df.columns:
        aggs.append(F.approx_count_distinct(F.col(c), CARDINALITY_RSD).alias(f"d_{c}"))
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n_{c}"))
    row = df.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"d_{c}").cast("long").alias("distinct_values"),
                 F.col(f"n_{c}").cast("long").alias("null_values"))
        for c in df.columns
    ]))
    return row.select(stacked.alias("s")).select("s.*")


def table_shape(spark: SparkSession, steps: list[tuple[str, DataFrame]]) -> DataFrame:
    """Row and column counts of the table at each named step."""
    rows = [(name, df.count(), len(df.columns)) for name, df in steps]
    return spark.createDataFrame(rows, "step string, rows bigint, columns int")


# DuckDB statements of the same results, for the tests.
ROWS_BY_KEY_SQL = """
SELECT id, load_date, seq FROM lead_landing ORDER BY id ASC NULLS LAST, load_date, seq
"""

FIRST_ROWS_SQL = """
SELECT seq, id, location FROM lead_landing
WHERE load_date = (SELECT min(load_date) FROM lead_landing) ORDER BY seq LIMIT 500
"""

LAST_NON_NULL_CALL_TIMES_SQL = """
SELECT * FROM (SELECT load_date, seq, best_time_to_call FROM lead_landing
               WHERE best_time_to_call IS NOT NULL ORDER BY load_date DESC, seq DESC LIMIT 20)
ORDER BY load_date, seq
"""

KEY_HISTORY_SQL = """
SELECT * FROM lead_history
WHERE src_id = (SELECT min(src_id) FROM lead_history WHERE version_id = 3)
"""
