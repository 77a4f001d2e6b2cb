"""Surrogate keys: dense numbering without a single-task global sort.

A global ``row_number()`` with no partition runs in one task, and
``monotonically_increasing_id`` leaves gaps.  Instead rows are spread over
buckets, each bucket is counted (one small row per bucket reaches the
driver), prefix sums of the counts give every bucket its offset, and a
``row_number`` inside each bucket finishes the job.  Buckets come either
from a hash of the key (any order is fine) or from range bounds on the key
(numbers must follow key order).  Both are pure functions of the data, so a
retried task computes the same ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _offsets_column(bucket: Column, counts: dict[int, int], n_buckets: int) -> Column:
    offsets, total = [], 0
    for b in range(n_buckets):
        offsets.append(total)
        total += counts.get(b, 0)
    if n_buckets == 1:
        return F.lit(0).cast("long")
    return F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), bucket + 1)


def _range_bucket(x: Column, bounds: list[float]) -> Column:
    """Index of the range of ``x`` among sorted ``bounds``, as a balanced
    comparison tree so each row does log2(len(bounds)) comparisons."""

    def build(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(x < F.lit(bounds[mid]), build(lo, mid)).otherwise(build(mid + 1, hi))

    return build(0, len(bounds))


def _bucketed(df: DataFrame, order_cols: list[str], ordered: bool, weight: str | None = None):
    """Add ``_bucket`` and return (df, n_buckets)."""
    if not ordered:
        n = max(1, _shuffle_partitions(df))
        return df.withColumn("_bucket", F.pmod(F.xxhash64(*order_cols), F.lit(n)).cast("int")), n
    first, n = order_cols[0], max(1, _shuffle_partitions(df))
    probs = [i / n for i in range(1, n)]
    bounds = sorted(set(b for b in df.approxQuantile(first, probs, 1.0 / (4 * n)) if b is not None))
    bucket = _range_bucket(F.col(first).cast("double"), bounds) if bounds else F.lit(0)
    return df.withColumn("_bucket", bucket.cast("int")), len(bounds) + 1


def assign_dense_ids(
    df: DataFrame,
    start: int | Column,
    order_cols: list[str],
    id_col: str = "id",
    ordered: bool = False,
) -> DataFrame:
    """Number the rows ``start, start+1, ...`` without gaps.

    With ``ordered`` the numbers follow ``order_cols`` (a total order whose
    first column is numeric); otherwise the order is open and buckets come
    from a hash.  ``start`` may be a literal or a one-value Column.
    """
    b, n = _bucketed(df, order_cols, ordered)
    counts = {r["_bucket"]: r["n"] for r in b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("n")).collect()}
    w = Window.partitionBy("_bucket").orderBy(*order_cols)
    start_col = start if isinstance(start, Column) else F.lit(int(start))
    numbered = b.withColumn(
        id_col,
        (start_col.cast("long") + _offsets_column(F.col("_bucket"), counts, n) + F.row_number().over(w) - 1).cast("long"),
    )
    return numbered.drop("_bucket")


def running_sum(df: DataFrame, order_cols: list[str], value_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over all rows up to and
    including this one in ``order_cols`` order (a total order, first column
    numeric), computed bucket by bucket."""
    b, n = _bucketed(df, order_cols, ordered=True)
    sums = {r["_bucket"]: r["s"] for r in b.groupBy("_bucket").agg(F.sum(value_col).alias("s")).collect()}
    w = Window.partitionBy("_bucket").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return b.withColumn(
        out_col, (_offsets_column(F.col("_bucket"), sums, n) + F.sum(value_col).over(w)).cast("long")
    ).drop("_bucket")


def next_surrogate_key(history: DataFrame, id_col: str = "id") -> DataFrame:
    """One row, ``next_id``: the largest id plus one, 1 for an empty table."""
    return history.agg((F.coalesce(F.max(id_col), F.lit(0)) + 1).cast("long").alias("next_id"))


def allocate_keys(rows: DataFrame, used_ids: DataFrame, start: int = 1, key: str = "src_id") -> DataFrame:
    """Give each row the smallest unused ids from ``start`` upward.

    ``rows`` holds distinct keys; sorted by key, the k-th row receives the
    k-th smallest integer >= ``start`` that ``used_ids`` (column ``id``) does
    not hold.  Output: ``key, new_id``.

    For the j-th smallest used id u_j >= start there are
    ``u_j - start - (j - 1)`` free integers below it.  The k-th free integer is
    ``start + k - 1 + J`` where J counts used ids with fewer than k free
    integers below them: a running sum over the merged, sorted coordinates.
    Used ids with the same count of free integers below them collapse into
    one weighted entry first, so a dense block of used ids is a single row.
    """
    used = used_ids.select(F.col("id").cast("long").alias("u")).where(F.col("u") >= start).distinct()
    used = assign_dense_ids(used, 1, ["u"], id_col="j", ordered=True)
    gaps = (
        used.select((F.col("u") - start - (F.col("j") - 1)).alias("x"))
        .groupBy("x").agg(F.count(F.lit(1)).alias("w"))
        .withColumn("tag", F.lit(0))
    )
    ranked = assign_dense_ids(rows.select(key).where(F.col(key).isNotNull()), 1, [key], id_col="k", ordered=True)
    wanted = ranked.select((F.col("k") - 1).alias("x"), F.lit(0).cast("long").alias("w"), F.lit(1).alias("tag"), key, "k")
    merged = gaps.select("x", "w", "tag", F.lit(None).cast("long").alias(key), F.lit(None).cast("long").alias("k"))
    merged = merged.unionByName(wanted)
    with_j = running_sum(merged, ["x", "tag", key], "w", "J")
    return with_j.where(F.col("tag") == 1).select(
        F.col(key), (F.lit(start) + F.col("k") - 1 + F.col("J")).cast("long").alias("new_id")
    )


def rekey(df: DataFrame, key: str = "id", order_by: str = "seq") -> DataFrame:
    """Move the business key to ``src_id`` and number rows 1..n by ``order_by``."""
    moved = df.withColumnRenamed(key, "src_id").checkpoint()
    return assign_dense_ids(moved, 1, [order_by], id_col=key, ordered=True)


# DuckDB statements of the same results, for the tests.
NEXT_SURROGATE_KEY_SQL = """
SELECT 'lead_history' AS table_name, coalesce(max(id), 0) + 1 AS next_id FROM lead_history
UNION ALL
SELECT 'sale_history', coalesce(max(id), 0) + 1 FROM sale_history
"""

REKEYED_SALES_SQL = """
SELECT row_number() OVER (ORDER BY seq) AS id, id AS src_id, load_date, seq
FROM sale_landing WHERE load_date = (SELECT min(load_date) FROM sale_landing)
"""

ALLOCATED_KEYS_SQL = """
WITH fresh AS (
  SELECT DISTINCT id AS src_id FROM lead_landing
  WHERE id IS NOT NULL AND id NOT IN (SELECT src_id FROM lead_history)),
ranked AS (SELECT src_id, row_number() OVER (ORDER BY src_id) AS k FROM fresh),
free AS (
  SELECT n, row_number() OVER (ORDER BY n) AS k
  FROM range(1, (SELECT count(*) FROM fresh) + (SELECT count(*) FROM lead_history) + 2) t(n)
  WHERE n NOT IN (SELECT id FROM lead_history))
SELECT r.src_id, f.n AS new_id FROM ranked r JOIN free f USING (k)
"""
