"""Change detection between a cleaned batch and the current history.

Equality is column by column with ``eqNullSafe``: NULL equals NULL, a NULL
against a value differs; a stored NaN counts as NULL, as cleaned batches hold
none.  A row hash would be cheaper to compare but
``xxhash64(NULL, 'a')`` equals ``xxhash64('a', NULL)``, so it is not used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

from dimforge.tables import TableSpec


def current_rows(history: DataFrame) -> DataFrame:
    """Rows whose ``is_current`` is true; NULL counts as not current.
    The predicate reaches the Parquet scan as a pushed filter."""
    return history.where(F.col("is_current") == F.lit(True))


def nan_as_null(c: Column, data_type: DataType) -> Column:
    """The column with NaN as NULL, if its type can hold NaN."""
    return F.when(~F.isnan(c), c) if isinstance(data_type, (DoubleType, FloatType)) else c


def all_equal(pairs: list[tuple[Column, Column]]) -> Column:
    """True when every pair is equal, NULL equal to NULL."""
    if not pairs:
        return F.lit(True)
    return reduce(lambda a, b: a & b, [x.eqNullSafe(y) for x, y in pairs])


def _blank_as_null(c: Column, is_text: bool) -> Column:
    return F.nullif(c, F.lit("")) if is_text else c


def exclude_unchanged(batch: DataFrame, current: DataFrame, spec: TableSpec) -> DataFrame:
    """Batch rows for which no current history row has the same key and
    equal attributes (NULL equals NULL, '' equals NULL in text).  Repeated
    batch rows are kept; new and changed rows pass."""
    text = {f.name for f in batch.schema.fields if isinstance(f.dataType, StringType)}
    b = batch.alias("b")
    types = {f.name: f.dataType for f in current.schema.fields}
    c = current.select("src_id", *[nan_as_null(F.col(a), types[a]).alias(a) for a in spec.tracked]).alias("c")
    cond = [F.col(f"b.{spec.key}") == F.col("c.src_id")]
    cond += [
        _blank_as_null(F.col(f"b.{a}"), a in text).eqNullSafe(_blank_as_null(F.col(f"c.{a}"), a in text))
        for a in spec.tracked
    ]
    return b.join(c, cond, "left_anti")


def compare_to_current(batch_latest: DataFrame, current: DataFrame, spec: TableSpec) -> DataFrame:
    """Join each batch key to its current rows and flag equality.

    Output: the batch row's columns, ``cur_id``, ``cur_version`` and ``same``
    (NULL when the key has no current row).  The join shuffles both sides by
    key once; later per-key steps reuse that partitioning.
    """
    b = batch_latest.alias("b")
    types = {f.name: f.dataType for f in current.schema.fields}
    c = current.select(
        F.col("id").alias("cur_id"), F.col("src_id"), F.col("version_id").alias("cur_version"),
        *[nan_as_null(F.col(a), types[a]).alias(f"cur_{a}") for a in spec.tracked],
    ).alias("c")
    joined = b.join(c, F.col(f"b.{spec.key}") == F.col("c.src_id"), "left")
    same = F.when(
        F.col("cur_id").isNotNull(),
        all_equal([(F.col(f"b.{a}"), F.col(f"c.cur_{a}")) for a in spec.tracked]),
    )
    return joined.select("b.*", "cur_id", "cur_version", same.alias("same"))


def classify_changes(batch_latest: DataFrame, current: DataFrame, spec: TableSpec) -> DataFrame:
    """Label each batch key ``new``, ``changed`` or ``unchanged``.

    A key is unchanged when some current row equals the batch row on every
    tracked attribute, new when it has no current row, changed otherwise.
    """
    cmp = compare_to_current(batch_latest, current, spec)
    per_key = cmp.groupBy(spec.key).agg(
        F.count("cur_id").alias("n_current"), F.max(F.col("same").cast("int")).alias("any_same")
    )
    change = (
        F.when(F.col("n_current") == 0, F.lit("new"))
        .when(F.col("any_same") == 1, F.lit("unchanged"))
        .otherwise(F.lit("changed"))
    )
    return per_key.select(F.col(spec.key).alias("src_id"), change.alias("change"))
