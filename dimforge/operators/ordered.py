"""Rows of each key in order, with no key too large for a task.

Windows per key put all rows of a key into one task.  Here a key that holds
more than a task's share is cut into parts along its order.  Every part is
worked on by itself; what it needs from its neighbours, the row before it or
the sum so far, comes from a table with one row per part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def microseconds(timestamp: str) -> Column:
    """A ``timestamp_ntz`` column as microseconds since 1970."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(timestamp))


class OrderedRows:
    """``rows`` by ``key``, each key's rows in the order of ``order_by``; rows without a key are left out.

    ``position`` is a number that rises with the first of ``order_by``; rows of
    a key with equal positions stay together.  ``share`` is the largest number
    of rows of one key that a task should take, by default an even share.  At
    most as many keys as there are shares exceed it, and only their bounds pass
    through the driver.
    """

    def __init__(self, rows: DataFrame, key: str, order_by: list[str], position: Column, share: int | None = None):
        self.key, self.order_by = key, order_by
        rows = rows.where(F.col(key).isNotNull()).withColumn("_position", position.cast("long"))
        sizes = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        if share is None:
            share = (sizes.agg(F.sum("n")).first()[0] or 0) // int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) + 1
        large = {r[key]: r["n"] for r in sizes.where(F.col("n") > share).collect()}
        self.split = bool(large)
        if not self.split:
            self.rows = rows.withColumn("_part", F.lit(0)).drop("_position")
            return
        steps = -(-max(large.values()) // share)
        at = [i / steps for i in range(1, steps)]
        bounds = rows.where(F.col(key).isin(list(large))).groupBy(F.col(key).alias("_of")).agg(F.percentile_approx("_position", at, 100 * steps).alias("_bounds"))
        few = rows.sparkSession.createDataFrame(bounds.collect(), bounds.schema)
        part = F.size(F.filter("_bounds", lambda b: b < F.col("_position")))
        self.rows = (
            rows.join(F.broadcast(few), F.col(key) == F.col("_of"), "left")
            .withColumn("_large", F.col("_of").isNotNull()).withColumn("_part", F.when(F.col("_large"), part).otherwise(0))
            .drop("_position", "_bounds", "_of")
        )

    def _with(self, rows: DataFrame) -> OrderedRows:
        same = object.__new__(OrderedRows)
        same.key, same.order_by, same.split, same.rows = self.key, self.order_by, self.split, rows
        return same

    def where(self, condition: Column) -> OrderedRows:
        return self._with(self.rows.where(condition))

    def checkpoint(self) -> OrderedRows:
        """The same rows, written once; worth it before several steps that look across parts."""
        return self._with(self.rows.checkpoint())

    def _carried(self, value: Column, across) -> DataFrame:
        """For each part of a large key, ``across`` applied to one ``value`` per part in order, as ``_carried``."""
        parts = self.rows.where("_large").groupBy(self.key, "_part").agg(value.alias("_value"))
        found = parts.select(F.col(self.key).alias("_key"), F.col("_part").alias("_at"), across(F.col("_value"), Window.partitionBy(self.key).orderBy("_part")).alias("_carried"))
        return self.rows.join(F.broadcast(found), (F.col(self.key) == F.col("_key")) & (F.col("_part") == F.col("_at")), "left").drop("_key", "_at")

    def _window(self):
        return Window.partitionBy(self.key, "_part").orderBy(*self.order_by)

    def neighbour(self, name: str, value: Column, after: bool = False) -> OrderedRows:
        """Add the value in the row before (or after) of the same key, NULL for the first (or last)."""
        move, edge = (F.lead, F.min_by) if after else (F.lag, F.max_by)
        packed, order = F.struct(value.alias("v")), F.struct(*self.order_by)
        here = move(packed).over(self._window())
        if self.split:
            rows = self._carried(edge(packed, order), lambda v, w: move(v).over(w)).withColumn(name, F.coalesce(here, F.col("_carried"))["v"]).drop("_carried")
        else:
            rows = self.rows.withColumn(name, here["v"])
        return self._with(rows)

    def sum_before(self, name: str, value: Column) -> OrderedRows:
        """Add the sum of the value over all earlier rows of the same key, 0 for the first."""
        earlier = (Window.unboundedPreceding, -1)
        here = F.coalesce(F.sum(value).over(self._window().rowsBetween(*earlier)), F.lit(0))
        if self.split:
            rows = self._carried(F.sum(value), lambda v, w: F.sum(v).over(w.rowsBetween(*earlier))).withColumn(name, here + F.coalesce("_carried", F.lit(0))).drop("_carried")
        else:
            rows = self.rows.withColumn(name, here)
        return self._with(rows)
