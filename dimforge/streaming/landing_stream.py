"""Streaming form of the daily loads.

An extract arrives as any number of files, so a date can only be loaded once
all of them are there. Whoever delivers the files then adds one small record
with the date to a second folder. That folder is the stream: for every date
announced, ascending, the date's whole extract is read and applied as a daily
load. Progress is kept in the stream's checkpoint, and the history store's
commit log makes a replayed announcement a no-op, so after a restart no date is
applied twice and none is skipped. How many rows each date had is kept beside
the history; if more turn up for a loaded date, the stream stops with an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.operators.correction import Corrector
from dimforge.plans.loads import daily_load, load_dates
from dimforge.sources.store import CorrectionCache, HistoryStore, read_or_empty
from dimforge.tables import TableSpec

ARRIVED_DDL = "load_date date, n_rows bigint"


class LateRows(Exception):
    """Rows arrived for a date that is already loaded."""


def announce(dates: DataFrame, folder: str, batch: str = "load_date") -> None:
    """Say that the extracts of these dates are complete."""
    dates.select(F.col(batch).cast("date").alias("load_date")).distinct().write.mode("append").parquet(folder)


def apply_dates(
    landing_dir: str,
    landing_ddl: str,
    store: HistoryStore,
    spec: TableSpec,
    corrector: Corrector | None = None,
    cache: CorrectionCache | None = None,
):
    """A ``foreachBatch`` function loading every date of a micro-batch of announcements."""
    arrived_dir = f"{store.root}/arrived"

    def apply(announced: DataFrame, batch_id: int) -> None:
        spark = announced.sparkSession
        landing = spark.read.schema(landing_ddl).parquet(landing_dir)
        counts = landing.groupBy(F.col(spec.batch).alias("load_date")).agg(F.count(F.lit(1)).alias("n_rows"))
        known = read_or_empty(spark, arrived_dir, ARRIVED_DDL).distinct()
        late = counts.join(known.withColumnRenamed("n_rows", "loaded"), "load_date").where("n_rows <> loaded")
        for row in late.orderBy("load_date").take(1):
            raise LateRows(f"{row['load_date']}: {row['loaded']} rows were loaded, {row['n_rows']} are there now")
        for d in load_dates(announced):
            if known.where(F.col("load_date") == F.lit(d)).isEmpty():
                counts.where(F.col("load_date") == F.lit(d)).write.mode("append").parquet(arrived_dir)
            daily_load(spark, landing, store, spec, d, corrector=corrector, cache=cache)

    return apply


def stream_load(
    spark: SparkSession,
    landing_dir: str,
    landing_ddl: str,
    complete_dir: str,
    store: HistoryStore,
    spec: TableSpec,
    checkpoint_dir: str,
    corrector: Corrector | None = None,
    cache: CorrectionCache | None = None,
    until_caught_up: bool = True,
):
    """Start the stream over the announcements in ``complete_dir``.

    With ``until_caught_up`` the stream processes what is there and stops
    (``availableNow``), and the final history is returned; otherwise the
    running query is returned.
    """
    writer = (
        spark.readStream.schema("load_date date").parquet(complete_dir)
        .writeStream.foreachBatch(apply_dates(landing_dir, landing_ddl, store, spec, corrector, cache))
        .option("checkpointLocation", checkpoint_dir)
    )
    if until_caught_up:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return store.read()
    return writer.start()
