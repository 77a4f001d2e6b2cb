"""The daily loads: landing batch to type 2 history.

One load, for one ``load_date``:

1. clean the batch (exact repeats dropped, text repaired, values typed) and
   stage it as a table, so later steps never recompute the cleaning;
2. report constraint breaches and set aside (quarantine) rows missing a
   required key, flag or number;
3. correct the free-text column through the correction cache (leads);
4. keep the latest row per key and compare it with the current history;
5. number the new versions, append them and commit the run with its counts.

A load whose ``load_date`` is already committed returns the stored history
unchanged, so reruns and retries are safe.  A load stopped part-way leaves
an uncommitted run folder that is ignored.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.operators.constraints import check_constraints
from dimforge.operators.correction import Corrector, correct_with_cache
from dimforge.operators.dedup import latest_per_key
from dimforge.operators.scd2 import merge_rows, number_new_rows
from dimforge.plans.cleaning import clean_table, split_quarantine
from dimforge.sources.store import CorrectionCache, HistoryStore
from dimforge.tables import TableSpec


def midnight(load_date) -> _dt.datetime:
    d = load_date if isinstance(load_date, _dt.date) else _dt.date.fromisoformat(str(load_date))
    return _dt.datetime(d.year, d.month, d.day)


def load_dates(landing: DataFrame, batch: str = "load_date") -> list:
    """Distinct batch dates, ascending (one small row per date)."""
    return [r[0] for r in landing.select(batch).distinct().orderBy(batch).collect()]


def _step(on_step: Callable[[str], None] | None, name: str) -> None:
    if on_step is not None:
        on_step(name)


def daily_load(
    spark: SparkSession,
    landing: DataFrame,
    store: HistoryStore,
    spec: TableSpec,
    load_date,
    as_of=None,
    corrector: Corrector | None = None,
    cache: CorrectionCache | None = None,
    on_step: Callable[[str], None] | None = None,
) -> DataFrame:
    """Load the ``load_date`` batch of ``landing`` into ``store`` and return
    the new history.  ``on_step`` is called with each step's name as it
    finishes (progress reporting, or stopping a run in tests)."""
    load_date = load_date if isinstance(load_date, _dt.date) else _dt.date.fromisoformat(str(load_date))
    if store.is_loaded(load_date):
        return store.read()
    as_of = as_of or midnight(load_date)
    run = store.new_run(load_date)
    folder = store.run_path(run)

    batch = landing.where(F.col(spec.batch) == F.lit(load_date))
    clean_table(batch, spec).write.parquet(f"{folder}/cleaned")
    cleaned = spark.read.parquet(f"{folder}/cleaned")
    _step(on_step, "cleaned")

    loadable, quarantined = split_quarantine(cleaned, spec)
    store.set_aside(run, quarantined)
    check_constraints(cleaned, spec).write.parquet(f"{folder}/constraints")
    _step(on_step, "checked")

    keys = loadable.select(spec.key)
    if spec.free_text and corrector is not None and cache is not None:
        loadable = correct_with_cache(loadable, spec.free_text, corrector, cache)
        _step(on_step, "corrected")

    latest_per_key(loadable.select(*spec.columns, spec.order_by), spec.key, spec.order_by).write.parquet(f"{folder}/latest")
    latest = spark.read.parquet(f"{folder}/latest")
    new = merge_latest(store, run, latest, spec, as_of, on_step)

    counts = {"rows_read": batch.count(), **load_counts(cleaned.count(), keys, new, store.several_current(), spec)}
    counts["repeats_dropped"] = counts["rows_read"] - cleaned.count()
    store.commit(run, load_date, as_of, counts)
    _step(on_step, "committed")
    return store.read()


def merge_latest(store: HistoryStore, run: str, latest: DataFrame, spec: TableSpec, as_of, on_step: Callable[[str], None] | None = None) -> DataFrame:
    """Store the versions that the last rows of a batch's keys add; returns them, without their ids."""
    path = f"{store.run_path(run)}/changes"
    merge_rows(store.current(), latest, spec, as_of, only_changes=True).write.parquet(path)
    changes = store.spark.read.parquet(path)
    _step(on_step, "merged")

    new = changes.where(F.col("_kind").isin("next", "first"))
    store.add_versions(run, number_new_rows(new.drop("_kind"), store.next_id(), materialize=False))
    _step(on_step, "numbered")
    return new


def load_counts(cleaned: int, keys: DataFrame, new: DataFrame, several: DataFrame, spec: TableSpec) -> dict[str, int]:
    """What became of the cleaned rows of a load, each counted once.

    ``keys`` are the keys of all loadable rows and ``new`` the versions that
    the load adds.  Keys in ``several`` had several current rows when the
    history began; what a load does with them is counted apart.
    """
    per_key = keys.groupBy(F.col(spec.key).alias("src_id")).agg(F.count(F.lit(1)).alias("rows"))
    label = (
        F.when(F.col("several"), F.lit("several_current")).when(F.col("_kind") == "first", F.lit("new_keys"))
        .when(F.col("_kind") == "next", F.lit("changed_keys")).otherwise(F.lit("unchanged_keys"))
    )
    found = (
        per_key.join(new.select("src_id", "_kind"), "src_id", "left").join(several.withColumn("several", F.lit(True)), "src_id", "left")
        .groupBy(label.alias("label")).agg(F.count(F.lit(1)).alias("keys"), F.sum("rows").alias("rows")).collect()
    )
    counts = dict.fromkeys(("new_keys", "changed_keys", "unchanged_keys", "several_current"), 0) | {r["label"]: r["keys"] for r in found}
    loadable = sum(r["rows"] for r in found)
    return counts | {"quarantined": cleaned - loadable, "superseded": loadable - sum(r["keys"] for r in found)}


def backfill(
    spark: SparkSession,
    landing: DataFrame,
    store: HistoryStore,
    spec: TableSpec,
    corrector: Corrector | None = None,
    cache: CorrectionCache | None = None,
) -> DataFrame:
    """Apply every batch of ``landing`` in date order, each as a daily load
    at its own midnight; returns the final history."""
    history = store.read()
    for d in load_dates(landing, spec.batch):
        history = daily_load(spark, landing, store, spec, d, corrector=corrector, cache=cache)
    return history


def correct_load(
    spark: SparkSession,
    landing: DataFrame,
    store: HistoryStore,
    spec: TableSpec,
    load_date,
    corrector: Corrector | None = None,
    cache: CorrectionCache | None = None,
) -> DataFrame:
    """Put right a past load whose extract was wrong; returns the new history.

    ``landing`` holds the right extract of ``load_date`` and those of the dates
    loaded after it.  Starting from the history before that date, all of them
    are loaded again in a store of their own, and the result then takes the
    place of the stored history in one commit.  The later loads' cleaned rows
    are stored and only merged again, unless the history was replaced since.
    A correction that stops leaves the stored history as it was, and repeating
    it gives the same rows.
    """
    dates = list(dict.fromkeys(r["load_date"] for r in store.commits()))
    again = HistoryStore(spark, f"{store.root}/corrections/{store.new_run(load_date)}", store.ddl, store.read(before=load_date))
    for d in dates[dates.index(load_date):]:
        latest = store.latest_rows(d) if d != load_date else None
        if latest is None or not set(spec.columns) <= set(latest.columns):
            daily_load(spark, landing, again, spec, d, corrector=corrector, cache=cache)
        else:
            run = again.new_run(d)
            merge_latest(again, run, latest, spec, midnight(d))
            again.commit(run, d, midnight(d))
    store.replace(again.read())
    return store.read()


def initial_load(
    spark: SparkSession,
    landing: DataFrame,
    store: HistoryStore,
    spec: TableSpec,
    corrector: Corrector | None = None,
    cache: CorrectionCache | None = None,
) -> DataFrame:
    """First load into an empty store: every key of the earliest batch
    becomes version 1 with ids 1..n."""
    first = landing.agg(F.min(spec.batch)).collect()[0][0]
    return daily_load(spark, landing, store, spec, first, corrector=corrector, cache=cache)
