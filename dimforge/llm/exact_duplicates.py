"""Documents with identical texts, found delivery by delivery.

The distinct texts of a delivery become an immutable snapshot: a table in
buckets by digest, with binary fuse filters over the digests. The next
delivery groups its own copies first. Its digests then pass the filters of the
snapshots before it; what no filter knows is new without reading any old text.
The rest joins the buckets, where the texts themselves are compared, and only
these few rows are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm.fuse_filter import build, may_hold
from dimforge.llm.storage import stored
from dimforge.session import new_work_path

# Digests in one filter; it takes about a hundred bytes each to build.
FILTER_KEYS = 1 << 19
# A text with over this share of all rows meets them by broadcast, so there are at most a thousand.
HEAVY_SHARE = 1000


@dataclass(frozen=True)
class Snapshot:
    """The distinct texts of one delivery: ``digest, text, keep_id, group_size`` in buckets, and ``part, filter``."""

    texts: DataFrame
    filters: DataFrame
    parts: int


def take_snapshot(delivery: DataFrame) -> Snapshot:
    """Group the rows ``id, text, digest`` by text and store them for good.

    Copies are counted before the shuffle, so a text that fills a third of the
    delivery crosses it once per task."""
    spark = delivery.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = delivery.groupBy("digest", "text").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    path = new_work_path(spark, "distinct_texts")
    table = path.rsplit("/", 1)[-1].replace("-", "_")
    texts.repartition(buckets, "digest").write.bucketBy(buckets, "digest").option("path", path).saveAsTable(table)
    held = spark.table(table)
    parts = held.count() // FILTER_KEYS + 1

    def summarise(rows: pa.Table) -> pa.Table:
        return pa.table({"part": rows["part"][:1], "filter": pa.array([build(rows["key"].to_numpy().view("u8"))], pa.binary())})

    filters = _keys(held, parts).groupBy("part").applyInArrow(summarise, "part int, filter binary")
    return Snapshot(held, stored(filters, "fuse_filters"), parts)


def _keys(texts: DataFrame, parts: int) -> DataFrame:
    key = F.xxhash64("digest")
    return texts.select("digest", key.alias("key"), F.pmod(key, F.lit(parts)).cast("int").alias("part"))


def known_texts(new: Snapshot, old: Snapshot) -> DataFrame:
    """The texts of ``new`` that ``old`` holds too: ``digest, keep_id, group_size`` as in ``new``."""
    shares = new.texts.count() // (old.parts * FILTER_KEYS) + 1
    share = F.pmod(F.xxhash64("key"), F.lit(shares)).cast("int")
    asked = _keys(new.texts, old.parts).withColumn("share", share).groupBy("part", "share")
    filters = old.filters.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1)))).groupBy("part", "share")

    def screen(rows: pa.Table, found: pa.Table) -> pa.Table:
        if not rows.num_rows or not found.num_rows:
            return rows.select(["digest"]).slice(0, 0)
        return rows.select(["digest"]).filter(pa.array(may_hold(found["filter"][0].as_py(), rows["key"].to_numpy().view("u8"))))

    possible = stored(asked.cogroup(filters).applyInArrow(screen, "digest binary"), "possible_digests")
    # The possible digests of a bucket fit in memory, and the buckets need no sort to be reduced to them.
    after, before = (x.texts.join(possible.hint("shuffle_hash"), "digest", "left_semi") for x in (new, old))
    pairs = after.join(before.select("digest", F.col("text").alias("old_text")), "digest")
    # As a plain equality, the text would become a join key, and the buckets by digest alone would be shuffled.
    return pairs.where(F.col("text").between(F.col("old_text"), F.col("old_text"))).select("digest", "keep_id", "group_size")


def exact_duplicates(deliveries: list[DataFrame], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For every row of every delivery, the group of rows with the same text.

    Columns: the id, ``keep_id`` (the group's largest id), ``group_size``,
    ``kept`` (whether the row has that id) and ``text_sha256``. A null text
    counts as empty. Rows that repeat both id and text are all marked alike. A
    null id yields to any other; where a group has no other, all its rows are
    kept. Empty deliveries add nothing.
    """
    rows = [d.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
            .withColumn("digest", F.unhex(F.sha2("text", 256))) for d in deliveries]
    snapshots: list[Snapshot] = []
    for delivery in rows:
        new = take_snapshot(delivery)
        own = new.texts.select("digest", "keep_id", "group_size")
        if snapshots:
            known = stored(reduce(DataFrame.unionByName, [known_texts(new, old) for old in snapshots]).dropDuplicates(["digest"]), "known_texts")
            later = known.select("digest", F.col("keep_id").alias("later_id"), F.col("group_size").alias("later_size"))
            size = F.col("group_size") + F.coalesce("later_size", F.lit(0))
            merged = groups.join(later, "digest", "left").select("digest", F.greatest("keep_id", "later_id").alias("keep_id"), size.alias("group_size"))
            groups = merged.unionByName(own.join(known, "digest", "left_anti"))
        else:
            groups = own
        snapshots.append(new)
    groups = stored(groups, "text_groups")

    everything = groups.agg(F.sum("group_size")).first()[0] or 0
    heavy = groups.where(F.col("group_size") * HEAVY_SHARE > everything).select("digest", F.struct("keep_id", "group_size").alias("heavy"))
    placed = reduce(DataFrame.unionByName, [d.drop("text") for d in rows])
    # Rows of heavy texts have met theirs; they spread over the next join by a key of their own.
    spread = F.when(F.col("heavy").isNull(), F.col("digest")).otherwise(F.unhex(F.hex(F.xxhash64("id"))))
    light = groups.select(F.col("digest").alias("at"), F.struct("keep_id", "group_size").alias("light"))
    found = F.coalesce("heavy", "light")
    return placed.join(F.broadcast(heavy), "digest", "left").withColumn("at", spread).join(light, "at", "left").select(
        F.col("id").alias(id_column), found["keep_id"].alias("keep_id"), found["group_size"].alias("group_size"),
        F.col("id").eqNullSafe(found["keep_id"]).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
