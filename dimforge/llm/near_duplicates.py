"""Near-duplicate documents by a chosen-path similarity join.

A document is its set of distinct word shingles; two are linked when their
sets' Jaccard similarity reaches the threshold. Documents with equal sets are
one class from the start. Classes go down several independent trees: at each
node they branch by the least of their shingles under that node's random order,
so a pair of similarity s stays together with probability s a level. A node
with few enough members is compared exhaustively on full sets; a larger one
branches on. What is still large at the last level is cut into portions that
all hold the same few pivots, so a crowd of copies meets through them. Members
that this leaves outside their crowd's largest component are then compared with
the whole crowd. Links are joined into components, named by their smallest
document id.

With nine trees and two levels a pair at similarity 0.8 is missed with
probability (1 - 0.64) ** 9 = 0.0001, and more similar pairs more rarely.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.llm.components import connect
from dimforge.llm.tokens import shingle_hashes, slices, word_hashes
from dimforge.llm.storage import stored

TREES, LEVELS, FIRST_LEVEL, NODE_SIZE, PIVOTS = 9, 4, 2, 400, 3
SLICE_BYTES = 4 << 20


def _sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles, sorted."""
    shingles, at = shingle_hashes(*word_hashes(column), words)
    for i in range(len(at) - 1):
        yield np.unique(shingles[at[i]:at[i + 1]])


def _class_id(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles, digest_size=16).digest()


def text_key(text: Column) -> Column:
    """A digest of a text; null for null."""
    return F.unhex(F.md5(text.cast("string").cast("binary")))


def keyed(df: DataFrame, text_column: str) -> DataFrame:
    """``df`` with its text as ``text`` and a digest of it as ``text_key``."""
    return df.withColumns({"text": F.col(text_column).cast("string"), "text_key": text_key(F.col(text_column))})


def describe(df: DataFrame, id_column: str, text_column: str, words: int, trees: int, levels: int) -> DataFrame:
    """Per row: id, text_key, n_shingles, class (digest of the shingle set, null if empty), least (for each tree and level, the least shingle)."""
    orders = np.random.default_rng(7).integers(1, 1 << 63, trees * levels, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text", SLICE_BYTES):
            sets = list(_sets(rows["text"], words))
            sizes = np.array([len(x) for x in sets], np.int64)
            full = np.flatnonzero(sizes)
            least = np.zeros((len(sets), len(orders)), np.uint64)
            if len(full):
                shingles, at = np.concatenate(sets), (np.cumsum(sizes) - sizes)[full]
                for j, order in enumerate(orders):
                    least[full, j] = np.minimum.reduceat(shingles * order, at)
            yield pa.record_batch({
                "id": rows["id"], "text_key": rows["text_key"], "n_shingles": sizes, "class": pa.array([_class_id(x) if len(x) else None for x in sets], pa.binary()),
                "least": pa.FixedSizeListArray.from_arrays(pa.array(least.view(np.int64).ravel()), len(orders)).cast(pa.list_(pa.int64()))})

    source = keyed(df, text_column).select(F.col(id_column).alias("id"), "text_key", "text")
    return source.mapInArrow(read, f"id {source.schema['id'].dataType.simpleString()}, text_key binary, n_shingles long, class binary, least array<long>")


def nodes(classes: DataFrame, trees: int, levels: int, node_size: int) -> DataFrame:
    """Members (class) of every node to be compared (node), each at the first level where it is small enough.

    ``crowd`` names the node that a portion was cut from; null for whole nodes.
    """
    def path(level: int) -> Column:
        return F.xxhash64(F.col("tree"), *[F.element_at("least", F.col("tree") * levels + i + 1) for i in range(level)])

    each_tree = F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree")
    tops = classes.select("class", "least", each_tree).select("class", "tree", path(FIRST_LEVEL).alias("node"))
    members = tops.join(tops.groupBy("node").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "node")
    small = members.where(F.col("n") <= node_size).select("class", "node", F.lit(None).cast("long").alias("crowd"))
    large = members.where(F.col("n") > node_size).select("class", "tree").join(classes, "class")
    steps = large.select("class", "tree", F.posexplode(F.array(*[path(level) for level in range(FIRST_LEVEL, levels + 1)])).alias("level", "node"))
    counts = steps.groupBy("node").agg(F.count(F.lit(1)).alias("n"), *[F.min(F.struct(F.xxhash64("class", F.lit(i)), "class"))["class"].alias(f"pivot{i}") for i in range(PIVOTS)])
    steps = steps.join(counts, "node")
    last = levels - FIRST_LEVEL
    stop = steps.groupBy("class", "tree").agg(
        F.min_by(F.struct("node", "n", *[f"pivot{i}" for i in range(PIVOTS)]), F.when((F.col("n") <= node_size) | (F.col("level") == last), F.col("level"))).alias("at")).select("class", "at.*")
    portions = F.ceil(F.col("n") / node_size)
    cut = stop.select("class", F.xxhash64("node", F.pmod(F.xxhash64("class"), portions)).alias("node"), F.when(F.col("n") > node_size, F.col("node")).alias("crowd"))
    pivots = stop.where(F.col("n") > node_size).select("node", "n", *[f"pivot{i}" for i in range(PIVOTS)]).distinct().select(
        F.explode(F.array(*[f"pivot{i}" for i in range(PIVOTS)])).alias("class"), "node", F.explode(F.sequence(F.lit(0).cast("long"), portions - 1)).alias("portion"))
    return small.unionByName(cut).unionByName(pivots.select("class", F.xxhash64("node", "portion").alias("node"), F.col("node").alias("crowd"))).distinct()


def outsiders(crowds: DataFrame, groups: DataFrame, node_size: int) -> DataFrame:
    """Members (class, component) of the nodes in which all that is outside a crowd's largest component meets the whole crowd.

    ``crowds`` has each crowd's members (class, crowd), ``groups`` the components found so far.
    """
    members = crowds.join(groups, F.col("class") == F.col("item"), "left").select("class", "crowd", F.coalesce("component", "class").alias("component"))
    parts = members.groupBy("crowd", "component").agg(F.count(F.lit(1)).alias("n"))
    sizes = parts.groupBy("crowd").agg(F.sum("n").alias("n"), F.max(F.struct("n", "component")).alias("top")).where("n > top.n").select(
        "crowd", F.col("top.component").alias("largest"), F.ceil(F.col("n") / node_size).alias("portions"), F.ceil((F.col("n") - F.col("top.n")) / node_size).alias("outer"))
    members = members.join(sizes, "crowd")

    def dealt(own: str, other: str, side: DataFrame) -> DataFrame:
        """Each member in its own portion, once for every portion of the other side."""
        return side.select("class", "component", "crowd", F.pmod(F.xxhash64("class"), F.col(own)).alias(own), F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other))

    both = dealt("portions", "outer", members).unionByName(dealt("outer", "portions", members.where("component != largest")))
    return both.select("class", "component", F.xxhash64("crowd", "portions", "outer").alias("node")).distinct()


def compare(sets: list[np.ndarray], percent: int, group: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links between sets that join up all that are similar enough, checked on the sets themselves.

    Every pair is compared unless links found before already connect it;
    ``group`` numbers the components that are known at the start.
    """
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(x) for x in sets])
    at = np.cumsum(sizes) - sizes
    group, links = np.arange(len(sets)) if group is None else group.copy(), []
    marked = np.zeros(codes.max() + 1, np.int32)
    for i in range(len(sets) - 1):
        if (group[i + 1:] == group[i]).all():
            continue
        own = codes[at[i]:at[i] + sizes[i]]
        marked[own] = 1
        common = np.add.reduceat(marked[codes[at[i + 1]:]], at[i + 1:] - at[i + 1])
        marked[own] = 0
        near = i + 1 + np.flatnonzero(100 * common >= percent * (sizes[i] + sizes[i + 1:] - common))
        for j in near.tolist():
            if group[j] != group[i]:
                links.append((i, j))
                group[group == group[j]] = group[i]
    return links


def near_duplicates(df: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5, percent: int = 80,
                    trees: int = TREES, levels: int = LEVELS, node_size: int = NODE_SIZE) -> DataFrame:
    """Component of every document under links of at least ``percent`` per cent Jaccard similarity.

    Returns for each input row the id column, ``n_shingles``, ``component_id``
    (the smallest id in its component), ``kept`` (whether that is its own) and
    ``text_key`` (a digest of the text, to tell rows with equal ids apart).
    Words ignore the case of A to Z. A text with fewer than ``words`` words is
    one shingle; one without words, or null, is linked with nothing. Rows with
    equal ids count one by one; rows whose id is null belong to a component
    through their text, and are kept if it has no id.
    """
    def link(rows: pa.Table) -> pa.Table:
        names, found = rows["class"].to_pylist(), []
        if len(names) > 1:
            known = rows["component"].combine_chunks().dictionary_encode().indices.to_numpy()
            found = compare(list(_sets(rows["text"].combine_chunks(), words)), percent, known)
        return pa.table({"a": pa.array([names[i] for i, _ in found], pa.binary()), "b": pa.array([names[j] for _, j in found], pa.binary())})

    rows = stored(describe(df, id_column, text_column, words, trees, levels), "shingle_sets")
    classes = stored(rows.where("class is not null").groupBy("class").agg(F.min("text_key").alias("text_key"), F.any_value("least").alias("least")), "shingle_classes")
    members = stored(nodes(classes, trees, levels, node_size), "nodes")
    crowds = members.where("crowd is not null").select("class", "crowd").distinct()
    members = members.select("class", "node").distinct()
    sizes = members.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("class").cast("decimal(20)")).alias("members")).where("n > 1")
    different = sizes.groupBy("n", "members").agg(F.min("node").alias("node")).select("node")
    members = stored(members.join(different, "node", "left_semi").join(classes.select("class", "text_key"), "class"), "members")

    def linked(members: DataFrame) -> DataFrame:
        """Links within every node of ``members`` (node, class, component, text_key)."""
        texts = keyed(df, text_column).select("text_key", "text").join(members.select("text_key").distinct(), "text_key", "left_semi").dropDuplicates(["text_key"])
        return members.join(texts, "text_key").select("node", "class", "component", "text").groupBy("node").applyInArrow(link, "a binary, b binary")

    links = stored(linked(members.withColumn("component", F.col("class"))), "near_links")
    groups = connect(links)
    if not crowds.isEmpty():
        apart = stored(outsiders(crowds, groups, node_size).join(classes.select("class", "text_key"), "class"), "outsiders")
        if not apart.isEmpty():
            groups = connect(links.unionByName(linked(apart)))
    own = rows.join(groups, F.col("class") == F.col("item"), "left").withColumn("component", F.coalesce("component", "class"))
    firsts = own.where("component is not null").groupBy("component").agg(F.min("id").alias("component_id"))
    out = own.join(firsts, "component", "left").withColumn("component_id", F.when(F.col("component").isNull(), F.col("id")).otherwise(F.col("component_id")))
    return out.select(F.col("id").alias(id_column), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"), "text_key")
