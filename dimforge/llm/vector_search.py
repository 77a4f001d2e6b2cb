"""The best-scoring vectors for many queries: exact by tiles, or approximate by trees.

Vectors are packed into shards of a bounded size. Every block of queries meets
every shard once, as one task-sized tile, and leaves its best few; these lists
are merged in a tree of bounded fan-in, so no task sees all shards' results.

``exact`` scores a tile by one matrix product. ``approximate`` gives each shard
a vantage-point tree: a node splits its vectors by their distance to one of
them, and the triangle inequality shows which side can't hold a nearer vector.
Inner products become distances by one more component that brings all vectors
of the shard to equal length.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.llm.storage import stored

SHARD_VECTORS, FAN_IN, LEAF = 8192, 32, 128
Best = Callable[[np.ndarray, np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]]


def pack(vectors: DataFrame, size: int) -> DataFrame:
    """Rows (id, vector) as shards: the ids in rising order, and the vectors end to end with zeros behind short ones."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size).sort_by("id")
                lists = part["vector"].to_pylist()
                flat = np.zeros((len(lists), max(map(len, lists))))
                for row, values in zip(flat, lists):
                    row[:len(values)] = values
                yield pa.record_batch({"ids": [part["id"].to_numpy().tobytes()], "vectors": [flat.tobytes()]})

    return vectors.mapInArrow(fill, "ids binary, vectors binary").withColumn("shard", F.monotonically_increasing_id())


def ask(shards: DataFrame, every: int) -> DataFrame:
    """Of the shards, the vectors whose id is divisible by ``every``, in blocks: ids, vectors, and where each comes from."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], np.int64)
                chosen = np.flatnonzero(ids % every == 0)
                vectors = np.frombuffer(row["vectors"]).reshape(len(ids), -1)
                if len(chosen):
                    yield pa.record_batch({"home": [row["shard"]], "query_ids": [ids[chosen].tobytes()], "places": [chosen.tobytes()], "queries": [vectors[chosen].tobytes()]})

    return shards.mapInArrow(pick, "home long, query_ids binary, places binary, queries binary")


def highest(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the k highest scores of each row, equal ones by lower column; -inf takes no part."""
    k = min(k, scores.shape[1])
    least = np.partition(scores, -k, axis=1)[:, -k]
    row, column = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    return row[rank < k], column[rank < k]


def best_in_tile(queries: np.ndarray, shard: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, vector and inner product of each query's k best; ``own`` is the query's own place in the shard, or -1."""
    scores = queries @ shard.T
    mine = np.flatnonzero(own >= 0)
    scores[mine, own[mine]] = -np.inf
    row, column = highest(scores, k)
    return row, column, scores[row, column]


def tree_search(factor: float) -> Best:
    """A search like ``best_in_tile`` through a vantage-point tree.

    A side is left out when ``factor`` times the query's distance to the border
    exceeds its k-th best distance so far: 1 is exact, more is faster.
    """

    def search(queries: np.ndarray, shard: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lengths = np.einsum("ij,ij->i", shard, shard)
        points = np.column_stack([shard, np.sqrt(np.maximum(lengths.max() - lengths, 0))])
        asked = np.column_stack([queries, np.zeros(len(queries))])
        size = np.einsum("ij,ij->i", asked, asked) + lengths.max()
        near = np.full((len(asked), k), np.inf)
        found = np.full((len(asked), k), -1)

        def distances(q: np.ndarray, members: np.ndarray) -> np.ndarray:
            return np.sqrt(np.maximum(size[q, None] - 2 * (asked[q] @ points[members].T), 0))

        def build(members: np.ndarray) -> tuple | np.ndarray:
            if len(members) <= LEAF:
                return members
            vantage, half = members[len(members) // 2], len(members) // 2
            gaps = np.sqrt(((points[members] - points[vantage]) ** 2).sum(1))
            order = np.argsort(gaps, kind="stable")
            return vantage, gaps[order[half]], build(np.sort(members[order[:half]])), build(np.sort(members[order[half:]]))

        def visit(node: tuple | np.ndarray, q: np.ndarray) -> None:
            if not len(q):
                return
            if isinstance(node, np.ndarray):
                d = distances(q, node)
                d[own[q, None] == node] = np.inf
                both, names = np.column_stack([near[q], d]), np.column_stack([found[q], np.broadcast_to(node, d.shape)])
                order = np.argsort(both, axis=1, kind="stable")[:, :k]
                near[q], found[q] = np.take_along_axis(both, order, 1), np.take_along_axis(names, order, 1)
                return
            vantage, border, inner, outer = node
            gap = distances(q, np.array([vantage]))[:, 0] - border
            visit(inner, q[gap < 0])
            visit(outer, q[gap >= 0])
            open_still = np.abs(gap) * factor <= near[q, -1]
            visit(outer, q[(gap < 0) & open_still])
            visit(inner, q[(gap >= 0) & open_still])

        visit(build(np.arange(len(points))), np.arange(len(asked)))
        row, place = np.nonzero(np.isfinite(near))
        column = found[row, place]
        return row, column, np.einsum("ij,ij->i", queries[row], shard[column])

    return search


def top_matches(df: DataFrame, every: int, k: int, best: Best = best_in_tile, id_column: str = "vec_id", vector_column: str = "embedding",
                scale: int | None = None, skip_zero: bool = False) -> DataFrame:
    """For each row whose id is divisible by ``every``, the k other rows with the highest inner product.

    Returns ``query_id``, ``rank`` from 1, the id column and ``score``, equal
    scores by smaller id. With ``scale`` each component x first becomes
    ``floor(scale * x)`` and scores are whole numbers (exact below 2**53).
    Rows without an id, and vectors that are null, empty or hold null or
    non-finite components, take no part, nor do vectors of zeros with
    ``skip_zero``. Shorter vectors count as ending in zeros. Rows with equal ids
    are searched one by one, and find each other.
    """
    values = F.col(vector_column).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    taken = df.where(F.col(id_column).isNotNull() & (F.size(values) > 0) & finite)
    if skip_zero:
        taken = taken.where(F.exists(values, lambda x: x != 0))
    if scale:
        values = F.transform(values, lambda x: F.floor(x * scale).cast("double"))

    shards = stored(pack(taken.select(F.col(id_column).cast("long").alias("id"), values.alias("vector")), SHARD_VECTORS), "vector_shards")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                tile = batch.slice(i, 1).to_pylist()[0]
                ids, asked, places = (np.frombuffer(tile[c], np.int64) for c in ("ids", "query_ids", "places"))
                shard, queries = np.frombuffer(tile["vectors"]).reshape(len(ids), -1), np.frombuffer(tile["queries"]).reshape(len(asked), -1)
                width = min(shard.shape[1], queries.shape[1])
                own = places if tile["home"] == tile["shard"] else np.full(len(asked), -1)
                row, column, score = best(queries[:, :width], shard[:, :width], own, k)
                order = np.argsort(row, kind="stable")
                tops = pa.StructArray.from_arrays([pa.array(-score[order]), pa.array(ids[column[order]])], ["less", "id"])
                edges = np.searchsorted(row[order], np.arange(len(asked) + 1)).astype(np.int32)
                yield pa.record_batch({"home": np.full(len(asked), tile["home"]), "place": places, "query_id": asked,
                                       "part": np.full(len(asked), tile["shard"]), "top": pa.ListArray.from_arrays(pa.array(edges), tops)})

    # Blocks of queries against shards, one row each: as many tiles as there are matrix products to do.
    tiles = shards.hint("shuffle_replicate_nl").crossJoin(stored(ask(shards, every), "query_blocks"))
    lists = tiles.mapInArrow(search, "home long, place long, query_id long, part long, top array<struct<less: double, id: long>>")
    groups = FAN_IN ** max(0, math.ceil(math.log(max(shards.count(), 1), FAN_IN)) - 1)
    lists = lists.withColumn("part", F.pmod(F.xxhash64("part"), F.lit(groups)))
    while True:
        lists = lists.groupBy("home", "place", "query_id", "part").agg(F.slice(F.sort_array(F.flatten(F.collect_list("top"))), 1, k).alias("top"))
        if groups == 1:
            break
        groups //= FAN_IN
        lists = lists.withColumn("part", F.pmod("part", F.lit(groups)))
    score = (-F.col("match.less")).cast("long" if scale else "double")
    return lists.select("query_id", F.posexplode("top").alias("rank", "match")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), F.col("match.id").alias(id_column), score.alias("score"))
