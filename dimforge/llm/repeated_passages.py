"""Long passages that repeat across documents, word for word or nearly so.

1. Seeds: half of all four-word runs, chosen by their hash alone, so that a
   passage with every fifth word changed still has some; and of every ``WINDOW``
   successive runs of ``LONG`` words the one with the least hash. Long runs lead
   to a text with the same passage even if all its phrases are common ones.
2. Matches: each seed that occurs in several documents is matched with its first
   occurrence in reading order. A passage that n documents share gives n - 1
   matches a seed, not all pairs. Seeds travel packed: each slice of texts asks
   every range of hashes once where its different seeds occur first, and only
   seeds that documents share become rows.
3. Chains: matches between the same two documents that lie in order in both are
   chained. Each match earns one point and each word of gap costs ``GAP_COST``;
   a Fenwick tree over positions finds every match's best predecessor.
4. Alignment: the words between and around the matches of a chain are compared,
   with one shift per gap. A chain is split where more than ``BREAK`` words
   differ on end; each part that is long and similar enough is a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimforge.llm.blocks import bucket_edges, pack, unpack
from dimforge.llm.tokens import shingle_hashes, slices, text_bytes, word_bounds, word_hashes
from dimforge.llm.storage import stored

WORDS, LONG, WINDOW, GAP_COST, MARGIN, BREAK = 4, 16, 12, 0.02, 40, 5
SLICE_BYTES, BUCKET_BYTES, SPANS_AT_ONCE = 4 << 20, 8 << 20, 2000
OCCURRENCE = ["block", "doc", "source_block", "source_doc"]
ANSWER = ["repeated", "docs", "ats", "source_blocks", "source_docs", "source_ats"]


def _slide(values: np.ndarray, width: int, pick: np.ufunc, fill: int) -> np.ndarray:
    """``pick`` over each value and the next ``width - 1``."""
    out, done = values, 1
    while done < width:
        step = min(done, width - done)
        out = pick(out, np.append(out[step:], np.full(step, fill, values.dtype))[:len(out)])
        done += step
    return out


def seeds(shingles: np.ndarray, at: np.ndarray, window: int) -> np.ndarray:
    """Indices of the runs that are the least of some window of runs in their text."""
    top = np.uint64((1 << 64) - 1)
    counts = np.diff(at)
    place = np.arange(len(shingles)) + np.repeat(np.arange(len(counts)) * window, counts)
    spread = np.full(len(shingles) + len(counts) * window, top)
    spread[place] = shingles
    least = _slide(spread, window, np.minimum, (1 << 64) - 1)
    least[spread == top] = 0
    best = _slide(least[::-1], window, np.maximum, 0)[::-1]
    chosen = (spread == best) & (spread != top)
    chosen[1:] &= spread[1:] != spread[:-1]
    return np.flatnonzero(chosen[place])


def short_seeds(shingles: np.ndarray) -> np.ndarray:
    """Indices of half of all different runs, the same ones in every text; of equal runs in a row only the first."""
    chosen = shingles & np.uint64(1) == 0
    chosen[1:] &= shingles[1:] != shingles[:-1]
    return np.flatnonzero(chosen)


def packed_seeds(rows: pa.RecordBatch, block: int, buckets: int) -> Iterator[dict[str, object]]:
    """The seeds of a slice of texts, one message for each size of run and range of hashes.

    ``seeds`` are the different ones in order, as steps from one to the next,
    ``docs`` and ``ats`` where each occurs first, and ``repeated`` which of them
    occur again: ``repeats`` times, at ``repeat_docs`` and ``repeat_ats``. Hashes
    keep as many bits as the number of ranges asks for: about one seed in
    16,000 then meets a different one with an equal hash.
    """
    dropped = np.uint64(max(30 - buckets.bit_length(), 0))
    words, first = word_hashes(rows["text"])
    for size in (WORDS, LONG):
        shingles, at = shingle_hashes(words, first, size)
        chosen = short_seeds(shingles) if size == WORDS else seeds(shingles, at, WINDOW)
        chosen = chosen[np.argsort(shingles[chosen], kind="stable")]
        values, doc = shingles[chosen] >> dropped, np.searchsorted(at, chosen, "right") - 1
        doc, place = doc.astype(np.uint32), (chosen - at[doc]).astype(np.uint32)
        again = np.append(False, values[1:] == values[:-1])[:len(values)]
        lead = np.flatnonzero(~again)
        repeats = (np.diff(np.append(lead, len(values))) - 1).astype(np.uint32)
        edges = bucket_edges(values[lead] << dropped, buckets)
        ends = np.append(lead, len(values))
        for bucket in np.flatnonzero(np.diff(edges)).tolist():
            part, whole = slice(edges[bucket], edges[bucket + 1]), slice(ends[edges[bucket]], ends[edges[bucket + 1]])
            more, times = again[whole], repeats[part]
            yield {"block": block, "size": size, "bucket": bucket, "seeds": pack(np.diff(values[lead[part]], prepend=np.uint64(0))), "docs": pack(doc[lead[part]]), "ats": pack(place[lead[part]]),
                   "repeated": pack(times > 0), "repeats": pack(times[times > 0]), "repeat_docs": pack(doc[whole][more]), "repeat_ats": pack(place[whole][more])}


def first_occurrences(rows: pa.Table) -> pa.Table:
    """Where every slice's seeds in one range of hashes occur first: those that an earlier slice holds or that the slice repeats."""
    rows = rows.sort_by("block")
    values = [np.cumsum(unpack(x, np.uint64), dtype=np.uint64) for x in rows["seeds"].to_pylist()]
    docs, ats = (np.concatenate([unpack(x, np.uint32) for x in rows[c].to_pylist()]) for c in ("docs", "ats"))
    repeated = np.concatenate([unpack(x, np.bool_) for x in rows["repeated"].to_pylist()])
    sizes = [len(v) for v in values]
    block = np.repeat(rows["block"].to_numpy(), sizes)
    values = np.concatenate(values)
    order = np.argsort(values, kind="stable")
    values = values[order]
    lead = np.append(True, values[1:] != values[:-1])
    source = np.empty(len(order), np.int64)
    source[order] = order[np.maximum.accumulate(np.where(lead, np.arange(len(order)), 0))]
    wanted = repeated | (source != np.arange(len(source)))
    out = []
    for start, end in zip(np.cumsum([0, *sizes[:-1]]), np.cumsum(sizes)):
        own = start + np.flatnonzero(wanted[start:end])
        at = source[own]
        out.append([pack(x) for x in (repeated[own], docs[own], ats[own], block[at], docs[at], ats[at])])
    return pa.table([*(rows[c] for c in ("block", "size", "bucket")), *(pa.array(c, pa.binary()) for c in zip(*out))], names=["block", "size", "bucket", *ANSWER])


def matches_of(row: dict[str, object]) -> pa.RecordBatch:
    """An answer and the repeats it is about as rows: each occurrence in another document than the seed's first.

    ``match`` holds the position there, the one in the source and whether the run is a long one, in 32, 31 and 1 bits.
    """
    docs, ats, source_docs, source_ats, repeats, again_docs, again_ats = (
        unpack(row[c], np.uint32) for c in ("docs", "ats", "source_docs", "source_ats", "repeats", "repeat_docs", "repeat_ats"))
    source_blocks = unpack(row["source_blocks"], np.int64)
    seed = np.append(np.arange(len(docs)), np.repeat(np.flatnonzero(unpack(row["repeated"], np.bool_)), repeats))
    doc, at = np.append(docs, again_docs), np.append(ats, again_ats)
    other = (source_blocks[seed] != row["block"]) | (source_docs[seed] != doc)
    seed, doc, at = seed[other], doc[other], at[other].astype(np.int64)
    match = at << 32 | source_ats[seed].astype(np.int64) << 1 | int(row["size"] == LONG)
    return pa.record_batch({"block": np.full(len(doc), row["block"], np.int64), "doc": doc.astype(np.int32), "source_block": source_blocks[seed],
                            "source_doc": source_docs[seed].astype(np.int32), "match": match})


def chains(x: list[int], y: list[int], gap_cost: float = GAP_COST) -> list[list[int]]:
    """Matches (x, y) split into chains that rise in both, best first; each match is in one chain at most."""
    order = sorted(range(len(x)), key=lambda i: (x[i], -y[i]))
    heights = {v: r + 1 for r, v in enumerate(sorted(set(y)))}
    tree: list[tuple[float, int]] = [(float("-inf"), -1)] * (len(heights) + 1)
    score, before = [0.0] * len(x), [-1] * len(x)
    for i in order:
        best, at = (float("-inf"), -1), heights[y[i]] - 1
        while at:
            best = max(best, tree[at])
            at &= at - 1
        gain = best[0] - gap_cost * (x[i] + y[i])
        if gain > 0 and x[best[1]] < x[i]:
            before[i] = best[1]
        score[i] = 1 + (gain if before[i] >= 0 else 0)
        entry, at = (score[i] + gap_cost * (x[i] + y[i]), i), heights[y[i]]
        while at < len(tree):
            if tree[at] < entry:
                tree[at] = entry
            at += at & -at
    used, out = [False] * len(x), []
    for i in sorted(range(len(x)), key=lambda i: -score[i]):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = before[i]
        if len(chain) > 1:
            out.append(chain[::-1])
    return out


def chains_on_diagonal(x: np.ndarray, gap_cost: float = GAP_COST) -> list[tuple[int, int]]:
    """What ``chains`` finds if all matches (``x`` rising) are equally far apart in both texts: first match and end of each chain.

    There the best predecessor of a match is always the one before it, so that sums replace the tree.
    """
    gain = np.append(0, np.cumsum(1 - 2 * gap_cost * np.diff(x)))
    least = np.minimum.accumulate(gain)
    score = gain - least
    starts = np.append(0, np.flatnonzero(gain[1:] <= least[:-1]) + 1)
    out = []
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(x)]):
        while start < end:
            best = start + int(score[start:end].argmax()) + 1
            if best - start > 1:
                out.append((start, best))
            start = best
    return out


def corners(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Which matches of a chain the alignment needs: not those inside a stretch that overlapping matches cover without a gap."""
    covered = (np.diff(x) == np.diff(y)) & (np.diff(x) <= WORDS)
    needed = np.ones(len(x), bool)
    needed[1:-1] = ~(covered[1:] & covered[:-1])
    return np.flatnonzero(needed)


def between(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Which words are equal where ``p`` and ``q`` are laid side by side, with what one has more in the best place."""
    short, more = min(len(p), len(q)), abs(len(p) - len(q))
    ahead = p[:short] == q[:short]
    if not more:
        return ahead
    back = p[len(p) - short:] == q[len(q) - short:]
    at = int((np.append(0, np.cumsum(ahead)) + np.append(np.cumsum(back[::-1])[::-1], 0)).argmax())
    return np.concatenate([ahead[:at], np.zeros(more, bool), back[at:]])


def align(a: np.ndarray, b: np.ndarray, x: np.ndarray, y: np.ndarray, similarity: float) -> tuple[int, int, int, int, int]:
    """Start and end of the aligned passage in ``a`` and ``b``, and how many of its words are equal.

    ``x`` and ``y`` are where the chain's matches begin. Between two matches the
    alignment follows the first one's offset up to some word and the second
    one's from there, wherever most words agree. The ends reach out as far as
    the words added stay similar enough.
    """
    cost = round(similarity / (1 - similarity), 9)

    def reach(p: np.ndarray, q: np.ndarray) -> tuple[int, int]:
        n = min(len(p), len(q))
        equal = p[:n] == q[:n]
        gain = np.append(0, np.cumsum(np.where(equal, 1, -cost)))
        far = n - int(gain[::-1].argmax())
        return far, int(equal[:far].sum())

    left, same = reach(a[:x[0]][::-1], b[:y[0]][::-1])
    right, more = reach(a[x[-1]:], b[y[-1]:])
    same += more
    same += sum(int(between(a[x[i]:x[i + 1]], b[y[i]:y[i + 1]]).sum()) for i in range(len(x) - 1))
    return int(x[0]) - left, int(x[-1]) + right, int(y[0]) - left, int(y[-1]) + right, same


def parts(a: np.ndarray, b: np.ndarray, x: np.ndarray, y: np.ndarray, similarity: float, min_words: int) -> list[tuple[int, int, int, int, int]]:
    """The aligned passages of one chain, as ``align`` gives them.

    Parts on both sides of a break that are long enough stay apart, so that
    words of one text alone are in neither. A shorter part joins the one before
    it if the two together are similar enough.
    """
    cost = round(similarity / (1 - similarity), 9)

    def measured(i: int, j: int) -> tuple[int, int, float, tuple[int, int, int, int, int]]:
        """Matches i to j - 1 aligned without reaching into others: i, words, score, passage."""
        low, under = (int(x[i - 1]) + 1, int(y[i - 1]) + 1) if i else (0, 0)
        high, over = (int(x[j]), int(y[j])) if j < len(x) else (len(a), len(b))
        s, e, t, f, same = align(a[low:high], b[under:over], x[i:j] - low, y[i:j] - under, similarity)
        size = max(e - s, f - t)
        return i, e - s, same - cost * (size - same), (s + low, e + low, t + under, f + under, same)

    breaks = []
    for i in range(1, len(x)):
        gain = np.append(0, np.cumsum(np.where(between(a[x[i - 1]:x[i]], b[y[i - 1]:y[i]]), 1, -cost)))
        if (np.maximum.accumulate(gain) - gain).max() > BREAK * cost:
            breaks.append(i)
    out: list[tuple[int, int, float, tuple[int, int, int, int, int]]] = []
    for i, j in zip([0, *breaks], [*breaks, len(x)]):
        part = measured(i, j)
        while out and min(out[-1][1], part[1]) < min_words:
            whole = measured(out[-1][0], j)
            if whole[2] < max([0, *(p[2] for p in (out[-1], part) if p[1] >= min_words)]) - 1e-6:
                break
            out[-1:], part = [], whole
        out.append(part)
    return [p[3] for p in out]


def repeated_passages(df: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = 45, similarity: float = 0.8) -> DataFrame:
    """Passages of at least ``min_words`` words that a document shares with another.

    Returns one row for each passage found again: the document's ``key`` and id,
    ``first_word`` and ``end_word`` (positions from 0, the end excluded), the
    same of the document where it stands as well (``source_...``), and
    ``equal_words``. What lies inside another passage of its document has no row. One occurrence of each passage is only ever a source. At
    least ``similarity`` of the longer side's words are equal. ``key`` is a hash
    of id and text: rows equal in both are one document, and rows that share an
    id but not a text are two. Null and empty texts have no passages.
    """
    source = df.select(F.xxhash64(id_column, text_column).alias("key"), F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))

    buckets = 1 + (source.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES

    def find_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, rows in enumerate(slices(batches, "text", SLICE_BYTES)):
            block = (TaskContext.get().partitionId() << 32) + number
            messages = [{"block": block, "keys": rows["key"].to_pylist()}, *packed_seeds(rows, block, buckets)]
            yield pa.RecordBatch.from_pylist(messages, message)

    def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(matches_of, batch.to_pylist())

    def find_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matches = batch["matches"].flatten().to_numpy()
            row = np.repeat(np.arange(batch.num_rows), batch["matches"].value_lengths().to_numpy())
            x, y, long = matches >> 32, matches >> 1 & 0x7FFFFFFF, matches & 1 == 1
            places = np.unique(np.stack([np.append(row, row[long]), np.append(x, x[long] + LONG - WORDS), np.append(y, y[long] + LONG - WORDS)], 1), axis=0)
            first = np.searchsorted(places[:, 0], np.arange(batch.num_rows + 1))
            owner, xs, ys = [], [], []
            for i, (start, end) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
                x, y = places[start:end, 1], places[start:end, 2]
                if (y - x == y[0] - x[0]).all():
                    found = [np.arange(*c) for c in chains_on_diagonal(x)]
                else:
                    found = [np.array(c) for c in chains(x.tolist(), y.tolist())]
                for chain in found:
                    chain = chain[corners(x[chain], y[chain])]
                    owner.append(i)
                    xs.append(x[chain])
                    ys.append(y[chain])
            at = pa.array(np.append(0, np.cumsum([len(c) for c in xs])), pa.int32())
            lists = [pa.ListArray.from_arrays(at, pa.array(np.concatenate([np.zeros(0, np.int32), *c]).astype(np.int32))) for c in (xs, ys)]
            owners = batch.select(OCCURRENCE).take(pa.array(owner, pa.int64()))
            yield pa.record_batch([*owners.columns, *lists], names=[*OCCURRENCE, "x", "y"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "text", SLICE_BYTES):
            words, first = word_hashes(rows["text"])
            words, wanted = words.astype(np.uint32), rows["wanted"].flatten()
            row = np.repeat(np.arange(rows.num_rows), rows["wanted"].value_lengths().to_numpy())
            begin = np.maximum(wanted.field("from_word").to_numpy(), 0)
            start, end = first[row] + begin, np.minimum(first[row] + wanted.field("to_word").to_numpy(), first[row + 1])
            pieces = [words[s:e].tobytes() for s, e in zip(start.tolist(), end.tolist())]
            yield pa.record_batch({"chain": wanted.field("chain"), "is_source": wanted.field("is_source"), "id": rows["id"].take(pa.array(row)),
                                   "begin": begin, "words": pa.array(pieces, pa.binary())})

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, rows = [], []
            for i, row in enumerate(batch.select(["x", "y", "begin", "source_begin", "words", "source_words"]).to_pylist()):
                a, b, at, source_at = np.frombuffer(row["words"], np.uint32), np.frombuffer(row["source_words"], np.uint32), row["begin"], row["source_begin"]
                for s, e, t, f, same in parts(a, b, np.array(row["x"]) - at, np.array(row["y"]) - source_at, similarity, min_words):
                    out.append((s + at, e + at, t + source_at, f + source_at, same))
                    rows.append(i)
            spans, own = np.array(out, np.int32).reshape(-1, 5), batch.take(pa.array(rows, pa.int64()))
            yield pa.record_batch([*(own[c] for c in ("key", "id", "source_key", "source_id")), *(pa.array(spans[:, i]) for i in range(5))],
                                  names=["key", "id", "source_key", "source_id", *SPANS])

    packed = ["seeds", "docs", "ats", "repeated", "repeats", "repeat_docs", "repeat_ats"]
    message = pa.schema([("block", pa.int64()), ("keys", pa.list_(pa.int64())), ("size", pa.int32()), ("bucket", pa.int32()), *((c, pa.binary()) for c in packed)])
    # Stored, so that slices keep their numbers whatever is computed again.
    messages = stored(source.mapInArrow(find_seeds, "block long, keys array<long>, size int, bucket int, " + ", ".join(f"{c} binary" for c in packed)), "seeds")
    asked = messages.where("keys is null")
    answers = asked.select("block", "size", "bucket", "seeds", "docs", "ats", "repeated").groupBy("size", "bucket").applyInArrow(
        first_occurrences, "block long, size int, bucket int, " + ", ".join(f"{c} binary" for c in ANSWER))
    matches = asked.select("block", "size", "bucket", "repeats", "repeat_docs", "repeat_ats").join(answers, ["block", "size", "bucket"]).mapInArrow(
        find_matches, "block long, doc int, source_block long, source_doc int, match long")
    pairs = matches.groupBy(OCCURRENCE).agg(F.collect_list("match").alias("matches")).where("size(matches) > 1 or matches[0] % 2 = 1")
    chained = pairs.mapInArrow(find_chains, "block long, doc int, source_block long, source_doc int, x array<int>, y array<int>").where(
        F.element_at("x", -1) - F.col("x")[0] + 2 * MARGIN >= min_words)
    keys = messages.where("keys is not null").select("block", F.posexplode("keys").alias("doc", "key"))
    chained = chained.join(keys, ["block", "doc"]).join(keys.toDF("source_block", "source_doc", "source_key"), ["source_block", "source_doc"])
    chained = chained.where("key != source_key").select("key", "source_key", "x", "y").distinct()
    chained = stored(chained.withColumn("chain", F.xxhash64("key", "source_key", "x", "y")), "chains")
    sides = [chained.select("chain", F.lit(is_source).alias("is_source"), F.col(key).alias("key"), (F.col(at)[0] - MARGIN).alias("from_word"), (F.element_at(at, -1) + WORDS + MARGIN).alias("to_word"))
             for is_source, key, at in ((False, "key", "x"), (True, "source_key", "y"))]
    wanted = sides[0].unionByName(sides[1])
    # Each text is read once for all its chains, or once for every SPANS_AT_ONCE of them.
    turns = wanted.groupBy("key").agg(F.ceil(F.count("*") / SPANS_AT_ONCE).alias("turns"))
    wanted = wanted.join(turns, "key").groupBy("key", F.pmod("chain", "turns").alias("turn")).agg(F.collect_list(F.struct("chain", "is_source", "from_word", "to_word")).alias("wanted"))
    id_type = source.schema["id"].dataType.simpleString()
    pieces = source.dropDuplicates(["key"]).join(wanted, "key").select("id", "text", "wanted").mapInArrow(
        cut, f"chain long, is_source boolean, id {id_type}, begin int, words binary")
    piece = F.struct("id", "begin", "words")
    both = pieces.groupBy("chain").agg(F.first(F.when(~F.col("is_source"), piece), True).alias("own"), F.first(F.when(F.col("is_source"), piece), True).alias("other"))
    aligned = chained.join(both, "chain").select("key", "source_key", "x", "y", "own.*", *[F.col(f"other.{c}").alias(f"source_{c}") for c in ("id", "begin", "words")]).mapInArrow(
        measure, f"key long, id {id_type}, source_key long, source_id {id_type}, " + ", ".join(f"{c} int" for c in SPANS))
    longer = F.greatest(F.col("end_word") - F.col("first_word"), F.col("source_end_word") - F.col("source_first_word"))
    found_again = aligned.where((F.col("end_word") - F.col("first_word") >= min_words) & (F.col("equal_words") >= similarity * longer)).distinct()
    before = Window.partitionBy("key").orderBy("first_word", F.desc("end_word"), F.desc("equal_words"), "source_key", "source_first_word").rowsBetween(Window.unboundedPreceding, -1)
    whole = found_again.withColumn("reached", F.max("end_word").over(before)).where("reached is null or end_word > reached").drop("reached")
    return whole.withColumnsRenamed({"id": id_column, "source_id": f"source_{id_column}"})


SPANS = ["first_word", "end_word", "source_first_word", "source_end_word", "equal_words"]


def without_passages(df: DataFrame, passages: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``df`` with the passages cut out of its texts; rows left without a word go, all others keep their columns."""
    spans = passages.groupBy("key").agg(F.sort_array(F.collect_set(F.struct("first_word", "end_word"))).alias("_spans")).withColumnRenamed("key", "_key")
    joined = df.withColumn("_key", F.xxhash64(id_column, text_column)).join(spans, "_key", "left").drop("_key")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch[text_column].to_pylist()
            for i, spans in enumerate(batch["_spans"].to_pylist()):
                if spans:
                    data, rows = text_bytes(pa.array([texts[i]]))
                    starts, ends = word_bounds(data, rows)
                    kept, at = [], 0
                    for span in spans:
                        kept.append(data[at:max(at, starts[span["first_word"]])].tobytes())
                        at = max(at, int(ends[min(span["end_word"], len(ends)) - 1]))
                    texts[i] = b"".join([*kept, data[at:].tobytes()]).decode()
            rest = batch.drop_columns(["_spans"])
            yield rest.set_column(rest.schema.get_field_index(text_column), text_column, pa.array(texts, rest[text_column].type))

    changed = joined.where("_spans is not null").mapInArrow(cut, df.schema).where(F.col(text_column).rlike(r"[^\x20\x09-\x0D]"))
    return joined.where("_spans is null").drop("_spans").unionByName(changed)
