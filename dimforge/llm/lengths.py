"""Token totals of a corpus for every context limit, from one exact histogram of document lengths."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimforge.llm.byte_pairs import ONE_WORD, distinct_words, read_ranks
from dimforge.llm.storage import stored
from dimforge.llm.tokens import slices

STEP = 1024
SLICE_BYTES = 8 << 20


def token_lengths(df: DataFrame, text_column: str = "text", ranks: dict[bytes, int] | None = None) -> DataFrame:
    """One column ``n_tokens``: the encoded length of every text, 0 for null."""
    ranks = df.sparkSession.sparkContext.broadcast(ranks or read_ranks())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = tiktoken.Encoding("ranks", pat_str=ONE_WORD, mergeable_ranks=ranks.value, special_tokens={})
        for rows in slices(batches, "text", SLICE_BYTES):
            _, letters, lengths, codes, words = distinct_words(rows)
            text, ends = letters.tobytes(), np.cumsum(lengths).tolist()
            sizes = np.array([len(model.encode_ordinary(text[a:b].decode())) for a, b in zip([0, *ends], ends)], np.int64)
            upto = np.append(0, np.cumsum(sizes[codes]))
            yield pa.record_batch({"n_tokens": np.diff(upto[np.append(0, np.cumsum(words))])})

    return df.select(F.col(text_column).cast("string").alias("text")).mapInArrow(count, "n_tokens long")


def totals_by_limit(lengths: DataFrame) -> DataFrame:
    """What each context limit keeps, for every length that occurs.

    Columns: ``n_tokens`` (the limit), ``documents`` of just that length,
    ``longer_documents``, ``quantile`` (share of documents no longer than it),
    ``tokens_within`` (in documents that fit), ``tokens_truncated`` (all
    documents, cut at the limit) and ``tokens`` (all, uncut). An empty table
    gives no rows.

    Sums over all longer documents are taken in two steps, within ranges of
    ``STEP`` lengths and over the ranges, so no task sorts the whole histogram.
    The histogram is stored, as both steps read it.
    """
    histogram = stored(lengths.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("documents")), "length_histogram").withColumn("step", F.floor(F.col("n_tokens") / STEP))
    tokens = F.sum(F.col("n_tokens") * F.col("documents"))
    steps = histogram.groupBy("step").agg(F.sum("documents").alias("documents"), tokens.alias("tokens"))
    above, everything = Window.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    steps = steps.select("step", F.coalesce(F.sum("documents").over(above), F.lit(0)).alias("documents_above"), F.coalesce(F.sum("tokens").over(above), F.lit(0)).alias("tokens_above"),
                         F.sum("documents").over(everything).alias("all_documents"), F.sum("tokens").over(everything).alias("all_tokens"))
    longer = Window.partitionBy("step").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    counted = histogram.join(steps, "step").select(
        "n_tokens", "documents", "all_documents", "all_tokens",
        (F.col("documents_above") + F.coalesce(F.sum("documents").over(longer), F.lit(0))).alias("longer_documents"),
        (F.col("tokens_above") + F.coalesce(tokens.over(longer), F.lit(0))).alias("longer_tokens"))
    within = F.col("all_tokens") - F.col("longer_tokens")
    return counted.select("n_tokens", "documents", "longer_documents", (1 - F.col("longer_documents") / F.col("all_documents")).alias("quantile"),
                          within.alias("tokens_within"), (within + F.col("n_tokens") * F.col("longer_documents")).alias("tokens_truncated"), F.col("all_tokens").alias("tokens"))
