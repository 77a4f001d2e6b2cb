"""Model-based correction of free text, memoised through a cache.

A model call is expensive, so the corrector sees each distinct value that
the cache cannot answer exactly once per run.  Its answers are written to
the cache before they are used: Spark may recompute a plan or retry a task,
and joining against what was written keeps every row consistent with the
cache.  Calls run in ``mapInPandas`` on executors, one client per task,
over the distinct misses only.

A corrector is any picklable ``Callable[[list[str]], list[str | None]]``
returning one answer per input; ``None`` marks a failed call, which leaves
the value unchanged and uncached.
"""

from __future__ import annotations

import json
import sys
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimforge.sources.store import CorrectionCache

Corrector = Callable[[list[str]], list]

# Functions of this module run inside Python workers; shipping them by value
# means executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The instruction sent to the model with every value.
CORRECTION_INSTRUCTION = (
    "The user's message says when a property buyer wants to be phoned. Write the same wish in plain, "
    "correctly spelt English, with clock times such as 5:30 PM. Do not add or drop any wish. "
    "Answer with that text alone."
)

# Tasks that call the model at the same time.
CALLS_AT_ONCE = 8


def upper_case_corrector(values: list[str]) -> list[str]:
    """Deterministic offline stand-in for a model: upper-cases each value."""
    return [None if v is None else v.upper() for v in values]


class ChatModelCorrector:
    """Corrector backed by a chat model behind an HTTP chat endpoint.

    Each value is sent alone with the fixed instruction and no history.
    Temperature defaults to 0 so repeated runs agree.  Any error gives
    ``None`` for that value.
    """

    def __init__(self, base_url: str, model: str, temperature: float = 0.0, timeout_s: float = 120.0,
                 instruction: str = CORRECTION_INSTRUCTION):
        self.base_url = base_url.rstrip("/")
        self.model = model
        self.temperature = temperature
        self.timeout_s = timeout_s
        self.instruction = instruction

    def _one(self, value: str) -> str | None:
        body = json.dumps({
            "model": self.model,
            "stream": False,
            "options": {"temperature": self.temperature},
            "messages": [
                {"role": "system", "content": self.instruction},
                {"role": "user", "content": value},
            ],
        }).encode("utf-8")
        req = urllib.request.Request(f"{self.base_url}/api/chat", data=body, headers={"Content-Type": "application/json"})
        try:
            with urllib.request.urlopen(req, timeout=self.timeout_s) as resp:
                answer = json.loads(resp.read().decode("utf-8"))["message"]["content"].strip()
            return answer or None
        except Exception:
            return None

    def __call__(self, values: list[str]) -> list:
        return [None if v is None else self._one(v) for v in values]


def _apply_in_batches(corrector: Corrector, column: str, out: str, batch_size: int, strict: bool):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            values = frame[column].tolist()
            answers: list = []
            for i in range(0, len(values), batch_size):
                chunk = values[i:i + batch_size]
                got = list(corrector(chunk))
                if len(got) != len(chunk):
                    if strict:
                        raise ValueError(f"batch function returned {len(got)} results for {len(chunk)} values")
                    got = [None] * len(chunk)
                answers.extend(got)
            yield pd.DataFrame({column: values, out: answers})

    return run


def apply_to_values(values: DataFrame, column: str, fn: Corrector, out: str, batch_size: int = 10,
                    strict: bool = True) -> DataFrame:
    """Run ``fn`` over the values of a one-column DataFrame in batches of
    ``batch_size``, in parallel tasks; adds the string column ``out``."""
    schema = f"`{column}` string, `{out}` string"
    return values.select(column).mapInPandas(_apply_in_batches(fn, column, out, batch_size, strict), schema)


def non_blank(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is neither NULL nor ''."""
    return df.where(F.col(column).isNotNull() & (F.col(column) != ""))


def cache_misses(df: DataFrame, column: str, winners: DataFrame, key: str, value: str) -> DataFrame:
    """Distinct non-blank values with no cache entry, or whose winning entry
    holds a NULL correction."""
    answered = winners.where(F.col(value).isNotNull()).select(F.col(key).alias(column))
    return non_blank(df.select(column), column).distinct().join(answered, column, "left_anti")


def lookup_replace(df: DataFrame, column: str, dictionary: DataFrame, key: str, value: str,
                   out: str | None = None, keep_blank: bool = False) -> DataFrame:
    """Replace values found as ``key`` in ``dictionary`` by their non-NULL
    ``value``; other values stay.  ``dictionary`` holds one row per key.
    With ``keep_blank``, '' is never replaced."""
    d = dictionary.select(F.col(key).alias("_dk"), F.col(value).alias("_dv"))
    joined = df.join(d, df[column] == d["_dk"], "left")
    replaced = F.coalesce(F.col("_dv"), F.col(column))
    if keep_blank:
        replaced = F.when(F.col(column) == "", F.col(column)).otherwise(replaced)
    return joined.withColumn(out or column, replaced).drop("_dk", "_dv")


def correct_with_cache(df: DataFrame, column: str, corrector: Corrector, cache: CorrectionCache,
                       out: str | None = None, batch_size: int = 10) -> DataFrame:
    """Correct ``column`` through ``cache``, calling ``corrector`` once per
    distinct value the cache cannot answer and appending its answers.

    NULL and '' pass through; a value with a cached (non-NULL) correction
    takes it; a failed call leaves the value unchanged.  A second run over
    the same values makes no calls.
    """
    # Distinct values are computed once and checkpointed: the blank filter
    # of the miss search would otherwise be pushed into ``df``'s projection
    # and evaluate an expensive cleansing expression several times per row.
    values = df.select(column).distinct().checkpoint()
    misses = cache_misses(values, column, cache.winners(), cache.key, cache.value)
    answers = apply_to_values(misses.repartition(CALLS_AT_ONCE), column, corrector, "_answer", batch_size, strict=False)
    fresh = answers.where(F.col("_answer").isNotNull()).select(
        F.col(column).alias(cache.key), F.col("_answer").alias(cache.value)
    )
    cache.append(fresh)
    winners = cache.winners().where(F.col(cache.value).isNotNull())
    return lookup_replace(df, column, winners, cache.key, cache.value, out, keep_blank=True)


def map_distinct_batched(df: DataFrame, column: str, fn: Corrector, batch_size: int = 10,
                         out: str | None = None) -> DataFrame:
    """Apply a batch function to the distinct non-NULL values of ``column``
    and add its result as ``<column>_normalized``.  A batch whose result
    length differs fails the job."""
    out = out or f"{column}_normalized"
    distinct = df.select(column).where(F.col(column).isNotNull()).distinct()
    mapped = apply_to_values(distinct, column, fn, out, batch_size, strict=True)
    return df.join(mapped, column, "left").select(*df.columns, out)


def lower_trim_batch(values: list[str]) -> list[str]:
    """Default batch function of ``map_distinct_batched``: lower-case of the trimmed value."""
    return [None if v is None else v.strip().lower() for v in values]


def correct_with_model(df: DataFrame, column: str, corrector: Corrector, out: str = "corrected",
                       partitions: int = CALLS_AT_ONCE) -> DataFrame:
    """Correct every distinct non-blank value with ``corrector`` (no cache).

    ``partitions`` is how many tasks call the model at once.  Failed
    calls leave the value unchanged.
    """
    distinct = non_blank(df.select(column), column).distinct().repartition(partitions)
    answers = apply_to_values(distinct, column, corrector, "_answer", strict=False)
    joined = df.join(answers, column, "left")
    return joined.withColumn(out, F.coalesce(F.col("_answer"), F.col(column))).drop("_answer")


def rebuild_cache(cache_rows: DataFrame, corrector: Corrector, key: str, value: str, path: str) -> DataFrame:
    """Recompute the correction of every distinct cache key into a new cache
    at ``path`` (entry numbers dense from 1) and read it back.  The answers are
    checkpointed before they are numbered, so each key is sent once."""
    from dimforge.operators.keys import assign_dense_ids

    keys = cache_rows.select(key).where(F.col(key).isNotNull()).distinct()
    answers = apply_to_values(keys.repartition(CALLS_AT_ONCE), key, corrector, value, strict=False).checkpoint()
    numbered = assign_dense_ids(answers, 1, [key], id_col="entry_no")
    numbered.select(key, value, "entry_no").write.parquet(path)
    return cache_rows.sparkSession.read.parquet(path)


# DuckDB statements of the same results, for the tests.
NON_BLANK_CALL_TIMES_SQL = """
SELECT load_date, seq, best_time_to_call FROM lead_landing
WHERE best_time_to_call IS NOT NULL AND best_time_to_call <> ''
"""

CALL_TIMES_LOOKED_UP_SQL = """
WITH w AS (SELECT best_time_to_call AS k, arg_max(correction_best_time_to_call, entry_no) AS v
           FROM call_time_cache GROUP BY best_time_to_call)
SELECT l.load_date, l.seq, coalesce(w.v, l.best_time_to_call) AS value
FROM lead_landing l LEFT JOIN w ON l.best_time_to_call = w.k
"""
