"""Mixing documents of many sources to target weights, by entropy balancing.

The mix shall take a given number of words from each source and stay as close
as it can, in relative entropy, to the documents as they are. A document's best
rate (e.g. 1.37 copies) is then ``exp(multiplier * size)``, at most ``most``,
with one multiplier a source. Sources that shall shrink lose long documents
first, sources that shall grow repeat them first. The dual of that problem is
convex: Newton steps find the multipliers, each one a sum over how many
documents of each size a source has.

Rates become whole copies without chance: every document gets the whole part of
its rate. Those whose hash is small against the rest of their rate get one more,
up to a threshold that is found digit by digit from sums of words, and one
document of the size still missing closes the gap. All steps are DataFrame
operations; sums are partial before they are shuffled, so a source of any size
is no burden.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimforge.llm.storage import stored

WEIGHTS, TOTAL_SHARE, MOST_COPIES = (5, 2, 1), 1.5, 2
DIGITS, DIGIT_BITS, NEWTON_STEPS, CLOSE = 4, 10, 40, 1e-6


def word_count(text: Column) -> Column:
    """Number of runs without white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def place(id_column: str, text_column: str) -> Column:
    """A document's place among all others: a hash as a whole number of ``DIGITS * DIGIT_BITS`` bits."""
    return F.shiftrightunsigned(F.xxhash64(id_column, text_column), 64 - DIGITS * DIGIT_BITS)


def targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE, most: float = MOST_COPIES) -> DataFrame:
    """``sizes`` (source, source_size) with ``target``: words by weight, ``weights`` repeating over sources by code point, null last.

    Targets add up to ``total_share`` of all sizes. None exceeds ``most`` times
    its source's size; what is above is shared among the others by weight.
    """
    by_name, by_room = Window.orderBy(F.col("source").asc_nulls_last()), Window.orderBy("room", "number")
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    weighed = sizes.withColumn("number", F.row_number().over(by_name)).withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn + 1))
    weighed = weighed.withColumn("cap", F.col("source_size") * float(most)).withColumn("room", F.col("cap") / F.col("weight"))
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    # Sources fill up in order of room: with those before it full, each would leave this much per unit of weight.
    open_words = F.sum("source_size").over(everything) * total_share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    levels = weighed.withColumn("level", open_words / open_weight)
    return levels.withColumn("target", F.least("cap", F.col("weight") * F.max("level").over(everything))).select("source", "source_size", "target")


def rate(size: Column, multiplier: Column, most: float) -> Column:
    """Copies wanted of a document of that size, as a fraction."""
    return F.when(size * multiplier < math.log(most), F.exp(size * multiplier)).otherwise(float(most))


def multipliers(documents: DataFrame, wanted: DataFrame, most: float) -> DataFrame:
    """``wanted`` (source, source_size, target) with the ``multiplier`` at which the rates' words add up to the target.

    Newton steps start from rates of one. The multiplier stays between bounds that each
    step narrows; a step that would leave them goes to their middle. Sources that take all they can need no step.
    """
    sizes = stored(documents.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("documents")), "mix_sizes")
    solvable = F.col("source_size") > 0
    state = stored(wanted.withColumns({
        "multiplier": F.when(F.col("target") >= F.col("source_size") * most * (1 - CLOSE), F.lit(math.log(most))).otherwise(0.0), "low": F.when(solvable, F.least(F.log(F.col("target") / F.col("source_size")), F.lit(0.0))), "high": F.when(solvable, F.lit(math.log(most))),
        "off": F.lit(1.0)}), "mix")
    for _ in range(NEWTON_STEPS):
        each = rate(F.col("size"), F.col("multiplier"), most)
        words = F.col("size") * F.col("documents") * each
        sums = sizes.alias("n").join(state.select("source", "multiplier").alias("s"), F.col("n.source").eqNullSafe(F.col("s.source"))).groupBy(F.col("n.source").alias("source")).agg(
            F.sum(words).alias("words"), F.sum(F.when(each < most, words * F.col("size")).otherwise(0.0)).alias("slope"))
        excess = F.col("words") - F.col("target")
        low, high = F.when(excess < 0, F.col("multiplier")).otherwise(F.col("low")), F.when(excess > 0, F.col("multiplier")).otherwise(F.col("high"))
        newton, middle = F.col("multiplier") - F.try_divide(excess, F.col("slope")), (F.col("below") + F.col("above")) / 2
        off = F.coalesce(F.try_divide(F.abs(excess), F.col("target")), F.lit(0.0))
        moved = state.alias("s").join(sums.alias("n"), F.col("s.source").eqNullSafe(F.col("n.source")), "left").select(
            "s.*", newton.alias("newton"), low.alias("below"), high.alias("above"), off.alias("now_off"))
        inside = F.col("newton").between(F.col("below"), F.col("above"))
        state = stored(moved.select("source", "source_size", "target", F.when(F.col("now_off") <= CLOSE, F.col("multiplier")).when(inside, F.col("newton")).otherwise(middle).alias("multiplier"),
                                    F.col("below").alias("low"), F.col("above").alias("high"), F.col("now_off").alias("off")), "mix")
        if (state.agg(F.max("off")).first()[0] or 0) <= CLOSE:
            break
    return state.select("source", "source_size", "target", F.coalesce("multiplier", F.lit(0.0)).alias("multiplier"))


def shares_of(documents: DataFrame, mix: DataFrame, most: float) -> DataFrame:
    """``documents`` (source, size, place, ...) with ``whole`` copies of each and its ``turn`` to get one more; null if it never does."""
    wanted = rate(F.col("d.size"), F.col("m.multiplier"), most)
    joined = documents.alias("d").join(mix.alias("m"), F.col("d.source").eqNullSafe(F.col("m.source"))).select(
        "d.*", *[F.col(f"m.{c}") for c in mix.columns if c != "source"], wanted.alias("_rate"))
    joined = joined.withColumn("whole", F.floor(F.col("_rate") + 1e-9)).withColumn("_rest", F.col("_rate") - F.col("whole"))
    share = F.col("place") / (F.col("place") + F.greatest(F.col("_rest"), F.lit(1e-9)) * float(1 << DIGITS * DIGIT_BITS))
    turn = F.when(F.col("_rest") > 1e-9, F.least(F.floor(share * float(1 << DIGITS * DIGIT_BITS)), F.lit((1 << DIGITS * DIGIT_BITS) - 1)))
    return joined.withColumn("turn", turn).drop("_rate", "_rest")


def plan(documents: DataFrame, most: float = MOST_COPIES, **shares) -> DataFrame:
    """How to mix documents (source, size, place): one row a source.

    Columns: ``source``, ``source_size``, ``target``, ``multiplier`` of its
    documents' rates, and one copy more for turns under ``under`` and at ``also``.
    """
    sizes = documents.groupBy("source").agg(F.sum("size").alias("source_size"))
    solved = multipliers(documents, targets(sizes, most=most, **shares), most)
    documents = stored(shares_of(documents.select("source", "size", "place"), solved.select("source", "multiplier"), most).select("source", "size", "whole", F.col("turn").alias("place")), "mix_turns")
    whole = documents.groupBy("source").agg(F.sum(F.col("size") * F.col("whole")).alias("words"))
    state = solved.alias("s").join(whole.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")), "left").select(
        "s.*", F.greatest(F.col("target") - F.col("words"), F.lit(0.0)).alias("missing"), F.lit(0).cast("long").alias("under"))
    state = stored(state, "mix")
    documents = documents.where("place is not null and size > 0")
    for digit in range(DIGITS):
        width = (DIGITS - 1 - digit) * DIGIT_BITS
        inside = documents.alias("d").join(state.select("source", "under").alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
        inside = inside.where(F.shiftright("place", width + DIGIT_BITS) == F.shiftright("under", width + DIGIT_BITS))
        sums = inside.groupBy(F.col("d.source").alias("source"), F.shiftleft(F.shiftright("place", width), width).alias("cell")).agg(F.sum("size").alias("words"))
        sums = sums.withColumn("upto", F.sum("words").over(Window.partitionBy("source").orderBy("cell")))
        full = sums.alias("c").join(state.alias("s"), F.col("c.source").eqNullSafe(F.col("s.source"))).where("upto <= missing")
        full = full.groupBy(F.col("c.source").alias("source")).agg(F.max("upto").alias("taken"), F.max("cell").alias("last"))
        next_cell = F.col("f.last") + F.lit(1 << width)
        state = stored(state.alias("s").join(full.alias("f"), F.col("s.source").eqNullSafe(F.col("f.source")), "left").select(
            "s.source", "source_size", "target", "multiplier", (F.col("missing") - F.coalesce("taken", F.lit(0))).alias("missing"), F.coalesce(next_cell, "under").alias("under")), "mix")
    rest = documents.alias("d").join(state.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source"))).where("place >= under and abs(size - missing) < missing")
    last = rest.groupBy(F.col("d.source").alias("source")).agg(F.min(F.struct(F.abs(F.col("size") - F.col("missing")), "place"))["place"].alias("also"))
    return stored(state.alias("s").join(last.alias("l"), F.col("s.source").eqNullSafe(F.col("l.source")), "left").select("s.source", "source_size", "target", "multiplier", "under", "also"), "mix")


def with_copies(documents: DataFrame, mix: DataFrame, most: float = MOST_COPIES) -> DataFrame:
    """``documents`` (with ``source``, ``size`` and ``place``) with ``copies``, ``source_size`` and ``target`` of a mix."""
    more = F.coalesce((F.col("turn") < F.col("under")) | F.coalesce(F.col("turn") == F.col("also"), F.lit(False)), F.lit(False)) & (F.col("size") > 0)
    return shares_of(documents, mix, most).withColumn("copies", F.col("whole") + more.cast("long")).drop("whole", "turn", "under", "also", "multiplier")


def measured(df: DataFrame, id_column: str, text_column: str, source_column: str) -> DataFrame:
    """Id, source, size in words and place of every document, written once so that texts are read once."""
    text = F.col(text_column).cast("string")
    return stored(df.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), word_count(text).alias("size"), place(id_column, text_column).alias("place")), "document_sizes")


def mix_documents(df: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", most: float = MOST_COPIES, **shares) -> DataFrame:
    """How many words the mix takes of every document, repeats counted.

    Returns for each input row the id column, ``size``, ``source_size``,
    ``target`` (words wanted of its source), ``copies`` and ``taken``. The same
    input gives the same mix. A null text has size 0; documents without words are kept once. Rows equal in id and text
    share their copies. Documents without a source are one source.
    """
    documents = measured(df, id_column, text_column, source_column)
    mixed = with_copies(documents, plan(documents, most, **shares), most)
    return mixed.select(F.col("id").alias(id_column), "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))


def repeat_documents(df: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", most: float = MOST_COPIES, **shares) -> DataFrame:
    """``df`` with each row as often as the mix takes it; rows that it leaves out are gone."""
    mix = plan(measured(df, id_column, text_column, source_column), most, **shares)
    whole = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    documents = df.select(whole.alias("row"), F.col(source_column).alias("source"), word_count(F.col(text_column).cast("string")).alias("size"), place(id_column, text_column).alias("place"))
    times = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return with_copies(documents, mix, most).select("row", times.alias("_copy")).select("row.*")
