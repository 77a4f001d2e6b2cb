"""From raw documents to token ids: the corpus stages in order.

Each stage takes the session, the documents that the stage before it kept and
the folder of tables, and returns documents with the same columns; the last one
returns token ids. ``run`` stores every stage's result before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm import toxicity
from dimforge.llm.byte_pairs import encode
from dimforge.llm.mixing import repeat_documents
from dimforge.llm.near_duplicates import near_duplicates, text_key
from dimforge.llm.queries import TOXIC_FROM
from dimforge.llm.repeated_passages import repeated_passages, without_passages
from dimforge.llm.storage import stored
from dimforge.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents but for those that the lexicon learnt from all labels finds toxic."""
    lexicon = toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score(docs, lexicon, score_column="_toxicity").where(F.col("_toxicity") < TOXIC_FROM).drop("_toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 per cent of its five-word shingles."""
    kept = near_duplicates(docs).where("kept").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
    digests = docs.withColumn("_key", text_key(F.col("text")))
    one_each = digests.join(kept, digests["_key"].eqNullSafe(kept["_key"]) & F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
    return one_each.dropDuplicates(["doc_id", "_key"]).drop("_key")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the long passages that stand in another one as well."""
    return without_passages(docs, repeated_passages(docs)).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that every source meets its share of words."""
    return repeat_documents(docs)


def to_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return encode(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("byte-pair encoding", to_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
