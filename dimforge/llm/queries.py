"""The corpus operators applied to the tables of one folder, one function each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm import byte_pairs, language_model, toxicity
from dimforge.llm.collocations import collocations
from dimforge.llm.exact_duplicates import exact_duplicates
from dimforge.llm.lengths import token_lengths, totals_by_limit
from dimforge.llm.main_text import extract
from dimforge.llm.mixing import mix_documents
from dimforge.llm.near_duplicates import near_duplicates
from dimforge.llm.repeated_passages import repeated_passages
from dimforge.llm.vector_search import top_matches, tree_search
from dimforge.llm.whitening import whiten
from dimforge.tables import read_table

# Measured on unit vectors of 64 components: see the tests for the recall that it leaves.
NEAREST_FACTOR = 2.0
TOXIC_FROM = 0.7


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the bytes that they decode to."""
    tokens = byte_pairs.decode(byte_pairs.encode(read_table(spark, tables_dir, "documents")))
    return tokens.select("doc_id", F.expr("octet_length(token_ids) div 4").alias("n_tokens"),
                         F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document under a model of six sevenths of them; the rest is held out."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    scores = language_model.score(read_table(spark, tables_dir, "documents"), ~held_out)
    return scores.withColumn("training", ~F.col("training")).withColumnRenamed("training", "held_out")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component of every document under links of 80 per cent shared four-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), words=4)


def passages_repeated_across_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 45 words or more that a document shares with another, and where they stand in both."""
    return repeated_passages(read_table(spark, tables_dir, "documents"))


def highest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every twentieth embedding, the 20 others with the highest inner product in 64ths, exactly."""
    return top_matches(read_table(spark, tables_dir, "embeddings"), every=20, k=20, scale=64)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every twentieth embedding, the 20 others with the highest inner product, by relaxed vantage-point trees."""
    return top_matches(read_table(spark, tables_dir, "embeddings"), every=20, k=20, best=tree_search(NEAREST_FACTOR), skip_zero=True)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    texts = extract(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a lexicon from two thirds of the labelled ones; the rest is held out."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 1
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    lexicon = toxicity.fit(documents, read_table(spark, tables_dir, "labels").where(~held_out))
    scores = toxicity.score(documents, lexicon)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighed 5, 2 and 1 in turn, takes of every document."""
    return mix_documents(read_table(spark, tables_dir, "documents"))


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every context limit keeps of all documents' tokens."""
    return totals_by_limit(token_lengths(read_table(spark, tables_dir, "documents")))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the 16 leading principal components of the distinct ones, at unit variance."""
    return whiten(read_table(spark, tables_dir, "embeddings"))


def identical_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents grouped by their exact text; they arrive in two deliveries, dealt by a checksum of their id."""
    documents = read_table(spark, tables_dir, "documents")
    second = F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % 2 == 1
    return exact_duplicates([documents.where(~second), documents.where(second)])


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 best phrases of two to four words in each language, of those that occur 30 times or more."""
    return collocations(read_table(spark, tables_dir, "documents"))
