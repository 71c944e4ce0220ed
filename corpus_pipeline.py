"""Prepare a document table for language-model training, stage by stage.

Each stage takes ``(spark, docs, tables)`` and returns the documents it passes on, which are
written and read again before the next one. Toxic documents go, one document of each group of
near copies stays, documents of small languages are repeated towards their target weights, and
what remains is encoded as token ids.

    STAGES applied by hand, or run(spark, tables) for all of them
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import bpe, jobs, mixing, near_copies, toxicity
from churnlens.sources.workspace import fresh_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents with a toxicity score below one half."""
    model = jobs.toxicity_model(spark, tables)
    return docs.filter(toxicity.score(F.col("text"), model) < 0.5)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group linked by four fifths of their five-word shingles: the one of smallest id."""
    found = near_copies.near_copies(docs, "doc_id", "text")
    others = found.filter(F.col("doc_id") != F.col("component")).select("doc_id")
    return docs.join(others, "doc_id", "left_anti")


def mix_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Every document at least once, and those of small languages more often."""
    domains = mixing.fit_domains(docs, "text", "lang")
    return mixing.repeated(docs, "doc_id", mixing.rates(docs, "doc_id", "text", domains, least=1.0))


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents with their token ids, packed four bytes a token, and token counts."""
    encoded = bpe.encode(docs, "text", bpe.default_vocabulary())
    return encoded.drop("text").withColumn("n_tokens", bpe.token_count(F.col("token_ids")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", keep_one_of_near_copies),
    ("mixing", mix_languages),
    ("encoding", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents of ``tables``; each result stays in the workspace."""
    folder = fresh_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
