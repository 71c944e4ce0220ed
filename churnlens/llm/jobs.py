"""The corpus operators applied to the whole tables of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import bpe, language_model, licenses, main_text, mixing, near_copies, near_vectors, ranked_search, toxicity


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def encode_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts of every document, with digests of its token ids and of the text decoded from them."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    return bpe.encode(docs, "text", bpe.default_vocabulary(), "ids", back="decoded").select(
        "doc_id",
        bpe.token_count(F.col("ids")).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licences named or quoted in every document, with the places of the naming phrases."""
    found = licenses.license_matches(table(spark, tables, "documents"), ["doc_id"], "text")
    starts, named = F.col("places.start"), F.col("places.label")

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        joined(named).alias("base_labels"),
        joined(F.concat(named, F.col("matches.label"))).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max("matches.containment"), F.lit(0.0))).alias("score"),
    )


def held_out() -> Column:
    """Whether a document belongs to the fifth of them whose labels no model sees."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, tables: str) -> toxicity.Model:
    """Fitted on labelled documents that are not held out."""
    labels = table(spark, tables, "labels").filter(~held_out() & F.col("toxic").isin(0, 1))
    sample = labels.orderBy(F.xxhash64("doc_id")).limit(toxicity.FIT_ROWS).select("doc_id", "toxic")
    docs = table(spark, tables, "documents").select("doc_id", "text")
    return toxicity.fit(docs.join(F.broadcast(sample), "doc_id"), "text", "toxic")


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """How likely every document is to be labelled toxic."""
    model = toxicity_model(spark, tables)
    scored = table(spark, tables, "documents").select("doc_id", held_out().alias("held_out"), toxicity.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs, with one of each group kept."""
    found = near_copies.near_copies(table(spark, tables, "documents"), "doc_id", "text", width=2)
    return found.select("doc_id", "n_shingles", F.col("component").alias("component_id"), (F.col("doc_id") == F.col("component")).alias("kept"))


def document_rates(spark: SparkSession, tables: str) -> DataFrame:
    """How often to use each document so that small languages gain on large ones."""
    docs = table(spark, tables, "documents")
    return mixing.rates(docs, "doc_id", "text", mixing.fit_domains(docs, "text", "lang"))


def near_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of embeddings of equal label whose cosine is 0.93 or more, with one of each group kept."""
    found = near_vectors.near_vectors(table(spark, tables, "embeddings"), "vec_id", "embedding", "label", 0.93)
    return found.select("vec_id", "n_links", F.col("component").alias("component_id"), (F.col("vec_id") == F.col("component")).alias("kept"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The article of every web page, without the page around it."""
    found = main_text.main_text(table(spark, tables, "pages"), "page_id", "url", "html")
    return found.withColumn("n_chars", F.length("text").cast("long"))


def documents_for_items(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    found = ranked_search.search(table(spark, tables, "documents"), "doc_id", "text", table(spark, tables, "benchmark"), "item_id", "text")
    return found.select(F.col("query").alias("item_id"), "rank", F.col("key").alias("doc_id"), "score")


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How likely every document is under a language model that a fifth of the documents take no part in."""
    docs = table(spark, tables, "documents")
    apart = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    found = language_model.scores(docs, "doc_id", "text", ~apart)
    return found.select("doc_id", apart.alias("held_out"), *found.columns[1:])
