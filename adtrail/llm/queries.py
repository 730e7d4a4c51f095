"""The corpus operators applied to whole tables, as functions of (spark, folder of the tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm import (
    bpe,
    filter_audit,
    host_quality,
    language_id,
    main_text,
    near_dedup,
    passage_dedup,
    shard_table,
    source_mix,
    token_alignment,
    toxicity,
    vector_dedup,
)
from adtrail.llm.staging import staged
from adtrail.sources.tables import table_path

SHARDS = tuple(f"shard-{i:02d}" for i in range(64))


def _documents(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "documents")).select(*columns)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document. A third of them, by a checksum of the id, is never learned from."""
    docs = _documents(spark, root, "doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language_id.fit_language_model(docs.where(~held_out))
    found = language_id.predict_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document, by its id."""
    return shard_table.assign_shards(_documents(spark, root, "doc_id"), SHARDS, "doc_id")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    coded = bpe.encode_and_decode(_documents(spark, root, "doc_id", "text"))
    return coded.select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded_text", 256).alias("decoded_sha256")
    )


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of the sources takes."""
    measured = source_mix.measure(_documents(spark, root, "doc_id", "text", "source"))
    mixed = source_mix.with_copies(measured, source_mix.plan_stops(measured), F.col("id"), F.col("source"), F.col("key"))
    return mixed.select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of every document and whether it is kept, its host considered."""
    measured = staged(host_quality.measure(_documents(spark, root, "doc_id", "source", "text")).drop("text"), "document-quality")
    judged = host_quality.with_verdicts(measured, staged(host_quality.failing_hosts(measured), "failing-hosts"))
    return judged.select("doc_id", *host_quality.MEASURES, "base_failed", "kept")


def near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate embeddings."""
    return vector_dedup.near_vector_groups(spark.read.parquet(table_path(root, "embeddings")))


def near_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_dedup.near_duplicate_groups(_documents(spark, root, "doc_id", "text"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the passages that earlier documents have."""
    left = passage_dedup.remove_repeated_passages(_documents(spark, root, "doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    pages = spark.read.parquet(table_path(root, "pages")).select("page_id", "url", "html")
    found = main_text.extract_main_text(pages, main_text.fit_labeller(pages))
    return found.select("page_id", "url", "text", "n_chars")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is toxic. A fifth of them, by a checksum of the id, is never learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = _documents(spark, root, "doc_id", "text").withColumn("held_out", held_out)
    labels = spark.read.parquet(table_path(root, "labels")).select("doc_id", "toxic").where(~held_out)
    model = toxicity.fit_toxicity_model(docs.where("not held_out"), labels)
    return toxicity.score_toxicity(docs, model)


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove from the documents of every language, in every order."""
    labels = spark.read.parquet(table_path(root, "labels")).select("doc_id", "quality", "toxic")
    return filter_audit.audit_filters(*filter_audit.failing_tables(_documents(spark, root, "doc_id", "text", "lang"), labels=labels))


def document_token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    return token_alignment.align_tokens(_documents(spark, root, "doc_id", "text"))
