"""Corpus queries over a folder that holds ``documents.parquet``, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldforce.llm import (
    byte_bpe,
    exact_dedup,
    host_quality,
    line_dedup,
    main_text,
    mixing,
    near_dedup,
    sharding,
    token_counts,
    token_files,
    toxicity,
)
from fieldforce.llm.shipped import vocabulary_file
from fieldforce.session import work_dir

SHARDS = 16
TOKEN_LIMIT = 512
END_ID = 2


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with the same text up to white space, and the one that stays."""
    docs = documents(spark, folder)
    judged = exact_dedup.exact_duplicates(docs, exact_dedup.new_index(spark, docs))
    return judged.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_dedup.near_duplicates(documents(spark, folder)).select("doc_id", "n_shingles", "component_id", "kept")


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the lines that ten or more documents share."""
    left = line_dedup.drop_common_lines(documents(spark, folder))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, and its shard once there is one more."""
    placed = sharding.shard_documents(documents(spark, folder), [1.0] * SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, and where in the mix."""
    taken = mixing.words_taken(*mixing.mix_sources(documents(spark, folder)))
    return taken.select("doc_id", "size", "source_size", "target", "taken", "first_slot", "last_slot")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts of every document, and whether it and its source pass."""
    judged = host_quality.judge_documents(documents(spark, folder), columns=("doc_id", "source"))
    return judged.select("row.doc_id", *host_quality.MEASURES, "base_failed", "kept")


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 512."""
    counted = token_counts.count_tokens(documents(spark, folder), vocabulary_file("byte_bpe_50k.json"), TOKEN_LIMIT)
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def token_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, and report where each one lies in them."""
    path = work_dir(spark, "token-files")
    token_files.write_token_files(documents(spark, folder), vocabulary_file("word_bpe_49k.json"), END_ID, path)
    read = token_files.read_token_files(spark, path)
    return read.select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled ones."""
    docs = documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.train_on_labels(docs, spark.read.parquet(f"{folder}/labels.parquet"), ~held_out)
    scored = toxicity.score_documents(docs, model)
    predicted = F.when(F.col("score") >= 0.5, 1).otherwise(0)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"))


def encoded_and_decoded(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text that they decode to, as digests."""
    vocabulary = vocabulary_file("byte_bpe_multi_50k.tiktoken")
    decoded = byte_bpe.decode_documents(byte_bpe.encode_documents(documents(spark, folder), vocabulary), vocabulary)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page, without menus, notices, adverts, forms and comments."""
    texts = main_text.extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
    return texts.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
