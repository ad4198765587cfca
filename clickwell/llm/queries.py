"""The corpus operators applied to the tables ``documents``, ``labels``, ``benchmark`` and ``conversations``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwell.llm import (alignment, bpe_codec, chat_format, decontamination, divergence, language_id, line_dedup, mixing, near_dedup,
                           quality_rules, sharding, token_counts, token_files)
from clickwell.session import materialize, scratch_path

SHARD_BYTES = 64 << 20


def documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet").select(*columns)


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the long lines that five documents or more share: counts and a digest of what stays."""
    kept = line_dedup.drop_shared_lines(documents(spark, data_dir, "doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document and the text decoded from them, as digests."""
    return bpe_codec.encoding_digests(bpe_codec.encode_and_decode(documents(spark, data_dir, "doc_id", "text")))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's ids lie in the token files, with a checksum, read back from the files."""
    docs = documents(spark, data_dir, "doc_id", "text")
    return token_files.read_token_files(token_files.write_token_files(docs, scratch_path(spark, "token_files", fresh=True)))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is held out from training."""
    docs = documents(spark, data_dir, "doc_id", "text", "lang").withColumn("held_out", language_id.held_out(F.col("doc_id")))
    trees = language_id.train_languages(docs.where("not held_out"))
    return language_id.identify(docs.select("doc_id", "held_out", "text"), trees).drop("text")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, none of them over 64 MiB of text, read back from the stored shards."""
    docs = documents(spark, data_dir, "*", F.octet_length("text").alias("n_bytes"))
    stored = sharding.write_shards(docs, scratch_path(spark, "shards", fresh=True), "doc_id", "n_bytes", SHARD_BYTES)
    return stored.select("doc_id", "n_bytes", "shard", "shard_bytes", "shard_rows")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context of 1,024 tokens."""
    return token_counts.count_tokens(documents(spark, data_dir, "doc_id", "text"))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Conversations formatted for training and read back: counts and digests of turns and trained text."""
    return chat_format.read_back(chat_format.format_conversations(turns))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality")
    return quality_rules.judge(documents(spark, data_dir, "doc_id", "text"), labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the smallest doc_id of its class of near copies."""
    return near_dedup.duplicate_classes(documents(spark, data_dir, "doc_id", "text"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with the item and the place: one row for each pair."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = decontamination.find_leaks(documents(spark, data_dir, "doc_id", "text"), benchmark)
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of half as much text again takes from every document; labelled quality speeds up or slows down a draw."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").groupBy("doc_id").agg(F.max("quality").alias("label"))
    quality = F.when(F.col("label") == 1, 2.0).when(F.col("label") == 0, 0.5).otherwise(1.0)
    docs = documents(spark, data_dir, "doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    # Sizes are stored, for sorting in ranges reads its input twice.
    docs = materialize(docs.join(labels, "doc_id", "left").withColumn("quality", quality).drop("label"))
    return mixing.mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")


def divergent_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the word use of each language's sources lies apart, and the terms that mark each source."""
    return divergence.source_divergence(documents(spark, data_dir, "lang", "source", "text"))


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document: counts and a digest of the groups."""
    aligned = alignment.align_tokens(documents(spark, data_dir, "doc_id", "text"))
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    return alignment.weigh_links(aligned.withColumn("groups_sha256", digest).drop("text", "groups"))
