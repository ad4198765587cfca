"""A corpus pipeline: from raw documents to token ids in five stages.

Every stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps, with the
columns it was given; the last one returns the encoded documents. Each result is stored as
Parquet and read again as the input of the next stage, so a lost executor repeats one stage's
work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwell.llm import bpe_codec, decontamination, language_id, line_dedup, near_dedup
from clickwell.session import scratch_path

LEAST_SCORE = 0.5


def _packed(docs: DataFrame, *needed: str) -> DataFrame:
    """The needed columns, and all others in one, out of the way of columns that operators add."""
    return docs.select(*needed, F.struct(*(F.col(c) for c in docs.columns if c not in needed), F.lit(0).alias("_")).alias("_others"))


def _unpacked(packed: DataFrame, like: DataFrame) -> DataFrame:
    """The columns of ``like``, from a result of ``_packed``."""
    others = packed.schema["_others"].dataType.names
    return packed.select(*(F.col("_others").getField(c).alias(c) if c in others else F.col(c) for c in like.columns))


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones show; texts without a letter and undecided ones go."""
    found = language_id.identify(_packed(docs, "text"), language_id.train_languages(docs))
    return _unpacked(found.where((F.col("lang_pred") != "und") & (F.col("score") >= LEAST_SCORE)), docs)


def without_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the long lines that many of them share; one left empty by that goes."""
    cut = line_dedup.drop_shared_lines(_packed(docs, "doc_id", "text", "n_chars"))
    changed = F.col("n_dropped") > 0
    cut = cut.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")))
    return _unpacked(cut.where(~changed | (F.trim("text") != "")), docs)


def one_of_each_class(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest doc_id of every class of near copies; a unique text stays whatever its doc_id, null too."""
    return near_dedup.one_of_each_class(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return _unpacked(decontamination.find_leaks(_packed(docs, "text"), benchmark).where(F.size("leaks") == 0), docs)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text decoded from them."""
    return bpe_codec.encoding_digests(bpe_codec.encode_and_decode(docs.select("doc_id", "text")), "ids")


STAGES = [
    ("language ID", known_language),
    ("line dedup", without_shared_lines),
    ("MinHash near-dedup", one_of_each_class),
    ("benchmark decontamination", without_benchmark),
    ("BPE encoding and decoding", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` and returns the last one's result."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, "corpus_pipeline", f"stage-{number}", fresh=True)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
