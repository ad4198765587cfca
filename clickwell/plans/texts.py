"""Word counts over document text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwell.functions.text import whitespace_words
from clickwell.sources.tables import read_table


def word_count_of(docs: DataFrame, col: str = "text") -> DataFrame:
    """Occurrences of each whitespace-separated, case-sensitive word; null text adds nothing.

    Words are exploded per document and counted with map-side partial
    aggregation, so a common word never gathers its raw occurrences in one task.
    """
    words = docs.where(F.col(col).isNotNull()).select(F.explode(whitespace_words(F.col(col))).alias("word")).where(
        F.col("word") != "")
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts over all documents (repeated documents count each time)."""
    return word_count_of(read_table(spark, data_dir, "documents"))
