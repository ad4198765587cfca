"""Product search over the SKU dimension: word match with an exact filter, a page
of hits and per-brand facets, computed as one grouped pass over the candidates."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwell.functions.text import keyword_tokens
from clickwell.sources.tables import read_table


def query_tokens(query: str) -> list[str]:
    """Lower-cased tokens of a search query, cut at every non-letter, non-digit character."""
    return sorted({t for t in re.split(r"[^\w]|_", query.lower()) if t})


def search_facets(skus: DataFrame, query: str, offset: int = 0, size: int = 2) -> DataFrame:
    """``total``, ``hit`` and ``facet`` rows for a search over on-sale SKUs."""
    tokens = query_tokens(query)
    arr = F.array(*[F.lit(t) for t in tokens]) if tokens else F.array().cast("array<string>")
    cand = (skus.where(F.col("is_sale") == 1)
            .withColumn("matched", F.size(F.array_intersect(F.array_distinct(keyword_tokens(F.col("sku_name"))), arr)))
            .where(F.col("matched") > 0))
    nul = F.lit(None)
    total = cand.agg(F.count(F.lit(1)).alias("hits")).select(
        F.lit("total").alias("kind"), nul.cast("int").alias("position"), nul.cast("bigint").alias("sku_id"),
        nul.cast("string").alias("sku_name"), nul.cast("string").alias("tm_name"), "hits",
        nul.cast("decimal(10,2)").alias("max_price"))
    ordered = cand.orderBy(F.desc("matched"), F.asc("id")).limit(offset + size)
    w = Window.orderBy(F.desc("matched"), F.asc("id"))
    hits = ordered.withColumn("position", F.row_number().over(w).cast("int")).where(F.col("position") > offset).select(
        F.lit("hit").alias("kind"), "position", F.col("id").alias("sku_id"), "sku_name", "tm_name",
        nul.cast("bigint").alias("hits"), nul.cast("decimal(10,2)").alias("max_price"))
    facets = cand.groupBy("tm_name").agg(F.count(F.lit(1)).alias("hits"), F.max("price").alias("max_price")).select(
        F.lit("facet").alias("kind"), nul.cast("int").alias("position"), nul.cast("bigint").alias("sku_id"),
        nul.cast("string").alias("sku_name"), "tm_name", "hits", "max_price")
    return total.unionByName(hits).unionByName(facets)


def sku_search_facets(spark: SparkSession, data_dir: str, query: str = "blue phone", offset: int = 0,
                      size: int = 2) -> DataFrame:
    """Search products by words; hit total, one page of hits, and per-brand count and top price."""
    return search_facets(read_table(spark, data_dir, "dim_sku"), query, offset, size)
