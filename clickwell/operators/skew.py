"""Skew handling: finding hot keys, salted aggregation and salted joins.

One device, ad or product may hold a large share of all rows. Spark's map-side
partial aggregation already spreads algebraic aggregates; these operators cover
the remaining cases explicitly and deterministically (salts are hashes of row
content, so a retried task produces the same salts).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_salt(df: DataFrame, n: int, cols: Sequence[str] | None = None) -> Column:
    """A deterministic salt in ``[0, n)`` from the row's content."""
    cols = list(cols or df.columns)
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(n)).cast("int")


def hot_keys(df: DataFrame, key: str, fraction: float = 0.1, k: int = 10, seed: int = 7,
             exact_counts: bool = True) -> DataFrame:
    """The ``k`` most frequent keys found in a sample, with estimated row counts.

    The sample is a hash threshold on row content, so it is reproducible. With
    ``exact_counts`` the candidates' counts are then taken exactly in one pruned
    pass (a broadcast semi-join against at most ``k`` keys), which removes the
    sampling error from the reported sizes. Columns: key, ``est_rows``, ``rank``.
    """
    rows = df.where(F.col(key).isNotNull())
    bound = F.lit(int(fraction * (1 << 20)))
    sampled = rows.where(F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in rows.columns]), F.lit(1 << 20)) < bound)
    cand = (sampled.groupBy(key).agg(F.count(F.lit(1)).alias("_s"))
            .orderBy(F.desc("_s"), F.asc(key)).limit(k))
    if exact_counts:
        counts = rows.join(F.broadcast(cand.select(key)), key, "left_semi").groupBy(key).agg(
            F.count(F.lit(1)).alias("est_rows"))
    else:
        counts = cand.select(key, F.round(F.col("_s") / F.lit(fraction)).cast("bigint").alias("est_rows"))
    ranked = counts.orderBy(F.desc("est_rows"), F.asc(key)).limit(k)
    from pyspark.sql import Window
    return ranked.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("est_rows"), F.asc(key))).cast("int"))


def salted_agg(df: DataFrame, keys: Sequence[str], aggs_partial: Sequence[Column],
               aggs_final: Sequence[Column], n: int = 8, salt_cols: Sequence[str] | None = None) -> DataFrame:
    """Two-stage aggregation: aggregate per ``(keys, salt)``, then per ``keys``.

    ``aggs_partial`` are computed per salted group and must be re-aggregable by
    ``aggs_final`` (sum of sums, sum of counts, max of maxima).
    """
    salted = df.withColumn("_salt", row_salt(df, n, salt_cols))
    partial = salted.groupBy(*keys, "_salt").agg(*aggs_partial)
    return partial.groupBy(*keys).agg(*aggs_final)


def salted_join(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, hot: DataFrame,
                n: int = 8, how: str = "inner") -> DataFrame:
    """Join a skewed fact table to a dimension by replicating the dimension rows of hot keys.

    ``hot`` holds the hot key values in a column named ``fact_key``. Fact rows with
    a hot key get a content salt in ``[0, n)`` and meet one of ``n`` copies of their
    dimension row; other rows join on the key alone. The two parts are unioned, so
    every fact row is joined exactly once.
    """
    hot_keys_df = F.broadcast(hot.select(F.col(fact_key).alias("_hot")).distinct())
    flagged = fact.join(hot_keys_df, fact[fact_key] == F.col("_hot"), "left").withColumn(
        "_is_hot", F.col("_hot").isNotNull()).drop("_hot")
    hot_fact = flagged.where("_is_hot").withColumn("_salt", row_salt(fact, n)).drop("_is_hot")
    cold_fact = flagged.where(~F.col("_is_hot")).drop("_is_hot")
    hot_dim = (dim.join(F.broadcast(hot.select(F.col(fact_key).alias(dim_key)).distinct()), dim_key, "left_semi")
               .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(n - 1)))))
    hot_part = hot_fact.join(hot_dim, (hot_fact[fact_key] == hot_dim[dim_key]) & (
        hot_fact["_salt"] == hot_dim["_salt"]), how).drop(hot_dim["_salt"]).drop("_salt")
    cold_part = cold_fact.join(dim, cold_fact[fact_key] == dim[dim_key], how)
    return hot_part.unionByName(cold_part)
