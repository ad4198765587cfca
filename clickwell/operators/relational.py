"""Relational operators that are more than a single DataFrame call: co-grouping,
multiset difference, positional zip, two-level and max-row aggregates, term
filters and key ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwell.operators.ordering import join_positions, with_positions


def cogroup(left: DataFrame, right: DataFrame, key: str, left_col: str, right_col: str) -> DataFrame:
    """Per key, the sorted values of each side as two arrays, either possibly empty."""
    lg = left.groupBy(key).agg(F.array_sort(F.collect_list(left_col)).alias("left_values"))
    rg = right.groupBy(key).agg(F.array_sort(F.collect_list(right_col)).alias("right_values"))
    j = lg.join(rg, key, "full")
    lt = left.schema[left_col].dataType.simpleString()
    rt = right.schema[right_col].dataType.simpleString()
    return j.select(key, F.coalesce("left_values", F.array().cast(f"array<{lt}>")).alias("left_values"),
                    F.coalesce("right_values", F.array().cast(f"array<{rt}>")).alias("right_values"))


def subtract_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of ``a`` that never occur in ``b``, keeping ``a``'s duplicates; nulls compare equal."""
    cond = None
    for c in a.columns:
        e = a[c].eqNullSafe(b[c])
        cond = e if cond is None else cond & e
    return a.join(b, cond, "left_anti")


def zip_rows(a: DataFrame, b: DataFrame, order_a: Sequence[Column], order_b: Sequence[Column]) -> DataFrame:
    """Pair the i-th row of ``a`` with the i-th row of ``b`` (each in its total order).

    Positions come from range-partitioned numbering, so no single task numbers a
    whole side. Unequal lengths are an error, as a positional zip has no answer.
    """
    na, nb = a.count(), b.count()
    if na != nb:
        raise ValueError(f"zip_rows needs equal lengths, got {na} and {nb}")
    pa = with_positions(a, order_a, position_col="_pos")
    pb = with_positions(b, order_b, position_col="_pos")
    left = pa.select("_pos", F.struct(*a.columns).alias("left"))
    right = pb.select("_pos", F.struct(*b.columns).alias("right"))
    return join_positions(left, right, "_pos").withColumnRenamed("_pos", "position")


def two_level_agg(df: DataFrame, keys: Sequence[str], bucket: Column, inner: Column, outer_fn, seed=None) -> DataFrame:
    """One aggregate inside each bucket and another across buckets (for example the sum of per-bucket maxima).

    ``seed`` folds a starting value into every bucket once. It takes the bucket's aggregate and
    returns the seeded one, such as ``lambda v: v + 10`` for a sum that starts at 10.
    """
    per_bucket = df.groupBy(*keys, bucket.alias("_bucket")).agg(inner.alias("_inner"))
    if seed is not None:
        per_bucket = per_bucket.withColumn("_inner", seed(F.col("_inner")))
    return per_bucket.groupBy(*keys).agg(outer_fn(F.col("_inner")).alias("value"))


def max_row(df: DataFrame, keys: Sequence[str], col: str, order: Sequence[str], keep: str = "first") -> DataFrame:
    """The row holding the largest ``col`` per key; ties go to the first (or last) row in ``order``.

    A grouped ``max_by``/``min_by`` over a struct, so it aggregates partially on
    the map side. ``order`` columns must be numeric or timestamps.
    """
    row = F.struct(*df.columns)
    if keep == "last":
        best = F.max_by(row, F.struct(F.col(col), *[F.col(c) for c in order]))
    else:
        # Largest value first, then the earliest position: negate the value, take the minimum.
        best = F.min_by(row, F.struct((-F.col(col)).alias("_neg"), *[F.col(c) for c in order]))
    return df.groupBy(*keys).agg(best.alias("_r")).select("_r.*")


def contains_any(df: DataFrame, col: str, terms: Sequence[str]) -> DataFrame:
    """Rows whose text contains any of ``terms`` (a shared, small term list)."""
    arr = F.array(*[F.lit(t) for t in terms])
    return df.where(F.exists(arr, lambda t: F.col(col).contains(t)))


def filter_field_count(df: DataFrame, col: str, more_than: int = 11, sep: str = " ") -> DataFrame:
    """Lines with more than ``more_than`` fields when split on ``sep`` (trailing separators ignored)."""
    return df.where(F.size(F.split(F.rtrim(F.col(col)), sep)) > more_than)


def key_range(df: DataFrame, key: str, start, stop=None) -> DataFrame:
    """Rows with ``start <= key < stop``, or the point ``key == start``; the predicate reaches the scan."""
    if stop is None:
        return df.where(F.col(key) == F.lit(start))
    return df.where((F.col(key) >= F.lit(start)) & (F.col(key) < F.lit(stop)))


def hash_sample(df: DataFrame, fraction: float, seed: int, cols: Sequence[str] | None = None) -> DataFrame:
    """A reproducible sample without replacement: a row is kept when a seeded hash of it is under ``fraction``."""
    scale = 1 << 24
    h = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in (cols or df.columns)]), F.lit(scale))
    return df.where(h < int(fraction * scale))
