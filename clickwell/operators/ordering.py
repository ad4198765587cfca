"""Ranking, top-k and positions that stay parallel when a group is huge.

A window partitioned by a group key sorts the whole group in one task. These
operators first cut each group into hash sub-buckets, keep only what can still
win inside each sub-bucket, and rank the survivors per group, so the last step
sees at most ``k * spread`` rows per group.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwell.session import materialize

DEFAULT_SPREAD = 16


def _cols(xs):
    return [F.col(x) if isinstance(x, str) else x for x in xs]


def _ranges(df: DataFrame, order: Sequence, partitions: int | None) -> DataFrame:
    """``df`` in ranges of ``order``; without a number, adaptive execution joins small ones."""
    return df.repartitionByRange(*([partitions] if partitions else []), *order)


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank", ties: str = "row_number", spread: int = DEFAULT_SPREAD,
                    salt: Column | None = None) -> DataFrame:
    """At most ``k`` rows per group (``row_number``), or all rows ranked ``k`` or better (``rank``).

    Two steps: rank inside ``(keys, salt)`` sub-buckets and keep the first ``k``
    of each, then rank the survivors per group. A row outside its sub-bucket's
    top ``k`` cannot be in the group's top ``k``, so the result is exact. With
    ``ties='rank'`` the first step keeps every row ranked ``k`` or better in its
    sub-bucket, which is again a superset of the group's answer.
    """
    fn = F.row_number if ties == "row_number" else F.rank
    salt = salt if salt is not None else F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(spread))
    local = Window.partitionBy(*keys, "_sub").orderBy(*order)
    pre = (df.withColumn("_sub", salt).withColumn("_r", fn().over(local)).where(F.col("_r") <= k)
           .drop("_r", "_sub"))
    final = Window.partitionBy(*keys).orderBy(*order)
    return pre.withColumn(rank_col, fn().over(final).cast("int")).where(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based position (a take-ordered plan)."""
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w).cast("int"))


def with_positions(df: DataFrame, order: Sequence[Column], group: str | None = None,
                   position_col: str = "position", partitions: int | None = None) -> DataFrame:
    """1-based position of every row in a total order, optionally restarting per ``group``.

    The data is range-partitioned on ``(group, order)`` and sorted inside each
    partition; each row's index inside its partition comes from
    ``monotonically_increasing_id`` (partition id in the high bits), and a small
    table of per-partition, per-group first indexes and counts turns local
    indexes into global positions. No step holds a whole group in one task and
    no Python runs. Partition ids are stored with the rows, so they stay the same
    however adaptive execution cut the ranges. ``order`` must be
    a total order (break ties with a unique column) for reproducible positions.
    """
    sort_cols = ([F.col(group)] if group else []) + list(order)
    ranked = _ranges(df, sort_cols, partitions).sortWithinPartitions(*sort_cols)
    pid = F.spark_partition_id()
    numbered = ranked.withColumn("_pid", pid).withColumn(
        "_idx", F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33))
    gkey = F.col(group) if group else F.lit(0)
    # Read twice below (sizes and rows); materialising keeps both reads identical.
    numbered = materialize(numbered.withColumn("_g", gkey))
    sizes = numbered.groupBy("_pid", "_g").agg(F.min("_idx").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_g").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    joined = numbered.join(offsets, ["_pid", "_g"], "left")  # one row per group and partition: may be many
    pos = F.col("_off") + F.col("_idx") - F.col("_first") + 1
    return joined.withColumn(position_col, pos).drop("_pid", "_idx", "_g", "_off", "_first")


def join_positions(left: DataFrame, right: DataFrame, position: str, how: str = "inner") -> DataFrame:
    """Joins rows by their position. Both sides are as long as the data, so neither is ever broadcast.

    Spark estimates rows parsed from long messages at a small part of their size, and would send them through the driver.
    """
    return left.join(right.hint("merge"), position, how)


def with_prefix_max(df: DataFrame, order: Sequence[Column], value: str, out: str,
                    partitions: int | None = None) -> DataFrame:
    """For each row, the largest non-null ``value`` among all rows strictly before it in ``order``.

    A parallel prefix scan: range-partition and sort, take the running maximum
    inside each partition (streamed batch by batch, nothing buffered), then add
    the maximum of all earlier partitions from a table with one row per
    partition. ``order`` must be a total order; ``value`` must be numeric with
    magnitudes below 2**53.
    """
    ranked = _ranges(df, order, partitions).sortWithinPartitions(*order)
    vtype = ranked.schema[value].dataType
    schema = T.StructType(ranked.schema.fields + [T.StructField("_pid", T.IntegerType()),
                                                  T.StructField("_local_prev", T.DoubleType()),
                                                  T.StructField("_local_incl", T.DoubleType())])

    def scan(batches):
        from pyspark import TaskContext
        pid = TaskContext.get().partitionId()
        running = np.nan
        for pdf in batches:
            if pdf.empty:
                continue
            incl = np.fmax(pdf[value].astype("float64").cummax().ffill(), running)
            prev = incl.shift(1)
            prev.iloc[0] = running
            yield pdf.assign(_pid=pid, _local_prev=prev, _local_incl=incl)
            running = incl.iloc[-1]

    scanned = materialize(ranked.mapInPandas(scan, schema))
    parts = scanned.groupBy("_pid").agg(F.max("_local_incl").alias("_pm"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.withColumn("_carry", F.max("_pm").over(before)).drop("_pm")
    joined = scanned.join(F.broadcast(offsets), "_pid", "left")
    combined = F.greatest(F.col("_local_prev"), F.col("_carry"))
    return joined.withColumn(out, combined.cast(vtype)).drop("_pid", "_local_prev", "_local_incl", "_carry")


def with_latest(df: DataFrame, order: Sequence[str], value: Column, out: str, partitions: int | None = None) -> DataFrame:
    """For each row, the latest non-null ``value`` up to and including the row itself, over all rows in ``order``.

    One global order without one global sort: each range of rows looks back within itself, and
    a table with one row per range carries the latest value of the ranges before it.
    """
    ranged = _ranges(df.withColumn("_v", value), order, partitions).withColumn("_range", F.spark_partition_id())
    ranged = materialize(ranged)  # both reads must see the same ranges
    inside = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    ends = ranged.groupBy("_range").agg(F.max_by("_v", F.when(F.col("_v").isNotNull(), F.struct(*order))).alias("_end"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("_range", F.last("_end", ignorenulls=True).over(earlier).alias("_carried"))
    joined = ranged.withColumn("_own", F.last("_v", ignorenulls=True).over(inside)).join(F.broadcast(carried), "_range")
    return joined.select(*df.columns, F.coalesce("_own", "_carried").alias(out))


def with_running_sums(df: DataFrame, key: str, order: str, sums: dict[str, Column], partitions: int | None = None) -> DataFrame:
    """Adds running sums over each key's rows up to and including each row; rows with equal ``order`` share them.

    Each range of rows sums up its own, and a small table with one row per key and range carries the sums of
    the key's earlier ranges. Equal rows of an order are never in two ranges. Null keys count as one key.
    """
    ranged = materialize(_ranges(df.withColumns({f"_v_{n}": v for n, v in sums.items()}), [F.col(key), F.col(order)], partitions)
                         .withColumn("_at", F.struct(F.col(key).alias("key"), F.spark_partition_id().alias("range"))))
    inside = Window.partitionBy("_at").orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("_at.key").orderBy("_at.range").rowsBetween(Window.unboundedPreceding, -1)
    ends = ranged.groupBy("_at").agg(*(F.sum(f"_v_{n}").alias(f"_e_{n}") for n in sums))
    carried = ends.select("_at", *(F.sum(f"_e_{n}").over(earlier).alias(f"_c_{n}") for n in sums))
    own = ranged.withColumns({f"_o_{n}": F.sum(f"_v_{n}").over(inside) for n in sums})
    joined = own.join(carried, "_at")  # as a struct, a null key equals another
    return joined.select(*df.columns, *(F.coalesce(F.col(f"_o_{n}") + F.col(f"_c_{n}"), f"_o_{n}", f"_c_{n}").alias(n) for n in sums))


def with_neighbors(df: DataFrame, key: str, order: Sequence[str], cols: Sequence[str], offset: int = 1,
                   prefix: str = "next_") -> DataFrame:
    """Adds ``cols`` of the row ``offset`` places later (negative: earlier) within the same key.

    The same answer as ``lead``/``lag`` over a window partitioned by ``key``, but
    without sorting a whole key in one task: rows get global positions in
    ``(key, order)`` order from range-partitioned numbering, and each row meets
    its neighbour through an equi-join on position, whose keys are unique. A
    content hash breaks ties that ``order`` leaves, so positions are reproducible.
    """
    tb = F.xxhash64(*[F.col(c) for c in df.columns])
    pos = with_positions(df.withColumn("_tb", tb), [F.col(key), *[F.col(c) for c in order], F.col("_tb")],
                         position_col="_pos")
    nb = pos.select((F.col("_pos") - offset).alias("_pos"), F.col(key).alias("_nkey"),
                    *[F.col(c).alias(prefix + c) for c in cols])
    joined = join_positions(pos, nb, "_pos", "left")
    same = F.col("_nkey") == F.col(key)
    return joined.select(*df.columns, *[F.when(same, F.col(prefix + c)).alias(prefix + c) for c in cols])
