"""Window operators beyond plain ``groupBy(window(...))``: a function over all rows
of a window, a timed two-step match with a timeout outcome, and trailing sums that cut a
key's rows into pieces, each with the few rows before it that its frames reach back to."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def window_apply(df: DataFrame, keys: Sequence[str], time_col: str, size: str, value: str, fn) -> DataFrame:
    """``fn(values_array)`` over each key's rows in each tumbling window, with the window bounds.

    ``fn`` maps an array Column to a Column (for example a count, a sorted list
    or a fold); values are collected per key and window, which bounds each group
    by the window size rather than the key's whole history.
    """
    g = df.groupBy(*keys, F.window(time_col, size).alias("w")).agg(F.collect_list(value).alias("_vals"))
    return g.select(*keys, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    fn(F.col("_vals")).alias("result"))


def match_within(df: DataFrame, keys: Sequence[str], order: Sequence[str], time_col: str, a: Column, b: Column,
                 within_s: float) -> DataFrame:
    """Each ``a`` row: ``matched`` when the key's next row meets ``b`` strictly less than ``within_s`` later,
    ``timeout`` otherwise (no next row, a next row that is not ``b``, or one too late)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    nxt = df.withColumn("_a", a).withColumn("_b", b).withColumn("_next_b", F.lead("_b").over(w)).withColumn(
        "next_time", F.lead(time_col).over(w))
    gap = F.unix_micros(F.col("next_time")) - F.unix_micros(F.col(time_col))
    ok = F.coalesce(F.col("_next_b") & (gap < F.lit(int(within_s * 1_000_000))), F.lit(False))
    return nxt.where("_a").withColumn("status", F.when(ok, F.lit("matched")).otherwise(F.lit("timeout"))).drop(
        "_a", "_b", "_next_b")


def with_trailing_rows(df: DataFrame, key: str, position: str, rows: int, value: str, out: str, piece: int = 100_000) -> DataFrame:
    """Adds the sum of ``value`` over each row and the ``rows - 1`` rows before it within the same key.

    ``position`` numbers each key's rows from 1 (``ordering.with_positions``). A task sorts ``piece`` rows of a key at
    a time; the last ones of a piece also go to the next. A sum without any value is null.
    """
    piece = max(piece, rows)
    own = F.floor((F.col(position) - 1) / piece)
    reached = F.pmod(F.col(position) - 1, F.lit(piece)) > piece - rows
    spread = df.withColumn("_own", own).withColumn(
        "_piece", F.explode(F.when(reached, F.array(own, own + 1)).otherwise(F.array(own))))
    frame = Window.partitionBy(key, "_piece").orderBy(position).rowsBetween(1 - rows, 0)
    return spread.withColumn(out, F.sum(value).over(frame)).where("_piece = _own").drop("_piece", "_own")


def with_trailing_span(df: DataFrame, key: str, time_col: str, span_s: float, value: str, out: str) -> DataFrame:
    """Adds the sum of ``value`` over the key's rows from ``span_s`` seconds before each row up to its own time, ties included.

    A frame reaches into the row's own stretch of ``span_s`` seconds and the one before, so every row goes to two
    stretches and no task sorts more of a key than that. Rows need a time. A sum without any value is null.
    """
    span = int(span_s * 1_000_000)
    own = F.floor(F.unix_micros(time_col) / span)
    spread = df.withColumn("_own", own).withColumn("_stretch", F.explode(F.array(own, own + 1)))
    frame = Window.partitionBy(key, "_stretch").orderBy(F.unix_micros(time_col)).rangeBetween(-span, 0)
    return spread.withColumn(out, F.sum(value).over(frame)).where("_stretch = _own").drop("_stretch", "_own")
