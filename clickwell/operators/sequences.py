"""Event-sequence matching as DataFrame operators.

Each operator takes a table, the key columns, a total ``order`` (for example
``ts, event_id``) and Column predicates. ``lead``/``lag`` give strict
contiguity; frames over the rows of one predicate give "skip other events"
repeats; time-bucketed self-joins give the unbounded "any later" forms with a
``within`` limit, so no key ever compares all of its pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwell.operators.intervals import interval_join
from clickwell.operators.ordering import with_neighbors, with_positions


def _w(keys, order):
    return Window.partitionBy(*keys).orderBy(*order)


def with_next(df: DataFrame, keys: Sequence[str], order: Sequence, cols: Sequence[str], prefix: str = "next_"):
    """Adds the next row's ``cols`` (strict contiguity) under ``prefix``.

    Uses global positions and an equi-join (``with_neighbors``) instead of a
    window, so one very active key is spread over many tasks.
    """
    if len(keys) != 1:
        w = _w(keys, order)
        return df.select("*", *[F.lead(c).over(w).alias(prefix + c) for c in cols])
    return with_neighbors(df, keys[0], order, cols, offset=1, prefix=prefix)


def first_later(df: DataFrame, keys: Sequence[str], order: Sequence[str], b: Column, carry: Sequence[str],
                prefix: str = "b_") -> DataFrame:
    """Adds, for every row, ``carry`` columns of the first strictly later row meeting ``b``.

    Uses the reversed order with a growing frame ending one row before the
    current one, which Spark evaluates incrementally (linear per key).
    """
    rev = [F.col(c).desc() for c in order]
    w = Window.partitionBy(*keys).orderBy(*rev).rowsBetween(Window.unboundedPreceding, -1)
    hit = F.last(F.when(b, F.struct(*[F.col(c).alias(c) for c in carry])), ignorenulls=True).over(w)
    out = df.withColumn("_first_b", hit)
    return out.select(*df.columns, *[F.col("_first_b." + c).alias(prefix + c) for c in carry])


def runs_of(df: DataFrame, key: str, order: Sequence[str], id_col: str, least: int, most: int | None = None) -> DataFrame:
    """Every run of ``least`` to ``most`` consecutive rows per key (other events already removed).

    Returns the key and ``run_ids``, the ids of the run in order. Each row goes to the few
    starts that reach it, so a very active key is spread over many tasks.
    """
    most = most or least
    rows = df.select(key, *dict.fromkeys([*order, id_col]))
    placed = with_positions(rows, [F.col(c) for c in order], group=key, position_col="_at")
    starts = F.sequence(F.greatest(F.col("_at") - (most - 1), F.lit(1).cast("bigint")), F.col("_at"))
    reached = placed.select(key, F.explode(starts).alias("_start"), F.struct("_at", F.col(id_col).alias("id")).alias("_row"))
    runs = reached.groupBy(key, "_start").agg(F.array_sort(F.collect_list("_row")).alias("_run")).where(F.size("_run") >= least)
    sized = runs.select(key, F.col("_run.id").alias("_ids"), F.explode(F.sequence(F.lit(least), F.size("_run"))).alias("_n"))
    return sized.select(key, F.slice("_ids", F.lit(1), F.col("_n")).alias("run_ids"))


def runs_ending_at(df: DataFrame, keys: Sequence[str], order: Sequence[str], id_col: str, max_len: int) -> DataFrame:
    """Adds ``tail_ids``: the ids of up to ``max_len`` rows ending at each row."""
    w = _w(keys, order).rowsBetween(-(max_len - 1), 0)
    return df.withColumn("tail_ids", F.collect_list(id_col).over(w))


def later_pairs(left: DataFrame, right: DataFrame, keys: Sequence[str], order: Sequence[str],
                within_s: float) -> DataFrame:
    """Pairs ``(l, r)`` with equal keys, ``r`` after ``l`` in ``order`` and less than ``within_s``
    seconds later by its first column, a time. ``order`` has to tell all rows apart, or pairs of tied
    rows are lost. Left columns keep their names with ``l_``, right with ``r_``."""
    time_col = order[0]
    lt = left.select(*keys, *[F.col(c).alias("l_" + c) for c in left.columns if c not in keys])
    rt = right.select(*keys, *[F.col(c).alias("r_" + c) for c in right.columns if c not in keys])
    after = F.struct(*[F.col("r_" + c).alias(c) for c in order]) > F.struct(*[F.col("l_" + c).alias(c) for c in order])
    return interval_join(lt, rt, keys, "l_" + time_col, "r_" + time_col, 0.0, within_s, extra=after,
                         upper_inclusive=False)


def segment_ids(df: DataFrame, keys: Sequence[str], order: Sequence[str], stop: Column) -> DataFrame:
    """Adds ``segment``: the number of ``stop`` rows before each row (stop rows included in their own count)."""
    w = _w(keys, order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn("segment", F.sum(F.when(stop, 1).otherwise(0)).over(w))
