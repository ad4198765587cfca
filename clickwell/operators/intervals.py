"""Interval joins: equal keys plus a bounded time difference.

Joining on the key alone would put every row of a hot key in one task and
compare all its pairs. Both sides are instead cut into time buckets as wide as
the interval, and each left row looks only in the buckets its interval can
reach, so the join key is ``(key, bucket)`` and work grows with the pairs that
can actually match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _micros(col: Column) -> Column:
    return F.unix_micros(col)


def interval_join(left: DataFrame, right: DataFrame, keys: Sequence[str], left_time: str, right_time: str,
                  lower_s: float, upper_s: float, extra: Column | None = None, how: str = "inner",
                  lower_inclusive: bool = True, upper_inclusive: bool = True) -> DataFrame:
    """Rows where keys are equal and ``left_time + lower <= right_time <= left_time + upper``.

    Times are timestamps; bounds are seconds (``lower`` may be negative). Column
    names of the two sides must not collide apart from ``keys``. ``how`` is
    ``inner`` or ``left``.
    """
    width = max(int((upper_s - lower_s) * 1_000_000), 1)
    lo = int(lower_s * 1_000_000)
    hi = int(upper_s * 1_000_000)
    lb = F.floor((_micros(F.col(left_time)) + F.lit(lo)) / F.lit(width))
    ub = F.floor((_micros(F.col(left_time)) + F.lit(hi)) / F.lit(width))
    # Identical left rows share an id; they also share their matches, so that is harmless.
    lt = left.withColumn("_lid", F.xxhash64(*[F.col(c) for c in left.columns])) if how == "left" else left
    lx = lt.withColumn("_b", F.explode(F.sequence(lb, ub)))
    rx = right.withColumn("_rb", F.floor(_micros(F.col(right_time)) / F.lit(width)))
    cond = [lx[k] == rx[k] for k in keys] + [lx["_b"] == rx["_rb"]]
    d = _micros(rx[right_time]) - _micros(lx[left_time])
    cond.append(d >= F.lit(lo) if lower_inclusive else d > F.lit(lo))
    cond.append(d <= F.lit(hi) if upper_inclusive else d < F.lit(hi))
    if extra is not None:
        cond.append(extra)
    cond_all = cond[0]
    for c in cond[1:]:
        cond_all = cond_all & c
    joined = lx.join(rx, cond_all, "inner").drop(*[rx[k] for k in keys]).drop("_b", "_rb")
    if how == "inner":
        return joined
    matched_ids = joined.select("_lid").distinct()
    unmatched = lt.join(matched_ids, "_lid", "left_anti")
    for c in right.columns:
        if c not in keys:
            unmatched = unmatched.withColumn(c, F.lit(None).cast(right.schema[c].dataType))
    return joined.unionByName(unmatched).drop("_lid")
