"""Keyed-state operators in batch form: folds over each key's ordered rows.

Where a built-in window expresses the fold (previous value, first value per
group, running counts), it is used. Two folds need per-key memory that no
built-in frame keeps in linear time, the running top-N and the rising-value
timer; they run as one Python pass over each sorted partition (``fold_sorted``).
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwell.operators.ordering import with_neighbors


def jump_alerts(df: DataFrame, keys: Sequence[str], order: Sequence[str], col: str, threshold: float) -> DataFrame:
    """Rows whose value differs from the key's previous value by more than ``threshold``; the first compares with 0.

    The previous value comes from the neighbouring global position (an
    equi-join), not a per-key window, so a very active key is not one task.
    """
    if len(keys) == 1:
        prev_df = with_neighbors(df, keys[0], order, [col], offset=-1, prefix="_prev_")
        prev = F.coalesce(F.col("_prev_" + col), F.lit(0.0))
        return prev_df.withColumn("prev_value", prev.cast("double")).drop("_prev_" + col).where(
            F.abs(F.col(col) - F.col("prev_value")) > threshold)
    w = Window.partitionBy(*keys).orderBy(*order)
    prev = F.lag(col, 1, 0.0).over(w)
    return df.withColumn("prev_value", prev.cast("double")).where(F.abs(F.col(col) - F.col("prev_value")) > threshold)


def first_per_value(df: DataFrame, keys: Sequence[str], value: str, order: Sequence[str], carry: Sequence[str]):
    """The first row (in ``order``) of each distinct ``value`` within each key, as a grouped minimum."""
    first = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c).alias("_c_" + c) for c in carry]))
    out = df.groupBy(*keys, value).agg(first.alias("_f"))
    return out.select(*keys, value, *[F.col("_f._c_" + c).alias(c) for c in carry])


def fold_sorted(df: DataFrame, key: str, order: Sequence[str], schema: T.StructType, step, init) -> DataFrame:
    """Fold each key's rows in ``order`` with one Python pass per partition.

    Rows are hash-partitioned by ``key`` and sorted by ``(key, order)`` inside
    each partition, so a key's rows arrive contiguously, possibly across several
    Arrow batches. ``step(state, row) -> (state, outputs)`` is called per row and
    ``init(key) -> state`` when a key starts; state never outlives its key. One
    call per Arrow batch replaces one call per group.
    """
    ordered = df.repartition(key).sortWithinPartitions(key, *order)
    names = [f.name for f in schema.fields]

    def run(batches):
        current, state = object(), None
        for pdf in batches:
            out = []
            for rec in pdf.to_dict("records"):
                k = rec[key]
                if k != current:
                    current, state = k, init(k)
                state, emitted = step(state, rec)
                out.extend(emitted)
            yield pd.DataFrame(out, columns=names)

    return ordered.mapInPandas(run, schema)


def running_top_n(df: DataFrame, key: str, order: Sequence[str], value: str, n: int, carry: Sequence[str],
                  out: str = "top") -> DataFrame:
    """After each row, the ``n`` largest non-null values so far for its key, largest first, duplicates kept.

    The state is an ``n``-item min-heap, so each row costs ``O(log n)``.
    """
    cols = list(dict.fromkeys([key, *order, value, *carry]))
    schema = T.StructType([df.schema[c] for c in carry] + [T.StructField(out, T.ArrayType(T.DoubleType()))])

    def step(heap, rec):
        v = rec[value]
        if v is not None and not pd.isna(v):
            if len(heap) < n:
                heapq.heappush(heap, float(v))
            elif v > heap[0]:
                heapq.heapreplace(heap, float(v))
        return heap, [[*(rec[c] for c in carry), sorted(heap, reverse=True)]]

    return fold_sorted(df.select(*cols), key, order, schema, step, lambda k: [])


def rising_alerts(df: DataFrame, key: str, order: Sequence[str], time_col: str, value: str,
                  hold_s: float) -> DataFrame:
    """Timer fold: a rise (or the first row) arms a timer at ``time + hold`` if none is armed;
    a non-rise disarms it; a timer fires when the next row's time reaches it, or at the end.

    Output: ``key, armed_ts, fire_ts``. Rows with a null value are skipped. The
    end-of-key firing is emitted by a sentinel row appended after each key.
    """
    cols = list(dict.fromkeys([key, *order, value]))
    rows = df.where(F.col(value).isNotNull()).select(*cols).withColumn(value, F.col(value).cast("double"))
    ktype = df.schema[key].dataType
    schema = T.StructType([T.StructField(key, ktype), T.StructField("armed_ts", T.TimestampType()),
                           T.StructField("fire_ts", T.TimestampType())])
    hold = pd.Timedelta(seconds=hold_s)
    # A sentinel per key (sorted after every real row by ``_end``) closes the key's fold.
    sentinel = rows.groupBy(key).agg(F.max(time_col).alias(time_col)).select(
        *[F.col(c) if c in (key, time_col) else F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in cols],
        F.lit(1).alias("_end"))
    marked = rows.withColumn("_end", F.lit(0)).unionByName(sentinel)

    def step(st, rec):
        armed, prev = st
        out = []
        if rec["_end"] == 1:
            if armed is not None:
                out.append([rec[key], armed, armed + hold])
            return (None, None), out
        t, v = rec[time_col], rec[value]
        if armed is not None and t >= armed + hold:
            out.append([rec[key], armed, armed + hold])
            armed = None
        if prev is None or v > prev:
            if armed is None:
                armed = t
        else:
            armed = None
        return (armed, v), out

    return fold_sorted(marked, key, ["_end", *order], schema, step, lambda k: (None, None))
