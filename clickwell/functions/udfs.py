"""Extension points for callers: vectorised scalar and aggregate functions, table
functions and per-partition functions. The library's own jobs use built-in
expressions; these helpers register caller code the Arrow-batched way."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def scalar_udf(spark: SparkSession, name: str, fn: Callable[[pd.Series], pd.Series], return_type: str):
    """A vectorised scalar function, usable inline and from SQL under ``name``."""
    def scalar(s: pd.Series) -> pd.Series:
        return fn(s)

    udf = F.pandas_udf(scalar, return_type)
    spark.udf.register(name, udf)
    return udf


def aggregate_udf(spark: SparkSession, name: str, fn: Callable[[pd.Series], object], return_type: str):
    """A grouped-aggregate vectorised function (one value per group), usable from SQL under ``name``.

    Spark aggregates it without partial results, so every group's values meet in
    one task; prefer built-in aggregates for large groups.
    """
    def aggregate(s: pd.Series) -> float:
        return fn(s)

    udf = F.pandas_udf(aggregate, return_type)
    spark.udf.register(name, udf)
    return udf


def table_udf(spark: SparkSession, name: str, cls, return_type: str):
    """A Python table function (one row in, many rows out), usable in ``LATERAL`` joins under ``name``."""
    fn = F.udtf(cls, returnType=return_type)
    spark.udtf.register(name, fn)
    return fn


def map_partitions(df: DataFrame, fn: Callable[[int, pd.DataFrame], pd.DataFrame], schema: str,
                   setup: Callable[[], object] | None = None) -> DataFrame:
    """Run ``fn(partition_index, batch)`` over Arrow batches of each partition, with one set-up per partition."""
    def run(batches):
        from pyspark import TaskContext
        pid = TaskContext.get().partitionId()
        state = setup() if setup else None
        for b in batches:
            yield fn(pid, b) if state is None else fn(pid, b, state)

    return df.mapInPandas(run, schema)


def explode_json_array(df: DataFrame, col: str) -> DataFrame:
    """One row per element of a JSON array text, with its position; object elements stay JSON text."""
    arr = F.from_json(F.col(col), "array<string>")
    return df.select("*", F.posexplode(arr).alias("pos", "element"))


def text_length(col: Column) -> Column:
    """Length with null as 0."""
    return F.coalesce(F.length(col), F.lit(0))
