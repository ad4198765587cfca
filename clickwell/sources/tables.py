"""Loading the input tables.

Each input is one Parquet dataset named after the table inside a data folder.
Reads go through ``spark.read.parquet`` so that column pruning and filter
push-down reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Dimensions whose size does not grow with the data; safe to broadcast.
FIXED_DIMENSIONS = ("dim_sku", "dim_province", "dim_city", "table_rules", "nation", "region")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table by name."""
    return spark.read.parquet(table_path(data_dir, name))
