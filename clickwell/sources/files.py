"""File sources and sinks: text, delimited and JSON round trips, partitioned and
bucketed tables, dynamic partition overwrite, compaction and
topic-shaped message folders.

Paths may be on any Hadoop file system; listing and size queries go through the
session's Hadoop configuration, not the local disk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PUBLISHED_MARKER = "_PUBLISHED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_size(spark: SparkSession, path: str) -> int:
    """Total bytes under ``path``."""
    fs, p = _fs(spark, path)
    return int(fs.getContentSummary(p).getLength())


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.getFileStatus(p).isDirectory())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def count_files(spark: SparkSession, path: str, suffix: str = ".parquet") -> int:
    fs, p = _fs(spark, path)
    it = fs.listFiles(p, True)
    n = 0
    while it.hasNext():
        if it.next().getPath().getName().endswith(suffix):
            n += 1
    return n


def write_marker(spark: SparkSession, path: str, name: str = PUBLISHED_MARKER) -> None:
    fs, _ = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    fs.create(jvm.org.apache.hadoop.fs.Path(f"{path}/{name}"), True).close()


# ---------------------------------------------------------------- plain formats

def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a file, folder or glob, with the file name it came from."""
    return spark.read.text(path).select(F.col("value").alias("line"), F.col("_metadata.file_name").alias("file_name"))


def write_text(df: DataFrame, col: str, path: str, mode: str = "overwrite") -> None:
    df.select(F.col(col).cast("string").alias("value")).write.mode(mode).text(path)


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = ",") -> DataFrame:
    return spark.read.schema(schema).option("sep", sep).option("mode", "PERMISSIVE").csv(path)


def write_delimited(df: DataFrame, path: str, sep: str = "|", mode: str = "overwrite",
                    compression: str | None = None) -> None:
    w = df.write.mode(mode).option("sep", sep)
    if compression:
        w = w.option("compression", compression)
    w.csv(path)


def read_json_lines(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    r = spark.read
    if schema:
        r = r.schema(schema)
    return r.json(path)


def write_json_lines(df: DataFrame, path: str, mode: str = "overwrite", compression: str | None = None) -> None:
    w = df.write.mode(mode)
    if compression:
        w = w.option("compression", compression)
    w.json(path)


# ---------------------------------------------------------------- table layouts

def write_partitioned(df: DataFrame, path: str, by: Sequence[str], mode: str = "overwrite") -> None:
    """A Parquet table partitioned by ``by``; one writer per partition value."""
    df.repartition(*by).write.mode(mode).partitionBy(*by).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, by: Sequence[str], hot: Column | None = None,
                         spread: int = 5, salt_cols: Sequence[str] | None = None, drop: Sequence[str] = ()) -> None:
    """Replace only the partitions present in ``df``; others stay untouched.

    Ordinary partitions get one writer each. Rows for which ``hot`` is true (for
    example the rows of a hot device) are spread over ``spread`` writers by a
    content hash; one of these also takes the partition's other rows.
    """
    cols = list(salt_cols or df.columns)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(spread))
    salt = F.when(hot, salt).otherwise(F.lit(0)) if hot is not None else F.lit(0)
    out = df.withColumn("_writer", salt).repartition(*by, "_writer").drop("_writer", *drop)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path))


def write_bucketed(df: DataFrame, name: str, path: str, key: str, buckets: int) -> None:
    """A catalog table bucketed and sorted by ``key``, stored at ``path``."""
    (df.write.mode("overwrite").option("path", path).bucketBy(buckets, key).sortBy(key).saveAsTable(name))


def compact_files(spark: SparkSession, src: DataFrame, src_path: str, dst_path: str,
                  target_bytes: int = 128 * 1024 * 1024) -> int:
    """Rewrite ``src`` as about ``ceil(size / target_bytes)`` files at ``dst_path``, then publish it.

    The copy is marked published only after the write commits; readers that look
    for the marker never see a partial copy.
    Returns the number of output files requested.
    """
    size = path_size(spark, src_path)
    n = max(1, -(-size // target_bytes))
    src.repartition(n).write.mode("overwrite").parquet(dst_path)
    write_marker(spark, dst_path)
    return n


# ---------------------------------------------------------------- upserts

def patch_upsert(base: DataFrame, patch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Update only the fields a patch supplies (non-null), insert rows it adds."""
    b = base.alias("b")
    p = patch.alias("p")
    joined = b.join(p, list(keys), "full")
    cols = [c for c in base.columns if c not in keys]
    return joined.select(*keys, *[F.coalesce(F.col("p." + c), F.col("b." + c)).alias(c) if c in patch.columns
                                  else F.col("b." + c) for c in cols])


# ---------------------------------------------------------------- topics

def encode_messages(df: DataFrame, key: str, value: Column, partitions: int, topic: str) -> DataFrame:
    """Rows as topic messages: ``topic, partition, key, value``; one key always maps to one partition."""
    return df.select(F.lit(topic).alias("topic"),
                     F.pmod(F.xxhash64(F.col(key)), F.lit(partitions)).cast("int").alias("partition"),
                     F.col(key).alias("key"), value.alias("value"))


def write_messages(msgs: DataFrame, path: str) -> None:
    """A topic-shaped folder: one sub-folder per partition."""
    msgs.repartition("partition").write.mode("overwrite").partitionBy("topic", "partition").parquet(path)
