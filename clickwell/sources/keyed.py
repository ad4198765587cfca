"""Stored tables with one current row for each key.

A table is split into parts, by a hash of the key unless the caller names another rule. A batch of
changes rewrites only the parts that it touches, each into a new folder; then a manifest, a small file
that names the current folder of every part, makes the change visible all at once. A batch that
runs again gives the same rows, as long as its merge does.

Folders that a batch replaced are kept for readers until the next batch, and then deleted if this
process wrote them. Those of earlier processes stay; no manifest names them any more.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwell.session import materialize
from clickwell.sources.files import _fs, list_dirs

PART = "_part"
_own_folders: set[str] = set()

Merge = Callable[[DataFrame], DataFrame]


def last_row(keys: Sequence[str], order: Sequence[str]) -> Merge:
    """A merge that keeps each key's row with the highest ``order``."""

    def merge(rows: DataFrame) -> DataFrame:
        others = [c for c in rows.columns if c not in keys]
        return rows.groupBy(*keys).agg(F.max_by(F.struct(*others), F.struct(*order)).alias("_row")).select(*keys, "_row.*")

    return merge


def first_row(keys: Sequence[str], order: Sequence[str]) -> Merge:
    """A merge that keeps each key's row with the lowest ``order``."""

    def merge(rows: DataFrame) -> DataFrame:
        others = [c for c in rows.columns if c not in keys]
        return rows.groupBy(*keys).agg(F.min_by(F.struct(*others), F.struct(*order)).alias("_row")).select(*keys, "_row.*")

    return merge


def _manifest(spark: SparkSession, table: str) -> dict | None:
    """The newest manifest of a table; None before the first batch."""
    fs, folder = _fs(spark, f"{table}/manifests")
    names = [f.getPath() for f in fs.listStatus(folder) if f.getPath().getName().endswith(".json")] if fs.exists(folder) else []
    if not names:
        return None
    stream = fs.open(max(names, key=lambda p: p.getName()))
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def _publish(spark: SparkSession, table: str, manifest: dict) -> None:
    """Makes a manifest the newest one; fails if another writer has taken its number."""
    name = f"{table}/manifests/{manifest['number']:012d}.json"
    fs, draft = _fs(spark, f"{name}.{uuid.uuid4().hex}.draft")
    stream = fs.create(draft, False)
    stream.write(json.dumps(manifest).encode())
    stream.close()
    if not fs.rename(draft, _fs(spark, name)[1]):
        raise RuntimeError(f"another batch was written to {table} at the same time")


def upsert(batch: DataFrame, table: str, keys: Sequence[str], merge: Merge, parts: int = 16, part: Column | None = None) -> None:
    """Merges a batch into the table at the path ``table``, which the first batch creates.

    ``merge`` gets the stored rows of some keys together with their new ones and returns one row
    for each key. ``parts`` counts when the table is created. ``part`` names a row's part by a value that its
    key determines, such as its day, in place of the hash. New columns are null in older rows.
    """
    spark = batch.sparkSession
    old = _manifest(spark, table) or {"number": -1, "parts": {}, "n_parts": parts, "schema": None, "replaced": []}
    part = F.pmod(F.xxhash64(*keys), F.lit(old["n_parts"])) if part is None else part
    part = F.coalesce(part.cast("string"), F.lit("none")).alias(PART)
    new = materialize(merge(batch).select("*", part))
    touched = [r[0] for r in new.select(PART).distinct().collect()]  # no more than the table has parts
    if old["schema"] and not touched:
        return
    rows, current = new.drop(PART), dict(old["parts"])
    replaced = [current.pop(p) for p in touched if p in current]
    if replaced:
        rows = spark.read.schema(T.StructType.fromJson(old["schema"])).parquet(*replaced).unionByName(rows, allowMissingColumns=True)
    merged = merge(rows)
    if touched:
        folder = f"{table}/rows/{uuid.uuid4().hex}"
        merged.select("*", part).hint("rebalance", PART).write.partitionBy(PART).parquet(folder)
        written = {name.partition("=")[2]: f"{folder}/{name}" for name in list_dirs(spark, folder) if name.startswith(PART)}
        _own_folders.update(written.values())
        current |= written
    _publish(spark, table, {"number": old["number"] + 1, "parts": current, "n_parts": old["n_parts"], "schema": merged.schema.jsonValue(),
                            "replaced": replaced})
    for gone in _own_folders.intersection(old["replaced"]):
        fs, path = _fs(spark, gone)
        fs.delete(path, True)
        _own_folders.discard(gone)


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The current row of every key."""
    manifest = _manifest(spark, table)
    if manifest is None:
        raise FileNotFoundError(f"no batch has been written to {table}")
    schema = T.StructType.fromJson(manifest["schema"])
    folders = list(manifest["parts"].values())
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
