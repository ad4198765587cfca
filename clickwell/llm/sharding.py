"""Shards of a bounded number of bytes by extendible hashing.

A directory maps prefixes of a row's hash bits to shards. It starts with one shard; a shard
over its byte limit splits on the next bit, the others stay as they are. Instead of one pass
for each split, a single aggregation counts the bytes below every prefix of up to
``BITS_A_PASS`` further bits, and each row takes the shortest prefix that fits. Only what is
still too large after that goes into another pass.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwell.operators.ordering import with_positions
from clickwell.session import materialize

BITS = 64
BITS_A_PASS = 8
BROADCAST_CELLS = 1 << 17


def _prefix(bits, depth):
    """The first ``depth`` of the 64 hash bits as text; shards are named by it."""
    return F.substring(F.lpad(F.bin(bits), BITS, "0"), F.lit(1), depth)


def _directory(bits: DataFrame, limit: int) -> list[tuple[int, DataFrame]]:
    """The directory in one table for each pass: the depth of its cells, and each cell's shard ``s``.

    ``bits`` holds ``_bits`` and ``_weight`` of every row. A cell without a shard goes into the next pass;
    after the last one, it holds equal rows only.
    """
    tables, depth = [], 0
    step = max(1, min(16, math.ceil(math.log2(max((bits.agg(F.sum("_weight")).first()[0] or 0) / limit, 1))) + 2))
    while True:
        deepest = min(BITS, depth + step)
        cells = materialize(bits.groupBy(_prefix(F.col("_bits"), F.lit(deepest)).alias("_cell")).agg(F.sum("_weight").alias("b"), F.count("*").alias("n")))
        prefixes = cells.select("_cell", "b", "n", F.explode(F.sequence(F.lit(depth), F.lit(deepest))).alias("d"))
        prefixes = prefixes.withColumn("shard", F.substring("_cell", F.lit(1), F.col("d")))
        sums = prefixes.groupBy("d", "shard").agg(F.sum("b").alias("shard_bytes"), F.sum("n").alias("shard_rows"))
        fits = (F.col("shard_bytes") <= limit) | (F.col("shard_rows") == 1)
        chosen = (prefixes.select("_cell", "d", "shard").join(sums.where(fits), ["d", "shard"])
                  .groupBy("_cell").agg(F.min_by(F.struct("shard", "shard_bytes", "shard_rows"), "d").alias("s")))
        chosen = materialize(cells.select("_cell").join(chosen, "_cell", "left"))
        tables.append((deepest, chosen))
        full = chosen.where("s is null").select("_cell")
        if deepest == BITS or full.isEmpty():
            return tables
        bits = bits.withColumn("_cell", _prefix(F.col("_bits"), F.lit(deepest))).join(full, "_cell", "left_semi").drop("_cell")
        depth, step = deepest, BITS_A_PASS


def assign_shards(rows: DataFrame, key: str, size: str, limit: int) -> DataFrame:
    """Adds ``shard`` (its hash prefix, such as ``0110``; empty for a single shard), ``shard_bytes``
    and ``shard_rows`` so that the ``size`` of a shard's rows sums up to ``limit`` bytes at most.

    Only a single row that is larger than the limit itself makes a larger shard, which then holds
    nothing else. A null or negative size counts 0, a null key is a key like others. The first half of the hash
    bits comes from the key and the rest from the whole row, so rows of one key share a shard while
    they fit and split when they don't. Rows that are equal in everything and too large together are
    dealt to shards by number. Existing columns of the three names are replaced. An empty table
    gives an empty result. The rows are read more than once and must be the same each time.
    """
    columns = rows.drop("shard", "shard_bytes", "shard_rows").columns
    hashed = [f.name for f in rows.schema.fields if f.name in columns and "map<" not in f.dataType.simpleString()]
    low = F.xxhash64(*hashed).bitwiseAND(F.lit((1 << 32) - 1))
    weight = F.greatest(F.coalesce(F.col(size).cast("long"), F.lit(0)), F.lit(0))
    packed = rows.select(F.struct(*columns).alias("_row"), F.shiftleft(F.xxhash64(key), 32).bitwiseOR(low).alias("_bits"), weight.alias("_weight"))
    # Only bits and sizes are stored, not the rows.
    tables = _directory(materialize(packed.select("_bits", "_weight")), limit)
    placed = packed.withColumn("_s", F.lit(None).cast(tables[0][1].schema["s"].dataType))
    for deepest, chosen in tables:
        known = chosen.where("s is not null")
        few = known.limit(BROADCAST_CELLS + 1).count() <= BROADCAST_CELLS
        placed = placed.withColumn("_cell", _prefix(F.col("_bits"), F.lit(deepest))).join(F.broadcast(known) if few else known, "_cell", "left")
        placed = placed.withColumn("_s", F.coalesce("_s", "s")).drop("_cell", "s")
    sharded = placed.select("_row.*", "_s.*")
    if deepest < BITS or chosen.where("s is null").isEmpty():
        return sharded
    # Equal rows have equal sizes, so a shard takes the same number of each.
    equal = with_positions(placed.where("_s is null").drop("_s"), [F.monotonically_increasing_id()], group="_bits", position_col="_at")
    room = F.greatest(F.lit(1), F.floor(F.lit(limit) / F.greatest("_weight", F.lit(1))))
    equal = equal.withColumn("_part", F.floor((F.col("_at") - 1) / room))
    parts = equal.groupBy("_bits", "_part").agg(F.sum("_weight").alias("shard_bytes"), F.count("*").alias("shard_rows"))
    name = F.concat(_prefix(F.col("_bits"), F.lit(BITS)), F.lpad(F.bin("_part"), BITS // 2, "0")).alias("shard")
    dealt = equal.join(parts, ["_bits", "_part"]).select("_row.*", name, "shard_bytes", "shard_rows")
    return placed.where("_s is not null").select("_row.*", "_s.*").unionByName(dealt)


def write_shards(rows: DataFrame, path: str, key: str, size: str, limit: int) -> DataFrame:
    """Stores whole rows as Parquet, a folder for each shard of ``assign_shards``, and returns them as read back.

    ``path`` must not exist yet. The limit holds for the sum of ``size``; files are compressed.
    """
    placed = assign_shards(rows, key, size, limit)
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    # With the schema given, names such as 0110 stay text. The empty name of a single shard is stored as null.
    stored = rows.sparkSession.read.schema(placed.schema).parquet(path)
    return stored.withColumn("shard", F.coalesce("shard", F.lit(""))).select(*placed.columns)
