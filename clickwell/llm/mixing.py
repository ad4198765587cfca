"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a budget of words. Budgets above a source's own size take the whole source
once or more often; what is left is a part of it, drawn by Efraimidis-Spirakis sampling: each
document runs an exponential race, sped up by its quality weight, and the first ones past the
line go in until their running sum of words reaches the budget.

Documents are sorted in ranges of (source, finish time), and one small row for each range and source
carries the running sum across ranges, so a source with a third of all documents is spread
over many tasks.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickwell.operators.ordering import with_positions
from clickwell.session import materialize

BLANKS = "\t\n\v\f\r"
BROADCAST_ROWS = 100_000


def word_count(text: Column) -> Column:
    """How many runs of anything but ASCII white space a text has; 0 for a null."""
    spaced = functools.reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), BLANKS, F.coalesce(text, F.lit("")))
    return F.size(F.filter(F.split(spaced, " "), lambda w: w != "")).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, repeats: int) -> DataFrame:
    """Adds ``target`` to a table of one ``source`` and ``source_size`` (words) a row.

    Sources in code-point order, null last, take the ``weights`` in turn. Together the targets make ``share``
    times all words. None exceeds ``repeats`` times its source; what that cuts off goes to the
    others by weight, until no target is above its limit.
    """
    ranked = with_positions(sizes, [F.col("source").asc_nulls_last()], position_col="source_no")
    turn = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.pmod(F.col("source_no") - 1, F.lit(len(weights))) + 1).cast("int"))
    ranked = materialize(ranked.withColumn("_weight", turn).withColumn("_most", (F.col("source_size") * repeats).cast("double")))
    budget = share * (ranked.agg(F.sum("source_size")).first()[0] or 0)
    # The words for each unit of weight only grow, so a source that reaches its limit stays there.
    unit, full = 0.0, -1
    while True:
        at_limit = F.col("_weight") * unit > F.col("_most")
        now = ranked.agg(F.count_if(at_limit).alias("full"), F.sum(F.when(at_limit, F.col("_most"))).alias("given"),
                         F.sum(F.when(~at_limit, F.col("_weight"))).alias("open")).first()
        if now.full == full:
            break
        full = now.full
        unit = (budget - (now.given or 0.0)) / now.open if now.open else math.inf
    return ranked.withColumn("target", F.least(F.col("_weight") * unit, F.col("_most"))).drop("_weight", "_most")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, repeats: int = 2, seed: int = 0,
                key: str = "doc_id", source: str = "source", size: str = "size", quality: str = "quality") -> DataFrame:
    """Adds ``source_size``, ``target`` (both of the document's source) and ``taken`` to every document.

    ``taken`` is how many words of the document the mix takes, with repeats: its ``size`` for every whole
    pass over the source, and once more if it is drawn for the last, partial pass. The last document
    drawn gives only as many of its words as the target still needs, so a source's words sum up to its
    target, rounded. ``quality`` is a weight: twice the weight wins twice as often. A null weight counts
    1, a weight of 0 or less comes last; a null or negative size counts 0. A null source is a source
    of its own. Documents of one key and size are interchangeable. The same rows, ``seed`` and
    parameters always give the same result. Existing columns of the three names are replaced.
    """
    docs = docs.drop("source_size", "target", "taken")
    words = F.greatest(F.coalesce(F.col(size).cast("long"), F.lit(0)), F.lit(0))
    weight = F.coalesce(F.col(quality).cast("double"), F.lit(1.0))
    # 53 bits of a hash, moved off zero, are as even as a random number and the same in every run.
    even = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key), words), 11) + 0.5) / float(1 << 53)
    finish = F.when(weight > 0, -F.log(even) / weight).otherwise(math.inf)
    packed = docs.select(F.struct(*docs.columns).alias("row"), F.col(source).alias("source"), F.col(key).alias("key"),
                         words.alias("words"), finish.alias("finish"), F.monotonically_increasing_id().alias("place"))
    order = ["source", "finish", "key", "words", "place"]
    # Stored once: both reads must see the same ranges.
    ranged = materialize(packed.repartitionByRange(*order).withColumn("range", F.spark_partition_id()))

    sums = materialize(ranged.groupBy("source", "range").agg(F.sum("words").alias("words")))
    targets = source_targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, repeats)
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("source", "range", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"))
    known = materialize(starts.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
                        .select(F.struct("s.source").alias("of"), "range", "start", "source_size", "target"))
    few = known.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS

    inside = Window.partitionBy("of", "range").orderBy(*order[1:]).rowsBetween(Window.unboundedPreceding, -1)
    summed = ranged.withColumn("of", F.struct("source")).withColumn("inside", F.coalesce(F.sum("words").over(inside), F.lit(0)))
    joined = summed.join(F.broadcast(known) if few else known, ["of", "range"])
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.round(F.col("target") - passes * F.col("source_size")).cast("long")
    drawn = F.greatest(F.lit(0), F.least(F.col("words"), rest - F.col("start") - F.col("inside")))
    return joined.select("row.*", "source_size", "target", (passes * F.col("words") + drawn).alias("taken"))
