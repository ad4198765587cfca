"""Events that no answer follows in time, sent out as event time passes.

An event opens a wait; the first later event of its key that answers or blocks decides it. If none comes
within the time, or the first one blocks, the opening event is sent on. Each wait has a timer in event time, so
it ends when the watermark shows that no answer can still arrive.

Keys are split into spans of time, with the events just behind a span copied into it. So the
state of a very active key lies in many groups, and each group is dropped when its span has passed.
Within a span, keys share groups by their hash: each group costs a call of its own, whatever it holds.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

STATE = "key array<string>, at array<bigint>, tie array<bigint>, role array<int>, row array<string>"
OPENS, ANSWERS, BLOCKS = 1, 2, 4
MICROS = 1_000_000  # times are whole microseconds
JSON = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


Event = tuple[str, int, int, int, str]


def undecided(rows: list[Event], within: int, now: int) -> tuple[list[str], list[Event]]:
    """Opening events without an answer whose time is over at ``now``, and the rows that later ones may still need.

    ``rows`` are ``(key, time, tie, role, content)``; equal ones count once.
    """
    rows, sent, decider = sorted(set(rows)), [], None
    for key, at, tie, role, row in reversed(rows):
        answered = decider and decider[0] == key and decider[1] - at < within and decider[2] & ANSWERS
        if role & OPENS and at + within <= now and not answered:
            sent.append(row)
        if role & (ANSWERS | BLOCKS):
            decider = key, at, role
    return sent, [r for r in rows if r[1] + within > now]


def unanswered(events: DataFrame, key: str, time: str, within_s: int, opens: Column, answers: Column, blocks: Column | None = None,
               tie: Column | None = None, delay: str = "1 hour", span_s: int = 86_400, groups: int = 256) -> DataFrame:
    """The rows of a stream that meet ``opens`` and that no answer follows less than ``within_s`` seconds later.

    ``time`` is a timestamp column; ``tie`` (a number) orders a key's events of one time. An event may
    open a wait and decide an earlier one. Events may arrive up to ``delay`` out of order, however the stream
    is cut into batches; later ones are dropped. Rows without a key or a time are left out.
    The keys of each ``span_s`` seconds are dealt to ``groups`` groups, which are called and stored one by one.
    """
    columns = events.columns
    flag = lambda c, value: F.when(c, value).otherwise(0) if c is not None else F.lit(0)
    at = F.unix_micros(time)
    spans = F.array_distinct(F.array(F.floor(at / (span_s * MICROS)), F.floor((at - within_s * MICROS) / (span_s * MICROS))))
    rows = events.where(F.col(key).isNotNull() & F.col(time).isNotNull()).withWatermark(time, delay).select(
        F.col(key).cast("string").alias("key"), F.col(time).alias("time"), at.alias("at"), (tie if tie is not None else F.lit(0)).cast("long").alias("tie"),
        flag(opens, OPENS).alias("opens"), (flag(answers, ANSWERS) + flag(blocks, BLOCKS)).alias("decides"),
        F.to_json(F.struct(*columns), JSON | {"ignoreNullFields": "false"}).alias("row"), F.explode(spans).alias("span"))
    own = F.floor(F.col("at") / (span_s * MICROS)) == F.col("span")  # a copy decides waits of the span before, but opens none
    rows = rows.withColumn("role", (F.when(own, F.col("opens")).otherwise(0) + F.col("decides")).cast("int")).where("role > 0").drop("opens", "decides")

    def follow(group, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        held = list(zip(*state.get)) if state.exists else []
        for frame in frames:
            held += zip(*(frame[c].tolist() for c in ("key", "at", "tie", "role", "row")))
        now = state.getCurrentWatermarkMs()
        sent, held = undecided(held, within_s * MICROS, now * 1000)
        if held:
            state.update(tuple(map(list, zip(*held))))
            # The timer fires when the watermark is past it: for the next wait, or to drop what no wait needs any more.
            next_wait = min((h[1] for h in held if h[3] & OPENS), default=max(h[1] for h in held))
            state.setTimeoutTimestamp(max(next_wait // 1000 + within_s * 1000, now + 1))
        elif state.exists:
            state.remove()
        if sent:
            yield pd.DataFrame({"row": sent})

    found = rows.withColumn("group", F.pmod(F.xxhash64("key"), F.lit(groups))).groupBy("group", "span").applyInPandasWithState(follow, "row string", STATE, "append", GroupStateTimeout.EventTimeTimeout)
    return found.select(F.from_json("row", events.schema, JSON).alias("row")).select(*(F.col("row").getField(c).alias(c) for c in columns))


def with_end(events: DataFrame, time: str, folder: str) -> DataFrame:
    """The stream with a second source, ``folder``, through which ``end_log`` tells it that the log is complete."""
    spark = events.sparkSession
    spark.createDataFrame([], events.schema).write.mode("ignore").parquet(folder)
    return events.unionByName(spark.readStream.schema(events.schema).parquet(folder))


def end_log(like: DataFrame, key: str, time: str, folder: str) -> None:
    """Adds a row far in the future, under which the next run ends all waits. Events that come after it are dropped."""
    values = {key: F.lit(-1), time: F.lit("2200-01-01")}
    row = like.sparkSession.range(1).select(*(values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in like.schema.fields))
    row.write.mode("append").parquet(folder)
