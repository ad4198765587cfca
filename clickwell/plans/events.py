"""Per-user event analyses over the ``events`` table: sequence patterns, value
alerts, running statistics and count- and time-based frames.

All start from the same cleaned input: rows with a user and a time, identical
rows once, each user's events in ``(ts, event_id)`` order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwell.operators import sequences as seq
from clickwell.operators import stateful as st
from clickwell.operators.ordering import with_latest, with_positions
from clickwell.operators.windows import with_trailing_rows, with_trailing_span
from clickwell.sources.tables import read_table

KEY = ["user_id"]
# Each user's events in time order; distinct events tied on time and id are
# ordered by their remaining columns so every run (and the reference SQL) agrees.
ORDER = ["ts", "event_id", "event_type", "value", "props"]
DAY_S = 86400.0
PAIR_ORDER = ["ts", "event_id", "event_type", "rest"]  # the same, with a hash of the last two columns


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = read_table(spark, data_dir, "events")
    return (ev.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).distinct()
            .withColumn("ts", F.col("ts").cast("timestamp")))


def _w():
    return Window.partitionBy(*KEY).orderBy(*ORDER)


def _is(t: str):
    return F.col("event_type") == t


def _gap_seconds(a, b):
    return F.floor((F.unix_micros(b) - F.unix_micros(a)) / 1_000_000).cast("bigint")


def _pairable(ev: DataFrame) -> DataFrame:
    return ev.select("user_id", "ts", "event_id", "event_type", F.xxhash64("value", "props").alias("rest"))


def sequence_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click with a next event, and whether that next event is a purchase."""
    ev = seq.with_next(clean_events(spark, data_dir), KEY, ORDER, ["event_id", "event_type"])
    hits = ev.where(_is("click") & F.col("next_event_id").isNotNull())
    return hits.select("user_id", F.col("event_id").alias("click_event_id"), "next_event_id",
                       F.coalesce(F.col("next_event_type") == "purchase", F.lit(False)).alias("next_is_purchase"))


def sequence_followed_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each view with the user's first later purchase."""
    ev = clean_events(spark, data_dir)
    out = seq.first_later(ev, KEY, ORDER, _is("purchase"), ["event_id", "ts"])
    hits = out.where(_is("view") & F.col("b_event_id").isNotNull())
    return hits.select("user_id", F.col("event_id").alias("view_event_id"),
                       F.col("b_event_id").alias("purchase_event_id"),
                       _gap_seconds(F.col("ts"), F.col("b_ts")).alias("gap_seconds"))


def sequence_followed_by_any(spark: SparkSession, data_dir: str, within_s: float = DAY_S) -> DataFrame:
    """Every (view, later purchase) pair of a user less than ``within_s`` apart."""
    ev = _pairable(clean_events(spark, data_dir))
    pairs = seq.later_pairs(ev.where(_is("view")), ev.where(_is("purchase")), KEY, PAIR_ORDER, within_s)
    return pairs.select("user_id", F.col("l_event_id").alias("view_event_id"),
                        F.col("r_event_id").alias("purchase_event_id"))


def sequence_repeat(spark: SparkSession, data_dir: str, n: int = 3, a: str = "error") -> DataFrame:
    """Every ``n`` consecutive ``a`` events of a user, other events skipped."""
    ev = clean_events(spark, data_dir).where(_is(a))
    runs = seq.runs_of(ev, "user_id", ORDER, "event_id", n)
    return runs.select("user_id", F.col("run_ids")[0].alias("first_event_id"),
                       F.element_at("run_ids", -1).alias("last_event_id"), F.col("run_ids").alias("event_ids"))


def sequence_repeat_range(spark: SparkSession, data_dir: str, n: int = 2, m: int = 4, a: str = "error") -> DataFrame:
    """Every run of ``n`` to ``m`` consecutive ``a`` events of a user, other events skipped."""
    runs = seq.runs_of(clean_events(spark, data_dir).where(_is(a)), "user_id", ORDER, "event_id", n, m)
    return runs.select("user_id", F.size("run_ids").alias("repeats"), F.col("run_ids")[0].alias("first_event_id"),
                       F.element_at("run_ids", -1).alias("last_event_id"), F.col("run_ids").alias("event_ids"))


def sequence_consecutive(spark: SparkSession, data_dir: str, a: str = "error") -> DataFrame:
    """Adjacent pairs of events that are both ``a``."""
    ev = seq.with_next(clean_events(spark, data_dir), KEY, ORDER, ["event_id", "event_type", "ts"])
    hits = ev.where(_is(a) & (F.col("next_event_type") == a))
    return hits.select("user_id", F.col("event_id").alias("first_event_id"),
                       F.col("next_event_id").alias("second_event_id"),
                       _gap_seconds(F.col("ts"), F.col("next_ts")).alias("gap_seconds"))


def sequence_combinations(spark: SparkSession, data_dir: str, within_s: float = DAY_S, a: str = "error"):
    """Every ordered pair of ``a`` events of a user less than ``within_s`` apart."""
    ev = _pairable(clean_events(spark, data_dir).where(_is(a)))
    pairs = seq.later_pairs(ev, ev, KEY, PAIR_ORDER, within_s)
    return pairs.select("user_id", F.col("l_event_id").alias("first_event_id"),
                        F.col("r_event_id").alias("second_event_id"))


def sequence_until(spark: SparkSession, data_dir: str, a: str = "error", stop: str = "purchase",
                   min_len: int = 2) -> DataFrame:
    """Every run of at least ``min_len`` consecutive ``a`` events inside a segment between ``stop`` events.

    Runs are generated from each start position with ``sequence`` and resolved by
    an equi-join on ``(user, segment, position)``, so the work is proportional to
    the number of matches.
    """
    ev = seq.segment_ids(clean_events(spark, data_dir), KEY, ORDER, _is(stop))
    a_ev = ev.where(_is(a)).select("user_id", "segment", *ORDER)
    pw = Window.partitionBy("user_id", "segment").orderBy(*ORDER)
    pos = a_ev.withColumn("pos", F.row_number().over(pw)).withColumn(
        "seg_len", F.count(F.lit(1)).over(Window.partitionBy("user_id", "segment")))
    starts = pos.where(F.col("pos") + min_len - 1 <= F.col("seg_len")).withColumn(
        "end_pos", F.explode(F.sequence(F.col("pos") + min_len - 1, F.col("seg_len"))))
    ends = pos.select("user_id", "segment", F.col("pos").alias("end_pos"), F.col("event_id").alias("last_event_id"))
    runs = starts.join(ends, ["user_id", "segment", "end_pos"])
    return runs.select("user_id", F.col("event_id").alias("first_event_id"), "last_event_id",
                       (F.col("end_pos") - F.col("pos") + 1).cast("bigint").alias("n_events"))


def _closing_runs(ev: DataFrame, is_a, is_b, min_len: int, max_len: int) -> DataFrame:
    """Runs of ``min_len..max_len`` consecutive a-events (in the a-only order) whose last
    a-event is immediately followed, in the full order, by an event meeting ``is_b``."""
    full = ev.withColumns({"_is_a": F.coalesce(is_a, F.lit(False)), "_is_b": F.coalesce(is_b, F.lit(False))})
    # A run and its closer meet by the number of the run's last a-event, for several events may share an id.
    before = _w().rowsBetween(Window.unboundedPreceding, -1)
    full = full.withColumns({"a_before": F.coalesce(F.sum(F.col("_is_a").cast("long")).over(before), F.lit(0)), "prev_is_a": F.lag("_is_a").over(_w())})
    tails = seq.runs_ending_at(full.where("_is_a"), KEY, ORDER, "event_id", max_len).select(
        "user_id", (F.col("a_before") + 1).alias("last_a"), "tail_ids")
    closers = full.where(F.col("_is_b") & F.col("prev_is_a")).select(
        "user_id", F.col("a_before").alias("last_a"), F.col("event_id").alias("b_event_id"), F.col("_is_a").alias("b_is_a"))
    joined = closers.join(tails, ["user_id", "last_a"])
    lengths = joined.withColumn("len", F.explode(F.sequence(F.lit(min_len), F.lit(max_len)))).where(
        F.size("tail_ids") >= F.col("len"))
    run = F.slice("tail_ids", F.size("tail_ids") - F.col("len") + 1, F.col("len"))
    return lengths.withColumn("run", run)


def sequence_optional(spark: SparkSession, data_dir: str, a: str = "click", b: str = "purchase",
                      min_len: int = 2, max_len: int = 3) -> DataFrame:
    """Every ``b`` alone, and every run of ``min_len..max_len`` ``a`` events directly followed by that ``b``."""
    ev = clean_events(spark, data_dir)
    alone = ev.where(_is(b)).select("user_id", F.array("event_id").alias("event_ids"),
                                    F.col("event_id").alias("b_event_id"))
    runs = _closing_runs(ev, _is(a), _is(b), min_len, max_len)
    with_runs = runs.select("user_id", F.concat("run", F.array("b_event_id")).alias("event_ids"), "b_event_id")
    return alone.unionByName(with_runs)


def sequence_greedy(spark: SparkSession, data_dir: str, a: str = "view", b_min_value: float = 90.0,
                    min_len: int = 2, max_len: int = 3) -> DataFrame:
    """Runs of ``min_len..max_len`` views closed by an event with a high reading.

    A closer that is itself a view belongs to the repeat while the repeat has
    room, so such a candidate is kept only when the run is already full.
    """
    ev = clean_events(spark, data_dir)
    is_b = F.coalesce(F.col("value") > b_min_value, F.lit(False))
    runs = _closing_runs(ev, _is(a), is_b, min_len, max_len)
    kept = runs.where(~F.col("b_is_a") | (F.col("len") >= max_len))
    return kept.select("user_id", F.concat("run", F.array("b_event_id")).alias("event_ids"))


def sequence_group(spark: SparkSession, data_dir: str, a: str = "click", b: str = "purchase") -> DataFrame:
    """Two consecutive (``a`` immediately followed by ``b``) units of a user as one four-event match."""
    ev = seq.with_next(clean_events(spark, data_dir), KEY, ORDER, ["event_id", "event_type"])
    units = ev.where(_is(a) & (F.col("next_event_type") == b)).select(
        "user_id", *ORDER, F.array("event_id", "next_event_id").alias("unit"))
    pairs = units.withColumn("next_unit", F.lead("unit").over(_w())).where(F.col("next_unit").isNotNull())
    return pairs.select("user_id", F.concat("unit", "next_unit").alias("event_ids"))


def value_jump_alert(spark: SparkSession, data_dir: str, threshold: float = 10.0) -> DataFrame:
    """Events whose value jumps by more than ``threshold`` from the user's previous value (first vs 0)."""
    ev = clean_events(spark, data_dir).where(F.col("value").isNotNull())
    hits = st.jump_alerts(ev, KEY, ORDER, "value", threshold)
    return hits.select("event_id", "user_id", "ts", "prev_value", "value")


def running_top_three(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """After each event, the user's three largest values so far (duplicates kept)."""
    ev = clean_events(spark, data_dir)
    out = st.running_top_n(ev, "user_id", ORDER, "value", n, ["event_id", "user_id", "ts"], out="top3")
    return out.select("event_id", "user_id", "ts", "top3")


def first_seen_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first event of each event type within each user."""
    ev = clean_events(spark, data_dir)
    return st.first_per_value(ev, KEY, "event_type", ORDER, ["event_id", "ts"]).select(
        "user_id", "event_type", "event_id", "ts")


def rising_value_alert(spark: SparkSession, data_dir: str, hold_s: float = 5.0) -> DataFrame:
    """Timer alerts for readings that keep rising for ``hold_s`` seconds."""
    ev = clean_events(spark, data_dir)
    return st.rising_alerts(ev, "user_id", ORDER, "ts", "value", hold_s)


def trailing_window_sums(spark: SparkSession, data_dir: str, rows: int = 3, range_s: int = 3600) -> DataFrame:
    """Per event: the sum over it and the two events before it, and over the trailing hour (ties included)."""
    ev = _numbered(spark, data_dir).select("event_id", "user_id", "ts", "value", "k")
    last = with_trailing_rows(ev, "user_id", "k", rows, "value", "sum_3_rows")
    return with_trailing_span(last, "user_id", "ts", range_s, "value", "sum_1h").drop("value", "k")


def _numbered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned events with ``k``, each user's 1-based event number, from range-partitioned
    positions that restart per user (no per-user window, so a very active user spans many tasks)."""
    ev = clean_events(spark, data_dir)
    return with_positions(ev, [F.col(c) for c in ORDER], group="user_id", position_col="k").withColumn(
        "k", F.col("k").cast("bigint"))


def count_window_sums(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Sums over each user's consecutive groups of ``n`` events; an incomplete last group emits nothing."""
    grouped = _numbered(spark, data_dir).withColumn("window_no", F.floor((F.col("k") - 1) / n).cast("bigint"))
    agg = grouped.groupBy("user_id", "window_no").agg(
        F.count(F.lit(1)).alias("_n"), F.min_by("event_id", "k").alias("first_event_id"),
        F.max_by("event_id", "k").alias("last_event_id"), F.sum("value").alias("sum_value"))
    return agg.where(F.col("_n") == n).drop("_n")


def sliding_count_window(spark: SparkSession, data_dir: str, n: int = 5, slide: int = 2) -> DataFrame:
    """At every ``slide``-th event of a user, the sum over the last ``n`` events.

    Each event is sent to the (at most ``n``) later positions whose frame holds it
    that are multiples of ``slide``, and frames are summed with a grouped
    aggregate: no window over a whole user.
    """
    ev = _numbered(spark, data_dir)
    spread = ev.withColumn("target", F.explode(F.sequence(F.col("k"), F.col("k") + n - 1))).where(
        F.col("target") % slide == 0)
    sums = spread.groupBy("user_id", F.col("target").alias("k")).agg(F.sum("value").alias("sum_value"))
    last = ev.where(F.col("k") % slide == 0).select("user_id", "k", F.col("event_id").alias("last_event_id"))
    out = last.join(sums, ["user_id", "k"], "left")
    return out.select("user_id", "k", "last_event_id", F.least(F.col("k"), F.lit(n)).cast("bigint").alias("rows"),
                      "sum_value")


def dynamic_sessions(events: DataFrame, gap_col: str) -> DataFrame:
    """Per-user sessions where each event supplies its own silence gap (a duration string column)."""
    w = F.session_window("ts", F.col(gap_col))
    out = events.groupBy("user_id", w.alias("s")).agg(
        F.count(F.lit(1)).alias("events"), F.sum("value").alias("sum_value"),
        F.min("event_id").alias("first_event_id"))
    return out.select("user_id", F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"),
                      "events", "sum_value", "first_event_id")


def route_by_control(events: DataFrame, is_control, code_col: str, routes: dict, default: str) -> DataFrame:
    """Route each data row by the latest control row before it, whoever sent it.

    ``routes`` maps control codes to route names; rows before any control, or
    under an unknown or null code, take ``default``.
    """
    control = F.when(is_control, F.struct(F.col(code_col).alias("code")))
    tagged = with_latest(events.withColumn("_ctl", F.coalesce(is_control, F.lit(False))), ["ts", "user_id", *ORDER[1:]],
                         control, "_latest").withColumn("control_code", F.col("_latest.code"))
    route = F.lit(default)
    for code, name in routes.items():
        route = F.when(F.col("control_code") == code, F.lit(name)).otherwise(route)
    return tagged.where(~F.col("_ctl")).withColumn("route", route).drop("_ctl", "_latest")


# DuckDB statements stating what the event queries return; used by the tests.
ORDER_SQL = "ts, event_id, event_type nulls first, value nulls first, props nulls first"

CLEAN_EVENTS_CTE = """
ev as (select distinct event_id, ts, user_id, event_type, value, props from events
       where user_id is not null and ts is not null),
o as (select *, row_number() over (partition by user_id order by """ + ORDER_SQL + """) k from ev)
"""

SEQUENCE_NEXT_SQL = "with " + CLEAN_EVENTS_CTE + """
select a.user_id, a.event_id click_event_id, b.event_id next_event_id,
       coalesce(b.event_type = 'purchase', false) next_is_purchase
from o a join o b on a.user_id = b.user_id and b.k = a.k + 1 where a.event_type = 'click'
"""

SEQUENCE_FOLLOWED_BY_SQL = "with " + CLEAN_EVENTS_CTE + """
, p as (select a.user_id, a.event_id view_event_id, min(b.k) bk, a.ts vts from o a join o b
        on a.user_id = b.user_id and b.k > a.k and b.event_type = 'purchase' where a.event_type = 'view'
        group by a.user_id, a.event_id, a.ts)
select p.user_id, view_event_id, b.event_id purchase_event_id,
       cast(floor((epoch_us(b.ts) - epoch_us(vts)) / 1000000) as bigint) gap_seconds
from p join o b on b.user_id = p.user_id and b.k = p.bk
"""

SEQUENCE_FOLLOWED_BY_ANY_SQL = "with " + CLEAN_EVENTS_CTE + """
select a.user_id, a.event_id view_event_id, b.event_id purchase_event_id from o a join o b
on a.user_id = b.user_id and b.k > a.k and b.ts < a.ts + interval 1 day
where a.event_type = 'view' and b.event_type = 'purchase'
"""

SEQUENCE_REPEAT_SQL = "with " + CLEAN_EVENTS_CTE + """
, a as (select *, row_number() over (partition by user_id order by """ + ORDER_SQL + """) j from ev where event_type = 'error'),
r as (select user_id, j, list(event_id order by j2) ids from (
        select x.user_id, x.j, y.j j2, y.event_id from a x join a y on x.user_id = y.user_id and y.j between x.j and x.j + 2)
      group by user_id, j)
select user_id, ids[1] first_event_id, ids[3] last_event_id, ids event_ids from r where len(ids) = 3
"""

SEQUENCE_REPEAT_RANGE_SQL = "with " + CLEAN_EVENTS_CTE + """
, a as (select *, row_number() over (partition by user_id order by """ + ORDER_SQL + """) j from ev where event_type = 'error'),
r as (select x.user_id, x.j, n, list(y.event_id order by y.j) ids from a x, range(2, 5) t(n), a y
      where y.user_id = x.user_id and y.j >= x.j and y.j < x.j + n group by x.user_id, x.j, n)
select user_id, cast(n as int) repeats, ids[1] first_event_id, ids[n] last_event_id, ids event_ids from r where len(ids) = n
"""

SEQUENCE_CONSECUTIVE_SQL = "with " + CLEAN_EVENTS_CTE + """
select a.user_id, a.event_id first_event_id, b.event_id second_event_id,
       cast(floor((epoch_us(b.ts) - epoch_us(a.ts)) / 1000000) as bigint) gap_seconds
from o a join o b on a.user_id = b.user_id and b.k = a.k + 1 where a.event_type = 'error' and b.event_type = 'error'
"""

SEQUENCE_COMBINATIONS_SQL = "with " + CLEAN_EVENTS_CTE + """
select a.user_id, a.event_id first_event_id, b.event_id second_event_id from o a join o b
on a.user_id = b.user_id and b.k > a.k and b.ts < a.ts + interval 1 day
where a.event_type = 'error' and b.event_type = 'error'
"""

SEQUENCE_UNTIL_SQL = "with " + CLEAN_EVENTS_CTE + """
, s as (select *, sum(case when event_type = 'purchase' then 1 else 0 end)
          over (partition by user_id order by k rows unbounded preceding) seg from o),
a as (select *, row_number() over (partition by user_id, seg order by k) j from s where event_type = 'error')
select x.user_id, x.event_id first_event_id, y.event_id last_event_id, cast(y.j - x.j + 1 as bigint) n_events
from a x join a y on x.user_id = y.user_id and x.seg = y.seg and y.j >= x.j + 1
"""

SEQUENCE_GROUP_SQL = "with " + CLEAN_EVENTS_CTE + """
, u as (select a.user_id, a.k, [a.event_id, b.event_id] unit from o a join o b
        on a.user_id = b.user_id and b.k = a.k + 1 where a.event_type = 'click' and b.event_type = 'purchase'),
n as (select user_id, unit, lead(unit) over (partition by user_id order by k) nxt from u)
select user_id, list_concat(unit, nxt) event_ids from n where nxt is not null
"""

VALUE_JUMP_ALERT_SQL = "with " + CLEAN_EVENTS_CTE + """
, v as (select event_id, user_id, ts, value,
               coalesce(lag(value) over (partition by user_id order by """ + ORDER_SQL + """), 0) prev_value
        from ev where value is not null)
select event_id, user_id, ts, prev_value, value from v where abs(value - prev_value) > 10
"""

FIRST_SEEN_VALUES_SQL = "with " + CLEAN_EVENTS_CTE + """
select user_id, event_type, arg_min(event_id, (ts, event_id)) event_id, min(ts) ts from ev group by 1, 2
"""

TRAILING_WINDOW_SUMS_SQL = "with " + CLEAN_EVENTS_CTE + """
select event_id, user_id, ts,
       sum(value) over (partition by user_id order by """ + ORDER_SQL + """ rows between 2 preceding and current row) sum_3_rows,
       sum(value) over (partition by user_id order by ts range between interval 1 hour preceding and current row) sum_1h
from ev
"""

COUNT_WINDOW_SUMS_SQL = "with " + CLEAN_EVENTS_CTE + """
, g as (select user_id, (k - 1) // 5 window_no, count(*) n, arg_min(event_id, k) first_event_id,
               arg_max(event_id, k) last_event_id, sum(value) sum_value from o group by 1, 2)
select user_id, window_no::bigint window_no, first_event_id, last_event_id, sum_value from g where n = 5
"""

SLIDING_COUNT_WINDOW_SQL = "with " + CLEAN_EVENTS_CTE + """
, s as (select user_id, k, event_id, sum(value) over (partition by user_id order by k rows between 4 preceding and current row) sv
        from o)
select user_id, k::bigint k, event_id last_event_id, least(k, 5)::bigint "rows", sv sum_value from s where k % 2 = 0
"""
