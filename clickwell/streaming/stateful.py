"""Keyed-state streaming operators built on ``applyInPandasWithState``.

Each micro-batch delivers a key's new rows unsorted; the functions sort them by
the order columns and fold them on top of the state carried from earlier
batches, so the result equals the batch fold when each batch's rows come after
the previous batches' rows in that order (true for arrival-ordered topics).
State is one small value per key: a flag, a last reading, or an ``n``-item list.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout


def _sorted_batches(pdfs: Iterator[pd.DataFrame], order: Sequence[str]) -> pd.DataFrame:
    frames = [p for p in pdfs if not p.empty]
    if not frames:
        return pd.DataFrame()
    return pd.concat(frames, ignore_index=True).sort_values(list(order), kind="mergesort")


def repair_new_flag_stream(events: DataFrame, order: Sequence[str] = ("ts", "eid")) -> DataFrame:
    """Streaming new-visitor repair: per device a single ``claimed`` flag; only the first
    ``'1'`` claim keeps ``'1'``. Output: ``mid, ts, eid, kind, page_id, is_new_raw, is_new``."""
    cols = ["mid", "ts", "eid", "kind", "page_id", "is_new"]
    out_schema = "mid string, ts timestamp, eid bigint, kind string, page_id string, is_new_raw string, is_new string"

    def fold(key, pdfs, state: GroupState):
        pdf = _sorted_batches(pdfs, order)
        if pdf.empty:
            return
        claimed = state.get[0] if state.exists else False
        fixed = []
        for v in pdf["is_new"].tolist():
            if v == "1":
                fixed.append("0" if claimed else "1")
                claimed = True
            else:
                fixed.append(v)
        state.update((claimed,))
        res = pdf[["mid", "ts", "eid", "kind", "page_id"]].copy()
        res["is_new_raw"] = pdf["is_new"].values
        res["is_new"] = fixed
        yield res

    return events.select(*cols).groupBy("mid").applyInPandasWithState(
        fold, out_schema, "claimed boolean", "append", GroupStateTimeout.NoTimeout)


def jump_alerts_stream(events: DataFrame, key: str, order: Sequence[str], value: str, threshold: float,
                       carry: Sequence[str]) -> DataFrame:
    """Streaming value-jump alert with the key's last reading as state (the first reading compares with 0)."""
    out_fields = ", ".join(f"{c} {events.schema[c].dataType.simpleString()}" for c in carry)
    out_schema = f"{out_fields}, prev_value double, {value} double"
    cols = list(dict.fromkeys([key, *order, value, *carry]))

    def fold(k, pdfs, state: GroupState):
        pdf = _sorted_batches(pdfs, order)
        if pdf.empty:
            return
        pdf = pdf[pdf[value].notna()]
        prev = state.get[0] if state.exists else 0.0
        rows = []
        for rec in pdf.to_dict("records"):
            v = float(rec[value])
            if abs(v - prev) > threshold:
                rows.append({**{c: rec[c] for c in carry}, "prev_value": prev, value: v})
            prev = v
        state.update((prev,))
        if rows:
            yield pd.DataFrame(rows, columns=[*carry, "prev_value", value])

    return events.select(*cols).groupBy(key).applyInPandasWithState(
        fold, out_schema, "last double", "append", GroupStateTimeout.NoTimeout)


def running_top_n_stream(events: DataFrame, key: str, order: Sequence[str], value: str, n: int,
                         carry: Sequence[str], out: str = "top") -> DataFrame:
    """Streaming running top-``n``: the state is the key's ``n`` largest values so far."""
    out_fields = ", ".join(f"{c} {events.schema[c].dataType.simpleString()}" for c in carry)
    out_schema = f"{out_fields}, {out} array<double>"
    cols = list(dict.fromkeys([key, *order, value, *carry]))

    def fold(k, pdfs, state: GroupState):
        pdf = _sorted_batches(pdfs, order)
        if pdf.empty:
            return
        top = list(state.get[0]) if state.exists else []
        tops = []
        for v in pdf[value].tolist():
            if v is not None and not pd.isna(v):
                top = sorted([*top, float(v)], reverse=True)[:n]
            tops.append(list(top))
        state.update((top,))
        res = pdf[list(carry)].copy()
        res[out] = tops
        yield res

    return events.select(*cols).groupBy(key).applyInPandasWithState(
        fold, out_schema, "top array<double>", "append", GroupStateTimeout.NoTimeout)
