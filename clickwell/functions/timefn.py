"""Time and money expressions: ages, day bounds and rounded ratios."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_age(birthday_text: Column, on_date: Column) -> Column:
    """Whole calendar years from a ``yyyy-MM-dd`` birthday to ``on_date``; one less before
    that year's birthday; null when the birthday is null or not a date."""
    b = F.try_to_date(birthday_text, "yyyy-MM-dd")
    before = (F.month(on_date) < F.month(b)) | ((F.month(on_date) == F.month(b)) & (F.dayofmonth(on_date) < F.dayofmonth(b)))
    return (F.year(on_date) - F.year(b) - F.when(before, 1).otherwise(0)).cast("int")


def age_by_days(birthday_text: Column, on_date: Column) -> Column:
    """``floor(days from birthday to on_date / 365)``; null when the birthday is not a date."""
    b = F.try_to_date(birthday_text, "yyyy-MM-dd")
    return F.floor(F.datediff(on_date, b) / 365).cast("int")


def day_bounds(day: str | dt.date) -> tuple[dt.datetime, dt.datetime]:
    d = dt.date.fromisoformat(day) if isinstance(day, str) else day
    start = dt.datetime(d.year, d.month, d.day)
    return start, start + dt.timedelta(days=1)


def on_day(ts: Column, day: str | dt.date) -> Column:
    """``ts`` falls on the UTC calendar ``day``."""
    start, end = day_bounds(day)
    return (ts >= F.lit(start)) & (ts < F.lit(end))


def ratio(num: Column, den: Column, scale: int, guard: Column | None = None) -> Column:
    """``num / den`` rounded half up to ``scale`` places as a decimal; 0 when ``den`` (or ``guard``) is 0.

    For whole numbers, ``num`` not negative and ``den`` positive. Rounds once, in whole-number arithmetic.
    """
    doubled = num.cast("decimal(20,0)") * (2 * 10**scale) + den.cast("decimal(20,0)")
    units = F.call_function("div", doubled, den.cast("decimal(20,0)") * 2)
    q = units.cast("decimal(20,0)") / F.lit(10**scale).cast("decimal(10,0)")
    zero = (den == 0) if guard is None else ((den == 0) | (guard == 0))
    return F.when(zero | den.isNull(), F.lit(0)).otherwise(q)
