"""Array and map expressions: slices, sliding windows, multiset operations, folds and
count-map merging, all as Column expressions that stay inside generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def head(a: Column) -> Column:
    return F.try_element_at(a, F.lit(1))


def last(a: Column) -> Column:
    return F.try_element_at(a, F.lit(-1))


def tail(a: Column) -> Column:
    return F.slice(a, 2, F.greatest(F.size(a) - 1, F.lit(0)))


def init(a: Column) -> Column:
    return F.slice(a, 1, F.greatest(F.size(a) - 1, F.lit(0)))


def take(a: Column, n: int) -> Column:
    return F.slice(a, 1, n)


def drop(a: Column, n: int) -> Column:
    return F.slice(a, n + 1, F.greatest(F.size(a) - n, F.lit(0)))


def zip_shortest(a: Column, b: Column) -> Column:
    """Pairs by position, cut to the shorter array."""
    n = F.least(F.size(a), F.size(b))
    return F.arrays_zip(F.slice(a, 1, n), F.slice(b, 1, n))


def sliding(a: Column, size: int, step: int = 1) -> Column:
    """Windows of ``size`` elements every ``step`` elements; elements left over at the end make a shorter last one.
    An empty array has no windows."""
    last = F.least(F.size(a), F.size(a) - size + step)
    starts = F.sequence(F.lit(1), F.greatest(last, F.lit(1)), F.lit(step))
    return F.filter(F.transform(starts, lambda s: F.slice(a, s, size)), lambda w: F.size(w) > 0)


def multiset_intersect(a: Column, b: Column) -> Column:
    """Elements of ``a`` kept as many times as they occur in both (order of ``a``)."""
    def keep(x, i):
        seen_in_a = F.size(F.filter(F.slice(a, 1, i + 1), lambda y: y == x))
        in_b = F.size(F.filter(b, lambda y: y == x))
        return seen_in_a <= in_b
    return F.filter(a, keep)


def multiset_diff(a: Column, b: Column) -> Column:
    """Elements of ``a`` minus one occurrence per occurrence in ``b`` (order of ``a``)."""
    def keep(x, i):
        seen_in_a = F.size(F.filter(F.slice(a, 1, i + 1), lambda y: y == x))
        in_b = F.size(F.filter(b, lambda y: y == x))
        return seen_in_a > in_b
    return F.filter(a, keep)


def array_sum(a: Column) -> Column:
    return F.aggregate(a, F.lit(0).cast("double"), lambda acc, x: acc + x)


def array_product(a: Column) -> Column:
    return F.aggregate(a, F.lit(1).cast("double"), lambda acc, x: acc * x)


def fold_left(a: Column, zero: Column, fn) -> Column:
    return F.aggregate(a, zero, fn)


def fold_right(a: Column, zero: Column, fn) -> Column:
    """``fn(x, acc)`` applied from the last element to the first."""
    return F.aggregate(F.reverse(a), zero, lambda acc, x: fn(x, acc))


def merge_count_maps(a: Column, b: Column) -> Column:
    """Merge two ``map<k, number>`` columns, adding the values of shared keys."""
    return F.map_zip_with(a, b, lambda k, x, y: F.coalesce(x, F.lit(0)) + F.coalesce(y, F.lit(0)))
