"""A keyed permutation of the numbers 0 to n - 1 as a column expression."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 4


def named(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _div(x: Column, by: int) -> Column:
    return F.call_function("div", x, F.lit(by).cast("bigint"))


def permuted(number: Column, size: int, key: int) -> Column:
    """Where the permutation ``key`` of 0 to ``size - 1`` sends ``number``.

    A Feistel network over pairs (left, right) with ``left`` below a and
    ``right`` below b, where a is about the square root of ``size`` and a * b is
    at least ``size`` and exceeds it by less than a. A result outside the range
    is permuted again until it falls inside (cycle walking). At most
    ``a * b - size`` numbers lie outside, which bounds the walk, and fewer than
    one number in b ever takes it.
    """
    if size <= 1:
        return F.lit(0).cast("bigint")
    a = math.isqrt(size - 1) + 1
    b = -(-size // a)
    spare = a * b - size

    def turn(i: int) -> Callable[[Column], Column]:
        modulus = a if i % 2 == 0 else b

        def halves(s: Column) -> Column:
            shift = F.pmod(F.xxhash64(s["right"], F.lit(key), F.lit(i)), F.lit(modulus))
            return F.struct(s["right"].alias("left"), ((s["left"] + shift) % modulus).alias("right"))

        return halves

    def step(x: Column) -> Column:
        state = F.struct((x % a).alias("left"), _div(x, a).alias("right"))
        for i in range(ROUNDS):
            state = named(state, turn(i))
        return named(state, lambda s: s["right"] * a + s["left"])

    def inside(first: Column) -> Column:
        walk = F.aggregate(
            F.sequence(F.lit(1), F.lit(spare)), first, lambda x, _: F.when(x < size, x).otherwise(named(x, step))
        )
        return F.when(first < size, first).otherwise(walk)

    first = named(number.cast("bigint"), step)
    return named(first, inside) if spare else first
