"""Column expressions for numbers, timestamps and strings."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    element_at,
    expr,
    lit,
    pmod,
    rint,
    try_divide,
    when,
    xxhash64,
)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return false for null, NaN and infinity. Spark orders NaN above infinity, so one comparison is enough."""
    return coalesce(F.abs(value) < math.inf, lit(False))


def finite_or_null(value: Column | str) -> Column:
    """Return the value if it is finite, otherwise null."""
    return when(F.abs(value) < math.inf, _to_column(value))


def all_finite(array_col: str) -> Column:
    """Return whether a float array is non-empty and contains no null, NaN or infinity.

    `array_contains` returns null for an array with a null element. Unlike `forall`, it supports code generation.
    """
    return expr(f"""coalesce(NOT array_contains({array_col}, float('NaN'))
                     AND array_min({array_col}) > float('-Infinity')
                     AND array_max({array_col}) < float('Infinity'), false)""")


def dice(
    tp: Column | str = "tp", fp: Column | str = "fp", fn: Column | str = "fn"
) -> Column:
    """Return the Dice score 2tp / (2tp + fp + fn), or null for a class that is neither present nor predicted."""
    numerator = _to_column(tp) * 2.0
    return try_divide(numerator, numerator + _to_column(fp) + _to_column(fn))


def round_half_even(value: Column | str, decimals: int) -> Column:
    """Round in binary floating point to match NumPy. Spark's `round` and `bround` work in decimal and differ."""
    scale = 10.0**decimals
    return rint(_to_column(value) * scale) / scale


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return fractional seconds between two TIMESTAMP_NTZ values. `timestampdiff` would use the session time zone."""
    return (_to_column(end) - _to_column(start)).cast("decimal(18, 6)").cast("double")


def unix_seconds(timestamp: Column | str) -> Column:
    """Convert a TIMESTAMP_NTZ value in UTC to seconds since the Unix epoch."""
    return seconds_between(expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), timestamp)


def is_integer_text(text: Column | str) -> Column:
    """Return whether the string is an optional sign followed by ASCII digits, ignoring surrounding spaces."""
    return coalesce(_to_column(text).rlike(r"\A *[+-]?[0-9]+ *\z"), lit(False))


def try_parse_int(text: Column | str) -> Column:
    """Parse a string as an int, returning null if it is not an integer or overflows."""
    return when(is_integer_text(text), _to_column(text).try_cast("int"))


def first_matching_name(**conditions: Column) -> Column:
    """Return the name of the first true condition, or null. Chain `.otherwise(...)` to set a default."""
    (first_name, condition), *remaining = conditions.items()
    case_expr = when(condition, first_name)
    for name, condition in remaining:
        case_expr = case_expr.when(condition, name)
    return case_expr


def deterministic_randint(limit: Column | str, *seeds: Column | str) -> Column:
    """Return a uniform integer in [0, limit) that depends only on the seed columns.

    Unlike `rand`, the result is stable across task retries and repartitioning.
    """
    return pmod(xxhash64(*seeds), _to_column(limit))


def scan_array(
    values: Column | str, start: Column, step: Callable[[Column, Column], Column]
) -> Column:
    """Compute a prefix scan of a short array: `start` followed by the accumulated state after each element."""
    return aggregate(
        values,
        array(start),
        lambda states, value: array_append(states, step(element_at(states, -1), value)),
    )
