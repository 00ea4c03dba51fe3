"""Exact means rounded half away from zero.

``round(avg(x), 2)`` on doubles rounds a binary approximation of the mean, so
a mean that is exactly on a half (common with two-decimal readings) can go
either way. Here each value becomes an integer number of millionths, the sum
is exact, and the rounding is integer arithmetic on that sum:

    q = sign(S) * ((2 * |S| + n * 10^(6-p)) div (2 * n * 10^(6-p)))      mean = q / 10^p

The sum is kept as two BIGINT sums, of the high and the low 20 bits of each
value's millionths, which Spark adds as plain longs (a DECIMAL sum buffer of
more than 18 digits would allocate a BigDecimal per row). Low parts stay
below 2^20 each, so neither sum can overflow before about 10^13 rows in one
group; the two are combined exactly as DECIMAL(38, 0) only in the final
expression. The aggregate still splits into partial and final aggregation.

Values whose millionths exceed a BIGINT (a few trillion and more; no reading,
but a message may hold any number) are summed apart as doubles. The mean of a
group that holds such values is as exact as doubles are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Decimal places kept from each input value before summing.
SCALE = 6
LOW_BITS = 20
# Values of this size or more are summed as doubles.
FAR = "9e12D"


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _units(column: str) -> str:
    value = f"CAST({quote(column)} AS DOUBLE)"
    return f"CASE WHEN abs({value}) < {FAR} THEN CAST(rint({value} * {10 ** SCALE}D) AS BIGINT) ELSE 0L END"


def _far(column: str) -> str:
    value = f"CAST({quote(column)} AS DOUBLE)"
    return f"CASE WHEN abs({value}) >= {FAR} THEN {value} ELSE 0D END"


def _sums(column: str) -> dict[str, str]:
    """The aggregates an exact mean is made of, by part."""
    units = f"({_units(column)})"
    return {
        "high": f"sum(shiftright({units}, {LOW_BITS}))",
        "low": f"sum({units} & {(1 << LOW_BITS) - 1})",
        "far": f"sum({_far(column)})",
        "n": f"count({quote(column)})",
    }


def _rounded(high: str, low: str, far: str, n: str, places: int) -> Column:
    total = f"(CAST({high} AS DECIMAL(38, 0)) * {1 << LOW_BITS} + CAST({low} AS DECIMAL(38, 0)))"
    step = 10 ** (SCALE - places)
    return F.expr(
        f"CASE WHEN {n} = 0 THEN NULL "
        f"WHEN coalesce({far}, 0D) != 0D THEN round((CAST({total} AS DOUBLE) / {10 ** SCALE}D + {far}) / {n}, {places}) ELSE "
        f"CAST(sign({total}) * ((abs({total}) * 2 + {n} * {step}) div ({n} * {2 * step})) AS DOUBLE)"
        f" / {10 ** places}.0 END"
    )


def rounded_mean(column: str, places: int = 2) -> Column:
    """Mean of the non-null values of ``column``, exact, rounded half away from zero.

    Null when there is no non-null value. Values are taken to ``SCALE``
    decimal places.
    """
    return _rounded(**_sums(column), places=places)


PARTS = {"high": T.LongType(), "low": T.LongType(), "far": T.DoubleType(), "n": T.LongType()}


def mean_parts(column: str, prefix: str) -> list[Column]:
    """The sums an exact mean is made of, as aggregates named ``{prefix}_{part}`` for each of ``PARTS``.

    Parts of several groups add up to the parts of their union, so means over
    larger spans can be assembled from stored parts (``mean_from_parts``).
    """
    return [F.expr(aggregate).alias(f"{prefix}_{part}") for part, aggregate in _sums(column).items()]


def part_fields(prefix: str) -> list[T.StructField]:
    """The stored columns of ``mean_parts``."""
    return [T.StructField(f"{prefix}_{part}", kind) for part, kind in PARTS.items()]


def sum_of_parts(prefix: str) -> list[Column]:
    """Aggregates that add up stored parts."""
    return [F.sum(f"{prefix}_{part}").alias(f"{prefix}_{part}") for part in PARTS]


def mean_from_parts(prefix: str, places: int = 2) -> Column:
    """The exact mean, rounded half away from zero, from stored parts."""
    return _rounded(**{part: quote(f"{prefix}_{part}") for part in PARTS}, places=places)


def round_half_up(c, places: int = 2) -> Column:
    """Round a double half away from zero (Spark's ``round`` on its decimal form)."""
    return F.round(F.col(c) if isinstance(c, str) else c, places)
