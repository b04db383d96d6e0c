"""Money arithmetic: half-up rounding to cents and exact decimal sums.

Spark's ``round`` on a double rounds half up on the value's shortest decimal text, so
12.345 becomes 12.35. Sums of cent amounts run over ``decimal(38,2)`` so that results do not
depend on how rows are partitioned, and are published as doubles.
"""
from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopreel.functions.times import col_of


def half_up(c: str | Column, places: int = 2) -> Column:
    return F.round(col_of(c).cast("double"), places)


def cents(c: str | Column) -> Column:
    return F.round(col_of(c).cast("double"), 2)


def as_cents_decimal(c: str | Column) -> Column:
    """A value already rounded to cents, as an exact decimal for summing."""
    return F.round(col_of(c).cast("double"), 2).cast("decimal(20,2)")


def sum_cents(c: str | Column) -> Column:
    """Exact sum of cent amounts (NULLs skipped), as a decimal."""
    return F.sum(as_cents_decimal(c))


def to_double(c: str | Column) -> Column:
    return col_of(c).cast("double")


def ratio(num: str | Column, den: str | Column, places: int | None = 2) -> Column:
    """num ÷ den, NULL when den is 0 or NULL, optionally half-up rounded."""
    q = F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))
    q = F.when(col_of(den) != 0, q)
    return F.round(q, places) if places is not None else q


def percent(part: str | Column, total: str | Column) -> Column:
    """part ÷ total × 100, half up to 2 places; 0 when total is 0."""
    p = col_of(part).cast("double") * 100.0 / col_of(total).cast("double")
    return F.when(col_of(total) > 0, F.round(p, 2)).otherwise(F.lit(0.0))


def decimal_ratio(num: str | Column, den: str | Column, factor: int = 1, places: int = 2) -> Column:
    """num × factor ÷ den in exact decimal arithmetic, half up to ``places``; NULL when den is 0 or NULL.

    Inputs are money or counts; going through decimals keeps multi-step ratios such as margins
    from inheriting binary rounding error (21.875 stays 21.875, not 21.8749…).
    """
    n = col_of(num).cast("decimal(30,8)")
    d = col_of(den).cast("decimal(30,8)")
    q = F.try_divide(n * F.lit(factor), d)
    return F.when(d != 0, F.round(q, places).cast("double"))
