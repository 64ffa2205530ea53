"""Numeric expressions on quote prices.

Spark's ``round`` on a DOUBLE rounds the value's shortest decimal spelling
half away from zero, so 1.005 becomes 1.01; ``bround`` would round halves to
even and is not used. Divisions go through ``try_divide`` so that a zero
divisor gives NULL instead of an error under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c, digits: int) -> Column:
    """Round halves away from zero; NULL stays NULL and NaN stays NaN."""
    return F.round(_col(c), digits)


def try_cast_double(c) -> Column:
    """Read a value as DOUBLE, NULL when it cannot be read."""
    return _col(c).try_cast("double")


def safe_ratio(numerator, denominator) -> Column:
    """``numerator / denominator``; NULL when the divisor is 0 or NULL."""
    return F.try_divide(_col(numerator), _col(denominator))


def percent_change(value, base) -> Column:
    """``(value - base) / base * 100``, NULL when ``base`` is 0 or NULL."""
    return safe_ratio(_col(value) - _col(base), base) * F.lit(100.0)


def range_percent(high, low) -> Column:
    """Spread of ``high`` over ``low`` as a percent of ``low``."""
    return safe_ratio(_col(high) - _col(low), low) * F.lit(100.0)


def direction(change) -> Column:
    """'up', 'down' or 'flat' by the sign of ``change``; NULL stays NULL."""
    c = _col(change)
    return F.when(c > 0, F.lit("up")).when(c < 0, F.lit("down")).when(c == 0, F.lit("flat"))


def gain(diff) -> Column:
    """Positive part of a price change; a NULL change gives 0."""
    d = _col(diff)
    return F.when(d > 0, d).otherwise(F.lit(0.0))


def loss(diff) -> Column:
    """Magnitude of a negative price change; a NULL change gives 0."""
    d = _col(diff)
    return F.when(d < 0, -d).otherwise(F.lit(0.0))


def rsi_from_means(avg_gain, avg_loss) -> Column:
    """Relative strength index from mean gain and mean loss.

    100 whenever the mean loss is 0, which includes a series that never
    falls; otherwise ``100 - 100 / (1 + avg_gain / avg_loss)``.
    """
    g, l = _col(avg_gain), _col(avg_loss)
    return F.when(l == 0, F.lit(100.0)).otherwise(F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + F.try_divide(g, l)))
