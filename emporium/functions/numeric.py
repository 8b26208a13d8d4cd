"""Exact rounding and safe division.

Money stays DECIMAL end to end. Ratios that are reported rounded are computed
in decimal arithmetic and rounded half away from zero, so results do not depend
on floating-point noise or partition order. Unrounded ratios are plain doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,18)"


def rounded_ratio(
    num: Column,
    den: Column,
    digits: int,
    scale: int = 1,
    den_scale: int = 0,
) -> Column:
    """``round(num * scale / den, digits)`` half away from zero, as double.

    The quotient is taken in decimal arithmetic with at least 14 fractional
    digits, so halves are decided exactly. NULL when ``den`` is 0 or NULL.
    ``den_scale`` is the number of fractional digits of the divisor (0 for
    counts, 2 for money sums).
    """
    n = (num * F.lit(scale) if scale != 1 else num).cast(_WIDE)
    q = F.try_divide(n, den.cast(f"decimal(38,{den_scale})"))
    return F.round(q, digits).cast("double")


def ratio(num: Column, den: Column, scale: float = 1.0) -> Column:
    """Unrounded ``num / den * scale`` in double; NULL when ``den`` is 0 or NULL."""
    q = F.try_divide(num.cast("double"), den.cast("double"))
    return q * F.lit(scale) if scale != 1.0 else q


def ratio_or_zero(num: Column, den: Column, scale: float = 1.0) -> Column:
    """Like :func:`ratio` but 0 when the divisor is 0 (a guarded percentage)."""
    return F.when(den == 0, F.lit(0.0)).otherwise(ratio(num, den, scale))


def pct_label(fraction_rounded: Column) -> Column:
    """``'12.3%'`` from a fraction: fraction*100 rounded half away to 1 decimal."""
    v = F.round(fraction_rounded.cast(_WIDE) * F.lit(100), 1).cast("decimal(38,1)")
    return F.concat(v.cast("string"), F.lit("%"))
