"""Exact rounding, halves away from zero.

Reports round rates and means, then compare the rounded values with rounded
percentiles, so a wrong last digit can flip a label. Ratios are therefore
rounded from integer numerators and denominators with integer arithmetic, never
through a double.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_div(a: Column, b: Column) -> Column:
    """floor(a / b) for a >= 0 and b > 0, exact on decimals."""
    return ((a - a % b) / b).cast(_WIDE)


def round_ratio(numerator, denominator, scale: int) -> Column:
    """numerator / denominator rounded to ``scale`` decimals, halves away from zero.

    Both operands must be whole numbers. NULL when either is NULL or the
    denominator is 0. The result type is ``decimal(18, scale)``.
    """
    n = _col(numerator).cast(_WIDE)
    d = _col(denominator).cast(_WIDE)
    an, ad = F.abs(n), F.abs(d)
    q = _floor_div(an * F.lit(2 * 10**scale) + ad, ad * F.lit(2))
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    value = signed / F.lit(10**scale) if scale else signed
    return F.when(d != 0, value).cast(f"decimal(18,{scale})")


def rounded_mean(c, scale: int, input_scale: int = 0) -> Column:
    """Aggregate: mean of the non-NULL values of ``c`` rounded exactly to ``scale`` decimals.

    ``input_scale`` is the number of decimals the values carry (0 for whole
    numbers, 1 for values already rounded to one decimal). NULL when no value.
    """
    x = _col(c)
    factor = 10**input_scale
    total = F.sum((x * F.lit(factor)).cast("decimal(38,0)") if input_scale else x)
    return round_ratio(total, F.count(x) * F.lit(factor), scale)


def rounded_percentiles(c, fractions, scale: int = 1) -> list:
    """Aggregate: exact interpolated percentiles of ``c`` rounded to ``scale`` decimals.

    The percentile at fraction p sits at position h = (n - 1) p of the sorted
    values, linear between neighbours. Spark's exact ``percentile`` keeps a map
    of value counts (partially aggregated before the shuffle) and returns a
    double; values here carry at most one decimal, so the interpolated result has
    at most a few decimals, and snapping the double to six decimals before
    rounding recovers it exactly (45.349999999999994 becomes 45.35, then 45.4).
    Returns one column per fraction.
    """
    arr = F.percentile(_col(c), F.array(*[F.lit(float(p)) for p in fractions]))
    return [
        F.round(arr.getItem(i).cast("decimal(24,6)"), scale).cast(f"decimal(18,{scale})")
        for i in range(len(fractions))
    ]
