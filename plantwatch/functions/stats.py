"""Numerically guarded statistics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A deviation this small relative to the mean is rounding noise, not spread.
RELATIVE_ZERO = 1e-12
# Scores are compared after rounding, so values equal up to rounding never flip a threshold.
SCORE_DECIMALS = 9


def near_zero(std: Column, mean: Column) -> Column:
    """True when ``std`` is at most 1e-12 x max(1, |mean|)."""
    return std <= F.lit(RELATIVE_ZERO) * F.greatest(F.lit(1.0), F.abs(mean))


def guarded_zscore(value: Column, mean: Column, std: Column) -> Column:
    """(value - mean) / std rounded to 9 decimals; NULL without a usable deviation."""
    usable = value.isNotNull() & mean.isNotNull() & std.isNotNull() & ~near_zero(std, mean)
    return F.when(usable, F.round((value - mean) / std, SCORE_DECIMALS))


def pearson(x: Column, y: Column) -> Column:
    """Pearson r over rows where both are non-NULL (an aggregate expression).

    NULL when fewer than two pairs or when either side's population variance is
    at most 1e-12 x max(1, mean^2); clipped into [-1, 1] against rounding.
    """
    both = x.isNotNull() & y.isNotNull()
    xx = F.when(both, x)
    yy = F.when(both, y)
    n = F.count(xx)
    var_x = F.var_pop(xx)
    var_y = F.var_pop(yy)
    mx = F.avg(xx)
    my = F.avg(yy)
    flat = (var_x <= F.lit(RELATIVE_ZERO) * F.greatest(F.lit(1.0), mx * mx)) | (
        var_y <= F.lit(RELATIVE_ZERO) * F.greatest(F.lit(1.0), my * my)
    )
    r = F.covar_pop(xx, yy) / F.sqrt(var_x * var_y)
    return F.when((n >= 2) & ~flat, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
