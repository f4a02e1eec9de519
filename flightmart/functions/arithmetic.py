"""NULL-safe arithmetic, histogram buckets and great-circle distance."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radius in miles used for great-circle distances, and miles to kilometres.
EARTH_RADIUS_MI = 3961.0
KM_PER_MILE = 1.60934


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def safe_add(columns: Sequence[Column | str]) -> Column:
    """Row-wise sum with NULL taken as 0; all NULL gives 0."""
    if not columns:
        raise ValueError("safe_add needs at least one column")
    return reduce(lambda a, b: a + b, [F.coalesce(_col(c), F.lit(0)) for c in columns])


def safe_subtract(columns: Sequence[Column | str]) -> Column:
    """First column minus the others, NULL taken as 0; all NULL gives 0."""
    if not columns:
        raise ValueError("safe_subtract needs at least one column")
    return reduce(lambda a, b: a - b, [F.coalesce(_col(c), F.lit(0)) for c in columns])


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Quotient, NULL when the denominator is 0 or either side is NULL."""
    den = _col(denominator)
    return F.when(den != 0, _col(numerator) / den)


def width_bucket(expr: Column | str, min_value: float, max_value: float, num_buckets: int) -> Column:
    """Equal-width bucket number: 1..n inside [min, max), 0 below, n + 1 at or above max.

    An exact inner edge belongs to the upper bucket.  NULL input gives NULL.
    """
    if num_buckets <= 0 or not max_value > min_value:
        raise ValueError("width_bucket needs num_buckets > 0 and max_value > min_value")
    x = _col(expr)
    width = (float(max_value) - float(min_value)) / num_buckets
    inner = (F.floor((x - F.lit(float(min_value))) / F.lit(width)) + 1).cast("long")
    return (
        F.when(x.isNull(), F.lit(None).cast("long"))
        .when(x < min_value, F.lit(0).cast("long"))
        .when(x >= max_value, F.lit(num_buckets + 1).cast("long"))
        .otherwise(F.least(inner, F.lit(num_buckets).cast("long")))
    )


def haversine_distance(lat1, lon1, lat2, lon2, unit: str = "mi") -> Column:
    """Great-circle distance between two points given in degrees, in miles or kilometres."""
    if unit not in ("mi", "km"):
        raise ValueError(f"unit must be 'mi' or 'km', not {unit!r}")
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dlat = p2 - p1
    dlon = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    miles = F.lit(2 * EARTH_RADIUS_MI) * F.asin(F.sqrt(a))
    return miles * F.lit(KM_PER_MILE) if unit == "km" else miles
