"""Numeric column expressions: missing values, logs, distances and class cuts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """Floating NaN becomes NULL; other values pass through."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def is_missing(c: str | Column, floating: bool) -> Column:
    """NULL, or NaN for floating columns."""
    x = _col(c)
    return (x.isNull() | F.isnan(x)) if floating else x.isNull()


def fill_value(c: str | Column, value: object, floating: bool = False) -> Column:
    """Replace NULL (and NaN for floating columns) with a constant."""
    x = nan_to_null(c) if floating else _col(c)
    return F.coalesce(x, F.lit(value))


def clean_prediction(c: str | Column) -> Column:
    """Predictions that are NULL or NaN score as 0."""
    return F.coalesce(nan_to_null(c), F.lit(0.0))


def parse_decimal_text(c: str | Column) -> Column:
    """Decimal text after trimming blanks as double; anything else is NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def log1p_col(c: str | Column) -> Column:
    return F.log1p(_col(c).cast("double"))


def haversine_km(lon1: str | Column, lat1: str | Column,
                 lon2: str | Column, lat2: str | Column) -> Column:
    """Great-circle distance in km between two longitude/latitude points."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def sigma_bins(x: str | Column, mean: float, std: float) -> Column:
    """Class 0-5 cut at mean -2s, -1s, 0, +1s, +2s; lower bounds inclusive; NULL stays NULL."""
    v = _col(x)
    cuts = [mean - 2 * std, mean - std, mean, mean + std, mean + 2 * std]
    expr = F.when(v.isNull(), F.lit(None).cast("int"))
    for k, cut in enumerate(cuts):
        expr = expr.when(v < F.lit(cut), F.lit(k))
    return expr.otherwise(F.lit(len(cuts))).cast("int")


def indicator(c: str | Column, value: object) -> Column:
    """1 where the column equals ``value`` (NULL-safe), else 0."""
    return _col(c).eqNullSafe(F.lit(value)).cast("int")


def linear_combination(columns: Sequence[str], coefficients: Sequence[float],
                       intercept: float = 0.0) -> Column:
    """``intercept + sum(coef * column)`` as one JVM expression."""
    expr = F.lit(float(intercept))
    for name, coef in zip(columns, coefficients):
        if coef != 0.0:
            expr = expr + F.col(name).cast("double") * F.lit(float(coef))
    return expr


def log_transform(c: str | Column, kind: str = "log1p", inverse: bool = False) -> Column:
    """``ln(x + 1)`` (durations) or ``ln(x)`` (counts), or their inverses."""
    x = _col(c).cast("double")
    if kind == "log1p":
        return F.expm1(x) if inverse else F.log1p(x)
    return F.exp(x) if inverse else F.when(x > 0, F.log(x))
