"""The asteroid threat score and its validation.

The score is a capped weighted sum of size, speed, closeness and the hazard flag:

    min(1, 0.3*min(1, (dmin + dmax)/2) + 0.2*min(1, kph/100000)
           + 0.2*min(1, 1/miss_km) + (0.3 if hazardous else 0))

added in that order, with no lower clamp and no rounding. An approach whose inputs are
missing, not finite, or whose distance is zero, or whose raw score is negative, keeps its
row with a NULL score. Everything is a native expression, so scoring runs inside
whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weights and caps of the score terms.
SIZE_WEIGHT = 0.3
SPEED_WEIGHT = 0.2
CLOSENESS_WEIGHT = 0.2
HAZARD_BONUS = 0.3
SPEED_SCALE_KPH = 100000.0

# Threat bands by score: below 0.3 low, below 0.6 medium, else high; NULL is unscored.
BAND_LOW_BELOW = 0.3
BAND_MEDIUM_BELOW = 0.6


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _finite(c: Column) -> Column:
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def _raw_score(dmin: Column, dmax: Column, kph: Column, miss: Column, hazardous: Column) -> Column:
    one = F.lit(1.0)
    size = F.lit(SIZE_WEIGHT) * F.least(one, (dmin + dmax) / F.lit(2.0))
    speed = F.lit(SPEED_WEIGHT) * F.least(one, kph / F.lit(SPEED_SCALE_KPH))
    close = F.lit(CLOSENESS_WEIGHT) * F.least(one, F.try_divide(one, miss))
    bonus = F.when(hazardous, F.lit(HAZARD_BONUS)).otherwise(F.lit(0.0))
    return ((size + speed) + close) + bonus


def threat_rejection(dmin: Column | str, dmax: Column | str, kph: Column | str,
                     miss: Column | str, hazardous: Column | str) -> Column:
    """The first reason a score cannot be given, or NULL when the inputs are usable.

    ``missing_input``, ``not_finite``, ``zero_distance`` or ``negative_score``.
    """
    dmin, dmax, kph, miss, hazardous = map(_c, (dmin, dmax, kph, miss, hazardous))
    numbers = (dmin, dmax, kph, miss)
    missing = F.lit(False)
    for c in numbers + (hazardous,):
        missing = missing | c.isNull()
    finite = F.lit(True)
    for c in numbers:
        finite = finite & _finite(c)
    return (
        F.when(missing, F.lit("missing_input"))
        .when(~finite, F.lit("not_finite"))
        .when(miss == 0, F.lit("zero_distance"))
        .when(_raw_score(dmin, dmax, kph, miss, hazardous) < 0, F.lit("negative_score"))
    )


def threat_score(dmin: Column | str, dmax: Column | str, kph: Column | str,
                 miss: Column | str, hazardous: Column | str) -> Column:
    """The threat score in [0, 1], or NULL when :func:`threat_rejection` gives a reason."""
    dmin, dmax, kph, miss, hazardous = map(_c, (dmin, dmax, kph, miss, hazardous))
    reason = threat_rejection(dmin, dmax, kph, miss, hazardous)
    return F.when(reason.isNull(),
                  F.least(F.lit(1.0), _raw_score(dmin, dmax, kph, miss, hazardous)))


def threat_band(score: Column | str) -> Column:
    """``unscored`` for NULL, ``low`` below 0.3, ``medium`` below 0.6, else ``high``."""
    s = _c(score)
    return (
        F.when(s.isNull(), F.lit("unscored"))
        .when(s < BAND_LOW_BELOW, F.lit("low"))
        .when(s < BAND_MEDIUM_BELOW, F.lit("medium"))
        .otherwise(F.lit("high"))
    )
