"""Per-entity time-series expressions over an ordered window.

Row-based operators count observed rows, so a missing day lengthens the
period; calendar-based ones look back an exact number of days.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def entity_window(key: str = "netuid", order: str = "as_of_date") -> WindowSpec:
    """Rows of one entity in date order."""
    return Window.partitionBy(key).orderBy(order)


def lag_return(x: str, n: int, w: WindowSpec) -> Column:
    """``x / x[n rows back] - 1``; NULL when that value is missing, NULL or 0."""
    return F.try_divide(F.col(x), F.lag(x, n).over(w)) - F.lit(1.0)


def lag_delta(x: str, n: int, w: WindowSpec) -> Column:
    """``x - x[n rows back]``."""
    return F.col(x) - F.lag(x, n).over(w)


def trailing_zscore(x: str, n: int, w: WindowSpec) -> Column:
    """Distance of ``x`` from the mean of the previous ``n`` rows, in sample deviations.

    The current row is excluded and NULLs are skipped; NULL with fewer than two
    prior values or zero deviation.
    """
    frame = w.rowsBetween(-n, -1)
    mean = F.avg(x).over(frame)
    sd = F.stddev_samp(x).over(frame)
    return F.try_divide(F.col(x) - mean, F.when(sd != 0, sd))


def trailing_zscore_days(x: str, days: int, key: str, day: str) -> Column:
    """z-score against the entity's values dated ``day - days`` to ``day - 1``."""
    frame = Window.partitionBy(key).orderBy(F.unix_date(F.col(day))).rangeBetween(-days, -1)
    mean = F.avg(x).over(frame)
    sd = F.stddev_samp(x).over(frame)
    return F.try_divide(F.col(x) - mean, F.when(sd != 0, sd))


def absorption_ratio(flow: str, price: str, emission_per_day: float) -> Column:
    """Net flow over the value of one day's emission; NULL when the price is 0 or NULL."""
    return F.try_divide(F.col(flow), F.lit(emission_per_day) * F.col(price))
