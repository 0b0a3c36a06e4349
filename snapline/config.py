"""Tunable parameters of the metric layer, the alert rules and ingest."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class MetricParams:
    """Parameters of the daily fact.

    Lags and windows count *rows* (observed days) per entity, not calendar
    days: a missing day lengthens the period.
    """

    alpha_emission_per_day: float = 14400.0
    zscore_window_rows: int = 30
    short_return_lag: int = 7
    long_return_lag: int = 30
    share_delta_lag: int = 7


@dataclass(frozen=True)
class AlertParams:
    """Thresholds of the three alert rules and the digest size cap."""

    flow_z: float = 2.5
    price_drop_7d: float = -0.15
    dereg_within: int = 5
    chunk_chars: int = 1900
    header: str = "\U0001f6a8 **Subnet alerts**"


def alert_params(settings: Mapping[str, str]) -> AlertParams:
    """Alert thresholds from settings such as ``os.environ``; absent ones keep their default.

    Reads ALERT_FLOW_Z, ALERT_PRICE_DROP_7D and ALERT_DEREG_WITHIN. A setting that is not a number is an error.
    """
    names = {"flow_z": float, "price_drop_7d": float, "dereg_within": int}
    given = {name: kind(settings[key]) for name, kind in names.items() if (key := f"ALERT_{name.upper()}") in settings}
    return AlertParams(**given)


@dataclass(frozen=True)
class DashboardParams:
    """Parameters of the dashboard queries."""

    movers_min_abs_z: float = 2.0
    movers_limit: int = 15
    trend_entities: int = 8
    trend_days: int = 90


# Rao per unit: raw amounts arrive in rao.
RAO_PER_UNIT = 1e9

# Records per full API page; a page this full may have a successor.
PAGE_SIZE = 200

DEFAULT_METRICS = MetricParams()
DEFAULT_ALERTS = AlertParams()
DEFAULT_DASHBOARD = DashboardParams()
