"""Dashboard tables from a few made-up gold rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from snapline.plans import reports

DAY = dt.date(2025, 12, 31)
COLUMNS = (
    "netuid int, subnet_name string, as_of_date date, market_cap_tao double, net_flow_tao double, absorption_ratio double, "
    "emission_share double, flow_zscore double, alpha_price_tao double, price_7d_pct double, price_30d_pct double, "
    "root_prop double, tao_reserve double, dereg_risk_rank int, fear_greed int"
)


def _row(netuid, name, cap, flow, ratio, share, z, day=DAY):
    return (netuid, name, day, cap, flow, ratio, share, z, 1.0, None, None, None, None, netuid, None)


@pytest.fixture(scope="module")
def latest(spark):
    rows = [
        _row(1, "apex", 10.0, 5.0, 1.5, 0.2, -3.0),
        _row(2, None, 20.0, -1.0, 1.0, None, 2.0),
        _row(3, "omega", None, None, None, 0.5, 1.99),
    ]
    return spark.createDataFrame(rows, COLUMNS)


def test_headline_numbers(latest):
    assert tuple(reports.market_kpis(latest).first()) == (3, 30.0, 4.0, 1)


def test_screener_puts_missing_shares_last(latest):
    got = [(r.position, r.netuid, r.subnet) for r in reports.screener(latest).collect()]
    assert sorted(got) == [(1, 3, "omega"), (2, 1, "apex"), (3, 2, "SN2")]


def test_movers_need_an_absolute_score_of_two(latest):
    got = [(r.position, r.netuid) for r in reports.flow_movers(latest).collect()]
    assert sorted(got) == [(1, 1), (2, 2)]


def test_trend_goes_back_ninety_days(spark, latest):
    days = [DAY - dt.timedelta(days=n) for n in (0, 90, 91)]
    fact = spark.createDataFrame([_row(1, "apex", 1.0, 1.0, 1.0, 0.1, 0.0, d) for d in days], COLUMNS)
    got = reports.emission_trend(fact, latest, DAY).collect()
    assert sorted(r.as_of_date for r in got) == [days[1], days[0]]


def test_entity_page(latest):
    assert [r.subnet_name for r in reports.entity_latest(latest, 3).collect()] == ["omega"]
    assert reports.entity_history(latest, 9).count() == 0
