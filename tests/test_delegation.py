"""Returns of staking: against SQL, and on hand-worked rows."""

from __future__ import annotations

import datetime as dt

import pytest

from snapline import jobs
from snapline.plans import delegation
from tests.compare import assert_same_rows
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_returns_match_sql(spark, all_tables, scale):
    found = jobs.delegation_returns(spark, data_dir(scale))
    assert_same_rows(found, all_tables(scale).execute(delegation.DELEGATION_RETURNS_SQL).fetchall())


def test_yield_and_price_change_compound(spark):
    day = dt.date
    prices = [(1, day(2024, 1, 30), 2.0), (1, day(2024, 1, 31), None), (1, day(2024, 2, 29), 3.0), (1, day(2024, 4, 2), 6.0)]
    at = dt.datetime(2024, 2, 10)
    yields = [
        (1, "a", at, 0.1, 5.0),
        (1, "a", at, 0.1, 5.0),  # landed twice, counts once
        (1, "a", at, 0.3, 5.0),
        (1, "b", at, 0.0, 5.0),
        (1, "c", at, -1.5, 5.0),
        (1, "d", at, None, 5.0),
        (1, None, at, 0.2, 5.0),
        (1, "a", dt.datetime(2024, 4, 10), 0.1, 5.0),  # March has no price
        (2, "a", at, 0.1, 5.0),  # no price at all
    ]
    found = delegation.delegation_returns(
        spark.createDataFrame(yields, "netuid int, hotkey string, yield_at timestamp, apy double, stake_tao double"),
        spark.createDataFrame(prices, "netuid int, snapshot_date date, alpha_price_tao double"),
    )
    got = {(r.netuid, r.hotkey, r.month): (r.price_return, r.total_return) for r in found.collect()}
    february, april = day(2024, 2, 1), day(2024, 4, 1)
    assert got.pop((1, "a", february)) == (0.5, pytest.approx(1.5 * 1.2 ** (30 / 365) - 1))
    assert got == {
        (1, "b", february): (0.5, 0.5),
        (1, "c", february): (0.5, None),
        (1, "a", april): (None, None),
        (2, "a", february): (None, None),
    }
