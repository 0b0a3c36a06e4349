"""Owners' sales against plain searches over all pairs, on made-up accounts and transfers."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from snapline import jobs
from snapline.operators.intervals import join_containing_periods
from snapline.plans import ownership
from tests.compare import assert_same_rows
from tests.conftest import data_dir

DAY = dt.datetime(2025, 8, 1)
TRANSFERS = "transfer_id long, sent_at timestamp_ntz, from_key string, to_key string, amount_tao double, to_exchange boolean, fetched_at timestamp_ntz"
SUBNETS = "netuid int, owner_coldkey string, fetched_at timestamp_ntz"


def _random_rows(seed, n):
    rng = random.Random(seed)
    accounts = ["a", "A", "b", "c", "d"]
    transfers = []
    for i in range(n):
        sent = DAY + dt.timedelta(hours=rng.randrange(24 * 40))
        row = (i, sent, rng.choice(accounts + ["a"] * 4 + [None]), rng.choice(accounts + [None]),
               rng.choice([None, 900.0, 1000.0, 1100.0, 1500.0, 2000.0, 2600.0, 4100.0]), rng.choice([True, False, False, None]))
        transfers.append((*row, sent + dt.timedelta(days=1)))
        if i % 5 == 0:  # lands again later with another amount, which doesn't count
            transfers.append((*row[:4], 1e6, True, sent + dt.timedelta(days=2)))
    subnets = [(e, rng.choice(accounts + [None, "{}"]), DAY + dt.timedelta(days=rng.randrange(40))) for e in range(6) for _ in range(5)]
    return transfers, subnets


def _owner(subnets, netuid, at):
    known = [(t, o) for e, o, t in subnets if e == netuid and o is not None and not o.startswith("{") and t <= at]
    return max(known)[1] if known else None


def _counted(transfers):
    first = {}
    for row in transfers:
        if row[0] not in first or row[-1] < first[row[0]][-1]:
            first[row[0]] = row
    return [row[:-1] for row in first.values()]


def _owned(transfers, subnets):
    return [(e, t) for t in _counted(transfers) for e in range(6)
            if t[2] is not None and (t[4] or 0) > 1000 and _owner(subnets, e, t[1]) == t[2]]


@pytest.mark.parametrize("seed", [1, 2])
def test_sales_equal_all_pairs(spark, seed):
    transfers, subnets = _random_rows(seed, 400)
    # An owner changes at noon: a transfer at that moment belongs to the new owner, one a second earlier to the old one.
    noon = DAY + dt.timedelta(days=50, hours=12)
    subnets += [(0, "old", noon - dt.timedelta(days=1)), (0, "new", noon)]
    for i, (who, at) in enumerate([("old", noon), ("new", noon), ("old", noon - dt.timedelta(seconds=1)), ("new", noon - dt.timedelta(seconds=1))]):
        transfers.append((9000 + i, at, who, "x", 5000.0, True, at))
    got = ownership.owner_sales(spark.createDataFrame(transfers, TRANSFERS), spark.createDataFrame(subnets, SUBNETS))
    expected = [(e, t[0], t[2], t[1], t[3], t[4]) for e, t in _owned(transfers, subnets) if t[5]]
    assert {r[1] for r in expected if r[1] >= 9000} == {9001, 9002}
    assert_same_rows(got, expected)


@pytest.mark.parametrize("seed", [3, 4])
def test_indirect_sales_equal_a_search_of_all_ways(spark, seed):
    transfers, subnets = _random_rows(seed, 250)
    # One chain of three steps at the limits: half the amount each time, up to a week apart.
    subnets.append((5, "w", DAY - dt.timedelta(days=1)))
    chain = [("w", "x", 8000.0, None), ("x", "y", 8000.0, False), ("y", "z", 4000.0, False), ("z", "ex", 2000.0, True)]
    transfers += [(8000 + i, DAY - dt.timedelta(hours=12) + i * dt.timedelta(days=7), *c, DAY) for i, c in enumerate(chain)]
    counted = _counted(transfers)

    def ways(last, steps):
        if last[5]:
            yield steps, last[1], last[0], last
        elif steps < 3 and last[3] is not None:
            for t in counted:
                if t[2] == last[3] and t[4] is not None and last[1] < t[1] <= last[1] + dt.timedelta(hours=168) and last[4] / 2 <= t[4] <= last[4]:
                    yield from ways(t, steps + 1)

    expected = []
    for e, t in _owned(transfers, subnets):
        if not t[5] and (best := min(ways(t, 0), default=None)):
            steps, at, last_id, last = best
            expected.append((e, t[0], t[2], t[1], t[4], steps, last_id, last[3], at, last[4]))
    got = ownership.indirect_sales(spark.createDataFrame(transfers, TRANSFERS), spark.createDataFrame(subnets, SUBNETS))
    assert len({row[5] for row in expected}) == 3
    assert_same_rows(got, expected)


def test_busy_keys_are_dealt_to_several_tasks_and_lose_nothing(spark):
    events = spark.range(500).select(
        F.lit("busy").alias("k"), "id", (F.lit("2025-01-01").cast("timestamp_ntz") + F.make_dt_interval(F.col("id") % 20)).alias("at")
    )
    periods = spark.createDataFrame(
        [("busy", 1, DAY.replace(month=1), None), ("busy", 2, DAY.replace(month=1, day=5), DAY.replace(month=1, day=9)), ("idle", 3, DAY, None)],
        "k string, p int, a timestamp_ntz, b timestamp_ntz",
    )
    for rows_per_part in (10, 10_000):
        joined = join_containing_periods(events, periods, "k", "at", "a", "b", rows_per_part=rows_per_part)
        assert {r.p: r["count"] for r in joined.groupBy("p").count().collect()} == {1: 500, 2: 100}
    assert join_containing_periods(events.limit(0), periods, "k", "at", "a", "b").count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_landed_transfers_match_sql(spark, all_tables, scale):
    con, root = all_tables(scale), data_dir(scale)
    assert_same_rows(jobs.owner_sell_alert(spark, root), con.execute(ownership.OWNER_SALES_SQL).fetchall())
    assert_same_rows(jobs.indirect_owner_sells(spark, root), con.execute(ownership.INDIRECT_SALES_SQL).fetchall())
