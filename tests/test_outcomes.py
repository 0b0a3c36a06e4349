"""Flow bursts, alert outcomes and training rows: against SQL, and a plain loop over made-up days."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from snapline import jobs
from snapline.plans import bursts, outcomes
from tests.compare import assert_same_rows
from tests.conftest import data_dir

CASES = [
    (jobs.flow_bursts, bursts.FLOW_BURSTS_SQL),
    (jobs.alert_outcomes, outcomes.ALERT_OUTCOMES_SQL),
    (jobs.drop_training_set, outcomes.DROP_TRAINING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=lambda c: getattr(c, "__name__", ""))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_jobs_match_sql(spark, all_tables, scale, job, sql):
    assert_same_rows(job(spark, data_dir(scale)), all_tables(scale).execute(sql).fetchall())


def _walk(days):
    """Bursts by reading each entity's days in order."""
    found = []
    for (netuid, day), net in sorted(days.items()):
        if not net:
            continue
        direction = "in" if net > 0 else "out"
        last = found[-1] if found else None
        if last and last[0] == netuid and last[3] == direction and last[2] == day - dt.timedelta(days=1):
            last[2], last[4], last[5] = day, last[4] + 1, last[5] + net
            last[6] = max(last[6], net, key=abs)
        else:
            found.append([netuid, day, day, direction, 1, net, net])
    return found


def test_bursts_equal_a_walk_and_join_when_a_day_arrives(spark):
    rng, start = random.Random(7), dt.date(2025, 7, 1)
    days = {(n, start + dt.timedelta(days=d)): rng.choice([3.0, 1.5, -2.0, -7.0, 0.0, None]) for n in range(4) for d in range(60) if rng.random() < 0.8}
    days |= {(9, start + dt.timedelta(days=d)): 1.0 for d in (0, 1, 3, 4)}
    for late in ({}, {(9, start + dt.timedelta(days=2)): 5.0}):
        days |= late
        table = spark.createDataFrame([(*k, v) for k, v in days.items()], "netuid int, flow_date date, net_flow_tao double")
        got = bursts.flow_bursts(table)
        assert_same_rows(got, _walk(days))
        assert got.where("netuid = 9").count() == (1 if late else 2)
