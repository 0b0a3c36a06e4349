"""Operators on small made-up rows, including odd ones, against brute-force versions."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from snapline.functions.parse import as_boolean, as_double, as_integer, as_timestamp
from snapline.operators.digest import pack_lines
from snapline.operators.latest import greatest_per_key
from snapline.operators.quality import DataQualityError
from snapline.operators.quantile import weighted_quantile
from snapline.operators.ranking import approx_rank_ascending, rank_ascending, with_positions
from snapline.plans import risk
from snapline.sources.gold import publish, read_gold


def test_integer_rule(spark):
    texts = ["17", "17.0", "2.5", "-2.5", "1e3", "", "abc", None, "SN-x", "99999999999", " 3", "0.49999999999", "-0.5000000000001"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", as_integer(F.col("t")).alias("i")
    ).collect()
    got = {r.t: r.i for r in rows}
    assert got == {"17": 17, "17.0": 17, "2.5": 3, "-2.5": -3, "1e3": 1000, "": None, "abc": None,
                   None: None, "SN-x": None, "99999999999": None, " 3": None,
                   "0.49999999999": 0, "-0.5000000000001": -1}


def test_double_rule(spark):
    texts = ["0.0499", "n/a", "0", "1e3", "1d", "NaN", "Infinity", "-.5", "1e999", None]
    got = {r.t: r.d for r in spark.createDataFrame([(t,) for t in texts], "t string")
           .select("t", as_double(F.col("t")).alias("d")).collect()}
    assert got == {"0.0499": 0.0499, "n/a": None, "0": 0.0, "1e3": 1000.0, "1d": None,
                   "NaN": None, "Infinity": None, "-.5": -0.5, "1e999": None, None: None}


def test_timestamp_and_boolean_rules(spark):
    rows = spark.createDataFrame(
        [("2025-07-01T00:12:42+02:00", "true"), ("2025-07-01", "FALSE"), ("2024", "yes"),
         ("2025-07-01T05:17:29.987126Z", None)],
        "t string, b string",
    ).select(as_timestamp(F.col("t")).alias("ts"), as_boolean(F.col("b")).alias("flag")).collect()
    assert [r.ts for r in rows] == [
        dt.datetime(2025, 7, 1, 0, 12, 42), dt.datetime(2025, 7, 1), None,
        dt.datetime(2025, 7, 1, 5, 17, 29, 987126),
    ]
    assert [r.flag for r in rows] == [True, False, None, None]


def test_greatest_per_key_breaks_ties_by_values(spark):
    df = spark.createDataFrame(
        [(1, 5, None, "a"), (1, 5, 2.0, None), (1, 5, 2.0, "b"), (1, 4, 9.0, "z"), (2, 1, None, None)],
        "k int, t int, x double, y string",
    )
    got = {r.k: (r.t, r.x, r.y) for r in greatest_per_key(df, ["k"], ["t"]).collect()}
    assert got == {1: (5, 2.0, "b"), 2: (1, None, None)}


def _sql_rank(values):
    priced = [v for v in values if v is not None]
    return [
        1 + len(priced) if v is None else 1 + sum(1 for p in priced if p < v) for v in values
    ]


def test_rank_matches_sql_rank_with_hot_value(spark):
    rng = random.Random(7)
    # A third of the rows share one price; some prices are missing.
    values = [0.5] * 300 + [None] * 50 + [round(rng.random(), 3) for _ in range(550)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, p double")
    got = {r.id: r.rk for r in rank_ascending(df, "p", "rk", count_name="n").collect()}
    assert [got[i] for i in range(len(values))] == _sql_rank(values)


def test_grouped_rank_distributed(spark):
    rng = random.Random(3)
    rows = [(d, i, None if rng.random() < 0.1 else float(rng.randint(0, 20)))
            for d in range(5) for i in range(60)]
    df = spark.createDataFrame(rows, "d int, id int, p double")
    got = {(r.d, r.id): (r.rk, r.n) for r in
           rank_ascending(df, "p", "rk", group=["d"], count_name="n").collect()}
    for d in range(5):
        ids = [r for r in rows if r[0] == d]
        ranks = _sql_rank([r[2] for r in ids])
        for (_, i, _), rk in zip(ids, ranks):
            assert got[(d, i)] == (rk, len(ids))


def test_positions_follow_the_order(spark):
    df = spark.createDataFrame([(i, (i * 37) % 101) for i in range(1000)], "id int, v int")
    order = [F.col("v").desc(), F.col("id").asc()]
    got = {r.position: r.id for r in with_positions(df, order).collect()}
    expected = sorted(range(1000), key=lambda i: (-((i * 37) % 101), i))
    assert [got[p] for p in range(1, 1001)] == expected


def test_digest_of_three_lines(spark):
    df = spark.createDataFrame([(0, "aaaa"), (1, "bbb"), (2, "cc")], "k int, line string")
    got = pack_lines(df, [F.col("k")], "line", cap=9, header="H")
    assert sorted(tuple(r) for r in got.select("chunk_no", "content").collect()) == [(0, "H\naaaa\nbbb\n"), (1, "cc\n")]


@pytest.mark.parametrize("first_long", [False, True])
def test_digest_chunks_are_full_and_complete(spark, first_long):
    rng = random.Random(11)
    lines = ["- " + "é" * rng.randint(1, 60) + f" line {i}" for i in range(400)]
    lines[57] = "- " + "x" * 150  # longer than the cap
    lines[58] = "- " + "y" * 150
    if first_long:
        lines[0] = "- " + "z" * 200
    df = spark.createDataFrame(list(enumerate(lines)), "k int, line string")
    got = pack_lines(df, [F.col("k")], "line", cap=120, header="H", block_lines=7)
    rows = sorted((r.chunk_no, r.content) for r in got.collect())
    bodies = [c.removeprefix("H\n") if n == 0 else c for n, c in rows]
    for body, following in zip(bodies, bodies[1:]):
        assert len(body) <= 120 or body.count("\n") == 1  # only a line longer than the cap exceeds it
        assert len(body) + len(following.split("\n")[0]) + 1 > 120  # the next line would not have fitted
    assert [n for n, _ in rows] == list(range(len(rows)))
    joined = "".join(c for _, c in rows)[2:]
    assert joined == "".join(line + "\n" for line in lines)


def test_digest_of_nothing_is_empty(spark):
    df = spark.createDataFrame([], "k int, line string")
    assert pack_lines(df, [F.col("k")], "line", cap=100, header="H").count() == 0


def test_approx_rank_error_and_order(spark):
    rng = random.Random(5)
    values = [0.25] * 2000 + [None] * 100 + [float("nan")] * 10 + [rng.random() for _ in range(4000)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "netuid int, p double")
    got = {r.netuid: r.approx_rank for r in approx_rank_ascending(df, "p", probes=1000).collect()}
    priced = [v for v in values if v is not None]
    tolerance = math.ceil(0.01 * len(priced))
    numbers = sorted(v for v in priced if not math.isnan(v))
    for i, v in enumerate(values):
        if v is None:
            assert got[i] == 1 + len(priced)
        elif math.isnan(v):
            assert got[i] == 1 + len(numbers)
        else:
            exact = 1 + sum(1 for p in numbers if p < v)
            assert abs(got[i] - exact) <= tolerance
    order = sorted((v, got[i]) for i, v in enumerate(values) if v is not None and not math.isnan(v))
    assert all(a[1] <= b[1] for a, b in zip(order, order[1:]) if a[0] < b[0])


def test_ema_matches_pandas(spark):
    rng = random.Random(9)
    rows = [(n, dt.date(2025, 1, 1) + dt.timedelta(days=d), None if rng.random() < 0.15 else rng.random())
            for n in range(3) for d in range(80)]
    fact = spark.createDataFrame(rows, "netuid int, as_of_date date, alpha_price_tao double")
    got = {(r.netuid, r.as_of_date): r.ema_price_tao for r in risk.ema_price(fact, 30).collect()}
    pdf = pd.DataFrame(rows, columns=["netuid", "as_of_date", "p"])
    for n, part in pdf.groupby("netuid"):
        expected = part["p"].astype(float).ewm(span=30, adjust=True).mean()
        for day, e in zip(part["as_of_date"], expected):
            g = got[(n, day)]
            assert (g is None and np.isnan(e)) or math.isclose(g, e, rel_tol=1e-9)


def test_publish_refuses_repeated_keys(spark, tmp_path):
    root = str(tmp_path / "gold")
    good = spark.createDataFrame([(1, "a"), (2, "b")], "netuid int, v string")
    publish(good, root, "t", ["netuid"])
    bad = spark.createDataFrame([(1, "a"), (1, "c"), (None, "d")], "netuid int, v string")
    with pytest.raises(DataQualityError):
        publish(bad, root, "t", ["netuid"])
    assert sorted(tuple(r) for r in read_gold(spark, root, "t").collect()) == [(1, "a"), (2, "b")]


def test_ema_over_long_histories_matches_pandas(spark):
    rng = random.Random(4)
    days = 3000
    rows = [(7, dt.date(2000, 1, 1) + dt.timedelta(days=d), None if rng.random() < 0.1 else rng.random())
            for d in range(days)]
    fact = spark.createDataFrame(rows, "netuid int, as_of_date date, alpha_price_tao double")
    # Small epochs exercise the carried correction between epochs.
    got = [r.ema_price_tao for r in risk.ema_price(fact, 30, epoch_rows=450).orderBy("as_of_date").collect()]
    expected = pd.Series([r[2] for r in rows], dtype=float).ewm(span=30, adjust=True).mean()
    for g, e in zip(got, expected):
        assert (g is None and np.isnan(e)) or math.isclose(g, e, rel_tol=1e-9)


def test_average_survives_epochs_without_a_price(spark):
    prices = [1.0, 2.0, 4.0] + [None] * 40 + [8.0] + [None] * 25
    rows = [(7, dt.date(2000, 1, 1) + dt.timedelta(days=d), p) for d, p in enumerate(prices)]
    fact = spark.createDataFrame(rows, "netuid int, as_of_date date, alpha_price_tao double")
    got = [r.ema_price_tao for r in risk.ema_price(fact, 30, epoch_rows=10).orderBy("as_of_date").collect()]
    expected = pd.Series(prices, dtype=float).ewm(span=30, adjust=True).mean()
    assert got == pytest.approx(list(expected), rel=1e-9)


def test_bucket_counts_grow_with_the_landing():
    from snapline.plans.incremental import ROWS_PER_BUCKET, buckets_for

    assert buckets_for(0) == 8
    assert buckets_for(100 * ROWS_PER_BUCKET) == 128
    assert buckets_for(10**6 * ROWS_PER_BUCKET) == 2**20
    assert all(buckets_for(n) & (buckets_for(n) - 1) == 0 for n in (1, 10**6, 10**9))


def test_quarantine_reasons_on_odd_records(spark):
    from snapline.plans.staging import stage_pool_snapshots, unkeyed_records

    # Made-up raw records, including deliberately broken ones.
    recs = [
        ('{"netuid": 17, "price": "0.5"}', None),
        ('{"netuid": "17.0", "price": "n/a"}', None),
        ('{"netuid": 2.5}', None),
        ("[]", "not_object"),
        ("null", "not_object"),
        ('"n/a"', "not_object"),
        ("0", "not_object"),
        ('{"netuid": 3', "not_object"),
        ("{}", "missing_netuid"),
        ('{"netuid": null}', "missing_netuid"),
        ('{"price": "1"}', "missing_netuid"),
        ('{"netuid": ""}', "bad_netuid"),
        ('{"netuid": "abc"}', "bad_netuid"),
        ('{"netuid": "SN-x"}', "bad_netuid"),
    ]
    df = spark.createDataFrame(
        [(i, r) for i, (r, _) in enumerate(recs)], "pos int, rec string"
    ).withColumn("fetched_at", F.lit(dt.datetime(2025, 7, 1)).cast("timestamp_ntz"))
    got = {r.pos: r.reason for r in unkeyed_records(df).collect()}
    assert got == {i: reason for i, (_, reason) in enumerate(recs) if reason}
    kept = sorted(r.netuid for r in stage_pool_snapshots(df).collect())
    assert kept == [3, 17, 17]


def test_weighted_quantile_equals_a_sorted_walk(spark):
    rng = random.Random(8)
    values = [-2.5, -0.3, 0.0, 0.25, 0.3, 0.3000001, 0.31, 7.0]
    rows = [(k, rng.choice(values), rng.choice([1.0, 1.0, 2.0, 0.1])) for k in range(40) for _ in range(rng.randrange(1, 12))]
    rows += [(99, 0.5, 0.1)] * 3 + [(99, 0.6, 0.3)]  # exactly half of the weight, which doubles would miss
    got = {r.k: r.v for r in weighted_quantile(spark.createDataFrame(rows, "k int, v double, w double"), ["k"], "v", "w").collect()}
    for key in got:
        mine = sorted((v, Decimal(str(w))) for k, v, w in rows if k == key)
        half, total = sum(w for _, w in mine) / 2, Decimal(0)
        for value, weight in mine:
            total += weight
            if total >= half:
                break
        assert got[key] == value
    assert len(got) == 41
