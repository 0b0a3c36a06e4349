"""Physical-plan properties and order-independence of the core transform."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from snapline.plans.daily import build_fact, sorted_fact
from snapline.plans.latest import build_latest
from snapline.plans.staging import stage_pool_snapshots, stage_subnets, stage_tao_flow
from snapline.sources.envelopes import explode_records, read_envelopes
from snapline.sources.gold import publish, read_gold
from snapline.sources.parted import PartedTables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _fact(spark, root, pools_twice=False):
    pools = read_envelopes(spark, root, "pools")
    if pools_twice:
        pools = pools.unionByName(pools)
    return build_fact(
        stage_pool_snapshots(explode_records(pools)),
        stage_tao_flow(explode_records(read_envelopes(spark, root, "tao_flow"))),
        stage_subnets(explode_records(read_envelopes(spark, root, "subnets"))),
    )


def test_fact_plan_stays_in_the_jvm_and_parses_once(spark, sf):
    fact = sorted_fact(_fact(spark, sf))
    plan = _plan(fact)
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
    assert "SinglePartition" not in plan
    # One record parse per dataset: pools, flows, subnets.
    assert plan.count("from_json(") == 3


def test_latest_plan_has_no_python(spark, sf):
    latest = build_latest(_fact(spark, sf))
    plan = _plan(latest)
    assert "EvalPython" not in plan and "Pandas" not in plan


def test_relanded_pool_envelopes_change_nothing(spark, sf):
    cols = ["netuid", "as_of_date", "alpha_price_tao", "price_7d_pct", "price_30d_pct",
            "tao_reserve", "market_cap_tao", "flow_zscore", "absorption_ratio"]
    once = _fact(spark, sf).select(*cols)
    twice = _fact(spark, sf, pools_twice=True).select(*cols)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_fact_does_not_depend_on_partitioning(spark, sf):
    a = _fact(spark, sf)
    pools = read_envelopes(spark, sf, "pools").repartition(3).orderBy(F.rand(7))
    b = build_fact(
        stage_pool_snapshots(explode_records(pools)),
        stage_tao_flow(explode_records(read_envelopes(spark, sf, "tao_flow").repartition(5))),
        stage_subnets(explode_records(read_envelopes(spark, sf, "subnets").coalesce(1))),
    )
    keys = ["netuid", "as_of_date", "alpha_price_tao", "subnet_name", "emission_share"]
    assert a.select(*keys).exceptAll(b.select(*keys)).count() == 0
    assert a.count() == b.count()


def test_publish_replaces_the_table_in_one_step(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "gold")
    publish(spark.createDataFrame([(1, "a")], "netuid int, v string"), root, "t", ["netuid"])
    before = read_gold(spark, root, "t")
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        def stopped(*_):
            raise RuntimeError("stopped")

        patch.setattr(PartedTables, "switch", stopped)
        publish(spark.createDataFrame([(3, "c")], "netuid int, v string"), root, "t", ["netuid"])
    assert [tuple(r) for r in read_gold(spark, root, "t").collect()] == [(1, "a")]
    publish(spark.createDataFrame([(2, "b")], "netuid int, v string"), root, "t", ["netuid"])
    assert [tuple(r) for r in read_gold(spark, root, "t").collect()] == [(2, "b")]
    # A reader that began earlier still finds the files of its version.
    assert [tuple(r) for r in before.collect()] == [(1, "a")]
