"""The scheduled day against separate jobs over the same envelopes, also when it stops halfway."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from snapline import jobs
from snapline.plans import daily_run
from snapline.sources.envelopes import DATASETS, ENVELOPE_TABLES, read_envelopes
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def _summary(spark, root):
    """What the day should report, from the single jobs over a folder that holds all envelopes."""
    lines = jobs.alert_messages(spark, root).groupBy("netuid").count()
    rows = jobs.latest(spark, root).join(lines, "netuid", "left").fillna(0, ["count"])
    return [tuple(r) for r in rows.select(*daily_run.SUMMARY_COLUMNS, "count").collect()]


@pytest.fixture(scope="module")
def day(spark, tmp_path_factory):
    """Input of a day, and the expected report over old and new envelopes."""
    root, both = data_dir("sf0.001"), str(tmp_path_factory.mktemp("both"))
    landed = jobs.land_api_pages(spark, root)
    assert landed.count() > 0
    for name in DATASETS:
        old = read_envelopes(spark, root, name)
        new = landed.where(F.col("dataset") == name).select(*old.columns)
        old.unionByName(new).write.parquet(f"{both}/{ENVELOPE_TABLES[name]}.parquet")
    tables = [spark.read.parquet(f"{root}/{t}.parquet") for t in ("api_pages", "fetch_runs", "endpoint_registry")]
    return {name: read_envelopes(spark, root, name) for name in DATASETS}, tables, _summary(spark, both)


def test_day_equals_the_single_jobs(spark, day, tmp_path):
    envelopes, tables, expected = day
    assert_same_rows(daily_run.run_day(envelopes, *tables, str(tmp_path)), expected)


@pytest.mark.parametrize("stopped_after", ["land", "refresh", "alert"])
def test_a_stopped_day_goes_on(spark, day, tmp_path, monkeypatch, stopped_after):
    envelopes, tables, expected = day
    stage = daily_run.ResumableRun.stage

    def stopping(self, name, work):
        facts = stage(self, name, work)
        if name == stopped_after:
            raise RuntimeError("stopped")
        return facts

    def stopping_unfinished(self, name, work):
        if name == stopped_after:  # the work is done but not yet noted, so it is done again
            work(f"{self.path}/{name}-unfinished")
            raise RuntimeError("stopped")
        return stage(self, name, work)

    for stop in (stopping_unfinished, stopping):
        with monkeypatch.context() as patch, pytest.raises(RuntimeError):
            patch.setattr(daily_run.ResumableRun, "stage", stop)
            daily_run.run_day(envelopes, *tables, str(tmp_path))
    assert stopped_after in daily_run.ResumableRun(spark, str(tmp_path)).finished()
    assert_same_rows(daily_run.run_day(envelopes, *tables, str(tmp_path)), expected)


def test_without_pages_only_old_envelopes_count(spark, day, tmp_path):
    envelopes, (pages, fetches, registry), _ = day
    got = daily_run.run_day(envelopes, pages.limit(0), fetches, registry, str(tmp_path))
    assert_same_rows(got, _summary(spark, data_dir("sf0.001")))
