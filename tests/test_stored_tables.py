"""Tables replaced part by part, day rows per landing date, compaction and restatements."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapline import jobs
from snapline.plans import daily, restatements, silver
from snapline.sources.envelopes import DATASETS, explode_records, read_envelopes
from snapline.sources.parted import PartedTables
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def _rows(spark, *rows):
    return spark.createDataFrame(rows, "day string, v int")


def _read(table: DataFrame):
    return sorted(map(tuple, table.collect()))


def test_parts_are_replaced_and_others_stay(spark, tmp_path):
    tables = PartedTables(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        tables.read("t")
    tables.switch([tables.write("t", _rows(spark, ("a", 1), ("a", 2), ("b", 3)), "day")], ["a", "b", "c"])
    tables.switch([tables.write("t", _rows(spark, ("a", 9)), "day")], ["a"])
    assert _read(tables.read("t")) == [("a", 9), ("b", 3)]
    assert _read(tables.read("t", ["b", "c", "unknown"])) == [("b", 3)]
    tables.switch([tables.write("t", _rows(spark), "day")], ["b"])
    assert _read(tables.read("t")) == [("a", 9)] and tables.parts("t") == ["a", "b", "c"]


def test_a_stop_before_or_within_the_switch_changes_nothing(spark, tmp_path, monkeypatch):
    tables = PartedTables(spark, str(tmp_path))
    tables.switch([tables.write(name, _rows(spark, ("a", 1)), "day") for name in ("t", "u")], ["a"])
    written = [tables.write(name, _rows(spark, ("a", 2)), "day") for name in ("t", "u")]
    assert _read(tables.read("t")) == [("a", 1)]
    # A state that was begun but never completed, as a stopped job leaves it.
    (tmp_path / "state" / "000000000002" / "_temporary").mkdir(parents=True)
    assert _read(tables.read("u")) == [("a", 1)]
    tables.switch(written, ["a"])
    assert _read(tables.read("t")) == _read(tables.read("u")) == [("a", 2)]


def _landed(spark, root, condition):
    return {name: explode_records(read_envelopes(spark, root, name).where(condition)) for name in DATASETS}


def _dates(spark, root, condition):
    found = None
    for name in DATASETS:
        dates = read_envelopes(spark, root, name).where(condition).select("dt")
        found = dates if found is None else found.union(dates)
    return [r.dt for r in found.distinct().collect()]


def test_batches_merge_in_any_order_and_leave_no_trace(spark, all_tables, tmp_path):
    root = data_dir("odd")
    early, late = F.col("dt") < "2025-11-18", F.col("dt") >= "2025-11-18"
    store = silver.SilverStore(spark, str(tmp_path))
    # The later batch first, then wrong records for the early one, which the right ones replace.
    store.load(_landed(spark, root, late), _dates(spark, root, late))
    wrong = {name: records.withColumn("dt", F.lit("2025-07-02")) for name, records in _landed(spark, root, late).items()}
    store.load(wrong, ["2025-07-02"])
    store.load(_landed(spark, root, early), _dates(spark, root, early))
    con = all_tables("odd")
    assert_same_rows(store.days(), con.execute(silver.ENTITY_DAYS_SQL).fetchall())
    assert_same_rows(silver.fact_from_days(store.days()), con.execute(daily.SUBNET_DAILY_SQL).fetchall())
    typed = store.typed("pools", ["2025-11-18"])
    assert 0 < typed.count() < store.typed("pools").count() and typed.where("dt != '2025-11-18'").isEmpty()


def test_restated_values(spark):
    day = dt.date(2025, 8, 1)
    schema = "netuid int, as_of_date date, a double, b double"
    old = spark.createDataFrame([(1, day, 1.0, None), (2, day, 5.0, 0.0), (3, day, float("nan"), 1.0), (5, day, 1.0, None)], schema)
    new = spark.createDataFrame([(1, day, 1.0000001, 2.0), (2, day, 5.1, 0.0), (3, day, float("nan"), None), (4, day, 7.0, None)], schema)
    key, metrics = ["netuid", "as_of_date"], ["a", "b"]
    changed = {(r.netuid, r.metric): (r.old_value, r.new_value, r.is_new_day) for r in restatements.changed_values(old, new, key, metrics).collect()}
    assert changed == {
        (1, "b"): (None, 2.0, False), (2, "a"): (5.0, 5.1, False), (3, "b"): (1.0, None, False),
        (4, "a"): (None, 7.0, True), (5, "a"): (1.0, None, False),
    }
    swapped = {(r.netuid, r.metric): (r.new_value, r.old_value) for r in restatements.changed_values(new, old, key, metrics).collect()}
    assert swapped == {k: v[:2] for k, v in changed.items()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_jobs_match_sql(spark, all_tables, scale):
    con, root = all_tables(scale), data_dir(scale)
    assert_same_rows(jobs.entity_daily_silver(spark, root), con.execute(silver.ENTITY_DAYS_SQL).fetchall())
    assert_same_rows(jobs.fact_restatements(spark, root), con.execute(restatements.RESTATEMENTS_SQL).fetchall())
    assert_same_rows(jobs.refresh_from_compacted_bronze(spark, root), con.execute(daily.SUBNET_DAILY_SQL).fetchall())
