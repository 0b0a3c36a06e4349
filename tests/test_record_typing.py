"""Typing of yield and transfer records, strict JSON and hourly bars on made-up rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from snapline import jobs
from snapline.config import AlertParams, alert_params
from snapline.plans import intraday, staging
from snapline.sources import pages
from snapline.sources.envelopes import ENVELOPE_SCHEMA, append_bronze, read_bronze_json
from tests.compare import assert_same_rows

FETCHED = dt.datetime(2025, 8, 1, 5, 23)


def _records(spark, *texts):
    return spark.createDataFrame([(FETCHED, t) for t in texts], "fetched_at timestamp_ntz, rec string")


def test_only_whole_json_objects_are_staged(spark):
    records = _records(
        spark, '{"netuid": 1}', ' {"netuid": "2.0"} ', '{"netuid": 3} x', "{'netuid': 4}", '{"netuid": 5',
        '{"netuid": 6, "name": "cut o', "[7]", '"8"', "null", "", None, '{"netuid": 9, "netuid": 10}',
        '{"netuid": 11}, "x": 2', '{"netuid": 12}, {"netuid": 13}', '{"netuid": 14}], "x": [1', '{"netuid": 15}}',
        '{"netuid": 16, "tags": [1, {"a": []}]}',
    )
    assert sorted(r.netuid for r in staging.stage_subnets(records).collect()) == [1, 2, 10, 16]
    reasons = [r.reason for r in staging.unkeyed_records(records).collect()]
    assert len(reasons) == 13 and set(reasons) == {"not_object"}


def test_yield_records(spark):
    rows = staging.stage_validator_yield(_records(
        spark,
        '{"netuid": 1, "hotkey": {"ss58": "5A"}, "timestamp": "2025-07-31T23:00:00+02:00", "apy": "n/a", '
        '"apy_percentage": 12.5, "stake": "2000000000"}',
        '{"netuid": "2", "hotkey": {"id":1}, "apy": "0.5"}',
        '{"netuid": null, "hotkey": "5B"}',
    )).collect()
    assert sorted(tuple(r) for r in rows) == [
        (1, "5A", dt.datetime(2025, 7, 31, 23), 0.125, 2.0, FETCHED), (2, '{"id":1}', FETCHED, 0.5, None, FETCHED),
    ]


def test_transfer_records(spark):
    rows = staging.stage_transfers(_records(
        spark,
        '{"transfer_id": "17.0", "from": {"ss58": "5A"}, "to": "5B", "amount": 5e8, "to_exchange": "True"}',
        '{"transfer_id": 99999999999999, "timestamp": "2025-07-31T01:02:03Z", "from": "5C", "to": null}',
        '{"transfer_id": "x"}',
    )).collect()
    assert sorted(tuple(r) for r in rows) == [
        (17, FETCHED, "5A", "5B", 0.5, True, FETCHED),
        (99999999999999, dt.datetime(2025, 7, 31, 1, 2, 3), "5C", None, None, None, FETCHED),
    ]


def test_page_with_text_behind_its_body_has_no_records(spark):
    bodies = ['[{"a":1},{"a":2}]', "[1,2] x", '{"a":1},{"a":2}', '{"data":[3]}', "", '{"data":[3]},"x":2', '1],"x":[2']
    df = spark.createDataFrame([("pools", "r", i, b) for i, b in enumerate(bodies)], "dataset string, run_id string, page int, body string")
    assert {r.page: r.n_records for r in pages.page_flags(df).collect()} == {0: 2, 1: 0, 2: 0, 3: 1, 4: 0, 5: 0, 6: 0}


def test_pages_and_landed_records_with_repeated_keys(spark, tmp_path):
    body = '{"data":[{"netuid":1,"netuid":2},{"netuid":3}],"pagination":{"next_page":2,"next_page":null}}'
    df = spark.createDataFrame([("pools", "r", 1, body)], "dataset string, run_id string, page int, body string")
    assert [json.loads(r.rec) for r in pages.page_records(df).collect()] == [{"netuid": 2}, {"netuid": 3}]
    assert [(r.valid, r.has_next) for r in pages.page_flags(df).collect()] == [(True, False)]
    landed = spark.createDataFrame([("2025-08-01T05:23:00+00:00", "/", "r", 1, ['{"netuid":1,"netuid":2}'], "2025-08-01")], ENVELOPE_SCHEMA)
    folder = append_bronze(landed, str(tmp_path), "pools")
    assert [json.loads(x) for x in read_bronze_json(spark, folder).first()["data"]] == [{"netuid": 2}]


def test_price_bars_equal_sql(spark, sf, duck):
    assert_same_rows(jobs.intraday_price_bars(spark, sf), duck.execute(intraday.PRICE_BARS_SQL).fetchall())


def test_alert_settings(spark, sf):
    assert alert_params({}) == AlertParams()
    assert alert_params({"ALERT_FLOW_Z": "3"}) == AlertParams(flow_z=3.0)
    with pytest.raises(ValueError):
        alert_params({"ALERT_DEREG_WITHIN": "many"})
    wide = {(r.rule, r.netuid) for r in jobs.alerts_with_settings(spark, sf).collect()}
    assert wide >= {(r.rule, r.netuid) for r in jobs.alert_messages(spark, sf).collect()}
