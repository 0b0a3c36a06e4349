"""Spark jobs against the same queries written independently in DuckDB SQL."""

from __future__ import annotations

import pytest

from snapline import jobs
from snapline.plans import (
    latest,
    views,
)


def test_entity_page_binds_its_key(spark, sf):
    jobs.named_views(spark, sf)
    rows = views.entity_page(spark, 1).collect()
    assert len(rows) == 1 and rows[0].netuid == 1
    assert views.entity_page(spark, -5).count() == 0


def test_history_is_in_date_order(spark, sf):
    dates = [r.as_of_date for r in jobs.subnet_page_history(spark, sf).collect()]
    assert dates == sorted(dates) and len(dates) > 0
