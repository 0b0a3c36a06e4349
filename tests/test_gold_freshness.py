"""Gold tables follow the landed files within one session."""

from __future__ import annotations

from pyspark.sql import functions as F

from snapline import jobs
from tests.conftest import ENVELOPE_TABLES, data_dir


def test_later_envelopes_reach_the_fact(spark, tmp_path):
    source = data_dir("sf0.001")
    root = str(tmp_path)
    for early in (True, False):
        for table in ENVELOPE_TABLES:
            rows = spark.read.parquet(f"{source}/{table}.parquet").filter((F.col("dt") < "2025-10-01") == F.lit(early))
            rows.write.mode("append").parquet(f"{root}/{table}.parquet")
        if early:
            before = jobs.build_subnet_daily(spark, root).count()
            assert jobs.count_exported_fact(spark, root).first()[0] == before
    after = jobs.count_exported_fact(spark, root).first()[0]
    assert after == jobs.build_subnet_daily(spark, source).count() > before
