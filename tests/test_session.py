"""The shared folder: configured sessions use theirs, local ones without it get one."""

from __future__ import annotations

import subprocess
import sys

UNCONFIGURED = """
from pyspark.sql import SparkSession
from snapline.session import cut_lineage, new_run_dir, shared_dir
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
first = shared_dir(spark)
assert shared_dir(spark) == first and new_run_dir(spark, "x").startswith(first)
assert cut_lineage(spark.range(3)).count() == 3
"""


def test_a_local_session_without_the_setting_gets_one_folder():
    done = subprocess.run([sys.executable, "-c", UNCONFIGURED], capture_output=True, text=True)
    assert done.returncode == 0, done.stderr[-2000:]


SHUFFLE_FILES = """
import os, sys, time
from pyspark.sql import SparkSession
from snapline.session import DROP_SHUFFLES, cut_lineage
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").config("spark.local.dir", sys.argv[1]).getOrCreate()
before = spark.conf.get(DROP_SHUFFLES)
kept = cut_lineage(spark.range(1000).repartition(3, "id"))
files = lambda: [f for _, _, found in os.walk(sys.argv[1]) for f in found if f.startswith("shuffle_")]
for _ in range(100):
    if not files():
        break
    time.sleep(0.1)
assert not files(), files()
assert kept.count() == 1000 and spark.conf.get(DROP_SHUFFLES) == before
"""


def test_stored_results_leave_no_shuffle_files(tmp_path):
    done = subprocess.run([sys.executable, "-c", SHUFFLE_FILES, str(tmp_path)], capture_output=True, text=True)
    assert done.returncode == 0, done.stderr[-2000:]


def test_a_configured_session_uses_its_folder(spark):
    from snapline.session import shared_dir

    assert shared_dir(spark) == spark.conf.get("spark.checkpoint.dir")
