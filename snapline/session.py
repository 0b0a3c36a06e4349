"""Where jobs keep intermediate and output tables.

Every job writes to the shared folder the cluster names in
``spark.checkpoint.dir``. Only a local-mode session without that setting gets
a fresh folder of its own, so tests and laptops work without configuration.
"""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import cloudpickle

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"
# Deletes shuffle files as soon as their query ends. Otherwise they stay until the driver collects
# garbage, so a job of many steps fills the disks with the shuffles of all of them.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Folder made for a local session without the setting, by application id.
_LOCAL_BASES: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, configuring the SparkContext with it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get(_CHECKPOINT_KEY, None)
    if configured:
        if current is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if sc.applicationId in _LOCAL_BASES:
        return _LOCAL_BASES[sc.applicationId]
    if current is not None:
        # setCheckpointDir() adds a random child folder; its parent is the shared one.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors "
            "(HDFS, object store or network mount)"
        )
    base = _LOCAL_BASES[sc.applicationId] = tempfile.mkdtemp(prefix="snapline-")
    sc.setCheckpointDir(base)
    return base


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/snapline/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Another value of a session setting for the queries that are made and run inside."""
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder.

    Used where one result feeds several consumers that must see identical
    rows (for example row positions taken from a sort), and to survive the
    loss of executors without recomputing a long plan.
    """
    shared_dir(df.sparkSession)
    with setting(df.sparkSession, DROP_SHUFFLES, "true"):
        return df.select("*").checkpoint(eager=True)


def keep_last_of_repeated_keys(spark: SparkSession) -> None:
    """Let JSON objects that repeat a key parse as VARIANT, with the last value, for the rest of the session.

    Without it one such object makes a whole response page unreadable.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def ship_with_tasks(module_name: str) -> None:
    """Send the functions of ``module_name`` to Python workers by value.

    Pandas functions defined in this package then run on executors that do
    not have the package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
