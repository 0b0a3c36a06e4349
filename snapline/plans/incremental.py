"""Incremental maintenance of the daily fact.

Instead of rebuilding the fact from all landed history on every run, a
:class:`FactStore` keeps

* staged ("silver") rows of each dataset, partitioned by the batch that
  landed them and by entity bucket,
* the fact, partitioned by entity bucket,
* a log of the batches already applied.

Applying a batch stages only its new envelopes, finds the entities they touch,
recomputes those entities' fact rows from their silver history (bucket
partitions pruned at the scan), and replaces only the touched buckets. Row
lags and trailing statistics depend on all of an entity's rows, so touched
entities are recomputed whole; untouched entities' rows stay as stored.

A batch is identified by an id. Re-applying an id already in the log does
nothing, so a restart never applies data twice. A batch that was interrupted midway
rebuilds its buckets whole from silver when rerun, so rows that the
interruption removed come back.

Silver gains one file per bucket per batch. A long-running stream with small
batches should keep its store in a table format with file compaction, or
trigger less often; the bucket count is chosen once per store
(:func:`buckets_for`).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.config import DEFAULT_METRICS, MetricParams
from snapline.plans.daily import FACT_COLUMNS, SUBNET_DAILY_SQL, build_fact
from snapline.plans.staging import STAGERS
from snapline.session import cut_lineage

DEFAULT_BUCKETS = 32
# Staged rows aimed at per bucket when sizing a store from its input.
ROWS_PER_BUCKET = 250_000


def buckets_for(expected_rows: int, lowest: int = 8) -> int:
    """A power-of-two bucket count giving about ``ROWS_PER_BUCKET`` rows per bucket.

    Only a new table takes it; an existing one keeps its own (:func:`stored_buckets`).
    """
    buckets = lowest
    while buckets * ROWS_PER_BUCKET < expected_rows:
        buckets *= 2
    return buckets


def stored_buckets(spark: SparkSession, table: str, wanted: int) -> int:
    """Bucket count of the table at ``table``: the one it was created with, else ``wanted``.

    The count lies beside the table, so a restart after growth finds every entity in its old bucket.
    """
    layout = f"{table.rstrip('/')}-layout"
    if not _exists(spark, f"{layout}/_SUCCESS"):
        spark.createDataFrame([(wanted,)], "buckets int").write.mode("overwrite").parquet(layout)
    return spark.read.parquet(layout).first()["buckets"]


def entity_bucket(netuid: Column, buckets: int) -> Column:
    """Stable bucket of an entity key, spreading neighbouring keys apart."""
    return F.pmod(F.xxhash64(netuid), F.lit(buckets)).cast("int")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)


def replace_partitions(
    changed: DataFrame, path: str, key: Sequence[str], partition: str
) -> None:
    """Upsert ``changed`` rows into the Parquet table at ``path`` by ``key``.

    Only the ``partition`` values present in ``changed`` are rewritten (dynamic
    partition overwrite); their other rows are kept. Rerunning with the same
    rows gives the same table.
    """
    spark = changed.sparkSession
    changed = changed.persist()
    try:
        if _exists(spark, path):
            touched = [r[0] for r in changed.select(partition).distinct().collect()]
            existing = spark.read.parquet(path).where(F.col(partition).isin(touched))
            kept = existing.join(changed.select(*key), list(key), "left_anti")
            # Materialised before the overwrite: the rewrite must not read the files it replaces.
            merged = cut_lineage(kept.unionByName(changed.select(*existing.columns)))
        else:
            merged = changed
        (
            # One writer per touched partition value: each rewrite leaves one file there.
            merged.repartition(partition)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(partition)
            .parquet(path)
        )
    finally:
        changed.unpersist()


class FactStore:
    """A daily fact maintained batch by batch (see module docs)."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        buckets: int = DEFAULT_BUCKETS,
        params: MetricParams = DEFAULT_METRICS,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.buckets = stored_buckets(spark, self.fact_path, buckets)
        self.params = params

    @property
    def fact_path(self) -> str:
        return f"{self.path}/fact"

    @property
    def log_path(self) -> str:
        return f"{self.path}/applied_batches"

    @property
    def started_path(self) -> str:
        return f"{self.path}/started_batches"

    def silver_path(self, dataset: str) -> str:
        return f"{self.path}/silver/{dataset}"

    def is_applied(self, batch: str) -> bool:
        """Whether ``batch`` was applied to its end."""
        return self._is_logged(self.log_path, batch)

    def _is_logged(self, log_path: str, batch: str) -> bool:
        if not _exists(self.spark, log_path):
            return False
        return not self.spark.read.parquet(log_path).where(F.col("batch") == F.lit(batch)).isEmpty()

    def _log(self, log_path: str, batch: str) -> None:
        self.spark.createDataFrame([(batch,)], "batch string").write.mode("append").parquet(log_path)

    def read_fact(self) -> DataFrame:
        return self.spark.read.parquet(self.fact_path).select(*FACT_COLUMNS)

    def apply(self, batch: str, records: Mapping[str, DataFrame]) -> bool:
        """Apply one batch of new raw records per dataset; False if already applied.

        ``records`` maps dataset names to exploded records (``rec``, ``fetched_at``).
        """
        if self.is_applied(batch):
            return False
        interrupted = self._is_logged(self.started_path, batch)
        if not interrupted:
            self._log(self.started_path, batch)
        touched = None
        for dataset, recs in records.items():
            staged = STAGERS[dataset](recs).withColumn(
                "bucket", entity_bucket(F.col("netuid"), self.buckets)
            ).withColumn("batch", F.lit(batch))
            (
                # One writer per bucket: each batch adds one file per bucket.
                staged.repartition("bucket")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch", "bucket")
                .parquet(self.silver_path(dataset))
            )
            keys = self.spark.read.parquet(self.silver_path(dataset)).where(
                F.col("batch") == batch
            ).select("netuid", "bucket")
            touched = keys if touched is None else touched.unionByName(keys)
        touched = cut_lineage(touched.distinct())
        buckets = [r[0] for r in touched.select("bucket").distinct().collect()]
        if interrupted:
            # The earlier attempt may have removed stored rows of these buckets: rebuild them whole.
            touched = cut_lineage(self._entities_in(buckets))
        if buckets:
            history = {
                name: self.spark.read.parquet(self.silver_path(name))
                .where(F.col("bucket").isin(buckets))
                .join(touched.select("netuid"), "netuid", "left_semi")
                if _exists(self.spark, self.silver_path(name))
                else None
                for name in ("pools", "tao_flow", "subnets")
            }
            if history["pools"] is not None:
                empty = {
                    n: self.spark.createDataFrame([], STAGERS[n](_no_records(self.spark)).schema)
                    for n in ("tao_flow", "subnets")
                }
                fresh = build_fact(
                    history["pools"],
                    history["tao_flow"] if history["tao_flow"] is not None else empty["tao_flow"],
                    history["subnets"] if history["subnets"] is not None else empty["subnets"],
                    self.params,
                ).withColumn("bucket", entity_bucket(F.col("netuid"), self.buckets))
                self._replace_entities(fresh, touched, whole=interrupted)
        self._log(self.log_path, batch)
        return True

    def _entities_in(self, buckets: Sequence[int]) -> DataFrame:
        """(netuid, bucket) of every entity that silver holds in ``buckets``."""
        found = self.spark.createDataFrame([], "netuid int, bucket int")
        for name in STAGERS:
            if _exists(self.spark, self.silver_path(name)):
                found = found.union(self.spark.read.parquet(self.silver_path(name)).select("netuid", "bucket"))
        return found.where(F.col("bucket").isin(list(buckets))).distinct()

    def _replace_entities(self, fresh: DataFrame, touched: DataFrame, whole: bool) -> None:
        """Rewrite the touched buckets: fresh rows for touched entities, stored rows otherwise.

        ``whole``: ``fresh`` has every entity of these buckets, so nothing stored is read.
        """
        spark = self.spark
        if not whole and _exists(spark, self.fact_path):
            buckets = [r[0] for r in touched.select("bucket").distinct().collect()]
            stored = spark.read.parquet(self.fact_path).where(F.col("bucket").isin(buckets))
            kept = stored.join(touched.select("netuid"), "netuid", "left_anti")
            merged = cut_lineage(kept.unionByName(fresh.select(*stored.columns)))
        else:
            merged = fresh
        (
            merged.repartition("bucket")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket")
            .parquet(self.fact_path)
        )


def _no_records(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "fetched_at timestamp_ntz, rec string")


# Independent SQL check (DuckDB): after all batches, the stored fact equals the full
# build over all envelopes.
def fact_columns_sql(columns: Sequence[str]) -> str:
    return f"SELECT {', '.join(columns)} FROM ({SUBNET_DAILY_SQL})"


UPSERTED_FACT_SQL = fact_columns_sql((
    "netuid", "as_of_date", "subnet_name", "emission_share", "alpha_price_tao", "net_flow_tao",
    "price_7d_pct", "price_30d_pct", "flow_zscore", "absorption_ratio",
))
STREAMED_FACT_SQL = fact_columns_sql((
    "netuid", "as_of_date", "alpha_price_tao", "net_flow_tao", "emission_share",
    "price_7d_pct", "price_30d_pct", "flow_zscore", "absorption_ratio",
))
