"""Each entity's most recent pool snapshot, kept current as pool envelopes land.

A stateful streaming aggregation keeps, per entity, the greatest staged row by
(snapshot_at, fetched_at, remaining columns); a late record replaces the
current row only if it is later by that order. Changed entities are upserted
into a Parquet table partitioned by entity bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.plans.incremental import entity_bucket, replace_partitions, stored_buckets
from snapline.plans.staging import POOL_COLUMNS, STAGE_POOL_SNAPSHOTS_SQL, stage_pool_snapshots
from snapline.streaming.sources import envelope_stream, stream_records

BOARD_COLUMNS = ("netuid", "snapshot_at", "alpha_price_tao", "tao_reserve", "market_cap_tao",
                 "fetched_at")


def running_latest(pool_envelopes: DataFrame, buckets: int) -> DataFrame:
    staged = stage_pool_snapshots(stream_records(pool_envelopes))
    rest = [c for c in POOL_COLUMNS if c not in ("netuid", "snapshot_at", "fetched_at")]
    best = F.max(F.struct("snapshot_at", "fetched_at", *rest)).alias("_best")
    return staged.groupBy("netuid").agg(best).select(
        "netuid",
        *[F.col(f"_best.{c}").alias(c) for c in BOARD_COLUMNS if c != "netuid"],
        entity_bucket(F.col("netuid"), buckets).alias("bucket"),
    )


def run(spark: SparkSession, source_root: str, table: str, checkpoint: str, buckets: int = 64,
        max_files_per_trigger: int | None = None, table_folders: bool = False) -> DataFrame:
    """Process every landed pool envelope not yet seen, then return the board."""

    buckets = stored_buckets(spark, table, buckets)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        replace_partitions(batch, table, ("netuid",), "bucket")

    query = (
        running_latest(envelope_stream(spark, source_root, "pools", max_files_per_trigger, table_folders), buckets)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(table).select(*BOARD_COLUMNS)


# Independent SQL check (DuckDB): each entity's greatest staged row, from the whole table.
POOL_BOARD_SQL = f"""
SELECT netuid, snapshot_at, alpha_price_tao, tao_reserve, market_cap_tao, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY netuid ORDER BY snapshot_at DESC, fetched_at DESC,
    block_number DESC NULLS LAST, alpha_price_tao DESC NULLS LAST, root_prop DESC NULLS LAST,
    fear_greed DESC NULLS LAST, tao_reserve DESC NULLS LAST, alpha_reserve DESC NULLS LAST,
    alpha_outstanding DESC NULLS LAST, market_cap_tao DESC NULLS LAST,
    volume_tao DESC NULLS LAST) AS rn
  FROM ({STAGE_POOL_SNAPSHOTS_SQL})) WHERE rn = 1"""
