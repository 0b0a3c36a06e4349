"""Daily flow sums kept current as flow envelopes land.

A stateful streaming aggregation holds the running sums of every
(entity, event day). There is no watermark: a record landing days late still
updates its own event day, and no day is ever closed. Each micro-batch emits
the days it changed and upserts them into a Parquet table partitioned by
event day, rewriting only the touched days. Progress lives in the streaming
checkpoint; a replayed batch rewrites the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.plans.daily import FLOW_DAILY_SUMS_SQL, FLOW_SUM_COLUMNS
from snapline.plans.incremental import replace_partitions
from snapline.plans.staging import stage_tao_flow
from snapline.streaming.sources import envelope_stream, stream_records

FLOW_SUMS_KEY = ("netuid", "flow_date")


def running_flow_sums(flow_envelopes: DataFrame) -> DataFrame:
    """Streaming (netuid, flow_date) sums of staged flows, every landing counted."""
    staged = stage_tao_flow(stream_records(flow_envelopes))
    return staged.groupBy("netuid", F.to_date("flow_at").alias("flow_date")).agg(
        *[F.sum(c).alias(c) for c in FLOW_SUM_COLUMNS]
    )


def run(spark: SparkSession, source_root: str, table: str, checkpoint: str,
        max_files_per_trigger: int | None = None, table_folders: bool = False) -> DataFrame:
    """Process every landed flow envelope not yet seen, then return the table."""

    def upsert(batch: DataFrame, batch_id: int) -> None:
        replace_partitions(batch, table, FLOW_SUMS_KEY, "flow_date")

    query = (
        running_flow_sums(envelope_stream(spark, source_root, "tao_flow", max_files_per_trigger, table_folders))
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(table).select("netuid", "flow_date", *FLOW_SUM_COLUMNS)


# Independent SQL check (DuckDB): after all input, the table equals the batch daily sums.
STREAMED_FLOW_SUMS_SQL = FLOW_DAILY_SUMS_SQL
