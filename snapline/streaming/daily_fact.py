"""The daily fact updated incrementally as envelopes of the three datasets land.

The three envelope streams are merged into one; each micro-batch hands its new
envelopes to a :class:`~snapline.plans.incremental.FactStore`, which recomputes
and replaces only the entities the batch touches. The micro-batch id is the
store's batch id, so a batch replayed after a restart is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.plans.incremental import DEFAULT_BUCKETS, FactStore
from snapline.sources.envelopes import DATASETS, explode_records
from snapline.streaming.sources import envelope_stream


def run(spark: SparkSession, source_root: str, store_path: str, checkpoint: str,
        max_files_per_trigger: int | None = None, table_folders: bool = False,
        buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Process all newly landed envelopes of the three datasets; return the stored fact.

    ``buckets`` counts for a new store only.
    """
    store = FactStore(spark, store_path, buckets=buckets)
    streams = None
    for name in DATASETS:
        part = envelope_stream(spark, source_root, name, max_files_per_trigger, table_folders).withColumn(
            "dataset", F.lit(name)
        )
        streams = part if streams is None else streams.unionByName(part)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            records = {
                name: explode_records(batch.where(F.col("dataset") == name).drop("dataset"))
                for name in DATASETS
            }
            store.apply(f"stream-{batch_id}", records)
        finally:
            batch.unpersist()

    query = (
        streams.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(apply)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store.read_fact()
