"""Price-drop alerts as pool envelopes land, each breach reported once.

For every entity the stream keeps the prices of the last week and whether the newest one is in breach. A
price in breach gives an alert only if the one before was not, so a lasting breach stays quiet, and a recovery
arms the alert again. Prices and flags are part of the streaming checkpoint, and each
micro-batch writes its own folder anew, so a restart neither repeats nor loses an alert.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from snapline.plans.staging import stage_pool_snapshots
from snapline.session import ship_with_tasks
from snapline.streaming.sources import envelope_stream, stream_records

DROP = -0.15
WEEK = 168 * 3600 * 1_000_000  # microseconds
ONSET_SCHEMA = "netuid int, snapshot_at timestamp_ntz, alpha_price_tao double, earlier_price_tao double, change_pct double"
_STATE_SCHEMA = "times binary, prices binary, breach boolean"

ship_with_tasks(__name__)


class WeekOfPrices:
    """Counted prices of one entity: those of the last week and the newest one before it."""

    def __init__(self, times: list[int], prices: list[float], breach: bool):
        self.times, self.prices, self.breach = times, prices, breach

    def add(self, at: int, price: float) -> tuple[float, float] | None:
        """Take the next price; earlier price and change if a breach begins. A price that isn't later is ignored."""
        if self.times and at <= self.times[-1]:
            return None
        older = int(np.searchsorted(self.times, at - WEEK, side="right"))
        earlier = self.prices[older - 1] if older else None
        change = price / earlier - 1 if earlier else None
        before, self.breach = self.breach, change is not None and change <= DROP
        del self.times[: max(older - 1, 0)], self.prices[: max(older - 1, 0)]
        self.times.append(at)
        self.prices.append(price)
        return (earlier, change) if self.breach and not before else None


def _onsets(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    rows = pd.concat(list(batches))
    # One price per fetch: the latest snapshot, and of equal ones the higher price.
    rows = rows.sort_values(["fetched_at", "snapshot_at", "alpha_price_tao"]).drop_duplicates("fetched_at", keep="last")
    if state.exists:
        times, prices, breach = state.get
        week = WeekOfPrices(np.frombuffer(times, np.int64).tolist(), np.frombuffer(prices).tolist(), breach)
    else:
        week = WeekOfPrices([], [], False)
    found = []
    micros = rows["snapshot_at"].to_numpy().astype("datetime64[us]").astype(np.int64)
    for at, moment, price in zip(micros.tolist(), rows["snapshot_at"], rows["alpha_price_tao"].tolist()):
        if onset := week.add(at, price):
            found.append((key[0], moment, price, *onset))
    state.update((np.array(week.times, np.int64).tobytes(), np.array(week.prices, float).tobytes(), week.breach))
    if found:
        yield pd.DataFrame(found, columns=["netuid", "snapshot_at", "alpha_price_tao", "earlier_price_tao", "change_pct"])


def price_drop_onsets(pool_envelopes: DataFrame) -> DataFrame:
    """Stream of alerts: prices that begin a fall of 15% or more within a week.

    A change is measured against the entity's newest price that is at least a week older. Rows without a positive price, or
    dated over a day after their fetch, are ignored, as are repeats and late records. An envelope lands whole.
    """
    staged = stage_pool_snapshots(stream_records(pool_envelopes)).select("netuid", "snapshot_at", "alpha_price_tao", "fetched_at")
    usable = (F.col("alpha_price_tao") > 0) & (F.col("snapshot_at") <= F.col("fetched_at") + F.expr("INTERVAL 1 DAY"))
    return staged.where(usable).groupBy("netuid").applyInPandasWithState(
        _onsets, ONSET_SCHEMA, _STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


def run(spark: SparkSession, source_root: str, table: str, checkpoint: str,
        max_files_per_trigger: int | None = None, table_folders: bool = False) -> DataFrame:
    """Process every landed pool envelope not yet seen, then return all alerts."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch={batch_id}")

    query = (
        price_drop_onsets(envelope_stream(spark, source_root, "pools", max_files_per_trigger, table_folders))
        .writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(ONSET_SCHEMA).parquet(table).drop("batch")
