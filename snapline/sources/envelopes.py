"""Bronze envelopes: reading, exploding into records, and appending.

An envelope is one API fetch of one dataset: ``fetched_at``, ``endpoint``,
``run_id``, ``row_count`` and ``data``, the raw records. Envelopes are read
with a declared schema (never inferred) and each record stays raw JSON text
until staging types it.

Bronze can be held as a table of envelopes (Parquet, one row per envelope,
``data`` an array of JSON texts) or as the landing layout of JSON files under
``<root>/<dataset>/dt=YYYY-MM-DD/``; both read into the same DataFrame shape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.functions.parse import as_timestamp
from snapline.session import keep_last_of_repeated_keys

# Envelope columns as landed; ``dt`` is the UTC fetch date (the landing folder).
ENVELOPE_SCHEMA = (
    "fetched_at STRING, endpoint STRING, run_id STRING, row_count BIGINT, "
    "data ARRAY<STRING>, dt STRING"
)
# The JSON files carry no ``dt`` field; it comes from the ``dt=`` folder. Records
# are read as VARIANT so each keeps its JSON form (a string record stays quoted).
JSON_ENVELOPE_SCHEMA = (
    "fetched_at STRING, endpoint STRING, run_id STRING, row_count BIGINT, data ARRAY<VARIANT>"
)

# Dataset name -> envelope table name.
ENVELOPE_TABLES = {
    "pools": "pool_envelopes",
    "tao_flow": "flow_envelopes",
    "subnets": "subnet_envelopes",
}
DATASETS = tuple(ENVELOPE_TABLES)


def table_path(root: str, table: str) -> str:
    """Path of a Parquet table ``<root>/<table>.parquet``."""
    return f"{root.rstrip('/')}/{table}.parquet"


def read_envelopes(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    """Envelope table of one dataset, read with the declared schema."""
    envelopes = spark.read.schema(ENVELOPE_SCHEMA).parquet(table_path(root, ENVELOPE_TABLES[dataset]))
    return spread_small_scan(envelopes)


def spread_small_scan(df: DataFrame) -> DataFrame:
    """Spread rows over all cores when the scan yields fewer tasks than cores.

    Parsing records is the costly step; a table stored as a few unsplittable
    files would otherwise be parsed by a few tasks. A large landing already
    yields many splits and is left as it is, so no shuffle is added there.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_bronze_json(spark: SparkSession, dataset_dir: str, multiline: bool = False) -> DataFrame:
    """Landed JSON envelopes of one dataset directory (``.../<dataset>``).

    The directory itself is read, so ``dt`` comes from partition discovery.
    Records come back as compact JSON text. A malformed envelope fails the
    read instead of silently turning into an all-NULL row.
    """
    keep_last_of_repeated_keys(spark)
    raw = (
        spark.read.schema(JSON_ENVELOPE_SCHEMA + ", dt STRING")
        .option("mode", "FAILFAST")
        .option("multiLine", multiline)
        .json(dataset_dir)
    )
    return raw.select(
        "fetched_at", "endpoint", "run_id", "row_count",
        F.transform("data", lambda x: F.to_json(x)).alias("data"),
        "dt",
    )


def fetched_at_ts(fetched_at: Column | str = "fetched_at") -> Column:
    """Envelope fetch time as TIMESTAMP_NTZ (its UTC offset dropped)."""
    col = F.col(fetched_at) if isinstance(fetched_at, str) else fetched_at
    return as_timestamp(col)


def explode_records(envelopes: DataFrame, dataset: str | None = None) -> DataFrame:
    """One row per element of ``data``; empty or NULL arrays give no rows.

    Columns: [dataset,] fetched_at (timestamp_ntz), run_id, dt, pos (0-based), rec.
    Envelopes landed twice give their records twice.
    """
    cols = [] if dataset is None else [F.lit(dataset).alias("dataset")]
    # The fetch time is typed once per envelope, before the records fan out.
    typed = envelopes.select(*cols, fetched_at_ts().alias("fetched_at"), "run_id", "dt", "data")
    return typed.select(
        *[c for c in typed.columns if c != "data"], F.posexplode("data").alias("pos", "rec")
    )


def records_of(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    """Exploded raw records of one dataset's envelope table."""
    return explode_records(read_envelopes(spark, root, dataset), dataset)


def envelope_json_line() -> Column:
    """One envelope as a single-line JSON object with its records embedded unchanged."""
    head = F.to_json(F.struct("fetched_at", "endpoint", "run_id", "row_count"))
    records = F.concat(
        F.lit("["), F.array_join(F.coalesce(F.col("data"), F.array()), ","), F.lit("]")
    )
    # Reopen the metadata object to add the raw ``data`` array.
    return F.concat(head.substr(F.lit(1), F.length(head) - F.lit(1)), F.lit(',"data":'), records, F.lit("}"))


def append_bronze(envelopes: DataFrame, bronze_root: str, dataset: str) -> str:
    """Append envelopes as JSON files under ``<bronze_root>/<dataset>/dt=.../``.

    Appending never touches earlier files; Spark names new files uniquely, so a
    rerun lands again rather than editing what is there. Returns the dataset dir.
    """
    target = f"{bronze_root.rstrip('/')}/{dataset}"
    (
        envelopes.select(envelope_json_line().alias("value"), "dt")
        .write.mode("append")
        .partitionBy("dt")
        .text(target)
    )
    return target
