"""Envelope tables read as streams of newly landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.sources.envelopes import ENVELOPE_SCHEMA, ENVELOPE_TABLES, fetched_at_ts, table_path
from snapline.sources.files import is_folder


def envelope_stream(
    spark: SparkSession,
    root: str,
    dataset: str,
    max_files_per_trigger: int | None = None,
    table_folders: bool = False,
) -> DataFrame:
    """Stream of envelope rows of one dataset, file by file in landing order.

    ``root`` holds the envelope tables: as ``<table>.parquet``, each a single file or a folder of
    files, or with ``table_folders`` as folders ``<table>/`` that new files land in.
    """
    reader = spark.readStream.schema(ENVELOPE_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    table = ENVELOPE_TABLES[dataset]
    if table_folders:
        return reader.parquet(f"{root.rstrip('/')}/{table}")
    if is_folder(spark, table_path(root, table)):
        return reader.parquet(table_path(root, table))
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(root.rstrip("/"))


def stream_records(envelopes: DataFrame, dataset: str | None = None) -> DataFrame:
    """Exploded records of a stream of envelopes (no aggregation, so any output mode)."""
    cols = [] if dataset is None else [F.lit(dataset).alias("dataset")]
    return envelopes.select(
        *cols, fetched_at_ts().alias("fetched_at"), "run_id", "dt",
        F.posexplode("data").alias("pos", "rec"),
    )
