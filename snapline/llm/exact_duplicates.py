"""Exact duplicates by a content sort, with DataFrame functions only.

Texts are range-partitioned by their first characters and a content hash (Spark
samples the splitters) and sorted within partitions, which puts equal texts
next to each other. A window then compares each text in full with its
neighbour and gives every run of equal texts its size and the row that stays.

A text with very many copies would be one long run in one task. Such texts are
found by counting hashes, which are reduced before they are shuffled. Their rows
carry a salt in the sort key, so that they spread over many partitions, and the
few partial runs of each are merged afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PREFIX_CHARS = 64  # sampled splitters stay small however long the texts are


def mark_duplicates(docs: DataFrame, text: Column | None = None, keep: str = "smallest") -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``text`` is the normalised text to compare (the column ``text`` as it is by
    default); null counts as empty. ``keep`` names the identifier that stays in a
    group: ``smallest`` or ``largest``. Rows that share both text and ``doc_id``
    count one by one and all carry the same marks. A null ``doc_id`` stays only
    where the whole group has none, and then ``keep_id`` is null and ``kept`` true.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    source = F.col("text") if text is None else text
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(source.cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("hash", F.xxhash64("text"))

    # At most 2 * n hashes can hold more than a 2n-th of the rows each: safe to broadcast.
    counts = rows.groupBy("hash").agg(F.count(F.lit(1)).alias("copies"))
    frequent = counts.filter(F.col("copies") > max(docs.count() // (2 * n), 100)).select("hash", F.lit(True).alias("frequent"))
    salt = F.when(F.col("frequent"), F.pmod(F.xxhash64("doc_id"), F.lit(n))).otherwise(F.lit(-1))
    rows = rows.join(F.broadcast(frequent), "hash", "left").withColumn("salt", salt).drop("frequent")

    key = ["prefix", "hash", "salt"]
    placed = rows.withColumn("prefix", F.substring("text", 1, PREFIX_CHARS)).repartitionByRange(n, *key)
    run = Window.partitionBy(*key, "text")
    runs = placed.select(
        "doc_id",
        "salt",
        best("doc_id").over(run).alias("keep_id"),
        F.count(F.lit(1)).over(run).alias("group_size"),
        F.sha2("text", 256).alias("text_sha256"),
    )

    # Partial runs of frequent texts: reduced before the shuffle, one row per frequent text after it.
    merged = (
        rows.filter("salt >= 0")
        .groupBy(F.sha2("text", 256).alias("text_sha256"))
        .agg(best("doc_id").alias("_keep"), F.count(F.lit(1)).alias("_size"))
    )
    marked = runs.join(F.broadcast(merged), "text_sha256", "left")
    keep_id = F.when(F.col("_size").isNull(), F.col("keep_id")).otherwise(F.col("_keep"))
    return marked.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("_size", "group_size").alias("group_size"),
        F.coalesce(F.col("doc_id") == keep_id, keep_id.isNull()).alias("kept"),
        "text_sha256",
    )
