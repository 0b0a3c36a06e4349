"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept, and the folder of
input tables. Its result is written as Parquet and read again by the next
stage, so a lost executor never costs more than one stage. All stages but the last return
the columns of ``documents``.

Empty tables pass through every stage. Stages that compare documents number the rows
themselves, so rows without ``doc_id`` and rows that share one are documents of their own.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.llm import exact_duplicates, packing, quality_resampling, repeated_passages, shingle_links
from snapline.session import DROP_SHUFFLES, new_run_dir, setting


_FILE_ROWS = 1 << 40  # more rows than one file has
# Texts go to Python in batches of about this many bytes. Ten thousand rows at a time, as by default,
# are tens of megabytes several times over in every task.
BATCH_BYTES = 4 << 20
_BATCH_SIZE = "spark.sql.execution.arrow.maxBytesPerBatch"

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _in_small_batches(stage: Stage) -> Stage:
    """The stage with small batches, also when it is used without :func:`run`.

    The setting stays for the rest of the session, as the stage's result is computed later.
    """

    @wraps(stage)
    def started(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        spark.conf.set(_BATCH_SIZE, str(BATCH_BYTES))
        return stage(spark, docs, folder)

    return started


def _numbered(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``row``: a number for each row, its text, and all its columns.

    The number is made of the row's file and its place there, so every scan gives the same one. Operators see
    no other columns, whatever names ``docs`` has.
    """
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at"))
    placed = docs.select(F.struct(*docs.columns).alias("row"), place.alias("place"))
    files = sorted(r[0] for r in placed.select("place.file").distinct().collect())
    numbers = docs.sparkSession.createDataFrame(list(enumerate(files)), "number long, file string")
    numbered = placed.join(F.broadcast(numbers), F.col("place.file") == F.col("file"))
    return numbered.select((F.col("number") * _FILE_ROWS + F.col("place.at")).alias("doc_id"), F.col("row.text").alias("text"), "row")


def _only(numbered: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows whose number is among ``ids``, with their own columns."""
    return numbered.join(ids.select("doc_id"), "doc_id", "left_semi").select("row.*")


@_in_small_batches
def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that importance resampling does not draw."""
    good = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").filter("quality = 1")
    rows = _numbered(docs)
    return _only(rows, quality_resampling.resample(rows, quality_resampling.fit_importance(docs, good)).filter("kept"))


@_in_small_batches
def drop_equal_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first of equal texts."""
    rows = _numbered(docs)
    return _only(rows, exact_duplicates.mark_duplicates(rows).filter("kept"))


@_in_small_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each component of near duplicates."""
    rows = _numbered(docs)
    return _only(rows, shingle_links.near_duplicates(rows).filter("doc_id = component_id"))


@_in_small_batches
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave long passages that documents share in the first of them only."""
    rows = _numbered(docs)
    left = repeated_passages.without_passages(rows, repeated_passages.repeated_passages(rows))
    renewed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        same = F.col("text").eqNullSafe(F.col("row.text"))
        renewed["n_chars"] = F.when(same, F.col("row.n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType)
    return left.select(*[renewed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


@_in_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize what is left and pack it into training sequences."""
    return packing.pack_documents(docs, with_ids=True)


STAGES = [
    ("quality", keep_good_texts),
    ("exact duplicates", drop_equal_texts),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    target = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    with setting(spark, _BATCH_SIZE, str(BATCH_BYTES)):
        for number, (_, stage) in enumerate(STAGES):
            path = f"{target}/stage-{number}"
            kept = stage(spark, docs, folder)
            with setting(spark, DROP_SHUFFLES, "true"):
                kept.select("*").write.parquet(path)
            docs = spark.read.parquet(path)
    return docs
