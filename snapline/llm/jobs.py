"""Jobs over a folder of tables, each a function of the session and the folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.llm import (
    chat_snapshots,
    exact_duplicates,
    fingerprints,
    hard_negatives,
    language_filters,
    packing,
    piece_encoding,
    quality_resampling,
    repeated_passages,
    shingle_links,
    term_search,
    text_likelihood,
    toxicity,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _fold(folds: int) -> Column:
    """Fold of a document for held-out checks."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of equal texts; the newest copy stays."""
    return exact_duplicates.mark_duplicates(_table(spark, folder, "documents"), keep="largest")


def piece_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Size and digests of every document's SentencePiece ids and of the text they decode to."""
    return piece_encoding.encoding_digests(piece_encoding.encode_documents(_table(spark, folder, "documents")))


def quality_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its importance weight and whether resampling keeps it."""
    good = _table(spark, folder, "labels").filter("quality = 1")
    return quality_resampling.quality_choice(_table(spark, folder, "documents"), good)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out of training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = _fold(4) == 2
    model = toxicity.fit_toxicity(docs, _table(spark, folder, "labels").filter(~held_out))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def chat_training_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Rendered text of every logged conversation that no longer one continues."""
    return chat_snapshots.render_conversations(_table(spark, folder, "conversations"))


def edited_document_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness."""
    return fingerprints.documents_with_edits(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens, packed into training sequences."""
    return packing.pack_documents(_table(spark, folder, "documents"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its component of near duplicates."""
    return shingle_links.near_duplicates(_table(spark, folder, "documents"))


def repeated_passage_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Long passages that a document shares with an earlier one."""
    return repeated_passages.repeated_passages(_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; a fifth of the documents is held out of training."""
    docs = _table(spark, folder, "documents")
    held_out = _fold(5) == 1
    scored = text_likelihood.score_texts(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a third of the documents is held out of training."""
    docs = _table(spark, folder, "documents")
    held_out = _fold(3) == 1
    filters = language_filters.fit_languages(docs.filter(~held_out))
    found = language_filters.predict_languages(docs, filters)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def hard_negative_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every 50th vector and its nearest neighbours; every seventh label is made wrong on purpose."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = _table(spark, folder, "embeddings").withColumn("label", moved)
    return hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 50 == 0)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item, to find leaked benchmark texts."""
    return term_search.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
