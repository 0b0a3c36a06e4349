"""Choose documents that read like a target set, by importance resampling.

Two generative models over hashed n-grams are estimated: one from texts known to
be good, one from all raw texts. The log ratio of their probabilities is a text's
importance weight. Adding Gumbel noise to the log weights and taking the top k
samples k documents without replacement in proportion to their weights; k is the
number of documents that the target can explain (``DOUBT``). Ordinary documents have log weights
far above those of boilerplate, tables, shouting or repetition, so the noise
only decides between documents that are equally doubtful.

A long text's log weight is scaled to a fixed number of n-grams. Otherwise a small
difference between the samples, such as a little more of one language, would add up
over a long text and outweigh real faults of a short one.

N-grams are runs of four bytes, in letter case, and for each word whether it
repeats the one before it or the one before that.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapline.llm.word_hashes import WordHasher, text_runs, whole_texts
from snapline.session import cut_lineage

BUCKETS = 1 << 16
GRAM = 4
TARGET_ROWS = 20_000  # good documents that the target model is estimated from, at most
LENGTH = 100  # longer texts weigh as if they had so many n-grams, so that length alone decides nothing
DOUBT = -20.0  # a text whose log weight is below this is hardly from the target
RANKED = 100_000  # values that are sorted in one place, at most
PRIOR = 5.0  # count that both models start from in each bucket
_REPEAT = BUCKETS  # four more buckets: what a word repeats
_MIX = np.uint32(0x9E3779B1)


def ngram_buckets(texts: pa.Array, hasher: WordHasher) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of a run of texts, and the text that each belongs to."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:][: len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]].astype(np.uint32)
    at = offsets - offsets[0]
    owner = np.repeat(np.arange(len(texts)), np.diff(at))
    n = max(len(data) - GRAM + 1, 0)
    gram = np.zeros(n, np.uint32)
    for i in range(GRAM):
        gram |= data[i : i + n] << np.uint32(8 * i)
    whole = owner[:n] == owner[len(data) - n :]
    buckets = ((gram * _MIX) >> np.uint32(16))[whole].astype(np.int64)

    words = hasher.words(texts)
    of = words.text_of_each()
    kind = np.zeros(len(of), np.int64)
    for back in (1, 2):
        same = (words.hashes[back:] == words.hashes[:-back]) & (of[back:] == of[:-back])
        kind[back:] += back * same
    return np.concatenate([buckets, _REPEAT + kind]), np.concatenate([owner[:n][whole], of])


def ngram_counts(docs: DataFrame) -> np.ndarray:
    """Counts of every bucket over all texts: reduced in tasks, then by Spark to one row per bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, counts = WordHasher(fold_case=False), np.zeros(BUCKETS + 4, np.int64)
        for batch in batches:
            for _, texts in text_runs(whole_texts(batch["text"])):
                counts += np.bincount(ngram_buckets(texts, hasher)[0], minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    rows = docs.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect()
    counts = np.zeros(BUCKETS + 4)
    for bucket, n in rows:
        counts[bucket] = n
    return counts


@dataclass
class ImportanceModel:
    """Log ratio of target to raw probability for each bucket."""

    ratios: np.ndarray

    def log_weight(self, text: Column) -> Column:
        """Log importance weight of a text; null and empty texts have 0."""
        ratios = self.ratios.astype(np.float32)

        @F.pandas_udf("double")
        def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            hasher = WordHasher(fold_case=False)
            for series in batches:
                out = np.zeros(len(series))
                for lo, texts in text_runs(whole_texts(pa.array(series, pa.string(), from_pandas=True))):
                    buckets, owner = ngram_buckets(texts, hasher)
                    size = np.bincount(owner, minlength=len(texts))
                    out[lo : lo + len(texts)] = np.bincount(owner, ratios[buckets], len(texts)) * LENGTH / np.maximum(size, LENGTH)
                yield pd.Series(out)

        return weigh(text)


def fit_importance(docs: DataFrame, good_ids: DataFrame, target_rows: int = TARGET_ROWS) -> ImportanceModel:
    """Estimate both models: the raw one from all ``docs``, the target from good ones.

    ``good_ids`` lists documents known to be good (``doc_id``). At most
    ``target_rows`` of them, taken in the order of a hash, make the target model.
    Without good documents all weights are 1.
    """
    chosen = good_ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(target_rows)
    target = ngram_counts(docs.join(F.broadcast(chosen), "doc_id", "left_semi"))
    raw = ngram_counts(docs)
    if not target.any():
        return ImportanceModel(np.zeros(len(raw)))
    # Counts that the raw shares lead to expect; rare n-grams, seen or not, then say little.
    expected = raw / raw.sum() * target.sum()
    return ImportanceModel(np.log((target + PRIOR) / (expected + PRIOR)))


def gumbel(key: Column, seed: int = 42) -> Column:
    """Gumbel noise that depends on ``key`` alone, so a repeated task draws it again."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(-F.log(uniform))


def kth_largest(values: DataFrame, k: int, ranked: int = RANKED) -> float:
    """The exact ``k``-th largest value (from 1) of a table with one column.

    Quantiles bracket the value, and counts tell its rank inside the bracket, until few
    values are left. ``values`` is read several times and has to stay the same.
    """
    x = F.col(values.columns[0])
    while True:
        n, grid = values.agg(F.count(x), F.percentile_approx(x, [i / 1000 for i in range(1001)], 10_000)).first()
        if n <= ranked:
            return float(np.sort(values.toArrow()[0].to_numpy())[-k])
        place = int((1 - k / n) * 1000)
        low, high = grid[max(place - 1, 0)], grid[min(place + 2, 1000)]
        above, from_high, above_low, from_low = values.agg(*map(F.count_if, (x > high, x >= high, x > low, x >= low))).first()
        if k <= above:
            values = values.filter(x > high)
        elif k <= from_high:
            return high
        elif k <= above_low:
            values, k = values.filter((x > low) & (x < high)), k - from_high
        elif k <= from_low:
            return low
        else:
            values, k = values.filter(x < low), k - from_low


def resample(docs: DataFrame, model: ImportanceModel) -> DataFrame:
    """Weigh all documents and draw: ``doc_id, log_weight, drawn, kept``.

    Each text is scored once and not carried along. The threshold is exactly the k-th largest drawn value; rows that
    tie with it are kept.
    """
    weighed = docs.select("doc_id", model.log_weight(F.col("text")).alias("log_weight"))
    weighed = cut_lineage(weighed.withColumn("drawn", F.col("log_weight") + gumbel(F.col("doc_id"))))
    k = weighed.filter(F.col("log_weight") >= DOUBT).count()
    kept = F.col("drawn") >= F.lit(kth_largest(weighed.select("drawn"), k)) if k else F.lit(False)
    return weighed.withColumn("kept", kept)


def quality_choice(docs: DataFrame, good_ids: DataFrame, target_rows: int = TARGET_ROWS) -> DataFrame:
    """One row per document: ``doc_id, log_weight, drawn, kept``.

    Null texts count as empty (log weight 0, kept like any ordinary text);
    repeated rows give repeated results; other columns are ignored; an empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return resample(docs, fit_importance(docs, good_ids, target_rows))
