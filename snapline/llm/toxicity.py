"""Toxicity scores from subword embeddings.

A passage is the bag of the 3- to 6-byte runs within its words (a word's ends
count as characters). Their embeddings are averaged and passed to a linear
softmax; embeddings and softmax are trained together in numpy. Misspelt or
inflected insults that were never seen still share most of their runs with known ones.

One insult in a long text would vanish in an average over the whole text. So the
model scores short overlapping passages, and a text counts as toxic as its worst
passage. Labels are given per text; training therefore starts from all
passages and then goes on with the worst one of each text.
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

BUCKETS = 1 << 18
SIZES = (3, 4, 5, 6)
WINDOW, STEP = 96, 48  # bytes
LEAST = 150  # passages with fewer subwords are averaged as if the rest were neutral
SAMPLE_ROWS = 4_000  # labelled texts to learn from, at most, half of them toxic
DIM = 8
SHARE = 0.3  # weight of toxic texts in training, about their share of a corpus


def _folded() -> np.ndarray:
    """Byte values with A-Z as a-z and all ASCII signs and blanks as one separator, 0."""
    table = np.arange(256, dtype=np.uint32)
    table[65:91] = table[97:123]
    for lo, hi in ((0, 48), (58, 65), (91, 97), (123, 128)):
        table[lo:hi] = 0
    return table


class Passages:
    """Subword buckets of a run of texts by byte position, and the texts' windows.

    A word that repeats the one before it adds nothing.
    """

    def __init__(self, texts: pa.Array, hasher: WordHasher):
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:][: len(texts) + 1].astype(np.int64)
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        at = offsets - offsets[0]
        # A separator before every text keeps runs from crossing into the next one.
        self.first = at[:-1] + np.arange(len(texts))
        size = np.diff(at) + 1
        padded = np.zeros(int(size.sum()) + 1, np.uint32)
        keep = np.ones(len(padded), bool)
        keep[self.first], keep[-1] = False, False
        words = hasher.words(texts)
        of = words.text_of_each()
        again = np.flatnonzero((words.hashes[1:] == words.hashes[:-1]) & (of[1:] == of[:-1])) + 1
        marks = np.zeros(len(data) + 1, np.int8)
        marks[at[of[again]] + words.starts[again]] += 1
        marks[at[of[again]] + words.ends[again]] -= 1
        padded[keep] = np.where(np.cumsum(marks[:-1], dtype=np.int8) > 0, 0, _folded()[data])
        self.codes, self.size = padded, size
        count = np.maximum(1, -(-(size - WINDOW) // STEP) + 1)
        self.owner = np.repeat(np.arange(len(texts)), count)
        place = np.arange(len(self.owner)) - np.repeat(np.cumsum(count) - count, count)
        self.lo = self.first[self.owner] + place * STEP
        self.hi = np.minimum(self.lo + WINDOW, self.first[self.owner] + size[self.owner])

    def runs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each run length: where runs begin, and their buckets."""
        for k, (value, clear) in enumerate(running_codes(self.codes)):
            if k + 2 in SIZES:
                at = np.flatnonzero(clear)
                yield at, bucket_of(value[at], k + 1)


def running_codes(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 2, 3, ... codes along the last axis: their hashes, and whether they lie within one word."""
    inner, value, clear = codes != 0, codes, np.ones(codes.shape, bool)
    for k in range(1, max(SIZES)):
        n = codes.shape[-1] - k
        value = value[..., :n] * np.uint32(0x01000193) ^ codes[..., k:]
        clear = clear[..., :n] & inner[..., k - 1 : k - 1 + n] if k > 1 else clear[..., :n]
        yield value, clear


def bucket_of(value: np.ndarray, k: int) -> np.ndarray:
    return ((value * np.uint32(0x9E3779B1) + np.uint32(k)) >> np.uint32(14)).astype(np.int32)


@dataclass
class ToxicityModel:
    """A trained model; for two classes it comes down to one number per subword."""

    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def passage_logits(self, passages: Passages, subwords: np.ndarray | None = None) -> np.ndarray:
        subwords = self.subword_scores() if subwords is None else subwords
        total, number = np.zeros(len(passages.codes) + 1), np.zeros(len(passages.codes) + 1)
        for at, buckets in passages.runs():
            total[at + 1] += subwords[buckets]
            number[at + 1] += 1
        total, number = np.cumsum(total), np.cumsum(number)
        mean = (total[passages.hi] - total[passages.lo]) / np.maximum(number[passages.hi] - number[passages.lo], LEAST)
        return mean + self.bias[1] - self.bias[0]

    def subword_scores(self) -> np.ndarray:
        return self.embeddings @ (self.weights[:, 1] - self.weights[:, 0])

    def score(self, text: Column) -> Column:
        """Probability from 0 to 1 that a text is toxic; null counts as empty."""
        subwords, bias = self.subword_scores().astype(np.float32), self.bias
        scorer = ToxicityModel(np.zeros((0, 0)), np.zeros((0, 0)), bias)

        @F.pandas_udf("double")
        def worst(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            hasher = WordHasher()
            for series in batches:
                out = np.zeros(len(series))
                for lo, texts in text_runs(whole_texts(pa.array(series, pa.string(), from_pandas=True))):
                    passages = Passages(texts, hasher)
                    logits = scorer.passage_logits(passages, subwords)
                    begins = np.searchsorted(passages.owner, np.arange(len(texts)))
                    out[lo : lo + len(texts)] = np.maximum.reduceat(logits, begins)
                yield pd.Series(1 / (1 + np.exp(-np.clip(out, -30, 30))))

        return worst(text)


class TrainingPassages:
    """Passages of whole texts; only their characters are held, subwords are made for one batch at a time."""

    def __init__(self, texts: pa.Array):
        hasher = WordHasher()
        starts, self.runs = zip(*[(lo, Passages(run, hasher)) for lo, run in text_runs(texts)])
        shift = np.cumsum([0] + [len(run.codes) for run in self.runs])
        self.codes = np.concatenate([run.codes for run in self.runs] + [np.zeros(max(SIZES), np.uint32)])
        for run, at in zip(self.runs, shift):
            run.codes = self.codes[at : at + len(run.codes)]
        self.owner = np.concatenate([run.owner + lo for run, lo in zip(self.runs, starts)])
        self.lo = np.concatenate([run.lo + at for run, at in zip(self.runs, shift)])
        self.length = np.concatenate([run.hi - run.lo for run in self.runs])

    def subwords(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Buckets of the chosen passages' subwords, and for each the passage's place in ``chosen``."""
        codes = self.codes[np.minimum(self.lo[chosen, None] + np.arange(WINDOW + max(SIZES) - 1), len(self.codes) - 1)]
        begins = np.arange(WINDOW) < self.length[chosen, None]
        rows, buckets = [], []
        for k, (value, clear) in enumerate(running_codes(codes)):
            if k + 2 in SIZES:
                row, at = np.nonzero(clear[:, :WINDOW] & begins)
                rows.append(row)
                buckets.append(bucket_of(value[row, at], k + 1))
        return np.concatenate(rows), np.concatenate(buckets)


def train(texts: list[str], toxic: np.ndarray, epochs: int = 10, rate: float = 0.3, seed: int = 5) -> ToxicityModel:
    """Fit embeddings and softmax on labelled texts by gradient descent with per-value step sizes.

    Without toxic texts there is nothing to find, and the model gives every text a score near 0.
    """
    rng = np.random.default_rng(seed)
    # Subwords never seen in training keep a zero embedding and say nothing.
    model = ToxicityModel(np.zeros((BUCKETS, DIM), np.float32), rng.normal(0, 0.3, (DIM, 2)), np.zeros(2))
    if not np.any(toxic):
        model.bias[0] = 30
        return model
    passages = TrainingPassages(pa.array(texts, pa.string()))
    label = toxic[passages.owner].astype(np.int64)
    firsts = np.searchsorted(passages.owner, np.arange(len(texts)))
    squares = [np.full(BUCKETS, 1e-8, np.float32) for _ in range(DIM)]
    squares_w, squares_b = np.full((DIM, 2), 1e-8), np.full(2, 1e-8)
    for epoch in range(epochs):
        if epoch < 2:
            use = np.flatnonzero(rng.random(len(label)) < 0.2)
        else:  # a text's worst passage speaks for it, in both classes
            scores = model.subword_scores()
            logits = np.concatenate([model.passage_logits(run, scores) for run in passages.runs])
            use = np.flatnonzero(logits >= np.maximum.reduceat(logits, firsts)[passages.owner])
        weight = np.where(label == 1, SHARE / max(label[use].sum(), 1), (1 - SHARE) / max((1 - label[use]).sum(), 1)) * len(use)
        rng.shuffle(use)
        for part in np.array_split(use, max(1, len(use) // 512)):
            row, index = passages.subwords(part)
            size = np.bincount(row, minlength=len(part))
            number = np.maximum(size, LEAST)[:, None]
            mean = np.stack([np.bincount(row, model.embeddings[index, d], len(part)) for d in range(DIM)], axis=1) / number
            logits = mean @ model.weights + model.bias
            p = np.exp(logits - logits.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            p[np.arange(len(part)), label[part]] -= 1
            p *= (weight[part] * (size > 0) / max(len(part), 1))[:, None]
            down = p @ model.weights.T / number
            grad_w, grad_b = mean.T @ p, p.sum(0)
            squares_w += grad_w**2
            squares_b += grad_b**2
            model.weights -= rate * grad_w / np.sqrt(squares_w)
            model.bias -= rate * grad_b / np.sqrt(squares_b)
            for d in range(DIM):
                g = np.bincount(index, down[row, d], minlength=BUCKETS).astype(np.float32)
                squares[d] += g * g
                model.embeddings[:, d] -= rate * g / np.sqrt(squares[d])
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Train on at most ``sample_rows`` labelled texts, as many toxic as clean ones where there are enough.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows with a null are not used.
    The sample is taken in the order of a hash. Its texts are learnt whole and are what the driver holds.
    """
    labels = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).dropna()
    order = (F.xxhash64("doc_id"), "doc_id")
    halves = [labels.filter(F.col("toxic") == v).orderBy(*order).limit(sample_rows // 2) for v in (0, 1)]
    chosen = F.broadcast(halves[0].unionByName(halves[1]))
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    rows = docs.select("doc_id", text).join(chosen, "doc_id").toPandas().sort_values(["doc_id", "text"])
    return train(rows["text"].tolist(), rows["toxic"].to_numpy())


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """One row per document: ``doc_id``, ``score`` and ``predicted`` (1 from ``threshold`` on)."""
    scored = docs.select(F.col("doc_id").cast("long"), model.score(F.col("text").cast("string")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
