"""Tell the language of texts by which languages' n-grams they are made of.

One Bloom filter per language holds the n-grams that are usual in it. The filters are
sliced by bit: a slot is a bitmask with one bit for each language, so that one look-up
returns all languages that have an n-gram. A text's language is the one whose bit is set for
most of its n-grams, after taking off what a filter that full answers by mistake.

N-grams are runs of ``GRAM`` bytes of the lower-cased text with blanks around it; ASCII other than
letters counts as blank, and blanks in a row as one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapline.llm.word_hashes import mixed, text_runs
from snapline.session import cut_lineage

GRAM = 5
SLOT_BITS = 20  # an n-gram's three slots are three parts of its 64-bit hash
PROBES = 3
# Texts learnt from per language, chosen by a hash of their id; a text is always read whole.
SAMPLE_TEXTS = 4000
# An n-gram counts as usual from this share of a language's n-grams on, so no filter gets more than 1 / LEAST_SHARE.
LEAST_SHARE = 1e-5
# N-grams that are this much more frequent in another language are foreign words or quotations.
FOREIGN = 20.0
BROADCAST_LANGUAGES = 10_000
UNKNOWN = "und"

_HAS_LETTER = r"\p{L}"


def _folded(text: Column) -> Column:
    """Lower-cased text between blanks; a text without a letter, or null, becomes null."""
    return F.when(text.rlike(_HAS_LETTER), F.concat(F.lit(" "), F.lower(text), F.lit(" ")))


def gram_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams of folded texts, and where each text's n-grams begin (with the end)."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:][: len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    letter = (data >= 128) | ((data >= 97) & (data <= 122))
    used = letter.copy()
    used[1:] |= letter[:-1]  # the first blank after a letter
    used[offsets[:-1] - offsets[0]] = True  # and the one before the text
    data = np.where(letter, data, 32)[used]
    before = np.concatenate([[0], np.cumsum(used)])
    starts = before[offsets - offsets[0]]
    n = max(len(data) - GRAM + 1, 0)
    grams = np.zeros(n, np.uint64)
    for i in range(GRAM):
        grams = (grams << np.uint64(8)) | data[i : i + n]
    inside = np.ones(n, bool)
    for back in range(1, GRAM):  # n-grams that reach into the next text
        at = starts[1:-1] - back
        inside[at[(at >= 0) & (at < n)]] = False
    kept = np.concatenate([[0], np.cumsum(inside)])
    return mixed(grams[inside] + np.uint64(1)), kept[np.minimum(starts, n)]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts of each batch by language."""
    for batch in batches:
        langs = batch["lang"].dictionary_encode()
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            of_lang = batch["text"].filter(pa.array(langs.indices.to_numpy() == code)).cast(pa.string())
            for _, texts in text_runs(of_lang):
                grams, n = np.unique(gram_hashes(texts)[0], return_counts=True)
                columns = [pa.array([lang] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "gram", "n"])


@dataclass
class LanguageFilters:
    """``slots[i]`` has bit ``l % 64`` of word ``l // 64`` set when language ``l`` has an n-gram in slot ``i``."""

    languages: Sequence[str]
    slots: np.ndarray

    def false_rates(self) -> np.ndarray:
        """For each language, how often its filter answers yes to an n-gram that it doesn't hold."""
        full = [np.mean(self.slots[:, i // 64] >> np.uint64(i % 64) & np.uint64(1)) for i in range(len(self.languages))]
        return np.array(full) ** PROBES


def fit_languages(docs: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> LanguageFilters:
    """Learn from documents (``doc_id, text, lang``); those without a language or letter say nothing.

    About ``sample_texts`` texts of each language are read. The driver receives the slots,
    whose number is fixed, not n-grams or texts.
    """
    known = docs.select("doc_id", F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    known = known.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = cut_lineage(known.groupBy("lang").agg(F.count(F.lit(1)).alias("size")))
    if sizes.count() <= BROADCAST_LANGUAGES:  # one language may have most texts, so texts are only shuffled beyond that
        sizes = F.broadcast(sizes)
    drawn = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) * F.col("size") < F.lit(float(sample_texts << 30))
    sample = known.join(sizes, "lang").filter(drawn).select("lang", _folded(F.col("text")).alias("text")).dropna()
    counts = sample.mapInArrow(_counted, "lang string, gram long, n long").groupBy("gram", "lang").agg(F.sum("n").alias("n"))
    counts = cut_lineage(counts)
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    shares = counts.join(totals, "lang").select("gram", "lang", (F.col("n") / F.col("total")).alias("share"))
    shares = shares.filter(F.col("share") >= LEAST_SHARE)
    most = shares.groupBy("gram").agg(F.max("share").alias("most"))
    usual = shares.join(most, "gram").filter(F.col("share") * FOREIGN >= F.col("most"))
    probes = [F.shiftrightunsigned("gram", i * SLOT_BITS).bitwiseAND((1 << SLOT_BITS) - 1) for i in range(PROBES)]
    marks = usual.select("lang", F.explode(F.array(*probes)).alias("slot"))
    languages = [r.lang for r in totals.orderBy(F.desc("total"), "lang").collect()]
    slots = np.zeros((1 << SLOT_BITS, max(1, -(-len(languages) // 64))), np.uint64)
    for word in range(0, len(languages), 64):
        bit = F.create_map(*[F.lit(x) for i, lang in enumerate(languages[word : word + 64]) for x in (lang, _signed(1 << i))])
        rows = marks.filter(F.col("lang").isin(languages[word : word + 64])).select("slot", bit[F.col("lang")].cast("long").alias("bit"))
        table = rows.groupBy("slot").agg(F.bit_or("bit").alias("mask")).toArrow()
        slots[table["slot"].to_numpy(), word // 64] = table["mask"].to_numpy().view(np.uint64)
    return LanguageFilters(languages, slots)


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def language_hits(texts: pa.Array, slots: np.ndarray, n_languages: int) -> tuple[np.ndarray, np.ndarray]:
    """How many n-grams of each text every language's filter has, and how many there are."""
    grams, first = gram_hashes(texts)
    masks = slots[grams & np.uint64((1 << SLOT_BITS) - 1)]
    for i in range(1, PROBES):
        masks &= slots[grams >> np.uint64(i * SLOT_BITS) & np.uint64((1 << SLOT_BITS) - 1)]
    hits = np.zeros((len(texts), n_languages))
    running = np.zeros(len(grams) + 1, np.int64)
    for i in range(n_languages):
        np.cumsum(masks[:, i // 64] >> np.uint64(i % 64) & np.uint64(1), out=running[1:])
        hits[:, i] = running[first[1:]] - running[first[:-1]]
    return hits, np.diff(first)


def predict_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """One row per document: ``doc_id, lang_pred, score``.

    ``score`` is the share of the text's n-grams that the language has, from 0 to 1. Among languages with
    equal shares the one with more learnt text wins. Null texts, texts without a letter and, where nothing was
    learnt, all texts are ``und`` with score 0. Other columns are ignored; repeated rows give repeated results.
    """
    spark = docs.sparkSession
    languages, rates = list(filters.languages), filters.false_rates()
    slots = spark.sparkContext.broadcast(filters.slots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            folded = batch["text"].cast(pa.string())
            best, score = np.full(len(folded), len(languages)), np.zeros(len(folded))
            rows = np.flatnonzero(folded.is_valid().to_numpy(zero_copy_only=False)) if languages else []
            if len(rows):
                for lo, texts in text_runs(folded.drop_null()):
                    hits, n = language_hits(texts, slots.value, len(languages))
                    true_hits = (hits - rates * n[:, None]) / np.maximum(1 - rates, 1e-9)
                    shares = np.clip(true_hits / np.maximum(n, 1)[:, None], 0, 1)
                    here = rows[lo : lo + len(texts)]
                    best[here], score[here] = shares.argmax(1), shares.max(1)
            names = pa.array([*languages, UNKNOWN], pa.string()).take(pa.array(best))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], names, pa.array(score)], ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col("doc_id").cast("long"), _folded(F.col("text").cast("string")).alias("text"))
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double")
