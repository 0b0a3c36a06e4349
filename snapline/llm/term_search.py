"""Rank documents for many search items by the words that they share, reading each text once.

One Aho-Corasick automaton holds the terms of all items and is sent to every task. Terms stand between
blanks in it, as they do in the prepared texts, so it finds whole terms only. What it finds is how often each
term occurs in a text; from a term, a table leads to the items that have it. Documents need no index.

A term is a run of letters and digits: ``[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+``, A-Z as a-z.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapline.llm.best_scores import BestScores, best_per_query
from snapline.session import new_run_dir

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# Items are handled in blocks of about this much text and this many items, which bounds the automaton.
BLOCK_BYTES = 16 << 20
BLOCK_ITEMS = 4096
_DOCS_AT_ONCE = 256

_FOLDED = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def prepared(text: str) -> str:
    """The text with A-Z lowered, everything between terms blank, and a blank at both ends."""
    return f" {text.encode().translate(_FOLDED).decode()} "


def terms_of(text: str) -> set[str]:
    return set(TERM.findall(prepared(text)))


class ItemTerms:
    """Terms of a block of items, numbered, with the items that have each term."""

    def __init__(self, texts: dict[int, str]):
        self.items = np.array(sorted(texts), np.int64)
        number: dict[str, int] = {}
        pairs = [(number.setdefault(t, len(number)), i) for i, item in enumerate(self.items) for t in terms_of(texts[item])]
        self.terms = list(number)
        term, item = np.array(pairs, np.int64).reshape(-1, 2).T
        order = np.argsort(term, kind="stable")
        self.item_of = item[order]
        self.first = np.searchsorted(term[order], np.arange(len(self.terms) + 1))


def guarded_automaton(terms: list[str]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for i, term in enumerate(terms):
        automaton.add_word(f" {term} ", i)
    automaton.make_automaton()
    return automaton


def _term_counts(docs: DataFrame, terms: list[str]) -> DataFrame:
    """``doc_id, n_terms, terms, counts`` of every document that has a term, whole texts read."""
    sent = docs.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = guarded_automaton(sent.value) if sent.value else None
        for batch in batches:
            sizes, found, counts = [], [], []
            for value in batch["text"]:
                text = prepared(value.as_py() or "")
                blank = np.frombuffer(text.encode(), np.uint8) == 32
                sizes.append(int(np.count_nonzero(blank[:-1] & ~blank[1:])))
                seen = Counter(i for _, i in automaton.iter(text)) if automaton else {}
                found.append(np.fromiter(seen.keys(), np.int32, len(seen)))
                counts.append(np.fromiter(seen.values(), np.int32, len(seen)))
            columns = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_terms", "terms", "counts"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, n_terms long, terms array<int>, counts array<int>").filter("n_terms > 0")


def term_weights(df: np.ndarray, n_docs: int) -> np.ndarray:
    """Rare terms weigh more: ``floor(1000 * ln((2N + 2) / (2df + 1)))``."""
    return np.floor(1000 * np.log((2.0 * n_docs + 2) / (2 * df + 1))).astype(np.int64)


def _best_of_block(counted: DataFrame, block: ItemTerms, weights: np.ndarray, n_docs: int, all_terms: int, k: int) -> DataFrame:
    """Each task's ``k`` best documents for every item: ``item_id, doc_id, score``."""
    items, item_of, first = block.items, block.item_of, block.first

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestScores(len(items), k)
        for batch in batches:
            for lo in range(0, len(batch), _DOCS_AT_ONCE):
                part = batch.slice(lo, _DOCS_AT_ONCE)
                doc = np.repeat(np.arange(len(part)), part["terms"].value_lengths().to_numpy())
                # Lengths are Python integers before the division: their product may need more than 64 bits.
                length = np.array([50 + 50 * n * n_docs // all_terms for n in part["n_terms"].to_pylist()], np.int64)
                term, tf = (part[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
                value = weights[term] * (1_000_000_000 * tf // (1000 * tf + 20 * length[doc]))
                size = first[term + 1] - first[term]
                begin = np.cumsum(size) - size
                item = item_of[np.repeat(first[term] - begin, size) + np.arange(size.sum())]
                scores = np.zeros((len(part), len(items)), np.int64)
                np.add.at(scores.reshape(-1), np.repeat(doc * len(items), size) + item, np.repeat(value, size))
                row, item = np.nonzero(scores >= np.maximum(best.least(), 1))
                best.add(item, scores[row, item], part["doc_id"].to_numpy()[row])
        item, score, doc = best.rows()
        yield pa.RecordBatch.from_arrays([pa.array(items[item]), pa.array(doc), pa.array(score)], ["item_id", "doc_id", "score"])

    return counted.mapInArrow(run, "item_id long, doc_id long, score long")


def _blocks(items: DataFrame) -> Iterator[ItemTerms]:
    """Items in blocks of bounded size, dealt by a hash; rows that share an id are one item."""
    items = items.select(F.col("item_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).dropna()
    size, n = items.agg(F.sum(F.length("text")), F.count(F.lit(1))).first()
    blocks = max(1, -(-(size or 0) // BLOCK_BYTES), -(-n // BLOCK_ITEMS))
    for block in range(blocks):
        texts: dict[int, str] = {}
        for item, text in items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toLocalIterator():
            texts[item] = f"{texts[item]} {text}" if item in texts else text
        yield ItemTerms(texts)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """Each item's ``k`` best documents: ``item_id, rank, doc_id, score``, highest first, then smaller ``doc_id``.

    A document's score sums, over an item's distinct terms, the term's weight times a share that grows with its
    occurrences and falls with the document's length. Only scores above 0 count. Null texts have no terms; items
    without terms, without an id, or whose terms no document has give no rows, and neither do empty tables. Rows of
    ``items`` with the same id are one item with all their terms. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder, results = new_run_dir(spark, "term-search"), []
    for number, block in enumerate(_blocks(items)):
        # Counts are kept for the length of the search: weights need all documents before any can be scored.
        path = f"{folder}/counts-{number}"
        _term_counts(docs, block.terms).write.parquet(path)
        counted = spark.read.parquet(path)
        n_docs, all_terms = counted.agg(F.count(F.lit(1)), F.sum("n_terms")).first()
        df = np.zeros(len(block.terms), np.int64)
        for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1))).toLocalIterator():
            df[term] = n
        matched = counted.filter(F.size("terms") > 0)
        results.append(_best_of_block(matched, block, term_weights(df, n_docs), n_docs, all_terms or 1, k))
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return best_per_query(found, ["item_id"], "score", "doc_id", k).select("item_id", "rank", "doc_id", "score")
