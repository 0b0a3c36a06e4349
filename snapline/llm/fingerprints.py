"""Document fingerprints that add up: a homomorphic hash of a text's lines.

A text is cut into short lines. Each line hashes to a wide vector of +1 and -1,
and the fingerprint is the sum of these vectors modulo 2**32, more than a text can have lines. So

* the order of lines does not matter, and equal texts have equal fingerprints;
* adding or deleting a line adds or subtracts one vector, without the rest of
  the text (``add_lines``, ``remove_lines``);
* the squared distance of two fingerprints estimates how many lines only one
  of the texts has, which gives a likeness from 0 to 1.

``documents_with_edits`` compares each document with an edited copy of itself
and with its neighbour. It runs on one shuffle: documents are dealt into slices
of the ``doc_id`` order, and each slice also receives its neighbour's border row.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTH = 256  # components, one bit of SHA-256 each
LINE_CHARS = 64  # a longer line is cut from its start

_LINES = re.compile(r"[^\n.!?]{1,%d}[\n.!?]*|[\n.!?]+" % LINE_CHARS)


def lines_of(text: str) -> list[str]:
    """Cut a text at line breaks and sentence ends; joined, the lines give it back."""
    return _LINES.findall(text)


def vector_of(text: str | None) -> np.ndarray:
    """Fingerprint vector (uint32) of a text; null and empty texts give zeros."""
    digests = b"".join([hashlib.sha256(x.encode("utf-8", "surrogatepass")).digest() for x in lines_of(text or "")])
    if not digests:
        return np.zeros(WIDTH, np.uint32)
    bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, WIDTH // 8), axis=1)
    return (2 * bits.sum(axis=0, dtype=np.int64) - len(bits)).astype(np.uint32)


def add_lines(vector: np.ndarray, text: str) -> np.ndarray:
    """Fingerprint after inserting the lines of ``text`` anywhere."""
    return vector + vector_of(text)


def remove_lines(vector: np.ndarray, text: str) -> np.ndarray:
    """Fingerprint after deleting the lines of ``text``."""
    return vector - vector_of(text)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of lines that two texts have in common, estimated from their vectors."""
    x, y = a.view(np.int32).astype(np.float64), b.view(np.int32).astype(np.float64)
    size = x @ x + y @ y
    if size == 0:
        return 1.0
    gap = (a - b).view(np.int32).astype(np.float64)
    return float(min(1.0, max(0.0, 1.0 - gap @ gap / size)))


def as_text(vector: np.ndarray) -> str:
    return base64.b64encode(vector.astype("<u4").tobytes()).decode()


def fingerprints(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id`` and ``fingerprint`` (base64 text).

    Null texts count as empty, repeated rows give repeated results, other
    columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [as_text(vector_of(x)) for x in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints, pa.string())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, fingerprint string"
    )


def edited_text(text: str, following: str) -> str:
    """Replace the last third of ``text`` by as much of the start of ``following``."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


def _slice_column(column: Column, cuts: list[float], extra: dict[int, int]) -> Column:
    """Slices that a row goes to: its own, and the next higher one for a border row."""

    @F.pandas_udf("array<int>")
    def slices(ids: pd.Series) -> pd.Series:
        own = np.searchsorted(np.array(cuts), ids.to_numpy(), side="right")
        return pd.Series([[k] + ([extra[i]] if i in extra else []) for i, k in zip(ids.tolist(), own.tolist())])

    return slices(column)


def documents_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and its edited text, in descending ``doc_id``.

    The edited text ends with the start of the next document (after the last
    one, the first). ``near_edited`` and ``near_next`` are the likeness to the
    edited text and to the next document. Rows without ``doc_id`` have no place
    in the order and are left out; null texts count as empty; of rows that share
    a ``doc_id`` each gets a result, in the order of their texts.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    docs = docs.filter(F.col("doc_id").isNotNull())
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # As many cuts as partitions, and one border id for each: small driver-side lists.
    cuts = sorted(set(docs.stat.approxQuantile("doc_id", [i / n for i in range(1, n)], 0.2 / n))) if n > 1 else []
    own = F.element_at(_slice_column(F.col("doc_id"), cuts, {}), 1)
    tops = sorted(docs.select("doc_id").groupBy(own.alias("s")).agg(F.max("doc_id")).collect())
    border = {top: tops[(i + 1) % len(tops)][0] for i, (_, top) in enumerate(tops)}

    dealt = docs.select("*", F.posexplode(_slice_column(F.col("doc_id"), cuts, border)).alias("borrowed", "slice"))
    # A slice's last row is the border row of the slice below; the lowest slice wraps to the top row.
    dealt = dealt.repartitionById(max(n, 1), "slice").sortWithinPartitions(
        "slice", "borrowed", F.desc("doc_id"), "text"
    )
    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    return dealt.mapInArrow(_compare_neighbours, schema)


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    held = None  # the row whose next document has not been seen yet
    for batch in batches:
        out = []
        for doc_id, text, borrowed, part in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "borrowed", "slice"))):
            vector = vector_of(text)
            if held and held[3] == part:
                before_id, before, before_vector, _ = held
                edited = edited_text(before, text)
                edited_vector = vector_of(edited)
                out.append((
                    before_id, len(before), hashlib.sha256(edited.encode()).hexdigest(), as_text(before_vector),
                    as_text(edited_vector), likeness(before_vector, edited_vector), likeness(before_vector, vector),
                ))
            held = None if borrowed else (doc_id, text, vector, part)
        columns = zip(*out) if out else [[] for _ in names]
        yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)], names)
