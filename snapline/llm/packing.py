"""Pack tokenized documents into sequences of a fixed number of tokens.

Every document becomes pieces: full sequences, then one piece whose length is a
multiple of ``UNIT``, then what is left. Packing looks only at the histogram of
piece lengths, which is small however many documents there are:

1. Enumerate the shallow combinations (up to four pieces) that fill a sequence.
2. Solve non-negative least squares for how often to repeat each, so that
   together they use up the histogram, and round the counts down.
3. Fill further sequences greedily with the lengths that remain, longest first;
   short pieces close the gaps.

The resulting plan names, for each length, which sequences take its first,
second, ... piece. Spark numbers the pieces of each length in blocks and looks
their places up.
"""

from __future__ import annotations

import os
import re
import struct
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from snapline.session import cut_lineage

CAPACITY = 4096
UNIT = 64  # shallow combinations are enumerated in these steps
DEPTH = 4
END_ID = 2
TABLE_ENTRIES = 300_000  # the word table starts afresh beyond this, which bounds its memory


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class _WordTable(dict[str, bytes]):
    """Token ids by word; a word is encoded when it is looked up for the first time.

    Words of Latin letters and signs are cut further where the tokenizer cuts them in any
    case, so that "word," and "word" share their work.
    """

    _PARTS = re.compile(r"[^\W\d_]+|[\W\d_]+")

    def __init__(self, library: Tokenizer, spelling: dict[int, str]):
        super().__init__()
        self.library, self.spelling = library, spelling
        self.parts: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return _packed(self.library.encode(text, add_special_tokens=False).ids)

    def _part(self, part: str) -> bytes:
        if part.isalpha():
            # ASCII letters are spelled as themselves.
            letters = part.lower() if part.isascii() else part.lower().translate(self.spelling)
            return _packed([t.id for t in self.library.model.tokenize(letters)])
        return self._ids(part)

    @staticmethod
    def _is_latin(word: str) -> bool:
        # Some capitals of the table's range, such as Ɔ, have their small letter beyond it.
        return "İ" not in word and max(word + word.lower()) < "ɐ" and unicodedata.is_normalized("NFC", word)

    def _word(self, word: str) -> bytes:
        if "'" in word or "<|" in word or not (word.isascii() or self._is_latin(word)):
            return self._ids(word)
        out = []
        for part in self._PARTS.findall(word):
            ids = self.parts.get(part)
            if ids is None:
                ids = self.parts[part] = self._part(part)
            out.append(ids)
        return b"".join(out)

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self._word(word)
        return ids


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordEncoder:
    """Token ids of whole texts as little-endian bytes, each distinct word encoded once.

    For tokenizers that drop white space and never join across it.
    """

    _BLANKS = re.compile(r"[^ \t\n\r\x0b\x0c]+")
    _ODD_BLANK = re.compile(r"[\x1c-\x1f\x85\xa0  -     　]")

    def __init__(self, tokenizer: str, entries: int = TABLE_ENTRIES):
        self.library = Tokenizer.from_str(tokenizer)
        self.entries = entries
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling = str.maketrans({c: spell(c)[0][0] for c in map(chr, range(33, 0x250))})
        self.words = _WordTable(self.library, self.spelling)

    def encode(self, text: str) -> bytes:
        words = self._BLANKS.findall(text) if self._ODD_BLANK.search(text) else text.split()
        if len(self.words) > self.entries:
            self.words = _WordTable(self.library, self.spelling)
        return b"".join(map(self.words.__getitem__, words))


def piece_lengths(n: int, capacity: int = CAPACITY) -> list[int]:
    """Lengths that a document of ``n`` tokens is cut into."""
    full, rest = divmod(n, capacity)
    return [capacity] * full + [x for x in (rest // UNIT * UNIT, rest % UNIT) if x]


def token_pieces(
    docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY, end_id: int = END_ID, with_ids: bool = False
) -> DataFrame:
    """Cut every document's tokens into pieces: ``doc_id, start, length, ids_crc32, doc_tokens``.

    Each text ends with ``end_id``; null texts count as empty. ``with_ids`` adds the
    tokens themselves (``ids``, array<int>). Repeated rows are documents of their own.
    """
    with open(tokenizer or default_tokenizer(), encoding="utf-8") as f:
        definition = f.read()
    end = end_id.to_bytes(4, "little")
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"] + ["ids"] * with_ids
    types = [pa.int64()] * 5 + [pa.list_(pa.int32())] * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(definition)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = memoryview(encoder.encode(text or "") + end)
                at, n = 0, len(ids) // 4
                for length in piece_lengths(n, capacity):
                    piece = ids[4 * at : 4 * (at + length)]
                    row = (doc_id, at, length, zlib.crc32(piece), n)
                    rows.append(row + (np.frombuffer(piece, "<i4"),) if with_ids else row)
                    at += length
            columns = zip(*rows) if rows else [[] for _ in names]
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)], names)

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * with_ids
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def shallow_combinations(total: int, depth: int = DEPTH) -> list[tuple[int, ...]]:
    """All non-increasing tuples of at most ``depth`` positive integers that add up to ``total``."""

    def extend(left: int, most: int, slots: int) -> Iterator[tuple[int, ...]]:
        if left == 0:
            yield ()
        elif slots:
            for x in range(min(left, most), -(-left // slots) - 1, -1):
                for rest in extend(left - x, x, slots - 1):
                    yield (x, *rest)

    return [c for c in extend(total, total - 1, depth) if c]


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray, steps: int = 400) -> np.ndarray:
    """Minimise ``|a x - b|`` over ``x >= 0`` by the active-set method."""
    x = np.zeros(a.shape[1])
    active = np.zeros(a.shape[1], bool)
    for _ in range(steps):
        gain = np.where(active, -np.inf, a.T @ (b - a @ x))
        best = int(np.argmax(gain))
        if gain[best] <= 1e-7 * max(1.0, np.abs(b).max()):
            break
        active[best] = True
        while True:
            trial = np.zeros_like(x)
            trial[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            below = active & (trial <= 1e-12)
            if not below.any():
                x = trial
                break
            room = x[below] - trial[below]
            step = np.min(np.where(room > 0, x[below] / np.where(room > 0, room, 1), 0))
            x = x + step * (trial - x)
            active &= x > 1e-12
            x[~active] = 0
            if not active.any():
                break
    return x


def packing_plan(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[dict[int, int], int]]:
    """Patterns (pieces of each length in one sequence) and how many sequences follow each.

    Together the patterns use every piece of the histogram exactly once.
    """
    left = {length: n for length, n in histogram.items() if n > 0}
    plan: list[tuple[dict[int, int], int]] = []

    def take(pattern: dict[int, int], copies: int) -> None:
        copies = min([copies, *(left.get(length, 0) // times for length, times in pattern.items())])
        if copies > 0:
            plan.append((pattern, copies))
            for length, times in pattern.items():
                left[length] -= times * copies
                if not left[length]:
                    del left[length]

    take({capacity: 1}, left.get(capacity, 0))
    units = capacity // UNIT
    combinations = shallow_combinations(units) if capacity % UNIT == 0 else []
    if combinations and left:
        use = np.zeros((units, len(combinations)))
        for column, parts in enumerate(combinations):
            for x in parts:
                use[x, column] += 1
        wanted = np.array([left.get(x * UNIT, 0) for x in range(units)], float)
        repeats = nonnegative_least_squares(use, wanted)
        for column in np.argsort(-repeats):
            if repeats[column] >= 1:
                parts = combinations[column]
                take({x * UNIT: parts.count(x) for x in parts}, int(repeats[column] + 1e-6))
    while left:
        pattern, room = {}, capacity
        for length in sorted(left, reverse=True):
            times = min(left[length], room // length)
            if times:
                pattern[length] = times
                room -= times * length
        take(pattern, max(left.values()))
    return plan


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` column.

    ``pieces`` is read several times and has to give the same rows each time, as a
    checkpoint does.
    """
    spark = pieces.sparkSession
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.withColumn("_block", F.pmod(F.xxhash64("doc_id", "start"), F.lit(blocks)))
    counts = pieces.groupBy("length", "_block").agg(F.count(F.lit(1)).alias("_n"))
    histogram = dict(counts.groupBy("length").agg(F.sum("_n")).collect())  # at most one row per length

    places, first, taken = [], 0, dict.fromkeys(histogram, 0)
    for pattern, copies in packing_plan(histogram, capacity):
        offset = 0
        for length, times in pattern.items():
            begin = taken[length]
            taken[length] += times * copies
            places.append((length, begin, taken[length], times, first, offset))
            offset += times * length
        first += copies
    table = spark.createDataFrame(places, "_length long, _begin long, _end long, _times long, _first long, _offset long")

    # One row per length and block: bounded by the capacity and the number of partitions.
    before = Window.partitionBy("length").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("length", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_earlier"))
    inside = Window.partitionBy("length", "_block").orderBy("doc_id", "start")
    ranked = pieces.withColumn("_rank", F.row_number().over(inside) - 1).join(F.broadcast(earlier), ["length", "_block"])
    ranked = ranked.withColumn("_rank", F.col("_rank") + F.col("_earlier"))
    here = (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("_begin")) & (F.col("_rank") < F.col("_end"))
    within = F.col("_rank") - F.col("_begin")
    return (
        ranked.join(F.broadcast(table), here)
        .withColumn("sequence_id", F.col("_first") + F.floor(within / F.col("_times")))
        .withColumn("offset", F.col("_offset") + within % F.col("_times") * F.col("length"))
        .select(*[c for c in pieces.columns if c != "_block"], "sequence_id", "offset")
    )


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Pack all documents: one row per piece with its place in a sequence.

    Columns: those of ``token_pieces``, ``sequence_id`` and ``offset``. Sorted by
    ``offset``, the pieces of a sequence follow each other without gaps. Texts are
    tokenized once; the pieces are checkpointed.
    """
    pieces = cut_lineage(token_pieces(docs, tokenizer, capacity, with_ids=with_ids))
    return place_pieces(pieces, capacity)
