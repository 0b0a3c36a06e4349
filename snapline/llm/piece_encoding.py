"""SentencePiece ids of whole texts, each distinct word segmented once.

Where no piece of a model holds a blank marker after another character, no
piece can cross the start of a marked word. A text then splits into chunks (the
blanks before a word, and the word), and its ids are the chunks' ids in order.
A table of distinct chunks is segmented by the sentencepiece library, and each
text's ids are joined from it by position. The table lives with the task: a
table for the whole corpus would have to be shuffled against every word of
every text, which costs more than segmenting frequent words once per task.

A model for which this does not hold encodes whole texts with the library.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"
TABLE_ENTRIES = 500_000  # the table starts afresh beyond this, which bounds its memory


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def read_model(path: str | None = None) -> bytes:
    """A model file's bytes; tasks get them with their code and need no file."""
    with open(path or default_model(), "rb") as f:
        return f.read()


class PieceEncoder:
    """Encodes texts exactly as the library does, through a table of distinct chunks."""

    def __init__(self, model: bytes, entries: int = TABLE_ENTRIES):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.entries = entries
        self.table: dict[str, list[int]] = {}
        pieces = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        # Blanks must stay as they are, and pieces must keep to one marked word.
        probe = "  a  b "
        self.splits = (
            not any(re.search(f"[^{MARK}]{MARK}", p) for p in pieces)
            and self.library.normalize(probe) == MARK + probe.replace(" ", MARK)
        )
        self.plain = set()  # characters that normalisation is known to keep

    def _keeps(self, text: str) -> bool:
        """Whether normalisation leaves the text's characters as they are."""
        new = {c for c in set(text) - self.plain if c != " "}
        changed = {c for c in new if c == MARK or self.library.normalize(c) != MARK + c}
        self.plain |= new - changed
        return not changed

    @staticmethod
    def chunks(text: str) -> list[str]:
        """Blanks and the word after them, less the one blank that encoding a chunk adds."""
        words = text.split(" ")
        if "" not in words:
            return words
        out, blanks = [], 0
        for i, word in enumerate(words):
            if word or i == len(words) - 1:
                out.append(" " * blanks + word)
                blanks = 0
            else:
                blanks += 1
        return out

    def encode(self, texts: list[str]) -> list[list[int]]:
        if not self.splits:
            return self.library.encode(texts, num_threads=1)
        if len(self.table) > self.entries:
            self.table = {}
        split = [self.chunks(x) if x and self._keeps(x) else None for x in texts]
        table = self.table
        new = list({c for cs in split if cs for c in cs if c not in table})
        table.update(zip(new, self.library.encode(new, num_threads=1)))
        table[""] = [self.library.piece_to_id(MARK)]  # a lone blank at the end of a text
        return [
            list(chain.from_iterable(map(table.__getitem__, cs))) if cs else self.library.encode(x, num_threads=1)
            for cs, x in zip(split, texts)
        ]

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self.library.decode(ids)


def small_runs(texts: list[str], chars: int = 2_000_000) -> Iterator[list[str]]:
    """Cut a list of texts into runs of bounded length; a longer text goes alone."""
    run, size = [], 0
    for x in texts:
        if run and size + len(x) > chars:
            yield run
            run, size = [], 0
        run.append(x)
        size += len(x)
    if run:
        yield run


def encode_documents(docs: DataFrame, model: str | None = None) -> DataFrame:
    """One row per document: ``doc_id``, ``ids`` (array<int>) and ``decoded`` text.

    ``model`` is the path of a SentencePiece model. Null texts count as empty and
    have no ids. Repeated rows give repeated results; other columns are ignored.
    """
    proto = read_model(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(proto)
        for batch in batches:
            lo = 0
            for texts in small_runs([x or "" for x in batch["text"].to_pylist()]):
                ids = encoder.encode(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][lo : lo + len(texts)], pa.array(ids, pa.list_(pa.int32())), pa.array(encoder.decode(ids), pa.string())],
                    ["doc_id", "ids", "decoded"],
                )
                lo += len(texts)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, ids array<int>, decoded string"
    )


def encoding_digests(encoded: DataFrame) -> DataFrame:
    """Size and digests of encoded documents, to compare tokenizations without moving ids."""
    ids = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
