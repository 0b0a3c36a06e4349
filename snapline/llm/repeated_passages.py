"""Passages that several documents share, also where a few words differ.

1. Every text is reduced to seeds: of any ``WINDOW`` consecutive runs of ``SEED`` words,
   the one with the smallest hash. Equal passages have equal seeds.
2. Each seed is matched with its first occurrence (smallest ``doc_id``), so a
   passage in n documents gives n - 1 matches, not all pairs.
3. The first occurrence of a seed may be in a shorter fragment. So where all seeds of a
   stretch are shared, every run of ``MIN_WORDS`` words is matched as a whole with the
   first document that has it. This finds all equal passages, whatever else contains their parts.
4. The seed matches of two documents are chained: both positions have to
   grow, each match adds to the score, gaps cost. A Fenwick tree over the source
   positions finds the best match to continue from.
5. The words of each chain and of each equal run are aligned, which gives the passage's ends
   and how much of it is the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapline.llm.id_filter import possibly_in
from snapline.llm.word_hashes import WordHasher, shingle_hashes, text_runs, whole_texts
from snapline.session import cut_lineage

SEED = 8
WINDOW = 12
MIN_WORDS = 50
SIMILARITY = 0.75
GAIN, GAP_COST, MAX_GAP = 16.0, 0.25, 50
MARGIN = 32  # words beside a chain that its passage may reach into
# First and last seed of an equal passage of MIN_WORDS words are at least so far apart.
_LEAST_SPAN = MIN_WORDS - SEED - 2 * (WINDOW - 1)


def seeds(docs: DataFrame) -> DataFrame:
    """``h`` (seed hash), ``doc_id`` and ``at`` (first word's number) of every seed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for lo, texts in text_runs(whole_texts(batch["text"])):
                words = hasher.words(texts)
                grams = shingle_hashes(words.hashes, SEED)
                if len(grams) < WINDOW:
                    continue
                of = words.text_of_each()
                best, place = grams.copy(), np.arange(len(grams))
                # Smallest hash of every window, by doubling the width that is covered.
                width = 1
                while width < WINDOW:
                    step = min(width, WINDOW - width)
                    later = best[step:] < best[: len(best) - step]
                    place = np.where(later, place[step:], place[: len(place) - step])
                    best = np.where(later, best[step:], best[: len(best) - step])
                    width += step
                inside = of[: len(place)] == of[len(of) - len(place) :]
                chosen = np.unique(place[inside])
                owner = of[chosen]
                ids = batch["doc_id"].slice(lo, len(texts)).take(pa.array(owner))
                at = chosen - words.first[owner]
                yield pa.RecordBatch.from_arrays([pa.array(grams[chosen].view(np.int64)), ids, pa.array(at.astype(np.int32))], ["h", "doc_id", "at"])

    return docs.select("doc_id", "text").mapInArrow(run, "h long, doc_id long, at int")


def _shared_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words (begin and end in turn) among which an equal passage may lie, from each text's shared seeds."""
    for batch in batches:
        ids, out = [], []
        for doc_id, spots in zip(batch["doc_id"].to_pylist(), batch["spots"]):
            at = np.unique(spots.values.to_numpy())
            edge = np.flatnonzero(np.diff(at) > WINDOW)
            first, last = at[np.append(0, edge + 1)], at[np.append(edge, len(at) - 1)]
            far = last - first >= _LEAST_SPAN
            if far.any():
                ids.append(doc_id)
                begin, end = np.maximum(first[far] - WINDOW + 1, 0), last[far] + SEED + WINDOW - 1
                out.append(np.stack([begin, end], 1).ravel())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(out, pa.list_(pa.int32()))], ["doc_id", "stretches"])


def _whole_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``h``, ``doc_id`` and ``at`` of every run of ``MIN_WORDS`` words in the stretches."""
    hasher = WordHasher()
    for batch in batches:
        for lo, texts in text_runs(whole_texts(batch["text"])):
            words = hasher.words(texts)
            hashes, owners, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for i in range(len(texts)):
                own = words.hashes[words.first[i] : words.first[i + 1]]
                bounds = batch["stretches"][lo + i].values.to_numpy().reshape(-1, 2)
                for begin, end in bounds.tolist():
                    hashes.append(shingle_hashes(own[begin:end], MIN_WORDS))
                    owners.append(np.full(len(hashes[-1]), lo + i))
                    places.append(begin + np.arange(len(hashes[-1])))
            ids = batch["doc_id"].take(pa.array(np.concatenate(owners)))
            columns = [pa.array(np.concatenate(hashes).view(np.int64)), ids, pa.array(np.concatenate(places).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["h", "doc_id", "at"])


def _with_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match rows sorted by ``h``, ``doc_id`` and ``at`` with the first document of their ``h``.

    Its several places are taken in turn. Hashes of one document only are left out. Of an
    ``h`` that goes on in the next batch, only the rows of its first and latest document are held.
    """
    held, done = np.zeros((0, 3), np.int64), np.zeros(0, bool)
    for batch in batches:
        new = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns], 1)
        data, done = np.concatenate([held, new]), np.concatenate([done, np.zeros(len(new), bool)])
        if not len(data):
            continue
        h, doc_id, at = data.T
        row = np.arange(len(data))
        starts = np.append(True, h[1:] != h[:-1])
        group = np.maximum.accumulate(np.where(starts, row, 0))
        own = np.maximum.accumulate(np.where(starts | np.append(True, doc_id[1:] != doc_id[:-1]), row, 0))
        first = np.flatnonzero(starts)
        in_first = own == group
        number = np.cumsum(starts) - 1
        times = np.add.reduceat(in_first.astype(np.int64), first)[number]
        several = ~np.logical_and.reduceat(in_first, first)[number]
        out = np.flatnonzero(several & ~done)
        source = group[out] + (out - own[out]) % times[out]
        columns = [doc_id[out], doc_id[source], at[out].astype(np.int32), at[source].astype(np.int32)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "source_id", "at", "source_at"])
        keep = (group == group[-1]) & (in_first | (own == own[-1]))
        held, done = data[keep], several[keep]


def first_matches(places: DataFrame) -> DataFrame:
    """Match each hash with the first document that has it; that document's own places match themselves."""
    ordered = places.repartition("h").sortWithinPartitions("h", "doc_id", "at")
    return ordered.mapInArrow(_with_first, "doc_id long, source_id long, at int, source_at int")


def _whole_matches(docs: DataFrame, shared: DataFrame) -> DataFrame:
    """Match every run of ``MIN_WORDS`` words with the first document that has it."""
    spots = shared.groupBy("doc_id").agg(F.collect_list("at").alias("spots"))
    stretches = cut_lineage(spots.mapInArrow(_shared_stretches, "doc_id long, stretches array<int>"))
    texts = possibly_in(docs, stretches.select("doc_id")).join(stretches, "doc_id")
    return first_matches(texts.select("doc_id", "text", "stretches").mapInArrow(_whole_runs, "h long, doc_id long, at int"))


def equal_runs(at: np.ndarray, source: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Join overlapping matches of ``MIN_WORDS`` words; first and last seed of each run, in both texts.

    Runs are left out where others cover all their words, as in a text that repeats itself.
    """
    if not len(at):
        return []
    shift = at - source
    order = np.lexsort((at, shift))
    at, shift = at[order], shift[order]
    edge = np.flatnonzero((np.diff(shift) != 0) | (np.diff(at) > MIN_WORDS))
    begin, end = np.append(0, edge + 1), np.append(edge, len(at) - 1)
    kept: list[tuple[int, int, int]] = []
    for lo, hi, by in sorted(zip(at[begin].tolist(), (at[end] + MIN_WORDS).tolist(), shift[begin].tolist())):
        if kept and hi <= kept[-1][1]:
            continue
        if len(kept) > 1 and lo <= kept[-2][1] or kept and lo == kept[-1][0]:
            kept.pop()
        kept.append((lo, hi, by))
    return [(np.array([lo, hi - SEED]), np.array([lo, hi - SEED]) - by) for lo, hi, by in kept]


def best_chains(at: np.ndarray, source: np.ndarray) -> list[np.ndarray]:
    """Disjoint chains of matches, best first, as indexes into matches sorted by ``at``, then descending ``source``."""
    n = len(at)
    rank = np.unique(source, return_inverse=True)[1] + 1
    size = int(rank.max()) + 1
    value, holder = [-np.inf] * size, [-1] * size
    score, back = [0.0] * n, [-1] * n
    place = (GAP_COST * (at.astype(float) + source)).tolist()
    for i, r in enumerate(rank.tolist()):
        best, previous, j = 0.0, -1, r - 1
        while j > 0:
            if value[j] - place[i] > best:
                best, previous = value[j] - place[i], holder[j]
            j &= j - 1
        score[i], back[i] = GAIN + best, previous
        j, v = r, score[i] + place[i]
        while j < size:
            if v > value[j]:
                value[j], holder[j] = v, i
            j += j & -j
    used, chains = [False] * n, []
    for i in sorted(range(n), key=score.__getitem__, reverse=True):
        links = []
        while i >= 0 and not used[i]:
            if links and max(at[links[-1]] - at[i], source[links[-1]] - source[i]) > MAX_GAP:
                break
            used[i] = True
            links.append(i)
            i = back[i]
        if links and at[links[0]] - at[links[-1]] >= _LEAST_SPAN:
            chains.append(np.array(links[::-1]))
    return chains


def _inside(at: np.ndarray, source: np.ndarray, run: np.ndarray, run_source: np.ndarray) -> bool:
    return run[0] <= at[0] and at[-1] <= run[1] and bool((at - source == run[0] - run_source[0]).all())


def _chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chains and equal runs of every two documents, from matches sorted by both and by position."""
    names = ["doc_id", "source_id", "chain", "anchors", "source_anchors"]
    held = np.zeros((0, 5), np.int64)

    def found(data: np.ndarray) -> pa.RecordBatch:
        out = []
        edge = np.flatnonzero(np.concatenate([[True], (data[1:, :2] != data[:-1, :2]).any(1)]))
        last = np.append(edge[1:], len(data))
        far = (data[last - 1, 2] - data[edge, 2] >= _LEAST_SPAN) | np.logical_or.reduceat(data[:, 4] == 1, edge)
        for lo, hi in zip(edge[far].tolist(), last[far].tolist()):
            part = data[lo:hi]
            whole = part[:, 4] == 1
            runs = equal_runs(part[whole, 2], part[whole, 3])
            single = part[~whole]
            chains = [(single[c, 2], single[c, 3]) for c in best_chains(single[:, 2], single[:, 3])] if len(single) else []
            # A chain inside an equal run says nothing more than the run.
            chains = [(a, b) for a, b in chains if not any(_inside(a, b, *run) for run in runs)]
            for number, (a, b) in enumerate(chains + runs):
                out.append((part[0, 0], part[0, 1], number, a, b))
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        columns = zip(*out) if out else [[] for _ in names]
        return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, kinds)], names)

    for batch in batches:
        data = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns], 1)
        data = np.concatenate([held, data])
        if len(data):
            final = (data[:, :2] == data[-1, :2]).all(1)
            cut = int(np.flatnonzero(~final)[-1]) + 1 if not final.all() else 0
            held = data[cut:]
            if cut:
                yield found(data[:cut])
    if len(held):
        yield found(held)


def common_words(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence."""
    if len(a) == len(b) and (a == b).all():
        return len(a)
    row = np.zeros(len(b) + 1, np.int64)
    for x in a:
        row[1:] = np.maximum(row[1:], row[:-1] + (b == x))
        row = np.maximum.accumulate(row)
    return int(row[-1])


def _reach(same: np.ndarray) -> int:
    """How far a passage goes on: up to the best sum of hits (1) and misses (-2)."""
    if not len(same):
        return 0
    sums = np.cumsum(np.where(same, 1, -2))
    best = int(np.argmax(sums))
    return best + 1 if sums[best] > 0 else 0


def align(a: np.ndarray, b: np.ndarray, at: np.ndarray, source: np.ndarray) -> tuple[int, int, int, int, int]:
    """Align two word sequences along a chain of seeds.

    Returns the passage's begin and end in ``a`` and in ``b``, and how many words agree.
    """
    lo, source_lo = int(at[0]), int(source[0])
    hi, source_hi = int(at[-1]) + SEED, int(source[-1]) + SEED
    turn = np.flatnonzero(np.diff(at - source)) + 1
    agreed = 0
    pieces = np.split(np.arange(len(at)), turn)
    for i, piece in enumerate(pieces):
        x, y, n = int(at[piece[0]]), int(source[piece[0]]), int(at[piece[-1]] - at[piece[0]]) + SEED
        if i + 1 < len(pieces):  # seeds of the next piece may overlap this one
            following = pieces[i + 1][0]
            n = max(0, min(n, int(at[following]) - x, int(source[following]) - y))
            agreed += common_words(a[x + n : int(at[following])], b[y + n : int(source[following])])
        agreed += int((a[x : x + n] == b[y : y + n]).sum())
    room = min(lo, source_lo)
    left = _reach((a[lo - room : lo] == b[source_lo - room : source_lo])[::-1])
    agreed += int((a[lo - left : lo] == b[source_lo - left : source_lo]).sum())
    room = min(len(a) - hi, len(b) - source_hi)
    right = _reach(a[hi : hi + room] == b[source_hi : source_hi + room])
    agreed += int((a[hi : hi + right] == b[source_hi : source_hi + right]).sum())
    return lo - left, hi + right, source_lo - left, source_hi + right, agreed


_WORDS = "doc_id long, source_id long, chain int, side int, anchors array<long>, lo int, hashes binary, begins binary, ends binary"


def _passage_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word hashes around each chain, for one of its two texts, and the character positions where its passage may begin and end."""
    hasher, held = WordHasher(), (None, None, None, None)
    for batch in batches:
        out = []
        texts = whole_texts(batch["text"])
        for i, (text_id, anchors) in enumerate(zip(batch["text_id"].to_pylist(), batch["anchors"].to_pylist())):
            if held[0] != text_id:
                words = hasher.words(texts[i : i + 1])
                data = np.frombuffer(texts[i].as_buffer(), np.uint8)
                chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                held = text_id, words.hashes, chars[words.starts].astype(np.int32), chars[words.ends].astype(np.int32)
            lo = max(0, anchors[0] - MARGIN)
            hi = anchors[-1] + SEED + MARGIN
            out.append((lo, held[1][lo:hi].tobytes(), held[2][lo : anchors[0] + 1].tobytes(), held[3][anchors[-1] + SEED - 1 : hi].tobytes()))
        columns = list(zip(*out)) or [[]] * 4
        arrays = [batch[c] for c in ("doc_id", "source_id", "chain", "side", "anchors")]
        arrays += [pa.array(columns[0], pa.int32()), *[pa.array(c, pa.binary()) for c in columns[1:]]]
        yield pa.RecordBatch.from_arrays(arrays, [x.split()[0] for x in _WORDS.split(", ")])


_PASSAGE = "doc_id long, source_id long, begin int, end int, source_begin int, source_end int, n_words int, similarity double"


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aligned passages from the two rows of each chain, which follow each other.

    A passage inside another one of the same two documents is left out.
    """
    held, pair, taken = None, None, []
    for frame in (b.to_pandas() for b in batches):
        out = []
        for row in frame.itertuples(index=False):
            if row.side == 0:
                held = row
                continue
            a, b = (np.frombuffer(x.hashes, np.uint64) for x in (held, row))
            lo, hi, source_lo, source_hi, agreed = align(a, b, np.asarray(held.anchors) - held.lo, np.asarray(row.anchors) - row.lo)
            n = max(hi - lo, source_hi - source_lo)
            if pair != (row.doc_id, row.source_id):
                pair, taken = (row.doc_id, row.source_id), []
            begin, end = held.lo + lo, held.lo + hi
            if n >= MIN_WORDS and agreed >= SIMILARITY * n and not any(b <= begin and end <= e for b, e in taken):
                taken.append((begin, end))
                ends = []
                for side, first, last in ((held, lo, hi), (row, source_lo, source_hi)):
                    last += side.lo - side.anchors[-1] - SEED
                    ends += [np.frombuffer(side.begins, np.int32)[first], np.frombuffer(side.ends, np.int32)[last]]
                out.append((row.doc_id, row.source_id, *ends, n, agreed / n))
        names = [x.split()[0] for x in _PASSAGE.split(", ")]
        kinds = [pa.int64()] * 2 + [pa.int32()] * 5 + [pa.float64()]
        columns = list(zip(*out)) or [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, kinds)], names)


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Passages of ``MIN_WORDS`` words or more that an earlier document also has.

    One row per passage: ``doc_id`` and ``source_id`` (the earlier document),
    character positions ``begin``, ``end`` and ``source_begin``, ``source_end``, ``n_words``, and
    ``similarity``, the share of words that agree, at least ``SIMILARITY``. The
    first document with a passage is only ever its source. Repetition inside one document does not
    count. Null texts have no passages; rows without ``doc_id`` are left out; of rows
    that share a ``doc_id``, all must have the same text.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).filter(F.col("doc_id").isNotNull())
    shared = cut_lineage(first_matches(seeds(docs)))
    matches = shared.withColumn("whole", F.lit(0)).union(_whole_matches(docs, shared).withColumn("whole", F.lit(1)))
    matches = matches.filter("doc_id > source_id")
    matches = matches.repartition("doc_id", "source_id").sortWithinPartitions("doc_id", "source_id", "at", F.desc("source_at"))
    chains = cut_lineage(
        matches.mapInArrow(_chains, "doc_id long, source_id long, chain int, anchors array<long>, source_anchors array<long>")
    )

    key = ["doc_id", "source_id", "chain"]
    wanted = chains.select(*key, F.lit(0).alias("side"), F.col("doc_id").alias("text_id"), "anchors").union(
        chains.select(*key, F.lit(1), "source_id", "source_anchors")
    )
    texts = possibly_in(docs, wanted.select("text_id").distinct()).withColumnRenamed("doc_id", "text_id")
    words = wanted.join(texts, "text_id").mapInArrow(_passage_words, _WORDS)
    return words.repartition("doc_id", "source_id").sortWithinPartitions(*key, "side").mapInArrow(_aligned, _PASSAGE)


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Cut repeated passages out of the texts, leaving them in their first document.

    Returns the columns of ``docs``. A text that consists of repeated passages only is
    dropped with its row.
    """
    spans = passages.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("begin", "end"))).alias("_spans"))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, found in zip(texts, spans):
            if found is None or text is None:
                out.append(text)
                continue
            kept, at = [], 0
            for span in found:
                kept.append(text[at : max(at, span["begin"])])
                at = max(at, span["end"])
            rest = "".join([*kept, text[at:]])
            out.append(rest if rest.strip() else None)
        return pd.Series(out, dtype=object)

    joined_docs = docs.join(spans, "doc_id", "left").withColumn("_cut", F.when(F.col("_spans").isNotNull(), cut("text", "_spans")))
    changed = F.col("_spans").isNotNull()
    kept = joined_docs.filter(~changed | F.col("_cut").isNotNull()).withColumn("text", F.when(changed, F.col("_cut")).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return kept.select(*docs.columns)
