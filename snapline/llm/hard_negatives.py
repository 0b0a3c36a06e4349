"""Find, for anchors and their nearest neighbours of the same label, close rows of other labels.

Anchors are grouped by direction. For each group, the rows of a chunk are sorted once by an upper
bound of their score with any anchor of the group: the angle to the group's centre, less the widest angle of the
group's members, can't be undercut. Every member walks that shared list from the top and stops when the bound
of what follows can't change its result, so that the result is exact.

Groups and chunks are rows of bounded size. Each group meets each chunk in a join by chunk, so anchors are never
held by the driver and no task sees all rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapline.llm.best_scores import BestScores, best_per_query
from snapline.session import cut_lineage

SCALE = 256
GROUP_ANCHORS = 512
CHUNK_BYTES = 4 << 20
# Centres are sought among this many anchors; any centres give the same result, good ones give it sooner.
CENTRE_SAMPLE = 20_000
MOST_CENTRES = 256
STEP = 1024  # rows of a list that members read at a time
_EXACT = 2.0**53  # doubles hold all integers up to here
_HIGHEST = np.iinfo(np.int64).max


def usable_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id, label, vector`` with integer components ``floor(SCALE * x)``.

    Rows with a null id, label, vector or component, or one that is not finite, are left out.
    """
    x = F.transform("embedding", lambda e: e.cast("double"))
    fine = F.forall(x, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < F.lit(float("inf"))))
    vector = F.transform(x, lambda e: F.floor(e * F.lit(float(SCALE))).cast("double"))
    kept = rows.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(fine, F.lit(False)))
    return kept.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), vector.alias("vector"))


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of doubles; shorter ones end in zeros."""
    sizes = vectors.value_lengths().to_numpy()
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)


def find_centres(sample: np.ndarray, number: int, rounds: int = 8, seed: int = 3) -> np.ndarray:
    """Unit vectors around which the directions of ``sample`` gather."""
    points = _unit(sample)
    centres = points[np.random.default_rng(seed).permutation(len(points))[:number]]
    for _ in range(rounds):
        nearest = (points @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        filled = np.linalg.norm(sums, axis=1) > 0
        centres[filled] = _unit(sums[filled])
    return centres


def _packed_chunks(rows: DataFrame, width: int, kind: str) -> DataFrame:
    """All rows in chunks of about ``CHUNK_BYTES``: ``ids, labels, vectors`` as packed numbers."""
    most = max(1, CHUNK_BYTES // (np.dtype(kind).itemsize * width))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= most:
                yield from packed(held)
                held = []
        if held:
            yield from packed(held)

    def packed(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held).combine_chunks()
        for lo in range(0, len(table), most):
            ids, labels, vectors = (table[c].chunk(0)[lo : lo + most] for c in ("vec_id", "label", "vector"))
            values = [ids.to_numpy(), labels.to_numpy(), _matrix(vectors, width).astype(kind)]
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in values], ["ids", "labels", "vectors"])

    return cut_lineage(rows.mapInArrow(run, "ids binary, labels binary, vectors binary"))


def _grouped_anchors(anchors: DataFrame, width: int) -> DataFrame:
    """Anchors with ``centre``, the nearest of centres found in a bounded sample, and ``part`` of that centre's group."""
    n = anchors.count()
    drawn = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) * F.lit(float(n)) < F.lit(float(CENTRE_SAMPLE << 30))
    sample = anchors.filter(drawn).select("vector").toArrow()["vector"].combine_chunks()
    number = min(MOST_CENTRES, -(-n // GROUP_ANCHORS) * 4, max(len(sample), 1))
    centres = find_centres(_matrix(sample, width), number) if len(sample) else np.zeros((1, width))

    @F.pandas_udf("int")
    def nearest(vectors: pd.Series) -> pd.Series:
        found = _unit(_matrix(pa.array(vectors, pa.list_(pa.float64())), width)) @ centres.T
        return pd.Series(found.argmax(1).astype(np.int32))

    placed = cut_lineage(anchors.withColumn("centre", nearest("vector")))
    sizes = placed.groupBy("centre").agg(F.ceil(F.count(F.lit(1)) / GROUP_ANCHORS).alias("parts"))
    return placed.join(sizes, "centre").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts")).drop("parts")


def walk_list(
    best: list[BestScores], anchors: np.ndarray, allowed, low: np.ndarray, high: np.ndarray, vectors: np.ndarray, ids: np.ndarray
) -> int:
    """Let every anchor of a group read the group's sorted list of rows until nothing below can matter.

    ``best[j]`` receives each anchor's rows with scores from ``low[:, j]`` to ``high[:, j]`` for which
    ``allowed(members, rows)`` holds. Returns how many scores were computed.
    """
    lengths = np.linalg.norm(anchors, axis=1)
    centre = _unit(_unit(anchors).sum(0, keepdims=True))[0]
    widest = np.arccos(np.clip(_unit(anchors) @ centre, -1, 1)).max()
    sizes = np.linalg.norm(vectors, axis=1)
    angles = np.arccos(np.clip(vectors @ centre / np.maximum(sizes, 1e-300), -1, 1))
    bounds = sizes * np.cos(np.maximum(angles - widest, 0))
    order = np.argsort(-bounds, kind="stable")
    # Half a unit and a ten-millionth cover the rounding of the bound; scores are whole numbers.
    slack = 0.5 + 1e-7 * lengths * sizes.max(initial=0)
    exact = lengths.max() * sizes.max(initial=0) < _EXACT
    open_members, computed = np.arange(len(anchors)), 0
    for lo in range(0, len(order), STEP):
        reach = lengths[open_members] * bounds[order[lo]] + slack[open_members]
        needed = np.zeros(len(open_members), bool)
        for j, kept in enumerate(best):
            needed |= reach >= np.maximum(kept.least()[open_members], low[open_members, j])
        open_members = open_members[needed]
        if not len(open_members):
            break
        rows = order[lo : lo + STEP]
        if exact:
            scores = (anchors[open_members] @ vectors[rows].T).astype(np.int64)
        else:
            scores = anchors[open_members].astype(np.int64) @ vectors[rows].astype(np.int64).T
        computed += scores.size
        fits = allowed(open_members, rows)
        for j, kept in enumerate(best):
            least = np.maximum(kept.least()[open_members], low[open_members, j])
            member, row = np.nonzero(fits & (scores >= least[:, None]) & (scores <= high[open_members, j, None]))
            kept.add(open_members[member], scores[member, row], ids[rows[row]])
    return computed


Ranges = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def _search(anchors: DataFrame, chunks: DataFrame, width: int, kind: str, k: int, ranges: Ranges, same_label: bool) -> DataFrame:
    """Best rows for every value of ``against``: ``anchor_id, want, found_id, score``, up to ``k`` from each chunk.

    ``against`` is an anchor's array of scores, ``want`` a place in it; ``ranges`` gives the lowest and
    highest score to look for. With ``same_label`` an anchor finds others of its label, else those of other labels.
    """

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        wants = max(map(len, group["against"]))
        low, high = np.full((2, len(group), wants), _HIGHEST)
        for i, scores in enumerate(group["against"]):
            a, b = ranges(np.asarray(scores, np.int64))
            low[i, : len(a)], high[i, : len(a)] = np.where(a <= b, a, _HIGHEST), b
        vectors = _matrix(pa.array(group["vector"], pa.list_(pa.float64())), width).astype(kind)
        values = [group["vec_id"].to_numpy(), group["label"].to_numpy(), vectors, low, high]
        return pd.DataFrame([[x.tobytes() for x in values]], columns=["a_ids", "a_labels", "a_vectors", "low", "high"])

    groups = anchors.groupBy("centre", "part").applyInPandas(
        pack, "a_ids binary, a_labels binary, a_vectors binary, low binary, high binary"
    )

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                at = {c: batch[c][i].as_buffer() for c in batch.schema.names}
                a_ids, a_labels, ids, labels = (np.frombuffer(at[c], np.int64) for c in ("a_ids", "a_labels", "ids", "labels"))
                a_vectors, vectors = (np.frombuffer(at[c], kind).reshape(-1, width).astype(float) for c in ("a_vectors", "vectors"))
                low, high = (np.frombuffer(at[c], np.int64).reshape(len(a_ids), -1) for c in ("low", "high"))

                def allowed(members: np.ndarray, rows: np.ndarray) -> np.ndarray:
                    same = a_labels[members, None] == labels[rows]
                    return same & (a_ids[members, None] != ids[rows]) if same_label else ~same

                best = [BestScores(len(a_ids), k) for _ in range(low.shape[1])]
                walk_list(best, a_vectors, allowed, low, high, vectors, ids)
                for want, kept in enumerate(best):
                    anchor, score, found = kept.rows()
                    columns = [a_ids[anchor], np.full(len(anchor), want, np.int32), found, score]
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["anchor_id", "want", "found_id", "score"])

    # Each group meets each chunk: groups, the smaller side, are repeated for every slot that chunks are dealt to.
    slots = max(chunks.count(), 1)
    dealt = chunks.withColumn("slot", F.pmod(F.xxhash64("ids"), F.lit(slots)))
    repeated = groups.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(slots - 1)))).withColumn("slot", F.col("slot").cast("long"))
    return dealt.join(repeated, "slot").drop("slot").mapInArrow(walk, "anchor_id long, want int, found_id long, score long")


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least_percent: int = 50, most_percent: int = 95
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``rows`` has ``vec_id, embedding, label``; scores are inner products of the integer vectors of
    :func:`usable_vectors`, which also says which rows take no part. An anchor's positives are its
    ``positives`` best other rows of the same label. For each, the ``negatives`` best rows of other labels follow
    whose score is from ``least_percent`` to ``most_percent`` of the positive's. Equal scores are ordered by
    ``vec_id``. Anchors without positives, and positives without negatives, give no rows; so do empty tables.
    Shorter vectors count as ending in zeros. Rows that share a ``vec_id`` are never each other's positives.
    """
    usable = cut_lineage(usable_vectors(rows))
    largest = F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: F.greatest(a, F.abs(x))))
    width, largest = usable.agg(F.max(F.size("vector")), largest).first()
    width, kind = max(width or 0, 1), "int16" if (largest or 0) < 1 << 15 else "float64"
    chunks = _packed_chunks(usable, width, kind)
    anchors = cut_lineage(_grouped_anchors(usable.filter(is_anchor), width))
    anywhere = lambda scores: (np.full(len(scores), -_HIGHEST), np.full(len(scores), _HIGHEST))
    near = _search(anchors.withColumn("against", F.array(F.lit(0).cast("long"))), chunks, width, kind, positives, anywhere, True)
    near = cut_lineage(best_per_query(near, ["anchor_id"], "score", "found_id", positives))
    near = near.select("anchor_id", (F.col("rank") - 1).alias("want"), F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))

    def band(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return -(-scores * least_percent // 100), scores * most_percent // 100

    against = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(F.struct("want", "positive_score"))).alias("p"))
    against = anchors.join(against.select("vec_id", F.col("p.positive_score").alias("against")), "vec_id")
    far = best_per_query(
        _search(against, chunks, width, kind, negatives, band, False), ["anchor_id", "want"], "score", "found_id", negatives
    )
    return far.join(near, ["anchor_id", "want"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
