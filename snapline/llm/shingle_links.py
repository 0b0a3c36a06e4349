"""Near duplicates: documents whose word shingles overlap by a given share.

An exact set-similarity join. Two sets with a Jaccard similarity of at least
3/4 must share one of the first ``n - ceil(3n/4) + 1`` shingles of each set, in any order
that holds for all sets. The order here puts rare shingles first, so that
passages which many documents quote hardly ever make a pair.

1. Documents with equal sets are one member. Members with equal prefixes and
   sizes are one group, and only groups are joined.
2. Groups that share a prefix shingle become a pair, unless the shingles they
   share up to there, plus all that could follow, are too few.
3. Groups are expanded to members, and members' sets are compared in full.

All pairs of a large family of copies would be too many to compare. So the first
round compares each group with its two most promising partners only. The second
round looks at every other pair whose members are still in different components. Outlines, bit
maps much smaller than the sets, rule out most of these pairs, and of the others only so many are compared as
it takes to join the components. No link between components is missed. A shingle that more than ``SHORT_RUN`` groups have in
their prefixes likewise gives only pairs with the run's first group and the one before in the
first round, and pairs of members that are still apart in the second.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapline.llm.components import connected_components
from snapline.llm.id_filter import possibly_in
from snapline.llm.word_hashes import WordHasher, shingle_hashes, text_runs, whole_texts
from snapline.session import cut_lineage

WORDS = 5
SHORT_RUN = 24
FREQUENT_ENTRIES = 1 << 18  # at most so many shingles count as frequent
_CHUNK = 1 << 22  # shingles counted at a time in a task
_BLOCK = 256  # members compared with one centre in one task's group


def shingle_sets(texts: pa.Array, hasher: WordHasher, k: int = WORDS) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a shorter text is one shingle, an empty one none."""
    words = hasher.words(texts)
    grams = shingle_hashes(words.hashes, k)
    for lo, hi in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if hi - lo >= k:
            found = np.sort(grams[lo : hi - k + 1])
            keep = np.ones(len(found), bool)
            np.not_equal(found[1:], found[:-1], out=keep[1:])
            yield found[keep]
        else:
            yield shingle_hashes(words.hashes[lo:hi], hi - lo) if hi > lo else words.hashes[:0]


def frequent_shingles(docs: DataFrame, k: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, at most ``FREQUENT_ENTRIES``, with their counts.

    A count leaves out parts of the corpus in which a shingle occurs only once. Only the order of shingles depends on this table, never a result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, held, size = WordHasher(), [], 0

        def counted() -> pa.RecordBatch:
            found, n = np.unique(np.concatenate(held), return_counts=True) if held else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
            more = n > 1
            return pa.RecordBatch.from_arrays([pa.array(found[more].view(np.int64)), pa.array(n[more])], ["h", "n"])

        for batch in batches:
            for _, texts in text_runs(whole_texts(batch["text"])):
                for found in shingle_sets(texts, hasher, k):
                    held.append(found)
                    size += len(found)
                if size > _CHUNK:
                    yield counted()
                    held, size = [], 0
        yield counted()

    counts = cut_lineage(docs.select("text").mapInArrow(run, "h long, n long").groupBy("h").agg(F.sum("n").alias("n")))
    # The lowest count at which the table still has at most FREQUENT_ENTRIES entries.
    levels = counts.groupBy("n").agg(F.count(F.lit(1)).alias("shingles")).orderBy(F.desc("n")).collect()
    held = np.cumsum([row.shingles for row in levels])
    fitting = [row.n for row, size in zip(levels, held) if size <= FREQUENT_ENTRIES]
    least = min(fitting) if fitting else np.iinfo(np.int64).max
    table = counts.filter(F.col("n") >= F.lit(int(least))).select("h", "n").toArrow()
    hashes = table["h"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], table["n"].to_numpy()[order]


def set_prefixes(docs: DataFrame, k: int = WORDS) -> DataFrame:
    """One row per document: set size ``n``, 128-bit set hash ``s0, s1``, ``prefix`` and its hash."""
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs, k))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        hashes, counts = frequent.value
        for batch in batches:
            for lo, texts in text_runs(whole_texts(batch["text"])):
                sizes, sums, prefixes = [], [], []
                for found in shingle_sets(texts, hasher, k):
                    n = len(found)
                    if n and len(hashes):
                        at = np.minimum(np.searchsorted(hashes, found), len(hashes) - 1)
                        often = np.where(hashes[at] == found, counts[at], 0)
                        ordered = found[np.argsort(often, kind="stable")] if often.any() else found
                    else:
                        ordered = found
                    first = ordered[: n - (3 * n + 3) // 4 + 1] if n else found
                    sizes.append(n)
                    mixed = found * (found >> np.uint64(7) | np.uint64(1))
                    sums.append((int(found.sum()), int(mixed.sum()), int((first * np.uint64(0x9E3779B97F4A7C15)).sum() ^ np.bitwise_xor.reduce(first))) if n else (0, 0, 0))
                    prefixes.append(first.view(np.int64))
                s0, s1, p = (np.array(x, np.uint64).view(np.int64) for x in zip(*sums))
                ends = np.concatenate([[0], np.cumsum([len(x) for x in prefixes])]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(prefixes)))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][lo : lo + len(texts)], pa.array(sizes, pa.int32()), pa.array(s0), pa.array(s1), pa.array(p), lists],
                    ["doc_id", "n", "s0", "s1", "p", "prefix"],
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n int, s0 long, s1 long, p long, prefix array<long>")


_FOUND = "token long, a long, b long, na int, nb int, pa int, pb int, partial boolean"


def _pairs_of_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of groups from postings sorted by token.

    Rows with a token are the postings of long runs; the others are pairs, one for each
    shingle that the two share.
    """
    held = None  # rows of the last run, which the next batch may continue
    long_run = None  # (token, first row, last row) of a long run that is under way

    def rows(left, right, partial, posting=False):
        flags = np.full(len(left), partial), np.full(len(left), posting)
        return (left[:, 0], left[:, 1], right[:, 1], left[:, 2], right[:, 2], left[:, 3], right[:, 3], *flags)

    def batch_of(parts):
        cols = [np.concatenate(c) for c in zip(*parts)]
        arrays = [pa.array(cols[0], pa.int64(), mask=~cols[8]), pa.array(cols[1]), pa.array(cols[2])]
        arrays += [pa.array(c.astype(np.int32)) for c in cols[3:7]]
        return pa.RecordBatch.from_arrays([*arrays, pa.array(cols[7])], [x.split()[0] for x in _FOUND.split(", ")])

    def long_pairs(run, first, last):
        """Pairs with the run's first row and with the row before."""
        before = np.concatenate([last[None], run[:-1]])
        yield rows(np.broadcast_to(first, run.shape), run, True)
        yield rows(before, run, True)

    for batch in _then_none(batches):
        parts = []
        if batch is None:
            data, final = (held if held is not None else np.zeros((0, 4), np.int64)), True
        else:
            data, final = np.stack([batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("token", "gid", "n", "pos")], 1), False
            if long_run is not None and len(data):
                same = int(np.argmin(np.append(data[:, 0] == long_run[0], False)))
                if same:
                    run = data[:same]
                    parts += [rows(run, run, True, True), *long_pairs(run, long_run[1], long_run[2])]
                    long_run = (long_run[0], long_run[1], run[-1])
                if same < len(data):
                    long_run = None
                data = data[same:]
            if held is not None:
                data = np.concatenate([held, data])
        held = None
        if len(data):
            edge = np.flatnonzero(np.concatenate([[True], data[1:, 0] != data[:-1, 0]]))
            size = np.diff(np.append(edge, len(data)))
            if not final:
                if size[-1] <= SHORT_RUN:
                    held = data[edge[-1] :].copy()
                    data, edge, size = data[: edge[-1]], edge[:-1], size[:-1]
                else:
                    long_run = (data[-1, 0], data[edge[-1]].copy(), data[-1].copy())
            for lo, n in zip(edge[size > SHORT_RUN].tolist(), size[size > SHORT_RUN].tolist()):
                run = data[lo : lo + n]
                parts += [rows(run, run, True, True), *long_pairs(run[1:], run[0], run[0])]
            short = np.repeat((size > 1) & (size <= SHORT_RUN), size)
            data = data[short]
            for back in range(1, SHORT_RUN):
                left, right = data[:-back], data[back:]
                same = left[:, 0] == right[:, 0]
                if not same.any():
                    break
                near = same & (4 * left[:, 2] >= 3 * right[:, 2])  # sorted by size
                parts.append(rows(left[near], right[near], False))
        if parts:
            yield batch_of(parts)


def _then_none(batches):
    yield from batches
    yield None


def similar_pairs(docs: DataFrame, pairs: DataFrame, k: int = WORDS) -> DataFrame:
    """Those of the ``pairs`` (``a, b``) of documents whose shingle sets have a similarity of 3/4 or more.

    Each set travels to the centres it is compared with. A centre with many partners is
    copied to several blocks of them.
    """
    pairs = pairs.select("a", "b").distinct().withColumn("block", F.pmod(F.xxhash64("b"), F.lit(1 << 20)))
    crowd = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / _BLOCK).alias("blocks"))
    pairs = pairs.join(crowd, "a").withColumn("block", F.col("block") % F.col("blocks"))
    needed = pairs.select("a", "block", F.col("b").alias("doc_id")).union(
        pairs.select("a", "block", F.col("a").alias("doc_id")).distinct()
    )
    centres = needed.groupBy("doc_id").agg(F.collect_set(F.struct("a", "block")).alias("centres"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for lo, texts in text_runs(whole_texts(batch["text"])):
                found = [x.tobytes() for x in shingle_sets(texts, hasher, k)]
                part = batch.slice(lo, len(texts))
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["centres"], pa.array(found, pa.binary())], ["doc_id", "centres", "found"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, own = None, None
        for batch in batches:
            links = []
            for a, doc_id, found in zip(batch["a"].to_pylist(), batch["doc_id"].to_pylist(), batch["found"]):
                found = np.frombuffer(found.as_buffer(), np.uint64)
                if a == doc_id:
                    centre, own = a, found.copy()
                    continue
                assert centre == a
                at = np.minimum(np.searchsorted(own, found), len(own) - 1)
                shared = int((own[at] == found).sum())
                if 7 * shared >= 3 * (len(own) + len(found)):
                    links.append((a, doc_id))
            left, right = zip(*links) if links else ([], [])
            yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], ["a", "b"])

    centres = cut_lineage(centres)
    texts = possibly_in(docs.select("doc_id", "text"), centres.select("doc_id")).join(centres, "doc_id")
    found = texts.mapInArrow(sets, "doc_id long, centres array<struct<a: long, block: long>>, found binary")
    dealt = found.select("doc_id", F.explode("centres").alias("c"), "found").select("c.a", "c.block", "doc_id", "found")
    dealt = dealt.repartition("a", "block").sortWithinPartitions("a", "block", F.col("doc_id") != F.col("a"))
    return dealt.mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, k: int = WORDS) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    Words are separated by ASCII white space and compared without regard to A-Z
    case; a text of fewer than ``k`` words is one shingle. Documents are linked from a similarity of
    3/4 on, and ``component_id`` is the smallest ``doc_id`` that links lead to.
    Null and empty texts have no shingles and no links. Rows without
    ``doc_id`` are left out; of rows that share a ``doc_id``, all must have the same text.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).filter(F.col("doc_id").isNotNull())
    prefixes = set_prefixes(docs, k)
    # Prefixes take much room, so they are made again where they are needed.
    sets = cut_lineage(prefixes.drop("prefix"))
    filled = sets.filter("n > 0")
    members = filled.groupBy("n", "p", "s0", "s1").agg(F.min("doc_id").alias("member"))
    groups = filled.groupBy("n", "p").agg(F.min("doc_id").alias("gid"))
    members = cut_lineage(
        members.join(groups, ["n", "p"]).select("gid", "member", "n", "p", "s0", "s1")
    )

    # A few documents that stand for no group may pass too. Their pairs are real ones and do no harm.
    leading = possibly_in(prefixes.filter("n > 0"), members.select("gid").distinct())
    postings = leading.select(F.col("doc_id").alias("gid"), "n", F.posexplode("prefix").alias("pos", "token"))
    postings = postings.select("token", "gid", "n", "pos").repartition("token").sortWithinPartitions("token", "n", "gid")
    found = cut_lineage(postings.mapInArrow(_pairs_of_runs, _FOUND))
    pairs = (
        found.filter(F.col("token").isNull() & (F.col("a") != F.col("b")))
        .groupBy("a", "b", "na", "nb")
        .agg(F.count(F.lit(1)).alias("shared"), F.min("pa").alias("pa"), F.min("pb").alias("pb"), F.max("partial").alias("partial"))
    )
    # Shingles of long runs may be shared too, so only the place of the first shared shingle bounds what can follow.
    possible = F.when(F.col("partial"), F.least("na", "nb")).otherwise(F.least(F.col("na") - F.col("pa"), F.col("nb") - F.col("pb")))
    pairs = pairs.filter(7 * possible >= 3 * (F.col("na") + F.col("nb")))
    pairs = cut_lineage(pairs.select("a", "b", "shared"))

    # First round: each group with the two most promising others, and members with their leader.
    best = pairs.groupBy("b").agg(F.min("a").alias("a"), F.max_by("a", "shared").alias("a2"))
    best = best.select("a", "b").union(best.select("a2", "b"))
    inside = members.filter("member != gid").select(F.col("gid").alias("a"), F.col("member").alias("b"))
    links = cut_lineage(similar_pairs(docs, best.union(inside), k))
    components = connected_components(links)

    # Second round: members of joined groups and long runs that are still apart.
    meeting = pairs.select("a", "b").union(members.filter("member != gid").select("gid", "gid").distinct()).toDF("x", "y")
    by_pair = F.xxhash64("x", "y")
    sides = meeting.select(by_pair.alias("token"), F.col("x").alias("gid"), F.lit(0).alias("pos"))
    sides = sides.union(meeting.select(by_pair, "y", F.lit(0))).distinct()
    sides = sides.union(found.filter(F.col("token").isNotNull()).select("token", "a", "pa"))
    rows = sides.join(members.select("gid", "member", "n"), "gid").select("token", "member", "n", "pos")
    components = _joined_late(docs, rows, components, links, k)

    found_in = members.join(components.withColumnRenamed("id", "member"), "member", "left")
    found_in = found_in.select("n", "p", "s0", "s1", F.coalesce("component", "member").alias("component"))
    narrow = sets.select("doc_id", "n", "p", "s0", "s1")
    return narrow.join(found_in, ["n", "p", "s0", "s1"], "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )


def _outlines(docs: DataFrame, k: int, bits: int) -> DataFrame:
    """``member`` and ``outline`` of every document: a bit for each slot with an odd number of shingles.

    Two outlines differ in at most as many bits as the sets in shingles. There are ``bits``
    slots for each shingle, or up to twice as many.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            for lo, texts in text_runs(whole_texts(batch["text"])):
                out = []
                for found in shingle_sets(texts, hasher, k):
                    slots = max(64, bits << max(len(found) - 1, 0).bit_length())
                    odd = np.bincount((found & np.uint64(slots - 1)).astype(np.int64), minlength=slots) & 1
                    out.append(np.packbits(odd.astype(bool)).tobytes())
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(lo, len(texts)), pa.array(out, pa.binary())], ["member", "outline"])

    return docs.select("doc_id", "text").mapInArrow(run, "member long, outline binary")


class _Outlines:
    """Outlines of the members that meet under one token, by their length; a longer one can be folded to half."""

    def __init__(self, outlines: list[bytes]):
        self.length = np.array([len(x) for x in outlines])
        self.place = np.zeros(len(outlines), np.int64)
        self.rows: dict[tuple[int, int], np.ndarray] = {}
        for n in set(self.length.tolist()):
            own = np.flatnonzero(self.length == n)
            self.place[own] = np.arange(len(own))
            self.rows[n, n] = np.frombuffer(b"".join([outlines[i] for i in own]), np.uint64).reshape(len(own), -1)

    def _folded(self, n: int, to: int) -> np.ndarray:
        if (n, to) not in self.rows:
            longer = self._folded(n, 2 * to)
            half = longer.shape[1] // 2
            self.rows[n, to] = longer[:, :half] ^ longer[:, half:]
        return self.rows[n, to]

    def differences(self, i: int, others: np.ndarray) -> np.ndarray:
        """The least number of shingles by which member ``i`` differs from each of the others."""
        least, own = np.zeros(len(others), np.int64), int(self.length[i])
        for n in set(self.length[others].tolist()):
            at, to = np.flatnonzero(self.length[others] == n), min(n, own)
            mine = self._folded(own, to)[self.place[i]]
            least[at] = np.bitwise_count(self._folded(n, to)[self.place[others[at]]] ^ mine).sum(1)
        return least


def _meetings(every: bool):
    """Function that finds pairs of possibly similar members in different components, from rows sorted by token.

    It gives enough pairs to join all components that such pairs connect, or ``every`` pair.
    """

    def pairs_of(token: int, rows: np.ndarray, outlines: list[bytes]) -> list[tuple[int, int, int]]:
        member, n, pos, label = rows.T
        drawn, out = _Outlines(outlines), []
        names, sizes = np.unique(label, return_counts=True)
        start, label = label, label.copy()
        main = names[np.argmax(sizes)]
        # Every pair apart has a member outside the largest component.
        done = np.zeros(len(rows), bool)
        for i in np.flatnonzero(start != main).tolist():
            done[i] = True
            left = np.minimum(n[i] - pos[i], n - pos)
            others = np.flatnonzero((label != label[i]) & ~done & (7 * left >= 3 * (n[i] + n)))
            if len(others):
                others = others[7 * drawn.differences(i, others) <= n[i] + n[others]]
            if len(others) and not every:
                found, first = np.unique(label[others], return_index=True)
                others = others[first]
                label[np.isin(label, found)] = label[i]
            out += [(token, min(member[i], x), max(member[i], x)) for x in member[others].tolist()]
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, outlines = np.zeros((0, 5), np.int64), []
        for batch in _then_none(batches):
            if batch is not None:
                new = [batch[c].to_numpy().astype(np.int64) for c in ("token", "member", "n", "pos", "label")]
                held, outlines = np.concatenate([held, np.stack(new, 1)]), outlines + batch["outline"].to_pylist()
            edge = np.flatnonzero(np.append(True, held[1:, 0] != held[:-1, 0])) if len(held) else np.zeros(0, np.int64)
            edge = edge if batch is not None else np.append(edge, len(held))
            out = []
            for lo, hi in zip(edge[:-1].tolist(), edge[1:].tolist()):
                out += pairs_of(int(held[lo, 0]), held[lo:hi, 1:], outlines[lo:hi])
            if len(edge):
                held, outlines = held[edge[-1] :], outlines[edge[-1] :]
            columns = zip(*out) if out else [[]] * 3
            yield pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in columns], ["token", "a", "b"])

    return run


def _open_rows(rows: DataFrame) -> DataFrame:
    """Rows of tokens under which several components meet."""
    several = rows.groupBy("token").agg(F.min("label").alias("lo"), F.max("label").alias("hi")).filter("lo < hi")
    return rows.join(several.select("token"), "token", "left_semi")


def _joined_late(docs: DataFrame, rows: DataFrame, components: DataFrame, links: DataFrame, k: int) -> DataFrame:
    """Components with the links between members that meet under a token but were in different components.

    ``pos`` is the token's place in a member's ordered shingles. Similar sets meet under the first
    shingle that they share, with enough shingles left behind it. Outlines rule out nearly all
    pairs that are not similar, so a few pairs join what belongs together. Where one of
    these is no link after all, fine outlines do the same, and at last every pair still apart is compared.
    """
    for bits, every in ((8, False), (32, False), (32, True)):
        labelled = rows.join(components.withColumnRenamed("id", "member"), "member", "left")
        apart = cut_lineage(_open_rows(labelled.select("token", "member", "n", "pos", F.coalesce("component", "member").alias("label"))))
        if apart.isEmpty():
            break
        outlines = _outlines(possibly_in(docs, apart.select("member").distinct()), k, bits).dropDuplicates(["member"])
        drawn = apart.join(outlines, "member").select("token", "member", "n", "pos", "label", "outline")
        drawn = drawn.repartition("token").sortWithinPartitions("token", "member")
        met = cut_lineage(drawn.mapInArrow(_meetings(every), "token long, a long, b long"))
        if met.isEmpty():
            break
        found = cut_lineage(similar_pairs(docs, met, k))
        links = cut_lineage(links.union(found))
        components = connected_components(links)
        failed = met.join(found, ["a", "b"], "left_anti").select("token").distinct()
        rows = rows.join(failed, "token", "left_semi")
    return components
