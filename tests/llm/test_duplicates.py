"""Duplicate searches against plain comparisons on small made-up texts."""

from __future__ import annotations

import hashlib
import random

import pytest

from snapline.llm import shingle_links
from snapline.llm.exact_duplicates import mark_duplicates
from snapline.llm.id_filter import possibly_in
from snapline.llm.repeated_passages import repeated_passages, without_passages
from snapline.llm.shingle_links import near_duplicates

DOCS = "doc_id long, text string, a string, n int, hash int, prefix string"
RNG = random.Random(7)
WORDS = ["".join(RNG.choices("abcdefgh", k=5)) for _ in range(500)]


def _prose(n):
    return RNG.choices(WORDS, k=n)


def _frame(spark, texts):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, x, "x", 1, 2, None) for i, x in enumerate(texts)], DOCS)


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_equal_texts(spark, keep):
    texts = ["same"] * 300 + ["", None, "Same", "same ", "x" * 200_000, "x" * 200_000 + "y"]
    groups = {}
    for i, x in enumerate(texts):
        groups.setdefault(x or "", []).append(i)
    got = mark_duplicates(_frame(spark, texts), keep=keep).collect()
    assert len(got) == len(texts)
    for r in got:
        group = groups[texts[r.doc_id] or ""]
        best = min(group) if keep == "smallest" else max(group)
        digest = hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
        assert tuple(r) == (r.doc_id, best, len(group), r.doc_id == best, digest)


def test_near_duplicates_match_all_pairs(spark):
    texts = ["", None, " \n", "one two", "ONE  two", "one two three"]
    for size in (8, 40, 200):
        base = _prose(size)
        for changes in range(40):  # a family of copies, larger than a short run
            copy = list(base)
            for _ in range(changes % 9):
                copy[RNG.randrange(size)] = RNG.choice(WORDS)
            texts.append(" ".join(copy))
    sets = []
    for x in texts:
        words = (x or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                lo, hi = sorted((component[i], component[j]))
                component = [lo if c == hi else c for c in component]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(_frame(spark, texts)).collect()}
    assert got == {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, component))}


def test_a_large_family_needs_few_comparisons(spark, monkeypatch):
    """Copies with changes of their own, many of them just too different from each other."""
    base, texts, compared = _prose(150), [], []
    for _ in range(400):
        copy = list(base)
        for at in RNG.sample(range(150), RNG.randrange(8)):
            copy[at] = RNG.choice(WORDS)
        texts.append(" ".join(copy))
    exact = shingle_links.similar_pairs

    def counted(docs, pairs, k):
        compared.append(pairs.select("a", "b").distinct().count())
        return exact(docs, pairs, k)

    monkeypatch.setattr(shingle_links, "similar_pairs", counted)
    assert near_duplicates(_frame(spark, texts)).count() == len(texts)
    assert sum(compared) < 5 * len(texts)


def test_passages_are_found_and_cut(spark):
    passage = _prose(80)
    changed = [*passage[:40], "new", *passage[41:]]
    texts = [_prose(60) + passage + _prose(30), _prose(20) + changed + _prose(90), _prose(200), passage, []]
    docs = _frame(spark, [" ".join(x) for x in texts])
    found = repeated_passages(docs)
    got = {r.doc_id: r for r in found.collect()}
    assert set(got) == {1, 3} and {r.source_id for r in got.values()} == {0}
    text = " ".join(texts[1])
    assert text[got[1].begin : got[1].end] == " ".join(changed) and got[1].similarity == 79 / 80
    left = {r.doc_id: r.text for r in without_passages(docs, found).collect()}
    assert set(left) == {0, 1, 2, 4} and left[1].split() == texts[1][:20] + texts[1][100:]


def test_all_equal_passages_are_found(spark):
    """Passages whose parts stand in other documents too, and passages that repeat a line."""
    mosaic, line = _prose(100), _prose(15)
    parts = [mosaic[lo : lo + 45] for lo in (0, 20, 40, 55)]
    texts = [_prose(30) + x + _prose(30) for x in parts]
    texts += [_prose(9) + mosaic + _prose(40), *[_prose(5) + x for x in parts], _prose(70) + mosaic]
    texts += [_prose(20) + line * 6 + _prose(20), _prose(33) + line * 4, line * 9 + _prose(8), ["same"] * 70, _prose(9) + ["same"] * 130]
    found = repeated_passages(_frame(spark, [" ".join(x) for x in texts])).collect()
    seen = set()
    for i, words in enumerate(texts):
        runs = [tuple(words[at : at + 50]) for at in range(len(words) - 49)]
        shared = {at + k for at, run in enumerate(runs) if run in seen for k in range(50)}
        seen.update(runs)
        covered = {k for r in found if r.doc_id == i for k in range(len(words)) if r.begin <= len(" ".join(words[:k])) + (k > 0) < r.end}
        assert shared <= covered, i
        assert len(covered - shared) <= 3


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert mark_duplicates(none).count() == near_duplicates(none).count() == repeated_passages(none).count() == 0


def test_rows_are_dropped_early_without_python(spark):
    docs = spark.range(-3000, 3000).withColumnRenamed("id", "doc_id")
    kept = possibly_in(docs, spark.range(-100, 100).union(spark.range(5, 6)))
    plan = kept._jdf.queryExecution().toString()
    assert "BroadcastHashJoin" in plan and "Python" not in plan
    found = [r.doc_id for r in kept.collect()]
    assert len(found) == len(set(found)) < 210 and set(range(-100, 100)) <= set(found)
    assert possibly_in(docs, docs.limit(0)).count() == 0
