"""Language filters, hard negatives and term search on small made-up rows, against plain versions."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from snapline.llm import hard_negatives, language_filters, term_search
from snapline.llm.best_scores import BestScores

# Invented sentences in three languages, enough to tell them apart.
SENTENCES = {
    "en": "the river runs under the old bridge while children watch the boats and wait for their friends",
    "de": "der fluss fließt unter der alten brücke während die kinder den booten zusehen und auf freunde warten",
    "el": "το ποτάμι κυλάει κάτω από την παλιά γέφυρα ενώ τα παιδιά κοιτάζουν τις βάρκες",
}


def _language_rows(n=60):
    rng = random.Random(2)
    return [(i, " ".join(rng.choices(SENTENCES[lang].split(), k=12)), lang) for i in range(n) for lang in [list(SENTENCES)[i % 3]]]


def test_languages_of_odd_texts(spark):
    docs = spark.createDataFrame(_language_rows(), "doc_id long, text string, lang string")
    filters = language_filters.fit_languages(docs)
    assert sorted(filters.languages) == sorted(SENTENCES)
    texts = ["The OLD bridge!!", "Die Kinder warten", "ΤΑ ΠΑΙΔΙΑ", None, "", " 12 % 34 ", "brücke " * 50_000, "the bridge", "the bridge", "x"]
    odd = spark.createDataFrame([(i, t, "el", 0.5) for i, t in enumerate(texts)], "doc_id long, text string, lang string, score double")
    got = {r.doc_id: r for r in language_filters.predict_languages(odd, filters).collect()}
    assert [got[i].lang_pred for i in range(9)] == ["en", "de", "el", "und", "und", "und", "de", "en", "en"]
    assert got[9].lang_pred in SENTENCES and all(0 <= r.score <= 1 for r in got.values())


def test_more_languages_than_bits_in_a_word(spark):
    rows = [(i, chr(0x4E00 + i // 3) * 9, f"l{i // 3}") for i in range(210)] + [(999, "abc", None), (998, None, "l1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = language_filters.predict_languages(docs, language_filters.fit_languages(docs)).join(docs, "doc_id")
    assert got.filter("lang is not null and text is not null and lang_pred != lang").count() == 0


def test_no_labels_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    nothing = language_filters.fit_languages(docs)
    assert [tuple(r) for r in language_filters.predict_languages(docs, nothing).collect()] == [(1, "und", 0.0)]
    assert language_filters.predict_languages(docs.limit(0), nothing).count() == 0


def test_filters_hold_every_usual_gram(spark):
    rows = _language_rows()
    filters = language_filters.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    import pyarrow as pa

    hits, n = language_filters.language_hits(pa.array([f" {t} " for _, t, _ in rows]), filters.slots, 3)
    own = hits[np.arange(len(rows)), [list(filters.languages).index(lang) for _, _, lang in rows]]
    assert (own == n).all() and (filters.false_rates() < 0.01).all()


def test_languages_held_out(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    filters = language_filters.fit_languages(docs.filter("doc_id % 3 > 0"))
    held = language_filters.predict_languages(docs.filter("doc_id % 3 = 0"), filters).join(docs, "doc_id").dropna(subset=["lang"])
    assert held.filter("lang = lang_pred").count() > 0.97 * held.count()


def _brute_force_negatives(rows, is_anchor):
    rows = [(i, np.floor(256 * np.array(v, float)).astype(int), label) for i, v, label in rows
            if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, va, la in rows:
        if is_anchor(a):
            scored = sorted((-int(va @ v), i, label) for i, v, label in rows)
            for minus, p, _ in [x for x in scored if x[2] == la and x[1] != a][:5]:
                far = [x for x in scored if x[2] != la and 50 * -minus <= 100 * -x[0] <= 95 * -minus][:3]
                out += [(a, p, k + 1, i, -minus, -m) for k, (m, i, _) in enumerate(far)]
    return sorted(out)


def test_negatives_equal_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(4)
    middles = rng.normal(size=(6, 8))
    rows = [(i, (middles[i % 6] * rng.uniform(0.1, 2) + rng.normal(size=8) * 0.4).tolist(), int(rng.integers(3))) for i in range(900)]
    rows += [(1000 + i, [1.0] * 8, i % 3) for i in range(300)]  # a third are copies of one vector
    rows += [(2000, None, 1), (2005, [0.0] * 8, 1), (2010, [math.nan] * 8, 1), (2015, [None] + [0.5] * 7, 1), (2020, [0.5] * 8, None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(5)
    exact = [(r.vec_id, r.embedding, r.label) for r in table.collect()]
    monkeypatch.setattr(hard_negatives, "CHUNK_BYTES", 16 * 200)
    monkeypatch.setattr(hard_negatives, "GROUP_ANCHORS", 16)
    got = hard_negatives.mine_hard_negatives(table.withColumn("score", F.lit(1)), F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, got.collect())) == _brute_force_negatives(exact, lambda i: i % 5 == 0)
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_members_stop_early_and_miss_nothing():
    rng = np.random.default_rng(1)
    anchors = np.floor(256 * (np.eye(16)[0] + rng.normal(size=(20, 16)) * 0.02))
    vectors = np.floor(256 * np.concatenate([np.eye(16)[0] + rng.normal(size=(1500, 16)) * 0.1, rng.normal(size=(20_000, 16)) * 0.1]))
    best, ids = BestScores(20, 5), np.arange(len(vectors))
    free = np.full((20, 1), np.iinfo(np.int64).max)
    computed = hard_negatives.walk_list([best], anchors, lambda m, r: np.ones((len(m), len(r)), bool), -free, free, vectors, ids)
    assert computed < 0.3 * 20 * len(vectors)
    assert (best.scores == -np.sort(-(anchors @ vectors.T), axis=1)[:, :5]).all()


def _brute_force_ranking(docs, items, k=50):
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

    def terms(text):
        return pattern.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    counts = {i: Counter(terms(t)) for i, t in docs if terms(t)}
    n, total = len(counts), sum(sum(c.values()) for c in counts.values())
    df, out = Counter(w for c in counts.values() for w in c), []
    for item in {i for i, _ in items}:
        wanted, scored = set().union(*(terms(t) for i, t in items if i == item)), []
        for doc, c in counts.items():
            m = 50 + 50 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * m)) for w in wanted & set(c))
            scored += [(-score, doc)] if score > 0 else []
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


def test_ranking_equals_a_plain_loop(spark, monkeypatch):
    rng = random.Random(6)
    words = ["alpha", "Beta", "été", "ÉTÉ", "x1", "漢字", "a", "aa", "a_a", "b-a", "\x00", "naïve", "{aa}"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 40)))) for i in range(300)] + [(900, None), (901, ""), (902, "%%"), (903, "aa " * 100_000)]
    docs += [(1000 + i, "alpha été") for i in range(120)]  # ties beyond the last rank
    items = [(1, "alpha été!"), (2, "AA x1"), (3, "none of these"), (4, None), (5, "a a a"), (5, "漢字"), (6, "%"), (2, "AA x1")]
    tables = [spark.createDataFrame(rows, f"{key} long, text string").withColumn("score", F.lit("x")) for rows, key in ((docs, "doc_id"), (items, "item_id"))]
    expected = _brute_force_ranking(docs, items)
    assert sorted(map(tuple, term_search.rank_documents(*tables).collect())) == expected
    monkeypatch.setattr(term_search, "BLOCK_ITEMS", 3)
    assert sorted(map(tuple, term_search.rank_documents(*tables).collect())) == expected
    assert term_search.rank_documents(tables[0].limit(0), tables[1]).count() == 0
    assert term_search.rank_documents(tables[0], tables[1].limit(0)).count() == 0
