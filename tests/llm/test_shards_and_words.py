"""Shards, ranked search and spelling variants against brute force, on small rows that the tests
build. All texts are made up."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tablekit.llm import ranked_search, sharding, spelling_variants
from tablekit.llm.ranked_search import ranked_documents
from tablekit.llm.sharding import shard_records
from tablekit.llm.spelling_variants import variant_groups, word_counts

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LETTERS = re.compile(r"[A-Za-zÀ-ÿ]+")
ODD = [None, "", " \n,.", "one", "Ünlike naïve", "no no no " * 400, "x" * 3000]
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sizes(rows):
    return {shard: sum(16 + len((r.text or "").encode()) for r in rows if r.shard == shard) for shard in {r.shard for r in rows}}


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(4)
    common = [f"w{n}" for n in range(30)]
    return ODD + [" ".join(pick.choices(common, k=pick.randrange(1, 60)) + [f"rare{n % 50}"] * (n % 4)) for n in range(500)]


def test_shards_are_nearly_equal_and_numbered_without_gaps(spark, texts):
    rows = [(n, text, "kept") for n, text in enumerate(texts)] + [(9, "hot " * 20, "hot")] * 400
    found = shard_records(spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(3), 6).collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter(row[:2] for row in rows)
    for shard in range(6):
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(sum(r.shard == shard for r in found)))
    size = sizes(found)
    assert len(size) == 6 and max(size.values()) - min(size.values()) < 2 * 3016  # the longest texts
    # Only the text that many rows repeat is divided.
    assert all(len({r.shard for r in found if r.text == text}) == 1 for text in texts)


def test_overfull_ranges_are_subdivided(spark, texts, monkeypatch):
    monkeypatch.setattr(sharding, "SPLITTERS_PER_ROUND", 3)
    found = shard_records(spark.createDataFrame([(t,) for t in texts], "text string"), 5).collect()
    assert len(found) == len(texts) and max(sizes(found).values()) - min(sizes(found).values()) < 2 * 3016


def test_a_record_larger_than_a_shard_stays_whole(spark):
    found = shard_records(spark.createDataFrame([("a",), ("b" * 9999,), ("c",)], "text string"), 4).collect()
    assert len(found) == 3 and all(0 <= r.shard < 4 for r in found)


def ranked(texts, queries, k):
    counts = [Counter(TERM.findall((t or "").translate(LOWER))) for t in texts]
    docs, total = sum(map(bool, counts)), sum(sum(c.values()) for c in counts)
    out = []
    for query, text in queries.items():
        scores = []
        for n, own in enumerate(counts):
            length = 50 + 50 * sum(own.values()) * docs // total
            score = 0
            for term in set(TERM.findall((text or "").translate(LOWER))) & own.keys():
                weight = math.floor(1000 * math.log((2 * docs + 2) / (2 * sum(term in c for c in counts) + 1)))
                score += weight * (10**9 * own[term] // (1000 * own[term] + 20 * length))
            scores.append((-score, n))
        out += [(query, rank, n, -score) for rank, (score, n) in enumerate(sorted(scores)[:k], 1) if score]
    return out


@pytest.mark.parametrize("leaf", [1, ranked_search.LEAF_POSTINGS])
def test_ranked_documents_match_brute_force(spark, texts, monkeypatch, leaf):
    monkeypatch.setattr(ranked_search, "LEAF_POSTINGS", leaf)  # 1 splits intervals to the end
    monkeypatch.setattr(ranked_search, "BLOCK_DOCUMENTS", 100)
    queries = {1: "W1, w2 rare7 w2", 2: "unseen", 3: None, 4: "ÜNLIKE no", 5: " ".join(f"w{n}" for n in range(30)), 6: ""}
    docs = spark.createDataFrame([(n, t, 1) for n, t in enumerate(texts)], "doc_id long, text string, score int").repartition(3)
    items = spark.createDataFrame(list(queries.items()), "query_id int, text string")
    assert sorted(tuple(r) for r in ranked_documents(docs, items, k=20).collect()) == ranked(texts, queries, 20)


def test_rows_of_a_query_id_form_one_query(spark):
    docs = spark.createDataFrame([(1, "red fox"), (1, "red fox"), (None, "red"), (3, "blue")], "doc_id long, text string")
    parts = spark.createDataFrame([("q", "red"), ("q", "fox"), ("q", "fox")], "query_id string, text string")
    whole = spark.createDataFrame([("q", "fox red")], "query_id string, text string")
    found = ranked_documents(docs, parts).collect()
    assert [(r.query_id, r.rank, r.doc_id) for r in found] == [("q", 1, 1), ("q", 2, 1)] and found == ranked_documents(docs, whole).collect()


def variants(texts):
    counts = Counter(w for t in texts for w in LETTERS.findall((t or "").translate(LOWER)) if len(w) >= 6)
    n = {w: c for w, c in counts.items() if c >= 5}

    def near(a, b):
        short, long = sorted((a, b), key=len)
        if len(short) == len(long):
            return sum(x != y for x, y in zip(a, b)) == 1
        return any(long[:at] + long[at + 1 :] == short for at in range(len(long)))

    close = {w: sorted((v for v in n if near(w, v)), key=lambda v: (-n[v], v)) for w in n}
    form = {w: next((v for v in close[w][:1] if n[v] >= 5 * n[w]), None) for w in n}

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w], root(w), n[w], len(close[w]), n.get(form[w])) for w in n)


@pytest.mark.parametrize("part", [2, spelling_variants.PART_WORDS])
def test_variants_match_brute_force(spark, monkeypatch, part):
    monkeypatch.setattr(spelling_variants, "PART_WORDS", part)  # 2 deals shared parts again and again
    pick, words = random.Random(8), ["aaaaaa", "aaaaaaa", "ababab", "bababa", "ábcdeÿ", "abcdeÿ", "z" * 300, "z" * 299]
    for _ in range(150):
        word = list(pick.choice(words))
        at = pick.randrange(len(word))
        word[at : at + pick.randrange(2)] = pick.choices("abÿ", k=pick.randrange(1, 3))
        words.append("".join(word))
    texts = [*ODD, *[f"{w.upper()}-{w}, " * pick.choice([3, 3, 20, 200, 2000]) for w in words if len(w) >= 6]]
    table = spark.createDataFrame([(t, 1) for t in texts], "text string, word int").repartition(3)
    want = variants(texts)
    assert sorted(tuple(r) for r in variant_groups(word_counts(table)).collect()) == want
    assert any(form and root != form for _, form, root, *_ in want)


def test_without_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    one = spark.createDataFrame([(1, "one")], "query_id long, text string")
    assert shard_records(docs, 3).count() == 0
    assert ranked_documents(docs, one).count() == 0 and ranked_documents(docs, one.where("false")).count() == 0
    assert variant_groups(word_counts(docs)).count() == 0
