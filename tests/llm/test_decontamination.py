"""Greedy string tiling against a plain version that tries every common run."""

import random
import resource

import numpy as np
import pyarrow as pa
import pytest

from tablekit.llm.decontamination import _match, contaminated_documents, greedy_tiles


def plain_tiles(doc, item, size):
    doc, item, tiles = list(doc), list(item), []
    while True:
        best = (size - 1, 0, 0)
        for a in range(len(doc)):
            for b in range(len(item)):
                n = 0
                while a + n < len(doc) and b + n < len(item) and doc[a + n] is not None and doc[a + n] == item[b + n]:
                    n += 1
                if n > best[0]:
                    best = (n, a, b)
        n, a, b = best
        if n < size:
            return tiles
        tiles.append((a, b, n))
        doc[a : a + n] = item[b : b + n] = [None] * n


@pytest.mark.parametrize("kinds", [1, 2, 3, 9])
def test_tiles_match_a_plain_search(kinds):
    pick = random.Random(kinds)
    for _ in range(60):
        doc, item = ([pick.randrange(kinds) for _ in range(pick.randrange(45))] for _ in range(2))
        item = item + doc[5:20] if pick.random() < 0.5 else item
        hashes = np.random.default_rng(1).integers(0, 1 << 63, kinds).astype(np.uint64)
        found = greedy_tiles(hashes[np.array(doc, int)], hashes[np.array(item, int)], 3)
        assert found == plain_tiles(doc, item, 3)


def test_documents_match_a_plain_search(spark):
    """Made-up texts of few words, with repeated rows, ties, null and empty texts."""
    pick = random.Random(5)
    text = lambda n: " ".join(pick.choice("abcd") for _ in range(n))
    docs = [(n, text(pick.randrange(60)), "x") for n in range(80)] + [(80, None, "x"), (81, "", "x"), (82, " \n", "x")]
    docs += docs[:5]
    items = [(n, text(pick.randrange(3, 25))) for n in range(12)] + [(12, None), (13, "")]
    want = []
    for number, doc, _ in docs:
        for item, words in items:
            size = len((words or "").split())
            tiles = plain_tiles((doc or "").split(), (words or "").split(), 5)
            if tiles and sum(t[2] for t in tiles) >= 0.5 * size:
                want.append((number, item, size, sorted(tiles)))
    table = spark.createDataFrame(docs, "doc_id long, text string, item_id string")
    found = contaminated_documents(table, spark.createDataFrame(items + items[:2], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.item_words, [tuple(t) for t in r.tiles]) for r in found) == sorted(want)
    assert len(want) > 20


def test_one_word_repeated_in_a_very_long_text():
    text = pa.RecordBatch.from_pydict({"doc_id": [1], "text": ["no " * 2_000_000]})
    before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    found = [r for b in _match([7], ["no " * 100], 5, 0.5)(iter([text])) for r in b.to_pylist()]
    assert [(r["item_id"], r["matched_words"]) for r in found] == [(7, 100)]
    assert resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before < 1_200_000  # kilobytes
