"""Finding documents that contain benchmark items, by greedy string tiling.

A document and an item are compared when they share a run of ``SEED_WORDS`` words. The
longest common run that is still free in both is marked as a tile, again and again, until
no run of that length is left. The share of the item's words under tiles tells how much of
it the document gives away, in whatever order its passages come.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.text_arrays import Words, chunks, mix, texts_of, words_of
from tablekit.sources.tables import read_table

SEED_WORDS = 5
COVERAGE = 0.5
BLOCK_BYTES = 16_000_000
"""Item text that goes to the tasks at once; a larger benchmark takes several passes."""

PAIR_ROWS = 4_000_000
"""Places of shared seeds that a task looks at together."""

_FILTER_BITS = 22
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_RESULT = (
    "doc_id long, item_id long, item_words long, matched_words long, coverage double, "
    "tiles array<struct<doc_word: long, item_word: long, words: long>>"
)


def _seeds(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(word position, hash) of every run of ``size`` words inside one document."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    value = np.zeros(n, np.uint64)
    for step in range(size):
        value = value * np.uint64(0x100000001B3) + words.hash[step : step + n]
    at = np.flatnonzero(words.doc[:n] == words.doc[size - 1 :])
    return at, mix(value[at])


class _Side:
    """One text's words, with the hash of any run of them and the words that are still free."""

    def __init__(self, words: np.ndarray, places: np.ndarray):
        n = len(words) + 1
        # The hash of a run is a difference of running sums, brought back to the run's own start.
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * _powers(_BASE, n - 1), dtype=np.uint64)])
        self.back = _powers(_BASE_INVERSE, n)
        self.used = np.zeros(n, bool)
        self.used[-1] = True
        self.places = places
        self._measure()

    def _measure(self) -> None:
        """How many free words follow each place, itself included."""
        taken = np.flatnonzero(self.used)
        self.free = taken[np.searchsorted(taken, self.places)] - self.places

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """(place, hash) of the free runs of ``length`` words."""
        at = self.places[self.free >= length]
        return at, (self.sums[at + length] - self.sums[at]) * self.back[at]

    def mark(self, start: int, length: int) -> None:
        self.used[start : start + length] = True
        self._measure()


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def _first_common(doc: _Side, item: _Side, length: int) -> tuple[int, int] | None:
    """The first run of ``length`` words that is free in both texts."""
    there, wanted = item.runs(length)
    if not len(there):
        return None
    here, found = doc.runs(length)
    wanted, first = np.unique(wanted, return_index=True)
    match = np.minimum(np.searchsorted(wanted, found), len(wanted) - 1)
    hits = wanted[match] == found
    at = int(np.argmax(hits)) if len(hits) else 0
    return (int(here[at]), int(there[first[match[at]]])) if hits.any() else None


def greedy_tiles(
    doc_words: np.ndarray, item_words: np.ndarray, size: int, places: np.ndarray | None = None
) -> list[tuple[int, int, int]]:
    """Tiles (document word, item word, length), longest first, from the hashes of both texts' words.

    The longest run of words that is common and free in both is found by bisection on its length,
    comparing rolling hashes; among equally long ones the first in the document wins, then the first
    in the item. Memory grows with the words of the texts, however often they repeat. ``places``
    are the document's words at which a common run can start, if known.
    """
    doc = _Side(doc_words, np.arange(len(doc_words)) if places is None else places)
    item = _Side(item_words, np.arange(len(item_words)))
    tiles = []
    longest = min(len(doc_words), len(item_words))
    while longest >= size:
        found = _first_common(doc, item, longest)  # often as long as the tile before
        if found is None:
            low, high = size - 1, longest - 1
            while low < high:
                middle = (low + high + 1) // 2
                hit = _first_common(doc, item, middle)
                if hit is None:
                    high = middle - 1
                else:
                    low, found = middle, hit
            longest = low
        if found is None:
            break
        tiles.append((*found, longest))
        doc.mark(found[0], longest)
        item.mark(found[1], longest)
    return tiles


def _candidates(doc: np.ndarray, seed: np.ndarray, value: np.ndarray, at: np.ndarray, item_of: np.ndarray):
    """(document, item, item words at which a shared seed starts) of all pairs that share one.

    ``seed`` is the place of each document's seed in the sorted item seeds ``value``. A seed counts
    once for a document, so a pair gives no more rows than the item has words.
    """
    doc, seed = np.divmod(np.unique(doc * len(value) + seed), len(value))
    count = np.searchsorted(value, value[seed], "right") - seed
    totals = np.bincount(doc, count).astype(np.int64)
    block = ((np.cumsum(totals) - totals) // PAIR_ROWS)[doc]
    for part in np.split(np.arange(len(doc)), np.flatnonzero(np.diff(block)) + 1):
        n = count[part]
        there = at[np.repeat(seed[part] - (np.cumsum(n) - n), n) + np.arange(n.sum())]
        here = np.repeat(doc[part], n)
        order = np.lexsort((there, here))  # items follow each other, so this also sorts by item
        here, there = here[order], there[order]
        for group in np.split(np.arange(len(here)), np.flatnonzero(np.diff(here) | np.diff(item_of[there])) + 1):
            if len(group):
                yield int(here[group[0]]), int(item_of[there[group[0]]]), there[group]


def _match(item_ids: list[int], item_texts: list[str], size: int, coverage: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = words_of(texts_of(pa.array(item_texts, pa.string())))
        lengths = np.diff(items.first)
        at, value = _seeds(items, size)
        if not len(value):
            return
        order = np.argsort(value, kind="stable")
        at, value = at[order], value[order]
        likely = np.zeros(1 << _FILTER_BITS, bool)
        likely[value >> np.uint64(64 - _FILTER_BITS)] = True
        for batch in batches:
            ids = batch.column("doc_id")
            for first, _, texts in chunks(batch.column("text")):
                words = words_of(texts)
                place, seed = _seeds(words, size)
                maybe = likely[seed >> np.uint64(64 - _FILTER_BITS)]
                place, seed = place[maybe], seed[maybe]
                low = np.minimum(np.searchsorted(value, seed), len(value) - 1)
                place, low = place[value[low] == seed], low[value[low] == seed]
                rows = []
                for d, i, starts in _candidates(words.doc[place], low, value, at, items.doc):
                    need = coverage * lengths[i]
                    if np.minimum(np.diff(starts), size).sum() + size < need:
                        continue  # even overlapping matches cover too little
                    places = place[slice(*np.searchsorted(place, words.first[d : d + 2]))]
                    begin, end = places[0], places[-1] + size
                    own = items.hash[items.first[i] : items.first[i + 1]]
                    tiles = greedy_tiles(words.hash[begin:end], own, size, places - begin)
                    matched = sum(t[2] for t in tiles)
                    if matched >= need:
                        before = int(begin - words.first[d])
                        rows.append(
                            {
                                "doc_id": ids[first + d].as_py(),
                                "item_id": item_ids[i],
                                "item_words": int(lengths[i]),
                                "matched_words": matched,
                                "coverage": matched / int(lengths[i]),
                                "tiles": [{"doc_word": a + before, "item_word": b, "words": n} for a, b, n in sorted(tiles)],
                            }
                        )
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=_SCHEMA)

    return run


_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("item_id", pa.int64()),
        ("item_words", pa.int64()),
        ("matched_words", pa.int64()),
        ("coverage", pa.float64()),
        ("tiles", pa.list_(pa.struct([("doc_word", pa.int64()), ("item_word", pa.int64()), ("words", pa.int64())]))),
    ]
)


def contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, seed_words: int = SEED_WORDS, coverage: float = COVERAGE
) -> DataFrame:
    """Documents (doc_id, text) that hold at least the share ``coverage`` of a benchmark item's
    (item_id, text) words in common runs of ``seed_words`` words or more, ignoring the case of A-Z.

    Returns one row per document and item: doc_id, item_id, item_words, matched_words,
    coverage, tiles (places and lengths of the common runs). Null and empty texts match
    nothing, and neither do items of fewer than ``seed_words`` words, which say too little.
    Equal items are each reported; repeated rows of an item count once, repeated documents
    as often as they occur. Other columns are ignored.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", "text").where("text is not null").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    found = spark.createDataFrame([], _RESULT)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        if part:
            match = _match([r["item_id"] for r in part], [r["text"] for r in part], seed_words, coverage)
            found = found.union(docs.select("doc_id", "text").mapInArrow(match, _RESULT))
    return found


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of the documents table that give away items of the benchmark table."""
    return contaminated_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
