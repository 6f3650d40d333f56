"""Ranked search for words, exact to the last of the k best documents.

Every task indexes its documents in blocks: posting lists in document order, with each posting's
share of a score, and a sparse table that tells the largest share in any stretch of a list. For a
query, an interval of documents can score no more than the sum of its terms' largest shares there.
The interval of highest bound is split first, at the document that holds its largest share, until
no interval can reach the k best scores any more.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.llm.text_arrays import Texts, chunks, texts_of, words_of
from tablekit.sources.tables import read_table
from tablekit.workspace import scratch_path

BLOCK_DOCUMENTS = 8_192
BLOCK_POSTINGS = 2_000_000
"""A block of documents is indexed when it reaches either size."""
QUERY_BYTES = 16_000_000
"""Queries are answered in rounds of about this much text."""
SPLIT_AT_ONCE = 16
LEAF_POSTINGS = 4_096
"""An interval with fewer postings of the query is added up instead of split."""

_GAPS = np.ones(256, bool)
_GAPS[128:] = _GAPS[48:58] = _GAPS[65:91] = _GAPS[97:123] = False


def term_hashes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """(document, hash) of every term: a run of ASCII letters, digits and any non-ASCII
    characters, with A-Z lower-cased."""
    words = words_of(texts, gaps=_GAPS)
    return words.doc, words.hash


class IntervalIndex:
    """Posting lists of one block, end to end, and the range-maximum table over them.

    ``term``, ``doc`` and ``share`` describe the postings; documents count from 0 in the block.
    """

    def __init__(self, ids: np.ndarray, term: np.ndarray, doc: np.ndarray, share: np.ndarray):
        order = np.lexsort((doc, term))
        self.ids, self.doc, self.share = ids, doc[order], share[order]
        self._place = term[order].astype(np.int64) * len(ids) + self.doc  # sorted
        longest = int(np.bincount(term).max(initial=1))
        best = np.arange(len(order), dtype=np.int32)
        self._best = [best]  # level j: where the largest of 2^j postings from here on lies
        while 2 << len(self._best) - 1 <= longest:
            step = 1 << len(self._best) - 1
            a, b = best[:-step], best[step:]
            best = np.where(self.share[a] >= self.share[b], a, b)
            self._best.append(best)
        self._start = np.cumsum([0, *map(len, self._best)])
        self._best = np.concatenate(self._best)

    def _find(self, terms: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """Each term's first posting at or after each document."""
        return np.searchsorted(self._place, terms * len(self.ids) + doc[:, None])

    def _largest(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Position of the largest share in every non-empty stretch low:high, else 0."""
        level = np.frexp(np.maximum(high - low, 1))[1] - 1
        start = self._start[level]
        some = high > low
        a = self._best[np.where(some, start + low, 0)]
        b = self._best[np.where(some, start + high - (1 << level), 0)]
        return np.where(self.share[a] >= self.share[b], a, b)

    def _sum_up(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(documents, scores) of all that the given stretches of postings hold."""
        low, count = low.ravel(), (high - low).ravel()
        end = np.cumsum(count)
        at = np.repeat(low - end + count, count) + np.arange(end[-1])
        score = np.bincount(self.doc[at], weights=self.share[at]).astype(np.int64)  # below 2^53, so exact
        docs = np.flatnonzero(score)
        return docs, score[docs]

    def search(self, terms: np.ndarray, k: int, best: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """``best`` (ids, scores), joined by this block's documents if they are among the k best."""
        low = self._find(terms, np.zeros(1, np.int64))
        high = self._find(terms, np.full(1, len(self.ids)))
        while len(low) and len(self.doc):
            top = self._largest(low, high)
            share = np.where(high > low, self.share[top], 0)
            bound = share.sum(axis=1)
            least = best[1][-1] if len(best[1]) == k else 1
            open_ = np.flatnonzero(bound >= least)
            open_ = open_[np.argsort(-bound[open_], kind="stable")]
            now, later = open_[:SPLIT_AT_ONCE], open_[SPLIT_AT_ONCE:]
            if not len(now):
                break
            small = (high[now] - low[now]).sum(axis=1) <= LEAF_POSTINGS
            found = []
            if small.any():
                found.append(self._sum_up(low[now[small]], high[now[small]]))
            now = now[~small]
            parts = [(low[later], high[later])]
            if len(now):
                middle = self.doc[top[now, share[now].argmax(axis=1)]]
                before, after = self._find(terms, middle), self._find(terms, middle + 1)
                found.append(self._sum_up(before, after))
                parts += [(low[now], before), (after, high[now])]
            low, high = (np.concatenate(side) for side in zip(*parts))
            best = best_of([best, *((self.ids[docs], score) for docs, score in found)], k)
        return best


def best_of(found: list[tuple[np.ndarray, np.ndarray]], k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores of all (ids, scores), equal ones by id."""
    ids, scores = (np.concatenate(side) for side in zip(*found))
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _postings(vocabulary: np.ndarray):
    """Per document: how many terms it has, which of the sorted ``vocabulary`` and how often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, texts in chunks(batch.column("text")):
                doc, hashes = term_hashes(texts)
                place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                asked = vocabulary[place] == hashes
                key, times = np.unique(doc[asked] * len(vocabulary) + place[asked], return_counts=True)
                offsets = np.searchsorted(key, np.arange(len(texts) + 1) * len(vocabulary)).astype(np.int32)
                lists = [
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype(np.int32)))
                    for values in (key % len(vocabulary), times)
                ]
                counts = np.bincount(doc, minlength=len(texts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[row:end], pa.array(counts), *lists], names=["doc_id", "n", "terms", "times"]
                )

    return run


def _search_blocks(queries: list[np.ndarray], weights: np.ndarray, docs: int, terms: int, k: int):
    """The k best documents of each query among a task's postings."""

    def index(batches: list[pa.RecordBatch]) -> IntervalIndex:
        table = pa.Table.from_batches(batches).combine_chunks()
        ids = table["doc_id"].to_numpy()
        lists = table["terms"].combine_chunks()
        term = lists.flatten().to_numpy()
        times = table["times"].combine_chunks().flatten().to_numpy().astype(np.int64)
        doc = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy())
        length = 50 + 50 * table["n"].to_numpy() * docs // terms  # in percent of the mean, half of it damped
        share = weights[term] * (1_000_000_000 * times // (1000 * times + 20 * length[doc]))
        return IntervalIndex(ids, term, doc, share)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        held: list[pa.RecordBatch] = []

        def search() -> None:
            block = index(held)
            for n, query in enumerate(queries):
                best[n] = block.search(query, k, best[n])
            held.clear()

        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_DOCUMENTS // 4):
                held.append(batch.slice(at, BLOCK_DOCUMENTS // 4))
                rows = sum(b.num_rows for b in held)
                if rows >= BLOCK_DOCUMENTS or sum(len(b.column("terms").flatten()) for b in held) >= BLOCK_POSTINGS:
                    search()
        if held:
            search()
        for n, (ids, scores) in enumerate(best):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), n)), pa.array(ids), pa.array(scores)], names=["query", "doc_id", "score"])

    return run


def _answer(docs: DataFrame, asked: list, id_type: str, k: int) -> DataFrame:
    """``ranked_documents`` for queries (id, text) that fit into one round."""
    spark = docs.sparkSession
    doc, hashes = term_hashes(texts_of(pa.array([text for _, text in asked], pa.large_string())))
    vocabulary, term = np.unique(hashes, return_inverse=True)
    terms_of: dict = {}
    for (query_id, _), terms in zip(asked, np.split(term, np.searchsorted(doc, np.arange(1, len(asked))))):
        terms_of.setdefault(query_id, []).append(terms)
    queries = {i: np.unique(np.concatenate(parts)) for i, parts in terms_of.items()}
    queries = {i: terms for i, terms in queries.items() if len(terms)}
    schema = f"query_id {id_type}, rank int, doc_id long, score long"
    if not queries:
        return spark.createDataFrame([], schema)

    path = scratch_path(spark, "search-postings")
    found = docs.mapInArrow(_postings(vocabulary), "doc_id long, n long, terms array<int>, times array<int>")
    found.where("n > 0").write.parquet(path)
    found = spark.read.parquet(path)
    count, total = found.agg(F.count("n"), F.sum("n")).first()
    holders = np.zeros(len(vocabulary))
    for r in found.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # a row per query term
        holders[r["term"]] = r["count"]
    weights = np.array([math.floor(1000 * math.log((2 * count + 2) / (2 * h + 1))) for h in holders], np.int64)

    best = found.mapInArrow(_search_blocks(list(queries.values()), weights, count, total or 1, k), "query long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = spark.createDataFrame(list(enumerate(queries)), f"query long, query_id {id_type}")
    return best.join(F.broadcast(names), "query").select("query_id", "rank", "doc_id", "score")


def ranked_documents(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents (doc_id, text) that score highest for each query (query_id, text).

    Returns query_id, rank (from 1), doc_id and score; documents without any of the terms are left
    out, and equal scores go by doc_id. A term counts more the fewer documents hold it, the more
    often it occurs and the shorter the document is; a query's repeated term counts once. All
    arithmetic is in whole numbers, so results do not depend on how documents are dealt.

    Null and empty texts have no terms; a query without terms gets no rows. Rows that repeat a
    query_id form one query with the terms of all; repeated documents are ranked one by one.
    Documents without doc_id take no part. Other columns are ignored.

    Terms are compared by 64-bit hashes. Queries are answered in rounds of bounded size; every
    round reads all documents and keeps the postings of its own terms in the shared folder.
    """
    spark = docs.sparkSession
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    queries = queries.select("query_id", "text")
    id_type = queries.schema["query_id"].dataType.simpleString()
    rounds = (queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES + 1
    dealt = queries.withColumn("round", F.pmod(F.xxhash64("query_id"), F.lit(rounds)))
    path = scratch_path(spark, "search-results")
    for n in range(rounds):
        asked = [tuple(r) for r in dealt.where(F.col("round") == n).select("query_id", "text").collect()]
        _answer(docs, asked, id_type, k).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that rank highest for each item of the benchmark table."""
    items = read_table(spark, folder, "benchmark").select(F.col("item_id").alias("query_id"), "text")
    return ranked_documents(read_table(spark, folder, "documents"), items).withColumnRenamed("query_id", "item_id")
