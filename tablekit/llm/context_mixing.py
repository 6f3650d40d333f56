"""Text probability by logistic context mixing.

A text is its words, A-Z lower-cased, each closed by a space, and one end. Its bytes are spelt in
a prefix code, in which frequent bytes have few bits. For every bit of the whole text, several
predictors look up how often it was 1 after the same hashed context: the last bytes, across word
borders, or the word so far. A mixer adds their log-odds with weights chosen by the place in word
and code. All training texts teach both: the predictors count them in two halves, the mixer learns
from its errors on each half with the counts of the other, and then the counts are added up. While
a text is scored, the words it has used so far refine the answer:

    P(word) = (1 - c) * product of its bits' probabilities + c * share among the words so far
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from tablekit.llm.folds import held_out
from tablekit.llm.text_arrays import Texts, chunks, hash_spans, lower_ascii, mix, signed, words_of
from tablekit.sources.tables import read_table
from tablekit.workspace import scratch_path

ORDERS = (2, 4, 6)
"""Bytes that the predictors look back; one more predictor knows the word so far."""
TABLE_BITS = 20
"""Each predictor keeps counts for 2 ** TABLE_BITS hashed contexts."""
CACHE_WEIGHT = 0.1
"""c: what the text's own words so far count for."""
COMMON_WORDS = 300_000
"""Most frequent words, whose counts every task gets; others are joined."""

_SPACE, _END = 32, 10
_PREDICTORS = len(ORDERS) + 1
_SIZE = 1 << TABLE_BITS
_PAGE = 1 << 16
_PLACES, _DEPTHS = 8, 4
_GATES = _PLACES * _DEPTHS
_STEP = 8_192
_CHUNK = 200_000
_TALLY = 2_000_000
_SPELT = 500_000
_TASK_TOKENS = 1_600_000
_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)
_SCATTER = 0xD6E8FEB86659FD93


@dataclass
class PrefixCode:
    """Bits of each byte value: how many, where they start, and for each bit its value and what the
    bits before it flip in a context's table slot."""

    length: np.ndarray
    first: np.ndarray
    value: np.ndarray
    offset: np.ndarray

    def runs(self, data: np.ndarray, place: np.ndarray) -> Iterator[tuple[int, np.ndarray, list[int], np.ndarray]]:
        """Bytes at equal places in their words, _STEP at most at a time, longest codes first: their place
        and positions, how many have a first bit, a second one and so on, and the code places of all
        first bits, then of all second ones and so on."""
        order = np.argsort((place.astype(np.uint16) << 8) + (255 - self.length).astype(np.uint16).take(data, mode="clip"), kind="stable")
        data = data.take(order, mode="clip")
        length, first = (values.take(data, mode="clip") for values in (self.length, self.first))
        ends = np.cumsum(np.bincount(place, minlength=_PLACES))
        for at, (low, high) in enumerate(zip(np.insert(ends[:-1], 0, 0), ends)):
            for begin in range(low, high, _STEP):
                end = min(begin + _STEP, high)
                sizes = (end - begin - np.cumsum(np.bincount(length[begin:end]))[:-1]).tolist()
                yield at, order[begin:end], sizes, np.concatenate([first[begin : begin + n] + depth for depth, n in enumerate(sizes)])


def _each_bit(values: np.ndarray, sizes: list[int]) -> np.ndarray:
    """A value of every byte of a run, repeated for its bits."""
    return np.concatenate([values[:n] for n in sizes])


def prefix_code(frequency: np.ndarray) -> PrefixCode:
    """The shortest prefix code for bytes of these frequencies (all above 0)."""
    heap = [(float(n), byte, [byte]) for byte, n in enumerate(frequency)]
    paths: list[list[tuple[int, int]]] = [[] for _ in heap]
    for node in range(len(heap) - 1):
        (few, _, left), (more, _, right) = heapq.heappop(heap), heapq.heappop(heap)
        for bit, side in enumerate((left, right)):
            for byte in side:
                paths[byte].append((node, bit))
        heapq.heappush(heap, (few + more, 256 + node, left + right))
    length = np.array([len(path) for path in paths])
    steps = []
    for path in paths:
        for depth, (node, bit) in enumerate(reversed(path)):
            if depth % 4 == 0:  # four bits in a row have neighbouring slots, which memory reads together
                near, before = (node * 0x9E3779B1) % _SIZE & ~15, 1
            steps.append((bit, near | before))
            before = 2 * before + bit
    value, offset = np.array(steps).T.copy()
    return PrefixCode(length, np.cumsum(length) - length, value, offset)


def _symbols(texts: Texts) -> Texts:
    """The texts as words with one space after each, and an end."""
    data = lower_ascii(texts.data)
    data[(data >= 9) & (data <= 13)] = _SPACE
    data = np.insert(data, np.repeat(texts.offsets[1:], 2), np.tile(np.array([_SPACE, _END], np.uint8), len(texts)))
    before = np.insert(data[:-1], 0, _END)
    keep = (data != _SPACE) | ((before != _SPACE) & (before != _END))
    kept = np.concatenate([[0], np.cumsum(keep)])
    return Texts(data[keep], kept[texts.offsets + 2 * np.arange(len(texts) + 1)])


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def _pieces(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(bytes, table slot of each predictor's context, place in the word) for stretches of the
    symbols. Only a text longer than _CHUNK, which comes alone, makes more than one stretch; they part
    between words, or inside a word that is longer still."""
    data, low = texts.data, 0
    padded = np.concatenate([np.zeros(8, np.uint8), data])
    lanes = np.ndarray((len(data),), "<u8", padded, strides=(1,))  # the eight bytes before each byte
    while low < len(data):
        high = len(data)
        if len(texts) == 1 and high - low > _CHUNK:
            gaps = np.flatnonzero(data[low : low + _CHUNK] == _SPACE)
            high = low + (int(gaps[-1]) + 1 if len(gaps) else _CHUNK)
        part, at = data[low:high], np.arange(high - low)
        past = lanes[low:high].copy()
        if low == 0:  # forget the text before
            early = texts.offsets[:-1, None] + np.arange(8)
            text, place = np.nonzero(early < np.minimum(texts.offsets[1:, None], high))
            early = early[text, place]
            drop = (np.uint64(8) * (8 - place).astype(np.uint64)) % np.uint64(64)
            past[early] = np.where(place > 0, past[early] >> drop << drop, 0)
        most = 1 << len(part).bit_length()
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part + np.uint64(1)) * _powers(_ODD, most)[: len(part)], out=sums[1:])
        begins = np.ones(len(part), bool)
        begins[1:] = (part[:-1] == _SPACE) | (part[:-1] == _END)
        begin = np.maximum.accumulate(np.where(begins, at, 0))
        slots = np.empty((_PREDICTORS, len(part)), np.uint64)
        for order, slot in zip(ORDERS, slots):
            np.right_shift(past, np.uint64(64 - 8 * order), out=slot)
        np.multiply(sums[:-1] - sums.take(begin), _powers(_INVERSE, most).take(begin), out=slots[-1])
        slots *= np.uint64(_SCATTER)
        slots >>= np.uint64(64 - TABLE_BITS)
        yield part, slots.view(np.int64), np.minimum(at - begin, _PLACES - 1)
        low = high


@dataclass
class Mixer:
    """Log-odds by predictor and slot, and mixing weights by predictor and gate."""

    code: PrefixCode
    odds: np.ndarray
    weights: np.ndarray

    def _inputs(self, data: np.ndarray, slots: np.ndarray, places: np.ndarray):
        """For a run of bytes at a time: (positions, how many have each bit, code place of every bit,
        log-odds by predictor, their mix, gates with the first and last bit of each)."""
        # A byte's slots lie side by side, to be read together. Nothing is out of range, and "clip" takes
        # half the time of a checked look-up.
        across = np.ascontiguousarray(slots.T, np.uint32)
        for place, rows, sizes, at in self.code.runs(data, places):
            offset = self.code.offset.take(at, mode="clip")
            here = np.ascontiguousarray(across.take(rows, axis=0, mode="clip").T, np.int64)
            inputs = np.empty((_PREDICTORS, len(at)), np.float32)
            for odds, slot, found in zip(self.odds, here, inputs):
                cells = _each_bit(slot, sizes)
                cells ^= offset
                odds.take(cells, out=found, mode="clip")
            ends = np.cumsum([0, *sizes[: _DEPTHS - 1], sum(sizes[_DEPTHS - 1 :])]).tolist()
            gates = [(place * _DEPTHS + n, low, high) for n, (low, high) in enumerate(zip(ends, ends[1:]))]
            # Not a matrix product, whose rounding depends on a bit's position: equal texts score alike.
            mixed = np.concatenate([(self.weights[:, gate, None] * inputs[:, low:high]).sum(axis=0) for gate, low, high in gates])
            yield rows, sizes, at, inputs, mixed, gates

    def errors(self, texts: Texts) -> np.ndarray:
        """What the texts say about better weights, by gate: the slope of their log-probability for
        each predictor's weight, then its curvature for each pair of them. Both add up over texts."""
        value = self.code.value.astype(np.float32)
        found = np.zeros((_GATES, _PREDICTORS, 1 + _PREDICTORS))
        for piece in _pieces(_symbols(texts)):
            for _, _, at, inputs, mixed, gates in self._inputs(*piece):
                chance = 1 / (1 + np.exp(-mixed))
                error = value.take(at, mode="clip") - chance
                bent = inputs * (chance * (1 - chance))
                for gate, low, high in gates:
                    x = inputs[:, low:high]
                    found[gate, :, 0] += x @ error[low:high]
                    found[gate, :, 1:] += bent[:, low:high] @ x.T
        return found

    def log_words(self, symbols: Texts) -> np.ndarray:
        """Natural logarithm of the probability of each word, and of each text's end, in order."""
        against = (1 - 2 * self.code.value).astype(np.float32)
        found = []
        for piece in _pieces(symbols):
            logs = np.empty(len(piece[0]))
            for rows, sizes, at, _, mixed, _ in self._inputs(*piece):
                odds = np.exp(against.take(at, mode="clip") * mixed)  # against each bit
                inverses = np.add(odds, 1, dtype=np.float64)  # 1 / probability of each bit
                inverse, low = inverses[: len(rows)], len(rows)  # and of each byte
                for n in sizes[1:]:
                    inverse[:n] *= inverses[low : low + n]
                    low += n
                logs[rows] = -np.log(inverse)
            found.append(logs)
        ends = np.flatnonzero((symbols.data == _SPACE) | (symbols.data == _END))
        return np.add.reduceat(np.concatenate(found), np.insert(ends[:-1] + 1, 0, 0))


def _count_bits(code: PrefixCode, half: int) -> Callable:
    """Zeros and ones seen in every slot, as pages of a table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, waiting, size = np.zeros((_PREDICTORS, 2 * _SIZE)), [], 0
        for batch in batches:
            for _, _, texts in chunks(batch.column("text"), _CHUNK):
                for data, slots, _ in _pieces(_symbols(texts)):
                    waiting.append((slots.astype(np.uint32) << np.uint32(8)) | data)
                    size += len(data)
                    if size > _TALLY:
                        _tally(code, waiting, table)
                        waiting, size = [], 0
        if waiting:
            _tally(code, waiting, table)
        part = TaskContext.get().partitionId() % 8
        yield from _pages({(half, n): page for n, page in enumerate(table.reshape(-1, _PAGE)) if page.any()}, part)

    return run


def _tally(code: PrefixCode, seen: list[np.ndarray], table: np.ndarray) -> None:
    """Add the bits of bytes to the table. ``seen`` holds 256 * slot + byte of each, by predictor. A
    byte that occurs again after the same context is spelt once and counted as often as it occurs."""
    cell = 2 * code.offset + code.value
    for row, keys in zip(table, zip(*seen)):
        keys = np.sort(np.concatenate(keys))
        new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        often = np.diff(new, append=len(keys)).astype(float)
        for low in range(0, len(new), _SPELT):
            key, times = keys.take(new[low : low + _SPELT]), often[low : low + _SPELT]
            byte, slot = key & np.uint32(255), (key >> np.uint32(8)).astype(np.int64) * 2
            left, at = code.length.take(byte), code.first.take(byte)
            cells, counts = [], []
            while len(slot):
                cells.append(slot ^ cell.take(at))
                counts.append(times)
                more = np.flatnonzero(left > 1)
                slot, at, times, left = slot.take(more), at.take(more) + 1, times.take(more), left.take(more) - 1
            row += np.bincount(np.concatenate(cells), np.concatenate(counts), 2 * _SIZE)


def _pages(pages: dict[tuple[int, int], np.ndarray], part: int) -> Iterator[pa.RecordBatch]:
    for (half, number), page in pages.items():
        kind = np.uint32 if page.max() < 1 << 32 else np.uint64
        yield pa.RecordBatch.from_pydict({"half": [half], "page": [number], "part": [part], "counts": [page.astype(kind).tobytes()]})


def _page_counts(raw: bytes | pa.Buffer) -> np.ndarray:
    return np.frombuffer(raw, np.uint32 if len(memoryview(raw)) == 4 * _PAGE else np.uint64).astype(np.int64)


def _add_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pages: dict[tuple[int, int], np.ndarray] = {}
    for batch in batches:
        for half, number, counts in zip(batch.column("half").to_pylist(), batch.column("page").to_pylist(), batch.column("counts")):
            pages[half, number] = pages.get((half, number), 0) + _page_counts(counts.as_buffer())
    yield from _pages(pages, 0)


def _count_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = np.zeros(256, np.int64)
    for batch in batches:
        for _, _, texts in chunks(batch.column("text")):
            found += np.bincount(lower_ascii(texts.data), minlength=256)
    yield pa.RecordBatch.from_pydict({"byte": np.arange(256), "n": found})


def _teach(mixers: Broadcast) -> Callable:
    """Sums of :meth:`Mixer.errors` over all texts, each from the mixer of its half."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((_GATES, _PREDICTORS, 1 + _PREDICTORS))
        for batch in batches:
            for half, mixer in enumerate(mixers.value):
                own = batch.filter(pc.equal(batch.column("half"), half))
                for _, _, texts in chunks(own.column("text"), _CHUNK):
                    found += mixer.errors(texts)
        yield pa.RecordBatch.from_pydict({"cell": np.arange(found.size), "total": found.ravel()})

    return run


def fit_mixer(texts: DataFrame, tokens: int) -> Mixer:
    """Learn from all ``texts`` (text), which hold about so many tokens."""
    frequency = np.ones(256)
    for row in texts.mapInArrow(_count_bytes, "byte long, n long").groupBy("byte").agg(F.sum("n").alias("n")).collect():
        frequency[row["byte"]] += row["n"]
    code = prefix_code(frequency)
    # Equal texts are in one half, so no text is predicted from its own copies.
    texts = texts.select("text", F.pmod(F.xxhash64("text"), F.lit(2)).cast("int").alias("half"))
    schema = "half long, page long, part long, counts binary"
    tasks = tokens // (2 * _TASK_TOKENS) + 1
    first, second = (texts.where(F.col("half") == n).coalesce(tasks).mapInArrow(_count_bits(code, n), schema) for n in (0, 1))
    pages = first.union(second).repartition("half", "page", "part").mapInArrow(_add_pages, schema)
    pages = pages.repartition("half", "page").mapInArrow(_add_pages, schema)
    counts = np.zeros((2, _PREDICTORS * _SIZE, 2), np.int64)
    for row in pages.toLocalIterator():  # as many pages as the tables have, whatever the input
        low = row["page"] * _PAGE // 2
        counts[row["half"], low : low + _PAGE // 2] = _page_counts(row["counts"]).reshape(-1, 2)

    def mixer(seen: np.ndarray, weights: np.ndarray) -> Mixer:
        odds = np.log((seen[:, 1] + 0.4) / (seen[:, 0] + 0.4)).astype(np.float32)
        return Mixer(code, odds.reshape(_PREDICTORS, _SIZE), weights)

    weights = np.full((_PREDICTORS, _GATES), 1.5 / _PREDICTORS, np.float32)
    others = texts.sparkSession.sparkContext.broadcast([mixer(counts[1], weights), mixer(counts[0], weights)])
    sums = np.zeros((_GATES, _PREDICTORS, 1 + _PREDICTORS))
    for row in texts.mapInArrow(_teach(others), "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total")).collect():
        sums.flat[row["cell"]] = row["total"]
    others.unpersist()
    # One Newton step; where few texts are behind it, a short one.
    step = np.linalg.solve(sums[:, :, 1:] + np.eye(_PREDICTORS), sums[:, :, :1])[:, :, 0]
    step /= np.maximum(np.abs(step).max(axis=1, keepdims=True), 1)
    return mixer(counts[0] + counts[1], weights + step.T.astype(np.float32))


def _tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every word, and of an end after each text's words."""
    words = words_of(texts)
    end = hash_spans(np.zeros(0, np.uint8), np.zeros(1, np.int64), np.zeros(1, np.int64))
    return np.insert(words.doc, words.first[1:], np.arange(len(texts))), np.insert(words.hash, words.first[1:], end)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, texts in chunks(batch.column("text"), 8_000_000):
            word, n = np.unique(_tokens(texts)[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(signed(word)), pa.array(n)], names=["word_hash", "n"])


def _said_before(doc: np.ndarray, word: np.ndarray) -> np.ndarray:
    """For each token, its share among the tokens before it in the same document. Tokens of a
    document are in order, those of different documents are not mixed."""
    n = len(doc)
    order = np.argsort(mix(word ^ mix(doc.astype(np.uint64))), kind="stable")
    new = np.ones(n, bool)
    new[1:] = (word[order[1:]] != word[order[:-1]]) | (doc[order[1:]] != doc[order[:-1]])
    begin = np.flatnonzero(new)
    earlier = np.empty(n)
    earlier[order] = np.arange(n) - np.repeat(begin, np.diff(np.append(begin, n)))
    place = np.arange(n) - np.searchsorted(doc, doc)
    return earlier / np.maximum(place, 1)


def score_texts(docs: DataFrame, learn: str) -> DataFrame:
    """log10 probabilities of every row of ``docs`` (doc_id, text), learnt from the rows where the
    SQL condition ``learn`` holds.

    Tokens are the text's words, A-Z lower-cased, then one end. Returns doc_id, n_tokens, n_known
    (tokens seen in training), train_tokens, base_score (word counts with half a count added),
    score (this model) and bits_per_byte (null for empty texts). Null texts count as empty, long
    ones are scored whole, a stretch at a time; repeated rows and rows without doc_id are scored
    like any other, equal texts alike; other columns are ignored.
    """
    spark = docs.sparkSession

    def stored(df: DataFrame, kind: str) -> DataFrame:
        path = scratch_path(spark, f"context-mixing-{kind}")
        df.write.parquet(path)
        return spark.read.parquet(path)

    training = docs.where(learn).select("text")
    words = training.mapInArrow(_word_counts, "word_hash long, n long").groupBy("word_hash").agg(F.sum("n").alias("n"))
    words = stored(words, "words")
    total, distinct = (x or 0 for x in words.agg(F.sum("n"), F.count(F.lit(1))).first())
    floor = total + 0.5 * (distinct + 1)
    mixer = spark.sparkContext.broadcast(fit_mixer(training, total))
    common = words.orderBy(F.desc("n"), "word_hash").limit(COMMON_WORDS).toArrow()
    order = np.argsort(common.column("word_hash").to_numpy().view(np.uint64))
    hashes, seen = common.column("word_hash").to_numpy()[order].view(np.uint64), common.column("n").to_numpy()[order]
    lookup = spark.sparkContext.broadcast((hashes, np.log10((seen + 0.5) / floor)))
    columns = ["row", "doc_id", "word_hash", "tokens", "bytes", "known", "base", "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row of sums for each text, and a row for each of its words that isn't common."""
        row = TaskContext.get().partitionId() << 33
        hashes, base = lookup.value
        for batch in batches:
            for first, end, texts in chunks(batch.column("text"), _CHUNK):
                size = len(texts)
                doc, word = _tokens(texts)
                chance = (1 - CACHE_WEIGHT) * np.exp(np.maximum(mixer.value.log_words(_symbols(texts)), -700))
                scores = np.log10(chance + CACHE_WEIGHT * _said_before(doc, word))
                place = np.minimum(np.searchsorted(hashes, word), max(len(hashes) - 1, 0))
                found = hashes[place] == word if len(hashes) else np.zeros(len(word), bool)
                here, rest = doc[found], ~found
                sums = [
                    np.bincount(doc, minlength=size), np.diff(texts.offsets), np.bincount(here, minlength=size),
                    np.bincount(here, base[place[found]], minlength=size), np.bincount(doc, scores, minlength=size),
                ]
                ids = batch.column("doc_id")[first:end]
                arrays = [pa.array(row + np.arange(size)), ids, pa.nulls(size, pa.int64()), *map(pa.array, sums)]
                yield pa.RecordBatch.from_arrays(arrays, names=columns)
                none = [pa.nulls(int(rest.sum()), a.type) for a in arrays]
                arrays = [pa.array(row + doc[rest]), none[1], pa.array(signed(word[rest])), *none[3:]]
                yield pa.RecordBatch.from_arrays(arrays, names=columns)
                row += size

    schema = "row long, doc_id long, word_hash long, tokens long, bytes long, known long, base double, score double"
    scored = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, schema), "documents")
    rare = scored.where("word_hash is not null").groupBy("row", "word_hash").agg(F.count(F.lit(1)).alias("times"))
    rare = rare.join(words, "word_hash", "left").groupBy("row").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("rare_known"),
        F.sum(F.col("times") * F.log10((F.coalesce("n", F.lit(0)) + 0.5) / F.lit(floor))).alias("rare_base"),
    )
    plus = lambda a, b: F.col(a) + F.coalesce(F.col(b), F.lit(0))
    return scored.where("word_hash is null").drop("word_hash").join(rare, "row", "left").select(
        "doc_id",
        F.col("tokens").alias("n_tokens"),
        plus("known", "rare_known").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        plus("base", "rare_base").alias("base_score"),
        "score",
        F.when(F.col("bytes") > 0, -F.col("score") * float(np.log2(10)) / F.col("bytes")).alias("bits_per_byte"),
    )


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document of the documents table, learnt from four fifths of them."""
    docs = read_table(spark, folder, "documents").withColumn("kept_back", held_out("doc_id", 5, 1))
    scored = score_texts(docs, "not kept_back")
    order = ["n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"]
    return scored.select("doc_id", held_out("doc_id", 5, 1).alias("held_out"), *order)
