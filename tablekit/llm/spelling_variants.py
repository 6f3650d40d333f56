"""Words of a corpus grouped with their spelling variants.

Two words are near if one edit (a character inserted, deleted or replaced) turns one into the
other. Near words are the pairs that the vocabulary's acceptor, a one-edit transducer and the
acceptor again accept in composition. The words are dealt by what stays equal around the edit: all
up to it in one half of the words, all after it in the other. Each part is an initial state of its
own, so tasks compose small minimised acceptors instead of one for the whole vocabulary.

Words are kept as Latin-1 bytes, one for each character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.llm.text_arrays import Texts, chunks, hash_spans, lower_ascii, mix, runs_of
from tablekit.workspace import scratch_path

MIN_LENGTH = 6
MIN_COUNT = 5
FORM_RATIO = 5
"""A word's form is at least so many times as frequent."""
PART_WORDS = 50_000
"""Words that share more than this are dealt again, by a longer shared part."""
TASK_WORDS = 500_000

_LATIN = 0xC3  # the lead byte of U+00C0 to U+00FF in UTF-8


def letter_runs(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, lower-cased bytes) of the runs of A-Z, a-z and U+00C0 to U+00FF."""
    data = lower_ascii(texts.data)
    lead = data == _LATIN
    follows = np.concatenate([[False], lead[:-1]])[: len(data)]
    return *runs_of(texts, ((data >= 97) & (data <= 122)) | lead | follows), data


def _take_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    size = end - start
    offsets = np.concatenate([[0], np.cumsum(size)])
    at = np.repeat(start - offsets[:-1], size) + np.arange(offsets[-1])
    return pa.Array.from_buffers(
        pa.large_binary(), len(start), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[at])]
    ).cast(pa.binary())


def _chunk_words(texts: Texts) -> pa.RecordBatch:
    """(word, n) of the runs of letters in some documents that are long enough."""
    start, end, data = letter_runs(texts)
    lead = data == _LATIN
    leads = np.concatenate([[0], np.cumsum(lead)])
    # One byte for each character: the lead bytes go, what follows them moves up.
    follows = np.concatenate([[False], lead[:-1]])[: len(data)]
    letters = np.where(follows, data + np.uint8(64), data)[~lead]
    start, end = start - leads[start], end - leads[end]
    long = end - start >= MIN_LENGTH
    start, end = start[long], end[long]
    _, first, count = np.unique(hash_spans(letters, start, end), return_index=True, return_counts=True)
    return pa.RecordBatch.from_arrays([_take_spans(letters, start[first], end[first]), pa.array(count)], names=["word", "n"])


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n): runs of the letters A-Z, a-z and U+00C0 to U+00FF in ``docs`` (text) with A-Z lower-cased,
    if at least 6 characters long and found 5 times; word is in Latin-1 bytes.

    Null and empty texts have no words, repeated rows count again. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, texts in chunks(batch.column("text")):
                yield _chunk_words(texts)

    found = docs.select("text").mapInArrow(run, "word binary, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


class Acceptor:
    """The minimised acceptor of sorted strings, which start in one initial state per part.

    ``letters`` holds a string per row, filled up with zeros. A state stands for all prefixes that
    the same endings may follow; strings count from 0 within a state, in order.
    """

    def __init__(self, part: np.ndarray, letters: np.ndarray):
        rows, width = letters.shape
        differs = letters[1:] != letters[:-1]
        equal = np.where(differs.any(axis=1), differs.argmax(axis=1), width) if width else np.zeros(rows - 1, int)
        equal = np.concatenate([[-1], np.where(part[1:] != part[:-1], -1, equal)])
        length = (letters != 0).sum(axis=1)

        # Prefixes level by level, from the longest: each is known by a hash of its endings.
        start = [np.flatnonzero((equal < depth) & (length >= depth)) for depth in range(width + 1)]
        self.prefix_row = np.concatenate(start)
        first = np.cumsum([0, *map(len, start)])
        ends = np.concatenate([length[at] == depth for depth, at in enumerate(start)])
        language = mix(ends.astype(np.uint64) + np.uint64(1))
        count = ends.astype(np.int64)
        arcs = []  # (prefix, letter, longer prefix)
        for depth in range(width - 1, -1, -1):
            child = np.arange(first[depth + 1], first[depth + 2])
            if len(child):
                letter = letters[start[depth + 1], depth]
                parent = first[depth] + np.searchsorted(start[depth], start[depth + 1], side="right") - 1
                arcs.append((parent, letter, child))
                new = np.flatnonzero(np.diff(parent, prepend=-1))
                language[parent[new]] += np.add.reduceat(mix(language[child] ^ mix(letter.astype(np.uint64) + np.uint64(7))), new)
                count[parent[new]] += np.add.reduceat(count[child], new)
        _, example, self.state = np.unique(language, return_index=True, return_inverse=True)
        self.ends, self.count = ends[example], count[example]
        parent, letter, child = (np.concatenate(x) for x in zip(*arcs)) if arcs else [np.zeros(0, np.int64)] * 3
        used = example[self.state[parent]] == parent
        parent, letter, child = parent[used], letter[used].astype(np.int64), child[used]
        order = np.lexsort((letter, self.state[parent]))
        parent, self.letter, child = parent[order], letter[order], child[order]
        self.source, self.target = self.state[parent], self.state[child]
        self.offset = self.prefix_row[child] - self.prefix_row[parent]
        self._arc = self.source * 256 + self.letter
        self.first_arc = np.searchsorted(self.source, np.arange(len(example) + 1))

    def _step(self, found: np.ndarray, unlike: np.ndarray | None = None) -> np.ndarray:
        """Both sides read the same letter, at first none ``unlike``."""
        a, b = found[1], found[2]
        arcs = self.first_arc[a + 1] - self.first_arc[a]
        row = np.repeat(np.arange(len(a)), arcs)
        one = np.repeat(self.first_arc[a] - np.cumsum(arcs) + arcs, arcs) + np.arange(len(row))
        wanted = b[row] * 256 + self.letter[one]
        other = np.minimum(np.searchsorted(self._arc, wanted), len(self._arc) - 1)
        both = self._arc[other] == wanted
        if unlike is not None:
            both &= self.letter[one] != unlike[row]
        row, one, other = row[both], one[both], other[both]
        return np.stack(
            [found[0, row], self.target[one], self.target[other], found[3, row] + self.offset[one], found[4, row] + self.offset[other]]
        )

    def near_pairs(self, at_end: bool) -> tuple[np.ndarray, np.ndarray]:
        """Rows of all strings of one part that are one edit apart, each pair once.

        The edit takes place where the two first differ. ``at_end`` also finds strings that
        another one continues by one letter.
        """
        arcs = np.arange(len(self.letter))
        if not len(arcs):
            return arcs, arcs
        # Columns: state of the edit, states of both sides, place of both among the strings of the first.
        rest = self.first_arc[self.source + 1] - arcs - 1
        one = np.repeat(arcs, rest)
        other = one + 1 + np.arange(len(one)) - np.repeat(np.cumsum(rest) - rest, rest)
        replaced = np.stack([self.source[one], self.target[one], self.target[other], self.offset[one], self.offset[other]])
        inserted = np.stack([self.source, self.source, self.target, np.zeros_like(arcs), self.offset])
        found = [np.zeros((3, 0), np.int64)]
        if at_end:
            found.append(inserted[[0, 3, 4]][:, self.ends[self.source] & self.ends[self.target]])
        going = np.concatenate([replaced, self._step(inserted, self.letter)], axis=1)
        while going.shape[1]:
            same = going[1] == going[2]
            alike = going[:, same]  # whatever follows one side follows the other
            times = self.count[alike[1]]
            nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            found.append(np.repeat(alike[[0, 3, 4]], times, axis=1) + np.stack([np.zeros_like(nth), nth, nth]))
            going = going[:, ~same]
            found.append(going[[0, 3, 4]][:, self.ends[going[1]] & self.ends[going[2]]])
            going = self._step(going)
        state, a, b = np.concatenate(found, axis=1)

        # Every prefix that leads to a state has the state's pairs.
        order = np.argsort(state, kind="stable")
        state, a, b = state[order], a[order], b[order]
        low, high = np.searchsorted(state, self.state), np.searchsorted(state, self.state, side="right")
        times = high - low
        at = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
        base = np.repeat(self.prefix_row, times)
        return base + a[at], base + b[at]


def _near_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = [batch for batch in batches if batch.num_rows]
    if not held:
        return
    table = pa.Table.from_batches(held).combine_chunks()
    shape = np.stack([table[name].to_numpy() for name in ("size", "low", "high")])
    for size, low, high in np.unique(shape, axis=1).T:
        rows = table.filter(pa.array((shape.T == (size, low, high)).all(axis=1))).combine_chunks()
        words = rows["word"].combine_chunks().cast(pa.large_binary())
        at = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
        data = np.frombuffer(words.buffers()[2], np.uint8)
        length = np.diff(at)
        # What lies between the shared parts; the longer words have one letter more there.
        width = min(high, size) - low + 1
        letters = np.zeros((len(words), width), np.uint8)
        inside = np.arange(width) < width - (length == size)[:, None]
        letters[inside] = data[(at[:-1, None] + low + np.arange(width))[inside]]
        part = rows["part"].to_numpy()
        order = np.lexsort((letters.view(f"S{width}")[:, 0], part))
        a, b = Acceptor(part[order], letters[order]).near_pairs(bool(high > size))
        a, b = order[a], order[b]
        short = (length[a] == size) | (length[b] == size)  # two longer words meet among those of their length
        a, b = a[short], b[short]
        for one, other in ((a, b), (b, a)):
            near = rows.take(pa.array(other))
            yield from pa.table(
                {"word": rows["word"].take(pa.array(one)), "near": near["word"], "near_n": near["n"]}
            ).to_batches(max_chunksize=100_000)


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for every ordered pair of ``words`` (word in Latin-1 bytes, n; each
    word once, of at least 6 characters) that are one edit apart."""
    spark = words.sparkSession

    # The first difference of two words lies in low .. high - 1; size is the length of the shorter.
    windows = F.expr(
        f"""flatten(transform(filter(array(length(word), length(word) - 1), size -> size >= {MIN_LENGTH}), size -> array(
        named_struct('size', size, 'low', 0, 'high', (size + 1) div 2),
        named_struct('size', size, 'low', (size + 1) div 2, 'high', size + 1))))"""
    )
    shared = F.xxhash64(
        "size", "low", "high", F.expr("substring(word, 1, low)"), F.expr("substring(word, length(word) - greatest(size - high, 0) + 1)")
    )
    dealt = words.select("word", "n", F.inline(windows)).withColumn("part", shared)
    done = []
    while True:
        path = scratch_path(spark, "near-words")
        dealt.write.parquet(path)
        dealt = spark.read.parquet(path)
        large = dealt.where("high - low > 1").groupBy("part").count().where(F.col("count") > PART_WORDS).select("part")
        if large.isEmpty():
            break
        large = F.broadcast(large)  # fewer than one for each PART_WORDS rows
        done.append(dealt.join(large, "part", "left_anti"))
        halves = F.expr("array(struct(low as a, (low + high) div 2 as b), struct((low + high) div 2 as a, high as b))")
        dealt = dealt.join(large, "part", "left_semi").select("word", "n", "size", F.inline(halves))
        dealt = dealt.withColumnsRenamed({"a": "low", "b": "high"}).withColumn("part", shared)
    for part in done:
        dealt = dealt.unionByName(part)
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), dealt.count() // TASK_WORDS + 1)
    return dealt.repartition(tasks, "part").mapInArrow(_near_in_task, "word binary, near binary, near_n long")


def _text(word: str) -> Column:
    return F.decode(word, "ISO-8859-1")


def variant_groups(words: DataFrame) -> DataFrame:
    """Each of ``words`` (word in Latin-1 bytes, n) with the form that it probably stands for.

    Returns word, form (the most frequent near word, the first in order among equals, if at least
    five times as frequent; else null), root (where the forms of forms end; the word itself without
    one), n, n_near (how many words are near) and form_n.
    """
    spark = words.sparkSession
    path = scratch_path(spark, "words")
    words.write.parquet(path)
    words = spark.read.parquet(path)
    best = near_words(words).groupBy("word").agg(
        F.count("near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    is_form = -F.col("best.less") >= FORM_RATIO * F.col("n")
    table = words.join(best, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.less")).alias("form_n"),
    )
    path = scratch_path(spark, "word-forms")
    table.write.parquet(path)
    table = spark.read.parquet(path)

    # Forms grow more frequent, so chains are short; each step doubles how far they are followed.
    links = table.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(further, "root", "left_semi").isEmpty():
            break
        path = scratch_path(spark, "word-roots")
        links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")).write.parquet(path)
        links = spark.read.parquet(path)
    return table.join(links, "word", "left").select(
        _text("word").alias("word"),
        _text("form").alias("form"),
        F.coalesce(_text("root"), _text("word")).alias("root"),
        "n",
        "n_near",
        "form_n",
    )
