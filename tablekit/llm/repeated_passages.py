"""Passages that repeat across documents, found at content-defined cuts and exact to the word.

A gear hash rolls over the words (each step shifts the hash and adds the next word's value,
so that only the last ``SPAN`` words count). Every run of as many words as the shortest passage
has is cut where this hash is highest. The cut depends on the words of the run alone, so copies
of a passage share it whatever surrounds them. Neighbouring runs with the same cut form a
stretch. Equal stretches are copies as a whole; where stretches share a cut but differ, as at
the edges of a passage, one text for each of them has its runs compared one by one. A passage is
everything that equal runs cover, so it reaches exactly as far as the copies agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.llm.text_arrays import Words, chunks, mix, signed, words_of
from tablekit.sources.tables import read_table
from tablekit.workspace import scratch_path

SPAN = 8
"""Words that the gear hash looks back on."""
LEAST_WORDS = 20
"""Words of the shortest repeated passage."""

_BASE = 0x9E3779B97F4A7C15
_KEY = ["doc_id", "text_hash"]


def stretches_of(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of runs of ``size`` words with the same cut: (first word of the first run, first
    word of the last run, word that the cut follows, gear hash there)."""
    n, span = len(words.hash), min(SPAN, size)
    value = words.hash.copy()
    for step in range(1, min(span, n)):
        value[step:] += words.hash[:-step] << np.uint64(64 // span * step)
    value = mix(value)
    run = np.arange(max(n - size + 1, 0))
    run = run[words.doc[run] == words.doc[run + size - 1]]
    cut = run + span - 1
    highest = value[cut]
    for step in range(span, size):
        here = value[run + step]
        cut = np.where(here > highest, run + step, cut)
        highest = np.maximum(here, highest)
    new = np.flatnonzero(np.diff(cut, prepend=-1))
    last = np.append(new[1:], len(run))[: len(new)] - 1
    return run[new], run[last], cut[new], value[cut[new]]


def _digests(words: Words, start: np.ndarray, end: np.ndarray, salt: int) -> np.ndarray:
    """A 64-bit hash over the words from ``start`` to before ``end``, from running totals."""
    n = len(words.hash)
    power, inverse = (
        np.cumprod(np.append(np.uint64(1), np.full(n, base, np.uint64))) for base in (_BASE, pow(_BASE, -1, 1 << 64))
    )
    total = np.append(np.uint64(0), np.cumsum(mix(words.hash ^ np.uint64(salt)) * power[:n]))
    return signed(mix((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64)))


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents by doc_id and a hash of the text, as a doc_id may come with several texts."""
    return docs.where("doc_id is not null").select("doc_id", F.xxhash64("text").alias("text_hash"), "text")


def _cuts(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, texts in chunks(batch.column("text")):
                words = words_of(texts)
                begin, last, cut, value = stretches_of(words, size)
                doc = words.doc[cut]
                arrays = [
                    *(batch.column(k).take(pa.array(first + doc)) for k in _KEY),
                    pa.array((cut - words.first[doc]).astype(np.int32)),
                    pa.array(signed(value)),
                    pa.array(_digests(words, begin, last + size, 1 << 32)),
                ]
                yield pa.RecordBatch.from_arrays(arrays, names=[*_KEY, "place", "cut", "stretch"])

    return run


def _pieces(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Whole copies with the document that keeps theirs, and single runs with their digests."""
        for batch in batches:
            marks = batch.column("marks")
            for first, end, texts in chunks(batch.column("text")):
                words = words_of(texts)
                begin, last, cut, _ = stretches_of(words, size)
                part = marks.slice(first, end - first)
                place, keeper = part.flatten().flatten()
                at = words.first[np.repeat(np.arange(end - first), part.value_lengths().to_numpy())] + place.to_numpy()
                at = np.searchsorted(cut, at)
                whole = keeper.is_valid().to_numpy(zero_copy_only=False)

                copied, order = np.unique(at[whole], return_index=True)
                kept = keeper.drop_null().to_numpy()[order]
                doc = words.doc[cut[copied]]
                new = np.ones(len(copied), bool)
                new[1:] = (np.diff(copied) > 1) | (np.diff(kept) != 0) | (np.diff(doc) != 0)
                new = np.flatnonzero(new)
                final = np.append(new[1:], len(copied))[: len(new)] - 1

                single = np.unique(at[~whole])
                count = last[single] - begin[single] + 1
                runs = np.repeat(begin[single] - (np.cumsum(count) - count), count) + np.arange(count.sum())

                start = np.concatenate([begin[copied[new]], runs])
                stop = np.concatenate([last[copied[final]], runs]) + size
                doc = words.doc[start]
                none = pa.nulls(len(new), pa.int64())
                arrays = [
                    *(batch.column(k).take(pa.array(first + doc)) for k in _KEY),
                    pa.array((start - words.first[doc]).astype(np.int32)),
                    pa.array((stop - words.first[doc]).astype(np.int32)),
                    pa.array(words.start[start] - texts.offsets[doc]),
                    pa.array(np.where(stop == words.first[doc + 1], texts.offsets[doc + 1], np.append(words.start, 0)[stop]) - texts.offsets[doc]),
                    pa.concat_arrays([pa.array(kept[new]), pa.nulls(len(runs), pa.int64())]),
                    *(pa.concat_arrays([none, pa.array(_digests(words, runs, runs + size, salt))]) for salt in (1 << 33, 1 << 34)),
                ]
                yield pa.RecordBatch.from_arrays(arrays, names=[*_KEY, "place", "stop", "start", "end", "kept", "digest", "digest2"])

    return run


def _passages(docs: DataFrame, least_words: int) -> DataFrame:
    """Repeated passages with the text_hash of the text that they lie in."""
    spark = docs.sparkSession

    def stored(df: DataFrame, kind: str) -> DataFrame:
        path = scratch_path(spark, f"repeated-passages-{kind}")
        df.write.parquet(path)
        return spark.read.parquet(path)

    def first_holders(df: DataFrame, *same: str) -> DataFrame:
        found = df.groupBy(*same).agg(F.min("doc_id").alias("kept"), F.max("doc_id").alias("last"))
        return found.where("kept <> last").drop("last")

    cuts = stored(
        _keyed(docs).mapInArrow(_cuts(least_words), "doc_id long, text_hash long, place int, cut long, stretch long"), "cuts"
    )
    shared = stored(cuts.join(first_holders(cuts, "cut").select("cut"), "cut"), "shared-cuts")
    differ = shared.groupBy("cut").agg((F.min("stretch") != F.max("stretch")).alias("differ"))
    holders = shared.groupBy("cut", "stretch").agg(F.min("doc_id").alias("holder")).join(differ, "cut")
    marks = shared.join(holders, ["cut", "stretch"]).where("doc_id <> holder or differ")
    mark = F.struct("place", F.when(F.col("doc_id") != F.col("holder"), F.col("holder")).alias("kept"))
    marks = marks.groupBy(*_KEY).agg(F.collect_set(mark).alias("marks"))
    pieces = stored(
        _keyed(docs).join(marks, _KEY).mapInArrow(
            _pieces(least_words),
            "doc_id long, text_hash long, place int, stop int, start long, end long, kept long, digest long, digest2 long",
        ),
        "pieces",
    )
    runs, same = pieces.where("kept is null").drop("kept"), ["digest", "digest2"]
    copies = runs.join(first_holders(runs, *same), same).where("doc_id <> kept").drop(*same)
    copies = copies.unionByName(pieces.where("kept is not null").drop(*same))
    in_order = Window.partitionBy(*_KEY).orderBy("place", "stop")
    before = F.max("stop").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        copies.withColumn("apart", F.coalesce(F.col("place") > before, F.lit(False)).cast("int"))
        .withColumn("passage", F.sum("apart").over(in_order))
        .groupBy(*_KEY, "passage")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            (F.max("stop") - F.min("place")).cast("long").alias("n_words"),
            F.array_sort(F.collect_set("kept")).alias("kept_doc_ids"),
        )
        .drop("passage")
    )


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Passages of documents (doc_id, text) that a document of smaller doc_id holds as well.

    Returns one row per repeated passage: doc_id, start and end (byte positions in the UTF-8
    text; white space after the passage included), n_words, kept_doc_ids (the first documents
    that hold its parts, sorted). Every run of ``least_words`` equal words counts, and
    passages that touch or overlap come as one. Case of A-Z and white space between words make
    no difference. Null, empty and blank texts have no passages; rows without a doc_id take no
    part; rows that repeat a doc_id and its text count as one document, and a doc_id with
    several texts has the passages of each. Other columns are ignored.
    """
    return _passages(docs, least_words).drop("text_hash")


def passages_to_remove(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated passages of the documents table."""
    return repeated_passages(read_table(spark, folder, "documents"))


def without_repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with every passage cut out that a document of smaller doc_id holds as well.

    All rows and columns stay; only text changes, and a text that consists of such passages
    becomes empty.
    """
    cuts = _passages(docs, least_words).groupBy(*_KEY).agg(F.collect_list(F.struct("start", "end")).alias("cuts"))
    names = docs.columns
    inner = docs.select(F.struct(*names).alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"))
    joined = inner.join(cuts, _KEY, "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, cuts in zip(batch.column("text"), batch.column("cuts").to_pylist()):
                raw, at, kept = text.as_py().encode(), 0, []
                for start, end in sorted((c["start"], c["end"]) for c in cuts):
                    kept.append(raw[at:start])
                    at = end
                texts.append(b"".join([*kept, raw[at:]]).decode())
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], names=["row", "text"])

    kind = inner.schema["row"].dataType.simpleString()
    changed = joined.where("cuts is not null").select("row", F.col("row.text").alias("text"), "cuts")
    changed = changed.mapInArrow(run, f"row {kind}, text string")
    same = joined.where("cuts is null").select("row", F.col("row.text").alias("text"))
    both = same.union(changed)
    return both.select(*[F.col("text") if n == "text" else F.col("row")[n].alias(n) for n in names])
