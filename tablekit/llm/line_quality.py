"""Document quality from its lines, by a linear-chain conditional random field.

Every line is good or bad. A line's own features, those of the lines before and after it,
and the labels of its neighbours decide which; the forward-backward algorithm gives each
line's probability of being good, and their mean, weighted by length, is the document's
score. Only documents are labelled, so for training each line carries its document's label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.folds import held_out
from tablekit.llm.text_arrays import Texts, chunks, words_of
from tablekit.sources.tables import read_table

TRAIN_DOCS = 3_000
"""Labelled documents that the model is fitted on, at most."""
TRAIN_DOC_BYTES = 100_000
"""Longer documents are not used for fitting, which bounds what the sample holds."""
KEEP_SCORE = 0.7

# Kinds of bytes; the line's features are how often one kind follows another.
LINES_AT_ONCE = 4_096
_KINDS = 12
_KIND = np.full(256, 11, np.int32)  # other control bytes
_KIND[97:123], _KIND[65:91], _KIND[48:58], _KIND[128:] = 0, 1, 2, 3
for _number, _bytes in enumerate([b" \t", b".,;:", b"!?", b"'\"`-", b"#*$%&@^~", b"|/\\_=+", b"()[]{}<>"], start=4):
    _KIND[list(_bytes)] = _number
_FEATURES = _KINDS * _KINDS + 5


@dataclass
class Lines:
    """``first[i]:first[i + 1]`` are the lines of document i; an empty document has one."""

    features: np.ndarray
    weight: np.ndarray
    first: np.ndarray


def lines_of(texts: Texts, weights: np.ndarray | None = None) -> Lines:
    """The lines of all texts; with ``weights``, only the weighted sums of their features are kept,
    so that memory does not grow with the number of features of every line."""
    data, offsets = texts.data, texts.offsets
    n = len(data)
    breaks = np.flatnonzero(data == 10) + 1
    start = np.sort(np.concatenate([offsets[:-1], breaks]), kind="stable")
    first = np.searchsorted(breaks, offsets[:-1], side="right") + np.arange(len(texts))
    # A break that ends a document opens an empty last line there, before the next document.
    first = first - np.isin(offsets[:-1], breaks) * (offsets[:-1] > 0)
    first = np.append(first, len(start))
    end = np.append(start[1:], n)
    size = end - start
    words = words_of(texts)
    where = np.searchsorted(start, words.start, side="right") - 1
    count = np.bincount(where, minlength=len(start))
    again = []  # words that repeat the one before, or the one before that
    for step in (1, 2):
        same = (words.hash[step:] == words.hash[:-step]) & (where[step:] == where[:-step])
        again.append(np.bincount(where[step:][same], minlength=len(start)) / np.maximum(count, 1))
    parts = []
    for low in range(0, len(start), LINES_AT_ONCE):
        own = slice(low, low + LINES_AT_ONCE)
        rows = len(start[own])
        line, kind = np.repeat(np.arange(rows), size[own]), _KIND[data[start[low] : end[own][-1]]]
        inside = np.flatnonzero(line[1:] == line[:-1])
        pairs = line[inside] * _KINDS**2 + kind[inside] * _KINDS + kind[inside + 1]
        features = np.empty((rows, _FEATURES), np.float32)
        features[:, : _KINDS**2] = np.bincount(pairs, minlength=rows * _KINDS**2).reshape(rows, -1) / np.maximum(size[own], 1)[:, None]
        features[:, -5] = 1
        features[:, -4] = np.log1p(size[own]) / 8
        features[:, -3] = size[own] / np.maximum(count[own], 1) / 20
        features[:, -2], features[:, -1] = again[0][own], again[1][own]
        parts.append(features if weights is None else features @ weights)
    features = np.concatenate(parts) if parts else np.zeros((0, _FEATURES if weights is None else 3), np.float32)
    return Lines(features, (size + 1).astype(float), first)


def _sweep(scores: np.ndarray, first: np.ndarray, stay: float) -> np.ndarray:
    """For every line, the log-odds of good against bad that all lines before it in its
    document pass on. Documents advance together, one line at a time."""
    passed = np.zeros(len(scores))
    count = np.diff(first)
    order = np.argsort(-count, kind="stable")
    begin, count = first[:-1][order], count[order]
    for step in range(1, int(count[0]) if len(count) else 0):
        at = begin[: np.searchsorted(-count, -step, side="left")] + step
        odds = passed[at - 1] + scores[at - 1]
        passed[at] = np.logaddexp(odds + stay, 0) - np.logaddexp(odds, stay)
    return passed


def _both_ways(scores: np.ndarray, first: np.ndarray, stay: float) -> tuple[np.ndarray, np.ndarray]:
    forward = _sweep(scores, first, stay)
    backward = _sweep(scores[::-1], (first[-1] - first)[::-1], stay)[::-1]
    return forward, backward


@dataclass
class LineModel:
    weights: np.ndarray  # own features, those of the line before, those of the line after
    stay: float

    def line_scores(self, sums: np.ndarray, first: np.ndarray) -> np.ndarray:
        own, before, after = sums.T.astype(float)
        scores = own.copy()
        inner = np.ones(len(scores), bool)
        inner[first[:-1]] = False
        inner = np.flatnonzero(inner)
        scores[inner] += before[inner - 1]
        scores[inner - 1] += after[inner]
        return scores

    def document_scores(self, texts: Texts) -> np.ndarray:
        lines = lines_of(texts, self.weights)
        scores = self.line_scores(lines.features, lines.first)
        forward, backward = _both_ways(scores, lines.first, self.stay)
        good = 1 / (1 + np.exp(-np.clip(scores + forward + backward, -50, 50)))
        total = np.add.reduceat(lines.weight, lines.first[:-1])
        return np.add.reduceat(good * lines.weight, lines.first[:-1]) / total


def fit_lines(lines: Lines, labels: np.ndarray, steps: int = 200, ridge: float = 1e-3) -> LineModel:
    """Maximum likelihood by gradient steps of adaptive size (Adam), with a ridge penalty."""
    model = LineModel(np.zeros((_FEATURES, 3), np.float32), 1.0)
    truth = np.repeat(labels, np.diff(lines.first)).astype(float)
    weight = 1 / np.repeat(np.diff(lines.first), np.diff(lines.first)) / max(len(labels), 1)
    inner = np.ones(len(truth), bool)
    inner[lines.first[:-1]] = False
    inner = np.flatnonzero(inner)
    mean = np.zeros(_FEATURES * 3 + 1)
    spread = np.zeros_like(mean)
    for step in range(1, steps + 1):
        scores = model.line_scores(lines.features @ model.weights, lines.first)
        forward, backward = _both_ways(scores, lines.first, model.stay)
        error = (truth - 1 / (1 + np.exp(-np.clip(scores + forward + backward, -50, 50)))) * weight
        shifted = np.zeros((len(error), 3))
        shifted[:, 0] = error
        shifted[inner - 1, 1] = error[inner]
        shifted[inner, 2] = error[inner - 1]
        left, right = (forward + scores)[inner - 1], (backward + scores)[inner]
        same = np.logaddexp(left + right, 0) + model.stay
        differ = np.logaddexp(left, right)
        stays = ((1 - 1 / (1 + np.exp(np.clip(differ - same, -50, 50)))) * weight[inner]).sum()
        gradient = np.append((lines.features.T @ shifted.astype(np.float32) - ridge * model.weights).ravel(), stays)
        gradient[-1] -= 0.05 * model.stay
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient**2
        move = 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        model.weights = model.weights + move[:-1].reshape(-1, 3).astype(np.float32)
        model.stay = float(np.clip(model.stay + move[-1], 0, 5))
    return model


def train_line_model(docs: DataFrame, labels: DataFrame) -> LineModel:
    """Fit on up to ``TRAIN_DOCS`` labelled documents outside the held-out fold, chosen by a
    hash of their ids. Without labelled documents every line scores even odds."""
    chosen = (
        labels.where("quality in (0, 1) and doc_id is not null")
        .where(~held_out("doc_id", 4, 2))
        .join(docs.where(F.octet_length("text") <= TRAIN_DOC_BYTES).select("doc_id").distinct(), "doc_id", "left_semi")
        .select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "quality")
        .limit(TRAIN_DOCS)
    )
    rows = docs.select("doc_id", "text").where(F.octet_length("text") <= TRAIN_DOC_BYTES)
    rows = rows.join(F.broadcast(chosen), "doc_id").orderBy("doc_id").select("text", "quality").toArrow()
    if not rows.num_rows:
        return LineModel(np.zeros((_FEATURES, 3), np.float32), 1.0)
    parts = [lines_of(t) for _, _, t in chunks(rows.column("text").combine_chunks())]
    shift = np.cumsum([0] + [p.first[-1] for p in parts])
    first = np.concatenate([p.first[:-1] + s for p, s in zip(parts, shift)] + [shift[-1:]])
    whole = Lines(np.concatenate([p.features for p in parts]), np.concatenate([p.weight for p in parts]), first)
    return fit_lines(whole, rows.column("quality").to_numpy())


def score_documents(docs: DataFrame, model: LineModel) -> DataFrame:
    """doc_id, score (0 to 1, higher is better) and predicted (1 from ``KEEP_SCORE`` on) of every
    row of ``docs`` (doc_id, text). A null text counts as empty, and an empty text is one
    empty line. Repeated rows and rows without doc_id are scored like any other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, texts in chunks(batch.column("text")):
                score = pa.array(model.document_scores(texts))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[first:end], score], names=["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document of the documents table, learnt from the labels table."""
    docs = read_table(spark, folder, "documents")
    scored = score_documents(docs, train_line_model(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "score", "predicted")


def keep_good_documents(docs: DataFrame, model: LineModel) -> DataFrame:
    """The rows of ``docs`` whose text scores ``KEEP_SCORE`` or more, with all their columns. A
    model that had nothing to learn from cannot tell texts apart, so it keeps every row."""
    if not model.weights.any():
        return docs

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column(batch.schema.get_field_index("text"))
            scores = [model.document_scores(texts) for _, _, texts in chunks(text)]
            if scores:
                yield batch.filter(pa.array(np.concatenate(scores) >= KEEP_SCORE))

    return docs.mapInArrow(run, docs.schema)
