"""The language of a text, told in two steps.

Linear support vector machines first tell the language family; within it, one machine for
each pair of languages votes. Features are hashed runs of three bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.llm.folds import held_out
from tablekit.llm.text_arrays import Texts, chunks, lower_ascii
from tablekit.sources.tables import read_table

TRAIN_DOCS = 600
"""Documents per language that the model is fitted on, at most."""
TRAIN_DOC_BYTES = 100_000
"""Longer documents are not used for fitting, which bounds what the sample holds."""
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "nl", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "uralic": ["et", "fi", "hu"],
    "turkic": ["az", "kk", "tr", "uz"],
    "indo-aryan": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
}
"""Families of common language codes; any other language is a family of its own."""
UNKNOWN = "und"

_SIZE = 4096


def profiles(texts: Texts) -> np.ndarray:
    """A row per document: square roots of the shares of hashed three-byte runs."""
    data = lower_ascii(texts.data).astype(np.uint32)
    if len(data) < 3:
        return np.zeros((len(texts), _SIZE), np.float32)
    value = (data[:-2] * np.uint32(0x9E3779B1)) ^ (data[1:-1] * np.uint32(0x85EBCA77)) ^ (data[2:] * np.uint32(0xC2B2AE3D))
    value = (value * np.uint32(0x27D4EB2F)) >> np.uint32(20)
    doc = np.repeat(np.arange(len(texts)) * _SIZE, np.diff(texts.offsets))
    inside = doc[2:] == doc[:-2]
    counts = np.bincount((doc[2:] + value)[inside], minlength=len(texts) * _SIZE).reshape(len(texts), _SIZE)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)).astype(np.float32)


def fit_svm(rows: np.ndarray, sides: np.ndarray, steps: int = 150, ridge: float = 1e-3) -> np.ndarray:
    """Weights (features and a constant) of a linear support vector machine for each column of
    ``sides`` (1, -1), by accelerated gradient steps on the squared hinge loss."""
    rows = np.hstack([rows, np.ones((len(rows), 1), np.float32)])
    weights = np.zeros((rows.shape[1], sides.shape[1]), np.float32)
    ahead, rate = weights, 1 / (2 * 2 + ridge)  # rows have length sqrt(2) at most
    for step in range(steps):
        slack = np.maximum(1 - sides * (rows @ ahead), 0) * sides
        after = ahead + rate * (2 * rows.T @ slack / len(rows) - ridge * ahead)
        ahead = after + step / (step + 3) * (after - weights)
        weights = after
    return weights.astype(np.float32)


@dataclass
class LanguageModel:
    languages: list[str]
    family_of: np.ndarray  # of each language
    family_weights: np.ndarray
    pairs: list[tuple[int, int]]  # languages of one family; positive margins speak for the first
    pair_weights: np.ndarray

    def predict(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """(number of the language, confidence between 0 and 1) of each document."""
        rows = np.hstack([profiles(texts), np.ones((len(texts), 1), np.float32)])
        margins = rows @ self.family_weights
        family = margins.argmax(axis=1)
        others = margins.copy()
        others[np.arange(len(rows)), family] = -np.inf
        lead = margins.max(axis=1) - others.max(axis=1) if margins.shape[1] > 1 else np.full(len(rows), 9.0)
        votes = np.zeros((len(rows), len(self.languages)))
        for (a, b), margin in zip(self.pairs, (rows @ self.pair_weights).T):
            votes[:, a] += (margin > 0) + 0.01 * np.tanh(margin)  # margins only settle equal votes
            votes[:, b] += (margin <= 0) - 0.01 * np.tanh(margin)
        votes[self.family_of[None, :] != family[:, None]] = -np.inf
        best = votes.argmax(axis=1)
        closest = np.full(len(rows), 9.0)
        for (a, b), margin in zip(self.pairs, (rows @ self.pair_weights).T):
            closest = np.where((best == a) | (best == b), np.minimum(closest, np.abs(margin)), closest)
        sure = lambda x: 1 / (1 + np.exp(-2 * x))
        return best, sure(lead) * sure(closest)


def train_languages(docs: DataFrame) -> LanguageModel | None:
    """Fit on up to ``TRAIN_DOCS`` documents of each language outside the held-out fold, chosen by a
    hash of their ids. None if no document names a language."""
    known = docs.where("lang is not null and text is not null").where(~held_out("doc_id", 4, 2))
    known = known.where(F.octet_length("text").between(1, TRAIN_DOC_BYTES))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.select("doc_id", "lang").withColumn("n", F.row_number().over(order)).where(F.col("n") <= TRAIN_DOCS)
    rows = known.select("doc_id", "text", "lang").join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi")
    rows = rows.orderBy("doc_id").select("text", "lang").toArrow()
    if not rows.num_rows:
        return None
    table = np.concatenate([profiles(t) for _, _, t in chunks(rows.column("text").combine_chunks())])
    names = np.array(rows.column("lang").to_pylist())
    languages = sorted(set(names.tolist()))
    family = {code: name for name, codes in FAMILIES.items() for code in codes}
    families = [family.get(code.lower(), f"only {code}") for code in languages]
    numbers = {name: n for n, name in enumerate(dict.fromkeys(families))}
    family_of = np.array([numbers[f] for f in families])
    number = np.searchsorted(languages, names)
    sides = np.where(family_of[number][:, None] == np.arange(len(numbers)), 1.0, -1.0).astype(np.float32)
    pairs = [(a, b) for a, b in combinations(range(len(languages)), 2) if family_of[a] == family_of[b]]
    machines = []
    for a, b in pairs:
        mine = (number == a) | (number == b)
        machines.append(fit_svm(table[mine], np.where(number[mine] == a, 1.0, -1.0).astype(np.float32)[:, None]))
    pair_weights = np.hstack(machines) if machines else np.zeros((_SIZE + 1, 0), np.float32)
    return LanguageModel(languages, family_of, fit_svm(table, sides), pairs, pair_weights)


def _has_letter(texts: Texts) -> np.ndarray:
    data = texts.data | 32
    letters = np.append(0, np.cumsum((data >= 97) & (data <= 122)))
    found = letters[texts.offsets[1:]] > letters[texts.offsets[:-1]]
    for i in np.flatnonzero(~found):
        found[i] = any(map(str.isalpha, texts.text_bytes(i).decode("utf-8", "replace")))
    return found


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """doc_id, lang_pred and score (confidence, 0 to 1) of every row of ``docs`` (doc_id, text).

    Texts that are null or have no letter are ``und`` with score 0, and so is every text when no
    language could be learnt. Repeated rows and rows without doc_id are told like any other.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, texts in chunks(batch.column("text")):
                names, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
                if model is not None:
                    best, score = model.predict(texts)
                    told = _has_letter(texts)
                    names[told] = np.array(model.languages, object)[best[told]]
                    score = np.where(told, score, 0)
                arrays = [batch.column("doc_id")[first:end], pa.array(names, pa.string()), pa.array(score)]
                yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document of the documents table."""
    docs = read_table(spark, folder, "documents")
    told = identify_languages(docs, train_languages(docs))
    return told.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "lang_pred", "score")
