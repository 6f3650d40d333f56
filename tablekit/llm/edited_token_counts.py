"""Token counts that follow edits without encoding whole texts again.

Each document keeps a segment tree over its words: a leaf stands for up to ``LEAF_WORDS`` of
them and holds their bytes and tokens, and every node above holds the sums of the two below.
An edit finds its leaves by descending through the byte sums. Only their text is encoded
again, together with the characters next to the edit, which may now join its words; then the
sums above these leaves are brought up to date.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.text_arrays import Texts, chunks, words_of
from tablekit.llm.token_ids import WordEncoder, encoder, tokenizer_path
from tablekit.sources.tables import read_table
from tablekit.workspace import scratch_path

LEAF_WORDS = 32

REDACTIONS = {
    "[email]": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "[secret]": r"\b(?=[A-Za-z_-]*[0-9])[A-Za-z0-9_-]{24,}\b",
    "[number]": r"\+?\b\d(?:[ ().-]{0,2}\d){6,}\b",
}
"""What takes the place of personal data and secrets, and the pattern that finds it."""


class TokenTree:
    """Sums of bytes and tokens; node 1 is the whole text, node i has the children 2i and 2i + 1."""

    def __init__(self, byte_sums: np.ndarray, token_sums: np.ndarray):
        self.bytes, self.tokens = byte_sums, token_sums

    @classmethod
    def of_leaves(cls, sizes: np.ndarray, tokens: np.ndarray) -> TokenTree:
        width = 1 << max(len(sizes) - 1, 0).bit_length()
        sums = np.zeros((2, 2 * width), np.int64)
        sums[:, width : width + len(sizes)] = sizes, tokens
        while width > 1:
            sums[:, width // 2 : width] = sums[:, width : 2 * width].reshape(2, -1, 2).sum(axis=2)
            width //= 2
        return cls(*sums)

    def leaf_at(self, position: int) -> tuple[int, int]:
        """(leaf node, its first byte) of the leaf that holds a byte position."""
        node, start, width = 1, 0, len(self.bytes) // 2
        while node < width:
            node *= 2
            if position - start >= self.bytes[node] and self.bytes[node + 1]:
                start += int(self.bytes[node])
                node += 1
        return node, start

    def replace(self, first: int, last: int, size: int, tokens: int) -> None:
        """Let leaf ``first`` hold the new text and the leaves after it up to ``last`` nothing."""
        for node in range(first, last + 1):
            more = (size if node == first else 0) - self.bytes[node], (tokens if node == first else 0) - self.tokens[node]
            while node:
                self.bytes[node] += more[0]
                self.tokens[node] += more[1]
                node //= 2


def apply_edits(tree: TokenTree, text: bytes, edits: list[tuple[int, int, bytes]], encode: WordEncoder) -> int:
    """Bring ``tree`` up to date with edits (start, end, replacement) of ``text``, whose positions
    are bytes of the unedited text; returns how many bytes were encoded again.

    Edits must not overlap. They are taken from the last to the first, so that the positions of
    those still to come stay right.
    """
    regions: list[list] = []  # first leaf, last leaf, first byte, end byte, edits
    for start, end, put in sorted(edits, reverse=True):
        first, low = tree.leaf_at(max(start - 1, 0))
        last, at = tree.leaf_at(min(end, max(len(text) - 1, 0)))
        high = at + int(tree.bytes[last])
        if regions and last >= regions[-1][0]:
            region = regions[-1]
            region[0], region[2] = min(region[0], first), min(region[2], low)
            region[4].append((start, end, put))
        else:
            regions.append([first, last, low, high, [(start, end, put)]])
    again = 0
    for first, last, low, high, own in regions:
        pieces, at = [], high
        for start, end, put in own:
            pieces += [text[end:at], put]
            at = start
        new = b"".join(reversed([*pieces, text[low:at]]))
        ids, _ = encode.encode(Texts(np.frombuffer(new, np.uint8), np.array([0, len(new)])))
        tree.replace(first, last, len(new), len(ids))
        again += len(new)
    return again


def _trees(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, texts in chunks(batch.column("text")):
                words = words_of(texts, lower=False)
                _, tokens = encoder(path).encode_words(texts, words)
                rows = []
                for i in range(len(texts)):
                    a, b = int(words.first[i]), int(words.first[i + 1])
                    cuts = np.arange(a, b, LEAF_WORDS)
                    begin = np.append(words.start[cuts], texts.offsets[i + 1])
                    begin[0] = texts.offsets[i]
                    tree = TokenTree.of_leaves(np.diff(begin), np.diff(tokens[np.append(cuts, b)]))
                    rows.append((tree.bytes, tree.tokens))
                arrays = [pa.array([r[k] for r in rows], pa.list_(pa.int64())) for k in (0, 1)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[first:end], batch.column("text_hash")[first:end], *arrays],
                    names=["doc_id", "text_hash", "byte_sums", "token_sums"],
                )

    return run


def token_trees(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """The tree of every row of ``docs`` (doc_id, text): doc_id, text_hash, byte_sums, token_sums.
    A null text counts as empty. The second element of token_sums is the text's token count."""
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    schema = "doc_id long, text_hash long, byte_sums array<long>, token_sums array<long>"
    return texts.mapInArrow(_trees(tokenizer or tokenizer_path()), schema)


def redactions(docs: DataFrame, patterns: dict[str, str] | None = None) -> DataFrame:
    """Edits (doc_id, text_hash, edits) that take personal data and secrets out of ``docs`` (doc_id,
    text): one row per text with any, its edits as (start, end, replacement) in bytes."""
    patterns = REDACTIONS if patterns is None else patterns
    finder = re.compile("|".join(f"({p})" for p in patterns.values()).encode())
    puts = list(patterns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, (text,) in enumerate(zip(batch.column("text"))):
                found = [
                    {"start": m.start(), "end": m.end(), "put": puts[m.lastindex - 1]}
                    for m in finder.finditer((text.as_py() or "").encode())
                ]
                if found:
                    rows.append((row, found))
            where = pa.array([r for r, _ in rows], pa.int64())
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("put", pa.string())]))
            arrays = [batch.column(c).take(where) for c in ("doc_id", "text_hash")]
            yield pa.RecordBatch.from_arrays(
                [*arrays, pa.array([f for _, f in rows], kind)], names=["doc_id", "text_hash", "edits"]
            )

    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    schema = "doc_id long, text_hash long, edits array<struct<start: long, end: long, put: string>>"
    return texts.mapInArrow(run, schema)


def updated_counts(docs: DataFrame, trees: DataFrame, edits: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Token counts before and after ``edits`` (as from ``redactions``) of texts whose trees are known.

    Returns one row per tree: doc_id, n_tokens, n_tokens_after, n_edits, n_bytes_encoded. Texts
    without edits need neither their text nor the tokenizer. Repeated rows share their edits; rows
    without doc_id are counted as they are.
    """
    path = tokenizer or tokenizer_path()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            after, again = [], []
            for row in batch.select(["text", "byte_sums", "token_sums", "edits"]).to_pylist():
                tree = TokenTree(np.array(row["byte_sums"]), np.array(row["token_sums"]))
                own = [(e["start"], e["end"], e["put"].encode()) for e in row["edits"]]
                again.append(apply_edits(tree, row["text"].encode(), own, encoder(path)))
                after.append(int(tree.tokens[1]))
            columns = [batch.column(c) for c in ("doc_id", "n_tokens")]
            arrays = [*columns, pa.array(after, pa.int64()), batch.column("n_edits"), pa.array(again, pa.int64())]
            yield pa.RecordBatch.from_arrays(
                arrays, names=["doc_id", "n_tokens", "n_tokens_after", "n_edits", "n_bytes_encoded"]
            )

    schema = "doc_id long, n_tokens long, n_tokens_after long, n_edits long, n_bytes_encoded long"
    key = ["doc_id", "text_hash"]
    edits = edits.dropDuplicates(key)
    count = F.element_at("token_sums", 2).alias("n_tokens")
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).join(edits, key).dropDuplicates(key)
    touched = trees.join(texts, key).select("*", count, F.size("edits").cast("long").alias("n_edits")).mapInArrow(run, schema)
    none = F.lit(0).cast("long")
    same = trees.join(edits.select(key), key, "left_anti").select("doc_id", count)
    return touched.union(same.select("doc_id", "n_tokens", "n_tokens", none, none))


def redacted_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the documents table before and after personal data and secrets are taken out."""
    docs = read_table(spark, folder, "documents")
    found = []
    for kind, table in (("token-trees", token_trees(docs)), ("redactions", redactions(docs))):
        path = scratch_path(spark, kind)
        table.write.parquet(path)
        found.append(spark.read.parquet(path))
    return updated_counts(docs, *found)
