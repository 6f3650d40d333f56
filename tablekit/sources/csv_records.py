"""CSV files of any size, read by many tasks even where quoted fields hold line breaks.

Spark reads a large file in splits that end at line breaks, and whether such a break ends a record
depends on the quotes in everything before it. So each split is first read for both cases, outside
and inside of a quoted field: where it would leave off, and how many records it would begin. A
running combination over the splits picks the right case and numbers the records; a second read
then joins lines into records. Only records that reach from one split into the next are shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from urllib.parse import unquote as unescape

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.sources.csv_text import csv_fields
from tablekit.workspace import scratch_path

# Lines that end inside a quoted field, read from outside of one and from inside of one. Only a
# quote at a field's start opens it.
_QUOTED = r'(?:[^"]++|"")*+'
_REST = f'(?:,"{_QUOTED}"|[^,]|,(?!"))*+,"{_QUOTED}$'
_OPENS = f'^(?:"{_QUOTED}$|(?:"{_QUOTED}"|(?!")){_REST})'
_STAYS = f'^{_QUOTED}(?:$|"{_REST})'

_SPLITTING = "spark.sql.files.minPartitionNum"


def _quoted_before(opens: np.ndarray, stays: np.ndarray, quoted: bool) -> tuple[np.ndarray, bool]:
    """Whether each line begins inside a quoted field, and whether what follows the last one does,
    if the first line begins as ``quoted`` says."""
    turned = np.cumsum(opens & ~stays)
    settled = np.maximum.accumulate(np.where(opens == stays, np.arange(len(opens)), -1))
    known = np.where(settled >= 0, opens[settled], quoted)
    since = turned - np.where(settled >= 0, turned[settled], 0)
    after = known ^ (since % 2 == 1)
    return np.concatenate([[quoted], after[:-1]]), bool(after[-1])


def _stretches(batch: pa.RecordBatch) -> Iterator[tuple[tuple[str, int], pa.RecordBatch]]:
    """The parts of a batch that come from one split each."""
    start = batch.column("start").to_numpy()
    file = batch.column("file").dictionary_encode().indices.to_numpy()
    cuts = [0, *(np.flatnonzero((np.diff(start) != 0) | (np.diff(file) != 0)) + 1), len(start)]
    for a, b in zip(cuts, cuts[1:]):
        if a < b:
            yield (batch.column("file")[a].as_py(), int(start[a])), batch.slice(a, b - a)


def _flags(part: pa.RecordBatch) -> list[np.ndarray]:
    return [part.column(name).to_numpy(zero_copy_only=False) for name in ("opens", "stays", "blank")]


def _survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per split and case: whether it ends inside a quoted field and how many records begin in it."""
    found: dict[tuple[str, int], list] = {}
    for batch in batches:
        for split, part in _stretches(batch):
            cases = found.setdefault(split, [[False, 0], [True, 0]])
            opens, stays, blank = _flags(part)
            for case in cases:
                before, case[0] = _quoted_before(opens, stays, case[0])
                case[1] += int((~before & ~blank).sum())
    rows = [(*split, *outside, *inside) for split, (outside, inside) in found.items()]
    names = ["file", "start", "outside_ends", "outside_n", "inside_ends", "inside_n"]
    if rows:
        yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*rows)))))


def _join_lines(splits: dict[tuple[str, int], tuple[int, bool, int]]):
    """Records of each split: file (its number), record_no, start, partial and text. A record that
    another split continues is partial, and so is what continues it, under the same number."""

    def emit(split, lines: pa.Array, first: np.ndarray, number: np.ndarray, partial: np.ndarray) -> pa.RecordBatch:
        offsets = pa.array(np.append(first, len(lines)).astype(np.int32))
        text = pc.binary_join(pa.ListArray.from_arrays(offsets, lines), "\n")
        same = lambda value, kind: pa.array(np.full(len(first), value), kind)
        return pa.RecordBatch.from_arrays(
            [same(splits[split][0], pa.int32()), pa.array(number), same(split[1], pa.int64()), pa.array(partial), text],
            names=["file", "record_no", "start", "partial", "text"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, quoted, number, held, leads = None, False, 0, [], False

        def last() -> Iterator[pa.RecordBatch]:
            """The record that the split leaves open, or its only piece."""
            if held:
                lines = pa.concat_arrays(held)
                yield emit(split, lines, np.zeros(1, int), np.array([number - 1]), np.array([quoted or leads]))

        for batch in batches:
            for own, part in _stretches(batch):
                if own != split:
                    yield from last()
                    if own not in splits:
                        raise RuntimeError(f"{own[0]} was split in another way than before")
                    split, held = own, []
                    _, quoted, number = splits[own]
                    leads = quoted  # so far, all lines continue a record of an earlier split
                opens, stays, blank = _flags(part)
                before, quoted = _quoted_before(opens, stays, quoted)
                keep = before | ~blank
                lines = part.column("value").filter(pa.array(keep))
                first = np.flatnonzero(~before[keep])
                if not len(first):
                    held.append(lines)
                    continue
                held.append(lines[: first[0]])
                if sum(map(len, held)):
                    yield emit(own, pa.concat_arrays(held), np.zeros(1, int), np.array([number - 1]), np.array([leads]))
                leads = False
                done = first[:-1]
                if len(done):
                    whole = lines[first[0] : first[-1]]
                    yield emit(own, whole, done - first[0], number + np.arange(len(done)), np.zeros(len(done), bool))
                number += len(first)
                held = [lines[first[-1] :]]
        yield from last()

    return run


def _lines(spark: SparkSession, path: str, one_column: bool) -> DataFrame:
    value = F.when(F.endswith("value", F.lit("\r")), F.expr("left(value, length(value) - 1)")).otherwise(F.col("value"))
    raw = spark.read.option("lineSep", "\n").text(path)
    raw = raw.select(value.alias("value"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    marks = raw.select("*", F.instr("value", '"').alias("quote"))
    return marks.select(
        "file",
        "start",
        ((F.col("quote") > 0) & F.col("value").rlike(_OPENS)).alias("opens"),
        ((F.col("quote") == 0) | F.col("value").rlike(_STAYS)).alias("stays"),
        ((F.col("value") == "") & F.lit(not one_column)).alias("blank"),
        "value",
    )


def read_csv_records(spark: SparkSession, path: str) -> tuple[list[str], DataFrame]:
    """The header's names and the data records of a CSV file, or of all files in a folder.

    Records have file_name, record_no (from 0 in their file), row_id (from 0 over all files in the
    order of their names) and ``fields``, unquoted and otherwise as written. The numbers follow the
    order in the files, whatever the size of splits. CRLF counts as a line feed; blank lines are no
    records unless there is just one column. Every file starts with the same header, else this
    fails, as it does where ``path`` does not exist or holds no header.

    The files are read twice; the records' fields are kept in the shared folder.
    """
    top = spark.read.option("lineSep", "\n").text(path).where("value not in ('', '\r')").limit(1).collect()
    if not top:
        raise ValueError(f"{path} holds no header")
    one_column = "," not in top[0]["value"]
    path_of_records = scratch_path(spark, "csv-records")
    before = spark.conf.get(_SPLITTING, None)
    spark.conf.set(_SPLITTING, before or spark.sparkContext.defaultParallelism)  # both reads must split alike
    try:
        lines = _lines(spark, path, one_column)
        kinds = "file string, start long, outside_ends boolean, outside_n long, inside_ends boolean, inside_n long"
        found = lines.drop("value").mapInArrow(_survey, kinds).collect()  # one row for each split
        splits, files, counts = {}, [], []
        for r in sorted(found, key=lambda r: (os.path.basename(r["file"]), r["file"], r["start"])):
            if not files or files[-1] != r["file"]:
                files.append(r["file"])
                counts.append(0)
                quoted = False
            splits[r["file"], r["start"]] = (len(files) - 1, quoted, counts[-1])
            counts[-1] += r["inside_n"] if quoted else r["outside_n"]
            quoted = r["inside_ends"] if quoted else r["outside_ends"]
        records = lines.mapInArrow(_join_lines(splits), "file int, record_no long, start long, partial boolean, text string")
        # Most records are whole here; their fields are cut once, not again in every later pass.
        whole = {"fields": F.when(~F.col("partial"), csv_fields(F.col("text"))), "text": F.when(F.col("partial"), F.col("text"))}
        records.withColumns(whole).write.parquet(path_of_records)
    finally:
        if before is None:
            spark.conf.unset(_SPLITTING)
        else:
            spark.conf.set(_SPLITTING, before)

    records = spark.read.parquet(path_of_records)
    pieces = F.array_sort(F.collect_list(F.struct("start", "text")))
    joined = records.where("partial").groupBy("file", "record_no").agg(F.array_join(F.transform(pieces, lambda p: p["text"]), "\n").alias("text"))
    joined = joined.select("file", "record_no", csv_fields(F.col("text")).alias("fields"))
    records = records.where("not partial").select("file", "record_no", "fields").union(joined)
    headers = records.where("record_no = 0").select("fields").distinct().limit(2).collect()
    if len(headers) > 1:
        raise ValueError(f"the files in {path} have different headers")
    begin = np.cumsum([0, *(max(n - 1, 0) for n in counts)])
    rows = [(n, unescape(os.path.basename(file)), int(begin[n])) for n, file in enumerate(files)]
    table = spark.createDataFrame(rows, "file int, file_name string, first_row long")  # one row for each file
    records = records.where("record_no > 0").join(F.broadcast(table), "file")
    number = F.col("record_no") - 1
    return headers[0]["fields"], records.select("file_name", number.alias("record_no"), (F.col("first_row") + number).alias("row_id"), "fields")


def field(position: int) -> Column:
    """A record's field by its place in the header; null if the record is too short."""
    return F.get("fields", F.lit(position))
