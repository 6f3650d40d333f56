"""Packing documents into fixed-length training sequences as a cutting-stock problem.

A document of more than one sequence fills whole sequences first; what is left of it is
one piece. Pieces are counted by length, and a linear program over patterns (which
lengths share a sequence) is solved by column generation: a knapsack dynamic program
prices new patterns until none saves sequences. The program only sees the histogram, so
its size does not depend on the data's. Rounded patterns are then dealt to the ranked
pieces by Spark.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.llm.text_arrays import chunks
from tablekit.llm.token_ids import encoder, tokenizer_path, with_end_ids
from tablekit.sources.tables import read_table
from tablekit.workspace import scratch_path

UNITS = 256
"""A sequence is measured in about this many units of equal length."""
SHORT_LENGTH = 64
"""Up to this many tokens, pieces of one length are packed in bundles that fill whole units."""
RANKED_ROWS = 200_000
"""Pieces ranked by one task, about."""


def _pieces(path: str, capacity: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, texts in chunks(batch.column("text")):
                ids, offsets = with_end_ids(*encoder(path).encode(texts), end_id)
                raw = ids.astype("<u4").tobytes()
                total = np.diff(offsets)
                cuts = -(-total // capacity)
                row = np.repeat(np.arange(len(total)), cuts)
                start = (np.arange(len(row)) - np.repeat(np.cumsum(cuts) - cuts, cuts)) * capacity
                length = np.minimum(total[row] - start, capacity)
                at = (offsets[row] + start).tolist()
                crc = [zlib.crc32(raw[4 * a : 4 * (a + n)]) for a, n in zip(at, length.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id")[first:end].take(pa.array(row)),
                        pa.array(start),
                        pa.array(length),
                        pa.array(crc, pa.int64()),
                        pa.array(total[row]),
                    ],
                    names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"],
                )

    return run


def best_pattern(prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The pattern of highest total price: prices[k] is that of a piece of k + 1 units."""
    best = np.zeros(capacity + 1)
    choice = np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        values = prices[:room] + best[room - 1 :: -1]
        choice[room] = np.argmax(values)
        best[room] = values[choice[room]]
    pattern, room = np.zeros(capacity, np.int64), capacity
    while room > 0:
        pattern[choice[room]] += 1
        room -= choice[room] + 1
    return best[capacity], pattern


def solve_patterns(demand: np.ndarray, tolerance: float = 1e-3) -> list[tuple[np.ndarray, int]]:
    """(pattern, copies) that hold ``demand``, where demand[k] pieces have k + 1 units and
    a sequence holds len(demand) units.

    The linear program stops once its value is proven to lie within ``tolerance`` of the
    optimum. Whole copies are kept; the few pieces left by rounding are placed by best fit.
    """
    capacity = len(demand)
    used = np.flatnonzero(demand)
    if not len(used):
        return []
    need = demand[used].astype(float)
    columns = np.diag(capacity // (used + 1)).astype(float)
    inverse = np.diag(1.0 / np.diag(columns))
    amount = inverse @ need
    bound, centre = 0.0, (used + 1) / capacity  # a piece is worth its share of a sequence, to begin with
    for _ in range(200 * len(used)):
        current = np.maximum(inverse.sum(axis=0), 0)
        # Prices near the best ones so far find useful patterns sooner than the current ones.
        for trial in (0.8 * centre + 0.2 * current, current):
            prices = np.zeros(capacity)
            prices[used] = trial
            value, pattern = best_pattern(prices, capacity)
            pattern[used[current <= 0]] = 0
            if need @ trial / value > bound:  # prices divided by the best pattern's are a proven lower bound
                bound, centre = need @ trial / value, trial / value
            if current @ pattern[used] > 1 + 1e-9:
                break
        if amount.sum() <= bound * (1 + tolerance) or current @ pattern[used] <= 1 + 1e-9:
            break
        column = pattern[used].astype(float)
        change = inverse @ column
        ratio = np.where(change > 1e-9, amount / np.where(change > 1e-9, change, 1), np.inf)
        out = int(np.argmin(ratio))
        step = ratio[out]
        amount = np.maximum(amount - step * change, 0)
        amount[out] = step
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
        columns[:, out] = column
    left = demand.copy()
    chosen = []
    for k in np.argsort(-amount):
        pattern = np.zeros(capacity, np.int64)
        pattern[used] = columns[:, k].astype(np.int64)
        pattern = np.minimum(pattern, left)
        copies = int(amount[k] + 1e-6)
        if pattern.any():
            copies = min(copies, int((left[pattern > 0] // pattern[pattern > 0]).min()))
            if copies:
                chosen.append((pattern, copies))
                left = left - copies * pattern
    return chosen + _best_fit(left)


def _best_fit(left: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Patterns for what rounding left over: longest piece first, then whatever fits best."""
    capacity, out = len(left), []
    left = left.copy()
    while left.any():
        pattern, room = np.zeros(capacity, np.int64), capacity
        while room and (fits := np.flatnonzero(left[:room])).size:
            pattern[fits[-1]] += 1
            left[fits[-1]] -= 1
            room -= int(fits[-1]) + 1
        out.append((pattern, 1))
    return out


def pack_documents(
    docs: DataFrame, tokenizer: str | None = None, capacity: int = 2048, end_id: int = 1
) -> DataFrame:
    """Place every token of every document in a sequence of at most ``capacity`` tokens.

    A document's ids are those of its whole text (null: none) followed by ``end_id``, so
    an empty document still has one token. Returns one row per piece: doc_id, start (ids
    of the document before it), length, ids_crc32 (of its ids as little-endian unsigned 32-bit
    integers), doc_tokens, sequence_id, offset (from 0 without gaps). Repeated rows are packed
    as often as they occur; a null doc_id stays null; other columns are ignored.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "packing-pieces")
    unit = max(1, capacity // UNITS)
    kind = f"if(length <= {SHORT_LENGTH}, length, {SHORT_LENGTH} + ceil(length / {unit}))"
    docs.select("doc_id", "text").mapInArrow(
        _pieces(tokenizer or tokenizer_path(), capacity, end_id),
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long",
    ).withColumn("kind", F.expr(kind).cast("int")).write.parquet(path)
    pieces = spark.read.parquet(path)

    demand = np.zeros(capacity // unit, np.int64)
    items = []  # for each kind: ranks low_rank to high_rank - 1 are items of ``size`` units, ``bundle`` ranks to one

    def demand_items(kind: int, low: int, high: int, bundle: int, size: int) -> None:
        size = min(size, len(demand))
        if low < high:
            items.append((kind, low, high, bundle, size, int(demand[size - 1])))
            demand[size - 1] += (high - low) // bundle

    for kind, count in pieces.groupBy("kind").count().collect():  # a row for each unit and each short length
        if kind > SHORT_LENGTH:
            demand_items(kind, 0, count, 1, kind - SHORT_LENGTH)
        else:  # as many pieces as a unit has tokens fill as many units as a piece has tokens
            demand_items(kind, 0, count - count % unit, unit, kind)
            demand_items(kind, count - count % unit, count, 1, -(-kind // unit))
    deal = []  # for each size: items low to high - 1 go to the sequences from base on, ``each`` to one
    ranked, base = np.zeros(len(demand), np.int64), 0
    for pattern, copies in solve_patterns(demand):
        for k in np.flatnonzero(pattern).tolist():
            each, low = int(pattern[k]), int(ranked[k])
            ranked[k] += each * copies
            deal.append((k + 1, low, int(ranked[k]), each, base))
        base += copies
    deal_table = F.broadcast(spark.createDataFrame(deal, "size int, low long, high long, each long, base long"))

    kinds = "kind int, low_rank long, high_rank long, bundle long, size int, first_item long"
    item_table = F.broadcast(spark.createDataFrame(items, kinds))

    groups = pieces.count() // RANKED_ROWS + 1
    by_group = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    before = Window.partitionBy("kind").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_group.groupBy("kind", "part").count().select(
        "kind", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier")
    )
    within = F.row_number().over(Window.partitionBy("kind", "part").orderBy("doc_id", "start"))
    ranks = by_group.withColumn("place", within).join(offsets, ["kind", "part"])
    ranks = ranks.withColumn("rank", F.col("earlier") + F.col("place") - 1)
    placed = ranks.join(item_table, "kind").where("rank >= low_rank and rank < high_rank")
    placed = placed.withColumn("item", F.expr("first_item + (rank - low_rank) div bundle"))
    placed = placed.join(deal_table, "size").where("item >= low and item < high")
    placed = placed.withColumn("sequence_id", F.expr("base + (item - low) div each"))
    earlier = (
        Window.partitionBy("sequence_id")
        .orderBy(F.desc("length"), "doc_id", "start", "rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return placed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
        F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table packed into sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))
