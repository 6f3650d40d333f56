"""Token sequences written in their order of training.

Documents become token ids, end to end, cut into sequences of equal length. A keyed Feistel
network permutes the sequence numbers, so that each has its own slot in a shuffled order that
needs no table and can be inverted. Shards hold consecutive slots at a fixed number of bytes
each: slot s is record s % shard_sequences of shard s // shard_sequences, and a reader can
start or resume anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext
from tokenizers import Tokenizer

from tablekit.llm.text_arrays import chunks, mix
from tablekit.llm.token_ids import encoder, tokenizer_path, with_end_ids
from tablekit.sources.tables import read_table
from tablekit.workspace import scratch_path

LENGTH = 2048
SHARD_SEQUENCES = 2048
MOST_TASKS = 50_000
ROUNDS = 4


def _half_bits(count: int) -> int:
    return max(1, (max(count - 1, 1).bit_length() + 1) // 2)


def _round(value: np.ndarray, key: int, step: int) -> np.ndarray:
    return mix(value ^ np.uint64(int(mix(np.array([key + step], np.uint64))[0])))


def slots_of(sequences: np.ndarray, count: int, key: int) -> np.ndarray:
    """Each sequence number's slot: a permutation of 0 .. count - 1 chosen by ``key``.

    The network permutes a power of four; a value outside the range walks on along its cycle
    until it is back inside.
    """
    bits = np.uint64(_half_bits(count))
    mask = np.uint64((1 << int(bits)) - 1)
    out = np.asarray(sequences).astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> bits, out[walking] & mask
        for step in range(ROUNDS):
            left, right = right, left ^ (_round(right, key, step) & mask)
        out[walking] = (left << bits) | right
        walking = walking[out[walking] >= count]
    return out.astype(np.int64)


def sequences_of(slots: np.ndarray, count: int, key: int) -> np.ndarray:
    """The inverse of ``slots_of``."""
    bits = np.uint64(_half_bits(count))
    mask = np.uint64((1 << int(bits)) - 1)
    out = np.asarray(slots).astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> bits, out[walking] & mask
        for step in reversed(range(ROUNDS)):
            left, right = right ^ (_round(left, key, step) & mask), left
        out[walking] = (left << bits) | right
        walking = walking[out[walking] >= count]
    return out.astype(np.int64)


@dataclass(frozen=True)
class TokenShards:
    """Where shards lie and how to read them."""

    path: str
    sequences: int
    length: int
    shard_sequences: int
    key: int
    id_bytes: int = 2


def _streams(path: str, length: int, end_id: int):
    """The documents of one task end to end, in whole sequences; the last one is filled with
    ``end_id``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        rest = np.zeros(0, np.uint32)
        for batch in batches:
            for _, _, texts in chunks(batch.column("text")):
                ids, _ = with_end_ids(*encoder(path).encode(texts), end_id)
                rest = np.concatenate([rest, ids])
                whole = len(rest) // length * length
                if whole:
                    yield rest[:whole].reshape(-1, length)
                    rest = rest[whole:]
        if len(rest):
            yield np.pad(rest, (0, length - len(rest)), constant_values=end_id).reshape(1, length)

    return run


def write_training_order(
    docs: DataFrame,
    path: str,
    tokenizer: str | None = None,
    key: int = 1,
    length: int = LENGTH,
    shard_sequences: int = SHARD_SEQUENCES,
    end_id: int = 49407,
) -> TokenShards:
    """Write the token ids of ``docs`` (text) below the new folder ``path`` in a shuffled order.

    Ids are little-endian unsigned integers of 16 bits, or of 32 bits if the tokenizer's ids or
    ``end_id`` need them; ``length`` of them and one zero form a record,
    and ``path``/shard=n holds one file of ``shard_sequences`` records (the last may hold fewer).
    Every document is followed by ``end_id``; null and empty texts give just that id, and repeated
    rows are written as often as they occur. Other columns are ignored.

    Texts are encoded once. Their sequences wait in the shared folder, numbered within their input
    partition, until all are counted and each one's slot is known.
    """
    spark = docs.sparkSession
    tokenizer = tokenizer or tokenizer_path()
    stream = _streams(tokenizer, length, end_id)
    highest = max(end_id, *Tokenizer.from_file(tokenizer).get_vocab().values())
    id_bytes = 2 if highest < 1 << 16 else 4

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at = TaskContext.get().partitionId(), 0
        for block in stream(batches):
            raw = pa.array([x.tobytes() for x in block.astype(f"<u{id_bytes}")], pa.binary())
            places = pa.array(np.arange(at, at + len(block)))
            at += len(block)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(block), part)), places, raw], names=["part", "place", "ids"])

    waiting = scratch_path(spark, "token-sequences")
    encoded = docs.select("text").mapInArrow(encode, "part long, place long, ids binary")
    encoded.write.option("compression", "zstd").parquet(waiting)
    encoded = spark.read.parquet(waiting)
    base, total = {}, 0
    for part, count in sorted(tuple(r) for r in encoded.groupBy("part").count().collect()):  # a row per partition
        base[part], total = total, total + count

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = np.array([base[part] for part in batch.column("part").to_pylist()], np.int64)
            slots = slots_of(first + batch.column("place").to_numpy(), total, key)
            yield pa.RecordBatch.from_arrays([pa.array(slots), batch.column("ids")], names=["slot", "ids"])

    # Every task writes a range of slots, one shard or a few in a row.
    shards = max(total - 1, 0) // shard_sequences + 1
    together = shards // MOST_TASKS + 1
    (
        encoded.mapInArrow(place, "slot long, ids binary")
        .withColumn("shard", F.expr(f"slot div {shard_sequences}"))
        .repartitionById(-(-shards // together), F.expr(f"cast(shard div {together} as int)"))
        .sortWithinPartitions("shard", "slot")
        .select("shard", F.col("ids").cast("string"))
        .write.partitionBy("shard")
        .option("lineSep", "\0" * id_bytes)
        .text(path)
    )
    return TokenShards(path, total, length, shard_sequences, key, id_bytes)


def read_training_order(spark: SparkSession, shards: TokenShards, first_slot: int = 0) -> DataFrame:
    """Sequences from ``first_slot`` on: slot, shard, sequence_id (their place in the input) and ids.

    Shards before it are not opened. A shard is read by one task, at ``shard_sequences`` times
    id_bytes * (length + 1) bytes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, content in zip(batch.column("shard").to_pylist(), batch.column("content")):
                table = np.frombuffer(content.as_buffer(), f"<u{shards.id_bytes}").reshape(-1, shards.length + 1)[:, :-1]
                slots = shard * shards.shard_sequences + np.arange(len(table))
                keep = slots >= first_slot
                ids = [x.tobytes() for x in table[keep]]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(slots[keep]),
                        pa.array(np.full(keep.sum(), shard)),
                        pa.array(sequences_of(slots[keep], shards.sequences, shards.key)),
                        pa.array(ids, pa.binary()),
                    ],
                    names=["slot", "shard", "sequence_id", "ids"],
                )

    if not shards.sequences:
        return spark.createDataFrame([], "slot long, shard long, sequence_id long, ids binary")
    files = spark.read.format("binaryFile").load(shards.path).where(F.col("shard") >= first_slot // shards.shard_sequences)
    files = files.select(F.col("shard").cast("long"), "content")
    return files.mapInArrow(run, "slot long, shard long, sequence_id long, ids binary")


def materialised_order(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents table in training order and list what the shards hold: slot, shard,
    sequence_id, and the CRC-32 of each sequence's bytes."""
    path = scratch_path(spark, "training-order")
    shards = write_training_order(read_table(spark, folder, "documents"), path)
    return read_training_order(spark, shards).select("slot", "shard", "sequence_id", F.crc32("ids").alias("ids_crc32"))
