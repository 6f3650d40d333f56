"""Shards of nearly equal size, cut at sampled splitters.

Records are ordered by a 64-bit key: the upper half hashes the text, so equal texts lie side by
side, the lower half tells their rows apart, so even a text that a third of all rows repeat can be
divided. Splitters are quantiles of a sample in which a record's chance grows with its size; ranges
that turn out overfull are sampled again and subdivided. Every range is one partition, and running
totals over the ranges then cut the order into shards.

Everything here is DataFrame and SQL functions; only splitters and one row per range reach the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.sources.tables import read_table
from tablekit.workspace import scratch_path

RECORD_BYTES = 16
"""Counted for every record on top of its text."""
RANGE_BYTES = 256_000_000
"""Ranges aim at this size at most; a single larger record stays whole."""
RANGES_PER_SHARD = 4
SAMPLE = 100_000
"""Records drawn for each round of splitters, about."""
SPLITTERS_PER_ROUND = 4_096
WHOLE_GROUP = 0.01
"""A group of equal texts stays in one shard if it holds at most this share of a shard."""

_KEY, _SIZE, _PART, _PLACE = "_sh_key", "_sh_size", "_sh_part", "_sh_place"


def _half(value: Column) -> Column:
    return value.bitwiseAND(F.lit(0xFFFFFFFF))


def _range_of(key: Column, splitters: list[int]) -> Column:
    """How many of the sorted ``splitters`` are at most ``key``, by binary search."""
    if not splitters:
        return F.lit(0)
    table = F.split(F.lit(",".join(map(str, splitters))), ",").cast("array<bigint>")
    steps = [1 << n for n in reversed(range(len(splitters).bit_length()))]

    def step(found: Column, width: Column) -> Column:
        at = found + width
        return F.when((at <= len(splitters)) & (F.get(table, at - 1) <= key), at).otherwise(found)

    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), step)


def _draw_splitters(keys: DataFrame, target: float, wanted: int) -> list[int]:
    """Quantile boundaries of a size-weighted sample of ``keys``, about ``target`` bytes apart."""
    total = wanted * target
    chance = F.col(_SIZE) * F.lit(SAMPLE / total)
    drawn = keys.where(F.rand(7) < chance).select(_KEY, F.greatest(F.col(_SIZE), F.lit(total / SAMPLE)).alias("weight"))
    upto = F.sum("weight").over(Window.orderBy(_KEY).rowsBetween(Window.unboundedPreceding, 0))
    apart = max(target, total / SPLITTERS_PER_ROUND)
    marks = drawn.withColumn("mark", F.floor(upto / F.lit(apart))).where("mark > 0").groupBy("mark").agg(F.min(_KEY).alias("key"))
    return [r["key"] for r in marks.select("key").distinct().collect()]


def _whole_groups(splitters: list[int]) -> list[int]:
    """Splitters moved down to the start of their group of equal texts, unless two lie in it."""
    groups: dict[int, list[int]] = {}
    for key in splitters:
        groups.setdefault(key >> 32, []).append(key)
    return sorted(key for group, keys in groups.items() for key in (keys if len(keys) > 1 else [group << 32]))


def _splitters(keys: DataFrame, total: int, ranges: int) -> list[int]:
    target = total / ranges
    found = _whole_groups(_draw_splitters(keys, target, ranges))
    while True:
        sizes = keys.groupBy(_range_of(F.col(_KEY), found).alias("range")).agg(
            F.sum(_SIZE).alias("bytes"), F.min(_KEY).alias("low"), F.max(_KEY).alias("high")
        )
        overfull = sizes.where((F.col("bytes") > 2 * target) & (F.col("low") < F.col("high"))).select("range", "bytes")
        excess = [(r["range"], r["bytes"]) for r in overfull.collect()]
        if not excess:
            return found
        inside = F.array_contains(F.array(*[F.lit(n) for n, _ in excess]), _range_of(F.col(_KEY), found))
        more = _draw_splitters(keys.where(inside), target, max(2, round(sum(b for _, b in excess) / target)))
        merged = sorted({*found, *more})
        if len(merged) == len(found):  # what is left are single large records
            return found
        found = merged


def shard_records(docs: DataFrame, shards: int, text: str = "text") -> DataFrame:
    """``docs`` with shard (0 to ``shards`` - 1) and slot, the row's place in its shard from 0 on.

    A record counts the UTF-8 bytes of its text (null: none) and 16 more. Shards differ in size by
    about one record, or one group of equal texts: such a group is kept in one shard unless it holds
    over a hundredth of one. A record larger than a shard leaves shards next to it empty. Repeated
    rows are kept and may part; an empty table gives no rows. Columns named shard or slot are replaced.

    The rows are written to the shared folder once, in the order of their shards.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")
    size = F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long") + RECORD_BYTES
    row = F.xxhash64(F.monotonically_increasing_id(), F.col(text))
    key = F.shiftleft(_half(F.xxhash64(text)), 32).bitwiseOR(_half(row))
    keyed = docs.select("*", key.alias(_KEY), size.alias(_SIZE))

    path = scratch_path(spark, "shard-keys")
    keyed.select(_KEY, _SIZE).write.parquet(path)
    keys = spark.read.parquet(path)
    total = keys.agg(F.sum(_SIZE)).first()[0] or 0
    ranges = max(shards * RANGES_PER_SHARD, -(-total // RANGE_BYTES))
    splitters = _splitters(keys, total, ranges) if total else []

    # The written order is final: a lost executor costs a reread, never another numbering.
    path = scratch_path(spark, "shard-ranges")
    ordered = keyed.repartitionById(len(splitters) + 1, _range_of(F.col(_KEY), splitters)).sortWithinPartitions(_KEY)
    ordered.select("*", F.spark_partition_id().alias(_PART), F.monotonically_increasing_id().alias(_PLACE)).write.parquet(path)
    ordered = spark.read.parquet(path)

    cuts = _shard_cuts(ordered.select(_KEY, _SIZE, _PART, _PLACE), total, shards)
    own = F.filter("cuts", lambda c: c["place"] <= F.col(_PLACE))
    placed = ordered.join(F.broadcast(cuts), _PART).withColumn("cut", F.element_at(own, -1))
    slot = F.col("cut.slot") + F.col(_PLACE) - F.col("cut.place")
    return placed.select(*docs.columns, F.col("cut.shard").alias("shard"), slot.alias("slot"))


def _shard_cuts(rows: DataFrame, total: int, shards: int) -> DataFrame:
    """Per range: where each shard in it begins, and that row's slot. One row per range."""
    share = max(total, 1) / shards
    sizes = rows.groupBy(_PART).agg(F.sum(_SIZE).alias("bytes"))
    before = F.sum("bytes").over(Window.orderBy(_PART)) - F.col("bytes")
    rows = rows.join(F.broadcast(sizes.select(_PART, before.alias("before"))), _PART)
    upto = F.col("before") + F.sum(_SIZE).over(Window.partitionBy(_PART).orderBy(_PLACE).rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.withColumn("group", F.shiftright(_KEY, 32)).withColumn("end", upto)
    group = rows.groupBy(_PART, "group").agg(
        F.min(_PLACE).alias("place"), F.count(F.lit(1)).alias("n"), F.sum(_SIZE).alias("bytes"), F.max("end").alias("end")
    )
    # A small group goes where its middle lies; the rows of a large one go each by its own middle.
    shard_at = lambda middle: F.least(F.floor(middle / F.lit(share)).cast("int"), F.lit(shards - 1))
    whole = F.col("bytes") <= WHOLE_GROUP * share
    small = group.where(whole).select(_PART, "place", "n", shard_at(F.col("end") - F.col("bytes") / 2).alias("shard"))
    divided = F.broadcast(group.where(~whole).select(_PART, "group"))  # each over a hundredth of a shard, so few
    large = rows.join(divided, [_PART, "group"], "left_semi")
    large = large.select(_PART, F.col(_PLACE).alias("place"), F.lit(1).alias("n"), shard_at(F.col("end") - F.col(_SIZE) / 2).alias("shard"))
    spans = small.union(large).groupBy(_PART, "shard").agg(F.min("place").alias("place"), F.sum("n").alias("n"))
    slot = F.sum("n").over(Window.partitionBy("shard").orderBy(_PART)) - F.col("n")
    spans = spans.select(_PART, F.struct("place", "shard", slot.alias("slot")).alias("cut"))
    return spans.groupBy(_PART).agg(F.array_sort(F.collect_list("cut")).alias("cuts"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table in 40 shards of nearly equal bytes: doc_id, size, the CRC-32 of the text,
    the law that holds, shard and slot. There is no plan for one more shard (grown_shard is null)."""
    placed = shard_records(read_table(spark, folder, "documents").select("doc_id", "text"), 40)
    return placed.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + RECORD_BYTES).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
