"""Dense row positions in a total order, computed in parallel.

A global ``row_number()`` window puts every row into one task, and
``monotonically_increasing_id`` leaves gaps.  Instead:

1. range-partition on the order key and sort inside each partition;
2. record each row's partition and its place inside the partition as columns,
   and write the rows as a Parquet table in the shared checkpoint folder; the
   written table fixes both (range bounds come from sampling and would
   otherwise be redrawn by a recomputation), and later stages re-read it
   instead of replaying the shuffle when executors are lost;
3. count rows per partition (a tiny table: one row per partition), turn the
   counts into start offsets and broadcast them - their size is bounded by the
   partition count, not by the data;
4. position = partition offset + place inside the partition.

With ``partition_by`` the positions restart at 0 in every group.  Rows of a
group stay contiguous inside each range partition, so a hot group is simply
spread over many partitions; per (partition, group) offsets keep the
numbering dense.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablekit.operators.joins import join_checked
from tablekit.workspace import scratch_path

_PART = "_tk_part"
_MID = "_tk_mid"


# Rows per range partition when the partition count is chosen from the data:
# positions are taken over narrow projections (tens of bytes per row), so this
# keeps partitions near 100-200 MB.
ROWS_PER_PARTITION = 2_000_000


def default_partitions(df: DataFrame, rows_per_partition: int = ROWS_PER_PARTITION) -> int:
    """At least ``spark.sql.shuffle.partitions``, and enough that no range
    partition holds more than ``rows_per_partition`` rows (one count of the
    input; for file scans Spark answers it from the files' metadata)."""
    spark = df.sparkSession
    configured = max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))
    return max(configured, -(-df.count() // rows_per_partition))


def with_row_position(
    df: DataFrame,
    order_by: Sequence[str],
    position: str = "row_id",
    partition_by: Sequence[str] = (),
    num_partitions: int | None = None,
    drop_copies: bool = False,
    table_path: str | None = None,
) -> DataFrame:
    """Add ``position``: 0..n-1 in ``order_by`` order (within ``partition_by`` groups).

    The order key must be unique (within a group); ties would be numbered in
    an unspecified order.  Group keys must not be null.  The result does not
    depend on the partition count.

    ``drop_copies`` drops exact copies (rows equal in every column).  Copies
    meet in the same range partition, so this costs no shuffle beyond the
    range exchange; use it when rows with equal keys are exact copies.

    ``table_path`` is where the position table is written (overwritten on each
    call); jobs pass a folder of their own so storage stays bounded.  Without
    it a fresh scratch folder is used and removed when the process exits.
    """
    spark = df.sparkSession
    keys = [*partition_by, *order_by]
    n = num_partitions or default_partitions(df)
    ranged = df.repartitionByRange(n, *keys)
    if drop_copies:
        # Equal rows share their key, so the range partitioning already
        # clusters them: a hash aggregate on the whole row drops them in place.
        ranged = ranged.distinct()
    ranged = (
        ranged.sortWithinPartitions(*keys)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
    )
    cut = table_path or scratch_path(spark, "positions")
    ranged.write.mode("overwrite").parquet(cut)
    ranged = spark.read.parquet(cut)
    # Place inside the partition: monotonically_increasing_id is
    # (partition index << 33) + record number in the partition.
    local = F.col(_MID) - F.shiftleft(F.col(_PART).cast("long"), 33)

    if not partition_by:
        # One count per partition, collected once (bounded by the partition
        # count) and broadcast as a small table: later jobs reuse it instead of
        # recounting, and the total row count comes for free.
        counts = sorted(
            (r[0], r[1]) for r in ranged.groupBy(_PART).agg(F.count(F.lit(1))).collect()
        )
        offsets, total = [], 0
        for part, n_rows in counts:
            offsets.append((part, total))
            total += n_rows
        table = spark.createDataFrame(offsets, f"{_PART} int, _off long")
        out = ranged.join(F.broadcast(table), _PART)
        out = out.withColumn(position, F.col("_off") + local).drop(_PART, _MID, "_off")
        return out.withMetadata(position, {"tablekit.rows": total})

    # One row per (partition, group) present: at most partitions + groups - 1 rows,
    # because each range partition holds a contiguous run of groups.
    spans = ranged.groupBy(_PART, *partition_by).agg(
        F.count(F.lit(1)).alias("_n"), F.min(_MID).alias("_first")
    )
    before = (
        Window.partitionBy(*partition_by).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = spans.select(
        _PART,
        *partition_by,
        "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
    )
    out = join_checked(ranged, offsets, [_PART, *partition_by], "inner")
    return out.withColumn(position, F.col("_off") + F.col(_MID) - F.col("_first")).drop(
        _PART, _MID, "_off", "_first"
    )
