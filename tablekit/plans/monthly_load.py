"""An enriched table that grows by batches, correct also where readings arrive late.

The table has two parts.  The readings are written once, by the load that brings them.  Their
trailing features are stored in blocks, one for each day of event time.  A late reading moves into
the frames of the readings behind it, so a load rewrites the blocks that get new readings and those
within a frame's length behind them; all others stay as they are.  What every load changes for all
rows, their place in the feed and the means of their label, is not stored but added on reading.

Each load writes its readings and the new state of its blocks to folders of its own, and last a small
list of where each block now lies.  A load that breaks off leaves the table as it was.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.columns import clip_upper, equality_flag, percent_change, piecewise_scale, quadratic
from tablekit.operators.ordering import ROWS_PER_PARTITION, with_row_position
from tablekit.operators.rolling import rolling_features, zscore
from tablekit.plans.enrichment import STANDARD, feature_columns
from tablekit.plans.ordered import attach_group_means
from tablekit.sources.files import is_directory
from tablekit.sources.readings import FEED_ORDER, distinct_readings, load_readings
from tablekit.workspace import scratch_path

WINDOW = STANDARD.window
_TRAILING = ["rolling_mean", "rolling_std", "lag_1", "lag_2"]
_CARRIED = ["reading_id", "date_str", "value_a", "block", "loaded_with", "first_mean", "first_z"]


@dataclass(frozen=True)
class Stretch:
    """Neighbouring blocks to compute together: those to rewrite, and those before them that hold
    the start of their first frames."""

    before: tuple[str, ...]
    rewrite: tuple[str, ...]


def stretches_to_rewrite(stored: dict[str, int], added: dict[str, int], reach: int) -> list[Stretch]:
    """Which blocks change if ``added`` rows come into blocks of ``stored`` rows, and a row's features
    depend on the ``reach`` rows before it."""
    blocks = sorted(stored.keys() | added.keys())
    runs: list[list[int]] = []
    behind = reach  # rows since the last block with new ones
    for n, block in enumerate(blocks):
        if block in added:
            behind = 0
        elif behind < reach:
            behind += stored[block]
        else:
            continue
        if runs and runs[-1][-1] == n - 1:
            runs[-1].append(n)
        else:
            runs.append([n])
    found = []
    for run in runs:
        first, rows = run[0], 0
        while first and rows < reach:
            first -= 1
            rows += stored.get(blocks[first], 0) + added.get(blocks[first], 0)
        found.append(Stretch(tuple(blocks[first : run[0]]), tuple(blocks[n] for n in run)))
    return found


class EnrichedTable:
    """The enriched readings stored below ``path``, which may be new."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path.rstrip("/")

    def _blocks(self) -> list[tuple[str, int, int]]:
        """(block, the load that wrote it, its rows) for the table as it is now."""
        states = f"{self._path}/states"
        if not is_directory(self._spark, states):
            return []
        found = self._spark.read.parquet(states)
        last = found.agg(F.max("load")).first()[0]
        return [(r["block"], r["written"], r["n"]) for r in found.where(F.col("load") == last).collect()]

    def _rows(self, blocks: list[tuple[str, int, int]]) -> DataFrame:
        """Stored features of some blocks; the folders of all others stay closed."""
        paths = [f"{self._path}/rows/load={load}/block={block}" for block, load, _ in blocks]
        return self._spark.read.option("basePath", f"{self._path}/rows").parquet(*paths).withColumn("block", F.col("block").cast("string"))

    def load(self, batch: DataFrame, label: str) -> int:
        """Add the readings of ``batch`` that the table lacks, marked with ``label``; returns how many blocks
        were written.  A batch that was loaded before changes nothing, nor does an empty one."""
        spark = self._spark
        now = self._blocks()
        number = max((load for _, load, _ in now), default=0) + 1
        block = F.substring("date_str", 1, 10)
        new = distinct_readings(batch, by_key=True)
        touched = {r[0] for r in batch.select(block).distinct().collect()} if now else set()
        known = [b for b in now if b[0] in touched]
        if known:
            new = new.join(self._rows(known).select("reading_id"), "reading_id", "left_anti")
        path = f"{self._path}/readings/load={number}"
        new.write.mode("overwrite").parquet(path)
        new = spark.read.parquet(path).select("reading_id", "date_str", "value_a", block.alias("block"))
        added = {r["block"]: r["count"] for r in new.groupBy("block").count().collect()}
        if not added:
            return 0

        stretches = stretches_to_rewrite({b: n for b, _, n in now}, added, WINDOW - 1)
        parts = [(n, b, b in s.rewrite) for n, s in enumerate(stretches) for b in (*s.before, *s.rewrite)]
        dealt = F.broadcast(spark.createDataFrame(parts, "stretch int, block string, rewrite boolean"))
        none = F.lit(None).cast("double")
        rows = new.withColumns({"loaded_with": F.lit(label), "first_mean": none, "first_z": none, "fresh": F.lit(True)})
        needed = {b for _, b, _ in parts}
        old = [b for b in now if b[0] in needed]
        if old:
            rows = rows.unionByName(self._rows(old).select(*_CARRIED).withColumn("fresh", F.lit(False)))

        sizes = {b: n for b, _, n in now}
        count = sum(sizes.get(b, 0) + added.get(b, 0) for _, b, _ in parts)
        tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), count // ROWS_PER_PARTITION + 1)
        placed = with_row_position(rows.join(dealt, "block"), FEED_ORDER, "place", partition_by=["stretch"], num_partitions=tasks)
        rolled = rolling_features(placed, "value_a", "place", WINDOW, lags=(1, 2), group_by=["stretch"]).where("rewrite")
        first = placed.groupBy("stretch", "block").agg(F.min("place").alias("first"))  # one row for each block
        rolled = rolled.join(F.broadcast(first), ["stretch", "block"]).withColumn("place", F.col("place") - F.col("first"))
        rolled = rolled.withColumn("rolling_std", F.when(F.col("rolling_std") == 0, 1.0).otherwise(F.col("rolling_std")))
        publish = {"first_mean": F.col("rolling_mean"), "first_z": zscore("value_a", "rolling_mean", "rolling_std")}
        out = rolled.withColumns({name: F.when(F.col("fresh"), value).otherwise(F.col(name)) for name, value in publish.items()})
        # Each task has stretches of the feed, so it writes few blocks.
        out.select(*_CARRIED, "place", *_TRAILING).write.partitionBy("block").mode("overwrite").parquet(f"{self._path}/rows/load={number}")
        rewritten = {b: sizes.get(b, 0) + added.get(b, 0) for s in stretches for b in s.rewrite}
        state = [b for b in now if b[0] not in rewritten] + [(b, number, n) for b, n in rewritten.items()]
        table = spark.createDataFrame(state, "block string, written int, n long").coalesce(1)
        table.write.mode("overwrite").parquet(f"{self._path}/states/load={number}")
        return len(rewritten)

    def features(self) -> DataFrame:
        """Each reading's trailing features, now and as first published (first_mean, first_z), and the
        label of the load that brought it (loaded_with)."""
        return self._rows(self._blocks())

    def stored(self) -> DataFrame:
        """The whole readings with their :meth:`features`."""
        blocks = self._blocks()
        loads = range(1, max(load for _, load, _ in blocks) + 1)
        readings = self._spark.read.parquet(*(f"{self._path}/readings/load={n}" for n in loads))
        return readings.drop("date_str", "value_a").join(self._rows(blocks), "reading_id")

    def enriched(self) -> DataFrame:
        """All readings loaded so far, as the feature pipeline would enrich them at once."""
        offsets, total = [], 0
        for block, _, n in sorted(self._blocks()):
            offsets.append((block, total))
            total += n
        rows = self.stored()
        rows = attach_group_means(rows, "category_a", STANDARD.group_mean_measures)
        rows = rows.join(F.broadcast(self._spark.createDataFrame(offsets, "block string, before long")), "block")
        return rows.withColumns(
            {
                "row_id": F.col("before") + F.col("place"),
                "computed_a": quadratic("value_a"),
                "computed_b": piecewise_scale("value_b"),
                "computed_c": clip_upper("value_c"),
                "status_flag": equality_flag("status", "active"),
                "z_score": zscore("value_a", "rolling_mean", "rolling_std"),
                "diff_1": F.col("value_a") - F.col("lag_1"),
                "pct_change": percent_change("value_a", "lag_1"),
            }
        ).select(*feature_columns(STANDARD))


def load_by_month(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Load the readings month by month of their arrival and compare each one's trailing features as
    first published with those after all loads.

    The enriched table is kept below ``path``, by default for this run only; months that a table
    there already holds change nothing.
    """
    feed = load_readings(spark, folder)
    month = F.year("received_at") * 12 + F.month("received_at") - 1
    table = EnrichedTable(spark, path or scratch_path(spark, "monthly-load"))
    months = [f"{n // 12:04d}-{n % 12 + 1:02d}" for n in sorted(r[0] for r in feed.select(month).distinct().collect())]
    if not months:
        kinds = "reading_id long, load_month date, first_rolling_mean double, first_z_score double, rolling_mean double, z_score double"
        return spark.createDataFrame([], kinds)
    for name in months:
        begin = F.lit(f"{name}-01").cast("timestamp_ntz")
        table.load(feed.where((F.col("received_at") >= begin) & (F.col("received_at") < begin + F.expr("interval 1 month"))), name)
    return table.features().select(
        "reading_id",
        F.concat("loaded_with", F.lit("-01")).cast("date").alias("load_month"),
        F.col("first_mean").alias("first_rolling_mean"),
        F.col("first_z").alias("first_z_score"),
        "rolling_mean",
        zscore("value_a", "rolling_mean", "rolling_std").alias("z_score"),
    )
