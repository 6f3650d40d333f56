"""Structured Streaming jobs over the readings feed.

The feed is read as a file stream, in micro-batches of up to ``BATCH_BYTES`` or of
``max_files_per_trigger`` files.  Repeated deliveries may arrive in a later batch than their first
copy, so every job first drops them with keyed streaming state on
``reading_id`` - exact whatever the distance between the copies.

Restarts are safe: each job keeps its progress and state in a checkpoint
folder, and its sink is idempotent per batch:

* appended rows go to Spark's file sink, whose commit log makes each batch's
  files visible exactly once;
* tables written from ``foreachBatch`` go to one sub-folder per batch id,
  overwritten when a batch is replayed after a failure;
* running aggregates are rewritten whole (complete mode) every batch.

Jobs run with ``availableNow`` triggers: they process everything that has
arrived, in batches, and stop; run them again later to pick up new files.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.operators.aggregates import nan_as_null, stat_columns
from tablekit.operators.filters import filter_conjunction
from tablekit.operators.ordering import with_row_position
from tablekit.operators.rolling import rolling_features, zscore
from tablekit.plans.narrowing import type_readings
from tablekit.plans.readings_sql import DISTINCT_READINGS
from tablekit.sources.files import is_directory
from tablekit.sources.readings import READINGS_COLUMNS, READINGS_SCHEMA, with_nan_as_null
from tablekit.sources.tables import READINGS, table_path
from tablekit.workspace import output_path


BATCH_BYTES = 64 * 2**30
"""Stored bytes that one micro-batch takes on, about."""


def readings_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The readings files at ``source`` (a Parquet file or folder) as a stream, in file order."""
    reader = spark.readStream.schema(READINGS_SCHEMA)
    if max_files_per_trigger is None:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    else:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, source):
        return reader.parquet(source)
    parent, name = os.path.split(source.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(parent)


def distinct_stream(stream: DataFrame) -> DataFrame:
    """NaN as null, and each reading_id once across all batches (keyed state)."""
    return with_nan_as_null(stream).dropDuplicates(["reading_id"])


def _run(writer) -> None:
    writer.trigger(availableNow=True).start().awaitTermination()


def _held(write: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """``write``, with its batch cached while it runs: it reads the batch more than once."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write(batch, batch_id)
        finally:
            batch.unpersist()

    return run


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if is_directory(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], schema)


def _complete_aggregate(spark: SparkSession, stream: DataFrame, out: str, schema: str) -> DataFrame:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/result")

    _run(
        stream.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", f"{out}/checkpoint")
    )
    return _read_or_empty(spark, f"{out}/result", schema)


def running_status_counts(
    spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running count of distinct readings per status; returns the latest state."""
    counts = (
        distinct_stream(readings_stream(spark, source, max_files_per_trigger))
        .where(F.col("status").isNotNull())
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return _complete_aggregate(spark, counts, out, "status string, count long")


def running_label_stats(
    spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running count, mean, std, min and max of value_a per class label."""
    stats = (
        distinct_stream(readings_stream(spark, source, max_files_per_trigger))
        .where(F.col("category_a").isNotNull())
        .groupBy("category_a")
        .agg(F.count(F.lit(1)).alias("n_readings"), *stat_columns("value_a"))
    )
    return _complete_aggregate(
        spark,
        stats,
        out,
        "category_a string, n_readings long, mean double, std double, min double, max double",
    )


def flagged_readings_stream(
    spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Pass on flagged, high-level readings with value_b above 30 as they arrive.

    Rows go to a Parquet folder through the file sink; its commit log keeps a
    replayed batch from emitting rows twice.  Returns the rows emitted so far.
    """
    # Copies are equal in every column, so filtering first keeps the state to the kept rows.
    clean = with_nan_as_null(readings_stream(spark, source, max_files_per_trigger))
    kept = distinct_stream(filter_conjunction(clean))
    _run(
        kept.select(*READINGS_COLUMNS)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", f"{out}/rows")
        .option("checkpointLocation", f"{out}/checkpoint")
    )
    return spark.read.schema(READINGS_SCHEMA).parquet(f"{out}/rows")


def ingest_stream(
    spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Continuously append typed, de-duplicated readings to a table, quarantining
    rows whose integers overflow their narrow types.  Returns the typed table."""
    table, quarantine = f"{out}/readings", f"{out}/quarantine"

    def write(batch: DataFrame, batch_id: int) -> None:
        typed, rejected = type_readings(batch)
        typed.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")
        rejected.write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")

    _run(
        distinct_stream(readings_stream(spark, source, max_files_per_trigger))
        .writeStream.foreachBatch(_held(write))
        .option("checkpointLocation", f"{out}/checkpoint")
    )
    typed_schema = type_readings(spark.createDataFrame([], READINGS_SCHEMA))[0].schema
    if not is_directory(spark, table):
        return spark.createDataFrame([], typed_schema)
    return spark.read.parquet(table).select(*typed_schema.fieldNames())


def hourly_label_stats_stream(
    spark: SparkSession,
    source: str,
    out: str,
    lateness: str = "6 hours",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per event hour and class label, value_a statistics of all readings so far.

    An hour is closed once the newest event is past its end by the lateness
    allowance.  Readings that arrive later still count in their hour, and are also
    listed below ``out``/late.  Each batch adds the figures of its own readings,
    which are merged here, so neither the order nor the size of batches matters.
    """
    hours, late = f"{out}/hours_by_batch", f"{out}/late"
    allowance = F.expr(f"interval '{lateness}'")
    hour_end = F.col("hour_start") + F.expr("interval '1 hour'")

    def write(batch: DataFrame, batch_id: int) -> None:
        timed = batch.withColumn("event_time", F.col("date_str").cast("timestamp_ntz")).where("event_time is not null")
        # date_trunc would go through the session's time zone.
        past_hour = "make_dt_interval(0, 0, minute(event_time), extract(second from event_time))"
        timed = timed.withColumn("hour_start", F.expr(f"event_time - {past_hour}"))
        earlier = _read_or_empty(spark, hours, f"{_HOUR_PARTS}, batch long").where(F.col("batch") < batch_id)
        newest = earlier.agg((F.max("newest") - allowance).alias("watermark"))
        behind = timed.join(F.broadcast(newest), hour_end <= F.col("watermark"))
        behind.select(*batch.columns).write.mode("overwrite").parquet(f"{late}/batch={batch_id}")
        timed.groupBy("hour_start", "category_a").agg(
            F.max("event_time").alias("newest"),
            F.count(F.lit(1)).alias("n_readings"),
            F.count("value_a").alias("n"),
            F.avg("value_a").alias("mean"),
            (F.var_pop("value_a") * F.count("value_a")).alias("squares"),
            F.min("value_a").alias("min"),
            F.max("value_a").alias("max"),
        ).write.mode("overwrite").parquet(f"{hours}/batch={batch_id}")

    columns = ["reading_id", "received_at", "date_str", "category_a", "value_a"]
    _run(
        distinct_stream(readings_stream(spark, source, max_files_per_trigger).select(*columns))
        .writeStream.foreachBatch(_held(write))
        .option("checkpointLocation", f"{out}/checkpoint_by_batch")
    )
    parts = _read_or_empty(spark, hours, _HOUR_PARTS)
    group = Window.partitionBy("hour_start", "category_a")
    # Deviations are taken from the merged mean: no large totals are subtracted.
    overall = F.sum(F.col("n") * F.col("mean")).over(group) / F.sum("n").over(group)
    squares = F.col("squares") + F.col("n") * F.pow(F.col("mean") - F.col("overall"), 2)
    merged = (
        parts.where("category_a is not null")
        .withColumn("overall", F.when(F.sum("n").over(group) > 0, overall))
        .groupBy("hour_start", "category_a")
        .agg(
            F.sum("n_readings").alias("n_readings"),
            nan_as_null(F.max("overall")).alias("mean"),
            F.when(F.sum("n") > 1, nan_as_null(F.sqrt(F.sum(squares) / (F.sum("n") - 1)))).alias("std"),
            F.min("min").alias("min"),
            F.max("max").alias("max"),
        )
    )
    newest = parts.agg((F.max("newest") - allowance).alias("watermark"))
    return merged.crossJoin(F.broadcast(newest)).withColumn("closed", hour_end <= F.col("watermark")).drop("watermark")


_HOUR_PARTS = (
    "hour_start timestamp_ntz, category_a string, newest timestamp_ntz, n_readings long, n long, "
    "mean double, squares double, min double, max double"
)


def rolling_features_stream(
    spark: SparkSession,
    source: str,
    out: str,
    window: int = 1000,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Trailing ``window``-reading mean, std and z-score of value_a in arrival order.

    Arrival order is batch order, then received_at and reading_id inside a
    batch.  Each batch is numbered in parallel after the last position of the
    previous batch; the previous batch's last ``window - 1`` readings (a
    bounded tail, written per batch) are put in front so that frames cross
    batch boundaries, and the blocked rolling operator does the rest.
    """
    features, tails = f"{out}/features", f"{out}/tail"

    def write(batch: DataFrame, batch_id: int) -> None:
        cols = ["reading_id", "received_at", "value_a"]
        prev_path = f"{tails}/batch={batch_id - 1}"
        if batch_id > 0 and is_directory(spark, prev_path):
            tail = spark.read.parquet(prev_path)
        else:
            tail = spark.createDataFrame([], "reading_id long, received_at timestamp_ntz, value_a double, stream_pos long")
        start = tail.agg(F.coalesce(F.max("stream_pos") + 1, F.lit(0))).collect()[0][0]
        fresh = with_row_position(
            batch.select(*cols), ["received_at", "reading_id"], "_pos", table_path=f"{out}/positions"
        )
        fresh = fresh.select(*cols, (F.col("_pos") + F.lit(start)).alias("stream_pos"))
        both = tail.select(*cols, "stream_pos").unionByName(fresh)
        rolled = rolling_features(both, "value_a", position="stream_pos", window=window)
        result = rolled.where(F.col("stream_pos") >= start).select(
            "reading_id",
            "stream_pos",
            "rolling_mean",
            "rolling_std",
            zscore("value_a", "rolling_mean", "rolling_std", 1.0).alias("z_score"),
        )
        result.write.mode("overwrite").parquet(f"{features}/batch={batch_id}")
        last = both.agg(F.max("stream_pos")).collect()[0][0]
        keep = both if last is None else both.where(F.col("stream_pos") > F.lit(last - (window - 1)))
        keep.write.mode("overwrite").parquet(f"{tails}/batch={batch_id}")

    _run(
        distinct_stream(readings_stream(spark, source, max_files_per_trigger))
        .writeStream.foreachBatch(_held(write))
        .option("checkpointLocation", f"{out}/checkpoint")
    )
    schema = "reading_id long, stream_pos long, rolling_mean double, rolling_std double, z_score double"
    if not is_directory(spark, features):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(features).select(
        "reading_id", "stream_pos", "rolling_mean", "rolling_std", "z_score"
    )


# Named jobs over a dataset folder: the stream reads its readings table.
def _job(folder: str, spark: SparkSession, name: str) -> tuple[str, str]:
    return table_path(folder, READINGS), output_path(spark, folder, name)


STREAM_STATUS_COUNTS_SQL = (
    DISTINCT_READINGS
    + "SELECT status, count(*)::BIGINT AS count FROM r WHERE status IS NOT NULL GROUP BY status"
)

STREAM_CATEGORY_STATS_SQL = (
    DISTINCT_READINGS
    + """SELECT category_a, count(*)::BIGINT AS n_readings, avg(value_a) AS mean,
  stddev_samp(value_a) AS std, min(value_a) AS min, max(value_a) AS max
FROM r WHERE category_a IS NOT NULL GROUP BY category_a"""
)


def stream_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return running_status_counts(spark, *_job(folder, spark, "stream_status_counts"))


def stream_category_stats(spark: SparkSession, folder: str) -> DataFrame:
    return running_label_stats(spark, *_job(folder, spark, "stream_category_stats"))


def stream_flagged_readings(spark: SparkSession, folder: str) -> DataFrame:
    return flagged_readings_stream(spark, *_job(folder, spark, "stream_flagged_readings"))


def stream_readings_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_stream(spark, *_job(folder, spark, "stream_readings_ingest"))


def stream_hourly_stats(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_label_stats_stream(spark, *_job(folder, spark, "stream_hourly_stats"))


def stream_rolling_features(spark: SparkSession, folder: str) -> DataFrame:
    return rolling_features_stream(spark, *_job(folder, spark, "stream_rolling_features"))
