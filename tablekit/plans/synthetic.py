"""A seeded synthetic benchmark run of the feature pipeline.

The synthetic table has as many rows as the readings table of the dataset
folder (times ``scale``), so the run grows with the data it sits beside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablekit.plans.enrichment import STANDARD, run_pipeline_on
from tablekit.sources.readings import load_readings
from tablekit.sources.synthetic import synthetic_readings
from tablekit.workspace import output_path


def synthetic_feature_run(
    spark: SparkSession, folder: str, scale: float = 1.0, seed: int = 42
) -> DataFrame:
    """Generate, enrich, summarise per label and filter a seeded synthetic feed.

    The generated table is written first (the pipeline reads it three times:
    to sample range bounds, to order the narrow projection and to join the
    wide rows), then the enriched table, the summary and the filtered rows.
    Returns the per-label summary of the run.
    """
    n = int(load_readings(spark, folder).count() * scale)
    base = output_path(spark, folder, "synthetic_feature_run")
    synthetic_readings(spark, n, seed).write.mode("overwrite").parquet(f"{base}/generated")
    feed = spark.read.parquet(f"{base}/generated")
    return run_pipeline_on(feed, base, STANDARD).summary
