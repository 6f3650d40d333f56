"""The feature pipeline: enrich the feed, summarise it per label, filter it.

``enrich`` adds, to every distinct reading in feed order: its position, the
scalar features (quadratic, piecewise scale, cap, status flag), the trailing
1,000-reading mean, std and z-score of value_a, per-label group means and the
lag features.  The plan has one range shuffle of a narrow projection (written
as a table to fix positions), one block-window shuffle, one shuffle of the
wide rows on reading_id and small aggregates joined back; no step funnels the
table through one task.

:func:`run_feature_pipeline` writes the enriched table, then derives the label
summary and the filtered rows from the written table, so the windows run once
and the lineage of the outputs starts at stored data.

Variants are parameters (:class:`EnrichmentOptions`): the standard one, a
variant over the raw text form with an upper-cased label that keeps a zero
std, and a lighter variant without lags.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.columns import (
    clip_upper,
    equality_flag,
    percent_change,
    piecewise_scale,
    quadratic,
    upper_case,
)
from tablekit.operators.aggregates import group_stats, stat_columns
from tablekit.operators.filters import filter_above_mean
from tablekit.operators.ordering import with_row_position
from tablekit.operators.rolling import rolling_features
from tablekit.plans.ordered import attach_group_means
from tablekit.plans.readings_sql import POSITIONED_READINGS
from tablekit.sources.readings import (
    FEED_ORDER,
    READINGS_COLUMNS,
    distinct_readings,
    load_distinct_readings,
    load_readings,
    with_nan_as_null,
)
from tablekit.workspace import output_path


@dataclass(frozen=True)
class EnrichmentOptions:
    """What the enrichment adds and how it treats a zero or missing rolling std.

    ``zero_std``: ``"store_one"`` stores a std of 0 as 1; ``"keep_zero"`` keeps
    it and divides the z-score by 1 instead; ``"keep_zero_null_z"`` keeps it
    and gives a null z-score.  ``fill_missing_std`` replaces a missing std.
    """

    window: int = 1000
    lags: tuple[int, ...] = (1, 2)
    group_mean_measures: tuple[str, ...] = ("value_a", "value_b", "value_c")
    zero_std: str = "store_one"
    fill_missing_std: float | None = None
    upper_label: bool = False
    block_size: int | None = None
    summary: str = "stats"  # "stats" (mean, std, min, max of three measures) or "range"
    name: str = field(default="feature_enrichment")


STANDARD = EnrichmentOptions()
TEXT_FLAG = EnrichmentOptions(
    zero_std="keep_zero", upper_label=True, summary="range", name="feature_enrichment_text_flag"
)
LITE = EnrichmentOptions(
    lags=(),
    group_mean_measures=("value_a", "value_b"),
    zero_std="keep_zero_null_z",
    fill_missing_std=1.0,
    name="feature_enrichment_lite",
)


def feature_columns(opts: EnrichmentOptions) -> list[str]:
    cols = [*READINGS_COLUMNS, "row_id", "computed_a", "computed_b", "computed_c", "status_flag"]
    cols += ["rolling_mean", "rolling_std", "z_score"]
    cols += [f"{m}_group_mean" for m in opts.group_mean_measures]
    if opts.lags:
        cols += [f"lag_{k}" for k in opts.lags]
        cols += ["diff_1", "pct_change"]
    if opts.upper_label:
        cols.append("category_upper")
    return cols


def enrich(feed: DataFrame, opts: EnrichmentOptions = STANDARD) -> DataFrame:
    """Enrich the readings feed (repeated deliveries included) with the pipeline's features.

    Positions, trailing features and group means are computed on a narrow
    projection (id, event time text, label, measures) that is de-duplicated
    inside the range shuffle ordering it: the range shuffle, the written
    position table and the block windows never carry the wide text columns.
    The wide rows are shuffled once, on reading_id, where repeated deliveries
    are dropped and the narrow feature table is joined to them.
    Intermediate tables go to new scratch folders, so runs never disturb each other.
    """
    measures = list(opts.group_mean_measures)
    narrow_cols = ["reading_id", "date_str", "value_a", "category_a", *[m for m in measures if m != "value_a"]]
    narrow = with_nan_as_null(feed.select(*narrow_cols))
    positioned = with_row_position(
        narrow, FEED_ORDER, "row_id", drop_copies=True
    )
    features = rolling_features(
        positioned,
        "value_a",
        window=opts.window,
        lags=opts.lags,
        block_size=opts.block_size,
        mean_col="_mean",
        std_col="_std",
    )
    # Group means from the written, de-duplicated narrow table: no second pass
    # over the wide rows.
    features = attach_group_means(
        features.select("reading_id", "category_a", "row_id", "_mean", "_std", *[f"lag_{k}" for k in opts.lags]),
        "category_a",
        measures,
        source=positioned,
    ).drop("category_a")
    # Wide rows are hash partitioned on reading_id once: exact copies are dropped
    # inside that partitioning (a hash aggregate on the whole row needs no
    # further exchange), and the narrow features are joined to them there.
    wide = with_nan_as_null(feed).repartition("reading_id").distinct()
    rolled = wide.join(features, "reading_id", "inner")
    std = F.col("_std")
    if opts.fill_missing_std is not None:
        std = F.coalesce(std, F.lit(float(opts.fill_missing_std)))
    diff = F.col("value_a") - F.col("_mean")
    if opts.zero_std == "store_one":
        stored = F.when(std == 0, F.lit(1.0)).otherwise(std)
        z = F.when(F.col("value_a").isNotNull() & stored.isNotNull(), diff / stored)
    elif opts.zero_std == "keep_zero":
        stored = std
        z = F.when(F.col("value_a").isNotNull() & std.isNotNull(), diff / F.when(std == 0, F.lit(1.0)).otherwise(std))
    elif opts.zero_std == "keep_zero_null_z":
        stored = std
        z = F.when(F.col("value_a").isNotNull() & (std != 0), diff / std)
    else:
        raise ValueError(f"unknown zero_std option {opts.zero_std!r}")

    out = rolled.withColumns(
        {
            "computed_a": quadratic("value_a"),
            "computed_b": piecewise_scale("value_b"),
            "computed_c": clip_upper("value_c"),
            "status_flag": equality_flag("status", "active"),
            "rolling_mean": F.col("_mean"),
            "rolling_std": stored,
            "z_score": z,
        }
    )
    if opts.lags:
        out = out.withColumns(
            {
                "diff_1": F.col("value_a") - F.col("lag_1"),
                "pct_change": percent_change("value_a", "lag_1"),
            }
        )
    if opts.upper_label:
        out = out.withColumn("category_upper", upper_case("category_a"))
    return out.select(*feature_columns(opts))


def label_summary(df: DataFrame, kind: str = "stats") -> DataFrame:
    """Per non-null class label: mean, std, min, max of value_a, value_b, value_c
    (``stats``), or mean, std and range of value_a (``range``)."""
    if kind == "range":
        return (
            df.where(F.col("category_a").isNotNull())
            .groupBy("category_a")
            .agg(*stat_columns("value_a", ("mean", "std", "range")))
        )
    return group_stats(df, "category_a", ["value_a", "value_b", "value_c"])


@dataclass
class PipelineResult:
    enriched: DataFrame
    summary: DataFrame
    filtered: DataFrame
    enriched_path: str
    summary_path: str
    filtered_path: str


def run_feature_pipeline(
    spark: SparkSession, folder: str, opts: EnrichmentOptions = STANDARD
) -> PipelineResult:
    """Enrich the distinct readings of ``folder``, write the enriched table, and
    write the label summary and the filtered rows taken from that table."""
    return run_pipeline_on(load_readings(spark, folder), output_path(spark, folder, opts.name), opts)


def run_pipeline_on(feed: DataFrame, base: str, opts: EnrichmentOptions = STANDARD) -> PipelineResult:
    """The feature pipeline over any readings feed, writing below ``base``."""
    spark = feed.sparkSession
    enriched_path, summary_path, filtered_path = (
        f"{base}/enriched",
        f"{base}/summary",
        f"{base}/filtered",
    )
    enrich(feed, opts).write.mode("overwrite").parquet(enriched_path)
    enriched = spark.read.parquet(enriched_path)
    label_summary(enriched, opts.summary).write.mode("overwrite").parquet(summary_path)
    filter_above_mean(enriched, "value_a").write.mode("overwrite").parquet(filtered_path)
    return PipelineResult(
        enriched,
        spark.read.parquet(summary_path),
        spark.read.parquet(filtered_path),
        enriched_path,
        summary_path,
        filtered_path,
    )


def enriched_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Run the standard pipeline; return the enriched table as written."""
    return run_feature_pipeline(spark, folder, STANDARD).enriched


def enriched_filtered_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched readings that pass the flagged/high/value_b/above-mean filter; writes them.

    Features are computed over the whole feed, but the filter's predicates on
    stored columns are pushed into the wide scan, so only the kept rows' wide
    columns are shuffled and joined.  The mean of value_a comes from a
    narrow de-duplicated projection, taken before filtering.
    """
    feed = load_readings(spark, folder)
    m = distinct_readings(feed, ["value_a"]).agg(F.avg("value_a"))
    base = output_path(spark, folder, "feature_filtered_readings")
    kept = filter_above_mean(enrich(feed, STANDARD), "value_a", mean=m)
    path = f"{base}/filtered"
    kept.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def enriched_label_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-label statistics of value_a, value_b, value_c.

    Enrichment neither adds nor removes readings nor changes these measures,
    so the statistics are taken straight from the distinct readings; the
    pipeline computes the same function over its written table.
    """
    r = load_distinct_readings(spark, folder, ["category_a", "value_a", "value_b", "value_c"])
    return label_summary(r, "stats")


def enriched_text_flag_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Run the text-flag variant; return its enriched table as written."""
    return run_feature_pipeline(spark, folder, TEXT_FLAG).enriched


def enriched_lite_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Run the light variant; return its enriched table as written."""
    return run_feature_pipeline(spark, folder, LITE).enriched


# Reference SQL for the enrichment jobs (DuckDB).
_ENRICH_BASE = (
    POSITIONED_READINGS
    + """, w AS (
  SELECT p.*,
    value_a * value_a + 2 * value_a + 1 AS computed_a,
    CASE WHEN value_b > 50 THEN value_b * 1.5 ELSE value_b * 0.5 END AS computed_b,
    CASE WHEN value_c > 20 THEN 20.0 ELSE value_c END AS computed_c,
    CAST(coalesce(status = 'active', false) AS TINYINT) AS status_flag,
    CASE WHEN min(value_a) OVER f = max(value_a) OVER f THEN min(value_a) OVER f
         ELSE avg(value_a) OVER f END AS rolling_mean,
    CASE WHEN count(value_a) OVER f < 2 THEN NULL
         WHEN min(value_a) OVER f = max(value_a) OVER f THEN 0.0
         ELSE stddev_samp(value_a) OVER f END AS raw_std,
    CASE WHEN category_a IS NULL THEN NULL ELSE avg(value_a) OVER (PARTITION BY category_a) END AS value_a_group_mean,
    CASE WHEN category_a IS NULL THEN NULL ELSE avg(value_b) OVER (PARTITION BY category_a) END AS value_b_group_mean,
    CASE WHEN category_a IS NULL THEN NULL ELSE avg(value_c) OVER (PARTITION BY category_a) END AS value_c_group_mean,
    lag(value_a, 1) OVER (ORDER BY row_id) AS lag_1,
    lag(value_a, 2) OVER (ORDER BY row_id) AS lag_2
  FROM p WINDOW f AS (ORDER BY row_id ROWS BETWEEN 999 PRECEDING AND CURRENT ROW))
"""
)

_STORED_COLUMNS = ", ".join(READINGS_COLUMNS)
_PCT = """CASE WHEN value_a IS NULL OR lag_1 IS NULL THEN NULL
       WHEN lag_1 = 0 THEN CASE WHEN value_a > 0 THEN 'Infinity'::DOUBLE
                                WHEN value_a < 0 THEN '-Infinity'::DOUBLE END
       ELSE value_a / lag_1 - 1 END"""

FEATURE_ENRICHMENT_SQL = (
    _ENRICH_BASE
    + f""", e AS (
SELECT {_STORED_COLUMNS}, row_id, computed_a, computed_b, computed_c, status_flag, rolling_mean,
  CASE WHEN raw_std = 0 THEN 1.0 ELSE raw_std END AS rolling_std,
  CASE WHEN value_a IS NULL OR raw_std IS NULL THEN NULL
       ELSE (value_a - rolling_mean) / (CASE WHEN raw_std = 0 THEN 1.0 ELSE raw_std END) END AS z_score,
  value_a_group_mean, value_b_group_mean, value_c_group_mean, lag_1, lag_2,
  value_a - lag_1 AS diff_1, {_PCT} AS pct_change
FROM w)
"""
)

FEATURE_ENRICHMENT_ONLY_SQL = FEATURE_ENRICHMENT_SQL + "SELECT * FROM e"

FEATURE_FILTERED_READINGS_SQL = (
    FEATURE_ENRICHMENT_SQL
    + """SELECT * FROM e WHERE value_b > 30 AND category_b = 'high' AND is_flagged = 'True'
  AND value_a > (SELECT avg(value_a) FROM e)"""
)

FEATURE_GROUP_SUMMARY_SQL = (
    POSITIONED_READINGS
    + """SELECT category_a,
  avg(value_a) AS value_a_mean, stddev_samp(value_a) AS value_a_std, min(value_a) AS value_a_min, max(value_a) AS value_a_max,
  avg(value_b) AS value_b_mean, stddev_samp(value_b) AS value_b_std, min(value_b) AS value_b_min, max(value_b) AS value_b_max,
  avg(value_c) AS value_c_mean,
  CASE WHEN bool_or(isinf(value_c)) THEN NULL ELSE stddev_samp(value_c) FILTER (WHERE NOT isinf(value_c)) END AS value_c_std,
  min(value_c) AS value_c_min, max(value_c) AS value_c_max
FROM p WHERE category_a IS NOT NULL GROUP BY category_a"""
)

FEATURE_ENRICHMENT_TEXT_FLAG_SQL = (
    _ENRICH_BASE
    + f"""SELECT {_STORED_COLUMNS}, row_id, computed_a, computed_b, computed_c, status_flag, rolling_mean,
  raw_std AS rolling_std,
  CASE WHEN value_a IS NULL OR raw_std IS NULL THEN NULL
       ELSE (value_a - rolling_mean) / (CASE WHEN raw_std = 0 THEN 1.0 ELSE raw_std END) END AS z_score,
  value_a_group_mean, value_b_group_mean, value_c_group_mean, lag_1, lag_2,
  value_a - lag_1 AS diff_1, {_PCT} AS pct_change, upper(category_a) AS category_upper
FROM w"""
)

FEATURE_ENRICHMENT_LITE_SQL = (
    _ENRICH_BASE
    + f"""SELECT {_STORED_COLUMNS}, row_id, computed_a, computed_b, computed_c, status_flag, rolling_mean,
  coalesce(raw_std, 1.0) AS rolling_std,
  CASE WHEN value_a IS NULL OR coalesce(raw_std, 1.0) = 0 THEN NULL
       ELSE (value_a - rolling_mean) / coalesce(raw_std, 1.0) END AS z_score,
  value_a_group_mean, value_b_group_mean
FROM w"""
)
