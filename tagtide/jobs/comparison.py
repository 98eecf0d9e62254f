"""Compare the streaming job's tables with the batch job's saved metrics.

The streaming side ranks hashtags by total count and the batch side by maximum single count,
so their top hashtags can differ on the same table. A record count mismatch means that the
table was written to between the two reads.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtide.functions.aggregates import sum_or_zero
from tagtide.jobs.batch_trends import run_batch_job, load_batch_results
from tagtide.jobs.runs import create_run_folder, read_json_document
from tagtide.operators.history import NO_HASHTAG, sum_counts_by_hashtag

_REPORT_FILE = "comparison.json"


def run_comparison(
    counts: DataFrame, summaries: DataFrame, batch_output_path: str, output_path: str
) -> DataFrame:
    """Write `comparison.json` and `chart_data` to a new run folder; return the saved report.

    If `batch_output` holds no batch results yet, the batch job is run first.
    """
    spark = counts.sparkSession
    batch_results = load_batch_results(spark, batch_output_path)
    if batch_results is None:
        batch_results = run_batch_job(counts, batch_output_path)
    report = build_report(counts, summaries, batch_results)
    run_folder = create_run_folder(spark, output_path)
    run_folder.write_json(_REPORT_FILE, report.first().asDict(recursive=True))
    saved_report = read_json_document(
        spark, run_folder.child(_REPORT_FILE), report.schema
    )
    build_chart_data(saved_report).write.json(run_folder.child("chart_data"))
    return saved_report


def build_report(
    counts: DataFrame, summaries: DataFrame, batch_results: DataFrame
) -> DataFrame:
    """Build a one-row report with `timestamp` and `streaming`, `batch` and `comparison` structs."""
    sort_key = F.struct(F.col("total_count").isNull(), -F.col("total_count"), "hashtag")
    count_metrics = F.struct(
        sum_or_zero("records").alias("total_records"),
        F.coalesce(F.min_by("hashtag", sort_key), F.lit(NO_HASHTAG)).alias(
            "top_hashtag"
        ),
    )
    metrics_df = batch_results.withColumn(
        "counted", sum_counts_by_hashtag(counts).agg(count_metrics).scalar()
    )
    window_count = summaries.agg(F.count("*")).scalar().alias("window_count")
    report = metrics_df.select(
        F.lit(f"{datetime.now(UTC):%Y-%m-%d %H:%M:%S}").alias("timestamp"),
        F.struct("counted.total_records", "counted.top_hashtag", window_count).alias(
            "streaming"
        ),
        F.struct("total_records", "top_hashtag", "execution_time").alias("batch"),
    )
    metric_by_flag = {
        "same_record_count": "total_records",
        "same_top_hashtag": "top_hashtag",
    }
    comparison_cols = (
        F.col(f"streaming.{metric}").eqNullSafe(F.col(f"batch.{metric}")).alias(flag)
        for flag, metric in metric_by_flag.items()
    )
    return report.withColumn("comparison", F.struct(*comparison_cols))


def flatten_report(report: DataFrame) -> DataFrame:
    """Flatten the report's structs, omitting the timestamp and execution time."""
    return report.select(
        F.col("streaming.total_records").alias("streaming_total_records"),
        F.col("streaming.top_hashtag").alias("streaming_top_hashtag"),
        "streaming.window_count",
        F.col("batch.total_records").alias("batch_total_records"),
        F.col("batch.top_hashtag").alias("batch_top_hashtag"),
        "comparison.*",
    )


def build_chart_data(report: DataFrame) -> DataFrame:
    """Unpivot the report into `metric`, `side` and `value` rows for a bar chart."""
    bars = [
        ("total_records", "streaming"),
        ("total_records", "batch"),
        ("execution_time", "batch"),
    ]
    bar_structs = (
        F.struct(
            F.lit(metric).alias("metric"),
            F.lit(side).alias("side"),
            F.col(f"{side}.{metric}").cast("double").alias("value"),
        )
        for metric, side in bars
    )
    return report.select(F.inline(F.array(*bar_structs)))
