"""Batch job that runs three trend analyses on the count table and records run metrics."""

from __future__ import annotations

import time
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql import functions as F

from tagtide.jobs.runs import find_latest_run, create_run_folder, read_json_document
from tagtide.operators import history
from tagtide.schemas import DOUBLE, INT, LONG, TEXT, TIME, schema_of
from tagtide.scratch import write_and_read
from tagtide.session import run_concurrently

BATCH_RESULTS_SCHEMA = schema_of(
    execution_time=DOUBLE, total_records=LONG, top_hashtag=TEXT
)

OVERVIEW_SCHEMA = schema_of(
    section=TEXT,
    position=INT,
    hashtag=TEXT,
    window_start=TIME,
    window_end=TIME,
    records=LONG,
    max_count=LONG,
)

_RESULTS_FILE = "batch_results.json"
_MAX_DISPLAYED_TRENDS = 10


def run_batch_job(counts: DataFrame, output_dir: str) -> DataFrame:
    """Analyse `counts`, write a new run directory under `output_dir` and return the saved metrics.

    Writes the tables `top_hashtags`, `active_windows`, `hashtag_trends` and `first_trends`.
    `batch_results.json` is written last, so a failed run leaves no metrics. Also prints the
    record count and every table except `hashtag_trends`.
    """
    spark = counts.sparkSession
    run_dir = create_run_folder(spark, output_dir)
    observation = Observation()

    def write_and_collect(df: DataFrame, name: str) -> list[Row]:
        return write_and_read(df, run_dir.child(name)).collect()

    def write_top_hashtags() -> list[Row]:
        observed_counts = counts.observe(observation, F.count("*").alias("records"))
        return write_and_collect(history.top_hashtags(observed_counts), "top_hashtags")

    def write_active_windows() -> list[Row]:
        return write_and_collect(history.active_windows(counts), "active_windows")

    def write_trends() -> list[Row]:
        trends = history.hashtag_trends(counts)
        earliest_trends = trends.orderBy("window_start", "position").limit(
            _MAX_DISPLAYED_TRENDS
        )
        write_all = partial(
            trends.drop("records").write.parquet, run_dir.child("hashtag_trends")
        )
        return run_concurrently(
            spark,
            partial(write_and_collect, earliest_trends, "first_trends"),
            write_all,
        )[0]

    start_time = time.perf_counter()
    top_hashtags, *other_results = run_concurrently(
        spark, write_top_hashtags, write_active_windows, write_trends
    )
    metrics = {
        "total_records": observation.get["records"] if top_hashtags else 0,
        "top_hashtag": top_hashtags[0].hashtag if top_hashtags else history.NO_HASHTAG,
    }
    print(f"Records: {metrics['total_records']}")
    for title, rows in zip(
        ("Top hashtags", "Most active windows", "First trends"),
        (top_hashtags, *other_results),
    ):
        _print_table(title, rows)
    run_dir.write_json(
        _RESULTS_FILE, {"execution_time": time.perf_counter() - start_time, **metrics}
    )
    return read_json_document(spark, run_dir.child(_RESULTS_FILE), BATCH_RESULTS_SCHEMA)


def _print_table(title: str, rows: list[Row]) -> None:
    lines = [list(row.asDict()) for row in rows[:1]]
    lines += [["NULL" if cell is None else str(cell) for cell in row] for row in rows]
    widths = [max(map(len, column)) for column in zip(*lines)]
    print(f"{title}:")
    for line in lines:
        print("", *map(str.ljust, line, widths), "", sep="|")


def load_overview(spark: SparkSession, output_dir: str) -> DataFrame | None:
    """Load the latest complete run's printed results, if any, as one `OVERVIEW_SCHEMA` DataFrame."""
    if not (run_dir := find_latest_run(spark, output_dir, _RESULTS_FILE)):
        return None

    def read_section(name: str, records_col: str, max_count_col: str) -> DataFrame:
        df = spark.read.parquet(run_dir.child(name))
        return df.withColumnsRenamed(
            {records_col: "records", max_count_col: "max_count"}
        )

    top_hashtags = read_section("top_hashtags", "windows_appeared", "max_count")
    trends = read_section("first_trends", "records", "count")
    global_position = F.row_number().over(Window.orderBy("window_start", "position"))
    sections = {
        "total": read_json_document(
            spark, run_dir.child(_RESULTS_FILE), BATCH_RESULTS_SCHEMA
        ).select(
            F.lit(1).alias("position"),
            F.col("total_records").alias("records"),
            top_hashtags.agg(F.max("max_count")).scalar().alias("max_count"),
        ),
        "top_hashtags": top_hashtags,
        "active_windows": read_section(
            "active_windows", "unique_hashtags", "max_hashtag_count"
        ),
        "hashtag_trends": trends.withColumn("position", global_position),
    }
    section_dfs = (
        df.withColumn("section", F.lit(name)) for name, df in sections.items()
    )
    overview = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), section_dfs
    )
    return overview.select(
        *(F.col(field.name).cast(field.dataType) for field in OVERVIEW_SCHEMA)
    )


def load_batch_results(spark: SparkSession, output_dir: str) -> DataFrame | None:
    """Load the metrics of the latest complete run under `output_dir`, if there is one."""
    run_dir = find_latest_run(spark, output_dir, _RESULTS_FILE)
    return (
        read_json_document(spark, run_dir.child(_RESULTS_FILE), BATCH_RESULTS_SCHEMA)
        if run_dir
        else None
    )
