"""End-to-end pipeline that runs the streaming, batch and comparison jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tagtide.jobs.batch_trends import run_batch_job
from tagtide.jobs.comparison import run_comparison
from tagtide.sources.topics import Topic
from tagtide.streaming.minute_logs import start_minute_logs
from tagtide.streaming.runtime import Output, StreamSettings, await_all

CountingJob = Callable[[DataFrame, Output, Output, StreamSettings], StreamingQuery]


def run_end_to_end(
    source: Topic,
    counts: Output,
    summaries: Output,
    settings: StreamSettings,
    output_path: str,
    follow_for: timedelta | None = None,
    start: CountingJob = start_minute_logs,
) -> DataFrame:
    """Run the three stages in order and return the report. A stage failure aborts the run.

    If `follow_for` is set, the stream first consumes `source` live for that duration. It always
    finishes by draining the topic, which also completes any interrupted micro-batch, so
    downstream stages read consistent tables. Their results are written to `batch` and
    `comparison` under `output_path`.
    """

    def run_stream(
        stream_settings: StreamSettings, timeout: timedelta | None = None
    ) -> None:
        await_all(
            start(source.stream(), counts, summaries, stream_settings), at_most=timeout
        )

    if follow_for:
        run_stream(replace(settings, drain=False), follow_for)
    run_stream(replace(settings, drain=True))
    counts_df = counts.table.read_for_reuse()
    batch_output_path = f"{output_path}/batch"
    run_batch_job(counts_df, batch_output_path)
    return run_comparison(
        counts_df,
        summaries.table.read(),
        batch_output_path,
        f"{output_path}/comparison",
    )
