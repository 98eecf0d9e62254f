"""CLI commands for the streaming, batch and comparison jobs."""

from __future__ import annotations

from tagtide.cli.invocation import Invocation
from tagtide.jobs.batch_trends import run_batch_job
from tagtide.jobs.comparison import run_comparison
from tagtide.jobs.end_to_end import CountingJob, run_end_to_end
from tagtide.streaming import archive
from tagtide.streaming.minute_logs import start_minute_logs
from tagtide.streaming.runtime import await_all
from tagtide.streaming.trend_job import start_trend_job

ARCHIVE_FOLDER = "archive"


def stream(ctx: Invocation) -> None:
    """Aggregate the tweet topic into the count and summary tables and topics."""
    records = ctx.source.stream()
    queries = [
        _select_counting_job(ctx)(
            records, ctx.counts, ctx.summaries, ctx.settings("stream")
        )
    ]
    if ctx.options.archive:
        path = ctx.work.path(ARCHIVE_FOLDER)
        queries.append(archive.start_archive(records, path, ctx.settings("archive")))
    if ctx.options.console:
        queries.append(archive.start_console(records, ctx.settings("console")))
    await_all(*queries, *ctx.keep_early_tweets(), at_most=ctx.options.duration)


def batch(ctx: Invocation) -> None:
    """Run the three trend analyses on the count table and save the metrics."""
    run_batch_job(ctx.counts.table.read_for_reuse(), ctx.work.path("batch")).show(
        truncate=False
    )


def compare(ctx: Invocation) -> None:
    """Compare the result tables with the latest batch run and save the report."""
    counts = ctx.counts.table.read()
    summaries = ctx.summaries.table.read()
    workspace = ctx.work
    report = run_comparison(
        counts, summaries, workspace.path("batch"), workspace.path("comparison")
    )
    report.show(truncate=False)


def run(ctx: Invocation) -> None:
    """Stream until the topic is drained, then run the batch job and the comparison."""
    report = run_end_to_end(
        ctx.source,
        ctx.counts,
        ctx.summaries,
        ctx.settings("stream"),
        ctx.work.root,
        follow_for=ctx.options.duration,
        start=_select_counting_job(ctx),
    )
    ctx.options.drain = True
    await_all(*ctx.keep_early_tweets())
    report.show(truncate=False)


def _select_counting_job(ctx: Invocation) -> CountingJob:
    return start_minute_logs if ctx.options.per_minute else start_trend_job
