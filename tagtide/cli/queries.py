"""CLI commands for creating and querying datasets."""

from __future__ import annotations

from tagtide.cli.counting import ARCHIVE_FOLDER
from tagtide.cli.invocation import Invocation
from tagtide.plans.catalog import QUERIES
from tagtide.streaming.archive import to_tweet_table, read_archive
from tagtide.tables.layouts import COUNT_LAYOUTS


def snapshot(ctx: Invocation) -> None:
    """Copy a deployment's archive, tables and topics into a new dataset."""
    ctx.data.write(
        tweets=to_tweet_table(read_archive(ctx.spark, ctx.work.path(ARCHIVE_FOLDER))),
        raw_tweets=ctx.source.read(),
        stored_counts=ctx.counts.table.read(),
        stored_summaries=ctx.summaries.table.read(),
        count_messages=ctx.counts.topic.read(),
        summary_messages=ctx.summaries.topic.read(),
    )


def query(ctx: Invocation) -> None:
    """Run a predefined query on a dataset."""
    result = QUERIES[ctx.options.name].run(ctx.spark, ctx.options.data)
    if ctx.options.output:
        result.write.parquet(ctx.options.output)
    else:
        result.show(truncate=False)


def list_queries() -> None:
    """List the predefined queries."""
    for name, entry in QUERIES.items():
        print(f"{name:32} {entry.run.__doc__}")
