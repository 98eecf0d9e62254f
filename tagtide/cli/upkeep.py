"""CLI commands for repair and maintenance. Stop the streaming job before modifying its tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from tagtide.cli.invocation import Invocation
from tagtide.functions.times import time_literal
from tagtide.jobs import maintenance
from tagtide.jobs.publishing import publish_tweets
from tagtide.jobs.quarantine import validate_and_quarantine
from tagtide.jobs.retraction import RETRACTIONS, retract_coordinated_posts
from tagtide.jobs.runs import create_run_folder
from tagtide.operators.tweets import select_timestamped_tweets
from tagtide.operators.windows import summarize_windows
from tagtide.sources.topics import TWEET_TOPIC
from tagtide.tables.parquet import ParquetTable


def repair(ctx: Invocation) -> None:
    """Restore the result tables from the result topics, quarantining invalid messages."""
    counts, summaries = ctx.counts, ctx.summaries
    rejected_table = ctx.work.table("rejected_messages", maintenance.REJECTED_RECORDS)
    if ctx.options.reanalyse:
        maintenance.repair_and_reanalyse(
            counts, summaries, rejected_table, ctx.work.path("batch")
        )
    else:
        maintenance.repair_tables(counts, summaries, rejected_table)


def backfill(ctx: Invocation) -> None:
    """Backfill the result tables from a dataset's tweets, bypassing the streaming job."""
    if ctx.options.missed:
        gap_start, gap_end = map(time_literal, ctx.options.missed)
        in_gap = (F.col("arrived_at") >= gap_start) & (F.col("arrived_at") < gap_end)
        maintenance.add_missed_tweets(ctx.data.tweets().filter(in_gap), ctx.totals)
        return
    if not ctx.options.per_minute:
        ctx.totals.complete()
    tweets = ctx.data.tweets()
    summary_table = ctx.summaries.table
    maintenance.backfill_counts(tweets, ctx.counts.table)
    summary_table.create()
    summary_table.upsert(summarize_windows(select_timestamped_tweets(tweets)))


def retract(ctx: Invocation) -> None:
    """Retract a dataset's coordinated posts from the result tables and publish the updates."""
    retractions_table = ctx.work.table("retractions", RETRACTIONS)
    retract_coordinated_posts(
        ctx.data.tweets(), ctx.totals, retractions_table, ctx.options.min_accounts
    )


def replay(ctx: Invocation) -> None:
    """Publish a dataset's tweets to the tweet topic for the streaming jobs to process."""
    publish_tweets(ctx.data.tweets(), ctx.work.topic(TWEET_TOPIC))


def screen(ctx: Invocation) -> None:
    """Decode the tweet topic, quarantine invalid records and print counts by rejection reason."""
    output_path = create_run_folder(ctx.spark, ctx.work.path("screening")).child(
        "records"
    )
    quarantined = validate_and_quarantine(ctx.source.read(), output_path).quarantined
    quarantined.groupBy("reason").count().orderBy("reason").show(truncate=False)


def compact(ctx: Invocation) -> None:
    """Compact each Parquet result table into one part and print its obsolete directories."""
    for table in (ctx.counts.table, ctx.summaries.table):
        if isinstance(table, ParquetTable):
            table.compact()
            for part_dir in table.obsolete_parts():
                print(part_dir)
