"""The main streaming job: live hashtag counts and summaries per 15-minute window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagtide.functions.times import WINDOW
from tagtide.jobs.totals import KEY, Totals
from tagtide.operators.messages import decode_timed_tweets
from tagtide.operators.windows import (
    with_window_start,
    count_tweets_and_mentions,
    explode_count_events,
)
from tagtide.streaming.runtime import (
    Output,
    StreamSettings,
    compute_running_counts,
    start_foreach_batch,
    start_update_stream,
)


def start_trend_job(
    records: DataFrame, counts: Output, summaries: Output, settings: StreamSettings
) -> StreamingQuery:
    """Aggregate the tweet stream, exactly once, into `WINDOW_COUNTS` and `WINDOW_SUMMARIES` tables.

    The topic is read and counted once for both. The tables are the job's state: existing totals,
    from backfills or earlier streams, are preserved and incremented. A job with a new checkpoint
    must therefore start from records not yet counted in the tables. Messages carry totals, not
    increments, so republishing one after a failure is idempotent.
    """
    totals = Totals(records.sparkSession, counts, summaries)
    tweets = decode_timed_tweets(records).select("event_time", "arrived_at", "hashtags")
    if settings.max_lateness is None:
        return start_foreach_batch(
            tweets,
            lambda batch_df, write_id: totals.add(
                count_tweets_and_mentions(batch_df), write_id
            ),
            settings,
        )
    # Only a stateful aggregation enforces a watermark. Grouping by micro-batch yields increments.
    on_time_counts = compute_running_counts(
        explode_count_events(with_window_start(tweets)),
        [*KEY, "batch_time"],
        settings,
        F.max("arrived_at").alias("last_arrival"),
        period=("event_time", WINDOW),
    )
    return start_update_stream(on_time_counts.drop("batch_time"), totals.add, settings)
