"""Per-window hashtag trend analysis over the output of `history.compute_window_volumes`."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tagtide.functions.times import (
    DAY,
    HOUR,
    WINDOW,
    epoch_microseconds,
    to_microseconds,
    seconds_between,
    time_literal,
)
from tagtide.operators.ranking import top_per_group
from tagtide.scratch import prepare_lookup, materialize, materialize_with_metrics


def ranking_order() -> list[Column]:
    """Return the sort order for ranking hashtags: volume descending, then name ascending."""
    return [F.desc("volume"), F.asc("hashtag")]


def series_window_spec(*partition_columns: Column | str) -> WindowSpec:
    """Return a per-series window spec ordered by `window_start` in epoch microseconds."""
    return Window.partitionBy(*partition_columns).orderBy(
        epoch_microseconds(F.col("window_start"))
    )


def hashtag_range_frame(start: timedelta, end: timedelta) -> WindowSpec:
    """Return a per-hashtag range frame between the offsets `start` and `end`, inclusive."""
    return series_window_spec("hashtag").rangeBetween(
        to_microseconds(start), to_microseconds(end)
    )


def rank_hashtags_per_window(volumes: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each window's top hashtags with their volume share and previous-window rank.

    The previous rank can be far outside the top N of a large window. It is computed by counting
    higher-ranked hashtags, for at most `top_n` hashtags per window, to avoid a full sort.
    """
    volumes = materialize(volumes)
    top_hashtags = materialize_with_metrics(
        top_per_group(volumes, ["window_start"], ranking_order(), top_n)
    )
    join_keys = ["window_start", "hashtag"]
    previous_sort_keys = volumes.select(
        (F.col("window_start") + WINDOW).alias("window_start"),
        "hashtag",
        F.struct((-F.col("volume")).alias("deficit"), "hashtag").alias("standing"),
    )
    top_sort_keys = previous_sort_keys.join(
        top_hashtags.lookup, join_keys, "semi"
    ).toDF(*join_keys, "own_standing")
    # Grouping directly by the join key would prevent Spark from splitting a skewed window.
    previous_ranks = (
        previous_sort_keys.drop("hashtag")
        .join(prepare_lookup(top_sort_keys, top_hashtags), "window_start")
        .filter(F.col("standing") <= F.col("own_standing"))
        .groupBy(F.struct(*join_keys).alias("entry"))
        .agg(F.count("*").cast("int").alias("previous_position"))
        .select("entry.*", "previous_position")
    )
    window_totals = volumes.groupBy("window_start").agg(
        F.sum("volume").alias("window_volume")
    )
    share = (F.col("volume") / F.col("window_volume")).alias("share")
    return (
        top_hashtags.rows.join(window_totals, "window_start")
        .join(previous_ranks, join_keys, "left")
        .select(
            "window_start", "position", "hashtag", "volume", share, "previous_position"
        )
    )


def rising_hashtags(volumes: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each window's hashtags with the largest volume increase over the previous window."""
    previous_volume = F.coalesce(
        F.sum("volume").over(hashtag_range_frame(-WINDOW, -WINDOW)), F.lit(0)
    )
    gains = (
        volumes.withColumn("previous_volume", previous_volume)
        .withColumn("gain", F.col("volume") - F.col("previous_volume"))
        .filter(F.col("gain") > 0)
    )
    return top_per_group(
        gains, ["window_start"], [F.desc("gain"), "hashtag"], top_n
    ).select(
        "window_start",
        "position",
        "hashtag",
        "volume",
        "previous_volume",
        "gain",
        F.try_divide("gain", "previous_volume").alias("growth"),
    )


def detect_bursts(
    volumes: DataFrame,
    min_volume: int = 10,
    min_score: float = 3.0,
    window_duration: timedelta = WINDOW,
    lookback: timedelta = DAY,
    known_since: datetime | None = None,
) -> DataFrame:
    """Find windows where a hashtag's volume far exceeds its baseline over the `lookback` period.

    The score is (volume - mean) / sqrt(1 + variance). Missing windows count as zeros, which do
    not affect the sums, so no gap filling is needed.

    If `known_since` is set, missing windows before it are treated as unknown rather than zero,
    and `baseline_windows` reports the number of windows in each baseline. With an empty baseline,
    the score equals the volume.
    """
    # A baseline only includes windows offset by a whole multiple of the window duration.
    phase = F.pmod(
        epoch_microseconds(F.col("window_start")),
        F.lit(to_microseconds(window_duration)),
    )
    window_spec = series_window_spec("hashtag", phase)

    def sum_older_than(value: Column, age: timedelta) -> Column:
        frame = window_spec.rangeBetween(
            Window.unboundedPreceding, -to_microseconds(age) - 1
        )
        return F.coalesce(F.sum(value).over(frame), F.lit(0))

    def sum_over_baseline(value: Column) -> Column:
        return sum_older_than(value, timedelta(0)) - sum_older_than(value, lookback)

    # Decimals keep the variance exact; subtracting large doubles risks catastrophic cancellation.
    volume = F.col("volume").cast("decimal(18,0)")
    baseline_stats = volumes.withColumns(
        {
            "sum": sum_over_baseline(volume),
            "squares": sum_over_baseline(volume * volume),
        }
    )
    num_windows = F.lit(lookback // window_duration)
    if known_since:
        elapsed_seconds = seconds_between(
            time_literal(known_since), F.col("window_start")
        )
        num_known_windows = F.least(
            num_windows, F.ceil(elapsed_seconds / window_duration.total_seconds())
        )
        baseline_stats = baseline_stats.withColumn(
            "baseline_windows",
            F.greatest(num_known_windows, sum_over_baseline(F.lit(1))),
        )
        num_windows = F.greatest("baseline_windows", F.lit(1)).cast("int")
    scaled_deviation = volume * num_windows - F.col("sum")
    scaled_variance = (
        F.col("squares") * num_windows
        - F.col("sum") * F.col("sum")
        + num_windows * num_windows
    )
    return baseline_stats.select(
        "window_start",
        "hashtag",
        "volume",
        F.try_divide(F.col("sum").cast("double"), num_windows).alias("baseline_mean"),
        F.try_divide(scaled_deviation.cast("double"), F.sqrt(scaled_variance)).alias(
            "score"
        ),
        *(["baseline_windows"] if known_since else []),
    ).filter((F.col("volume") >= min_volume) & (F.col("score") >= min_score))


def find_streaks(volumes: DataFrame, top_n: int = 10) -> DataFrame:
    """Find each run of consecutive windows in which a hashtag ranks in the top N."""
    top_hashtags = top_per_group(volumes, ["window_start"], ranking_order(), top_n)
    window_spec = Window.partitionBy("hashtag").orderBy("window_start")
    follows_gap = (
        F.col("window_start") > F.lag("window_start").over(window_spec) + WINDOW
    )
    return (
        top_hashtags.withColumn("resumes", follows_gap)
        .withColumn("streak", F.count_if("resumes").over(window_spec))
        .groupBy("hashtag", "streak")
        .agg(
            F.min("window_start").alias("first_window"),
            F.max("window_start").alias("last_window"),
            F.count("*").alias("windows"),
            F.sum("volume").alias("volume"),
            F.min("position").alias("best_position"),
        )
        .drop("streak")
    )


def compute_lifecycles(volumes: DataFrame) -> DataFrame:
    """Find each hashtag's first, peak and last window, and when it reached half its volume."""
    window_spec = Window.partitionBy("hashtag")
    cumulative_volume = F.sum("volume").over(window_spec.orderBy("window_start"))
    peak_sort_key = F.struct(-F.col("volume"), "window_start")
    return (
        volumes.withColumn(
            "past_half", cumulative_volume * 2 >= F.sum("volume").over(window_spec)
        )
        .groupBy("hashtag")
        .agg(
            F.min("window_start").alias("first_window"),
            F.max("window_start").alias("last_window"),
            F.count("*").alias("active_windows"),
            F.sum("volume").alias("total_volume"),
            F.min_by("window_start", peak_sort_key).alias("peak_window"),
            F.max("volume").alias("peak_volume"),
            F.min(F.when(F.col("past_half"), F.col("window_start"))).alias(
                "half_window"
            ),
        )
    )


def compute_decayed_scores(
    volumes: DataFrame, half_life: timedelta = 6 * HOUR, min_score: float = 0.01
) -> DataFrame:
    """Compute each hashtag's exponentially decayed volume as of the latest window.

    Scores are additive, so `history.select_positive_volumes` also works as input and avoids a
    shuffle.
    """
    as_of = volumes.agg(F.max("window_start")).scalar()
    age_seconds = (
        (F.col("as_of") - F.col("window_start")).cast("decimal(18,6)").cast("double")
    )
    weight = F.pow(0.5, age_seconds / half_life.total_seconds())
    return (
        volumes.withColumn("as_of", as_of)
        .groupBy("hashtag", "as_of")
        .agg(
            F.sum(F.col("volume") * weight).alias("score"),
            F.sum("volume").alias("total_volume"),
        )
        .filter(F.col("score") >= min_score)
    )
