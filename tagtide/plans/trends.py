"""Plans for trend analysis of the stored counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagtide.operators import series, trends
from tagtide.operators.history import compute_window_volumes, select_positive_volumes
from tagtide.plans.fragments import VOLUMES
from tagtide.sources.datasets import Dataset

_RANKED = f"""(
    SELECT *, row_number() OVER (
        PARTITION BY window_start ORDER BY volume DESC, hashtag)::INTEGER AS position
    FROM {VOLUMES})"""


def _load_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_window_volumes(Dataset(spark, data_dir).stored_counts())


def hashtag_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each hashtag's volume and share at hourly, daily and all-time grains."""
    return series.roll_up_volumes(_load_volumes(spark, data_dir))


HASHTAG_ROLLUPS_SQL = f"""
    WITH periods AS (
        SELECT *, unnest(['hour', 'day', 'all']) AS grain,
               unnest([date_trunc('hour', window_start), window_start::DATE::TIMESTAMP, NULL])
                   AS period_start
        FROM {VOLUMES})
    SELECT grain, period_start, hashtag, sum(volume)::BIGINT AS volume, count(*) AS windows,
           sum(volume) / sum(sum(volume)) OVER (PARTITION BY grain, period_start) AS share
    FROM periods GROUP BY grain, period_start, hashtag"""


def window_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 hashtags per window with their volume share and previous-window rank."""
    return trends.rank_hashtags_per_window(_load_volumes(spark, data_dir))


WINDOW_TOP_HASHTAGS_SQL = f"""
    SELECT r.window_start, r.position, r.hashtag, r.volume,
           r.volume / sum(r.volume) OVER (PARTITION BY r.window_start) AS share,
           p.position AS previous_position
    FROM {_RANKED} r LEFT JOIN {_RANKED} p
        ON p.hashtag = r.hashtag AND p.window_start = r.window_start - INTERVAL 15 MINUTE
    QUALIFY r.position <= 10"""


def top_hashtag_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build zero-filled time series for the top 10 hashtags by total volume."""
    return series.build_top_series(_load_volumes(spark, data_dir))


TOP_HASHTAG_SERIES_SQL = f"""
    WITH biggest AS (
        SELECT hashtag FROM {VOLUMES} GROUP BY hashtag ORDER BY sum(volume) DESC, hashtag LIMIT 10),
    grid AS (
        SELECT hashtag, unnest((SELECT list(DISTINCT window_start) FROM {VOLUMES})) AS window_start
        FROM biggest),
    filled AS (
        SELECT hashtag, window_start, coalesce(volume, 0) AS volume
        FROM grid LEFT JOIN {VOLUMES} USING (hashtag, window_start))
    SELECT *, sum(volume) OVER (
               PARTITION BY hashtag ORDER BY window_start
               RANGE BETWEEN to_microseconds(3599999999) PRECEDING AND CURRENT ROW
           )::BIGINT AS hour_volume,
           sum(volume) OVER (PARTITION BY hashtag ORDER BY window_start)::BIGINT AS running_volume
    FROM filled"""


def rising_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five hashtags per window by volume gain over the previous window."""
    return trends.rising_hashtags(_load_volumes(spark, data_dir))


RISING_HASHTAGS_SQL = f"""
    WITH gains AS (
        SELECT v.*, coalesce(p.volume, 0) AS previous_volume, v.volume - previous_volume AS gain
        FROM {VOLUMES} v LEFT JOIN {VOLUMES} p
            ON p.hashtag = v.hashtag AND p.window_start = v.window_start - INTERVAL 15 MINUTE)
    SELECT window_start,
           row_number() OVER (
               PARTITION BY window_start ORDER BY gain DESC, hashtag)::INTEGER AS position,
           hashtag, volume, previous_volume, gain, gain / nullif(previous_volume, 0) AS growth
    FROM gains WHERE gain > 0 QUALIFY position <= 5"""


def hashtag_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect windows where a hashtag's volume far exceeds its trailing 24-hour baseline."""
    return trends.detect_bursts(_load_volumes(spark, data_dir))


HASHTAG_BURSTS_SQL = f"""
    WITH slots AS (
        SELECT *, window_start - to_minutes(unnest(range(15, 1441, 15))) AS earlier
        FROM {VOLUMES} WHERE volume >= 10)
    SELECT s.window_start, s.hashtag, s.volume, avg(coalesce(p.volume, 0)) AS baseline_mean,
           (s.volume - baseline_mean) / sqrt(1 + var_pop(coalesce(p.volume, 0))) AS score
    FROM slots s LEFT JOIN {VOLUMES} p ON p.hashtag = s.hashtag AND p.window_start = s.earlier
    GROUP BY s.window_start, s.hashtag, s.volume HAVING score >= 3"""


def hashtag_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each run of consecutive windows in which a hashtag ranks in the top 10."""
    return trends.find_streaks(_load_volumes(spark, data_dir))


HASHTAG_STREAKS_SQL = f"""
    WITH pauses AS (
        SELECT *, window_start - lag(window_start) OVER (
            PARTITION BY hashtag ORDER BY window_start) AS pause
        FROM {_RANKED} WHERE position <= 10),
    numbered AS (
        SELECT *, count(*) FILTER (pause > INTERVAL 15 MINUTE)
                  OVER (PARTITION BY hashtag ORDER BY window_start) AS streak
        FROM pauses)
    SELECT hashtag, min(window_start) AS first_window, max(window_start) AS last_window,
           count(*) AS windows, sum(volume)::BIGINT AS volume, min(position) AS best_position
    FROM numbered GROUP BY hashtag, streak"""


def hashtag_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each hashtag's first, peak and last windows, and when it hit half its total volume."""
    return trends.compute_lifecycles(_load_volumes(spark, data_dir))


HASHTAG_LIFECYCLE_SQL = f"""
    WITH accrual AS (
        SELECT *, sum(volume) OVER (PARTITION BY hashtag ORDER BY window_start) AS accrued,
               sum(volume) OVER (PARTITION BY hashtag) AS total
        FROM {VOLUMES})
    SELECT hashtag, min(window_start) AS first_window, max(window_start) AS last_window,
           count(*) AS active_windows, sum(volume)::BIGINT AS total_volume,
           first(window_start ORDER BY volume DESC, window_start) AS peak_window,
           max(volume) AS peak_volume,
           min(window_start) FILTER (2 * accrued >= total) AS half_window
    FROM accrual GROUP BY hashtag"""


def decayed_trend_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute current trend scores using exponential decay with a six-hour half-life."""
    return trends.compute_decayed_scores(
        select_positive_volumes(Dataset(spark, data_dir).stored_counts())
    )


DECAYED_TREND_SCORES_SQL = f"""
    SELECT hashtag, as_of, sum(volume * pow(0.5, epoch(as_of - window_start) / 21600)) AS score,
           sum(volume)::BIGINT AS total_volume
    FROM (SELECT *, max(window_start) OVER () AS as_of FROM {VOLUMES})
    GROUP BY hashtag, as_of HAVING score >= 0.01"""


def hashtag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of hourly volumes for each pair of high-volume hashtags."""
    return series.compute_correlations(
        select_positive_volumes(Dataset(spark, data_dir).stored_counts())
    )


HASHTAG_CORRELATION_SQL = f"""
    WITH hourly AS (
        SELECT date_trunc('hour', window_start) AS hour, hashtag, sum(volume) AS volume
        FROM {VOLUMES} GROUP BY ALL),
    grid AS (
        SELECT hashtag, unnest((SELECT list(DISTINCT hour) FROM hourly)) AS hour
        FROM hourly GROUP BY hashtag HAVING 1000 * sum(volume) >= (SELECT sum(volume) FROM hourly)),
    series AS (
        SELECT hashtag, hour, coalesce(volume, 0) AS volume
        FROM grid LEFT JOIN hourly USING (hashtag, hour))
    SELECT a.hashtag AS hashtag_a, b.hashtag AS hashtag_b,
           count(*) FILTER (a.volume > 0 AND b.volume > 0) AS shared_hours,
           CASE WHEN min(a.volume) = max(a.volume) OR min(b.volume) = max(b.volume) THEN NULL
                WHEN abs(corr(a.volume, b.volume)) <= 1e-9 THEN 0
                ELSE corr(a.volume, b.volume) END AS correlation
    FROM series a JOIN series b ON a.hour = b.hour AND a.hashtag < b.hashtag
    GROUP BY a.hashtag, b.hashtag"""
