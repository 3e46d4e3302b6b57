"""Crash trends over time and police notification delays.

Raw crashes contain duplicates, so every metric first deduplicates to one row per crash id and group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    desc,
    explode,
    lit,
    row_number,
    unix_date,
    when,
)

from crashlake.datasets import CRASH, CRASH_ID, read_raw
from crashlake.functions.numbers import floor_div
from crashlake.functions.parsing import (
    as_integer,
    normalise_name,
    parse_timestamp,
    parse_year_month,
)
from crashlake.functions.predicates import is_present
from crashlake.functions.times import MICROS_PER_MINUTE, epoch_micros
from crashlake.operators.aggregates import sum_if
from crashlake.session import materialize

DAYS_PER_WEEK = 7
YEAR_LAG_DAYS = 52 * DAYS_PER_WEEK
LATE_THRESHOLD_MINUTES = 24 * 60


def aggregate_crash_totals(crashes: DataFrame, *keys: str) -> DataFrame:
    """Count distinct crashes per group and sum each crash's maximum reported injury count."""
    deduplicated = crashes.groupBy(*keys, CRASH_ID).agg(
        F.max(as_integer("injuries_total")).alias("injuries")
    )
    return deduplicated.groupBy(*keys).agg(
        count("*").alias("crash_count"),
        coalesce(F.sum("injuries"), lit(0)).alias("injuries_total"),
    )


def with_epoch_day(crashes: DataFrame) -> DataFrame:
    """Add ``day``, the crash date in days since the Unix epoch, and drop rows without a parseable timestamp."""
    return crashes.withColumn(
        "day", unix_date(parse_timestamp("crash_date").cast("date"))
    ).filter(is_present("day"))


def compute_daily_trend(crashes: DataFrame) -> DataFrame:
    """Return totals for every day from the first crash to the last, with a 7-day moving average and 52-week lag.

    Each day's count is exploded to the later days that depend on it, avoiding a single-partition window sort.
    """
    daily_totals = materialize(aggregate_crash_totals(with_epoch_day(crashes), "day"))
    first_day, last_day = daily_totals.agg(
        coalesce(F.min("day"), lit(0)), coalesce(F.max("day"), lit(-1))
    ).first()
    calendar = crashes.sparkSession.range(first_day, last_day + 1).toDF("today")
    lagged_totals = daily_totals.withColumn(
        "age", explode(lit([*range(DAYS_PER_WEEK), YEAR_LAG_DAYS]))
    )

    calendar_day, lag = col("today"), col("age")
    moving_avg = sum_if(lag < DAYS_PER_WEEK, "crash_count") / DAYS_PER_WEEK
    return (
        calendar.join(lagged_totals, calendar_day == col("day") + lag, "left")
        .groupBy(calendar_day)
        .agg(
            date_from_unix_date(calendar_day.cast("int")).alias("crash_day"),
            sum_if(lag == 0, "crash_count").alias("crash_count"),
            sum_if(lag == 0, "injuries_total").alias("injuries_total"),
            when(calendar_day >= first_day + DAYS_PER_WEEK - 1, moving_avg).alias(
                "mean_7_days"
            ),
            when(
                calendar_day >= first_day + YEAR_LAG_DAYS,
                sum_if(lag == YEAR_LAG_DAYS, "crash_count"),
            ).alias("count_year_before"),
        )
        .drop("today")
    )


def rank_streets_by_injuries(crashes: DataFrame, top_n: int) -> DataFrame:
    """Return each month's ``top_n`` streets by injuries, then crash count, with the rank in ``place``."""
    parsed = crashes.withColumns(
        {
            "year_month": parse_year_month("crash_date"),
            "street": normalise_name("street_name"),
        }
    )
    street_totals = aggregate_crash_totals(
        parsed.dropna(subset=["year_month", "street"]), "year_month", "street"
    )
    rank_window = Window.partitionBy("year_month").orderBy(
        desc("injuries_total"), desc("crash_count"), "street"
    )
    # Spark pushes the row-number limit into each task, so only the local top N rows per month are shuffled.
    ranked = street_totals.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_n
    )
    return ranked.select(
        "year_month", "place", "street", "crash_count", "injuries_total"
    )


def compute_notification_delay_stats(crashes: DataFrame) -> DataFrame:
    """Compute each beat's exact median and 90th percentile notification delay, and count delays over one day.

    Percentiles are computed from a per-minute histogram, which stays small regardless of a beat's crash count.
    """
    beat = "beat_of_occurrence"
    delay = epoch_micros(parse_timestamp("date_police_notified")) - epoch_micros(
        parse_timestamp("crash_date")
    )
    histogram = (
        crashes.select(beat, CRASH_ID, delay.alias("delay"))
        .filter(col("delay") >= 0)
        .groupBy(beat, CRASH_ID)
        .agg(F.min("delay").alias("delay"))
        .groupBy(beat, floor_div("delay", MICROS_PER_MINUTE).alias("minutes"))
        .count()
    )
    beat_window = Window.partitionBy(beat)
    cumulative_counts = histogram.withColumns(
        {
            "so_far": F.sum("count").over(beat_window.orderBy("minutes")),
            "in_all": F.sum("count").over(beat_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            when(col("so_far") * 100 >= col("in_all") * percent, col("minutes"))
        )

    return cumulative_counts.groupBy(beat).agg(
        F.sum("count").alias("crash_count"),
        percentile(50).alias("median_minutes"),
        percentile(90).alias("p90_minutes"),
        sum_if(col("minutes") > LATE_THRESHOLD_MINUTES, "count").alias("late_count"),
    )


def daily_crash_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled daily crash and injury totals, with a 7-day moving average and 52-week lag of crashes."""
    return compute_daily_trend(read_raw(spark, data_dir, CRASH))


def top_streets_by_month(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Rank the streets with the most injuries in each month (top ten by default)."""
    return rank_streets_by_injuries(read_raw(spark, data_dir, CRASH), places)


def notification_delay_by_beat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the delay in minutes between a crash and police notification, per police beat."""
    return compute_notification_delay_stats(read_raw(spark, data_dir, CRASH))
