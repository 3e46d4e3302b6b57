"""Forecast daily crashes per lighting condition from their recent level and weekly seasonality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_distinct,
    date_from_unix_date,
    explode,
    get,
    greatest,
    lit,
    pmod,
    sequence,
)

from crashlake.analysis.timing import DAYS_PER_WEEK, with_epoch_day
from crashlake.datasets import CRASH, CRASH_ID, read_raw
from crashlake.functions.columns import named_struct
from crashlake.functions.predicates import is_present
from crashlake.lake import Lake
from crashlake.operators.aggregates import sum_if
from crashlake.session import materialize

LIGHTING = "lighting_condition"
TRAINING_DAYS = 8 * DAYS_PER_WEEK

# Recent crash count at which a lighting condition's own seasonality and the pooled seasonality get equal weight.
_SHRINKAGE_PRIOR_CRASHES = 500


def daily_counts(crashes: DataFrame) -> DataFrame:
    """Count distinct crashes per lighting condition and ``day``. Days with no crashes are omitted."""
    dated_crashes = with_epoch_day(crashes).filter(is_present(LIGHTING))
    return dated_crashes.groupBy(LIGHTING, "day").agg(
        count_distinct(CRASH_ID).alias("crashes")
    )


def forecast_days(
    history: DataFrame,
    first_day: int,
    horizon: range,
    training_days: int = TRAINING_DAYS,
) -> DataFrame:
    """Return a ``forecast`` per lighting condition and day in ``horizon``, which must directly follow ``history``.

    Each condition's weekday mean is shrunk towards the pooled weekday mean, scaled by the condition's share of crashes.
    Rare conditions have noisy weekday means, so they are shrunk the most.
    """
    lookback = range(max(first_day, horizon.start - training_days), horizon.start)
    is_recent = col("day") >= lookback.start
    weekday = pmod("day", DAYS_PER_WEEK)
    recent_total = sum_if(is_recent, "crashes")

    def compute_weekday_mean(day_of_week: int) -> Column:
        occurrences = sum(day % DAYS_PER_WEEK == day_of_week for day in lookback)
        if not occurrences:
            return recent_total / max(len(lookback), 1)
        return sum_if(is_recent & (weekday == day_of_week), "crashes") / occurrences

    seasonality = named_struct(
        total=recent_total,
        means=array(*map(compute_weekday_mean, range(DAYS_PER_WEEK))),
    )
    series = (
        history.groupBy(LIGHTING)
        .agg(seasonality.alias("own"))
        .withColumn("common", history.agg(seasonality).scalar())
    )
    future_df = series.withColumn(
        "day", explode(sequence(lit(horizon[0]), lit(horizon[-1])))
    )

    condition_total = col("own.total")
    pooled_estimate = (
        get("common.means", weekday)
        * condition_total
        / greatest("common.total", lit(1))
    )
    condition_weight = condition_total / (condition_total + _SHRINKAGE_PRIOR_CRASHES)
    forecast = (
        condition_weight * get("own.means", weekday)
        + (1 - condition_weight) * pooled_estimate
    )
    return future_df.select(LIGHTING, "day", forecast.alias("forecast"))


def backtest(
    crashes: DataFrame, holdout_days: int, training_days: int = TRAINING_DAYS
) -> DataFrame:
    """Forecast the last ``holdout_days`` from earlier data and return each forecast with its ``actual_count``."""
    counts = materialize(daily_counts(crashes))
    first_day, last_day = (
        day or 0 for day in counts.agg(F.min("day"), F.max("day")).first()
    )
    holdout = range(last_day - holdout_days + 1, last_day + 1)
    forecasts = forecast_days(
        counts.filter(col("day") < holdout.start), first_day, holdout, training_days
    )
    return forecasts.join(counts, [LIGHTING, "day"], "left").select(
        LIGHTING,
        date_from_unix_date("day").alias("crash_day"),
        coalesce("crashes", lit(0)).alias("actual_count"),
        "forecast",
    )


def forecast_daily_crashes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    holdout_days: int = 28,
    training_days: int = TRAINING_DAYS,
) -> DataFrame:
    """Backtest daily crash forecasts per lighting condition on a holdout period (four weeks by default).

    Level and seasonality are estimated from the last ``training_days`` before the holdout period.
    The mean absolute error and bias are written to the ``forecast_error`` report.
    """
    lake = Lake.at(spark, output)
    results = lake.report("forecast").replace(
        backtest(read_raw(spark, data_dir, CRASH), holdout_days, training_days)
    )
    error = col("forecast") - col("actual_count")
    summary = results.agg(
        avg(F.abs(error)).alias("mean_absolute_error"), avg(error).alias("bias")
    )
    lake.report("forecast_error").replace(summary)
    return results
