"""Seven-day forecast of daily active users per download channel."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from statistics import fmean, linear_regression

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessontrail.functions.aggregates import sum_if
from lessontrail.functions.days import shift_day, to_date
from lessontrail.functions.events import all_not_null
from lessontrail.sources.scratch import materialize

_DAYS_PER_WEEK = 7
_WORKING_DAYS = range(5)
_WEEKEND = range(5, 7)

_HALF_LIFE_DAYS = 10
_TREND_DAMPING = 0.7

# Mean daily user count at which the observed weekly seasonality and trend get a weight of 0.5.
_SHRINKAGE_PRIOR_USERS = 500


def forecast_channel_users(events: DataFrame, first_day: str, cutoff: str) -> DataFrame:
    """Forecast daily users per channel for the seven days after ``cutoff``, for budget planning.

    Each row has ``forecast_users`` and ``week_before``, the actual count seven days earlier. Only
    the days from ``first_day`` through ``cutoff`` are read.

    Most channels are too small to estimate their own weekly seasonality or trend, so both are fitted
    on the total across channels. Only the level is estimated per channel, as its recency-weighted
    user count relative to that shared curve.
    """
    history_length = (to_date(cutoff) - to_date(first_day)).days + 1
    if history_length < _DAYS_PER_WEEK:
        raise ValueError("a forecast needs at least a week of history")
    days = [
        shift_day(first_day, offset)
        for offset in range(history_length + _DAYS_PER_WEEK)
    ]
    history_days = days[:history_length]
    forecast_days = days[history_length:]
    daily_users = materialize(
        events.filter(
            all_not_null("uid", "channel") & F.col("dt").between(first_day, cutoff)
        )
        .groupBy("channel", "dt")
        .agg(F.count_distinct("uid").alias("users"))
    )
    totals = dict(
        daily_users.filter(F.col("dt").isin(history_days))
        .groupBy("dt")
        .sum("users")
        .collect()
    )
    curve = dict(
        zip(days, _fit_shared_curve(days, [totals.get(day, 0) for day in history_days]))
    )

    level = _weighted_level(history_days, curve)
    daily_forecasts = [
        F.struct(
            F.lit(day).alias("dt"),
            sum_if(F.col("dt") == shift_day(day, -_DAYS_PER_WEEK), "users").alias(
                "week_before"
            ),
            _poisson_median(level * curve[day]).alias("forecast_users"),
        )
        for day in forecast_days
    ]
    by_channel = daily_users.groupBy("channel").agg(
        F.array(*daily_forecasts).alias("week")
    )
    return by_channel.select("channel", F.inline("week"))


def _weighted_level(history_days: list[str], curve: Mapping[str, float]) -> Column:
    """Build an aggregate of a channel's exponentially weighted user count relative to ``curve``."""
    weights = [
        0.5 ** (age / _HALF_LIFE_DAYS) for age in reversed(range(len(history_days)))
    ]
    weighted_curve = sum(
        weight * curve[day] for weight, day in zip(weights, history_days)
    )
    weight = F.map_from_arrays(F.lit(history_days), F.lit(weights))[F.col("dt")]
    return sum_if(weight.isNotNull(), F.col("users") * weight) / (weighted_curve or 1.0)


def _poisson_median(mean: Column) -> Column:
    """Approximate the Poisson median for ``mean``; the median minimizes expected absolute error."""
    return F.floor(mean + 1 / 3).cast("double")


def _fit_shared_curve(days: Sequence[str], totals: Sequence[int]) -> list[float]:
    """Fit trend and seasonality to ``totals``; return a relative value per past and future day."""
    data_weight = fmean(totals) / (fmean(totals) + _SHRINKAGE_PRIOR_USERS)
    growth = _TREND_DAMPING * data_weight * _estimate_daily_growth(totals)
    trend = [
        max(1 + growth * (offset - len(totals) / 2), 0.1) for offset in range(len(days))
    ]

    weekdays = [to_date(day).weekday() for day in days]
    detrended = defaultdict(list)
    for weekday, total, trend_factor in zip(weekdays, totals, trend):
        detrended[weekday].append(total / trend_factor)
    # With few users, shrink each day-of-week estimate toward the working-day or weekend mean.
    seasonality = {}
    for day_group in (_WORKING_DAYS, _WEEKEND):
        group_mean = fmean(
            users for weekday in day_group for users in detrended[weekday]
        )
        for weekday in day_group:
            seasonality[weekday] = (
                data_weight * fmean(detrended[weekday]) + (1 - data_weight) * group_mean
            )
    return [
        seasonality[weekday] * trend_factor
        for weekday, trend_factor in zip(weekdays, trend)
    ]


def _estimate_daily_growth(totals: Sequence[int]) -> float:
    """Return the slope of the seven-day moving average as a fraction of the overall mean."""
    moving_avg = [
        fmean(totals[start : start + _DAYS_PER_WEEK])
        for start in range(len(totals) - _DAYS_PER_WEEK + 1)
    ]
    if len(moving_avg) < 2 or not any(totals):
        return 0.0
    return linear_regression(range(len(moving_avg)), moving_avg).slope / fmean(totals)
