"""Forecast each channel's daily message count for one week.

On the log(1 + messages) scale, a day's forecast is the channel's level times a weekday factor. The level is
an exponentially weighted mean over the channel's history, including days with no messages. The factors are
pooled across all channels, since most have too few messages to estimate their own weekly seasonality.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    date_add,
    datediff,
    expm1,
    floor,
    inline,
    lit,
    log1p,
    pmod,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from feedmart.analytics.activity import count_daily_messages
from feedmart.storage import materialize

_DAYS_PER_WEEK = 7


def forecast_week(
    messages: DataFrame, first_day: date, half_life_days: float = 14
) -> DataFrame:
    """Return `predicted` and `actual` message counts for the seven days from `first_day`, fitted on earlier days."""
    decay = 0.5 ** (1 / half_life_days)
    age_days = datediff(lit(first_day), "activity_day")
    weighted_log_count = when(
        age_days > 0, log1p("messages") * F.pow(lit(decay), age_days)
    )
    weekday_aggs = (
        struct(
            lit(days_ahead).alias("ahead"),
            F.sum(
                when(pmod(-age_days, _DAYS_PER_WEEK) == days_ahead, weighted_log_count)
            ).alias("observed"),
            F.sum(when(-age_days == days_ahead, col("messages")).otherwise(0)).alias(
                "actual"
            ),
        )
        for days_ahead in range(_DAYS_PER_WEEK)
    )
    channel_stats = (
        count_daily_messages(messages)
        .groupBy("channel")
        .agg(
            F.max(age_days).alias("days"),
            F.sum(weighted_log_count).alias("signal"),
            array(*weekday_aggs).alias("weekdays"),
        )
        .filter(col("days") > 0)
    )

    # Days without messages have no rows, so the overall and per-weekday weights are summed as geometric series.
    def sum_decay_weights(min_age: Column, step: int) -> Column:
        num_terms = floor((col("days") - min_age) / step) + 1
        return (
            F.pow(lit(decay), min_age)
            * (1 - F.pow(lit(decay), num_terms * step))
            / (1 - decay**step)
        )

    level = col("signal") / sum_decay_weights(lit(1), 1)
    expected = level * sum_decay_weights(_DAYS_PER_WEEK - col("ahead"), _DAYS_PER_WEEK)
    forecast_days = materialize(channel_stats).select("*", inline("weekdays"))
    factor = coalesce(
        try_divide(zeroifnull(F.sum("observed")), F.sum(expected)), lit(1.0)
    )
    weekday_factors = forecast_days.groupBy("ahead").agg(factor.alias("factor"))
    # Safe to broadcast: there is only one row per weekday.
    return forecast_days.join(broadcast(weekday_factors), "ahead").select(
        "channel",
        date_add(lit(first_day), "ahead").alias("activity_day"),
        "actual",
        expm1(level * col("factor")).alias("predicted"),
    )
