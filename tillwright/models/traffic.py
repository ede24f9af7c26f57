"""Forecast next week's hourly event volume from the feed's daily and weekly seasonality.

Each hourly forecast is the median volume for that weekday times the typical share of that hour of the day. Using one
hourly profile for all days smooths out the noise that a seasonal naive forecast would repeat, and medians are robust
to outages and spikes.
"""

import statistics
from dataclasses import dataclass
from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.events import BUSINESS_ZONE
from tillwright.functions.calendar import HOUR
from tillwright.operators.event_time import date_hour_columns

WEEK_HOURS = 168


@dataclass(frozen=True)
class TrafficModel:
    """Seven daily volumes and 24 hourly shares, both indexed relative to `first_hour_no`."""

    first_hour_no: int
    day_volumes: list[float]
    hour_shares: list[float]

    def predict(self, hour_index: Column) -> Column:
        """Return the expected event count for the given hour."""
        weekday, hour = _day_and_hour_index(hour_index, self.first_hour_no)
        return F.lit(self.day_volumes)[weekday] * F.lit(self.hour_shares)[hour]


def _day_and_hour_index(
    hour_index: Column, first_hour_index: int
) -> tuple[Column, Column]:
    hour_of_week = F.pmod(hour_index - first_hour_index, WEEK_HOURS)
    return (hour_of_week / 24).cast("int"), (hour_of_week % 24).cast("int")


def to_hour_index(timestamp: datetime) -> int:
    """Convert a timestamp to whole wall-clock hours since 1970-01-01 in the business time zone."""
    return (
        timestamp.astimezone(ZoneInfo(BUSINESS_ZONE)).replace(tzinfo=None)
        - datetime(1970, 1, 1)
    ) // HOUR


def fit_traffic(history: DataFrame, first_hour_index: int) -> TrafficModel:
    """Fit the model on all `count_events_per_hour` rows from the start of the feed up to `first_hour_index`.

    Days with no events are included. Entire weeks with no events are treated as feed downtime and excluded.
    """
    hour_index = F.col("hour_no")
    event_count = F.col("events")
    weekday, hour = _day_and_hour_index(hour_index, first_hour_index)
    day_index, week_index = (
        F.floor((hour_index - first_hour_index) / hours) for hours in (24, WEEK_HOURS)
    )
    day_window = Window.partitionBy(day_index)
    share_of_full_day = F.when(
        F.count("*").over(day_window) == 24,
        F.try_divide(event_count, F.sum(event_count).over(day_window)),
    )
    shares_by_hour = (
        history.withColumn("share", share_of_full_day)
        .groupBy(hour)
        .agg(F.median("share"))
    )
    median_shares = {index: share or 0.0 for index, share in shares_by_hour.collect()}
    shares = [
        median_shares.get(index, 0.0) / (sum(median_shares.values()) or 1)
        for index in range(24)
    ]

    # The feed's first day may be partial, so divide its volume by the total share of the hours it covers.
    volume = F.try_divide(F.sum(event_count), F.sum(F.lit(shares)[hour])).alias(
        "volume"
    )
    active_weeks = history.withColumn(
        "of_week", F.sum(event_count).over(Window.partitionBy(week_index))
    ).filter("of_week > 0")
    daily_volumes = (
        active_weeks.groupBy(day_index, weekday.alias("weekday")).agg(volume).dropna()
    )
    weekday_volumes = dict(
        daily_volumes.groupBy("weekday").agg(F.median("volume")).collect()
    )
    default_volume = statistics.median(weekday_volumes.values() or [0.0])
    return TrafficModel(
        first_hour_index,
        [weekday_volumes.get(index, default_volume) for index in range(7)],
        shares,
    )


def forecast_week(hourly_counts: DataFrame, model: TrafficModel) -> DataFrame:
    """Return the `actual`, `last_week` and `forecast` counts for the 168 hours starting at `model.first_hour_no`."""
    hour_index = F.col("hour_no")
    hour_of_week_window = Window.partitionBy(F.pmod(hour_index, WEEK_HOURS)).orderBy(
        hour_index
    )
    return (
        hourly_counts.withColumn("last_week", F.lag("events").over(hour_of_week_window))
        .filter(
            hour_index.between(
                model.first_hour_no, model.first_hour_no + WEEK_HOURS - 1
            )
        )
        .select(
            *date_hour_columns(hour_index),
            F.col("events").alias("actual"),
            "last_week",
            model.predict(hour_index).alias("forecast"),
        )
    )
