"""Feed health monitoring: arrival latency, gaps and volume anomalies."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.events import BUSINESS_ZONE
from tillwright.functions.calendar import (
    HOUR,
    MINUTE,
    local_date,
    period_index,
    period_start,
    seconds_between,
)
from tillwright.operators.event_time import (
    date_hour_columns,
    event_date,
    local_hour_index,
)
from tillwright.operators.ordered import with_previous, with_running_sum
from tillwright.operators.projection import format_date_columns


def compute_arrival_lateness(events: DataFrame) -> DataFrame:
    """Compute the exact median, 99th percentile and maximum arrival delay in seconds per event date.

    Also counts events that arrived after their event date (`after_day_end`) or before their event time (`ahead`).
    Spark's exact percentile holds a whole group in memory, so the delays are ranked with a cumulative count instead.
    """
    weight, delay = F.col("weight"), F.col("delay")
    delays = events.groupBy(
        event_date(),
        seconds_between(F.col("instant"), F.col("received_at")).alias("delay"),
    ).agg(
        F.count("*").alias("weight"),
        F.count_if(local_date(F.col("received_at")) > event_date()).alias(
            "after_day_end"
        ),
    )

    def percentile(percent: int) -> Column:
        return F.min(F.when(F.col("reached") * 100 >= F.col("of") * percent, delay))

    return format_date_columns(
        with_running_sum(delays, ["event_date"], ["delay"], weight, "reached", "of")
        .groupBy("event_date")
        .agg(
            F.sum(weight).alias("events"),
            percentile(50).alias("median_delay"),
            percentile(99).alias("p99_delay"),
            F.max(delay).alias("max_delay"),
            F.sum("after_day_end").alias("after_day_end"),
            F.sum(F.when(delay < 0, weight).otherwise(0)).alias("ahead"),
        )
    )


def find_feed_gaps(events: DataFrame, min_minutes: int = 10) -> DataFrame:
    """Find gaps of at least `min_minutes` whole minutes with no events, between the first and last event."""
    minute = F.col("minute")
    gap_start_minute = F.col("previous") + 1
    active_minutes = events.select(
        period_index(F.col("instant"), MINUTE).alias("minute")
    ).distinct()
    return (
        with_previous(active_minutes, [], ["minute"], minute, "previous")
        .select(
            period_start(gap_start_minute, MINUTE).alias("gap_start"),
            period_start(minute, MINUTE).alias("gap_end"),
            (minute - gap_start_minute).alias("minutes"),
        )
        .filter(F.col("minutes") >= min_minutes)
    )


def get_arrival_hour_range(event_log: DataFrame) -> range:
    """Return the hour indexes, in the business time zone, from an event log's first arrival through its last."""
    bounds = (
        period_index(agg_func("received_at"), HOUR, BUSINESS_ZONE)
        for agg_func in (F.min, F.max)
    )
    first_hour, last_hour = event_log.agg(*bounds).first()
    return range(0) if first_hour is None else range(first_hour, last_hour + 1)


def count_events_per_hour(events: DataFrame, hours: range) -> DataFrame:
    """Count the `events` for every `hour_no` in `hours`, including hours with no events."""
    event_hours = events.select(
        local_hour_index().alias("hour_no"), F.lit(True).alias("is_event")
    )
    hour_spine = events.sparkSession.range(
        hours.start, hours.stop, numPartitions=1
    ).toDF("hour_no")
    return (
        event_hours.unionByName(hour_spine, allowMissingColumns=True)
        .groupBy("hour_no")
        .agg(F.count("is_event").alias("events"), F.count("*").alias("rows"))
        .filter("rows > events")
        .drop("rows")
    )


def detect_hourly_anomalies(
    events: DataFrame, hours: range, factor: float = 3.0
) -> DataFrame:
    """Flag each of `hours` as `high`, `low` or `normal` against the median volume for that hour of the day."""
    count = F.col("events")
    baseline = F.col("baseline")
    flag = (
        F.when(count > factor * baseline, "high")
        .when(factor * count < baseline, "low")
        .otherwise("normal")
    )
    return (
        count_events_per_hour(events, hours)
        .select(*date_hour_columns(F.col("hour_no")), count)
        .withColumn("baseline", F.median(count).over(Window.partitionBy("event_hour")))
        .withColumn("flag", flag)
    )
