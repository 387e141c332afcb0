"""Forecast each area's daily post volume as a baseline for observed counts."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoterms.functions import times
from geoterms.operators.circles import join_areas
from geoterms.operators.counting import fill_null_counts
from geoterms.operators.selection import filter_dated_posts, located


def forecast_area_posts(
    posts: DataFrame,
    areas: DataFrame,
    *,
    first_day: date,
    last_day: date,
    horizon: int = 7,
) -> DataFrame:
    """Train on ``first_day`` to ``last_day`` and return each area's ``forecast`` for the next ``horizon`` days.

    The forecast averages two estimates: the area's median for that weekday, and its overall level scaled by the weekly
    seasonality of all areas, which is more stable for low-volume areas. Medians make both robust to spikes. ``actual``
    and ``week_before`` are included for evaluation. Only the first aggregation reads posts; later steps use one row
    per area and day.
    """
    end_day = last_day + timedelta(days=horizon)
    start_day = min(first_day, last_day - timedelta(days=6))
    posts_in_range = (
        filter_dated_posts(located(posts))
        .filter(F.col("day").between(start_day, end_day))
        .select("lon", "lat", "day")
    )
    counts = (
        join_areas(posts_in_range, areas)
        .groupBy("area_id", "day")
        .agg(F.count("*").alias("actual"))
    )

    area_window = Window.partitionBy("area_id")
    day_window = Window.partitionBy("day")
    training_actuals = F.when(
        F.col("day").between(first_day, last_day), F.col("actual")
    )
    seasonal_factor = F.try_divide(
        F.sum("usual").over(day_window), F.sum("level").over(day_window)
    )
    return (
        areas.select("area_id", times.explode_date_range(start_day, end_day))
        .join(counts, ["area_id", "day"], "left")
        .select("area_id", "day", *fill_null_counts("actual"))
        .withColumn("week_before", F.lag("actual", 7).over(area_window.orderBy("day")))
        .withColumn(
            "usual",
            F.median(training_actuals).over(
                Window.partitionBy("area_id", F.weekday("day"))
            ),
        )
        .withColumn("level", F.avg("usual").over(area_window))
        .filter(F.col("day") > last_day)
        .withColumn(
            "forecast",
            F.coalesce(
                (F.col("usual") + F.col("level") * seasonal_factor) / 2, "level"
            ),
        )
        .select("area_id", times.day_label(), "actual", "week_before", "forecast")
    )
