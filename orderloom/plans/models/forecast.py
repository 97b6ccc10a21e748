"""Forecast weekly demand per item."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    floor,
    lit,
    try_divide,
    zeroifnull,
)

from orderloom.plans.stock.demand import count_weekly_demand, read_sold_units
from orderloom.session import materialize

_FIRST_FORECAST_WEEK = date(2024, 6, 17)


def estimate_weekly_rates(
    weekly_demand: DataFrame,
    first_week: date,
    item_decay: float = 0.9,
    shop_decay: float = 0.5,
) -> DataFrame:
    """Estimate each item's units per week (``rate``) from the weeks before ``first_week``.

    Most items sell too rarely to show their own trend, so exponential smoothing uses a slow decay
    for an item's share of sales and a fast decay for total shop volume. Each decay factor is the
    weight of a week relative to the following week.
    """
    age_weeks = datediff(lit(first_week), "week_start") / 7 - 1
    history = weekly_demand.filter(col("week_start") < first_week)
    weighted_units = F.sum(col("units") * F.pow(lit(shop_decay), age_weeks))
    total_weight = (1 - F.pow(lit(shop_decay), F.max(age_weeks) + 1)) / (1 - shop_decay)
    smoothed = F.sum(col("units") * F.pow(lit(item_decay), age_weeks))
    scale_factor = history.agg(
        try_divide(weighted_units / total_weight, smoothed)
    ).scalar()
    return (
        history.groupBy("item_id")
        .agg(smoothed.alias("smoothed"))
        .select("item_id", zeroifnull(col("smoothed") * scale_factor).alias("rate"))
    )


def forecast_demand(
    sold_units: DataFrame, first_week: date, horizon_weeks: int = 2
) -> DataFrame:
    """Return forecast and actual units for ``horizon_weeks`` weeks from Monday ``first_week``.

    The forecast is the approximate median of a Poisson distribution with the item's rate, as the
    median minimises absolute error. Only items sold before ``first_week`` are forecast.
    """
    if first_week.weekday() != 0:
        raise ValueError(f"Weeks start on Monday, and {first_week} is not one")
    weekly_demand = materialize(count_weekly_demand(sold_units))
    week_starts = [
        first_week + timedelta(weeks=offset) for offset in range(horizon_weeks)
    ]
    return (
        estimate_weekly_rates(weekly_demand, first_week)
        .withColumn("week_start", explode(lit(week_starts)))
        .join(weekly_demand, ["item_id", "week_start"], "left")
        .select(
            "item_id",
            "week_start",
            zeroifnull("units").alias("actual_units"),
            floor(F.round("rate", 6) + 1 / 3).cast("double").alias("forecast_units"),
        )
    )


def item_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast demand for the two weeks from 17 June 2024 using earlier stock updates."""
    return forecast_demand(read_sold_units(spark, data_dir), _FIRST_FORECAST_WEEK)
