"""Forecast daily alert volume per rule."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.functions.fields import parse_leading_date
from ledgerwatch.operators.alerts import daily_volumes

# Daily counts are capped at this multiple of the expected volume, plus an allowance for low-volume rules.
SPIKE_FACTOR = 2.0
SPIKE_ALLOWANCE = 5.0


def forecast_volumes(
    alerts: DataFrame, train_start: date, train_end: date, horizon_days: int = 28
) -> DataFrame:
    """Fit on ``train_start`` through ``train_end`` and return each rule's ``forecast_count`` for later days.

    The model is a linear trend with multiplicative weekday seasonality. It is fitted twice, the
    second time with spikes clipped, so that a single incident does not inflate every later week.
    """
    train_df = alerts.where(
        parse_leading_date("fraud_timestamp").between(train_start, train_end)
    )
    volumes = daily_volumes(
        train_df, train_start, train_end + timedelta(days=horizon_days)
    )
    is_training = F.col("alert_date") <= train_end
    initial_fit = _fit_and_forecast(
        volumes.withColumn("observed", F.when(is_training, F.col("daily_count")))
    )
    upper_bound = SPIKE_FACTOR * F.col("forecast_count") + SPIKE_ALLOWANCE
    clipped = initial_fit.withColumn(
        "observed", F.when(is_training, F.least("daily_count", upper_bound))
    )
    return (
        _fit_and_forecast(clipped)
        .where(~is_training)
        .select("fraud_type", "alert_date", "forecast_count")
    )


def _fit_and_forecast(volumes: DataFrame) -> DataFrame:
    """Fit on ``observed`` counts and forecast every day. Each window partition holds only one rule's days."""
    rule_window = Window.partitionBy("fraud_type")
    weekday_window = Window.partitionBy("fraud_type", F.dayofweek("alert_date"))
    y = F.col("observed")
    x = F.unix_date("alert_date")
    linear_fit = F.regr_intercept(y, x).over(rule_window) + x * F.regr_slope(y, x).over(
        rule_window
    )
    trend = F.greatest(F.coalesce(linear_fit, F.avg(y).over(rule_window)), F.lit(0.0))
    expected = F.sum(F.when(y.isNotNull(), F.col("trend"))).over(weekday_window)
    seasonal_factor = F.coalesce(
        F.try_divide(F.sum(y).over(weekday_window), expected), F.lit(1.0)
    )
    return volumes.withColumn("trend", trend).withColumn(
        "forecast_count", F.col("trend") * seasonal_factor
    )
