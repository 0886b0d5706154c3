"""Forecast daily trade counts per currency using a linear trend with multiplicative weekday seasonality.

Both components are weighted sums over the daily counts, so all currencies are fitted at once without iteration. Days
are offsets from the last day of history, which is day 0.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.operators.lookups import deduplicate_trades
from recordflow.sources.workspace import materialize

# Half-life of the exponential decay applied to the weights of older days.
_HALF_LIFE_DAYS = 120
# A currency's seasonality is shrunk toward that of all currencies, with a prior weight of this many trades.
_SEASONALITY_PRIOR_TRADES = 2000
# The trend is damped unless the history spans well over this many days.
_TREND_DAYS = 21


def forecast_volume(feed: DataFrame, last_day: date, horizon_days: int) -> DataFrame:
    """Forecast daily trade counts after ``last_day`` for each currency traded on or before that day.

    ``actual_count`` is the feed's trade count on each forecast day; trades after ``last_day`` are not used for fitting.
    """
    day = F.col("day")
    daily_counts = materialize(_daily_counts(feed, last_day, horizon_days))
    history = daily_counts.filter(day <= 0).withColumn(
        "weight", 2 ** (day / _HALF_LIFE_DAYS)
    )
    seasonality = _weekday_seasonality(history)
    trend = _fit_trend(history.join(seasonality, ["currency", "weekday"]))

    forecast_days = (
        daily_counts.filter(day > 0)
        .join(trend, "currency")
        .join(seasonality, ["currency", "weekday"], "left")
    )
    forecast = F.coalesce("factor", F.lit(1)) * (
        F.col("level") + F.col("slope") * (day - F.col("centre"))
    )
    return forecast_days.select(
        "currency",
        F.date_add(F.lit(last_day), day).alias("trade_date"),
        F.col("trades").alias("actual_count"),
        F.greatest(forecast, F.lit(0.0)).alias("forecast_count"),
    )


def _daily_counts(feed: DataFrame, last_day: date, horizon_days: int) -> DataFrame:
    """Count daily ``trades`` per currency in the history, from the first trade to the horizon, filling gaps with 0."""
    day = F.col("day")
    dated = feed.withColumn("day", F.datediff(F.to_date("traded_at"), F.lit(last_day)))
    trades = deduplicate_trades(
        dated.filter(F.isnotnull("currency") & (day <= horizon_days)), "currency", day
    )
    counts = materialize(
        trades.groupBy("currency", day).agg(F.count("*").alias("trades"))
    )

    first_day = counts.agg(F.min(day)).first()[0] or 0
    currencies = counts.filter(day <= 0).select("currency").distinct()
    date_spine = currencies.withColumn(
        "day", F.explode(F.sequence(F.lit(first_day), F.lit(horizon_days)))
    )
    return (
        date_spine.join(counts, ["currency", "day"], "left")
        .fillna({"trades": 0})
        .withColumn("weekday", F.pmod(day, 7))
    )


def _weekday_seasonality(history: DataFrame) -> DataFrame:
    """Estimate each weekday's seasonal ``factor`` relative to the currency's daily average."""
    weighted_trades = F.sum(F.col("weight") * F.col("trades"))
    rates = history.groupBy("currency", "weekday").agg(
        weighted_trades.alias("trades"),
        (weighted_trades / F.sum("weight")).alias("rate"),
    )
    pooled_rates = rates.groupBy("weekday").agg(F.sum("rate").alias("shared_rate"))

    currency_window = Window.partitionBy("currency")
    currency_factor, pooled_factor = (
        F.try_divide(rate, F.avg(rate).over(currency_window))
        for rate in ("rate", "shared_rate")
    )
    sample_size = F.sum("trades").over(currency_window)
    currency_weight = sample_size / (sample_size + _SEASONALITY_PRIOR_TRADES)
    factor = currency_weight * currency_factor + (1 - currency_weight) * pooled_factor
    return rates.join(pooled_rates, "weekday").select(
        "currency", "weekday", factor.alias("factor")
    )


def _fit_trend(history: DataFrame) -> DataFrame:
    """Fit a weighted least-squares line to the deseasonalized counts, giving low-volume weekdays less weight."""
    day, trades, factor, weight = (
        F.col(name) for name in ("day", "trades", "factor", "weight")
    )

    def weighted_mean(value_times_factor: Column) -> Column:
        return F.try_divide(F.sum(weight * value_times_factor), F.sum(weight * factor))

    level = weighted_mean(trades)
    mean_day = weighted_mean(factor * day)
    covariance = weighted_mean(trades * day) - level * mean_day
    variance = weighted_mean(factor * day * day) - mean_day * mean_day
    slope = covariance / (variance + _TREND_DAYS**2)
    return history.groupBy("currency").agg(
        level.alias("level"), mean_day.alias("centre"), slope.alias("slope")
    )
