"""Convert amounts to the reporting currency using daily exchange rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.config import ConfigError
from recordflow.operators.keyed import join_lookup


def forward_fill_rates(quotes_df: DataFrame, max_age_days: int) -> DataFrame:
    """Return a ``rate`` per ``currency`` and ``day``, forward-filling the latest quote for up to ``max_age_days``.

    Non-positive quotes are ignored, and the highest is used when a day has several. Each quote is exploded to one row
    per day it covers, so a rate lookup needs only an equi-join.
    """
    if max_age_days < 0:
        raise ConfigError("The setting 'max_age_days' must not be negative")
    valid_df = (
        quotes_df.filter("rate > 0")
        .groupBy("currency", "rate_date")
        .agg(F.max("rate").alias("rate"))
        .dropna()
    )
    next_rate_date = F.lead("rate_date").over(
        Window.partitionBy("currency").orderBy("rate_date")
    )
    intervals_df = valid_df.withColumn(
        "last_day",
        F.least(F.date_sub(next_rate_date, 1), F.date_add("rate_date", max_age_days)),
    )
    return intervals_df.select(
        "currency", F.explode(F.sequence("rate_date", "last_day")).alias("day"), "rate"
    )


def compute_funding_requirements(
    obligations_df: DataFrame, quotes_df: DataFrame, max_age_days: int = 7
) -> DataFrame:
    """Compute the cash ``to_pay`` and ``to_receive`` per counterparty and settlement date, in the reporting currency.

    Obligations are netted only within a currency, since each currency settles separately. A currency with no rate for
    the date is excluded from the totals and counted in ``unconverted_currencies``.
    """
    payments_df = obligations_df.groupBy("counterparty", "currency", "settle_date").agg(
        F.sum("net_cash").alias("cash")
    )
    rates_df = forward_fill_rates(quotes_df, max_age_days).withColumnRenamed(
        "day", "settle_date"
    )
    # At this precision, cash * rate fits in a decimal without rounding.
    converted_cash = F.col("cash").cast("decimal(25, 4)") * F.col("rate")
    zero = F.lit(0)
    return (
        join_lookup(payments_df, rates_df, ["currency", "settle_date"])
        .groupBy("counterparty", "settle_date")
        .agg(
            F.count("*").alias("currencies"),
            F.count_if(F.isnull("rate")).alias("unconverted_currencies"),
            F.sum(F.greatest(-converted_cash, zero))
            .cast("decimal(38, 4)")
            .alias("to_pay"),
            F.sum(F.greatest(converted_cash, zero))
            .cast("decimal(38, 4)")
            .alias("to_receive"),
        )
    )
