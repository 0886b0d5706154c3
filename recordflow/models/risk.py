"""Estimate the settlement risk of open trades per counterparty.

A failed trade must be replaced in the market some days later, which causes a loss only if the price has moved
adversely. The expected loss is therefore the fail probability times the expected adverse move. Price moves are modeled
with a logistic distribution, which has heavier tails than the normal distribution and gives both the expected and the
stress loss in closed form.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.functions.columns import switch
from recordflow.models.fails import (
    INPUT_COLUMNS,
    train_fail_model,
    with_fail_probability,
)
from recordflow.operators.lookups import (
    TRADE_JOIN_KEY,
    deduplicate_trades,
    with_security,
)
from recordflow.operators.trade_reports import is_overdue, get_last_trading_day
from recordflow.sources.workspace import materialize

# The mark price is the median of this many most recent daily prices, which makes it robust to a single outlier.
_MARK_DAYS = 5
# A security's volatility is shrunk toward the market's, with a prior weight of this many daily moves.
_PRIOR_MOVES = 10
_FALLBACK_VOLATILITY = 0.02
_MEDIAN_MOVE_PER_DEVIATION = 0.6745
# A booked price that differs from the mark by more than this factor is treated as a booking error, not a price move.
_PLAUSIBLE_FACTOR = 2
_MEDIAN_ACCURACY = 200

# The sign of the price move that increases a trade's replacement cost.
_ADVERSE_DIRECTION = {"BUY": 1, "SELL": -1}


def settlement_risk(
    feed: DataFrame,
    lines: DataFrame,
    replace_days: int = 5,
    stress: float = 0.99,
    as_of: date | None = None,
) -> DataFrame:
    """Aggregate the trades open on ``as_of`` (default: the feed's last day) by counterparty and currency.

    A trade with no settlement outcome is open unless it was due before that day, in which case it contributes only to
    ``overdue_trades``. ``expected_loss`` weights each open trade by its fail probability. ``stress_loss`` is the loss
    if all open trades fail and every price moves adversely to its ``stress`` quantile. Amounts are in the trade
    currency. Open trades with no quantity or no available price are counted as ``unvalued_trades``.
    """
    lines = materialize(lines.select("entity_id", "alt_a", "alt_b"))
    price_stats = materialize(_compute_price_statistics(feed, lines))
    overdue = is_overdue(as_of or get_last_trading_day(feed))
    group_cols = ["counterparty", "currency"]
    pending = feed.filter(F.isnull("settle_failed") & ~overdue)
    unsettled = deduplicate_trades(
        pending, *INPUT_COLUMNS, *TRADE_JOIN_KEY, "currency", "price"
    )
    open_trades = with_fail_probability(
        with_security(unsettled, lines), train_fail_model(feed)
    )
    valued_trades = open_trades.join(
        price_stats, ["security", "currency"], "left"
    ).withColumns(
        {
            "exposure": F.abs(
                F.col("quantity").cast("double") * F.coalesce("mark", "price")
            ),
            "moved": _adverse_move_since_trade(),
            "scale": _daily_volatility(price_stats)
            * math.sqrt(3 * replace_days)
            / math.pi,
        }
    )

    exposure = F.col("exposure")
    adverse_move = F.col("moved")
    scale = F.col("scale")
    zero = F.lit(0)
    expected_move = F.greatest(adverse_move, zero) + scale * F.log1p(
        F.exp(-F.abs(adverse_move) / scale)
    )
    stressed_move = F.greatest(
        adverse_move + scale * math.log(stress / (1 - stress)), zero
    )
    overdue_trades = deduplicate_trades(feed.filter(overdue), *group_cols).withColumn(
        "overdue", F.lit(True)
    )
    outstanding_trades = valued_trades.unionByName(
        overdue_trades, allowMissingColumns=True
    )
    totals = outstanding_trades.groupBy(group_cols).agg(
        F.count_if(F.isnull("overdue")).alias("open_trades"),
        F.count("overdue").alias("overdue_trades"),
        F.count_if(F.isnull("overdue") & exposure.isNull()).alias("unvalued_trades"),
        F.sum("fail_probability").alias("expected_fails"),
        F.sum(exposure).alias("exposure"),
        F.sum(F.col("fail_probability") * exposure * expected_move).alias(
            "expected_loss"
        ),
        F.sum(exposure * stressed_move).alias("stress_loss"),
    )
    return totals.fillna(
        0, ["expected_fails", "exposure", "expected_loss", "stress_loss"]
    )


def _compute_price_statistics(feed: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute the ``mark``, observed daily ``volatility`` and its sample size (``moves``) per security and currency."""
    priced = feed.filter("price > 0 AND traded_at IS NOT NULL")
    trades = deduplicate_trades(
        priced,
        *TRADE_JOIN_KEY,
        "currency",
        F.to_date("traded_at").alias("day"),
        "price"
    )
    daily_prices = (
        with_security(trades, lines)
        .filter("security IS NOT NULL")
        .groupBy("security", "currency", "day")
        .agg(
            F.percentile_approx(
                F.col("price").cast("double"), 0.5, _MEDIAN_ACCURACY
            ).alias("price")
        )
    )
    # Each window partition has at most one row per calendar day, regardless of the security's trade volume.
    latest_first = Window.partitionBy("security", "currency").orderBy(F.desc("day"))
    abs_log_return = F.abs(F.ln(F.col("price") / F.lead("price").over(latest_first)))
    days_between = F.datediff("day", F.lead("day").over(latest_first))
    moves = daily_prices.withColumns(
        {
            "move": abs_log_return / F.sqrt(days_between),
            "age": F.row_number().over(latest_first),
        }
    )
    return moves.groupBy("security", "currency").agg(
        F.median(F.when(F.col("age") <= _MARK_DAYS, F.col("price"))).alias("mark"),
        (F.median("move") / _MEDIAN_MOVE_PER_DEVIATION).alias("volatility"),
        F.count("move").alias("moves"),
    )


def _daily_volatility(price_stats: DataFrame) -> Column:
    """Shrink a security's volatility toward the market's, falling back to the market's if it has no price history."""
    market_volatility = (
        price_stats.agg(F.percentile_approx("volatility", 0.5)).first()[0]
        or _FALLBACK_VOLATILITY
    )
    move_count = F.col("moves")
    return F.coalesce(
        (move_count * F.col("volatility") + _PRIOR_MOVES * market_volatility)
        / (move_count + _PRIOR_MOVES),
        F.lit(market_volatility),
    )


def _adverse_move_since_trade() -> Column:
    """Return the adverse price move since the trade was executed, as a fraction of the mark."""
    price, mark = F.col("price"), F.col("mark")
    is_plausible = price.between(mark / _PLAUSIBLE_FACTOR, mark * _PLAUSIBLE_FACTOR)
    return F.coalesce(
        F.when(
            is_plausible, switch(F.col("side"), _ADVERSE_DIRECTION) * (1 - price / mark)
        ),
        F.lit(0),
    )
