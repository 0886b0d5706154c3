"""Validate the trade feed and compute net clearing obligations."""

from pyspark.sql import DataFrame

from recordflow.operators.netting import compute_net_obligations, validate_trades
from recordflow.sources.workspace import materialize, scratch_scope, write_parquet


def clear_trades(
    feed: DataFrame, trading_lines: DataFrame, output_path: str
) -> DataFrame:
    """Write and return ``<output_path>/obligations``. Quarantine all excluded trades in ``<output_path>/set_aside``."""
    with scratch_scope(feed.sparkSession):
        validated_trades = materialize(validate_trades(feed, trading_lines))
        validated_trades.filter("reason IS NOT NULL").write.parquet(
            f"{output_path}/set_aside"
        )
        return write_parquet(
            compute_net_obligations(validated_trades), f"{output_path}/obligations"
        )
