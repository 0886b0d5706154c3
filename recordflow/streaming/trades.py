"""Streaming jobs that enrich or score each trade once, however late the trade or its duplicates arrive."""

from collections.abc import Callable
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordflow.config import validate_choice
from recordflow.jobs.reference_store import ReferenceStore
from recordflow.models.fails import INPUT_COLUMNS, with_fail_probability
from recordflow.sources.tables import DatedTable
from recordflow.streaming.batches import start_foreach_batch


class TradeTable(DatedTable):
    """A table of unique trades, partitioned by ``period`` received. Duplicates are exact copies and share a partition.

    Partition by day for high-volume live feeds, or by month for sparse ones. A table's period must never change.
    """

    def __init__(self, spark: SparkSession, path: str, period: str = "day"):
        super().__init__(
            spark,
            path,
            key="trade_id",
            date=f"received_{validate_choice(period, ('day', 'month'), 'period')}",
        )
        self._period = period

    def add(
        self, transform: Callable[[DataFrame], DataFrame], trades: DataFrame, label: str
    ) -> None:
        """Drop duplicate and already stored trades, apply ``transform``, and append the result."""
        received_date = F.to_date("received_at")
        dated_df = trades.withColumn(
            self._date,
            received_date if self._period == "day" else F.trunc(received_date, "month"),
        )
        self.append(transform(self.unseen(dated_df).distinct()), label)


def start_enrichment(
    trades: DataFrame,
    store: ReferenceStore,
    output: TradeTable,
    checkpoint: str,
    catch_up: bool = False,
) -> StreamingQuery:
    """Start a query that appends every trade, resolved or not, with security data from the store's latest build."""
    return start_foreach_batch(
        trades, partial(output.add, store.enrich), checkpoint, catch_up
    )


def start_scoring(
    trades: DataFrame,
    model_path: str,
    output: TradeTable,
    checkpoint: str,
    catch_up: bool = False,
) -> StreamingQuery:
    """Start a query that appends every trade with its fail probability, predicted by the model at ``model_path``."""
    score = partial(with_fail_probability, model=PipelineModel.load(model_path))
    return start_foreach_batch(
        trades.select("trade_id", *INPUT_COLUMNS),
        partial(output.add, score),
        checkpoint,
        catch_up,
    )
