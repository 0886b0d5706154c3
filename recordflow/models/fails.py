"""Predict settlement fails with logistic regression on the features available when a trade is received."""

import logging
from datetime import timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.operators.lookups import deduplicate_trades
from recordflow.sources.workspace import materialize, scratch_scope

logger = logging.getLogger(__name__)

# Trade columns used to build the model's features.
INPUT_COLUMNS = (
    "counterparty",
    "desk",
    "side",
    "quantity",
    "traded_at",
    "settle_date",
    "received_at",
)

# Feature hashing keeps the model size fixed regardless of the number of counterparties.
_NUM_HASH_BUCKETS = 1 << 16

# Inverse variance of the prior on each weight. Shrinks counterparties with little history toward the mean.
_PRIOR_PRECISION = 2.0

_LATE_ARRIVAL_THRESHOLD = timedelta(hours=1)


def train_fail_model(feed: DataFrame) -> PipelineModel:
    """Train the model on trades with a non-null ``settle_failed`` label."""
    spark = feed.sparkSession
    features = _build_features()
    label = F.col("settle_failed").cast("double").alias("label")
    labelled = deduplicate_trades(
        feed.filter("settle_failed IS NOT NULL"), *INPUT_COLUMNS, label
    )
    # Add one all-null example per class to avoid probabilities of 0 or 1 when the history is empty or has one class.
    prior = spark.range(2, numPartitions=1).select(
        F.col("id").cast("double").alias("label")
    )
    trades = labelled.unionByName(prior, allowMissingColumns=True).withColumns(features)
    with scratch_scope(spark):
        examples = materialize(trades.groupBy(*features, "label").count())
        trade_count = examples.agg(F.sum("count")).first()[0]
        logger.info("Training the fail model on %d examples", trade_count)
        hasher = FeatureHasher(
            inputCols=list(features),
            outputCol="features",
            numFeatures=_NUM_HASH_BUCKETS,
        )
        penalty = _PRIOR_PRECISION / trade_count
        regression = LogisticRegression(
            weightCol="count", regParam=penalty, standardization=False, tol=1e-3
        )
        return Pipeline(stages=[hasher, regression]).fit(examples)


def with_fail_probability(trades: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``fail_probability``, which depends only on the model and the trade's own ``INPUT_COLUMNS``."""
    scored = model.transform(trades.withColumns(_build_features()))
    return scored.select(
        *trades.columns,
        vector_to_array(F.col("probability"))[1].alias("fail_probability")
    )


def _build_features() -> dict[str, Column]:
    """Build the feature columns. Strings and booleans are categorical; null or unseen values don't affect the score.

    All features have low cardinality, so training can use counts per feature combination instead of individual trades.
    """
    log_size = F.log1p(F.abs(F.col("quantity").cast("double")))
    return {
        "_counterparty": F.col("counterparty"),
        "_desk": F.col("desk"),
        "_side": F.col("side"),
        "_days_to_settle": F.datediff("settle_date", F.to_date("traded_at")).cast(
            "string"
        ),
        "_late": F.col("received_at") - F.col("traded_at")
        >= F.lit(_LATE_ARRIVAL_THRESHOLD),
        "_size": F.coalesce(F.rint(2 * log_size) / 2, F.lit(0.0)),
        "_size_unknown": F.isnull("quantity"),
    }
