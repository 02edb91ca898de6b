"""Predict a transaction's confirmation delay from its mempool announcement.

Log delay decreases roughly linearly with log fee rate, so the model regresses it on log fee rate, transaction
size, and input and output counts. Transactions first observed after their block have a delay of 0. Huber loss
allows training on these outliers without letting them dominate the fit.
"""

import math
import sys

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.functions.money import fee_per_byte
from chaintally.models.training import data_split, save_model, training_set
from chaintally.operators import mempool
from chaintally.operators.ledger import Ledger
from chaintally.operators.relational import scalar
from chaintally.session import run_in_parallel
from chaintally.sources.scratch import Scratch
from chaintally.sources.store import Store

MODEL_NAME = "delay"

# Imputed for unknown fee rates, in units per byte. Given such examples, the model adjusts for it via `rate_unknown`.
_DEFAULT_FEE_RATE = 10
_FEATURES = {
    "log_rate": f"ln(1 + IF(fee_rate >= 0, fee_rate, {_DEFAULT_FEE_RATE}))",
    "rate_unknown": "IF(fee_rate >= 0, 0D, 1D)",
    "log_size": "ln(1D + greatest(tx_size, 0))",
    "log_inputs": "ln(1 + size(inputs))",
    "log_outputs": "ln(1 + size(outputs))",
}
# Upper bound on log-scale predictions, so that exponentiating them doesn't overflow.
_LOG_FLOAT_MAX = math.floor(math.log(sys.float_info.max))


def build_examples(observations: DataFrame, ledger: Ledger) -> DataFrame:
    """Return the features, `delay_seconds` and `data_split` of each observed transaction."""
    delays = mempool.confirmation_delays(observations, ledger).withColumn(
        "fee_rate", fee_per_byte("fee", "tx_size")
    )
    return delays.selectExpr(
        "txid",
        "delay_seconds",
        data_split(
            "hex(txid)", has_label="delay_seconds IS NOT NULL", otherwise="pending"
        ),
        "ln(1 + delay_seconds) AS label",
        *(f"{feature} AS {name}" for name, feature in _FEATURES.items()),
    )


def fit(train: DataFrame) -> PipelineModel:
    """Fit a Huber regression, with a small L2 penalty to handle constant features."""
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    return Pipeline(
        stages=[assembler, LinearRegression(loss="huber", regParam=0.001, maxIter=40)]
    ).fit(train)


def predict_delays(store: Store, observations: DataFrame, ledger: Ledger) -> None:
    """Publish the model, `predicted_delays`, and the held-out model and baseline errors in `delay_error`."""
    with Scratch(store.spark) as scratch, store.change() as changeset:
        examples = scratch.keep(build_examples(observations, ledger))
        train = training_set(examples.filter("data_split = 'train'"), "txid")
        model = None if train is None else fit(train)
        scored = (
            model.transform(examples)
            if model
            else examples.selectExpr("*", "0D AS prediction")
        )
        seconds_expr = f"expm1(least(greatest(prediction, 0D), {_LOG_FLOAT_MAX}D)) AS predicted_seconds"

        def publish() -> None:
            saved_predictions = changeset.replace(
                "predicted_delays",
                scored.selectExpr("txid", "delay_seconds", "data_split", seconds_expr),
            )
            changeset.replace("delay_error", compute_held_out_error(saved_predictions))

        run_in_parallel(
            store.spark, publish, lambda: save_model(changeset, MODEL_NAME, model)
        )


def compute_held_out_error(predictions: DataFrame) -> DataFrame:
    """Compute the mean absolute error in ln(1 + seconds) for the model and for a training-median baseline."""
    median = scalar(
        predictions.filter("data_split = 'train'"),
        "percentile_approx(delay_seconds, 0.5)",
    )
    held_out = predictions.filter("data_split = 'test'").withColumn(
        "median_seconds", median
    )
    return held_out.agg(
        F.expr("count(*) AS transactions"),
        F.expr(
            "avg(abs(ln(1 + predicted_seconds) - ln(1 + delay_seconds))) AS model_error"
        ),
        F.expr(
            "avg(abs(ln(1 + median_seconds) - ln(1 + delay_seconds))) AS baseline_error"
        ),
    )
