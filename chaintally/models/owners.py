"""Classify addresses by owner category with a random forest trained on the activity of labelled addresses."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.models.training import (
    SEED,
    data_split,
    log_scale,
    save_model,
    trailing_zeros,
    training_set,
)
from chaintally.operators.ledger import Ledger
from chaintally.operators.relational import skew_join, stack
from chaintally.session import run_in_parallel
from chaintally.sources.scratch import Scratch
from chaintally.sources.store import Store

MODEL_NAME = "owner"

# Aggregates over an address's incoming and outgoing legs, each joined with its transaction-level features.
_FEATURES = {
    "receipts": "count(paid)",
    "sendings": "count(held)",
    "mean_paid": "avg(paid)",
    "least_paid": "min(paid)",
    "most_paid": "max(paid)",
    "roundness": "avg(roundness)",
    "mean_position": "avg(position)",
    "mean_held": "avg(held)",
    "active_span": "max(block_height) - min(block_height)",
    "paying_inputs": "avg(IF(paid IS NULL, NULL, inputs))",
    "paying_outputs": "avg(IF(paid IS NULL, NULL, outputs))",
    "paying_total": "avg(IF(paid IS NULL, NULL, total))",
    "spending_inputs": "avg(IF(held IS NULL, NULL, inputs))",
    "spending_outputs": "avg(IF(held IS NULL, NULL, outputs))",
    "spending_total": "avg(IF(held IS NULL, NULL, total))",
}


def extract_address_features(ledger: Ledger) -> DataFrame:
    """Compute features for each listed address, filling missing values with -1."""
    legs = stack(
        ledger.listings.selectExpr(
            "address",
            "txid",
            "block_height",
            f"{log_scale('value')} AS paid",
            f"{trailing_zeros('value')} AS roundness",
            f"{log_scale('vout')} AS position",
        ),
        ledger.sendings.selectExpr(
            "address",
            "txid",
            "block_height",
            f"{log_scale('block_height - output_block_height')} AS held",
        ),
    )
    tx_features = ledger.transactions.selectExpr(
        "txid",
        f"{log_scale('inputs_count')} AS inputs",
        f"{log_scale('outputs_count')} AS outputs",
        f"{log_scale('outputs_total')} AS total",
    )
    features = [
        F.expr(f"coalesce(CAST({aggregate} AS double), -1) AS {name}")
        for name, aggregate in _FEATURES.items()
    ]
    return (
        skew_join(legs, tx_features, ["txid"], "left").groupBy("address").agg(*features)
    )


def build_examples(ledger: Ledger, labels: DataFrame) -> DataFrame:
    """Return address features with `data_split` and `known_category`, which is null unless all labels agree."""
    consensus_labels = labels.groupBy("address").agg(
        F.expr(
            "IF(min(category) = max(category), min(category), NULL) AS known_category"
        )
    )
    split_expr = data_split(
        "sha2(address, 256)", has_label="known_category IS NOT NULL"
    )
    return (
        extract_address_features(ledger)
        .join(consensus_labels, "address", "left")
        .selectExpr("*", split_expr)
    )


def fit(train: DataFrame) -> PipelineModel:
    # handleInvalid="keep" adds an extra class, so the forest can train even when all labels are the same.
    indexer = StringIndexer(
        inputCol="known_category",
        outputCol="label",
        stringOrderType="alphabetAsc",
        handleInvalid="keep",
    )
    indexer_model = indexer.fit(train)
    stages = [
        indexer_model,
        VectorAssembler(inputCols=list(_FEATURES), outputCol="features"),
        RandomForestClassifier(numTrees=40, maxDepth=8, seed=SEED),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_category",
            labels=indexer_model.labels,
        ),
    ]
    return Pipeline(stages=stages).fit(train)


def classify_addresses(store: Store, ledger: Ledger, labels: DataFrame) -> None:
    """Publish the model, `address_categories` for all addresses, and the held-out `category_accuracy`."""
    with Scratch(store.spark) as scratch, store.change() as changeset:
        examples = scratch.keep(build_examples(ledger, labels))
        train = training_set(examples.filter("data_split = 'train'"), "address")
        model = None if train is None else fit(train)
        null_predictions = examples.selectExpr(
            "*", "CAST(NULL AS string) AS predicted_category"
        )
        predictions = model.transform(examples) if model else null_predictions

        def publish() -> None:
            saved_predictions = changeset.replace(
                "address_categories",
                predictions.select(
                    "address", "known_category", "data_split", "predicted_category"
                ),
            )
            changeset.replace(
                "category_accuracy", compute_held_out_accuracy(saved_predictions)
            )

        run_in_parallel(
            store.spark, publish, lambda: save_model(changeset, MODEL_NAME, model)
        )


def compute_held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute the fraction of held-out addresses classified correctly for each known category."""
    by_category = predictions.filter("data_split = 'test'").groupBy("known_category")
    return by_category.agg(
        F.expr("count(*) AS addresses"),
        F.expr("avg(IF(predicted_category = known_category, 1, 0)) AS accuracy"),
    )
