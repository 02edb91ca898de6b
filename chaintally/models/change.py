"""Detect which output of a payment returns change to the sender.

Some senders reuse an input address for their change, which identifies the change output. Those payments
provide labels for a random forest trained only on amounts, position and address type. The forest then
classifies the outputs of payments whose change goes to a fresh address.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.functions.money import to_money
from chaintally.models.training import (
    SEED,
    data_split,
    log_scale,
    save_model,
    trailing_zeros,
    training_set,
)
from chaintally.operators import crediting, linking
from chaintally.operators.ledger import Ledger
from chaintally.operators.relational import flagged, skew_join, matching
from chaintally.session import run_in_parallel
from chaintally.sources.scratch import Scratch
from chaintally.sources.store import Store

MODEL_NAME = "change"

_FEATURES = {
    "log_value": log_scale("value"),
    "share": "value / greatest(paid_out, 1)",
    "is_largest": "value = largest",
    "is_smallest": "value = smallest",
    "roundness": trailing_zeros("value"),
    "less_round_than_others": f"most_zeros - ({trailing_zeros('value')})",
    "is_first": "vout = first_vout",
    "is_last": "vout = last_vout",
    "log_outputs": log_scale("outputs"),
    "log_inputs": log_scale("coalesce(inputs, 0)"),
    # Unnecessary input heuristic: if change were at least the smallest input, the wallet would have omitted that input.
    "below_every_input": "(value < smallest_input) IS TRUE",
    "has_senders_type": "exists(addresses, address -> left(address, 1) IN (lowest_type, highest_type)) IS TRUE",
    "listings": "size(addresses)",
}


def build_candidates(ledger: Ledger, scratch: Scratch) -> DataFrame:
    """Build features for each well-formed output of a payment (any txid with an input that references an output)."""
    payments = ledger.inputs.filter(linking.NAMES_AN_OUTPUT).select("txid")
    outputs, spends = scratch.keep_all(
        matching(ledger.outputs.select("txid", "vout", "value", "addresses"), payments),
        ledger.spends.select("txid", "addresses", "value"),
    )
    outputs_to_sender = matching(
        crediting.listings(outputs),
        crediting.listings(spends).select("txid", "address"),
    )
    flagged_outputs = flagged(
        outputs, outputs_to_sender.select("txid", "vout").distinct(), "returns"
    )
    output_stats = flagged_outputs.groupBy("txid").agg(
        F.expr("count(*) AS outputs"),
        F.expr("count_if(returns) AS returned"),
        F.expr("CAST(sum(CAST(value AS decimal(20,0))) AS double) AS paid_out"),
        F.expr("max(value) AS largest"),
        F.expr("min(value) AS smallest"),
        F.expr(f"max({trailing_zeros('value')}) AS most_zeros"),
        F.expr("min(vout) AS first_vout"),
        F.expr("max(vout) AS last_vout"),
    )
    # The first character of an address identifies its type.
    address_types = "transform(addresses, address -> left(address, 1))"
    input_stats = spends.groupBy("txid").agg(
        F.expr("count(*) AS inputs"),
        F.expr("min(value) AS smallest_input"),
        F.expr(f"min(array_min({address_types})) AS lowest_type"),
        F.expr(f"max(array_max({address_types})) AS highest_type"),
    )
    return skew_join(
        flagged_outputs, output_stats.join(input_stats, "txid", "left"), ["txid"]
    ).selectExpr(
        "txid",
        "vout",
        "addresses",
        "value",
        "outputs",
        "returned > 0 AS is_given_away",
        "CAST(returns AS double) AS label",
        data_split("hex(txid)", has_label="returned = 1 AND outputs > 1"),
        *(
            f"CAST({feature} AS double) AS {name}"
            for name, feature in _FEATURES.items()
        ),
    )


def fit(train: DataFrame) -> PipelineModel:
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    return Pipeline(
        stages=[assembler, RandomForestClassifier(numTrees=20, maxDepth=7, seed=SEED)]
    ).fit(train)


def detect_change(store: Store, ledger: Ledger) -> None:
    """Publish the model, its predictions in `change_outputs`, and its held-out accuracy in `change_accuracy`."""
    with Scratch(store.spark) as scratch, store.change() as changeset:
        outputs = scratch.keep(build_candidates(ledger, scratch))
        train = training_set(outputs.filter("data_split = 'train'"), "txid", "vout")
        model = None if train is None else fit(train)
        probability = (
            vector_to_array("probability")[1] if model else 1 / F.col("outputs")
        )
        # A payment's only output is not change unless it goes back to a sender's address.
        probability = F.when(F.col("outputs") > 1, probability).otherwise(
            F.col("label")
        )
        scored = (model.transform(outputs) if model else outputs).withColumn(
            "change_probability", probability
        )
        scored = scratch.keep(
            scored.select(*outputs.columns, "change_probability").drop(*_FEATURES)
        )
        top_outputs = scored.groupBy("txid").agg(
            F.expr("max_by(vout, struct(change_probability, vout)) AS pick")
        )
        predictions = skew_join(scored, top_outputs, ["txid"])
        change_outputs = predictions.select(
            "txid",
            "vout",
            "addresses",
            to_money("value").alias("value"),
            "change_probability",
            F.expr(
                "IF(is_given_away, label = 1, vout = pick AND change_probability > 0.5) AS is_change"
            ),
            F.expr("IF(is_given_away, 'address_reuse', 'model') AS basis"),
            "data_split",
        )
        accuracy = predictions.filter("data_split = 'test' AND label = 1").agg(
            F.expr("count(*) AS payments"),
            F.expr("avg(IF(vout = pick, 1, 0)) AS model_accuracy"),
            F.expr("avg(1 / outputs) AS chance_accuracy"),
        )
        run_in_parallel(
            store.spark,
            lambda: changeset.replace("change_outputs", change_outputs),
            lambda: changeset.replace("change_accuracy", accuracy),
            lambda: save_model(changeset, MODEL_NAME, model),
        )
