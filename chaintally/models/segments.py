"""Segment addresses by behaviour, using k-means on receipt count, total received and balance."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaintally.models.training import SEED, save_model, training_set
from chaintally.operators import addresses
from chaintally.operators.ledger import Ledger
from chaintally.session import run_in_parallel
from chaintally.sources.scratch import Scratch
from chaintally.sources.store import Store

MODEL_NAME = "segment"
NUM_SEGMENTS = 8

_FEATURE_COLUMNS = ("receipts", "received", "balance")


def fit(train: DataFrame, num_segments: int) -> PipelineModel:
    stages = [
        VectorAssembler(
            inputCols=[f"log_{name}" for name in _FEATURE_COLUMNS], outputCol="logs"
        ),
        StandardScaler(inputCol="logs", outputCol="features", withMean=True),
        KMeans(
            k=num_segments, predictionCol="segment", seed=SEED, maxIter=15, tol=0.01
        ),
    ]
    return Pipeline(stages=stages).fit(train)


def segment_addresses(
    store: Store, ledger: Ledger, num_segments: int = NUM_SEGMENTS
) -> None:
    """Publish the model, `address_segments`, and the size and centroid of each segment in `segment_centres`."""
    log_exprs = [
        f"ln(1 + CAST({name} AS double)) AS log_{name}" for name in _FEATURE_COLUMNS
    ]
    with Scratch(store.spark) as scratch, store.change() as changeset:
        features = scratch.keep(
            addresses.compute_holdings(ledger).selectExpr(
                "address", *_FEATURE_COLUMNS, *log_exprs
            )
        )
        train = training_set(features, "address")
        model = None if train is None else fit(train, num_segments)
        assignments = (
            model.transform(features)
            if model
            else features.selectExpr("*", "0 AS segment")
        )
        centroids = assignments.groupBy("segment").agg(
            F.expr("count(*) AS addresses"),
            *(
                F.expr(f"expm1(avg(log_{name})) AS {name}_at_centre")
                for name in _FEATURE_COLUMNS
            ),
        )
        run_in_parallel(
            store.spark,
            lambda: changeset.replace(
                "address_segments",
                assignments.select("address", *_FEATURE_COLUMNS, "segment"),
            ),
            lambda: changeset.replace("segment_centres", centroids),
            lambda: save_model(changeset, MODEL_NAME, model),
        )
