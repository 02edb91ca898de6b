"""Test that the models beat their baselines on held-out data, without leaking that data into training."""

import hashlib
import math
from collections import Counter
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from chaintally.models import change, delays, owners, segments
from chaintally.queries.support import read_ledger, create_store
from chaintally.sources.tables import read_table
from tests.brute_force.tables import Tables, group_by
from tests.support import assert_same_rows


def test_owner_model_beats_majority_baseline_without_label_leakage(spark, sample_dir):
    ledger = read_ledger(spark, sample_dir)
    labels_df = read_table(spark, sample_dir, "address_labels")
    store = create_store(spark)
    relabelled_store = create_store(spark)
    owners.classify_addresses(store, ledger, labels_df)
    splits = group_by(
        store.read("address_categories").collect(), lambda row: row.data_split
    )
    [(majority_class, _)] = Counter(
        row.known_category for row in splits["train"]
    ).most_common(1)
    accuracy = mean(
        row.predicted_category == row.known_category for row in splits["test"]
    )
    assert (
        accuracy
        >= mean(row.known_category == majority_class for row in splits["test"]) + 0.2
    )
    reported = (
        store.read("category_accuracy")
        .selectExpr("sum(accuracy * addresses) / sum(addresses)")
        .first()[0]
    )
    assert reported == pytest.approx(accuracy)

    perturbed_category = F.expr(
        "IF(sha2(address, 256) < '4', reverse(category), category)"
    )
    owners.classify_addresses(
        relabelled_store, ledger, labels_df.withColumn("category", perturbed_category)
    )
    assert_same_rows(
        *(
            run.read("address_categories").drop("known_category")
            for run in (relabelled_store, store)
        )
    )


def test_segments_explain_most_of_the_variance(spark, sample_dir):
    store = create_store(spark)
    segments.segment_addresses(store, read_ledger(spark, sample_dir))
    rows = store.read("address_segments").collect()
    receipts = group_by(
        [leg for leg in Tables(sample_dir).all_legs if leg.is_receipt],
        lambda leg: leg.address,
    )
    expected = [
        (
            address,
            len(legs),
            sum(leg.received for leg in legs),
            sum(leg.received for leg in legs if leg.is_unspent),
        )
        for address, legs in receipts.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)

    log_features = np.log1p(np.array([row[1:4] for row in rows], dtype=float))
    scaled = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    labels = np.array([row.segment for row in rows])
    inertia = sum(
        scaled[labels == label].var(axis=0).sum() * size
        for label, size in Counter(labels).items()
    )
    assert inertia <= 0.25 * (scaled**2).sum()
    assert {
        row.segment: row.addresses for row in store.read("segment_centres").collect()
    } == Counter(labels)


def test_delay_model_trains_on_zero_delays_and_does_not_cap_predictions(
    spark, sample_dir
):
    sightings_df = read_table(spark, sample_dir, "mempool_sightings")
    ledger = read_ledger(spark, sample_dir)
    # Synthetic scenarios: all transactions are seen 100 years early, or 75% are seen 100 years late.
    year_offsets = {"early": "-100", "late": "IF(pmod(hash(txid), 4) = 0, 0, 100)"}
    medians = {}
    for scenario, years in year_offsets.items():
        store = create_store(spark)
        shifted_df = sightings_df.withColumn(
            "seen_at", F.expr(f"seen_at + make_ym_interval({years})")
        )
        delays.predict_delays(store, shifted_df, ledger)
        medians[scenario] = median(
            row.predicted_seconds for row in store.read("predicted_delays").collect()
        )
    assert medians["late"] < 60 and medians["early"] > 50 * 365 * 86_400


def test_change_model_beats_random_baseline_on_test_split(spark, sample_dir):
    store = create_store(spark)
    change.detect_change(store, read_ledger(spark, sample_dir))
    tables = Tables(sample_dir)
    rows = store.read("change_outputs").collect()
    spending_txids = {row.txid for inputs in tables.claims.values() for row in inputs}
    expected = [key for key in tables.outputs if key[0] in spending_txids]
    assert_same_rows([(row.txid.hex(), row.vout) for row in rows], expected)

    hits, random_hit_rates = [], []
    for txid, outputs in group_by(
        (row for row in rows if row.data_split == "test"), lambda row: row.txid.hex()
    ).items():
        senders = {
            address for output in tables.spent_by[txid] for address in output.addresses
        }
        hits.append(
            not senders.isdisjoint(
                max(
                    outputs, key=lambda row: (row.change_probability, row.vout)
                ).addresses
            )
        )
        random_hit_rates.append(1 / len(outputs))
    assert len(hits) >= 20 and mean(hits) >= mean(random_hit_rates) + 0.2
    assert store.read("change_accuracy").first().model_accuracy == pytest.approx(
        mean(hits)
    )
    predicted_change_df = store.read("change_outputs").filter(
        "basis = 'model' AND is_change"
    )
    assert (
        0
        < predicted_change_df.count()
        == predicted_change_df.select("txid").distinct().count()
    )
