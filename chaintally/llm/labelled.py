"""Size-limited training samples for classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_labelled_texts(
    docs_df: DataFrame, labels_df: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` labelled ids by hash and return their documents' `doc_id`, `label` and `text`.

    `labels_df` has `doc_id` and a `label` of 0 or 1. Other label values, null ids and ids with conflicting labels
    are ignored. Documents are deduplicated by id, keeping the lexicographically smallest text. Null text is
    returned as an empty string.
    """
    valid_labels_df = (
        labels_df.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.expr("int(min(label)) AS label"), F.expr("max(label) AS highest"))
        .filter("label = highest")
    )
    sample_df = (
        valid_labels_df.select("doc_id", "label")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    matched_df = docs_df.select("doc_id", "text").join(F.broadcast(sample_df), "doc_id")
    return matched_df.groupBy("doc_id", "label").agg(
        F.expr("coalesce(min(text), '') AS text")
    )
