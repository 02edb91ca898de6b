"""Queries that run the corpus operators with production settings. Each takes a SparkSession and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chaintally.llm.language_id import fit_languages, predict_languages
from chaintally.llm.licenses import scan_licenses
from chaintally.llm.lm_scoring import score_documents
from chaintally.llm.mixing import (
    mix_sources,
    assign_round_robin_weights,
    count_document_words,
)
from chaintally.llm.neighbours import nearest_neighbours
from chaintally.llm.packing import tokenize_and_split, pack_sequences
from chaintally.llm.quality_classifier import fit_quality_model, score_quality
from chaintally.llm.quality_rules import apply_quality_rules, learn_quality_rules
from chaintally.llm.simhash import find_near_duplicates
from chaintally.llm.toxicity import fit_toxicity, score_toxicity
from chaintally.llm.web import extract_page_documents, normalize_source_documents
from chaintally.operators.relational import stack

SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.7


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    return read_corpus(spark, data_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def build_standard_mix(docs: DataFrame) -> DataFrame:
    """Mix sources with round-robin weights 5, 2 and 1, targeting 150% of all words and at most 2 copies per document."""
    return mix_sources(
        count_document_words(docs),
        assign_round_robin_weights(docs, SOURCE_WEIGHTS),
        volume=1.5,
        max_repeats=2,
    )


def _is_held_out(num_folds: int) -> Column:
    return F.expr(f"crc32(binary(string(doc_id))) % {num_folds} = 1")


def _read_documents_and_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    documents = read_corpus(spark, data_dir, "documents")
    pages = read_corpus(spark, data_dir, "pages")
    return stack(normalize_source_documents(documents), extract_page_documents(pages))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of each document and page from its text and source site."""
    model = fit_quality_model(
        read_corpus(spark, data_dir, "documents"),
        read_labels(spark, data_dir, "quality"),
    )
    return score_quality(
        _read_documents_and_pages(spark, data_dir), model, ids=("doc_id", "page_id")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    mixed = build_standard_mix(read_corpus(spark, data_dir, "documents"))
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under language models trained on four fifths of the corpus."""
    return score_documents(
        read_corpus(spark, data_dir, "documents").withColumn(
            "held_out", _is_held_out(5)
        )
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document and page."""
    model = fit_languages(read_corpus(spark, data_dir, "documents"))
    return predict_languages(
        _read_documents_and_pages(spark, data_dir), model, ids=("doc_id", "page_id")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the base checks and the rules learned from the quality labels."""
    docs = read_corpus(spark, data_dir, "documents")
    results = apply_quality_rules(
        docs, learn_quality_rules(docs, read_labels(spark, data_dir, "quality"))
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return results.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate component."""
    components = find_near_duplicates(
        read_corpus(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return components.withColumn(
        "fingerprint", F.expr("lpad(lower(hex(fingerprint)), 16, '0')")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on two thirds of the labels."""
    docs = read_corpus(spark, data_dir, "documents")
    model = fit_toxicity(
        docs, read_labels(spark, data_dir, "toxic").filter(~_is_held_out(3))
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", _is_held_out(3).alias("held_out"), "score", predicted
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token training sequences and return each piece's position."""
    pieces = tokenize_and_split(read_corpus(spark, data_dir, "documents"))
    return pack_sequences(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per license notice or text in each document, or one row of nulls if it has no matches."""
    return scan_licenses(read_corpus(spark, data_dir, "documents")).select(
        "doc_id", F.inline_outer("matches")
    )


QUERIES = (
    embedding_neighbours,
    quality_scores,
    source_mix,
    language_model_scores,
    languages,
    quality_verdicts,
    simhash_components,
    toxicity_scores,
    packed_pieces,
    license_matches,
)
