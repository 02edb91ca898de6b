"""End-to-end tests of the corpus queries and pipeline on tables with injected data quality issues."""

import random
import zlib

import pytest
from chaintally.llm import queries
from chaintally.llm.__main__ import main
from tests.llm.corpus import generate_text, create_partitioned_df
from tests.support import assert_same_rows

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}
CLEAN = range(150)
JUNK = range(150, 180)
COPIES = range(180, 190)
NO_LANGUAGE = range(190, 193)
MAX_TEXT_LENGTH = 20_000


def write_input_tables(spark, data_dir, **rows_by_table):
    for name, schema in SCHEMAS.items():
        create_partitioned_df(spark, schema, rows_by_table.get(name, [])).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    rng = random.Random(1)
    languages = [("aa", "bb")[doc_id % 2] for doc_id in range(193)]
    texts = [
        generate_text(
            rng, rng.randint(60, 400) if doc_id else MAX_TEXT_LENGTH, languages[doc_id]
        )
        for doc_id in range(180)
    ]
    texts[150:] = [text.replace(" ", " $$$ ") for text in texts[150:]]
    texts += [text.replace(" ", "  ") for text in texts[:10]] + [None, "", "1234 " * 99]
    docs = [
        (doc_id, text, languages[doc_id], ("a", "b", None)[doc_id % 3], None)
        for doc_id, text in enumerate(texts)
    ]
    return write_input_tables(
        spark,
        tmp_path_factory.mktemp("corpus"),
        documents=[*docs, docs[20], (None, *docs[21][1:])],
        labels=[
            (doc_id, int(doc_id in CLEAN), int(doc_id % 7 == 0))
            for doc_id in range(90, 170)
        ],
        pages=[
            (1, "https://example.org/a/b", f"<html lang=aa><p>{texts[2]}"),
            (2, None, None),
        ],
        embeddings=[(vec_id, [rng.random(), 1.0]) for vec_id in range(201)],
    )


@pytest.mark.parametrize(
    ("query", "rows", "columns"),
    [
        (
            queries.embedding_neighbours,
            30,
            "query_id:bigint,rank:int,vec_id:bigint,score:double",
        ),
        (
            queries.quality_scores,
            197,
            "doc_id:bigint,page_id:bigint,host:string,path:string,text_score:double",
        ),
        (
            queries.source_mix,
            195,
            "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
        ),
        (
            queries.language_model_scores,
            195,
            "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint",
        ),
        (
            queries.languages,
            197,
            "doc_id:bigint,page_id:bigint,language:string,confidence:double",
        ),
        (
            queries.quality_verdicts,
            195,
            "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint",
        ),
        (
            queries.simhash_components,
            195,
            "doc_id:bigint,fingerprint:string,component_id:bigint",
        ),
        (
            queries.toxicity_scores,
            195,
            "doc_id:bigint,held_out:boolean,score:double,predicted:int",
        ),
        (
            queries.license_matches,
            195,
            "doc_id:bigint,license:string,kind:string,coverage:double",
        ),
    ],
)
def test_query_returns_expected_schema_and_row_count(
    spark, corpus_dir, query, rows, columns
):
    result_df = query(spark, corpus_dir)
    assert (
        result_df.schema.simpleString().startswith(f"struct<{columns}")
        and len(result_df.collect()) == rows
    )


def test_cli_packs_null_text_as_single_end_token(spark, corpus_dir, tmp_path):
    main(["packed_pieces", "--data", corpus_dir, "--target", f"{tmp_path}/out"])
    piece_df = (
        spark.read.parquet(f"{tmp_path}/out")
        .filter(f"doc_id = {NO_LANGUAGE[0]}")
        .drop("sequence_id", "offset")
    )
    assert_same_rows(piece_df, [(NO_LANGUAGE[0], 0, 0, 1, zlib.crc32(bytes(4)))])
