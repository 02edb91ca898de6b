"""Small synthetic test corpora, including deliberate edge cases."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Syllables for three synthetic languages. The first two share "ma".
SYLLABLES = {
    "aa": "ma ka ti ro ne su lo pi da".split(),
    "bb": "ma zu wex gry bö fjy quä hu".split(),
    "cc": "ша ли во да ку ме ны".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two words",
    "ÉCOLE École école   no break  em 　 wide\x85 next \x1c unit",
    "a b c a b c a b c\n\na b c\n \na b c\r\na b c",
    "😀 測試 \x00 nul <|endoftext|> it's  \n <|endoftext|>\n\n\nend  ",
    "#*$%&|<> " * 30,
    "x" * 70_000,
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    """Generate random words in the given language, with random punctuation and line breaks."""
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def create_partitioned_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame with three partitions from the given rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema)
    ).repartition(3)


def documents(spark: SparkSession, rows) -> DataFrame:
    return create_partitioned_df(spark, "doc_id bigint, text string", rows)


def labels(spark: SparkSession, rows) -> DataFrame:
    return create_partitioned_df(spark, "doc_id bigint, label int", rows)


def with_edge_case_rows(texts: list[str]) -> list[tuple]:
    """The texts by number from 0, then the odd ones and a very long one, a repeated row, and a row without an id."""
    rows = list(
        enumerate([*texts, *EDGE_CASE_TEXTS, generate_text(random.Random(0), 30_000)])
    )
    return [*rows, rows[0], (None, "a row without an id")]


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add dummy columns whose names collide with those an operator uses."""
    return df.withColumns({name: F.lit("clash") for name in column_names.split()})
