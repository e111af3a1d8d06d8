"""Helpers for building small, fully synthetic test corpora."""

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "ba de fi go hu ka le mi no pu ré sö ta wi zu".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "É é ß İ ǅ é   \x1c\x85 \x00 ﻿",
    "It's 12 o'clock, they'RE here;  we'll\n\n\tsee ''s 's",
    "日本語のテキスト 😀👩‍👩‍👧 ١٢٣ ½",
    "a<|endoftext|> b <|endoftext|><|startoftext|><|ENDOFTEXT|> <|endoftext",
    "x" * 5_000,
    "la " * 3_000,
]

# Output and intermediate column names used by the operators, plus names that need quoting.
CONFLICTING_COLUMNS = (
    """row key key_hash id label spans content part value kept component_id n_shingles
    removed kept_text toxicity matched_clauses toxic secrets ids decoded fingerprint contained
    piece start rank draw shard block score offset sequence_id host chances prior total joint
    language confidence text_evidence a.b""".split()
)


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_documents_df(spark, enumerate(texts))


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def assert_input_columns_preserved(rows: list, *overwritten_columns: str) -> None:
    assert rows and len(rows[0]) == len(rows[0].asDict())
    for row in rows:
        assert {name for name in CONFLICTING_COLUMNS if row[name] != "mine"} == set(
            overwritten_columns
        )


def collect_ordered(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several as tuples, ordered by `doc_id`."""
    rows = sorted(df.select("doc_id", *columns).collect(), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else row[1:] for row in rows]


def words(rng: Random, num_words: int, syllables: list[str] = SYLLABLES) -> list[str]:
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def prose(rng: Random, num_words: int, syllables: list[str] = SYLLABLES) -> str:
    return " ".join(words(rng, num_words, syllables))


def replace_random_words(rng: Random, text: str, num_words: int) -> str:
    """Return `text` with `num_words` randomly chosen words replaced."""
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), num_words):
        tokens[index] = prose(rng, 1) + "x"
    return " ".join(tokens)
