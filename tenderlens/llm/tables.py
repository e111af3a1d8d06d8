"""Read the inputs: Parquet tables (`<name>.parquet` in one data directory) and tokenizer files."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tenderlens.sources.tables import needs_repartition, table_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning it if it is small and has too few files to use all cores."""
    table = table_folder(spark, data_dir, name)
    df = spark.read.parquet(table.path)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, df.columns[0]) if needs_repartition(table) else df
    )


def read_tokenizer(path: str) -> str:
    """Read a tokenizer's JSON. Relative paths are resolved against `TOKENIZER_DIR`."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(encoding="utf-8")
