"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the data directory. All stages except
the last preserve the input columns. Null and empty texts pass through every stage and are packed
as a single end token. Rows with a null id are processed normally but never treated as
near-duplicates, and identical rows are deduplicated. Empty input produces empty output.

The stages set an Arrow batch size limit if the session has none; `run` removes it afterwards.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.llm.near_duplicates import drop_near_duplicates
from tenderlens.llm.packing import packing_index
from tenderlens.llm.repeated_spans import remove_repeats
from tenderlens.llm.rows import nest_row, unnest_row
from tenderlens.llm.secret_scan import redact_secrets
from tenderlens.llm.tables import WORD_TOKENIZER, read_corpus_table, read_tokenizer
from tenderlens.llm.toxicity import drop_toxic, is_held_out, learn_lexicon
from tenderlens.llm.udfs import set_batch_size_limit, batch_size_limit
from tenderlens.llm.words import CODER_SLICE_BYTES
from tenderlens.storage.workspace import materialize, stored_result


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon trained on the labelled documents in `sf_dir`."""
    set_batch_size_limit(spark, CODER_SLICE_BYTES)
    examples, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(docs, learn_lexicon(examples, labels.filter(~is_held_out())))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (0.8 similarity on 5-word shingles)."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove all duplicated 200-byte spans. Documents that become empty are retained."""
    deduplicated = remove_repeats(nest_row(docs, "doc_id", "text"))
    return _update_char_counts(unnest_row(deduplicated, {"text": F.col("kept_text")}))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets and their associated credential parts with a redaction marker."""
    set_batch_size_limit(spark, CODER_SLICE_BYTES)
    return _update_char_counts(redact_secrets(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of up to 2048 tokens a position in a training sequence."""
    return packing_index(docs, read_tokenizer(WORD_TOKENIZER))


STAGES = [
    ("toxicity", filter_toxicity),
    ("near_duplicates", keep_one_copy),
    ("repeated_passages", cut_repeats),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output."""

    @stored_result
    def apply_stages(docs: DataFrame) -> DataFrame:
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
        return docs

    with batch_size_limit(spark, CODER_SLICE_BYTES):
        return apply_stages(read_corpus_table(spark, sf_dir, "documents"))


def _update_char_counts(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )
