"""Jobs that apply each operator to a full table and report one row per input or result."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlens.llm import bpe, language_id
from tenderlens.llm.main_text import extract_main_text
from tenderlens.llm.near_duplicates import find_near_duplicates
from tenderlens.llm.packing import MAX_SEQUENCE_LENGTH, packing_index
from tenderlens.llm.repeated_spans import MIN_REPEAT_BYTES, remove_repeats
from tenderlens.llm.secret_scan import BASE_KINDS, find_secrets
from tenderlens.llm.tables import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    read_corpus_table,
    read_tokenizer,
)
from tenderlens.llm.toxicity import is_held_out, learn_lexicon, score_toxicity
from tenderlens.llm.vector_search import quantize, top_k


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Label each document with its near-duplicate group's minimum id, and flag that one as kept."""
    docs = find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), threshold
    )
    return docs.select("doc_id", "n_shingles", "component_id", "kept")


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer: str = BYTE_TOKENIZER
) -> DataFrame:
    """Encode and decode each document, and report its token count and digests of both results."""
    docs = bpe.round_trip(
        read_corpus_table(spark, data_dir, "documents"), read_tokenizer(tokenizer)
    )
    return docs.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = WORD_TOKENIZER,
    capacity: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Pack all documents into training sequences, and report the position of each piece."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return packing_index(docs, read_tokenizer(tokenizer), capacity)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the secrets in each document without exposing their values."""

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        locations = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(locations, ",")

    return find_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_secrets(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(format_spans(filter_secrets(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, every: int = 50, k: int = 5
) -> DataFrame:
    """Find the top `k` neighbours of each query by inner product, excluding self-matches.

    The queries are the embeddings whose id is a multiple of `every`.
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize(F.col("embedding")).alias("vector"))
    return top_k(vectors.filter(F.col("vec_id") % every == 0), vectors, k)


def repeated_passages(
    spark: SparkSession, data_dir: str, length: int = MIN_REPEAT_BYTES
) -> DataFrame:
    """Report each document's byte count in long repeated spans, and a digest of the remainder."""
    docs = remove_repeats(read_corpus_table(spark, data_dir, "documents"), length)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the language of each page's article, using a text model trained on the documents."""
    model = language_id.fit_language_model(
        read_corpus_table(spark, data_dir, "documents")
    )
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    declared = language_id.declared_language(F.col("html")).alias("declared")
    evidence = language_id.with_text_evidence(pages, model)
    projected = evidence.select("page_id", "url", declared, "text_evidence")
    return language_id.fuse_evidence(projected, model.languages).drop("text_evidence")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out 20% of the labels from training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = score_toxicity(docs, learn_lexicon(docs, labels.filter(~is_held_out())))
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
        "matched_clauses",
    )
