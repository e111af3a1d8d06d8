"""Threshold-scaled fingerprints: a text's shingle hashes below a fixed fraction of the hash range.

Unlike a fixed-size sketch, a fingerprint grows with the text and samples the same shingles from
every text. The union of fingerprints therefore equals the fingerprint of the combined shingle sets,
and containment can be estimated between inputs of very different sizes, such as a document and a
corpus.

Uses only built-in Spark functions. A fingerprint is a sorted array of distinct longs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.llm.rows import document_key, evaluate_once, join_results
from tenderlens.operators.joins import join_lookup

SAMPLE_FRACTION = 1 / 8
SHINGLE_WIDTH = 5

_HASH_BITS = 60


def fingerprint(
    text: Column, fraction: float = SAMPLE_FRACTION, width: int = SHINGLE_WIDTH
) -> Column:
    """Compute the fingerprint of the text's lowercased `width`-word shingles.

    A text with fewer than `width` words forms a single shingle. The result is empty if the text is
    null or has no words, and may be empty for a short text if none of its shingles is sampled.
    """
    hash_threshold = int(fraction * 2**_HASH_BITS)

    def sample_shingle_hashes(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - width + 1, F.lit(1)))
        hashes = F.transform(starts, lambda start: _hash(F.slice(words, start, width)))
        sample = F.sort_array(
            F.array_distinct(F.filter(hashes, lambda value: value < hash_threshold))
        )
        return F.when(F.size(words) > 0, sample).otherwise(F.array())

    return evaluate_once(
        F.array_remove(F.split(F.lower(text), r"\s"), ""), sample_shingle_hashes
    )


def with_fingerprint(
    docs: DataFrame, fraction: float = SAMPLE_FRACTION, width: int = SHINGLE_WIDTH
) -> DataFrame:
    """Add or replace `fingerprint`, computed only from each row's full `text`.

    Null or empty text gives an empty fingerprint. Preserves all rows, including duplicates, and
    requires no shuffle.
    """
    return docs.withColumn("fingerprint", fingerprint(F.col("text"), fraction, width))


def merge_fingerprints(left: Column, right: Column) -> Column:
    """Return the fingerprint of the union of both shingle sets."""
    return F.sort_array(F.array_union(left, right))


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of `query`'s shingles that occur in `reference`.

    An empty `query` scores 1 if `reference` is also empty, and 0 otherwise.
    """
    intersection_size = F.size(F.array_intersect(query, reference))
    return F.coalesce(
        F.try_divide(intersection_size, F.size(query)),
        (F.size(reference) == 0).cast("double"),
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity. Two empty fingerprints have a similarity of 1."""
    return containment(F.array_union(left, right), F.array_intersect(left, right))


def to_hex_string(hashes: Column) -> Column:
    """Format a fingerprint as comma-separated hexadecimal values."""
    return F.lower(F.array_join(F.transform(hashes, lambda value: F.hex(value)), ","))


def corpus_containment(
    docs: DataFrame,
    corpus: DataFrame,
    fraction: float = SAMPLE_FRACTION,
    width: int = SHINGLE_WIDTH,
) -> DataFrame:
    """Add or replace `contained`, the estimated fraction of each text that occurs in `corpus`.

    The merged corpus fingerprint is a DataFrame of hashes, so it scales to any corpus size.
    Preserves all rows; `contained` is null where a document's fingerprint is empty.
    """
    shingle_hash = F.explode(fingerprint(F.col("text"), fraction, width)).alias("value")
    corpus_hashes = corpus.select(
        shingle_hash, F.lit(True).alias("is_known")
    ).distinct()
    joined = join_lookup(
        docs.select(document_key(), shingle_hash), corpus_hashes, "value", "left"
    )
    scores = joined.groupBy("key").agg(
        (F.count("is_known") / F.count("*")).alias("contained")
    )
    return join_results(docs, scores, {"contained": F.col("contained")})


def _hash(shingle: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(shingle), 64 - _HASH_BITS)
