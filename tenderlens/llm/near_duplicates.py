"""Near-duplicate detection with b-bit MinHash LSH, verified on the full shingle sets.

1. Compute a MinHash sketch for every text, and keep one representative per distinct shingle set.
2. Merge each LSH bucket into the *candidate group* of its lowest document ID (the `hub`), so that
   every candidate pair shares a group. Pairs are never materialized as rows.
3. Each task processes one *tile* of a candidate group: it filters pairs by estimated similarity,
   verifies them, and returns a spanning forest. Pairs that are already connected are skipped.
4. Split groups too large for one tile into blocks, and replicate the hub to each block. This
   connects a large cluster of near-duplicates in linear time. A second pass compares documents
   outside that cluster with every other block, unless their unique shingles rule out any match.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.llm.arrays import (
    sizes_to_offsets,
    matrix_to_list_array,
    to_struct_array,
)
from tenderlens.llm.minhash import MinHash
from tenderlens.llm.rows import nest_row, document_key, unnest_row, join_results
from tenderlens.llm.shingles import hashed_shingles, numbered_shingles
from tenderlens.llm.udfs import in_small_batches, slice_batches, with_kernel_columns
from tenderlens.operators.graphs import connected_components
from tenderlens.operators.joins import join_lookup
from tenderlens.storage.workspace import materialize, stored_result

TILE_DOCS = 512

# When sizing tiles, a document with more shingles than this counts as multiple documents.
_TYPICAL_SHINGLE_COUNT = 2000
_SKETCH_SCHEMA = (
    "n_shingles long, digest binary, bands array<long>, signature array<long>"
)


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    bits: int = 2,
    tile_docs: int = TILE_DOCS,
) -> DataFrame:
    """Cluster documents into connected components of near-duplicates.

    Two documents match if their sets of `width`-word shingles of `text` (see `shingles`) have a
    Jaccard similarity of at least `threshold`. There are no false positives, and
    `minhash.MISS_RATE` bounds the probability of missing a match. Adds or overwrites these columns:

    - `n_shingles`: the size of the shingle set;
    - `component_id`: the lowest integer `doc_id` in the component;
    - `kept`: whether `component_id` is the document's own `doc_id`.

    Every row is returned, and texts may have any length. A null text or one without words has no
    shingles and no matches. Rows sharing a `doc_id` count as one document with the matches of all
    its texts. A row with a null `doc_id` matches nothing and is kept. `bits` is the number of bits
    of each MinHash value stored in the signature, and `tile_docs` controls the work per task.
    """
    results = _find_duplicate_components(
        docs, MinHash(threshold, bits), width, tile_docs
    )
    new_columns = {name: F.col(name) for name in ("n_shingles", "component_id", "kept")}
    return join_results(docs, results, new_columns)


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Return the rows `find_near_duplicates` keeps, unchanged, one per (`doc_id`, `text`)."""
    results = _find_duplicate_components(
        docs, MinHash(threshold, bits=2), width, TILE_DOCS
    )
    distinct_docs = (
        nest_row(docs, document_key()).groupBy("key").agg(F.first("row").alias("row"))
    )
    return unnest_row(
        distinct_docs.join(results.filter("kept"), "key", "left_semi"), {}
    )


@in_small_batches
@stored_result
def _find_duplicate_components(
    docs: DataFrame, minhash: MinHash, width: int, tile_docs: int
) -> DataFrame:
    """Return `n_shingles`, `component_id` and `kept` for each document `key`."""
    texts = docs.select(document_key(), "text")
    sketched = with_kernel_columns(
        texts, partial(_compute_sketches, minhash, width), "text", _SKETCH_SCHEMA
    )
    sketches = materialize(
        sketched.drop("text").withColumn("id", F.col("key.doc_id").cast("long"))
    )
    # The lowest ID represents each shingle set, so a document with several texts may appear
    # more than once.
    representatives = materialize(
        sketches.filter(F.col("id").isNotNull() & (F.col("n_shingles") > 0))
        .groupBy("digest")
        .agg(
            F.min(F.struct("id", "key", "n_shingles", "bands", "signature")).alias(
                "least"
            )
        )
        .select("digest", "least.*")
    )
    exact_matches = join_lookup(
        sketches, representatives.select("digest", F.col("id").alias("b")), "digest"
    )
    exact_edges = exact_matches.select(F.col("id").alias("a"), "b").filter(
        F.col("a") != F.col("b")
    )

    candidates = _build_candidate_groups(representatives, texts, tile_docs)
    verify = partial(_verify_candidate_pairs, minhash=minhash, width=width)
    components = connected_components(
        exact_edges.union(verify(_assign_first_pass_tiles(candidates)))
    )
    oversized_groups = candidates.filter(F.col("blocks") > 1)
    labeled = _relabel(
        sketches.select("key", "n_shingles", F.col("id").alias("label")), components
    )
    if not oversized_groups.isEmpty():
        remaining = _relabel(
            _prune_candidates(oversized_groups, minhash, width), components
        )
        second_pass_edges = verify(
            _assign_second_pass_tiles(materialize(remaining), tile_docs)
        )
        labeled = _relabel(labeled, connected_components(second_pass_edges))
    is_kept = F.col("key.doc_id").eqNullSafe(F.col("label")).alias("kept")
    return labeled.select(
        "key", "n_shingles", F.col("label").alias("component_id"), is_kept
    ).distinct()


def _build_candidate_groups(
    representatives: DataFrame, texts: DataFrame, tile_docs: int
) -> DataFrame:
    """Return each candidate's sketch and text per `hub`, with the group's number of `blocks`."""
    doc_bands = representatives.select("id", F.explode("bands").alias("band"))
    buckets = doc_bands.groupBy("band").agg(
        F.min("id").alias("hub"), F.count("*").alias("size")
    )
    shared_buckets = buckets.filter(F.col("size") > 1)
    memberships = (
        join_lookup(doc_bands, shared_buckets, "band").select("hub", "id").distinct()
    )
    candidates = materialize(memberships.join(representatives.drop("digest"), "id"))
    block_counts = candidates.groupBy("hub").agg(
        F.ceil(F.sum(_document_weight()) / tile_docs).alias("blocks")
    )
    distinct_texts = texts.groupBy("key").agg(F.first("text").alias("text"))
    enriched = join_lookup(candidates, block_counts, "hub").join(distinct_texts, "key")
    return materialize(enriched.withColumn("label", F.col("id")))


def _assign_first_pass_tiles(candidates: DataFrame) -> DataFrame:
    hashed_tile = F.array(F.pmod(F.xxhash64("hub", "key"), "blocks"))
    tiles = F.when(F.col("id") == F.col("hub"), _index_range("blocks")).otherwise(
        hashed_tile
    )
    return candidates.withColumn("tile", F.explode(tiles)).withColumn(
        "block", F.col("tile")
    )


def _prune_candidates(candidates: DataFrame, minhash: MinHash, width: int) -> DataFrame:
    """Drop candidates with too many unique (unshared) shingles to reach the threshold.

    This eliminates, in linear time, the many documents that share only boilerplate.
    """
    texts = candidates.groupBy("key").agg(F.first("text").alias("text"))
    schema = texts.select("key", F.lit(0).cast("long").alias("shingle")).schema
    key_fields = (
        F.first(f"key.{name}").alias(name) for name in schema["key"].dataType.names
    )
    unique_counts = (
        texts.mapInArrow(partial(_explode_shingles, width=width), schema)
        .groupBy("shingle")
        .agg(F.count("*").alias("owners"), F.struct(*key_fields).alias("key"))
        .filter(F.col("owners") == 1)
        .groupBy("key")
        .agg(F.count("*").alias("private"))
    )
    min_sizes = candidates.groupBy("hub").agg(F.min("n_shingles").alias("smallest"))
    enriched = join_lookup(
        candidates.join(unique_counts, "key", "left"), min_sizes, "hub"
    )
    max_intersection = F.col("n_shingles") - F.coalesce("private", F.lit(0))
    min_union = (
        F.col("n_shingles")
        + F.greatest("smallest", max_intersection)
        - max_intersection
    )
    return enriched.filter(minhash.reaches(max_intersection, min_union)).select(
        candidates.columns
    )


def _assign_second_pass_tiles(candidates: DataFrame, tile_docs: int) -> DataFrame:
    """Assign tiles so that every outlier is compared with all other candidates in its group.

    An outlier is a candidate outside its group's largest component. Outlier blocks are numbered
    first. Each tile is a pair of blocks, at least one of which is an outlier block.
    """
    component_weights = candidates.groupBy("hub", "label").agg(
        F.sum(_document_weight()).alias("weight")
    )
    block_counts = component_weights.groupBy("hub").agg(
        F.max(F.struct("weight", "label"))["label"].alias("mass"),
        F.ceil(F.max("weight") / tile_docs).alias("mass_blocks"),
        F.ceil((F.sum("weight") - F.max("weight")) / tile_docs).alias("stray_blocks"),
    )
    outlier_blocks = F.col("stray_blocks")
    is_outlier = F.col("label") != F.col("mass")
    key_hash = F.xxhash64("key")
    block = F.col("block")
    assigned_block = F.when(is_outlier, F.pmod(key_hash, outlier_blocks)).otherwise(
        outlier_blocks + F.pmod(key_hash, "mass_blocks")
    )
    paired_blocks = _index_range(
        F.when(is_outlier, outlier_blocks + F.col("mass_blocks")).otherwise(
            outlier_blocks
        )
    )
    tiles = F.transform(
        paired_blocks, lambda other: F.array_sort(F.array(block, other))
    )
    assigned = join_lookup(
        candidates, block_counts.filter(outlier_blocks > 0), "hub"
    ).withColumn("block", assigned_block)
    return assigned.withColumn("tile", F.explode(tiles))


def _verify_candidate_pairs(
    tiles: DataFrame, minhash: MinHash, width: int
) -> DataFrame:
    """Return edges (`a`, `b`) between the component labels of verified matches."""

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        edges = np.array(
            list(_find_spanning_edges(tile, minhash, width)), np.int64
        ).reshape(-1, 2)
        return pa.table({"a": edges[:, 0], "b": edges[:, 1]})

    projected = tiles.select(
        "hub", "tile", "block", "label", "bands", "signature", "text"
    )
    return projected.groupBy("hub", "tile").applyInArrow(
        build_spanning_forest, "a long, b long"
    )


def _relabel(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = join_lookup(
        df, components.withColumnRenamed("node", "label"), "label", "left"
    )
    return joined.withColumn("label", F.coalesce("component", "label")).drop(
        "component"
    )


def _document_weight() -> Column:
    return F.ceil(F.col("n_shingles") / _TYPICAL_SHINGLE_COUNT)


def _index_range(limit: Column | str) -> Column:
    return F.sequence(F.lit(0), F.try_subtract(limit, F.lit(1)))


def _compute_sketches(minhash: MinHash, width: int, texts: pa.Array) -> pa.Array:
    shingle_sets = hashed_shingles(texts, width)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    sketch_indices = pa.array(np.cumsum(sizes > 0) - 1, mask=sizes == 0)
    bands, signatures = minhash.sketch(list(filter(len, shingle_sets)))
    return to_struct_array(
        n_shingles=sizes,
        digest=pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
        bands=matrix_to_list_array(bands).take(sketch_indices),
        signature=matrix_to_list_array(signatures).take(sketch_indices),
    )


def _explode_shingles(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        shingle_sets = hashed_shingles(batch["text"], width)
        keys = batch["key"].take(
            np.repeat(np.arange(len(shingle_sets)), list(map(len, shingle_sets)))
        )
        yield pa.record_batch(
            {"key": keys, "shingle": np.concatenate(shingle_sets).view(np.int64)}
        )


def _find_spanning_edges(
    tile: pa.Table, minhash: MinHash, width: int
) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest of the matches within one block or between two blocks."""
    bands, signatures = (
        tile[name].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
        for name in ("bands", "signature")
    )
    labels = tile["label"].to_numpy().copy()
    blocks = tile["block"].to_numpy()
    is_single_block, shingle_sets = blocks.min() == blocks.max(), None
    for i in range(1, len(tile)):
        should_compare = (labels[:i] != labels[i]) & (
            is_single_block | (blocks[:i] != blocks[i])
        )
        candidates = np.flatnonzero(should_compare)
        candidates = candidates[(bands[candidates] == bands[i]).any(axis=1)]
        estimates = minhash.estimate(signatures[i], signatures[candidates])
        candidates = candidates[estimates >= minhash.least_estimate]
        if not len(candidates):
            continue
        shingle_sets = shingle_sets or numbered_shingles(
            tile["text"].combine_chunks(), width
        )
        matches = candidates[
            minhash.reaches(
                *_intersection_union_sizes(
                    shingle_sets[i], [shingle_sets[j] for j in candidates]
                )
            )
        ]
        min_label, *merged_labels = np.unique(labels[[i, *matches]])
        for label in merged_labels:
            labels[labels == label] = min_label
            yield min_label, label


def _intersection_union_sizes(
    query: np.ndarray, candidates: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection and union sizes of the `query` set with each candidate set."""
    sizes = np.array([len(candidate) for candidate in candidates])
    is_shared = np.isin(np.concatenate(candidates), query, kind="table")
    intersection_sizes = np.add.reduceat(
        is_shared, sizes_to_offsets(sizes)[:-1], dtype=np.int64
    )
    return intersection_sizes, sizes + len(query) - intersection_sizes
