"""Pack tokenized documents into training sequences with as little padding as possible.

`tokenize_and_chunk` splits only documents that exceed the sequence length, `pack_chunks` assigns
each chunk to a sequence, and `assemble_sequences` builds the sequences. Packing is planned
globally across the corpus.
"""

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenderlens.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    to_list_array,
    concat_ranges,
)
from tenderlens.llm.packing_plan import PackingPattern, plan_packing
from tenderlens.llm.rows import nest_row, unnest_row
from tenderlens.llm.udfs import apply_kernel, cache_per_worker, batch_size_limit
from tenderlens.llm.word_encoder import WordEncoder
from tenderlens.llm.words import CODER_SLICE_BYTES
from tenderlens.storage.workspace import materialize

MAX_SEQUENCE_LENGTH = 2048

_SLOT_COLUMNS = ("length", "first_rank", "ranks", "each", "first_sequence", "offset")


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = MAX_SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize `text`, append `end_id`, and split into chunks of at most `capacity` tokens.

    `tokenizer` is the content of a `tokenizer.json` file. Returns `doc_id`, the chunk index
    `piece`, its `start` in the document, its `length`, and its `ids` as little-endian 32-bit
    integers; other columns are ignored. A null or empty text yields one chunk containing only
    `end_id`. Every row is processed, including those with a null or duplicate `doc_id`.
    """
    get_encoder = cache_per_worker(docs.sparkSession, WordEncoder, tokenizer)

    def encode_chunks(texts: pa.Array) -> pa.Array:
        ids, offsets = get_encoder()(texts)
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        chunk_counts = -(-np.diff(offsets) // capacity)
        starts = (
            np.repeat(offsets[:-1], chunk_counts)
            + concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * capacity
        )
        chunks = to_binary_array(ids.astype("<u4"), np.append(starts, len(ids)) * 4)
        return to_list_array(chunks.cast(pa.binary()), sizes_to_offsets(chunk_counts))

    chunks_col = apply_kernel(
        encode_chunks, F.make_valid_utf8("text"), "array<binary>", CODER_SLICE_BYTES
    )
    return docs.select("doc_id", F.posexplode(chunks_col).alias("piece", "ids")).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        (F.length("ids") / 4).cast("long").alias("length"),
        "ids",
    )


def pack_chunks(chunks: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Pack rows by `length`, adding a `sequence_id` and an `offset` in it, contiguous from 0.

    Only the length histogram, at most `capacity` rows, is collected for the planner. Chunks of
    equal length are assigned to slots in hash order, so the result does not depend on how the
    input is partitioned. Duplicate rows each get a slot. A row whose length is null, below 1 or
    above the capacity gets nulls. Existing `sequence_id` and `offset` columns are overwritten.
    """
    hashed = nest_row(
        chunks, F.col("length").cast("long"), F.xxhash64("*").alias("draw")
    )
    # A worker holding a tokenizer and its cache has no memory left for large batches of text.
    with batch_size_limit(chunks.sparkSession, CODER_SLICE_BYTES):
        df = materialize(hashed)
    valid_chunks = df.filter(F.col("length").between(1, capacity))
    counts = dict(valid_chunks.groupBy("length").count().collect())
    # The plan has only a few patterns per length, regardless of the number of chunks.
    slots = _create_broadcast_df(
        df.sparkSession, _generate_slots(plan_packing(counts, capacity)), *_SLOT_COLUMNS
    )
    ranked = _rank_within_length(df, counts)
    slot_index = F.col("rank") - F.col("first_rank")
    join_condition = (
        (ranked["length"] == slots["length"])
        & (slot_index >= 0)
        & (slot_index < F.col("ranks"))
    )
    new_columns = {
        "sequence_id": F.col("first_sequence")
        + F.call_function("div", slot_index, F.col("each")),
        "offset": F.col("offset") + slot_index % F.col("each") * slots["length"],
    }
    return unnest_row(ranked.join(slots, join_condition, "left"), new_columns)


def packing_index(
    docs: DataFrame, tokenizer: str, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize and pack documents, replacing the large `ids` with the checksum `ids_crc32`."""
    chunks = tokenize_and_chunk(docs, tokenizer, capacity)
    return pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate `ids` per `sequence_id`, and collect the chunks' `offsets` and `doc_ids`."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    ids = F.aggregate(
        chunks["ids"], F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
    )
    return (
        packed_chunks.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(
            ids.alias("ids"),
            chunks["offset"].alias("offsets"),
            chunks["doc_id"].alias("doc_ids"),
        )
    )


def _rank_within_length(df: DataFrame, counts: dict[int, int]) -> DataFrame:
    """Rank the n rows of each length from 0, using about sqrt(n) shards of sqrt(n) rows."""
    counts_df = _create_broadcast_df(
        df.sparkSession, counts.items(), "length", "pieces"
    )
    shard = F.pmod(
        "draw", F.coalesce(F.ceil(F.sqrt("pieces")), F.lit(MAX_SEQUENCE_LENGTH))
    )
    sharded = df.join(counts_df, "length", "left").withColumn("shard", shard)
    shard_window = Window.partitionBy("length").orderBy("shard")
    shard_size = F.count("*")
    preceding_rows = F.sum(shard_size).over(shard_window) - shard_size
    offsets = sharded.groupBy("length", "shard").agg(preceding_rows.alias("before"))
    rank_in_shard = F.row_number().over(
        Window.partitionBy("length", "shard").orderBy("draw")
    )
    joined = sharded.join(offsets, ["length", "shard"], "left")
    return joined.select(
        "row", "length", (F.col("before") + rank_in_shard - 1).alias("rank")
    )


def _create_broadcast_df(
    spark: SparkSession, rows: Iterable[tuple[int, ...]], *names: str
) -> DataFrame:
    """Create an integer DataFrame with a broadcast hint. The capacity bounds its row count."""
    columns = np.array(list(rows), np.int64).reshape(-1, len(names)).T
    return F.broadcast(spark.createDataFrame(pa.table(dict(zip(names, columns)))))


def _generate_slots(patterns: Iterable[PackingPattern]) -> Iterator[tuple[int, ...]]:
    next_rank, sequence_id = Counter(), 0
    for lengths, repeats in patterns:
        offset = 0
        for length, per_sequence in Counter(lengths).items():
            yield length, next_rank[
                length
            ], per_sequence * repeats, per_sequence, sequence_id, offset
            next_rank[length] += per_sequence * repeats
            offset += per_sequence * length
        sequence_id += repeats
