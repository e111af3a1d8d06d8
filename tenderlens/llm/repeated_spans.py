"""Exact removal of every long string that occurs more than once in a corpus.

1. Texts are cut into fragments around anchors (`anchors`), and the anchors are counted. One that
   occurs once lies in no repeat, and its fragment is left where it is.
2. The other fragments are shuffled by anchor. A sparse suffix array of each group
   (`suffix_sort`) shows how far they match, and every match is verified on the bytes.
3. An anchor that is too frequent for one group is salted. What its groups could not see of each
   other is settled by another pass over their distinct fragments, with longer anchors. At the
   latest, anchors as long as the windows leave only equal fragments in a group.
4. Built-in functions merge each document's matches and cut them out (`cuts`).
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenderlens.llm.anchors import SELF_REPEAT, Fragmenter
from tenderlens.llm.arrays import flatten_bytes, flatten_lists, owners, run_offsets
from tenderlens.llm.cuts import (
    extract_gap_bytes,
    complement_spans,
    spans_between_gaps,
    span,
    extract_gap_text,
)
from tenderlens.llm.rows import document_key, join_results
from tenderlens.llm.suffix_sort import repeat_extents
from tenderlens.llm.udfs import in_small_batches, slice_batches, rebatch_by_key
from tenderlens.operators.joins import join_lookup
from tenderlens.storage.workspace import materialize, stored_result

MIN_REPEAT_BYTES = 200
GROUP_ROWS = 2048


def remove_repeats(
    docs: DataFrame, length: int = MIN_REPEAT_BYTES, group_rows: int = GROUP_ROWS
) -> DataFrame:
    """Cut from `text` every byte inside a string of `length` bytes that also starts elsewhere.

    All occurrences go, also those within one document and those that overlap. Adds these columns,
    replacing any of the same names:

    - `removed`: the maximal removed runs, as `start` and `end` offsets into the UTF-8 bytes;
    - `kept_bytes`: the remaining bytes;
    - `kept_text`: the same, less the remains of characters that a cut went through.

    Every row is returned, and texts may have any length. A null or empty text has no runs and
    empty `kept_bytes`, and is its own `kept_text`. Each row is a document even if its `doc_id` is
    null or taken, so a repeated row is a repeat. `group_rows` sizes the work of a task and never
    changes the result.
    """
    if length < 1 or group_rows < 2:
        raise ValueError("length must be at least 1 and group_rows at least 2")
    contents = docs.select(
        document_key(), F.col("text").cast("binary").alias("content")
    )
    texts = contents.select(_build_part_struct(F.col("key"), F.lit(0)), "content")
    found = _find_unrepeated_spans(
        texts.filter(F.length("content") >= length), length, group_rows
    )

    text, gaps = F.col("row.text"), F.col("gaps")
    added = {
        "removed": F.coalesce(spans_between_gaps(gaps), F.array()),
        "kept_bytes": F.coalesce(
            extract_gap_bytes(text, gaps), text.cast("binary"), F.lit(b"")
        ),
        "kept_text": F.coalesce(extract_gap_text(text, gaps), text),
    }
    return join_results(docs, found, added)


@in_small_batches
@stored_result
def _find_unrepeated_spans(texts: DataFrame, length: int, group_rows: int) -> DataFrame:
    """Per document `key` with repeats, the `gaps` around them. A `part` locates its `content`."""
    spans = []
    for anchor_size in chain([-(-length // 5), length - length // 12], repeat(length)):
        fragmenter = partial(_locate_fragments, length=length, anchor_size=anchor_size)
        fields = "start long, size long, anchor long, anchor_at long"
        places = materialize(
            texts.mapInArrow(fragmenter, _schema_with_part(texts, fields))
        )
        is_settled = F.col("anchor_at") == SELF_REPEAT
        matches = _match_fragments(
            texts,
            _find_recurring_anchors(places.filter(~is_settled), group_rows),
            length,
        )
        spans += [places.filter(is_settled), matches.filter(F.col("size") > 0)]
        texts = matches.filter(F.col("content").isNotNull()).select("part", "content")
        if texts.isEmpty():
            break
    start = F.col("part.origin") + F.col("start")
    stretch = span(start, start + F.col("size")).alias("span")
    located = reduce(
        DataFrame.union, (found.select("part.key", stretch) for found in spans)
    )
    return located.groupBy("key").agg(
        complement_spans(F.collect_set("span")).alias("gaps")
    )


def _find_recurring_anchors(places: DataFrame, group_rows: int) -> DataFrame:
    """Per `part`, the `places` whose anchor occurs again, and how many groups that anchor needs."""
    counts = places.groupBy("anchor").count().filter(F.col("count") > 1)
    salts = counts.select("anchor", F.ceil(F.col("count") / group_rows).alias("salts"))
    place = F.struct("start", "size", "anchor", "anchor_at", "salts")
    wanted = join_lookup(places, salts, "anchor").groupBy("part")
    return materialize(wanted.agg(F.collect_set(place).alias("places")))


def _match_fragments(texts: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """Each wanted fragment as a `part`, with its matched stretch and, if unsettled, `content`."""
    fields = "start long, anchor long, anchor_at long, salts long, content binary"
    fragments = join_lookup(texts, wanted, "part").mapInArrow(
        _extract_fragments, _schema_with_part(texts, fields)
    )
    part = _build_part_struct(F.col("part.key"), F.col("part.origin") + F.col("start"))
    group = F.xxhash64("anchor", F.pmod(F.xxhash64(part), "salts"))
    grouped = (
        fragments.select(group.alias("group"), part, "anchor_at", "salts", "content")
        .repartition("group")
        .sortWithinPartitions("group")
    )
    schema = _schema_with_part(texts, "start long, size long, content binary")
    return materialize(
        grouped.mapInArrow(partial(_match_fragment_batches, length=length), schema)
    )


def _build_part_struct(key: Column, origin: Column) -> Column:
    place = origin.cast("long").alias("origin"), F.length("content").alias("size")
    return F.struct(key.alias("key"), *place).alias("part")


def _schema_with_part(texts: DataFrame, fields: str) -> StructType:
    return StructType([texts.schema["part"], *StructType.fromDDL(fields)]).toNullable()


def _locate_fragments(
    batches: Iterable[pa.RecordBatch], length: int, anchor_size: int
) -> Iterator[pa.RecordBatch]:
    fragmenter = Fragmenter(length, anchor_size)
    for batch in slice_batches(batches, "content"):
        columns = fragmenter(*flatten_bytes(batch["content"]))._asdict()
        yield pa.record_batch(
            {"part": batch["part"].take(columns.pop("text")), **columns}
        )


def _extract_fragments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "content"):
        data, bounds = flatten_bytes(batch["content"])
        places, place_bounds = flatten_lists(batch["places"])
        columns = dict(zip(places.type.names, places.flatten()))
        text = owners(place_bounds)
        starts = bounds[text] + columns["start"].to_numpy()
        ends = starts + columns.pop("size").to_numpy()
        contents = map(
            data.tobytes().__getitem__, map(slice, starts.tolist(), ends.tolist())
        )
        columns["content"] = pa.array(contents, pa.binary())
        yield pa.record_batch({"part": batch["part"].take(text), **columns})


def _match_fragment_batches(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "group"):
        data, bounds = flatten_bytes(batch["content"])
        at = batch["anchor_at"].to_numpy()
        groups = run_offsets(batch["group"].to_numpy())
        before, after, is_distinct = repeat_extents(
            data, bounds, bounds[:-1] + at, groups, length
        )
        is_open = is_distinct & (batch["salts"].to_numpy() > 1)
        content = batch["content"].take(pa.array(np.arange(len(batch)), mask=~is_open))
        stretch = {"start": at - before, "size": before + after}
        yield pa.record_batch({"part": batch["part"], **stretch, "content": content})
