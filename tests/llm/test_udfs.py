"""Tests that batch slicing, batch size limits and Arrow memory pools affect only memory usage."""

import pyarrow as pa
import pytest

from tenderlens.llm.udfs import (
    SLICE_SIZE,
    in_small_batches,
    set_batch_size_limit,
    slice_batches,
    rebatch_by_key,
)

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_slice_batches_preserves_values_and_order():
    texts = ["a" * (SLICE_SIZE + 1), None, "", "b" * SLICE_SIZE, "c"]
    slices = list(slice_batches([pa.record_batch({"text": texts})], "text"))
    assert len(slices) == 3
    assert pa.concat_batches(slices)["text"].to_pylist() == texts


def test_rebatch_by_key_merges_group_spanning_batches():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 2], [2], [], [2, 3], [4])
    ]
    groups = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert groups == [[1], [2, 2, 2], [3], [4]]


@pytest.mark.parametrize(
    "finish", [list, lambda batches: batches.close()], ids=["ended", "stopped"]
)
def test_task_restores_default_memory_pool(finish):
    original_backend = pa.default_memory_pool().backend_name
    batches = rebatch_by_key([pa.record_batch({"key": [1, 2]})], "key")
    next(batches)
    assert pa.default_memory_pool().backend_name == "system"
    finish(batches)
    assert pa.default_memory_pool().backend_name == original_backend


def test_batch_limit_is_scoped_to_call_and_does_not_override_session_config(spark):
    session = spark.newSession()
    get_limit = in_small_batches(
        lambda df: df.sparkSession.conf.get(MAX_BATCH_BYTES_KEY)
    )
    assert get_limit(session.range(1)) == str(SLICE_SIZE)
    set_batch_size_limit(session, 1_000)
    set_batch_size_limit(session, 2_000)
    assert get_limit(session.range(1)) == "1000"
