"""Test that sequence packing preserves all tokens, respects capacity and wastes little space."""

from collections import Counter, defaultdict
from math import ceil
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tenderlens.llm.packing import assemble_sequences, pack_chunks, tokenize_and_chunk
from tenderlens.llm.packing_plan import PackingPattern, plan_packing
from tenderlens.llm.tables import BYTE_TOKENIZER, WORD_TOKENIZER, read_tokenizer
from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose

TEXT_FRAGMENTS = [*"  \n.,!'saJÉ1\u030c\u0958", "The", "<|endoftext|>", "<|Endoftext|>"]


def assert_gapless(packed_rows: list, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        if best_fit := min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=0,
        ):
            remaining_capacities.remove(best_fit)
        remaining_capacities.append((best_fit or capacity) - length)
    return len(remaining_capacities)


@pytest.mark.parametrize("file", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_documents_round_trip_through_packed_sequences(spark, file):
    rng, definition = Random(2), read_tokenizer(file)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        *(prose(rng, n % 40) for n in range(150)),
    ]
    texts += ["".join(rng.choices(TEXT_FRAGMENTS, k=n % 20)) for n in range(300)]
    chunks_df = tokenize_and_chunk(
        support.with_conflicting_columns(documents(spark, texts)), definition, 64
    )
    packed_df = pack_chunks(chunks_df, 64)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    packed_rows = sorted(packed_df.collect())
    restored_ids = [[] for _ in texts]
    for row in packed_rows:
        assert row.start == len(restored_ids[row.doc_id]) == 64 * row.piece
        token_ids = np.frombuffer(sequences[row.sequence_id], "<u4")[row.offset :][
            : row.length
        ]
        restored_ids[row.doc_id] += token_ids.tolist()
    tokenizer = Tokenizer.from_str(definition)
    assert restored_ids == [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for text in texts
    ]
    assert assert_gapless(packed_rows, 64) <= 1.02 * sum(map(len, restored_ids)) / 64


def test_handles_ties_duplicates_invalid_lengths_and_conflicting_columns(spark):
    lengths = [(5,)] * 300 + [(3,)] * 300 + [(None,), (0,), (9,)]
    chunks_df = support.with_conflicting_columns(
        support.table(spark, lengths, "length int")
    )
    packed_rows = pack_chunks(chunks_df, 8).collect()
    support.assert_input_columns_preserved(packed_rows, "sequence_id", "offset")
    assert Counter(row.length for row in packed_rows if row.sequence_id is None) == {
        None: 1,
        0: 1,
        9: 1,
    }
    assert (
        assert_gapless([row for row in packed_rows if row.length in (3, 5)], 8) == 300
    )
    assert len(packed_rows) == len(lengths)


def test_packing_is_independent_of_partitioning(spark):
    chunks_df = spark.range(500).selectExpr("id", "id * id % 17 + 1 AS length")
    single_partition_rows, multi_partition_rows = (
        sorted(pack_chunks(chunks_df.repartition(n), 20).collect()) for n in (1, 5)
    )
    assert single_partition_rows == multi_partition_rows


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 5) | st.integers(1, 10**12)))
def test_plan_packs_each_chunk_exactly_once(counts):
    patterns = plan_packing(counts, 30)
    packed_counts = Counter()
    for lengths, repeats in patterns:
        assert sum(lengths) <= 30 and repeats > 0
        packed_counts += {
            length: count * repeats for length, count in Counter(lengths).items()
        }
    assert packed_counts == counts and len(patterns) <= 4 * len(counts)


def test_exact_fit_uses_fewer_sequences_than_best_fit():
    lengths = [5, 4, 4, 3, 2, 2]
    assert best_fit_decreasing(lengths, 10) == 3
    assert plan_packing(Counter(lengths), 10) == [
        PackingPattern((5, 2, 3), 1),
        PackingPattern((4, 2, 4), 1),
    ]


@pytest.mark.parametrize("count", [30, 300, 2000])
@pytest.mark.parametrize(
    "typical, spread", [(100, 1), (600, 0.3), (600, 1), (1100, 0.5)]
)
def test_plan_uses_no_more_sequences_than_best_fit(count, typical, spread):
    rng = Random(count)
    lengths = [
        ceil(typical * rng.lognormvariate(0, spread)) % 2048 + 1 for _ in range(count)
    ]
    num_sequences = sum(
        pattern.repeats for pattern in plan_packing(Counter(lengths), 2048)
    )
    assert num_sequences <= best_fit_decreasing(lengths, 2048)
