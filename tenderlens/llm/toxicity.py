"""Score toxicity with a clause grammar and an insult lexicon learned from labels.

A document's log odds are `BIAS` plus the sum of its clause weights. The weights are damped in long
texts so that incidental matches do not accumulate into a false positive.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.llm.arrays import (
    flatten_lists,
    to_list_array,
    owners,
    concat_ranges,
    to_struct_array,
)
from tenderlens.llm.rows import nest_row, unnest_row
from tenderlens.llm.toxicity_grammar import (
    ENGLISH,
    INSULT,
    STEM_SIZES,
    STOP,
    STRONG,
    Lexicon,
    Token,
    clause_grammar,
    get_matching_entries,
    tokenize,
)
from tenderlens.llm.udfs import (
    Kernel,
    cache_per_worker,
    batch_size_limit,
    with_kernel_columns,
)
from tenderlens.llm.words import CODER_SLICE_BYTES, WordCoder, split_words
from tenderlens.storage.workspace import materialize, scratch

SAMPLE_DOCS = 20_000
CANDIDATE_ENTRIES = 2_000
BIAS = -4.0

_LONG_TEXT_WORDS = 1_000
_WEIGHT_STEPS = np.array([-2.5, -1.25, 1.25, 2.5, 3.75])[:, None]
# Log-likelihood gain required to add a new entry and to update an existing one.
_ENTRY_COST, _CHANGE_COST = 8.0, 1.0


def score_toxicity(docs: DataFrame, lexicon: Lexicon = ENGLISH) -> DataFrame:
    """Add or replace `toxicity` (0 to 1) and `matched_clauses`, based only on the full `text`.

    All rows are returned, including duplicates. Null or empty text gets the minimum score.
    """
    get_scorer = cache_per_worker(docs.sparkSession, ClauseScorer, lexicon)
    return _apply_text_kernel(docs, get_scorer, "toxicity double, matched_clauses long")


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon = ENGLISH, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose toxicity is below `threshold`, unchanged."""
    scored = score_toxicity(nest_row(docs, "text"), lexicon)
    return unnest_row(scored.filter(F.col("toxicity") < threshold), {})


def is_held_out(num_folds: int = 5) -> Column:
    """Return whether `doc_id` is in the held-out evaluation fold. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(0)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed_lexicon: Lexicon = ENGLISH,
    sample_docs: int = SAMPLE_DOCS,
) -> Lexicon:
    """Return the seed lexicon with the insult words and stems that best predict `labels.toxic`.

    Training uses the `sample_docs` labelled documents with the lowest `doc_id` hashes. Null ids,
    labels and texts are ignored. Rows are deduplicated by id and by text, and count as toxic if any
    duplicate is. The seed lexicon is returned unchanged unless the sample contains both classes.
    """
    grouped_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = grouped_labels.agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    with scratch(docs.sparkSession), batch_size_limit(
        docs.sparkSession, CODER_SLICE_BYTES
    ):
        sampled_labels = materialize(
            doc_labels.orderBy(F.xxhash64("doc_id")).limit(sample_docs)
        )
        texts = docs.select("doc_id", F.make_valid_utf8("text").alias("text"))
        joined = texts.join(F.broadcast(sampled_labels), "doc_id").dropna()
        sample = materialize(joined.groupBy("text").agg(F.max("toxic").alias("toxic")))
        if sample.select("toxic").distinct().count() < 2:
            return seed_lexicon
        # Ties in gain go to the first entry, so sort the most specific entries first.
        candidates = {
            *seed_lexicon.insults,
            *_select_candidates(sample),
        } - seed_lexicon.roles.keys()
        entries = sorted(
            candidates, key=lambda entry: (entry.endswith("*"), -len(entry), entry)
        )
        get_counter = cache_per_worker(docs.sparkSession, _EntryCounter, entries)
        features = _apply_text_kernel(
            sample, get_counter, "entries array<int>, hits array<double>"
        )
        table = features.withColumn("order", F.xxhash64("text")).drop("text").toArrow()
    initial_weights = np.array(
        [seed_lexicon.insults.get(entry, 0.0) for entry in entries]
    )
    weights = _fit_weights(table.sort_by("order"), initial_weights).tolist()
    return replace(
        seed_lexicon, insults={entry: w for entry, w in zip(entries, weights) if w}
    )


class ClauseScorer:
    """Runs the grammar on clauses that contain a candidate head. Other clauses have zero weight."""

    def __init__(self, lexicon: Lexicon):
        self._lexicon = lexicon
        self._grammar = clause_grammar()
        self._numbers: dict[Token, int] = {Token(STOP): 0}
        self._code = WordCoder(partial(map, self._encode))

    def __call__(self, texts: pa.Array) -> pa.Array:
        words, word_offsets = _split(texts)
        codes, offsets = self._code(words, word_offsets)
        tokens = list(self._numbers)
        is_head_candidate = np.array(
            [token.role in (INSULT, "violence") for token in tokens]
        )
        clause_offsets = np.union1d(offsets, np.flatnonzero(codes == 0))
        clauses = np.unique(
            np.searchsorted(
                clause_offsets, np.flatnonzero(is_head_candidate[codes]), "right"
            )
            - 1
        )
        clause_codes = (
            codes[clause_offsets[clause] : clause_offsets[clause + 1]].tolist()
            for clause in clauses
        )
        weights = np.array(
            [self._grammar.weigh(map(tokens.__getitem__, c)) for c in clause_codes]
        )
        text_idx = np.searchsorted(offsets, clause_offsets[clauses], "right") - 1
        raw_scores = np.bincount(text_idx, weights, len(texts)) * _length_damping(
            word_offsets
        )
        match_counts = np.bincount(text_idx[weights > 0], minlength=len(texts))
        return to_struct_array(
            toxicity=1 / (1 + np.exp(-BIAS - raw_scores)), matched_clauses=match_counts
        )

    def _encode(self, chunk: str) -> list[int]:
        tokens = map(self._lexicon.token, tokenize(chunk))
        return [self._numbers.setdefault(token, len(self._numbers)) for token in tokens]


class _EntryCounter:
    """Computes the indices and length-damped counts of the entries that match each text."""

    def __init__(self, entries: list[str]):
        self._numbers = {entry: index for index, entry in enumerate(entries)}
        self._code = WordCoder(partial(map, self._encode))

    def __call__(self, texts: pa.Array) -> pa.Array:
        words, word_offsets = _split(texts)
        codes, offsets = self._code(words, word_offsets)
        pair_keys, counts = np.unique(
            owners(offsets) * len(self._numbers) + codes, return_counts=True
        )
        text_idx, entry_idx = np.divmod(pair_keys, len(self._numbers))
        offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
        hits = to_list_array(counts * _length_damping(word_offsets)[text_idx], offsets)
        return to_struct_array(
            entries=to_list_array(entry_idx.astype(np.int32), offsets), hits=hits
        )

    def _encode(self, chunk: str) -> list[int]:
        entries = (
            entry for word in tokenize(chunk) for entry in get_matching_entries(word)
        )
        return [self._numbers[entry] for entry in entries if entry in self._numbers]


def _apply_text_kernel(
    docs: DataFrame, get_kernel: Callable[[], Kernel], schema: str
) -> DataFrame:
    text = F.make_valid_utf8("text")
    return with_kernel_columns(
        docs, lambda texts: get_kernel()(texts), text, schema, CODER_SLICE_BYTES
    )


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    # Treat a line break as a clause boundary, like a full stop.
    return split_words(pc.replace_substring(texts, "\n", " . "))


def _length_damping(word_offsets: np.ndarray) -> np.ndarray:
    return 1 / np.sqrt(1 + np.diff(word_offsets) / _LONG_TEXT_WORDS)


def _select_candidates(sample: DataFrame) -> list[str]:
    """Return the words and stems most overrepresented in toxic documents, ranked by G-test."""
    word = F.col("word")
    toxic = F.col("toxic")
    total = F.col("total")
    words = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0)
    )
    counts = materialize(
        sample.select(toxic, F.explode(words).alias("word"))
        .groupBy("word")
        .agg(F.count_if(toxic).alias("toxic"), F.count("*").alias("total"))
    )
    base_rate = counts.agg((F.sum(toxic) + 1) / (F.sum(total) + 2)).first()[0] or 0.5
    stems = (
        F.when(F.length(word) >= size, F.concat(F.substring(word, 1, size), F.lit("*")))
        for size in STEM_SIZES
    )
    toxic_rate = (toxic + base_rate) / (total + 1)
    g_score = toxic * F.log(toxic_rate / base_rate) + (total - toxic) * F.log(
        (1 - toxic_rate) / (1 - base_rate)
    )
    top_entries = (
        counts.withColumn("entry", F.explode(F.array_compact(F.array(word, *stems))))
        .groupBy("entry")
        .agg(F.sum(toxic).alias("toxic"), F.sum(total).alias("total"))
        .filter((toxic > 1) & (toxic_rate > (1 + 2 * base_rate) / 3))
        .orderBy(g_score.desc(), "entry")
        .limit(CANDIDATE_ENTRIES)
    )
    return [row.entry for row in top_entries.collect()]


def _fit_weights(table: pa.Table, weights: np.ndarray) -> np.ndarray:
    """Fit a sparse logistic regression by greedy coordinate descent.

    The best single weight update is applied until no gain exceeds its penalty. A document that is
    already well predicted contributes no gain, so its other words are not learned as insults.
    """
    entry_idx, offsets = flatten_lists(table["entries"].combine_chunks())
    entry_idx, doc_idx = entry_idx.to_numpy(), owners(offsets)
    sign = np.where(table["toxic"].to_numpy(), 1.0, -1.0)
    signed_hits = sign[doc_idx] * table["hits"].combine_chunks().flatten().to_numpy()
    margins = sign * BIAS + np.bincount(
        doc_idx, signed_hits * weights[entry_idx], len(sign)
    )

    def compute_gains(pair_idx: np.ndarray) -> np.ndarray:
        """Return the log-likelihood gain per step and weight over these (document, entry) pairs."""
        margin = margins[doc_idx[pair_idx]]
        deltas = np.logaddexp(0, -margin) - np.logaddexp(
            0, -margin - _WEIGHT_STEPS * signed_hits[pair_idx]
        )
        return np.array(
            [np.bincount(entry_idx[pair_idx], delta, len(weights)) for delta in deltas]
        )

    raw_gains = compute_gains(np.arange(len(entry_idx)))
    while len(entry_idx):
        net_gains = raw_gains - np.where(weights > 0, _CHANGE_COST, _ENTRY_COST)
        net_gains[
            (weights + _WEIGHT_STEPS < 0) | (weights + _WEIGHT_STEPS > STRONG)
        ] = 0
        step, best_entry = np.unravel_index(net_gains.argmax(), net_gains.shape)
        if net_gains[step, best_entry] <= 0:
            break
        entry_pairs = np.flatnonzero(entry_idx == best_entry)
        affected_pairs = concat_ranges(
            offsets[doc_idx[entry_pairs]], np.diff(offsets)[doc_idx[entry_pairs]]
        )
        raw_gains -= compute_gains(affected_pairs)
        weights[best_entry] += _WEIGHT_STEPS[step, 0]
        margins[doc_idx[entry_pairs]] += _WEIGHT_STEPS[step] * signed_hits[entry_pairs]
        raw_gains += compute_gains(affected_pairs)
    return weights
