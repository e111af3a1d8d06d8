"""Language identification for web pages, combining four kinds of evidence with Bayes' rule.

    posterior = host prior x text likelihood x declared language x domain suffix

The text likelihood dominates for long texts; the other signals decide for short or empty ones. The
host prior is estimated from the text of the host's other pages and smoothed hierarchically: towards
other hosts in the same domain, then other domains with the same suffix, then the whole corpus.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderlens.llm.arrays import flatten_bytes, matrix_to_list_array, owners
from tenderlens.llm.rows import nest_row, unnest_row
from tenderlens.llm.udfs import apply_kernel, slice_batches
from tenderlens.operators.joins import join_lookup
from tenderlens.storage.workspace import materialize

MAX_LANGUAGES = 256

# Weight of the parent level's prior, in pseudo-observations.
SMOOTHING = 2.0
SUFFIX_RELIABILITY = 0.7

# Country-code TLDs with a single dominant language.
LANGUAGE_SUFFIXES = {
    "de": "at de li",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fr": "fr mc",
    "it": "it sm",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
}

_GRAM, _BUCKET_BITS = 3, 16
_LEVELS = ("host", "domain", "suffix")
_SUFFIX = r"(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]++)\z"
_LANG_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)


class LanguageModel(NamedTuple):
    """Log probabilities of hashed byte trigrams, with one row per language."""

    languages: list[str]
    log_probabilities: np.ndarray


def fit_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a fixed-size trigram model on the `text` of every row with a non-null `lang`."""
    labelled = docs.select("lang", F.make_valid_utf8("text").alias("text")).dropna(
        subset="lang"
    )
    distinct_langs = labelled.select("lang").distinct().limit(MAX_LANGUAGES + 1)
    languages = sorted(row.lang for row in distinct_langs.collect())
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    partial_counts = labelled.mapInArrow(
        partial(_count_trigrams, languages), "cell long, n long"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full((len(languages), 1 << _BUCKET_BITS), 0.1)
    counts.flat[totals["cell"].to_numpy()] += totals["n"].to_numpy()
    return LanguageModel(
        languages, np.log(counts / counts.sum(axis=1, keepdims=True), dtype="f")
    )


def declared_language(html: Column) -> Column:
    """Extract the lowercased primary language code declared in the HTML, or null if absent."""
    matches = (
        F.nullif(F.regexp_extract(html, pattern, 1), F.lit(""))
        for pattern in _LANG_DECLARATION_PATTERNS
    )
    return F.lower(F.coalesce(*matches))


def with_text_evidence(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace `text_evidence`, the language probabilities based only on the full `text`.

    Null or empty text gives a uniform distribution.
    """
    kernel = partial(_predict_language_probabilities, model.log_probabilities)
    probs = apply_kernel(kernel, F.make_valid_utf8("text"), "array<double>")
    return pages.withColumn("text_evidence", probs)


def fuse_evidence(pages: DataFrame, languages: list[str]) -> DataFrame:
    """Add or replace `language` and `confidence`, based on `text_evidence`, `declared` and `url`.

    Every row is preserved and counted as a page, including duplicates. A null or unrecognised
    declaration or URL is ignored. Ties go to the first language; both columns are null if
    `languages` is empty. The reliability of declarations is estimated from the corpus. Drop large
    columns first, since the rows are materialized and shuffled.
    """
    if not languages:
        null_columns = {
            "language": F.lit(None).cast("string"),
            "confidence": F.lit(None).cast("double"),
        }
        return pages.withColumns(null_columns)
    lang_codes = F.lit(languages)
    text_probs = F.col("chances")
    host = F.rtrim(
        F.lower(F.regexp_extract("url", r"//(?:[^/?#@]*+@)?([^/?#:]+)", 1)), F.lit(".")
    )
    evidence = F.col("text_evidence").alias("chances"), F.nullif(host, F.lit("")).alias(
        "host"
    )
    rows = materialize(nest_row(pages, *evidence, "declared"))

    agreement = F.get(
        text_probs, (F.array_position(lang_codes, F.col("declared")) - 1).cast("int")
    )
    reliability = (F.coalesce(F.sum(agreement), F.lit(0)) + 9) / (
        F.count(agreement) + 10
    )
    uniform_prior = F.lit([1 / len(languages)] * len(languages))
    corpus_probs = _dirichlet_posterior_mean(
        _sum_probabilities(text_probs, languages), uniform_prior
    )
    corpus_prior, reliability = rows.agg(
        corpus_probs, F.least(reliability, F.lit(0.99))
    ).first()

    lang_by_suffix = {
        suffix: lang
        for lang, suffixes in LANGUAGE_SUFFIXES.items()
        for suffix in suffixes.split()
    }
    suffix_map = F.map_from_arrays(
        F.lit(list(lang_by_suffix)), F.lit(list(lang_by_suffix.values()))
    )
    suffix_lang = F.try_element_at(suffix_map, F.substring_index("host", ".", -1))
    factors = (
        _dirichlet_posterior_mean(
            _leave_one_out(F.col("total"), text_probs),
            F.coalesce("prior", F.lit(corpus_prior)),
        ),
        text_probs,
        _hint_likelihood(lang_codes, F.col("declared"), reliability),
        _hint_likelihood(lang_codes, suffix_lang, SUFFIX_RELIABILITY),
    )
    host_priors = _hierarchical_priors(
        rows.dropna(subset="host"), _LEVELS, F.lit(corpus_prior), languages
    )
    joint = reduce(
        lambda acc, factor: F.zip_with(acc, factor, lambda a, b: a * b), factors
    )
    fused = join_lookup(rows, host_priors, "host", "left").withColumn("joint", joint)
    max_joint = F.array_max("joint")
    language = F.element_at(
        lang_codes, F.array_position("joint", max_joint).cast("int")
    )
    return unnest_row(
        fused,
        {"language": language, "confidence": max_joint / _array_sum(F.col("joint"))},
    )


def _hierarchical_priors(
    members: DataFrame,
    levels: tuple[str, ...],
    corpus_prior: Column,
    languages: list[str],
) -> DataFrame:
    """Group by the first level and return summed probabilities (`total`) and the inherited `prior`.

    Each group counts as one observation at the parent level, so a large host cannot dominate the
    priors of other hosts.
    """
    level, *parent_levels = levels
    groups = members.groupBy(level).agg(
        _sum_probabilities(F.col("chances"), languages).alias("total")
    )
    if not parent_levels:
        return groups.withColumn("prior", corpus_prior)
    pattern = (
        rf"(?<![^.])(?:[^.]++\.)?{_SUFFIX}"
        if level == "host"
        else rf"(?<![^.]){_SUFFIX}"
    )
    mean = F.transform("total", lambda value: value / _array_sum(F.col("total")))
    groups = groups.withColumns(
        {parent_levels[0]: F.regexp_extract(level, pattern, 0), "chances": mean}
    )
    parents = _hierarchical_priors(
        groups, tuple(parent_levels), corpus_prior, languages
    ).withColumnRenamed("total", "peers")
    prior = _dirichlet_posterior_mean(
        _leave_one_out(F.col("peers"), F.col("chances")), F.col("prior")
    )
    return join_lookup(groups, parents, parent_levels[0]).select(
        level, "total", prior.alias("prior")
    )


def _sum_probabilities(probs: Column, languages: list[str]) -> Column:
    return F.array(
        *(F.coalesce(F.sum(probs[i]), F.lit(0.0)) for i in range(len(languages)))
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _leave_one_out(total: Column, contribution: Column) -> Column:
    return F.zip_with(total, contribution, lambda a, b: F.greatest(a - b, F.lit(0.0)))


def _dirichlet_posterior_mean(counts: Column, prior: Column) -> Column:
    """Return the Dirichlet posterior mean, falling back to `prior` where `counts` is null."""
    weight = _array_sum(counts) + SMOOTHING
    return F.coalesce(
        F.zip_with(counts, prior, lambda n, p: (n + SMOOTHING * p) / weight), prior
    )


def _hint_likelihood(lang_codes: Column, hint: Column, reliability: float) -> Column:
    """Return the likelihood of `hint` under each language.

    The hint is modelled as the true language with probability `reliability`, and as a uniform
    random guess otherwise.
    """
    guess_prob = (1 - reliability) / F.size(lang_codes)
    return F.transform(
        lang_codes, lambda x: guess_prob + F.when(x == hint, reliability).otherwise(0.0)
    )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each trigram's hash bucket and the index of its source text."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    data_u32 = data.astype(np.uint32)
    text_indices = owners(offsets)
    buckets = (
        data_u32[:-2] << 16 | data_u32[1:-1] << 8 | data_u32[2:]
    ) * 0x9E3779B1 >> 32 - _BUCKET_BITS
    in_same_text = text_indices[:-2] == text_indices[2:]
    return buckets[in_same_text], text_indices[2:][in_same_text]


def _count_trigrams(
    languages: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(languages) << _BUCKET_BITS, np.int64)
    for batch in slice_batches(batches, "text"):
        buckets, text_indices = _hash_trigrams(batch["text"])
        lang_indices = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
        counts += np.bincount(
            (lang_indices[text_indices] << _BUCKET_BITS) + buckets,
            minlength=len(counts),
        )
    yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})


def _predict_language_probabilities(
    log_probabilities: np.ndarray, texts: pa.Array
) -> pa.Array:
    buckets, text_indices = _hash_trigrams(texts)
    log_likelihoods = [
        np.bincount(text_indices, row.take(buckets), len(texts))
        for row in log_probabilities
    ]
    # Trigrams overlap, so each byte has been counted three times.
    scores = np.reshape(log_likelihoods, (-1, len(texts))).T / _GRAM
    odds = np.exp(scores - scores.max(axis=1, keepdims=True, initial=-np.inf))
    return matrix_to_list_array(odds / odds.sum(axis=1, keepdims=True))
