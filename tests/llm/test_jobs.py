"""Test jobs on generated tables against SQL and Python references and held-out labels."""

import re
import zlib
from hashlib import sha256
from html import unescape

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from tenderlens.llm import jobs, jobs_sql
from tenderlens.llm.tables import BYTE_TOKENIZER, WORD_TOKENIZER, read_tokenizer
from tests.llm.test_repeated_spans import brute_force
from tests.llm.test_secret_scan import reference_spans
from tests.support.compare import collect_as_map
from tests.support.tables import read_rows


@pytest.fixture(scope="module")
def small_dir(sample_dir) -> str:
    return sample_dir.replace("sf0.01", "sf0.001")


@pytest.fixture(scope="module")
def texts(small_dir) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or "" for row in read_rows(small_dir, "documents")
    }


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def encode_texts(tokenizer_file: str, texts: dict[int, str]) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_str(read_tokenizer(tokenizer_file))
    return {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }


@pytest.mark.parametrize("name", ["near_duplicate_groups", "nearest_vectors"])
def test_job_matches_sql_reference(spark, small_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{small_dir}/{table}.parquet").create_view(table)
        expected = connection.execute(getattr(jobs_sql, name.upper())).fetchall()
    assert sorted(getattr(jobs, name)(spark, small_dir).collect()) == sorted(expected)


def test_token_digests(spark, small_dir, texts):
    assert sorted(jobs.token_digests(spark, small_dir).collect()) == sorted(
        (
            doc_id,
            len(token_ids),
            digest(",".join(map(str, token_ids))),
            digest(texts[doc_id]),
        )
        for doc_id, token_ids in encode_texts(BYTE_TOKENIZER, texts).items()
    )


def test_packed_pieces(spark, small_dir, texts):
    expected = []
    for doc_id, token_ids in encode_texts(WORD_TOKENIZER, texts).items():
        for chunk_index, start in enumerate(range(0, len(token_ids) + 1, 2048)):
            chunk = np.array([*token_ids, 0][start : start + 2048], "<u4")
            expected.append((doc_id, chunk_index, start, len(chunk), zlib.crc32(chunk)))
    actual = jobs.packed_pieces(spark, small_dir).collect()
    assert sorted(row[:5] for row in actual) == sorted(expected)
    assert (
        len({row.sequence_id for row in actual})
        <= sum(row.length for row in actual) / 2048 + 2
    )


def test_page_articles(spark, small_dir):
    def extract_article(html: str) -> str:
        inner_html = re.sub(
            "</?b>", "", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        return " ".join(unescape(re.sub("<.*?>", " ", inner_html)).split())

    expected = {
        page["page_id"]: extract_article(page["html"])
        for page in read_rows(small_dir, "pages")
    }
    assert (
        collect_as_map(jobs.page_articles(spark, small_dir), "page_id", "text")
        == expected
    )


def test_secret_findings(spark, small_dir, texts):
    actual = jobs.secret_findings(spark, small_dir).collect()
    assert sorted(row.doc_id for row in actual) == sorted(texts) and any(
        r.spans for r in actual
    )
    for row in actual:
        spans = [
            ":".join(map(str, span)) for span in reference_spans(texts[row.doc_id])
        ]
        counts = [
            sum(s.startswith(kind) for s in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert row[1:5] == (*counts, digest(",".join(spans)))
        assert set(spans) <= set(row.spans.split(","))


def test_repeated_passages(spark, small_dir, texts):
    assert sorted(jobs.repeated_passages(spark, small_dir).collect()) == sorted(
        (
            doc_id,
            size := len(text.encode()),
            size - len(retained_bytes),
            len(removed_spans),
            sha256(retained_bytes).hexdigest(),
        )
        for (doc_id, text), (removed_spans, retained_bytes) in zip(
            texts.items(), brute_force(texts.values(), 200)
        )
    )


def test_page_languages_match_url_path(spark, small_dir):
    actual = jobs.page_languages(spark, small_dir).collect()
    assert len(actual) == len(read_rows(small_dir, "pages"))
    assert sum(f"/{row.language}/" in row.url for row in actual) >= 0.95 * len(actual)


def test_toxicity_f1_on_held_out_labels(spark, sample_dir):
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(sample_dir, "labels")}
    actual = jobs.toxicity_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in actual
    )
    pairs = [
        (r.predicted, labels[r.doc_id])
        for r in actual
        if r.held_out and r.doc_id in labels
    ]
    assert 2 * pairs.count((1, 1)) / sum(map(sum, pairs)) >= 0.75
