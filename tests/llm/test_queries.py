"""Test the built-in corpus queries on the sample tables."""

import hashlib
import html
import re
import zlib

import pytest

from oresift.llm import queries, queries_sql
from oresift.llm.__main__ import main
from oresift.llm.corpus import read_corpus_table
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.llm.test_packing import expected_pieces
from tests.llm.test_substring_dedup import reference_substring_dedup


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return lambda table_name: read_corpus_table(spark, sample_dir, table_name)


@pytest.fixture(scope="module")
def documents(sample):
    return sample("documents").select("doc_id", "text").collect()


@pytest.mark.parametrize(
    "name",
    [
        "line_dedup",
        "license_notices",
        "near_duplicates",
        "importance_sample",
        "collocations",
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    assert_matches_sql(
        getattr(queries, name)(spark, sample_dir),
        getattr(queries_sql, name.upper()),
        sample_dir,
    )


def test_quality_verdicts_agree_with_labels(spark, sample_dir, sample):
    verdicts_df = queries.quality_verdicts(spark, sample_dir)
    assert_matches_sql(
        verdicts_df.drop("kept", "distance"), queries_sql.TEXT_STATISTICS, sample_dir
    )
    matches = [
        row.kept == row.quality
        for row in verdicts_df.join(sample("labels"), "doc_id").collect()
    ]
    assert sum(matches) >= 0.9 * len(matches) > 0


def test_cli_runs_query(spark, sample_dir, tmp_path):
    main(["line_dedup", sample_dir, str(tmp_path / "out")])
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")), queries_sql.LINE_DEDUP, sample_dir
    )


def test_page_texts_extracts_article_content(spark, sample_dir, sample):
    expected = []
    for page_id, url, markup in sample("pages").collect():
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", markup)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(queries.page_texts(spark, sample_dir), expected)


def test_benchmark_leaks_finds_items_contained_in_documents(
    spark, sample_dir, sample, documents
):
    benchmark_items = sample("benchmark").collect()
    expected = [
        (doc_id, item_id)
        for doc_id, text in documents
        for item_id, item_text in benchmark_items
        if item_text in text
    ]
    assert expected
    assert_rows_equal(
        queries.benchmark_leaks(spark, sample_dir).select("doc_id", "item_id"), expected
    )


def test_substring_dedup_digests_match_reference(spark, sample_dir, documents):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        + (spans, retained_bytes.decode(errors="replace"))
        for doc_id, n_bytes, spans, retained_bytes in reference_substring_dedup(
            documents, 400
        )
    ]
    assert_rows_equal(queries.substring_dedup(spark, sample_dir), expected)


def test_piece_checksums_match_reference(spark, sample_dir, documents):
    expected = [
        (*piece, zlib.crc32(token_bytes))
        for *piece, token_bytes in expected_pieces(documents, queries.TOKENIZER, 2048)
    ]
    assert_rows_equal(
        queries.sequence_packing(spark, sample_dir).drop("sequence_id", "offset"),
        expected,
    )


def test_language_id_accuracy_on_held_out_split(spark, sample_dir, sample):
    rows = (
        queries.document_languages(spark, sample_dir)
        .join(sample("documents"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    matches = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(matches) >= 0.97 * len(matches) > 0


def test_quality_accuracy_on_held_out_split(spark, sample_dir, sample):
    rows = (
        queries.quality_scores(spark, sample_dir)
        .join(sample("labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    matches = [row.predicted == row.quality for row in rows if row.held_out]
    assert sum(matches) >= 0.9 * len(matches) > 0
