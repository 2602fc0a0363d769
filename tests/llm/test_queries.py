"""Tests for the corpus queries and pipeline on the sample tables."""

import html
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.compare import assert_matches_sql, assert_rows, collect_rows
from tests.llm.brute_force import compute_contamination, jaccard_groups
from wardlens.llm import queries


@pytest.fixture
def given(sample_dir):
    return lambda name: pq.read_table(f"{sample_dir}/{name}.parquet").to_pandas()


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_documents, queries.benchmark_contamination]
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), query.__name__, sample_dir)


def test_language_accuracy_on_held_out_set(spark, sample_dir, given):
    predictions = (
        queries.document_languages(spark, sample_dir)
        .toPandas()
        .merge(given("documents"))
    )
    assert list(predictions.held_out) == [
        zlib.crc32(b"%d" % n) % 4 == 2 for n in predictions.doc_id
    ]
    held_out = predictions[predictions.held_out]
    assert (held_out.lang_pred == held_out.lang).mean() >= 0.97


def test_quality_acceptance_rates_on_held_out_set(spark, sample_dir, given):
    predictions = (
        queries.document_quality(spark, sample_dir).toPandas().merge(given("labels"))
    )
    assert list(predictions.held_out) == [
        zlib.crc32(b"%d" % n) % 3 == 1 for n in predictions.doc_id
    ]
    acceptance_rates = (
        predictions[predictions.held_out].groupby("quality").predicted.mean()
    )
    assert acceptance_rates[0] <= 0.1 and acceptance_rates[1] >= 0.98


def test_extracts_article_text_from_every_page(spark, sample_dir, given):
    def extract_article(page_html: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    expected = [
        (page.page_id, extract_article(page.html))
        for page in given("pages").itertuples()
    ]
    assert_rows(
        queries.page_texts(spark, sample_dir).select("page_id", "text"), expected
    )


def test_each_stage_processes_previous_stage_output(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "fresh_dir", lambda *_: str(tmp_path))
    sharded = corpus_pipeline.run(spark, sample_dir).toPandas()
    tables = [pq.read_table(tmp_path / name) for name, _ in corpus_pipeline.STAGES[:-1]]
    columns = pq.read_schema(f"{sample_dir}/documents.parquet").names
    assert all(table.column_names == columns for table in tables)
    filtered, deduplicated, decontaminated, mixed = (
        collect_rows(table.select(["doc_id", "text"])) for table in tables
    )

    canonical_ids = {
        doc_id
        for doc_id, _, canonical_id in jaccard_groups(filtered, 5, 80)
        if doc_id == canonical_id
    }
    assert_rows(deduplicated, [row for row in filtered if row[0] in canonical_ids])
    benchmark_rows = collect_rows(pq.read_table(f"{sample_dir}/benchmark.parquet"))
    overlaps = compute_contamination(deduplicated, benchmark_rows, 13)
    contaminated_ids = {
        doc_id
        for doc_id, n_words, n_matched, _ in overlaps
        if n_matched and 20 * n_matched >= n_words
    }
    assert_rows(
        decontaminated, [row for row in deduplicated if row[0] not in contaminated_ids]
    )
    assert 700 < len(decontaminated) < len(deduplicated) < len(filtered) < 900

    word_counts = [
        sum(len(text.split()) for _, text in rows) for rows in (decontaminated, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.02)
    assert set(mixed) <= set(decontaminated) and max(Counter(mixed).values()) == 2
    assert_rows(sharded[["doc_id", "text"]].to_numpy().tolist(), mixed)
    slots = sharded.groupby("shard").slot.apply(sorted)
    assert list(slots.index) == list(range(40)) and all(
        s == list(range(len(s))) for s in slots
    )


def test_pipeline_handles_empty_tables(spark, sample_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
