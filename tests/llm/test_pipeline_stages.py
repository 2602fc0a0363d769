"""Tests for each corpus pipeline stage on edge-case rows. All texts are synthetic."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.compare import assert_rows, collect_rows
from tests.llm.prose import generate_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STORY = generate_text(1, 200)
LONG = generate_text(2, 60_000)
BLANK_ROWS = [(None, None), (4, None), (5, ""), (5, ""), (6, " \n")]
TEXT_ROWS = [
    (1, STORY),
    (1, STORY),
    (None, STORY),
    (2, STORY + " indeed"),
    (3, LONG),
    *BLANK_ROWS,
]


@pytest.fixture
def through(spark, sample_dir, table, cluttered):
    """Return a helper that runs a stage on (id, text) pairs and checks passthrough columns."""

    def run_stage(stage, pairs):
        docs = cluttered(table(SCHEMA, *[(*pair, None, None, None) for pair in pairs]))
        result = stage(spark, docs, sample_dir)
        num_columns = len(docs.columns)
        rows = collect_rows(result)
        assert result.columns[:num_columns] == docs.columns
        assert {row[2:num_columns] for row in rows} == {tuple(docs.first()[2:])}
        return [row[:2] + row[num_columns:] for row in rows]

    return run_stage


def test_quality_filter_depends_only_on_text(through, sample_dir):
    docs, labels = (
        pq.read_table(f"{sample_dir}/{n}.parquet") for n in ("documents", "labels")
    )
    good_texts = docs.to_pandas().merge(labels.to_pandas()).query("quality == 1").text
    good_rows = [(7, good_texts.iloc[0])] * 2 + [
        (None, good_texts.iloc[0]),
        (8, "\n".join(good_texts)),
    ]
    filtered_rows = through(corpus_pipeline.filter_quality, good_rows + BLANK_ROWS)
    assert Counter(filtered_rows) in (
        Counter(good_rows),
        Counter(good_rows + BLANK_ROWS),
    )


def test_deduplicate_keeps_one_row_per_group_and_all_blank_rows(through):
    assert_rows(
        through(corpus_pipeline.deduplicate, TEXT_ROWS),
        [(1, STORY), (3, LONG), *BLANK_ROWS],
    )


def test_decontaminate_drops_only_contaminated_rows_when_ids_are_shared(
    through, sample_dir
):
    benchmark_text = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"][0].as_py()
    contaminated_rows = [
        (1, benchmark_text),
        (1, benchmark_text),
        (None, benchmark_text),
    ]
    assert_rows(
        through(corpus_pipeline.decontaminate, TEXT_ROWS + contaminated_rows), TEXT_ROWS
    )


def test_mix_emits_each_row_of_single_source_once_or_twice(through):
    input_counts = Counter(TEXT_ROWS)
    output_counts = Counter(through(corpus_pipeline.mix, TEXT_ROWS))
    assert set(output_counts) == set(input_counts)
    assert all(
        count <= output_counts[pair] <= 2 * count
        for pair, count in input_counts.items()
    )


def test_shard_assigns_unique_slot_to_each_row(through):
    sharded_rows = through(corpus_pipeline.shard, TEXT_ROWS)
    assert_rows([row[:2] for row in sharded_rows], TEXT_ROWS)
    assert len({row[2:] for row in sharded_rows}) == len(TEXT_ROWS)
