"""Tests that shards are contiguous and balanced and that prefix sums are exact."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

from pyspark.sql.functions import col, lit, xxhash64

from tests.compare import assert_rows, collect_rows
from wardlens.llm.prefix_sums import with_running_totals
from wardlens.llm.sharding import assign_shards, write_shards


def test_running_totals_span_partitions(table, as_if_large):
    amounts = random.Random(1).choices(range(100), k=500)
    df = table("n int, amount long", *enumerate(amounts)).repartition(4)
    totals = with_running_totals(df, ["n"], before="amount")
    expected = zip(range(500), range(500), accumulate(amounts, initial=0))
    assert_rows(totals.select("n", "rank", "before"), expected)
    assert totals.select("part").distinct().count() == 3


def test_identical_rows_are_distributed_across_partitions(spark, as_if_large):
    identical_df = spark.range(0, 900, 1, 9).select((col("id") * 0).alias("n"))
    partition_sizes = Counter(
        collect_rows(with_running_totals(identical_df, ["n"]).select("part"))
    )
    assert len(partition_sizes) == 3 and max(partition_sizes.values()) <= 400


def test_assigns_shard_by_row_byte_midpoint(documents, as_if_large):
    texts = ["é" * size for size in random.Random(2).choices(range(300), k=600)]
    sizes = [2 * len(text) + 16 for text in texts]
    midpoints = [end - size / 2 for end, size in zip(accumulate(sizes), sizes)]
    shards = [int(midpoint / sum(sizes) * 7) for midpoint in midpoints]
    sharded_df = assign_shards(documents(*enumerate(texts)).repartition(5), 7)
    expected = [(n, shard, n - shards.index(shard)) for n, shard in enumerate(shards)]
    assert_rows(sharded_df.select("doc_id", "shard", "slot"), expected, ordered=True)


def test_splits_only_groups_larger_than_the_largest_row(documents, as_if_large):
    texts = [f"text {n % 200}" for n in range(1_000)] + ["hot"] * 700 + ["x" * 184]
    sharded_rows = assign_shards(
        documents(*enumerate(texts)), 20, group=xxhash64("text")
    ).collect()
    shards_by_text = defaultdict(set)
    shard_sizes = Counter()
    for row in sharded_rows:
        shards_by_text[row.text].add(row.shard)
        shard_sizes[row.shard] += len(row.text) + 16
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        "hot"
    ]
    assert all(
        abs(shard_sizes[shard] - shard_sizes.total() / 20) <= 200 for shard in range(20)
    )


def test_edge_case_rows_round_trip_through_parquet(
    spark, documents, cluttered, tmp_path
):
    rows = [(1, None), (2, ""), (2, ""), (3, "x" * 1_000_000), (None, "y")]
    docs = cluttered(documents(*rows)).withColumn("shard", lit("old"))
    write_shards(assign_shards(docs, 5), str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    shard_slots = [(0, 0), (0, 1), (0, 2), (2, 0), (4, 0)]
    expected = [
        (*row, *shard_slot, "extra") for row, shard_slot in zip(rows, shard_slots)
    ]
    assert_rows(stored_df.select("doc_id", "text", "shard", "slot", "size"), expected)


def test_handles_empty_input(documents):
    assert assign_shards(documents(), 3, group=col("text")).isEmpty()
