"""Test DataFrame operators against single-partition and brute-force reference implementations."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    ntile,
    nullif,
    row_number,
    spark_partition_id,
    timestamp_seconds,
    when,
)

from tests import brute_force
from tests.compare import assert_rows, collect_rows
from wardlens.errors import SchemaError
from wardlens.operators import columns, distribution, joins, rows
from wardlens.operators.components import connected_components
from wardlens.operators.similarity import find_similar_rows


def max_partition_rows(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_normalize_columns_rejects_name_collisions(table):
    assert columns.normalize_columns(table("`Facility ID` int, `a.b` int")).columns == [
        "facility_id",
        "a_b",
    ]
    with pytest.raises(SchemaError, match="score"):
        columns.normalize_columns(table("`Score (%)` int, `score #` int"))


def test_missing_columns_are_skipped_null_filled_or_reported(table):
    df = table("b int, a int", (1, 2))
    assert collect_rows(columns.select_available(df, "acb")) == [(2, 1)]
    assert collect_rows(columns.conform_columns(df, "acb")) == [(2, None, 1)]
    with pytest.raises(SchemaError, match="some lacks required columns: c, d"):
        columns.require_columns(df, "acd", "some")


def test_deduplication_keeps_first_or_last_row_regardless_of_nulls(table):
    df = table(
        "k string, seq int, v double", ("a", 2, 1.2), ("a", 1, None), (None, 3, 0.5)
    )
    assert_rows(rows.keep_first(df, ["k"], "seq"), [("a", 1, None), (None, 3, 0.5)])
    assert_rows(rows.keep_last(df, ["k"], "seq"), [("a", 2, 1.2), (None, 3, 0.5)])


def test_nulls_sort_last_in_both_directions(table):
    df = table("v int", (None,), (1,), (2,))
    assert collect_rows(rows.sort_rows(df, "v")) == [(1,), (2,), (None,)]
    assert collect_rows(rows.top_k(df, 2, "-v")) == [(2,), (1,)]


@pytest.mark.parametrize("size", [0, 3, 10, 1001])
def test_global_row_number_and_ntile_match_window_functions(spark, as_if_large, size):
    df = spark.range(size, numPartitions=4).withColumn(
        "v", nullif(col("id") % 3, lit(2))
    )
    sort_keys = ["-v", "id"]
    window = Window.orderBy(*rows.parse_sort_keys(*sort_keys))
    expected = df.select("*", ntile(4).over(window), row_number().over(window))
    actual = rows.global_row_number(
        rows.global_ntile(df, 4, sort_keys, "tile"), sort_keys, "number"
    )
    assert_rows(actual, collect_rows(expected))


def test_arrival_batches_are_ordered_and_preserve_all_rows(spark):
    events = spark.range(90).withColumn("at", timestamp_seconds(floor(col("id") / 4)))
    batches = [
        sorted(row.id for row in b.collect())
        for b in rows.split_by_arrival_time(events, "at", 3)
    ]
    assert len(batches) == 3 and all(batches)
    assert sum(batches, []) == list(range(90))


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_unsalted_join(spark, table, as_if_large, how):
    join_key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id"))
    facts = spark.range(300, numPartitions=6).select(join_key.alias("k"), "id")
    lookup = table(
        "k long, v string", (7, "hot"), (7, "twice"), (4, "cold"), (None, "never")
    )
    expected = collect_rows(facts.join(lookup, "k", how))
    assert_rows(joins.salted_join(facts, lookup, on=["k"], how=how), expected)
    assert_rows(joins.join_group_aggregates(facts, lookup, ["k"], how), expected)


@pytest.mark.parametrize("hot_key", [7, None])
def test_salted_join_spreads_duplicate_rows_across_partitions(
    spark, as_if_large, hot_key
):
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    join_key = when(col("id") % 3 == 0, lit(hot_key)).otherwise(col("id"))
    facts = spark.range(9_000, numPartitions=32).select(join_key.alias("k"))
    counts = facts.groupBy("k").count()
    unsalted = facts.join(counts, "k", "left").filter("count IS NULL OR count > 0")
    assert max_partition_rows(unsalted) > 3_000
    assert max_partition_rows(joins.salted_join(facts, counts, on=["k"])) < 1_200


def test_lookup_is_broadcast_only_within_row_and_byte_limits(table, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 2)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
    schema = "k int, v struct<notes: array<string>>"
    assert joins.choose_join_strategy(table(schema)) is not joins.salted_join
    assert (
        joins.choose_join_strategy(table(schema, (1, None), (2, {"notes": ["x"]})))
        is not joins.salted_join
    )
    assert (
        joins.choose_join_strategy(table(schema, *[(1, None)] * 3)) is joins.salted_join
    )
    assert (
        joins.choose_join_strategy(table(schema, (1, {"notes": ["x" * 100]})))
        is joins.salted_join
    )


def test_hot_keys_beyond_limit_are_still_joined(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 2)
    facts = spark.range(200, numPartitions=4).select((col("id") % 5).alias("k"))
    joined = joins.salted_join(facts, facts.groupBy("k").count(), on=["k"], how="inner")
    assert_rows(joined, [(k % 5, 40) for k in range(200)])


def test_percentiles_are_exact_across_signs_magnitudes_and_ties(table, as_if_large):
    rng = random.Random(1)
    groups = {
        None: [rng.gauss(0, 1) * 10 ** rng.randint(-12, 12) for _ in range(400)],
        "tied": [rng.choice([1.0, 1.0, 1.00001, 0.0, -0.0]) for _ in range(101)],
        "pair": [1.0, 2.0],
        "lone": [3.0],
    }
    records = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ]
    df = table("k string, v double", *records, ("void", None))
    quantiles = {
        f"p{i}": quantile for i, quantile in enumerate([0, 0.25, 0.5, 0.95, 1])
    }
    expected = [
        (k, *np.quantile(v, list(quantiles.values())).tolist())
        for k, v in groups.items()
    ]
    assert_rows(distribution.group_percentiles(df, ["k"], "v", quantiles), expected)


def test_nearly_equal_values_are_ranked_across_multiple_partitions(spark, as_if_large):
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    df = spark.range(8_000).withColumns({"k": lit("k"), "v": 7 + col("id") / 1e12})
    ranked = distribution.rank_values(df.withColumn("ties", lit(2)), ["k"], "v")
    assert_rows(
        ranked.select("id", "below", "total"),
        [(i, 2 * i, 16_000) for i in range(8_000)],
    )
    assert max_partition_rows(ranked.filter("below >= 0")) < 2_500


def test_describe_groups_includes_groups_with_only_null_values(table):
    df = table(
        "k string, v double, who string",
        ("a", 1, "x"),
        ("a", 4, "x"),
        (None, None, "y"),
    )
    stats = distribution.describe_groups(
        df, ["k"], "v", {"median": 0.5}, sums={"sum": col("v")}, distinct="who"
    )
    assert_rows(
        stats.select("k", "row_count", "distinct_count", "sum", "mean", "median"),
        [("a", 2, 1, 5.0, 2.5, 2.5), (None, 1, 1, None, None, None)],
    )


@pytest.mark.parametrize("partitions", [1, 3])
def test_group_mean_is_independent_of_summation_order(table, partitions):
    df = table("v double, x double", (1, 0.1), (2, 0.2), (3, 0.3), (3, None))
    stats = distribution.describe_groups(
        df.repartition(partitions), [], "v", {}, means={"mean_x": col("x")}
    )
    assert collect_rows(stats.select("mean", "mean_x")) == [(2.25, 0.2)]


def test_connected_components_handles_long_chains_hubs_and_cycles(table):
    rng = random.Random(2)
    chain = rng.sample(range(200), 200)
    hub_edges = [(999, spoke) for spoke in range(300, 400)]
    random_edges = [
        (rng.randrange(500, 600), rng.randrange(500, 600)) for _ in range(70)
    ]
    edges = [
        *zip(chain, chain[1:]),
        *hub_edges,
        *random_edges,
        (700, 700),
        (701, 702),
        (702, 701),
    ]
    expected = [
        pair
        for pair in brute_force.find_component_roots(edges).items()
        if len(set(pair)) == 2
    ]
    assert_rows(connected_components(table("a int, b int", *edges)), expected)


@pytest.mark.parametrize("max_distance, small_side", [(2, 32), (2, 3), (1, 3)])
def test_find_similar_rows_returns_all_pairs_in_oversized_buckets(
    table, max_distance, small_side
):
    rng = random.Random(3)

    def generate_name():
        return "".join(rng.choices("ABC", k=rng.randint(1, 5))) + rng.choice(
            ["", "HOSPITAL"]
        )

    records = [(i, rng.choice("xy"), generate_name()) for i in range(160)]
    records += [(i, "x", "SAME") for i in range(200, 212)] + [
        (300, "x", None),
        (301, None, "SAME"),
    ]
    pairs = find_similar_rows(
        table("id int, town string, name string", *records),
        col("town"),
        col("name"),
        "id",
        max_distance,
        small_side=small_side,
        rows_per_tile=4,
    )
    expected = [
        (a[0], b[0], distance)
        for a, b in combinations([row for row in records if None not in row], 2)
        if a[1] == b[1]
        and (distance := brute_force.edit_distance(a[2], b[2])) <= max_distance
    ]
    assert_rows(pairs.select(col("a.id").alias("first"), "b.id", "distance"), expected)
