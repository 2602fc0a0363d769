"""Tests that sketch-based estimates stay within tolerance of the exact results."""

import math
from bisect import bisect_left
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql.functions import col, lit, when

from tests.compare import collect_rows, run_sql
from wardlens.lookups import STATE_REGION
from wardlens.plans.dashboards import estimates, queries
from wardlens.plans.quality.keys import find_heavy_hitters


@pytest.fixture(params=["sample_dir", "messy_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_condition_quartiles_are_within_one_percent_rank_error(spark, data_dir):
    ratios = defaultdict(list)
    for row in run_sql("clean_readmissions", data_dir).to_pylist():
        if row["excess_readmission_ratio"] is not None:
            ratios[row["measure_name"]].append(row["excess_readmission_ratio"])
    approx_rows = collect_rows(queries.approx_condition_quartiles(spark, data_dir))
    assert {name: count for name, count, *_ in approx_rows} == {
        k: len(v) for k, v in ratios.items()
    }
    for name, count, *quartiles in approx_rows:
        sorted_ratios = sorted(ratios[name])
        for quantile, estimate in zip([0.25, 0.5, 0.75], quartiles):
            min_rank = max(math.floor((quantile - 0.01) * count), 1)
            max_rank = min(math.ceil((quantile + 0.01) * count) + 1, count)
            assert (
                sorted_ratios[min_rank - 1] <= estimate <= sorted_ratios[max_rank - 1]
            )


def test_totals_do_not_double_count_hospitals(spark, data_dir):
    ids_by_group = defaultdict(list)
    for row in run_sql("clean_timely_care", data_dir).to_pylist():
        if None not in (row["facility_id"], row["measure_id"], row["score_numeric"]):
            region = STATE_REGION.get(row["state"], "Unknown")
            for group_key in product([region, None], [row["measure_id"], None]):
                ids_by_group[group_key].append(row["facility_id"])
    approx_rows = collect_rows(queries.approx_hospitals_reporting(spark, data_dir))
    assert len(approx_rows) == len(ids_by_group)
    for region, measure, row_count, hospital_count in approx_rows:
        assert row_count == len(ids_by_group[region, measure])
        assert hospital_count == pytest.approx(
            len(set(ids_by_group[region, measure])), rel=0.05, abs=2
        )


def test_tied_spending_scores_share_a_quartile(spark, data_dir):
    exact_table = run_sql("cost_index", data_dir).select(["facility_id", "mspb_score"])
    scores = sorted(exact_table["mspb_score"].to_pylist())
    approx_rows = collect_rows(queries.approx_spending_quartiles(spark, data_dir))
    assert sorted(row[:2] for row in approx_rows) == sorted(collect_rows(exact_table))
    assert len({row[1:] for row in approx_rows}) == len(set(scores))
    for _, score, quartile in approx_rows:
        pct_rank = bisect_left(scores, score) / len(scores)
        tol = 0.01 + 1 / len(scores)
        assert (
            math.floor(4 * (pct_rank - tol))
            <= quartile - 1
            <= math.floor(4 * (pct_rank + tol))
        )


def test_sketches_stay_accurate_at_high_cardinality(spark):
    row_id = col("id")
    key = (
        when(row_id % 3 == 0, 417)
        .when(row_id >= 295_500, 418)
        .otherwise(row_id + 1_000)
    )
    care_df = spark.range(300_000, numPartitions=7).select(
        key.cast("string").alias("facility_id"),
        *[lit("TX").alias(name) for name in ("state", "measure_id", "score_numeric")],
    )
    heavy_hitters = collect_rows(find_heavy_hitters({"care": care_df}))
    assert sorted(heavy_hitters) == [
        ("care", "000417", 100_000, 300_000),
        ("care", "000418", 3_000, 300_000),
    ]
    for *_, hospital_count in collect_rows(
        estimates.estimate_hospitals_reporting(care_df)
    ):
        assert hospital_count == pytest.approx(197_002, rel=0.03)
