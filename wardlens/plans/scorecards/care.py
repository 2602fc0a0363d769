"""Timely and effective care: hospital scorecards, benchmarks, ranks and outliers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    isnotnull,
    lit,
    lower,
    struct,
    trim,
    try_divide,
    when,
)

from wardlens import lookups
from wardlens.functions.aggregates import exact_mean
from wardlens.functions.labels import first_matching_label
from wardlens.functions.text import parse_number
from wardlens.operators.distribution import (
    describe_groups,
    group_percentiles,
    rank_values,
    value_counts,
)
from wardlens.operators.joins import (
    HotKeys,
    choose_join_strategy,
    join_group_aggregates,
)
from wardlens.operators.rows import filter_not_null
from wardlens.runtime.workspace import materialize

SCORE_COLUMN = "score_numeric"

# Maps each key measure with a numeric score to its scorecard column.
SCORECARD_COLUMNS = {
    "OP_18b": "ed_wait_minutes",
    "OP_22": "left_unseen_pct",
    "OP_23": "head_ct_pct",
    "IMM_3": "staff_vaccination_pct",
    "SEP_1": "sepsis_bundle_pct",
}


def build_key_measure_aggregates() -> list[Column]:
    """Build per-hospital aggregates: the mean of each key measure and the most frequent volume band."""
    measure = col("measure_id")
    means = [
        exact_mean(when(measure == measure_id, col(SCORE_COLUMN))).alias(name)
        for measure_id, name in SCORECARD_COLUMNS.items()
    ]
    band = when(measure == lookups.VOLUME_MEASURE, lower(trim("score")))
    band_counts = {
        name: count_if(band == name) for name in reversed(lookups.VOLUME_BANDS)
    }
    max_count = greatest(lit(1), *band_counts.values())
    highest_modal_band = first_matching_label(
        (count == max_count, name) for name, count in band_counts.items()
    )
    return [*means, highest_modal_band.alias("ed_volume")]


def key_measure_scorecard(care: DataFrame) -> DataFrame:
    """Pivot the key measures to one row per hospital that reports at least one of them."""
    key_measure_rows = care.filter(col("measure_id").isin(*lookups.KEY_MEASURES))
    by_hospital = filter_not_null(key_measure_rows, "facility_id").groupBy(
        "facility_id"
    )
    return by_hospital.agg(*build_key_measure_aggregates())


def compute_state_benchmarks(care: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Compute median and case-weighted scores per state and measure, plus the national weighted score."""
    cases = parse_number("sample_size")
    scores = _join_directory_state(care.withColumn("cases", cases), hospitals, "inner")
    weight = when(col("cases") > 0, col("cases"))
    state_stats = materialize(
        describe_groups(
            scores,
            ["state", "measure_id"],
            SCORE_COLUMN,
            {"median_score": 0.5},
            sums={"weight": weight, "weighted": weight * col(SCORE_COLUMN)},
            distinct="facility_id",
        )
    )
    national_stats = state_stats.groupBy("measure_id").agg(
        try_divide(F.sum("weighted"), F.sum("weight")).alias("national_weighted_score")
    )
    return choose_join_strategy(state_stats)(
        state_stats, national_stats, on=["measure_id"]
    ).select(
        "state",
        "measure_id",
        col("row_count").alias("reports"),
        col("distinct_count").alias("hospitals"),
        "median_score",
        try_divide("weighted", "weight").alias("weighted_score"),
        "national_weighted_score",
    )


def compute_percentile_ranks(care: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Compute each score's national and state percent rank within its measure.

    Ranks are computed over distinct scores, then joined back to the rows in a single join.
    """
    with_state = _join_directory_state(care, hospitals, "left")
    scores = materialize(
        with_state.select("facility_id", "state", "measure_id", SCORE_COLUMN)
    )
    keys = ["measure_id", "state"]
    state_ranks = rank_values(
        value_counts(scores, keys, SCORE_COLUMN), keys, SCORE_COLUMN
    )
    pct_rank = col("below") / greatest(col("total") - 1, lit(1))

    national_counts = state_ranks.groupBy("measure_id", SCORE_COLUMN).agg(
        F.sum("ties").alias("ties")
    )
    national_ranks = rank_values(national_counts, ["measure_id"], SCORE_COLUMN).select(
        "measure_id", SCORE_COLUMN, pct_rank.alias("national_pct_rank")
    )
    join_key = struct("measure_id", "state", SCORE_COLUMN).alias("cell")
    ranks = (
        state_ranks.withColumn("state_pct_rank", when(isnotnull("state"), pct_rank))
        .join(national_ranks, ["measure_id", SCORE_COLUMN])
        .select(join_key, "national_pct_rank", "state_pct_rank")
    )
    return join_group_aggregates(scores.select("*", join_key), ranks, ["cell"]).drop(
        "cell"
    )


def score_outliers(care: DataFrame, iqr_multiplier: float = 3.0) -> DataFrame:
    """Return scores more than ``iqr_multiplier`` IQRs below Q1 or above Q3 for their measure."""
    scores = filter_not_null(care, "measure_id").select(
        "facility_id", "measure_id", SCORE_COLUMN
    )
    q1, q3 = col("q1"), col("q3")
    fences = group_percentiles(
        scores, ["measure_id"], SCORE_COLUMN, {"q1": 0.25, "q3": 0.75}
    ).select(
        "measure_id",
        (q1 - iqr_multiplier * (q3 - q1)).alias("lower_fence"),
        (q3 + iqr_multiplier * (q3 - q1)).alias("upper_fence"),
    )
    score = col(SCORE_COLUMN)
    outlier_rules = [
        (score < col("lower_fence"), "low"),
        (score > col("upper_fence"), "high"),
    ]
    with_fences = join_group_aggregates(scores, fences, ["measure_id"], "inner")
    return filter_not_null(
        with_fences.withColumn("direction", first_matching_label(outlier_rules)),
        "direction",
    )


def ed_wait_by_volume(care: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Summarise ED waits and left-unseen rates by region and volume band, counting each hospital once."""
    departments = filter_not_null(
        key_measure_scorecard(care), "ed_volume", "ed_wait_minutes"
    ).join(
        hospitals.filter("has_emergency").select("facility_id", "hhs_region"),
        "facility_id",
    )
    keys = ["hhs_region", "ed_volume"]
    percentiles = {"median_wait": 0.5, "p90_wait": 0.9}
    means = {"avg_left_unseen_pct": col("left_unseen_pct")}
    group_stats = describe_groups(
        departments, keys, "ed_wait_minutes", percentiles, means=means
    )
    return group_stats.select(
        *keys, col("row_count").alias("hospitals"), *percentiles, *means
    )


def _join_directory_state(care: DataFrame, hospitals: DataFrame, how: str) -> DataFrame:
    """Return rows with a measure id and numeric score, taking ``state`` from the hospital directory."""
    scores = filter_not_null(care, "measure_id", SCORE_COLUMN).drop("state")
    state_lookup = hospitals.select("facility_id", "state")
    return HotKeys.of(care, ["facility_id"]).join(scores, state_lookup, how=how)
