"""The ten standard dashboard analyses over the hospital and readmission detail tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from wardlens.functions.aggregates import exact_mean
from wardlens.functions.labels import map_code_to_label, first_matching_label
from wardlens.functions.numeric import round_half_away, safe_percent
from wardlens.operators.distribution import describe_groups, share_of_partition
from wardlens.operators.joins import HotKeys
from wardlens.operators.rows import (
    filter_not_null,
    global_ntile,
    having_all,
    sort_rows,
    top_k,
)

MEAN_RATIO = "avg_excess_readmission_ratio"
RATIO = "excess_readmission_ratio"

QUARTILE_FRACTIONS = {"p25_err": 0.25, "median_err": 0.5, "p75_err": 0.75}

# Dashboard labels for the spending quartiles.
QUARTILE_LABELS = {
    1: "Lowest Spending",
    2: "Below Average",
    3: "Above Average",
    4: "Highest Spending",
}

# A chronic readmitter must report at least this many conditions, all with excess readmissions.
CHRONIC_MIN_CONDITIONS = 4


def classify_performance_quadrant() -> Column:
    """Classify a hospital by star rating and readmissions. A mean ratio of 1 counts as high."""
    high_rating = col("star_rating") >= 4
    low_rating = col("star_rating") < 3
    high_readmissions = col(MEAN_RATIO) >= 1
    quadrants = [
        (high_rating & ~high_readmissions, "High Quality / Low Readmissions"),
        (high_rating & high_readmissions, "High Quality / High Readmissions"),
        (low_rating & high_readmissions, "Low Quality / High Readmissions"),
    ]
    return first_matching_label(quadrants, default="Mixed Performance")


def top_hospitals(master: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` hospitals by star rating, then by lowest mean readmission ratio."""
    output_cols = [
        "facility_id",
        "hospital_name",
        "city",
        "state",
        "hospital_type",
        "ownership_category",
        "star_rating",
        MEAN_RATIO,
        "readmission_rate",
        "mspb_score",
    ]
    order = ["-star_rating", MEAN_RATIO, *_get_tie_breakers(master, output_cols)]
    top_rated = top_k(filter_not_null(master, "star_rating"), k, *order)
    return top_rated.select(
        *output_cols, classify_performance_quadrant().alias("performance_quadrant")
    )


def rating_distribution(hospitals: DataFrame) -> DataFrame:
    """Return the star rating distribution of rated hospitals in each ownership category."""
    keys = ["ownership_category", "star_rating"]
    shares = share_of_partition(
        filter_not_null(hospitals, *keys), keys[:1], keys[1:]
    ).select(
        *keys,
        col("row_count").alias("hospital_count"),
        safe_percent("row_count", "partition_count", 1).alias("pct_of_ownership_type"),
    )
    return sort_rows(shares, *keys)


def tier_by_region(master: DataFrame) -> DataFrame:
    """Summarize hospitals, readmission rate and spending by region and tier, including unrated."""
    tier_stats = (
        filter_not_null(master, "hhs_region")
        .groupBy("hhs_region", "quality_tier")
        .agg(
            count("*").alias("hospital_count"),
            _mean_readmission_percent(),
            _rounded_mean("mspb_score", 4).alias("avg_spending_ratio"),
        )
    )
    return sort_rows(tier_stats, "hhs_region", "quality_tier")


def penalty_by_state(master: DataFrame) -> DataFrame:
    """Return each state's penalty rate among hospitals reporting readmissions, highest first."""
    hospital_count = count("*")
    penalized_count = count_if("is_penalized")
    state_stats = (
        filter_not_null(master, "is_penalized")
        .groupBy("state")
        .agg(
            hospital_count.alias("total_hospitals"),
            penalized_count.alias("penalized_count"),
            safe_percent(penalized_count, hospital_count, 1).alias("penalty_rate_pct"),
            _rounded_mean(MEAN_RATIO, 4).alias("avg_err"),
            F.sum("total_discharges").alias("total_state_discharges"),
        )
    )
    return sort_rows(state_stats, "-penalty_rate_pct", "state")


def readmissions_by_condition(detail: DataFrame) -> DataFrame:
    """Return the ratio's mean and exact quartiles and the pooled readmission rate per condition."""
    condition_stats = describe_groups(
        filter_not_null(detail, RATIO),
        ["measure_name"],
        RATIO,
        QUARTILE_FRACTIONS,
        sums={
            "total_readmissions": col("number_of_readmissions"),
            "total_discharges": col("number_of_discharges"),
        },
        distinct="facility_id",
    )
    summary = condition_stats.select(
        "measure_name",
        col("distinct_count").alias("hospitals_reporting"),
        round_half_away("mean", 4).alias("avg_err"),
        *[round_half_away(name, 4).alias(name) for name in QUARTILE_FRACTIONS],
        "total_readmissions",
        "total_discharges",
        safe_percent("total_readmissions", "total_discharges", 2).alias(
            "raw_readmission_rate_pct"
        ),
    )
    return sort_rows(summary, "-avg_err", "measure_name")


def chronic_readmitters(
    hospitals: DataFrame,
    detail: DataFrame,
    k: int = 25,
    min_conditions: int = CHRONIC_MIN_CONDITIONS,
) -> DataFrame:
    """Return the ``k`` worst hospitals with excess readmissions for every reported condition.

    Each ratio counts once per matching row in ``hospitals``. Both sides are pre-aggregated and
    their counts multiplied, so duplicate keys do not cause join fan-out.
    """
    hospital_keys = ["facility_id", "hospital_name", "state", "ownership_category"]
    always_excess = having_all(
        filter_not_null(detail, RATIO),
        ["facility_id"],
        col(RATIO) > 1,
        1,
        _rounded_mean(RATIO, 4).alias("avg_err_all_conditions"),
        round_half_away(F.max(RATIO), 4).alias("worst_err"),
    )
    hospital_counts = hospitals.groupBy(*hospital_keys).agg(count("*").alias("copies"))
    condition_count = col("copies") * col("row_count")
    chronic = (
        HotKeys.of(hospitals, ["facility_id"])
        .join(hospital_counts, always_excess, how="inner")
        .filter(condition_count >= min_conditions)
        .select(
            *hospital_keys,
            condition_count.alias("conditions_reported"),
            condition_count.alias("conditions_above_expected"),
            "avg_err_all_conditions",
            "worst_err",
        )
    )
    return top_k(chronic, k, "-avg_err_all_conditions", *hospital_keys)


def spending_by_state(master: DataFrame) -> DataFrame:
    """Summarize each state's spending ratios and share of hospitals above the national median."""
    hospital_count = count("*")
    above_median_count = count_if("above_national_median")
    state_stats = (
        filter_not_null(master, "mspb_score")
        .groupBy("state")
        .agg(
            hospital_count.alias("hospitals"),
            _rounded_mean("mspb_score", 4).alias("avg_mspb"),
            round_half_away(F.min("mspb_score"), 4).alias("min_mspb"),
            round_half_away(F.max("mspb_score"), 4).alias("max_mspb"),
            above_median_count.alias("above_median_count"),
            safe_percent(above_median_count, hospital_count, 1).alias(
                "pct_above_median"
            ),
        )
    )
    return sort_rows(state_stats, "-avg_mspb", "state")


def cost_quality_quartiles(master: DataFrame) -> DataFrame:
    """Assign national quartiles to rated and scored hospitals (1 = lowest cost or best rating)."""
    output_cols = [
        "facility_id",
        "hospital_name",
        "state",
        "star_rating",
        "mspb_score",
        MEAN_RATIO,
        "ownership_category",
        "hospital_type",
    ]
    with_spending_quartile = _assign_spending_quartiles(
        filter_not_null(master, "star_rating"), output_cols
    )
    rating_order = ["-star_rating", *_get_tie_breakers(master, output_cols)]
    with_quartiles = global_ntile(
        with_spending_quartile, 4, rating_order, "quality_quartile"
    )
    return with_quartiles.select(*output_cols, "spending_quartile", "quality_quartile")


def spending_quartile_summary(master: DataFrame) -> DataFrame:
    """Summarize outcomes by spending quartile, dropping unrated hospitals only after binning."""
    with_quartiles = _assign_spending_quartiles(
        master, ["star_rating", MEAN_RATIO, "readmission_rate"]
    )
    label = map_code_to_label("spending_quartile", QUARTILE_LABELS).alias(
        "quartile_label"
    )
    quartile_stats = (
        filter_not_null(with_quartiles, "star_rating")
        .groupBy("spending_quartile", label)
        .agg(
            count("*").alias("hospital_count"),
            _rounded_mean("mspb_score", 4).alias("avg_mspb"),
            _rounded_mean("star_rating", 2).alias("avg_star_rating"),
            _rounded_mean(MEAN_RATIO, 4).alias("avg_err"),
            _mean_readmission_percent(),
        )
    )
    return sort_rows(quartile_stats, "spending_quartile")


def ownership_summary(master: DataFrame) -> DataFrame:
    """Summarize each ownership category, with all its hospitals as the penalty rate denominator."""
    ownership_stats = (
        filter_not_null(master, "ownership_category")
        .groupBy("ownership_category")
        .agg(
            count("*").alias("hospitals"),
            _rounded_mean("star_rating", 2).alias("avg_stars"),
            _rounded_mean("mspb_score", 4).alias("avg_spending"),
            _rounded_mean(MEAN_RATIO, 4).alias("avg_readmission_ratio"),
            safe_percent(count_if("is_penalized"), count("*"), 1).alias("penalty_rate"),
            F.sum("total_discharges").alias("total_discharges"),
        )
    )
    return sort_rows(ownership_stats, "-avg_stars", "ownership_category")


def _rounded_mean(col_name: str, decimals: int) -> Column:
    return round_half_away(exact_mean(col_name), decimals)


def _mean_readmission_percent() -> Column:
    return round_half_away(exact_mean("readmission_rate") * 100, 2).alias(
        "avg_readmission_pct"
    )


def _get_tie_breakers(master: DataFrame, fallback_cols: list[str]) -> list[str]:
    """Return tie-breakers: facility ID, then file order if known, otherwise ``fallback_cols``."""
    return [
        "facility_id",
        *(["row_seq"] if "row_seq" in master.columns else fallback_cols),
    ]


def _assign_spending_quartiles(master: DataFrame, output_cols: list[str]) -> DataFrame:
    order = ["mspb_score", *_get_tie_breakers(master, output_cols)]
    scored = filter_not_null(master, "mspb_score").select(
        *dict.fromkeys([*order, *output_cols])
    )
    return global_ntile(scored, 4, order, "spending_quartile")
