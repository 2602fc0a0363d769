"""Peer comparisons by state, type and ownership: totals, rankings, indices and imputation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    covar_pop,
    explode,
    lit,
    size,
    struct,
    try_divide,
    var_pop,
    when,
)

from wardlens.functions.aggregates import (
    exact_mean,
    pearson_correlation,
    true_fraction,
    varies,
)
from wardlens.functions.labels import first_matching_label
from wardlens.operators.distribution import attach_ranks, group_percentiles
from wardlens.operators.joins import choose_join_strategy
from wardlens.operators.rows import filter_not_null, sort_rows, top_k_per_group
from wardlens.plans.dashboards.analyses import MEAN_RATIO
from wardlens.runtime.workspace import materialize

FILTER_COLUMNS = ("hhs_region", "ownership_category", "quality_tier")

# Peer levels for imputation and their grouping columns, most specific first.
PEER_LEVELS = {
    "state_type": ("state", "hospital_type"),
    "type": ("hospital_type",),
    "national": (),
}

# Maps each imputed metric to the column that records the source of its value.
IMPUTATION_SOURCE_COLUMNS = {
    "star_rating": "star_source",
    MEAN_RATIO: "ratio_source",
    "mspb_score": "mspb_source",
}


def compute_totals_by_filter(master: DataFrame) -> DataFrame:
    """Compute summary metrics for every dashboard filter combination. ``All`` means unfiltered."""
    pooled_rate = try_divide(F.sum("total_readmissions"), F.sum("total_discharges"))
    return (
        master.fillna("Unknown", FILTER_COLUMNS)
        .cube(*FILTER_COLUMNS)
        .agg(
            count("*").alias("hospitals"),
            exact_mean("star_rating").alias("avg_star_rating"),
            exact_mean("mspb_score").alias("avg_mspb_score"),
            true_fraction("is_penalized").alias("penalized_share"),
            pooled_rate.alias("pooled_readmission_rate"),
        )
        .fillna("All", FILTER_COLUMNS)
    )


def state_leaders(listed_master: DataFrame, k: int = 5) -> DataFrame:
    """Return each state's top ``k`` hospitals with a valid rating, by rating then readmissions."""
    output_cols = ["facility_id", "hospital_name", "star_rating", MEAN_RATIO]
    rated = filter_not_null(listed_master, "state").filter(
        col("star_rating").between(1, 5)
    )
    order = ["-star_rating", MEAN_RATIO, "facility_id"]
    top_rated = top_k_per_group(rated, ["state"], k, order, "state_rank")
    state_counts = rated.groupBy("state").agg(count("*").alias("rated_in_state"))
    ranked = top_rated.join(state_counts, "state").select(
        "state", "state_rank", *output_cols, "rated_in_state"
    )
    return sort_rows(ranked, "state", "state_rank")


def cost_quality_correlation(master: DataFrame) -> DataFrame:
    """Correlate star rating with spending, per ownership category and overall (``All``)."""
    group_col = "ownership_category"
    category_and_all = explode(array_compact(array(col(group_col), lit("All"))))
    pairs = materialize(
        filter_not_null(master, "star_rating", "mspb_score").select(
            category_and_all.alias(group_col), "star_rating", "mspb_score"
        )
    )
    ranked = attach_ranks(
        pairs, [group_col], {"star_rating": "star_rank", "mspb_score": "cost_rank"}
    )
    slope = try_divide(covar_pop("star_rating", "mspb_score"), var_pop("mspb_score"))
    total_placeholder = master.sparkSession.range(1, numPartitions=1).select(
        lit("All").alias(group_col)
    )
    combined = ranked.unionByName(total_placeholder, allowMissingColumns=True)
    return combined.groupBy(group_col).agg(
        count("star_rating").alias("hospitals"),
        pearson_correlation("star_rating", "mspb_score").alias("pearson_r"),
        pearson_correlation("star_rank", "cost_rank").alias("spearman_r"),
        when(varies("mspb_score"), slope).alias("stars_per_unit_spending"),
    )


def cost_index(listed_master: DataFrame) -> DataFrame:
    """Compute the ratio of each hospital's spending to its state and hospital type medians."""
    output_cols = ["facility_id", "state", "hospital_type", "mspb_score"]
    scored = materialize(
        filter_not_null(listed_master, "mspb_score").select(*output_cols)
    )
    levels = {"state": ("state",), "type": ("hospital_type",)}
    indices = [
        try_divide("mspb_score", _median("mspb_score", level)).alias(
            f"{level}_cost_index"
        )
        for level in levels
    ]
    return _with_medians(scored, ["mspb_score"], levels).select(*output_cols, *indices)


def impute_metrics(listed_master: DataFrame) -> DataFrame:
    """Impute missing metrics from the most specific available peer median and record the source."""
    reported = materialize(
        listed_master.select(
            "facility_id", "state", "hospital_type", *IMPUTATION_SOURCE_COLUMNS
        )
    )
    output_cols = []
    for metric, source_col in IMPUTATION_SOURCE_COLUMNS.items():
        candidates = {
            "reported": col(metric),
            **{lvl: _median(metric, lvl) for lvl in PEER_LEVELS},
        }
        source_rules = [
            (value.isNotNull(), source) for source, value in candidates.items()
        ]
        output_cols.append(coalesce(*candidates.values()).alias(metric))
        output_cols.append(
            first_matching_label(source_rules, default="none").alias(source_col)
        )
    return _with_medians(reported, list(IMPUTATION_SOURCE_COLUMNS), PEER_LEVELS).select(
        "facility_id", *output_cols
    )


def _median(metric: str, level: str) -> Column:
    return col(f"{level}_medians")[metric]


def _with_medians(
    hospitals: DataFrame, metrics: list[str], levels: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add ``<level>_medians`` for every level. All medians come from one pass over the table."""
    peer_keys = {
        level: _peer_key(level, group_cols) for level, group_cols in levels.items()
    }
    unpivoted = hospitals.withColumn(
        "peers", explode(array(*peer_keys.values()))
    ).unpivot("peers", metrics, "metric", "value")
    medians = group_percentiles(
        filter_not_null(unpivoted, "peers", "value"),
        ["peers", "metric"],
        "value",
        {"median": 0.5},
    )
    pivot_exprs = [
        F.max(when(col("metric") == m, col("median"))).alias(m) for m in metrics
    ]
    peer_medians = materialize(
        medians.groupBy("peers").agg(struct(*pivot_exprs).alias("medians"))
    )
    join = choose_join_strategy(peer_medians)
    for level, key in peer_keys.items():
        level_medians = peer_medians.filter(col("peers")[0] == level)
        joined = join(hospitals.withColumn("peers", key), level_medians, on=["peers"])
        hospitals = joined.withColumnRenamed("medians", f"{level}_medians").drop(
            "peers"
        )
    return hospitals


def _peer_key(level: str, group_cols: Sequence[str]) -> Column:
    """Build the peer group key for one level, or null if any grouping column is null."""
    key = array(lit(level), *group_cols)
    return when(size(array_compact(key)) == size(key), key)
