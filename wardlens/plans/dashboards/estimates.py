"""Sketch-based approximations for metrics whose exact computation would shuffle too much data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from wardlens.functions.labels import map_region
from wardlens.operators.rows import filter_not_null
from wardlens.plans.dashboards.analyses import QUARTILE_FRACTIONS, RATIO
from wardlens.runtime.workspace import materialize

# Maximum rank error of quantile sketches, as a fraction of the row count.
RANK_ERROR = 0.001

# 2**15 HyperLogLog registers give distinct counts a standard error of about 0.6%.
HLL_LG_CONFIG_K = 15


def estimate_condition_quartiles(
    detail: DataFrame, rank_error: float = RANK_ERROR
) -> DataFrame:
    """Estimate quartiles of the excess readmission ratio per condition."""
    approx_quartiles = percentile_approx(
        RATIO, list(QUARTILE_FRACTIONS.values()), round(1 / rank_error)
    )
    return (
        detail.groupBy("measure_name")
        .agg(count(RATIO).alias("ratio_count"), approx_quartiles.alias("quartiles"))
        .filter(col("ratio_count") > 0)
        .withColumns(
            {name: col("quartiles")[i] for i, name in enumerate(QUARTILE_FRACTIONS)}
        )
        .drop("quartiles")
    )


def estimate_hospitals_reporting(
    care: DataFrame, lg_config_k: int = HLL_LG_CONFIG_K
) -> DataFrame:
    """Estimate distinct hospitals per region and measure. A null region or measure marks a total.

    Each row is added to one HLL sketch. Totals union the sketches to avoid double counting.
    """
    region = coalesce(map_region("state"), lit("Unknown")).alias("hhs_region")
    return (
        filter_not_null(care, "facility_id", "measure_id", "score_numeric")
        .groupBy(region, "measure_id")
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("facility_id", lg_config_k).alias("ids"),
        )
        .cube("hhs_region", "measure_id")
        .agg(
            F.sum("rows").alias("reports"),
            hll_sketch_estimate(hll_union_agg("ids")).alias("hospitals"),
        )
    )


def estimate_spending_quartiles(
    listed_master: DataFrame, rank_error: float = RANK_ERROR
) -> DataFrame:
    """Assign spending quartiles from approximate cutoffs without sorting. Ties share a quartile."""
    scored = materialize(
        filter_not_null(listed_master, "mspb_score").select("facility_id", "mspb_score")
    )
    cutoffs = scored.approxQuantile("mspb_score", [0.25, 0.5, 0.75], rank_error)
    above_cutoffs = [(col("mspb_score") > cutoff).cast("long") for cutoff in cutoffs]
    return scored.withColumn(
        "spending_quartile", sum(above_cutoffs, lit(1).cast("long"))
    )
