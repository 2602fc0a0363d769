"""Build the hospital master table by joining readmission and spending metrics to the directory.

Both measure tables are reduced to one row per hospital before the join, so a hospital with a large
share of the rows does not cause join skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from wardlens.functions.aggregates import exact_mean, group_any, sum_or_zero
from wardlens.functions.labels import quality_tier
from wardlens.functions.numeric import rounded_ratio
from wardlens.operators.columns import select_available
from wardlens.operators.joins import salted_join
from wardlens.operators.rows import filter_not_null, keep_first
from wardlens.schemas import HOSPITAL_MASTER


def listed_hospitals(directory: DataFrame) -> DataFrame:
    """Keep the first directory row per hospital. Expects padded ids and a ``row_seq`` column."""
    return keep_first(
        filter_not_null(directory, "facility_id"), ["facility_id"], "row_seq"
    )


def rollup_readmissions(readmissions: DataFrame) -> DataFrame:
    """Aggregate per hospital. Suppressed rows count as reported but do not contribute to totals."""
    return aggregate_readmissions_by_id(filter_not_null(readmissions, "facility_id"))


def aggregate_readmissions_by_id(readmissions: DataFrame) -> DataFrame:
    """Aggregate like :func:`rollup_readmissions`, but keep null ids as one additional group."""
    return readmissions.groupBy("facility_id").agg(*build_readmission_aggregates())


def build_readmission_aggregates() -> list[Column]:
    """Build the aggregate expressions for a group of parsed readmission rows."""
    return [
        exact_mean("excess_readmission_ratio").alias("avg_excess_readmission_ratio"),
        F.max("excess_readmission_ratio").alias("max_excess_readmission_ratio"),
        sum_or_zero("number_of_discharges").alias("total_discharges"),
        sum_or_zero("number_of_readmissions").alias("total_readmissions"),
        count("*").alias("diagnosis_groups_reported"),
        group_any("has_excess_readmissions").alias("is_penalized"),
    ]


def first_spending(spending: DataFrame) -> DataFrame:
    """Return each hospital's first spending row in file order, even if its score is suppressed."""
    deduplicated = keep_first(
        filter_not_null(spending, "facility_id"), ["facility_id"], "row_seq"
    )
    return deduplicated.select("facility_id", "mspb_score", "above_national_median")


def with_readmission_rate(rollup: DataFrame) -> DataFrame:
    """Add ``readmission_rate``, computed as total readmissions divided by total discharges."""
    rate = rounded_ratio("total_readmissions", "total_discharges")
    return rollup.withColumn("readmission_rate", rate)


def build_master(
    hospitals: DataFrame,
    readmissions: DataFrame | None = None,
    spending: DataFrame | None = None,
) -> DataFrame:
    """Left join hospital metrics to every directory row, including duplicate and null ids.

    Unmatched rows get null metrics. Omitting a measure table omits its columns from the output.
    """
    return join_metrics(hospitals, *_build_hospital_metrics(readmissions, spending))


def join_metrics(hospitals: DataFrame, *metric_tables: DataFrame) -> DataFrame:
    """Build the :func:`build_master` output from a precomputed rollup and deduplicated spending."""
    return _finish(salted_join(hospitals, *metric_tables, on=["facility_id"]))


def build_deduplicated_master(
    hospitals: DataFrame,
    readmissions: DataFrame | None = None,
    spending: DataFrame | None = None,
) -> DataFrame:
    """Build the :func:`build_master` output from the result of :func:`deduplicate_hospitals`.

    All join inputs are unique and already partitioned by id, so the joins add no shuffle.
    """
    for metrics in _build_hospital_metrics(readmissions, spending):
        hospitals = hospitals.join(metrics, "facility_id", "left")
    return _finish(hospitals)


def _build_hospital_metrics(
    readmissions: DataFrame | None, spending: DataFrame | None
) -> list[DataFrame]:
    steps = [(rollup_readmissions, readmissions), (first_spending, spending)]
    return [transform(table) for transform, table in steps if table is not None]


def _finish(joined: DataFrame) -> DataFrame:
    if "total_discharges" in joined.columns:
        joined = with_readmission_rate(joined)
    if "star_rating" in joined.columns:
        joined = joined.withColumn("quality_tier", quality_tier("star_rating"))
    return select_available(joined, [*HOSPITAL_MASTER.names, "row_seq"])
