"""Row-level validation rules that quarantine implausible readmission rows before analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, try_divide, when

from wardlens.functions.aggregates import group_any
from wardlens.functions.labels import all_matching_labels
from wardlens.operators.joins import salted_join
from wardlens.plans.quality.suites import RATE_BOUNDS, RATIO_BOUNDS
from wardlens.runtime import files
from wardlens.runtime.small import empty_table

# The published ratio has four decimal places, so allow this much deviation from predicted / expected.
RATIO_TOLERANCE = 0.001
_FLOAT_EPSILON = 1e-13


def with_rejection_reasons(
    readmissions_df: DataFrame, hospitals_df: DataFrame
) -> DataFrame:
    """Add ``is_penalized`` and ``reasons`` (the violated rules, empty if none) to parsed rows.

    A null metric does not violate a rule, so suppressed rows pass.
    """
    ratio = col("excess_readmission_ratio")
    predicted = col("predicted_readmission_rate")
    expected = col("expected_readmission_rate")
    readmission_count = col("number_of_readmissions")
    discharge_count = col("number_of_discharges")
    ratio_diff = F.abs(ratio - try_divide(predicted, expected))
    rules = {
        "missing_id": isnull("facility_id"),
        "unknown_id": isnotnull("facility_id") & isnull("is_listed"),
        "ratio_range": ~ratio.between(*RATIO_BOUNDS),
        "rate_range": ~predicted.between(*RATE_BOUNDS)
        | ~expected.between(*RATE_BOUNDS),
        "counts": (readmission_count < 0) | (readmission_count > discharge_count),
        "ratio_mismatch": (expected > 0)
        & (ratio_diff > RATIO_TOLERANCE + _FLOAT_EPSILON),
    }
    listed_ids_df = (
        hospitals_df.select("facility_id").distinct().withColumn("is_listed", lit(True))
    )
    hospital_flags_df = (
        readmissions_df.groupBy("facility_id")
        .agg(group_any("has_excess_readmissions").alias("is_penalized"))
        .join(listed_ids_df, "facility_id", "left")
    )
    joined_df = salted_join(readmissions_df, hospital_flags_df, on=["facility_id"])
    return joined_df.withColumn("reasons", all_matching_labels(rules)).drop("is_listed")


def split_readmissions(
    readmissions_df: DataFrame, hospitals_df: DataFrame, target_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Overwrite the accepted and quarantine tables, then read both back and return them.

    A single write to ``checked_readmissions`` produces the ``outcome=accepted`` and
    ``outcome=rejected`` partitions, so the rules run once and each input row is in exactly one.
    """
    spark = readmissions_df.sparkSession
    checked_df = with_rejection_reasons(readmissions_df, hospitals_df)
    outcome = when(col("reasons") == "", "accepted").otherwise("rejected")
    output_path = files.child_path(target_dir, "checked_readmissions")
    writer = checked_df.withColumn("outcome", outcome).write.partitionBy("outcome")
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
        output_path
    )

    def read_partition(partition_value: str) -> DataFrame:
        partition_path = files.child_path(output_path, f"outcome={partition_value}")
        if not files.exists(spark, partition_path):
            return empty_table(spark, checked_df.schema)
        return spark.read.schema(checked_df.schema).parquet(partition_path)

    return read_partition("accepted").drop("reasons"), read_partition("rejected")
