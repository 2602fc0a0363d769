"""Feed latency and correction impact metrics, used to judge when figures are final."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, max_by, min_by, trunc

from wardlens.functions.aggregates import varies
from wardlens.functions.dates import utc_date
from wardlens.operators.columns import union_with_label
from wardlens.operators.distribution import describe_groups
from wardlens.operators.rows import filter_not_null
from wardlens.plans.history.records import RESULT_KEY, delay_hours, is_late
from wardlens.plans.transform.cleaning import parse_readmissions

DELAY_PERCENTILES = {
    "median_hours": 0.5,
    "p95_hours": 0.95,
    "p99_hours": 0.99,
    "max_hours": 1.0,
}


def compute_feed_latency(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Compute redelivery counts and first-delivery latency per feed and UTC issue month."""
    timestamps = {
        name: df.select("record_id", "issued_at", "received_at")
        for name, df in feeds.items()
    }
    records = (
        union_with_label(timestamps, "feed")
        .groupBy("feed", "record_id", "issued_at")
        .agg(F.min("received_at").alias("received_at"), count("*").alias("deliveries"))
        .withColumn("issue_month", trunc(utc_date("issued_at"), "month"))
        .withColumn("delay", delay_hours())
    )
    keys = ["feed", "issue_month"]
    sums = {
        "redeliveries": col("deliveries") - 1,
        "late_records": is_late().cast("long"),
    }
    monthly_stats = describe_groups(
        records, keys, "delay", DELAY_PERCENTILES, sums=sums
    )
    return monthly_stats.select(
        *keys, col("row_count").alias("records"), *sums, *DELAY_PERCENTILES
    )


def compute_correction_impact(readmission_releases: DataFrame) -> DataFrame:
    """Count corrected results and the resulting penalty changes per fiscal year.

    Compares each hospital's penalty status between its original and its latest records.
    """
    results = (
        filter_not_null(parse_readmissions(readmission_releases), *RESULT_KEY)
        .groupBy(*RESULT_KEY)
        .agg(
            varies("record_id").alias("corrected"),
            min_by("has_excess_readmissions", "record_id").alias("at_first"),
            max_by("has_excess_readmissions", "record_id").alias("now"),
        )
    )
    hospital_years = results.groupBy("facility_id", "fiscal_year").agg(
        count_if("corrected").alias("corrected"),
        bool_or("at_first").alias("at_first"),
        bool_or("now").alias("now"),
    )
    was_penalized = col("at_first")
    is_penalized = col("now")
    return hospital_years.groupBy("fiscal_year").agg(
        count("*").alias("hospitals"),
        count_if(col("corrected") > 0).alias("hospitals_corrected"),
        F.sum("corrected").alias("results_corrected"),
        count_if(was_penalized & ~is_penalized).alias("penalties_lifted"),
        count_if(is_penalized & ~was_penalized).alias("penalties_imposed"),
    )
