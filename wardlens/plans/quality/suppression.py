"""Summarize why values are suppressed, based on the publisher's footnote codes."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    count,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from wardlens import lookups, schemas
from wardlens.functions.text import pad_key
from wardlens.operators.columns import union_with_label
from wardlens.operators.joins import join_group_aggregates
from wardlens.operators.rows import filter_not_null
from wardlens.runtime.workspace import materialize


def parse_footnote_codes(footnote_col: str) -> Column:
    """Parse a footnote into a string array of distinct numeric codes.

    If there are no codes, return ``["none"]`` for a null or blank footnote, else ``["other"]``.
    """
    tokens = transform(split(footnote_col, ","), lambda token: trim(token))
    codes = array_distinct(F.filter(tokens, lambda token: token.rlike(r"\A[0-9]++\z")))
    fallback = when(trim(footnote_col) != "", "other").otherwise("none")
    return when(size(codes) > 0, codes).otherwise(array(fallback))


def summarize_suppression_reasons(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the suppressed row count, hospital count and share of rows by measure and reason.

    A row with multiple reasons is counted under each. Every row is also counted under a null
    reason, which yields each measure's total row count in the same scan.
    """
    null_reason = array(lit(None).cast("string"))
    is_suppressed = col("figure") == lookups.SUPPRESSED
    reasons = when(is_suppressed, concat(null_reason, parse_footnote_codes("footnote")))
    hospital_id = when(isnotnull("reason"), pad_key("facility_id")).alias("hospital")
    counts_df = materialize(
        _union_raw_measures(raw_tables)
        .withColumn("reason", explode_outer(reasons))
        .groupBy("dataset", "measure", "reason", hospital_id)
        .count()
        .groupBy(struct("dataset", "measure").alias("group"), "reason")
        .agg(F.sum("count").alias("rows"), count("hospital").alias("hospitals"))
    )
    totals_df = counts_df.filter(isnull("reason")).select(
        "group", col("rows").alias("all_rows")
    )
    return join_group_aggregates(
        filter_not_null(counts_df, "reason"), totals_df, ["group"]
    ).select(
        "group.*",
        "reason",
        col("rows").alias("suppressed_rows"),
        "hospitals",
        (col("rows") / col("all_rows")).alias("share_of_rows"),
    )


def _union_raw_measures(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the facility ID, measure, primary raw value and footnote of all four measure tables."""
    column_mappings = {
        schemas.READMISSIONS: (col("measure_name"), "excess_readmission_ratio"),
        schemas.TIMELY_CARE: (col("measure_id"), "score"),
        schemas.SPENDING: (lit("MSPB"), "score"),
        schemas.OUTCOMES: (col("measure_id"), "score"),
    }
    return union_with_label(
        {
            name: raw_tables[name].select(
                "facility_id",
                measure.alias("measure"),
                col(value_col).alias("figure"),
                "footnote",
            )
            for name, (measure, value_col) in column_mappings.items()
        }
    )
