"""Profile raw string columns to find values that cleaning would silently convert to null."""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    length,
    lit,
    min_by,
    posexplode,
    struct,
    translate,
    trim,
    try_divide,
    when,
)

from wardlens import lookups, schemas
from wardlens.functions.aggregates import sum_or_zero
from wardlens.functions.labels import flag_above
from wardlens.functions.text import parse_number
from wardlens.operators.columns import union_with_label
from wardlens.operators.rows import filter_not_null
from wardlens.plans.quality.suites import MAX_NULL_FRACTION
from wardlens.plans.transform.cleaning import READMISSION_METRIC_COLUMNS
from wardlens.runtime.small import create_small_dataframe

NUMERIC_FIELDS = {
    schemas.DIRECTORY: ("hospital_overall_rating",),
    schemas.READMISSIONS: READMISSION_METRIC_COLUMNS,
    schemas.TIMELY_CARE: ("score",),
    schemas.SPENDING: ("score",),
    schemas.OUTCOMES: ("score",),
}

CODED_FIELDS = {
    "state": lookups.STATE_REGION,
    "hospital_ownership": lookups.OWNER_CATEGORY,
}


def profile_columns(
    raw_tables: Mapping[str, DataFrame], threshold: float = MAX_NULL_FRACTION
) -> DataFrame:
    """Compute null, suppressed and distinct counts, maximum length and mode per string column."""
    string_tables = {
        name: df.select(*[column for column, dtype in df.dtypes if dtype == "string"])
        for name, df in raw_tables.items()
    }
    counts_df = _count_column_values(string_tables)
    # Add a zero-count row per column so that empty tables still appear in the profile.
    placeholders = [
        (name, column, None, 0)
        for name in string_tables
        for column in string_tables[name].columns
    ]
    counts_df = counts_df.unionByName(
        create_small_dataframe(counts_df.sparkSession, placeholders, counts_df.schema)
    )

    value = col("raw_value")
    row_count = col("row_count")
    mode_sort_key = when(value.isNotNull(), struct(-row_count, value))
    profile_df = counts_df.groupBy("dataset", "column_name").agg(
        F.sum(row_count).alias("row_count"),
        sum_or_zero(when(value.isNull(), row_count)).alias("null_count"),
        sum_or_zero(when(value == lookups.SUPPRESSED, row_count)).alias(
            "suppressed_count"
        ),
        count(value).alias("distinct_count"),
        F.max(length(value)).cast("long").alias("max_length"),
        min_by(value, mode_sort_key).alias("top_value"),
    )
    missing_fraction = try_divide(
        col("null_count") + col("suppressed_count"), row_count
    )
    return profile_df.withColumn(
        "over_threshold", flag_above(missing_fraction, threshold)
    )


def find_unparsed_values(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find unparseable values in numeric fields, excluding the categorical emergency volume measure."""
    numeric_tables = {}
    for name, df in raw_tables.items():
        if name == schemas.TIMELY_CARE:
            df = df.filter(~col("measure_id").eqNullSafe(lookups.VOLUME_MEASURE))
        numeric_tables[name] = df.select(*NUMERIC_FIELDS[name])
    counts_df = filter_not_null(_count_column_values(numeric_tables), "raw_value")
    return counts_df.filter(parse_number("raw_value").isNull())


def find_unmapped_codes(directory_df: DataFrame) -> DataFrame:
    """Find state and ownership values missing from the lookups.

    A known code is suggested when it differs only in case or surrounding spaces.
    """
    codes_df = create_small_dataframe(
        directory_df.sparkSession,
        [
            (field, code.lower(), code)
            for field, lookup in CODED_FIELDS.items()
            for code in lookup
        ],
        schemas.columns(
            column_name=schemas.TEXT, folded=schemas.TEXT, code=schemas.TEXT
        ),
    )
    counts_df = _count_column_values(
        {schemas.DIRECTORY: directory_df.select(*CODED_FIELDS)}
    )
    return (
        filter_not_null(counts_df, "raw_value")
        .withColumn(
            "folded", translate(trim("raw_value"), ascii_uppercase, ascii_lowercase)
        )
        .join(codes_df, ["column_name", "folded"], "left")
        .filter(~col("raw_value").eqNullSafe(col("code")))
        .select(
            "column_name",
            "raw_value",
            "row_count",
            col("code").alias("suggested_value"),
        )
    )


def _count_column_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute value counts for every column, using one scan and one shuffle per table."""

    def count_values(df: DataFrame) -> DataFrame:
        unpivoted_df = df.select(
            posexplode(array(*df.columns)).alias("place", "raw_value")
        )
        counts_df = unpivoted_df.groupBy("place", "raw_value").agg(
            count("*").alias("row_count")
        )
        column_name = lit(df.columns)[col("place")]
        return counts_df.select(
            column_name.alias("column_name"), "raw_value", "row_count"
        )

    return union_with_label({name: count_values(df) for name, df in tables.items()})
