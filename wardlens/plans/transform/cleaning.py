"""Clean the raw datasets.

No rows are dropped, and out-of-range values are left for the data quality checks to detect. Only
``facility_id`` is required; a derived column is skipped when its source column is missing.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from wardlens import lookups, schemas
from wardlens.functions import labels
from wardlens.functions.text import pad_key, parse_number
from wardlens.operators.columns import (
    require_columns,
    select_available,
    union_with_label,
)
from wardlens.operators.joins import attach_group_flag

_MASTER_COLUMNS = schemas.HOSPITAL_MASTER.names
HOSPITAL_COLUMNS = tuple(_MASTER_COLUMNS[: _MASTER_COLUMNS.index("star_rating") + 1])

READMISSION_METRIC_COLUMNS = (
    "number_of_discharges",
    "number_of_readmissions",
    "excess_readmission_ratio",
    "predicted_readmission_rate",
    "expected_readmission_rate",
)


def pad_ids(raw: DataFrame) -> DataFrame:
    """Restore the leading zeros of ``facility_id``, the join key shared by all datasets."""
    require_columns(raw, ["facility_id"], "The table")
    return raw.withColumn("facility_id", pad_key("facility_id"))


def parse_hospitals(raw: DataFrame) -> DataFrame:
    """Add rating, ownership category, region and emergency flag to directory rows."""
    return _add_derived_columns(
        pad_ids(raw),
        ownership_category=(labels.map_ownership, "hospital_ownership"),
        hhs_region=(labels.map_region, "state"),
        has_emergency=(labels.flag_yes, "emergency_services"),
        star_rating=(parse_number, "hospital_overall_rating"),
    )


def clean_hospitals(raw: DataFrame, keep_order: bool = False) -> DataFrame:
    """Parse the directory and select its published columns, plus ``row_seq`` if ``keep_order``."""
    output_columns = (*HOSPITAL_COLUMNS, "row_seq") if keep_order else HOSPITAL_COLUMNS
    return select_available(parse_hospitals(raw), output_columns)


def parse_readmissions(raw: DataFrame) -> DataFrame:
    """Parse the metric columns as numbers and flag rows with more readmissions than expected."""
    parsed = _add_derived_columns(
        pad_ids(raw),
        **{name: (parse_number, name) for name in READMISSION_METRIC_COLUMNS}
    )
    return _add_derived_columns(
        parsed, has_excess_readmissions=(labels.flag_above, "excess_readmission_ratio")
    )


def flag_penalties(parsed: DataFrame) -> DataFrame:
    """Flag all rows of a hospital as penalised when any of them has excess readmissions."""
    if "has_excess_readmissions" not in parsed.columns:
        return parsed
    return attach_group_flag(
        parsed, "facility_id", "has_excess_readmissions", "is_penalized"
    )


def clean_readmissions(raw: DataFrame) -> DataFrame:
    """Parse the readmission detail rows and add the hospital-level penalty flag."""
    return flag_penalties(parse_readmissions(raw))


def clean_timely_care(raw: DataFrame) -> DataFrame:
    """Parse the care scores and label the key measures. Non-numeric scores remain in ``score``."""
    return _add_derived_columns(
        pad_ids(raw),
        score_numeric=(parse_number, "score"),
        measure_description=(labels.describe_measure, "measure_id"),
        is_key_measure=(_is_key_measure, "measure_id"),
    )


def clean_spending(raw: DataFrame) -> DataFrame:
    """Parse the spending ratio and flag values above 1, which represents the national median."""
    parsed = _add_derived_columns(pad_ids(raw), mspb_score=(parse_number, "score"))
    return _add_derived_columns(
        parsed, above_national_median=(labels.flag_above, "mspb_score")
    )


def clean_outcomes(raw: DataFrame) -> DataFrame:
    """Parse the mortality and complication rates and their case counts."""
    return _add_derived_columns(
        pad_ids(raw),
        score_numeric=(parse_number, "score"),
        cases=(parse_number, "denominator"),
    )


def union_measure_tables(
    readmissions: DataFrame, care: DataFrame, spending: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Union the cleaned measure tables as ``dataset, facility_id, measure, value, end_date``."""

    def align_schema(df: DataFrame, measure: Column, value_column: str) -> DataFrame:
        end_date = (
            col("end_date") if "end_date" in df.columns else lit(None).cast("string")
        )
        selected = df.select("facility_id", measure, value_column, end_date)
        return selected.toDF("facility_id", "measure", "value", "end_date")

    ratio_column = "excess_readmission_ratio"
    return union_with_label(
        {
            schemas.READMISSIONS: align_schema(
                readmissions, col("measure_name"), ratio_column
            ),
            schemas.TIMELY_CARE: align_schema(care, col("measure_id"), "score_numeric"),
            schemas.SPENDING: align_schema(spending, lit("MSPB"), "mspb_score"),
            schemas.OUTCOMES: align_schema(
                outcomes, col("measure_id"), "score_numeric"
            ),
        }
    )


def _is_key_measure(measure_id: str) -> Column:
    return labels.flag_membership(measure_id, lookups.KEY_MEASURES)


def _add_derived_columns(
    table: DataFrame, **column_specs: tuple[Callable[[str], Column], str]
) -> DataFrame:
    return table.withColumns(
        {
            name: transform(source)
            for name, (transform, source) in column_specs.items()
            if source in table.columns
        }
    )
