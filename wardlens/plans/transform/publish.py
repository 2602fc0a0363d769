"""The transform job: clean the raw datasets and publish the analysis-ready tables."""

import logging
from collections import ChainMap
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import partial
from operator import call

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from wardlens import schemas
from wardlens.errors import ConfigurationError
from wardlens.operators.columns import require_columns, union_with_label
from wardlens.operators.joins import HotKeys
from wardlens.plans.transform import cleaning
from wardlens.plans.transform.master import (
    first_spending,
    join_metrics,
    aggregate_readmissions_by_id,
)
from wardlens.plans.transform.summaries import summarise_states
from wardlens.runtime import files
from wardlens.runtime.session import run_concurrently
from wardlens.runtime.workspace import materialize
from wardlens.sources.csv_files import read_raw_csv, write_csv
from wardlens.sources.stored import VersionedTable
from wardlens.sources.tables import read_tables

log = logging.getLogger(__name__)

Tables = Mapping[str, DataFrame]

MASTER_TABLE = "hospital_master"
STATE_SUMMARY_TABLE = "state_summary"
DETAIL_TABLE = "readmissions_detail"
CARE_TABLE = "timely_effective_care"

# Raw datasets that each published table depends on.
SOURCE_DATASETS = {
    MASTER_TABLE: (schemas.DIRECTORY, schemas.READMISSIONS, schemas.SPENDING),
    STATE_SUMMARY_TABLE: (schemas.DIRECTORY, schemas.READMISSIONS, schemas.SPENDING),
    DETAIL_TABLE: (schemas.READMISSIONS,),
    CARE_TABLE: (schemas.TIMELY_CARE,),
}

# Raw columns required for publishing. All other columns are optional.
REQUIRED_COLUMNS = {
    schemas.DIRECTORY: (
        "facility_id",
        "state",
        "hospital_ownership",
        "hospital_overall_rating",
    ),
    schemas.READMISSIONS: (
        "facility_id",
        "number_of_discharges",
        "number_of_readmissions",
        "excess_readmission_ratio",
    ),
    schemas.TIMELY_CARE: ("facility_id",),
    schemas.SPENDING: ("row_seq", "facility_id", "score"),
}

TABLE_SCHEMAS = {
    MASTER_TABLE: schemas.HOSPITAL_MASTER,
    STATE_SUMMARY_TABLE: schemas.STATE_SUMMARY,
    DETAIL_TABLE: schemas.READMISSIONS_DETAIL,
}

# Key column and main measure column of each published table.
KEY_AND_MEASURE_COLUMNS = {
    MASTER_TABLE: ("facility_id", "star_rating"),
    STATE_SUMMARY_TABLE: ("state", "avg_star_rating"),
    DETAIL_TABLE: ("facility_id", "excess_readmission_ratio"),
    CARE_TABLE: ("facility_id", "score_numeric"),
}


@dataclass(frozen=True)
class ProcessedZone:
    """Directory of published tables, each stored as a typed table and exported as ``<name>.csv``.

    Also supports reading CSV-only directories written by other tools.
    """

    spark: SparkSession
    path: str

    def has(self, name: str) -> bool:
        """Return whether the CSV export exists and, for a typed table, is complete and up to date."""
        if not self._table(name).exists():
            return files.exists(self.spark, self.export_path(name))
        is_outdated = files.exists(self.spark, self._outdated_marker(name))
        return files.exists(self.spark, self._export_marker(name)) and not is_outdated

    def can_read(self, name: str) -> bool:
        """Return whether the table has been published, even if its last export did not finish."""
        return self._table(name).exists() or self.has(name)

    def read(self, name: str) -> DataFrame:
        """Read a published table, casting any columns in its declared schema to their declared types."""
        table = self._table(name)
        df = (
            table.read()
            if table.exists()
            else read_raw_csv(self.spark, self.export_path(name))
        )
        present_fields = [
            field for field in TABLE_SCHEMAS.get(name, ()) if field.name in df.columns
        ]
        fields_to_cast = [
            f for f in present_fields if df.schema[f.name].dataType != f.dataType
        ]
        return df.withColumns(
            {f.name: col(f.name).try_cast(f.dataType) for f in fields_to_cast}
        )

    def mark_outdated(self, names: Collection[str]) -> None:
        """Mark tables as outdated so they fail the quality gate until rewritten.

        Jobs call this before writing, so a partial failure cannot let a mix of old and new tables pass.
        """
        for name in names:
            if files.exists(self.spark, self._export_marker(name)):
                files.write_text(self.spark, self._outdated_marker(name), "")

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and its CSV export, and return the stored DataFrame."""
        stored = self._table(name).replace(df)
        observation = Observation()
        observed = stored.drop("row_seq").observe(observation, count("*").alias("rows"))
        write_csv(observed, self.export_path(name))
        files.write_text(self.spark, self._export_marker(name), "")
        log.info("Published %s: %d rows", name, observation.get["rows"])
        return stored

    def export_path(self, name: str) -> str:
        """Return the path of a table's CSV export."""
        return files.child_path(self.path, f"{name}.csv")

    def _table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, files.child_path(self.path, name))

    def _outdated_marker(self, name: str) -> str:
        return files.child_path(self.export_path(name), "_OUTDATED")

    def _export_marker(self, name: str) -> str:
        return files.child_path(
            self.export_path(name), f"_OF_VERSION_{self._table(name).version()}"
        )


def publish(
    spark: SparkSession,
    raw_dir: str,
    processed_dir: str,
    tables: Collection[str] = tuple(SOURCE_DATASETS),
    keep_order: bool = False,
    renames: Mapping[str, str] | None = None,
    fill_absent: bool = False,
) -> dict[str, DataFrame]:
    """Build and overwrite the published tables, and return the stored DataFrames by name.

    All inputs and their required columns are validated before any write. With ``keep_order``, the
    typed master table retains ``row_seq``, which rankings use to order duplicate hospital rows.
    ``renames`` maps raw columns renamed upstream to their canonical names. With ``fill_absent``,
    a column missing from every landed file is read as null, even if it is required.
    """
    unknown = sorted(set(tables) - set(SOURCE_DATASETS))
    if unknown:
        raise ConfigurationError(f"Not published tables: {', '.join(unknown)}")
    if files.is_same_location(spark, raw_dir, processed_dir):
        raise ConfigurationError(
            "Publishing into the raw folder would overwrite a raw dataset"
        )
    required_datasets = [
        name
        for name in REQUIRED_COLUMNS
        if any(name in SOURCE_DATASETS[t] for t in tables)
    ]
    raw = read_tables(
        spark,
        raw_dir,
        required_datasets,
        renames,
        {} if fill_absent else REQUIRED_COLUMNS,
    )
    for name, table in raw.items():
        require_columns(table, REQUIRED_COLUMNS[name], name)

    zone = ProcessedZone(spark, processed_dir)
    zone.mark_outdated(tables)
    jobs = [
        partial(_publish_care, zone, raw, tables),
        partial(_publish_readmissions, zone, raw, tables, keep_order),
    ]
    published = ChainMap(*run_concurrently(spark, call, jobs))
    return {name: published[name] for name in tables}


def describe_published(tables: dict[str, DataFrame]) -> DataFrame:
    """Count the rows, columns, distinct keys and non-null main measure values of each table."""
    return union_with_label(
        {name: _describe_table(name, df) for name, df in tables.items()}, "table_name"
    )


def _publish_care(zone: ProcessedZone, raw: Tables, wanted: Collection[str]) -> Tables:
    if CARE_TABLE not in wanted:
        return {}
    return {
        CARE_TABLE: zone.write(
            CARE_TABLE, cleaning.clean_timely_care(raw[schemas.TIMELY_CARE])
        )
    }


def _publish_readmissions(
    zone: ProcessedZone, raw: Tables, wanted: Collection[str], keep_order: bool
) -> Tables:
    """Publish tables that depend on readmissions, reusing one rollup for metrics, flags and hot keys."""
    if schemas.READMISSIONS not in raw:
        return {}
    parsed = cleaning.parse_readmissions(raw[schemas.READMISSIONS])
    rollup = materialize(aggregate_readmissions_by_id(parsed))

    def publish_detail() -> Tables:
        if DETAIL_TABLE not in wanted:
            return {}
        hot_keys = HotKeys.from_counts(
            rollup, ["facility_id"], col("diagnosis_groups_reported")
        )
        flagged = hot_keys.join(parsed, rollup.select("facility_id", "is_penalized"))
        return {DETAIL_TABLE: zone.write(DETAIL_TABLE, flagged)}

    def publish_master_and_summary() -> Tables:
        if schemas.DIRECTORY not in raw:
            return {}
        hospitals = cleaning.clean_hospitals(raw[schemas.DIRECTORY], keep_order)
        spending = first_spending(cleaning.clean_spending(raw[schemas.SPENDING]))
        master = join_metrics(hospitals, rollup, spending)
        published = {}
        if MASTER_TABLE in wanted:
            master = published[MASTER_TABLE] = zone.write(MASTER_TABLE, master)
        if STATE_SUMMARY_TABLE in wanted:
            published[STATE_SUMMARY_TABLE] = zone.write(
                STATE_SUMMARY_TABLE, summarise_states(master)
            )
        return published

    return ChainMap(
        *run_concurrently(
            zone.spark, call, [publish_master_and_summary, publish_detail]
        )
    )


def _describe_table(name: str, df: DataFrame) -> DataFrame:
    key, measure = KEY_AND_MEASURE_COLUMNS[name]
    return df.agg(
        count("*").alias("row_count"),
        lit(len(df.columns)).cast("long").alias("column_count"),
        count_distinct(key).alias("distinct_keys"),
        count(measure if measure in df.columns else lit(None)).alias("measured_rows"),
    )
