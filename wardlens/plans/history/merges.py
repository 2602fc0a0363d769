"""Tables maintained incrementally by upserting batches of feed records.

A merge keeps the latest record per key across the table and the batch. That makes it idempotent
and independent of batch boundaries and arrival order.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, isnull, lit, struct, when

from wardlens.functions.labels import all_matching_labels, first_matching_label
from wardlens.operators.columns import union_all
from wardlens.operators.rows import filter_not_null
from wardlens.plans.history.records import ATTRIBUTES, RESULT_KEY, get_latest_records
from wardlens.plans.transform.cleaning import parse_hospitals, parse_readmissions
from wardlens.runtime import files
from wardlens.runtime.session import run_concurrently
from wardlens.runtime.small import empty_table
from wardlens.runtime.workspace import get_shared_dir
from wardlens.schemas import (
    BIGINT,
    INT,
    NUMBER,
    READMISSION_RELEASES,
    TEXT,
    columns,
    extend_schema,
)
from wardlens.sources.stored import BatchLog, VersionedTable

RESULTS_SCHEMA = columns(
    facility_id=TEXT,
    fiscal_year=INT,
    measure_name=TEXT,
    record_id=BIGINT,
    number_of_discharges=NUMBER,
    number_of_readmissions=NUMBER,
    excess_readmission_ratio=NUMBER,
)


@dataclass(frozen=True)
class CurrentDirectory:
    """One row per hospital with its latest attributes and its change type against the baseline."""

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        """Return whether the table has been initialized."""
        return self._table.exists()

    def start(self, hospitals: DataFrame) -> None:
        """Initialize the table with the given hospitals as the baseline."""
        baseline = hospitals.withColumns(
            {
                "release_date": lit(None).cast("date"),
                "record_id": lit(None).cast("long"),
            }
        )
        self._store(baseline.withColumn("at_start", struct(*ATTRIBUTES)))

    def merge(self, hospital_releases: DataFrame) -> None:
        """Upsert a batch, keeping each hospital's latest record by release date, then record ID."""
        records = filter_not_null(parse_hospitals(hospital_releases), "facility_id")
        combined = self._table.read().unionByName(records, allowMissingColumns=True)
        latest = F.max(struct("release_date", "record_id", *ATTRIBUTES)).alias("latest")
        merged = combined.groupBy("facility_id").agg(
            latest, F.max("at_start").alias("at_start")
        )
        self._store(merged.select("facility_id", "latest.*", "at_start"))

    def read(self) -> DataFrame:
        """Return the current state of the table."""
        return self._table.read().drop("record_id", "at_start")

    @property
    def _table(self) -> VersionedTable:
        return VersionedTable(self.spark, self.path)

    def _store(self, df: DataFrame) -> None:
        baseline = col("at_start")
        change_rules = [
            (baseline.isNull(), "inserted"),
            (baseline != struct(*ATTRIBUTES), "updated"),
        ]
        change_type = first_matching_label(change_rules, default="unchanged").alias(
            "change_type"
        )
        output_columns = [
            "facility_id",
            *ATTRIBUTES,
            "release_date",
            change_type,
            "record_id",
            baseline,
        ]
        self._table.replace(df.select(*output_columns))


@dataclass(frozen=True)
class ReadmissionHistory:
    """The latest results for all fiscal years. Each year is stored and rewritten independently."""

    spark: SparkSession
    path: str

    def merge(self, readmission_releases: DataFrame, batch_id: int) -> None:
        """Upsert a batch into the affected years, and quarantine records with a missing key.

        The batch is read once and staged with one partition per year and one for rejected records.
        """
        null_checks = {
            "missing_id": isnull("facility_id"),
            "missing_measure": isnull("measure_name"),
        }
        year_partition = concat(lit("year"), "fiscal_year")
        labeled = readmission_releases.withColumn(
            "reasons", all_matching_labels(null_checks)
        ).withColumn(
            "shelf", when(col("reasons") == "", year_partition).otherwise("rejects")
        )
        with files.temporary_folder(
            self.spark, get_shared_dir(self.spark), "batch"
        ) as staging_dir:
            labeled.write.mode("append").parquet(staging_dir, partitionBy="shelf")
            staged = self.spark.read.schema(labeled.schema).parquet(staging_dir)

            def write_partition(partition: str) -> None:
                records = staged.filter(col("shelf") == partition).drop("shelf")
                if partition == "rejects":
                    self._quarantine.write(records, batch_id)
                else:
                    self._merge_year(partition.removeprefix("year"), records)

            year_dirs = files.list_names(self.spark, staging_dir, "shelf=year*")
            run_concurrently(
                self.spark,
                write_partition,
                ["rejects", *[name.removeprefix("shelf=") for name in year_dirs]],
            )

    def read(self) -> DataFrame:
        """Return the latest results for all fiscal years."""
        years = files.list_names(self.spark, self._years_dir)
        yearly_results = [
            self._year(year).read_or_empty(RESULTS_SCHEMA) for year in years
        ]
        return union_all([empty_table(self.spark, RESULTS_SCHEMA), *yearly_results])

    def rejected(self) -> DataFrame:
        """Return the quarantined records with their rejection reasons and batch ID."""
        return self._quarantine.read(extend_schema(READMISSION_RELEASES, reasons=TEXT))

    @property
    def _quarantine(self) -> BatchLog:
        return BatchLog(self.spark, files.child_path(self.path, "quarantine"))

    @property
    def _years_dir(self) -> str:
        return files.child_path(self.path, "years")

    def _merge_year(self, year: str, records: DataFrame) -> None:
        table = self._year(year)
        parsed = parse_readmissions(records).select(*RESULTS_SCHEMA.names)
        table.replace(
            get_latest_records(
                table.read_or_empty(RESULTS_SCHEMA).union(parsed), RESULT_KEY
            )
        )

    def _year(self, year: str) -> VersionedTable:
        return VersionedTable(self.spark, files.child_path(self._years_dir, year))
