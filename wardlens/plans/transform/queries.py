"""Reports that clean and publish tables from a directory of raw datasets."""

from pyspark.sql import DataFrame, SparkSession

from wardlens import schemas
from wardlens.plans.inputs import Inputs
from wardlens.plans.transform import cleaning
from wardlens.plans.transform.master import rollup_readmissions
from wardlens.plans.transform.publish import describe_published, publish
from wardlens.plans.transform.summaries import summarise_regions, summarise_states
from wardlens.runtime.workspace import fresh_dir
from wardlens.sources.csv_files import read_typed_csv, write_csv
from wardlens.sources.tables import read_table


def clean_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all directory rows with a padded id, numeric rating, ownership category and region."""
    return cleaning.clean_hospitals(read_table(spark, data_dir, schemas.DIRECTORY))


def clean_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readmission rows with numeric metrics, an excess flag and a hospital penalty flag."""
    return cleaning.clean_readmissions(
        read_table(spark, data_dir, schemas.READMISSIONS)
    )


def clean_timely_care(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all care rows with numeric scores and key measure labels."""
    return Inputs(spark, data_dir).timely_care


def clean_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all spending rows with the parsed ratio and an above-national-median flag."""
    return Inputs(spark, data_dir).spending


def readmission_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate readmission ratios, totals and penalty flag per hospital, even if not in the directory."""
    return rollup_readmissions(Inputs(spark, data_dir).readmissions)


def hospital_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main dashboard table: directory rows with readmissions, spending and quality tier."""
    return Inputs(spark, data_dir).master.drop("row_seq")


def state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise ratings, penalties, spending and ownership mix by state."""
    return summarise_states(Inputs(spark, data_dir).master)


def region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise ratings, penalties, spending and ownership mix by region."""
    return summarise_regions(Inputs(spark, data_dir).master)


def publish_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four tables to the shared workspace and return their summary statistics."""
    return describe_published(publish(spark, data_dir, fresh_dir(spark, "processed")))


def scan_processed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the hospital master table to CSV and read it back with the declared schema."""
    export_dir = fresh_dir(spark, "hospital_master")
    write_csv(hospital_master(spark, data_dir), export_dir)
    return read_typed_csv(spark, export_dir, schemas.HOSPITAL_MASTER)
