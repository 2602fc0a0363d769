"""Queries that find duplicate and conflicting hospitals in a folder of raw datasets."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.plans.identity import duplicates, matching
from wardlens.plans.inputs import Inputs
from wardlens.runtime.workspace import fresh_dir
from wardlens.schemas import DIRECTORY, MEASURE_DATASETS
from wardlens.sources.tables import read_table, read_tables


def deduplicate_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first directory row for each hospital and write the rest to a side table."""
    directory = read_table(spark, data_dir, DIRECTORY)
    deduplicated, _ = duplicates.deduplicate(
        directory, fresh_dir(spark, "deduplicated")
    )
    return deduplicated


def source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hospitals whose name or state in a measure dataset differs from the directory."""
    measure_tables = read_tables(spark, data_dir, MEASURE_DATASETS)
    return duplicates.find_source_conflicts(
        measure_tables, Inputs(spark, data_dir).listed
    )


def similar_hospital_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely duplicates: different ids with near-identical names in the same ZIP code."""
    return matching.find_similar_pairs(Inputs(spark, data_dir).listed)


def linked_facility_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each id to a group of ids that likely refer to the same hospital."""
    return matching.cluster_linked_facilities(Inputs(spark, data_dir).hospitals)
