"""Refresh jobs that read a directory of input tables and write to the shared workspace."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardlens.plans.extract.landing import Delivery
from wardlens.plans.refresh.full import FullRefreshJob
from wardlens.plans.refresh.incremental import upsert_results, get_latest_year_results
from wardlens.plans.transform.publish import (
    DETAIL_TABLE,
    MASTER_TABLE,
    STATE_SUMMARY_TABLE,
    ProcessedZone,
    publish,
)
from wardlens.runtime.workspace import fresh_dir
from wardlens.schemas import RESULT_FEED
from wardlens.sources.tables import read_table


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh from downloaded files; return the state summary with the quality gate status."""
    job = FullRefreshJob(spark, fresh_dir(spark, "warehouse"), run_id="initial")
    gate_result = job.run(Delivery.read(spark, data_dir))
    state_summary = ProcessedZone(spark, job.processed_dir).read(STATE_SUMMARY_TABLE)
    return state_summary.withColumn("gate_status", lit(gate_result.status))


def master_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the tables, upsert the latest year's results, and return the stored hospital metrics."""
    zone = ProcessedZone(spark, fresh_dir(spark, "processed"))
    publish(spark, data_dir, zone.path, [MASTER_TABLE, DETAIL_TABLE])
    results = get_latest_year_results(read_table(spark, data_dir, RESULT_FEED))
    return upsert_results(zone, results).select(
        "facility_id",
        "avg_excess_readmission_ratio",
        "max_excess_readmission_ratio",
        "total_discharges",
        "total_readmissions",
        "diagnosis_groups_reported",
        "is_penalized",
        "readmission_rate",
        "mspb_score",
        "refreshed",
    )
