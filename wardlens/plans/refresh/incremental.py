"""Incrementally upsert readmission results into the published tables without rereading raw data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, when

from wardlens.operators.columns import select_available
from wardlens.operators.joins import HotKeys, salted_join
from wardlens.plans.history.records import get_latest_results
from wardlens.plans.transform.master import rollup_readmissions, with_readmission_rate
from wardlens.plans.transform.publish import (
    DETAIL_TABLE,
    MASTER_TABLE,
    STATE_SUMMARY_TABLE,
    ProcessedZone,
)
from wardlens.plans.transform.summaries import summarise_states
from wardlens.runtime.session import run_concurrently
from wardlens.runtime.workspace import materialize

RESULT_KEY = ["facility_id", "measure_name"]


def get_latest_year_results(releases: DataFrame) -> DataFrame:
    """Return the current records for the latest fiscal year in the feed."""
    latest_year = releases.agg(F.max("fiscal_year")).first()[0]
    return get_latest_results(releases.filter(col("fiscal_year") == latest_year))


def upsert_results(zone: ProcessedZone, results: DataFrame) -> DataFrame:
    """Upsert one result per hospital and diagnosis group into the published tables.

    Each result replaces all detail rows with the same key, and only the affected hospitals are
    re-aggregated. The upsert is idempotent, so a run that fails between table writes is safe to
    retry. Returns the stored hospital master table with a ``refreshed`` flag.
    """
    detail = zone.read(DETAIL_TABLE)
    master = zone.read(MASTER_TABLE)
    results = materialize(select_available(results, detail.columns))
    upsert_keys = results.select(*RESULT_KEY, lit(True).alias("is_result"))
    unchanged = salted_join(detail, upsert_keys, on=RESULT_KEY).filter(
        isnull("is_result")
    )
    merged = unchanged.unionByName(results.withColumn("is_result", lit(True)), True)

    detail_hot_keys, master_hot_keys = (
        HotKeys.of(table, ["facility_id"]) for table in (detail, master)
    )
    affected_ids = results.select("facility_id").distinct()
    metrics = materialize(
        rollup_readmissions(detail_hot_keys.join(merged, affected_ids, how="inner"))
    )
    penalty_flags = metrics.select("facility_id", "is_penalized")
    updated_tables = {
        DETAIL_TABLE: _overwrite_metrics(
            merged.drop("is_result"), penalty_flags, detail_hot_keys
        ),
        MASTER_TABLE: _overwrite_metrics(
            master, with_readmission_rate(metrics), master_hot_keys
        ),
    }
    zone.mark_outdated([*updated_tables, STATE_SUMMARY_TABLE])
    _, stored_master = run_concurrently(
        zone.spark, lambda item: zone.write(*item), updated_tables.items()
    )
    if zone.can_read(STATE_SUMMARY_TABLE):
        zone.write(STATE_SUMMARY_TABLE, summarise_states(stored_master))

    refreshed_flags = affected_ids.withColumn("refreshed", lit(True))
    return master_hot_keys.join(stored_master, refreshed_flags).fillna(
        {"refreshed": False}
    )


def _overwrite_metrics(
    df: DataFrame, metrics: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Overwrite the metric columns of matching hospitals, even where the new value is null."""
    metric_columns = [name for name in metrics.columns if name != "facility_id"]
    updates = metrics.select("facility_id", struct(*metric_columns).alias("new"))
    update = col("new")
    values = {
        name: when(update.isNull(), col(name)).otherwise(update[name])
        for name in metric_columns
    }
    return hot_keys.join(df, updates).withColumns(values).drop("new")
