"""Export job that runs the standard analyses on the published tables and writes each as CSV."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from wardlens.operators.columns import union_with_label
from wardlens.plans.dashboards import analyses
from wardlens.plans.transform.publish import DETAIL_TABLE, MASTER_TABLE, ProcessedZone
from wardlens.runtime import files
from wardlens.runtime.session import run_concurrently
from wardlens.sources.csv_files import read_text_csv, write_csv

log = logging.getLogger(__name__)

# Maps each extract name to its analysis function and published input tables.
EXTRACTS: dict[str, tuple[Callable[..., DataFrame], list[str]]] = {
    "top_hospitals": (analyses.top_hospitals, [MASTER_TABLE]),
    "rating_distribution": (analyses.rating_distribution, [MASTER_TABLE]),
    "tier_by_region": (analyses.tier_by_region, [MASTER_TABLE]),
    "penalty_by_state": (analyses.penalty_by_state, [MASTER_TABLE]),
    "readmissions_by_condition": (analyses.readmissions_by_condition, [DETAIL_TABLE]),
    "chronic_readmitters": (analyses.chronic_readmitters, [MASTER_TABLE, DETAIL_TABLE]),
    "spending_by_state": (analyses.spending_by_state, [MASTER_TABLE]),
    "cost_quality_quartiles": (analyses.cost_quality_quartiles, [MASTER_TABLE]),
    "spending_quartile_summary": (analyses.spending_quartile_summary, [MASTER_TABLE]),
    "ownership_summary": (analyses.ownership_summary, [MASTER_TABLE]),
}


def register_views(spark: SparkSession, processed_dir: str) -> dict[str, DataFrame]:
    """Register ``hospital_master`` and ``readmissions_detail`` as temporary views."""
    zone = ProcessedZone(spark, processed_dir)
    tables = {name: zone.read(name) for name in (MASTER_TABLE, DETAIL_TABLE)}
    for name, df in tables.items():
        df.drop("row_seq").createOrReplaceTempView(name)
    return tables


def export_extracts(
    spark: SparkSession, processed_dir: str, extracts_dir: str
) -> dict[str, DataFrame]:
    """Overwrite ``<name>.csv`` for every extract, and return each read back as string columns.

    The published tables are opened once, so all extracts use the same snapshot.
    """
    tables = register_views(spark, processed_dir)

    def export_extract(name: str) -> DataFrame:
        analysis, input_tables = EXTRACTS[name]
        result = analysis(*[tables[table_name] for table_name in input_tables])
        output_path = files.child_path(extracts_dir, f"{name}.csv")
        write_csv(result, output_path)
        log.info("Exported %s", output_path)
        return read_text_csv(spark, output_path, result.columns)

    return dict(zip(EXTRACTS, run_concurrently(spark, export_extract, EXTRACTS)))


def describe_extracts(extracts: dict[str, DataFrame]) -> DataFrame:
    """Return the row, column and null cell counts for each extract."""
    return union_with_label(
        {name: _describe_extract(df) for name, df in extracts.items()}, "extract_name"
    )


def _describe_extract(df: DataFrame) -> DataFrame:
    column_count = lit(len(df.columns)).cast("long")
    non_null_count = sum(count(name) for name in df.columns)
    return df.agg(
        count("*").alias("row_count"),
        column_count.alias("column_count"),
        (count("*") * column_count - non_null_count).alias("empty_cells"),
    )
