"""Read and write the validation report, a JSON document with one human-readable entry per check."""

import json
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, explode, posexplode

from wardlens.runtime import files

REPORT_SCHEMA = """
    run_timestamp string,
    datasets map<string, struct<
        checks: array<struct<`check`: string, status: string, detail: string>>,
        status: string
    >>,
    overall_status string
"""


def report_path(processed_dir: str) -> str:
    """Return the report path for a directory of published tables."""
    return files.child_path(processed_dir, "data_quality_report.json")


def write_report(
    spark: SparkSession, path: str, checks: Sequence[Row], status: str
) -> None:
    """Overwrite the report, preserving check order. Its size is bounded by the number of rules."""
    datasets = {}
    for row in checks:
        section = datasets.setdefault(
            row.dataset, {"checks": [], "status": row.dataset_status}
        )
        entry = {"check": row.check_name, "status": row.status, "detail": row.detail}
        section["checks"].append(entry)
    report = {
        "run_timestamp": datetime.now(timezone.utc).isoformat(),
        "datasets": datasets,
        "overall_status": status,
    }
    files.write_text(spark, path, json.dumps(report, indent=2) + "\n")


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved report and flatten it to one row per check."""
    report_df = spark.read.json(path, REPORT_SCHEMA, multiLine=True, mode="FAILFAST")
    sections_df = report_df.select(
        "overall_status", explode("datasets").alias("dataset", "section")
    )
    return sections_df.select(
        "*", posexplode("section.checks").alias("index", "line")
    ).select(
        "dataset",
        (col("index") + 1).cast("long").alias("check_no"),
        col("line.check").alias("check_name"),
        "line.status",
        "line.detail",
        col("section.status").alias("dataset_status"),
        "overall_status",
    )
