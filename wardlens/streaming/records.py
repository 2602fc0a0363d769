"""Streaming cleaning and deduplication of readmission records, with no limit on lateness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp

from wardlens.functions.aggregates import varies
from wardlens.operators.joins import choose_join_strategy, salted_join
from wardlens.plans.transform.cleaning import parse_readmissions
from wardlens.runtime.workspace import materialize
from wardlens.schemas import (
    BIGINT,
    FLAG,
    INT,
    NUMBER,
    READMISSION_RELEASES,
    TEXT,
    columns,
)
from wardlens.streaming.job import FeedJob

DIRECTORY_LOOKUP_COLUMNS = ("state", "hhs_region", "ownership_category")

CLEANED_READMISSIONS_SCHEMA = columns(
    record_id=BIGINT,
    facility_id=TEXT,
    fiscal_year=INT,
    measure_name=TEXT,
    excess_readmission_ratio=NUMBER,
    has_excess_readmissions=FLAG,
    **dict.fromkeys(DIRECTORY_LOOKUP_COLUMNS, TEXT),
)


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row only in the first micro-batch that contains it. Requires update mode.

    ``dropDuplicates`` would shuffle all duplicates of a record to the same task, whereas partial
    aggregation combines them before the shuffle. The aggregate tracks each record's range of batch
    timestamps, and the record is new while that range covers a single batch.
    """
    timestamped_df = df.withColumn("_batch_time", current_timestamp())
    flagged_df = timestamped_df.groupBy(*df.columns).agg(
        varies("_batch_time").alias("_came_before")
    )
    return flagged_df.filter(~col("_came_before")).drop("_came_before")


class CleanReadmissionsJob(FeedJob):
    """Appends parsed, deduplicated records enriched with hospital state, region and ownership."""

    schema = READMISSION_RELEASES

    def __init__(self, spark: SparkSession, path: str, directory_df: DataFrame):
        super().__init__(spark, path)
        self._directory = materialize(
            directory_df.select("facility_id", *DIRECTORY_LOOKUP_COLUMNS)
        )
        self._join = choose_join_strategy(self._directory)

    def plan(self, feed_df: DataFrame) -> DataFrame:
        feed_cols = [
            name
            for name in CLEANED_READMISSIONS_SCHEMA.names
            if name not in DIRECTORY_LOOKUP_COLUMNS
        ]
        return deduplicate_stream(parse_readmissions(feed_df).select(*feed_cols))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # A salted join reads its input twice. Materialize it so the stateful operator runs once.
        records_df = materialize(batch_df) if self._join is salted_join else batch_df
        enriched_df = self._join(records_df, self._directory, on=["facility_id"])
        self.batch_log("cleaned").write(enriched_df, batch_id)

    def result(self) -> DataFrame:
        """Return one row per record. Corrections do not overwrite the original records."""
        return (
            self.batch_log("cleaned").read(CLEANED_READMISSIONS_SCHEMA).drop("batch_id")
        )
