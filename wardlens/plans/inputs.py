"""Lazy access to the raw and cleaned source tables in a data folder."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from wardlens import schemas
from wardlens.plans.transform import cleaning
from wardlens.plans.transform.master import (
    build_deduplicated_master,
    build_master,
    listed_hospitals,
)
from wardlens.sources.tables import read_table


class Inputs:
    """Lazy plans over a folder of raw datasets. Only the tables that a job accesses are read."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def raw(self, table_name: str) -> DataFrame:
        """Read a source table without cleaning it."""
        return read_table(self.spark, self.data_dir, table_name)

    @cached_property
    def hospitals(self) -> DataFrame:
        """All cleaned directory rows, including ``row_seq``."""
        return cleaning.clean_hospitals(self.raw(schemas.DIRECTORY), keep_order=True)

    @cached_property
    def listed(self) -> DataFrame:
        """The directory deduplicated to the first row per hospital."""
        return listed_hospitals(self.hospitals)

    @cached_property
    def readmissions(self) -> DataFrame:
        """Parsed readmission rows, omitting the per-hospital flag to avoid a join."""
        return cleaning.parse_readmissions(self.raw(schemas.READMISSIONS))

    @cached_property
    def timely_care(self) -> DataFrame:
        """Cleaned timely care scores."""
        return cleaning.clean_timely_care(self.raw(schemas.TIMELY_CARE))

    @cached_property
    def spending(self) -> DataFrame:
        """Cleaned spending ratios."""
        return cleaning.clean_spending(self.raw(schemas.SPENDING))

    @cached_property
    def outcomes(self) -> DataFrame:
        """Cleaned mortality and complication rates."""
        return cleaning.clean_outcomes(self.raw(schemas.OUTCOMES))

    @cached_property
    def filings(self) -> DataFrame:
        """The union of the four measure tables, with the primary metric of each row."""
        tables = self.readmissions, self.timely_care, self.spending, self.outcomes
        return cleaning.union_measure_tables(*tables)

    @cached_property
    def master(self) -> DataFrame:
        """All directory rows joined to readmission and spending metrics, including ``row_seq``."""
        return build_master(self.hospitals, self.readmissions, self.spending)

    @cached_property
    def listed_master(self) -> DataFrame:
        """The master table built from the deduplicated directory."""
        return build_deduplicated_master(self.listed, self.readmissions, self.spending)
