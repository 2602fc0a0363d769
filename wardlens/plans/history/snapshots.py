"""Point-in-time hospital snapshots at each quarter end, for reproducing historical dashboards.

Snapshots use arrival time rather than event time, so late-arriving records and corrections never
change a past snapshot. Each feed is scanned once, regardless of the number of quarters.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, get, lead, lit, struct

from wardlens.errors import ConfigurationError
from wardlens.functions.dates import quarter_end, utc_date
from wardlens.operators.rows import filter_not_null, keep_last
from wardlens.plans.history.records import LISTING_KEY, RESULT_KEY
from wardlens.plans.transform.cleaning import parse_hospitals, parse_readmissions
from wardlens.plans.transform.master import build_readmission_aggregates
from wardlens.runtime import files
from wardlens.runtime.small import empty_table
from wardlens.schemas import DATE, FLAG, INT, NUMBER, TEXT, columns

SNAPSHOT_SCHEMA = columns(
    as_of=DATE,
    facility_id=TEXT,
    release_date=DATE,
    state=TEXT,
    ownership_category=TEXT,
    star_rating=NUMBER,
    fiscal_year=INT,
    avg_excess_readmission_ratio=NUMBER,
    total_discharges=NUMBER,
    is_penalized=FLAG,
)
SNAPSHOT_KEY = ["as_of", "facility_id"]


@dataclass(frozen=True)
class QuarterlySnapshots:
    """A Parquet table with one partition for each quarter in which directory records arrived."""

    spark: SparkSession
    path: str

    def rebuild(
        self,
        listings: DataFrame,
        results: DataFrame,
        quarters: Collection[str] | None = None,
    ) -> DataFrame:
        """Overwrite the given quarters (e.g. ``2025Q1``, default all) and return the full table."""
        end_dates = _get_quarter_end_dates(listings)
        if unknown_quarters := sorted(set(quarters or ()) - set(end_dates)):
            raise ConfigurationError(
                f"No directory record was received in {', '.join(unknown_quarters)}"
            )
        if as_of_dates := [
            end_dates[quarter]
            for quarter in (end_dates if quarters is None else quarters)
        ]:
            self._replace(
                build_as_of_snapshots(listings, results, as_of_dates), as_of_dates
            )
        return self.read()

    def read(self) -> DataFrame:
        """Read all stored quarters, or return an empty DataFrame if the table does not exist."""
        if not files.exists(self.spark, self.path):
            return empty_table(self.spark, SNAPSHOT_SCHEMA)
        return (
            self.spark.read.schema(SNAPSHOT_SCHEMA)
            .parquet(self.path)
            .select(*SNAPSHOT_SCHEMA.names)
        )

    def _replace(self, df: DataFrame, as_of_dates: Sequence[date]) -> None:
        observation = Observation()
        writer = df.observe(observation, collect_set("as_of").alias("days")).write
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, "overwrite", "as_of"
        )
        # Dynamic overwrite skips partitions with no new rows, so clear those explicitly.
        for as_of in set(as_of_dates) - set(observation.get["days"]):
            empty_df = empty_table(self.spark, SNAPSHOT_SCHEMA).drop("as_of")
            empty_df.write.parquet(
                files.child_path(self.path, f"as_of={as_of}"), "overwrite"
            )


def build_as_of_snapshots(
    listings: DataFrame, results: DataFrame, as_of_dates: Sequence[date]
) -> DataFrame:
    """Return each hospital's latest listing and fiscal year of results received by each UTC date."""
    listings = filter_not_null(parse_hospitals(listings), *LISTING_KEY)
    results = filter_not_null(parse_readmissions(results), *RESULT_KEY)
    date_array = lit(sorted(set(as_of_dates)))
    listing_order = struct("release_date", "record_id")
    hospitals = _get_latest_as_of(
        _filter_received_by(listings, as_of_dates),
        ["facility_id"],
        listing_order,
        date_array,
    )
    yearly_totals = _compute_yearly_totals(
        _filter_received_by(results, as_of_dates)
    ).repartition("facility_id")
    latest_totals = _get_latest_as_of(
        yearly_totals, ["facility_id"], col("fiscal_year"), date_array
    )
    return hospitals.join(latest_totals, SNAPSHOT_KEY, "left").select(
        *SNAPSHOT_SCHEMA.names
    )


def _filter_received_by(feed: DataFrame, as_of_dates: Sequence[date]) -> DataFrame:
    """Keep records received on or before any as-of date, adding the earliest one as ``since``."""
    received_date = utc_date("received_at")
    first_as_of = get(
        F.filter(lit(sorted(set(as_of_dates))), lambda as_of: as_of >= received_date), 0
    )
    return feed.filter(received_date <= max(as_of_dates)).withColumn(
        "since", first_as_of
    )


def _compute_yearly_totals(results: DataFrame) -> DataFrame:
    """Compute totals per hospital and fiscal year for each ``since`` date on which records changed.

    Most years are filed once and never corrected, so this yields far fewer rows than computing
    totals for every as-of date.
    """
    year_key = ["facility_id", "fiscal_year"]
    change_dates = collect_set("since").over(Window.partitionBy(*year_key))
    latest_results = _get_latest_as_of(
        results, RESULT_KEY, col("record_id"), change_dates, together=year_key
    )
    return latest_results.groupBy(*year_key, col("as_of").alias("since")).agg(
        *build_readmission_aggregates()
    )


def _get_latest_as_of(
    df: DataFrame,
    key_cols: list[str],
    order: Column,
    date_array: Column,
    together: Sequence[str] = (),
) -> DataFrame:
    """Return the latest known row by ``order`` for each key and ``as_of`` date in ``date_array``.

    Ties go to the row with the later ``since``. Rows are first deduplicated to one per key and
    date, which keeps windows small even for hot keys. They are then repartitioned by the key, or
    by the subset of key columns given in ``together``.
    """
    since, until = col("since"), col("until")
    window = Window.partitionBy(*key_cols).orderBy(since)
    valid_dates = F.filter(
        "days", lambda as_of: (as_of >= since) & (until.isNull() | (as_of < until))
    )
    return (
        keep_last(df, [*key_cols, "since"], order)
        .repartition(*(together or key_cols))
        .withColumn("supersedes", order == F.max(order).over(window))
        .filter("supersedes")
        .withColumns({"until": lead(since).over(window), "days": date_array})
        .withColumn("as_of", explode(valid_dates))
    )


def _get_quarter_end_dates(listings: DataFrame) -> dict[str, date]:
    """Map each UTC quarter with arrivals to its end date. Collects at most four rows per year."""
    end_dates = (
        listings.select(quarter_end(utc_date("received_at")))
        .dropna()
        .distinct()
        .collect()
    )
    return {
        f"{end_date.year}Q{end_date.month // 3}": end_date for (end_date,) in end_dates
    }
