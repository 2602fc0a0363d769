"""Extract, transform and validate in one restartable run."""

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from wardlens.errors import ExtractionError
from wardlens.operators.checks import Rule
from wardlens.plans.extract.landing import Delivery, ingest_all
from wardlens.plans.quality.gate import QualityGateResult, run_quality_gate
from wardlens.plans.quality.suites import SUITES
from wardlens.plans.transform.publish import REQUIRED_COLUMNS, publish
from wardlens.runtime import files

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FullRefreshJob:
    """A full refresh of the ``raw`` and ``processed`` zones of a warehouse directory.

    Each completed stage writes a marker file under the run ID. Rerunning with the same ID skips
    those stages and reuses their output; a new ID runs every stage from scratch.
    """

    spark: SparkSession
    warehouse_dir: str
    run_id: str
    renames: Mapping[str, str] | None = None

    @property
    def raw_dir(self) -> str:
        """Landing directory for the raw datasets."""
        return files.child_path(self.warehouse_dir, "raw")

    @property
    def processed_dir(self) -> str:
        """Output directory for the published tables and the validation report."""
        return files.child_path(self.warehouse_dir, "processed")

    def run(
        self, delivery: Delivery, suites: Mapping[str, Sequence[Rule]] = SUITES
    ) -> QualityGateResult:
        """Run extract and transform unless already complete, then return the quality gate result."""
        self.extract(delivery)
        self.transform()
        return run_quality_gate(self.spark, self.processed_dir, suites)

    def extract(self, delivery: Delivery) -> None:
        """Ingest the datasets. Raise if a required one fails, rather than use a stale copy."""
        if self._is_finished("extract"):
            return
        load_errors = {
            load.dataset: load.error for load in ingest_all(delivery, self.raw_dir)
        }
        required_dataset_errors = {
            name: load_errors.get(name, "not registered") for name in REQUIRED_COLUMNS
        }
        failures = [
            f"{name} ({error})"
            for name, error in required_dataset_errors.items()
            if error
        ]
        if failures:
            raise ExtractionError(
                f"Required datasets did not land: {', '.join(failures)}"
            )
        self._finish("extract")

    def transform(self) -> None:
        """Publish the ingested datasets, leaving missing columns for the quality gate to report."""
        if self._is_finished("transform"):
            return
        options = {"keep_order": True, "renames": self.renames, "fill_absent": True}
        publish(self.spark, self.raw_dir, self.processed_dir, **options)
        self._finish("transform")

    def _marker(self, stage: str) -> str:
        run_dir = files.child_path(
            files.child_path(self.warehouse_dir, "runs"), self.run_id
        )
        return files.child_path(run_dir, f"{stage}.json")

    def _is_finished(self, stage: str) -> bool:
        finished = files.exists(self.spark, self._marker(stage))
        if finished:
            log.info("Run %s has already finished its %s stage", self.run_id, stage)
        return finished

    def _finish(self, stage: str) -> None:
        metadata = {"finished_at": datetime.now(timezone.utc).isoformat()}
        files.write_text(self.spark, self._marker(stage), json.dumps(metadata))
