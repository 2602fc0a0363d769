"""Registry of built-in reports. Each takes a SparkSession and a directory of input tables."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardlens.plans.dashboards import queries as dashboards
from wardlens.plans.explore import fields, groups, storage, ungated
from wardlens.plans.extract import queries as extract
from wardlens.plans.history import queries as history
from wardlens.plans.identity import queries as identity
from wardlens.plans.models import queries as models
from wardlens.plans.quality import queries as quality
from wardlens.plans.refresh import queries as refresh
from wardlens.plans.scorecards import queries as scorecards
from wardlens.plans.transform import queries as transform
from wardlens.streaming import queries as streaming

Report = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    *(extract, transform, quality, refresh, streaming),
    *(dashboards, scorecards, identity, history, models),
    *(fields, groups, storage, ungated),
)


def discover_reports() -> dict[str, Report]:
    """Return all public functions defined in the report modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
