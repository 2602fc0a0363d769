"""Lookup, flag and binning expressions. Flags are never null: null input returns false."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    from_json,
    lit,
    try_element_at,
    when,
)

from wardlens import lookups
from wardlens.functions import ColumnOrName, column


def first_matching_label(
    rules: Iterable[tuple[Column, str]], default: str | None = None
) -> Column:
    """Return the label of the first matching rule, or ``default``. Null conditions do not match."""
    first_rule, *remaining_rules = rules
    case_expr = when(*first_rule)
    for condition, label in remaining_rules:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def all_matching_labels(rules: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of all matching rules, in order; empty if none match."""
    return concat_ws(",", *[when(condition, name) for name, condition in rules.items()])


def map_code_to_label(
    code: ColumnOrName, labels: dict[str, str] | dict[int, str]
) -> Column:
    """Map a code to its label, returning null for unknown codes.

    The mapping is passed as a single literal, which Spark constant-folds into a map.
    """
    label_map = from_json(lit(json.dumps(labels)), "map<string, string>")
    return try_element_at(label_map, column(code).cast("string"))


def map_region(state: ColumnOrName) -> Column:
    """Map a state code to its federal health region."""
    return map_code_to_label(state, lookups.STATE_REGION)


def map_ownership(ownership: ColumnOrName) -> Column:
    """Map an ownership description to its category."""
    return map_code_to_label(ownership, lookups.OWNER_CATEGORY)


def describe_measure(measure_id: ColumnOrName) -> Column:
    """Return the display name of a key care measure."""
    return map_code_to_label(measure_id, lookups.KEY_MEASURES)


def bucket_labels(
    value: ColumnOrName, edges: Sequence[float], labels: Sequence[str]
) -> Column:
    """Label values using right-inclusive bins. The first bin also includes its lower edge."""
    bins = zip(edges[1:], labels, strict=True)
    bin_label = first_matching_label(
        (column(value) <= upper, label) for upper, label in bins
    )
    return when(column(value) >= edges[0], bin_label)


def quality_tier(star_rating: ColumnOrName) -> Column:
    """Map a star rating to its quality tier, returning null outside the range 0 to 5."""
    return bucket_labels(star_rating, lookups.TIER_EDGES, lookups.TIER_LABELS)


def flag_membership(value: ColumnOrName, members: Iterable[str]) -> Column:
    """Flag values that are in ``members``."""
    return coalesce(column(value).isin(*members), lit(False))


def flag_yes(answer: ColumnOrName) -> Column:
    """Flag answers equal to ``yes``, ignoring case. Whitespace is not trimmed."""
    return coalesce(column(answer).rlike(r"(?i)\Ayes\z"), lit(False))


def flag_above(value: ColumnOrName, threshold: float = 1.0) -> Column:
    """Flag values strictly greater than ``threshold``."""
    return coalesce(column(value) > threshold, lit(False))
