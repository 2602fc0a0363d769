"""Helpers to select, rename and round columns, and to union DataFrames."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from fnmatch import fnmatchcase
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from wardlens.errors import SchemaError
from wardlens.functions.numeric import round_half_even
from wardlens.functions.text import normalize_name


def normalize_columns(df: DataFrame) -> DataFrame:
    """Normalize all column names. Raise ``SchemaError`` if any normalized names collide."""
    names = [normalize_name(name) for name in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise SchemaError(f"Several columns get the name: {', '.join(duplicates)}")
    return df.toDF(*names)


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise a ``SchemaError`` listing any of ``columns`` that are missing from ``df``."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise SchemaError(f"{table_name} lacks required columns: {', '.join(missing)}")


def select_available(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the listed columns in order, skipping any that do not exist."""
    return df.select(*[name for name in columns if name in df.columns])


def conform_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select exactly the listed columns, adding missing ones as null string columns."""
    missing = {
        name: lit(None).cast("string") for name in columns if name not in df.columns
    }
    return df.withColumns(missing).select(*columns)


def coalesce_renamed_columns(df: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Rename columns. If the new column already exists, fill its nulls from the old one."""
    for old, new in renames.items():
        if old in df.columns and old != new:
            value = coalesce(new, old) if new in df.columns else col(old)
            df = df.withColumn(new, value).drop(old)
    return df


def round_columns(df: DataFrame, decimals: Mapping[str, int]) -> DataFrame:
    """Round half to even. Each key of ``decimals`` is a column name or a glob such as ``pct_*``."""
    return df.withColumns(
        {
            name: round_half_even(name, digits)
            for pattern, digits in decimals.items()
            for name in df.columns
            if fnmatchcase(name, pattern)
        }
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(
    dfs: Mapping[str, DataFrame], label_col: str = "dataset"
) -> DataFrame:
    """Apply :func:`union_all`, with each DataFrame's name in a leading ``label_col`` column."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
