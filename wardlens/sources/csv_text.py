"""Parse downloaded CSV files stored one per row, each with its own header.

Spark's CSV source applies one header to all files and cannot reject an entire file, so these
files are split into records and fields with column expressions. No shuffle is required.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    array_repeat,
    btrim,
    coalesce,
    col,
    concat,
    explode,
    get,
    isnull,
    length,
    lit,
    locate,
    map_from_arrays,
    nullif,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    transform,
    try_element_at,
    when,
)

from wardlens.functions.labels import first_matching_label
from wardlens.functions.text import normalize_header
from wardlens.sources.csv_files import null_if_missing

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
# An opening quote must be at the start of a field, and CR ends a record only when followed by LF.
_IN_QUOTES = r'[^"]*+(?:""[^"]*+)*+'
_QUOTED = rf'"(?<![^,\n]"){_IN_QUOTES}"?+'
_RECORD = rf'(?:[^"\r\n]++|{_QUOTED}|"|\r(?!\n))++'
_FIELD_AFTER_COMMA = rf',((?:"{_IN_QUOTES}"?+)?+[^,]*+)'
_QUOTED_PARTS = rf'(?s)\A"({_IN_QUOTES})"?+(.*)'
_CLOSED_FIELD = rf'(?:"{_IN_QUOTES}"|(?!"))[^,]*+'

# Matches a record with no unclosed quoted fields. The pattern is valid in both Java and Python.
CLOSED_RECORD = rf"{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+"


def parse_files(downloads_df: DataFrame) -> DataFrame:
    """Parse each file's ``csv_text`` and append the results as columns.

    ``header`` holds the raw header fields and ``names`` their normalized names. ``records`` holds
    the text of each data record and ``widths`` its field count. ``problem`` gives the reason a
    file is malformed, or null if it is valid. Records are only split into fields when read.
    """
    text = col("csv_text")
    without_bom = when(text.startswith("\N{BOM}"), substr(text, lit(2))).otherwise(text)
    bare_records = transform("_lines", _remove_quoted_text)
    lines_df = downloads_df.withColumn(
        "_lines", _evaluate_once(regexp_extract_all(without_bom, lit(_RECORD), 0))
    ).withColumn("_widths", _evaluate_once(transform(bare_records, _count_fields)))

    header = _split_fields(get("_lines", 0))
    quotes_closed = try_element_at("_lines", lit(-1)).rlike(rf"\A{CLOSED_RECORD}\z")
    error_rules = [
        (isnull("header"), "no header"),
        (~quotes_closed, "unclosed quote"),
        (array_max("_widths") > get("_widths", 0), "record longer than header"),
        (array_distinct("names") != col("names"), "two headers with the same name"),
    ]
    return (
        lines_df.withColumn("header", _evaluate_once(header))
        .withColumn("names", _evaluate_once(transform("header", normalize_header)))
        .select(
            *downloads_df.columns,
            "header",
            "names",
            F.slice("_lines", 2, size("_lines")).alias("records"),
            F.slice("_widths", 2, size("_widths")).alias("widths"),
            first_matching_label(error_rules).alias("problem"),
        )
    )


def read_records(
    parsed_df: DataFrame, names: Sequence[str], renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Return one row per data record in the valid files, with the named columns as strings.

    Columns are resolved by normalized name against each file's header, and are null if absent.
    ``renames`` maps an alternative header to its target column, for files that lack that column.
    ``_file_id`` and ``_record_no`` identify a row's source and never collide with normalized names.
    """
    positions = {
        f"_at_{i}": _find_column_index(name, renames or {})
        for i, name in enumerate(names)
    }
    values = [null_if_missing(get("values", col(index_col))) for index_col in positions]
    return _explode_records(
        parsed_df.withColumns(positions), "file_id", *positions
    ).select(
        col("file_id").alias("_file_id"),
        col("record_no").alias("_record_no"),
        *[value.alias(name or "_unnamed") for name, value in zip(names, values)],
    )


def read_records_as_maps(parsed_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Like :func:`read_records` for unknown schemas: ``fields`` maps normalized names to values."""
    padding = array_repeat(lit(None), size("names") - size("values"))
    fields = map_from_arrays(
        "names", concat(transform("values", null_if_missing), padding)
    )
    return _explode_records(parsed_df, *keep_cols, "names").select(
        *keep_cols, "record_no", fields.alias("fields")
    )


def _explode_records(parsed_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode valid files into one row per data record, with ``record_no`` and ``values``."""
    valid_df = parsed_df.filter(isnull("problem"))
    values = _split_fields(col("record"))
    return valid_df.select(
        *keep_cols, posexplode("records").alias("index", "record")
    ).select(
        *keep_cols,
        (col("index") + 1).cast("long").alias("record_no"),
        values.alias("values"),
    )


def _remove_quoted_text(record: Column) -> Column:
    return when(record.contains('"'), regexp_replace(record, _QUOTED, "")).otherwise(
        record
    )


def _count_fields(bare_record: Column) -> Column:
    return octet_length(bare_record) - octet_length(replace(bare_record, lit(","))) + 1


def _split_fields(record: Column) -> Column:
    raw_fields = regexp_extract_all(
        concat(lit(","), record), lit(_FIELD_AFTER_COMMA), 1
    )
    unquoted = transform(raw_fields, _unquote)
    return when(record.contains('"'), unquoted).otherwise(split(record, ","))


def _unquote(field: Column) -> Column:
    """Unquote and unescape a field, preserving any text after the closing quote."""
    content, suffix = (regexp_extract(field, _QUOTED_PARTS, group) for group in (1, 2))
    only_outer_quotes = locate('"', field, 2) == length(field)
    return (
        when(~field.startswith('"'), field)
        .when(only_outer_quotes, btrim(field, lit('"')))
        .otherwise(concat(replace(content, lit('""'), lit('"')), suffix))
    )


def _find_column_index(name: str, renames: Mapping[str, str]) -> Column:
    aliases = [name, *(old for old, new in renames.items() if new == name)]
    positions = [nullif(array_position("names", alias), lit(0)) for alias in aliases]
    return (coalesce(*positions) - 1).cast("int")


def _evaluate_once(expr: Column) -> Column:
    """Wrap an expression in a generator so filters and lambdas reuse it instead of inlining it."""
    return explode(array(expr))
