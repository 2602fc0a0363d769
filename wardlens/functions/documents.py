"""Strict JSON parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    get_json_object,
    json_array_length,
    lit,
    regexp_replace,
    schema_of_variant,
    when,
    zip_with,
)

from wardlens.functions import ColumnOrName

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


def parse_json(text: ColumnOrName, schema: str) -> Column:
    """Parse JSON, returning null unless the entire string is valid and matches ``schema``.

    At the top level, ``from_json`` ignores trailing content and coerces a single object to a
    one-element array. It does neither for nested fields, so the text is wrapped in an envelope
    and accepted only if the parser reaches a trailing sentinel field. Text that injects extra
    fields would pass that check, so it must also form exactly one element when wrapped in an array.
    """
    envelope = concat(lit('{"document":'), text, lit(',"is_whole":true}'))
    parsed = from_json(
        envelope, f"document {schema}, is_whole boolean", _STRICT_JSON_OPTIONS
    )
    document = get(F.filter(array(parsed), lambda record: record["is_whole"]), 0)[
        "document"
    ]
    return when(json_array_length(concat(lit("["), text, lit("]"))) == 1, document)


def objects_in(text: ColumnOrName) -> Column:
    """Extract the objects in a JSON array as JSON strings, with null for non-object elements.

    A decoded string can look like an object, so types are checked on a copy with strings emptied.
    """
    elements = parse_json(text, "array<string>")
    masked_elements = parse_json(
        regexp_replace(text, _JSON_STRING_PATTERN, '""'), "array<string>"
    )
    return zip_with(
        elements,
        masked_elements,
        lambda element, masked: when(masked.startswith("{"), element),
    )


def get_json_string(text: ColumnOrName, path: str, field: str) -> Column:
    """Extract a string ``field`` from the object at a JSON path.

    Returns null if the JSON is invalid or the field is missing or not a string. Only that path is
    interpreted, so duplicate keys elsewhere do not affect the result.
    """
    is_present = get_json_object(text, f"{path}.{field}").isNotNull()
    value = from_json(get_json_object(text, path), f"`{field}` variant")[field]
    is_string = is_present & (schema_of_variant(value) == "STRING")
    return when(
        parse_json(text, "string").isNotNull() & is_string, value.cast("string")
    )
