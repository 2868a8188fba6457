"""Strict parsing of JSON response bodies. Malformed bodies yield null and never fail the job."""

import uuid
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Random field names prevent JSON injection, where a body closes its wrapper and opens another.
_WRAPPER, _END_MARK = (f"{prefix}_{uuid.uuid4().hex}" for prefix in ("parts", "end"))
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
_DECIMAL_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"


def _parse_wrapped(text: Column, fields: Iterable[str]) -> Column:
    """Parse a body as the first element of an array whose second element must be the end marker.

    Without the wrapper, Spark's parser stops after the first value and ignores trailing content.
    """
    schema = f"{_WRAPPER} array<struct<{', '.join([*fields, f'{_END_MARK} boolean'])}>>, broken string"
    wrapped = F.concat(
        F.lit(f'{{"{_WRAPPER}":['), text, F.lit(f',{{"{_END_MARK}":true}}]}}')
    )
    return F.when(
        text.rlike(r"\A\s*\{"), F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)
    )


def parse_body(text: Column, paths: Iterable[str]) -> Column:
    """Parse a body, keeping only the fields at the dotted ``paths`` for :func:`get_json_field`.

    Fields are stored as variants regardless of type. For duplicate keys, the last value is used.
    """
    fields_by_parent = defaultdict(list)
    for parent, leaf in (path.split(".") for path in paths):
        fields_by_parent[parent].append(f"`{leaf}` variant")
    return _parse_wrapped(
        text,
        (
            f"`{key}` struct<{', '.join(fields)}>"
            for key, fields in fields_by_parent.items()
        ),
    )


def is_valid_json_object(body: Column, text: Column) -> Column:
    """Check whether ``text``, already parsed into ``body``, is exactly one complete JSON object.

    A non-object parent field also flags a body as corrupt, so only flagged bodies are reparsed to check syntax alone.
    """

    def is_valid(parsed: Column) -> Column:
        return (
            parsed["broken"].isNull()
            & F.get(parsed[_WRAPPER], 1)[_END_MARK].isNotNull()
        )

    has_valid_syntax = F.exists(F.array(_parse_wrapped(text, ())), is_valid)
    return F.when(body["broken"].isNull(), is_valid(body)).otherwise(has_valid_syntax)


def get_json_field(body: Column, path: str) -> Column:
    """Return the variant at a dotted, case-sensitive path, or null if it is missing or its parent is not an object."""
    parent, leaf = path.split(".")
    return F.get(body[_WRAPPER], 0)[parent][leaf]


def is_missing_or_null(value: Column) -> Column:
    """Check whether a value from :func:`get_json_field` is missing or JSON null."""
    return value.isNull() | F.is_variant_null(value)


def to_numeric_string(value: Column) -> Column:
    """Cast a :func:`get_json_field` value to string if it is a number or a plain decimal string, else return null."""
    text = value.cast("string")
    is_json_number = (F.schema_of_variant(value) != "STRING") & text.try_cast(
        "double"
    ).isNotNull()
    return F.when(text.rlike(_DECIMAL_PATTERN) | is_json_number, text)


def round_half_up(numeric_string: Column, decimals: int) -> Column:
    """Round a numeric string to ``decimals`` places, with ties away from zero.

    Digits that cannot affect the result are truncated first, so that floating-point conversion cannot
    turn a value such as 24.44999999999999999 into a tie.
    """
    truncated = F.regexp_replace(
        numeric_string, rf"(\.[0-9]{{{decimals + 1}}})[0-9]+\z", "$1"
    )
    return F.round(truncated.cast("double"), decimals)
