"""Helpers for JSON with an unknown schema, based on Spark's variant type.

Unlike a schema-based read, a variant distinguishes a null field from a missing one and ``1`` from
``"1"``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ARRAY = "array<variant>"
OBJECT = "map<string,variant>"

# Maps the prefix of a Spark variant type name to the type name used in this module.
_TYPE_BY_PREFIX = "VOI:void,STR:string,BOO:boolean,BIG:bigint,DEC:double,DOU:double,ARR:array,OBJ:struct"

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][-+]?\d++)?+"
_UP_TO_NEXT_NUMBER = rf'\G((?:{_STRING}|[^"\d-]++)*+)({_NUMBER})(?!\s*+:)'
_UNUSUAL_NUMBER = r'"\s*+:\s*+(?:-0|-?\d++[.eE]|-?\d{19})'


def parse_strictly(text: Column, data_type: str) -> Column:
    """Parse JSON into a struct with a ``value`` field, or null unless it is exactly one JSON value.

    Parts of the value that do not match ``data_type`` are null. Field names are case-sensitive.

    Spark ignores trailing content after the first value. To detect it, the text is wrapped in an
    array with its own hash as a sentinel second element, which the parser reaches only if nothing
    else follows the value.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    )

    def unwrap(parsed: Column) -> Column:
        is_valid = F.try_variant_get(parsed, "$[1]", "bigint") == sentinel
        return F.when(
            is_valid,
            F.struct(F.try_variant_get(parsed, "$[0]", data_type).alias("value")),
        )

    # Bind the parsed value through a single-element array so it is parsed once for both uses.
    return F.transform(F.array(wrapped), unwrap)[0]


def quote_numbers(text: Column) -> Column:
    """Quote numbers in JSON text so that numeric fields keep their exact formatting when parsed.

    Plain integers already round-trip. If a field holds any other number, all numbers are quoted.
    """
    quoted = F.regexp_replace(text, _UP_TO_NEXT_NUMBER, '$1"$2"')
    return F.when(text.rlike(_UNUSUAL_NUMBER), quoted).otherwise(text)


def json_type(value: Column) -> Column:
    """Return the type: void, string, boolean, bigint, double (other numbers), array or struct."""
    prefix = F.substring(_type_name(value), 1, 3)
    return F.try_element_at(F.str_to_map(F.lit(_TYPE_BY_PREFIX)), prefix)


def json_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return F.when(_type_name(value) == "STRING", value.try_cast("string"))


def json_text(value: Column) -> Column:
    """Return strings unchanged, JSON null as null, and any other value as compact JSON."""
    text = value.try_cast("string")
    # A variant renders 7.0 as 7, which would be mistaken for an integer.
    decimal_text = F.regexp_replace(text, r"^-?\d{1,18}$", "$0.0")
    return F.when(_has_type(value, "DECIMAL"), decimal_text).otherwise(text)


def scalar_text(value: Column) -> Column:
    """Like :func:`json_text`, but return null for arrays and objects."""
    return F.when(~_has_type(value, "ARRAY|OBJECT"), json_text(value))


def _has_type(value: Column, type_pattern: str) -> Column:
    return F.rlike(_type_name(value), F.lit(f"^({type_pattern})"))


def _type_name(value: Column) -> Column:
    """Return the top-level Spark type name of a variant, without nested types.

    Spark infers nested types recursively, which can overflow a task's stack on deeply nested input.
    """
    return (
        F.when(F.try_variant_get(value, "$", OBJECT).isNotNull(), "OBJECT")
        .when(F.try_variant_get(value, "$", ARRAY).isNotNull(), "ARRAY")
        .otherwise(F.schema_of_variant(value))
    )
