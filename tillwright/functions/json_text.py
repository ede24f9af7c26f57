"""Parse one JSON object per line and recover the JSON types that Spark's parser discards.

Spark stops parsing after the first value, so it would miss trailing text or a second object. To detect these, each
line is wrapped as the first element of an array, and the parser must reach the null sentinel that ends the array.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from tillwright.functions.text import strip_whitespace

# Maps each top-level key to its value as text: strings are decoded, other types are serialized as JSON.
STRING_MAP_TYPE = MapType(StringType(), StringType())

_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "unreadable",
}
_STRING_TAIL_PATTERN = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_KEY_OR_STRING_PATTERN = rf'("{_STRING_TAIL_PATTERN}\s*+:)|("){_STRING_TAIL_PATTERN}'
_NEXT_NUMBER_PATTERN = (
    rf'\G((?:"{_STRING_TAIL_PATTERN}|[^"\d-]++|-(?!\d))*+)(-?\d[\d.eE+-]*+)'
)
_REFORMATTED_VALUE_PATTERN = r"\A(?:-?\d++\.\d++(?:E-?\d++)?\z|[\[{])"

# Prefix that distinguishes quoted numbers from real strings. It is random to avoid collisions with the data.
_NUMBER_TAG = "7c1e0b5a94d3f268:"

# How Spark renders non-finite JSON numbers when it reads them as strings.
NON_FINITE = ('"NaN"', '"Infinity"', '"-Infinity"')


def strip_line(line: Column) -> Column:
    """Apply `strip_whitespace`, with a fast path for lines that already start and end with a brace."""
    return F.when(line.startswith("{") & line.endswith("}"), line).otherwise(
        strip_whitespace(line)
    )


def parse_line(line: Column, schema: DataType) -> Column:
    """Parse a line as an object of the given struct or map type. Use `object_of` to unwrap the result."""
    envelope = (
        StructType().add("values", ArrayType(schema)).add("unreadable", StringType())
    )
    return F.from_json(
        F.concat(F.lit('{"values":['), strip_line(line), F.lit(",null]}")),
        envelope,
        _PARSER_OPTIONS,
    )


def _single_element_or_null(values: Column) -> Column:
    return F.when(
        (F.array_size(values) == 2) & F.get(values, 1).isNull(), F.get(values, 0)
    )


def object_of(parsed: Column) -> Column:
    """Extract the object from a `parse_line` result, or return null if the line is malformed."""
    return F.when(
        parsed["unreadable"].isNull(), _single_element_or_null(parsed["values"])
    )


def _blank_string_values(line: Column) -> Column:
    return F.regexp_replace(line, _KEY_OR_STRING_PATTERN, "$1$2$2")


def parse_skeleton(line: Column) -> Column:
    """Parse a record as `STRING_MAP_TYPE` with string values blanked, so `"12"` and `12` are distinguishable."""
    return F.from_json(strip_whitespace(_blank_string_values(line)), STRING_MAP_TYPE)


def infer_json_type(text: Column) -> Column:
    """Infer the JSON type of a `parse_skeleton` value. On unblanked text, strings may be taken for other types."""
    first_char = F.substring(text, 1, 1)
    return (
        F.when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(text.isin("true", "false"), "boolean")
        .when(first_char.isin(*'-0123456789"'), "number")
        .otherwise("string")
    )


def may_be_respelled(text: Column) -> Column:
    """Check whether a value read as text may be, or contain, a number Spark reformatted as a double or integer."""
    return (
        text.contains(".") & text.rlike(_REFORMATTED_VALUE_PATTERN)
        | text.contains('Infinity"')
        | (text == "0")
    )


def spellings(line: Column) -> Column:
    """Parse a record as `STRING_MAP_TYPE`, quoting and tagging numbers to preserve their original formatting."""
    return F.from_json(
        strip_whitespace(
            F.regexp_replace(line, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_TAG}$2"')
        ),
        STRING_MAP_TYPE,
    )


def untag_numbers(text: Column) -> Column:
    """Remove the tags and quotes that `spellings` added to the numbers in a value."""
    return F.regexp_replace(text, rf'"?{_NUMBER_TAG}([\d.eE+-]++)"?', "$1")


def get_last_value(entries: Column, key: Column) -> Column:
    """Look up a key in a parsed map. For duplicate keys, return the last value, as struct parsing does."""
    position_from_end = F.array_position(F.reverse(F.map_keys(entries)), key)
    return F.get(
        F.map_values(entries), (F.size(entries) - position_from_end).cast("int")
    )


def _apply_once(func: Callable[[Column], Column], value: Column) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` references it repeatedly."""
    return F.transform(F.array(value), func)[0]


def parse_variant_map(line: Column) -> Column:
    """Map each top-level key to a variant with the JSON type of its value. Return null for a malformed line.

    The variant parser rejects duplicate keys and unquoted NaN, so such records fall back to placeholder values
    derived from their skeleton.
    """

    def to_placeholder(_: Column, skeleton_value: Column) -> Column:
        placeholders = F.create_map(
            *map(F.lit, ("{", "{}", "[", "[]", '"', "0.5", "", '""'))
        )
        return F.try_parse_json(
            F.coalesce(placeholders[F.substring(skeleton_value, 1, 1)], skeleton_value)
        )

    variant_array = F.try_parse_json(
        F.concat(F.lit("["), strip_line(line), F.lit(",null]"))
    )
    return F.coalesce(
        _apply_once(
            _single_element_or_null,
            variant_array.try_cast("array<map<string, variant>>"),
        ),
        F.transform_values(
            _apply_once(
                object_of, parse_line(_blank_string_values(line), STRING_MAP_TYPE)
            ),
            to_placeholder,
        ),
    )


def json_type(variant_type: Column) -> Column:
    """Convert a `schema_of_variant` type string to its JSON type name."""
    return (
        F.when(variant_type == "STRING", "string")
        .when(variant_type.isNull() | (variant_type == "VOID"), "null")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(variant_type.startswith("OBJECT"), "object")
        .otherwise("number")
    )
