"""Parsing of text that must be exactly one JSON object."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    from_json,
    get,
    inline,
    lit,
    map_entries,
    map_values,
    posexplode_outer,
    regexp_replace,
    replace,
    reverse,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

_STRICT_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL = "_seal"
_STRING_MAP_TYPE = MapType(StringType(), StringType())
# Matches a numeric value the parser would round or reformat, or an array that may contain one.
_INEXACT_NUMBER = r'"\s*+:\s*+(?:-0|-?\d++[.eE]|\[)'
# Captures everything up to the next number outside a string, then the number itself.
_NEXT_NUMBER = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)([-\d][\d.eE+-]*+)'


def parse_object(text: Column, fields: Sequence[str]) -> Column:
    """Parse ``fields`` into a struct of strings, or null unless ``text`` is one strict JSON object.

    Keys are case-sensitive, duplicate keys keep their last value, and non-string values are
    returned as JSON text. Numbers keep their exact original digits at any nesting depth.
    """
    schema = _string_schema(*fields, _SENTINEL)
    parsed = _parse_exact(text, schema)
    # Parse numbers as strings wrapped in markers, derived from the text's hash to avoid collisions.
    marker = concat(lit("<"), F.hex(xxhash64(text)), lit(">"))
    opening = concat(lit('"'), marker)
    closing = concat(marker, lit('"'))
    replacement = concat(lit("$1"), opening, lit("$2"), closing)
    quoted = from_json(regexp_replace(text, _NEXT_NUMBER, replacement), schema)

    def restore_exact_numbers(parsed_struct: Column, quoted_struct: Column) -> Column:
        values = [
            reduce(replace, [opening, closing, marker], quoted_struct[name]).alias(name)
            for name in schema.names
        ]
        return when(parsed_struct.isNotNull(), struct(*values))

    restored = zip_with(array(parsed), array(quoted), restore_exact_numbers)[0]
    return when(text.rlike(_INEXACT_NUMBER), restored).otherwise(parsed)


def field_type(text: Column, name: str) -> Column:
    """Return a field's JSON type, which is lost when it is parsed as a string; 'null' if absent."""
    return _infer_json_type(
        from_json(_mark_strings(text), _string_schema(f" {name}"))[f" {name}"]
    )


def explode_fields(df: DataFrame, json_column: str, string_field: str) -> DataFrame:
    """Explode each strict JSON object into one row per top-level ``field`` and its ``json_type``.

    Duplicate keys take the type of their last value. Each row also gets a column with the object's
    ``string_field`` value, which is null unless that value is a string.
    """
    text = col(json_column)
    # The generator blocks predicate pushdown, which would re-parse the text for every filter.
    parsed = struct(
        reverse(map_entries(_parse_exact(text, _STRING_MAP_TYPE))).alias("_last_first"),
        reverse(map_values(from_json(_mark_strings(text), _STRING_MAP_TYPE))).alias(
            "_marked"
        ),
    )
    parsed_df = df.select("*", inline(array(parsed))).dropna(subset="_last_first")
    index = array_position("_last_first.key", string_field).cast("int") - 1
    value = when(
        _infer_json_type(get("_marked", index)) == "string",
        get("_last_first.value", index),
    )
    return (
        parsed_df.withColumns({string_field: value, "_names": col("_last_first.key")})
        .select("*", posexplode_outer("_names").alias("_index", "field"))
        .where(array_position("_names", col("field")) == col("_index") + 1)
        .withColumn("json_type", _infer_json_type(get("_marked", "_index")))
        .select(*df.columns, string_field, "field", "json_type")
    )


def _string_schema(*names: str) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def _parse_exact(text: Column, schema: DataType) -> Column:
    """Parse like ``from_json``, but return null if there is trailing content after the object.

    ``from_json`` ignores trailing content, so a line with two concatenated events would silently
    lose the second. The text is therefore parsed as the first element of an array whose second
    element is a sentinel holding the text's hash. The sentinel is only found in that position if
    the text is exactly one complete object.
    """
    checksum = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(f',{{"{_SENTINEL}":"'), checksum, lit('"}]'))
    parsed = from_json(wrapped, ArrayType(schema), _STRICT_OPTIONS)

    def unwrap_if_valid(pair: Column) -> Column:
        return when(
            (size(pair) == 2) & (get(pair, 1)[_SENTINEL] == checksum), get(pair, 0)
        )

    # Binding the array to a lambda argument makes Spark parse it once for all three references.
    return transform(array(parsed), unwrap_if_valid)[0]


def _mark_strings(text: Column) -> Column:
    """Prefix every JSON string with a space so that "1" and 1 still differ after parsing."""
    return replace(text, lit('"'), lit('" '))


def _infer_json_type(marked_value: Column) -> Column:
    return (
        when(marked_value.isNull(), "null")
        .when(marked_value.startswith(" "), "string")
        .when(marked_value.startswith("{"), "object")
        .when(marked_value.startswith("["), "array")
        .when(marked_value.isin("true", "false"), "boolean")
        .otherwise("number")
    )
